"""A quality classifier: a factorisation machine over words and structure.

Every document is a vector of hashed word counts, structure statistics and its
recorded length.  The model adds weights of single features and of all their pairs,
where a pair's weight is the inner product of two short vectors.  The sum over
pairs equals half of (square of sums - sum of squares), so scoring takes time in
proportion to the features, not to their pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.tables import in_fold, labelled_sample, read_documents
from postpulse.llm.words import word_hashes
from postpulse.sources.tables import read_table

SAMPLE_ROWS = 3000          # labelled documents that a fit reads at most
BUCKETS = 1024              # of hashed words
RANK = 6
STEPS = 150
RATE = 0.03
PENALTY = 2e-3
THRESHOLD = 0.3

_CLASSES = {name: np.isin(np.arange(256), list(members)) for name, members in {
    "symbols": b"#*$%&|<>", "capitals": bytes(range(65, 91)), "digits": b"0123456789",
    "marks": b"!?.,;:", "breaks": b"\n"}.items()}
STATISTICS = len(_CLASSES) + 7


def features(text: bytes | None, n_chars: int | None) -> np.ndarray:
    """Structure statistics, then hashed word counts scaled to length 1."""
    text = text or b""
    words = word_hashes(text)
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    lines = [line for line in text.split(b"\n") if line.strip()]
    size, n = max(1, len(text)), max(1, len(words))
    hashed = np.bincount((words >> np.uint64(40)).astype(np.int64) % BUCKETS, minlength=BUCKETS)
    statistics = [
        *[np.sqrt(counts[members].sum() / size) for members in _CLASSES.values()],
        np.log1p(len(words)), size / n, len(np.unique(words)) / n,
        np.count_nonzero(words[1:] == words[:-1]) / n,
        1 - len(set(lines)) / max(1, len(lines)), np.log1p(size / max(1, len(lines))),
        np.log1p(max(0, n_chars or 0))]
    return np.concatenate([statistics, hashed / max(1.0, np.linalg.norm(hashed))]).astype(np.float32)


@dataclass(frozen=True)
class FactorisationMachine:
    center: np.ndarray
    scale: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probabilities of label 1."""
        x = np.clip((rows - self.center) / self.scale, -6, 6)
        return 1 / (1 + np.exp(-_raw(x, self.bias, self.weights, self.factors)[0]))


def _raw(x: np.ndarray, bias: float, weights: np.ndarray, factors: np.ndarray):
    sums = x @ factors
    pairs = (sums**2).sum(axis=1) - (x**2) @ (factors**2).sum(axis=1)
    return np.clip(bias + x @ weights + pairs / 2, -30, 30), sums


def fit(rows: np.ndarray, labels: np.ndarray, seed: int = 9) -> FactorisationMachine:
    """Minimise the logistic loss with Adam; without both labels, predict their share."""
    center, scale = np.zeros(rows.shape[1], np.float32), np.ones(rows.shape[1], np.float32)
    share = (labels.sum() + 1) / (len(labels) + 2)
    bias = float(np.log(share / (1 - share)))
    rng = np.random.Generator(np.random.PCG64(seed))
    weights = np.zeros(rows.shape[1], np.float32)
    factors = np.zeros((rows.shape[1], RANK), np.float32)
    if len(np.unique(labels)) < 2:
        return FactorisationMachine(center, scale, bias, weights, factors)
    center[:STATISTICS] = rows[:, :STATISTICS].mean(axis=0)
    scale[:STATISTICS] = rows[:, :STATISTICS].std(axis=0) + 1e-3
    x = np.clip((rows - center) / scale, -6, 6)
    squares = x**2
    factors = rng.normal(0, 0.02, factors.shape).astype(np.float32)
    state = [np.array([bias], np.float32), weights, factors]
    first, second = [np.zeros_like(p) for p in state], [np.zeros_like(p) for p in state]
    for step in range(1, STEPS + 1):
        raw, sums = _raw(x, state[0][0], state[1], state[2])
        error = ((1 / (1 + np.exp(-raw)) - labels) / len(labels)).astype(np.float32)
        slopes = [np.array([error.sum()]), error @ x + PENALTY * state[1],
                  x.T @ (error[:, None] * sums) - (error @ squares)[:, None] * state[2] + PENALTY * state[2]]
        for p, slope, m, v in zip(state, slopes, first, second, strict=True):
            m += 0.1 * (slope - m)
            v += 0.001 * (slope**2 - v)
            p -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return FactorisationMachine(center, scale, float(state[0][0]), state[1], state[2])


def _with_n_chars(docs: DataFrame) -> DataFrame:
    recorded = F.col("n_chars").cast("long") if "n_chars" in docs.columns else F.lit(None).cast("long")
    return docs.withColumns({"text": F.col("text").cast("binary"),
                             "n_chars": F.coalesce(recorded, F.length("text").cast("long"))})


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [features(t, n).tobytes() for t, n in
                zip(batch["text"].to_pylist(), batch["n_chars"].to_pylist(), strict=True)]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["label"], pa.array(rows, pa.binary())],
                                         names=["doc_id", "label", "x"])


def learn_quality(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> FactorisationMachine:
    """Fit on up to ``rows`` documents that have a ``quality`` of 0 or 1 in ``labels``."""
    sample = labelled_sample(_with_n_chars(docs).select("doc_id", "text", "n_chars"), labels, "quality", rows)
    found = sorted(sample.mapInArrow(_feature_rows, "doc_id long, label int, x binary").collect())
    x = np.frombuffer(b"".join(r["x"] for r in found), np.float32).reshape(-1, STATISTICS + BUCKETS)
    return fit(x, np.array([r["label"] for r in found], np.float32))


def score_quality(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """Return ``doc_id, score, predicted`` per row of ``doc_id, text`` (and ``n_chars``).

    ``score`` is the probability that a document is good and ``predicted`` is 1 from
    ``THRESHOLD`` on.  Null and empty texts are scored like texts without words.
    Other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, sizes = batch["text"].to_pylist(), batch["n_chars"].to_pylist()
            scores = [model.scores(np.stack(list(map(features, texts[i:i + 500], sizes[i:i + 500]))))
                      for i in range(0, len(texts), 500)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.concatenate([*scores, np.empty(0)]), pa.float64())],
                names=["doc_id", "score"])
    scored = _with_n_chars(docs).select("doc_id", "text", "n_chars").mapInArrow(run, "doc_id long, score double")
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def quality_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn quality from four fifths of the documents; score all of them."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold("doc_id", 5, 0)
    model = learn_quality(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return score_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
