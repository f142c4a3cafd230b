"""Toxic spans and document scores from a linear-chain conditional random field.

Each word is tagged toxic or not.  The evidence for a word is the sum of the weights of
its spelling and of its first letters; neighbouring toxic words support each
other.  Only documents are labelled, so the tags to learn from are derived first:
a word of a toxic document is toxic if its spelling or beginning is tied to toxic
documents beyond chance.  Forward and backward messages give the probability of
every tag.  A document's score weighs the highest one and how many toxic words to
expect in all, since one doubtful word says little and several say much.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.tables import in_fold, labelled_sample, read_documents
from postpulse.llm.words import span_hashes, word_spans
from postpulse.sources.tables import read_table

SAMPLE_ROWS = 2500          # labelled documents that a fit reads at most
BEGINNINGS = (4, 5, 6)      # bytes
MIN_EVIDENCE = 20.0         # likelihood ratio statistic that ties a spelling to toxic documents
STEPS = 200
RATE = 0.1
PENALTY = 1e-3
CONTEXT = 10                # words kept around toxic ones for the fit
SLICE_WORDS = 1_000_000     # words tagged at once, to bound memory
THRESHOLD = 0.7

_NOT_LETTER = ~np.isin(np.arange(256), [*range(65, 91), *range(97, 123), *range(128, 256)])


def word_features(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of the words, and a row of hashes for each (0: none)."""
    starts, ends = word_spans(text, _NOT_LETTER)
    cuts = [np.minimum(starts + n, ends) for n in BEGINNINGS]
    whole, *begun = span_hashes(text, starts, ends, *cuts)
    rows = [whole, *[np.where(cut < ends, h ^ np.uint64(n), np.uint64(0))
                     for h, cut, n in zip(begun, cuts, BEGINNINGS, strict=True)]]
    return starts, ends, np.stack(rows, axis=1)


def messages(evidence: np.ndarray, lengths: np.ndarray, support: float) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of each tag given the words up to it, and given those from it on.

    ``evidence`` holds the words of all documents end to end.  All documents advance
    together, word by word.
    """
    order = np.argsort(-lengths, kind="stable")
    starts, sizes = (np.cumsum(lengths) - lengths)[order], lengths[order]
    active = np.searchsorted(-sizes, -np.arange(sizes[0] if len(sizes) else 0), side="left")
    forward, backward = evidence.copy(), evidence.copy()

    def passed_on(odds: np.ndarray) -> np.ndarray:
        odds = np.clip(odds, -30, 30)
        return np.log1p(np.exp(support + odds)) - np.log1p(np.exp(odds))

    for step in range(1, len(active)):
        at = starts[:active[step]] + step
        forward[at] += passed_on(forward[at - 1])
        at = starts[:active[step]] + sizes[:active[step]] - 1 - step
        backward[at] += passed_on(backward[at + 1])
    return forward, backward


@dataclass(frozen=True)
class Tagger:
    spellings: np.ndarray       # sorted hashes of spellings and beginnings with a weight
    weights: np.ndarray
    usual: float                # log-odds of a word without any of them
    support: float              # what a toxic neighbour adds
    blend: np.ndarray           # weights of the document statistics

    def evidence(self, rows: np.ndarray) -> np.ndarray:
        if not len(self.spellings):
            return np.full(len(rows), self.usual)
        at = np.minimum(np.searchsorted(self.spellings, rows), len(self.spellings) - 1)
        return self.usual + np.where(self.spellings[at] == rows, self.weights[at], 0.0).sum(axis=1)

    def probabilities(self, rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        evidence = self.evidence(rows)
        forward, backward = messages(evidence, lengths, self.support)
        return 1 / (1 + np.exp(-np.clip(forward + backward - evidence, -30, 30)))

    def scores(self, chances: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Probability that each document is toxic, from the probabilities of its words."""
        return 1 / (1 + np.exp(-np.clip(document_statistics(chances, lengths, self.usual) @ self.blend, -30, 30)))


def document_statistics(chances: np.ndarray, lengths: np.ndarray, usual: float) -> np.ndarray:
    """Per document: 1, the highest probability, and the expected number of toxic words.

    Words about as likely as one without evidence are not counted, or a long clean
    text would add up.
    """
    own = np.repeat(np.arange(len(lengths)), lengths)
    telling = np.where(chances > 3 / (1 + np.exp(-usual)), chances, 0.0)
    expected = np.bincount(own, telling, len(lengths))
    highest = np.zeros(len(lengths))
    highest[lengths > 0] = np.maximum.reduceat(telling, (np.cumsum(lengths) - lengths)[lengths > 0]) \
        if len(telling) else 0.0
    return np.stack([np.ones(len(lengths)), highest, np.log(expected + 0.05)], axis=1)


def _fit_blend(statistics: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method with a light penalty."""
    blend = np.zeros(statistics.shape[1])
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(statistics @ blend, -30, 30)))
        curve = (statistics * (chance * (1 - chance))[:, None]).T @ statistics + 0.05 * np.eye(len(blend))
        blend -= np.linalg.solve(curve, statistics.T @ (chance - labels) + 0.05 * blend)
    return blend


def _document_counts(documents: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(np.concatenate([np.empty(0, np.uint64), *documents]), return_counts=True)


def toxic_spellings(documents: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Hashes that occur in toxic documents more often than chance explains.

    Documents explained by the spellings found so far are set aside, so that rarer
    ones, of other languages for example, stand out in the next pass.
    """
    distinct = [np.setdiff1d(d, [0]) for d in documents]
    spellings, clean_sizes = _document_counts([d for d, y in zip(distinct, labels, strict=True) if not y])
    clean_documents = len(labels) - int(labels.sum())
    toxic = [d for d, y in zip(distinct, labels, strict=True) if y]
    found = np.empty(0, np.uint64)
    while toxic and len(spellings):
        names, inside = _document_counts(toxic)
        at = np.minimum(np.searchsorted(spellings, names), len(spellings) - 1)
        outside = np.where(spellings[at] == names, clean_sizes[at], 0)
        share, both = len(toxic) / (len(toxic) + clean_documents), inside + outside
        ratio = 2 * (inside * np.log(inside / (both * share))
                     + outside * np.log(np.maximum(outside, 1) / (both * (1 - share))))
        new = names[(inside > 4 * outside) & (ratio >= MIN_EVIDENCE)]
        if not len(new):
            break
        found = np.union1d(found, new)
        toxic = [d for d in toxic if not np.isin(d, found).any()]
    return found


def _passages(rows: np.ndarray, listed: np.ndarray, toxic: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The surroundings of all suspicious words, tagged toxic in toxic documents only.

    A text without any gives its beginning, as a sample of ordinary words.
    """
    tag, marked = listed & toxic, np.flatnonzero(listed)
    if not len(marked):
        yield rows[:4 * CONTEXT], tag[:4 * CONTEXT]
    for group in np.split(marked, np.flatnonzero(np.diff(marked) > 2 * CONTEXT) + 1) if len(marked) else ():
        part = slice(max(0, group[0] - CONTEXT), group[-1] + CONTEXT + 1)
        yield rows[part], tag[part]


def fit(documents: list[np.ndarray], labels: np.ndarray) -> Tagger:
    """Learn from the word features of documents and their labels."""
    spellings = toxic_spellings(documents, labels)
    if not len(spellings):
        return Tagger(spellings, np.empty(0), -8.0, 0.0, np.array([-4.0, 0.0, 0.0]))
    passages = [passage for rows, label in zip(documents, labels, strict=True) if len(rows) for passage in
                _passages(rows, np.isin(rows, spellings).any(axis=1), bool(label))]
    lengths = np.array([len(tag) for _, tag in passages])
    rows = np.concatenate([rows for rows, _ in passages])
    tag = np.concatenate([tag for _, tag in passages]).astype(float)
    at = np.minimum(np.searchsorted(spellings, rows), len(spellings) - 1)
    at = np.where(spellings[at] == rows, at, len(spellings))
    linked = np.ones(len(tag) - 1, bool)
    linked[np.cumsum(lengths)[:-1] - 1] = False
    model = np.zeros(len(spellings) + 2)    # weights, usual, support
    model[-2] = -4.0
    first, second = np.zeros_like(model), np.zeros_like(model)
    for step in range(1, STEPS + 1):
        evidence = model[-2] + np.append(model[:-2], 0.0)[at].sum(axis=1)
        forward, backward = messages(evidence, lengths, model[-1])
        error = 1 / (1 + np.exp(-np.clip(forward + backward - evidence, -30, 30))) - tag
        left, right = np.exp(np.clip(forward[:-1], -30, 30)), np.exp(np.clip(backward[1:], -30, 30))
        both = left * right * np.exp(model[-1])
        pairs = (both / (1 + left + right + both) - tag[:-1] * tag[1:])[linked]
        slope = np.append(np.bincount(at.ravel(), np.repeat(error, at.shape[1]), len(spellings) + 1)[:-1],
                          [error.sum(), pairs.sum()]) / len(labels) + PENALTY * np.append(model[:-2], [0, model[-1]])
        first += 0.1 * (slope - first)
        second += 0.001 * (slope**2 - second)
        model -= RATE * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    tagger = Tagger(spellings, model[:-2], float(model[-2]), float(model[-1]), np.zeros(3))
    sizes = np.array([len(rows) for rows in documents])
    chances = tagger.probabilities(np.concatenate(documents), sizes)
    return replace(tagger, blend=_fit_blend(document_statistics(chances, sizes, tagger.usual), labels))


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [word_features(text or b"")[2].tobytes() for text in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["label"], pa.array(rows, pa.binary())],
                                         names=["doc_id", "label", "x"])


def learn_toxicity(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> Tagger:
    """Fit on up to ``rows`` documents that have a ``toxic`` of 0 or 1 in ``labels``."""
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    found = sorted(labelled_sample(texts, labels, "toxic", rows).mapInArrow(
        _feature_rows, "doc_id long, label int, x binary").collect())
    width = 1 + len(BEGINNINGS)
    return fit([np.frombuffer(r["x"], np.uint64).reshape(-1, width) for r in found],
               np.array([r["label"] for r in found]))


def _spans(text: bytes, starts: np.ndarray, ends: np.ndarray, toxic: np.ndarray) -> list[dict]:
    """Character offsets of runs of toxic words."""
    turns = np.flatnonzero(np.diff(np.concatenate([[0], toxic.astype(np.int8), [0]])))
    found, seen, chars = [], 0, 0
    for first, last in zip(turns[0::2].tolist(), (turns[1::2] - 1).tolist(), strict=True):
        start = chars + len(text[seen:starts[first]].decode(errors="replace"))
        chars = start + len(text[starts[first]:ends[last]].decode(errors="replace"))
        seen = ends[last]
        found.append({"start": start, "end": chars})
    return found


def tag_toxicity(docs: DataFrame, model: Tagger) -> DataFrame:
    """Return ``doc_id, score, predicted, spans`` per row of ``doc_id, text``.

    ``spans`` are the character offsets of passages whose words are more likely toxic
    than not, ``score`` is the probability that the document is toxic (that of a text
    without toxic words, if null or empty) and ``predicted`` is 1 from ``THRESHOLD``
    on.  Other columns are ignored.
    """
    def tag(texts: list[bytes]) -> Iterator[tuple[float, list[dict]]]:
        found = [word_features(text) for text in texts]
        lengths = np.array([len(f[0]) for f in found])
        chances = model.probabilities(np.concatenate([f[2] for f in found]), lengths)
        scores = model.scores(chances, lengths).tolist()
        for text, (starts, ends, _), own, score in zip(
                texts, found, np.split(chances, np.cumsum(lengths)[:-1]), scores, strict=True):
            toxic = own >= 0.5
            yield score, _spans(text, starts, ends, toxic) if toxic.any() else []

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tagged, held, size = [], [], 0
            for text in batch["text"].to_pylist():
                held.append(text or b"")
                size += len(held[-1])
                if size >= 5 * SLICE_WORDS:
                    tagged.extend(tag(held))
                    held, size = [], 0
            tagged.extend(tag(held) if held else [])
            spans = pa.array([s for _, s in tagged], pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([s for s, _ in tagged], pa.float64()), spans],
                                             names=["doc_id", "score", "spans"])
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, "doc_id long, score double, spans array<struct<start: long, end: long>>").select(
        "doc_id", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "spans")


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn toxicity from two thirds of the documents; tag and score all of them."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold("doc_id", 3, 1)
    model = learn_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return tag_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted", "spans")
