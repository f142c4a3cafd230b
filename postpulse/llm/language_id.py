"""Language identification by compression.

A text compresses best with a dictionary of its own language.  Each language has a
zstandard dictionary of raw text; a document is cut into chunks, each chunk is
compressed with every dictionary, and the language with the smallest sum wins.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.tables import in_fold, read_documents

DICTIONARY_BYTES = 110_000
SAMPLED_TEXTS = 64          # per language, about
PASSAGE_CHARS = 4000        # taken from each sampled text
TURNS = 10**18              # far more than documents, so the sample never grows with the table
CHUNK_BYTES = 4096
LEVEL = 5
MIN_MARGIN = 0.02
UNKNOWN = "und"


def letters(text: Column) -> Column:
    """Lower-cased letters with their marks and one blank for anything between them; empty without a letter."""
    found = F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{M}]+", " "))
    return F.when(found.rlike(r"\p{L}"), found).otherwise(F.when(text.isNotNull(), ""))


def learn_dictionaries(docs: DataFrame) -> dict[str, bytes]:
    """A dictionary per language from passages of about ``SAMPLED_TEXTS`` documents.

    Takes ``doc_id, text, lang``.  Documents are picked and cut by a hash of their
    id, so the same table gives the same dictionaries.  Rows without a language or
    without letters teach nothing.
    """
    spoken = docs.where("lang is not null and text is not null")
    counts = {r["lang"]: r["count"] for r in spoken.groupBy("lang").count().collect()}
    if not counts:
        return {}
    turn = F.pmod(F.xxhash64("doc_id"), F.lit(TURNS))
    share = F.element_at(F.create_map(*[F.lit(x) for lang, n in counts.items()
                                        for x in (lang, TURNS * SAMPLED_TEXTS // n)]), F.col("lang"))
    start = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.length("text") - PASSAGE_CHARS, F.lit(0)) + 1)
    passage = F.substring(F.col("text"), start.cast("int") + 1, F.lit(PASSAGE_CHARS))
    rows = spoken.where(turn <= share).select("lang", turn.alias("turn"), letters(passage).alias("text"))
    texts: dict[str, list[str]] = {}
    for row in sorted(rows.where("text <> ''").collect()):
        texts.setdefault(row["lang"], []).append(row["text"])
    return {lang: " ".join(found).encode()[:DICTIONARY_BYTES] for lang, found in sorted(texts.items())}


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_checksum=False,
                                    write_content_size=False, write_dict_id=False)


def _classify(dictionaries: dict[str, bytes]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = list(dictionaries)
        compressors = [_compressor(content) for content in dictionaries.values()]
        for batch in batches:
            found, scores = [], []
            for text in batch["letters"].to_pylist():
                if not text or not languages:
                    found.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                chunks = [text[i:i + CHUNK_BYTES] for i in range(0, len(text), CHUNK_BYTES)]
                sizes = np.array([sum(len(c.compress(chunk)) for chunk in chunks) for c in compressors])
                best = int(sizes.argmin())
                others = np.delete(sizes, best)
                found.append(languages[best])
                scores.append(1 - sizes[best] / others.min() if len(others) else 1.0)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                names=["doc_id", "lang_pred", "score"])
    return run


def identify_languages(docs: DataFrame, dictionaries: dict[str, bytes]) -> DataFrame:
    """Return ``doc_id, lang_pred, score, certain`` per row of ``doc_id, text``.

    ``score`` is the share by which the best language's compressed size undercuts the
    runner-up's, and ``certain`` is false where that margin is too narrow to rely
    on.  Texts that are null or have no letter get ``und`` and score 0.  Other columns are
    ignored.
    """
    texts = docs.select("doc_id", letters(F.col("text")).cast("binary").alias("letters"))
    return texts.mapInArrow(_classify(dictionaries), "doc_id long, lang_pred string, score double").withColumn(
        "certain", F.col("score") >= MIN_MARGIN)


def language_id_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from four fifths of the documents; identify the language of all."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold("doc_id", 5, 0)
    return identify_languages(docs, learn_dictionaries(docs.where(~held_out))).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "certain")
