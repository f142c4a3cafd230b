"""Removal of lines that repeat across documents.

An index remembers which document first held each line.  It is made of runs:
tables of line hashes, bucketed and sorted by hash.  Documents arrive in batches
of rising ids.  The distinct lines of a batch are merged against every run
(merge joins that shuffle only the new lines); those not seen before become a new
run.  Runs are levelled: two of one level are compacted into one of the next, so
their number grows with the logarithm of the number of batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.llm.tables import keep, read_documents, unused_name
from postpulse.session import fresh_dir

MIN_LINE_CHARS = 10
BATCHES = 4
ADDED = ("n_lines", "n_dropped", "kept_share")


def line_key(line: bytes) -> bytes | None:
    """The hash under which a line counts as repeated; None for short lines."""
    line = line.strip(b" \t\n\v\f\r").lower()
    if len(line) < MIN_LINE_CHARS or (
            len(line) < 4 * MIN_LINE_CHARS and len(line.decode(errors="replace")) < MIN_LINE_CHARS):
        return None
    return xxhash.xxh3_128_digest(line)


class LineIndex:
    """Levelled runs of ``line, doc_id``: each line with the document that keeps it."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        # As many buckets as a shuffle has partitions: merge joins then leave runs in place.
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[str | None] = []

    def _write(self, lines: DataFrame) -> str:
        name = f"line_run_{uuid.uuid4().hex}"
        (lines.repartition(self.buckets, "line").write.format("parquet")
         .bucketBy(self.buckets, "line").sortBy("line")
         .option("path", fresh_dir(self.spark, "line_runs")).saveAsTable(name))
        return name

    def runs(self) -> list[DataFrame]:
        return [self.spark.table(name) for name in self.levels if name]

    def add(self, lines: DataFrame) -> None:
        """Add a batch of ``line, doc_id``; its ids must exceed all earlier ones."""
        new = lines.groupBy("line").agg(F.min("doc_id").alias("doc_id"))
        for run in self.runs():
            new = new.join(run.select("line"), "line", "left_anti")
        name, level = self._write(new), 0
        while level < len(self.levels) and (full := self.levels[level]):
            merged = self._write(self.spark.table(full).union(self.spark.table(name)))
            self._forget(full, name)
            self.levels[level], name, level = None, merged, level + 1
        self.levels[level:level + 1] = [name]

    def _forget(self, *names: str) -> None:
        """Take runs out of the catalog; their files stay in the shared folder."""
        for name in names:
            self.spark.sql(f"DROP TABLE {name}")

    def close(self) -> None:
        self._forget(*filter(None, self.levels))
        self.levels = []


def _lines_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, lines = [], []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
            found = {line_key(line) for line in (text or b"").split(b"\n")} - {None}
            ids.extend([doc_id] * len(found))
            lines.extend(found)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(lines, pa.binary())],
                                         names=["doc_id", "line"])


def _drop_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The last column lists the lines that a document keeps although others hold them."""
    for batch in batches:
        texts, n_lines, n_dropped, shares = [], [], [], []
        for doc_id, text, owned in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(),
                                       batch.column(-1).to_pylist(), strict=True):
            lines = (text or b"").split(b"\n")
            owned = {None, *(owned or ())}
            left = lines if doc_id is None else [x for x in lines if line_key(x) in owned]
            texts.append(None if text is None else b"\n".join(left).decode(errors="replace"))
            n_lines.append(len(lines))
            n_dropped.append(len(lines) - len(left))
            shares.append(sum(map(len, left)) / max(1, sum(map(len, lines))) if len(left) < len(lines) else 1.0)
        replaced = {"text": pa.array(texts, pa.string()), "n_lines": pa.array(n_lines, pa.int64()),
                    "n_dropped": pa.array(n_dropped, pa.int64()), "kept_share": pa.array(shares, pa.float64())}
        names = [*batch.schema.names[:-1], *ADDED]
        yield pa.RecordBatch.from_arrays([replaced.get(n, batch[n] if n in batch.schema.names else None)
                                          for n in names], names=names)


def drop_repeated_lines(docs: DataFrame, batches: int = BATCHES) -> DataFrame:
    """Keep each line of at least ten characters only in one document.

    Lines are equal if they match without surrounding ASCII white space and with
    A-Z lower-cased.  A line found in several documents stays, each time it
    occurs, in the one with the smallest ``doc_id``.  All columns are returned,
    with ``text`` rejoined and ``n_lines`` (before), ``n_dropped`` and ``kept_share`` (of
    the text's bytes) added or replaced.  Null and empty texts have one empty line and stay as they are.
    Rows without an id stay whole and claim no line; rows that repeat an id are
    one document.
    """
    spark = docs.sparkSession
    docs = docs.drop(*ADDED)
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    cuts = texts.agg(F.percentile_approx(
        "doc_id", [i / batches for i in range(1, batches)], 1000)).first()[0] or []
    lines = keep(texts.where("doc_id is not null").mapInArrow(_lines_of, "doc_id long, line binary"),
                 "lines")
    index, name = LineIndex(spark), unused_name(docs, "owned")
    bounds = [None, *sorted(set(cuts)), None]
    try:
        for low, high in zip(bounds, bounds[1:], strict=False):
            batch = lines if low is None else lines.where(F.col("doc_id") > low)
            index.add(batch if high is None else batch.where(F.col("doc_id") <= high))
        owned = keep(reduce(DataFrame.union, index.runs()).groupBy("doc_id").agg(
            F.collect_list("line").alias(name)), "owned_lines")
    finally:
        index.close()
    schema = T.StructType([*docs.schema, T.StructField("n_lines", T.LongType()),
                           T.StructField("n_dropped", T.LongType()), T.StructField("kept_share", T.DoubleType())])
    return docs.withColumn("text", F.col("text").cast("binary")).join(
        owned.hint("shuffle_hash"), "doc_id", "left").select(*docs.columns, name).mapInArrow(_drop_lines, schema)


def repeated_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop repeated lines from all documents; return counts and a digest of what stays."""
    cleaned = drop_repeated_lines(read_documents(spark, data_dir))
    text = F.coalesce("text", F.lit("")).cast("binary")
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(text, 256).alias("kept_sha256"))
