"""CSV files whose quoted fields hold line breaks, read in parallel.

Only quotes tell whether a line break ends a record, so a task that starts in the middle of a
file can't know where its first record begins.  A first pass counts the quotes of every range
of the files.  Added up, the counts tell which ranges begin inside a quoted field, and the
lines that end such a field go to the range in which its record began.  Then all ranges are
put together and parsed at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

RANGE_BYTES = 16 << 20
RANGE = ["file", "block"]


def read_lines(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Each line with its file and the range that it starts in, in order within a range.

    The session of its own fixes the ranges: every pass sees the same ones, however many
    executors there are at the time.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", str(range_bytes))
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    return session.read.option("lineSep", "\n").text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at"))


def _is_odd(line: Column) -> Column:
    """Whether a line holds an odd number of quotes and so enters or leaves a quoted field."""
    return (F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))) % 2 == 1


def range_starts(lines: DataFrame) -> DataFrame:
    """Per range: whether it begins ``inside`` a quoted field, and the ``rest`` of its last record.

    One row per range of the files, so it can be broadcast; ``rest`` is null when the last
    record ends within the range.
    """
    counted = lines.select(*RANGE, "at", _is_odd(F.col("line")).alias("odd")).groupBy(*RANGE).agg(
        F.count_if("odd").alias("n_odd"), F.min(F.when(F.col("odd"), F.col("at"))).alias("first_odd"))
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    ranges = counted.withColumn("inside", F.coalesce(F.sum("n_odd").over(before), F.lit(0)) % 2 == 1)
    # A range without a record's start of its own only continues an earlier one.
    begins = ~F.col("inside") | F.col("first_odd").isNotNull()
    ranges = ranges.withColumn("opened_in", F.last(F.when(begins, F.col("block")), ignorenulls=True).over(before))
    ranges = ranges.select(*RANGE, "inside", "first_odd", "opened_in")
    heads = lines.join(F.broadcast(ranges.where("inside")), RANGE).where(
        F.col("first_odd").isNull() | (F.col("at") <= F.col("first_odd")))
    rest = heads.drop("block").groupBy("file", F.col("opened_in").alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("at", "line"))).alias("l"))
    rest = rest.select(*RANGE, F.array_join(F.col("l.line"), "\n").alias("rest"))
    return ranges.select(*RANGE, "inside").join(rest, RANGE, "left")


class _Range:
    """Puts the records of one range together from batches of its lines."""

    def __init__(self, block: int, inside: bool, rest: str | None):
        self.first = block == 0
        self.inside, self.rest = int(inside), rest
        self.open: list[str] | None = None      # the record that may go on in the next batch

    def add(self, lines: pa.StringArray) -> tuple[pa.StringArray, bool]:
        """The records that these lines complete, and whether the first one begins its file."""
        odd = pc.count_substring(lines, '"').to_numpy() % 2
        inside = (self.inside + np.cumsum(odd) - odd) % 2
        self.inside = int(inside[-1] + odd[-1]) % 2
        starts = np.flatnonzero(inside == 0)
        head = lines.slice(0, starts[0] if len(starts) else len(lines))
        if self.open is not None:
            self.open.extend(head.to_pylist())
        if not len(starts):
            return pa.array([], pa.string()), False
        done = [] if self.open is None else ["\n".join(self.open)]
        lists = pa.ListArray.from_arrays(pa.array(starts, pa.int32()), lines.slice(0, starts[-1]))
        self.open = lines.slice(starts[-1]).to_pylist()
        first, self.first = self.first and bool(done or len(lists)), self.first and not (done or len(lists))
        return pa.concat_arrays([pa.array(done, pa.string()), pc.binary_join(lists, "\n")]), first

    def end(self) -> tuple[pa.StringArray, bool]:
        """The last record, with what later ranges hold of it."""
        found = [] if self.open is None else ["\n".join(self.open if self.rest is None else [*self.open, self.rest])]
        return pa.array(found, pa.string()), self.first


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(records: pa.StringArray, first: bool) -> pa.RecordBatch:
        header = np.zeros(len(records), bool)
        header[:1] = first
        return pa.RecordBatch.from_arrays([records, pa.array(header)], names=["record", "header"])

    key, current = None, None
    for batch in batches:
        files, blocks = batch["file"].dictionary_encode().indices.to_numpy(), batch["block"].to_numpy()
        cuts = np.flatnonzero((np.diff(files) != 0) | (np.diff(blocks) != 0)) + 1
        for start, stop in zip([0, *cuts], [*cuts, len(batch)], strict=True):
            if start == stop:
                continue
            found = batch["file"][start].as_py(), int(blocks[start])
            if found != key:
                if current is not None:
                    yield rows(*current.end())
                key = found
                current = _Range(found[1], batch["inside"][start].as_py(), batch["rest"][start].as_py())
            yield rows(*current.add(batch["line"].slice(start, stop - start)))
    if current is not None:
        yield rows(*current.end())


def read_records(spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """``record``, the text of each CSV record, and ``header``, true for the first one of each file.

    Fields that hold a quote must be quoted and double it, as exports do.
    """
    lines = read_lines(spark, path, range_bytes)
    placed = lines.join(F.broadcast(range_starts(lines)), RANGE).select("line", *RANGE, "inside", "rest")
    return placed.mapInArrow(_join_lines, "record string, header boolean")


def parse_records(records: DataFrame, names: list[str], options: dict[str, str]) -> DataFrame:
    """The fields of the records as text columns, without headers and empty lines."""
    schema = T.StructType([T.StructField(name, T.StringType()) for name in names])
    text = F.regexp_replace("record", "\r$", "")
    fields = F.from_csv(text, schema.toDDL(), options)
    # The fields come out of a one-element explode: a filter on one of them can't be pushed
    # below it, which would parse each record twice.
    return records.where("not header and record not in ('', '\r')").select(
        F.explode(F.array(fields)).alias("f")).select("f.*")
