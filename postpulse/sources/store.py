"""The append-only result store that streams and batch jobs write and reports read."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STORE_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("sentiment", T.StringType()),
    T.StructField("geo_location", T.StringType()),
])


def read_if_exists(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing is there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


STREAM, BATCH = "stream", "batch"


def writer_path(path: str, writer: str) -> str:
    """The part of a store that ``writer`` fills.

    A stream keeps a log of its committed files and readers of its folder follow that
    log, so files that a batch job put beside them would be ignored.
    """
    return f"{path.rstrip('/')}/{writer}"


def append_results(records: DataFrame, path: str) -> None:
    """Append stored records; the store has no key, so a rerun appends again."""
    records.select([f.name for f in STORE_SCHEMA.fields]).write.mode("append").parquet(writer_path(path, BATCH))


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The committed rows of all writers; empty if none has written yet."""
    parts = [read_if_exists(spark, writer_path(path, writer), STORE_SCHEMA) for writer in (STREAM, BATCH)]
    return reduce(DataFrame.union, [p for p in parts if p is not None], spark.createDataFrame([], STORE_SCHEMA))


EXPORT_SCHEMA = T.StructType([
    T.StructField("tweet", T.StringType()),
    T.StructField("sentiment", T.StringType()),
])


def read_exported_results(spark: SparkSession, path: str) -> DataFrame:
    """Read JSON Lines results (keys ``tweet`` and ``sentiment``) strictly.

    Malformed lines stop the job, and so does a line without either field:
    the check is part of each output column, so it cannot be pruned away.
    """
    raw = spark.read.schema(EXPORT_SCHEMA).option("mode", "FAILFAST").json(path)
    ok = F.col("tweet").isNotNull() & F.col("sentiment").isNotNull()
    error = F.raise_error(F.lit("exported result without tweet or sentiment"))
    return raw.select(F.when(ok, F.col("tweet")).otherwise(error).alias("text"),
                      F.when(ok, F.col("sentiment")).otherwise(error).alias("sentiment"))
