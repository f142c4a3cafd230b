"""Keep one current row per key: pick the latest copy and merge into a table.

Picking the latest copy is a grouped ``max_by``, which combines map-side, so
a key with millions of copies costs one partial row per task instead of
sending every copy to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.sources.store import read_if_exists


def latest_per_key(df: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` values."""
    others = [c for c in df.columns if c != key]
    picked = df.groupBy(key).agg(F.max_by(F.struct(*others), F.struct(*order)).alias("_row"))
    return picked.select(key, *[F.col(f"_row.{c}").alias(c) for c in others])


BUCKET_COLUMN = "part_key"
DEFAULT_BUCKETS = 64


def merge_latest(spark: SparkSession, updates: DataFrame, path: str, key: str,
                 order: list[Column], buckets: int = DEFAULT_BUCKETS,
                 partition: Column | None = None) -> DataFrame:
    """Merge ``updates`` into the Parquet table at ``path`` by ``key``.

    ``path`` must hold a table that only these merges write: replacing its
    touched folders is what a merge does.  New keys are inserted and a known key keeps whichever row is latest by
    ``order``, so running the same merge twice changes nothing.

    The table is split into folders by ``partition``, an expression that must
    be equal on every row of one key; by default a hash of the key into
    ``buckets``.  A stable attribute with time locality (a post's day) is the
    better choice when updates cluster in time, since a merge reads back only
    the folders its updates fall into (partition pruning) and replaces only
    those (dynamic partition overwrite).  The merged rows are checkpointed to
    the shared checkpoint folder first, which cuts the lineage that still
    reads the files being replaced.
    """
    if partition is None:
        partition = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets))
    staged = updates.withColumn(BUCKET_COLUMN, partition.cast("string"))
    existing = read_if_exists(spark, path, staged.schema)
    if existing is None:
        combined = staged
    else:
        # One value per folder the updates touch: bounded by the folder count.
        touched = [r[0] for r in staged.select(BUCKET_COLUMN).distinct().collect()]
        old = existing.filter(F.col(BUCKET_COLUMN).isin(touched)).select(*staged.columns)
        combined = old.unionByName(staged)
    # Rebalancing by folder lets adaptive execution give each folder few
    # tasks (few files) and split an oversized folder into advisory-size parts.
    merged = (latest_per_key(combined, key, order).hint("rebalance", BUCKET_COLUMN)
                                                  .checkpoint(eager=True))
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy(BUCKET_COLUMN).parquet(path))
    return spark.read.schema(staged.schema).parquet(path).drop(BUCKET_COLUMN)
