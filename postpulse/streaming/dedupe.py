"""Drop redelivered copies from the post stream without keeping state.

Every micro-batch appends one row per post it delivers to a log: the first
delivery in the batch and how many there were.  The current view adds up the
batches and keeps the earliest delivery, however late a copy arrives and in whatever
order files are read.  A batch replayed after a failure logs the same rows under the
same batch id, which count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.sources.store import read_if_exists
from postpulse.streaming.sources import DEFAULT_INTERVAL, for_each_batch

LOG_SCHEMA = ("post_id long, received_at timestamp, user_name string, lang string, text string, "
              "n_deliveries long, batch_id long")


def _first(*columns: str):
    return F.min(F.struct(*columns)).alias("f")


def batch_deliveries(batch: DataFrame, batch_id: int) -> DataFrame:
    """Per post of a micro-batch: its first delivery and the number of deliveries."""
    return (batch.groupBy("post_id")
                 .agg(_first("received_at", "user_name", "lang", "text"), F.count(F.lit(1)).alias("n_deliveries"))
                 .select("post_id", "f.*", "n_deliveries", F.lit(batch_id).cast("long").alias("batch_id")))


def run_dedupe(posts: DataFrame, log_path: str, checkpoint_path: str,
               available_now: bool = False, interval: str = DEFAULT_INTERVAL):
    """Start the de-duplicating stream; each micro-batch is appended to ``log_path``."""
    def append(batch: DataFrame, batch_id: int) -> None:
        batch_deliveries(batch, batch_id).write.mode("append").parquet(log_path)

    return for_each_batch(posts, append, checkpoint_path, available_now=available_now, interval=interval)


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The update log; empty when the stream has delivered nothing yet."""
    log = read_if_exists(spark, log_path, LOG_SCHEMA)
    return log if log is not None else spark.createDataFrame([], LOG_SCHEMA)


def current_posts(log: DataFrame) -> DataFrame:
    """One row per post: its first delivery and the number of deliveries."""
    fields = ("received_at", "user_name", "lang", "text")
    batches = log.groupBy("post_id", "batch_id").agg(_first(*fields), F.max("n_deliveries").alias("n"))
    return (batches.groupBy("post_id").agg(F.min("f").alias("f"), F.sum("n").cast("bigint").alias("n_deliveries"))
                   .select("post_id", "f.received_at", "f.user_name", "f.lang", "f.text", "n_deliveries"))
