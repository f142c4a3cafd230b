"""Live results that late posts correct: the sentiment trend and retweets scored in full.

Every micro-batch scores its deliveries and appends them to a log, split by writing day.  A post
counts with its earliest delivery, whenever that arrives, so redeliveries, replayed batches
and posts that are days late all lead to the result of one pass over the whole table.
Nothing has to be kept in memory or given up after a time limit.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.text import clean_text, is_kept
from postpulse.operators import classifiers as clf
from postpulse.operators import posts as ps
from postpulse.operators.results import POSITIVE
from postpulse.operators.retweets import retweets_of_known_posts, trace_originals
from postpulse.session import path_in
from postpulse.sources.store import read_if_exists
from postpulse.streaming.sources import DEFAULT_INTERVAL, for_each_batch

LOG_SCHEMA = ("post_id long, received_at timestamp, created_at timestamp, user_name string, retweet_of long, "
              "text string, sentiment string, day date")
TREND_SCHEMA = "window_start timestamp, n_posts long, n_positive long, batch_id long"
WINDOW_MICROS = 600 * 1_000_000
FACTS = ["post_id", "received_at", "created_at", "user_name", "retweet_of"]


def window_start(time: Column) -> Column:
    """The start of the ten minutes that hold a time, in UTC whatever the session's time zone is."""
    return F.timestamp_micros(F.floor(F.unix_micros(time) / WINDOW_MICROS) * WINDOW_MICROS)


def scored_deliveries(posts: DataFrame, model: PipelineModel, phrases: DataFrame) -> DataFrame:
    """Every delivery; those that the scoring stream stores carry their ``text`` and ``sentiment``.

    The others go through the model without a text, which costs little and keeps each row
    where it is: no second read, no shuffle.
    """
    due = F.when(ps.is_language() & ps.is_tracked(phrases), F.col("text"))
    # One-element explodes, so that matching and cleaning run once per row.
    marked = posts.select(*FACTS, F.explode(F.array(due)).alias("orig_text"))
    cleaned = marked.select("*", F.explode(F.array(clean_text(F.col("orig_text")))).alias("text"))
    scored = clf.score(cleaned, model, [*FACTS, "orig_text", is_kept(F.col("text")).alias("kept")])
    return scored.select(
        *FACTS, F.when(F.col("kept"), F.col("orig_text")).alias("text"),
        F.when(F.col("kept"), F.col("prediction").cast("string")).alias("sentiment"),
        F.date_from_unix_date(F.floor(F.unix_seconds("created_at") / 86400).cast("int")).alias("day"))


def first_deliveries(log: DataFrame) -> DataFrame:
    """One row per post, as first delivered."""
    others = [c for c in log.columns if c not in ("post_id", "received_at")]
    return log.groupBy("post_id").agg(F.min(F.struct("received_at", *others)).alias("first")).select(
        "post_id", "first.*")


def trend(log: DataFrame) -> DataFrame:
    """Stored posts and positive ones per ten minutes of writing time."""
    return first_deliveries(log.select("post_id", "received_at", "created_at", "sentiment")).groupBy(
        window_start(F.col("created_at")).alias("window_start")).agg(
        F.count("sentiment").alias("n_posts"), F.count_if(F.col("sentiment") == POSITIVE).alias("n_positive"))


def read_log(spark: SparkSession, run_dir: str) -> DataFrame:
    log = read_if_exists(spark, path_in(run_dir, "log"), LOG_SCHEMA)
    return log if log is not None else spark.createDataFrame([], LOG_SCHEMA)


def run_live_log(posts: DataFrame, model: PipelineModel, phrases: DataFrame, run_dir: str,
                 with_trend: bool = True, available_now: bool = False, interval: str = DEFAULT_INTERVAL):
    """Start the stream that fills the log below ``run_dir`` and, on request, publishes the trend.

    A micro-batch counts the windows again in which it delivers posts, and only reads
    the days that hold them.
    """
    log_path, trend_path = path_in(run_dir, "log"), path_in(run_dir, "trend")

    def add(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        scored_deliveries(batch, model, phrases).write.mode("append").partitionBy("day").parquet(log_path)
        if not with_trend:
            return
        touched = batch.select(window_start(F.col("created_at")).alias("window_start")).distinct().persist()
        day = F.floor(F.unix_seconds("window_start") / 86400).cast("int")
        days = [r.day for r in touched.select(F.date_from_unix_date(day).alias("day")).distinct().collect()]
        counts = trend(read_log(spark, run_dir).where(F.col("day").isin(days)))
        (counts.join(touched, "window_start", "left_semi").withColumn("batch_id", F.lit(batch_id).cast("long"))
               .coalesce(1).write.mode("append").parquet(trend_path))
        touched.unpersist()

    return for_each_batch(posts, add, path_in(run_dir, "checkpoint"), available_now=available_now, interval=interval)


def read_trend(spark: SparkSession, run_dir: str) -> DataFrame:
    """The trend as last published: per window its posts, the positive ones and their share."""
    published = read_if_exists(spark, path_in(run_dir, "trend"), TREND_SCHEMA)
    if published is None:
        published = spark.createDataFrame([], TREND_SCHEMA)
    newest = published.groupBy("window_start").agg(F.max_by(F.struct("n_posts", "n_positive"), "batch_id").alias("n"))
    return newest.select("window_start", "n.*").where("n_posts > 0").withColumn(
        "positive_pct", F.lit(100.0) * F.col("n_positive") / F.col("n_posts"))


def retweets_in_full(log: DataFrame) -> DataFrame:
    """Each retweet of a stored original with the original's text and sentiment.

    Chains are followed to their first post.  A retweet that came before its original
    waits in the log.
    """
    posts = first_deliveries(log)
    originals = posts.where("sentiment is not null").select(F.col("post_id").alias("original"), "text", "sentiment")
    traced = trace_originals(retweets_of_known_posts(posts).select("post_id", "retweet_of"))
    return traced.join(originals, "original").select(
        "post_id", F.col("original").alias("original_id"), "text", "sentiment")
