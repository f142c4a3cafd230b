"""Streaming jobs over a data folder's post table.

The post table is replayed as a file stream and each job runs with an
available-now trigger: it processes everything there is, commits, and stops.
The same functions with ``available_now=False`` run every ten seconds until
stopped.  Tables and checkpoints go to ``run_dir``, by default a new folder
under the shared one; a job given the folder of an earlier run goes on where that ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import posts as ps
from postpulse.operators.classifiers import load_model
from postpulse.plans.model_jobs import saved_model_path
from postpulse.plans.post_jobs import tracked_phrases
from postpulse.session import fresh_dir, path_in
from postpulse.sources.store import read_store
from postpulse.sources.tables import STREAM_POSTS_SCHEMA, stream_source_path, table_path
from postpulse.streaming import dedupe as dd
from postpulse.streaming import live as lv
from postpulse.streaming import scoring as sc
from postpulse.streaming.sources import append_to_table, read_post_stream, run_to_end


def post_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The data folder's post table as a file stream."""
    return read_post_stream(spark, stream_source_path(table_path(data_dir, "stream_posts")))


def land_stream(spark: SparkSession, stream: DataFrame, run_dir: str) -> DataFrame:
    """Append a stream unchanged to ``run_dir/table`` and return the landed rows."""
    table, checkpoint = path_in(run_dir, "table"), path_in(run_dir, "checkpoint")
    run_to_end(append_to_table(stream, table, checkpoint, available_now=True))
    return spark.read.schema(STREAM_POSTS_SCHEMA).parquet(table)


def ingest_post_stream_job(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Land the raw post stream unchanged, with a checkpoint."""
    return land_stream(spark, post_stream(spark, data_dir),
                       run_dir or fresh_dir(spark, "landing/stream_posts"))


def score_to_store(spark: SparkSession, data_dir: str, run_dir: str, source: str | None = None,
                   keep_running: bool = False) -> str:
    """Run the scoring stream into ``run_dir/store``.

    Posts come from the post table or from the Parquet files in the folder ``source``.
    With ``keep_running`` a micro-batch runs every ten seconds until the job is stopped.
    """
    store, checkpoint = path_in(run_dir, "store"), path_in(run_dir, "checkpoint")
    posts = read_post_stream(spark, source) if source else post_stream(spark, data_dir)
    query = sc.run_score_stream(posts, saved_model_path(spark, data_dir), tracked_phrases(spark, data_dir),
                                store, checkpoint, available_now=not keep_running)
    run_to_end(query)
    return store


def stream_score_to_store_job(spark: SparkSession, data_dir: str, run_dir: str | None = None,
                              source: str | None = None, keep_running: bool = False) -> DataFrame:
    """Score English keyword-matching posts as a stream and append them to a store."""
    store = score_to_store(spark, data_dir, run_dir or fresh_dir(spark, "store/stream"), source, keep_running)
    return read_store(spark, store)


def stream_sentiment_running_counts_job(spark: SparkSession, data_dir: str,
                                        run_dir: str | None = None) -> DataFrame:
    """Running positive and negative counts of the scored stream."""
    run_dir = run_dir or fresh_dir(spark, "store/stream_counts")
    store = score_to_store(spark, data_dir, run_dir)
    counts = path_in(run_dir, "counts")
    run_to_end(sc.run_running_counts(sc.read_store_stream(spark, store), counts,
                                     path_in(run_dir, "counts_checkpoint"), available_now=True))
    return sc.read_counts(spark, counts)


def sentiment_by_keyword_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per tracked phrase: stored stream rows matching it and the positive ones."""
    store = score_to_store(spark, data_dir, fresh_dir(spark, "store/stream_keywords"))
    counts = ps.phrase_counts(read_store(spark, store), tracked_phrases(spark, data_dir),
                              positive=F.col("sentiment") == "1.0")
    return counts.select(
        "phrase", "n_rows", "n_positive",
        F.try_divide(F.lit(100.0) * F.col("n_positive"), F.col("n_rows")).alias("positive_pct"))


def dedupe_stream_posts_job(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Each post once, at its first arrival, with its number of deliveries."""
    run_dir = run_dir or fresh_dir(spark, "dedupe/stream_posts")
    log = path_in(run_dir, "log")
    run_to_end(dd.run_dedupe(post_stream(spark, data_dir), log, path_in(run_dir, "checkpoint"),
                             available_now=True))
    return dd.current_posts(dd.read_log(spark, log))


def live_log(spark: SparkSession, data_dir: str, run_dir: str, with_trend: bool) -> None:
    model = load_model(saved_model_path(spark, data_dir))
    run_to_end(lv.run_live_log(post_stream(spark, data_dir), model, tracked_phrases(spark, data_dir), run_dir,
                               with_trend, available_now=True))


def live_sentiment_trend_job(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Stored posts and their positive share per ten minutes of writing time, late posts included."""
    run_dir = run_dir or fresh_dir(spark, "live/trend")
    live_log(spark, data_dir, run_dir, with_trend=True)
    return lv.read_trend(spark, run_dir)


def score_retweets_in_full_job(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Each retweet of a stored original, with the sentiment of the original's full text."""
    run_dir = run_dir or fresh_dir(spark, "live/retweets")
    live_log(spark, data_dir, run_dir, with_trend=False)
    return lv.retweets_in_full(lv.read_log(spark, run_dir))
