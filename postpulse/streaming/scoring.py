"""Score posts as they arrive and keep the result store and live counts.

The scoring stream is stateless: language filter, keyword filter, flatten,
clean and score are all per-row, so every micro-batch is independent and the
model (loaded once, outside any batch) travels with the plan.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import classifiers as clf
from postpulse.operators import posts as ps
from postpulse.operators.cleaning import clean, with_original
from postpulse.operators.results import NEGATIVE, POSITIVE
from postpulse.sources.store import STORE_SCHEMA, STREAM, read_if_exists, writer_path
from postpulse.streaming.sources import DEFAULT_INTERVAL, append_to_table, for_each_batch


def score_stream(posts: DataFrame, model: PipelineModel, phrases: DataFrame) -> DataFrame:
    """English posts that match a tracked phrase, cleaned, scored, in stored form.

    Keeps every delivery (redelivered copies included) and stores the
    original text with the prediction as "0.0" or "1.0" and the place as JSON.
    """
    selected = ps.filter_keywords(ps.filter_language(posts), phrases)
    flat = selected.select("post_id", "text", ps.place_json("place").alias("geo_location"))
    cleaned = clean(with_original(flat))
    scored = clf.score(cleaned, model, keep=["post_id", "orig_text", "geo_location"])
    return ps.to_store_records(scored, geo=F.col("geo_location"))


def run_score_stream(posts: DataFrame, model_path: str, phrases: DataFrame, store_path: str,
                     checkpoint_path: str, available_now: bool = False,
                     interval: str = DEFAULT_INTERVAL):
    """Start the scoring stream into its part of the store; returns the StreamingQuery."""
    model = clf.load_model(model_path)
    return append_to_table(score_stream(posts, model, phrases), writer_path(store_path, STREAM), checkpoint_path,
                           available_now=available_now, interval=interval)


def read_store_stream(spark: SparkSession, store_path: str) -> DataFrame:
    """The rows that the scoring stream has stored, as a stream (each file read once)."""
    return spark.readStream.schema(STORE_SCHEMA).parquet(writer_path(store_path, STREAM))


def running_counts(stored: DataFrame) -> DataFrame:
    """Positive and negative totals so far, as one aggregate row."""
    return stored.agg(F.count_if(F.col("sentiment") == POSITIVE).cast("bigint").alias("positive"),
                      F.count_if(F.col("sentiment") == NEGATIVE).cast("bigint").alias("negative"))


def run_running_counts(stored: DataFrame, counts_path: str, checkpoint_path: str,
                       available_now: bool = False, interval: str = DEFAULT_INTERVAL):
    """Keep running class counts, published every micro-batch.

    The totals live in the query's checkpointed state, so a restart carries
    on from the last committed counts.  Each micro-batch appends its totals
    with its batch id to ``counts_path``; readers take the newest batch, so a
    replayed batch writes the same numbers again and nothing is ever removed.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        (batch.unpivot([], ["positive", "negative"], "polarity", "n")
              .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
              .coalesce(1).write.mode("append").parquet(counts_path))

    return for_each_batch(running_counts(stored), publish, checkpoint_path, output_mode="complete",
                          available_now=available_now, interval=interval)


def read_counts(spark: SparkSession, counts_path: str) -> DataFrame:
    """The newest published counts; zero for both before the first batch."""
    names = spark.createDataFrame([("positive",), ("negative",)], "polarity string")
    log = read_if_exists(spark, counts_path, "polarity string, n bigint, batch_id bigint")
    if log is None:
        return names.withColumn("n", F.lit(0).cast("bigint"))
    newest = log.groupBy("polarity").agg(F.max_by("n", "batch_id").alias("n"))
    return names.join(newest, "polarity", "left").select(
        "polarity", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"))
