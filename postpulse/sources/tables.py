"""Schemas of the project's tables and readers for a folder of Parquet tables.

A *data folder* holds one Parquet file or folder per table, named
``<table>.parquet``.  Readers take the folder as an argument.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PLACE_SCHEMA = T.StructType([
    T.StructField("place_id", T.StringType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("country_code", T.StringType()),
    T.StructField("place_type", T.StringType()),
])

STREAM_POSTS_SCHEMA = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("place", PLACE_SCHEMA),
    T.StructField("retweet_of", T.LongType()),
])

TRAINING_POSTS_SCHEMA = T.StructType([
    T.StructField("target", T.StringType()),
    T.StructField("post_id", T.LongType()),
    T.StructField("posted", T.StringType()),
    T.StructField("query_flag", T.StringType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("text", T.StringType()),
])

CRAWL_POSTS_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("user_location", T.StringType()),
    T.StructField("user_description", T.StringType()),
    T.StructField("user_created", T.TimestampType()),
    T.StructField("user_followers", T.LongType()),
    T.StructField("user_friends", T.LongType()),
    T.StructField("user_favourites", T.LongType()),
    T.StructField("user_verified", T.BooleanType()),
    T.StructField("date", T.TimestampType()),
    T.StructField("text", T.StringType()),
    T.StructField("hashtags", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("retweets", T.LongType()),
    T.StructField("favorites", T.LongType()),
    T.StructField("is_retweet", T.BooleanType()),
])

RESULT_DOCS_SCHEMA = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("inserted_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

TRACKED_PHRASES_SCHEMA = T.StructType([
    T.StructField("line_no", T.IntegerType()),
    T.StructField("phrase", T.StringType()),
])

SCHEMAS = {
    "stream_posts": STREAM_POSTS_SCHEMA,
    "training_posts": TRAINING_POSTS_SCHEMA,
    "crawl_posts": CRAWL_POSTS_SCHEMA,
    "result_docs": RESULT_DOCS_SCHEMA,
    "tracked_phrases": TRACKED_PHRASES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that would leave most of the cluster's cores idle.

    A single small file (one row group) is read by one task, which would then
    clean, tokenize and score alone.  Such a scan is redistributed round-robin
    over the default parallelism.  A table with splits for a quarter of the cores is
    left as it is, since shuffling it would cost more than it gains.  Only the
    placement of rows changes, never a result.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if 4 * df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


ROWS_PER_TASK = 100_000


def balance(table: DataFrame) -> DataFrame:
    """Spread a Parquet scan of which some task would get more than 100,000 rows.

    A large file is read in several ranges, but a row group goes as a whole to one of
    them, so one task may get every row.  For work that takes far longer than a shuffle.
    Counting reads no column, only the row counts that the files keep.
    """
    sizes = [r["count"] for r in table.groupBy(F.spark_partition_id()).count().collect()]
    if max(sizes, default=0) <= ROWS_PER_TASK:
        return table
    return table.repartition(max(table.sparkSession.sparkContext.defaultParallelism, -(-sum(sizes) // ROWS_PER_TASK)))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of a data folder with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return spread(reader.parquet(table_path(data_dir, name)))


def stream_source_path(path: str) -> str:
    """A path a file stream source accepts for ``path``.

    A file stream source wants a folder or a glob.  Bracketing the last
    character makes a glob that matches exactly ``path``, which then works for
    a single-file table and for a folder of files alike.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"
