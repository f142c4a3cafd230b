"""Streaming sources and sinks for posts.

Posts arrive as files (Parquet or JSON Lines) in a landing folder; each file
is read once, in order of arrival, with a declared schema and no inference.
Sinks are file tables with a checkpoint, so a restarted query resumes where
the last committed micro-batch ended and adds no row twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postpulse.sources.tables import STREAM_POSTS_SCHEMA

DEFAULT_INTERVAL = "10 seconds"


def read_post_stream(spark: SparkSession, path: str, fmt: str = "parquet",
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Posts as a stream from the files under ``path`` (a folder or glob)."""
    reader = spark.readStream.schema(STREAM_POSTS_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def read_json_post_stream(spark: SparkSession, path: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Posts delivered as JSON Lines: one object per line, nested place included.

    Timestamps are ISO-8601 text with an offset; a line break inside a text is
    escaped in JSON, so a record is always one line and files split freely.
    """
    reader = (spark.readStream.schema(STREAM_POSTS_SCHEMA).option("mode", "FAILFAST")
                   .option("multiLine", "false"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.json(path)


def parse_post_values(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Posts from a source that delivers each post as JSON text in one column
    (a message queue, a socket): parsed with the declared schema."""
    parsed = F.from_json(F.col(value_col).cast("string"), STREAM_POSTS_SCHEMA)
    return df.select(parsed.alias("p")).select("p.*")


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def append_to_table(stream: DataFrame, table_path: str, checkpoint_path: str,
                    available_now: bool = False, interval: str = DEFAULT_INTERVAL,
                    partition_by: list[str] | None = None,
                    query_name: str | None = None) -> StreamingQuery:
    """Append a stream to a Parquet table with a checkpoint.

    ``available_now`` processes what is there and stops (backfills, tests);
    otherwise a micro-batch runs every ``interval`` until stopped.
    """
    writer = (stream.writeStream.format("parquet").outputMode("append")
                    .option("checkpointLocation", checkpoint_path))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    return _trigger(writer, available_now, interval).start(table_path)


def watch(stream: DataFrame, interval: str = DEFAULT_INTERVAL, rows: int = 20) -> StreamingQuery:
    """Print each micro-batch to the console, to watch a stream by eye."""
    return (stream.writeStream.format("console").option("truncate", "false")
                  .option("numRows", str(rows)).trigger(processingTime=interval).start())


def for_each_batch(stream: DataFrame, handler: Callable[[DataFrame, int], None],
                   checkpoint_path: str, output_mode: str = "append",
                   available_now: bool = False, interval: str = DEFAULT_INTERVAL) -> StreamingQuery:
    """Run ``handler(batch_df, batch_id)`` per micro-batch with a checkpoint."""
    writer = (stream.writeStream.foreachBatch(handler).outputMode(output_mode)
                    .option("checkpointLocation", checkpoint_path))
    return _trigger(writer, available_now, interval).start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
