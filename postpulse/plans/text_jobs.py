"""Cleaning jobs over the crawled corpus.

Each job reads ``crawl_posts`` from a data folder and returns a DataFrame.
All of them are narrow (scan, project, filter): no shuffle, and the scan
reads only ``id`` and ``text``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions import text as tf
from postpulse.operators.cleaning import clean, cleaning_funnel, with_original
from postpulse.sources.tables import read_table


def _crawl_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crawl_posts").select("id", "text")


def extract_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """id and the text with markup removed and references decoded."""
    return _crawl_text(spark, data_dir).select("id", tf.extract_text(F.col("text")).alias("text"))


def strip_mentions_urls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """id and the text with mentions and links deleted."""
    return _crawl_text(spark, data_dir).select("id", tf.strip_mentions_urls(F.col("text")).alias("text"))


def repair_encoding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """id and the text with each U+FFFD replaced by '?'."""
    return _crawl_text(spark, data_dir).select("id", tf.repair_encoding(F.col("text")).alias("text"))


def clean_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """id, the original text and the cleaned text of every kept row."""
    return clean(with_original(_crawl_text(spark, data_dir))).select("id", "orig_text", "text")


def cleaning_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read, rows with text and rows left after cleaning, in one pass."""
    return cleaning_funnel(_crawl_text(spark, data_dir))


# DuckDB SQL stating what the jobs above return, over the tables as views by name;
# the tests compare each job with it.

STRIP_MENTIONS_URLS_SQL = r"""
SELECT id, regexp_replace(text, '@[A-Za-z0-9_]+|https?://[^ ]+|www.[^ ]+', '', 'g') AS text
FROM crawl_posts
"""

REPAIR_ENCODING_SQL = r"""
SELECT id, replace(text, chr(65533), '?') AS text FROM crawl_posts
"""
