"""Table-level cleaning: keep the original text, clean it, drop what is left empty."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions import text as tf


def with_original(df: DataFrame, text_col: str = "text", orig_col: str = "orig_text") -> DataFrame:
    """Copy the text before cleaning overwrites it."""
    return df.withColumn(orig_col, F.col(text_col))


def to_posts(df: DataFrame, text_col: str, keep: list[str] | None = None) -> DataFrame:
    """Name the text column ``text`` and keep only it and ``keep``."""
    return df.select(F.col(text_col).alias("text"), *(keep or []))


def with_placeholder_label(df: DataFrame, value: int = 0) -> DataFrame:
    """Give unlabelled rows a constant ``target``.  Scoring never needs it: the
    fitted label stage is skipped when the column is absent."""
    return df.withColumn("target", F.lit(value))


def drop_short_text(df: DataFrame, text_col: str = "text", min_chars: int = 2) -> DataFrame:
    """Keep text of at least ``min_chars`` code points, counted untrimmed."""
    return df.filter(tf.is_kept(F.col(text_col), min_chars))


def drop_null_text(df: DataFrame, text_col: str = "text") -> DataFrame:
    """Drop rows with null text; repeated rows stay."""
    return df.filter(F.col(text_col).isNotNull())


def clean(df: DataFrame, text_col: str = "text", min_chars: int = 2) -> DataFrame:
    """Clean ``text_col`` in place and keep rows with at least ``min_chars`` left.

    Null text is dropped first, then the text is cleaned once and rows whose
    cleaned text is shorter than ``min_chars`` code points (untrimmed) go.
    No shuffle: this serves batch tables and streams alike.
    """
    rows = drop_null_text(df, text_col)
    others = [c for c in rows.columns if c != text_col]
    # The cleaned text comes out of a one-element explode: a filter on it can
    # not be pushed below the generator, so cleaning runs once per row.  A
    # plain projection would be copied into the pushed-down length filter and
    # computed twice, the first time before any repartitioning.
    once = rows.select(*others, F.explode(F.array(tf.clean_text(F.col(text_col)))).alias(text_col))
    return drop_short_text(once, text_col, min_chars).select(*rows.columns)


def cleaning_funnel(df: DataFrame, text_col: str = "text", min_chars: int = 2) -> DataFrame:
    """Rows as read, with non-null text, and kept by :func:`clean`, in one pass."""
    kept = tf.is_kept(tf.clean_text(F.col(text_col)), min_chars)
    return df.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_raw"),
        F.count(F.col(text_col)).cast("bigint").alias("n_non_null"),
        F.count_if(F.col(text_col).isNotNull() & kept).cast("bigint").alias("n_clean"),
    )
