"""Tracked phrases: the operator-typed list that selects posts for scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def normalize_phrases(lines: DataFrame, phrase_col: str = "phrase",
                      line_col: str = "line_no") -> DataFrame:
    """phrase (trimmed, lower-cased), terms and the first line that gives it.

    Lines that are empty after trimming are skipped; case and surrounding
    spaces never make two phrases distinct.
    """
    phrase = F.lower(F.regexp_replace(F.col(phrase_col), r"^\s+|\s+$", ""))
    cleaned = lines.select(phrase.alias("phrase"), F.col(line_col).alias("line_no"))
    distinct = (cleaned.filter(F.col("phrase").isNotNull() & (F.col("phrase") != ""))
                       .groupBy("phrase").agg(F.min("line_no").cast("int").alias("first_line")))
    return distinct.select("phrase", F.split("phrase", r"\s+").alias("terms"), "first_line")


def read_phrase_file(spark: SparkSession, path: str) -> DataFrame:
    """A plain text file, one phrase per line, numbered from 1."""
    # The file is a short, operator-typed list, so numbering its lines in one
    # task is cheap.
    lines = spark.read.text(path).withColumn("_row", F.monotonically_increasing_id())
    numbered = lines.select(F.col("value").alias("phrase"),
                            F.row_number().over(Window.orderBy("_row")).cast("int").alias("line_no"))
    return normalize_phrases(numbered)
