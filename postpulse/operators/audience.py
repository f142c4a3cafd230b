"""How many different people wrote about a phrase, over any period.

Distinct authors can't be added up over days.  Each phrase and day therefore keeps a sketch of its
authors, a few kilobytes however many they are, and sketches of any days merge into the
estimate for the whole period without reading posts again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.operators.posts import filter_language, with_matched_phrases

SKETCH_SIZE = 14                # 2 ** 14 counters: a standard error of 0.8 %
PERIOD_DAYS = 30


def author_sketches(posts: DataFrame, phrases: DataFrame) -> DataFrame:
    """``phrase``, ``day`` (UTC, of writing) and ``authors``, a sketch, of matching English posts.

    Sketches of later deliveries can be appended to those of earlier ones.
    """
    matched = with_matched_phrases(filter_language(posts), phrases)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("created_at") / 86400).cast("int"))
    return matched.select(F.explode("matched").alias("phrase"), day.alias("day"), "user_name").groupBy(
        "phrase", "day").agg(F.hll_sketch_agg("user_name", SKETCH_SIZE).alias("authors"))


def _estimate():
    return F.hll_sketch_estimate(F.hll_union_agg("authors")).alias("n_authors")


def rolling_audience(sketches: DataFrame, days: int = PERIOD_DAYS) -> DataFrame:
    """Per phrase and day with posts: authors on that day or the ``days - 1`` before it."""
    until = F.explode(F.sequence(F.lit(0), F.lit(days - 1)))
    reached = sketches.select("phrase", "authors", "day", until.alias("later")).select(
        "phrase", "authors", F.date_add("day", F.col("later")).alias("day"))
    written = sketches.select("phrase", "day").distinct()
    return reached.join(written, ["phrase", "day"], "left_semi").groupBy("phrase", "day").agg(_estimate())


def audience_between(sketches: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Authors per phrase from ``first`` to ``last``, both included."""
    return sketches.where(F.col("day").between(F.lit(first), F.lit(last))).groupBy("phrase").agg(_estimate())
