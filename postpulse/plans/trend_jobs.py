"""Trends: the scored crawl by posting day, hashtag and author, and the stream's wording by week.

The breakdowns of the crawl score the cleaned crawl with the saved model once and group the
predictions; the grouped counts combine map-side, so a busy day or a
hashtag on most posts costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import classifiers as clf
from postpulse.operators.cleaning import clean
from postpulse.operators.features import MIN_DOC_FREQ, with_tokens
from postpulse.plans.model_jobs import saved_model_path, saved_vocabulary
from postpulse.plans.post_jobs import posts_to_score
from postpulse.sources.tables import read_table

# A hashtag list is stored as text such as "['jabday', 'booster']"; an item
# holding an apostrophe is written in double quotes instead.
HASHTAG_ITEM_PATTERN = "'([^']*)'|\"([^\"]*)\""


def _scored_crawl(spark: SparkSession, data_dir: str, keep: list[str]) -> DataFrame:
    crawl = read_table(spark, data_dir, "crawl_posts").select("text", *keep)
    model = clf.load_model(saved_model_path(spark, data_dir))
    return clf.score(clean(crawl), model, keep=keep)


def _share(grouped) -> DataFrame:
    return grouped.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_posts"),
        F.count_if(F.col("prediction") == 1.0).cast("bigint").alias("n_positive"),
    ).withColumn("positive_pct", F.try_divide(F.lit(100.0) * F.col("n_positive"), F.col("n_posts")))


def daily_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per posting day (UTC): scored crawl posts, positive ones and their share."""
    scored = _scored_crawl(spark, data_dir, ["date"])
    # Days from the epoch, so the day is UTC whatever the session's time zone.
    day = F.date_from_unix_date(F.floor(F.unix_seconds("date") / 86400).cast("int"))
    return _share(scored.groupBy(day.alias("day")))


def hashtag_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed hashtag (lower-cased): scored crawl posts carrying it and their
    positive share.  A post counts once for each distinct hashtag it lists."""
    scored = _scored_crawl(spark, data_dir, ["hashtags"])
    single = F.regexp_extract_all(F.col("hashtags"), F.lit(HASHTAG_ITEM_PATTERN), 1)
    double = F.regexp_extract_all(F.col("hashtags"), F.lit(HASHTAG_ITEM_PATTERN), 2)
    items = F.filter(F.concat(single, double), lambda t: t != "")
    tags = F.array_distinct(F.transform(items, lambda t: F.lower(t)))
    exploded = scored.select(F.explode(tags).alias("hashtag"), "prediction")
    return _share(exploded.groupBy("hashtag"))


def author_sentiment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per crawl author (display name): scored posts, positive ones and their share.

    One account can write a large part of the crawl; the grouped counts
    combine map-side, so it costs one partial row per task."""
    scored = _scored_crawl(spark, data_dir, ["user_name"])
    return _share(scored.groupBy("user_name"))


def vocabulary_drift_job(spark: SparkSession, data_dir: str, models: str | None = None) -> DataFrame:
    """Per week (from Monday, UTC): the share of the scored stream's tokens that the saved model ignores.

    Tokens are counted per week and term before they meet the vocabulary, so a word that
    most posts hold is one row by then.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds("created_at") / 86400).cast("int"))
    posts = with_tokens(posts_to_score(spark, data_dir, F.trunc(day, "week").alias("week_start")))
    # The null in front of the tokens stands for the post itself.
    marks = F.concat(F.array(F.lit(None).cast("string")), "tokens")
    counts = posts.select("week_start", F.explode(marks).alias("term")).groupBy("week_start", "term").count()
    known = saved_vocabulary(spark, data_dir, models).select("term", "doc_count")
    is_token, count = F.col("term").isNotNull(), F.col("count")

    def total(condition):
        return F.coalesce(F.sum(F.when(condition, count)), F.lit(0))

    weeks = counts.join(known, "term", "left").groupBy("week_start").agg(
        total(~is_token).alias("n_rows"), total(is_token).alias("n_tokens"),
        total(is_token & F.col("doc_count").isNull()).alias("n_unknown"),
        total(F.col("doc_count") < MIN_DOC_FREQ).alias("n_rare"))
    return weeks.withColumn("ignored_pct", F.try_divide(100.0 * (F.col("n_unknown") + F.col("n_rare")), "n_tokens"))
