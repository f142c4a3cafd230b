"""Jobs over the post stream's table and the tracked phrases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions import text as tf
from postpulse.operators import posts as ps
from postpulse.operators.cleaning import clean, with_original
from postpulse.operators.audience import author_sketches, rolling_audience
from postpulse.operators.influence import influence, retweet_links
from postpulse.operators.retweets import retweet_spread
from postpulse.operators.suggestions import suggest_hashtags
from postpulse.session import fresh_dir
from postpulse.sources.phrases import normalize_phrases
from postpulse.sources.tables import read_table


def tracked_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize_phrases(read_table(spark, data_dir, "tracked_phrases"))


def read_tracked_phrases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalized phrases, their terms and the first line of each."""
    return tracked_phrases(spark, data_dir)


def filter_language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts whose supplied language tag is exactly "en"."""
    posts = read_table(spark, data_dir, "stream_posts").select("post_id", "received_at", "lang")
    return ps.filter_language(posts)


def filter_keywords_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts of any language whose raw text matches a tracked phrase."""
    posts = read_table(spark, data_dir, "stream_posts").select("post_id", "received_at", "text")
    return ps.filter_keywords(posts, tracked_phrases(spark, data_dir))


def flatten_posts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """post_id, text and the place as JSON, as the stored record needs them."""
    return ps.flatten_posts(read_table(spark, data_dir, "stream_posts"))


def keyword_hit_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per phrase: English rows matching it and their distinct posts."""
    posts = read_table(spark, data_dir, "stream_posts").select("post_id", "lang", "text")
    english = ps.filter_language(posts)
    counts = ps.phrase_counts(english, tracked_phrases(spark, data_dir))
    return counts.select("phrase", "n_rows", "n_posts")


def stream_filter_funnel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows at each filter of the scoring stream, counted in one pass."""
    posts = read_table(spark, data_dir, "stream_posts").select("post_id", "lang", "text")
    posts = ps.with_matched_phrases(posts, tracked_phrases(spark, data_dir))
    english = ps.is_language()
    phrases_empty = tracked_phrases(spark, data_dir).limit(1).count() == 0
    matched = english & (F.lit(phrases_empty) | (F.size("matched") > 0))
    kept = matched & F.col("text").isNotNull() & tf.is_kept(tf.clean_text(F.col("text")))
    return posts.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_raw"),
        F.count_if(english).cast("bigint").alias("n_english"),
        F.count_if(matched).cast("bigint").alias("n_matched"),
        F.count_if(kept).cast("bigint").alias("n_clean"),
    )


def posts_to_score(spark: SparkSession, data_dir: str, *columns: str | Column) -> DataFrame:
    """The deliveries that the scoring stream keeps: ``columns``, ``orig_text`` and cleaned ``text``."""
    posts = read_table(spark, data_dir, "stream_posts").select("lang", "text", *columns)
    kept = ps.filter_keywords(ps.filter_language(posts), tracked_phrases(spark, data_dir))
    return clean(with_original(kept.drop("lang")))


def retweet_spread_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per original post: how many posts and users passed it on, and how far."""
    return retweet_spread(read_table(spark, data_dir, "stream_posts"))


def user_influence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user on a retweet link: retweets received and influence, 1 on average."""
    return influence(retweet_links(read_table(spark, data_dir, "stream_posts")))


def phrase_audience_job(spark: SparkSession, data_dir: str, sketches: str | None = None) -> DataFrame:
    """Per phrase and day, the different authors of the last 30 days.

    The daily sketches stay in the new folder ``sketches`` (by default in the shared one), from
    which ``audience_between`` answers any other period.
    """
    sketches = sketches or fresh_dir(spark, "tables/phrase_authors")
    posts = read_table(spark, data_dir, "stream_posts").select("created_at", "user_name", "lang", "text")
    author_sketches(posts, tracked_phrases(spark, data_dir)).write.parquet(sketches)
    return rolling_audience(spark.read.parquet(sketches))


def suggest_tracked_phrases_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtags that no tracked phrase matches, with the posts and users each would add."""
    return suggest_hashtags(read_table(spark, data_dir, "stream_posts"), tracked_phrases(spark, data_dir))


# DuckDB SQL stating what the jobs above return, over the tables as views by name;
# the tests compare each job with it.

_PHRASE_MATCHES_SQL = r"""
WITH phrases AS (
  SELECT DISTINCT lower(regexp_replace(phrase, '^\s+|\s+$', '', 'g')) AS phrase FROM tracked_phrases),
terms AS (
  SELECT phrase, unnest(string_split_regex(phrase, '\s+')) AS term FROM phrases WHERE phrase <> ''),
forms AS (
  SELECT phrase, term,
         unnest(CASE WHEN term[1] IN ('#', '@') THEN [term] ELSE [term, '#' || term, '@' || term] END) AS form
  FROM terms),
n_terms AS (SELECT phrase, count(DISTINCT term) AS n FROM terms GROUP BY phrase),
posts AS (
  SELECT row_number() OVER () AS rid, *,
         list_distinct(list_transform(regexp_extract_all(text, '[#@]?[\p{L}\p{N}_]+'), lambda t: lower(t))) AS toks
  FROM stream_posts),
post_tokens AS (SELECT rid, unnest(toks) AS tok FROM posts WHERE text IS NOT NULL),
term_hits AS (
  SELECT DISTINCT pt.rid, f.phrase, f.term FROM post_tokens pt JOIN forms f ON pt.tok = f.form),
hits AS (
  SELECT th.rid, th.phrase, count(*) = any_value(n.n) AS ok
  FROM term_hits th JOIN n_terms n USING (phrase) GROUP BY th.rid, th.phrase)
"""

FILTER_LANGUAGE_SQL = r"""
SELECT post_id, received_at, lang FROM stream_posts WHERE lang = 'en'
"""

READ_TRACKED_PHRASES_SQL = r"""
SELECT phrase, string_split_regex(phrase, '\s+') AS terms, CAST(min(line_no) AS INTEGER) AS first_line
FROM (SELECT lower(regexp_replace(phrase, '^\s+|\s+$', '', 'g')) AS phrase, line_no FROM tracked_phrases)
WHERE phrase <> '' GROUP BY phrase
"""

FILTER_KEYWORDS_SQL = _PHRASE_MATCHES_SQL + r"""
SELECT post_id, received_at, text FROM posts
WHERE rid IN (SELECT rid FROM hits WHERE ok)
"""

KEYWORD_HIT_COUNTS_SQL = _PHRASE_MATCHES_SQL + r"""
SELECT ph.phrase, count(x.rid) AS n_rows, count(DISTINCT x.post_id) AS n_posts
FROM (SELECT phrase FROM phrases WHERE phrase <> '') ph
LEFT JOIN (SELECT h.phrase, h.rid, p.post_id FROM hits h JOIN posts p USING (rid)
           WHERE h.ok AND p.lang = 'en') x ON x.phrase = ph.phrase
GROUP BY ph.phrase
"""


LATE_AFTER_SECONDS = 3600


def stream_late_arrivals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per arrival day (UTC): deliveries, those arriving more than an hour after
    the post was written, their share, and the longest delay in hours.

    Sizes the window the de-duplicating stream keeps state for."""
    posts = read_table(spark, data_dir, "stream_posts").select("created_at", "received_at")
    delay = F.unix_micros("received_at") - F.unix_micros("created_at")
    day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    counts = posts.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_deliveries"),
        F.count_if(delay > LATE_AFTER_SECONDS * 1_000_000).cast("bigint").alias("n_late"),
        (F.max(delay) / F.lit(3600 * 1_000_000)).alias("max_delay_hours"))
    return counts.select("day", "n_deliveries", "n_late",
                         F.try_divide(F.lit(100.0) * F.col("n_late"), F.col("n_deliveries")).alias("late_pct"),
                         "max_delay_hours")
