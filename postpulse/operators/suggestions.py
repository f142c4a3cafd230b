"""Hashtags that the tracked phrases miss."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions.tokens import keyword_tokens
from postpulse.operators.cleaning import clean, with_original
from postpulse.operators.phrase_index import matched_phrases
from postpulse.operators.posts import filter_language, listed_phrases


def suggest_hashtags(posts: DataFrame, phrases: DataFrame) -> DataFrame:
    """Per untracked hashtag of English posts: posts with it, those tracked anyway, and what it would add.

    A post counts once, as first delivered.  Hashtags come from the cleaned text and are
    lower-cased; the match with tracked phrases reads the raw text, as the scoring stream does.
    """
    listed = listed_phrases(phrases)
    first = posts.groupBy("post_id").agg(F.min(F.struct("received_at", "user_name", "lang", "text")).alias("f"))
    kept = clean(with_original(filter_language(first.select("post_id", "f.user_name", "f.lang", "f.text"))))
    tags = F.array_distinct(F.filter(keyword_tokens(F.col("text")), lambda t: F.startswith(t, F.lit("#"))))
    tracked = F.size(matched_phrases(F.col("orig_text"), listed)) > 0
    counts = kept.select("user_name", tags.alias("tags"), "orig_text").where(F.size("tags") > 0).select(
        "user_name", F.explode("tags").alias("hashtag"), tracked.alias("tracked")).groupBy("hashtag").agg(
        F.count("*").alias("n_posts"), F.count_if("tracked").alias("n_tracked"),
        F.count_distinct(F.when(~F.col("tracked"), F.col("user_name"))).alias("n_users"))
    return counts.where(F.size(matched_phrases(F.col("hashtag"), listed)) == 0).select(
        "hashtag", "n_posts", "n_tracked", (F.col("n_posts") - F.col("n_tracked")).alias("n_new"), "n_users")
