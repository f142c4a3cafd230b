"""Trace retweets back to the posts they spread."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.session import shared_dir


def retweets_of_known_posts(posts: DataFrame) -> DataFrame:
    """Each post once, as first delivered, if it retweets another post of the table."""
    first = posts.groupBy("post_id").agg(
        F.min(F.struct("received_at", "user_name", "created_at", "retweet_of")).alias("first"))
    known = posts.select(F.col("post_id").alias("retweet_of")).distinct()
    return first.select("post_id", "first.*").join(known, "retweet_of", "left_semi")


def trace_originals(retweets: DataFrame) -> DataFrame:
    """Add ``original`` and ``steps`` to ``retweets``; those that run in a circle are left out.

    Every pass lets a retweet point to where its target points, which doubles the
    distance covered: a chain of a thousand retweets takes ten passes.  A pass that
    brings no further retweet to its original has only circles left.
    """
    shared_dir(retweets.sparkSession)  # names the checkpoint folder
    links = retweets.select("*", F.col("retweet_of").alias("original"), F.lit(1).cast("bigint").alias("steps"))
    links, n_open = links.checkpoint(), None
    while True:
        onward = links.select(F.col("post_id").alias("original"), F.col("original").alias("next"),
                              F.col("steps").alias("more"))
        links = links.drop("is_open").join(onward, "original", "left").select(
            *retweets.columns, F.coalesce("next", "original").alias("original"),
            (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"),
            F.col("next").isNotNull().alias("is_open")).checkpoint()
        before, n_open = n_open, links.where("is_open").count()
        if n_open in (0, before):
            return links.where("not is_open").drop("is_open")


def retweet_spread(posts: DataFrame) -> DataFrame:
    """Per original with retweets: how many posts lead to it, by how many users, in at
    most how many steps, and when the last of them was written."""
    traced = trace_originals(retweets_of_known_posts(posts))
    return traced.groupBy(F.col("original").alias("post_id")).agg(
        F.count(F.lit(1)).alias("n_retweets"), F.count_distinct("user_name").alias("n_users"),
        F.max("steps").cast("int").alias("depth"), F.max("created_at").alias("last_retweet_at"))
