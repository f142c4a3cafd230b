"""Who steers the discussion: influence passed from retweeters to those they retweet."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.session import shared_dir

DAMPING = 0.85
PRECISION = 1e-5                # largest relative change at which passes stop
PASSES_AT_ONCE = 5


def retweet_links(posts: DataFrame) -> DataFrame:
    """``source``, ``target`` and ``n``: how often one user passed on posts of another.

    A post counts once, as first delivered; users who retweet themselves don't count.
    """
    first = posts.groupBy("post_id").agg(F.min(F.struct("received_at", "user_name", "retweet_of")).alias("f"))
    first = first.select("post_id", "f.user_name", "f.retweet_of")
    authors = first.select(F.col("post_id").alias("retweet_of"), F.col("user_name").alias("target"))
    links = first.where("retweet_of is not null").join(authors, "retweet_of")
    return links.where("user_name <> target").groupBy(F.col("user_name").alias("source"), "target").agg(
        F.count("*").alias("n"))


def influence(links: DataFrame) -> DataFrame:
    """``user_name``, ``n_retweets`` and ``influence`` of every user on a link.

    Everyone starts with the same influence and passes 85 % of their own on, split over those they
    retweet by the number of links.  What users without links of their own would pass on goes to
    everyone alike, which scales all values by one factor: it is left out of the passes, and the
    result is scaled to an average of 1 at the end.
    """
    shared_dir(links.sparkSession)  # names the checkpoint folder
    total = links.groupBy("source").agg(F.sum("n").alias("total"))
    shares = links.join(total, "source").select(
        "source", "target", (DAMPING * F.col("n") / F.col("total")).alias("share")).checkpoint()
    users = links.select(F.col("source").alias("user_name"), F.lit(0).alias("n")).union(
        links.select("target", "n")).groupBy("user_name").agg(F.sum("n").alias("n_retweets")).checkpoint()

    def one_pass(found: DataFrame, _: int) -> DataFrame:
        given = found.select(F.col("user_name").alias("source"), "value").join(shares, "source").groupBy(
            F.col("target").alias("user_name")).agg(F.sum(F.col("value") * F.col("share")).alias("given"))
        return found.select("user_name", F.col("value").alias("before")).join(given, "user_name", "left").select(
            "user_name", "before", (1 + F.coalesce("given", F.lit(0.0))).alias("value"))

    found = users.select("user_name", F.lit(1.0).alias("value"))
    change = 1.0
    while change > PRECISION:
        found = reduce(one_pass, range(PASSES_AT_ONCE), found).checkpoint()
        change = found.agg(F.max(F.abs(F.col("value") - F.col("before")) / F.col("value"))).first()[0] or 0.0
    mean = found.agg(F.avg("value")).first()[0]
    return users.join(found, "user_name").select(
        "user_name", "n_retweets", (F.col("value") / F.lit(mean)).alias("influence"))
