"""Stream-post operators: language and keyword filters, flattening, store records.

Keyword matching reads whole tokens of the raw text (``[#@]?[\\p{L}\\p{N}_]+``,
lower-cased).  A bare phrase term matches the token itself and its ``#`` and
``@`` forms; a ``#`` term only the hashtag.  A post matches a phrase when all
of the phrase's terms are present, in any order.  An empty phrase list keeps
every post.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postpulse.operators.phrase_index import matched_phrases

ENGLISH = "en"


def filter_language(df: DataFrame, lang: str = ENGLISH, lang_col: str = "lang") -> DataFrame:
    """Keep rows whose supplied tag equals ``lang`` exactly (no detection)."""
    return df.filter(F.col(lang_col) == F.lit(lang))


def is_language(lang: str = ENGLISH, lang_col: str = "lang") -> Column:
    return F.coalesce(F.col(lang_col) == F.lit(lang), F.lit(False))


def listed_phrases(phrases: DataFrame) -> list[tuple[str, list[str]]]:
    """The tracked phrases and their terms; the list is typed by hand and doesn't grow with the posts."""
    return [(r.phrase, list(r.terms)) for r in phrases.select("phrase", "terms").collect()]


def with_matched_phrases(df: DataFrame, phrases: DataFrame, text_col: str = "text",
                         out_col: str = "matched") -> DataFrame:
    """Add ``out_col``: the phrases the raw text of each row matches."""
    return df.withColumn(out_col, matched_phrases(F.col(text_col), listed_phrases(phrases)))


def filter_keywords(df: DataFrame, phrases: DataFrame, text_col: str = "text") -> DataFrame:
    """Keep rows whose raw text matches at least one tracked phrase."""
    listed = listed_phrases(phrases)
    if not listed:
        return df
    # Matching comes out of a one-element explode so that it runs where the
    # rows are (after any spreading of the scan), not pushed into the scan.
    hit = F.explode(F.array(F.size(matched_phrases(F.col(text_col), listed)) > 0))
    return df.select("*", hit.alias("_hit")).filter(F.col("_hit")).drop("_hit")


def is_tracked(phrases: DataFrame, text_col: str = "text") -> Column:
    """Whether :func:`filter_keywords` keeps a row."""
    listed = listed_phrases(phrases)
    return F.size(matched_phrases(F.col(text_col), listed)) > 0 if listed else F.lit(True)


def place_json(place_col: str = "place") -> Column:
    """The place as a JSON object text, or null when there is no place."""
    return F.when(F.col(place_col).isNotNull(), F.to_json(F.col(place_col)))


def flatten_posts(df: DataFrame) -> DataFrame:
    """post_id, the text unchanged and the place as JSON (null for none)."""
    return df.select("post_id", "text", place_json("place").alias("geo_location"))


def missing_posts(due: DataFrame, stored: DataFrame) -> DataFrame:
    """The first delivery of each post in ``due`` whose ``post_id`` is not in ``stored``.

    Posts are reduced to one row by partial aggregation before the join, so neither many
    redeliveries nor many stored copies of one post end up in one task.
    """
    others = [c for c in due.columns if c not in ("post_id", "received_at")]
    first = due.groupBy("post_id").agg(F.min(F.struct("received_at", *others)).alias("first"))
    known = stored.select("post_id").where("post_id is not null").distinct()
    return first.join(known, "post_id", "left_anti").select("post_id", "first.*")


def to_store_records(scored: DataFrame, id_col: str = "post_id", orig_col: str = "orig_text",
                     geo: Column | None = None) -> DataFrame:
    """The stored form of a scored post: original text, prediction as text."""
    geo = geo if geo is not None else F.lit(None).cast("string")
    return scored.select(
        F.col(id_col).cast("bigint").alias("post_id"),
        F.col(orig_col).alias("text"),
        F.col("prediction").cast("string").alias("sentiment"),
        geo.alias("geo_location"),
    )


def phrase_counts(df: DataFrame, phrases: DataFrame, text_col: str = "text",
                  positive: Column | None = None) -> DataFrame:
    """Per phrase: matching rows, distinct posts and (optionally) positive rows.

    Every phrase gets a row, matched or not.  A post counts for every phrase it
    matches.  The grouped aggregate combines map-side, so a phrase that most
    posts match costs one partial row per task.
    """
    matched = with_matched_phrases(df, phrases, text_col)
    cols = [F.explode("matched").alias("phrase"), F.col("post_id")]
    if positive is not None:
        cols.append(positive.alias("_pos"))
    hits = matched.select(*cols)
    aggs = [F.count(F.lit(1)).cast("bigint").alias("n_rows"),
            F.count_distinct("post_id").cast("bigint").alias("n_posts")]
    if positive is not None:
        aggs.append(F.count_if(F.col("_pos")).cast("bigint").alias("n_positive"))
    counts = hits.groupBy("phrase").agg(*aggs)
    out = phrases.select("phrase").join(counts, "phrase", "left")
    fill = {"n_rows": 0, "n_posts": 0}
    if positive is not None:
        fill["n_positive"] = 0
    return out.na.fill(fill)
