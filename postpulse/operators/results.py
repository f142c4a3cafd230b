"""The result store: parse stored documents, check them, count and list them.

A stored document is a JSON object ``{"tweet": text, "sentiment": "0.0"|"1.0"}``;
newer ones also carry ``post_id`` and ``geo_location``.  Bodies are parsed
once into Spark's VARIANT type, which keeps JSON types, so the string
``"1.0"`` and the number ``1.0`` stay different and a missing key differs
from a JSON null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postpulse.functions.text import clean_text, is_kept

POSITIVE = "1.0"
NEGATIVE = "0.0"
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _field_type(v: Column, name: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, f"$.{name}", "variant"))


def _typed_fields(v: Column) -> Column:
    """The fields of a parsed body that the checks and reports read."""
    tweet_type = _field_type(v, "tweet")
    sentiment_type = _field_type(v, "sentiment")
    return F.struct(
        F.coalesce(F.startswith(F.schema_of_variant(v), F.lit("OBJECT")), F.lit(False)).alias("is_object"),
        tweet_type.alias("tweet_type"),
        sentiment_type.alias("sentiment_type"),
        F.when(tweet_type == "STRING", F.variant_get(v, "$.tweet", "string")).alias("tweet"),
        F.when(_field_type(v, "title") == "STRING", F.variant_get(v, "$.title", "string")).alias("title"),
        F.try_variant_get(v, "$.sentiment", "string").alias("sentiment_text"),
        F.when(sentiment_type == "STRING", F.variant_get(v, "$.sentiment", "string")).alias("sentiment"),
        F.when(_field_type(v, "post_id").isin(*INTEGER_TYPES),
               F.try_variant_get(v, "$.post_id", "bigint")).alias("doc_post_id"),
        F.when(_field_type(v, "geo_location") == "STRING",
               F.variant_get(v, "$.geo_location", "string")).alias("doc_geo"),
    )


def parse_documents(df: DataFrame, body_col: str = "body") -> DataFrame:
    """Add typed fields of each body: ``is_object``, ``tweet``, ``title``, ``sentiment``,
    their JSON types, an integer ``doc_post_id`` and a string ``doc_geo``.

    Each body is parsed once: the parse is bound as a lambda variable and the
    fields come out of a one-element explode, so a later filter on them cannot
    be pushed below it and parse the body again.
    """
    fields = F.transform(F.array(F.try_parse_json(F.col(body_col))), _typed_fields)
    return df.select("*", F.explode(fields).alias("_doc")).select(*df.columns, "_doc.*")


def invalid_reason() -> Column:
    """The first reason a parsed document is unusable, or null when valid."""
    return (
        F.when(~F.col("is_object"), F.lit("bad_json"))
        .when(F.col("tweet").isNull(), F.lit("missing_tweet"))
        .when(F.col("sentiment_type").isNull() | (F.col("sentiment_type") == "VOID"),
              F.lit("missing_sentiment"))
        .when(F.col("sentiment").isNull() | ~F.col("sentiment").isin(POSITIVE, NEGATIVE),
              F.lit("bad_sentiment"))
    )


def with_reason(docs: DataFrame) -> DataFrame:
    return parse_documents(docs).withColumn("reason", invalid_reason())


def valid_results(docs: DataFrame) -> DataFrame:
    """Valid documents: doc_id, inserted_at, text, sentiment, post_id, geo_location."""
    parsed = with_reason(docs)
    return parsed.filter(F.col("reason").isNull()).select(
        "doc_id", "inserted_at", F.col("tweet").alias("text"), "sentiment",
        F.col("doc_post_id").alias("post_id"), F.col("doc_geo").alias("geo_location"))


def quarantine(docs: DataFrame) -> DataFrame:
    """doc_id and reason of every document the dashboard cannot use."""
    return with_reason(docs).filter(F.col("reason").isNotNull()).select("doc_id", "reason")


def _with_scorable_text(docs: DataFrame) -> DataFrame:
    """Documents with their original text (``tweet``, else the misnamed ``title``), the
    cleaned ``text`` and the ``reason`` why they cannot be scored, or null."""
    parsed = parse_documents(docs.select("doc_id", "inserted_at", "body"))
    found = parsed.withColumn("orig_text", F.coalesce("tweet", "title"))
    # Cleaned in a one-element explode, so that a filter on the result does not clean again.
    cleaned = found.select("*", F.explode(F.array(clean_text(F.col("orig_text")))).alias("text"))
    return cleaned.withColumn("reason", F.when(~F.col("is_object"), "bad_json")
                              .when(F.col("orig_text").isNull(), "missing_text")
                              .when(~is_kept(F.col("text")), "no_words"))


def scorable_results(docs: DataFrame) -> DataFrame:
    """Every document that has a text to score, whatever its sentiment was."""
    return _with_scorable_text(docs).where("reason is null").select(
        "doc_id", "inserted_at", "orig_text", "text", F.col("sentiment").alias("old_sentiment"),
        F.col("doc_post_id").alias("post_id"), F.col("doc_geo").alias("geo_location"))


def quarantine_unscorable(docs: DataFrame) -> DataFrame:
    """The documents that :func:`scorable_results` leaves out, with the reason."""
    return _with_scorable_text(docs).where("reason is not null").select("doc_id", "inserted_at", "body", "reason")


def to_documents(scored: DataFrame) -> DataFrame:
    """Scored results as stored documents, beside the sentiment they had before."""
    body = F.struct(F.col("orig_text").alias("tweet"), F.col("prediction").cast("string").alias("sentiment"),
                    "post_id", "geo_location")
    return scored.select("doc_id", "inserted_at", F.to_json(body).alias("body"), "old_sentiment")


def sentiment_tally(valid: DataFrame) -> DataFrame:
    """Exactly two rows, positive and negative, with zero for an empty class."""
    counts = valid.agg(
        F.count_if(F.col("sentiment") == POSITIVE).cast("bigint").alias("positive"),
        F.count_if(F.col("sentiment") == NEGATIVE).cast("bigint").alias("negative"),
    )
    return counts.unpivot([], ["positive", "negative"], "polarity", "n")


def split_by_polarity(docs: DataFrame) -> DataFrame:
    """Usable documents (string tweet, numeric sentiment) as positive or negative.

    A sentiment that reads as a number equal to 1 is positive; any other
    number is negative.  Bad JSON and missing, null or non-numeric sentiments
    are in neither set.
    """
    parsed = parse_documents(docs)
    number = F.col("sentiment_text").try_cast("double")
    usable = F.col("is_object") & F.col("tweet").isNotNull() & number.isNotNull()
    return parsed.filter(usable).select(
        "doc_id", F.col("tweet").alias("text"),
        F.when(number == 1.0, F.lit("positive")).otherwise(F.lit("negative")).alias("polarity"))


def read_strict(docs: DataFrame) -> DataFrame:
    """text and sentiment of every document; raises if one is unreadable.

    A document is readable when both ``tweet`` and ``sentiment`` are non-null
    strings.  The store is searched for an unreadable one first, so a caller that only
    counts or previews rows cannot miss it.
    """
    parsed = parse_documents(docs)
    readable = F.coalesce(F.col("is_object") & F.col("tweet").isNotNull() & F.col("sentiment").isNotNull(),
                          F.lit(False))
    if bad := parsed.where(~readable).select("doc_id").first():
        raise ValueError(f"unreadable result document {bad.doc_id}: tweet and sentiment must both be strings")
    return parsed.select(F.col("tweet").alias("text"), "sentiment")


def list_results(valid: DataFrame, limit: int = 10000) -> DataFrame:
    """At most ``limit`` stored results, in no particular order."""
    return valid.select("text", "sentiment").limit(limit)


def latest_results(valid: DataFrame, limit: int = 10000) -> DataFrame:
    """The ``limit`` most recent valid results, newest first (ties by doc_id)."""
    return (valid.orderBy(F.col("inserted_at").desc(), F.col("doc_id").desc())
                 .select("doc_id", "inserted_at", "text", "sentiment").limit(limit))


def recent_cutoff(docs: DataFrame, at_least: int, unit: str = "hour"):
    """The start of the latest ``unit`` from which on at least ``at_least``
    documents were stored, or None when the whole store has fewer.

    Reads only ``inserted_at`` and groups it by ``unit``: one row per hour of
    history, however large the store.
    """
    slots = docs.groupBy(F.date_trunc(unit, "inserted_at").alias("slot")).agg(
        F.count(F.lit(1)).alias("n"))
    newest_first = Window.orderBy(F.col("slot").desc()).rowsBetween(Window.unboundedPreceding, 0)
    row = (slots.withColumn("cum", F.sum("n").over(newest_first))
                .filter(F.col("cum") >= at_least).agg(F.max("slot").alias("cut")).first())
    return row.cut


def _recent_valid(docs: DataFrame, limit: int) -> DataFrame:
    """Valid documents of the newest hours holding at least ``limit`` valid ones
    (all valid documents when the store has fewer)."""
    need = limit
    while True:
        cut = recent_cutoff(docs, need)
        recent = docs if cut is None else docs.filter(F.col("inserted_at") >= F.lit(cut))
        valid = valid_results(recent)
        if cut is None or valid.count() >= limit:
            return valid
        need *= 4


def latest_valid_results(docs: DataFrame, limit: int = 10000) -> DataFrame:
    """The ``limit`` newest valid results, parsing only the recent end of the store.

    A global top-k would bring ``limit`` rows from every task into one.  The
    store is first cut to the newest hours that hold enough documents (the
    filter on ``inserted_at`` reaches the Parquet scan); if fewer than
    ``limit`` of them are valid the cut is widened, so the answer is exact.
    """
    return latest_results(_recent_valid(docs, limit), limit)


def list_valid_results(docs: DataFrame, limit: int = 10000) -> DataFrame:
    """At most ``limit`` valid results in no order, taken from the recent end of
    the store, so the limit never gathers rows from every task of a large store."""
    return list_results(_recent_valid(docs, limit), limit)


def sentiment_by_place(valid: DataFrame) -> DataFrame:
    """Positive and negative counts per stored place, null as its own group."""
    return valid.groupBy("geo_location").agg(
        F.count_if(F.col("sentiment") == POSITIVE).cast("bigint").alias("n_positive"),
        F.count_if(F.col("sentiment") == NEGATIVE).cast("bigint").alias("n_negative"))


def positive_share(valid: DataFrame) -> DataFrame:
    """100 * positive / valid, null when there is no valid document."""
    return valid.agg(F.try_divide(F.lit(100.0) * F.count_if(F.col("sentiment") == POSITIVE),
                                  F.count(F.lit(1))).alias("positive_pct"))


def drop_reinserts(docs: DataFrame, within_seconds: int = 60) -> DataFrame:
    """Valid documents that are not retried copies of an earlier one.

    A document is a re-insert when a byte-identical body was stored before it
    (earlier ``inserted_at``, or equal and smaller ``doc_id``) at most
    ``within_seconds`` earlier.  The nearest earlier copy decides, so each
    document only needs its predecessor.

    Rows are grouped by body *and* by time slot of ``within_seconds``, so one
    body repeated millions of times is spread over many tasks instead of
    landing in one.  The predecessor of a slot's first row can only lie in the
    previous slot, whose last time comes from a per-slot aggregate joined on
    the slot number.
    """
    docs = docs.select("doc_id", "inserted_at", "body")
    slot = F.floor(F.unix_micros("inserted_at") / F.lit(within_seconds * 1_000_000)).cast("bigint")
    slotted = docs.withColumn("slot", slot)
    w = Window.partitionBy("body", "slot").orderBy("inserted_at", "doc_id")
    with_prev = slotted.withColumn("prev_at", F.lag("inserted_at").over(w))
    last_in_slot = (slotted.groupBy("body", "slot").agg(F.max("inserted_at").alias("slot_last"))
                           .withColumn("slot", F.col("slot") + 1))
    joined = with_prev.join(last_in_slot, ["body", "slot"], "left")
    prev = F.coalesce(F.col("prev_at"), F.col("slot_last"))
    gap = F.unix_micros("inserted_at") - F.unix_micros(prev)
    kept = joined.filter(prev.isNull() | (gap > within_seconds * 1_000_000))
    valid = valid_results(kept.select("doc_id", "inserted_at", "body"))
    return valid.select("doc_id", "inserted_at", "text", "sentiment")
