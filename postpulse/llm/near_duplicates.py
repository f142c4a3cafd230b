"""Near-duplicate documents by one-permutation MinHash.

One hash per shingle serves the whole signature: the hash range is cut into
equal bins and a bin keeps its smallest hash.  Empty bins borrow from full ones
along a fixed pseudorandom order (optimal densification).  Bands of bins name
buckets; within a bucket documents are compared with a few hubs only, so the
number of compared pairs grows with the number of documents, never with the
square of a group.  Where that leaves documents of several groups in a bucket, their
rarest shingles name the pairs that can still be linked.  Every link is confirmed on
the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.llm.components import components
from postpulse.llm.tables import keep, read_documents
from postpulse.llm.words import mix, same_share, shingle_set

BANDS = 24
BINS_PER_BAND = 5
HUBS = 4
PART = 256                  # holders of a common shingle that one key of a join takes
MIN_PERCENT = 85

_BINS = BANDS * BINS_PER_BAND
_BIN_STARTS = np.array([(j << 64) // _BINS for j in range(_BINS)], dtype=np.uint64)
_BORROW_ORDER = np.random.Generator(np.random.PCG64(3)).integers(0, _BINS, (4096, _BINS))


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """The bucket names of a non-empty sorted shingle set, one per band."""
    first = np.searchsorted(shingles, _BIN_STARTS)
    full = np.diff(first, append=len(shingles)) > 0
    values = shingles[np.minimum(first, len(shingles) - 1)]
    empty, turn = np.flatnonzero(~full), 0
    while len(empty):
        lender = _BORROW_ORDER[turn % len(_BORROW_ORDER)][empty]
        found = full[lender]
        values[empty[found]] = values[lender[found]]
        empty, turn = empty[~found], turn + 1
    keys = np.arange(BANDS, dtype=np.uint64)
    for column in values.reshape(BANDS, BINS_PER_BAND).T:
        keys = mix(keys + column)
    return keys


def _sketches(min_percent: int):
    # Sets this small can only be linked when equal, which set_id finds.
    only_equal = next(n for n in range(1, 101) if 100 * n >= min_percent * (n + 1)) \
        if min_percent < 100 else 1 << 62

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, bands = [], [], []
            for text in batch["text"].to_pylist():
                shingles = shingle_set(text)
                sizes.append(len(shingles))
                ids.append(xxhash.xxh3_128_digest(shingles.tobytes()) if len(shingles) else None)
                bands.append(band_keys(shingles).view(np.int64)
                             if len(shingles) >= only_equal else None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(ids, pa.binary()),
                 pa.array(bands, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "set_id", "bands"])
    return run


def _confirm(min_percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles = lru_cache(maxsize=64)(shingle_set)  # hubs recur in neighbouring rows
        for batch in batches:
            linked = []
            for text, hub_text in zip(batch["text"].to_pylist(), batch["hub_text"].to_pylist(),
                                      strict=True):
                both, either = same_share(shingle_set(text), shingles(hub_text))
                linked.append(100 * both >= min_percent * either)
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))
    return run


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(text).view(np.int64) for text in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["star"], pa.array(sets, pa.list_(pa.int64()))], names=["doc_id", "star", "set"])


def _buckets(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Members (``key, doc_id``) of all buckets with several documents, and the ``hubs`` of each."""
    rows = sketches.where("bands is not null").select(F.explode("bands").alias("key"), "doc_id")
    met = rows.groupBy("key").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most"))
    members = keep(rows.join(keep(met.where("least < most").select("key"), "buckets"), "key"),
                   "bucket_members")
    turns = [F.min(F.struct(F.xxhash64(F.lit(i), "key", "doc_id").alias("turn"), "doc_id"))["doc_id"]
             for i in range(1, HUBS)]
    return members, keep(members.groupBy("key").agg(F.array_distinct(
        F.array(F.min("doc_id"), *turns)).alias("hubs")), "hubs")


def _ordered(one: str, other: str) -> list[Column]:
    return [F.least(one, other).alias("b"), F.greatest(one, other).alias("a")]


def _hub_pairs(members: DataFrame, hubs: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of a document and a hub of one of its buckets."""
    pairs = members.join(hubs, "key").select("doc_id", F.explode("hubs").alias("hub"))
    return pairs.where("doc_id <> hub").select(_ordered("doc_id", "hub")).distinct()


def _undecided(members: DataFrame, hubs: DataFrame, stars: DataFrame) -> DataFrame:
    """Documents whose bucket holds others, of another star, that they weren't compared with."""
    rest = members.join(hubs, "key").where(~F.array_contains("hubs", F.col("doc_id"))).join(
        stars, "doc_id", "left").select("key", "doc_id", F.coalesce("star", "doc_id").alias("star"))
    mixed = rest.groupBy("key").agg(F.min("star").alias("least"), F.max("star").alias("most")).where("least < most")
    return rest.join(mixed, "key", "left_semi").select("doc_id", "star").distinct()


def _rare_pairs(texts: DataFrame, min_percent: int) -> DataFrame:
    """All pairs ``a, b`` of different stars that can share ``min_percent``, by their rarest shingles.

    Order all shingles from rare to common.  Behind the first one that two sets share they can share
    no more than what is left of either, so it must stand early in both.  Takes ``doc_id, star, text``.
    """
    sets = keep(texts.select("doc_id", "star", "text").mapInArrow(
        _shingles, "doc_id long, star long, set array<long>").select(
        "doc_id", "star", F.size("set").cast("long").alias("size"), F.explode("set").alias("shingle")), "open_sets")
    holders = sets.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    own = Window.partitionBy("doc_id")
    # Shingles that no other set holds are the rarest; they only move the others back.
    left = F.count(F.lit(1)).over(own) - F.row_number().over(own.orderBy("holders", "shingle")) + 1
    early = keep(sets.join(holders, "shingle").withColumn("left", left).where(
        F.lit(100) * F.col("left") >= F.lit(min_percent) * F.col("size")).drop("holders"), "rare_shingles")
    # A pair of two stars has a document outside the shingle's largest star, so only those look for others.
    largest = early.groupBy("shingle", "star").agg(F.count(F.lit(1)).alias("n")).groupBy("shingle").agg(
        F.max(F.struct("n", "star"))["star"].alias("largest"), F.count(F.lit(1)).alias("stars"),
        F.sum("n").alias("n")).where("stars > 1")
    # The holders of a common shingle are dealt into parts; every two parts meet under a key of their own.
    parts = F.ceil(F.col("n") / PART)
    every = F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))
    holding = early.join(largest, "shingle").withColumn("part", F.pmod(F.xxhash64("doc_id"), parts))
    asking = holding.where("star <> largest").select(
        "shingle", F.col("part").alias("own_part"), every.alias("part"),
        *[F.col(c).alias(f"own_{c}") for c in ("doc_id", "star", "size", "left")])
    asked = holding.select("shingle", "part", every.alias("own_part"), "doc_id", "star", "size", "left")
    enough = (100 + min_percent) * F.least("left", "own_left") >= min_percent * (F.col("size") + F.col("own_size"))
    return asking.join(asked, ["shingle", "part", "own_part"]).where(
        (F.col("star") != F.col("own_star")) & enough).select(_ordered("doc_id", "own_doc_id")).distinct()


def _links(pairs: DataFrame, texts: DataFrame, min_percent: int) -> DataFrame:
    """The pairs whose full sets share ``min_percent``."""
    pairs = keep(pairs, "pairs")
    needed = keep(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "needed")
    texts = keep(texts.join(needed, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "pair_texts")
    return pairs.join(texts.withColumnRenamed("doc_id", "a"), "a").join(
        texts.select(F.col("doc_id").alias("b"), F.col("text").alias("hub_text")), "b").select(
        "a", "b", "text", "hub_text").mapInArrow(_confirm(min_percent), "a long, b long")


def _linked_groups(classes: DataFrame, texts: DataFrame, min_percent: int) -> DataFrame:
    """``doc_id, component`` of all documents with a link."""
    members, hubs = _buckets(classes)
    stars = keep(components(_links(_hub_pairs(members, hubs), texts, min_percent)).select(
        F.col("node").alias("doc_id"), F.col("component").alias("star")), "stars")
    undecided = keep(_undecided(members, hubs, stars), "undecided")
    if undecided.isEmpty():
        return stars.withColumnRenamed("star", "component")
    open_texts = texts.join(undecided, "doc_id").dropDuplicates(["doc_id"])
    links = _links(_rare_pairs(open_texts, min_percent), texts, min_percent)
    ends = [undecided.select(F.col("doc_id").alias(c), F.col("star").alias(f"{c}_star")) for c in "ab"]
    joined = components(links.join(ends[0], "a").join(ends[1], "b").select(
        F.col("a_star").alias("a"), F.col("b_star").alias("b"))).withColumnRenamed("node", "star")
    alone = joined.join(stars, "star", "left_anti").select(F.col("star").alias("doc_id"), "star")
    return stars.union(alone).join(joined, "star", "left").select(
        "doc_id", F.coalesce("component", "star").alias("component"))


def near_duplicate_groups(docs: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Group documents whose shingle sets share ``min_percent`` of their union.

    Takes ``doc_id, text`` (other columns are ignored) and returns one row per
    input row: ``doc_id, n_shingles, component_id, kept``.  ``component_id`` is
    the smallest id reachable over links, and ``kept`` marks that document.
    Texts without words, null ones included, are linked with nothing.  Rows that
    repeat an id must repeat its text.  A null id gives a null component, kept.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    sketches = keep(texts.mapInArrow(
        _sketches(min_percent),
        "doc_id long, n_shingles long, set_id binary, bands array<long>"), "sketches")
    # Equal sets are one class; its smallest document stands for all of them.
    classes = keep(sketches.where("set_id is not null and doc_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands")), "classes")
    groups = _linked_groups(classes, texts, min_percent)
    labels = keep(classes.select("set_id", "doc_id").join(groups, "doc_id", "left").select(
        "set_id", F.coalesce("component", "doc_id").alias("component")), "labels")
    found = sketches.select("doc_id", "n_shingles", "set_id").join(labels, "set_id", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        component.eqNullSafe(F.col("doc_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Keep the document with the smallest id of each group, all columns as they are."""
    dropped = near_duplicate_groups(docs, min_percent).where("not kept").select("doc_id").distinct()
    return docs.join(keep(dropped, "dropped").hint("shuffle_hash"), "doc_id", "left_anti").select(docs.columns)


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the near copies among all documents."""
    return near_duplicate_groups(read_documents(spark, data_dir))
