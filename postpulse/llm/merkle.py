"""Merkle manifests: prove that a document belongs to a dataset and is unchanged.

Every document is a leaf, the SHA-256 of its columns.  Within a source, leaves in the order
of their ids are hashed together by sixteens, level by level, up to one subroot; subroots in
the order of their sources are joined in the same way into the root of the dataset.  A
document's proof holds the digests beside it on each level: with them, its own digest
leads to the root, and a changed document doesn't.

Proofs come from pointer jumping.  Each node starts with the digests beside it and a pointer
to its parent.  A join of the nodes with themselves then appends to each node what its
ancestor holds and takes over that one's pointer, which doubles the distance: a tree of
billions of leaves takes three or four joins.  Leaves keep to their run of sixteen, and their
proofs are spelled out only where they are checked, so nothing long is ever shuffled per document.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postpulse.llm.tables import keep
from postpulse.session import path_in

FAN = 16
DIGEST = 32                     # bytes
LEVELS = 128                    # a node's number is its first leaf's place times this, plus its level
SOURCE_LEVEL, TOP_LEVEL = 1, 64
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")


def as_hex(digest: Column) -> Column:
    return F.lower(F.hex(digest))


def hashed(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def leaf_digest(*columns: str) -> Column:
    """The digest of a row: per column ``-`` for null, else the byte count, a colon and the value."""
    values = [F.col(name).cast("string") for name in columns]
    return hashed(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in values)))


def without(digests: Column, slot: Column) -> Column:
    """The digests of a run but for the one at ``slot``."""
    return F.concat(F.substr(digests, F.lit(1), slot * DIGEST),
                    F.substr(digests, (slot + 1) * DIGEST + 1, F.lit(FAN * DIGEST)))


def step(digests: Column, slot: Column) -> Column:
    return F.struct(slot.alias("slot"), without(digests, slot).alias("others"))


def fold(digest: Column, path: Column) -> Column:
    """The root to which a digest leads along its path."""
    def up(found: Column, at: Column) -> Column:
        before = F.substr(at["others"], F.lit(1), at["slot"] * DIGEST)
        after = F.substr(at["others"], at["slot"] * DIGEST + 1, F.lit(FAN * DIGEST))
        return hashed(as_hex(F.concat(before, found, after)))
    return F.aggregate(path, digest, up)


def numbered(rows: DataFrame, *order: str) -> DataFrame:
    """Add ``place``, each row's position in the given order, without sorting all rows in one task."""
    placed = keep(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                      .withColumn("_at", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("_at", 33)
    sizes = placed.groupBy(part.alias("_part")).count()
    starts = sizes.select("_part", (F.sum("count").over(Window.orderBy("_part")) - F.col("count")).alias("_start"))
    # One row per partition of the table above.
    return placed.join(F.broadcast(starts), part == F.col("_part")).withColumn(
        "place", F.col("_start") + F.col("_at").bitwiseAND((1 << 33) - 1)).drop("_at", "_part", "_start")


def join_runs(nodes: DataFrame, level: int) -> DataFrame:
    """Join the nodes of each tree by sixteens.

    ``nodes`` has ``tree``, ``n`` (nodes of the tree), ``place``, ``first`` (place of the first
    leaf), ``id`` and ``digest``.  A run keeps the ids and digests of its members.  A lone leaf
    is its tree's top as it is.
    """
    member = F.struct("place", "first", "id", "digest")
    runs = nodes.groupBy("tree", "n", F.floor(F.col("place") / FAN).alias("place")).agg(
        F.sort_array(F.collect_list(member)).alias("m"))
    digests = F.array_join(F.transform("m", lambda x: as_hex(x["digest"])), "")
    first = F.col("m")[0]["first"]
    return runs.select(
        "tree", (F.col("n") == 1).alias("alone"), F.ceil(F.col("n") / FAN).alias("n"), "place", first.alias("first"),
        (first * LEVELS + level).alias("node"), F.transform("m", lambda x: x["id"]).alias("ids"),
        F.unhex(digests).alias("digests"),
        F.when(F.col("n") == 1, F.col("m")[0]["digest"]).otherwise(hashed(digests)).alias("digest"))


def as_nodes(runs: DataFrame) -> DataFrame:
    return runs.select("tree", "n", "place", "first", F.col("node").alias("id"), "digest")


def climb(nodes: DataFrame, largest: int, level: int) -> tuple[DataFrame, list[DataFrame]]:
    """Join runs until each tree has one node; returns these and the runs of each level.

    ``largest`` is the number of nodes of the largest tree.
    """
    tops, levels = [], []
    while largest > 1:
        tops.append(nodes.where("n = 1"))
        levels.append(keep(join_runs(nodes.where("n > 1"), level + len(levels)), "runs"))
        nodes, largest = as_nodes(levels[-1]), -(-largest // FAN)
    return reduce(DataFrame.unionByName, [*tops, nodes]), levels


def parents(runs: DataFrame, are_subroots: bool) -> DataFrame:
    """Each member of the runs with a pointer to its run, the digests beside it and its subroot, if known."""
    members = runs.select(F.col("node").alias("up"), "digests", F.posexplode("ids").alias("slot", "node"))
    own = F.substr("digests", F.col("slot") * DIGEST + 1, F.lit(DIGEST)) if are_subroots else F.lit(None)
    return members.select("node", "up", F.array(step(F.col("digests"), F.col("slot"))).alias("path"),
                          own.cast("binary").alias("subroot"))


def jump_to_root(hops: DataFrame, root: int, height: int) -> DataFrame:
    """Join nodes with their ancestors until every pointer has reached the root."""
    distance = 1
    while distance < height:
        far, ancestors = hops.where(F.col("up") != root).alias("a"), hops.alias("b")
        jumped = far.join(ancestors, F.col("a.up") == F.col("b.node")).select(
            "a.node", "b.up", F.concat("a.path", "b.path").alias("path"),
            F.coalesce("a.subroot", "b.subroot").alias("subroot"))
        hops = keep(hops.where(F.col("up") == root).union(jumped), "hops")
        distance *= 2
    return hops


@dataclass
class Manifest:
    runs: DataFrame             # node, alone, ids and digests: up to sixteen documents each
    paths: DataFrame            # node, path (slot and digests beside it, level by level), subroot
    root: bytes | None


def write_manifest(docs: DataFrame, path: str, columns: tuple[str, ...] = LEAF_COLUMNS) -> Manifest:
    """Build the manifest of a table and store it in the new folder ``path``.

    ``columns`` are hashed in this order; other columns don't count.  ``doc_id`` and ``source``
    order the leaves, nulls first, and repeated ids by their digests.  An empty table has no root.
    """
    leaves = docs.select("source", F.col("doc_id").cast("long").alias("id"), leaf_digest(*columns).alias("digest"))
    leaves = numbered(leaves, "source", "id", "digest").withColumnRenamed("place", "first").alias("l")
    sources = leaves.groupBy("source").agg(F.min("first").alias("tree"), F.count("*").alias("n")).alias("s")
    sized = leaves.join(sources, F.col("l.source").eqNullSafe(F.col("s.source"))).select(
        "tree", "n", (F.col("first") - F.col("tree")).alias("place"), "first", "id", "digest")
    runs = join_runs(sized, SOURCE_LEVEL)
    runs.write.parquet(path_in(path, "runs"))
    runs = docs.sparkSession.read.schema(runs.schema).parquet(path_in(path, "runs"))

    n_sources, largest = runs.where("place = 0").agg(F.count("*"), F.coalesce(F.max("n"), F.lit(0))).first()
    subroots, levels = climb(as_nodes(runs), largest, SOURCE_LEVEL + 1)
    ordered = numbered(subroots.drop("place"), "tree").withColumn("tree", F.lit(-1)).withColumn("n", F.lit(n_sources))
    tops, top_levels = climb(ordered, n_sources, TOP_LEVEL)
    root = tops.first()

    hops = [parents(level, False) for level in levels] + [parents(x, not i) for i, x in enumerate(top_levels)]
    none = docs.sparkSession.createDataFrame([], "node long, up long, path array<struct<slot: int, others: binary>>, "
                                                 "subroot binary")
    hops = keep(reduce(DataFrame.union, hops, none), "hops")
    paths = jump_to_root(hops, root.id if root else 0, len(levels) + len(top_levels))
    paths.drop("up").write.parquet(path_in(path, "paths"))
    docs.sparkSession.createDataFrame([(root and bytes(root.digest),)], "root binary").write.parquet(
        path_in(path, "root"))
    return read_manifest(docs.sparkSession, path)


def read_manifest(spark: SparkSession, path: str) -> Manifest:
    """The manifest that an earlier run stored."""
    root = spark.read.parquet(path_in(path, "root")).first().root
    return Manifest(spark.read.parquet(path_in(path, "runs")), spark.read.parquet(path_in(path, "paths")),
                    root and bytes(root))


def verify_documents(docs: DataFrame, manifest: Manifest, columns: tuple[str, ...] = LEAF_COLUMNS) -> DataFrame:
    """Check today's documents against a manifest; one row for each document that it lists.

    ``leaf``, ``subroot``, ``root`` and ``proof_sha256`` (a digest of the proof) come from the
    manifest.  ``folded_root`` is where the document's present content leads along the proof, and
    ``verified`` tells whether that is the root.  A document that is missing now, or has no id to
    find it by, leads nowhere and is not verified.  If ids repeat, all rows of an id are compared
    with the one of the smallest digest.  Documents added since are in no row; they change the
    root of a new manifest.
    """
    now = docs.select(F.col("doc_id").cast("long").alias("id"), leaf_digest(*columns).alias("digest"))
    now = now.where("id is not null").groupBy("id").agg(F.min("digest").alias("digest"))
    places = manifest.runs.select("node", F.posexplode("ids").alias("slot", "id"))
    found = places.join(now, "id").groupBy("node").agg(
        F.map_from_entries(F.collect_list(F.struct("slot", "digest"))).alias("now"))
    runs = manifest.runs.select("node", "alone", "ids", "digests").join(manifest.paths, "node", "left").join(
        found, "node", "left")
    rows = runs.select("*", F.posexplode("ids").alias("slot", "doc_id"))
    above = F.coalesce("path", F.array().cast("array<struct<slot: int, others: binary>>"))
    own = F.array(step(F.col("digests"), F.col("slot")))
    leaf = F.substr("digests", F.col("slot") * DIGEST + 1, F.lit(DIGEST))
    rows = rows.select("doc_id", leaf.alias("leaf"), F.coalesce("subroot", F.lit(manifest.root)).alias("subroot"),
                       F.when(F.col("alone"), above).otherwise(F.concat(own, above)).alias("path"),
                       F.try_element_at("now", "slot").alias("now"))
    root = F.lit(manifest.root)
    proof = F.array_join(F.transform("path", lambda at: as_hex(at["others"])), "")
    rows = rows.select("doc_id", as_hex(F.col("leaf")).alias("leaf"), as_hex(F.col("subroot")).alias("subroot"),
                       as_hex(root).alias("root"), F.sha2(proof, 256).alias("proof_sha256"),
                       as_hex(fold(F.col("now"), F.col("path"))).alias("folded_root"))
    return rows.withColumn("verified", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)))
