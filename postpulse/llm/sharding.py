"""A uniform shuffle of documents into shards of exactly even size.

Documents lie in blocks by a hash of their row.  How many rows each block sends to
each shard is drawn first, from the distribution that a uniform shuffle would give
(multivariate hypergeometric with fixed block and shard sizes).  Rows are then
permuted within their block to pick who goes where, and permuted again within
their shard.  Only counts per block pass through the driver; rows are handled by
built-in Spark expressions.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.llm.tables import keep, number_table, read_documents

SHARDS = 8
ROWS_PER_BLOCK = 250_000
LEAST_BLOCKS = 64


def hypergeometric(rng: np.random.Generator, wanted: int, others: int, draws: int) -> int:
    """How many of ``draws`` items taken without replacement are wanted ones.

    Weights spread from the most likely count by exact ratios until they vanish,
    so any population size works.
    """
    low, high = max(0, draws - others), min(wanted, draws)
    if low == high:
        return low
    total = wanted + others
    peak = min(high, max(low, (draws + 1) * (wanted + 1) // (total + 2)))
    deviation = math.sqrt(draws * (wanted / total) * (others / total)) + 1
    reach = int(12 * deviation) + 40
    up = np.arange(peak, min(high, peak + reach), dtype=float)
    down = np.arange(peak, max(low, peak - reach), -1, dtype=float)
    above = np.cumprod((wanted - up) * (draws - up) / ((up + 1) * (others - draws + up + 1)))
    below = np.cumprod(down * (others - draws + down) / ((wanted - down + 1) * (draws - down + 1)))
    weights = np.concatenate([below[::-1], [1.0], above])
    pick = np.searchsorted(np.cumsum(weights), rng.random() * weights.sum(), side="right")
    return peak - len(below) + int(min(pick, len(weights) - 1))


def transfer_counts(blocks: list[int], shards: int, seed: int) -> list[list[int]]:
    """Rows that each block sends to each shard; shard sizes differ by one at most."""
    rng = np.random.Generator(np.random.PCG64(seed))
    rows = sum(blocks)
    room = [rows // shards + (s < rows % shards) for s in range(shards)]
    counts = []
    for block in blocks:
        sent, left, open_room = [], block, sum(room)
        for space in room:
            open_room -= space
            sent.append(hypergeometric(rng, space, open_room, left))
            left -= sent[-1]
        room = [space - n for space, n in zip(room, sent, strict=True)]
        counts.append(sent)
    return counts


def _turn(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "_row")


def _part(seed: int, parts: int) -> Column:
    return F.pmod(_turn(seed), F.lit(parts)).cast("int")


def shuffle_into_shards(docs: DataFrame, shards: int = SHARDS, seed: int = 17) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0, without gaps in each shard).

    Any assignment with shard sizes at most one apart is equally likely, and so is
    any order within a shard; the same rows always give the same result.  All
    columns move along, so pass only those needed.  The order comes from a hash of all
    columns, so rows without an id or with a repeated one are spread as well; equal
    rows get different slots.  Input columns named ``shard`` or ``slot`` are replaced.
    """
    docs = docs.drop("shard", "slot")
    blocks = max(LEAST_BLOCKS, math.ceil(docs.count() / ROWS_PER_BLOCK))
    rows = docs.select(F.struct("*").alias("_doc"), F.xxhash64(*docs.columns).alias("_row"))
    rows = rows.withColumn("_block", _part(seed, blocks))
    sizes = dict(rows.groupBy("_block").count().collect())
    counts = transfer_counts([sizes.get(b, 0) for b in range(blocks)], shards, seed)
    bounds = [list(np.cumsum(sent).tolist()) for sent in counts]

    in_block = Window.partitionBy("_block").orderBy(_turn(seed + 1), "_row")
    placed = rows.withColumn("_place", F.row_number().over(in_block))
    shard = F.size(F.filter(F.get(number_table(bounds), F.col("_block")), lambda end: end < F.col("_place")))
    # A shard is ordered by random bin, then at random within it: no task sorts a whole shard.
    placed = keep(placed.withColumn("shard", shard).withColumn(
        "_bin", _part(seed + 2, blocks)).drop("_place", "_block"), "shards")
    filled = {(r["shard"], r["_bin"]): r["count"] for r in placed.groupBy("shard", "_bin").count().collect()}
    starts = [np.cumsum([0] + [filled.get((s, b), 0) for b in range(blocks - 1)]).tolist()
              for s in range(shards)]
    in_bin = Window.partitionBy("shard", "_bin").orderBy(_turn(seed + 3), "_row")
    slot = F.get(F.get(number_table(starts), F.col("shard")), F.col("_bin")) + F.row_number().over(in_bin) - 1
    return placed.withColumn("slot", slot).select("_doc.*", "shard", "slot")


def write_shards(docs: DataFrame, path: str, shards: int = SHARDS) -> None:
    """Write the shuffled documents to ``path``, one folder per shard, in slot order."""
    ordered = shuffle_into_shards(docs, shards).repartitionByRange("shard", "slot")
    ordered.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def sharding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle all documents into eight shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    slim = read_documents(spark, data_dir).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shuffle_into_shards(keep(slim, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
