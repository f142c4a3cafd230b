"""Mixing the sources of a corpus to target weights.

The words of each source are laid end to end and packed into blocks of fixed
length.  An output shard has a fixed number of slots; how many each source gets is
drawn from a multinomial over what the sources still owe, so every source ends at
its target exactly.  The n-th slot of a source takes the block that a pseudorandom
permutation of its block numbers gives for n, and slots and blocks are joined on
that number.  Every pass over a source uses all its blocks before any repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.llm.tables import keep, number_table, read_documents, unused_name, word_count
from postpulse.llm.words import mix, word_spans

WEIGHTS = (3, 1, 2)
SIZE_PERCENT = 150
MAX_REPEATS = 2
BLOCK_WORDS = 256           # at most; a small source has 100 blocks or more, as far as it has words
LEAST_BLOCKS = 100
SHARDS = 64
CHUNKS = 1024               # parts in which the words of one source are counted


def source_targets(sizes: dict[str | None, int], weights: tuple[int, ...] = WEIGHTS,
                   size_percent: int = SIZE_PERCENT) -> dict[str | None, float]:
    """Words each source should give, by repeating weights in code point order, null last.

    No source gives more than twice what it holds; its excess goes to the others
    by weight.
    """
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = dict(zip(names, cycle(weights), strict=False))
    left, targets = sum(sizes.values()) * size_percent / 100, {}
    while weight:
        share = left / sum(weight.values())
        full = [name for name in weight if share * weight[name] > MAX_REPEATS * sizes[name]]
        if not full:
            return targets | {name: share * w for name, w in weight.items()}
        for name in full:
            targets[name] = float(MAX_REPEATS * sizes[name])
            left -= targets[name]
            del weight[name]
    return targets


def slot_counts(owed: list[int], shards: int, seed: int) -> list[list[int]]:
    """Slots of each source in each output shard, all shards of even size."""
    rng, owed, counts = np.random.Generator(np.random.PCG64(seed)), np.array(owed), []
    slots = int(owed.sum())
    for shard in range(shards):
        given = np.zeros_like(owed)
        room = slots * (shard + 1) // shards - slots * shard // shards
        while room:
            drawn = np.minimum(rng.multinomial(room, owed / owed.sum()), owed)
            given, owed, room = given + drawn, owed - drawn, room - int(drawn.sum())
        counts.append(given.tolist())
    return counts


def permuted(numbers: np.ndarray, sizes: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Where a permutation of ``range(size)``, named by its key, sends each number.

    A four-round Feistel network over the next power of four, applied again while
    a result lies outside the range.
    """
    half = ((np.ceil(np.log2(np.maximum(sizes, 2))).astype(np.int64) + 1) // 2).astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    values, todo = numbers.astype(np.uint64), np.arange(len(numbers))
    while len(todo):
        left, right = values[todo] >> half[todo], values[todo] & mask[todo]
        for turn in range(4):
            noise = mix(right + mix(keys[todo].astype(np.uint64) * np.uint64(4) + np.uint64(turn + 1)))
            left, right = right, left ^ (noise & mask[todo])
        values[todo] = (left << half[todo]) | right
        todo = todo[values[todo] >= sizes[todo].astype(np.uint64)]
    return values.astype(np.int64)


def _blocks_of_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        source, number, blocks = (batch[n].to_numpy(zero_copy_only=False)
                                  for n in ("source_no", "number", "blocks"))
        around = number // np.maximum(blocks, 1)
        block = permuted(number % np.maximum(blocks, 1), blocks, source * MAX_REPEATS + around)
        yield pa.RecordBatch.from_arrays([batch["shard"], batch["source_no"], pa.array(block)],
                                         names=["shard", "source_no", "block"])


def _slots(spark: SparkSession, blocks: list[int], owed: list[int], shards: int,
           seed: int) -> DataFrame:
    """``shard, source_no, block`` for every slot of the mix."""
    counts = slot_counts(owed, shards, seed)
    ends = [list(accumulate(row)) for row in counts]
    given = np.cumsum([[0] * len(owed), *counts], axis=0)
    # The number of a slot within its source, less its place in the shard.
    shift = [[int(given[j][s]) - (ends[j][s] - counts[j][s]) for s in range(len(owed))]
             for j in range(shards)]
    slots = sum(owed)
    first = number_table([[slots * j // shards for j in range(shards + 1)]])[0]
    shard = (F.size(F.filter(first, lambda start: start <= F.col("id"))) - 1).alias("shard")
    place = F.col("id") - F.get(first, F.col("shard"))
    source = F.size(F.filter(F.get(number_table(ends), F.col("shard")), lambda end: end <= F.col("place")))
    return spark.range(slots).select("id", shard).select("shard", place.alias("place")).select(
        "shard", "place", source.alias("source_no")).select(
        "shard", F.col("source_no").cast("long").alias("source_no"),
        (F.col("place") + F.get(F.get(number_table(shift), F.col("shard")), F.col("source_no"))).alias("number"),
        F.get(number_table([blocks])[0], F.col("source_no")).alias("blocks")).mapInArrow(
        _blocks_of_slots, "shard int, source_no long, block long")


def plan_mix(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, size_percent: int = SIZE_PERCENT,
             block_words: int = BLOCK_WORDS, shards: int = SHARDS, seed: int = 23,
             ) -> tuple[DataFrame, DataFrame]:
    """Decide which words the mix takes.

    ``sizes`` holds ``doc_id, source, size`` with one row per document.  Returns the
    documents with ``source_size, target`` (of their source) and ``taken`` added,
    and the taken pieces: ``doc_id, first`` (word), ``words, shard``, one row per use.
    The list of sources, each with one weight, passes through the driver.
    """
    spark = sizes.sparkSession
    held = {r["source"]: r["size"] for r in sizes.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = source_targets(held, weights, size_percent)
    names = list(targets)
    lengths = [max(1, min(block_words, held[n] // LEAST_BLOCKS)) for n in names]
    blocks = [-(-held[n] // length) for n, length in zip(names, lengths, strict=True)]
    owed = [min(MAX_REPEATS * b, round(targets[n] * b / max(1, held[n])))
            for n, b in zip(names, blocks, strict=True)]
    about = spark.createDataFrame(
        [(n, i, held[n], float(targets[n]), lengths[i]) for i, n in enumerate(names)],
        "source string, source_no long, source_size long, target double, length long")

    docs = sizes.join(F.broadcast(about.withColumnRenamed("source", "of")),
                      F.col("source").eqNullSafe(F.col("of"))).drop("of").withColumn(
        "chunk", F.pmod(F.xxhash64("doc_id"), F.lit(CHUNKS)))
    chunks = docs.groupBy("source_no", "chunk").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source_no").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = keep(chunks.select("source_no", "chunk", F.coalesce(
        F.sum("words").over(before), F.lit(0)).alias("before")), "chunks")
    running = Window.partitionBy("source_no", "chunk").orderBy("doc_id").rowsBetween(
        Window.unboundedPreceding, 0)
    start = F.col("before") + F.sum("size").over(running) - F.col("size")
    docs = keep(docs.join(chunks, ["source_no", "chunk"]).withColumn("start", start), "placed")

    end, block, length = F.col("start") + F.col("size"), F.col("block"), F.col("length")
    pieces = docs.where("size > 0").select(
        "doc_id", "source_no", "start", "size", "length",
        F.explode(F.sequence(F.floor(F.col("start") / length), F.floor((end - 1) / length))).alias("block")
    ).select("doc_id", "source_no", "block",
             (F.greatest("start", block * length) - F.col("start")).alias("first"),
             (F.least(end, (block + 1) * length) - F.greatest("start", block * length)).alias("words"))
    taken = keep(pieces.join(_slots(spark, blocks, owed, shards, seed), ["source_no", "block"])
                 .select("doc_id", "first", "words", "shard"), "taken")
    per_doc = taken.groupBy("doc_id").agg(F.sum("words").alias("taken"))
    documents = docs.join(per_doc, "doc_id", "left").select(
        "doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
    return documents, taken


def document_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size`` in words, one row per id.

    Rows that repeat an id are one document, that of the largest size; rows without
    an id take no part in a mix.
    """
    sizes = docs.where("doc_id is not null").select("doc_id", F.struct(
        word_count(F.col("text")).alias("size"), "source").alias("d"))
    return keep(sizes.groupBy("doc_id").agg(F.max("d").alias("d")).select("doc_id", "d.*"), "sizes")


def _taken_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The last column lists the pieces that the mix takes."""
    for batch in batches:
        rows, texts = [], []
        for row, (text, pieces) in enumerate(zip(batch["text"].to_pylist(), batch.column(-1).to_pylist(),
                                                 strict=True)):
            starts, ends = word_spans(text)
            uses: list[list[tuple[int, int]]] = []
            for first, last in sorted((p["first"], p["first"] + p["words"]) for p in pieces):
                # The n-th use of a piece goes to the n-th copy; neighbours stay together.
                copy = next((u for u in uses if u[-1][1] <= first), None)
                if copy is None:
                    uses.append([(first, last)])
                elif copy[-1][1] == first:
                    copy[-1] = (copy[-1][0], last)
                else:
                    copy.append((first, last))
            for copy in uses:
                rows.append(row)
                texts.append(b"\n".join(text[starts[a]:ends[b - 1]] for a, b in copy).decode(errors="replace"))
        kept = batch.select(list(range(batch.num_columns - 1))).take(pa.array(rows, pa.int64()))
        yield kept.set_column(kept.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))


def mix_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mixed corpus with the columns of ``docs``.

    A document appears once for each pass over its source that takes words of it
    (at most twice), with only those words as its text and, if there is such a column,
    their length as ``n_chars``.  Documents without words or without an id are not
    part of a mix; rows that repeat an id are treated alike.  Settings are those of ``plan_mix``.
    """
    _, taken = plan_mix(document_sizes(docs), **settings)
    name = unused_name(docs, "pieces")
    pieces = taken.groupBy("doc_id").agg(F.collect_list(F.struct("first", "words")).alias(name))
    texts = docs.withColumn("text", F.col("text").cast("binary"))
    mixed = texts.join(pieces.hint("shuffle_hash"), "doc_id").select(*docs.columns, name).mapInArrow(
        _taken_texts, docs.schema)
    return mixed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) \
        if "n_chars" in docs.columns else mixed


def mixing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents and report, per document, how many of its words were taken."""
    documents, _ = plan_mix(document_sizes(read_documents(spark, data_dir)))
    return documents.select("doc_id", "size", "source_size", "target", "taken")
