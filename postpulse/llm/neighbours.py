"""Approximate nearest neighbours from randomly rotated one-bit codes.

A vector is rotated at random into more dimensions and only the signs are kept,
with two numbers that correct for what signs lose.  From these an inner product is
estimated along with a bound on its error.  For each query, vectors whose bound
reaches the nearest ones found so far are compared exactly.  Vectors and
queries travel in blocks, and every block of queries meets every block of vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postpulse.llm.tables import keep
from postpulse.sources.tables import read_table

NEIGHBOURS = 20
BITS = 256                  # of a code; at least the dimension of the vectors
ERROR_BOUND = 2.5           # standard deviations of the estimate
QUERY_BLOCK = 2048
QUERY_STEP = 256            # queries estimated at once, to bound memory


def rotation(dimension: int, bits: int = BITS, seed: int = 5) -> np.ndarray:
    """``dimension`` orthonormal rows of length ``bits`` (or ``dimension``, if larger)."""
    rng = np.random.Generator(np.random.PCG64(seed))
    wide = 8 * -(-max(bits, dimension) // 8)
    return np.linalg.qr(rng.standard_normal((wide, dimension)))[0].T.astype(np.float32)


def encode(vectors: np.ndarray, turned: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, the factor of each estimate, and the spread of its error."""
    rotated = vectors.astype(np.float32) @ turned
    norms = np.linalg.norm(rotated, axis=1)
    width = rotated.shape[1]
    kept = np.abs(rotated).sum(axis=1) / (norms * math.sqrt(width))     # cosine of signs and vector
    factor = norms / (kept * math.sqrt(width))
    spread = norms * np.sqrt(np.maximum(1 - kept**2, 0)) / (kept * math.sqrt(width - 1))
    return np.packbits(rotated > 0, axis=1), factor.astype(np.float32), spread.astype(np.float32)


def _pack(dimension: int, with_codes: bool):
    """Turn each Arrow batch of ``vec_id, embedding`` into one row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turned = rotation(dimension)
        for batch in batches:
            if not len(batch):
                continue
            vectors = batch["embedding"].flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)
            ids = batch["vec_id"].to_numpy(zero_copy_only=False)
            parts = [ids.astype(np.int64), vectors.astype(np.float64)]
            if with_codes:
                parts += encode(vectors, turned)
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(ids[0])], pa.int64()), *[pa.array([p.tobytes()], pa.binary()) for p in parts]],
                names=["mark", "ids", "vectors", "codes", "factor", "spread"][:1 + len(parts)])
    return run


def nearest(query: np.ndarray, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray,
            own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best of the given rows by exact inner product, ties to smaller ids."""
    rows = rows[ids[rows] != own]
    scores = (vectors[rows] * query).sum(axis=1)
    order = np.lexsort((ids[rows], -scores))[:k]
    return rows[order], scores[order]


def _search(dimension: int, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turned = rotation(dimension)
        width = turned.shape[1]
        for pair in (row for batch in batches for row in batch.to_pylist()):
            ids, query_ids = (np.frombuffer(pair[n], np.int64) for n in ("ids", "query_ids"))
            vectors, queries = (np.frombuffer(pair[n], np.float64).reshape(-1, dimension)
                                for n in ("vectors", "query_vectors"))
            factor, spread = (np.frombuffer(pair[n], np.float32) for n in ("factor", "spread"))
            signs = np.unpackbits(np.frombuffer(pair["codes"], np.uint8).reshape(len(ids), -1), axis=1)
            signs = (signs.astype(np.float32) * 2 - 1).T
            found: list[tuple[np.ndarray, ...]] = []
            for at in range(0, len(queries), QUERY_STEP):
                some = queries[at:at + QUERY_STEP]
                estimates = (some.astype(np.float32) @ turned) @ signs * factor
                bound = ERROR_BOUND * np.linalg.norm(some, axis=1)[:, None].astype(np.float32) * spread
                for query, own, guess, reach in zip(some, query_ids[at:at + QUERY_STEP], estimates, bound,
                                                    strict=True):
                    first = np.argpartition(-guess, k)[:k + 1] if len(ids) > k + 1 else np.arange(len(ids))
                    _, scores = nearest(query, first, ids, vectors, own, k)
                    rows = first if len(first) == len(ids) else np.flatnonzero(
                        guess + reach >= (scores[-1] if len(scores) == k else -np.inf))
                    best, scores = nearest(query, np.union1d(rows, first), ids, vectors, own, k)
                    found.append((np.full(len(best), own), ids[best], scores))
            columns = [np.concatenate(c) for c in zip(*found, strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns],
                                             names=["query_id", "vec_id", "score"])
    return run


def nearest_neighbours(vectors: DataFrame, is_query, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` rows of largest inner product for each query row.

    Takes ``vec_id, embedding`` and a condition that marks queries; other columns are
    ignored.  Returns ``query_id, rank`` (from 1), ``vec_id, score``, with scores exact on
    the original vectors and ties going to smaller ids.  A query does not find its
    own id.  Rows without an id and vectors that are null, zero, of another length
    than most, or that hold null or non-finite components take no part.  Ids must be
    unique: rows that repeat one are found as often as they occur.
    """
    spark, result = vectors.sparkSession, "query_id long, rank int, vec_id long, score double"
    x = F.col("embedding")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & finite & F.exists(x, lambda v: v != 0)).select(
        "vec_id", x.cast("array<double>").alias("embedding"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    lengths = usable.groupBy(F.size("embedding").alias("length")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("asks").alias("queries")).orderBy(F.desc("n"), "length").first()
    if lengths is None:
        return spark.createDataFrame([], result)
    dimension = lengths["length"]
    usable = usable.where(F.size("embedding") == dimension)
    blocks = max(1, math.ceil(lengths["queries"] / QUERY_BLOCK))
    copies = -(-spark.sparkContext.defaultParallelism // blocks)

    index = keep(usable.select("vec_id", "embedding").mapInArrow(
        _pack(dimension, True),
        "mark long, ids binary, vectors binary, codes binary, factor binary, spread binary"), "vector_codes")
    asked = keep(usable.where("asks").select("vec_id", "embedding").repartition(blocks).mapInArrow(
        _pack(dimension, False), "mark long, ids binary, vectors binary")
        .select("mark", F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors")), "queries")
    # Blocks of queries are few and small: each is copied to every place a block of vectors may be.
    marks = [r["mark"] for r in asked.select("mark").collect()]
    met = index.withColumn("mark", F.explode(F.array(*[F.lit(m).cast("long") for m in marks]))).withColumn(
        "copy", F.pmod(F.xxhash64("ids"), F.lit(copies))).join(
        asked.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))), ["mark", "copy"])
    near = met.drop("mark", "copy").mapInArrow(_search(dimension, k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def neighbours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every vector whose id is divisible by 20."""
    return nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
