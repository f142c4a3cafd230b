"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.llm.tables import keep


def _points_to(edges: DataFrame, salt: int) -> DataFrame:
    """Each node with one neighbour: the first in a pseudorandom order.

    The order is the same for all nodes, so pointers can only close a circle
    between two nodes; its smaller node becomes a root and points to itself.
    """
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    first = F.min(F.struct(F.xxhash64(F.lit(salt), "b").alias("turn"), F.col("b").alias("to")))
    return both.groupBy("a").agg(first["to"].alias("to")).select(F.col("a").alias("node"), "to")


def _jump(pointers: DataFrame) -> DataFrame:
    """Let every node point to where its target points."""
    onward = pointers.select(F.col("node").alias("to"), F.col("to").alias("next"))
    circle = (F.col("next") == F.col("node"))
    return pointers.join(onward, "to").select(
        "node", F.when(circle, F.least("node", "to")).otherwise(F.col("next")).alias("to"))


def components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node of ``edges`` (columns ``a, b``).

    ``component`` is the smallest node reachable.  Each pass lets all nodes
    follow a pointer towards a common neighbour and merges those that meet,
    so at least half of the nodes that still have edges vanish per pass and a
    star of any size vanishes at once.  No adjacency list is ever built.
    Null ends and self-links are ignored; an empty table gives an empty result.
    """
    edges = keep(edges.where("a <> b").distinct(), "edges")
    passes: list[DataFrame] = []
    while not edges.isEmpty():
        pointers = keep(_points_to(edges, len(passes)), "pointers")
        merged = keep(_jump(keep(_jump(pointers), "pointers")), "merged")
        passes.append(merged)
        ends_a = merged.select(F.col("node").alias("a"), F.col("to").alias("to_a"))
        ends_b = merged.select(F.col("node").alias("b"), F.col("to").alias("to_b"))
        edges = keep(edges.join(ends_a, "a").join(ends_b, "b")
                     .select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
                     .where("a <> b").distinct(), "edges")
    if not passes:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = passes[-1]
    for merged in reversed(passes[:-1]):
        onward = roots.select(F.col("node").alias("to"), F.col("to").alias("root"))
        roots = merged.join(onward, "to", "left").select(
            "node", F.coalesce("root", "to").alias("to"))
    roots = keep(roots, "roots")
    smallest = roots.groupBy("to").agg(F.min("node").alias("component"))
    return roots.join(keep(smallest, "smallest"), "to").select("node", "component")
