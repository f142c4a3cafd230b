"""Passages that repeat themselves over and over, as stuck generators and broken pages write.

A run is a stretch of words in which every word equals the one a period before it, at least
four times as long as the period and as long as it can be.  Such a run of period q that starts
at word i shows as a pair of equal passages at i and i + q that continue equally neither to
the left nor to the right: a maximal pair.  Suffixes of the text, sorted, form a tree of
intervals that share their first words.  From the longest shared beginnings down, neighbouring
intervals are joined.  Each lists its places in the text, with the word to their left; places
with the same left word form one class and can't be a maximal pair.  Joining two intervals
compares places of different classes that lie close enough together, and what is found are
exactly the runs.  Merging the shorter list into the longer one keeps this near-linear.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPEATS = 4                     # least length of a run in periods
LEAST = 6                       # and in words
SHARED = LEAST - 1              # words that the two passages of a maximal pair share at least
WORDS_AT_ONCE = 500_000

RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")]))
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def may_hold_runs(words: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """The numbers of the texts that can hold a run; the others hold none.

    ``words`` are the numbered words of several texts and ``doc`` the text of each.  In a run of
    period q, at least 3 q - 4 places in a row have their next five words again within q words.
    """
    grams = doc.astype(np.uint64)
    for k in range(SHARED):
        grams = grams * _MULTIPLIER + np.append(words[k:], np.zeros(min(k, len(words)), words.dtype)).astype(np.uint64)
        grams ^= grams >> np.uint64(31)
    order = np.argsort(grams, kind="stable")
    again = grams[order[1:]] == grams[order[:-1]]
    distance = np.zeros(len(words), np.int64)
    distance[order[:-1][again]] = np.diff(order)[again]
    edges = np.flatnonzero(np.diff(distance > 0, prepend=False, append=False))
    streak = np.zeros(len(words), np.int64)
    for first, last in zip(edges[0::2], edges[1::2], strict=True):
        streak[first:last] = last - first
    return np.unique(doc[(distance > 0) & (streak >= (REPEATS - 1) * distance - SHARED + 1)])


def sorted_suffixes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts of all suffixes in sorted order, and how many words each shares with the next."""
    n, span = len(words), 1
    ranks = [np.append(np.unique(words, return_inverse=True)[1], -1)]
    while ranks[-1].max() < n - 1:
        rank = ranks[-1]
        follower = np.append(rank[min(span, n):-1], np.full(min(span, n), -1))
        ranks.append(np.append(np.unique(rank[:-1] * (n + 1) + follower + 1, return_inverse=True)[1], -1))
        span *= 2
    order = np.argsort(ranks[-1][:-1])
    shared = np.zeros(n - 1, np.int64)
    for rank in reversed(ranks):
        shared += np.where(rank[order[:-1] + shared] == rank[order[1:] + shared], span, 0)
        span //= 2
    return order, shared


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in a text of numbered words, by start and period."""
    if len(words) < LEAST:
        return []
    order, shared = sorted_suffixes(words)
    left = [-1, *words[:-1].tolist()]
    places = [[at] for at in order.tolist()]        # of the interval that begins here
    first = list(range(len(order)))                 # of the interval that ends here
    last = list(range(len(order)))                  # of the interval that begins here
    periods: dict[tuple[int, int], int] = {}
    joints = np.flatnonzero(shared >= SHARED)
    joints = joints[np.argsort(-shared[joints], kind="stable")]
    for joint, common in zip(joints.tolist(), shared[joints].tolist(), strict=True):
        begin, end = first[joint], last[joint + 1]
        few, many = sorted((places[begin], places[joint + 1]), key=len)
        for x in few:
            at = bisect_left(many, x)
            for y in many[max(at - 1, 0):at + 1]:
                period = abs(x - y)
                if (REPEATS - 1) * period <= common and left[x] != left[y]:
                    run = min(x, y), period + common
                    periods[run] = min(period, periods.get(run, period))
        if len(few) == 1:
            insort(many, few[0])
        else:
            many.extend(few)
            many.sort()
        places[joint + 1], places[begin] = None, many
        first[end], last[begin] = begin, end
    return sorted(((start, length, period) for (start, length), period in periods.items()),
                  key=lambda run: (run[0], run[2]))


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words of a text with only the first period of each run."""
    turns = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        turns[start + period] += 1
        turns[start + length] -= 1
    return [words[at] for at in np.flatnonzero(np.cumsum(turns[:-1]) == 0)]


def _runs_of(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, given as its words."""
    numbers: dict[bytes, int] = {}
    sizes = [len(words) for words in texts]
    flat = np.array([numbers.setdefault(word, len(numbers)) for words in texts for word in words], np.int64)
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    starts = np.cumsum([0, *sizes])
    for at in may_hold_runs(flat, np.repeat(np.arange(len(texts)), sizes)).tolist():
        found[at] = find_runs(flat[starts[at]:starts[at + 1]])
    return found


def _slices(texts: list[list[bytes]]) -> Iterator[list[list[bytes]]]:
    held, size = [], 0
    for words in texts:
        if held and size + len(words) > WORDS_AT_ONCE:
            yield held
            held, size = [], 0
        held.append(words)
        size += len(words)
    yield held


def _add_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [(text or b"").split() for text in batch["_text"].to_pylist()]
        runs = [found for part in _slices(texts) for found in _runs_of(part)]
        collapsed = [None if missing else b" ".join(without_repeats(words, found) if found else words).decode()
                     for words, found, missing in zip(texts, runs, batch["_text"].is_null().to_pylist(), strict=True)]
        listed = [[dict(zip(("start", "length", "period"), run, strict=True)) for run in found] for found in runs]
        yield pa.RecordBatch.from_arrays(
            [batch["_row"], pa.array(listed, pa.list_(pa.struct([(f.name, pa.int64()) for f in RUNS.elementType]))),
             pa.array(collapsed, pa.string())], names=["_row", "runs", "collapsed"])


def add_periodic_runs(docs: DataFrame) -> DataFrame:
    """Add ``runs`` and ``collapsed`` to documents.

    Words lie between ASCII white space and are compared exactly.  ``runs`` lists ``start`` (the
    number of the first word, from 0), ``length`` and ``period`` in words; it is empty for texts
    without a run, empty ones and null.  ``collapsed`` holds the text's words joined by single
    spaces, each run cut to its first period; null stays null.  Input columns of these two names
    are replaced, all others kept.
    """
    docs = docs.drop("runs", "collapsed")
    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("_row")
    schema = T.StructType([T.StructField("_row", docs.schema), T.StructField("runs", RUNS),
                           T.StructField("collapsed", T.StringType())])
    return docs.select(row, F.col("text").cast("binary").alias("_text")).mapInArrow(_add_runs, schema).select(
        "_row.*", "runs", "collapsed")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: how many runs it has, the longest one, and digests of all runs and of the collapsed text."""
    found = add_periodic_runs(docs.select("doc_id", "text"))
    # The longest run comes first: then the smallest start, then the smallest period.
    longest = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("minus_length"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    rows = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("run"),
                        F.sha2(listed, 256).alias("runs_sha256"),
                        F.sha2(F.coalesce("collapsed", F.lit("")), 256).alias("collapsed_sha256"))
    length = -F.col("run.minus_length")
    return rows.select("doc_id", "n_runs", "run.start", length.alias("length"), "run.period",
                       F.floor(1000 * length / F.col("run.period")).alias("exponent_milli"),
                       "runs_sha256", "collapsed_sha256")
