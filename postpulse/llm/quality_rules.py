"""Quality rules whose limits adapt to each language and source.

Structure statistics of every text are summarised per language and source in
mergeable quantile sketches (KLL).  A document is rejected when it lies far above
what is usual where it comes from.  What is usual is read off the lower half of each
group, as junk raises the upper half, so the limits hold until about half of a group
is junk.  Small groups merge their sketches into their language's, and small languages
into the whole corpus's.  Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.tables import keep, read_documents

WINDOW = 8                  # words; a repeated window marks repeated text
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MIN_GROUP = 200             # documents that a language and source need for limits of their own
SPREADS = 6.0               # interquartile ranges above the upper quartile that are still usual
SKETCH_SIZE = 2000

# Shares compared with the group, with the least interquartile range assumed for each, so that
# a group in which nearly all documents agree does not reject the few that differ a little.
MEASURES = {"symbol_share": 0.01, "capital_share": 0.02, "dup_line_share": 0.10}

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
              "n_capitals", "n_lines"]

_SPACE = r"[\x20\x09-\x0D]+"
_SPACES = " \t\n\u000b\f\r"


def _bind(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once per row."""
    return F.transform(F.array(value), use)[0]


def _count(text: Column, kind: str) -> Column:
    """Characters of ``text`` in the regular expression class ``kind``."""
    return F.length(F.regexp_replace(text, f"[^{kind}]+", "")).cast("long")


def _covered(windows: Column) -> Column:
    """Words covered by windows (hashes in text order) that occur at least twice."""
    ordered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))

    def covered(s: Column) -> Column:
        twice = F.filter(s, lambda e, k: (e["h"] == F.get(s, k + 1)["h"])
                         | ((k > 0) & (e["h"] == F.get(s, F.greatest(k - 1, F.lit(0)))["h"])))
        starts = F.sort_array(F.transform(twice, lambda e: e["at"]))
        return F.aggregate(
            starts, F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")),
            lambda acc, at: F.struct((at + WINDOW).alias("end"), (
                acc["words"] + at + WINDOW - F.greatest(acc["end"], at)).alias("words")),
            lambda acc: acc["words"])

    return _bind(ordered, lambda s: F.coalesce(covered(s), F.lit(0)))


def _repeat_words(words: Column) -> Column:
    windows = F.transform(F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)),
                          lambda i: F.xxhash64(F.slice(words, i, WINDOW)))
    counted = _bind(windows, lambda w: F.when(
        F.size(F.array_distinct(w)) < F.size(w), _covered(w)).otherwise(0))
    return F.when(F.size(words) > WINDOW, counted).otherwise(0)


def text_statistics(text: Column) -> Column:
    """A struct of the ``STATISTICS`` of a text; all zero for null.

    Words are runs without ASCII white space.  ``word_chars`` counts their
    characters, ``n_dup_lines`` the lines with a word that equal an earlier one,
    and ``n_repeat_words`` the words in eight-word windows that occur twice or
    more (compared by 64-bit hashes).
    """
    text = F.coalesce(text, F.lit(""))
    trimmed = F.trim(text, F.lit(_SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, _SPACE))
    lines = F.filter(F.split(text, "\n"), lambda x: F.trim(x, F.lit(_SPACES)) != "")
    of_words = _bind(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeat_words(w).cast("long").alias("n_repeat_words")))
    of_lines = _bind(lines, lambda x: F.struct(
        F.size(x).cast("long").alias("n_lines"),
        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines")))
    return _bind(F.struct(of_words.alias("w"), of_lines.alias("l")), lambda s: F.struct(
        *[s["w"][n].alias(n) for n in ("n_words", "word_chars", "n_repeat_words")],
        *[s["l"][n].alias(n) for n in ("n_lines", "n_dup_lines")],
        _count(text, "#*$%&|<>").alias("n_symbols"), _count(text, r"\p{Lu}").alias("n_capitals")))


def _limits(measured: DataFrame) -> DataFrame:
    """Upper limits of every measure per ``lang, source`` (null is a value)."""
    names = list(MEASURES)
    groups = keep(measured.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n"), *[
        F.kll_sketch_agg_double(m, SKETCH_SIZE).alias(m) for m in names]), "group_sketches")

    def merged(prefix: str) -> list[Column]:
        return [F.sum("n").alias(f"{prefix}n"),
                *[F.kll_merge_agg_double(m, SKETCH_SIZE).alias(f"{prefix}{m}") for m in names]]

    languages = groups.groupBy(F.col("lang").alias("of_lang")).agg(*merged("lang_"))
    nested = groups.join(languages, F.col("lang").eqNullSafe(F.col("of_lang"))).join(
        F.broadcast(groups.agg(*merged("all_"))))  # one row

    def limit(measure: str) -> Column:
        sketch = F.when(F.col("n") >= MIN_GROUP, F.col(measure)).when(
            F.col("lang_n") >= MIN_GROUP, F.col(f"lang_{measure}")).otherwise(F.col(f"all_{measure}"))
        low, middle = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.5))
        high = 2 * middle - low     # the upper quartile if the clean texts lie evenly around the median
        return (high + SPREADS * F.greatest(high - low, F.lit(MEASURES[measure]))).alias(f"max_{measure}")

    return nested.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"),
                         *[limit(m) for m in names])


def judge_quality(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the statistics, ``base_failed`` and ``kept`` per input row.

    ``base_failed`` marks texts of under 20 words or with over 30 % of their words
    in repeated windows (null and empty texts fail).  Others are kept unless a share of
    symbols, capitals or repeated lines exceeds the limit of their language and
    source.  Null languages and sources form groups of their own; columns other
    than ``doc_id, text, lang, source`` are ignored.
    """
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    measured = keep(
        docs.select("doc_id", "lang", "source", F.explode(F.array(text_statistics(F.col("text")))).alias("s"))
        .select("doc_id", "lang", "source", "s.*").select(
            "*", (F.col("n_symbols") / chars).alias("symbol_share"),
            (F.col("n_capitals") / chars).alias("capital_share"),
            (F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))).alias("dup_line_share"),
            ((F.col("n_words") < MIN_WORDS)
             | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * words)).alias("base_failed")),
        "text_statistics")
    same_group = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    usual = ~F.greatest(*[F.col(m) > F.col(f"max_{m}") for m in MEASURES])
    return measured.join(keep(_limits(measured), "limits"), same_group, "left").select(
        "doc_id", *STATISTICS, "base_failed", (~F.col("base_failed") & usual).alias("kept"))


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """The documents that ``judge_quality`` keeps, all columns as they are.

    Rows without an id cannot be judged apart and are dropped.
    """
    rejected = keep(judge_quality(docs).where("not kept").select("doc_id").distinct(), "rejected")
    return docs.where("doc_id is not null").join(
        rejected.hint("shuffle_hash"), "doc_id", "left_anti").select(docs.columns)


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every document by the rules of its language and source."""
    return judge_quality(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "n_capitals", "n_lines")
