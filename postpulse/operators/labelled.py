"""Labelled corpus: trainable rows, quarantine, repeatable split and label profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# The two label values the classifier learns, in class order: "0" is
# negative (class 0.0), "4" is positive (class 1.0).
NEGATIVE_LABEL = "0"
POSITIVE_LABEL = "4"
TRAINING_LABELS = (NEGATIVE_LABEL, POSITIVE_LABEL)

DEFAULT_SPLIT_SEED = 2000
DEFAULT_SPLIT_WEIGHTS = (98, 1, 1)
SPLIT_BUCKETS = 10000


def to_labelled(df: DataFrame) -> DataFrame:
    """Name the positional columns of a headerless six-column corpus; an id that is no number is null."""
    return df.select(
        F.col("_c0").alias("target"),
        F.col("_c1").try_cast("bigint").alias("post_id"),
        F.col("_c5").alias("text"),
    )


def reject_reason(target_col: str = "target", text_col: str = "text",
                  labels: tuple[str, ...] = TRAINING_LABELS) -> F.Column:
    """Why a row cannot be trained on, or null when it can."""
    target = F.col(target_col)
    return (
        F.when(target.isNull(), F.lit("null_target"))
        .when(~target.isin(*labels), F.lit("unknown_target"))
        .when(F.col(text_col).isNull(), F.lit("null_text"))
        .when(F.col("post_id").isNull(), F.lit("no_post_id"))
    )


def prepare_labelled(df: DataFrame, labels: tuple[str, ...] = TRAINING_LABELS) -> DataFrame:
    """Trainable rows (known label, text and id), repeats and conflicts kept."""
    return (df.filter(F.col("target").isin(*labels) & F.col("text").isNotNull() & F.col("post_id").isNotNull())
              .select("post_id", "target", "text"))


def quarantined_labelled(df: DataFrame, labels: tuple[str, ...] = TRAINING_LABELS) -> DataFrame:
    """The rows :func:`prepare_labelled` sets aside, each with its reason."""
    with_reason = df.withColumn("reason", reject_reason(labels=labels))
    return with_reason.filter(F.col("reason").isNotNull())


def write_quarantine(df: DataFrame, path: str, labels: tuple[str, ...] = TRAINING_LABELS) -> None:
    """Append the rejected rows with their reason to a quarantine table."""
    quarantined_labelled(df, labels).write.mode("append").parquet(path)


def split_bucket(key_col: str = "post_id", seed: int = DEFAULT_SPLIT_SEED) -> F.Column:
    """Bucket in [0, 10000) from the md5 of ``'<seed>:<key>'``.

    The bucket depends only on the key, so the split ignores row order and
    partitioning, and rows with one key always share a part.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key_col).cast("string")))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(SPLIT_BUCKETS))


def split_part(key_col: str = "post_id", seed: int = DEFAULT_SPLIT_SEED,
               weights: tuple[int, int, int] = DEFAULT_SPLIT_WEIGHTS) -> F.Column:
    """"train", "validation" or "test" by the key's bucket and the weights."""
    total = float(sum(weights))
    train_end = round(SPLIT_BUCKETS * weights[0] / total)
    validation_end = round(SPLIT_BUCKETS * (weights[0] + weights[1]) / total)
    bucket = split_bucket(key_col, seed)
    return (F.when(bucket < train_end, F.lit("train"))
             .when(bucket < validation_end, F.lit("validation"))
             .otherwise(F.lit("test")))


def split_dataset(df: DataFrame, key_col: str = "post_id", seed: int = DEFAULT_SPLIT_SEED,
                  weights: tuple[int, int, int] = DEFAULT_SPLIT_WEIGHTS) -> DataFrame:
    """Add ``part``: a repeatable train / validation / test split by key."""
    return df.withColumn("part", split_part(key_col, seed, weights))


def label_balance(df: DataFrame) -> DataFrame:
    """Rows, share and distinct posts per raw label value, null included."""
    total = Window.partitionBy()
    counts = df.groupBy("target").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.count_distinct("post_id").cast("bigint").alias("n_posts"),
    )
    # The grouped result has one row per label value, so the global window
    # runs over a handful of rows.
    return counts.select(
        "target", "n",
        (F.lit(100.0) * F.col("n") / F.sum("n").over(total)).alias("pct"),
        "n_posts",
    )


def index_labels(df: DataFrame, target_col: str = "target") -> DataFrame:
    """Rank labels by frequency (ties by value), as a frequency indexer would."""
    counts = df.groupBy(target_col).agg(F.count(F.lit(1)).cast("bigint").alias("n"))
    order = Window.orderBy(F.col("n").desc(), F.col(target_col).asc())
    return counts.select(target_col, "n",
                         (F.row_number().over(order) - 1).cast("double").alias("label_index"))
