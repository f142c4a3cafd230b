"""Reading corpus tables and keeping intermediate ones in the shared folder."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postpulse.session import fresh_dir
from postpulse.sources.tables import read_table

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType()),
])


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared folder and read it back.

    This cuts the lineage: a lost executor costs only the tasks at hand, and
    a table used several times is computed once.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores behind it as it takes to differ from all columns."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def number_table(values: list[list[int]]) -> Column:
    """A small table of whole numbers, held by the driver, as one literal of the plan."""
    return F.from_json(F.lit(json.dumps(values)), "array<array<bigint>>")


def word_count(text: Column) -> Column:
    """The number of runs without ASCII white space; 0 for null."""
    trimmed = F.trim(F.coalesce(text, F.lit("")), F.lit(" \t\n\u000b\f\r"))
    return F.when(trimmed == "", 0).otherwise(F.size(F.split(trimmed, r"[\x20\x09-\x0D]+"))).cast("long")


def in_fold(doc_id: str, folds: int, fold: int) -> Column:
    """True where the CRC-32 of the id's decimal text falls in ``fold``.

    A null id is in no fold.
    """
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold,
                      F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``docs`` with ``label`` (0 or 1) for up to ``rows`` labelled documents.

    The documents are picked by a hash of their id, so the same tables give the
    same sample, and only the bounded list of picked ids is broadcast.
    """
    usable = labels.where(f"doc_id is not null and {label} in (0, 1)").select(
        "doc_id", F.col(label).cast("int").alias("label")).dropDuplicates(["doc_id"])
    picked = usable.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    return docs.join(F.broadcast(picked), "doc_id")
