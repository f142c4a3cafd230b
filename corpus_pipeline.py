"""From raw documents to tokens: the corpus preparation pipeline.

Each stage takes the documents that the stage before it left and returns
documents again; the last one adds their tokens.  ``run`` writes every stage's
result to the shared folder, so a lost executor never costs more than one stage.

    python -c "import corpus_pipeline as p; ..."    # run(spark, data_dir).write.parquet(path)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.llm.line_dedup import drop_repeated_lines
from postpulse.llm.mixing import mix_documents
from postpulse.llm.near_duplicates import drop_near_duplicates
from postpulse.llm.pieces import Vocabulary, default_model, encode_documents
from postpulse.llm.quality_rules import drop_low_quality
from postpulse.llm.tables import keep, read_documents

NEAR_COPY_PERCENT = 80      # shared shingles from which a document counts as a near copy


def apply_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the rules of their language and source reject."""
    return drop_low_quality(docs)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that an earlier document holds, and documents of which a fifth or less is left.

    What is left of a near copy are its few changed lines, which resemble nothing any more; the next
    stage couldn't find it.
    """
    cleaned = drop_repeated_lines(docs).where(
        F.col("text").rlike(r"[^\x20\x09-\x0D]") & (F.col("kept_share") > (100 - NEAR_COPY_PERCENT) / 100))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs, NEAR_COPY_PERCENT)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take words of each source by its weight; some documents twice, some in part."""
    return mix_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the token ids of every text, and the text that they decode to."""
    return encode_documents(docs, Vocabulary.read(default_model()), with_decoded=True)


STAGES = [
    ("quality rules", apply_quality_rules),
    ("line dedup", remove_repeated_lines),
    ("near duplicates", remove_near_duplicates),
    ("source mixing", mix_sources),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
