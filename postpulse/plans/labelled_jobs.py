"""Jobs over the labelled corpus: profiles, split, tokens and TF-IDF tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import features as fx
from postpulse.operators import labelled as lb
from postpulse.plans.corpus import labelled_corpus, prepared_corpus
from postpulse.session import fresh_dir
from postpulse.sources.tables import read_table


def _training(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "training_posts")


def prepare_labelled_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trainable rows; rejected rows are written with a reason to a quarantine table."""
    raw = _training(spark, data_dir)
    lb.write_quarantine(raw, fresh_dir(spark, "quarantine/training_posts"))
    return lb.prepare_labelled(raw)


def split_dataset_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """post_id, target and the repeatable 98/1/1 part of every row."""
    return lb.split_dataset(_training(spark, data_dir).select("post_id", "target"))


def label_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, share and distinct posts per raw label value."""
    return lb.label_balance(_training(spark, data_dir).select("post_id", "target"))


def index_labels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency rank of each label in the training part."""
    raw = _training(spark, data_dir).select("post_id", "target", "text")
    train = lb.split_dataset(lb.prepare_labelled(raw)).filter(F.col("part") == "train")
    return lb.index_labels(train)


def tokenize_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """post_id, target and the model's tokens of each cleaned corpus row."""
    return labelled_corpus(spark, data_dir).select("post_id", "target", "tokens")


def fit_vocabulary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training part's vocabulary with counts and indices."""
    return prepared_corpus(spark, data_dir).vocabulary


def count_terms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw vocabulary-term counts of every corpus row."""
    prepared = prepared_corpus(spark, data_dir)
    return fx.count_terms(prepared.corpus, prepared.vocabulary, prepared.terms)


def idf_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """IDF of every vocabulary term over the training part."""
    prepared = prepared_corpus(spark, data_dir)
    return fx.idf_weights(prepared.vocabulary, prepared.n_train)


def tf_idf_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """tf * idf of every count row."""
    prepared = prepared_corpus(spark, data_dir)
    return fx.tf_idf(prepared.corpus, prepared.vocabulary, prepared.n_train, prepared.terms)


def approx_top_terms_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated 1,000 most frequent training terms from one sketch pass."""
    train = labelled_corpus(spark, data_dir).filter(F.col("part") == "train")
    return fx.approx_top_terms(train)


# DuckDB SQL stating what the jobs above return, over the tables as views by name;
# the tests compare each job with it.

LABEL_BALANCE_SQL = r"""
SELECT target, count(*) AS n, 100.0 * count(*) / sum(count(*)) OVER () AS pct,
       count(DISTINCT post_id) AS n_posts
FROM training_posts GROUP BY target
"""

SPLIT_DATASET_SQL = r"""
SELECT post_id, target,
       CASE WHEN b < 9800 THEN 'train' WHEN b < 9900 THEN 'validation' ELSE 'test' END AS part
FROM (SELECT post_id, target,
             ('0x' || substr(md5('2000:' || CAST(post_id AS VARCHAR)), 1, 8))::BIGINT % 10000 AS b
      FROM training_posts)
"""

PREPARE_LABELLED_SQL = r"""
SELECT post_id, target, text FROM training_posts
WHERE target IN ('0', '4') AND text IS NOT NULL
"""

INDEX_LABELS_SQL = r"""
WITH train AS (
  SELECT target FROM training_posts
  WHERE target IN ('0', '4') AND text IS NOT NULL
    AND ('0x' || substr(md5('2000:' || CAST(post_id AS VARCHAR)), 1, 8))::BIGINT % 10000 < 9800)
SELECT target, count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, target) - 1 AS DOUBLE) AS label_index
FROM train GROUP BY target
"""
