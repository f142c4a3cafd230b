"""The labelled training corpus, prepared once per session and data folder.

Preparing means: keep trainable rows, clean their text, drop what cleaning
empties, tokenize and assign the repeatable split.  The result is persisted
(memory, spilling to disk) because the vocabulary, the IDF fit, the
classifier and the validation all read it; a lost block is recomputed from
its lineage.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import features as fx
from postpulse.operators.cleaning import clean
from postpulse.operators.labelled import prepare_labelled, split_dataset
from postpulse.sources.tables import balance, read_table


@dataclass
class Terms:
    """What the features need to know about the rows a model is fitted on."""

    vocabulary: DataFrame      # term, term_index, total_count, doc_count
    terms: list[str]           # vocabulary in index order
    n_train: int
    idf: list[float]           # inverse document frequency per term, in index order


@dataclass
class PreparedCorpus(Terms):
    corpus: DataFrame          # post_id, target, text (cleaned), tokens, part

    def part(self, name: str) -> DataFrame:
        return self.corpus.filter(F.col("part") == name)


_PREPARED: dict[tuple, PreparedCorpus] = {}


def split_corpus(raw: DataFrame) -> DataFrame:
    """post_id, target, cleaned text, tokens and part of every usable row of ``raw``."""
    return split_dataset(fx.with_tokens(clean(prepare_labelled(raw)))).select(
        "post_id", "target", "text", "tokens", "part")


def labelled_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The data folder's labelled posts as they are, with all cores at work on them."""
    return balance(read_table(spark, data_dir, "training_posts").select("post_id", "target", "text"))


def labelled_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The data folder's labelled posts, cleaned, split into tokens and parts."""
    return split_corpus(labelled_posts(spark, data_dir))


def learn_terms(train: DataFrame) -> Terms:
    """The vocabulary of the rows a model is fitted on, and its weights."""
    vocabulary = fx.fit_vocabulary(train)
    n_train = train.count()
    # At most the vocabulary size reaches the driver: terms and weights.
    rows = fx.idf_weights(vocabulary, n_train, keep=("term_index",)).orderBy("term_index").collect()
    return Terms(vocabulary, [r.term for r in rows], n_train, [r.idf for r in rows])


def prepare(raw: DataFrame) -> PreparedCorpus:
    """Clean and split labelled posts, keep them at hand and learn the training part's terms."""
    corpus = split_corpus(raw).persist(StorageLevel.MEMORY_AND_DISK)
    return PreparedCorpus(**vars(learn_terms(corpus.filter(F.col("part") == "train"))), corpus=corpus)


def forget_corpus(spark: SparkSession, data_dir: str) -> None:
    """Release the prepared corpus, so that the next job reads the table again."""
    prepared = _PREPARED.pop((spark.sparkContext.applicationId, data_dir.rstrip("/")), None)
    if prepared is not None:
        prepared.corpus.unpersist()
        prepared.vocabulary.unpersist()


def prepared_corpus(spark: SparkSession, data_dir: str) -> PreparedCorpus:
    """The persisted corpus and its training vocabulary, built once."""
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"))
    if key not in _PREPARED:
        _PREPARED[key] = prepare(labelled_posts(spark, data_dir))
    return _PREPARED[key]
