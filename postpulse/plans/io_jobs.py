"""Jobs that read the corpora from their exchange formats.

They take the path of a file or folder written by another system: a
headerless labelled CSV, a CSV export with a header, or JSON Lines posts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from postpulse.operators import classifiers as clf
from postpulse.operators.cleaning import clean, with_original
from postpulse.operators.labelled import to_labelled, write_quarantine
from postpulse.operators.reports import accuracy, sentiment_share
from postpulse.plans.corpus import prepare
from postpulse.plans.model_jobs import newest_version, save_version
from postpulse.sources.csv_files import read_labelled_csv, read_posts_csv
from postpulse.sources.tables import spread
from postpulse.streaming.jobs import land_stream
from postpulse.streaming.sources import read_json_post_stream

CRAWL_EXPORT_COLUMNS = ["id", "user_name", "text", "hashtags"]


def labelled_csv_job(spark: SparkSession, csv_path: str) -> DataFrame:
    """The six positional string columns of a headerless labelled CSV."""
    return read_labelled_csv(spark, csv_path)


def crawl_csv_job(spark: SparkSession, csv_path: str) -> DataFrame:
    """id, user_name, text and hashtags of a crawl export with a header."""
    return read_posts_csv(spark, csv_path, CRAWL_EXPORT_COLUMNS)


def json_post_stream_job(spark: SparkSession, source_path: str, run_dir: str) -> DataFrame:
    """Land a JSON Lines post stream from ``source_path`` into ``run_dir``."""
    return land_stream(spark, read_json_post_stream(spark, source_path), run_dir)


def train_from_csv_job(spark: SparkSession, csv_path: str, models: str,
                       quarantine: str | None = None) -> DataFrame:
    """Fit the linear SVM on a headerless labelled CSV, save it in ``models`` and report its accuracy.

    Rows with an unknown label, no text or an id that is no number don't count; ``quarantine``
    names a folder to keep them in, each with its reason.
    """
    labelled = to_labelled(spread(read_labelled_csv(spark, csv_path)))
    if quarantine:
        write_quarantine(labelled, quarantine)
    corpus = prepare(labelled)
    model = clf.train(corpus.part("train"), corpus.terms, n_rows=corpus.n_train, idf=corpus.idf)
    save_version(spark, model, corpus.vocabulary, models)
    found = accuracy(clf.score(corpus.part("validation"), model, ["label"])).first()
    corpus.corpus.unpersist()
    corpus.vocabulary.unpersist()
    return spark.createDataFrame([(corpus.n_train, found.n_total, found.n_correct, found.accuracy_pct)],
                                 "n_train long, n_validation long, n_correct long, accuracy_pct double")


def score_csv_job(spark: SparkSession, csv_path: str, models: str) -> DataFrame:
    """Score the posts of a CSV export with the newest model in ``models``.

    Returns id, text as in the file and prediction of every post that cleaning keeps.
    """
    path = newest_version(spark, models)
    if path is None:
        raise ValueError(f"no saved model in {models}; train one first")
    posts = clean(with_original(spread(read_posts_csv(spark, csv_path, ["id", "text"]))))
    scored = clf.score(posts, clf.load_model(path), ["id", "orig_text"])
    return scored.select("id", scored.orig_text.alias("text"), "prediction")


def score_csv_share_job(spark: SparkSession, csv_path: str, models: str) -> DataFrame:
    """Positive and negative counts and shares of a CSV export."""
    return sentiment_share(score_csv_job(spark, csv_path, models))
