"""How far the sentiment model can be trusted: probabilities for its margins, and doubtful labels."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.operators import classifiers as clf
from postpulse.operators.cleaning import clean, with_original
from postpulse.operators.features import with_tokens
from postpulse.operators.labelled import POSITIVE_LABEL, prepare_labelled, split_bucket
from postpulse.plans.corpus import labelled_corpus, learn_terms
from postpulse.plans.model_jobs import saved_model_path, score_posts_job
from postpulse.session import path_in
from postpulse.sources.store import read_if_exists
from postpulse.sources.tables import read_table

FOLDS = 3


def _margins(spark: SparkSession, data_dir: str, model_path: str, part: str) -> DataFrame:
    """``margin`` and ``positive`` (1.0 or 0.0) of the labelled posts in one part of the split."""
    posts = labelled_corpus(spark, data_dir).where(F.col("part") == part)
    scored = clf.score(posts, clf.load_model(model_path), ["target"])
    return scored.select("margin", (F.col("target") == POSITIVE_LABEL).cast("double").alias("positive"))


def saved_calibration(spark: SparkSession, data_dir: str, model_path: str) -> IsotonicRegressionModel:
    """The rule that turns a saved model's margins into probabilities, kept beside the model.

    It is learned once, from the validation part, which the classifier wasn't fitted on: the
    rising step function that fits its labels best.
    """
    path = f"{model_path}-calibration"
    if read_if_exists(spark, path_in(path, "data"), "boundary double") is None:
        rule = IsotonicRegression(featuresCol="margin", labelCol="positive", predictionCol="probability")
        rule.fit(_margins(spark, data_dir, model_path, "validation")).save(path)
    return IsotonicRegressionModel.load(path)


def score_with_probability_job(spark: SparkSession, data_dir: str, models: str | None = None) -> DataFrame:
    """Every cleaned crawled post with its margin and the probability that it is positive."""
    rule = saved_calibration(spark, data_dir, saved_model_path(spark, data_dir, models))
    scored = score_posts_job(spark, data_dir, models).select("id", "margin")
    return rule.transform(scored).select("id", "margin", "probability")


def expected_sentiment_share_job(spark: SparkSession, data_dir: str, models: str | None = None) -> DataFrame:
    """The crawl's counted positive share beside the expected one, and how well probabilities fit.

    The fit is measured on the test part: the mean squared distance of the probability from the label
    beside the share of wrong predictions, which is the same measure for bare classes.
    """
    path = saved_model_path(spark, data_dir, models)
    crawl = score_with_probability_job(spark, data_dir, models).agg(
        F.count("*").alias("n_scored"), F.avg(100.0 * (F.col("margin") > 0).cast("int")).alias("positive_pct"),
        F.avg(100.0 * F.col("probability")).alias("expected_positive_pct"))
    tested = saved_calibration(spark, data_dir, path).transform(_margins(spark, data_dir, path, "test")).agg(
        F.count("*").alias("n_test"), F.avg(F.pow(F.col("probability") - F.col("positive"), 2)).alias("squared_error"),
        F.avg(((F.col("margin") > 0).cast("double") != F.col("positive")).cast("double")).alias("wrong_share"))
    return crawl.crossJoin(tested)      # one row each


def find_label_errors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled posts whose label is contradicted by a model that never saw them.

    Three folds by post id: vocabulary, weights and classifier for each come from the other two.
    """
    raw = read_table(spark, data_dir, "training_posts").select("post_id", "target", "text")
    corpus = with_tokens(clean(with_original(prepare_labelled(raw)))).withColumn("fold", split_bucket() % FOLDS)
    corpus = corpus.persist(StorageLevel.MEMORY_AND_DISK)

    def predict(held_out: int) -> DataFrame:
        rest = corpus.where(F.col("fold") != held_out)
        known = learn_terms(rest)
        model = clf.train(rest, known.terms, n_rows=known.n_train, idf=known.idf)
        return clf.score(corpus.where(F.col("fold") == held_out), model, ["post_id", "target", "orig_text"])

    # Each solver step is one short job, so the fits run side by side to keep the cores busy.
    with ThreadPoolExecutor(FOLDS) as pool:
        scored = reduce(DataFrame.union, pool.map(inheritable_thread_target(spark)(predict), range(FOLDS)))
    doubted = scored.where((F.col("margin") > 0) != (F.col("target") == POSITIVE_LABEL))
    return doubted.groupBy("post_id", "target").agg(F.min(F.struct("orig_text", "margin")).alias("d")).select(
        "post_id", "target", F.col("d.orig_text").alias("text"), "d.margin")
