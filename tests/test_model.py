"""Classifiers: label order, learning, margins, save and load."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from postpulse.operators import classifiers as clf
from postpulse.operators import features as fx
from postpulse.plans import model_jobs
from postpulse.plans.corpus import labelled_corpus, prepared_corpus
from postpulse.session import fresh_dir
from postpulse.sources import tables

# Made-up labelled posts for the test: the positive label is the majority.
POLARITY = [("4", "love this great shot")] * 7 + [("0", "hate this awful shot")] * 6


@pytest.fixture(scope="module")
def polarity_model(spark):
    df = fx.with_tokens(spark.createDataFrame(POLARITY, "target string, text string"))
    terms = fx.vocabulary_list(fx.fit_vocabulary(df))
    return clf.train(df.drop("tokens"), terms, clf.linear_svc(max_iter=100))


def test_fixed_label_order_is_not_inverted(spark, polarity_model):
    rows = spark.createDataFrame([("love great",), ("hate awful",)], "text string")
    got = {r.text: (r.prediction, r.margin) for r in clf.score(rows, polarity_model).collect()}
    assert got["love great"][0] == 1.0 and got["love great"][1] > 0
    assert got["hate awful"][0] == 0.0 and got["hate awful"][1] < 0


def test_margin_equals_linear_form(spark, polarity_model):
    rows = spark.createDataFrame([("love great shot",), ("hate this",), ("unknown words",)], "text string")
    svc = polarity_model.stages[-1]
    coef = svc.coefficients.toArray()
    features = polarity_model.transform(rows).select(
        vector_to_array("features").alias("f"),
        vector_to_array("rawPrediction")[1].alias("m")).collect()
    for r in features:
        assert math.isclose(r.m, svc.intercept + sum(a * b for a, b in zip(r.f, coef)), abs_tol=1e-9)


def test_save_and_load_scores_the_same(spark, polarity_model):
    path = fresh_dir(spark, "test/model")
    clf.save_model(polarity_model, path)
    clf.save_model(polarity_model, path)
    loaded = clf.load_model(path)
    rows = spark.createDataFrame([("love it",), ("awful",), ("shot",)], "text string")
    a = sorted(clf.score(rows, polarity_model).collect())
    b = sorted(clf.score(rows, loaded).collect())
    assert a == b


def test_training_jobs(spark, mid_dir):
    summary = model_jobs.train_sentiment_model_job(spark, mid_dir).first()
    svc = model_jobs.fit_linear_svc_job(spark, mid_dir)
    rows = svc.collect()
    assert summary.n_validation == len(rows) > 0
    assert all((r.prediction == 1.0) == (r.margin > 0) for r in rows)
    conf = model_jobs.validation_confusion_job(spark, mid_dir).collect()
    assert len(conf) == 4 and sum(r.n for r in conf) == len(rows)
    assert conf[0].accuracy_pct == pytest.approx(summary.accuracy_pct)


def test_scoring_jobs(spark, mid_dir):
    from postpulse.plans import text_jobs
    n_clean = text_jobs.cleaning_funnel_job(spark, mid_dir).first().n_clean
    share = model_jobs.score_crawl_share_job(spark, mid_dir).first()
    assert share.n_total == n_clean
    assert share.positive_pct + share.negative_pct == pytest.approx(100.0)
    scored = model_jobs.score_posts_job(spark, mid_dir)
    by_text = scored.groupBy("text").agg(F.count_distinct("prediction").alias("k"),
                                         F.count_distinct("margin").alias("m"))
    assert by_text.filter("k > 1 OR m > 1").count() == 0
    assert scored.filter((F.col("prediction") == 1.0) != (F.col("margin") > 0)).count() == 0
    trip = model_jobs.model_save_load_roundtrip_job(spark, mid_dir).first()
    assert trip.n_scored == trip.n_same == n_clean
    store = model_jobs.backfill_store_from_crawl_job(spark, mid_dir)
    assert store.count() == n_clean
    assert set(r.sentiment for r in store.select("sentiment").distinct().collect()) <= {"0.0", "1.0"}


def test_alternative_classifiers_predict(spark, mid_dir):
    lr = model_jobs.fit_logistic_regression_job(spark, mid_dir).collect()
    assert lr and all(0.0 <= r.probability <= 1.0 for r in lr)
    assert all((r.prediction == 1.0) == (r.probability > 0.5) for r in lr)
    rf1 = sorted(model_jobs.fit_random_forest_job(spark, mid_dir).collect())
    assert rf1 and all(r.prediction in (0.0, 1.0) for r in rf1)


def test_trend_breakdowns_add_up(spark, mid_dir):
    import re
    from collections import Counter

    from postpulse.plans import trend_jobs
    share = model_jobs.score_crawl_share_job(spark, mid_dir).first()
    days = trend_jobs.daily_sentiment_job(spark, mid_dir)
    totals = days.agg(F.sum("n_posts").alias("n"), F.sum("n_positive").alias("p")).first()
    assert (totals.n, totals.p) == (share.n_total, share.n_positive)
    got = {r.hashtag: (r.n_posts, r.n_positive) for r in trend_jobs.hashtag_sentiment_job(spark, mid_dir).collect()}
    # Copies of an id share text and hashtags, so predictions pair by id.
    tags_of = {r.id: r.hashtags for r in spark.read.parquet(f"{mid_dir}/crawl_posts.parquet").collect()}
    want_n, want_p = Counter(), Counter()
    for r in model_jobs.score_posts_job(spark, mid_dir).select("id", "prediction").collect():
        for tag in {t.lower() for t in re.findall(r"'([^']*)'", tags_of[r.id] or "")}:
            want_n[tag] += 1
            want_p[tag] += r.prediction == 1.0
    assert got == {t: (want_n[t], want_p[t]) for t in want_n}


def test_daily_sentiment_days_are_utc(spark, mid_dir):
    from postpulse.plans import trend_jobs
    crawl = spark.read.parquet(f"{mid_dir}/crawl_posts.parquet")
    utc_days = {r.d for r in crawl.select(F.expr("date_format(date, 'yyyy-MM-dd')").alias("d")).collect()}
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        days = {str(r.day) for r in trend_jobs.daily_sentiment_job(spark, mid_dir).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert days <= utc_days


def test_seeded_forest_is_repeatable(spark, mid_dir):
    from postpulse.plans.corpus import prepared_corpus
    prepared = prepared_corpus(spark, mid_dir)
    runs = []
    for _ in range(2):
        model = clf.train(prepared.part("train"), prepared.terms, clf.random_forest(),
                          n_rows=prepared.n_train, idf=prepared.idf)
        runs.append(sorted(clf.score(prepared.part("validation"), model, keep=["post_id"]).collect()))
    assert runs[0] == runs[1]


def test_author_sentiment_adds_up(spark, mid_dir):
    from postpulse.plans import trend_jobs
    share = model_jobs.score_crawl_share_job(spark, mid_dir).first()
    authors = trend_jobs.author_sentiment_job(spark, mid_dir)
    totals = authors.agg(F.sum("n_posts").alias("n"), F.sum("n_positive").alias("p")).first()
    assert (totals.n, totals.p) == (share.n_total, share.n_positive)
    assert authors.count() == model_jobs.cleaned_crawl(spark, mid_dir).join(
        spark.read.parquet(f"{mid_dir}/crawl_posts.parquet").select("id", "user_name").distinct(), "id"
    ).select("user_name").distinct().count()


def test_models_beat_the_majority_share_at_scale(spark):
    import os

    from tests.conftest import data_root
    big = os.path.join(data_root(), "sf0.1")
    summary = model_jobs.train_sentiment_model_job(spark, big).first()
    rows = model_jobs.fit_linear_svc_job(spark, big)
    n = rows.count()
    share_of_ones = 100.0 * rows.filter("label = 1.0").count() / n
    assert summary.n_validation == n >= 100
    assert summary.accuracy_pct > share_of_ones
    lr = model_jobs.fit_logistic_regression_job(spark, big)
    assert 100.0 * lr.filter("label = prediction").count() / n > share_of_ones



def test_fixed_weights_equal_fitted_idf(spark, mid_dir):
    from postpulse.plans.corpus import prepared_corpus
    prepared = prepared_corpus(spark, mid_dir)
    fitted = clf.train(prepared.part("train"), prepared.terms, clf.linear_svc(max_iter=5), n_rows=prepared.n_train)
    idf_stage = fitted.stages[2]
    assert [round(x, 12) for x in idf_stage.idf.toArray()] == [round(x, 12) for x in prepared.idf]


def test_scoring_loads_a_model_that_was_trained_before(spark, small_dir, monkeypatch):
    models = fresh_dir(spark, "test/models")
    model_jobs.train_sentiment_model_job(spark, small_dir, models=models).collect()
    monkeypatch.setattr(model_jobs, "_FITTED", {})
    monkeypatch.setattr(model_jobs.clf, "train", None)     # fitting again would fail
    assert model_jobs.score_crawl_share_job(spark, small_dir, models=models).count() > 0


def test_training_reads_a_grown_corpus(spark, small_dir):
    folder = fresh_dir(spark, "test/grown")
    posts = spark.read.parquet(f"{small_dir}/training_posts.parquet")
    posts.limit(300).write.parquet(f"{folder}/training_posts.parquet")
    before = model_jobs.train_sentiment_model_job(spark, folder).first()
    posts.write.mode("append").parquet(f"{folder}/training_posts.parquet")
    assert model_jobs.train_sentiment_model_job(spark, folder).first().n_train > before.n_train


def test_boosted_trees_fit_and_predict(spark, small_dir):
    prepared = prepared_corpus(spark, small_dir)
    model = clf.train(prepared.part("train"), prepared.terms, clf.boosted_trees(max_iter=2), idf=prepared.idf)
    predictions = clf.score(prepared.part("train"), model, keep=["post_id"])
    assert {r.prediction for r in predictions.select("prediction").distinct().collect()} <= {0.0, 1.0}


def test_texts_are_split_once_per_fit(spark):
    # Made-up posts for the test.
    posts = spark.createDataFrame(POLARITY, "target string, text string")
    terms = fx.vocabulary_list(fx.fit_vocabulary(fx.with_tokens(posts)))
    seen = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(text):
        seen.add(1)
        return text

    for classifier in (clf.linear_svc(max_iter=3), clf.random_forest(num_trees=2)):
        before = seen.value
        clf.train(posts.withColumn("text", counted("text")), terms, classifier, idf=[1.0] * len(terms))
        assert seen.value - before == len(POLARITY)


def test_tree_partitions_are_bounded_in_cells(spark):
    rows = spark.range(8).repartition(2)
    assert clf.tree_partitions(rows, 100, 300).rdd.getNumPartitions() == 1
    assert clf.tree_partitions(rows, 1_000_000, 640).rdd.getNumPartitions() == 10


def test_compared_classifiers_share_their_features(spark, small_dir, monkeypatch):
    made = []
    features = clf.training_features
    monkeypatch.setattr(clf, "training_features", lambda *a, **k: made.append(1) or features(*a, **k))
    monkeypatch.setattr(model_jobs, "_FITTED", {})
    trees = clf.boosted_trees
    monkeypatch.setattr(clf, "boosted_trees", lambda: trees(max_iter=2))
    rows = model_jobs.compare_classifiers_job(spark, small_dir).collect()
    assert [r.model for r in rows] == list(clf.CLASSIFIER_NAMES)
    assert len(made) == 1 and len({r.n_validation for r in rows}) == 1


def test_posts_of_one_row_group_are_prepared_by_many_tasks(spark, monkeypatch):
    # Made-up posts for the test.
    folder = fresh_dir(spark, "test/one_row_group")
    posts = spark.range(0, 4_000, 1, 1).select(
        F.when(F.col("id") % 2 == 0, "0").otherwise("4").alias("target"), F.col("id").alias("post_id"),
        F.concat(F.lit("post number "), F.sha2(F.col("id").cast("string"), 256)).alias("text"))
    posts.write.parquet(f"{folder}/training_posts.parquet")
    monkeypatch.setattr(tables, "ROWS_PER_TASK", 500)
    was = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        corpus = labelled_corpus(spark, folder)
        sizes = [r["count"] for r in corpus.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", was)
    assert sum(sizes) == 4_000 and max(sizes) <= 1_000
