"""Labelled corpus: trainable rows, quarantine, split and label profiles."""

from __future__ import annotations

from pyspark.sql import functions as F

from postpulse.operators import labelled as lb
from postpulse.plans import labelled_jobs
from tests.oracle import assert_matches


def test_jobs_match_sql(spark, mid_dir):
    assert_matches(labelled_jobs.label_balance_job(spark, mid_dir), mid_dir, labelled_jobs.LABEL_BALANCE_SQL)
    assert_matches(labelled_jobs.split_dataset_job(spark, mid_dir), mid_dir, labelled_jobs.SPLIT_DATASET_SQL)
    assert_matches(labelled_jobs.prepare_labelled_job(spark, mid_dir), mid_dir,
                   labelled_jobs.PREPARE_LABELLED_SQL)
    assert_matches(labelled_jobs.index_labels_job(spark, mid_dir), mid_dir, labelled_jobs.INDEX_LABELS_SQL)


def test_odd_rows_match_sql(spark, odd_dir):
    assert_matches(labelled_jobs.label_balance_job(spark, odd_dir), odd_dir, labelled_jobs.LABEL_BALANCE_SQL)
    assert_matches(labelled_jobs.split_dataset_job(spark, odd_dir), odd_dir, labelled_jobs.SPLIT_DATASET_SQL)


def test_split_laws(spark, mid_dir):
    raw = spark.read.parquet(f"{mid_dir}/training_posts.parquet")
    a = lb.split_dataset(raw.repartition(1)).select("post_id", "target", "part")
    b = lb.split_dataset(raw.repartition(5, "text")).select("post_id", "target", "part")
    assert sorted(a.collect()) == sorted(b.collect())
    parts = a.groupBy("post_id").agg(F.count_distinct("part").alias("k"))
    assert parts.filter("k > 1").count() == 0
    assert set(r.part for r in a.select("part").distinct().collect()) <= {"train", "validation", "test"}


def test_quarantine_reasons(spark):
    # Made-up labelled rows for the test.
    rows = [("0", 1, "ok"), ("4", 2, "ok"), ("2", 3, "neutral"), (None, 4, "x"), ("4", 5, None), ("0", 1, "ok")]
    df = spark.createDataFrame(rows, "target string, post_id long, text string")
    kept = lb.prepare_labelled(df).collect()
    assert len(kept) == 3
    reasons = {r.post_id: r.reason for r in lb.quarantined_labelled(df).collect()}
    assert reasons == {3: "unknown_target", 4: "null_target", 5: "null_text"}
