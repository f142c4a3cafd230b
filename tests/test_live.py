"""Live results equal those of one pass, whatever the order of arrival."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from postpulse.operators.classifiers import load_model
from postpulse.plans import confidence_jobs, model_jobs, post_jobs
from postpulse.session import fresh_dir
from postpulse.sources.tables import read_table
from postpulse.streaming import jobs as sj
from postpulse.streaming import live as lv
from postpulse.streaming.sources import read_post_stream, run_to_end


@pytest.fixture(scope="module")
def stored(spark, mid_dir):
    """What the scoring stream stores, by post: writing time and sentiment."""
    model = load_model(model_jobs.saved_model_path(spark, mid_dir))
    rows = model_jobs.clf.score(post_jobs.posts_to_score(spark, mid_dir, "post_id", "created_at"), model,
                                ["post_id", "created_at", "orig_text"]).collect()
    return {r.post_id: r for r in rows}


def test_restarts_and_late_posts_leave_the_same_result(spark, mid_dir, stored):
    posts = read_table(spark, mid_dir, "stream_posts")
    model, phrases = load_model(model_jobs.saved_model_path(spark, mid_dir)), post_jobs.tracked_phrases(spark, mid_dir)
    source, run_dir = fresh_dir(spark, "test/live_source"), fresh_dir(spark, "test/live")
    # The newest posts come first, and some are delivered twice.
    for low, high in ((60, 100), (0, 30), (20, 60)):
        part = posts.where(F.col("post_id") % 100 >= low).where(F.col("post_id") % 100 < high)
        part.write.mode("append").parquet(source)
        run_to_end(lv.run_live_log(read_post_stream(spark, source), model, phrases, run_dir, available_now=True))
    want = Counter(r.created_at.replace(minute=r.created_at.minute // 10 * 10, second=0, microsecond=0)
                   for r in stored.values())
    positive = Counter(r.created_at.replace(minute=r.created_at.minute // 10 * 10, second=0, microsecond=0)
                       for r in stored.values() if r.prediction == 1.0)
    got = {r.window_start: r for r in lv.read_trend(spark, run_dir).collect()}
    assert {k: r.n_posts for k, r in got.items()} == want
    assert all(r.n_positive == positive[k] and r.positive_pct == 100 * positive[k] / want[k] for k, r in got.items())

    full = lv.retweets_in_full(lv.read_log(spark, run_dir)).collect()
    assert sorted(full) == sorted(sj.score_retweets_in_full_job(spark, mid_dir).collect()) and full
    spread = {r.post_id: r.n_retweets for r in post_jobs.retweet_spread_job(spark, mid_dir).collect()}
    assert Counter(r.original_id for r in full) == {i: n for i, n in spread.items() if i in stored}
    assert all((r.text, r.sentiment) == (stored[r.original_id].orig_text, str(stored[r.original_id].prediction))
               for r in full)


def test_a_delivery_is_scored_where_it_is_read(spark, mid_dir):
    model, phrases = load_model(model_jobs.saved_model_path(spark, mid_dir)), post_jobs.tracked_phrases(spark, mid_dir)
    posts = spark.read.parquet(f"{mid_dir}/stream_posts.parquet")
    scored = lv.scored_deliveries(posts, model, phrases)
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("FileScan") == 1
    assert scored.count() == posts.count()


def test_probabilities_rise_with_the_margin(spark, mid_dir):
    scored = sorted(confidence_jobs.score_with_probability_job(spark, mid_dir).collect(), key=lambda r: r.margin)
    assert len(scored) == model_jobs.score_posts_job(spark, mid_dir).count()
    assert all(0 <= a.probability <= b.probability <= 1 for a, b in zip(scored, scored[1:]))
    share = confidence_jobs.expected_sentiment_share_job(spark, mid_dir).first()
    assert share.n_scored == len(scored)
    assert abs(share.expected_positive_pct - 100 * sum(r.probability for r in scored) / len(scored)) < 1e-6


def test_doubtful_labels(spark, mid_dir):
    doubted = confidence_jobs.find_label_errors_job(spark, mid_dir).collect()
    corpus = model_jobs.prepared_corpus(spark, mid_dir).corpus
    rows = corpus.join(spark.createDataFrame([(r.post_id, r.target) for r in doubted], "post_id long, target string"),
                       ["post_id", "target"], "left_semi").count()
    assert all((r.margin > 0) == (r.target == "0") for r in doubted)
    assert len({(r.post_id, r.target) for r in doubted}) == len(doubted)
    assert 1 - rows / corpus.count() > corpus.where("target = '4'").count() / corpus.count()
