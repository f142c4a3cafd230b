"""Jobs that keep store and model in shape: recovery, rescoring, tuning, drift, weights, CSV runs."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from postpulse.operators import features as fx
from postpulse.operators import results as rs
from postpulse.operators.retweets import retweet_spread
from postpulse.plans import io_jobs, model_jobs, post_jobs, trend_jobs
from postpulse.session import fresh_dir
from postpulse.sources.csv_files import write_csv
from postpulse.sources.tables import read_table

START = dt.datetime(2026, 3, 1)


def _spread_by_hand(rows):
    """Follow every retweet step by step."""
    posts = {}
    for post_id, received, user, created, parent in sorted(rows, key=lambda r: r[1]):
        posts.setdefault(post_id, (user, created, parent))
    found = defaultdict(list)
    for post_id, (user, created, parent) in posts.items():
        seen, at = [], post_id
        while posts[at][2] in posts and at not in seen:
            seen.append(at)
            at = posts[at][2]
        if seen and at not in seen:
            found[at].append((user, created, len(seen)))
    return {(p, len(v), len({u for u, _, _ in v}), max(s for _, _, s in v), max(c for _, c, _ in v))
            for p, v in found.items()}


def test_retweets_are_traced_to_their_original(spark):
    parents = {n: n - 1 for n in range(2, 40)}                            # one long chain
    parents |= {n: 100 for n in range(101, 130)}                          # one popular original
    parents |= {201: 202, 202: 203, 203: 201, 204: 201, 205: 205}         # circles, and a way into one
    parents |= {301: 999, 302: 301}                                       # the first one's original is unknown
    rows = [(n, START + dt.timedelta(seconds=n), f"user{n % 7}", START - dt.timedelta(minutes=n), parents.get(n))
            for n in [1, 100, *parents]]
    rows += [(n, received + dt.timedelta(days=1), user, created, parent)  # delivered again
             for n, received, user, created, parent in rows[::3]]
    posts = spark.createDataFrame(rows, "post_id long, received_at timestamp, user_name string, "
                                        "created_at timestamp, retweet_of long")
    got = {tuple(r) for r in retweet_spread(posts).collect()}
    assert got == _spread_by_hand(rows)
    assert retweet_spread(posts.limit(0)).count() == 0


def test_first_terms_cut_across_ranges(spark):
    terms = spark.range(1000).select(F.md5(F.col("id").cast("string")).alias("term"))
    ordered = sorted(r.term for r in terms.collect())
    for n in (1, 499, 1000):
        assert sorted(r.term for r in fx.first_terms(terms, n).collect()) == ordered[:n]


def test_recovery_adds_each_missing_post_once(spark, small_dir):
    store = fresh_dir(spark, "test/recovered")
    got = model_jobs.recover_missed_posts_job(spark, small_dir, store).collect()
    due = {r.post_id for r in post_jobs.posts_to_score(spark, small_dir, "post_id").collect()}
    stored = {r.post_id for r in rs.valid_results(read_table(spark, small_dir, "result_docs")).collect()}
    assert sorted(r.post_id for r in got) == sorted(due - stored) and got
    assert model_jobs.recover_missed_posts_job(spark, small_dir, store).count() == 0


def test_rescored_store_is_readable_and_stable(spark, odd_dir, small_dir):
    for data_dir in (small_dir, odd_dir):
        docs = read_table(spark, data_dir, "result_docs")
        out, aside = fresh_dir(spark, "test/rescored"), fresh_dir(spark, "test/set_aside")
        got = model_jobs.rescore_result_store_job(spark, data_dir, out, aside).collect()
        assert len(got) + spark.read.parquet(aside).count() == docs.count()
        new_docs = spark.read.parquet(out)
        assert rs.read_strict(new_docs).count() == len(got)
        assert len({(r.text, r.sentiment) for r in got}) == len({r.text for r in got})
        model = model_jobs.clf.load_model(model_jobs.saved_model_path(spark, data_dir))
        again = model_jobs.clf.score(rs.scorable_results(new_docs), model, ["orig_text", "old_sentiment"]).collect()
        assert len(again) == len(got) and all(str(r.prediction) == r.old_sentiment for r in again)


def test_misnamed_text_and_odd_sentiments_are_rescored(spark):
    # Documents made up for this test.
    bodies = {"a": '{"title": "good day", "sentiment": null}', "b": '{"tweet": "x y", "title": "z", "sentiment": "1"}',
              "c": '{"tweet": 5}', "d": '{"tweet": "cut', "e": '{"tweet": "@someone", "sentiment": "1.0"}'}
    docs = spark.createDataFrame([(k, START, b) for k, b in bodies.items()],
                                 "doc_id string, inserted_at timestamp, body string")
    assert {(r.doc_id, r.orig_text, r.old_sentiment) for r in rs.scorable_results(docs).collect()} == {
        ("a", "good day", None), ("b", "x y", "1")}
    assert {(r.doc_id, r.reason) for r in rs.quarantine_unscorable(docs).collect()} == {
        ("c", "missing_text"), ("d", "bad_json"), ("e", "no_words")}


def test_term_weights_add_up_to_the_margin(spark, small_dir):
    rows = model_jobs.model_term_weights_job(spark, small_dir).collect()
    weights = {r.term: r.weight for r in rows}
    assert len(weights) == len(rows) and [r.doc_count for r in rows if r.term is None] == [None]
    scored = fx.with_tokens(model_jobs.score_posts_job(spark, small_dir)).select("tokens", "margin").collect()
    for row in scored:
        parts = [weights[None], *(weights.get(token, 0.0) for token in row.tokens)]
        assert abs(sum(parts) - row.margin) <= 1e-6 * max(1, sum(map(abs, parts)))


def test_drift_counts_unknown_and_rare_tokens(spark, small_dir):
    known = {r.term: r.doc_count for r in model_jobs.saved_vocabulary(spark, small_dir).collect()}
    want = defaultdict(Counter)
    for row in fx.with_tokens(post_jobs.posts_to_score(spark, small_dir, "created_at")).collect():
        day = row.created_at.date()  # the session and this process run in UTC
        week = want[day - dt.timedelta(days=day.weekday())]
        week["rows"] += 1
        week["tokens"] += len(row.tokens)
        week["unknown"] += sum(t not in known for t in row.tokens)
        week["rare"] += sum(known.get(t, 5) < 5 for t in row.tokens)
    got = {r.week_start: (r.n_rows, r.n_tokens, r.n_unknown, r.n_rare)
           for r in trend_jobs.vocabulary_drift_job(spark, small_dir).collect()}
    assert got == {k: (v["rows"], v["tokens"], v["unknown"], v["rare"]) for k, v in want.items()}


def test_csv_files_give_the_predictions_of_the_tables(spark, small_dir):
    labelled, crawl = fresh_dir(spark, "test/labelled_csv"), fresh_dir(spark, "test/crawl_csv")
    columns = ["target", "post_id", "posted", "query_flag", "user_name", "text"]
    rows = read_table(spark, small_dir, "training_posts").select(columns)
    write_csv(rows.withColumn("text", F.regexp_replace("text", r"\s", " ")), labelled, header=False)
    write_csv(read_table(spark, small_dir, "crawl_posts"), crawl, header=True)
    models = fresh_dir(spark, "test/csv_models")
    with pytest.raises(ValueError, match="no saved model"):
        io_jobs.score_csv_job(spark, crawl, models)
    report = io_jobs.train_from_csv_job(spark, labelled, models).first()
    assert report.n_train == model_jobs.prepared_corpus(spark, small_dir).n_train
    got = Counter((r.id, r.text, r.prediction) for r in io_jobs.score_csv_job(spark, crawl, models).collect())
    want = Counter((str(r.id), r.orig_text, r.prediction)
                   for r in model_jobs.score_posts_job(spark, small_dir).collect())
    assert sum((got & want).values()) >= 0.99 * want.total() and got.total() == want.total()
    assert io_jobs.score_csv_share_job(spark, crawl, models).first().n_total == want.total()


def test_tuning_scores_every_training_row_once(spark, small_dir, monkeypatch):
    fit = model_jobs.clf.linear_svc
    monkeypatch.setattr(model_jobs.clf, "linear_svc", lambda reg_param: fit(max_iter=3, reg_param=reg_param))
    models = fresh_dir(spark, "test/tuned")
    rows = model_jobs.tune_sentiment_model_job(spark, small_dir, models).collect()
    train = model_jobs.prepared_corpus(spark, small_dir)
    assert [r.reg_param for r in rows] == [0.01, 0.1, 1.0]
    assert {r.n_scored for r in rows} == {train.n_train}
    best = max(rows, key=lambda r: (r.n_correct, r.reg_param))
    assert [r.reg_param for r in rows if r.chosen] == [best.reg_param]
    share = train.part("train").agg(F.avg((F.col("target") == "4").cast("int"))).first()[0]
    assert best.accuracy_pct > 100 * share
    assert model_jobs.newest_version(spark, models)


def test_tuning_works_out_features_once_per_fold(spark, small_dir, monkeypatch):
    made, features, fit = [], model_jobs.clf.training_features, model_jobs.clf.linear_svc
    monkeypatch.setattr(model_jobs.clf, "training_features", lambda *a, **k: made.append(1) or features(*a, **k))
    monkeypatch.setattr(model_jobs.clf, "linear_svc", lambda reg_param: fit(max_iter=2, reg_param=reg_param))
    model_jobs.tune_sentiment_model_job(spark, small_dir, fresh_dir(spark, "test/tuned_once")).collect()
    assert len(made) == model_jobs.FOLDS + 1    # and once for the chosen model
