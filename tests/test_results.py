"""Result store: validity, counts, listings, de-duplication and merges."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from postpulse.operators import results as rs
from postpulse.operators.merge import merge_latest
from postpulse.session import fresh_dir

T0 = dt.datetime(2026, 3, 1, 12, 0, 0)

# Made-up stored documents for the test: (doc_id, seconds after T0, body).
DOCS = [
    ("a1", 0, '{"tweet":"2020 was hard","sentiment":"1.0"}'),
    ("a2", 1, '{"tweet":"100 doses","sentiment":"0.0"}'),
    ("a3", 2, '{ "sentiment" : "1.0", "tweet" : "150 sites open" }'),
    ("b1", 3, '{"tweet":"no class"}'),
    ("b2", 4, '{"title":"old name","sentiment":"1.0"}'),
    ("b3", 5, '{"tweet":"null class","sentiment":null}'),
    ("b4", 6, '{"tweet":"int class","sentiment":"1"}'),
    ("b5", 7, '{"tweet":"cut off","sent'),
    ("b6", 8, '["tweet","sentiment"]'),
    ("b7", 9, '{"tweet":"number","sentiment":1.0}'),
    ("b8", 10, '{"tweet":null,"sentiment":"0.0"}'),
    ("c1", 100, '{"tweet":"again","sentiment":"0.0","post_id":7,"geo_location":"Place(name=X)"}'),
    ("c2", 130, '{"tweet":"again","sentiment":"0.0","post_id":7,"geo_location":"Place(name=X)"}'),
    ("c3", 200, '{"tweet":"again","sentiment":"0.0","post_id":7,"geo_location":"Place(name=X)"}'),
    ("c4", 200, '{"tweet":"again","sentiment":"0.0","post_id":7,"geo_location":"Place(name=X)"}'),
    ("c5", 260, '{"tweet":"late","sentiment":"1.0","post_id":7,"geo_location":null}'),
]


@pytest.fixture()
def docs(spark):
    rows = [(d, T0 + dt.timedelta(seconds=s), b) for d, s, b in DOCS]
    return spark.createDataFrame(rows, "doc_id string, inserted_at timestamp, body string")


def test_validity_and_reasons(docs):
    reasons = {r.doc_id: r.reason for r in rs.quarantine(docs).collect()}
    assert reasons == {"b1": "missing_sentiment", "b2": "missing_tweet", "b3": "missing_sentiment",
                       "b4": "bad_sentiment", "b5": "bad_json", "b6": "bad_json",
                       "b7": "bad_sentiment", "b8": "missing_tweet"}
    tally = {r.polarity: r.n for r in rs.sentiment_tally(rs.valid_results(docs)).collect()}
    assert tally == {"positive": 3, "negative": 5}


def test_tally_has_both_classes_when_empty(docs):
    empty = rs.valid_results(docs.filter("doc_id = 'none'"))
    assert sorted((r.polarity, r.n) for r in rs.sentiment_tally(empty).collect()) == \
        [("negative", 0), ("positive", 0)]
    assert rs.positive_share(empty).first().positive_pct is None


def test_polarity_split_reads_numbers(docs):
    got = {r.doc_id: r.polarity for r in rs.split_by_polarity(docs).collect()}
    assert got["a1"] == "positive" and got["a2"] == "negative"
    assert got["b4"] == "positive" and got["b7"] == "positive"
    assert "b3" not in got and "b5" not in got and "b2" not in got


def test_strict_read_fails_and_names_document(spark, docs):
    for use in (lambda d: d.count(), lambda d: d.take(5), lambda d: d.collect()):
        with pytest.raises(ValueError, match="b1|b2|b3|b5|b6|b8"):
            use(rs.read_strict(docs))
    fine = rs.read_strict(docs.filter(F.col("doc_id").isin("a1", "a2", "b4")))
    assert sorted(r.sentiment for r in fine.collect()) == ["0.0", "1", "1.0"]


def test_reinserts(docs):
    kept = sorted(r.doc_id for r in rs.drop_reinserts(docs).collect())
    # c2 is 30 s after c1; c3 is 70 s after c2; c4 ties c3 at the same time.
    assert kept == ["a1", "a2", "a3", "c1", "c3", "c5"]


def test_reinserts_over_slot_boundaries(spark):
    # Made-up copies 50 s apart cross several 60-second slots.
    rows = [(f"d{i}", T0 + dt.timedelta(seconds=50 * i), '{"tweet":"x","sentiment":"1.0"}') for i in range(6)]
    rows.append(("e0", T0 + dt.timedelta(seconds=1000), '{"tweet":"x","sentiment":"1.0"}'))
    df = spark.createDataFrame(rows, "doc_id string, inserted_at timestamp, body string")
    assert sorted(r.doc_id for r in rs.drop_reinserts(df).collect()) == ["d0", "e0"]


def test_merge_is_idempotent(spark, mid_dir):
    crawl = spark.read.parquet(f"{mid_dir}/crawl_posts.parquet")
    table = fresh_dir(spark, "test/merge")
    order = [F.col("retweets"), F.col("favorites")]
    first = sorted(merge_latest(spark, crawl, table, "id", order).collect())
    again = sorted(merge_latest(spark, crawl, table, "id", order).collect())
    assert first == again
    assert len(first) == crawl.select("id").distinct().count()
    bumped = crawl.limit(5).withColumn("retweets", F.col("retweets") + 1000)
    merged = merge_latest(spark, bumped, table, "id", order)
    ids = [r.id for r in bumped.collect()]
    assert merged.count() == len(first)
    assert merged.filter(F.col("id").isin(ids) & (F.col("retweets") < 1000)).count() == 0


def test_latest_results_cut_is_exact(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/result_docs.parquet")
    want = rs.latest_results(rs.valid_results(docs), 3).collect()
    got = rs.latest_valid_results(docs, 3).collect()
    assert got == want
    assert rs.latest_valid_results(docs, 10 ** 6).count() == rs.valid_results(docs).count()


def test_merge_rewrites_only_touched_buckets(spark, mid_dir):
    import os

    from postpulse.operators.merge import BUCKET_COLUMN
    crawl = spark.read.parquet(f"{mid_dir}/crawl_posts.parquet")
    table = fresh_dir(spark, "test/merge_buckets")
    order = [F.col("retweets"), F.col("favorites")]
    merge_latest(spark, crawl, table, "id", order)
    by_day = fresh_dir(spark, "test/merge_days")
    merge_latest(spark, crawl, by_day, "id", order, partition=F.to_date("date"))
    one_day = crawl.orderBy(F.col("date").desc()).limit(3).withColumn("favorites", F.col("favorites") + 1)
    merged = merge_latest(spark, one_day, by_day, "id", order, partition=F.to_date("date"))
    assert merged.count() == crawl.select("id").distinct().count()
    local = table.replace("file:", "")

    def files():
        return {d: sorted(os.listdir(os.path.join(local, d)))
                for d in os.listdir(local) if d.startswith(BUCKET_COLUMN)}

    before = files()
    one = crawl.limit(1).withColumn("retweets", F.col("retweets") + 1)
    merge_latest(spark, one, table, "id", order)
    after = files()
    changed = [d for d in before if before[d] != after[d]]
    assert len(changed) == 1
    assert spark.read.parquet(table).count() == crawl.select("id").distinct().count()


def test_bounded_listing(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/result_docs.parquet")
    valid_ids = {r.doc_id for r in rs.valid_results(docs).collect()}
    listed = rs.list_valid_results(docs.select("doc_id", "inserted_at", "body"), 5)
    rows = listed.collect()
    assert len(rows) == 5
    assert all(r.sentiment in ("0.0", "1.0") for r in rows)
    every = rs.list_valid_results(docs, 10 ** 6).count()
    assert every == len(valid_ids)


def test_hot_body_and_hot_key(spark):
    # Made-up store: one body is a third of all documents, stored every 20 s
    # with a longer pause after every 50th copy; the rest are distinct.
    hot = '{"tweet":"retry storm","sentiment":"1.0"}'
    rows, t = [], 0
    for i in range(600):
        t += 90 if i % 50 == 0 else 20
        rows.append((f"h{i:04d}", T0 + dt.timedelta(seconds=t), hot))
    for i in range(1200):
        rows.append((f"u{i:04d}", T0 + dt.timedelta(seconds=7 * i), f'{{"tweet":"post {i}","sentiment":"0.0"}}'))
    df = spark.createDataFrame(rows, "doc_id string, inserted_at timestamp, body string").repartition(7)
    kept = {r.doc_id for r in rs.drop_reinserts(df).collect()}
    want = {f"u{i:04d}" for i in range(1200)} | {f"h{i:04d}" for i in range(0, 600, 50)}
    assert kept == want

    from postpulse.operators.merge import latest_per_key
    keyed = spark.createDataFrame([(1 if i % 3 == 0 else i, i) for i in range(3000)], "k long, v long")
    best = {r.k: r.v for r in latest_per_key(keyed.repartition(5), "k", [F.col("v")]).collect()}
    assert best[1] == 2997 and len(best) == 2000
