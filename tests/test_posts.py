"""Language and keyword filters, flattening and phrase counts."""

from __future__ import annotations

import datetime as dt
import json
import random
import re

from pyspark.sql import functions as F

from postpulse.functions.tokens import keyword_tokens
from postpulse.operators import posts as ps
from postpulse.plans import post_jobs
from postpulse.sources.phrases import normalize_phrases
from postpulse.sources.tables import STREAM_POSTS_SCHEMA, read_table
from tests.oracle import assert_matches

T0 = dt.datetime(2026, 1, 5, 12, 0, 0)

# Made-up posts for the test: (post_id, text, lang, place).
POSTS = [
    (1, "@ann got my SHOT!", "en", ("p1", "Boston", "US", "US", "city")),
    (2, "vaccine for #covid", "en", None),
    (3, "booster day", "en", None),
    (4, "nice screenshot", "en", None),
    (5, "mi #booster", "es", None),
    (6, "#Booster done", None, None),
    (7, "@shot", "en", None),
    (8, None, "en", None),
    (9, "covid-vaccine news", "EN", ("p2", None, None, None, None)),
]


def _posts(spark):
    rows = [(pid, T0, T0, "u", lang, text, place, None) for pid, text, lang, place in POSTS]
    return spark.createDataFrame(rows, STREAM_POSTS_SCHEMA)


def _phrases(spark, lines):
    return normalize_phrases(spark.createDataFrame(list(enumerate(lines, 1)), "line_no int, phrase string"))


def test_phrase_normalization(spark):
    got = {r.phrase: (r.terms, r.first_line)
           for r in _phrases(spark, ["#Jab ", "  #jab", "", "Flu  Shot", "   "]).collect()}
    assert got == {"#jab": (["#jab"], 1), "flu  shot": (["flu", "shot"], 4)}


def test_keyword_rules(spark):
    phrases = _phrases(spark, ["#booster", "Shot", "Covid vaccine"])
    kept = {r.post_id for r in ps.filter_keywords(_posts(spark), phrases).collect()}
    assert kept == {1, 2, 5, 6, 7, 9}
    english = ps.filter_language(ps.filter_keywords(_posts(spark), phrases))
    assert {r.post_id for r in english.collect()} == {1, 2, 7}


def test_empty_phrase_list_keeps_everything(spark):
    phrases = _phrases(spark, ["", "  "])
    assert ps.filter_keywords(_posts(spark), phrases).count() == len(POSTS)


def test_long_phrase_lists_match_like_plain_python(spark, mid_dir):
    rows = spark.read.parquet(f"{mid_dir}/stream_posts.parquet").select("post_id", "text").limit(1500).collect()
    tokens = [{t.lower() for t in re.findall(r"[#@]?\w+", r.text or "")} for r in rows]
    words = sorted({t for found in tokens for t in found if t.isascii()})
    rng = random.Random(2)
    phrases = {" ".join(rng.sample(words, rng.choice([1, 2, 2, 3]))) for _ in range(3000)} | {
        " ".join(rng.sample(sorted(found), 2)) for found in tokens if len(found) > 1}
    listed = [(phrase, phrase.split()) for phrase in sorted(phrases)]
    forms = {p: [{t} if t[0] in "#@" else {t, f"#{t}", f"@{t}"} for t in terms] for p, terms in listed}
    want = [sorted(p for p, terms in forms.items() if all(found & form for form in terms)) for found in tokens]
    got = ps.with_matched_phrases(spark.createDataFrame(rows), spark.createDataFrame(listed, "phrase string, "
                                  "terms array<string>")).select("matched").collect()
    assert [sorted(r.matched) for r in got] == want and sum(map(len, want)) > 1000


def test_phrases_that_match_nothing_change_nothing(spark, small_dir):
    posts = read_table(spark, small_dir, "stream_posts")
    phrases = post_jobs.tracked_phrases(spark, small_dir)
    unused = spark.range(6000).select(F.concat(F.lit("zzz"), "id").alias("phrase")).withColumn(
        "terms", F.array("phrase"))
    longer = phrases.select("phrase", "terms").union(unused)
    want = sorted(r.text for r in ps.filter_keywords(posts, phrases).select("text").collect())
    assert want and want == sorted(r.text for r in ps.filter_keywords(posts, longer).select("text").collect())


def test_jobs_match_sql(spark, mid_dir, odd_dir):
    for d in (mid_dir, odd_dir):
        assert_matches(post_jobs.filter_language_job(spark, d), d, post_jobs.FILTER_LANGUAGE_SQL)
        assert_matches(post_jobs.read_tracked_phrases_job(spark, d), d, post_jobs.READ_TRACKED_PHRASES_SQL)
        assert_matches(post_jobs.filter_keywords_job(spark, d), d, post_jobs.FILTER_KEYWORDS_SQL)
        assert_matches(post_jobs.keyword_hit_counts_job(spark, d), d, post_jobs.KEYWORD_HIT_COUNTS_SQL)


def test_flatten_posts(spark, mid_dir):
    raw = spark.read.parquet(f"{mid_dir}/stream_posts.parquet")
    expected = [(r.post_id, r.text, None if r.place is None else
                 {k: v for k, v in r.place.asDict().items() if v is not None}) for r in raw.collect()]
    got = [(r.post_id, r.text, None if r.geo_location is None else
            {k: v for k, v in json.loads(r.geo_location).items() if v is not None})
           for r in post_jobs.flatten_posts_job(spark, mid_dir).collect()]
    key = lambda t: (t[0], t[1] or "", json.dumps(t[2], sort_keys=True))
    assert sorted(got, key=key) == sorted(expected, key=key)


def test_stream_filter_funnel_laws(spark, mid_dir):
    row = post_jobs.stream_filter_funnel_job(spark, mid_dir).first()
    assert row.n_raw >= row.n_english >= row.n_matched >= row.n_clean
    assert row.n_english == post_jobs.filter_language_job(spark, mid_dir).count()
    posts = spark.read.parquet(f"{mid_dir}/stream_posts.parquet")
    english_matched = ps.filter_keywords(ps.filter_language(posts), post_jobs.tracked_phrases(spark, mid_dir))
    assert row.n_matched == english_matched.count()


def test_keyword_tokens_are_whole_tokens(spark):
    texts = ["#jabdays and boosters", "#JabDay!", "flu-shot", "jab_day", "ĴAB ünd"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = [r.t for r in df.select(keyword_tokens(F.col("text")).alias("t")).collect()]
    want = [[m.lower() for m in re.findall(r"[#@]?[\w]+", t)] for t in texts]
    assert got == want


def test_stream_late_arrivals_match_python(spark, mid_dir):
    from collections import defaultdict
    rows = spark.read.parquet(f"{mid_dir}/stream_posts.parquet").select("created_at", "received_at").collect()
    want = defaultdict(lambda: [0, 0, 0.0])
    for r in rows:
        day = r.received_at.date()
        delay = (r.received_at - r.created_at).total_seconds()
        want[day][0] += 1
        want[day][1] += delay > 3600
        want[day][2] = max(want[day][2], delay / 3600)
    got = {r.day: (r.n_deliveries, r.n_late, round(r.max_delay_hours, 6))
           for r in post_jobs.stream_late_arrivals_job(spark, mid_dir).collect()}
    assert got == {d: (a, b, round(c, 6)) for d, (a, b, c) in want.items()}


def test_read_phrase_file(spark):
    import os
    import tempfile

    from postpulse.sources.phrases import read_phrase_file
    folder = tempfile.mkdtemp(prefix="postpulse-phrases-")
    with open(os.path.join(folder, "phrases.txt"), "w", encoding="utf-8") as fh:
        fh.write("#JabDay\nflu shot\n\n  #jabday  \nBooster\n")
    got = {r.phrase: (r.terms, r.first_line) for r in read_phrase_file(spark, folder).collect()}
    assert got == {"#jabday": (["#jabday"], 1), "flu shot": (["flu", "shot"], 2), "booster": (["booster"], 5)}
