"""Influence, phrase audience and hashtag suggestions against plain Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

from postpulse.functions.text import clean_text, is_kept
from postpulse.operators import audience, influence, suggestions
from postpulse.plans import post_jobs
from postpulse.sources.tables import read_table
from pyspark.sql import functions as F

# A made-up circle, a dead end, a user who retweets only themselves and a repeated delivery.
RETWEETS = [(1, "ann", None), (2, "bob", 1), (3, "cat", 2), (4, "ann", 3), (5, "dan", 1), (6, "eve", 6), (7, "bob", 5),
            (8, "bob", 1), (8, "bob", 1), (9, "fay", 99), (10, "gus", 2), (11, "dan", 3), (12, "ann", 1)]


def plain_influence(links: Counter) -> dict:
    users = {u for link in links for u in link}
    total = Counter()
    for (source, _), n in links.items():
        total[source] += n
    value = dict.fromkeys(users, 1.0)
    for _ in range(300):
        loose = sum(value[u] for u in users if not total[u]) / len(users)
        value = {v: 0.15 + 0.85 * (loose + sum(value[s] * n / total[s] for (s, t), n in links.items() if t == v))
                 for v in users}
    return value


def test_influence_solves_its_equation(spark):
    at = dt.datetime(2026, 1, 5)
    posts = spark.createDataFrame([(i, at, user, of) for i, user, of in RETWEETS],
                                  "post_id long, received_at timestamp, user_name string, retweet_of long")
    got = {r.user_name: r for r in influence.influence(influence.retweet_links(posts)).collect()}
    author = {i: user for i, user, _ in RETWEETS}
    links = Counter((user, author[of]) for i, user, of in set(RETWEETS) if of in author and author[of] != user)
    want = plain_influence(links)
    assert got.keys() == want.keys()
    assert all(abs(got[u].influence / want[u] - 1) < 1e-3 for u in want)
    assert {u: r.n_retweets for u, r in got.items()} == {u: sum(n for (_, t), n in links.items() if t == u)
                                                          for u in want}
    assert influence.influence(influence.retweet_links(posts.limit(0))).count() == 0


def test_phrase_audience_is_close_to_the_exact_count(spark, mid_dir, tmp_path):
    sketches = str(tmp_path / "sketches")
    got = {(r.phrase, r.day): r.n_authors for r in post_jobs.phrase_audience_job(spark, mid_dir, sketches).collect()}
    posts = read_table(spark, mid_dir, "stream_posts")
    matched = post_jobs.ps.with_matched_phrases(posts.where("lang = 'en'"), post_jobs.tracked_phrases(spark, mid_dir))
    authors = defaultdict(set)
    for r in matched.select(F.explode("matched").alias("phrase"), "created_at", "user_name").collect():
        authors[r.phrase, r.created_at.date()].add(r.user_name)
    assert got.keys() == authors.keys()
    for (phrase, day), n in got.items():
        exact = len(set().union(*(authors.get((phrase, day - dt.timedelta(k)), ()) for k in range(30))))
        assert abs(n - exact) <= max(2, 0.05 * exact)
    first, last = dt.date(2026, 2, 1), dt.date(2026, 4, 15)
    for row in audience.audience_between(spark.read.parquet(sketches), first, last).collect():
        exact = len(set().union(*(found for (p, day), found in authors.items()
                                  if p == row.phrase and first <= day <= last)))
        assert abs(row.n_authors - exact) <= max(2, 0.05 * exact)


def test_suggested_hashtags(spark):
    texts = ["#New jab for all", "so #new #New", "#jab day", "see https://lnk.example/#frag &#39;x", "#new again", "x"]
    posts = spark.createDataFrame(
        [(i, dt.datetime(2026, 1, 5), f"u{i % 2}", "en" if i != 4 else "de", text) for i, text in enumerate(texts)]
        + [(1, dt.datetime(2026, 1, 6), "later", "en", "#other")],
        "post_id long, received_at timestamp, user_name string, lang string, text string")
    phrases = spark.createDataFrame([("jab", ["jab"])], "phrase string, terms array<string>")
    assert [tuple(r) for r in suggestions.suggest_hashtags(posts, phrases).collect()] == [("#new", 2, 1, 1, 1)]


def test_suggestions_count_every_post(spark, mid_dir):
    posts = read_table(spark, mid_dir, "stream_posts").where("lang = 'en'").withColumn(
        "clean", clean_text(F.col("text"))).where(is_kept(F.col("clean")))
    for row in post_jobs.suggest_tracked_phrases_job(spark, mid_dir).collect():
        holding = posts.where(F.lower("clean").rlike(rf"(?U)(?<!\w)(?<![#@]){row.hashtag}(?!\w)"))
        assert row.n_posts == holding.select("post_id").distinct().count()
        assert row.n_new + row.n_tracked == row.n_posts and row.n_users <= row.n_new
