"""Tokens, vocabulary, counts, IDF and TF-IDF."""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import functions as F

from postpulse.functions.tokens import tokenize, tokenize_sql
from postpulse.operators import features as fx
from postpulse.plans import labelled_jobs
from postpulse.plans.corpus import labelled_corpus

TOKEN_CASES = [
    (" Got  my SHOT!  ", ["", "got", "", "my", "shot!"]),
    ("a\tb\nc", ["a", "b", "c"]),
    ("  ", []),
    ("", [""]),
    ("x\x0by\fz\r", ["x", "y", "z"]),
    (None, None),
]


def java_split(text):
    """Lower-case and split at single white-space characters, dropping
    trailing empty strings (the model's tokenizer semantics)."""
    if text is None:
        return None
    if text == "":
        return [""]
    parts = re.split(r"[ \t\n\x0b\f\r]", text.lower())
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_token_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(TOKEN_CASES)], "id int, text string")
    by_col = {r.id: r.t for r in df.select("id", tokenize(F.col("text")).alias("t")).collect()}
    by_sql = {r.id: r.t for r in df.selectExpr("id", f"{tokenize_sql('text')} AS t").collect()}
    for i, (_, want) in enumerate(TOKEN_CASES):
        assert by_col[i] == want
        assert by_sql[i] == want


def test_tokenize_job_matches_python(spark, mid_dir):
    rows = labelled_corpus(spark, mid_dir).select("text", "tokens").collect()
    assert rows
    for r in rows:
        assert r.tokens == java_split(r.text)


SIX_POSTS = ["good good day", "good day", "good day", "good day", "good bad day", "bad day"]


def test_tf_idf_fixture(spark):
    corpus = fx.with_tokens(spark.createDataFrame([(i, "4", t) for i, t in enumerate(SIX_POSTS)],
                                                  "post_id long, target string, text string"))
    vocab = fx.fit_vocabulary(corpus)
    got = {r.term: (r.term_index, r.total_count, r.doc_count) for r in vocab.collect()}
    assert got == {"day": (0, 6, 6), "good": (1, 6, 5), "bad": (2, 2, 2)}
    idf = {r.term: r.idf for r in fx.idf_weights(vocab, 6).collect()}
    assert idf["day"] == 0.0 and idf["bad"] == 0.0
    assert math.isclose(idf["good"], math.log(7 / 6))
    counts = fx.count_terms(corpus, vocab)
    weights = fx.tf_idf(corpus, vocab, 6)
    first = {r.term: r.weight for r in weights.filter("post_id = 0").collect()}
    assert math.isclose(first["good"], 2 * math.log(7 / 6))
    assert first["day"] == 0.0
    assert weights.count() == counts.count() == 13


def test_vocabulary_cut_keeps_ties_in_term_order(spark):
    corpus = fx.with_tokens(spark.createDataFrame([("b a c d",), ("a e",), ("z y",)], "text string"))
    vocab = [(r.term, r.term_index) for r in fx.fit_vocabulary(corpus, k=3).orderBy("term_index").collect()]
    assert vocab == [("a", 0), ("b", 1), ("c", 2)]


def test_vocabulary_ignores_partitioning(spark, mid_dir):
    corpus = labelled_corpus(spark, mid_dir).filter(F.col("part") == "train")
    one = fx.fit_vocabulary(corpus.repartition(1)).collect()
    many = fx.fit_vocabulary(corpus.repartition(7, "post_id")).collect()
    assert sorted(one) == sorted(many)


def test_vocabulary_and_counts_match_python(spark, mid_dir):
    corpus = labelled_corpus(spark, mid_dir)
    rows = corpus.select("post_id", "target", "tokens", "part").collect()
    train = [r.tokens for r in rows if r.part == "train"]
    total = Counter(t for toks in train for t in toks)
    docs = Counter(t for toks in train for t in set(toks))
    ranked = sorted(total, key=lambda t: (-total[t], t.encode("utf-8")))[:262144]
    vocab = {r.term: r for r in labelled_jobs.fit_vocabulary_job(spark, mid_dir).collect()}
    assert len(vocab) == len(ranked)
    for i, t in enumerate(ranked):
        assert vocab[t].term_index == i and vocab[t].total_count == total[t] and vocab[t].doc_count == docs[t]
    idf = {r.term: r.idf for r in labelled_jobs.idf_weights_job(spark, mid_dir).collect()}
    n = len(train)
    for t in ranked:
        want = math.log((n + 1) / (docs[t] + 1)) if docs[t] >= 5 else 0.0
        assert math.isclose(idf[t], want, rel_tol=1e-12, abs_tol=1e-12)
    want_counts = Counter()
    for r in rows:
        for t, c in Counter(x for x in r.tokens if x in vocab).items():
            want_counts[(r.post_id, r.target, t, c)] += 1
    got_counts = Counter((r.post_id, r.target, r.term, r.tf)
                         for r in labelled_jobs.count_terms_job(spark, mid_dir).collect())
    assert got_counts == want_counts
    weights = labelled_jobs.tf_idf_job(spark, mid_dir).collect()
    assert len(weights) == sum(want_counts.values())
    for r in weights[:500]:
        assert math.isclose(r.weight, idf[r.term] * next(
            c for (p, g, t, c) in want_counts if p == r.post_id and t == r.term), rel_tol=1e-9)


def test_approx_top_terms_within_bounds(spark, mid_dir):
    corpus = labelled_corpus(spark, mid_dir).filter(F.col("part") == "train")
    total = Counter(t for r in corpus.select("tokens").collect() for t in r.tokens)
    n_tokens = sum(total.values())
    got = {r.term: r.approx_count for r in labelled_jobs.approx_top_terms_job(spark, mid_dir).collect()}
    assert len(got) <= 1000
    counts = sorted(total.values(), reverse=True)
    kth = counts[min(999, len(counts) - 1)]
    for term, est in got.items():
        assert abs(est - total[term]) <= 0.001 * n_tokens
        assert total[term] >= kth - 0.002 * n_tokens
    for term, c in total.items():
        if c > kth + 0.002 * n_tokens:
            assert term in got
