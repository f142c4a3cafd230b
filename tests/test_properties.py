"""Property tests: random texts through the Spark expressions and plain Python."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from postpulse.functions import text as tf
from postpulse.functions.tokens import keyword_tokens, tokenize
from tests.test_features import java_split
from tests.test_text import python_extract

ALPHABET = st.sampled_from(list("ab Z#@_.:/<>&;!3\t\n\r\x0b\f\u00a0") +
                           ["&amp;", "&lt;", "&#39;", "&#x41;", "<br>", "<p>", "</div>", "<b>",
                            "http://x.y", "www.q", "@user", "\u00e9", "\U0001F600", "\ufffd"])
TEXTS = st.lists(st.lists(ALPHABET, max_size=25).map("".join), min_size=1, max_size=40)


def _run(spark, texts, column):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    return [r.out for r in df.select("i", column.alias("out")).orderBy("i").collect()]


@settings(max_examples=8, deadline=None)
@given(TEXTS)
def test_tokenize_matches_split_rule(spark, texts):
    assert _run(spark, texts, tokenize(F.col("text"))) == [java_split(t) for t in texts]


@settings(max_examples=8, deadline=None)
@given(TEXTS)
def test_keyword_tokens_are_maximal_word_runs(spark, texts):
    want = [[m.lower() for m in re.findall(r"[#@]?[^\W]+", t)] for t in texts]
    assert _run(spark, texts, keyword_tokens(F.col("text"))) == want


@settings(max_examples=8, deadline=None)
@given(TEXTS)
def test_cleaning_matches_python(spark, texts):
    def clean(t):
        s = python_extract(t)
        s = re.sub(r"@[A-Za-z0-9_]+|https?://[^ ]+|www[^\n\r\u0085\u2028\u2029][^ ]+", "", s)
        return s.replace("\ufffd", "?")
    assert _run(spark, texts, tf.clean_text(F.col("text"))) == [clean(t) for t in texts]


@settings(max_examples=8, deadline=None)
@given(TEXTS)
def test_extract_never_leaves_runs_of_space(spark, texts):
    for out in _run(spark, texts, tf.extract_text(F.col("text"))):
        assert "  " not in out and out == out.strip(" ")
