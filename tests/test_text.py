"""Cleaning: fixed cases, a pure-Python re-implementation, and DuckDB SQL."""

from __future__ import annotations

import html.entities
import re
from html.parser import HTMLParser

import pytest
from pyspark.sql import functions as F

from postpulse.functions import text as tf
from postpulse.operators.cleaning import clean, cleaning_funnel, with_original
from postpulse.plans import text_jobs
from tests.oracle import assert_matches

# Made-up posts for the test, one per cleaning rule: (input, cleaned, kept).
CASES = [
    ("@ann got my shot https://t.co/x1", " got my shot ", True),
    ("safe &amp; &quot;sound&quot;", 'safe & "sound"', True),
    ("<b>sore</b> arm<br>today", "sore arm today", True),
    ("I <3 my nurse", "I <3 my nurse", True),
    ("&amp;lt;", "&lt;", True),
    ("&lt;b&gt;hi", "<b>hi", True),
    ("http://a.b\nnext word", " next word", True),
    ("awww so cute", "a cute", True),
    ("mail bob@example.com now", "mail bob.com now", True),
    ("HTTP://X.CO ok", "HTTP://X.CO ok", True),
    ("see www.example.org, ok", "see  ok", True),
    ("caf�", "caf?", True),
    ("#vax works", "#vax works", True),
    ("@a @b @c", "  ", True),
    ("ok", "ok", True),
    ("ok", "ok", True),
    ("@a @b", " ", False),
    ("\U0001F600", "\U0001F600", False),
    ("https://t.co/x1", "", False),
    (None, None, False),
]

MORE_MARKUP = [
    ("<!-- hidden --><p>one</p><p>two</p>", "one two"),
    ("<script>var a = '</p>';</script>x<style>p {}</style>y", "xy"),
    ("a&#39;b &#x41; &#128512;", "a'b A \U0001F600"),
    ("fish &chips; &unknown; & ok", "fish &chips; &unknown; & ok"),
    ("tab\tand nbsp&nbsp;end  ", "tab and nbsp end"),
    ("<pre>kept?</pre><DIV>block</DIV>", "kept? block"),
    ("x &copy; &middot; y", "x © · y"),
    ("&#0; &#xD800;", "� �"),
    ("a&Tab;b&NewLine;c&bsol;d&apos;e&Afr;", "a b c\\d'e\U0001d504"),
]


def test_cleaning_cases(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "id int, text string")
    got = {r.id: r.text for r in df.select("id", tf.clean_text(F.col("text")).alias("text")).collect()}
    for i, (_, cleaned, _) in enumerate(CASES):
        assert got[i] == cleaned, (CASES[i], got[i])
    kept = {r.id for r in clean(df).collect()}
    assert kept == {i for i, c in enumerate(CASES) if c[2]}


def test_funnel_of_cases(spark):
    df = spark.createDataFrame([(c[0],) for c in CASES], "text string")
    row = cleaning_funnel(df).first()
    assert (row.n_raw, row.n_non_null, row.n_clean) == (20, 19, 16)


def test_markup_cases(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(MORE_MARKUP)], "id int, text string")
    got = {r.id: r.text for r in df.select("id", tf.extract_text(F.col("text")).alias("text")).collect()}
    for i, (_, want) in enumerate(MORE_MARKUP):
        assert got[i] == want, (MORE_MARKUP[i], got[i])


_WS = "[ \t\n\x0b\f\r\u00a0]"
_NAMED = {k[:-1]: v for k, v in html.entities.html5.items() if k.endswith(";")}


def _ref(m: re.Match) -> str:
    body = m.group(1)
    if body.startswith("#x") or body.startswith("#X"):
        n = int(body[2:], 16)
    elif body.startswith("#"):
        n = int(body[1:])
    else:
        return _NAMED.get(body, m.group(0))
    if n < 1 or n > 0x10FFFF or 0xD800 <= n <= 0xDFFF:
        return "�"
    return chr(n)


def python_extract(s: str | None) -> str | None:
    """Markup removal written with Python's re, one substitution per rule."""
    if s is None:
        return None
    if "<" in s or "&" in s:
        s = re.sub(r"<!--.*?-->", "", s, flags=re.S)
        s = re.sub(r"<(script|style)\b[^>]*>.*?</\1" + _WS[:-1] + "]*>", "", s, flags=re.S | re.I)
        s = re.sub(r"</?(?:p|div|li|ul|ol|table|tr|td|th|h[1-6]|blockquote|br)(?=[ \t\n\x0b\f\r/>])[^>]*>",
                   " ", s, flags=re.I)
        s = re.sub(r"<[/!]?[A-Za-z][^>]*>", "", s)
        s = re.sub(r"&(#[0-9]+|#[xX][0-9A-Fa-f]+|[A-Za-z][A-Za-z0-9]*);", _ref, s)
    return re.sub(_WS + "+", " ", s).strip(" ")


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_extract_text_matches_python(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    crawl = spark.read.parquet(f"{data_dir}/crawl_posts.parquet")
    rows = crawl.select("text", tf.extract_text(F.col("text")).alias("out")).collect()
    assert len(rows) == text_jobs.extract_text_job(spark, data_dir).count()
    for r in rows:
        assert r.out == python_extract(r.text), (r.text, r.out)


def test_pages_html_matches_python(spark, mid_dir):
    pages = spark.read.parquet(f"{mid_dir}/pages.parquet").select("page_id", "html")
    got = pages.select("page_id", tf.extract_text(F.col("html")).alias("t"), "html").collect()
    assert got
    for r in got:
        assert r.t == python_extract(r.html)


def test_strip_and_repair_match_sql(spark, mid_dir):
    assert_matches(text_jobs.strip_mentions_urls_job(spark, mid_dir), mid_dir, text_jobs.STRIP_MENTIONS_URLS_SQL)
    assert_matches(text_jobs.repair_encoding_job(spark, mid_dir), mid_dir, text_jobs.REPAIR_ENCODING_SQL)


def test_clean_text_and_funnel_agree(spark, mid_dir):
    cleaned = text_jobs.clean_text_job(spark, mid_dir)
    funnel = text_jobs.cleaning_funnel_job(spark, mid_dir).first()
    assert cleaned.count() == funnel.n_clean
    assert funnel.n_raw >= funnel.n_non_null >= funnel.n_clean
    for r in cleaned.collect():
        want = python_extract(r.orig_text)
        want = re.sub(r"@[A-Za-z0-9_]+|https?://[^ ]+|www[^\n\r\u0085\u2028\u2029][^ ]+", "", want)
        assert r.text == want.replace("�", "?")
        assert len(r.text) >= 2


def test_clean_is_narrow(spark, mid_dir):
    plan = clean(with_original(spark.read.parquet(f"{mid_dir}/crawl_posts.parquet").select("id", "text")))
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in text


class _TextOfHtml(HTMLParser):
    """Text of a page by Python's event-based HTML parser: script and style
    content dropped, block tags and <br> as a space, references decoded."""

    BLOCK = {"p", "div", "li", "ul", "ol", "table", "tr", "td", "th", "blockquote", "br",
             "h1", "h2", "h3", "h4", "h5", "h6"}

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.parts, self.skip = [], 0

    def handle_starttag(self, tag, attrs):
        if tag in ("script", "style"):
            self.skip += 1
        elif tag in self.BLOCK:
            self.parts.append(" ")

    def handle_startendtag(self, tag, attrs):
        if tag in self.BLOCK:
            self.parts.append(" ")

    def handle_endtag(self, tag):
        if tag in ("script", "style"):
            self.skip = max(0, self.skip - 1)
        elif tag in self.BLOCK:
            self.parts.append(" ")

    def handle_data(self, data):
        if not self.skip:
            self.parts.append(data)

    @classmethod
    def text(cls, page: str) -> str:
        parser = cls()
        parser.feed(page)
        parser.close()
        return re.sub(_WS + "+", " ", "".join(parser.parts)).strip(" ")


def test_pages_match_html_parser(spark, mid_dir):
    pages = spark.read.parquet(f"{mid_dir}/pages.parquet")
    rows = pages.select("html", tf.extract_text(F.col("html")).alias("t")).collect()
    assert rows
    for r in rows:
        assert r.t == _TextOfHtml.text(r.html)
