"""Small operators: projections, placeholder labels, prediction split, readers."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.errors import PySparkException

from postpulse.operators.cleaning import drop_short_text, to_posts, with_placeholder_label
from postpulse.operators.labelled import prepare_labelled, quarantined_labelled, to_labelled
from postpulse.session import fresh_dir
from postpulse.sources.csv_files import (LABELLED_CSV_SCHEMA, READ_OPTIONS, read_labelled_csv, read_posts_csv,
                                         write_csv)
from postpulse.sources.csv_records import parse_records, read_lines, read_records
from postpulse.sources.store import read_exported_results
from postpulse.sources.tables import read_table
from postpulse.streaming.sources import parse_post_values


def test_projection_and_placeholder(spark):
    df = spark.createDataFrame([("hi there", "x", 1)], "tweet string, other string, n int")
    posts = to_posts(df, "tweet", keep=["n"])
    assert posts.columns == ["text", "n"]
    labelled = with_placeholder_label(posts)
    assert labelled.first().target == 0


def test_drop_short_text_counts_code_points(spark):
    df = spark.createDataFrame([("  ",), (" ",), ("\U0001F600",), ("\U0001F600\U0001F600",), (None,)], "text string")
    assert sorted(r.text for r in drop_short_text(df).collect()) == ["  ", "\U0001F600\U0001F600"]


def test_parse_post_values(spark):
    # A made-up post delivered as JSON text, as a message queue would carry it.
    post = {"post_id": 5, "created_at": "2026-02-01T10:00:00.123456Z",
            "received_at": "2026-02-01T10:00:01Z", "user_name": "u", "lang": "en",
            "text": "line\nbreak ✓", "place": {"full_name": "Northvale", "country": None},
            "retweet_of": None}
    df = spark.createDataFrame([(json.dumps(post).encode(),)], "value binary")
    row = parse_post_values(df).first()
    assert row.post_id == 5 and row.text == "line\nbreak ✓" and row.place.full_name == "Northvale"
    assert row.created_at == dt.datetime(2026, 2, 1, 10, 0, 0, 123456)


def test_read_exported_results(spark):
    path = fresh_dir(spark, "test/export")
    spark.createDataFrame([("ok ✓", "1.0")], "tweet string, sentiment string").write.json(path)
    assert [tuple(r) for r in read_exported_results(spark, path).collect()] == [("ok ✓", "1.0")]
    bad = fresh_dir(spark, "test/export_bad")
    spark.createDataFrame([("no class", None)], "tweet string, sentiment string") \
        .write.option("ignoreNullFields", "true").json(bad)
    with pytest.raises(PySparkException, match="without tweet or sentiment"):
        read_exported_results(spark, bad).collect()


# A made-up CSV export for the test: record 2 has a quoted line break and
# record 3 a doubled quote inside a quoted field.
QUOTED_CSV = 'id,bio,text\n1,plain,hello\n2,"two\nlines",second\n3,x,"say ""hi"", ok"\n4,x,\n5,plain,hello\n'


def test_csv_with_quoted_line_breaks(spark):

    folder = tempfile.mkdtemp(prefix="postpulse-csv-")
    with open(os.path.join(folder, "posts.csv"), "w", encoding="utf-8") as fh:
        fh.write(QUOTED_CSV)
    whole = read_posts_csv(spark, folder, ["id", "bio", "text"]).collect()
    assert len(whole) == 5
    assert [r.text for r in sorted(whole, key=lambda r: r.id)] == ["hello", "second", 'say "hi", ok', None, "hello"]
    assert any(r.bio == "two\nlines" for r in whole)
    by_line = read_posts_csv(spark, folder, ["id", "bio", "text"], multi_line=False).collect()
    assert len(by_line) == 6


def test_labelled_csv_keeps_nulls_and_empty_strings(spark):
    path = fresh_dir(spark, "test/labelled_csv")
    rows = [("0", "1", "d", "q", "u", ""), ("4", "2", "d", "q", "u", None),
            ("4", "3", "d", "q", "u", ' lead, "quoted" and �\U0001F600 ')]
    df = spark.createDataFrame(rows, "_c0 string, _c1 string, _c2 string, _c3 string, _c4 string, _c5 string")
    write_csv(df, path, header=False)
    back = sorted(read_labelled_csv(spark, path).collect(), key=lambda r: r._c1)
    assert [tuple(r) for r in back] == rows


def test_corpus_csv_round_trips(spark, mid_dir):
    from pyspark.sql import functions as F
    training = spark.read.parquet(f"{mid_dir}/training_posts.parquet").select(
        "target", "post_id", "posted", "query_flag", "user_name",
        F.regexp_replace("text", r"\r\n|\r|\n", " ").alias("text"))
    path = fresh_dir(spark, "test/training_csv")
    write_csv(training, path, header=False)
    back = read_labelled_csv(spark, path).collect()
    want = training.select([F.col(c).cast("string") for c in training.columns]).collect()
    assert sorted(map(tuple, back), key=str) == sorted(map(tuple, want), key=str)
    crawl = spark.read.parquet(f"{mid_dir}/crawl_posts.parquet")
    path = fresh_dir(spark, "test/crawl_csv")
    write_csv(crawl, path, header=True)
    back = read_posts_csv(spark, path, ["id", "user_name", "text", "hashtags"]).collect()
    want = crawl.selectExpr("CAST(id AS STRING)", "user_name", "text", "hashtags").collect()
    assert sorted(map(tuple, back), key=str) == sorted(map(tuple, want), key=str)


def test_quoted_line_breaks_in_ranges_of_any_size(spark, odd_dir):
    """Records that begin in one range of a file and end in another or the one after that."""
    crawl = read_table(spark, odd_dir, "crawl_posts").limit(300).select("id", "user_name", "text", "hashtags")
    path = fresh_dir(spark, "test/crawl_csv")
    write_csv(crawl.repartition(2), path, header=True)
    want = sorted((tuple(None if v is None else str(v) for v in r) for r in crawl.collect()), key=repr)
    for size in (100, 5_000, 1 << 20):
        rows = parse_records(read_records(spark, path, size), crawl.columns, READ_OPTIONS)
        assert sorted(map(tuple, rows.collect()), key=repr) == want
    assert read_lines(spark, path, 5_000).select("file", "block").distinct().count() > 4


def test_a_record_is_parsed_once(spark):
    records = spark.createDataFrame([('1,"a\nb"', False), ("2,", False)], "record string, header boolean")
    rows = parse_records(records, ["id", "text"], {**READ_OPTIONS, "multiLine": "true"}).where("text is not null")
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("from_csv") == 1
    assert rows.collect() == [("1", "a\nb")]


def test_windows_line_ends_and_empty_files(spark):
    folder = tempfile.mkdtemp(prefix="postpulse-csv-")
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write('id,text\r\n1,"two ""quoted""\nlines"\r\n\r\n2,plain\r\n')
    open(os.path.join(folder, "b.csv"), "w").close()
    assert sorted(map(tuple, read_posts_csv(spark, folder, ["text", "id"]).collect())) == [
        ("plain", "2"), ('two "quoted"\nlines', "1")]


def test_malformed_ids_go_to_quarantine(spark):
    # A made-up corpus with one broken line.
    rows = [("0", "12", None, None, None, "good"), ("4", "x7", None, None, None, "broken id")]
    labelled = to_labelled(spark.createDataFrame(rows, LABELLED_CSV_SCHEMA))
    assert [r.text for r in prepare_labelled(labelled).collect()] == ["good"]
    assert [(r.text, r.reason) for r in quarantined_labelled(labelled).collect()] == [("broken id", "no_post_id")]
