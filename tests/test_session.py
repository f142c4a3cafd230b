"""Shared-folder resolution and path helpers."""

from __future__ import annotations

import glob
import os

from postpulse.session import fresh_dir, path_in, shared_dir
from postpulse.sources.tables import stream_source_path, table_path


def test_shared_dir_follows_the_session(spark):
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    base = shared_dir(spark)
    if configured:
        assert base == configured.rstrip("/")
    assert spark.sparkContext.getCheckpointDir() is not None
    a, b = fresh_dir(spark, "test/x"), fresh_dir(spark, "test/x")
    assert a != b and a.startswith(path_in(base, "test", "x"))


def test_path_helpers():
    assert path_in("s3a://bucket/base/", "a", "/b/") == "s3a://bucket/base/a/b"
    assert table_path("/data/", "crawl_posts") == "/data/crawl_posts.parquet"
    assert stream_source_path("/data/stream_posts.parquet") == "/data/stream_posts.parque[t]"


def test_stream_glob_matches_only_the_table(small_dir):
    pattern = stream_source_path(table_path(small_dir, "stream_posts"))
    assert glob.glob(pattern) == [os.path.join(small_dir, "stream_posts.parquet")]
