"""Streams: landing with restarts, scoring equals batch, de-duplication."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from postpulse.plans import model_jobs, post_jobs
from postpulse.session import fresh_dir, path_in
from postpulse.sources.store import STREAM, append_results, read_store, writer_path
from postpulse.sources.tables import STREAM_POSTS_SCHEMA
from postpulse.streaming import dedupe as dd
from postpulse.streaming import jobs as sj
from postpulse.streaming import scoring as sc
from postpulse.streaming.sources import (append_to_table, read_json_post_stream, read_post_stream,
                                         run_to_end)


def _write_parts(df, folder: str, n: int) -> list[str]:
    """Write ``df`` as ``n`` separate Parquet folders under ``folder``, by arrival."""
    # The test tables are small, so numbering them in one task is fine.
    ordered = df.withColumn("_k", F.ntile(n).over(Window.orderBy("received_at", "post_id")))
    paths = []
    for k in range(1, n + 1):
        p = path_in(folder, f"part{k}")
        ordered.filter(F.col("_k") == k).drop("_k").write.parquet(p)
        paths.append(p)
    return paths


def test_landing_survives_restart(spark, small_dir):
    posts = spark.read.schema(STREAM_POSTS_SCHEMA).parquet(f"{small_dir}/stream_posts.parquet")
    staging = fresh_dir(spark, "test/staging")
    parts = _write_parts(posts, staging, 3)
    landing = fresh_dir(spark, "test/landing")
    table, ck = path_in(landing, "table"), path_in(landing, "ck")
    src = fresh_dir(spark, "test/source")
    # Copy the first two parts into the source folder, run twice, then add the third.
    for p in parts[:2]:
        spark.read.parquet(p).write.mode("append").parquet(src)
    for _ in range(2):
        run_to_end(append_to_table(read_post_stream(spark, src), table, ck, available_now=True))
    first = spark.read.parquet(table).count()
    assert first == spark.read.parquet(src).count()
    spark.read.parquet(parts[2]).write.mode("append").parquet(src)
    run_to_end(append_to_table(read_post_stream(spark, src), table, ck, available_now=True))
    landed = spark.read.schema(STREAM_POSTS_SCHEMA).parquet(table)
    assert landed.count() == posts.count()
    assert sorted(landed.collect()) == sorted(posts.collect())


def test_ingest_job_is_unchanged_copy(spark, small_dir):
    posts = spark.read.schema(STREAM_POSTS_SCHEMA).parquet(f"{small_dir}/stream_posts.parquet")
    landed = sj.ingest_post_stream_job(spark, small_dir)
    assert sorted(landed.collect()) == sorted(posts.collect())


def test_json_stream_reads_each_file_once(spark, small_dir):
    posts = spark.read.schema(STREAM_POSTS_SCHEMA).parquet(f"{small_dir}/stream_posts.parquet")
    src = fresh_dir(spark, "test/json_source")
    fmt = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    older = posts.filter(F.col("received_at") < F.lit(dt.datetime(2026, 4, 1)))
    newer = posts.filter(F.col("received_at") >= F.lit(dt.datetime(2026, 4, 1)))
    older.write.mode("append").option("timestampFormat", fmt).json(src)
    run = fresh_dir(spark, "test/json_landing")
    table, ck = path_in(run, "table"), path_in(run, "ck")
    run_to_end(append_to_table(read_json_post_stream(spark, src), table, ck, available_now=True))
    newer.write.mode("append").option("timestampFormat", fmt).json(src)
    run_to_end(append_to_table(read_json_post_stream(spark, src), table, ck, available_now=True))
    landed = spark.read.schema(STREAM_POSTS_SCHEMA).parquet(table)
    assert sorted(landed.collect()) == sorted(posts.collect())


def test_stream_equals_batch(spark, mid_dir):
    stored = sj.stream_score_to_store_job(spark, mid_dir)
    model = model_jobs.clf.load_model(model_jobs.saved_model_path(spark, mid_dir))
    posts = spark.read.schema(STREAM_POSTS_SCHEMA).parquet(f"{mid_dir}/stream_posts.parquet")
    batch = sc.score_stream(posts, model, post_jobs.tracked_phrases(spark, mid_dir))
    assert sorted(stored.collect()) == sorted(batch.collect())
    funnel = post_jobs.stream_filter_funnel_job(spark, mid_dir).first()
    assert stored.count() == funnel.n_clean


def test_running_counts_keep_state_across_restart(spark, mid_dir):
    run = fresh_dir(spark, "test/counts")
    store = sj.score_to_store(spark, mid_dir, run)
    rows = read_store(spark, store)
    split = fresh_dir(spark, "test/counts_source")
    first, second = rows.randomSplit([0.5, 0.5], seed=7)
    first.write.parquet(path_in(split, "a"))
    counts, ck = path_in(run, "counts"), path_in(run, "counts_ck")
    src = path_in(split, "src")
    spark.read.parquet(path_in(split, "a")).write.mode("append").parquet(src)
    run_to_end(sc.run_running_counts(spark.readStream.schema(rows.schema).parquet(src), counts, ck,
                                     available_now=True))
    second.write.mode("append").parquet(src)
    run_to_end(sc.run_running_counts(spark.readStream.schema(rows.schema).parquet(src), counts, ck,
                                     available_now=True))
    got = {r.polarity: r.n for r in sc.read_counts(spark, counts).collect()}
    want = {"positive": rows.filter("sentiment = '1.0'").count(),
            "negative": rows.filter("sentiment = '0.0'").count()}
    assert got == want


def test_dedupe_matches_batch(spark, mid_dir):
    got = sj.dedupe_stream_posts_job(spark, mid_dir)
    posts = spark.read.parquet(f"{mid_dir}/stream_posts.parquet")
    want = posts.groupBy("post_id").agg(
        F.min("received_at").alias("received_at"),
        F.min_by(F.struct("user_name", "lang", "text"), "received_at").alias("f"),
        F.count(F.lit(1)).alias("n_deliveries"))
    want = want.select("post_id", "received_at", "f.user_name", "f.lang", "f.text", "n_deliveries")
    assert sorted(got.collect()) == sorted(want.collect())


def test_dedupe_across_batches_and_restart(spark, small_dir):
    posts = spark.read.schema(STREAM_POSTS_SCHEMA).parquet(f"{small_dir}/stream_posts.parquet")
    staging = fresh_dir(spark, "test/dedupe_staging")
    parts = _write_parts(posts, staging, 3)
    src = fresh_dir(spark, "test/dedupe_src")
    run = fresh_dir(spark, "test/dedupe_run")
    log, ck = path_in(run, "log"), path_in(run, "ck")
    for p in parts:
        spark.read.parquet(p).write.mode("append").parquet(src)
        run_to_end(dd.run_dedupe(read_post_stream(spark, src), log, ck, available_now=True))
    got = dd.current_posts(spark.read.parquet(log))
    assert got.count() == posts.select("post_id").distinct().count()
    assert got.agg(F.sum("n_deliveries")).first()[0] == posts.count()


def test_empty_source_lands_nothing(spark):
    src = fresh_dir(spark, "test/empty_source")
    spark.createDataFrame([], STREAM_POSTS_SCHEMA).write.parquet(src)
    run = fresh_dir(spark, "test/empty_landing")
    table, ck = path_in(run, "table"), path_in(run, "ck")
    run_to_end(append_to_table(read_post_stream(spark, src), table, ck, available_now=True))
    run_to_end(append_to_table(read_post_stream(spark, src), table, ck, available_now=True))
    assert spark.read.schema(STREAM_POSTS_SCHEMA).parquet(table).count() == 0


def test_failure_in_mid_batch_loses_and_repeats_nothing(spark, small_dir):
    posts = spark.read.schema(STREAM_POSTS_SCHEMA).parquet(f"{small_dir}/stream_posts.parquet")
    src = fresh_dir(spark, "test/fail_source")
    posts.write.parquet(src)
    run = fresh_dir(spark, "test/fail_run")
    log, ck = path_in(run, "log"), path_in(run, "ck")

    def write_then_fail(batch, batch_id):
        # Half the batch reaches the log, then the batch fails.
        rows = dd.batch_deliveries(batch, batch_id)
        rows.limit(rows.count() // 2).write.mode("append").parquet(log)
        raise RuntimeError("simulated failure after a partial write")

    query = (read_post_stream(spark, src).writeStream.foreachBatch(write_then_fail)
             .option("checkpointLocation", ck).trigger(availableNow=True).start())
    try:
        query.awaitTermination()
    except Exception:
        pass
    assert query.exception() is not None
    run_to_end(dd.run_dedupe(read_post_stream(spark, src), log, ck, available_now=True))
    got = dd.current_posts(spark.read.parquet(log))
    assert got.count() == posts.select("post_id").distinct().count()
    assert got.agg(F.sum("n_deliveries")).first()[0] == posts.count()


def test_scoring_stream_survives_restart(spark, small_dir):
    model = model_jobs.clf.load_model(model_jobs.saved_model_path(spark, small_dir))
    phrases = post_jobs.tracked_phrases(spark, small_dir)
    posts = spark.read.schema(STREAM_POSTS_SCHEMA).parquet(f"{small_dir}/stream_posts.parquet")
    staging = fresh_dir(spark, "test/score_staging")
    parts = _write_parts(posts, staging, 2)
    src = fresh_dir(spark, "test/score_source")
    run = fresh_dir(spark, "test/score_run")
    store, ck = path_in(run, "store"), path_in(run, "ck")
    spark.read.parquet(parts[0]).write.mode("append").parquet(src)
    for _ in range(2):
        run_to_end(append_to_table(sc.score_stream(read_post_stream(spark, src), model, phrases),
                                   writer_path(store, STREAM), ck, available_now=True))
    spark.read.parquet(parts[1]).write.mode("append").parquet(src)
    run_to_end(append_to_table(sc.score_stream(read_post_stream(spark, src), model, phrases),
                               writer_path(store, STREAM), ck, available_now=True))
    batch = sc.score_stream(posts, model, phrases)
    assert sorted(read_store(spark, store).collect()) == sorted(batch.collect())


def test_stream_and_batch_share_a_store(spark, small_dir):
    run = fresh_dir(spark, "test/shared_store")
    store = sj.score_to_store(spark, small_dir, run)
    streamed = read_store(spark, store).count()
    # Made-up results that a batch job adds beside those of the stream.
    append_results(spark.createDataFrame([(1, "jab", "1.0", None), (2, "flu", "0.0", None)],
                                         read_store(spark, store).schema), store)
    assert sj.score_to_store(spark, small_dir, run) == store
    assert read_store(spark, store).count() == streamed + 2


def test_dedupe_keeps_files_read_out_of_order(spark, small_dir):
    posts = spark.read.schema(STREAM_POSTS_SCHEMA).parquet(f"{small_dir}/stream_posts.parquet")
    src, run = fresh_dir(spark, "test/late_src"), fresh_dir(spark, "test/late_run")
    middle = posts.agg(F.percentile_approx(F.unix_seconds("received_at"), 0.5)).first()[0]
    for part in (F.unix_seconds("received_at") > middle, F.unix_seconds("received_at") <= middle):
        posts.where(part).write.mode("append").parquet(src)
        run_to_end(dd.run_dedupe(read_post_stream(spark, src), path_in(run, "log"), path_in(run, "ck"),
                                 available_now=True))
    got = dd.current_posts(dd.read_log(spark, path_in(run, "log")))
    assert got.count() == posts.select("post_id").distinct().count()
    assert got.agg(F.sum("n_deliveries")).first()[0] == posts.count()
