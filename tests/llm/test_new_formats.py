"""Token files, Merkle manifests and periodic runs against plain-Python versions.

All texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from postpulse.llm import merkle, periodic_runs, token_files
from postpulse.llm.tables import DOCUMENTS
from postpulse.session import fresh_dir

LOOP = "so it goes on and " * 40


def corpus() -> list[tuple]:
    rng = random.Random(5)
    words = [a + b for a in "ba Ce di fö gu".split() for b in "rt lm, nd sk. x's".split()]
    rows = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 90))), "en", f"s{i % 3}" if i % 7 else None)
            for i in range(60)]
    odd = [None, "", " \n\t ", "Ends. Here, now.\nÄÖÜ ß 世界 😀\x01 it's 42nd <|endoftext|>", "a " * 500, LOOP, LOOP,
           " ".join(rng.choices(words, k=9000)), "é क़ İi ǅ '.' ..."]
    rows += [(100 + i, text, None, "big" if i else "lone") for i, text in enumerate(odd)]
    rows += [(-5, "first of all", "en", ""), (107, "same id again", "en", "big"), (None, "no id", "en", "big")]
    return [(i, text, lang, source, None if i == 3 else len(text or "")) for i, text, lang, source in rows]


@pytest.fixture(scope="module")
def docs(spark):
    # ``ids``, ``runs`` and ``node`` are also names that the operators use.
    return spark.createDataFrame(corpus(), DOCUMENTS).repartition(5).withColumns(
        {"ids": F.lit(1), "runs": F.lit("x"), "node": F.lit(2)})


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCUMENTS)


# token files

@pytest.mark.parametrize("highest", [1, 2, 300, 50_000, 2**32])
def test_blocks_give_back_their_ids(highest):
    ids = np.random.default_rng(1).integers(0, highest, 3000, dtype=np.uint64).astype("<u4")
    ids[::41] = highest - 1
    blocks = token_files.pack(ids)
    starts = np.cumsum([0, *map(len, blocks[:-1])])
    assert (token_files.unpack(b"".join(blocks), starts)[:len(ids)] == ids).all()


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_token_files_hold_what_the_tokenizer_gives(spark, docs):
    path = fresh_dir(spark, "tokens")
    token_files.write_tokens(docs, tokenizer_file(), path)
    got = token_files.read_tokens(spark, path).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(tokenizer_file())
    want = sorted(((i is not None, i or 0), [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2])
                  for i, text, *_ in corpus())
    assert sorted(((r.doc_id is not None, r.doc_id or 0), r.ids) for r in got) == want
    assert [r.doc_id for r in got] == [i if known else None for (known, i), _ in want]
    stream = [token for r in got for token in r.ids]
    assert [r.start for r in got] == np.cumsum([0, *(len(r.ids) for r in got)])[:-1].tolist()
    for start, length in ((0, 5), (700, 2000), (len(stream) - 3, 10), (len(stream), 5)):
        assert token_files.read_window(path, start, length).tolist() == stream[start:start + length]
    with pytest.raises(Exception, match="already holds"):
        token_files.write_tokens(docs, tokenizer_file(), path)


def test_token_files_of_an_empty_table(spark, none):
    path = fresh_dir(spark, "tokens")
    token_files.write_tokens(none, tokenizer_file(), path)
    assert token_files.read_tokens(spark, path).count() == 0


def test_tokenizers_that_keep_white_space_are_refused():
    with pytest.raises(ValueError, match="word by word"):
        token_files.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_long_texts_fill_several_files(spark, docs, monkeypatch):
    monkeypatch.setattr(token_files, "IDS_PER_FILE", 100)
    monkeypatch.setattr(token_files, "BYTES_AT_ONCE", 500)
    writer = token_files.TokenWriter(fresh_dir(spark, "tokens"), tokenizer_file(), 2)
    monkeypatch.setattr(token_files.TaskContext, "get", lambda: type("Task", (), {"partitionId": lambda self: 0})())
    rows = docs.select("doc_id", "text").toArrow().to_batches()
    writer.commit([writer.write(iter(rows)), None])
    parts = token_files.TokenReader(writer.path).partitions()
    assert len(parts) > 3
    reader = token_files.TokenReader(writer.path)
    assert sum(len(batch) for part in parts for batch in reader.read(part)) == len(corpus())


def test_token_file_job_columns(spark, small_dir):
    rows = token_files.token_files_job(spark, small_dir).orderBy("doc_id").collect()
    tokenizer, start = Tokenizer.from_file(tokenizer_file()), 0
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    assert [r.doc_id for r in rows] == sorted(texts)
    for row in rows:
        ids = np.array([*tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)


# Merkle manifests

def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    i, text, lang, source, n_chars = row
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (i, source, lang, n_chars, text)))


def climb(nodes: list[tuple[str, list]], proofs: dict) -> tuple[str, list]:
    while len(nodes) > 1:
        above = []
        for at in range(0, len(nodes), 16):
            run = nodes[at:at + 16]
            for k, (_, leaves) in enumerate(run):
                for leaf in leaves:
                    proofs[leaf].append("".join(d for d, _ in run[:k] + run[k + 1:]))
            above.append((digest(*(d for d, _ in run)), [leaf for _, leaves in run for leaf in leaves]))
        nodes = above
    return nodes[0]


def expected_manifest(rows: list[tuple]) -> dict:
    by_source: dict = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r))):
        by_source.setdefault(row[3], []).append(leaf_of(row))
    proofs: dict = {leaf: [] for leaves in by_source.values() for leaf in leaves}
    tops = [climb([(leaf, [leaf]) for leaf in by_source[source]], proofs)
            for source in sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))]
    subroots = {leaf: top for top, leaves in tops for leaf in leaves}
    root = climb(tops, proofs)[0]
    return {leaf: (subroots[leaf], root, digest(*proofs[leaf])) for leaf in proofs}


def test_manifest_matches_a_plain_tree(spark, docs):
    path = fresh_dir(spark, "manifest")
    merkle.write_manifest(docs, path)
    changed = docs.withColumn("text", F.when(F.col("doc_id") == 7, "forged").otherwise(F.col("text")))
    checked = merkle.verify_documents(changed.where("doc_id is null or doc_id <> 9"), merkle.read_manifest(spark, path))
    got = checked.collect()
    want = expected_manifest(corpus())
    assert {r.leaf: (r.subroot, r.root, r.proof_sha256) for r in got} == want and len(got) == len(corpus())
    failed = {r.doc_id for r in got if not r.verified}
    # Changed, removed, without an id, and one of two rows that share an id.
    assert failed == {7, 9, None, 107} and sum(not r.verified for r in got) == 4
    assert [r.folded_root for r in got if r.doc_id == 9] == [None]


@pytest.mark.parametrize("rows", [1, 2, 16, 17, 300])
def test_manifest_of_one_source(spark, rows):
    table = [(i, f"text {i}", "en", "web", 6) for i in range(rows)]
    docs = spark.createDataFrame(table, DOCUMENTS)
    got = merkle.verify_documents(docs, merkle.write_manifest(docs, fresh_dir(spark, "manifest"))).collect()
    assert {r.leaf: (r.subroot, r.root, r.proof_sha256) for r in got} == expected_manifest(table)
    assert all(r.verified for r in got) and len(got) == rows


def test_manifest_of_an_empty_table(spark, none):
    manifest = merkle.write_manifest(none, fresh_dir(spark, "manifest"))
    assert manifest.root is None and merkle.verify_documents(none, manifest).count() == 0


# periodic runs

def plain_runs(words: list) -> list[tuple[int, int, int]]:
    found: dict = {}
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end - at + period >= max(6, 4 * period):
                found.setdefault((at, end - at + period), period)
            at = max(end, at + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_match_all_periods():
    rng = random.Random(3)
    for trial in range(1500):
        n, letters = rng.randrange(70), rng.choice([1, 2, 3, 6])
        words = [rng.randrange(letters) for _ in range(n)]
        if n and trial % 2:
            start, period = rng.randrange(n), rng.randrange(1, 12)
            words = [w if i < start else words[start + (i - start) % min(period, n - start)]
                     for i, w in enumerate(words)]
        texts = [[b"0"] * 3, [str(w).encode() for w in words], [b"1"]]
        assert periodic_runs._runs_of(texts) == [[], plain_runs(words), []]


def test_documents_lose_their_repeats(docs, none):
    got = periodic_runs.add_periodic_runs(docs).collect()
    for row in got:
        words = (row.text or "").encode().split()
        runs = plain_runs(words) if len(words) < 2000 else []
        assert [tuple(run) for run in row.runs] == runs and (row.ids, row.node) == (1, 2)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        left = b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()
        assert row.collapsed == (None if row.text is None else left)
    assert sum(row.collapsed == "so it goes on and" for row in got) == 2
    assert periodic_runs.add_periodic_runs(none).count() == 0


def test_run_report_columns(docs):
    for row in periodic_runs.run_report(docs).collect():
        text = next(r[1] for r in corpus() if r[0] == row.doc_id and (row.doc_id != 107 or row.n_runs == 0))
        runs = plain_runs((text or "").split()) if len(text or "") < 10_000 else []
        top = max(runs, key=lambda r: (r[1], -r[0], -r[2])) if runs else (None,) * 3
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *top)
        assert row.exponent_milli == (1000 * top[1] // top[2] if runs else None)
        assert row.runs_sha256 == digest(*(f"{s},{n},{p}\n" for s, n, p in runs))
