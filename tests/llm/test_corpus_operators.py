"""Corpus operators against plain-Python versions of what they compute.

All texts here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from postpulse.llm import (language_id, line_dedup, mixing, near_duplicates, neighbours, pieces, quality_model,
                           quality_rules, sharding, toxicity)
from postpulse.llm.components import components
from postpulse.llm.tables import DOCUMENTS

WORDS = [a + b for a in "ba ce di fo gu ha le mi no pu".split() for b in "rt lm nd sk x".split()]


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(words))


def corpus() -> list[tuple]:
    """Clean texts, near copies, shared lines, and odd rows."""
    rng = random.Random(4)
    rows = []
    for i in range(40):
        lines = [sentence(rng, 30) for _ in range(3)]
        rows.append([i, "\n".join(lines), "en" if i % 2 else "de", f"src{i % 3}"])
    for i in range(40, 50):                         # near copies of document 3
        words = rows[3][1].split(" ")
        words[rng.randrange(len(words))] = "changed"
        rows.append([i, " ".join(words), "en", "src1"])
    shared = "This Line is found in many documents"
    for i in range(50, 60):
        rows.append([i, f"{sentence(rng, 25)}\n  {shared.upper()}\t\n{sentence(rng, 25)}\nshort", "en", None])
    odd = [None, "", " \n\t ", "one", "\n\n", "two words", "Two  WORDS", "ÄÖÜ ß 世界 😀\0 ▁", sentence(rng, 9000)]
    rows += [[60 + i, text, None, "src0"] for i, text in enumerate(odd)]
    return [(i, text, lang, source, len(text or "")) for i, text, lang, source in rows]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), DOCUMENTS).withColumn("extra", F.lit(1)).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCUMENTS)


def shingles(text: str | None) -> set:
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(lower))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(docs, none):
    sets = {r[0]: shingles(r[1]) for r in corpus()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert {i: (len(s), group[i], group[i] == i) for i, s in sets.items()} == {
        i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()}
    assert sum(not r.kept for r in got.values()) >= 10
    assert near_duplicates.near_duplicate_groups(none).count() == 0


def test_links_that_no_hub_shares_are_found(spark):
    rng = random.Random(8)
    base, texts = [f"w{i}" for i in range(200)], []
    for i in range(500):                            # each resembles all others, and one of them closely
        words = list(base)
        for at in rng.sample(range(200), 5):
            words[at] = f"own{i}"
        near = list(words)
        near[rng.randrange(200)] = "changed"
        texts += [" ".join(words), " ".join(near)]
    sets = [shingles(t) for t in texts]
    component = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        both = len(sets[a] & sets[b])
        if component[a] != component[b] and 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
            old, new = sorted((component[a], component[b]), reverse=True)
            component = [new if c == old else c for c in component]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_groups(table).collect()}
    assert got == dict(enumerate(component))
    assert len(set(component)) > 300


def test_pipeline_drops_copies_that_share_four_fifths(spark):
    words = sentence(random.Random(6), 100).split()
    changed = [{30: "changed", 70: "words"}.get(i, w) for i, w in enumerate(words)]
    one, other = shingles(" ".join(words)), shingles(" ".join(changed))
    assert (len(one & other), len(one | other)) == (86, 106)
    table = spark.createDataFrame([(i, " ".join(w), "en", "a", 0) for i, w in enumerate([words, changed])], DOCUMENTS)
    assert [r.doc_id for r in corpus_pipeline.remove_near_duplicates(spark, table, "").collect()] == [0]
    assert near_duplicates.drop_near_duplicates(table).count() == 2


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(5, 5)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert set(got) == {*range(100, 141), 7, *range(200, 260)}
    assert all(c == (100 if 100 <= n <= 140 else 7) for n, c in got.items())


def test_repeated_lines_stay_in_the_first_document(docs, none):
    strip = " \t\n\v\f\r"
    key = lambda line: line.strip(strip).lower() if len(line.strip(strip)) >= 10 else None
    holders = defaultdict(set)
    for doc_id, text, *_ in corpus():
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    want = {doc_id: None if text is None else "\n".join(
        x for x in text.split("\n") if key(x) is None or min(holders[key(x)]) == doc_id)
        for doc_id, text, *_ in corpus()}
    got = line_dedup.drop_repeated_lines(docs.withColumn("n_lines", F.lit("clash")), batches=5)
    assert {r.doc_id: r.text for r in got.collect()} == want
    assert got.agg(F.sum("n_dropped")).first()[0] >= 9
    assert line_dedup.drop_repeated_lines(none).count() == 0


def test_text_statistics_match_python(docs, none):
    got = {r.doc_id: r for r in quality_rules.judge_quality(docs).collect()}
    for doc_id, text, *_ in corpus():
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        seen = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
        lines = [x for x in text.split("\n") if x.strip(" \t\n\v\f\r")]
        r = got[doc_id]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (
            len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)))
        assert r.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))
    assert quality_rules.judge_quality(none).count() == 0


def test_repeated_windows_and_outliers(spark):
    rng = random.Random(5)
    rows = [(i, sentence(rng, 60), "en", "a", 0) for i in range(80)]
    phrase = sentence(rng, 10)
    rows += [(90, f"{phrase} {phrase} {sentence(rng, 50)}", "en", "a", 0),
             (91, " ".join(w + "$$$" for w in sentence(rng, 60).split()), "en", "a", 0)]
    got = {r.doc_id: r for r in quality_rules.judge_quality(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    assert got[90].n_repeat_words == 20 and got[90].kept
    assert not got[91].kept and not got[91].base_failed
    assert all(got[i].kept for i in range(80))


def test_junk_does_not_set_the_limits_of_its_source(spark):
    rng = random.Random(7)
    junk = {"symbols": lambda text: text.replace(" ", "$$ "), "capitals": str.upper}
    rows = [(1000 * k + i, spoil(sentence(rng, 40)) if i % 5 < 2 else sentence(rng, 40), "en", source, 0)
            for k, (source, spoil) in enumerate(junk.items()) for i in range(250)]
    got = quality_rules.judge_quality(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert not any(r.base_failed for r in got)
    assert {r.doc_id for r in got if r.kept} == {i for i, *_ in rows if i % 5 >= 2}


def test_shards_are_even_and_gapless(docs, none):
    got = sharding.shuffle_into_shards(docs.union(docs.limit(5)), shards=7)
    rows = got.collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    sizes = [len(s) for s in slots.values()]
    assert len(rows) == docs.count() + 5 and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sorted(map(str, rows)) == sorted(map(str, sharding.shuffle_into_shards(
        docs.union(docs.limit(5)).repartition(3), shards=7).collect()))
    assert sharding.shuffle_into_shards(none).count() == 0


def test_transfer_counts_follow_the_hypergeometric_law():
    rng = np.random.Generator(np.random.PCG64(1))
    drawn = [sharding.hypergeometric(rng, 30, 70, 20) for _ in range(20_000)]
    assert abs(np.mean(drawn) - 6) < 0.06 and abs(np.var(drawn) - 20 * 0.3 * 0.7 * 80 / 99) < 0.15
    counts = np.array(sharding.transfer_counts([10, 0, 25, 2], 4, seed=2))
    assert counts.sum(axis=1).tolist() == [10, 0, 25, 2] and np.ptp(counts.sum(axis=0)) <= 1


def test_mix_meets_targets(docs, none):
    planned, taken = mixing.plan_mix(mixing.document_sizes(docs), block_words=16, shards=5)
    rows = planned.collect()
    by_source = defaultdict(int)
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size
        by_source[r.source, r.target] += r.taken
    assert all(abs(words - target) <= 32 for (_, target), words in by_source.items())
    assert abs(sum(by_source.values()) - 1.5 * sum(r.size for r in rows)) <= 100
    assert mixing.plan_mix(mixing.document_sizes(none))[0].count() == 0
    mixed = mixing.mix_documents(docs, block_words=16, shards=5)
    assert mixed.columns == docs.columns
    words = {r.doc_id: r.n for r in mixed.groupBy("doc_id").agg(
        F.sum(F.size(F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0)))).alias("n")).collect()}
    assert words == {r.doc_id: r.taken for r in rows if r.taken}


def test_targets_reshare_the_excess():
    got = mixing.source_targets({"a": 10, "b": 1000, None: 1000})
    assert got["a"] == 20 and got["b"] + got[None] == pytest.approx(2995) and got[None] == pytest.approx(1996.67, 0.01)
    sizes = np.array([1, 2, 37, 1000])
    for size in sizes:
        numbers = np.arange(size)
        assert sorted(mixing.permuted(numbers, np.full(size, size), np.full(size, 3)).tolist()) == numbers.tolist()


def test_pieces_equal_the_models_own(docs):
    model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    vocabulary = pieces.Vocabulary.read(model_file)
    rng = random.Random(2)
    odd = ["".join(rng.choice("  \n\t.,ab eéñ世①\0😀THEing²<s>▁1") for _ in range(rng.randrange(50))) for _ in range(500)]
    assert [ids.tolist() for ids in pieces.Encoder(vocabulary).encode(odd)] == model.encode(odd)
    encoded = pieces.encode_documents(docs, vocabulary, with_decoded=True)
    for r in encoded.collect():
        assert r.token_ids == (None if r.text is None else model.encode(r.text))
        assert r.text is None and r.decoded is None or r.decoded == r.text.replace("▁", " ")
    again = pieces.decode_documents(encoded.select("doc_id", "token_ids", "decoded"), vocabulary)
    assert again.where(~F.col("text").eqNullSafe(F.col("decoded"))).count() == 0


def test_languages_are_told_apart(spark):
    rng = random.Random(8)
    stock = {"xx": ["ska", "lund", "berg", "vik"], "yy": ["oru", "amai", "teko", "wani"]}
    rows = [(i, " ".join("".join(rng.choices(stock[lang], k=2)) for _ in range(40)), lang, None, 0)
            for i, lang in enumerate(["xx", "yy"] * 50)]
    docs = spark.createDataFrame([*rows, (200, None, "xx", None, 0), (201, "12 $$ \n", None, None, 0)], DOCUMENTS)
    dictionaries = language_id.learn_dictionaries(docs.where("doc_id < 60"))
    got = {r.doc_id: r for r in language_id.identify_languages(docs, dictionaries).collect()}
    assert all(got[i].lang_pred == lang and 0 <= got[i].score <= 1 for i, _, lang, *_ in rows)
    assert got[200].lang_pred == got[201].lang_pred == "und"


def test_neighbours_match_brute_force(spark):
    rng = np.random.Generator(np.random.PCG64(6))
    vectors = rng.normal(size=(600, 24)).astype(np.float32)
    vectors[300:340] = vectors[20]                              # ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    rows += [(900, None), (920, [0.0] * 24), (940, [float("nan")] * 24), (960, [1.0, 2.0]), (980, [None] * 24)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = defaultdict(list)
    for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    assert set(got) == set(range(0, 600, 20))
    exact, hits = vectors.astype(float), 0
    for q, found in got.items():
        scores = (exact * exact[q]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(600), -scores)).tolist() if i != q][:20]
        hits += len(set(order) & set(found))
        assert len(found) == 20
    assert hits >= 0.9 * 20 * len(got)
    assert neighbours.nearest_neighbours(table.limit(0), F.lit(True)).count() == 0


def test_quality_model_learns_from_labels(spark, docs):
    rng = random.Random(3)
    rows = [(i, sentence(rng, 50) if i % 3 else " ".join(w + "$$" for w in sentence(rng, 50).split()), "en", "a", 300)
            for i in range(240)]
    table = spark.createDataFrame(rows, DOCUMENTS)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 160)], "doc_id long, quality int")
    model = quality_model.learn_quality(table, labels)
    got = {r.doc_id: r.predicted for r in quality_model.score_quality(table, model).collect()}
    assert all(got[i] == int(i % 3 > 0) for i in range(160, 240))
    assert quality_model.score_quality(docs.drop("n_chars"), model).where("score between 0 and 1").count() == docs.count()


def test_pairs_equal_the_sum_over_pairs():
    rng = np.random.Generator(np.random.PCG64(2))
    x, weights, factors = rng.normal(size=5), rng.normal(size=5), rng.normal(size=(5, 3))
    want = 0.3 + x @ weights + sum(x[i] * x[j] * (factors[i] @ factors[j]) for i in range(5) for j in range(i))
    assert quality_model._raw(x[None], 0.3, weights, factors)[0][0] == pytest.approx(want)


def test_toxic_words_are_found_where_they_stand(spark, docs):
    rng = random.Random(1)
    bad = ["grumbleface", "stinkard"]
    rows = []
    for i in range(300):
        words = sentence(rng, 40).split()
        if i % 5 == 0:
            words[rng.randrange(40)] = rng.choice(bad)
        rows.append((i, " ".join(words), "en", "a", 0))
    table = spark.createDataFrame(rows, DOCUMENTS)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(200)], "doc_id long, toxic int")
    model = toxicity.learn_toxicity(table, labels)
    for r in toxicity.tag_toxicity(table, model).collect():
        text = rows[r.doc_id][1]
        assert r.predicted == int(r.doc_id % 5 == 0)
        assert [text[s.start:s.end] for s in r.spans] == [w for w in text.split() if w in bad]
    assert toxicity.tag_toxicity(docs, model).where("score between 0 and 1").count() == docs.count()


def test_messages_match_enumeration():
    evidence, support = np.array([0.5, -1.0, 2.0, 0.3]), 0.8
    weight = {tags: np.exp(sum(e * t for e, t in zip(evidence, tags, strict=True))
                           + support * sum(a * b for a, b in zip(tags, tags[1:], strict=False)))
              for tags in np.ndindex(2, 2, 2, 2)}
    forward, backward = toxicity.messages(evidence, np.array([4]), support)
    got = 1 / (1 + np.exp(-(forward + backward - evidence)))
    want = [sum(w for t, w in weight.items() if t[k]) / sum(weight.values()) for k in range(4)]
    assert got == pytest.approx(want)


def test_pipeline_runs_through(spark, docs, none):
    for table in (docs.drop("extra"), none):
        for _, stage in corpus_pipeline.STAGES:
            columns, table = table.columns, stage(spark, table, "")
            assert table.columns[:len(columns)] == columns
        assert table.where("not decoded <=> text").count() == 0


def test_pieces_are_encoded_in_small_slices():
    sizes = [2_000] * 2_000 + [900_000, 10]
    slices = list(pieces._slices(sizes))
    assert [i for part in slices for i in range(part.start, part.stop)] == list(range(len(sizes)))
    assert all(sum(sizes[part]) <= 500_000 or part.stop - part.start == 1 for part in slices)


def test_new_words_are_laid_out_in_small_parts(monkeypatch):
    vocabulary = pieces.Vocabulary.read(pieces.default_model())
    texts = [" ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(600)), "", "short"]
    want = pieces.Encoder(vocabulary).encode(texts)
    encoder, sizes = pieces.Encoder(vocabulary), []
    monkeypatch.setattr(pieces, "NEW_CHARS", 1_000)
    relax = encoder._relax
    monkeypatch.setattr(encoder, "_relax", lambda words: (sizes.append(sum(len(w) + 1 for w in words)), relax(words)))
    assert all(np.array_equal(a, b) for a, b in zip(encoder.encode(texts), want, strict=True))
    assert len(sizes) > 1 and max(sizes) <= 1_000


def test_pairs_of_pieces_are_checked_without_merging_them_anew(monkeypatch):
    vocabulary = pieces.Vocabulary.read(pieces.default_model())
    encoder, rng = pieces.Encoder(vocabulary), random.Random(5)
    pairs = [rng.choices(encoder.piece_ids.tolist(), k=2) for _ in range(3_000)]
    for text in ("▁international", "aaaaaaaaaaaa", "▁▁▁▁▁▁▁▁▁▁", "============"):
        inside = [p for p in encoder.piece_ids.tolist() if vocabulary.pieces[p] in text]
        pairs += [(a, b) for a in inside for b in inside]
    for a, b in pairs:
        parts = [vocabulary.pieces[a], vocabulary.pieces[b]]
        assert encoder._fits(a, b) == (vocabulary.merge("".join(parts)) == parts)
    text = "Unhesitatingly, the cartographers re-measured ==== every promontory ☃."
    want = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model()).encode(text)
    monkeypatch.setattr(pieces.Vocabulary, "merge", None)
    assert encoder.encode([text])[0].tolist() == want
