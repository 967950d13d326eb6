"""Collocations, importance resampling and embedding dedup against brute force; all texts and vectors are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from linecraft.llm import phrases, resampling, vector_dedup

DOCUMENTS = "doc_id long, text string, lang string, n string, rank string, place string, score string, words string, phrase string"


def _lower(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def _brute_collocations(rows, least, most):
    f, n = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", _lower(text)):
            words = re.findall("[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            f.update((lang or "und", tuple(words[i:i + k])) for k in range(1, 5) for i in range(len(words) - k + 1))
    found = {key: a for key, a in f.items() if len(key[1]) > 1 and a >= least}
    longer = Counter()
    for (lang, w), a in found.items():
        for k in range(2, len(w)):
            for i in range(len(w) - k + 1):
                longer[lang, w[i:i + k]] = max(longer[lang, w[i:i + k]], a)
    out = defaultdict(list)
    for (lang, w), a in found.items():
        if not longer[lang, w] or 100 * longer[lang, w] < 80 * a:
            score, k = min((2_000_000 * a // (f[lang, w[:k]] + f[lang, w[k:]]), k) for k in range(1, len(w)))
            out[lang].append((-score, -a, " ".join(w).encode(), f[lang, w[:k]], f[lang, w[k:]]))
    return {(lang, i + 1, w.decode(), -a, left, right, n[lang], -score)
            for lang, rows in out.items() for i, (score, a, w, left, right) in enumerate(sorted(rows)[:most])}


def _texts(seed, count=150):
    pick = random.Random(seed)
    vocabulary = ["New", "york", "city", "état", "of", "the", "a", "x y", "don't", "Zoo", "𝔸"]
    text = lambda: "".join(pick.choice(vocabulary) + pick.choice([" "] * 8 + ["  ", "\t", ". ", "\n", ",", " ; "]) for _ in range(pick.randrange(60)))
    rows = [(text(), pick.choice(["en", "fr", None])) for _ in range(count)]
    return [*rows, rows[0], rows[0], ("", "en"), (None, "en"), (". ,", "xx"), ("one", "und")]


@pytest.mark.parametrize("least, capacity, together", [(5, 2_000_000, 1 << 20), (12, 40, 200)])
def test_collocations_equal_brute_force(spark, monkeypatch, least, capacity, together):
    monkeypatch.setattr(phrases, "_AT_ONCE", together)
    rows = _texts(least)
    table = spark.createDataFrame([(i, t, lang, *"xxxxxx") for i, (t, lang) in enumerate(rows)], DOCUMENTS)
    found = {tuple(r) for r in phrases.collocations(table, least, most=15, capacity=capacity).collect()}
    assert found == _brute_collocations(rows, least, 15)


def test_collocations_of_an_empty_table(spark):
    assert phrases.collocations(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_long_texts_are_cut_where_no_phrase_crosses(monkeypatch):
    monkeypatch.setattr(phrases, "_AT_ONCE", 50)
    text = ("one two three. " * 40 + "word " * 100).encode()
    batch = pd.DataFrame({"text": [text, None, b"end"], "lang": ["en", "en", "fr"]})
    portions = [words for words, _ in phrases._portions(batch)]
    assert len(portions) > 10
    assert sum(len(at) for words in portions for _, at, _ in words.phrases(range(3, 4))) == 40 + 98


def test_summary_keeps_every_frequent_hash():
    pick = np.random.default_rng(5)
    summary, true = phrases.Summary(capacity=70, least=30), Counter()
    for _ in range(40):  # 2,000 hashes in all: capacity exceeds 2,000 / 30
        part = np.where(pick.random(50) < 0.4, pick.integers(0, 12, 50), pick.integers(0, 10_000, 50)).astype(np.uint64)
        true.update(part.tolist())
        summary.add(part, np.ones(50, dtype=np.int64))
    assert len(summary.hashes) <= 70 and 0 < summary.lost < 30
    assert {h for h, n in true.items() if n >= 30} <= set(summary.frequent().tolist())
    assert all(0 <= true[h] - c <= summary.lost for h, c in zip(summary.hashes.tolist(), summary.counts.tolist()))


def test_many_small_lots_do_not_sort_all_counters_each_time(monkeypatch):
    pick, sizes, argsort = np.random.default_rng(6), [], np.argsort
    monkeypatch.setattr(np, "argsort", lambda a, *args, **kwargs: sizes.append(len(a)) or argsort(a, *args, **kwargs))
    summary, true = phrases.Summary(capacity=40_000, least=30), Counter()
    for _ in range(2_000):
        part = np.where(pick.random(100) < 0.1, pick.integers(0, 100, 100), pick.integers(0, 2**40, 100)).astype(np.uint64)
        true.update(part.tolist())
        summary.add_later(part, np.ones(100, dtype=np.int64))
    summary.add_waiting()
    assert sum(sizes) < 4 * 200_000
    assert {h for h, n in true.items() if n >= 30} <= set(summary.frequent().tolist())


def test_ranges_of_hashes_are_merged_by_one_job(spark):
    texts = spark.createDataFrame([("one two three four " * 20, "en")] * 3, "text string, lang string").select(F.col("text").cast("binary"), "lang")
    sc = spark.sparkContext
    sc.setJobGroup("merge", "summaries of phrases")
    try:
        found = phrases.surviving_phrases(texts, range(1, 3), None, 3 * (80 + 79), 30)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc.setLocalProperty("spark.job.description", None)
    assert np.unpackbits(found).sum() == 8
    assert len(sc.statusTracker().getJobIdsForGroup("merge")) <= 2


def _brute_sample(rows, target, percent, least_words):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))
        return len(words), [zlib.crc32(" ".join(words[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]

    found = [(i, *features(text)) for i, text in rows]
    s, t = Counter(b for _, _, f in found for b in f), Counter(b for text in target for b in features(text)[1])
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000)))) for b in range(10_000)]
    out = []
    for i, n, f in found:
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f)
        out.append((i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n))
    order = sorted((r for r in out if r[4] >= least_words), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: i + 1 for i, r in enumerate(order[:len(order) * percent // 100])}
    return {(*r[:4], ranks.get(r[0])) for r in out}


@pytest.mark.parametrize("block_rows", [7, 1_000_000])
def test_resampling_equals_brute_force(spark, monkeypatch, block_rows):
    monkeypatch.setattr(resampling, "DIGIT_BITS", 5)
    monkeypatch.setattr(resampling, "_AT_ONCE", 40)
    rows = [(i * 977 - 5000, t) for i, (t, _) in enumerate(_texts(9))] + [(2**62, "tail " * 300), (-2**62, "x" * 900)]
    target = ["the city of New York", None, "", "état of the zoo"]
    table = spark.createDataFrame([(i, t, "en", *"xxxxxx") for i, t in rows], DOCUMENTS)
    found = resampling.resample(table, spark.createDataFrame([(t,) for t in target], "text string"), 40, 10, block_rows=block_rows)
    assert {tuple(r) for r in found.collect()} == _brute_sample(rows, target, 40, 10)


def test_resampling_without_ids_or_rows(spark):
    table = spark.createDataFrame([(None, "a b c", "en", *"xxxxxx"), (1, "a b c", "en", *"xxxxxx"), (1, "a b c", "en", *"xxxxxx")], DOCUMENTS)
    found = resampling.resample(table, table.select("text"), 100, 1).collect()
    assert sorted((r.doc_id or 0, r["rank"] or 0) for r in found) == [(0, 0), (1, 1), (1, 2)]
    assert resampling.resample(table.where("false"), table.select("text")).count() == 0


def test_radix_order_of_extreme_keys_with_ties(spark, scratch_dir):
    pick = random.Random(2)
    rows = [(pick.choice([-2**63, 2**63 - 1, 0, 5, -7]), pick.randrange(-3, 3)) for _ in range(300)]
    placed = resampling.radix_ranked(spark.createDataFrame(rows, "a long, b long"), ["a", "b"], scratch_dir, block_rows=20)
    assert [tuple(r)[:2] for r in placed.orderBy("place").collect()] == sorted(rows)
    assert placed.select("place").distinct().count() == 300


def _vectors(seed, count=400, width=24):
    """Groups of near copies around random directions, exact copies and unrelated vectors."""
    pick = np.random.default_rng(seed)
    centres = pick.normal(size=(12, width))
    near = centres[pick.integers(0, 12, count)] + pick.normal(size=(count, width)) * pick.choice([0.1, 0.25, 0.33], count)[:, None]
    return np.concatenate([near, pick.normal(size=(count // 2, width)), np.repeat(centres[:1], 60, axis=0)]).astype(np.float32)


@pytest.mark.parametrize("task_rows", [60, 100_000])
def test_vector_links_against_brute_force(spark, task_rows):
    vectors = _vectors(1)
    units = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1)[:, None]
    close = units @ units.T >= 0.9
    odd = [(5000, None), (5001, [0.0] * 24), (5002, [1.0, None]), (5003, [float("nan")] * 24), (5004, []), (0, vectors[0].tolist()), (None, [1.0])]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<float>").withColumn("copies", F.lit("x"))
    rows = {r.vec_id: r for r in vector_dedup.near_duplicate_vectors(table, task_rows=task_rows).collect()}
    assert set(rows) == set(range(len(vectors))) | {5000, 5001, 5002, 5003, 5004}
    links = np.array([rows[i].n_links for i in range(len(vectors))])
    assert (links <= close.sum(axis=1) - 1).all() and links.sum() >= 0.98 * (close.sum() - len(vectors))
    for i in range(len(vectors)):
        component = rows[i].component_id
        assert component <= i and rows[component].component_id == component and rows[i].kept == (component == i)
        assert component == i or links[i] > 0
    assert all(tuple(rows[i]) == (i, 0, i, True) for i in range(5000, 5005))
    assert len({rows[i].component_id for i in range(len(vectors) - 60, len(vectors))}) == 1


def test_vector_dedup_of_an_empty_table(spark):
    assert vector_dedup.near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_nearest_lattice_point():
    points = np.random.default_rng(3).uniform(-2, 2, size=(300, 8))
    found = vector_dedup.nearest_e8(points)
    assert ((found * 2) % 1 == 0).all() and (found.sum(axis=1) % 2 == 0).all() and (((found * 2) % 2).std(axis=1) == 0).all()
    # No neighbour is nearer.
    around = ((points[:, None] - found[:, None] - vector_dedup.NEIGHBOURS) ** 2).sum(axis=2).min(axis=1)
    assert (((points - found) ** 2).sum(axis=1) <= around + 1e-9).all()
