"""Top-k search, line dedup, Jaccard join and decontamination against brute force and planted cases."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from linecraft.llm import decontamination, jaccard_join, line_dedup, shingles, topk_search
from linecraft.llm.common import thin_out
from linecraft.operators.components import connected_components
from tests.llm.corpora import documents, prose


def _brute_top_k(vectors, queries, k):
    found = {}
    for query, weights in queries:
        scores = [(-sum(a * b for a, b in zip(weights, v)), i) for i, v in vectors if i != query]
        found[query] = [(i, -s) for s, i in sorted(scores)[:k]]
    return found


@pytest.mark.parametrize("block_rows", [7, 1000])
def test_top_k_equals_brute_force_with_ties(spark, block_rows):
    pick = random.Random(1)
    vectors = [(i, [pick.randint(-3, 3) for _ in range(3)]) for i in range(150)]
    vectors.append((150, [10**12, -10**12, 5]))
    table = spark.createDataFrame([*vectors, (None, [1, 1, 1]), (151, None), vectors[3]], "vec_id long, vector array<long>")
    queries = table.where("vec_id % 10 = 0")
    rows = topk_search.top_k_search(table, queries, 5, block_rows=block_rows, query_rows=6).orderBy("query_id", "rank").collect()
    got = {}
    for r in rows:
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got == _brute_top_k(vectors, [v for v in vectors if v[0] % 10 == 0], 5)


def test_top_k_of_small_and_empty_tables(spark):
    table = spark.createDataFrame([(0, [1, 2]), (1, [3])], "vec_id long, vector array<long>")
    rows = topk_search.top_k_search(table, table, 5).collect()
    assert sorted(map(tuple, rows)) == [(0, 1, 1, 3), (1, 1, 0, 3)]
    assert topk_search.top_k_search(table.where("false"), table, 5).count() == 0


def test_threshold_stops_before_the_lists_end():
    rows = np.zeros((4000, 2), dtype=np.int64)
    rows[:, 0], rows[:, 1] = np.arange(4000), np.arange(4000)
    found = topk_search.threshold_top_k(np.array([-1]), np.array([[1, 1]]), np.arange(4000), rows, 3)
    assert found["vec_id"].tolist() == [3999, 3998, 3997]


def test_top_k_counts_an_id_with_many_vectors_once(spark):
    rows = [(1, [50 + i, 1]) for i in range(40)] + [(i, [i, 0]) for i in range(2, 9)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    queries = spark.createDataFrame([(0, [1, 0])], table.schema)
    for block_rows in (7, 1000):
        found = topk_search.top_k_search(table, queries, 3, block_rows=block_rows).orderBy("rank").collect()
        assert [(r.vec_id, r.score) for r in found] == [(1, 89), (8, 8), (7, 7)]


def test_integer_components_skip_broken_vectors(spark):
    table = spark.createDataFrame([([0.5, -0.001],), ([float("nan")],), ([None, 1.0],), (None,), ([float("inf")],)], "v array<float>")
    assert [r[0] for r in table.select(topk_search.integer_components("v")).collect()] == [[128, -1], None, None, None, None]


def _sets(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    if len(found) < words:
        return {tuple(found)} if found else set()
    return {tuple(found[i:i + words]) for i in range(len(found) - words + 1)}


def _brute_groups(rows, words, percent):
    sets = [(i, _sets(t, words)) for i, t in rows]
    name = {i: i for i, _ in rows}
    changed = True
    while changed:
        changed = False
        for i, a in sets:
            for j, b in sets:
                if name[i] != name[j] and a and b and 100 * len(a & b) >= percent * len(a | b):
                    name[i] = name[j] = min(name[i], name[j])
                    changed = True
    return {(i, len(s), name[i]) for i, s in sets}


@pytest.mark.parametrize("block_documents", [3, 1000])
def test_jaccard_groups_equal_brute_force(spark, block_documents):
    pick, rows = random.Random(5), []
    for family in range(25):
        base = prose(family, pick.choice([1, 3, 5, 30, 120])).split()
        for _ in range(pick.choice([1, 2, 6])):
            words = [w if pick.random() > 0.015 else "changed" for w in base]
            rows.append((len(rows), " ".join(words).upper() if pick.random() < 0.2 else "\t".join(words)))
    rows += [(1000, ""), (1001, None), (1002, " \n "), (1003, "é"), (1004, prose(99, 30_000)), (1005, prose(99, 30_000))]
    table = documents(spark, rows)
    got = jaccard_join.jaccard_groups(table, 4, 85, block_documents).collect()
    assert {tuple(r) for r in got} == _brute_groups(rows, 4, 85)
    assert len(got) == len(rows)


def test_jaccard_groups_of_repeated_ids_and_no_rows(spark):
    long, other = prose(1, 50), prose(2, 50)
    got = jaccard_join.jaccard_groups(documents(spark, [(1, other), (2, long), (3, long), (3, other)]), 4, 85)
    assert {r.component_id for r in got.collect()} == {1} and got.count() == 4
    assert jaccard_join.jaccard_groups(documents(spark, [(1, "a")]).where("false"), 4, 85).count() == 0


def test_shingles_take_whole_texts():
    texts = ["", None, "a", "A b\x0bc\x0cd", "x" * 300_000 + " y z w v", "\x00 \x85 é É q"]
    assert [len(s) for s in shingles.shingle_sets(texts, 4)] == [len(_sets(t, 4)) for t in texts]


def test_components_of_a_chain_and_a_star(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7)], "a long, b long")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**{i: 1 for i in range(1, 41)}, **{i: 100 for i in range(100, 130)}}


def test_lines_on_many_sites_stay_once(spark):
    notice, rare = "All rights reserved.", "Seen on four sites."
    texts = [f"{prose(i, 9)}\n{notice} \n{rare if i < 4 else prose(i + 100, 5)}" for i in range(12)] + [None, "", notice]
    table = documents(spark, texts)
    out = line_dedup.remove_shared_lines(table, least_sites=5).orderBy("doc_id")
    assert out.columns == [*table.columns, "lines_removed"]
    rows = out.collect()
    assert [r.lines_removed for r in rows] == [0] + [1] * 11 + [0, 0, 1]
    assert rows[0].text == texts[0] and rows[12].text is None and rows[14].text == ""
    assert all(rare in rows[i].text and notice not in rows[i].text and rows[i].n_chars == len(rows[i].text) for i in range(1, 4))
    assert line_dedup.remove_shared_lines(table.where("false")).count() == 0


def test_near_threshold_lines_are_counted_exactly(spark):
    rows = [(i, f"line {sites}", "en", f"s{i % sites}", 6) for sites in range(1, 12) for i in range(sites * 3)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    found = line_dedup.shared_lines(table, least_sites=6)
    expected = spark.createDataFrame([(f"line {n}",) for n in range(6, 12)], "t string").select(line_dedup.line_hash(F.col("t")))
    assert {r[0] for r in found.select("line").collect()} == {r[0] for r in expected.collect()}


def test_leaks_survive_substituted_words(spark):
    item = prose(7, 40).split()
    changed = [("other" if i % 9 == 4 else w) for i, w in enumerate(item)]
    texts = [prose(1, 200), f"{prose(2, 50)} {' '.join(item).upper()}, {prose(3, 50)}", f"{prose(4, 30)} {' '.join(changed)}",
             f"{' '.join(item[:18])} {prose(5, 60)}", None, "", prose(6, 20_000) + " " + " ".join(item)]
    benchmark = spark.createDataFrame([(0, " ".join(item)), (1, prose(8, 30)), (2, None), (3, "too short")], "item_id long, text string")
    found = decontamination.find_leaks(documents(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 0), (2, 0), (3, 0), (6, 0)]
    assert decontamination.find_leaks(documents(spark, texts), benchmark.where("false")).count() == 0


def test_leaks_equal_brute_force_over_all_windows(spark):
    pick = random.Random(5)
    items = [prose(1000 + i, pick.choice([9, 12, 15, 16, 20, 40])).split() for i in range(150)]
    texts = []
    for i, item in enumerate(items):
        copy = [f"x{at}" if pick.random() < 0.2 else w for at, w in enumerate(item)]
        texts.append(" ".join(prose(3000 + i, 20).split() + copy + prose(5000 + i, 20).split()))

    def best(item, text):
        """Share of the best window of 16 words, or of the whole item, that holds a seed."""
        same = [a == b for a, b in zip(item, text.split()[20:])]
        seeds = [at for at in range(len(item) - 7) if any(all(same[at + k] for k in mask) for mask in decontamination.MASKS)]
        width = min(16, len(item))
        return max((sum(same[at:at + width]) / width for seed in seeds
                    for at in range(max(0, seed + 8 - width), min(seed, len(item) - width) + 1)), default=0)

    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(documents(spark, texts), benchmark).collect()}
    expected = {(i, i) for i, item in enumerate(items) if best(item, texts[i]) >= 0.8}
    assert len(expected) > 50 and expected <= found and all(d == i for d, i in found)


def test_leaks_of_short_items(spark):
    items = ["What is the capital of France?", "Name the largest planet.", "What is", "how many legs has a red spider"]
    texts = [f"{prose(1, 50)} what is the capital of FRANCE {prose(2, 50)}", "What is the capital of Spain? What is the capital", "name the largest planet",
             "So: how many legs has a red spider, and name the largest planet", "how many legs has a red", None]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.find_leaks(documents(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.equal_share, r.position) for r in found) == [(0, 0, 1, 50), (2, 1, 1, 0), (3, 1, 1, 9), (3, 3, 1, 1)]


def test_thinning_keeps_every_listed_row(spark):
    rows = spark.range(50_000).withColumnRenamed("id", "doc_id")
    listed = rows.where("doc_id % 37 = 0")
    kept = thin_out(rows, listed.unionByName(listed), "doc_id")
    assert listed.join(kept, "doc_id", "left_anti").isEmpty()
    assert listed.count() <= kept.count() < listed.count() + 200
    assert thin_out(rows, listed.where("doc_id < 0"), "doc_id").isEmpty()


def test_line_dedup_keeps_the_values_of_other_columns(spark):
    names = ["shared", "kept", "row", "line", "__kept", "__shared", "a.b"]
    rows = [(i, f"own {i}\r\nshared line\r\n" if i % 2 else f"own {i}\nshared line", f"s{i}", *[f"{n}{i}" for n in names]) for i in range(8)]
    table = spark.createDataFrame(rows, ["doc_id", "text", "source", *names])
    found = {r.doc_id: tuple(r) for r in line_dedup.remove_shared_lines(table).collect()}
    assert all(found[i][2:-1] == rows[i][2:] for i in range(8))
    assert found[0][1] == rows[0][1] and found[1][1] == "own 1\r\n" and found[2][1] == "own 2"
