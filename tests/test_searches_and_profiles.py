"""Searches, corrections, field profiles, word positions, phrases and correlations. All texts and prices built here are made up."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest

from linecraft.operators.correlation import closest_series
from linecraft.plans import field_profiles, passages, price_history, searches
from tests.support import assert_same_rows, duckdb_rows, spark_rows

JOBS = [
    (searches.product_search_results, searches.PRODUCT_SEARCH_RESULTS_SQL),
    (searches.search_term_corrections, searches.SEARCH_TERM_CORRECTIONS_SQL),
    (field_profiles.raw_field_profile, field_profiles.RAW_FIELD_PROFILE_SQL),
    (passages.word_position_index, passages.WORD_POSITION_INDEX_SQL),
    (passages.common_phrases, passages.COMMON_PHRASES_SQL),
    (price_history.correlated_stocks, price_history.CORRELATED_STOCKS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_job_equals_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(spark_rows(job(spark, data_dir)), duckdb_rows(sql, data_dir))


def test_searches_of_any_length_equal_brute_force(spark):
    pick = random.Random(5)
    term = lambda: f"t{min(pick.randrange(12), pick.randrange(12))}"
    has = {f"u{i:02}": {term() for _ in range(pick.randrange(1, 9))} for i in range(60)}
    asked = [[term() for _ in range(pick.randrange(5))] for _ in range(80)] + [["t0", "unknown"], [None, "t1"], []]
    expected = set()
    for wanted in {frozenset(search) - {None} for search in asked} - {frozenset()}:
        found = sorted((len(terms), url) for url, terms in has.items() if wanted <= terms)[:3]
        expected |= {(" ".join(sorted(wanted)), place, url, n) for place, (n, url) in enumerate(found, 1)}
    postings = spark.createDataFrame([(t, url) for url, terms in has.items() for t in terms], "term string, url string")
    rows = searches.search_results(postings, spark.createDataFrame([(s,) for s in asked], "terms array<string>"), most=3).collect()
    assert len(rows) == len(expected) and {tuple(r) for r in rows} == expected


def _most_rows(plan) -> int:
    """The most rows that any step of a finished plan has put out."""
    kind = plan.getClass().getSimpleName()
    inner = [plan.executedPlan()] if kind == "AdaptiveSparkPlanExec" else [plan.plan()] if kind.endswith("QueryStageExec") else []
    children = plan.children()
    rows = plan.metrics().get("numOutputRows")
    return max([rows.get().value() if rows.isDefined() else 0, *map(_most_rows, inner + [children.apply(i) for i in range(children.size())])])


def test_common_terms_that_are_seldom_together_form_few_rows(spark):
    pick = random.Random(9)
    has = {f"u{i:04}": pick.sample(range(60), 6) for i in range(2_000)}
    postings = spark.createDataFrame([(f"t{t:02}", url) for url, terms in has.items() for t in terms], "term string, url string")
    asked = spark.createDataFrame([([f"t{a:02}", f"t{b:02}"],) for a in range(60) for b in range(a)], "terms array<string>")
    found = searches.search_results(postings, asked)
    rows = found.collect()
    together = {(a, b): sum(a in terms and b in terms for terms in has.values()) for a in range(60) for b in range(a)}
    assert len(rows) == sum(min(n, 10) for n in together.values())
    # 2,000 URLs have 21 pairs each; every search together with the URLs of one of its terms would be 350,000 rows.
    assert _most_rows(found._jdf.queryExecution().executedPlan()) <= 21 * 2_000


def _one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_corrections_equal_brute_force(spark):
    pick = random.Random(8)
    urls = {"".join(pick.choice("aé😀") for _ in range(pick.randrange(1, 5))): pick.choice([1, 2, 9, 10, 20, 200]) for _ in range(150)}
    expected = set()
    for term, n in urls.items():
        better = sorted((-m, other) for other, m in urls.items() if m >= 10 * n and _one_edit(term, other))
        if better:
            expected.add((term, better[0][1], n, -better[0][0]))
    found = searches.likely_corrections(spark.createDataFrame(list(urls.items()), "term string, urls long")).collect()
    assert len(found) == len(expected) > 20 and {tuple(r) for r in found} == expected


def test_profile_of_named_files(spark, tmp_path):
    (tmp_path / "a.txt").write_text("b||-1.5\na||x\n\na||2\nb\n")
    rows = field_profiles.raw_field_profile(spark, files={"mine": (str(tmp_path), "||")}).collect()
    assert {tuple(r) for r in rows} == {("mine", 0, 5, 1, 0, 2, "a"), ("mine", 1, 3, 0, 2, 3, "-1.5")}


def test_words_of_raw_files_stand_where_the_index_says(spark, tmp_path):
    pick, texts = random.Random(2), {}
    for name, mark in (("one", b""), ("marked", b"\xef\xbb\xbf"), ("blank", b"")):
        words = [] if name == "blank" else ["é", "ab", "a b", "x\x0b", "ab"]
        text = "".join(pick.choice(words) + pick.choice([" ", "\n", "\r\n", "\r", "\t\f"]) for _ in range(400 if words else 0)) or " \n"
        texts[name] = mark + text.encode()
        (tmp_path / name).write_bytes(texts[name])
    settings = {"spark.sql.files.maxPartitionBytes": "300", "spark.sql.files.openCostInBytes": "1"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        rows = passages.word_position_index(spark, paths=[str(tmp_path / name) for name in texts]).collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    found = {(r.path.rsplit("/", 1)[1], r.word.encode(), at) for r in rows for at in r.offsets}
    expected = set()
    for name, data in texts.items():
        skip = 3 if data.startswith(b"\xef\xbb\xbf") else 0
        expected |= {(name, w.group(), w.start() + skip) for w in re.finditer(rb"[^ \t\n\r\f]+", data[skip:])}
    assert found == expected and all(r.offsets == sorted(r.offsets) for r in rows)


@pytest.mark.parametrize("block", [4, 500])
def test_closest_series_equal_brute_force_however_they_are_dealt(spark, block):
    draw = np.random.default_rng(4)
    market, series = draw.normal(size=60), {}
    for i in range(20):
        days = np.flatnonzero(draw.random(60) < 0.85)
        series[f"s{i:02}"] = dict(zip(days.tolist(), (market * draw.random() + draw.normal(size=60))[days].tolist()))
    series |= {"twin": series["s03"], "still": dict.fromkeys(range(60), 0.1), "short": {day: float(day) for day in range(20)}}
    expected = set()
    for a, mine in series.items():
        ranked = []
        for b, other in series.items():
            both = sorted(mine.keys() & other.keys())
            if a != b and len(both) >= 30 and "still" not in (a, b):
                r = np.corrcoef([mine[d] for d in both], [other[d] for d in both])[0, 1]
                ranked.append((-round(float(r), 6), b, len(both)))
        expected |= {(a, place, b, n, -r) for place, (r, b, n) in enumerate(sorted(ranked)[:5], 1)}
    rows = spark.createDataFrame([(s, d, v) for s, days in series.items() for d, v in days.items()], "item string, day int, value double")
    found = closest_series(rows, block=block).collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
