"""Histories, links, trends and related terms against reference SQL and brute force."""

from __future__ import annotations

import os
import random

import pytest

from linecraft.operators.similarity import related_items
from linecraft.plans import counters, listings, price_history, text, user_history
from linecraft.sources.snapshots import newest_complete, write_snapshot
from tests.support import assert_same_rows, duckdb_rows, spark_rows

JOBS = [
    (price_history.monthly_price_bars, price_history.MONTHLY_PRICE_BARS_SQL),
    (price_history.dividend_yield_by_year, price_history.DIVIDEND_YIELD_BY_YEAR_SQL),
    (price_history.deepest_stock_falls, price_history.DEEPEST_STOCK_FALLS_SQL),
    (user_history.user_email_history, user_history.USER_EMAIL_HISTORY_SQL),
    (user_history.compact_cell_store, user_history.COMPACT_CELL_STORE_SQL),
    (listings.related_search_terms, listings.RELATED_SEARCH_TERMS_SQL),
    (counters.trending_domains, counters.TRENDING_DOMAINS_SQL),
    (text.distinctive_words_per_file, text.DISTINCTIVE_WORDS_PER_FILE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job, sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_job_equals_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(spark_rows(job(spark, data_dir)), duckdb_rows(sql, data_dir))


def _prices(spark, rows):
    lines = [("f", i, f"X,{symbol},{date},1,1,1,1,1,{price}") for i, (symbol, date, price) in enumerate(rows)]
    return spark.createDataFrame(lines, "file string, line_no long, line string")


def test_fall_over_several_years_and_without_one(spark):
    rows = [("A", "2001-03-01", "10"), ("A", "2001-05-01", "20"), ("A", "2002-01-07", "20"), ("A", "2003-06-02", "5"),
            ("A", "2004-06-02", "5"), ("A", "2004-06-02", "4.9x"), ("B", "2001-01-01", "3"), ("B", "2001-01-02", "3"), ("C", "2001-02-30", "3")]
    found = {r.symbol: (r.fall, str(r.peak_date), str(r.low_date)) for r in price_history.deepest_falls(_prices(spark, rows)).collect()}
    assert found == {"A": (0.75, "2002-01-07", "2003-06-02"), "B": (0.0, "2001-01-01", "2001-01-01")}


def test_monthly_bars_from_raw_files(spark, tmp_path):
    (tmp_path / "a.csv").write_text("exchange,stock_symbol,date,o,h,l,c,v,a\nX,S,2001-01-02,1,4,1,2,10,1\nX,S,2001-01-09,2,3,0.5,2.5,5,1\nbroken\n")
    out = str(tmp_path / "out")
    rows = price_history.monthly_price_bars(spark, paths=[str(tmp_path / "a.csv")], out=out).collect()
    assert [(r.symbol, str(r.month), *r[2:]) for r in rows] == [("S", "2001-01-01", 1.0, 4.0, 0.5, 2.5, 15)]
    assert [r.line for r in spark.read.parquet(f"{out}/rejects").collect()] == ["broken"]


def test_linked_users_follow_long_chains(spark, tmp_path):
    # User i shares an address with user i + 1; all addresses are made up.
    puts = [(f"u{i:03}", "info", "email", None, 2 * i + k, f" M{i + k}@x ") for i in range(100) for k in (0, 1)]
    puts += [("alone", "info", "email", 1, 900, "  "), ("pair", "info", "email", 1, 901, "Q@y"), ("other", "info", "email", 1, 902, "q@Y"),
             ("pair", "info", "Email", 1, 903, "m1@x"), ("alone", "pref", "email", 1, 904, "q@y")]
    schema = "row_key string, family string, qualifier string, version long, seq long, value string"
    spark.createDataFrame(puts, schema).write.parquet(f"{tmp_path}/cell_puts.parquet")
    found = {tuple(r) for r in user_history.linked_users(spark, str(tmp_path)).collect()}
    assert found == {(f"u{i:03}", "u000", 100) for i in range(100)} | {("alone", "alone", 1), ("pair", "other", 2), ("other", "other", 2)}


@pytest.mark.parametrize("wide", [1, 6, 1000])
def test_related_items_equal_brute_force_whatever_counts_as_wide(spark, wide):
    pick = random.Random(wide)
    places = {(f"t{min(pick.randrange(40), pick.randrange(40))}", f"p{min(pick.randrange(25), pick.randrange(25))}") for _ in range(220)}
    on = {}
    for item, place in places:
        on.setdefault(item, set()).add(place)
    expected = set()
    for a in on:
        others = sorted((-len(on[a] & on[b]) / len(on[a] | on[b]), -len(on[a] & on[b]), b) for b in on if b != a and on[a] & on[b])
        expected |= {(a, i + 1, b, -n, round(-s, 9)) for i, (s, n, b) in enumerate(others[:4])}
    rows = spark.createDataFrame(sorted(places) * 2, "item string, place string")
    found = related_items(rows, "item", "place", most=4, wide=wide).collect()
    assert {(*r[:4], round(r.similarity, 9)) for r in found} == expected


def test_unfinished_snapshot_is_passed_over(spark, scratch_dir):
    rows = spark.range(3)
    assert newest_complete(spark, scratch_dir) is None
    assert write_snapshot(rows, scratch_dir).count() == 3
    os.makedirs(f"{scratch_dir.removeprefix('file:')}/snapshot=2")
    assert newest_complete(spark, scratch_dir) == 1
    assert write_snapshot(rows.limit(1), scratch_dir).count() == 1
    assert newest_complete(spark, scratch_dir) == 3
