"""Price jobs against their reference SQL, plus sketch and layout checks."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from linecraft.plans import prices
from tests.support import assert_same_rows, duckdb_rows, spark_rows

SQL_CASES = [
    ("peak_price_by_symbol", prices.peak_price_by_symbol, prices.PEAK_PRICE_BY_SYMBOL_SQL),
    ("dividend_day_closes", prices.dividend_day_closes, prices.DIVIDEND_DAY_CLOSES_SQL),
    ("dividend_closes_text_lines", prices.dividend_closes_text_lines, prices.DIVIDEND_CLOSES_TEXT_LINES_SQL),
    ("dividend_day_peak_high", prices.dividend_day_peak_high, prices.DIVIDEND_DAY_PEAK_HIGH_SQL),
    ("prices_by_initial", prices.prices_by_initial, prices.PRICES_BY_INITIAL_SQL),
    ("bucket_line_counts", prices.bucket_line_counts, prices.BUCKET_LINE_COUNTS_SQL),
    ("price_rejects", prices.price_rejects, prices.PRICE_REJECTS_SQL),
    ("price_lines_without_headers", prices.price_lines_without_headers, prices.PRICE_LINES_WITHOUT_HEADERS_SQL),
]


@pytest.mark.parametrize("name,job,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, job, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(spark_rows(job(spark, data_dir)), duckdb_rows(sql, data_dir))


def test_quantiles_within_rank_error(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    result = {r.symbol: r for r in prices.approx_price_high_quantiles(spark, data_dir).collect()}
    rows = prices.full_price_rows(prices.price_lines(spark, data_dir)).select(
        "symbol", prices.decimal_number(F.col("f")[4]).alias("high")
    ).where(F.col("high").isNotNull() & ~F.isnan("high")).collect()
    by_symbol: dict[str, list[float]] = {}
    for r in rows:
        if math.isfinite(r.high):
            by_symbol.setdefault(r.symbol, []).append(r.high)
    assert set(result) == set(by_symbol)
    for symbol, values in by_symbol.items():
        values.sort()
        n = len(values)
        assert result[symbol].n == n
        for q, got in ((0.5, result[symbol].p50), (0.95, result[symbol].p95)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_bucket_files_are_sorted_and_only_lines(spark, sf_small, scratch_dir):
    rows = prices.prices_by_initial(spark, sf_small, out=scratch_dir)
    buckets_dir = scratch_dir.removeprefix("file:") + "/buckets"
    expected = {}
    for r in rows.collect():
        expected.setdefault(r.bucket, []).append((r.symbol, r.line))
    for name in sorted(os.listdir(buckets_dir)):
        if not name.startswith("bucket="):
            continue
        bucket = int(name.split("=")[1])
        lines = []
        for part in sorted(os.listdir(os.path.join(buckets_dir, name))):
            if part.startswith("part-"):
                with open(os.path.join(buckets_dir, name, part), encoding="utf-8") as fh:
                    lines.extend(fh.read().splitlines())
        symbols = [line.split(",")[1] for line in lines]
        assert symbols == sorted(symbols, key=lambda s: s.encode("utf-8"))
        assert sorted(lines) == sorted(line for _, line in expected.pop(bucket))
    assert not expected


def test_fixture_peak_price_and_buckets(spark):
    lines = spark.createDataFrame(
        [("f", i + 1, line) for i, line in enumerate([
            "exchange,stock_symbol,date,open,high,low,close,volume,adj_close",
            "X,AZ,2020-01-02,1,7.5,1,1,100,7.10",
            "X,AB,2020-01-02,1,10.5,1,1,100,9.50",
            "X,AB,2020-01-03,1,12.25,1,1,100,11.00",
            "X,AB,2020-01-04,1,NaN,1,1,100,11.00",
            "X,NEG,2020-01-02,1,-2,1,1,100,1.00",
            "X,abc,2020-01-02,1,3,1,1,100,3.00",
            "X,3Q,2020-01-02,1,4,1,1,100,4.00",
            "X",
        ])],
        "file string, line_no long, line string",
    )
    split = prices.peak_prices(lines)
    assert {(r.symbol, r.max_high) for r in split.good.collect()} == {
        ("AB", 12.25), ("AZ", 7.5), ("NEG", 0.0), ("abc", 3.0), ("3Q", 4.0)}
    assert [r.line for r in split.bad.collect()] == ["X"]
    assert dict(split.good.dtypes)["max_high"] == "float"
    buckets = {(r.bucket, r.symbol) for r in prices.bucketed_prices(lines).good.collect()}
    assert buckets == {(0, "AZ"), (0, "AB"), (13, "NEG"), (6, "abc"), (12, "3Q")}
    dividends = spark.createDataFrame(
        [("d", 1, "X,AB,2020-01-02,0.10"), ("d", 2, "X,AB,2020-01-02,0.20"), ("d", 3, "X,ZZ,2020-01-02,0.30")],
        "file string, line_no long, line string",
    )
    assert [tuple(r) for r in prices.dividend_closes(lines, dividends).collect()] == [
        ("AB", "2020-01-02", "9.50")]


def test_hot_bucket_is_split_into_sorted_runs(spark, scratch_dir):
    from linecraft.operators.layout import bucket_by_initial, write_sorted_buckets

    # Made-up price lines: one initial holds most of the rows, as a hot bucket would.
    symbols = [f"A{i:04d}" for i in range(600)] + ["B1", "C1", "c2", "9Z"]
    rows = spark.createDataFrame(
        [(s, f"X,{s},2020-01-02,1,2,1,1,100,1.00") for s in reversed(symbols)], "symbol string, line string")
    rows = bucket_by_initial(rows, "symbol")
    path = scratch_dir.removeprefix("file:") + "/buckets"
    write_sorted_buckets(rows, "bucket", "symbol", "line", path, partitions=8)
    hot = os.path.join(path, "bucket=0")
    parts = sorted(p for p in os.listdir(hot) if p.startswith("part-"))
    assert len(parts) > 1
    lines = []
    for part in parts:
        with open(os.path.join(hot, part), encoding="utf-8") as fh:
            lines.extend(fh.read().splitlines())
    assert [line.split(",")[1] for line in lines] == sorted(s for s in symbols if s.startswith("A"))
    folders = sorted(int(p.split("=")[1]) for p in os.listdir(path) if p.startswith("bucket="))
    assert folders == sorted({(ord(s[0]) - 65) % 26 for s in symbols})
