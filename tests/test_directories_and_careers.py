"""Account directories, careers, reinvested dividends, changed cells and counter corrections against reference SQL and small cases."""

from __future__ import annotations

import os

import pytest

from linecraft.operators.counters import correct_counters, increment_counters, read_counter_store, redelivery_corrections
from linecraft.plans import account_directory, careers, counters, price_history, user_history
from tests.support import assert_same_rows, duckdb_rows, spark_rows

JOBS = [
    (account_directory.conflicting_uids, account_directory.CONFLICTING_UIDS_SQL),
    (account_directory.central_account_directory, account_directory.CENTRAL_ACCOUNT_DIRECTORY_SQL),
    (careers.career_batting_totals, careers.CAREER_BATTING_TOTALS_SQL),
    (careers.all_time_run_leaders, careers.ALL_TIME_RUN_LEADERS_SQL),
    (price_history.reinvested_dividend_returns, price_history.REINVESTED_DIVIDEND_RETURNS_SQL),
    (user_history.changed_cells_between, user_history.CHANGED_CELLS_BETWEEN_SQL),
    (counters.redelivered_hit_corrections, counters.REDELIVERED_HIT_CORRECTIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job, sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_job_equals_sql(spark, data_root, folder, job, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same_rows(spark_rows(job(spark, data_dir)), duckdb_rows(sql, data_dir))


def _lines(spark, rows):
    return spark.createDataFrame([(f, i, line) for i, (f, line) in enumerate(rows)], "file string, line_no long, line string")


def test_directory_gives_every_user_one_uid(spark):
    # Accounts made up for the test.
    lines = _lines(spark, [("a", "ann:x:5"), ("b", "ann:x:5"), ("a", "bob:x:5"), ("b", "bob:x:5"), ("c", "bob:x:9"), ("c", "cat:x:5"),
                           ("c", "cat:x:5"), ("a", "dan:x:-3"), ("a", ":x:70"), ("a", "eve:x:7x"), ("a", "")])
    accounts = account_directory.host_accounts(lines)
    directory = account_directory.merged_directory(accounts)
    assert {tuple(r) for r in directory.collect()} == {("ann", 5, True, 2), ("bob", 10, False, 3), ("cat", 11, False, 1), ("dan", -3, True, 1)}
    assert {tuple(r) for r in account_directory.uid_changes(accounts, directory).collect()} == {
        ("a", "bob", 5, 10), ("b", "bob", 5, 10), ("c", "bob", 9, 10), ("c", "cat", 5, 11)}
    assert {tuple(r) for r in account_directory.shared_uids(accounts).collect()} == {(5, "ann", 2, 3), (5, "bob", 2, 3), (5, "cat", 1, 3)}
    assert account_directory.merged_directory(accounts.where("false")).count() == 0


def test_leaders_stay_on_the_board_and_share_places(spark):
    totals = spark.createDataFrame([("a", 1, 5), ("b", 3, 5), ("c", 3, 1), ("a", 7, -3), ("c", 7, 1)], "k string, at int, n long")
    found = {tuple(r) for r in careers.leaders_after_each(totals, "k", "at", "n", most=2).collect()}
    assert found == {(1, 1, "a", 5), (3, 1, "a", 5), (3, 1, "b", 5), (7, 1, "b", 5), (7, 2, "a", 2), (7, 2, "c", 2)}
    assert careers.leaders_after_each(totals.where("false"), "k", "at", "n").count() == 0


def test_dividends_buy_at_the_next_close(spark):
    prices = _lines(spark, [("p", f"X,S,{d},1,1,1,{c},1,1") for d, c in (("2001-01-02", 10), ("2001-01-05", 20), ("2001-01-09", 40))])
    dividends = _lines(spark, [("d", f"X,S,{d},{a}") for d, a in (("2001-01-02", 9), ("2001-01-03", 1), ("2001-01-03", "1.0"), ("2001-01-05", 3),
                                                                  ("2001-01-09", 10), ("2001-01-10", 99))])
    (row,) = price_history.investment_growth(prices, dividends).collect()
    assert (row.price_growth, round(row.total_growth, 9)) == (4.0, round(4 * 1.2 * 1.25, 9))


def test_corrections_apply_once(spark, scratch_dir):
    rows = [(1, "d", "info", "x", 4), (1, "d", "info", "x", 4), (2, "d", "info", "x", 1), (3, "d", "info", "y", 2), (4, "e", "", "", -1), (4, "e", "", "", -1)]
    deltas = spark.createDataFrame(rows, "seq long, day string, family string, domain string, delta long")
    store = f"{scratch_dir}/counters"
    with pytest.raises(ValueError):
        correct_counters(spark, redelivery_corrections(deltas), store)
    increment_counters(spark, deltas, store)
    for _ in range(2):
        correct_counters(spark, redelivery_corrections(deltas), store)
        assert {tuple(r) for r in read_counter_store(spark, store).collect()} == {("d", "info", "x", 5), ("d", "info", "y", 2), ("e", "", "", -1)}
