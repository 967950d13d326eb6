"""Batting jobs against their reference SQL, plus edge-case fixtures."""

from __future__ import annotations

import pytest

from linecraft.plans import batting
from tests.support import assert_same_rows, duckdb_rows, spark_rows

SQL_CASES = [
    ("top_scorers_by_year", batting.top_scorers_by_year, batting.TOP_SCORERS_BY_YEAR_SQL),
    ("stage_batting_table", batting.stage_batting_table_job, batting.STAGE_BATTING_TABLE_SQL),
    ("max_runs_by_year", batting.max_runs_by_year, batting.MAX_RUNS_BY_YEAR_SQL),
    ("top_scorers_by_year_untyped", batting.top_scorers_by_year_untyped, batting.UNTYPED_TOP_SCORERS_SQL),
    ("runs_per_year", batting.runs_per_year, batting.RUNS_PER_YEAR_SQL),
    ("team_runs_for_year", batting.team_runs_for_year, batting.TEAM_RUNS_FOR_YEAR_SQL),
    ("team_runs_for_year_collapsed", batting.team_runs_for_year_collapsed,
     batting.TEAM_RUNS_FOR_YEAR_COLLAPSED_SQL),
    ("yearly_team_totals", batting.yearly_team_totals, batting.YEARLY_TEAM_TOTALS_SQL),
    ("top_scorers_per_team_year", batting.top_scorers_per_team_year, batting.TOP_SCORERS_PER_TEAM_YEAR_SQL),
    ("batting_rejects", batting.batting_rejects, batting.BATTING_REJECTS_SQL),
    ("project_batting_fields", batting.project_batting_fields, batting.PROJECT_BATTING_FIELDS_SQL),
    ("nonempty_batting_records", batting.nonempty_batting_records, batting.NONEMPTY_BATTING_RECORDS_SQL),
    ("batting_rows_for_year", batting.batting_rows_for_year, batting.BATTING_ROWS_FOR_YEAR_SQL),
]


@pytest.mark.parametrize("name,job,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, job, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(spark_rows(job(spark, data_dir)), duckdb_rows(sql, data_dir))


MORE_SQL_CASES = [
    ("split_batting_fields", batting.split_batting_fields, batting.SPLIT_BATTING_FIELDS_SQL),
    ("runs_per_year_text_lines", batting.runs_per_year_text_lines, batting.RUNS_PER_YEAR_TEXT_LINES_SQL),
    ("runs_per_year_per_file", batting.runs_per_year_per_file, batting.RUNS_PER_YEAR_PER_FILE_SQL),
    ("batting_top_scorers_per_file", batting.batting_top_scorers_per_file,
     batting.BATTING_TOP_SCORERS_PER_FILE_SQL),
    ("top_scorer_run_history", batting.top_scorer_run_history, batting.TOP_SCORER_RUN_HISTORY_SQL),
]


@pytest.mark.parametrize("name,job,sql", MORE_SQL_CASES, ids=[c[0] for c in MORE_SQL_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_more_jobs_match_reference_sql(spark, data_root, name, job, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(spark_rows(job(spark, data_dir)), duckdb_rows(sql, data_dir))


def test_nested_rows_hold_every_line_of_the_year(spark, data_root):
    data_dir = f"{data_root}/odd"
    nested = batting.batting_rows_by_year_nested(spark, data_dir).collect()
    flat = batting.untyped_batting(batting.batting_lines(spark, data_dir)).collect()
    by_year = {}
    for r in flat:
        by_year.setdefault(r.year, []).append((r.player_id, r.runs))
    assert {r.year for r in nested} == set(by_year)
    for r in nested:
        assert sorted(map(tuple, r.rows), key=repr) == sorted(by_year[r.year], key=repr)
        runs = [x for _, x in by_year[r.year] if x is not None]
        assert r.max_runs == (max(runs) if runs else None)


def test_fixture_batting_modes(spark):
    lines = spark.createDataFrame([("f", i + 1, line) for i, line in enumerate([
        "playerID,yearID,stint,teamID,lgID,G,G_batting,AB,R,H",
        "ash01,1956,1,RED,AL,10,10,40,12,15", "bay01,1956,1,BLU,AL,10,10,40,12,14",
        "cox01,1956,1,RED,AL,10,,40,3,20", "dee01,1957,1,RED,AL,10,10,40,6,8",
        "dee01,1957,2,BLU,AL,10,10,40,5,7", "eli01,1957,1,BLU,AL,10,10,40,9,11",
        "fay01,1958,1,RED,AL,1,,,,", "gus01,1957"])], "file string, line_no long, line string")
    typed = batting.typed_batting(lines).withColumnRenamed("run", "runs")
    assert sorted(tuple(r) for r in batting.top_scorers(typed).collect()) == [
        (1956, "ash01", 12), (1956, "bay01", 12), (1957, "eli01", 9)]
    assert {tuple(r) for r in batting.untyped_top_scorers(lines).collect()} == {
        ("1956", "ash01", 12.0), ("1956", "bay01", 12.0), ("1957", "eli01", 9.0)}
    keep = {tuple(r) for r in batting.season_team_runs(lines, "1956").good.collect()}
    assert keep == {("RED", 15), ("BLU", 12)}
    collapsed = {tuple(r) for r in batting.season_team_runs(lines, "1956", collapse_empty=True).good.collect()}
    assert collapsed == {("RED", 32), ("BLU", 12)}
    split = batting.yearly_runs(lines)
    assert {tuple(r) for r in split.good.collect()} == {(1956, 27), (1957, 20)}
    assert [r.line for r in split.bad.collect()] == ["gus01,1957"]
    maxima = {tuple(r) for r in batting.group_max(typed, ["year"], "runs", "max_runs").collect()}
    assert maxima == {(1956, 12), (1957, 9), (1958, None), (None, None)}


def test_untyped_runs_accumulate_under_one_root(spark, sf_small, scratch_dir):
    from linecraft.sources.sinks import read_runs

    root = f"{scratch_dir}/runs"
    first = batting.top_scorers_by_year_untyped(spark, sf_small, root=root)
    batting.top_scorers_by_year_untyped(spark, sf_small, root=root)
    stored = read_runs(spark, root)
    runs = {r.run for r in stored.select("run").distinct().collect()}
    assert len(runs) == 2
    assert stored.count() == 2 * first.count()
