"""Batting-record jobs: top scorers per year, yearly and team run totals, rejects.

Input is a line table ``(file, line_no, line)`` of comma-separated batting
records with 24 fields; positions used here (0-based) are player 0, year 1,
team 3 and runs 8. Lines are dirty: headers anywhere, short and long lines,
empty fields, runs such as ``NA``, `` 12 `` or ``12.5``.

Three ways of reading a field recur:

* *typed*: an integer only when the text is an optional minus sign and ASCII
  digits (``strict_int``), as a SQL table with declared ``INT`` columns reads
  it after a regex split;
* *untyped*: the text kept as written, runs compared as doubles, as a
  schemaless script sees it;
* *collapsed*: empty fields skipped before counting positions, as a tokenizer
  that ignores empty tokens reads the line.

The ``*_SQL`` constants state several results in DuckDB SQL over a view
``batting_lines``; the tests compare the jobs with them.
"""

from __future__ import annotations

import datetime as _dt
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.functions.fields import (
    decimal_number,
    field,
    non_empty_pieces,
    split_fields,
    strict_int,
    trim_controls,
)
from linecraft.operators.groups import group_leaders, group_max, group_rows, sum_by
from linecraft.plans.common import Split, parsed_once, write_rejects, write_split
from linecraft.sources.lines import read_line_table
from linecraft.sources.sinks import (
    read_lines_output,
    read_runs,
    run_folder,
    write_key_value,
    write_per_input,
    write_run,
)
from linecraft.sources.tables import load_staging_table, replace_table
from linecraft.sources.workspace import materialize, new_run_dir, path_exists, work_root

HEADER_PREFIX = "playerID"
DEFAULT_SEASON = "1956"
TYPED_BATTING_DDL = "player_id STRING, year INT, runs INT"


def batting_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``batting_lines`` line table stored under ``data_dir``."""
    return read_line_table(spark, f"{data_dir}/batting_lines.parquet")


def _fields(lines: DataFrame, collapse_empty: bool = False) -> DataFrame:
    parts = non_empty_pieces("line", ",") if collapse_empty else split_fields("line", ",")
    return parsed_once(lines, parts, "f")


def _f(i: int) -> Column:
    return field("f", i)


def _is_empty(c: Column) -> Column:
    """True only for a present, empty field (a missing field is not empty)."""
    return F.coalesce(c == "", F.lit(False))


# --- typed table --------------------------------------------------------------

def typed_batting(lines: DataFrame) -> DataFrame:
    """``(player_id, year, runs)`` for every line, header and junk lines included.

    ``player_id`` is field 0 as written; ``year`` and ``runs`` are strict
    integers or null. A header line gives ``('playerID', null, null)``.
    """
    return _fields(lines).select(
        _f(0).alias("player_id"), strict_int(_f(1)).alias("year"), strict_int(_f(8)).alias("run")
    )


def stage_batting_table(
    lines: DataFrame, root: str, staging: str = "batting_staging", table: str = "batting"
) -> DataFrame:
    """Load raw lines into a one-column staging table, then rebuild the typed table.

    The staging table's contents are replaced; the typed table is dropped,
    recreated and filled from the staging table (columns bind by position, so
    the ``run`` alias lands in ``runs``). Running twice gives the same table.
    """
    staged = load_staging_table(lines, staging, root)
    return replace_table(typed_batting(staged), table, TYPED_BATTING_DDL, root)


def top_scorers(typed: DataFrame) -> DataFrame:
    """Each year's top run scorers with all ties: ``(year, player_id, runs)``."""
    return group_leaders(typed, ["year"], "runs").select("year", "player_id", "runs")


TOP_SCORERS_BY_YEAR_SQL = """
WITH f AS (SELECT string_split(line, ',') AS f FROM batting_lines),
t AS (
  SELECT f[1] AS player_id,
         CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS year,
         CASE WHEN regexp_full_match(f[9], '-?[0-9]+') THEN TRY_CAST(f[9] AS INTEGER) END AS runs
  FROM f)
SELECT t.year, t.player_id, t.runs
FROM t JOIN (SELECT year, max(runs) AS runs FROM t GROUP BY year) m
  ON t.year = m.year AND t.runs = m.runs
"""


def top_scorers_by_year(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Flagship job: stage raw lines, rebuild the typed table, list each year's leaders."""
    root = root or f"{work_root(spark)}/tables"
    table = stage_batting_table(batting_lines(spark, data_dir), root)
    return top_scorers(table)


def stage_batting_table_job(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rebuild the staging and typed batting tables; return the typed table."""
    root = root or f"{work_root(spark)}/tables"
    return stage_batting_table(batting_lines(spark, data_dir), root)


STAGE_BATTING_TABLE_SQL = """
WITH f AS (SELECT string_split(line, ',') AS f FROM batting_lines)
SELECT f[1] AS player_id,
       CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS year,
       CASE WHEN regexp_full_match(f[9], '-?[0-9]+') THEN TRY_CAST(f[9] AS INTEGER) END AS runs
FROM f
"""


MAX_RUNS_BY_YEAR_SQL = """
WITH f AS (SELECT string_split(line, ',') AS f FROM batting_lines)
SELECT CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS year,
       max(CASE WHEN regexp_full_match(f[9], '-?[0-9]+') THEN TRY_CAST(f[9] AS INTEGER) END) AS max_runs
FROM f GROUP BY 1
"""


def max_runs_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest runs per year, keeping the one group of lines whose year is null."""
    typed = typed_batting(batting_lines(spark, data_dir)).withColumnRenamed("run", "runs")
    return group_max(typed, ["year"], "runs", "max_runs")


# --- untyped (text years, double runs) ----------------------------------------

def untyped_batting(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(year, player_id, runs)`` with the year text as written and runs as double.

    Lines without a year field drop out; runs that are not a decimal number
    are null.
    """
    return (
        _fields(lines)
        .where(F.size("f") >= 2)
        .select(*keep, _f(1).alias("year"), _f(0).alias("player_id"),
                decimal_number(_f(8)).alias("runs"))
    )


UNTYPED_TOP_SCORERS_SQL = """
WITH f AS (SELECT string_split(line, ',') AS f FROM batting_lines),
t AS (
  SELECT f[2] AS year, f[1] AS player_id,
         CASE WHEN regexp_full_match(regexp_replace(f[9], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'),
                                     '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(regexp_replace(f[9], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS DOUBLE) END AS runs
  FROM f WHERE len(f) >= 2)
SELECT t.year, t.player_id, t.runs
FROM t JOIN (SELECT year, max(runs) AS runs FROM t GROUP BY year) m
  ON t.year = m.year AND t.runs = m.runs
"""


def untyped_top_scorers(lines: DataFrame) -> DataFrame:
    """Top scorers per year text, runs as double, ties and repeats kept."""
    return group_leaders(untyped_batting(lines), ["year"], "runs").select("year", "player_id", "runs")


def _tab_free(name: str) -> Column:
    """A text column with tabs written as %09, and % as %25, so that a stored line splits only at its separators."""
    return F.replace(F.replace(F.col(name), F.lit("%"), F.lit("%25")), F.lit("\t"), F.lit("%09"))


def _with_tabs(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("%09"), F.lit("\t")), F.lit("%25"), F.lit("%"))


def top_scorers_by_year_untyped(
    spark: SparkSession, data_dir: str, root: str | None = None, run_time: _dt.datetime | None = None
) -> DataFrame:
    """Untyped top scorers, stored as tab-separated lines under ROOT/yyyy/MM/dd/HH/mm/ss.

    ``root`` defaults to one folder shared by all runs, so the folders of
    earlier runs stay beside the new one. Without a ``run_time`` the current
    UTC second is used, moving to the next free second if a run already holds
    it; a given ``run_time`` whose folder exists makes the job fail instead.
    """
    root = root or f"{work_root(spark)}/top_scorers_untyped/runs"
    result = materialize(untyped_top_scorers(batting_lines(spark, data_dir)),
                         f"{new_run_dir(spark, 'top_scorers_untyped')}/_result")
    if run_time is None:
        run_time = _dt.datetime.now(_dt.timezone.utc).replace(microsecond=0, tzinfo=None)
        while path_exists(spark, run_folder(root, run_time)):
            run_time += _dt.timedelta(seconds=1)
    write_run(result, [_tab_free("year"), _tab_free("player_id"), "runs"], root, run_time)
    return result


def parse_stored_top_scorers(runs: DataFrame) -> DataFrame:
    """Stored ``year<TAB>player_id<TAB>runs`` lines back to typed rows, tagged by run."""
    parts = F.split("line", "\t", -1)
    return runs.select(
        "run",
        _with_tabs(F.get(parts, 0)).alias("year"),
        _with_tabs(F.get(parts, 1)).alias("player_id"),
        F.element_at(parts, -1).try_cast("double").alias("runs"),
    )


DEFAULT_RUN_TIMES = (
    _dt.datetime(2013, 4, 5, 6, 7, 8),
    _dt.datetime(2013, 4, 5, 6, 7, 9),
    _dt.datetime(2014, 1, 2, 3, 4, 5),
)


def top_scorer_run_history(
    spark: SparkSession, data_dir: str, run_times=DEFAULT_RUN_TIMES, root: str | None = None
) -> DataFrame:
    """Store the untyped top scorers once per run time, then read every run back.

    Each run lands in its own time-stamped folder and never touches earlier
    ones; reading the root returns each stored row tagged with its run folder.
    """
    root = root or new_run_dir(spark, "top_scorer_history")
    result = materialize(untyped_top_scorers(batting_lines(spark, data_dir)),
                         f"{new_run_dir(spark, 'top_scorer_history')}/_result")
    for run_time in run_times:
        write_run(result, [_tab_free("year"), _tab_free("player_id"), "runs"], f"{root}/runs", run_time)
    return parse_stored_top_scorers(read_runs(spark, f"{root}/runs"))


def batting_top_scorers_per_file(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Untyped top scorers computed separately for each input file.

    Groups are ``(file, year)`` so one pass serves every file; the result is
    written with one folder per input file, in a new folder per run.
    """
    root = root or new_run_dir(spark, "top_scorers_per_file")
    rows = untyped_batting(batting_lines(spark, data_dir), keep=("file",))
    leaders = group_leaders(rows, ["file", "year"], "runs").select("file", "year", "player_id", "runs")
    result = materialize(leaders, f"{root}/_result")
    write_per_input(result, "file", f"{root}/by_file")
    return result


def batting_rows_by_year_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year text: the nested list of ``(player_id, runs)`` and the maximum runs."""
    rows = untyped_batting(batting_lines(spark, data_dir))
    nested = group_rows(rows, ["year"], ["player_id", "runs"])
    return nested.select("year", "rows", F.array_max("rows.runs").alias("max_runs"))


# --- yearly totals with a reject path -----------------------------------------

def classify_runs_lines(lines: DataFrame) -> DataFrame:
    """Tag each line ``skip``, ``bad`` or ``good`` for the yearly totals.

    Skipped: field 0 empty or ``playerID``, or field 1 or 8 present but empty.
    Bad: fewer than 9 fields, or field 1 or 8 not a strict integer.
    """
    f = _fields(lines)
    year, runs = strict_int(_f(1)), strict_int(_f(8))
    skip = (_f(0) == "") | (_f(0) == HEADER_PREFIX) | _is_empty(_f(1)) | _is_empty(_f(8))
    bad = (F.size("f") < 9) | year.isNull() | runs.isNull()
    status = F.when(skip, "skip").when(bad, "bad").otherwise("good")
    return f.select("file", "line_no", "line", status.alias("status"), year.alias("year"),
                    runs.alias("runs"))


def yearly_runs(lines: DataFrame, per_file: bool = False) -> Split:
    """Total runs per year (per file and year with ``per_file``) and the bad lines."""
    tagged = classify_runs_lines(lines)
    keys = ["file", "year"] if per_file else ["year"]
    good = sum_by(tagged.where(F.col("status") == "good"), keys, "runs", "total_runs")
    bad = tagged.where(F.col("status") == "bad").select("file", "line_no", "line")
    return Split(good, bad)


RUNS_PER_YEAR_SQL = """
WITH f AS (SELECT string_split(line, ',') AS f FROM batting_lines),
t AS (
  SELECT CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS year,
         CASE WHEN regexp_full_match(f[9], '-?[0-9]+') THEN TRY_CAST(f[9] AS INTEGER) END AS runs,
         f
  FROM f
  WHERE NOT (f[1] = '' OR f[1] = 'playerID' OR coalesce(f[2] = '', false) OR coalesce(f[9] = '', false)))
SELECT year, CAST(sum(runs) AS BIGINT) AS total_runs
FROM t WHERE len(f) >= 9 AND year IS NOT NULL AND runs IS NOT NULL
GROUP BY year
"""


def runs_per_year(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Total runs per year; bad lines go to ``out/rejects``, text lines to ``out/lines``.

    The ``year<TAB>total_runs`` lines are sorted by year and written to a new
    folder; the job fails rather than write into an existing one.
    """
    out = out or new_run_dir(spark, "runs_per_year")
    split = yearly_runs(batting_lines(spark, data_dir))
    result = materialize(split.good, f"{out}/_result")
    write_rejects(split.bad, f"{out}/rejects")
    write_key_value(result.orderBy("year"), "year", "total_runs", f"{out}/lines")
    return result


def runs_per_year_text_lines(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write the yearly totals as ``year<TAB>total`` lines and read the lines back."""
    out = out or new_run_dir(spark, "runs_per_year_lines")
    totals = yearly_runs(batting_lines(spark, data_dir)).good
    write_key_value(totals.orderBy("year"), "year", "total_runs", f"{out}/lines")
    return read_lines_output(spark, f"{out}/lines")


def runs_per_year_per_file(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Yearly totals computed separately for each input file, one output folder per file."""
    out = out or new_run_dir(spark, "runs_per_year_per_file")
    totals = yearly_runs(batting_lines(spark, data_dir), per_file=True).good
    result = materialize(totals.select("file", "year", "total_runs"), f"{out}/_result")
    write_per_input(result, "file", f"{out}/by_file")
    return result


# --- one season by team -------------------------------------------------------

def season_team_runs(lines: DataFrame, season: str = DEFAULT_SEASON, collapse_empty: bool = False) -> Split:
    """Total runs per team in one season, and the bad lines.

    Header lines (prefix ``playerID``) are skipped; lines with fewer than 9
    fields are bad; a line is in the season when its trimmed field 1 equals
    ``season``; a season line with a non-integer field 8 is bad. With
    ``collapse_empty`` the fields are the non-empty pieces between commas.
    """
    f = _fields(lines.where(~F.col("line").startswith(HEADER_PREFIX)), collapse_empty)
    short = F.size("f") < 9
    in_season = F.coalesce(trim_controls(_f(1)) == season, F.lit(False))
    runs = strict_int(_f(8))
    bad = short | (in_season & runs.isNull())
    tagged = f.select("file", "line_no", "line", bad.alias("bad"), in_season.alias("in_season"),
                      _f(3).alias("team_id"), runs.alias("runs"))
    good = sum_by(tagged.where(~F.col("bad") & F.col("in_season")), ["team_id"], "runs", "total_runs")
    return Split(good, tagged.where("bad").select("file", "line_no", "line"))


TEAM_RUNS_FOR_YEAR_SQL = """
WITH f AS (SELECT string_split(line, ',') AS f FROM batting_lines WHERE NOT starts_with(line, 'playerID'))
SELECT f[4] AS team_id, CAST(sum(TRY_CAST(f[9] AS INTEGER)) AS BIGINT) AS total_runs
FROM f
WHERE len(f) >= 9
  AND regexp_replace(f[2], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') = '1956'
  AND regexp_full_match(f[9], '-?[0-9]+') AND TRY_CAST(f[9] AS INTEGER) IS NOT NULL
GROUP BY 1
"""


def team_runs_for_year(spark: SparkSession, data_dir: str, season: str = DEFAULT_SEASON,
                       out: str | None = None) -> DataFrame:
    """Runs per team for one season; bad lines are written to ``out/rejects`` with their count."""
    out = out or new_run_dir(spark, "team_runs_for_year")
    split = season_team_runs(batting_lines(spark, data_dir), season)
    write_rejects(split.bad, f"{out}/rejects")
    return split.good


TEAM_RUNS_FOR_YEAR_COLLAPSED_SQL = """
WITH f AS (
  SELECT list_filter(string_split(line, ','), lambda x: x <> '') AS f
  FROM batting_lines WHERE NOT starts_with(line, 'playerID'))
SELECT f[4] AS team_id, CAST(sum(TRY_CAST(f[9] AS INTEGER)) AS BIGINT) AS total_runs
FROM f
WHERE len(f) >= 9
  AND regexp_replace(f[2], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') = '1956'
  AND regexp_full_match(f[9], '-?[0-9]+') AND TRY_CAST(f[9] AS INTEGER) IS NOT NULL
GROUP BY 1
"""


def team_runs_for_year_collapsed(spark: SparkSession, data_dir: str, season: str = DEFAULT_SEASON) -> DataFrame:
    """Season team totals reading fields as non-empty pieces (later fields shift left)."""
    return season_team_runs(batting_lines(spark, data_dir), season, collapse_empty=True).good


YEARLY_TEAM_TOTALS_SQL = """
WITH f AS (SELECT string_split(line, ',') AS f FROM batting_lines
           WHERE NOT starts_with(line, 'playerID')),
t AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(f[2], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '-?[0-9]+')
              THEN TRY_CAST(regexp_replace(f[2], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS INTEGER) END AS year,
         f[4] AS team_id,
         CASE WHEN regexp_full_match(f[9], '-?[0-9]+') THEN TRY_CAST(f[9] AS INTEGER) END AS runs
  FROM f WHERE len(f) >= 9)
SELECT year, team_id, CAST(sum(runs) AS BIGINT) AS total_runs
FROM t WHERE year IS NOT NULL AND runs IS NOT NULL GROUP BY year, team_id
"""


def yearly_team_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs per team for every season at once (trimmed year, untrimmed runs)."""
    f = _fields(batting_lines(spark, data_dir).where(~F.col("line").startswith(HEADER_PREFIX)))
    rows = f.where(F.size("f") >= 9).select(
        strict_int(trim_controls(_f(1))).alias("year"), _f(3).alias("team_id"),
        strict_int(_f(8)).alias("runs"),
    ).where(F.col("year").isNotNull() & F.col("runs").isNotNull())
    return sum_by(rows, ["year", "team_id"], "runs", "total_runs")


TOP_SCORERS_PER_TEAM_YEAR_SQL = """
WITH f AS (SELECT string_split(line, ',') AS f FROM batting_lines),
t AS (
  SELECT CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS year,
         f[4] AS team_id, f[1] AS player_id,
         CASE WHEN regexp_full_match(f[9], '-?[0-9]+') THEN TRY_CAST(f[9] AS INTEGER) END AS runs
  FROM f)
SELECT t.year, t.team_id, t.player_id, t.runs
FROM t JOIN (SELECT year, team_id, max(runs) AS runs FROM t GROUP BY 1, 2) m
  ON t.year = m.year AND t.team_id = m.team_id AND t.runs = m.runs
"""


def top_scorers_per_team_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top run scorers within each (year, team), all ties kept."""
    rows = _fields(batting_lines(spark, data_dir)).select(
        strict_int(_f(1)).alias("year"), _f(3).alias("team_id"), _f(0).alias("player_id"),
        strict_int(_f(8)).alias("runs"),
    ).where(F.col("year").isNotNull() & F.col("team_id").isNotNull())
    return group_leaders(rows, ["year", "team_id"], "runs").select("year", "team_id", "player_id", "runs")


# --- line-level filters and projections ---------------------------------------

def split_malformed(lines: DataFrame, required: int = 9) -> Split:
    """Lines with at least ``required`` fields, and the non-header lines with fewer.

    Empty lines and lines starting with ``playerID`` are neither good nor bad.
    """
    n = F.size(split_fields("line", ","))
    ignored = (F.col("line") == "") | F.col("line").startswith(HEADER_PREFIX)
    good = lines.where(n >= required).select("file", "line_no", "line")
    bad = lines.where(~ignored & (n < required)).select("file", "line_no", "line")
    return Split(good, bad)


BATTING_REJECTS_SQL = """
SELECT file, line_no, line FROM batting_lines
WHERE line <> '' AND NOT starts_with(line, 'playerID') AND len(string_split(line, ',')) < 9
"""


def batting_rejects(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Malformed batting lines (too short for player, year and runs), unchanged.

    One pass stores them under ``out/kind=bad``, the good lines under
    ``out/kind=good``, and the number of bad lines in ``out-rejects``.
    """
    out = out or new_run_dir(spark, "batting_rejects")
    ignored = (F.col("line") == "") | F.col("line").startswith(HEADER_PREFIX)
    return write_split(batting_lines(spark, data_dir), F.size(split_fields("line", ",")) < 9, out, ignored).bad


def split_batting_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every batting line as its array of comma-separated fields, empty ones kept."""
    return batting_lines(spark, data_dir).select("file", "line_no", split_fields("line", ",").alias("fields"))


PROJECT_BATTING_FIELDS_SQL = """
WITH f AS (SELECT file, line_no, string_split(line, ',') AS f FROM batting_lines)
SELECT file, line_no, f[1] AS player_id,
       CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS year,
       f[4] AS team_id,
       CASE WHEN regexp_full_match(f[9], '-?[0-9]+') THEN TRY_CAST(f[9] AS INTEGER) END AS runs
FROM f WHERE len(f) >= 9
"""


def project_batting_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player, year, team and runs by position for lines with at least 9 fields."""
    f = _fields(batting_lines(spark, data_dir))
    return f.where(F.size("f") >= 9).select(
        "file", "line_no", _f(0).alias("player_id"), strict_int(_f(1)).alias("year"),
        _f(3).alias("team_id"), strict_int(_f(8)).alias("runs"),
    )


NONEMPTY_BATTING_RECORDS_SQL = """
WITH f AS (SELECT file, line_no, line, string_split(line, ',') AS f FROM batting_lines)
SELECT file, line_no, line FROM f
WHERE coalesce(f[1] <> '', false) AND coalesce(f[2] <> '', false) AND coalesce(f[9] <> '', false)
"""


def nonempty_batting_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose player, year and runs fields all exist and are non-empty."""
    f = _fields(batting_lines(spark, data_dir))
    present = [F.coalesce(F.length(_f(i)) > 0, F.lit(False)) for i in (0, 1, 8)]
    return f.where(present[0] & present[1] & present[2]).select("file", "line_no", "line")


BATTING_ROWS_FOR_YEAR_SQL = """
SELECT file, line_no, line FROM batting_lines
WHERE regexp_replace(string_split(line, ',')[2], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') = '1956'
"""


def batting_rows_for_year(spark: SparkSession, data_dir: str, season: str = DEFAULT_SEASON) -> DataFrame:
    """Lines of one season: trimmed field 1 equals ``season`` exactly (text, not number)."""
    f = _fields(batting_lines(spark, data_dir))
    return f.where(F.coalesce(trim_controls(_f(1)) == season, F.lit(False))).select("file", "line_no", "line")


SPLIT_BATTING_FIELDS_SQL = "SELECT file, line_no, string_split(line, ',') AS fields FROM batting_lines"

RUNS_PER_YEAR_TEXT_LINES_SQL = f"SELECT year || chr(9) || total_runs AS line FROM ({RUNS_PER_YEAR_SQL})"

RUNS_PER_YEAR_PER_FILE_SQL = """
WITH f AS (SELECT file, string_split(line, ',') AS f FROM batting_lines),
t AS (
  SELECT file,
         CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS year,
         CASE WHEN regexp_full_match(f[9], '-?[0-9]+') THEN TRY_CAST(f[9] AS INTEGER) END AS runs,
         f
  FROM f
  WHERE NOT (f[1] = '' OR f[1] = 'playerID' OR coalesce(f[2] = '', false) OR coalesce(f[9] = '', false)))
SELECT file, year, CAST(sum(runs) AS BIGINT) AS total_runs
FROM t WHERE len(f) >= 9 AND year IS NOT NULL AND runs IS NOT NULL
GROUP BY file, year
"""

BATTING_TOP_SCORERS_PER_FILE_SQL = """
WITH f AS (SELECT file, string_split(line, ',') AS f FROM batting_lines),
t AS (
  SELECT file, f[2] AS year, f[1] AS player_id,
         CASE WHEN regexp_full_match(regexp_replace(f[9], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'),
                                     '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(regexp_replace(f[9], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g') AS DOUBLE) END AS runs
  FROM f WHERE len(f) >= 2)
SELECT t.file, t.year, t.player_id, t.runs
FROM t JOIN (SELECT file, year, max(runs) AS runs FROM t GROUP BY file, year) m
  ON t.file = m.file AND t.year = m.year AND t.runs = m.runs
"""

TOP_SCORER_RUN_HISTORY_SQL = f"""
SELECT r.run, t.year, t.player_id, t.runs
FROM (VALUES {", ".join(f"('{t.strftime('%Y/%m/%d/%H/%M/%S')}')" for t in DEFAULT_RUN_TIMES)}) AS r(run),
     ({UNTYPED_TOP_SCORERS_SQL}) AS t
"""
