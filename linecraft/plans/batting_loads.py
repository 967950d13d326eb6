"""Loading raw batting files into the typed batting table, each file once."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.functions.fields import field, split_fields, strict_int
from linecraft.plans.batting import HEADER_PREFIX, batting_lines
from linecraft.plans.common import parsed_once
from linecraft.sources.lines import read_text_lines
from linecraft.sources.loads import as_path, read_loads, text_files_in
from linecraft.sources.workspace import new_run_dir

_ROWS = "file string, player_id string, year int, runs int, line string, kind string"
_LEDGER = "file string, lines bigint, loaded bigint, skipped bigint, rejected bigint, total_runs bigint"

LOAD_NEW_BATTING_FILES_SQL = r"""
WITH f AS (SELECT file, string_split(line, ',') AS f FROM batting_lines),
t AS (SELECT file, len(f) AS n, f[1] AS player, f[2] AS year, f[9] AS runs,
             CASE WHEN regexp_full_match(f[2], '-?[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS y,
             CASE WHEN regexp_full_match(f[9], '-?[0-9]+') THEN TRY_CAST(f[9] AS INTEGER) END AS r FROM f),
k AS (SELECT file, r, CASE WHEN player IN ('', 'playerID') OR coalesce(year, 'x') = '' OR coalesce(runs, 'x') = '' THEN 'skipped'
                           WHEN n < 9 OR y IS NULL OR r IS NULL THEN 'rejected' ELSE 'loaded' END AS kind FROM t)
SELECT file, count(*) AS lines, count(*) FILTER (WHERE kind = 'loaded') AS loaded,
       count(*) FILTER (WHERE kind = 'skipped') AS skipped, count(*) FILTER (WHERE kind = 'rejected') AS rejected,
       CAST(coalesce(sum(r) FILTER (WHERE kind = 'loaded'), 0) AS BIGINT) AS total_runs
FROM k GROUP BY file
"""


def typed_lines(lines: DataFrame) -> DataFrame:
    """Batting lines as typed rows, each with its ``kind``: loaded, skipped (headers and gaps) or rejected."""
    f = parsed_once(lines, split_fields("line", ","), "f")
    player, year, runs = (field("f", i) for i in (0, 1, 8))
    skipped = player.isin("", HEADER_PREFIX) | F.coalesce(year == "", F.lit(False)) | F.coalesce(runs == "", F.lit(False))
    rejected = (F.size("f") < 9) | strict_int(year).isNull() | strict_int(runs).isNull()
    kind = F.when(skipped, "skipped").when(rejected, "rejected").otherwise("loaded")
    return f.select("file", player.alias("player_id"), strict_int(year).alias("year"), strict_int(runs).alias("runs"),
                    F.when(kind == "rejected", F.col("line")).alias("line"), kind.alias("kind"))


def batting_table(spark: SparkSession, root: str) -> DataFrame:
    """The typed batting table (player_id, year, runs) of everything loaded under ``root``."""
    return read_loads(spark, root, "rows", _ROWS).where("kind = 'loaded'").select("player_id", "year", "runs")


def rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    """(file, line) of the lines that loads under ``root`` could not type."""
    return read_loads(spark, root, "rows", _ROWS).where("kind = 'rejected'").select("file", "line")


def load_new_batting_files(spark: SparkSession, data_dir: str | None = None, paths: list[str] | None = None,
                           root: str | None = None) -> DataFrame:
    """Append new files to the typed batting table under ``root`` and say what each of the given files delivered.

    Reads raw text files, which ``paths`` name or hold, or else the files of the table ``batting_lines`` under
    ``data_dir``. Files that an earlier run loaded are not read again; their counts come from its ledger.
    """
    root = root or new_run_dir(spark, "batting_loads")
    files = text_files_in(spark, paths) if paths else batting_lines(spark, data_dir).select("file").distinct()
    fresh = files.join(read_loads(spark, root, "ledger", _LEDGER), "file", "left_anti")
    if paths:
        names = [as_path(r.file) for r in fresh.collect()]
        lines = read_text_lines(spark, names) if names else None
    else:
        lines = None if fresh.isEmpty() else batting_lines(spark, data_dir).join(fresh, "file", "left_semi")
    if lines is not None:
        load = uuid.uuid4().hex
        typed_lines(lines).write.mode("error").partitionBy("kind").parquet(f"{root}/rows/load={load}")
        rows = spark.read.schema(_ROWS).parquet(f"{root}/rows/load={load}")
        counted = rows.groupBy("file").agg(
            F.count("*").alias("lines"), *[F.count_if(F.col("kind") == k).alias(k) for k in ("loaded", "skipped", "rejected")],
            F.sum(F.when(F.col("kind") == "loaded", F.col("runs"))).alias("total_runs"))
        ledger = fresh.join(counted, "file", "left").na.fill(0)
        ledger.write.mode("error").parquet(f"{root}/ledger/load={load}")
    return read_loads(spark, root, "ledger", _LEDGER).join(files, "file", "left_semi")
