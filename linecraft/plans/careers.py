"""Jobs over whole careers of batters: their totals, and the all-time leaders after each season.

Lines count if they name a player and a whole number as year; header lines don't.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecraft.functions.fields import field, split_fields, strict_int
from linecraft.operators.ranking import rank_distinct
from linecraft.plans.batting import HEADER_PREFIX, batting_lines
from linecraft.plans.common import parsed_once
from linecraft.sources.workspace import materialize, new_run_dir

#: Positions of the fields that are added up.
CAREER_FIELDS = {"at_bats": 7, "runs": 8, "hits": 9, "home_runs": 12}

_INT_SQL = "CASE WHEN regexp_full_match(f[{i}], '-?[0-9]+') THEN TRY_CAST(f[{i}] AS INTEGER) END"
_SEASONS_SQL = f"""
f AS (SELECT string_split(line, ',') AS f FROM batting_lines),
s AS (SELECT f, f[1] AS player_id, {_INT_SQL.format(i=2)} AS year FROM f WHERE f[1] NOT IN ('', 'playerID'))
"""

CAREER_BATTING_TOTALS_SQL = f"""
WITH {_SEASONS_SQL}, t AS (
  SELECT player_id, min(year) AS first_year, max(year) AS last_year, count(DISTINCT year) AS seasons,
         {", ".join(f"CAST(sum(coalesce({_INT_SQL.format(i=i + 1)}, 0)) AS BIGINT) AS {name}" for name, i in CAREER_FIELDS.items())}
  FROM s WHERE year IS NOT NULL GROUP BY player_id)
SELECT *, CASE WHEN at_bats <> 0 THEN hits / at_bats END AS batting_average FROM t
"""


def player_seasons(lines: DataFrame, needed: str | None = None) -> DataFrame:
    """(player_id, year) and the sums of all career fields in that season.

    A field that is no whole number adds nothing; lines without a number in the ``needed`` field are left out.
    """
    values = {name: strict_int(field("f", i)) for name, i in CAREER_FIELDS.items()}
    rows = (parsed_once(lines, split_fields("line", ","), "f")
            .select(field("f", 0).alias("player_id"), strict_int(field("f", 1)).alias("year"), *[v.alias(n) for n, v in values.items()])
            .where(~F.col("player_id").isin("", HEADER_PREFIX) & F.col("year").isNotNull()))
    if needed:
        rows = rows.where(F.col(needed).isNotNull())
    return rows.groupBy("player_id", "year").agg(*[F.sum(F.coalesce(F.col(n), F.lit(0)).cast("long")).alias(n) for n in values])


def career_batting_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years, seasons, at-bats, runs, hits, home runs and batting average of every player."""
    totals = player_seasons(batting_lines(spark, data_dir)).groupBy("player_id").agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"), F.count("*").alias("seasons"),
        *[F.sum(name).alias(name) for name in CAREER_FIELDS])
    return totals.withColumn("batting_average", F.when(F.col("at_bats") != 0, F.col("hits") / F.col("at_bats")))


ALL_TIME_RUN_LEADERS_SQL = f"""
WITH {_SEASONS_SQL}, r AS (SELECT player_id, year, {_INT_SQL.format(i=9)} AS runs FROM s WHERE year IS NOT NULL),
t AS (SELECT player_id, year, sum(runs) AS runs FROM r WHERE runs IS NOT NULL GROUP BY ALL),
c AS (SELECT y.year, player_id, CAST(sum(runs) AS BIGINT) AS career_runs FROM (SELECT DISTINCT year FROM t) y JOIN t ON t.year <= y.year GROUP BY ALL),
p AS (SELECT year, CAST(rank() OVER (PARTITION BY year ORDER BY career_runs DESC) AS INTEGER) AS place, player_id, career_runs FROM c)
SELECT * FROM p WHERE place <= 10
"""


def leaders_after_each(totals: DataFrame, key: str, at: str, value: str, most: int = 10) -> DataFrame:
    """(at, place, key, total): after every ``at``, the keys with the largest sums of ``value`` so far, ties kept.

    ``totals`` has one row for each key and ``at``. A sum holds from its row to the key's next one, so keys
    without a row stay on the board. Each task unfolds its own keys over the steps they hold for and
    sends only its leaders of each step to the others.
    """
    steps = materialize(rank_distinct(totals, at).withColumnRenamed("rank", "step"), new_run_dir(totals.sparkSession, "steps"))
    history = Window.partitionBy(key).orderBy("step")
    held = totals.join(steps, at).select(
        key, "step", F.sum(value).over(history.rowsBetween(Window.unboundedPreceding, 0)).alias("total"),
        F.lead("step", 1, steps.count()).over(history).alias("until"))
    every = held.select(key, "total", F.explode(F.sequence("step", F.col("until") - 1)).alias("step"))
    places = every.withColumn("place", F.rank().over(Window.partitionBy("step").orderBy(F.desc("total"))))
    return places.where(F.col("place") <= most).join(steps, "step").select(at, "place", key, "total")


def all_time_run_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten players with the most career runs after every season, retired ones included."""
    seasons = player_seasons(batting_lines(spark, data_dir), needed="runs").select("player_id", "year", "runs")
    seasons = materialize(seasons, new_run_dir(spark, "player_seasons"))
    return leaders_after_each(seasons, "player_id", "year", "runs").withColumnRenamed("total", "career_runs")
