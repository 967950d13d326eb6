"""Hit-counter jobs: daily domain counters, running values, snapshots and reports.

Every row of ``hit_deltas`` is one increment of the counter
``(day, family, domain)``, redelivered copies included; ``arrived`` is when
the increment reached the store, possibly long after its day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecraft.functions.fields import calendar_date
from linecraft.operators.counters import (
    COUNTER,
    apply_batch,
    correct_counters,
    counter_row_view,
    counter_totals,
    increment_counters,
    late_increments,
    redelivery_corrections,
    running_counters,
    snapshots_by_batch,
    utc_date,
)
from linecraft.operators.groups import distinct_count_by, group_leaders, top_by_count
from linecraft.sources.workspace import materialize, new_run_dir

_ARRIVAL_DATE_SQL = "CAST(arrived AT TIME ZONE 'UTC' AS DATE)"


def hit_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``hit_deltas`` table stored under ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/hit_deltas.parquet")


DAILY_DOMAIN_HIT_COUNTERS_SQL = """
SELECT day, family, domain, CAST(sum(delta) AS BIGINT) AS total FROM hit_deltas GROUP BY ALL
"""


def daily_domain_hit_counters(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Add all increments to the stored counters and return the new totals.

    The store keeps one snapshot folder per run; a run reads the newest and
    writes the next, so splitting the increments over several runs gives the
    same final totals.
    """
    store = store or f"{new_run_dir(spark, 'counter_store')}/counters"
    return increment_counters(spark, hit_deltas(spark, data_dir), store)


RUNNING_HIT_COUNTERS_SQL = """
SELECT seq, day, family, domain, delta,
       CAST(sum(delta) OVER (PARTITION BY day, family, domain ORDER BY seq
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS value
FROM hit_deltas
"""


def running_hit_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The value of each counter right after every increment, in seq order."""
    return running_counters(hit_deltas(spark, data_dir))


COUNTER_SNAPSHOTS_BY_ARRIVAL_DAY_SQL = f"""
WITH b AS (SELECT {_ARRIVAL_DATE_SQL} AS batch_date, day, family, domain, sum(delta) AS t
           FROM hit_deltas GROUP BY ALL)
SELECT batch_date, day, family, domain,
       CAST(sum(t) OVER (PARTITION BY day, family, domain ORDER BY batch_date
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS total
FROM b
"""


def counter_snapshots_by_arrival_day(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Counters changed by each day's arrivals, with their totals after that day.

    Batches are UTC arrival dates applied in date order. All snapshots are
    computed in one distributed pass (a running sum over each counter's
    per-day sums); the result is the same as applying the days one after
    another (see ``apply_arrival_days_in_order``). The snapshots are stored
    as one table range-partitioned and sorted by batch date, so reading one
    date prunes files and row groups by their statistics instead of writing
    a folder of tiny files per date.
    """
    out = out or new_run_dir(spark, "counter_snapshots")
    snaps = snapshots_by_batch(hit_deltas(spark, data_dir), utc_date("arrived"), alias="batch_date")
    (snaps.repartitionByRange("batch_date", *COUNTER).sortWithinPartitions("batch_date", *COUNTER)
     .write.mode("error").parquet(f"{out}/changed"))
    return spark.read.parquet(f"{out}/changed").select("batch_date", *COUNTER, "total")


def apply_arrival_days_in_order(spark: SparkSession, deltas: DataFrame, out: str) -> DataFrame:
    """Apply increments one UTC arrival day at a time, each day building on the last snapshot.

    Each day reads only the previous snapshot and its own rows, writes the
    full totals as ``out/totals/batch_date=D`` and the counters it changed as
    ``out/changed/batch_date=D``. One job per day: meant for applying new days
    as they arrive, while ``counter_snapshots_by_arrival_day`` rebuilds a whole
    history in one pass. Only the list of arrival dates (one value per day)
    reaches the driver.
    """
    dated = deltas.withColumn("batch_date", utc_date("arrived"))
    filed = f"{out}/by_day"
    dated.write.mode("error").partitionBy("batch_date").parquet(filed)
    days = [r[0] for r in spark.read.parquet(filed).select("batch_date").distinct().orderBy("batch_date").collect()]
    previous = None
    for day in days:
        own = spark.read.parquet(filed).where(F.col("batch_date") == F.lit(day))
        totals, changed = apply_batch(previous, own)
        totals.write.mode("error").parquet(f"{out}/totals/batch_date={day}")
        changed.write.mode("error").parquet(f"{out}/changed/batch_date={day}")
        previous = spark.read.parquet(f"{out}/totals/batch_date={day}")
    return spark.read.parquet(f"{out}/changed").select("batch_date", *COUNTER, "total")


HIT_COUNTER_ROW_VIEW_SQL = """
SELECT day, family, map_from_entries(list(struct_pack(k := domain, v := total))) AS counters
FROM (SELECT day, family, domain, CAST(sum(delta) AS BIGINT) AS total FROM hit_deltas GROUP BY ALL)
GROUP BY day, family
"""


def hit_counter_row_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (day, family) with all its domain counters as a map."""
    return counter_row_view(counter_totals(hit_deltas(spark, data_dir)))


DAILY_TOP_DOMAINS_SQL = """
WITH t AS (SELECT day, domain, CAST(sum(delta) AS BIGINT) AS total FROM hit_deltas
           WHERE family = 'info' GROUP BY ALL)
SELECT t.day, t.domain, t.total FROM t
JOIN (SELECT day, max(total) AS total FROM t GROUP BY day) m ON t.day = m.day AND t.total = m.total
"""


def daily_top_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, the domain or domains with the highest total in family ``info``, ties kept."""
    info = hit_deltas(spark, data_dir).where(F.col("family") == "info")
    totals = counter_totals(info, keys=["day", "domain"])
    return group_leaders(totals, ["day"], "total").select("day", "domain", "total")


DOMAIN_HIT_TOTALS_SQL = """
SELECT domain, CAST(sum(delta) AS BIGINT) AS total, count(DISTINCT day) AS days
FROM hit_deltas WHERE family = 'info' GROUP BY domain
"""


def domain_hit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per domain in family ``info``: total hits and number of distinct days hit.

    Summed per (domain, day) first, so the distinct-day count needs no
    separate distinct aggregation over the raw rows.
    """
    info = hit_deltas(spark, data_dir).where(F.col("family") == "info")
    per_day = counter_totals(info, keys=["domain", "day"])
    return per_day.groupBy("domain").agg(
        F.sum("total").cast("bigint").alias("total"), F.count(F.lit(1)).alias("days")
    )


LATE_INCREMENTS_BY_DAY_SQL = f"""
WITH t AS (SELECT day, delta, coalesce({_ARRIVAL_DATE_SQL} > TRY_CAST(day AS DATE), false) AS late
           FROM hit_deltas)
SELECT day, count(*) AS rows, count(*) FILTER (WHERE late) AS late_rows,
       CAST(coalesce(sum(delta) FILTER (WHERE late), 0) AS BIGINT) AS late_delta
FROM t GROUP BY day
"""


def late_increments_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per counter day: rows, rows that arrived after the day ended, and their delta sum."""
    return late_increments(hit_deltas(spark, data_dir))


def approx_distinct_domains_per_day(spark: SparkSession, data_dir: str,
                                    relative_error: float | None = None) -> DataFrame:
    """Per day: number of distinct domains and the exact row count.

    Exact unless ``relative_error`` asks for HyperLogLog++ sketches.
    """
    return distinct_count_by(hit_deltas(spark, data_dir), ["day"], "domain", "domains", relative_error)


def approx_hot_domains(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` domains with the most increments, with exact counts."""
    return top_by_count(hit_deltas(spark, data_dir), "domain", k, alias="hits")


TRENDING_DOMAINS_SQL = """
WITH h AS (SELECT day, TRY_CAST(day AS DATE) AS date, domain, CAST(sum(delta) AS BIGINT) AS hits FROM hit_deltas
           WHERE family = 'info' AND regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(day AS DATE) IS NOT NULL
           GROUP BY ALL),
d AS (SELECT DISTINCT day, date FROM h),
w AS (SELECT d.day, h.domain, coalesce(sum(h.hits) FILTER (WHERE d.date - h.date < 7), 0) AS this_week,
             coalesce(sum(h.hits) FILTER (WHERE d.date - h.date >= 7), 0) AS last_week
      FROM d JOIN h ON h.date <= d.date AND h.date > d.date - 14 GROUP BY ALL)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY this_week - last_week DESC, domain) AS INTEGER) AS place, domain,
       CAST(this_week AS BIGINT) AS this_week, CAST(last_week AS BIGINT) AS last_week, CAST(this_week - last_week AS BIGINT) AS growth
FROM w WHERE this_week > last_week QUALIFY place <= 10
"""


def growth_by_day(hits: DataFrame, days: int = 7) -> DataFrame:
    """(date, domain, this_week, last_week) for each date that occurs and every domain hit in the two spans of ``days`` up to it.

    The hits of a domain on a date (``date``, ``domain``, ``hits``) are added to all dates whose spans hold
    them, so dates without rows need no filling and no domain's history is one task's work.
    """
    spread = hits.select("domain", "hits", "date", F.explode(F.sequence(F.lit(0), F.lit(2 * days - 1))).alias("ago")).select(
        "domain", "hits", "ago", F.date_add("date", F.col("ago")).alias("date"))
    total = lambda within: F.coalesce(F.sum(F.when(within, F.col("hits"))), F.lit(0)).cast("long")
    return (spread.join(hits.select("date").distinct(), "date", "left_semi").groupBy("date", "domain")
            .agg(total(F.col("ago") < days).alias("this_week"), total(F.col("ago") >= days).alias("last_week")))


def trending_domains(spark: SparkSession, data_dir: str, most: int = 10) -> DataFrame:
    """Per day, the domains in family ``info`` whose hits over a week grew most against the week before."""
    dated = hit_deltas(spark, data_dir).where("family = 'info'").withColumn("date", calendar_date("day")).where("date is not null")
    growth = (growth_by_day(counter_totals(dated, ["date", "domain"], "hits"))
              .withColumn("growth", F.col("this_week") - F.col("last_week")).where("growth > 0"))
    most_first = Window.partitionBy("date").orderBy(F.desc("growth"), "domain")
    return growth.withColumn("place", F.row_number().over(most_first)).where(F.col("place") <= most).select(
        F.date_format("date", "yyyy-MM-dd").alias("day"), "place", "domain", "this_week", "last_week", "growth")


REDELIVERED_HIT_CORRECTIONS_SQL = """
WITH i AS (SELECT seq, day, family, domain, any_value(delta) AS delta, count(*) AS copies FROM hit_deltas GROUP BY ALL),
t AS (SELECT day, family, domain, CAST(sum(delta * copies) AS BIGINT) AS stored_total, CAST(sum(delta) AS BIGINT) AS true_total FROM i GROUP BY ALL)
SELECT *, true_total - stored_total AS correction FROM t WHERE stored_total <> true_total
"""


def redelivered_hit_corrections(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Correct the counters in ``store`` that redelivered increments have thrown off, and return the corrections.

    Without a store the increments are first added up in a new one, every delivery included.
    """
    deltas, out = hit_deltas(spark, data_dir), new_run_dir(spark, "hit_corrections")
    if store is None:
        store = f"{out}/counters"
        increment_counters(spark, deltas, store)
    corrections = materialize(redelivery_corrections(deltas), f"{out}/corrections")
    correct_counters(spark, corrections, store)
    return corrections
