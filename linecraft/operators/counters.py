"""Persistent 64-bit counters fed by increments.

An increment is a row ``(seq, day, family, domain, delta, arrived)``: add
``delta`` to the counter ``(day, family, domain)``. Counter keys compare
exactly ('' is a domain). A new counter starts at zero; totals may be zero or
negative. Rows with equal ``seq`` are redelivered copies of one increment and
each copy counts, as the store would have applied each delivery.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecraft.sources.snapshots import newest_complete, snapshot_numbers
from linecraft.sources.workspace import read_marker, shuffle_partitions, write_marker

COUNTER = ["day", "family", "domain"]
_TOTALS = "day string, family string, domain string, total bigint"
_MICROS_PER_DAY = 86_400_000_000

# Rows of one counter whose seq falls in the same block of this many values are
# summed by one window task; a counter with more rows is spread over blocks.
DEFAULT_SEQ_BLOCK = 1 << 20


def utc_date(ts: str | Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(_MICROS_PER_DAY)).cast("int"))


def counter_totals(deltas: DataFrame, keys: list[str] = COUNTER, alias: str = "total") -> DataFrame:
    """64-bit sum of deltas per counter; partial sums are taken before the shuffle."""
    return deltas.groupBy(*keys).agg(F.sum(F.col("delta").cast("bigint")).alias(alias))


def _store_buckets(spark: SparkSession, store: str, default: int | None) -> int:
    """Bucket count of a store's snapshots, recorded once when the store is created.

    Without an explicit count it is the session's number of shuffle partitions;
    set it for the size the store will grow to.
    """
    layout = f"{store}/_buckets"
    recorded = read_marker(spark, layout)
    if recorded is not None:
        return int(recorded)
    n = default or shuffle_partitions(spark)
    write_marker(spark, layout, str(n))
    return n


def _bucketed_view(spark: SparkSession, path: str, buckets: int) -> tuple[str, DataFrame]:
    """Declare a stored snapshot as a table bucketed by counter, so reads keep its layout."""
    name = f"counter_snapshot_{uuid.uuid4().hex[:12]}"
    spark.sql(
        f"CREATE TABLE `{name}` (day STRING, family STRING, domain STRING, total BIGINT) USING parquet "
        f"CLUSTERED BY (day, family, domain) INTO {buckets} BUCKETS LOCATION '{path}'"
    )
    return name, spark.table(name)


def read_counter_store(spark: SparkSession, store: str) -> DataFrame | None:
    """Totals of the newest snapshot in ``store``, or None when it holds none yet."""
    newest = newest_complete(spark, store)
    return None if newest is None else spark.read.schema(_TOTALS).parquet(f"{store}/snapshot={newest}")


def increment_counters(spark: SparkSession, deltas: DataFrame, store: str,
                       buckets: int | None = None) -> DataFrame:
    """Add a batch of increments to the counters stored in ``store``.

    Reads the newest snapshot (if any), adds the batch's per-counter sums and
    writes the result as the next snapshot folder; the snapshot being read is
    never overwritten. Returns the new totals.

    Snapshots are bucketed by counter (the bucket count is fixed when the
    store is created). The previous snapshot is read with its bucketing and
    joined to the batch sums on the counter, so only the batch is shuffled:
    the stored counters are never re-partitioned, however large the store.
    """
    n = _store_buckets(spark, store, buckets)
    numbers = snapshot_numbers(spark, store)
    newest = newest_complete(spark, store, numbers)
    batch = counter_totals(deltas)
    target = f"{store}/snapshot={max(numbers, default=0) + 1}"
    table = f"counter_snapshot_{uuid.uuid4().hex[:12]}"
    declared = [table]
    try:
        if newest is not None:
            name, previous = _bucketed_view(spark, f"{store}/snapshot={newest}", n)
            declared.append(name)
            joined = previous.alias("p").join(batch.alias("b"), on=COUNTER, how="full_outer")
            batch = joined.select(
                *COUNTER,
                (F.coalesce(F.col("p.total"), F.lit(0)) + F.coalesce(F.col("b.total"), F.lit(0))).alias("total"),
            )
        batch.write.bucketBy(n, *COUNTER).sortBy(*COUNTER).option("path", target).saveAsTable(table)
    finally:
        for name in declared:
            spark.sql(f"DROP TABLE IF EXISTS `{name}`")
    return spark.read.schema(_TOTALS).parquet(target)


def running_counters(deltas: DataFrame, order: str = "seq", seq_block: int = DEFAULT_SEQ_BLOCK) -> DataFrame:
    """The value of each counter right after every increment, in ``order``.

    One output row per input row, with ``value`` = the sum of the deltas of
    that row and all earlier rows of its counter; k copies of one increment
    take k consecutive values. A counter's rows are cut into blocks of
    ``seq_block`` order values, so no task holds a whole counter: a window sums
    within each block, and every row adds the total of the earlier blocks.
    """
    blocked = deltas.select(order, *COUNTER, "delta", F.floor(F.col(order) / F.lit(seq_block)).alias("block"))
    within = Window.partitionBy(*COUNTER, "block").orderBy(order, "delta").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    earlier = Window.partitionBy(*COUNTER).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        blocked.groupBy(*COUNTER, "block").agg(F.sum("delta").alias("block_total"))
        .select(*COUNTER, "block", F.coalesce(F.sum("block_total").over(earlier), F.lit(0)).alias("start"))
    )
    return blocked.withColumn("through", F.sum("delta").over(within)).join(starts, on=COUNTER + ["block"]).select(
        order, *COUNTER, "delta", (F.col("start") + F.col("through")).alias("value")
    )


def snapshots_by_batch(deltas: DataFrame, batch: str | Column, alias: str = "batch") -> DataFrame:
    """Counters after each batch, for the counters each batch changed.

    ``(alias, day, family, domain, total)``: batches apply in ascending order,
    and ``total`` is the counter's value after all batches up to and including
    this one. Computed in one pass as a running sum over each counter's
    per-batch sums; a counter has at most one row per batch, so the window
    stays small however many increments it receives.
    """
    b = F.col(batch) if isinstance(batch, str) else batch
    per_batch = deltas.groupBy(b.alias(alias), *COUNTER).agg(F.sum("delta").alias("batch_total"))
    so_far = Window.partitionBy(*COUNTER).orderBy(alias).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return per_batch.select(alias, *COUNTER, F.sum("batch_total").over(so_far).alias("total"))


def apply_batch(previous: DataFrame | None, batch_deltas: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One step of batch-by-batch counting: ``(new totals, changed counters)``.

    ``previous`` is the snapshot after the earlier batches (None before the
    first). The changed counters are those with a row in this batch, carrying
    their new totals.
    """
    batch = counter_totals(batch_deltas, alias="batch_total")
    if previous is None:
        changed = batch.select(*COUNTER, F.col("batch_total").alias("total"))
        return changed, changed
    changed = batch.join(previous, on=COUNTER, how="left").select(
        *COUNTER, (F.coalesce(F.col("total"), F.lit(0)) + F.col("batch_total")).alias("total")
    )
    totals = previous.join(batch.select(*COUNTER), on=COUNTER, how="left_anti").unionByName(changed)
    return totals, changed


def counter_row_view(totals: DataFrame) -> DataFrame:
    """One row per ``(day, family)`` with its domain counters as a map."""
    return totals.groupBy("day", "family").agg(
        F.map_from_entries(F.collect_list(F.struct("domain", "total"))).alias("counters")
    )


def late_increments(deltas: DataFrame) -> DataFrame:
    """Per counter day: all rows, rows that arrived after the day ended, and their weight.

    A row is late when the UTC date of ``arrived`` is after its ``day``.
    """
    late = utc_date("arrived") > F.try_to_date(F.col("day"), "yyyy-MM-dd")
    late = F.coalesce(late, F.lit(False))
    return deltas.groupBy("day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late, 1)).alias("late_rows"),
        F.coalesce(F.sum(F.when(late, F.col("delta"))), F.lit(0)).cast("bigint").alias("late_delta"),
    )


def redelivery_corrections(deltas: DataFrame) -> DataFrame:
    """(day, family, domain, stored_total, true_total, correction) of the counters that repeated deliveries have thrown off.

    Rows with one ``seq`` are deliveries of one increment. The stored total holds them all, the true one each ``seq`` once.
    """
    increments = deltas.groupBy("seq", *COUNTER).agg(F.first(F.col("delta").cast("bigint")).alias("delta"), F.count("*").alias("copies"))
    totals = increments.groupBy(*COUNTER).agg(F.sum(F.col("delta") * F.col("copies")).alias("stored_total"), F.sum("delta").alias("true_total"))
    return totals.where("stored_total <> true_total").withColumn("correction", F.col("true_total") - F.col("stored_total"))


def correct_counters(spark: SparkSession, corrections: DataFrame, store: str) -> DataFrame:
    """Add corrections to the counters in ``store`` and return the new totals.

    Only counters that still hold the ``stored_total`` of their correction change, so applying corrections twice
    changes nothing more. A counter that has moved on since needs corrections worked out anew.
    """
    current = read_counter_store(spark, store)
    if current is None:
        raise ValueError(f"no counters are stored in {store}")
    due = corrections.join(current, COUNTER).where("total = stored_total").select(*COUNTER, F.col("correction").alias("delta"))
    return increment_counters(spark, due, store)
