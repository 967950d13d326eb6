"""Exact global ranks of distinct values without a single-task window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


_PARTITION_SHIFT = 33  # monotonically_increasing_id keeps the partition id above bit 33


def rank_distinct(df: DataFrame, column: str, partitions: int | None = None) -> DataFrame:
    """``(column, rank)``: each distinct non-null value with its 0-based ascending rank.

    A plain ``row_number()`` over the whole table would sort every value in
    one task. Instead the distinct values are range-partitioned and sorted
    within their partitions; a value's rank is its position inside its
    partition plus the number of values in all earlier partitions. Only one
    count per partition is gathered (a table with as many rows as there are
    partitions, hence safe to broadcast). The ranked values are checkpointed
    first, so the per-partition counts and positions come from the same
    stored data even if tasks are retried.
    """
    placed = (
        df.select(column).where(F.col(column).isNotNull()).distinct()
        .repartitionByRange(*([partitions] if partitions else []), column)
        .sortWithinPartitions(column)
        .select(
            column,
            F.spark_partition_id().alias("part"),
            F.monotonically_increasing_id().alias("mid"),
        )
        .checkpoint(eager=True)
    )
    counts = placed.groupBy("part").agg(F.count(F.lit(1)).alias("n"))
    offsets = counts.select(
        "part",
        F.coalesce(
            F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("offset"),
    )
    local = F.col("mid") - F.shiftleft(F.col("part").cast("bigint"), _PARTITION_SHIFT)
    return placed.join(F.broadcast(offsets), "part").select(
        column, (F.col("offset") + local).alias("rank")
    )
