"""Grouped aggregations: leaders with ties, sums, maxima, counts and nested groups.

All of them aggregate with built-in functions, which Spark computes partially
on the map side before the shuffle. A key holding a large share of the rows
therefore sends one partial row per task, not all of its rows, to one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def group_leaders(df: DataFrame, keys: Sequence[str], value: str, method: str = "rank") -> DataFrame:
    """Rows whose ``value`` equals the largest ``value`` of their group, all ties kept.

    Every row is compared on its own: repeated rows repeat in the output and
    nothing is summed. Rows with a null key or value never lead.

    ``method="rank"`` (the default) keeps ``rank() == 1`` within each group.
    It scans the input once, and Spark inserts a partial per-task group limit
    before the shuffle, so each task sends only its own tied leaders of each
    group: a group holding a large share of the rows is cut down map-side.
    ``method="join"`` joins the rows to their per-group maxima instead (two
    scans; the maxima are broadcast by adaptive execution when small), which
    never gathers a group's candidates in one task, even when a group has an
    enormous number of rows tied at its maximum.
    """
    keys = list(keys)
    if method == "rank":
        present = df.where(F.col(value).isNotNull())
        for k in keys:
            present = present.where(F.col(k).isNotNull())
        order = Window.partitionBy(*keys).orderBy(F.col(value).desc())
        ranked = present.withColumn("__rank", F.rank().over(order))
        return ranked.where(F.col("__rank") == 1).drop("__rank").select(*keys, value, *[
            c for c in df.columns if c not in keys and c != value])
    if method != "join":
        raise ValueError(f"method must be 'join' or 'rank', not {method!r}")
    maxima = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys)
        .agg(F.max(value).alias(value))
    )
    return df.join(maxima, on=keys + [value], how="inner")


def sum_by(df: DataFrame, keys: Sequence[str], value: str, alias: str) -> DataFrame:
    """64-bit sum of ``value`` per group (``alias`` names the total)."""
    return df.groupBy(*keys).agg(F.sum(F.col(value).cast("bigint")).alias(alias))


def group_max(df: DataFrame, keys: Sequence[str], value: str, alias: str) -> DataFrame:
    """Largest ``value`` per group; nulls are ignored and the null-key group is kept."""
    return df.groupBy(*keys).agg(F.max(value).alias(alias))


def count_by(df: DataFrame, keys: Sequence[str], alias: str = "count") -> DataFrame:
    """Number of rows per group; '' and null keys are separate groups."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def group_rows(df: DataFrame, keys: Sequence[str], fields: Sequence[str], alias: str = "rows") -> DataFrame:
    """Nest each group's rows as an array of ``struct(fields)``, repeats kept.

    The array of one group is built in one task, so very large groups should
    be aggregated instead of nested.
    """
    return df.groupBy(*keys).agg(F.collect_list(F.struct(*fields)).alias(alias))


def floored_max(value: str | Column, floor: float | None = 0.0) -> Column:
    """Maximum that starts from ``floor`` and ignores NaN, keeping the value's type.

    A group of only negative values gives ``floor``; ``floor=None`` gives the
    plain maximum of the non-NaN values. Spark's own ``max`` would return NaN
    for any group holding a NaN.
    """
    v = F.col(value) if isinstance(value, str) else value
    peak = F.max(F.when(~F.isnan(v), v))
    if floor is None:
        return peak
    floor_lit = F.lit(floor).cast("float")
    return F.greatest(F.coalesce(peak, floor_lit), floor_lit)


def top_by_count(df: DataFrame, key: str, k: int, alias: str = "count") -> DataFrame:
    """The ``k`` keys with the most rows, ties broken by key, with exact counts.

    Counting is a partial aggregation; the top ``k`` then come from a bounded
    per-partition heap (TakeOrderedAndProject), so neither step gathers more
    than ``k`` rows per task on one node.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(alias))
    return counts.orderBy(F.col(alias).desc(), F.col(key).asc()).limit(k)


def distinct_count_by(df: DataFrame, keys: Sequence[str], value: str, alias: str,
                      relative_error: float | None = None) -> DataFrame:
    """Distinct non-null ``value`` count per group, as a double, with the group's row count.

    Exact by default: counted per ``(keys, value)`` first, so each task ships
    one row per distinct pair and no group's values ever sit together in
    memory. With ``relative_error`` a HyperLogLog++ sketch per group is used
    instead, which ships fixed-size sketches but can miss by a few values on
    small groups.
    """
    keys = list(keys)
    if relative_error is not None:
        return df.groupBy(*keys).agg(
            F.approx_count_distinct(value, relative_error).cast("double").alias(alias),
            F.count(F.lit(1)).alias("rows"),
        )
    pairs = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy(*keys).agg(
        F.count(value).cast("double").alias(alias),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows"),
    )
