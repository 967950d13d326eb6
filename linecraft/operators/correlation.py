"""The series that move most closely with each series."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def closest_series(values: DataFrame, most: int = 5, least: int = 30, block: int = 500) -> DataFrame:
    """(item, place, other, days, correlation): the ``most`` other items whose values correlate best with an item's own.

    ``values`` holds (item, day, value), at most one value for each item and day, and is read twice. Pearson's coefficient is taken over
    the days that both have, rounded to six decimals; pairs with fewer than ``least`` such days or with a constant side are
    left out. Ties go to the smaller item.

    Every item has to be compared with every other. Items are dealt into blocks of about ``block``, each two blocks meet in one
    task, which compares them as matrices, and only the best of each item leave it.
    """
    blocks = -(-values.select("item").distinct().count() // block) or 1
    series = values.groupBy("item").agg(F.collect_list(F.struct(F.col("day").alias("day"), F.col("value").alias("value"))).alias("s")).select(
        "item", F.col("s.day").alias("days"), F.col("s.value").alias("values"), F.pmod(F.xxhash64("item"), F.lit(blocks)).cast("int").alias("block"))
    met = series.withColumn("with", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(
        "item", "days", "values", "block", F.least("block", "with").alias("one"), F.greatest("block", "with").alias("two"))
    found = met.groupBy("one", "two").applyInPandas(_compare(most, least), "item string, other string, days long, correlation double")
    best = Window.partitionBy("item").orderBy(F.desc("correlation"), "other")
    return (found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= most)
            .select("item", "place", "other", "days", "correlation"))


def _compare(most: int, least: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("item", ignore_index=True)
        days = np.unique(np.concatenate(rows["days"].to_list()))
        value, has = np.zeros((len(rows), len(days))), np.zeros((len(rows), len(days)))
        for row, (at, numbers) in enumerate(zip(rows["days"], rows["values"])):
            at = np.searchsorted(days, at)
            value[row, at], has[row, at] = numbers - np.mean(numbers), 1
        one, two = (np.flatnonzero(rows["block"] == block) for block in key)
        shared, close = _correlations(value[one], has[one], value[two], has[two], least)
        close[one[:, None] == two[None, :]] = np.nan
        names, found = rows["item"].to_numpy(), []
        sides = [(one, two, shared, close)] + ([(two, one, shared.T, close.T)] if key[0] != key[1] else [])
        for mine, others, n, r in sides:
            # Items are in order, so a stable sort leaves ties to the smaller one.
            order = np.argsort(-r, axis=1, kind="stable")[:, :most]
            for row, best in enumerate(order):
                found += [(names[mine[row]], names[others[i]], int(n[row, i]), r[row, i]) for i in best if not np.isnan(r[row, i])]
        return pd.DataFrame(found, columns=["item", "other", "days", "correlation"])
    return compare


def _correlations(a: np.ndarray, has_a: np.ndarray, b: np.ndarray, has_b: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Shared days and coefficients of every row of ``a`` with every row of ``b``; NaN where there is none."""
    n = has_a @ has_b.T
    sum_a, sum_b, square_a, square_b = a @ has_b.T, has_a @ b.T, (a * a) @ has_b.T, has_a @ (b * b).T
    with np.errstate(divide="ignore", invalid="ignore"):
        spread_a, spread_b = square_a - sum_a**2 / n, square_b - sum_b**2 / n
        r = (a @ b.T - sum_a * sum_b / n) / np.sqrt(spread_a * spread_b)
    r[n < least] = np.nan
    # Where hardly any spread is left, sums cannot tell a constant side from rounding.
    for i, j in np.argwhere((n >= least) & ((spread_a <= 1e-9 * square_a) | (spread_b <= 1e-9 * square_b))):
        both = (has_a[i] * has_b[j]).astype(bool)
        x, y = a[i, both], b[j, both]
        r[i, j] = np.nan if np.ptp(x) == 0 or np.ptp(y) == 0 else np.corrcoef(x, y)[0, 1]
    return n, np.round(r, 6) + 0.0
