"""Numbered snapshots of a store: a new one takes over only when it is complete.

Snapshot n lies in ``root/snapshot=n``. Earlier ones stay readable, and what an
interrupted run left behind is passed over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linecraft.sources.workspace import list_subfolders, path_exists


def snapshot_numbers(spark: SparkSession, root: str) -> list[int]:
    """The numbers of all snapshots, complete or not, in ascending order."""
    return sorted(int(name.split("=", 1)[1]) for name in list_subfolders(spark, root) if name.startswith("snapshot="))


def newest_complete(spark: SparkSession, root: str, numbers: list[int] | None = None) -> int | None:
    """The newest snapshot whose write was finished, if there is one."""
    numbers = snapshot_numbers(spark, root) if numbers is None else numbers
    return next((n for n in reversed(numbers) if path_exists(spark, f"{root}/snapshot={n}/_SUCCESS")), None)


def write_snapshot(df: DataFrame, root: str) -> DataFrame:
    """Store ``df`` as the next snapshot, which may be computed from the one before."""
    path = f"{root}/snapshot={max(snapshot_numbers(df.sparkSession, root), default=0) + 1}"
    df.write.mode("error").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
