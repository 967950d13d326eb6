"""A keyed, versioned cell store kept as a long table of puts.

A *put* is ``(row_key, family, qualifier, version, seq, value)``: one value
written to one cell, with the client's version (null when it gave none) and
the write order ``seq``. A *cell* is ``(row_key, family, qualifier)``, compared
exactly. The newest put of a cell has the largest version, a null version
ranking below every other; equal versions go to the larger ``seq``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.sources.workspace import path_exists

CELL = ["row_key", "family", "qualifier"]
PUT_COLUMNS = ["row_key", "family", "qualifier", "version", "seq", "value"]
_PUTS = "row_key string, family string, qualifier string, version bigint, seq bigint, value string"


def recency() -> Column:
    """Sort key of a put: has a version, then the version, then ``seq``."""
    return F.struct(
        F.col("version").isNotNull().alias("has_version"),
        F.col("version").alias("version"),
        F.col("seq").alias("seq"),
    )


def unpivot_rows(rows: DataFrame, key: str, family: str, columns: Sequence[str]) -> DataFrame:
    """Wide rows to puts of ``family``: one put per non-null column value.

    Lets a caller upsert several columns per row key at once; ``version`` and
    ``seq`` must already be columns of ``rows``.
    """
    long = rows.unpivot([key, "version", "seq"], list(columns), "qualifier", "value")
    return long.where(F.col("value").isNotNull()).select(
        F.col(key).alias("row_key"), F.lit(family).alias("family"), "qualifier", "version", "seq",
        F.col("value").cast("string").alias("value"),
    )


def distinct_puts(puts: DataFrame) -> DataFrame:
    """One row per put: retried writes repeat a whole row and count once.

    Rows with equal ``seq`` are copies of one write, so ``seq`` alone decides
    identity; the partial aggregation collapses copies before the shuffle.
    """
    return puts.select(*PUT_COLUMNS).dropDuplicates(["seq"])


def put_cells(spark: SparkSession, puts: DataFrame, store: str) -> DataFrame:
    """Upsert a batch of puts into the store at ``store``, creating it when absent.

    Only puts the store does not already hold are appended, so re-running a
    batch adds nothing and cells the batch does not touch survive. Appending
    writes new files beside the existing ones; the files being read are never
    rewritten. Returns the whole store.

    Every batch has its own files. Their statistics say which can hold a ``seq`` between the smallest and the
    largest of the new batch, and only those are read.
    """
    batch = distinct_puts(puts)
    if path_exists(spark, store):
        first, last = puts.agg(F.min("seq"), F.max("seq")).first()
        held = spark.read.schema(_PUTS).parquet(store).where(F.col("seq").between(F.lit(first), F.lit(last))).select("seq")
        batch = batch.join(held, on="seq", how="left_anti")
    batch.select(*PUT_COLUMNS).write.mode("append").parquet(store)
    return spark.read.schema(_PUTS).parquet(store)


def latest_cells(puts: DataFrame, keys: Sequence[str] = CELL) -> DataFrame:
    """Current value of every cell (or other ``keys``): value, version and seq of its newest put.

    ``max_by`` over the recency key is computed partially on each task, so a
    hot row key sends one candidate per task to its reducer.
    """
    newest = F.max_by(F.struct("value", "version", "seq"), recency())
    return puts.groupBy(*keys).agg(newest.alias("p")).select(*keys, "p.value", "p.version", "p.seq")


def latest_values(puts: DataFrame, family: str, qualifiers: Sequence[str]) -> DataFrame:
    """Row view: one row per row key with the newest value of each qualifier as a column.

    Only puts of ``family`` with exactly these qualifiers count (the filter
    reaches the Parquet scan). A missing qualifier is null. One aggregation
    computes every column, each with its own ``max_by``.
    """
    wanted = puts.where((F.col("family") == family) & F.col("qualifier").isin(*qualifiers))
    columns = [
        F.max_by("value", F.when(F.col("qualifier") == q, recency())).alias(q) for q in qualifiers
    ]
    return wanted.groupBy("row_key").agg(*columns)


def latest_value(puts: DataFrame, family: str, qualifier: str) -> DataFrame:
    """``(row_key, value)``: newest value of one column for every row that has it."""
    return latest_values(puts, family, [qualifier]).withColumnRenamed(qualifier, "value")


def merge_newest(store: DataFrame | None, batch: DataFrame, tag: Column | None = None) -> DataFrame:
    """Merge a batch of puts into a store of current values, keeping the newer per cell.

    ``store`` holds one newest put per cell (or is None when empty). Stored
    rows are puts themselves, so the batch's raw puts are unioned with them
    and one ``max_by`` per cell picks the newest: a single aggregation, with
    partial results taken before the shuffle. ``tag`` (for example the batch
    number) is recorded with batch puts; stored rows keep their tag.
    """
    fresh = batch.select(*PUT_COLUMNS)
    if tag is not None:
        fresh = fresh.withColumn("batch", tag)
    if store is None:
        return latest_cells(fresh) if tag is None else _newest_with(fresh, ["batch"])
    return _newest_with(store.unionByName(fresh), ["batch"] if tag is not None else [])


def _newest_with(puts: DataFrame, extra: list[str]) -> DataFrame:
    keep = ["value", "version", "seq", *extra]
    merged = puts.groupBy(*CELL).agg(F.max_by(F.struct(*keep), recency()).alias("p"))
    return merged.select(*CELL, *[F.col(f"p.{c}").alias(c) for c in keep])


def keep_newer(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Per cell, the newer of a stored current value and a fresh one (full outer join).

    Both sides hold at most one row per cell. When both are bucketed by the
    cell columns in the same way, the join needs no shuffle.
    """
    s, f = stored.alias("s"), fresh.alias("f")
    joined = s.join(f, on=CELL, how="full_outer")

    def rec(side: str) -> Column:
        return F.struct(F.col(f"{side}.version").isNotNull(), F.col(f"{side}.version"), F.col(f"{side}.seq"))

    take_fresh = F.col("s.seq").isNull() | (F.col("f.seq").isNotNull() & (rec("f") > rec("s")))
    values = [c for c in stored.columns if c not in CELL]
    return joined.select(*CELL, *[F.when(take_fresh, F.col(f"f.{c}")).otherwise(F.col(f"s.{c}")).alias(c)
                                  for c in values])
