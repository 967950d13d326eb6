"""User cell-store jobs: upserts, newest values, row views and batched merges.

The store is the long table of puts (see ``linecraft.operators.cells``);
"newest" means largest version (null lowest), then largest ``seq``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.operators.cells import (
    CELL,
    PUT_COLUMNS,
    keep_newer,
    latest_cells as newest_per_cell,
    latest_value,
    latest_values,
    put_cells,
)
from linecraft.operators.groups import distinct_count_by
from linecraft.operators.ranking import rank_distinct
from linecraft.sources.workspace import new_run_dir, shuffle_partitions

PROFILE_QUALIFIERS = ["email", "phone", "name"]

_NEWEST_SQL = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
                               ORDER BY version DESC NULLS LAST, seq DESC) AS rn
  FROM cell_puts {where}) WHERE rn = 1
"""


def cell_puts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``cell_puts`` table stored under ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/cell_puts.parquet").select(*PUT_COLUMNS)


PUT_USER_CELLS_SQL = "SELECT DISTINCT row_key, family, qualifier, version, seq, value FROM cell_puts"


def put_user_cells(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Upsert all puts into the store (created when absent) and return the whole store."""
    store = store or f"{new_run_dir(spark, 'cell_store')}/puts"
    return put_cells(spark, cell_puts(spark, data_dir), store)


LATEST_USER_EMAILS_SQL = ("SELECT row_key, value FROM ("
                          + _NEWEST_SQL.format(where="WHERE family = 'info' AND qualifier = 'email'") + ")")


def latest_user_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest ``info:email`` of every user that has one, in binary row-key order."""
    return latest_value(cell_puts(spark, data_dir), "info", "email").orderBy("row_key")


LATEST_CELLS_SQL = ("SELECT row_key, family, qualifier, value, version, seq FROM ("
                    + _NEWEST_SQL.format(where="") + ")")


def latest_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current value, version and seq of every cell."""
    return newest_per_cell(cell_puts(spark, data_dir))


LATEST_USER_PROFILE_SQL = """
SELECT row_key,
       max(CASE WHEN qualifier = 'email' THEN value END) AS email,
       max(CASE WHEN qualifier = 'phone' THEN value END) AS phone,
       max(CASE WHEN qualifier = 'name' THEN value END) AS name
FROM (""" + _NEWEST_SQL.format(where="WHERE family = 'info' AND qualifier IN ('email', 'phone', 'name')") + """)
GROUP BY row_key
"""


def latest_user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per user with the newest email, phone and name side by side."""
    return latest_values(cell_puts(spark, data_dir), "info", PROFILE_QUALIFIERS)


BATCHED_CELL_MERGES_SQL = """
WITH r AS (SELECT seq, dense_rank() OVER (ORDER BY seq) - 1 AS rk FROM (SELECT DISTINCT seq FROM cell_puts)),
m AS (SELECT count(*) AS m FROM r),
p AS (SELECT c.*, CAST(floor(r.rk * 10 / m.m) AS INTEGER) AS batch FROM cell_puts c JOIN r USING (seq), m)
SELECT row_key, family, qualifier, value, version, seq, batch FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier
                               ORDER BY version DESC NULLS LAST, seq DESC) AS rn FROM p) WHERE rn = 1
"""


def batch_starts(puts: DataFrame, batches: int) -> list[int]:
    """The ``seq`` at which each batch after the first starts (``batches - 1`` values).

    With distinct seqs ranked 0..m-1, batch ``floor(rank * batches / m)`` is
    non-decreasing in ``seq``, so batch b begins at rank ``ceil(b * m / batches)``.
    Only those few ranks are looked up; ranks come from ``rank_distinct``,
    which never sorts all values in one task.
    """
    ranks = rank_distinct(puts, "seq")
    m = ranks.count()
    wanted = {b: -(-b * m // batches) for b in range(1, batches)}
    found = {r["rank"]: r["seq"] for r in
             ranks.where(F.col("rank").isin(sorted(set(wanted.values())))).collect()}
    return [found[rank] for b, rank in sorted(wanted.items()) if rank in found]


def assign_batches(puts: DataFrame, batches: int) -> DataFrame:
    """Tag each put with its batch: ``floor(rank(seq) * batches / distinct seqs)``.

    The batch of a put is the number of batch starts at or below its seq, a
    plain column expression over at most ``batches - 1`` constants, so the
    puts are never joined or shuffled for it.
    """
    starts = batch_starts(puts, batches)
    batch = sum((F.when(F.col("seq") >= F.lit(s), 1).otherwise(0) for s in starts), F.lit(0))
    return puts.withColumn("batch", batch.cast("int"))


def batched_cell_merges(spark: SparkSession, data_dir: str, batches: int = 10,
                        root: str | None = None, buckets: int | None = None) -> DataFrame:
    """Merge the puts in ``batches`` successive batches into a store of current values.

    The newest put of each cell and batch is filed once, partitioned by batch
    and bucketed by cell; it is found before the puts are dealt out, so a hot
    cell is one row a task. Each step reads the previous snapshot and its own
    batch folder, keeps the newer of the stored and the batch
    put (a full outer join on the cell), and writes a new snapshot, bucketed
    by cell as well. Because both inputs of every step are bucketed the same
    way, no step shuffles: the store is never re-partitioned however many
    batches run. Nothing is overwritten; each cell records the batch of the
    put it holds.
    """
    root = root or new_run_dir(spark, "batched_cell_merges")
    raw = cell_puts(spark, data_dir)
    n = buckets or shuffle_partitions(spark)
    prefix = f"cell_merge_{uuid.uuid4().hex[:12]}"
    puts = newest_per_cell(assign_batches(raw, batches), ["batch", *CELL])
    (puts.repartition(n, *CELL).write.partitionBy("batch").bucketBy(n, *CELL).sortBy(*CELL)
     .option("path", f"{root}/puts_by_batch").saveAsTable(f"{prefix}_puts"))
    tables = [f"{prefix}_puts"]
    snapshot = None
    for b in range(batches):
        fresh = (spark.table(f"{prefix}_puts").where(F.col("batch") == b)
                 .select(*CELL, "value", "version", "seq").withColumn("batch", F.lit(b)))
        merged = fresh if snapshot is None else keep_newer(spark.table(snapshot), fresh)
        snapshot, snapshot_schema = f"{prefix}_snapshot_{b}", merged.schema
        (merged.write.bucketBy(n, *CELL).sortBy(*CELL)
         .option("path", f"{root}/snapshot={b}").saveAsTable(snapshot))
        tables.append(snapshot)
    result = spark.read.schema(snapshot_schema).parquet(f"{root}/snapshot={batches - 1}")
    for table in tables:
        spark.sql(f"DROP TABLE IF EXISTS `{table}`")
    return result.select("row_key", "family", "qualifier", "value", "version", "seq", "batch")


def approx_distinct_users(spark: SparkSession, data_dir: str, relative_error: float | None = None) -> DataFrame:
    """Per qualifier: number of distinct row keys and the exact put count.

    Exact unless ``relative_error`` asks for HyperLogLog++ sketches.
    """
    counted = distinct_count_by(cell_puts(spark, data_dir), ["qualifier"], "row_key", "users", relative_error)
    return counted.withColumnRenamed("rows", "puts")
