"""Jobs over all versions of the user store: email periods, linked accounts, compaction and changes between two moments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecraft.operators.cells import CELL, PUT_COLUMNS, distinct_puts, put_cells, recency
from linecraft.operators.components import connected_components
from linecraft.plans.cells import cell_puts
from linecraft.sources.snapshots import write_snapshot
from linecraft.sources.workspace import new_run_dir

_EMAIL = "family = 'info' and qualifier = 'email'"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

USER_EMAIL_HISTORY_SQL = f"""
WITH v AS (SELECT row_key, version, arg_max(value, seq) AS email FROM cell_puts
           WHERE {_EMAIL} AND version IS NOT NULL GROUP BY ALL),
c AS (SELECT *, lag(email) OVER (PARTITION BY row_key ORDER BY version) AS before FROM v)
SELECT row_key, email, version AS valid_from, lead(version) OVER (PARTITION BY row_key ORDER BY version) AS valid_to
FROM c WHERE before IS NULL OR before <> email
"""


def value_periods(puts: DataFrame) -> DataFrame:
    """(row_key, value, valid_from, valid_to): runs of equal values of one column, in order of version.

    Puts without a version don't count; of several with one version the last written does. The last
    period of a row has no end.
    """
    versions = puts.where("version is not null").groupBy("row_key", "version").agg(F.max_by("value", "seq").alias("value"))
    order = Window.partitionBy("row_key").orderBy("version")
    begins = versions.withColumn("before", F.lag("value").over(order)).where("before is null or before <> value")
    return begins.select("row_key", "value", F.col("version").alias("valid_from"), F.lead("version").over(order).alias("valid_to"))


def user_email_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's email addresses as periods of validity."""
    return value_periods(cell_puts(spark, data_dir).where(_EMAIL)).withColumnRenamed("value", "email")


def linked_by_value(uses: DataFrame, key: str, value: str) -> DataFrame:
    """(key, group_id, members): keys that share a value, directly or through others; a null value links nobody.

    A value is a node of the graph like the keys that have it, so one that very many keys share needs one edge for
    each of them, never one for every two.
    """
    keys = uses.select(key).distinct()
    # Nodes are compared as text; keys come before values, so that the smallest node of a group is its smallest key.
    edges = uses.where(F.col(value).isNotNull()).select(F.concat(F.lit("0"), key).alias("a"), F.concat(F.lit("1"), value).alias("b"))
    groups = connected_components(edges).where("node like '0%'").select(
        F.substr("node", F.lit(2)).alias(key), F.substr("component", F.lit(2)).alias("group_id"))
    members = groups.groupBy("group_id").agg(F.count("*").alias("members"))
    return keys.join(groups.join(members, "group_id"), key, "left").select(
        key, F.coalesce("group_id", key).alias("group_id"), F.coalesce("members", F.lit(1)).alias("members"))


def linked_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users who ever had the same email address, directly or through others, as groups named by their smallest row key.

    Blanks around an address and the case of A-Z make no difference.
    """
    email = F.translate(F.trim("value"), _UPPER, _LOWER)
    uses = cell_puts(spark, data_dir).where(_EMAIL).select("row_key", F.when(email != "", email).alias("email"))
    return linked_by_value(uses, "row_key", "email")


COMPACT_CELL_STORE_SQL = """
WITH v AS (SELECT row_key, family, qualifier, version, max(seq) AS seq, arg_max(value, seq) AS value FROM cell_puts GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC NULLS LAST) AS place FROM v)
SELECT row_key, family, qualifier, version, seq, value FROM r WHERE place <= 3
"""


def newest_versions(puts: DataFrame, versions: int = 3) -> DataFrame:
    """The puts that hold the ``versions`` newest versions of every cell; puts without a version are its oldest one."""
    held = puts.groupBy(*CELL, "version").agg(F.max(F.struct("seq", "value")).alias("put")).select(*CELL, "version", "put.*")
    newest = Window.partitionBy(*CELL).orderBy(F.col("version").desc_nulls_last())
    return held.withColumn("place", F.row_number().over(newest)).where(F.col("place") <= versions).select(*PUT_COLUMNS)


def compact_cell_store(spark: SparkSession, data_dir: str, root: str | None = None, versions: int = 3) -> DataFrame:
    """Put all cells into the store ``root/puts`` and write its newest versions as the next snapshot of ``root/compacted``.

    The store stays as it is, and so does the snapshot before; readers that ask for the newest complete
    snapshot see the new one once it is all there.
    """
    root = root or new_run_dir(spark, "compacted_cells")
    store = put_cells(spark, cell_puts(spark, data_dir), f"{root}/puts")
    return write_snapshot(newest_versions(distinct_puts(store), versions), f"{root}/compacted")


#: The first half of 2013 in UTC, as epoch milliseconds.
SINCE, UNTIL = 1_356_998_400_000, 1_372_636_800_000

CHANGED_CELLS_BETWEEN_SQL = f"""
WITH p AS (SELECT *, (coalesce(version, -9223372036854775808), seq) AS age FROM cell_puts WHERE version IS NULL OR version <= {UNTIL}),
c AS (SELECT row_key, family, qualifier, arg_max(value, age) FILTER (WHERE version IS NULL OR version <= {SINCE}) AS old_value,
             arg_max(value, age) AS new_value FROM p GROUP BY ALL)
SELECT * FROM c WHERE old_value IS DISTINCT FROM new_value
"""


def changed_cells(puts: DataFrame, since: int, until: int) -> DataFrame:
    """(row_key, family, qualifier, old_value, new_value) of the cells whose value at ``until`` isn't that at ``since``.

    Both moments are versions, and puts with just that version count; puts without a version were always there.
    ``old_value`` is null for a cell that is new. Both values come from one aggregation, and later puts are not read.
    """
    by = lambda moment: F.col("version").isNull() | (F.col("version") <= moment)
    values = puts.where(by(until)).groupBy(*CELL).agg(
        F.max_by("value", F.when(by(since), recency())).alias("old_value"), F.max_by("value", recency()).alias("new_value"))
    return values.where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def changed_cells_between(spark: SparkSession, data_dir: str, since: int = SINCE, until: int = UNTIL) -> DataFrame:
    """Cells of the user store added or altered between two moments, to bring a copy up to date."""
    return changed_cells(cell_puts(spark, data_dir), since, until)
