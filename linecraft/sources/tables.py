"""Catalog tables backed by Parquet: staging loads, rebuilt tables and appends.

Every table version gets its own new storage folder under ``root``. Replacing a
table re-points the catalog entry at the new folder; the old files are left in
place, so nothing being read is ever overwritten and a failed load never
destroys the previous version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _new_location(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table.replace('.', '/')}/{uuid.uuid4().hex}"


def _create(spark: SparkSession, table: str, schema_ddl: str, location: str) -> None:
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_quote(table)} ({schema_ddl}) USING parquet LOCATION '{location}'"
    )


def replace_table(df: DataFrame, table: str, schema_ddl: str, root: str) -> DataFrame:
    """Drop ``table``, recreate it with ``schema_ddl`` and fill it from ``df``.

    Columns bind by position, as ``INSERT INTO`` does: whatever ``df`` calls
    its third column, it lands in the table's third column. Running twice with
    the same input gives the same table.
    """
    spark = df.sparkSession
    spark.sql(f"DROP TABLE IF EXISTS {_quote(table)}")
    _create(spark, table, schema_ddl, _new_location(root, table))
    df.write.insertInto(table)
    return spark.table(table)


def append_table(df: DataFrame, table: str, schema_ddl: str, root: str) -> DataFrame:
    """Create ``table`` when absent and append ``df`` to it; earlier loads stay.

    An appended table lives at the fixed folder ``root/<table>``, so a later
    session that declares it again sees every earlier load.
    """
    spark = df.sparkSession
    _create(spark, table, schema_ddl, f"{root.rstrip('/')}/{table.replace('.', '/')}")
    df.write.insertInto(table)
    return spark.table(table)


def recreate_table(table: str, schema_ddl: str, root: str, spark) -> None:
    """Drop ``table`` and declare it again, empty, over a new storage folder."""
    spark.sql(f"DROP TABLE IF EXISTS {_quote(table)}")
    _create(spark, table, schema_ddl, _new_location(root, table))


def load_staging_table(lines: DataFrame, table: str, root: str, column: str = "line") -> DataFrame:
    """Load raw lines into a one-column text staging table, replacing its contents."""
    return replace_table(lines.select(column), table, f"{column} STRING", root)
