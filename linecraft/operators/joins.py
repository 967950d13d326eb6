"""Lookup joins that never multiply rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def lookup_semi_join(df: DataFrame, lookup: DataFrame, on: Sequence[str]) -> DataFrame:
    """Rows of ``df`` whose key appears in ``lookup``; never multiplies rows.

    A left semi join: a key repeated in the lookup still yields each row of
    ``df`` once, repeated rows of ``df`` stay repeated, and no lookup column
    reaches the output. Spark broadcasts the keys if their measured bytes are
    below ``spark.sql.autoBroadcastJoinThreshold`` and shuffles both sides,
    splitting skewed keys, if not.
    """
    return df.join(lookup.select(*on), on=list(on), how="left_semi")
