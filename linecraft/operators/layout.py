"""Filing rows into initial-letter buckets and writing each bucket sorted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linecraft.functions.text import initial_bucket


def bucket_by_initial(df: DataFrame, key: str, buckets: int = 26, alias: str = "bucket") -> DataFrame:
    """Add the bucket of each row: (first code point of ``key`` - 'A') mod ``buckets``."""
    return df.withColumn(alias, initial_bucket(key, buckets))


def write_sorted_buckets(
    df: DataFrame,
    bucket: str,
    key: str,
    line: str,
    path: str,
    split_hot_buckets: bool = True,
    partitions: int | None = None,
) -> str:
    """Write only ``line`` into one folder per non-empty bucket, sorted by ``key``.

    With ``split_hot_buckets`` (the default) the rows are range-partitioned on
    ``(bucket, key, line)``, so a bucket, or a key, holding a large share of the data is cut
    into several sorted part files; reading a bucket's files in name order
    gives its lines in key order. Without it every bucket is written by a
    single task as a single file, which is only sensible when no bucket is
    large. Empty buckets get no folder. ``partitions`` fixes the number of
    range partitions; by default adaptive execution sizes them.
    """
    if split_hot_buckets:
        laid_out = df.repartitionByRange(*([partitions] if partitions else []), bucket, key, line)
    else:
        laid_out = df.repartition(bucket)
    (
        laid_out.sortWithinPartitions(bucket, key)
        .select(bucket, F.col(line).alias("value"))
        .write.mode("error")
        .partitionBy(bucket)
        .text(path)
    )
    return path
