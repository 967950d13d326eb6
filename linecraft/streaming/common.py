"""Building blocks for the streaming jobs: file-stream sources and idempotent sinks.

Stateful jobs run a streaming aggregation in ``update`` mode. After each
micro-batch, ``foreachBatch`` appends the *absolute* current values of the
keys that batch changed, tagged with the batch id. If a batch is replayed
after a failure it writes the same absolute values again, and readers keep,
per key, the row of the highest batch id, so nothing is counted twice.
Progress and aggregation state live in the query's checkpoint folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linecraft.sources.workspace import list_subfolders, path_exists


def as_stream_path(path: str) -> str:
    """Path a file stream can watch: a folder as is, a single file as a one-file glob.

    The file source watches folders or glob patterns; bracketing the last
    character of a file name turns it into a pattern that matches only itself.
    """
    if path.endswith((".parquet", ".json", ".txt", ".csv")):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def stream_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files at ``path`` (a landing folder, or one stored table)."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(as_stream_path(path))


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything available, then stop."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def absolute_value_writer(path: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function appending a batch's changed rows with its batch id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        tagged.write.mode("append").partitionBy("batch_id").parquet(path)

    return write


@contextmanager
def _state_partitions(spark: SparkSession, partitions: int | None):
    """Use ``partitions`` state partitions for a stateful query started inside the block.

    A streaming query copies the session configuration when it starts and
    records its state partition count in its checkpoint at the first run, so
    the caller's setting is restored right after the start.
    """
    if partitions is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(partitions))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def run_absolute_aggregation(aggregated: DataFrame, out: str, checkpoint: str,
                             name: str | None = None, state_partitions: int | None = None) -> None:
    """Run a streaming aggregation, storing absolute values of changed keys after each batch.

    ``state_partitions`` fixes the number of state-store partitions at the
    query's first run (the session's shuffle partition count by default).
    """
    writer = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(absolute_value_writer(out))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .queryName(name or f"absolute-{uuid.uuid4().hex[:8]}")
    )
    with _state_partitions(aggregated.sparkSession, state_partitions):
        query = writer.start()
    run_until_caught_up(query)


def _newest_compaction(spark: SparkSession, path: str) -> int | None:
    numbers = [int(name.split("=", 1)[1]) for name in list_subfolders(spark, f"{path}_compacted")
               if name.startswith("upto=")]
    complete = [n for n in numbers if path_exists(spark, f"{path}_compacted/upto={n}/_SUCCESS")]
    return max(complete, default=None)


def read_current(spark: SparkSession, path: str, keys: Sequence[str], schema_ddl: str) -> DataFrame:
    """Current value per key: the row written by the highest batch id.

    Reads the newest compaction (if any) plus only the log partitions of later
    batches, which the batch-id partition filter prunes. ``schema_ddl``
    describes the stored rows (without ``batch_id``) so that an empty output
    still reads as an empty table with the right columns.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema_ddl)
    stored = spark.read.schema(f"{schema_ddl}, batch_id bigint").parquet(path)
    upto = _newest_compaction(spark, path)
    if upto is not None:
        base = (spark.read.schema(schema_ddl).parquet(f"{path}_compacted/upto={upto}")
                .withColumn("batch_id", F.lit(upto).cast("bigint")))
        stored = base.unionByName(stored.where(F.col("batch_id") > upto))
    values = [c for c in stored.columns if c not in keys and c != "batch_id"]
    newest = F.max_by(F.struct(*values), F.col("batch_id")).alias("v")
    return stored.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def compact_current(spark: SparkSession, path: str, keys: Sequence[str], schema_ddl: str) -> int | None:
    """Store the current values up to the newest logged batch as ``<path>_compacted/upto=N``.

    Later reads start from that folder and read only newer log partitions, so
    reading stays proportional to the keys plus recent changes. Nothing is
    deleted; returns N, or None when there is nothing logged.
    """
    if not path_exists(spark, path):
        return None
    newest = spark.read.schema(f"{schema_ddl}, batch_id bigint").parquet(path).agg(F.max("batch_id")).first()[0]
    if newest is None or newest == _newest_compaction(spark, path):
        return newest
    current = read_current(spark, path, keys, schema_ddl)
    current.write.mode("error").parquet(f"{path}_compacted/upto={newest}")
    return newest


def latest_complete_snapshot(spark: SparkSession, root: str, below: int | None = None) -> str | None:
    """Folder of the newest completed snapshot ``root/batch=N/attempt=*`` (N < ``below``)."""
    numbers = sorted(
        (int(name.split("=", 1)[1]) for name in list_subfolders(spark, root) if name.startswith("batch=")),
        reverse=True,
    )
    for n in numbers:
        if below is not None and n >= below:
            continue
        for attempt in list_subfolders(spark, f"{root}/batch={n}"):
            folder = f"{root}/batch={n}/{attempt}"
            if path_exists(spark, f"{folder}/_SUCCESS"):
                return folder
    return None
