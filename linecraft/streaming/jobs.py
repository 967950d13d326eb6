"""Streaming versions of the jobs, kept current as input files arrive.

Every job takes the path of the data to watch: a landing folder that new
Parquet files are dropped into, or a single stored table. Each run processes
everything available (``trigger(availableNow=True)``) and stops; running it
again with the same ``root`` resumes from the checkpoint, so a stop and
restart neither loses nor repeats input. The final result each job returns
equals its batch counterpart over all input seen so far.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.functions.fields import field, split_fields
from linecraft.operators.cells import CELL, recency
from linecraft.operators.counters import COUNTER
from linecraft.operators.groups import group_leaders
from linecraft.operators.text import explode_postings, explode_tokens, index_from_counts
from linecraft.plans.batting import typed_batting
from linecraft.plans.prices import dividend_days, dividend_lines, full_price_rows
from linecraft.sources.workspace import new_run_dir
from linecraft.streaming.common import (
    latest_complete_snapshot,
    read_current,
    run_absolute_aggregation,
    run_until_caught_up,
    stream_table,
)


def _root(spark: SparkSession, root: str | None, job: str) -> str:
    return root or new_run_dir(spark, job)


# --- counters and counts --------------------------------------------------------

def stream_hit_counters(spark: SparkSession, source: str, root: str,
                        max_files_per_trigger: int | None = None,
                        state_partitions: int | None = None) -> DataFrame:
    """Day and domain counters from a stream of increments; late increments still count.

    No watermark: an increment months after its day must still be added, so
    the state keeps every counter.
    """
    deltas = stream_table(spark, source, max_files_per_trigger)
    totals = deltas.groupBy(*COUNTER).agg(F.sum(F.col("delta").cast("bigint")).alias("total"))
    run_absolute_aggregation(totals, f"{root}/totals", f"{root}/checkpoint",
                             state_partitions=state_partitions)
    return read_current(spark, f"{root}/totals", COUNTER,
                        "day string, family string, domain string, total bigint")


def streaming_hit_counters(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Hit counters kept current from the ``hit_deltas`` stream."""
    source = f"{data_dir}/hit_deltas.parquet"
    return stream_hit_counters(spark, source, _root(spark, root, "stream_counters"))


def stream_word_count(spark: SparkSession, source: str, root: str,
                      max_files_per_trigger: int | None = None,
                      state_partitions: int | None = None) -> DataFrame:
    """Word counts from a stream of whole files ``(path, body)``."""
    files = stream_table(spark, source, max_files_per_trigger)
    counts = explode_tokens(files, "body", alias="word").groupBy("word").agg(
        F.count(F.lit(1)).alias("count"))
    run_absolute_aggregation(counts, f"{root}/counts", f"{root}/checkpoint",
                             state_partitions=state_partitions)
    return read_current(spark, f"{root}/counts", ["word"], "word string, count bigint")


def streaming_word_count(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Word counts kept current from the ``text_files`` stream."""
    source = f"{data_dir}/text_files.parquet"
    return stream_word_count(spark, source, _root(spark, root, "stream_words"))


def stream_shell_counts(spark: SparkSession, source: str, root: str,
                        max_files_per_trigger: int | None = None,
                        state_partitions: int | None = None) -> DataFrame:
    """Accounts per shell from a stream of account lines; '' and null are separate shells."""
    lines = stream_table(spark, source, max_files_per_trigger)
    shell = field(split_fields("line", ":"), 6)
    shells = lines.select(F.when(shell != "\\N", shell).alias("shell"))
    counts = shells.groupBy("shell").agg(F.count(F.lit(1)).alias("count"))
    run_absolute_aggregation(counts, f"{root}/counts", f"{root}/checkpoint",
                             state_partitions=state_partitions)
    return read_current(spark, f"{root}/counts", ["shell"], "shell string, count bigint")


def streaming_shell_counts(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Shell counts kept current from the ``passwd_lines`` stream."""
    source = f"{data_dir}/passwd_lines.parquet"
    return stream_shell_counts(spark, source, _root(spark, root, "stream_shells"))


def stream_inverted_index(spark: SparkSession, source: str, root: str,
                          max_files_per_trigger: int | None = None,
                          state_partitions: int | None = None) -> DataFrame:
    """Term-to-URL index from a stream of listing lines.

    The state holds one count per distinct (term, URL), not whole URL lists,
    so a hot term's state is spread over its URLs; the sorted lists are built
    from the stored counts when the index is read.
    """
    lines = stream_table(spark, source, max_files_per_trigger)
    counts = explode_postings(lines).groupBy("term", "url").agg(F.count(F.lit(1)).alias("n"))
    run_absolute_aggregation(counts, f"{root}/counts", f"{root}/checkpoint",
                             state_partitions=state_partitions)
    current = read_current(spark, f"{root}/counts", ["term", "url"], "term string, url string, n bigint")
    return index_from_counts(current)


def streaming_inverted_index(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """The listing index kept current from the ``listing_lines`` stream."""
    source = f"{data_dir}/listing_lines.parquet"
    return stream_inverted_index(spark, source, _root(spark, root, "stream_index"))


# --- cells ----------------------------------------------------------------------

def stream_latest_cells(spark: SparkSession, source: str, root: str,
                        max_files_per_trigger: int | None = None,
                        state_partitions: int | None = None) -> DataFrame:
    """Current value of every cell from a stream of puts, whatever their arrival order.

    The state keeps the newest put per cell (``max_by`` on the recency key),
    so an older version arriving late never replaces a newer one.
    """
    puts = stream_table(spark, source, max_files_per_trigger)
    newest = puts.groupBy(*CELL).agg(F.max_by(F.struct("value", "version", "seq"), recency()).alias("p"))
    flat = newest.select(*CELL, "p.value", "p.version", "p.seq")
    run_absolute_aggregation(flat, f"{root}/cells", f"{root}/checkpoint",
                             state_partitions=state_partitions)
    return read_current(spark, f"{root}/cells", CELL,
                        "row_key string, family string, qualifier string, value string, version bigint, seq bigint")


def streaming_latest_cells(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Current cell values kept up to date from the ``cell_puts`` stream."""
    source = f"{data_dir}/cell_puts.parquet"
    return stream_latest_cells(spark, source, _root(spark, root, "stream_cells"))


# --- dividend closes (stateless, exactly-once file sink) ------------------------

def stream_dividend_closes(spark: SparkSession, source: str, dividends: DataFrame, root: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Dividend-day closes of streamed price lines against a fixed dividend lookup.

    A stream-static semi join; Spark broadcasts the lookup if it is small. Rows go to the Parquet file sink, whose commit log makes each
    micro-batch's output visible exactly once, even when a batch is retried.
    """
    prices = stream_table(spark, source, max_files_per_trigger)
    rows = full_price_rows(prices).join(dividend_days(dividends), on=["symbol", "date"], how="left_semi")
    query = (
        rows.select("symbol", "date", "adj_close").writeStream.format("parquet")
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start(f"{root}/closes")
    )
    run_until_caught_up(query)
    return spark.read.parquet(f"{root}/closes")


def streaming_dividend_closes(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Dividend-day closes emitted from the ``price_lines`` stream."""
    return stream_dividend_closes(spark, f"{data_dir}/price_lines.parquet", dividend_lines(spark, data_dir),
                                  _root(spark, root, "stream_closes"))


# --- top scorers (state kept as leader snapshots) -------------------------------

def stream_top_scorers(spark: SparkSession, source: str, root: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Each year's top run scorers, kept current as batting lines arrive.

    The state is the current leaders table. Each micro-batch takes the
    leaders of (previous leaders + its own typed lines) and writes them as a
    new snapshot ``leaders/batch=N/attempt=…``; a leader displaced by a later
    line disappears from the next snapshot. A replayed batch reads the
    snapshot before it again, so it produces the same leaders.
    """
    leaders_root = f"{root}/leaders"

    def merge(batch: DataFrame, batch_id: int) -> None:
        own = typed_batting(batch).withColumnRenamed("run", "runs")
        own = own.where(F.col("year").isNotNull() & F.col("runs").isNotNull())
        previous = latest_complete_snapshot(spark, leaders_root, below=batch_id)
        if previous is not None:
            own = spark.read.parquet(previous).select("player_id", "year", "runs").unionByName(own)
        leaders = group_leaders(own, ["year"], "runs").select("player_id", "year", "runs")
        leaders.write.mode("error").parquet(f"{leaders_root}/batch={batch_id}/attempt={uuid.uuid4().hex}")

    query = (
        stream_table(spark, source, max_files_per_trigger).writeStream
        .foreachBatch(merge)
        .option("checkpointLocation", f"{root}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)
    latest = latest_complete_snapshot(spark, leaders_root)
    if latest is None:
        return spark.createDataFrame([], "year int, player_id string, runs int")
    return spark.read.parquet(latest).select("year", "player_id", "runs")


def streaming_top_scorers(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Top scorers per year kept current from the ``batting_lines`` stream."""
    return stream_top_scorers(spark, f"{data_dir}/batting_lines.parquet", _root(spark, root, "stream_leaders"))
