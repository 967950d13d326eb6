"""Streaming jobs: after a stop and restart the result equals the batch job."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from linecraft.plans import accounts, batting, cells, counters, listings, prices, text
from linecraft.streaming import jobs
from tests.support import spark_rows


def land_in_chunks(table_path: str, landing: str, chunks: int) -> list[str]:
    """Split a stored table into ``chunks`` Parquet files, returned in arrival order."""
    table = pq.read_table(table_path)
    os.makedirs(landing, exist_ok=True)
    step = max(1, -(-table.num_rows // chunks))
    files = []
    for i in range(chunks):
        path = os.path.join(landing, f"chunk-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        files.append(path)
    return files


def stream_with_restart(tmp, table, run):
    """Land half the chunks, run, land the rest, run again from the same checkpoint."""
    staging = os.path.join(tmp, "staging")
    landing = os.path.join(tmp, "landing")
    files = land_in_chunks(table, staging, 4)
    os.makedirs(landing)
    for f in files[:2]:
        os.rename(f, os.path.join(landing, os.path.basename(f)))
    run(landing)
    for f in files[2:]:
        os.rename(f, os.path.join(landing, os.path.basename(f)))
    return run(landing)


CASES = [
    ("hit_deltas", jobs.stream_hit_counters, counters.daily_domain_hit_counters),
    ("text_files", jobs.stream_word_count, text.word_count),
    ("passwd_lines", jobs.stream_shell_counts, accounts.shell_user_counts),
    ("listing_lines", jobs.stream_inverted_index, listings.product_search_index),
    ("cell_puts", jobs.stream_latest_cells, cells.latest_cells),
    ("batting_lines", jobs.stream_top_scorers, batting.top_scorers_by_year),
]


@pytest.mark.parametrize("table,stream_job,batch_job", CASES, ids=[c[0] for c in CASES])
def test_stream_restart_equals_batch(spark, data_root, tmp_path, table, stream_job, batch_job):
    data_dir = f"{data_root}/odd"
    root = str(tmp_path / "job")
    got = stream_with_restart(str(tmp_path), f"{data_dir}/{table}.parquet",
                              lambda landing: stream_job(spark, landing, root, max_files_per_trigger=1))
    expected = batch_job(spark, data_dir)
    assert spark_rows(got.select(*expected.columns)) == spark_rows(expected)


def test_dividend_stream_restart_equals_batch(spark, data_root, tmp_path):
    data_dir = f"{data_root}/odd"
    root = str(tmp_path / "job")
    dividends = prices.dividend_lines(spark, data_dir)
    got = stream_with_restart(
        str(tmp_path), f"{data_dir}/price_lines.parquet",
        lambda landing: jobs.stream_dividend_closes(spark, landing, dividends, root, max_files_per_trigger=1))
    assert spark_rows(got) == spark_rows(prices.dividend_day_closes(spark, data_dir))


def test_compaction_keeps_current_values(spark, data_root, tmp_path):
    from linecraft.streaming.common import compact_current, read_current

    data_dir = f"{data_root}/odd"
    root = str(tmp_path / "job")
    schema = "day string, family string, domain string, total bigint"
    keys = ["day", "family", "domain"]

    def run(landing):
        got = jobs.stream_hit_counters(spark, landing, root, max_files_per_trigger=1)
        compact_current(spark, f"{root}/totals", keys, schema)
        return got

    got = stream_with_restart(str(tmp_path), f"{data_dir}/hit_deltas.parquet", run)
    expected = counters.daily_domain_hit_counters(spark, data_dir)
    assert spark_rows(got) == spark_rows(expected)
    assert spark_rows(read_current(spark, f"{root}/totals", keys, schema)) == spark_rows(expected)
    assert os.path.isdir(os.path.join(root, "totals_compacted"))


def test_state_partitions_leave_session_setting_alone(spark, data_root, tmp_path):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    got = jobs.stream_shell_counts(spark, f"{data_root}/odd/passwd_lines.parquet", str(tmp_path / "job"),
                                   state_partitions=2)
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    assert spark_rows(got) == spark_rows(accounts.shell_user_counts(spark, f"{data_root}/odd"))
