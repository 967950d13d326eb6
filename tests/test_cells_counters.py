"""Cell-store and counter jobs against reference SQL, plus invariants."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linecraft.operators.cells import put_cells
from linecraft.operators.counters import COUNTER, _bucketed_view, increment_counters, read_counter_store, running_counters
from linecraft.plans import cells, counters
from linecraft.sources.workspace import read_marker, write_marker
from tests.support import assert_same_rows, duckdb_rows, spark_rows

SQL_CASES = [
    ("put_user_cells", cells.put_user_cells, cells.PUT_USER_CELLS_SQL),
    ("latest_user_emails", cells.latest_user_emails, cells.LATEST_USER_EMAILS_SQL),
    ("latest_cells", cells.latest_cells, cells.LATEST_CELLS_SQL),
    ("latest_user_profile", cells.latest_user_profile, cells.LATEST_USER_PROFILE_SQL),
    ("batched_cell_merges", cells.batched_cell_merges, cells.BATCHED_CELL_MERGES_SQL),
    ("daily_domain_hit_counters", counters.daily_domain_hit_counters, counters.DAILY_DOMAIN_HIT_COUNTERS_SQL),
    ("running_hit_counters", counters.running_hit_counters, counters.RUNNING_HIT_COUNTERS_SQL),
    ("counter_snapshots_by_arrival_day", counters.counter_snapshots_by_arrival_day,
     counters.COUNTER_SNAPSHOTS_BY_ARRIVAL_DAY_SQL),
    ("hit_counter_row_view", counters.hit_counter_row_view, counters.HIT_COUNTER_ROW_VIEW_SQL),
    ("daily_top_domains", counters.daily_top_domains, counters.DAILY_TOP_DOMAINS_SQL),
    ("domain_hit_totals", counters.domain_hit_totals, counters.DOMAIN_HIT_TOTALS_SQL),
    ("late_increments_by_day", counters.late_increments_by_day, counters.LATE_INCREMENTS_BY_DAY_SQL),
]


@pytest.mark.parametrize("name,job,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, job, sql, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(spark_rows(job(spark, data_dir)), duckdb_rows(sql, data_dir))


def test_emails_are_in_binary_key_order(spark, data_root):
    keys = [r.row_key for r in cells.latest_user_emails(spark, f"{data_root}/odd").collect()]
    assert keys == sorted(keys, key=lambda k: k.encode("utf-8"))


def test_cell_fixture_and_second_batch(spark, scratch_dir):
    schema = "row_key string, family string, qualifier string, version long, seq long, value string"
    # Made-up users, addresses and phone numbers for the test.
    first = spark.createDataFrame([
        ("user1", "info", "email", 1, 1, "old@a.example"), ("user1", "info", "email", 2, 2, "mid@a.example"),
        ("user1", "info", "email", 2, 3, "new@a.example"), ("user1", "info", "phone", 3, 4, "555-0100"),
        ("user2", "info", "email", 1, 5, "two@a.example"), ("user3", "info", "phone", 1, 6, "555-0101"),
        ("user10", "info", "email", 1, 7, "ten@a.example"), ("user10", "info", "email", 1, 7, "ten@a.example"),
        ("user4", "info", "email", None, 9, "late@a.example"), ("user4", "info", "email", 1, 8, "v1@a.example"),
    ], schema)
    store = f"{scratch_dir}/store"
    assert put_cells(spark, first, store).count() == 9
    assert put_cells(spark, first, store).count() == 9
    second = spark.createDataFrame([("user2", "info", "email", 5, 10, "newer@a.example")], schema)
    whole = put_cells(spark, second, store)
    assert whole.count() == 10
    from linecraft.operators.cells import latest_value
    got = [tuple(r) for r in latest_value(whole, "info", "email").orderBy("row_key").collect()]
    assert got == [("user1", "new@a.example"), ("user10", "ten@a.example"),
                   ("user2", "newer@a.example"), ("user4", "v1@a.example")]


def test_counters_split_over_runs_equal_one_run(spark, data_root, scratch_dir):
    deltas = counters.hit_deltas(spark, f"{data_root}/sf0.001")
    store = f"{scratch_dir}/counters"
    increment_counters(spark, deltas.where(F.col("seq") % 3 == 0), store)
    increment_counters(spark, deltas.where(F.col("seq") % 3 != 0), store)
    final = increment_counters(spark, deltas.limit(0), store)
    one_run = counters.counter_totals(deltas)
    assert spark_rows(final) == spark_rows(one_run)


def test_an_interrupted_run_loses_no_totals(spark, scratch_dir):
    store = f"{scratch_dir}/counters"
    deltas = spark.createDataFrame([(1, "d", "info", "a", 5)], "seq long, day string, family string, domain string, delta long")
    increment_counters(spark, deltas, store)
    write_marker(spark, f"{store}/snapshot=2/part-unfinished", "left by a run that was stopped")
    assert [r.total for r in read_counter_store(spark, store).collect()] == [5]
    assert [r.total for r in increment_counters(spark, deltas, store).collect()] == [10]
    assert [r.total for r in read_counter_store(spark, store).collect()] == [10]


def test_a_store_that_starts_tiny_is_never_shuffled(spark, data_root, scratch_dir):
    store = f"{scratch_dir}/counters"
    deltas = counters.hit_deltas(spark, f"{data_root}/sf0.001")
    increment_counters(spark, deltas.limit(1), store)
    increment_counters(spark, deltas, store)
    buckets = int(read_marker(spark, f"{store}/_buckets"))
    assert buckets == int(spark.conf.get("spark.sql.shuffle.partitions"))
    name, stored = _bucketed_view(spark, f"{store}/snapshot=2", buckets)
    batch = counters.counter_totals(deltas).withColumnRenamed("total", "more")
    plan = stored.hint("merge").join(batch, COUNTER, "full_outer")._jdf.queryExecution().executedPlan().toString()
    spark.sql(f"DROP TABLE `{name}`")
    assert plan.count("Exchange hashpartitioning") == 1  # of the batch alone


def test_running_counters_with_small_blocks_and_copies(spark):
    rows = [(1, "d", "info", "a", 1), (2, "d", "info", "a", 2), (2, "d", "info", "a", 2),
            (3, "d", "info", "b", 5), (7, "d", "info", "a", -1), (9, "d", "info", "a", 0),
            (12, "d", "info", "a", 4)]
    deltas = spark.createDataFrame(rows, "seq long, day string, family string, domain string, delta long")
    for seq_block in (1, 4, 1000):
        got = sorted(tuple(r) for r in running_counters(deltas, seq_block=seq_block).collect())
        assert [(r[0], r[5]) for r in got if r[3] == "a"] == [(1, 1), (2, 3), (2, 5), (7, 4), (9, 4), (12, 8)]


def test_running_counters_with_a_hot_copy_group(spark):
    # One increment redelivered 2,500 times beside ordinary rows.
    rows = [(1, "d", "info", "a", 2)] * 2500 + [(2, "d", "info", "a", -1), (0, "d", "info", "a", 5)]
    deltas = spark.createDataFrame(rows, "seq long, day string, family string, domain string, delta long")
    got = running_counters(deltas, seq_block=1).collect()
    assert len(got) == 2502
    values = sorted(r.value for r in got if r.seq == 1)
    assert values == [5 + 2 * i for i in range(1, 2501)]
    assert [r.value for r in got if r.seq == 2] == [5 + 5000 - 1]


def test_sequential_days_equal_one_pass(spark, data_root, scratch_dir):
    data_dir = f"{data_root}/sf0.001"
    deltas = counters.hit_deltas(spark, data_dir).where(F.col("day") < "2011-02-01")
    seq = counters.apply_arrival_days_in_order(spark, deltas, scratch_dir)
    from linecraft.operators.counters import snapshots_by_batch, utc_date
    one = snapshots_by_batch(deltas, utc_date("arrived"), alias="batch_date")
    assert spark_rows(seq.select(*one.columns)) == spark_rows(one)


def test_approximate_counter_reports_within_bounds(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    deltas = counters.hit_deltas(spark, data_dir)
    n = deltas.count()
    exact = {r.domain: r["count"] for r in deltas.groupBy("domain").count().collect()}
    hot = counters.approx_hot_domains(spark, data_dir).collect()
    assert len(hot) == min(10, len(exact))
    assert all(abs(r.hits - exact[r.domain]) <= 0.001 * n for r in hot)
    per_day = {r.day: r for r in counters.approx_distinct_domains_per_day(spark, data_dir).collect()}
    truth = {r.day: (r.d, r.n) for r in deltas.groupBy("day").agg(
        F.countDistinct("domain").alias("d"), F.count("*").alias("n")).collect()}
    for day, (d, rows) in truth.items():
        assert per_day[day].rows == rows and abs(per_day[day].domains - d) <= 0.05 * d
    users = {r.qualifier: r for r in cells.approx_distinct_users(spark, data_dir).collect()}
    puts = cells.cell_puts(spark, data_dir)
    for r in puts.groupBy("qualifier").agg(F.countDistinct("row_key").alias("u"), F.count("*").alias("p")).collect():
        assert users[r.qualifier].puts == r.p and abs(users[r.qualifier].users - r.u) <= 0.05 * r.u


def test_batched_merges_with_fewer_puts_than_batches(spark, scratch_dir):
    from linecraft.operators.cells import PUT_COLUMNS

    # Made-up puts for the test.
    rows = [("u1", "info", "email", 1, 1, "a"), ("u1", "info", "email", 3, 2, "b"), ("u2", "info", "name", None, 3, "c")]
    data = f"{scratch_dir}/data"
    spark.createDataFrame(rows, "row_key string, family string, qualifier string, version long, seq long, value string") \
        .select(*PUT_COLUMNS).write.parquet(f"{data}/cell_puts.parquet")
    got = sorted(tuple(r) for r in cells.batched_cell_merges(spark, data, batches=10).collect())
    assert got == [("u1", "info", "email", "b", 3, 2, 3), ("u2", "info", "name", "c", None, 3, 6)]


def test_both_merge_forms_give_newest_per_cell(spark, data_root):
    from linecraft.operators.cells import keep_newer, latest_cells, merge_newest

    puts = cells.cell_puts(spark, f"{data_root}/odd")
    first, second = puts.where(F.col("seq") % 2 == 0), puts.where(F.col("seq") % 2 == 1)
    stored = merge_newest(None, first, tag=F.lit(0))
    by_union = merge_newest(stored, second, tag=F.lit(1))
    by_join = keep_newer(stored, latest_cells(second).withColumn("batch", F.lit(1)))
    expected = spark_rows(latest_cells(puts))
    drop_batch = lambda df: df.select("row_key", "family", "qualifier", "value", "version", "seq")
    assert spark_rows(drop_batch(by_union)) == expected
    assert spark_rows(drop_batch(by_join)) == expected
    assert spark_rows(by_union) == spark_rows(by_join.select(*by_union.columns))
