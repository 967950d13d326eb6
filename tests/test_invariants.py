"""Invariants, plan shapes and file round trips."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from linecraft.operators.counters import counter_totals, running_counters
from linecraft.operators.groups import group_leaders
from linecraft.operators.cells import unpivot_rows
from linecraft.operators.text import word_count
from linecraft.plans import batting, counters, prices, text
from linecraft.sources.lines import read_lines_with_offsets, read_text_lines, read_whole_text_files
from linecraft.sources.sinks import ingest_once, read_lines_output, read_runs, write_lines, write_run
from linecraft.sources.workspace import read_marker
from tests.support import spark_rows


def _plan(df) -> str:
    df.count()
    return df._jdf.queryExecution().executedPlan().toString()


def test_leaders_join_form_equals_rank_form(spark, data_root):
    typed = batting.typed_batting(batting.batting_lines(spark, f"{data_root}/odd")).withColumnRenamed("run", "runs")
    joined = group_leaders(typed, ["year"], "runs")
    ranked = group_leaders(typed, ["year"], "runs", method="rank")
    assert spark_rows(joined) == spark_rows(ranked.select(*joined.columns))


def test_word_counts_sum_to_token_count(spark, data_root):
    files = text.text_files(spark, f"{data_root}/odd")
    counts = word_count(files, "body")
    tokens = text.explode_tokens(files, "body").count()
    assert counts.agg(F.sum("count")).first()[0] == tokens


def test_running_values_end_at_totals(spark, data_root):
    deltas = counters.hit_deltas(spark, f"{data_root}/odd")
    running = running_counters(deltas)
    assert running.count() == deltas.count()
    final: dict[tuple, tuple] = {}
    for r in running.collect():
        key = (r.day, r.family, r.domain)
        # Copies share a seq; after all k of them the counter is furthest along in delta's direction.
        rank = (r.seq, r.value if r.delta >= 0 else -r.value)
        if key not in final or rank > final[key][0]:
            final[key] = (rank, r.value)
    totals = {(r.day, r.family, r.domain): r.total for r in counter_totals(deltas).collect()}
    assert {k: v[1] for k, v in final.items()} == totals


def test_results_do_not_depend_on_partition_count(spark, data_root):
    data_dir = f"{data_root}/odd"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        small = [spark_rows(f(spark, data_dir)) for f in (
            batting.top_scorers_per_team_year, counters.running_hit_counters, text.word_count_by_file)]
        spark.conf.set("spark.sql.shuffle.partitions", "11")
        large = [spark_rows(f(spark, data_dir)) for f in (
            batting.top_scorers_per_team_year, counters.running_hit_counters, text.word_count_by_file)]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert small == large


def test_semi_join_is_broadcast_and_word_count_has_one_exchange(spark, sf_small):
    plan = _plan(prices.dividend_closes(prices.price_lines(spark, sf_small), prices.dividend_lines(spark, sf_small)))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        wc = word_count(text.text_files(spark, sf_small), "body")
        assert _plan(wc).count("Exchange hashpartitioning") == 1
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")


@pytest.mark.parametrize("job", [batting.top_scorers_per_team_year, prices.dividend_day_peak_high,
                                 text.top_words_per_file, counters.running_hit_counters])
def test_no_python_in_plans(spark, sf_small, job):
    plan = _plan(job(spark, sf_small))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_raw_text_files_round_trip(spark, scratch_dir):
    folder = scratch_dir.removeprefix("file:") + "/raw"
    os.makedirs(folder)
    with open(os.path.join(folder, "a.txt"), "w", encoding="utf-8", newline="") as fh:
        fh.write("ab\r\né\n\nz")
    lines = sorted(r.line for r in read_text_lines(spark, folder).collect())
    assert lines == ["", "ab", "z", "é"]
    whole = read_whole_text_files(spark, folder).first()
    assert whole.body == "ab\r\né\n\nz" and whole.path.endswith("a.txt")
    offsets = sorted((r.offset, r.line) for r in read_lines_with_offsets(spark, folder).collect())
    assert offsets == [(0, "ab"), (4, "é"), (7, ""), (8, "z")]


def test_run_folders_and_replaced_lines(spark, scratch_dir):
    df = spark.createDataFrame([("1996", "p", 3.0), (None, "q", None)], "year string, player_id string, runs double")
    root = f"{scratch_dir}/runs"
    write_run(df, ["year", "player_id", "runs"], root, dt.datetime(2013, 4, 5, 6, 7, 8))
    write_run(df, ["year", "player_id", "runs"], root, dt.datetime(2013, 4, 5, 6, 7, 9))
    with pytest.raises(Exception):
        write_run(df, ["year", "player_id", "runs"], root, dt.datetime(2013, 4, 5, 6, 7, 9))
    runs = sorted(tuple(r) for r in read_runs(spark, root).collect())
    assert runs == sorted([("2013/04/05/06/07/08", "1996\tp\t3.0"), ("2013/04/05/06/07/08", "\tq\t"),
                           ("2013/04/05/06/07/09", "1996\tp\t3.0"), ("2013/04/05/06/07/09", "\tq\t")])
    out = f"{scratch_dir}/lines"
    write_lines(df, ["year", "player_id"], out, ",", replace=True)
    write_lines(df.limit(1), ["player_id"], out, ",", replace=True)
    assert [r.line for r in read_lines_output(spark, out).collect()] == ["p"]
    assert [r.value for r in spark.read.text(out).collect()] == ["p"]
    with pytest.raises(Exception):
        write_lines(df, ["year"], out)


def test_unpivot_rows_to_puts(spark):
    # Made-up users and contact values for the test.
    rows = spark.createDataFrame([("user1", 1, 1, "a@x.example", "555"), ("user2", 2, 2, None, "556")],
                                 "name string, version long, seq long, email string, phone string")
    puts = sorted(tuple(r) for r in unpivot_rows(rows, "name", "info", ["email", "phone"]).collect())
    assert puts == [("user1", "info", "email", 1, 1, "a@x.example"), ("user1", "info", "phone", 1, 1, "555"),
                    ("user2", "info", "phone", 2, 2, "556")]


def test_lines_are_split_once_whatever_filters_use_the_fields(spark, sf_small):
    lines, stocks = batting.batting_lines(spark, sf_small), prices.price_lines(spark, sf_small)
    for df in (batting.yearly_runs(lines).good, batting.untyped_top_scorers(lines), batting.season_team_runs(lines).good,
               prices.peak_prices(stocks).good, prices.full_price_rows(stocks)):
        assert df._jdf.queryExecution().optimizedPlan().toString().count("split(") == 1


def test_rejects_are_stored_with_their_count_and_the_good_lines(spark, data_root, scratch_dir):
    folder = f"{data_root}/odd"
    for number, (job, lines) in enumerate([(batting.batting_rejects, batting.batting_lines), (prices.price_rejects, prices.price_lines)]):
        out = f"{scratch_dir}/{number}"
        bad = job(spark, folder, out=out)
        assert int(read_marker(spark, f"{out}-rejects")) == bad.count() > 0
        good = spark.read.parquet(out).where("kind = 'good'").select("line")
        assert good.exceptAll(lines(spark, folder).select("line")).count() == 0 < good.count()
    batting.team_runs_for_year(spark, folder, out=f"{scratch_dir}/team")
    assert int(read_marker(spark, f"{scratch_dir}/team/rejects-rejects")) == spark.read.parquet(f"{scratch_dir}/team/rejects").count()


def test_second_runs_on_one_root(spark, sf_small, scratch_dir):
    first = prices.dividend_closes_text_lines(spark, sf_small, out=f"{scratch_dir}/text").count()
    assert prices.dividend_closes_text_lines(spark, sf_small, out=f"{scratch_dir}/text", replace=True).count() == first
    for _ in range(2):
        prices.dividend_day_closes(spark, sf_small, out=f"{scratch_dir}/closes", replace=True)
    times = batting.DEFAULT_RUN_TIMES
    one = batting.top_scorer_run_history(spark, sf_small, times[:1], f"{scratch_dir}/history").count()
    assert batting.top_scorer_run_history(spark, sf_small, times[1:2], f"{scratch_dir}/history").count() == 2 * one


def test_tabs_in_stored_runs_survive(spark, tmp_path):
    # A made-up record whose year and player hold a tab and a percent sign.
    lines = spark.createDataFrame([("f", 1, "b%09\tob,1996\t,,,,,,,7")], "file string, line_no long, line string")
    lines.write.parquet(f"{tmp_path}/batting_lines.parquet")
    row = batting.top_scorer_run_history(spark, str(tmp_path), batting.DEFAULT_RUN_TIMES[:1]).first()
    assert (row.year, row.player_id, row.runs) == ("1996\t", "b%09\tob", 7.0)


def test_jobs_read_raw_text_files(spark, tmp_path):
    for name, runs in (("a.csv", 3), ("b.csv", 4)):
        (tmp_path / name).write_text(f"playerID,yearID\nbob,1956,1,BRO,NL,1,1,9,{runs}\n")
    lines = read_text_lines(spark, [str(tmp_path / "a.csv"), str(tmp_path / "b.csv")])
    assert [tuple(r) for r in batting.yearly_runs(lines).good.collect()] == [(1956, 7)]
    assert [tuple(r) for r in batting.season_team_runs(lines).good.collect()] == [("BRO", 7)]
    (tmp_path / "p.csv").write_text("X,ABC,2001-01-02,1.0,2.5,1.0,2.0,9,2.0\n")
    assert [tuple(r) for r in prices.peak_prices(read_text_lines(spark, str(tmp_path / "p.csv"))).good.collect()] == [("ABC", 2.5)]


def test_an_existing_landing_without_a_marker_counts(spark, tmp_path):
    spark.range(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{tmp_path}/landed")
    assert ingest_once(spark.range(9), f"{tmp_path}/landed").count() == 3
    (tmp_path / "half" / "_temporary").mkdir(parents=True)
    with pytest.raises(RuntimeError):
        ingest_once(spark.range(9), f"{tmp_path}/half")


def test_markers_and_stream_paths(spark, scratch_dir):
    from linecraft.sources.workspace import read_marker, write_marker
    from linecraft.streaming.common import as_stream_path

    marker = f"{scratch_dir}/_buckets"
    assert read_marker(spark, marker) is None
    write_marker(spark, marker, "16")
    assert read_marker(spark, marker) == "16"
    with pytest.raises(Exception):
        write_marker(spark, marker, "8")
    assert as_stream_path("/data/hit_deltas.parquet") == "/data/hit_deltas.parque[t]"
    assert as_stream_path("/data/landing") == "/data/landing"


def test_written_word_count_is_sorted(spark, sf_mid, scratch_dir):
    out = scratch_dir.removeprefix("file:")
    text.word_count(spark, sf_mid, out=scratch_dir)
    lines = []
    for part in sorted(p for p in os.listdir(f"{out}/lines") if p.startswith("part-")):
        with open(f"{out}/lines/{part}", encoding="utf-8", newline="\n") as fh:
            lines.extend(fh.read().split("\n")[:-1])
    words = [line.split("\t")[0] for line in lines]
    assert words == sorted(words, key=lambda w: w.encode("utf-8"))
    assert len(words) == text.word_count(spark, sf_mid).count()


def test_per_input_outputs_get_one_folder_each(spark, scratch_dir):
    from linecraft.sources.sinks import write_per_input

    df = spark.createDataFrame([("dir/a.csv", 1996, 10), ("dir/a.csv", 1997, 3), ("other/b.csv", 1996, 7)],
                               "file string, year int, total_runs bigint")
    path = f"{scratch_dir}/by_file"
    write_per_input(df, "file", path)
    folders = sorted(p for p in os.listdir(path.removeprefix("file:")) if p.startswith("file="))
    assert len(folders) == 2
    back = spark.read.parquet(path)
    assert spark_rows(back.select("file", "year", "total_runs")) == spark_rows(df)
