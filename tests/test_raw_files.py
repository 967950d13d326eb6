"""Jobs that start from raw text files: byte offsets and loads that take every file once. All their texts are made up."""

from __future__ import annotations

import os
import random
import re
import shutil

import pytest

from linecraft.plans import batting_loads
from linecraft.sources.lines import read_lines_with_offsets
from tests.support import assert_same_rows, duckdb_rows, spark_rows


@pytest.fixture()
def small_blocks(spark):
    """Files are read in blocks of 700 bytes, so that one file is many tasks' work."""
    settings = {"spark.sql.files.maxPartitionBytes": "700", "spark.sql.files.openCostInBytes": "1"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_offsets_of_a_file_that_many_tasks_read(spark, tmp_path, small_blocks):
    pick, expected = random.Random(3), set()
    for name, ends, mark, last in (("a b", ["\n"], b"", ""), ("crlf", ["\r\n"], b"", "end"), ("mixed", ["\n", "\r", "\r\n"], b"\xef\xbb\xbf", ""),
                                   ("old", ["\r"], b"", ""), ("marked", ["\n"], b"\xef\xbb\xbf", "end"), ("empty", [""], b"", "")):
        text = "".join("é" * pick.randrange(4) + "x" * pick.randrange(40) + pick.choice(ends) for _ in range(300 if ends != [""] else 0)) + last
        data = mark + text.encode()
        (tmp_path / f"{name}.txt").write_bytes(data)
        for found in re.finditer(rb"[^\r\n]*(?:\r\n|\n|\r)|[^\r\n]+\Z", data):
            expected.add((name, found.start(), found.group().rstrip(b"\r\n").removeprefix(mark).decode()))
    rows = read_lines_with_offsets(spark, str(tmp_path))
    assert rows.count() == len(expected)
    assert {(re.search(r"([^/]+)\.txt$", r.path).group(1).replace("%20", " "), r.offset, r.line) for r in rows.collect()} == expected


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_table_load_equals_sql_and_repeats_nothing(spark, data_root, scratch_dir, folder):
    data_dir = os.path.join(data_root, folder)
    expected = duckdb_rows(batting_loads.LOAD_NEW_BATTING_FILES_SQL, data_dir)
    for _ in range(2):
        assert_same_rows(spark_rows(batting_loads.load_new_batting_files(spark, data_dir, root=scratch_dir)), expected)
    assert batting_loads.batting_table(spark, scratch_dir).count() == sum(r[2] * n for r, n in expected.items())


def test_raw_files_are_loaded_once_also_after_an_interrupted_run(spark, tmp_path, scratch_dir):
    source = tmp_path / "new files"
    source.mkdir()
    (source / "a 1.csv").write_text("playerID,yearID,x,x,x,x,x,x,R\nann,1901,,,,,,,3\nann,1901,,,,,,,3\nbob,x,,,,,,,3\nbob,1902\n\n")
    load = lambda *paths: {r.file.rsplit("/", 1)[1]: tuple(r)[1:] for r in
                           batting_loads.load_new_batting_files(spark, paths=[str(p) for p in paths], root=scratch_dir).collect()}
    first = load(source)
    assert first == {"a%201.csv": (6, 2, 2, 2, 6)}
    (source / "b.csv").write_text("cid,1903,,,,,,,5\n")
    (source / "none.csv").write_text("")
    # A run that breaks off after its rows leaves no ledger.
    ledger = f"{scratch_dir.removeprefix('file:')}/ledger"
    loads = set(os.listdir(ledger))
    load(source / "b.csv")
    (broken,) = set(os.listdir(ledger)) - loads
    shutil.rmtree(f"{ledger}/{broken}")
    both = load(source)
    assert both == first | {"b.csv": (1, 1, 0, 0, 5), "none.csv": (0, 0, 0, 0, 0)} == load(source)
    table = sorted(map(tuple, batting_loads.batting_table(spark, scratch_dir).collect()))
    assert table == [("ann", 1901, 3), ("ann", 1901, 3), ("cid", 1903, 5)]
    assert {r.line for r in batting_loads.rejected_lines(spark, scratch_dir).collect()} == {"bob,x,,,,,,,3", "bob,1902"}
