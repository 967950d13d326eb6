"""Line readers: raw text files, line tables and whole-file text bodies.

Every text job starts from one of three shapes:

* a *line table* ``(file, line_no, line)``, as a line reader returns a set of
  files, stored in Parquet;
* raw text files on disk, read with ``spark.read.text``;
* whole files ``(path, body)``, one row per file.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecraft.functions.text import line_parts, lines_with_terminators, trim_last_line

LINE_TABLE_COLUMNS = ("file", "line_no", "line")


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored line table ``(file string, line_no bigint, line string)``."""
    return spark.read.parquet(path).select(*LINE_TABLE_COLUMNS)


def read_text_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """One row per line of raw text files: ``(file, line)``.

    The file path comes from the scan's hidden ``_metadata`` column, so a
    directory of many files keeps track of where each line came from.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.text(paths).select(
        F.col("_metadata.file_path").alias("file"), F.col("value").alias("line")
    )


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Read stored whole files ``(path, body)`` (other columns are pruned)."""
    return spark.read.parquet(path).select("path", "body")


def read_whole_text_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Raw files on disk as ``(path, body)``, one row per file, terminators kept."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    return spark.read.text(paths, wholetext=True).select(
        F.col("_metadata.file_path").alias("path"), F.col("value").alias("body")
    )


def lines_of(files: DataFrame, path: str = "path", body: str = "body") -> DataFrame:
    """Cut each body into lines at CRLF, LF or a lone CR: ``(path, line)``.

    A terminator at the very end of a body starts no extra line, and an empty
    body has no lines. Empty lines inside a body are rows.
    """
    parts = files.select(F.col(path).alias("path"), F.col(body).alias("body"), line_parts(body).alias("parts"))
    return parts.select("path", F.explode(trim_last_line("body", "parts")).alias("line"))


def lines_with_offsets(files: DataFrame, path: str = "path", body: str = "body") -> DataFrame:
    """Each line with the UTF-8 byte offset where it starts in its file.

    ``(path, offset, line)``: the offset counts every byte of the body before
    the line, terminators included, and restarts at 0 in each file. There is
    no length cap on lines.

    Each body is exploded into its lines with terminators attached; a running
    byte total over a file's lines gives the offsets. The window groups by
    file, and a file is already a single input row, so no task holds more
    than the files it would have read anyway.
    """
    pieces = files.select(
        F.col(path).alias("path"),
        F.posexplode(lines_with_terminators(body)).alias("pos", "piece"),
    )
    before = Window.partitionBy("path").orderBy("pos").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return pieces.select(
        "path",
        F.coalesce(F.sum(F.octet_length("piece")).over(before), F.lit(0)).cast("bigint").alias("offset"),
        F.regexp_replace("piece", "(\\r\\n|\\n|\\r)\\z", "").alias("line"),
    )


def read_lines_with_offsets(spark: SparkSession, paths: str | list[str], after_mark: bool = False) -> DataFrame:
    """Raw text files as ``(path, offset, line)``: each line with its starting byte offset.

    A byte-order mark belongs to the first line, which starts at 0, but not to its text; with ``after_mark`` the line
    starts where its text does.

    A file of any size is read by many tasks, one for each of its blocks, and no text is shuffled. A first
    pass adds up the bytes of every block's lines, which says where the next block's
    begin; within a block, offsets are added up as the lines are read. Only a stretch without a line feed has to
    fit one row.
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    stretches = spark.read.text(paths, lineSep="\n").select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_size").alias("file_size"), "value")
    sizes = stretches.groupBy("path", "block", "file_size").agg(F.sum(F.octet_length("value") + F.lit(1)).alias("bytes"))
    file, earlier = Window.partitionBy("path"), Window.partitionBy("path").orderBy("block")
    # The reader leaves out the three bytes of a byte-order mark; only a missing last line feed adds one byte.
    mark = F.when(F.col("file_size") - F.sum("bytes").over(file) >= 2, 3).otherwise(0)
    begins = sizes.select("path", "block", (F.sum("bytes").over(earlier) - F.col("bytes")).alias("before"), mark.alias("mark"))

    lines = stretches.select("path", "block", "value").mapInArrow(
        _lines_as_read, "path string, block long, within long, line string").join(begins, ["path", "block"])
    offset = F.col("before") + F.col("within")
    marked = F.lit(True) if after_mark else offset > 0
    return lines.select("path", F.when(marked, offset + F.col("mark")).otherwise(offset).alias("offset"), "line")


def _lines_as_read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of each stretch up to a line feed, with the bytes of their block before them.

    A task reads the rows of a block in order and together. A lone carriage return ends a line as well.
    """
    at, total = None, 0
    for batch in batches:
        rows, starts, lines = [], [], []
        places = zip(batch["path"].to_pylist(), batch["block"].to_pylist())
        for row, (place, text, size) in enumerate(zip(places, batch["value"].to_pylist(), pc.binary_length(batch["value"]).to_pylist())):
            if place != at:
                at, total = place, 0
            start = total
            for line in text.removesuffix("\r").split("\r"):
                rows.append(row)
                starts.append(start)
                lines.append(line)
                start += len(line.encode()) + 1 if "\r" in text else 0
            total += size + 1
        yield pa.RecordBatch.from_arrays([batch["path"].take(pa.array(rows)), batch["block"].take(pa.array(rows)),
                                          pa.array(starts, pa.int64()), pa.array(lines, pa.string())],
                                         ["path", "block", "within", "line"])
