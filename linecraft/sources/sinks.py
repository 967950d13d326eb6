"""Text sinks, time-stamped run folders, per-input outputs and ingest-once landing.

Text output is written with the plain text writer, not the CSV writer, which
would trim and quote fields. Nulls are written as empty text so that a null in
the middle of a row does not silently drop a separator. Lines end with LF and
are read back split at LF only, so a carriage return inside a value survives.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.sources.workspace import move_visible, path_exists

# The folder layout of a stored run: year/month/day/hour/minute/second.
RUN_FOLDER_FORMAT = "%Y/%m/%d/%H/%M/%S"
_RUN_FOLDER_PATTERN = "([0-9]{4}/[0-9]{2}/[0-9]{2}/[0-9]{2}/[0-9]{2}/[0-9]{2})/[^/]*$"


def _text(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.cast("string"), F.lit(""))


def joined_line(columns: list[str | Column], sep: str) -> Column:
    """One text line from several columns, unquoted, nulls as empty text."""
    return F.concat_ws(sep, *[_text(c) for c in columns]).alias("value")


def write_lines(df: DataFrame, columns: list[str | Column], path: str, sep: str = "\t",
                replace: bool = False) -> str:
    """Write ``columns`` joined by ``sep`` as plain text lines; returns the folder written.

    Fails when ``path`` already exists, unless ``replace`` is set. A replacing write
    first stores the new lines in a hidden folder inside ``path``, then moves what was there to another
    hidden folder and the new files to their place. Readers pass over hidden folders, so they find only the
    new lines; nothing is deleted.
    """
    spark = df.sparkSession
    lines = df.select(joined_line(columns, sep))
    if not replace or not path_exists(spark, path):
        lines.write.mode("error").text(path)
        return path
    run = uuid.uuid4().hex
    lines.write.mode("error").text(f"{path}/_new-{run}")
    move_visible(spark, path, f"{path}/_replaced-{run}")
    move_visible(spark, f"{path}/_new-{run}", path)
    return path


def read_lines_output(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text output written by ``write_lines``."""
    return spark.read.text(path, lineSep="\n").withColumnRenamed("value", "line")


def write_key_value(df: DataFrame, key: str, value: str, path: str) -> str:
    """Write ``key<TAB>value`` lines to a new folder, failing if it exists."""
    return write_lines(df, [key, value], path, "\t")


def run_folder(root: str, run_time: _dt.datetime) -> str:
    """``root/yyyy/MM/dd/HH/mm/ss`` for a run time (seconds resolution)."""
    return f"{root.rstrip('/')}/{run_time.strftime(RUN_FOLDER_FORMAT)}"


def write_run(df: DataFrame, columns: list[str], root: str, run_time: _dt.datetime,
              sep: str = "\t") -> str:
    """Store a result as text lines under the run's own time-stamped folder.

    Earlier runs stay; writing the same run time twice fails instead of
    replacing the stored run.
    """
    return write_lines(df, columns, run_folder(root, run_time), sep)


def read_runs(spark: SparkSession, root: str) -> DataFrame:
    """Every stored run under ``root`` as ``(run, line)``.

    ``run`` is the run's folder relative to the root, in ``2013/04/05/06/07/08``
    form, taken from each file's path.
    """
    return (
        spark.read.option("recursiveFileLookup", True).text(root, lineSep="\n")
        .select(
            F.regexp_extract(F.col("_metadata.file_path"), _RUN_FOLDER_PATTERN, 1).alias("run"),
            F.col("value").alias("line"),
        )
    )


def write_per_input(df: DataFrame, input_column: str, path: str) -> str:
    """Write a result with one output folder per input, named from the input path.

    Uses Parquet partitioned by the input column, so each input's rows land
    in their own folder (the path is escaped into the folder name) and one
    pass writes them all. ``path`` must be new; earlier runs stay.
    """
    df.write.mode("error").partitionBy(input_column).parquet(path)
    return path


def ingest_once(df: DataFrame, target: str) -> DataFrame:
    """Land ``df`` at ``target`` only if nothing is there yet; return the target's contents.

    An existing target is never replaced or deleted, even when it differs from
    ``df``. Only a target that a failed landing left half-written (a
    ``_temporary`` folder and no ``_SUCCESS`` marker) is reported.
    """
    spark = df.sparkSession
    if not path_exists(spark, target):
        df.write.mode("ignore").parquet(target)
    elif path_exists(spark, f"{target}/_temporary") and not path_exists(spark, f"{target}/_SUCCESS"):
        raise RuntimeError(f"{target} holds an unfinished landing")
    return spark.read.parquet(target)
