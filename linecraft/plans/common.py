"""Pieces shared by the jobs: a two-way split result and the reject writer."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from linecraft.sources.workspace import write_marker


class Split(NamedTuple):
    """A job's main rows and the lines it set aside."""

    good: DataFrame
    bad: DataFrame


def parsed_once(lines: DataFrame, parts: Column, alias: str) -> DataFrame:
    """``(file, line_no, line)`` with the line's fields, split once however many filters use them.

    The optimizer copies a parsing expression into every condition on it, but
    never moves a condition below an explode, so the fields go through an
    explode of one element. ``file`` and ``line_no`` are null for lines without them.
    """
    origin = [F.col(name) if name in lines.columns else F.lit(None).cast(kind).alias(name)
              for name, kind in (("file", "string"), ("line_no", "bigint"))]
    return lines.select(*origin, "line", F.explode(F.array(parts)).alias(alias))


def _counted_write(rows: DataFrame, bad: Column, path: str, *partitions: str) -> int:
    """Write ``rows`` and, in the text file ``path-rejects``, how many of them are ``bad``."""
    seen = Observation("rejects")
    rows.observe(seen, F.count_if(bad).alias("n")).write.mode("error").partitionBy(*partitions).parquet(path)
    write_marker(rows.sparkSession, f"{path}-rejects", str(seen.get["n"]))
    return int(seen.get["n"])


def write_rejects(bad: DataFrame, path: str) -> int:
    """Write set-aside lines as Parquet, and their count beside them in ``path-rejects``; returns the count.

    The count comes from the same pass that writes the rows.
    """
    return _counted_write(bad, F.lit(True), path)


def write_split(lines: DataFrame, bad: Column, path: str, ignored: Column | None = None) -> Split:
    """Store good and bad lines under ``path`` in one pass, with the count of the bad ones beside it.

    Lines for which ``ignored`` holds are neither good nor bad.
    """
    kind = F.when(bad, "bad").otherwise("good")
    kept = lines if ignored is None else lines.where(~ignored | ~bad)
    _counted_write(kept.select("file", "line_no", "line", kind.alias("kind")), F.col("kind") == "bad", path, "kind")
    stored = lines.sparkSession.read.schema("file string, line_no bigint, line string, kind string").parquet(path)
    return Split(*[stored.where(F.col("kind") == k).drop("kind") for k in ("good", "bad")])
