"""Loads that take every input file once, however often they run or break off.

A load writes its rows first and then its ledger: one row for each file. It counts
from the moment the ledger is complete; rows of a load without one are never read, and the next run
takes its files again. Only one run at a time may load into the same folder.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from linecraft.sources.workspace import list_subfolders, path_exists


def complete_loads(spark: SparkSession, root: str) -> list[str]:
    """The loads whose ledger was finished."""
    names = [name.removeprefix("load=") for name in list_subfolders(spark, f"{root}/ledger")]
    return [name for name in names if path_exists(spark, f"{root}/ledger/load={name}/_SUCCESS")]


def read_loads(spark: SparkSession, root: str, part: str, schema: str) -> DataFrame:
    """What all complete loads wrote to the folder ``part`` (``rows`` or ``ledger``)."""
    paths = [f"{root}/{part}/load={name}" for name in complete_loads(spark, root)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", f"{root}/{part}").parquet(*paths).drop("load")


def text_files_in(spark: SparkSession, paths: list[str]) -> DataFrame:
    """(file) for every text file that ``paths`` name or hold, as a line reader reports it."""
    # A line reader writes file:/a where the listing has file:///a.
    names = [re.sub("^([a-z0-9]+):///", r"\1:/", name) for name in spark.read.text(paths).inputFiles()]
    return spark.createDataFrame([(name,) for name in names], "file string")


def as_path(file: str) -> str:
    """The path to read for a file name that a line reader reported, in which blanks and other characters are escaped."""
    return unquote(file)
