"""Profiles of raw delimited files, to look at before a load is written for them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.functions.fields import split_fields
from linecraft.sources.lines import read_line_table, read_text_lines

# The stored line tables and what separates their fields.
SEPARATORS = {"batting_lines": ",", "price_lines": ",", "dividend_lines": ",", "passwd_lines": ":"}

RAW_FIELD_PROFILE_SQL = f"""
WITH l AS ({" UNION ALL ".join(f"SELECT '{table}' AS source, string_split(line, '{sep}') AS f FROM {table}" for table, sep in SEPARATORS.items())}),
v AS (SELECT source, unnest(f) AS value, unnest(range(0, len(f))) AS position FROM l),
c AS (SELECT source, position, value, count(*) AS n FROM v GROUP BY ALL)
SELECT source, CAST(position AS INTEGER) AS position, CAST(sum(n) AS BIGINT) AS lines,
       CAST(coalesce(sum(n) FILTER (value = ''), 0) AS BIGINT) AS empty,
       CAST(coalesce(sum(n) FILTER (regexp_full_match(value, '-?[0-9]+(\\.[0-9]+)?')), 0) AS BIGINT) AS numbers,
       count(*) FILTER (value <> '') AS distinct_values, min((-n, value)) FILTER (value <> '')[2] AS commonest
FROM c GROUP BY source, position
"""


def field_values(lines: DataFrame, source: str, sep: str) -> DataFrame:
    """(source, position, value): every field of every line, empty ones included."""
    return lines.select(F.lit(source).alias("source"), F.posexplode(split_fields("line", sep)).alias("position", "value"))


def profile_fields(values: DataFrame) -> DataFrame:
    """(source, position, lines, empty, numbers, distinct_values, commonest) for each field position of each source.

    Numbers are plain decimals with an optional minus sign. Different values and the commonest leave out empty fields; the
    smaller of equally common values counts. Equal values are counted before a position's values come together.
    """
    counts = values.groupBy("source", "position", "value").agg(F.count("*").alias("n"))
    filled, number = F.col("value") != "", F.col("value").rlike(r"^-?[0-9]+(\.[0-9]+)?\z")
    total = lambda condition: F.sum(F.when(condition, F.col("n")).otherwise(0))
    return counts.groupBy("source", "position").agg(
        F.sum("n").alias("lines"), total(~filled).alias("empty"), total(number).alias("numbers"), F.count_if(filled).alias("distinct_values"),
        F.min(F.when(filled, F.struct((-F.col("n")).alias("rank"), "value")))["value"].alias("commonest"))


def raw_field_profile(spark: SparkSession, data_dir: str | None = None,
                      files: dict[str, tuple[str | list[str], str]] | None = None) -> DataFrame:
    """Profile the stored line tables, or raw text files given as ``{name: (paths, separator)}``."""
    if files:
        sources = [field_values(read_text_lines(spark, paths), name, sep) for name, (paths, sep) in files.items()]
    else:
        sources = [field_values(read_line_table(spark, f"{data_dir}/{table}.parquet"), table, sep) for table, sep in SEPARATORS.items()]
    return profile_fields(reduce(DataFrame.unionByName, sources))
