"""Daily-price jobs: peak price per symbol, dividend-day closes, initial-letter filing.

Price lines have 9 comma-separated fields: ``exchange, stock_symbol, date,
open, high, low, close, volume, adj_close``; every file starts with a header
whose field 1 is ``stock_symbol``. Dividend lines have 4 fields and no
header: ``exchange, stock_symbol, date, dividends``. Prices stay text unless a
job needs a number, so ``adj_close`` keeps its trailing zeros.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.functions.fields import decimal_number, field, float32, split_fields
from linecraft.functions.text import initial_bucket
from linecraft.operators.groups import floored_max
from linecraft.operators.joins import lookup_semi_join
from linecraft.operators.layout import write_sorted_buckets
from linecraft.plans.common import Split, parsed_once, write_rejects, write_split
from linecraft.sources.lines import read_line_table
from linecraft.sources.sinks import read_lines_output, write_lines
from linecraft.sources.workspace import materialize, new_run_dir

HEADER_SYMBOL = "stock_symbol"
BUCKETS = 26


def price_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``price_lines`` line table stored under ``data_dir``."""
    return read_line_table(spark, f"{data_dir}/price_lines.parquet")


def dividend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``dividend_lines`` line table stored under ``data_dir``."""
    return read_line_table(spark, f"{data_dir}/dividend_lines.parquet")


def _with_fields(lines: DataFrame) -> DataFrame:
    return parsed_once(lines, split_fields("line", ","), "f")


def _f(i: int) -> Column:
    return field("f", i)


def _not_header() -> Column:
    return ~F.coalesce(_f(1) == HEADER_SYMBOL, F.lit(False))


def dividend_days(dividends: DataFrame) -> DataFrame:
    """Lookup of ``(symbol, date)`` pairs from dividend lines with at least 3 fields."""
    f = parsed_once(dividends, split_fields("line", ","), "f")
    return f.where(F.size("f") >= 3).select(_f(1).alias("symbol"), _f(2).alias("date"))


def full_price_rows(prices: DataFrame) -> DataFrame:
    """Price lines with all 9 fields that are not headers, with symbol, date and fields."""
    f = _with_fields(prices)
    return f.where((F.size("f") >= 9) & _not_header()).select(
        "file", "line_no", "line", "f", _f(1).alias("symbol"), _f(2).alias("date"),
        _f(8).alias("adj_close"),
    )


# --- peak price ---------------------------------------------------------------

def peak_prices(prices: DataFrame) -> Split:
    """Highest daily high per symbol as a 32-bit float floored at 0.0, and the bad lines.

    A line with fewer than 5 fields, or whose field 4 is empty or not a
    number, is bad; ``NaN`` highs are valid but ignored by the maximum.
    """
    f = _with_fields(prices).where(_not_header())
    high = float32(_f(4))
    tagged = f.select("file", "line_no", "line", _f(1).alias("symbol"), high.alias("high"),
                      ((F.size("f") < 5) | high.isNull()).alias("bad"))
    good = tagged.where(~F.col("bad")).groupBy("symbol").agg(floored_max("high").alias("max_high"))
    return Split(good, tagged.where("bad").select("file", "line_no", "line"))


_TRIM = "regexp_replace({x}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
_DEC = "'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'"

PEAK_PRICE_BY_SYMBOL_SQL = f"""
WITH f AS (SELECT string_split(line, ',') AS f FROM price_lines),
g AS (
  SELECT f[2] AS symbol, TRY_CAST({_TRIM.format(x='f[5]')} AS FLOAT) AS high
  FROM f
  WHERE len(f) >= 5 AND f[2] <> 'stock_symbol'
    AND (regexp_full_match({_TRIM.format(x='f[5]')}, {_DEC}) OR {_TRIM.format(x='f[5]')} = 'NaN'))
SELECT symbol, greatest(coalesce(max(high) FILTER (WHERE NOT isnan(high)), 0.0), 0.0)::FLOAT AS max_high
FROM g GROUP BY symbol
"""


def peak_price_by_symbol(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Peak high per symbol; bad lines to ``out/rejects``, ``symbol<TAB>max_high`` lines to ``out/lines``."""
    out = out or new_run_dir(spark, "peak_price_by_symbol")
    split = peak_prices(price_lines(spark, data_dir))
    result = materialize(split.good, f"{out}/_result")
    write_rejects(split.bad, f"{out}/rejects")
    write_lines(result, ["symbol", "max_high"], f"{out}/lines", "\t")
    return result


# --- dividend days ------------------------------------------------------------

def dividend_closes(prices: DataFrame, dividends: DataFrame) -> DataFrame:
    """``(symbol, date, adj_close)`` of price lines on a dividend day of their symbol.

    A semi join: repeated dividends never multiply a price line, repeated
    price lines stay repeated, and the amount is never output.
    """
    rows = full_price_rows(prices)
    hits = lookup_semi_join(rows, dividend_days(dividends), ["symbol", "date"])
    return hits.select("symbol", "date", "adj_close")


DIVIDEND_DAY_CLOSES_SQL = """
WITH p AS (SELECT string_split(line, ',') AS f FROM price_lines),
d AS (SELECT DISTINCT f[2] AS symbol, f[3] AS date
      FROM (SELECT string_split(line, ',') AS f FROM dividend_lines) WHERE len(f) >= 3)
SELECT f[2] AS symbol, f[3] AS date, f[9] AS adj_close
FROM p WHERE len(f) >= 9 AND f[2] <> 'stock_symbol'
  AND (f[2], f[3]) IN (SELECT (symbol, date) FROM d)
"""


def dividend_day_closes(spark: SparkSession, data_dir: str, out: str | None = None,
                        replace: bool = False) -> DataFrame:
    """Dividend-day closes, also written as unquoted ``symbol,date,adj_close`` lines.

    The text output fails if ``out/lines`` exists unless ``replace`` is set, in
    which case the new lines take the place of the old ones.
    """
    out = out or new_run_dir(spark, "dividend_day_closes")
    result = materialize(dividend_closes(price_lines(spark, data_dir), dividend_lines(spark, data_dir)),
                         f"{new_run_dir(spark, 'dividend_day_closes')}/_result")
    write_lines(result, ["symbol", "date", "adj_close"], f"{out}/lines", ",", replace=replace)
    return result


def dividend_closes_text_lines(spark: SparkSession, data_dir: str, out: str | None = None,
                               replace: bool = False) -> DataFrame:
    """Write dividend-day closes as raw comma-joined lines and read the lines back.

    Earlier output at ``out`` makes the job fail unless ``replace`` is set.
    """
    out = out or new_run_dir(spark, "dividend_closes_lines")
    rows = dividend_closes(price_lines(spark, data_dir), dividend_lines(spark, data_dir))
    write_lines(rows, ["symbol", "date", "adj_close"], f"{out}/lines", ",", replace=replace)
    return read_lines_output(spark, f"{out}/lines")


DIVIDEND_CLOSES_TEXT_LINES_SQL = f"""
SELECT symbol || ',' || date || ',' || adj_close AS line FROM ({DIVIDEND_DAY_CLOSES_SQL})
"""


def dividend_day_peak_high(spark: SparkSession, data_dir: str) -> DataFrame:
    """Peak high per symbol over its dividend days only, floored at 0.0."""
    rows = full_price_rows(price_lines(spark, data_dir)).withColumn("high", float32(_f(4)))
    rows = rows.where(F.col("high").isNotNull())
    hits = lookup_semi_join(rows, dividend_days(dividend_lines(spark, data_dir)), ["symbol", "date"])
    return hits.groupBy("symbol").agg(floored_max("high").alias("max_high"))


DIVIDEND_DAY_PEAK_HIGH_SQL = f"""
WITH p AS (SELECT string_split(line, ',') AS f FROM price_lines),
d AS (SELECT DISTINCT f[2] AS symbol, f[3] AS date
      FROM (SELECT string_split(line, ',') AS f FROM dividend_lines) WHERE len(f) >= 3),
g AS (
  SELECT f[2] AS symbol, TRY_CAST({_TRIM.format(x='f[5]')} AS FLOAT) AS high
  FROM p WHERE len(f) >= 9 AND f[2] <> 'stock_symbol'
    AND (regexp_full_match({_TRIM.format(x='f[5]')}, {_DEC}) OR {_TRIM.format(x='f[5]')} = 'NaN')
    AND (f[2], f[3]) IN (SELECT (symbol, date) FROM d))
SELECT symbol, greatest(coalesce(max(high) FILTER (WHERE NOT isnan(high)), 0.0), 0.0)::FLOAT AS max_high
FROM g GROUP BY symbol
"""


# --- filing by initial --------------------------------------------------------

def bucketed_prices(prices: DataFrame, buckets: int = BUCKETS) -> Split:
    """``(bucket, symbol, line)`` for every non-header line with a symbol, and the bad lines.

    Bad lines have fewer than 2 fields or an empty symbol.
    """
    f = _with_fields(prices).where(_not_header())
    bad = (F.size("f") < 2) | F.coalesce(_f(1) == "", F.lit(True))
    good = f.where(~bad).select(initial_bucket(_f(1), buckets).alias("bucket"), _f(1).alias("symbol"), "line")
    return Split(good, f.where(bad).select("file", "line_no", "line"))


PRICES_BY_INITIAL_SQL = """
WITH f AS (SELECT line, string_split(line, ',') AS f FROM price_lines)
SELECT CAST((((unicode(f[2]) - 65) % 26) + 26) % 26 AS INTEGER) AS bucket, f[2] AS symbol, line
FROM f WHERE len(f) >= 2 AND f[2] <> '' AND f[2] <> 'stock_symbol'
"""


def prices_by_initial(spark: SparkSession, data_dir: str, out: str | None = None,
                      buckets: int = BUCKETS, split_hot_buckets: bool = False) -> DataFrame:
    """File price lines into initial-letter buckets, each one text file sorted by symbol.

    With ``split_hot_buckets`` a large bucket becomes several files, whose name order is the symbol
    order, instead of one task's work.

    Returns the written bucket files read back as ``(bucket, symbol, line)``:
    the bucket comes from each file's folder and the symbol from its line, so
    the lines are written once and never copied a second time.
    """
    out = out or new_run_dir(spark, "prices_by_initial")
    rows = bucketed_prices(price_lines(spark, data_dir), buckets).good
    write_sorted_buckets(rows, "bucket", "symbol", "line", f"{out}/buckets", split_hot_buckets)
    written = spark.read.text(f"{out}/buckets", lineSep="\n")
    if "bucket" not in written.columns:  # no line was filed, so there is no folder to name one
        written = written.withColumn("bucket", F.lit(None))
    return written.select(
        F.col("bucket").cast("int").alias("bucket"),
        field(split_fields("value", ","), 1).alias("symbol"),
        F.col("value").alias("line"),
    )


BUCKET_LINE_COUNTS_SQL = """
WITH f AS (SELECT string_split(line, ',') AS f FROM price_lines)
SELECT CAST((((unicode(f[2]) - 65) % 26) + 26) % 26 AS INTEGER) AS bucket,
       count(*) AS lines, count(DISTINCT f[2]) AS symbols
FROM f WHERE len(f) >= 2 AND f[2] <> '' AND f[2] <> 'stock_symbol'
GROUP BY 1
"""


def bucket_line_counts(spark: SparkSession, data_dir: str, buckets: int = BUCKETS) -> DataFrame:
    """Lines and distinct symbols per bucket, to show how skewed the filing is.

    Counted per ``(bucket, symbol)`` first, so the distinct count needs no
    second shuffle of the raw lines.
    """
    rows = bucketed_prices(price_lines(spark, data_dir), buckets).good
    per_symbol = rows.groupBy("bucket", "symbol").agg(F.count(F.lit(1)).alias("n"))
    return per_symbol.groupBy("bucket").agg(
        F.sum("n").cast("bigint").alias("lines"), F.count(F.lit(1)).alias("symbols")
    )


# --- line-level filters -------------------------------------------------------

def split_short_prices(prices: DataFrame, required: int = 9) -> Split:
    """Price lines with at least ``required`` fields, and the shorter ones (empty included)."""
    n = F.size(split_fields("line", ","))
    cols = ["file", "line_no", "line"]
    return Split(prices.where(n >= required).select(*cols), prices.where(n < required).select(*cols))


PRICE_REJECTS_SQL = """
SELECT file, line_no, line FROM price_lines WHERE len(string_split(line, ',')) < 9
"""


def price_rejects(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Price lines too short to hold symbol, date and adjusted close.

    One pass stores them under ``out/kind=bad``, the remaining lines under
    ``out/kind=good``, and the number of bad lines in ``out-rejects``.
    """
    out = out or new_run_dir(spark, "price_rejects")
    return write_split(price_lines(spark, data_dir), F.size(split_fields("line", ",")) < 9, out).bad


PRICE_LINES_WITHOUT_HEADERS_SQL = """
SELECT file, line_no, line FROM price_lines
WHERE coalesce(string_split(line, ',')[2] <> 'stock_symbol', true)
"""


def price_lines_without_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price lines minus header lines, found by field equality wherever they occur."""
    f = _with_fields(price_lines(spark, data_dir))
    return f.where(_not_header()).select("file", "line_no", "line")


# --- quantiles ----------------------------------------------------------------

def high_quantiles(prices: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 95th percentile of the daily high per symbol.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across tasks, so a symbol with many lines costs sketch-sized memory; rank
    error is at most n / ``accuracy``.
    """
    rows = full_price_rows(prices).select("symbol", decimal_number(_f(4)).alias("high"))
    rows = rows.where(F.col("high").isNotNull() & ~F.isnan("high")
                      & (F.abs("high") < F.lit(float("inf"))))
    q = F.percentile_approx("high", [0.5, 0.95], accuracy)
    return rows.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "symbol", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95")
    )


def approx_price_high_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50 and p95 of daily highs per symbol over valid price lines."""
    return high_quantiles(price_lines(spark, data_dir))
