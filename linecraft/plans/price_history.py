"""Jobs over the history of each stock: monthly bars, dividend yields, deepest falls, returns and correlations.

Price and dividend lines are described in ``linecraft.plans.prices``. Dates count
if they are calendar dates written yyyy-MM-dd, numbers if they are plain decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecraft.functions.fields import calendar_date, field, plain_decimal, split_fields
from linecraft.operators.correlation import closest_series
from linecraft.plans.common import Split, parsed_once, write_rejects
from linecraft.plans.prices import HEADER_SYMBOL, dividend_lines, price_lines
from linecraft.sources.lines import read_text_lines
from linecraft.sources.workspace import materialize, new_run_dir

_DATE_SQL = "CASE WHEN regexp_full_match({x}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({x} AS DATE) END"
_DECIMAL_SQL = "CASE WHEN regexp_full_match({x}, '[0-9]+(\\.[0-9]+)?') THEN CAST({x} AS DOUBLE) END"


def _with_fields(lines: DataFrame) -> DataFrame:
    return parsed_once(lines, split_fields("line", ","), "f")


def _f(i: int) -> Column:
    return field("f", i)


# --- monthly bars --------------------------------------------------------------

MONTHLY_PRICE_BARS_SQL = f"""
WITH f AS (SELECT line, string_split(line, ',') AS f FROM price_lines),
d AS (SELECT f[2] AS symbol, {_DATE_SQL.format(x='f[3]')} AS date, max(line) AS line FROM f
      WHERE len(f) >= 9 AND f[2] <> 'stock_symbol' AND date IS NOT NULL
        AND len(list_filter(f[4:7], lambda x: NOT regexp_full_match(x, '-?[0-9]+(\\.[0-9]+)?'))) = 0
        AND regexp_full_match(f[8], '[0-9]+') AND TRY_CAST(f[8] AS BIGINT) IS NOT NULL GROUP BY ALL),
v AS (SELECT symbol, date, string_split(line, ',') AS f FROM d)
SELECT symbol, CAST(date_trunc('month', date) AS DATE) AS month, arg_min(f[4]::DOUBLE, date) AS open, max(f[5]::DOUBLE) AS high,
       min(f[6]::DOUBLE) AS low, arg_max(f[7]::DOUBLE, date) AS close, CAST(sum(f[8]::BIGINT) AS BIGINT) AS volume
FROM v GROUP BY ALL
"""


def monthly_bars(prices: DataFrame) -> Split:
    """(symbol, month, open, high, low, close, volume), and the lines that are neither headers nor whole.

    Of several good lines for a symbol and date only the greatest counts. One value per symbol and date
    leaves each task, and no window holds a symbol's history.
    """
    numbers = [plain_decimal(_f(i), signed=True) for i in range(3, 7)]
    volume = F.when(_f(7).rlike(r"^[0-9]+\z"), _f(7).try_cast("bigint"))
    rows = _with_fields(prices).where(~F.coalesce(_f(1) == HEADER_SYMBOL, F.lit(False))).select(
        "file", "line_no", "line", _f(1).alias("symbol"), calendar_date(_f(2)).alias("date"),
        F.struct(*[n.alias(name) for n, name in zip(numbers, ("open", "high", "low", "close"))], volume.alias("volume")).alias("bar"),
        F.size("f").alias("fields"))
    whole = F.col("date").isNotNull() & (F.col("fields") >= 9)
    for name in ("open", "high", "low", "close", "volume"):
        whole &= F.col(f"bar.{name}").isNotNull()
    days = rows.where(whole).groupBy("symbol", "date").agg(F.max_by("bar", "line").alias("bar"))
    bars = days.groupBy("symbol", F.trunc("date", "month").alias("month")).agg(
        F.min_by("bar.open", "date").alias("open"), F.max("bar.high").alias("high"), F.min("bar.low").alias("low"),
        F.max_by("bar.close", "date").alias("close"), F.sum("bar.volume").alias("volume"))
    return Split(bars, rows.where(~whole).select("file", "line_no", "line"))


def monthly_price_bars(spark: SparkSession, data_dir: str | None = None, paths: list[str] | None = None,
                       out: str | None = None) -> DataFrame:
    """Monthly bars of every stock, from the price table or from raw text files; bad lines go to ``out/rejects``."""
    lines = read_text_lines(spark, paths) if paths else price_lines(spark, data_dir)
    split = monthly_bars(lines)
    write_rejects(split.bad, f"{out or new_run_dir(spark, 'monthly_price_bars')}/rejects")
    return split.good


# --- dividend yields -----------------------------------------------------------

DIVIDEND_YIELD_BY_YEAR_SQL = f"""
WITH p AS (SELECT f[2] AS symbol, {_DATE_SQL.format(x='f[3]')} AS date, {_DECIMAL_SQL.format(x='f[7]')} AS price
           FROM (SELECT string_split(line, ',') AS f FROM price_lines)),
d AS (SELECT DISTINCT f[2] AS symbol, {_DATE_SQL.format(x='f[3]')} AS date, {_DECIMAL_SQL.format(x='f[4]')} AS amount
      FROM (SELECT string_split(line, ',') AS f FROM dividend_lines)),
y AS (SELECT symbol, year(date) AS year, max((date, price))[2] AS last_close FROM p
      WHERE date IS NOT NULL AND price IS NOT NULL GROUP BY ALL),
s AS (SELECT symbol, year(date) AS year, sum(amount) AS dividends FROM d WHERE date IS NOT NULL AND amount IS NOT NULL GROUP BY ALL)
SELECT symbol, CAST(year AS INTEGER) AS year, last_close, coalesce(dividends, 0) AS dividends,
       CASE WHEN last_close <> 0 THEN coalesce(dividends, 0) / last_close END AS dividend_yield
FROM y LEFT JOIN s USING (symbol, year)
"""


def dividend_yields(prices: DataFrame, dividends: DataFrame) -> DataFrame:
    """(symbol, year, last_close, dividends, dividend_yield) for every year in which a stock has a price.

    A dividend that is listed twice counts once. Both sides are summed up by year before they meet.
    """
    paid = (_with_fields(dividends).select(_f(1).alias("symbol"), calendar_date(_f(2)).alias("date"), plain_decimal(_f(3)).alias("amount"))
            .where("date is not null and amount is not null").distinct()
            .groupBy("symbol", F.year("date").alias("year")).agg(F.sum("amount").alias("dividends")))
    closes = (_with_fields(prices).select(_f(1).alias("symbol"), calendar_date(_f(2)).alias("date"), plain_decimal(_f(6)).alias("price"))
              .where("date is not null and price is not null")
              .groupBy("symbol", F.year("date").alias("year")).agg(F.max(F.struct("date", "price"))["price"].alias("last_close")))
    total = F.coalesce("dividends", F.lit(0.0))
    return closes.join(paid, ["symbol", "year"], "left").select(
        "symbol", "year", "last_close", total.alias("dividends"),
        F.when(F.col("last_close") != 0, total / F.col("last_close")).alias("dividend_yield"))


def dividend_yield_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dividends of every stock and year, set against the year's last closing price."""
    return dividend_yields(price_lines(spark, data_dir), dividend_lines(spark, data_dir))


# --- deepest falls -------------------------------------------------------------

DEEPEST_STOCK_FALLS_SQL = f"""
WITH p AS (SELECT f[2] AS symbol, {_DATE_SQL.format(x='f[3]')} AS date, max({_DECIMAL_SQL.format(x='f[9]')}) AS price
           FROM (SELECT string_split(line, ',') AS f FROM price_lines WHERE len(string_split(line, ',')) >= 9)
           GROUP BY ALL HAVING date IS NOT NULL AND price > 0),
r AS (SELECT *, max((price, date)) OVER (PARTITION BY symbol ORDER BY date) AS peak FROM p)
SELECT symbol, max(1 - price / peak[1]) AS fall,
       arg_min(peak[2], (price / peak[1] - 1, date)) AS peak_date, arg_min(date, (price / peak[1] - 1, date)) AS low_date
FROM r GROUP BY symbol
"""


def running_peaks(values: DataFrame, key: str, at: str, value: str, segment: Column) -> DataFrame:
    """Adds ``peak``, the highest ``value`` of the key up to and including each row, and ``peak_at``, the latest ``at`` that had it.

    The rows of a key are cut into segments that follow each other. The peak of each segment is found first, and a
    row looks only at the rows of its own segment and at the peaks of those before, so a long
    history is no single task's work. There is one row for each key and ``at``.
    """
    rows = values.withColumn("segment", segment).withColumn("here", F.struct(F.col(value), F.col(at)))
    before = (rows.groupBy(key, "segment").agg(F.max("here").alias("top"))
              .select(key, "segment", F.max("top").over(Window.partitionBy(key).orderBy("segment")
                                                        .rowsBetween(Window.unboundedPreceding, -1)).alias("before")))
    within = F.max("here").over(Window.partitionBy(key, "segment").orderBy(at))
    return (rows.withColumn("within", within).join(before, [key, "segment"])
            .withColumn("top", F.greatest("before", "within"))
            .select(*values.columns, F.col(f"top.{value}").alias("peak"), F.col(f"top.{at}").alias("peak_at")))


def deepest_falls(prices: DataFrame) -> DataFrame:
    """(symbol, fall, peak_date, low_date): the largest share that each stock's adjusted close lost since a peak."""
    days = (_with_fields(prices).where(F.size("f") >= 9)
            .select(_f(1).alias("symbol"), calendar_date(_f(2)).alias("date"), plain_decimal(_f(8)).alias("price"))
            .where("date is not null and price > 0").groupBy("symbol", "date").agg(F.max("price").alias("price")))
    peaks = running_peaks(days, "symbol", "date", "price", F.year("date"))
    change = F.col("price") / F.col("peak") - 1
    return peaks.groupBy("symbol").agg(F.min(F.struct(change.alias("change"), "date", "peak_at")).alias("low")).select(
        "symbol", F.abs("low.change").alias("fall"), F.col("low.peak_at").alias("peak_date"), F.col("low.date").alias("low_date"))


def deepest_stock_falls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deepest fall of each stock from an earlier peak, with both dates."""
    return deepest_falls(price_lines(spark, data_dir))


# --- reinvested dividends ------------------------------------------------------

REINVESTED_DIVIDEND_RETURNS_SQL = f"""
WITH p AS (SELECT f[2] AS symbol, {_DATE_SQL.format(x='f[3]')} AS date, max({_DECIMAL_SQL.format(x='f[7]')}) AS price
           FROM (SELECT string_split(line, ',') AS f FROM price_lines) GROUP BY ALL HAVING date IS NOT NULL AND price > 0),
d AS (SELECT DISTINCT f[2] AS symbol, {_DATE_SQL.format(x='f[3]')} AS date, {_DECIMAL_SQL.format(x='f[4]')} AS amount
      FROM (SELECT string_split(line, ',') AS f FROM dividend_lines)),
w AS (SELECT *, lag(date) OVER (PARTITION BY symbol ORDER BY date) AS before FROM p),
g AS (SELECT w.symbol, w.date, w.price, 1 + coalesce(sum(amount), 0) / w.price AS growth FROM w
      LEFT JOIN d ON d.symbol = w.symbol AND d.date > w.before AND d.date <= w.date GROUP BY w.symbol, w.date, w.price)
SELECT symbol, min(date) AS first_date, max(date) AS last_date, arg_max(price, date) / arg_min(price, date) AS price_growth,
       arg_max(price, date) / arg_min(price, date) * product(growth) AS total_growth FROM g GROUP BY symbol
"""


def investment_growth(prices: DataFrame, dividends: DataFrame) -> DataFrame:
    """(symbol, first_date, last_date, price_growth, total_growth) of one share bought at a stock's first close.

    A dividend buys more of the stock at the next close, that of its own date included; those up to the first
    close or after the last one buy nothing. Prices and dividends are brought to one row for each symbol
    and date first, so the window over a stock holds no more rows than it has days.
    """
    read = lambda lines, i: _with_fields(lines).select(_f(1).alias("symbol"), calendar_date(_f(2)).alias("date"), plain_decimal(_f(i)).alias("x"))
    closes = read(prices, 6).where("date is not null and x > 0").select("symbol", "date", F.col("x").alias("price"), F.lit(0.0).alias("paid"))
    paid = (read(dividends, 3).where("date is not null and x is not null").distinct()
            .select("symbol", "date", F.lit(None).cast("double").alias("price"), F.col("x").alias("paid")))
    days = closes.unionByName(paid).groupBy("symbol", "date").agg(F.max("price").alias("price"), F.sum("paid").alias("paid"))
    latest_first = Window.partitionBy("symbol").orderBy(F.desc("date")).rowsBetween(Window.unboundedPreceding, 0)
    bought = (days.withColumn("bought", F.min(F.when(F.col("price").isNotNull(), F.col("date"))).over(latest_first))
              .where("bought is not null").groupBy("symbol", "bought").agg(F.max("price").alias("price"), F.sum("paid").alias("paid")))
    after_first = F.col("bought") > F.min("bought").over(Window.partitionBy("symbol"))
    steps = bought.withColumn("growth", F.when(after_first, 1 + F.col("paid") / F.col("price")).otherwise(1.0))
    return steps.groupBy("symbol").agg(
        F.min("bought").alias("first_date"), F.max("bought").alias("last_date"),
        (F.max_by("price", "bought") / F.min_by("price", "bought")).alias("price_growth"), F.product("growth").alias("growth"),
    ).select("symbol", "first_date", "last_date", "price_growth", (F.col("price_growth") * F.col("growth")).alias("total_growth"))


def reinvested_dividend_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each stock has returned between its first and last close, with and without reinvested dividends."""
    return investment_growth(price_lines(spark, data_dir), dividend_lines(spark, data_dir))


# --- correlated stocks ---------------------------------------------------------

CORRELATED_STOCKS_SQL = f"""
WITH p AS (SELECT f[2] AS symbol, {_DATE_SQL.format(x='f[3]')} AS date, max({_DECIMAL_SQL.format(x='f[9]')}) AS price
           FROM (SELECT string_split(line, ',') AS f FROM price_lines) GROUP BY ALL HAVING date IS NOT NULL AND price > 0),
r AS (SELECT symbol, date, price / lag(price) OVER (PARTITION BY symbol ORDER BY date) - 1 AS r FROM p QUALIFY r IS NOT NULL),
c AS (SELECT a.symbol, b.symbol AS other, count(*) AS days, round(corr(a.r, b.r), 6) AS correlation
      FROM r a JOIN r b ON a.date = b.date AND a.symbol <> b.symbol GROUP BY ALL
      HAVING count(*) >= 30 AND min(a.r) < max(a.r) AND min(b.r) < max(b.r))
SELECT symbol, CAST(row_number() OVER (PARTITION BY symbol ORDER BY correlation DESC, other) AS INTEGER) AS place, other, days, correlation
FROM c QUALIFY place <= 5
"""


def daily_returns(prices: DataFrame) -> DataFrame:
    """(symbol, date, change): what each stock's adjusted close gained or lost since the date before, as a share."""
    days = (_with_fields(prices).select(_f(1).alias("symbol"), calendar_date(_f(2)).alias("date"), plain_decimal(_f(8)).alias("price"))
            .where("date is not null and price > 0").groupBy("symbol", "date").agg(F.max("price").alias("price")))
    before = F.lag("price").over(Window.partitionBy("symbol").orderBy("date"))
    return days.select("symbol", "date", (F.col("price") / before - 1).alias("change")).where("change is not null")


def correlated_stocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every stock the five others whose daily returns moved most closely with its own."""
    returns = daily_returns(price_lines(spark, data_dir)).where("symbol is not null")
    stored = materialize(returns.select(F.col("symbol").alias("item"), F.unix_date("date").alias("day"), F.col("change").alias("value")),
                         new_run_dir(spark, "correlated_stocks"))
    return closest_series(stored).withColumnRenamed("item", "symbol")
