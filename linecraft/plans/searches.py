"""Product searches over the listings: the best matches of each search, and corrections of misspelt terms.

Listing lines are described in ``linecraft.plans.listings``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecraft.functions.text import tokens
from linecraft.llm.common import thin_out
from linecraft.operators.text import explode_postings, term_frequencies
from linecraft.plans.listings import LISTING_POSTINGS_SQL, listing_lines

# --- search results ------------------------------------------------------------

PRODUCT_SEARCH_RESULTS_SQL = f"""
WITH p AS (SELECT DISTINCT term, url FROM ({LISTING_POSTINGS_SQL})),
n AS (SELECT url, count(*) AS terms FROM p GROUP BY url),
t AS (SELECT list_filter(regexp_split_to_array(line, '[ \\t\\n\\r\\f]+'), lambda x: x <> '') AS t FROM listing_lines),
s AS (SELECT DISTINCT list_sort(list_distinct(t[2:3])) AS search FROM t WHERE len(t) >= 3),
m AS (SELECT search, url FROM (SELECT search, unnest(search) AS term FROM s) JOIN p USING (term)
      GROUP BY ALL HAVING count(*) = len(search))
SELECT array_to_string(search, ' ') AS search,
       CAST(row_number() OVER (PARTITION BY search ORDER BY terms, url) AS INTEGER) AS place, url, terms
FROM m JOIN n USING (url) QUALIFY place <= 10
"""


def search_results(postings: DataFrame, searches: DataFrame, most: int = 10) -> DataFrame:
    """(search, place, url, terms): for each search the ``most`` URLs that have all its terms and the fewest others.

    ``postings`` holds (term, url), ``searches`` holds ``terms``, an array of any length. Repeated postings count once.
    Equal sets of terms are one search; a search without terms finds nothing. Ties go to the smaller URL.

    Searches and URLs meet under two terms at once: each URL offers every two of its terms, and those
    that no search asks for are left out before anything moves. Two common terms that are seldom together thus
    cost no more than the URLs that have both. A search of more terms is looked up by its two rarest.
    """
    asked = searches.select(F.array_sort(F.array_distinct(F.array_compact("terms"))).alias("terms")).where(F.size("terms") > 0).distinct()
    held = (postings.where("url is not null").groupBy("url").agg(F.array_sort(F.collect_set("term")).alias("has"))
            .withColumn("n", F.size("has").cast("long")))
    # A term also forms a pair with itself, for searches of one term.
    pairs = (held.select("url", "n", "has", F.posexplode("has").alias("at", "a"))
             .select("url", "n", "a", F.explode(F.slice("has", F.col("at") + 1, F.size("has"))).alias("b"))
             .select("a", "b", "n", "url"))

    def offered(wanted: DataFrame) -> DataFrame:
        pair = F.xxhash64("a", "b")
        return thin_out(pairs.withColumn("pair", pair), wanted.select(pair.alias("pair")), "pair").select("a", "b", "n", "url")

    def best(rows: DataFrame, *by: str) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*by).orderBy("n", "url"))
        return rows.withColumn("place", place).where(F.col("place") <= most)

    short = asked.where(F.size("terms") <= 2).select("terms", F.array_min("terms").alias("a"), F.array_max("terms").alias("b"))
    found = best(offered(short), "a", "b").join(short, ["a", "b"])

    spread = held.select(F.explode("has").alias("term")).groupBy("term").agg(F.count("*").alias("urls"))
    long = (asked.where(F.size("terms") > 2).select("terms", F.explode("terms").alias("term")).join(spread, "term")
            .groupBy("terms").agg(F.array_sort(F.collect_list(F.struct("urls", "term"))).alias("known"))
            .where(F.size("known") == F.size("terms")).withColumn("rare", F.slice("known.term", 1, 2))
            .select("terms", F.array_min("rare").alias("a"), F.array_max("rare").alias("b")))
    whole = (offered(long).join(long, ["a", "b"]).select("terms", "n", "url").join(held.select("url", "has"), "url")
             .where(F.size(F.array_except("terms", "has")) == 0))
    columns = [F.array_join("terms", " ").alias("search"), "place", "url", F.col("n").alias("terms")]
    return found.select(*columns).unionByName(best(whole, "terms").select(*columns))


def product_search_results(spark: SparkSession, data_dir: str, searches: DataFrame | None = None) -> DataFrame:
    """The ten closest listings for each search; by default the first two terms of every listing line are a search."""
    lines = listing_lines(spark, data_dir)
    if searches is None:
        searches = lines.select(tokens("line").alias("t")).where(F.size("t") >= 3).select(F.slice("t", 2, 2).alias("terms"))
    return search_results(explode_postings(lines), searches)


# --- corrections ---------------------------------------------------------------

SEARCH_TERM_CORRECTIONS_SQL = f"""
WITH n AS (SELECT term, count(DISTINCT url) AS n FROM ({LISTING_POSTINGS_SQL}) GROUP BY term),
i AS (SELECT term, n, unnest(range(1, length(term) + 1)) AS i FROM n),
d AS (SELECT term, n, i, substring(term, 1, i - 1) || substring(term, i + 1) AS rest FROM i),
p AS (SELECT a.term, a.n, b.term AS other, b.n AS m FROM d a JOIN d b ON a.i = b.i AND a.rest = b.rest AND a.term <> b.term
      UNION SELECT d.term, d.n, n.term, n.n FROM d JOIN n ON d.rest = n.term
      UNION SELECT n.term, n.n, d.term, d.n FROM d JOIN n ON d.rest = n.term)
SELECT term, other AS correction, n AS term_urls, m AS correction_urls FROM p WHERE m >= 10 * n
QUALIFY row_number() OVER (PARTITION BY term ORDER BY m DESC, other) = 1
"""


def likely_corrections(frequencies: DataFrame, times: int = 10) -> DataFrame:
    """(term, correction, term_urls, correction_urls) from (term, urls), one row for each term.

    A correction differs in one inserted, removed or replaced character and is at least ``times`` as frequent; the
    most frequent one counts, then the smaller.

    Terms meet under what is left of them without one character. Terms that differ only in the character at
    one place all have the same best correction, the most frequent of them, so no pairs are formed.
    """
    at = F.sequence(F.lit(1), F.length("term"))
    without = lambda i: F.md5(F.concat(F.substring("term", F.lit(1), i - 1), F.substring("term", i + 1, F.length("term"))).cast("binary"))
    group = lambda place, rest, whole: F.struct(place.alias("place"), rest.alias("rest"), F.lit(whole).alias("whole"))
    groups = F.concat(F.transform(at, lambda i: group(i, without(i), False)),
                      F.transform(at, lambda i: group(F.lit(0), without(i), False)),
                      F.array(group(F.lit(0), F.md5(F.col("term").cast("binary")), True)))
    rows = (frequencies.where(F.length("term") > 0)
            .select("term", "urls", F.explode(groups).alias("g")).select("term", "urls", "g.*"))
    here, both = Window.partitionBy("place", "rest"), F.struct((-F.col("urls")).alias("rank"), "term")
    best = lambda whole: F.min(F.when(F.col("whole") == whole, both)).over(here)
    # Place 0 joins a whole term with those that are one character longer.
    longer = (F.col("place") == 0) & ~F.col("whole")
    offers = rows.select("term", "urls", longer.alias("longer"), best(True).alias("shorter"), best(False).alias("other"))
    offers = offers.select("term", "urls", F.when(F.col("longer"), F.col("shorter")).otherwise(F.col("other")).alias("best"))
    return (offers.where(-F.col("best.rank") >= times * F.col("urls")).groupBy("term", "urls").agg(F.min("best").alias("best"))
            .select("term", F.col("best.term").alias("correction"), F.col("urls").alias("term_urls"), (-F.col("best.rank")).alias("correction_urls")))


def search_term_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """A far more common term for every search term that is probably misspelt."""
    return likely_corrections(term_frequencies(explode_postings(listing_lines(spark, data_dir))))
