"""Product-listing jobs: the term-to-URL inverted index and its statistics.

Each listing line is a URL followed by zero or more search terms, separated
by runs of blanks and tabs. Terms keep their case; vertical tabs and
non-ASCII letters belong to terms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.operators.similarity import related_items
from linecraft.operators.text import explode_postings, inverted_index, term_frequencies
from linecraft.sources.delimited import extract_columns
from linecraft.sources.lines import read_line_table
from linecraft.sources.sinks import write_lines
from linecraft.sources.workspace import materialize, new_run_dir

_POSTINGS_SQL = """
WITH t AS (SELECT list_filter(regexp_split_to_array(line, '[ \\t\\n\\r\\f]+'), lambda x: x <> '') AS t
           FROM listing_lines)
SELECT unnest(t[2:]) AS term, t[1] AS url FROM t WHERE len(t) >= 2
"""


def listing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``listing_lines`` line table stored under ``data_dir``."""
    return read_line_table(spark, f"{data_dir}/listing_lines.parquet")


LISTING_POSTINGS_SQL = _POSTINGS_SQL


def listing_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long form of the index: one ``(term, url)`` row per term occurrence."""
    return explode_postings(listing_lines(spark, data_dir))


PRODUCT_SEARCH_INDEX_SQL = f"""
SELECT term, list_sort(list(url)) AS urls FROM ({_POSTINGS_SQL}) GROUP BY term
"""


def product_search_index(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Build the inverted index and write it as ``term<TAB>urls`` lines."""
    out = out or new_run_dir(spark, "product_search_index")
    index = materialize(inverted_index(explode_postings(listing_lines(spark, data_dir))), f"{out}/_result")
    write_lines(index, ["term", F.array_join("urls", " ")], f"{out}/lines", "\t")
    return index


TERM_DOCUMENT_FREQUENCY_SQL = f"""
SELECT term, count(*) AS postings, count(DISTINCT url) AS urls FROM ({_POSTINGS_SQL}) GROUP BY term
"""


def term_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per term: its number of postings and of distinct URLs."""
    return term_frequencies(explode_postings(listing_lines(spark, data_dir)))


LISTING_PATTERNS = {
    "host": ("http://([^/ \t]+)", "string"),
    "item_id": ("/item/([0-9]+)", "bigint"),
    "first_term": ("^[ \t]*[^ \t]+[ \t]+([^ \t]+)", "string"),
}

EXTRACT_LISTING_COLUMNS_SQL = """
SELECT file, line_no, regexp_extract(line, 'http://([^/ \t]+)', 1) AS host,
       TRY_CAST(nullif(regexp_extract(line, '/item/([0-9]+)', 1), '') AS BIGINT) AS item_id,
       regexp_extract(line, '^[ \t]*[^ \t]+[ \t]+([^ \t]+)', 1) AS first_term
FROM listing_lines
"""


def extract_listing_columns(spark: SparkSession, data_dir: str, patterns=LISTING_PATTERNS) -> DataFrame:
    """Shop host, item number and first search term of every listing line, captured by pattern."""
    return extract_columns(listing_lines(spark, data_dir), patterns)


RELATED_SEARCH_TERMS_SQL = f"""
WITH p AS (SELECT DISTINCT term, url FROM ({_POSTINGS_SQL})),
n AS (SELECT term, count(*) AS n FROM p GROUP BY term),
s AS (SELECT a.term, b.term AS related, count(*) AS urls FROM p a JOIN p b ON a.url = b.url AND a.term <> b.term GROUP BY ALL),
r AS (SELECT s.*, urls / (a.n + b.n - urls) AS similarity FROM s JOIN n a ON s.term = a.term JOIN n b ON s.related = b.term)
SELECT term, CAST(row_number() OVER (PARTITION BY term ORDER BY similarity DESC, urls DESC, related) AS INTEGER) AS place,
       related, urls, similarity FROM r QUALIFY place <= 10
"""


def related_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every search term the ten that share the largest part of their listings with it."""
    related = related_items(explode_postings(listing_lines(spark, data_dir)), "term", "url")
    return related.select("term", F.col("rank").alias("place"), "related", F.col("shared").alias("urls"), "similarity")
