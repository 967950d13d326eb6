"""Token streams, word counts and the term-to-URL inverted index."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linecraft.functions.text import tokens


def explode_tokens(df: DataFrame, text: str, keep: Sequence[str] = (), alias: str = "token") -> DataFrame:
    """One row per token occurrence of ``text``, case and punctuation kept."""
    return df.select(*keep, F.explode(tokens(text)).alias(alias))


def word_count(df: DataFrame, text: str, keys: Sequence[str] = (), word: str = "word") -> DataFrame:
    """Occurrences of each distinct token (binary comparison), optionally per key.

    Map-side partial counts mean a very common word costs one row per task in
    the shuffle. Counts sum to the number of tokens.
    """
    return (
        explode_tokens(df, text, keep=keys, alias=word)
        .groupBy(*keys, word)
        .agg(F.count(F.lit(1)).alias("count"))
    )


def explode_postings(df: DataFrame, text: str = "line") -> DataFrame:
    """Listing lines to ``(term, url)`` pairs: the first token is the URL.

    Every later token gives one pair; repeated terms and lines repeat pairs.
    Empty and URL-only lines give nothing.
    """
    toks = df.select(tokens(text).alias("toks"))
    return toks.select(
        F.get("toks", 0).alias("url"),
        F.explode(F.slice("toks", 2, F.greatest(F.size("toks") - 1, F.lit(0)))).alias("term"),
    ).select("term", "url")


def posting_counts(postings: DataFrame) -> DataFrame:
    """``(term, url, n)``: how often each URL lists each term.

    This pre-aggregation collapses repeated postings before anything is
    grouped by term alone, so a very common term is spread over all its URLs
    in the shuffle.
    """
    return postings.groupBy("term", "url").agg(F.count(F.lit(1)).alias("n"))


def index_from_counts(counts: DataFrame) -> DataFrame:
    """``(term, urls)`` from posting counts: each URL repeated per occurrence, sorted.

    Only one entry per distinct (term, URL) travels to the term's reducer;
    the repeats are expanded after sorting.
    """
    grouped = counts.groupBy("term").agg(
        F.sort_array(F.collect_list(F.struct("url", "n"))).alias("entries")
    )
    return grouped.select(
        "term",
        F.flatten(F.transform("entries", lambda e: F.array_repeat(e["url"], e["n"].cast("int")))).alias("urls"),
    )


def inverted_index(postings: DataFrame) -> DataFrame:
    """Term-to-URL index: every URL once per occurrence of the term, sorted ascending.

    One row per term, so the list of a term lives in one row; use the long
    ``(term, url)`` postings themselves when a term can carry more URLs than
    fit one row.
    """
    return index_from_counts(posting_counts(postings))


def term_frequencies(postings: DataFrame) -> DataFrame:
    """Per term: number of postings and number of distinct URLs carrying it."""
    return (
        posting_counts(postings)
        .groupBy("term")
        .agg(F.sum("n").cast("bigint").alias("postings"), F.count(F.lit(1)).alias("urls"))
    )
