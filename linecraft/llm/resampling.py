"""Importance resampling of documents towards a target distribution of texts.

A document's weight says how much likelier its n-grams are in the target texts than
in the corpus; random noise drawn from its id turns the highest scores into a sample.
The scores are ranked by a distributed radix sort: each pass counts one digit, works out from the
counts where every row goes, and moves the rows there without changing the order of equal digits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain
from math import floor, log
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecraft.llm.common import read_corpus_table
from linecraft.sources.workspace import materialize, new_run_dir

BUCKETS = 10_000
#: Longest run of words that is a feature.
WORDS = 3
LEAST_WORDS = 20
#: Bits of one digit of the sort, and rows that one of its tasks orders in memory at most.
DIGIT_BITS = 12
BLOCK_ROWS = 1_000_000
#: Bytes of text that are cut into words at a time.
_AT_ONCE = 1 << 20

#: Letters, digits and all bytes of other scripts stay; A-Z becomes lower case and the rest separates words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def _words(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in lists of bounded size."""
    at = 0
    while at < len(text):
        to = at + _AT_ONCE
        held = text[at:to].translate(_WORD_BYTES)
        while to < len(text) and held[-1] != 32:  # go on to the end of the last word
            more = text[to:to + 256].translate(_WORD_BYTES)
            end = more.find(32) + 1 or len(more)
            held, to = held + more[:end], to + end
        yield held.split()
        at = to


def feature_buckets(text: bytes | None) -> Iterator[tuple[int, np.ndarray]]:
    """(words, buckets of the features that end in them) for each part of a text.

    Features are all runs of one to three words, joined by a blank. A checksum goes on from that of
    the shorter run, so that no run is ever put together.
    """
    last: list[list[int]] = [[] for _ in range(WORDS - 1)]  # checksums of the runs that the part before ended with
    for words in _words(text or b""):
        joined = [b" " + w for w in words]
        runs = [list(map(crc32, words))]
        for before in range(WORDS - 1):
            begun = last[before] + runs[-1]
            last[before] = begun[-1:]
            runs.append(list(map(crc32, joined[len(joined) - len(begun) + 1:], begun)))
        yield len(words), np.fromiter(chain.from_iterable(runs), np.int64) % BUCKETS


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches):
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                for _, buckets in feature_buckets(text):
                    total += np.bincount(buckets, minlength=BUCKETS)
        yield pd.DataFrame({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    found = (texts.select(F.col("text").cast("binary").alias("text")).mapInPandas(count, "bucket int, n long")
             .groupBy("bucket").agg(F.sum("n").alias("n")).toPandas())
    out = np.zeros(BUCKETS, dtype=np.int64)
    out[found["bucket"]] = found["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much likelier each bucket is in the target, rounded down; counts start from one."""
    s, t = float(corpus.sum()) + BUCKETS, float(target.sum()) + BUCKETS
    return np.array([floor(1000 * log((b + 1) * s / ((a + 1) * t))) for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def weighed(documents: DataFrame, gains: np.ndarray) -> DataFrame:
    """(doc_id, n_words, n_features, weight): the sum of the gains over each document's features."""
    shared = documents.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches):
        gains = shared.value
        for batch in batches:
            rows = []
            for text in batch["text"]:
                words = features = weight = 0
                for n, buckets in feature_buckets(text):
                    words, features, weight = words + n, features + len(buckets), weight + int(gains[buckets].sum())
                rows.append((words, features, weight))
            yield pd.DataFrame(rows, columns=["n_words", "n_features", "weight"]).assign(
                doc_id=batch["doc_id"].astype("Int64"))[["doc_id", "n_words", "n_features", "weight"]]

    return (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
            .mapInPandas(weigh, "doc_id long, n_words long, n_features long, weight long"))


def _numbering(columns: list[str], key: str, least: int, shift: int, settled: bool):
    """The counting part of a pass: a block's rows in order, numbered within their digit of ``key``."""
    least = np.array(least, dtype=np.int64).view(np.uint64)

    def numbered(block: pd.DataFrame) -> pd.DataFrame:
        if settled:  # every row knows its place
            order = np.empty(len(block), dtype=np.int64)
            order[block["place"].to_numpy() - block["place"].min()] = np.arange(len(block))
            block = block.iloc[order]
        digits = (block[key].to_numpy().view(np.uint64) - least) >> np.uint64(shift)
        digits = (digits & np.uint64((1 << DIGIT_BITS) - 1)).astype(np.uint16)
        counts = np.bincount(digits)
        by_digit = np.argsort(digits, kind="stable")
        within = np.empty(len(block), dtype=np.int64)
        within[by_digit] = np.arange(len(block)) - np.repeat(np.cumsum(counts) - counts, counts)
        return block[[*columns, "block"]].assign(digit=digits.astype(np.int64), within=within)

    return numbered


def radix_ranked(rows: DataFrame, keys: list[str], folder: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``rows`` with their 0-based ``place`` in ascending order of ``keys``, the first of which decides.

    The keys are columns of type bigint without nulls. From the last digit of the last key to the first of the
    first, each pass numbers the rows of every block within their digit, and the counts of all
    blocks say where each number goes. Rows with equal keys get neighbouring places. ``rows`` should be stored; every pass is
    stored below ``folder``.
    """
    spark = rows.sparkSession
    ends = rows.agg(F.count("*").alias("n"), *[f(k).alias(f"{f.__name__}_{k}") for k in keys for f in (F.min, F.max)]).first()
    if not ends["n"]:
        return rows.withColumn("place", F.lit(0).cast("long"))
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-ends["n"] // block_rows))
    size = -(-ends["n"] // blocks)
    columns = rows.columns
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    # At first the order within a block doesn't matter, only that it is settled.
    placed = rows.withColumn("block", F.pmod(F.xxhash64(*columns), F.lit(blocks)).cast("long")).withColumn("place", F.lit(0).cast("long"))
    digits = [(k, s) for k in reversed(keys) for s in range(0, (ends[f"max_{k}"] - ends[f"min_{k}"]).bit_length(), DIGIT_BITS)]
    for number, (key, shift) in enumerate(digits or [(keys[0], 0)]):
        numbered = _numbering(columns, key, ends[f"min_{key}"], shift, settled=number > 0)
        held = materialize(placed.groupBy("block").applyInPandas(numbered, f"{kinds}, block long, digit long, within long"),
                           f"{folder}/pass-{number}")
        counts = held.groupBy("digit", "block").agg(F.count("*").alias("n"))
        # One row for each of the few digits: small enough for one task.
        smaller = counts.groupBy("digit").agg(F.sum("n").alias("all")).select(
            "digit", (F.sum("all").over(Window.orderBy("digit")) - F.col("all")).alias("smaller"))
        offsets = counts.join(F.broadcast(smaller), "digit").select(
            "digit", "block", (F.col("smaller") + F.sum("n").over(Window.partitionBy("digit").orderBy("block")) - F.col("n")).alias("offset"))
        placed = (held.join(offsets, ["digit", "block"]).withColumn("place", F.col("offset") + F.col("within"))
                  .select(*columns, F.expr(f"place div {size}").alias("block"), "place"))
    return placed.select(*columns, "place")


def resample(documents: DataFrame, target: DataFrame, percent: int = 5, least_words: int = LEAST_WORDS, seed: int = 42,
             block_rows: int = BLOCK_ROWS) -> DataFrame:
    """(doc_id, n_features, weight, score, rank) of every document; those drawn have a rank from 1.

    Of the documents with at least ``least_words`` words, ``percent`` percent with the highest scores are drawn,
    ties to the smaller doc_id. A score is the weight plus noise that depends on ``seed`` and doc_id
    alone, so a run can be repeated. Null and empty texts have no features and weigh nothing. Repeated rows are
    documents of their own; rows without a doc_id have no score and are never drawn.
    """
    folder = new_run_dir(documents.sparkSession, "resampling")
    gains = bucket_gains(bucket_counts(documents), bucket_counts(target))
    chance = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("long") + 0.5) / 2.0**32
    scored = materialize(weighed(documents, gains).withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))),
                         f"{folder}/scored")
    able = (F.col("n_words") >= least_words) & F.col("doc_id").isNotNull()
    fields = ["doc_id", "n_features", "weight", "score"]
    entered = scored.where(able).select(*fields, (-F.col("score")).alias("fall"))
    drawn = entered.count() * percent // 100
    ranked = radix_ranked(entered, ["fall", "doc_id"], folder, block_rows)
    rank = F.when(F.col("place") < drawn, F.col("place") + 1).alias("rank")
    return ranked.select(*fields, rank).unionByName(
        scored.where(~able).select(*fields, F.lit(None).cast("long").alias("rank")))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw the twentieth of all documents that is most like the benchmark texts."""
    return resample(read_corpus_table(spark, data_dir, "documents"), read_corpus_table(spark, data_dir, "benchmark"))
