"""Benchmark decontamination by spaced seeds: hashes that skip fixed token positions survive substituted words."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.llm.common import read_corpus_table, thin_out
from linecraft.sources.workspace import materialize, new_run_dir

#: Token positions that count; a substitution anywhere else in the span doesn't hide a match.
MASKS = ((0, 1, 3, 6, 7), (0, 2, 3, 4, 7))
SPAN = 1 + max(map(max, MASKS))
#: Words of the shortest items searched; fewer words are everyday phrases. Items too short for a mask are found as a whole.
SHORTEST_ITEM = 4
#: Words compared around a hit, and the share of them that must be equal.
WINDOW = 16
LEAST_EQUAL = 0.8
#: Test seeds up to this number (24 bytes each) are broadcast; more of them are joined by a shuffle.
BROADCAST_SEEDS = 2_000_000


def _words(text: str | Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def _masks(benchmark: DataFrame) -> dict[int, tuple[int, ...]]:
    """The masks by number, and under -n one of n words for each length n of items that are too short for the others."""
    words = F.size(_words("text"))
    short = benchmark.where(words.between(SHORTEST_ITEM, SPAN - 1)).select(words.alias("n")).distinct().collect()
    return dict(enumerate(MASKS)) | {-r.n: tuple(range(r.n)) for r in short}


def _seeded(rows: DataFrame, name: str, masks: dict[int, tuple[int, ...]]) -> DataFrame:
    """(``name``_id, ``name``_words, ``name``_at, seed, mask): a row for each word that begins a span, and for each mask.

    Words are hashed once. Only hashes go through the explode, never the texts, so
    long documents cost no more by the word than short ones.
    """
    hashed = rows.where("text is not null").select(f"{name}_id", F.transform(_words("text"), lambda w: F.xxhash64(w)).alias("w"))

    def masked(mask: tuple[int, ...]) -> Column:
        at = lambda k: F.slice("w", k + 1, F.greatest(F.size("w") - max(mask), F.lit(0)))
        return functools.reduce(lambda seeds, k: F.zip_with(seeds, at(k), lambda a, b: F.xxhash64(a, b)), mask[1:], at(mask[0]))

    parts = [hashed.select(f"{name}_id", F.size("w").alias(f"{name}_words"), F.posexplode(masked(mask)).alias(f"{name}_at", "seed"))
             .withColumn("mask", F.lit(number)) for number, mask in masks.items()]
    return functools.reduce(DataFrame.unionByName, parts)


def find_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, equal_share, position): documents that hold a passage of a benchmark item.

    Words are lower-cased runs of letters and digits. A seed that a document and an
    item share aligns the two; the pair counts if in any window of up to ``WINDOW`` words
    that holds the seed at least ``LEAST_EQUAL`` are equal, place by place. ``position`` is the
    word where the best such window begins. Items of fewer than eight words are found
    where all their words stand in a row; those of fewer than ``SHORTEST_ITEM`` words are
    not searched. Null and empty texts match nothing.
    """
    spark = documents.sparkSession
    masks = _masks(benchmark)
    seeds = _seeded(benchmark, "item", masks).where("mask >= 0 or item_words = -mask")
    if seeds.count() <= BROADCAST_SEEDS:
        seeds = F.broadcast(seeds)
    hits = materialize(_seeded(documents, "doc", masks).join(seeds, ["mask", "seed"]).groupBy("doc_id", "item_id")
                       .agg(F.collect_set(F.struct("doc_at", "item_at")).alias("hits")), new_run_dir(spark, "leaks"))
    pairs = (hits.join(thin_out(documents.select("doc_id", F.col("text").alias("doc")), hits, "doc_id"), "doc_id")
             .join(benchmark.select("item_id", F.col("text").alias("item")), "item_id")
             .select("doc_id", "item_id", "hits", _words("doc").alias("doc"), _words("item").alias("item")))
    around = (pairs.select("doc_id", "item_id", "doc", "item", F.explode("hits").alias("hit"))
              .withColumn("before", F.least(F.lit(WINDOW - SPAN), "hit.doc_at", "hit.item_at"))
              .withColumn("size", F.col("before") + F.least(F.lit(WINDOW), F.size("doc") - F.col("hit.doc_at"),
                                                            F.size("item") - F.col("hit.item_at"))))
    begin = lambda side: F.col(f"hit.{side}_at") - F.col("before")
    same = F.zip_with(F.slice("doc", begin("doc") + 1, F.col("size")), F.slice("item", begin("item") + 1, F.col("size")),
                      lambda a, b: a == b)
    # Where text or item end early, no window is shorter than the one with the seed in its middle.
    middle = F.greatest(F.col("before") - (WINDOW - SPAN) // 2, F.lit(0))
    last = F.least("before", F.greatest(middle, F.col("size") - WINDOW))
    share = lambda at: (F.size(F.filter(F.slice("same", at + 1, WINDOW), lambda x: x))
                        / F.least(F.lit(WINDOW), F.col("size") - at))
    best = F.array_max(F.transform(F.sequence(F.lit(0), last), lambda at: F.struct(share(at).alias("share"), (-at).alias("back"))))
    return (around.select("doc_id", "item_id", "before", "size", begin("doc").alias("begin"), same.alias("same"))
            .select("doc_id", "item_id", "begin", best.alias("best"))
            .select("doc_id", "item_id", F.col("best.share").alias("equal_share"), (F.col("begin") - F.col("best.back")).alias("position"))
            .where(F.col("equal_share") >= LEAST_EQUAL).groupBy("doc_id", "item_id")
            .agg(F.max("equal_share").alias("equal_share"),
                 F.min_by("position", F.struct(-F.col("equal_share"), "position")).alias("position")))


def leaked_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item, with the item."""
    return find_leaks(read_corpus_table(spark, data_dir, "documents"), read_corpus_table(spark, data_dir, "benchmark"))
