"""Jaccard self-join of documents over word n-grams, by T-occurrence search.

Two linked documents share some shingles of a short prefix of their sets, once all sets
are sorted in one global order with frequent shingles last. Documents with too few
shared prefix shingles link with nothing. Of the others, every shared shingle names a
block after the smallest document that has it, and all its documents meet there. In a block, a document's inverted lists are searched for the documents that
occur in enough of them: short lists are merged, long ones probed by binary search.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.llm.common import hash_sample, read_corpus_table, thin_out
from linecraft.operators.components import connected_components
from linecraft.llm.shingles import mixed, shingle_sets
from linecraft.sources.workspace import materialize, new_run_dir

#: Documents of the sample that tells frequent shingles, and shingles told apart at most. They only set the order.
SAMPLE_DOCUMENTS = 5_000
FREQUENT_SHINGLES = 200_000
#: Documents that one search holds; larger blocks are dealt over pairs of parts.
BLOCK_DOCUMENTS = 1_000
#: One in so many shingles of a set, and one more, has to be shared within the prefix.
COMMON_OF = 16
#: Lists from this length on are probed instead of merged.
LONG_LIST = 64


def _least_overlap(size, percent: int):
    """Shingles that a set of ``size`` must share with any set it links with."""
    return -(-size * percent // 100)


def _least_common(size):
    """Prefix shingles that two linked sets share at least; prefixes are longer by as much, less one."""
    return (size + COMMON_OF) // COMMON_OF if isinstance(size, int) else F.floor(size / COMMON_OF) + 1


def frequent_shingles(documents: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """(sorted hashes, counts) of the shingles that several documents of a bounded sample have."""
    def each(batches):
        for batch in batches:
            sets = list(shingle_sets(list(batch["text"]), words))
            yield pd.DataFrame({"shingle": np.concatenate(sets).view(np.int64)}) if sets else pd.DataFrame({"shingle": []})

    sample = hash_sample(documents.select("doc_id", "text"), "doc_id", SAMPLE_DOCUMENTS)
    found = (sample.select("text").mapInPandas(each, "shingle long").groupBy("shingle").agg(F.count("*").alias("n"))
             .where("n >= 3").orderBy(F.desc("n"), "shingle").limit(FREQUENT_SHINGLES).toPandas())
    hashes = found["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], found["n"].to_numpy(np.int64)[order]


def shingle_profiles(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """(doc_id, n_shingles, key_a, key_b, prefix): equal keys mean equal sets; the prefix has the rarest shingles."""
    frequent, counts = frequent_shingles(documents, words)
    shared = documents.sparkSession.sparkContext.broadcast((frequent, counts))

    def profile(batches):
        frequent, counts = shared.value
        for batch in batches:
            rows = []
            for hashes in shingle_sets(list(batch["text"]), words):
                n = len(hashes)
                keep = n - _least_overlap(n, percent) + _least_common(n) if n else 0
                prefix = hashes
                if len(frequent) and n:
                    at = np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)
                    often = np.where(frequent[at] == hashes, counts[at], 0)
                    prefix = hashes[np.argsort(often, kind="stable")]
                rows.append((n, int(mixed(hashes).sum(dtype=np.uint64).view(np.int64)),
                             int(np.bitwise_xor.reduce(mixed(hashes + np.uint64(1))).view(np.int64)) if n else 0,
                             prefix[:keep].view(np.int64)))
            out = pd.DataFrame(rows, columns=["n_shingles", "key_a", "key_b", "prefix"])
            yield out.assign(doc_id=batch["doc_id"].to_numpy())[["doc_id", "n_shingles", "key_a", "key_b", "prefix"]]

    return documents.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null").mapInPandas(
        profile, "doc_id long, n_shingles long, key_a long, key_b long, prefix array<long>")


def t_occurrence_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the smallest position of a set it is linked with, directly or through others.

    Sets are taken by size. A set of n shingles can only link with an earlier one that
    occurs in at least T = percent of its n inverted lists. Of the lists, up to T - 1
    long ones are left out of the merge; what the merge finds often enough is then
    looked up in them, and dropped once T is out of reach.
    """
    sizes = np.array([len(s) for s in sets])
    order = np.argsort(sizes, kind="stable")
    group = np.arange(len(sets))
    owner = np.repeat(np.arange(len(sets)), sizes[order])
    tokens = np.concatenate([sets[i] for i in order]) if len(sets) else np.zeros(0, np.uint64)
    by_token = np.argsort(tokens, kind="stable")
    ordered = tokens[by_token]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1])) if len(ordered) else np.zeros(0, int)
    lengths = np.diff(np.append(first, len(ordered)))
    members = owner[by_token]
    number = np.empty(len(tokens), dtype=np.int64)
    number[by_token] = np.repeat(np.arange(len(first)), lengths)
    begins = np.concatenate([[0], np.cumsum(sizes[order])])
    shared = np.add.reduceat(np.append(lengths[number] > 1, 0), begins[:-1]) * (sizes[order] > 0) if len(sets) else sizes
    for at in np.flatnonzero(shared >= _least_overlap(sizes[order], percent)):
        n = int(sizes[order[at]])
        if not n:
            continue
        need = _least_overlap(n, percent)
        lists = number[begins[at]:begins[at + 1]]
        lists = lists[lengths[lists] > 1]
        lists = lists[np.argsort(lengths[lists], kind="stable")]
        long = min(need - 1, int((lengths[lists] >= LONG_LIST).sum()))
        short = lists[:len(lists) - long]
        found = np.bincount(np.concatenate([members[first[i]:first[i] + lengths[i]] for i in short]), minlength=at)[:at]
        others = np.flatnonzero(found >= need - long)
        found = found[others]
        for left, i in zip(range(long, 0, -1), lists[len(lists) - long:]):
            if not len(others):
                break
            run = members[first[i]:first[i] + lengths[i]]
            found = found + (run[np.minimum(np.searchsorted(run, others), len(run) - 1)] == others)
            keep = found >= need - left + 1
            others, found = others[keep], found[keep]
        linked = others[100 * found >= percent * (n + sizes[order[others]] - found)]
        if len(linked):
            names = np.unique(group[order[np.append(linked, at)]])
            if len(names) > 1:
                group[np.isin(group, names)] = names[0]
    return group


def jaccard_groups(documents: DataFrame, words: int, percent: int, block_documents: int = BLOCK_DOCUMENTS) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    Two documents link if their sets of ``words``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100; a component is named by its smallest
    doc_id. Documents with equal sets are searched once. A document without words
    links with nothing. Rows with a null doc_id have a null component; a repeated
    doc_id is one document with several texts, whose rows share a component.
    """
    spark = documents.sparkSession
    folder = new_run_dir(spark, "jaccard")
    profiles = materialize(shingle_profiles(documents, words, percent), f"{folder}/profiles")
    keys = ["key_a", "key_b", "n_shingles"]
    worded = profiles.where("n_shingles > 0")
    distinct = worded.groupBy(*keys).agg(F.min("doc_id").alias("doc_id"), F.min_by("prefix", "doc_id").alias("prefix"))
    copies = (worded.select("doc_id", *keys).join(worded.groupBy(*keys).agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
                                                  .where("n > 1").drop("n"), keys)
              .select(F.col("first").alias("a"), F.col("doc_id").alias("b")))

    postings = distinct.select("doc_id", "n_shingles", F.explode("prefix").alias("shingle"))
    several = postings.groupBy("shingle").agg(F.min("doc_id").alias("least"), F.max("doc_id").alias("most")).where("least < most")
    shared = materialize(postings.join(several.select("shingle"), "shingle"), f"{folder}/shared")
    possible = (shared.groupBy("doc_id", "n_shingles").agg(F.count("*").alias("n"))
                .where(F.col("n") >= _least_common(F.col("n_shingles"))).select("doc_id"))
    possible = shared.join(possible, "doc_id", "left_semi")
    first = possible.groupBy("shingle").agg(F.min("doc_id").alias("block"), F.max("doc_id").alias("last")).where("block < last")
    blocks = materialize(possible.join(first.select("shingle", "block"), "shingle").select("block", "doc_id").distinct(),
                         f"{folder}/blocks")
    searched = materialize(_search_tasks(blocks, block_documents), f"{folder}/searched")

    def search(batch: pd.DataFrame) -> pd.DataFrame:
        batch = batch.drop_duplicates(["doc_id", "text"]).sort_values("doc_id", ignore_index=True)
        group = t_occurrence_groups(list(shingle_sets(list(batch["text"]), words)), percent)
        ids = batch["doc_id"].to_numpy()
        return pd.DataFrame({"a": ids[group], "b": ids})[group != np.arange(len(group))]

    texts = thin_out(documents.select(F.col("doc_id").cast("long"), "text"), searched, "doc_id").join(searched, "doc_id")
    links = texts.groupBy("task").applyInPandas(search, "a long, b long")
    components = connected_components(links.unionByName(copies))
    result = profiles.select("doc_id", "n_shingles").join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left")
    return result.select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def _search_tasks(blocks: DataFrame, most: int) -> DataFrame:
    """(task, doc_id): small blocks share a task; a block of over ``most`` documents is dealt into parts,
    and every two of its parts meet in one task."""
    tasks = max(1, math.ceil(blocks.count() / most))
    sizes = blocks.groupBy("block").agg(F.count("*").alias("n")).where(F.col("n") > most)
    parts = F.ceil(2 * F.col("n") / most).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    large = (blocks.join(sizes.withColumn("parts", parts), "block").withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select(F.xxhash64("block", F.least("own", "other"), F.greatest("own", "other")).alias("task"), "doc_id"))
    small = blocks.join(sizes, "block", "left_anti").select(F.pmod(F.xxhash64("block"), F.lit(tasks)).alias("task"), "doc_id")
    return small.unionByName(large).distinct()


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents whose four-word shingles are at least 85 % alike."""
    return jaccard_groups(read_corpus_table(spark, data_dir, "documents"), words=4, percent=85)
