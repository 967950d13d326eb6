"""Turns raw documents into packed training sequences, in five stored stages.

Toxic documents go first, then lines that many sites share, near duplicates and
documents with benchmark passages; what is left is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.llm.common import read_corpus_table
from linecraft.llm.decontamination import find_leaks
from linecraft.llm.jaccard_join import jaccard_groups
from linecraft.llm.line_dedup import remove_shared_lines
from linecraft.llm.packing import pack_documents
from linecraft.llm.toxicity import TOXIC_FROM, learn_from_corpus, toxicity_score
from linecraft.sources.workspace import materialize, new_run_dir

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that a model learned from ``labels`` doesn't find toxic."""
    return docs.where(toxicity_score(F.col("text"), learn_from_corpus(spark, sf_dir)) < TOXIC_FROM)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that many sites share; a document that held nothing else goes."""
    cleaned = remove_shared_lines(docs)
    emptied = (F.col("lines_removed") > 0) & (F.trim("text") == "")
    return cleaned.where(~F.coalesce(emptied, F.lit(False))).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep of each group of similar documents the one with the smallest doc_id.

    Of rows with the same doc_id and text one stays. Rows without a doc_id are told apart by their text.
    """
    key = F.coalesce("doc_id", -F.abs(F.xxhash64("text")))
    groups = jaccard_groups(docs.select(key.alias("doc_id"), "text"), SHINGLE_WORDS, SIMILAR_PERCENT)
    copies = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("copy")).distinct()
    kept = docs.join(copies, key == copies["copy"], "left_anti")
    again = materialize(docs.groupBy(key.alias("again"), F.xxhash64("text").alias("again_text")).agg(F.count("*").alias("rows"))
                        .where("rows > 1"), f"{new_run_dir(spark, 'repeated')}/rows")
    same = (key == again["again"]) & (F.xxhash64("text") == again["again_text"])
    return kept.join(again, same, "left_anti").unionByName(kept.join(again, same, "left_semi").dropDuplicates(["doc_id", "text"]))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    leaks = find_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents that are left into sequences of 2,048 tokens."""
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; every stage's output is stored as Parquet and read by the next."""
    folder = new_run_dir(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
