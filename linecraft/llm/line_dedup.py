"""Removal of boilerplate: lines that appear on many distinct sites.

A HyperLogLog sketch of the sites is kept for every line hash; sketches merge as any
aggregate does, so a line that a third of all documents share is no single task's work.
Lines whose estimate is near the threshold get an exact distinct count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.llm.common import read_corpus_table

#: Distinct sites from which on a line counts as boilerplate.
LEAST_SITES = 5
#: Sketches have 2 ** SKETCH_BITS buckets; estimates within NEAR of the threshold are counted exactly.
SKETCH_BITS = 10
NEAR = 0.25


def line_hash(line: Column) -> Column:
    """Hash of a line without the blanks around it, a carriage return at its end included."""
    return F.xxhash64(F.btrim(line, F.lit(" \r")))


def shared_lines(documents: DataFrame, site: str = "source", least_sites: int = LEAST_SITES) -> DataFrame:
    """(line, keeper) of the lines on at least ``least_sites`` distinct sites.

    ``line`` is the hash, ``keeper`` the smallest doc_id that has the line. Blank
    lines and rows without a site or doc_id don't count.
    """
    lines = (documents.select("doc_id", F.col(site).cast("string").alias("site"), F.explode(F.split("text", "\n")).alias("line"))
             .where("site is not null and doc_id is not null and btrim(line, ' \\r') <> ''")
             .select("doc_id", "site", line_hash(F.col("line")).alias("line")))
    spread = (lines.groupBy("line").agg(F.hll_sketch_agg("site", SKETCH_BITS).alias("sites"), F.min("doc_id").alias("keeper"))
              .select("line", "keeper", F.hll_sketch_estimate("sites").alias("sites"))
              .where(F.col("sites") >= (1 - NEAR) * least_sites))
    clear = spread.where(F.col("sites") > (1 + NEAR) * least_sites).select("line", "keeper")
    near = spread.where(F.col("sites") <= (1 + NEAR) * least_sites).select("line", "keeper")
    exact = (lines.join(near, "line").groupBy("line", "keeper").agg(F.countDistinct("site").alias("sites"))
             .where(F.col("sites") >= least_sites).select("line", "keeper"))
    return clear.unionByName(exact)


def remove_shared_lines(documents: DataFrame, site: str = "source", least_sites: int = LEAST_SITES) -> DataFrame:
    """The documents without boilerplate lines, and ``lines_removed`` as a last column.

    The document with the smallest doc_id keeps a shared line, so no text leaves the
    corpus altogether. Other columns stay as they are, but for ``n_chars``, which
    follows the text. A document that loses all its lines has an empty text; null
    texts stay null.
    """
    shared = shared_lines(documents, site, least_sites)
    found = (documents.select("doc_id", F.explode(F.array_distinct(F.transform(F.split("text", "\n"), line_hash))).alias("line"))
             .join(shared, "line").where("doc_id <> keeper").groupBy("doc_id").agg(F.collect_set("line").alias("shared")))
    # The caller's columns travel in a struct, where their names can't clash with those used here.
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in documents.columns]).alias("row"))
    lines = F.split("row.text", "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains("shared", line_hash(line)))
    cleaned = rows.join(found, F.col("row.doc_id") == F.col("doc_id"), "left").select(
        "row", F.when(F.col("shared").isNotNull(), kept).alias("kept"))
    changed = F.col("kept").isNotNull()
    text = F.when(changed, F.array_join("kept", "\n")).otherwise(F.col("row.text"))
    columns = {c: F.col(f"row.`{c}`") for c in documents.columns if c != "lines_removed"} | {"text": text}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(changed, F.length(text)).otherwise(columns["n_chars"])
    removed = F.when(changed, F.size(lines) - F.size("kept")).otherwise(0)
    return cleaned.select(*[value.cast(documents.schema[c].dataType).alias(c) for c, value in columns.items()],
                          removed.alias("lines_removed"))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that appear on many sites."""
    return remove_shared_lines(read_corpus_table(spark, data_dir, "documents"))
