"""Sharding by extendible hashing: a shard splits on another hash bit only while it is too large."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.llm.common import read_corpus_table
from linecraft.sources.workspace import materialize, new_run_dir

SHARD_BYTES = 64 << 20
#: Bits that one pass over the sizes looks ahead, and bits a hash has.
_STEP, _BITS = 8, 64


def assign_shards(documents: DataFrame, most_bytes: int = SHARD_BYTES) -> DataFrame:
    """(doc_id, n_bytes, shard, shard_bytes) of every document; ``shard`` is the hash prefix as a string of bits.

    The directory starts with one shard for all documents. Wherever a prefix holds
    more than ``most_bytes`` of UTF-8 text, it splits on the next bit, the others
    stay. The first 32 bits hash the doc_id; the others also hash the row's
    position, so that rows with one doc_id can be split as well. Only a single
    document can exceed the limit, alone in its shard. Null texts have no bytes.
    """
    spark = documents.sparkSession
    folder = new_run_dir(spark, "shards")
    rows = materialize(documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                                        F.monotonically_increasing_id().alias("row")), f"{folder}/rows")
    high = F.shiftleft(F.shiftrightunsigned(F.xxhash64("doc_id"), 32), 32)
    rows = rows.select("doc_id", "n_bytes", high.bitwiseOR(F.shiftrightunsigned(F.xxhash64("row", "doc_id"), 32)).alias("hash"))
    done, left = [], rows
    for base in range(0, _BITS, _STEP):
        deep = base + _STEP
        cell = F.shiftrightunsigned("hash", _BITS - deep) if deep < _BITS else F.col("hash")
        celled = left.withColumn("cell", cell)
        cells = materialize(celled.groupBy("cell").agg(F.sum("n_bytes").alias("n_bytes"), F.count("*").alias("n")),
                            f"{folder}/cells-{deep}")
        above = cells.select("cell", "n_bytes", "n", F.explode(F.sequence(F.lit(base), F.lit(deep))).alias("depth"))
        prefix = F.when(F.col("depth") == 0, F.lit(0).cast("long")).otherwise(
            F.expr(f"shiftrightunsigned(cell, {deep} - depth)"))
        above = above.withColumn("prefix", prefix)
        fitting = (above.groupBy("depth", "prefix").agg(F.sum("n_bytes").alias("shard_bytes"), F.sum("n").alias("n"))
                   .where((F.col("shard_bytes") <= most_bytes) | (F.col("n") == 1) | (F.col("depth") == _BITS)))
        directory = materialize(
            above.select("cell", "depth", "prefix").join(fitting.drop("n"), ["depth", "prefix"])
            .groupBy("cell").agg(F.min(F.struct("depth", "prefix", "shard_bytes")).alias("s"))
            .select("cell", F.expr("if(s.depth = 0, '', lpad(bin(s.prefix), s.depth, '0'))").alias("shard"), "s.shard_bytes"),
            f"{folder}/directory-{deep}")
        done.append(celled.join(directory, "cell").select("doc_id", "n_bytes", "shard", "shard_bytes"))
        rest = cells.join(directory, "cell", "left_anti").select("cell")
        if rest.isEmpty():
            break
        left = celled.join(rest, "cell", "left_semi").drop("cell")
    return reduce(DataFrame.unionByName, done)


def write_shards(documents: DataFrame, shards: DataFrame, folder: str) -> None:
    """Write each shard's documents under ``folder``/shard=<bits>, from one task a shard; doc_id must be unique."""
    (documents.join(shards.select("doc_id", "shard"), "doc_id").repartition("shard")
     .write.partitionBy("shard").parquet(folder))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document."""
    return assign_shards(read_corpus_table(spark, data_dir, "documents"))
