"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_HASH_STEPS = 1 << 20
#: Bits of the bitmap that thins out rows before a join (8 MB in all), and bits one row of it holds.
_JOIN_BITS, _ROW_BITS = 26, 15


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out(doc_id: str | Column = "doc_id") -> Column:
    """Whether a document belongs to the quarter no classifier may learn from (by CRC-32 of its id)."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id) % 4 == 2, F.lit(False))


def hash_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` rows at most, chosen by a hash of ``key`` so that every run takes the same ones."""
    share = min(1.0, most / max(1, rows.count()))
    return rows if share >= 1 else rows.where(F.pmod(F.xxhash64(key), F.lit(_HASH_STEPS)) < int(share * _HASH_STEPS))


def thin_out(rows: DataFrame, listed: DataFrame, key: str) -> DataFrame:
    """``rows`` without most of those whose ``key`` isn't in ``listed``, to be joined with it next.

    The key has the same type on both sides. A bitmap of hashed keys is broadcast. Its size
    is fixed, so with very many listed keys it lets more rows through, but it never loses
    one that is listed.
    """
    slot = F.pmod(F.xxhash64(key), F.lit(1 << _JOIN_BITS))
    part, at = F.shiftright(slot, _ROW_BITS).alias("__part"), slot.bitwiseAND((1 << _ROW_BITS) - 1)
    bitmap = listed.select(part, at.alias("__at")).groupBy("__part").agg(F.bitmap_construct_agg("__at").alias("__bits"))
    byte = "cast(conv(hex(substring(__bits, cast(__at div 8 as int) + 1, 1)), 16, 10) as int)"
    found = F.expr(f"shiftright({byte}, cast(__at % 8 as int)) % 2 = 1")
    return rows.select("*", part, at.alias("__at")).join(F.broadcast(bitmap), "__part").where(found).select(*rows.columns)
