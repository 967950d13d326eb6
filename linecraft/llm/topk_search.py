"""Exact top-k search by inner product with the threshold algorithm over sorted per-dimension lists."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linecraft.llm.common import read_corpus_table

#: Rows of one block of candidates and of one block of queries: what a task holds in memory.
BLOCK_ROWS = 16_384
QUERY_ROWS = 65_536
#: Queries scored at a time, which bounds the table of their scores.
_SCORED_TOGETHER = 1_024
_EXACT_IN_DOUBLE = 2.0**53


def integer_components(vector: str | Column, scale: int = 256) -> Column:
    """floor(scale * x) of every component, as bigint; null for a vector that is null or holds
    a null, NaN or infinite component."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.when(~F.exists(vector, lambda x: bad(x.cast("double"))),
                  F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of components; shorter vectors are filled up with zeros."""
    lists = lists.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), width), dtype=np.int64)
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return out


def _products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products without rounding: as doubles where every sum fits one, else as Python integers."""
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(rows).max(initial=0)) * queries.shape[1]
    if most < _EXACT_IN_DOUBLE:
        return queries.astype(float) @ rows.T.astype(float)
    return np.clip(queries.astype(object) @ rows.T.astype(object), -2**63, 2**63 - 1)


def threshold_top_k(query_ids, queries, row_ids, rows, k: int) -> pd.DataFrame:
    """Each query's ``k`` best ids of one block, by Fagin's threshold algorithm.

    Every dimension has a list of the rows sorted by their component. After
    reading all lists down to depth t, no row outside them can score more than
    the sum of the query's weights times the components at that depth. The
    rows at the ends of the lists give a first kth score; the lists are then
    read to the first depth whose bound is below it, and all rows seen there
    are scored. Where no depth meets the bound, the lists are read to their end.
    An id with several rows counts with its best one.
    """
    order = np.argsort(rows, axis=0, kind="stable")
    lists = order, np.take_along_axis(rows, order, axis=0)
    # The best k ids are among the best k * copies rows.
    copies = int(np.unique(row_ids, return_counts=True)[1].max(initial=1))
    parts = [slice(at, at + _SCORED_TOGETHER) for at in range(0, len(query_ids), _SCORED_TOGETHER)]
    return pd.concat([_best_rows(query_ids[p], queries[p], row_ids, rows, lists, k * copies)
                      .drop_duplicates(["query_row", "vec_id"]).groupby("query_row").head(k) for p in parts])


def _best_rows(query_ids, queries, row_ids, rows, lists, k: int) -> pd.DataFrame:
    """At least the ``k`` best rows for each query, best first; ``lists`` are the sorted positions and components."""
    n = len(row_ids)
    order, ordered = lists

    def seen(depth: int) -> np.ndarray:
        return np.arange(n) if 2 * depth >= n else np.unique(np.concatenate([order[:depth], order[n - depth:]]))

    def scored(which: np.ndarray, among: np.ndarray) -> np.ndarray:
        out = _products(queries[which], rows[among])
        own = query_ids[which][:, None] == row_ids[among][None, :]
        out[own] = -np.inf
        return out

    depths = [d for d in (2 ** e for e in range(3, 40)) if 2 * d < n and d >= k]
    reach = np.full(len(query_ids), len(depths))
    if depths:
        first = scored(np.arange(len(query_ids)), seen(depths[0])).astype(float)
        kth = np.partition(first, first.shape[1] - k, axis=1)[:, first.shape[1] - k]
        up, down = np.maximum(queries, 0).astype(float), np.minimum(queries, 0).astype(float)
        for at in range(len(depths) - 1, -1, -1):
            bound = up @ ordered[n - 1 - depths[at]].astype(float) + down @ ordered[depths[at]].astype(float)
            reach[bound * (1 + 1e-12 * np.sign(bound)) < kth] = at
    found = []
    for at in np.unique(reach):
        which = np.flatnonzero(reach == at)
        among = seen(depths[at]) if at < len(depths) else np.arange(n)
        scores = scored(which, among)
        least = np.partition(scores, max(0, len(among) - k), axis=1)[:, max(0, len(among) - k)]
        q, r = np.nonzero((scores >= least[:, None]) & (scores != -np.inf))
        found.append(pd.DataFrame({"query_id": query_ids[which][q], "query_row": which[q], "vec_id": row_ids[among][r],
                                   "score": scores[q, r].astype(np.int64)}))
    return pd.concat(found).sort_values(["query_row", "score", "vec_id"], ascending=[True, False, True])


def top_k_search(vectors: DataFrame, queries: DataFrame, k: int, id_column: str = "vec_id",
                 vector_column: str = "vector", block_rows: int = BLOCK_ROWS, query_rows: int = QUERY_ROWS) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for every row of ``queries``.

    Both tables hold an id and an array of bigint. Candidates and queries are
    dealt into blocks by a hash of the whole row; each pair of blocks is one task
    that returns at most k rows per query, and a ranking over those few rows
    gives the result: (query_id, rank, vec_id, score), ties to the smaller id.

    Rows with a null id or vector take no part, repeated rows count once, and a
    row is never a result of a query with its own id. A vector shorter than the
    others counts as ending in zeros. An id with several different vectors is
    answered for all of them together.
    """
    clean = lambda df: (df.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("v"))
                        .where("id is not null and v is not null").distinct())
    rows, asked = clean(vectors), clean(queries)
    blocks = max(1, -(-vectors.count() // block_rows))
    query_blocks = max(1, -(-queries.count() // query_rows))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    dealt = lambda n: F.pmod(F.xxhash64("id", "v"), F.lit(n)).cast("int")
    left = asked.select("id", "v", dealt(query_blocks).alias("qb"), every(blocks).alias("rb"))
    right = rows.select("id", "v", every(query_blocks).alias("qb"), dealt(blocks).alias("rb"))

    def search(asked: pa.Table, rows: pa.Table) -> pa.Table:
        empty = pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})
        if not asked.num_rows or not rows.num_rows:
            return empty
        width = max(int(np.diff(t["v"].combine_chunks().offsets.to_numpy()).max()) for t in (asked, rows))
        found = threshold_top_k(asked["id"].to_numpy(), _matrix(asked["v"], width),
                                rows["id"].to_numpy(), _matrix(rows["v"], width), k)
        return pa.table({c: pa.array(found[c].to_numpy(np.int64)) for c in empty.column_names})

    found = (left.groupBy("qb", "rb").cogroup(right.groupBy("qb", "rb"))
             .applyInArrow(search, "query_id long, vec_id long, score long")
             .groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, data_dir: str, k: int = 5, every: int = 50) -> DataFrame:
    """The ``k`` nearest vectors of every vector whose id is divisible by ``every``, over all embeddings."""
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", integer_components("embedding").alias("vector"))
    return top_k_search(vectors, vectors.where(F.col("vec_id") % every == 0), k)
