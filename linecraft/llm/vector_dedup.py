"""Near-duplicate embeddings by lattice hashing.

A few random projections take every vector to eight dimensions each, where the E8
lattice point next to it names its cell. A vector is filed under its own cell and
the nearest neighbouring ones of every projection; vectors that share a cell are compared
by cosine. Exact copies are compared once, so a vector that a third of all rows hold costs no more.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linecraft.llm.common import read_corpus_table
from linecraft.operators.components import connected_components
from linecraft.sources.workspace import materialize, new_run_dir

#: Projections, neighbouring cells probed in each, and the size of the projected unit vectors. Measured recall of
#: pairs with a cosine of just 0.9 is above 0.98. Larger tables can take a greater scale, which makes cells smaller,
#: and more projections.
TABLES = 4
PROBES = 2
SCALE = 0.5
#: Rows that one comparing task holds; larger cells are dealt over pairs of parts.
TASK_ROWS = 32_768
#: Rows compared with as many others at a time.
_TILE = 1_024

#: The 240 shortest vectors of the E8 lattice: what lies between a point and its nearest neighbours.
NEIGHBOURS = np.array(
    [[a * (k == i) + b * (k == j) for k in range(8)]
     for i, j in itertools.combinations(range(8), 2) for a in (1, -1) for b in (1, -1)]
    + [s for s in itertools.product((0.5, -0.5), repeat=8) if sum(x < 0 for x in s) % 2 == 0])


def _nearest_even(points: np.ndarray) -> np.ndarray:
    """The nearest points with integer coordinates of an even sum."""
    near = np.rint(points)
    off = points - near
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    worst = np.abs(off[odd]).argmax(axis=1)
    near[odd, worst] += np.where(off[odd, worst] >= 0, 1, -1)
    return near


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """The nearest point of the E8 lattice to each row of eight numbers."""
    whole, half = _nearest_even(points), _nearest_even(points - 0.5) + 0.5
    closer = ((points - whole) ** 2).sum(axis=1) <= ((points - half) ** 2).sum(axis=1)
    return np.where(closer[:, None], whole, half)


def lattice_cells(units: np.ndarray, tables: int = TABLES, probes: int = PROBES, scale: float = SCALE) -> np.ndarray:
    """For each unit vector the hashed cells it is filed under: ``probes`` + 1 of every table, as one row."""
    pick = np.random.default_rng(8)
    codes = pick.integers(1, 2**62, size=(tables, 8)) * 2 + 1
    found = []
    for table in range(tables):
        # Components are drawn one by one, so that longer vectors get the same leading weights.
        weights = np.random.default_rng([8, table]).normal(size=(units.shape[1], 8)) * scale
        points = units @ weights + np.random.default_rng([88, table]).uniform(0, 2, size=8)
        own = nearest_e8(points)
        toward = (points - own) @ NEIGHBOURS.T
        nearest = np.argpartition(-toward, probes, axis=1)[:, :probes]
        cells = np.concatenate([own[:, None], own[:, None] + NEIGHBOURS[nearest]], axis=1)
        found.append(((2 * cells).astype(np.int64) * codes[table]).sum(axis=2))
    return np.concatenate(found, axis=1)


def usable(vector: str | Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zeros."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(vector, lambda x: bad(x.cast("double"))) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _units(vectors: pa.ChunkedArray) -> np.ndarray:
    """Vectors scaled to length one, in double precision; shorter ones end in zeros."""
    lists = vectors.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(lists), int(sizes.max(initial=1))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.sqrt((out**2).sum(axis=1, keepdims=True))


def _met_before(cells: np.ndarray, left: np.ndarray, right: np.ndarray, cell: int, tables: int) -> np.ndarray:
    """Whether the rows of each pair also share a cell with a smaller number than ``cell``, where they count already."""
    met = np.zeros(len(left), dtype=bool)
    for columns in np.split(np.arange(cells.shape[1]), tables):
        others = [cells[right, c] for c in columns]
        for a in (cells[left, c] for c in columns):
            earlier = a < cell
            for b in others:
                met |= earlier & (a == b)
    return met


def _join_groups(group: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Groups after linking each pair of rows; a group is named by its first row."""
    while (group[left] != group[right]).any():
        low = np.minimum(group[left], group[right])
        np.minimum.at(group, group[left], low)
        np.minimum.at(group, group[right], low)
        while (group != group[group]).any():
            group = group[group]
    return group


def compare_cells(units: np.ndarray, copies: np.ndarray, cells: np.ndarray, rows: np.ndarray, filed: np.ndarray,
                  sides: np.ndarray, least: float, tables: int) -> tuple[np.ndarray, np.ndarray]:
    """Links of each row, weighted by copies, and its group, over all cells of a task.

    ``rows``, ``filed`` and ``sides`` say which row stands in which cell. Rows of side 0 are compared with
    each other, those of side 1 with those of side 2. A pair counts only in the smallest cell that it
    shares, so that no task needs to know what others found.
    """
    links, group = np.zeros(len(units), dtype=np.int64), np.arange(len(units))
    order = np.lexsort((rows, sides, filed))
    rows, filed, sides = rows[order], filed[order], sides[order]
    begins = np.flatnonzero(np.append(True, filed[1:] != filed[:-1])) if len(filed) else np.zeros(0, int)
    for begin, end in zip(begins, np.append(begins[1:], len(filed))):
        here, side = rows[begin:end], sides[begin:end]
        first = here[side < 2]
        second = here[side == 2] if side[-1] else first
        for a in range(0, len(first), _TILE):
            for b in range(0 if side[-1] else a, len(second), _TILE):
                one, two = first[a:a + _TILE], second[b:b + _TILE]
                close = units[one] @ units[two].T >= least
                if not side[-1] and a == b:
                    close = np.triu(close, 1)
                i, j = np.nonzero(close)
                i, j = one[i], two[j]
                group = _join_groups(group, i, j)
                new = ~_met_before(cells, i, j, filed[begin], tables)
                np.add.at(links, i[new], copies[j[new]])
                np.add.at(links, j[new], copies[i[new]])
    return links, group


def near_duplicate_vectors(table: DataFrame, least: float = 0.9, id_column: str = "vec_id", vector_column: str = "embedding",
                           tables: int = TABLES, probes: int = PROBES, scale: float = SCALE,
                           task_rows: int = TASK_ROWS) -> DataFrame:
    """(id, n_links, component_id, kept): how many other vectors each is linked with, and the smallest id of its group.

    Two vectors link if they share a lattice cell and their cosine is at least ``least``; groups join
    everything that links connect, and ``kept`` marks the vector that names its group. Null and zero vectors and
    those with null or non-finite components link with nothing. There is one row for each id: repeated rows
    count once, an id with several vectors has the smallest of them, and rows without an id are left out. A vector
    shorter than others counts as ending in zeros.
    """
    spark = table.sparkSession
    folder = new_run_dir(spark, "vectors")
    vectors = (table.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("v")).where("id is not null")
               .groupBy("id").agg(F.min("v").alias("v")).withColumn("usable", usable("v"))
               .withColumn("key_a", F.xxhash64("v")).withColumn("key_b", F.xxhash64(F.lit(1), "v")))

    def file_in_cells(batches):
        for batch in batches:
            cells = lattice_cells(_units(pa.chunked_array([batch["v"]])), tables, probes, scale)
            lists = pa.ListArray.from_arrays(np.arange(0, cells.size + 1, cells.shape[1], dtype=np.int32), cells.ravel())
            yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "cells"])

    kept = vectors.where("usable").groupBy("key_a", "key_b").agg(
        F.min("id").alias("id"), F.count("*").alias("copies"), F.min("v").alias("v"))
    kind = kept.schema["v"].dataType.simpleString()
    classes = materialize(kept.mapInArrow(file_in_cells, f"key_a long, key_b long, id long, copies long, v {kind}, cells array<long>"),
                          f"{folder}/classes")

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks().sort_by("id")
        ids, filed = rows["id"].to_numpy(), rows["filed"].combine_chunks()
        cells = rows["cells"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        place = filed.flatten()
        links, group = compare_cells(_units(rows["v"]), rows["copies"].to_numpy(), cells,
                                     np.repeat(np.arange(len(ids)), np.diff(filed.offsets.to_numpy())),
                                     place.field("cell").to_numpy(), place.field("side").to_numpy(), least, tables)
        linked = group != np.arange(len(ids))
        return pa.table({"id": np.concatenate([ids[links > 0], ids[linked]]),
                         "links": np.concatenate([links[links > 0], np.zeros(linked.sum(), np.int64)]),
                         "first": pa.concat_arrays([pa.nulls(int((links > 0).sum()), pa.int64()), pa.array(ids[group[linked]])])})

    places = _places(classes.select("id", F.explode(F.array_distinct("cells")).alias("cell")), task_rows)
    found = materialize(places.join(classes, "id").groupBy("task").applyInArrow(compare, "id long, links long, first long"),
                        f"{folder}/links")
    groups = connected_components(found.where("first is not null").select(F.col("first").alias("a"), F.col("id").alias("b")))
    named = (classes.select("key_a", "key_b", "id", "copies")
             .join(found.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
             .join(groups.withColumnRenamed("node", "id"), "id", "left")
             .withColumn("n_links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
             .withColumn("component_id", F.coalesce("component", "id")))
    alone = vectors.where("not usable").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    repeated = (vectors.where("usable").select("id", "key_a", "key_b")
                .join(named.where("copies > 1").drop("id"), ["key_a", "key_b"]))
    columns = ["id", "n_links", "component_id"]
    result = named.where("copies = 1").select(columns).unionByName(repeated.select(columns)).unionByName(alone)
    return result.select(F.col("id").alias(id_column), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))


def _places(filed: DataFrame, task_rows: int) -> DataFrame:
    """(task, id, filed): the cells in which each row is compared by each task.

    Small cells share tasks. A cell of more than ``task_rows`` rows is dealt into parts, and every two parts
    are compared by a task of their own.
    """
    sizes = filed.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1")
    filed = filed.join(sizes, "cell").withColumn("parts", F.when(F.col("n") > task_rows, F.ceil(2 * F.col("n") / task_rows))
                                                 .otherwise(1).cast("int"))
    tasks = max(1, -(-(sizes.agg(F.sum("n")).first()[0] or 0) // task_rows))
    own, other = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"), F.col("other")
    pair = [F.least("own", other), F.greatest("own", other)]
    task = F.when(F.col("parts") == 1, F.pmod(F.xxhash64("cell"), F.lit(tasks))).otherwise(F.xxhash64("cell", *pair))
    side = F.when(F.col("own") == other, 0).when(F.col("own") < other, 1).otherwise(2)
    return (filed.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            .groupBy(task.alias("task"), "id").agg(F.collect_list(F.struct("cell", side.alias("side"))).alias("filed")))


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of at least 0.9."""
    return near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))
