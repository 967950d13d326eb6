"""Connected components of a large edge table, by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linecraft.sources.workspace import materialize, new_run_dir


def _stars(edges: DataFrame, large: bool) -> DataFrame:
    """Connect each node's larger (``large``) or smaller neighbours to the smallest one."""
    sides = edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    if large:
        sides = sides.unionByName(edges.select(F.col("a").alias("u"), F.col("b").alias("v")))
    least = sides.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    moved = sides.join(least, "u").where("v > u" if large else "v <> m").select(F.col("m").alias("a"), F.col("v").alias("b"))
    if not large:
        moved = moved.unionByName(least.select(F.col("m").alias("a"), F.col("u").alias("b")))
    return moved.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node of the ``edges`` (a, b); a component is named by its smallest node.

    Every round is stored on the shared checkpoint folder, which cuts the lineage;
    nothing but a checksum reaches the driver.
    """
    folder = new_run_dir(edges.sparkSession, "components")
    edges = materialize(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
                        f"{folder}/edges")
    seen, step = None, 0
    while True:
        larger = materialize(_stars(edges, True), f"{folder}/{step}-larger")
        edges = materialize(_stars(larger, False), f"{folder}/{step}-smaller")
        sums = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if sums == seen:
            break
        seen, step = sums, step + 1
    return (edges.select(F.col("b").alias("node"), F.col("a").alias("component"))
            .unionByName(edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()))
