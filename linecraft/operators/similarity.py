"""The items most closely tied to each item by the sets of places where they occur."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def related_items(places: DataFrame, item: str, place: str, most: int = 10, wide: int = 1_000) -> DataFrame:
    """(item, rank, related, shared, similarity): the ``most`` items that share the largest part of their places.

    Similarity is the number of places with both items, divided by that with at least one; ties go to more
    shared places, then to the smaller item. Repeated rows count once.

    Places of up to ``wide`` items put every two of them together. For a wider place that would be too many
    pairs. Items that are on the same wide places and equally frequent are alike there, so they form a class;
    classes are compared instead, and only the first items of the best classes can be among an item's best.
    """
    rows = places.select(F.col(item).alias("item"), F.col(place).alias("place")).distinct()
    broad = rows.groupBy("place").agg(F.count("*").alias("width")).where(F.col("width") > wide).select("place")
    items = rows.join(broad.withColumn("broad", F.col("place")), "place", "left").groupBy("item").agg(
        F.count("*").alias("n"), F.array_sort(F.collect_list("broad")).alias("wide"))

    # Pairs from narrow places, with what they share on wide ones added.
    together = (rows.join(broad, "place", "left_anti").groupBy("place").agg(F.array_sort(F.collect_list("item")).alias("items"))
                .select("items", F.posexplode("items").alias("at", "a"))
                .select("a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("b"))
                .groupBy("a", "b").agg(F.count("*").alias("narrow")))
    side = lambda name: items.select(F.col("item").alias(name), F.col("n").alias(f"n_{name}"), F.col("wide").alias(f"wide_{name}"))
    shared = F.col("narrow") + F.size(F.array_intersect("wide_a", "wide_b"))
    pairs = (together.join(side("a"), "a").join(side("b"), "b")
             .select("a", "b", shared.alias("shared"), (shared / (F.col("n_a") + F.col("n_b") - shared)).alias("similarity")))
    found = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "shared", "similarity"))

    found = found.unionByName(_through_wide_places(items.where(F.size("wide") > 0), most + 1))
    best = found.where("a <> b").groupBy("a", "b").agg(F.max(F.struct("similarity", "shared")).alias("tie")).select("a", "b", "tie.*")
    return best.withColumn("rank", F.row_number().over(_best_first("a", "b"))).where(F.col("rank") <= most).select(
        F.col("a").alias(item), "rank", F.col("b").alias("related"), "shared", "similarity")


def _best_first(by: str, name: str | Column) -> Window:
    return Window.partitionBy(by).orderBy(F.desc("similarity"), F.desc("shared"), name)


def _through_wide_places(items: DataFrame, most: int) -> DataFrame:
    """(a, b, shared, similarity): for each item the ``most`` best ones, counting wide places only."""
    classed = items.withColumn("class", F.xxhash64("wide", "n"))
    first = (classed.withColumn("at", F.row_number().over(Window.partitionBy("class").orderBy("item"))).where(F.col("at") <= most)
             .groupBy("class", "wide", "n").agg(F.array_sort(F.collect_list("item")).alias("items")))
    on = first.withColumn("place", F.explode("wide"))
    one, two = on.select("place", "class", "wide", "n"), on.select(
        "place", F.col("class").alias("other"), F.col("wide").alias("other_wide"), F.col("n").alias("other_n"), "items")
    shared = F.size(F.array_intersect("wide", "other_wide")).cast("long")
    # A pair of classes is looked at on the first wide place they share.
    close = (one.join(two, "place").where(F.col("place") == F.array_min(F.array_intersect("wide", "other_wide")))
             .select("class", "items", shared.alias("shared"), (shared / (F.col("n") + F.col("other_n") - shared)).alias("similarity"))
             .withColumn("at", F.row_number().over(_best_first("class", F.col("items")[0]))).where(F.col("at") <= most)
             .select("class", "shared", "similarity", F.explode("items").alias("b"))
             .withColumn("at", F.row_number().over(_best_first("class", "b"))).where(F.col("at") <= most))
    return classed.select(F.col("item").alias("a"), "class").join(close, "class").select("a", "b", "shared", "similarity")
