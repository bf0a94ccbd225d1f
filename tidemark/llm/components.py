"""Connected components of a graph too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node: rows (node, component).

    ``edges`` has long columns ``a`` and ``b``. Nodes without an edge to
    another node do not appear. Alternating large-star and small-star steps
    (Kiveris et al., 2014) turn the graph into stars around the smallest nodes
    in a logarithmic number of steps. A hub's neighbours are never gathered:
    each step takes the smallest neighbour by a partially aggregated minimum
    and joins it back to the edges, which adaptive execution splits when
    skewed. Every step's edges are written to the shared folder.
    """
    links = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("u"),
                                                F.least("a", "b").alias("v")).distinct(), "edges")
    before = None
    while True:
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where("u <> v").distinct())
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").select(F.explode(F.array(
            F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
            F.struct(F.col("u").alias("u"), F.col("m").alias("v")))).alias("e"))
            .select("e.*").where("u <> v").distinct())
        links = stored(small, "edges")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        before = now


def smallest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest of the numbers below ``n`` that each is connected to by the links ``a``-``b``."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, a, low)
        np.minimum.at(label, b, low)
        label = label[label]
        if (before == label).all():
            break
    return label


def grid_cells(members: DataFrame, key: str, item: str, limit: int) -> DataFrame:
    """Deal the members of every group to cells in which each pair meets.

    ``members`` has distinct rows of ``key`` and ``item``. A group of up to
    ``limit`` members is one cell. A larger one is dealt by hash into parts of
    about ``limit`` members, and every pair of parts has a cell, so that no task
    holds a whole large group. Returns ``key``, ``item``, ``part`` (the
    member's own part) and the cell ``i``, ``j``; groups of one are left out.
    """
    sizes = (members.groupBy(key).agg(F.count("*").alias("_n")).where("_n > 1")
             .select(key, F.ceil(F.col("_n") / F.lit(limit)).alias("parts")))
    return deal(members.join(sizes, key), item).select(key, item, "part", "i", "j")


def deal(members: DataFrame, item: str) -> DataFrame:
    """Give each member a ``part`` of its group's ``parts`` by hash, and a row for every cell ``i``, ``j`` with it."""
    return (members.withColumn("part", F.pmod(F.xxhash64(item), F.col("parts")))
            .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
            .withColumn("i", F.least("part", "_other")).withColumn("j", F.greatest("part", "_other")).drop("_other", "parts"))
