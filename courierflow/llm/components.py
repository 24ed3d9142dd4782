"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courierflow.llm.tables import kept


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links`` (columns ``a`` and ``b``);
    the component is the smallest id reachable.

    Every round points the neighbours of each id at the smallest of them, first
    the larger neighbours, then the others, until each component is a star
    around its smallest id. That takes about log(longest path) rounds. Minima
    are partly aggregated before the shuffle, and the joins are plain equi-joins
    that adaptive execution splits, so one id may hold most of the links. Links
    of an id to itself are allowed; nulls are ignored.
    """
    links = links.where("a is not null and b is not null")
    ids = links.select(F.col("a").alias("id")).union(links.select("b")).distinct()
    edges = kept(_downwards(links), "edges")
    while not _are_stars(edges):
        both = edges.union(edges.select("b", "a"))
        edges = _point_at_smallest(both, edges_from="a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = kept(_downwards(edges), "edges")
        small = _point_at_smallest(edges, edges_from="a")
        edges = kept(
            _downwards(small.select(F.col("b").alias("a"), F.col("least").alias("b")).union(small.select("a", "least"))),
            "edges",
        )
    return ids.join(edges.withColumnRenamed("a", "id"), "id", "left").select("id", F.coalesce("b", "id").alias("component"))


def _are_stars(edges: DataFrame) -> bool:
    """Whether every id has at most one link down, to an id that has none."""
    ends = edges.select(F.col("a").alias("id"), F.lit(1).alias("down"), F.lit(0).alias("up")).union(edges.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("id").agg(F.sum("down").alias("down"), F.sum("up").alias("up")).where("down > 1 or (down > 0 and up > 0)").isEmpty()


def _downwards(links: DataFrame) -> DataFrame:
    """Each link once, from its larger id ``a`` to its smaller id ``b``."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()


def _point_at_smallest(links: DataFrame, edges_from: str) -> DataFrame:
    least = links.groupBy(edges_from).agg(F.min("b").alias("nearest"))
    return links.join(least, edges_from).select("a", "b", F.least("a", "nearest").alias("least"))
