"""Connected components of a graph that no machine holds whole."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.llm.frames import written


def _hung_on_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Tie the neighbours of each node to the smallest of them and the node itself.

    With ``larger_only``, a node ties its larger neighbours, else itself and its smaller ones.
    """
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    seen = both if larger_only else both.filter("b < a")
    smallest = seen.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    tied = seen.filter("b > a") if larger_only else seen
    hung = tied.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not larger_only:
        hung = hung.unionAll(smallest.select("a", F.col("m").alias("b")))
    return hung.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Give each node of ``edges`` (``a``, ``b``) the smallest node it can reach: ``node``, ``root``.

    Alternates between hanging larger and smaller neighbours on the smallest one until every component
    is a star, which takes about log(size) rounds. Each round is written to the shared folder.
    """
    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = written(edges.filter("a <> b").select("a", "b").distinct(), "links")
    before, now = None, state(edges)
    while now != before:
        edges = written(_hung_on_smallest(_hung_on_smallest(edges, True), False), "links")
        before, now = now, state(edges)
    roots = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots.unionAll(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
