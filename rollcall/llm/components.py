"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.llm.tables import RunTables


def _towards_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of a node to the smallest node around it: its larger neighbours, or itself and its smaller ones."""
    if larger_only:
        around = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        return around.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    linked = edges.join(least, "a")
    return linked.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", F.col("least").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every node of ``edges`` (two id columns); the component is its smallest id.

    Two steps alternate until nothing changes: larger neighbours move to the
    smallest node around, then smaller ones do. They shorten every path while
    the number of edges never grows, and the result is one star per component.
    """
    tables = RunTables("components")
    first, second = edges.columns
    now = tables.write(
        edges.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b")).where("a > b").distinct()
    )
    mark = None
    while True:
        new = _towards_smallest(_towards_smallest(now, True).where("a > b").distinct(), False).where("a > b").distinct()
        new = tables.write(new)
        seen = new.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        tables.drop(now)
        now = new
        if seen == mark or not seen[0]:
            break
        mark = seen
    return now.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        now.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )
