"""Connected components of a table of links, as repeated joins.

Each step moves links towards the smallest member of a neighbourhood
(alternating between all larger and all smaller neighbours) until every member
points straight at the smallest id of its component.  Each step is written
under the given folder, so a lost executor costs at most one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _closer(links: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or smaller) neighbours of each member to the smallest."""
    if larger:
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = links.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        moved = links.filter("b > a").join(smallest, "a").select(F.col("root").alias("b"), F.col("b").alias("a"))
    else:
        smallest = links.groupBy("a").agg(F.min("b").alias("root"))
        moved = (links.join(smallest, "a").select(F.col("root").alias("b"), F.col("b").alias("a"))
                 .unionByName(smallest.select(F.col("root").alias("b"), "a")))
    return moved.filter("a > b").distinct()


def connected(links: DataFrame, folder: str) -> DataFrame:
    """``id`` and ``component`` for every member of ``links`` (``a``, ``b``) but
    the smallest of each component."""
    spark = links.sparkSession
    now = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    state, step = None, 0
    while True:
        path = f"{folder}/step-{step}"
        _closer(_closer(now, larger=True), larger=False).write.parquet(path)
        now = spark.read.parquet(path)
        before, state = state, now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("id"), F.col("b").alias("component"))
        step += 1
