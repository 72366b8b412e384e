"""Exact medians of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_medians(rows: DataFrame, key: str, value: str, cell: float = 1.0) -> DataFrame:
    """``key`` and ``median`` of the non-null values of each key: the middle value, or
    the mean of the middle two.

    Equal values are counted first.  Running totals over cells of width ``cell``
    then tell which cell holds a middle value, and only the values of those cells
    are put in order.  So no task sorts a large group.
    """
    counts = rows.filter(F.col(value).isNotNull()).groupBy(F.col(key).alias("_key"), F.col(value).alias("_value")).agg(
        F.count("*").alias("_n")).withColumn("_cell", F.floor(F.col("_value") / cell))
    by_cell = Window.partitionBy("_key").orderBy("_cell")
    lower, upper = F.floor((F.col("_total") + 1) / 2), F.floor(F.col("_total") / 2) + 1  # places of the middle two

    def holds_middle(last, n):
        return ((last >= lower) & (last - n < lower)) | ((last >= upper) & (last - n < upper))

    cells = counts.groupBy("_key", "_cell").agg(F.sum("_n").alias("_in_cell")).select(
        "_key", "_cell", "_in_cell", F.sum("_in_cell").over(by_cell).alias("_last"),
        F.sum("_in_cell").over(Window.partitionBy("_key")).alias("_total"))
    middle = cells.filter(holds_middle(F.col("_last"), F.col("_in_cell"))).select(
        "_key", "_cell", (F.col("_last") - F.col("_in_cell")).alias("_before"), "_total")
    inside = Window.partitionBy("_key", "_cell").orderBy("_value")
    placed = counts.join(middle, ["_key", "_cell"]).withColumn("_last", F.col("_before") + F.sum("_n").over(inside))
    return placed.filter(holds_middle(F.col("_last"), F.col("_n"))).groupBy(F.col("_key").alias(key)).agg(
        ((F.min("_value") + F.max("_value")) / 2).alias("median"))
