"""Each row's place in the history of its key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_previous(rows: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """``rows`` with two more columns: ``position``, their place (from 0) in the
    history of their ``key``, and ``previous``, the ``value`` one place earlier.

    A history is ordered by ``time``, then ``capture_id``.  Rows are placed within
    their day, and one small row per key and day carries counts and last values
    over to later days, so a task never holds the whole history of a busy key.
    """
    dated = rows.withColumn("_day", F.to_date(time))
    in_day = Window.partitionBy(key, "_day").orderBy(time, "capture_id")
    by_day = Window.partitionBy("_key").orderBy("_on")
    days = dated.groupBy(F.col(key).alias("_key"), F.col("_day").alias("_on")).agg(
        F.count(F.lit(1)).alias("_rows"), F.max_by(value, F.struct(time, "capture_id")).alias("_last"))
    earlier = days.select(
        "_key", "_on", (F.sum("_rows").over(by_day) - F.col("_rows")).alias("_before"),
        F.lag("_last").over(by_day).alias("_carried"))
    placed = dated.withColumn("_place", F.row_number().over(in_day)).withColumn("_lag", F.lag(value).over(in_day))
    return placed.join(earlier, F.col(key).eqNullSafe(F.col("_key")) & F.col("_day").eqNullSafe(F.col("_on"))).select(
        *rows.columns, (F.col("_before") + F.col("_place") - 1).alias("position"),
        F.when(F.col("_place") == 1, F.col("_carried")).otherwise(F.col("_lag")).alias("previous"))


def with_latest(questions: DataFrame, facts: DataFrame, key: str, time: str, order: list[str], value: str) -> DataFrame:
    """``questions`` with one more column: the ``value`` of the latest of the ``facts``
    with the same ``key`` at or before their ``time``, NULL without one.

    Facts of one time are ordered by ``order``; the last one counts, and those
    without a value do not.  Both sides meet per key and hour, and one small row
    per key and hour carries the last value over to later hours, so a task never
    holds the whole history of a busy key.
    """
    columns = questions.columns
    told = facts.filter(F.col(value).isNotNull()).select(
        F.col(key).alias("_key"), F.col(time).alias("_at"), F.struct(*order).alias("_order"), F.col(value).alias("_value"))
    asked = questions.select(F.col(key).alias("_key"), F.col(time).alias("_at"), F.struct(*columns).alias("_asked"))
    events = told.unionByName(asked, allowMissingColumns=True).withColumn(
        "_hour", F.floor(F.unix_micros("_at") / 3_600_000_000)).withColumn("_later", F.col("_asked").isNotNull())
    in_hour = Window.partitionBy("_key", "_hour").orderBy("_at", "_later", "_order").rowsBetween(Window.unboundedPreceding, 0)
    hours = events.groupBy("_key", "_hour").agg(
        F.max_by("_value", F.when(~F.col("_later"), F.struct("_at", "_order"))).alias("_last"))
    earlier = Window.partitionBy("_key").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("_key", "_hour", F.last("_last", ignorenulls=True).over(earlier).alias("_carried"))
    found = events.withColumn("_here", F.last("_value", ignorenulls=True).over(in_hour)).filter("_later")
    return found.join(carried, ["_key", "_hour"], "left").select(
        *[F.col("_asked")[c].alias(c) for c in columns], F.coalesce("_here", "_carried").alias(value))
