"""Contiguous shards of equal size, by global prefix sums.

Rows are ordered by id over many partitions.  Each partition's total gives the
offset at which it begins; a running sum inside it gives the offset of each
row, and equal cuts of the whole length give the shards.  Nothing but one total
per partition is ever in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import Window
from pyspark.sql import functions as F

from capstan import session as S

# Added to the size of every text, for the length that precedes it in a shard file.
HEADER_BYTES = 8


def balanced_shards(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` of every row.

    Shards follow the order of the ids (rows without one come first), and each
    differs from an equal share by less than one text.  ``slot`` counts the
    rows of a shard from 0.  A null text has no bytes; rows that repeat an id
    all count.
    """
    spark = docs.sparkSession
    folder = S.work_dir(spark, "shards")
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    slim = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), (F.octet_length(body) + HEADER_BYTES).cast("long").alias("size"),
                       F.crc32(body.cast("binary")).alias("text_crc32"), F.monotonically_increasing_id().alias("row"))
    # The row number only splits ids that repeat.
    (slim.repartitionByRange("doc_id", "text_crc32", "row").sortWithinPartitions("doc_id", "text_crc32", "row")
     .withColumn("part", F.spark_partition_id()).write.parquet(f"{folder}/ordered"))
    ordered = spark.read.parquet(f"{folder}/ordered")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    offsets = parts.select(
        "part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("first_byte"),
        F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first_row"),
        F.sum("bytes").over(Window.partitionBy(F.lit(1))).alias("total"))
    inside = Window.partitionBy("part").orderBy("doc_id", "text_crc32", "row").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = ordered.select("*", F.coalesce(F.sum("size").over(inside), F.lit(0)).alias("byte"),
                            F.count("*").over(inside).alias("nth")).join(F.broadcast(offsets), "part")
    placed = placed.select(
        "doc_id", "size", "text_crc32", (F.col("first_row") + F.col("nth")).alias("place"),
        F.floor((F.col("first_byte") + F.col("byte")).cast("decimal(30,0)") * shards / F.col("total")).cast("int").alias("shard"))
    placed.write.parquet(f"{folder}/placed")
    placed = spark.read.parquet(f"{folder}/placed")
    first = placed.groupBy("shard").agg(F.min("place").alias("first"))
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"))
