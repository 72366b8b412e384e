"""Each account and post once, the first time any capture names it.

The stream extracts entity keys from every profile capture and deduplicates
them with streaming ``dropDuplicates`` and no watermark: the set of seen
entities never expires.  Its state lives in the RocksDB state store, which
keeps it on local disk with checkpointed snapshots rather than in executor
memory, since it grows with every new account and post.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capstan import session as S
from capstan.functions import json as J
from capstan.operators.profiles import PROFILE, TIMELINE_PAGE, USER_SEARCH
from capstan.sources.tables import TABLE_SCHEMAS
from capstan.streaming.replay import table_stream

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def entity_keys(captures: DataFrame) -> DataFrame:
    """``(entity_kind, entity_key, captured_at)`` named by each capture."""
    v = J.parse("body")
    kind = F.col("kind")
    search_pks = F.when(kind == USER_SEARCH, F.transform(
        J.get(v, "$.users", "array<variant>"), lambda u: J.get(u, "$.user.pk", "string")))
    media = F.when(kind == PROFILE, J.get(v, "$.user.media.nodes", "array<variant>")).when(
        kind == TIMELINE_PAGE, J.get(v, "$.media.nodes", "array<variant>"))
    node_codes = F.transform(media, lambda n: J.get(n, "$.code", "string"))
    accounts = F.concat(F.array(F.col("user_id")), F.coalesce(search_pks, F.array().cast("array<string>")))
    posts = F.concat(F.array(F.col("code")), F.coalesce(node_codes, F.array().cast("array<string>")))
    entities = F.concat(
        F.transform(accounts, lambda k: F.struct(F.lit("account").alias("entity_kind"), k.alias("entity_key"))),
        F.transform(posts, lambda k: F.struct(F.lit("post").alias("entity_kind"), k.alias("entity_key"))),
    )
    return captures.select(F.explode(entities).alias("e"), "captured_at").select(
        "e.entity_kind", "e.entity_key", F.col("captured_at").alias("first_seen_at")
    ).filter(F.col("entity_key").isNotNull())


def start_first_seen(stream: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    spark = stream.sparkSession
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    firsts = entity_keys(stream).dropDuplicates(["entity_kind", "entity_key"])
    writer = firsts.writeStream.format("parquet").option("path", out_dir).option(
        "checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def first_seen_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Run ``profile_captures`` as a stream through the first-seen job; return
    its output.

    Running it again with the same ``work`` folder resumes from the checkpoint
    and emits no entity twice.
    """
    work = work or S.work_dir(spark, "first_seen")
    stream = table_stream(spark, data_dir, "profile_captures", TABLE_SCHEMAS["profile_captures"])
    start_first_seen(stream, f"{work}/entities", f"{work}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{work}/entities").select("entity_kind", "entity_key", "first_seen_at")
