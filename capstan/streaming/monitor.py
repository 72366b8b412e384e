"""Due-video monitoring as a stateful stream.

For each day folder and video the stream keeps the facts the batch due rule
needs: sighted or not, the last post-broadcast and engagement checks, whether the
engagement history was ever live, and the earliest complete links.  It emits the
video once ``last_check + cooldown`` has passed and a link is known, each
``(day, video, last_check)`` once.  State is dropped seven days after its day
folder ends; a video that is due by then is emitted first.

The clock is the newest capture time seen so far.  It runs as the stream's
watermark without any delay, carried by rows of its own, so a timer fires in the
first batch after its time.  The facts themselves carry no event time: none is
ever too late to count.

Facts are folded where they are read, one small row or three per video and day
for each Arrow batch, so a video that fills a tenth of the archive does not fill
one task.  The videos of a day are dealt into a few parts, and each part keeps its
state together: a call of the state function costs far more than a video, so one
call advances all videos of a part.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from capstan import session as S
from capstan.operators import live as L
from capstan.operators.monitoring import ENGAGEMENT, POST_BROADCAST, engagement_complete, post_broadcast_complete
from capstan.sources.tables import TABLE_SCHEMAS
from capstan.streaming.replay import table_stream

KEY = ["capture_date", "video_id"]
# Parts that the videos of one day are dealt into.
DAY_PARTS = 16
# Largest values count; -1 is none.  Times are epoch microseconds.
LATEST = ["sighted", "pb_last", "eng_last", "eng_live"]
LINK = ["link_source", "link_us", "link_id", "link"]
FACT_SCHEMA = ("capture_date date, video_id string, sighted int, pb_last long, eng_last long, eng_live int, "
               "link_source string, link_us long, link_id string, link string, clock timestamp")
# Both are Arrow tables: one row per video, and one per video and source of a link.
STATE_SCHEMA = "videos binary, links binary"
OUTPUT_SCHEMA = (
    "capture_date date, video_id string, last_check long, check_source string, page_url string, due_at long"
)


def monitoring_facts(captures: DataFrame) -> DataFrame:
    """What each sighting and page says about its video, and the time of every capture."""
    r_us = F.unix_micros("r_time")

    def facts(rows: DataFrame, complete: Column | None = None, **latest: Column) -> DataFrame:
        def linked(value: Column | str, kind: str) -> Column:
            return (F.lit(None) if complete is None else F.when(complete, value)).cast(kind)

        source = ENGAGEMENT if "eng_last" in latest else POST_BROADCAST
        return rows.select(
            *KEY, *[latest.get(c, F.lit(-1)).cast("long" if c.endswith("last") else "int").alias(c) for c in LATEST],
            linked(F.lit(source), "string").alias("link_source"), linked(r_us, "long").alias("link_us"),
            linked(F.col("capture_id"), "string").alias("link_id"),
            (linked(F.col("video_link"), "string") if complete is not None else F.lit(None).cast("string")).alias("link"),
            F.lit(None).cast("timestamp").alias("clock"))

    sighted = L.live_snapshot_rows(captures).filter((F.col("status") == L.OK) & (F.col("video_id") != ""))
    pages = L.post_broadcast_rows(captures).filter(F.col("video_id").isNotNull())
    details = L.engagement_rows(captures).filter(F.col("video_id").isNotNull())
    times = captures.select(*[F.lit(None).cast(kind).alias(c) for c, kind in
                              (part.split(" ") for part in FACT_SCHEMA.split(", ")[:-1])], F.col("captured_at").alias("clock"))
    return (facts(sighted, sighted=F.lit(1))
            .unionByName(facts(pages, post_broadcast_complete(), pb_last=r_us))
            .unionByName(facts(details, engagement_complete(), eng_last=r_us,
                               eng_live=F.coalesce(F.col("is_live_streaming"), F.lit(True)).cast("int")))
            .unionByName(times))


def _latest(facts: pd.DataFrame, key: list[str], columns: list[str] = LATEST) -> pd.DataFrame:
    return facts.groupby(key, as_index=False, sort=False)[columns].max()


def _first_links(facts: pd.DataFrame, key: list[str]) -> pd.DataFrame:
    return facts[facts["link"].notna()].sort_values(["link_us", "link_id"]).drop_duplicates([*key, "link_source"])


def _fold(batches):
    """Per batch: the latest values and first links of each video and day, and the newest time."""
    for pdf in batches:
        facts = pdf[pdf["video_id"].notna()]
        newest = pdf.loc[pdf["clock"].notna(), "clock"].nlargest(1).to_frame()
        parts = (_latest(facts, KEY), _first_links(facts, KEY), newest)
        yield pd.concat([part.reindex(columns=pdf.columns).astype(object) for part in parts if len(part)] or [pdf[:0]])


def _packed(table: pd.DataFrame) -> bytes:
    batch = pa.RecordBatch.from_pandas(table, preserve_index=False)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpacked(data: bytes) -> pd.DataFrame:
    return pa.ipc.open_stream(data).read_pandas()


def _state_function(cooldown: int, days: int, host: str):
    def advance(key, batches, state):
        capture_date, _ = key
        if capture_date is None:  # only moves the clock
            return
        videos, links = map(_unpacked, state.get) if state.exists else (None, None)
        for pdf in batches:
            if len(pdf):
                # ``emitted`` is the last check that a video was emitted for, and only the state knows it.
                videos = _latest(pd.concat([videos, pdf[["video_id", *LATEST]].assign(emitted=-1)]), ["video_id"],
                                 [*LATEST, "emitted"])
                found = pdf.loc[pdf["link"].notna(), ["video_id", *LINK]].astype({"link_us": "int64"})
                links = _first_links(pd.concat([links, found]), ["video_id"])
        if videos is None:
            return
        now = state.getCurrentWatermarkMs()
        day_end = dt.datetime.combine(capture_date, dt.time(), dt.timezone.utc) + dt.timedelta(days=1)
        expires = int((day_end + dt.timedelta(days=days)).timestamp() * 1000)

        by_source = {source: videos["video_id"].map(links[links["link_source"] == source].set_index("video_id")["link"])
                     for source in (POST_BROADCAST, ENGAGEMENT)}
        link = by_source[POST_BROADCAST].where(by_source[POST_BROADCAST].notna(), by_source[ENGAGEMENT])
        from_pb = videos["pb_last"] >= 0
        from_eng = ~from_pb & (videos["eng_last"] >= 0) & (videos["eng_live"] != 1)
        last_check = (videos["pb_last"].where(from_pb, videos["eng_last"]) // 1_000_000).where(from_pb | from_eng, 0)
        waiting = (videos["sighted"] == 1) & link.notna() & (videos["emitted"] != last_check)
        # At the latest before the state expires, even when the clock jumped past both.
        due = waiting & ((last_check + cooldown) * 1000 <= now)
        videos["emitted"] = videos["emitted"].where(~due, last_check)
        if now >= expires:
            state.remove()
        else:
            later = (last_check[waiting & ~due] + cooldown) * 1000
            state.update((_packed(videos), _packed(links)))
            # Fires once the clock is past it.
            state.setTimeoutTimestamp(max(min([expires, *later.nsmallest(1).tolist()]) - 1, now))
        if due.any():
            source = pd.Series("none", videos.index).mask(from_pb, POST_BROADCAST).mask(from_eng, ENGAGEMENT)
            yield pd.DataFrame({
                "capture_date": capture_date, "video_id": videos["video_id"], "last_check": last_check,
                "check_source": source, "page_url": [url if "https:" in str(url) else f"{host}{url}" for url in link],
                "due_at": last_check + cooldown})[due]

    return advance


def due_stream(captures: DataFrame, cooldown: int = 900, days: int = 7,
               host: str = "https://www.social.example") -> DataFrame:
    """The due-video stream over a stream of live captures."""
    facts = monitoring_facts(captures).mapInPandas(_fold, FACT_SCHEMA).withWatermark("clock", "0 seconds")
    part = F.when(F.col("video_id").isNotNull(), F.pmod(F.xxhash64("video_id"), F.lit(DAY_PARTS)))
    return facts.withColumn("part", part).groupBy("capture_date", "part").applyInPandasWithState(
        _state_function(cooldown, days, host), OUTPUT_SCHEMA, STATE_SCHEMA, "append",
        GroupStateTimeout.EventTimeTimeout,
    )


def due_videos_stream(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Run ``live_captures`` as a stream through the due-video monitor; return
    every emitted due video.  When the stream has caught up, a final batch
    without data fires the timers up to the newest capture.
    Rerunning with the same ``work`` folder resumes from the checkpoint."""
    work = work or S.work_dir(spark, "due_stream")
    stream = table_stream(spark, data_dir, "live_captures", TABLE_SCHEMAS["live_captures"])
    query = due_stream(stream).writeStream.format("parquet").option("path", f"{work}/due").option(
        "checkpointLocation", f"{work}/checkpoint").outputMode("append").trigger(availableNow=True).start()
    query.awaitTermination()
    return spark.read.schema(OUTPUT_SCHEMA).parquet(f"{work}/due")
