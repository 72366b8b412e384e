"""Small sides of joins are known to be small, so that texts stay where they lie, and Python gets them in small batches."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capstan import session as S
from capstan.llm import near_duplicates, quality
from capstan.llm import words as W


@pytest.fixture
def small_broadcasts(spark):
    """At most 20 KB are broadcast, so small test tables behave like large ones."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "20KB")
    yield
    spark.conf.set(name, before)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_usual_ranges_join_without_shuffled_texts(spark, small_broadcasts):
    words = random.Random(1)
    rows = [(n, " ".join(f"w{words.randrange(10**8)}" for _ in range(100)), "en", "web") for n in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    good = quality.good_documents(docs)
    assert "SortMergeJoin" not in _plan(good) and "BroadcastHashJoin" in _plan(good)
    assert good.count() == 600


def test_texts_of_candidates_are_picked_without_shuffling_all(spark, small_broadcasts, tmp_path):
    docs = spark.range(200).select(F.col("id").alias("doc_id"), F.lit("one text of six words here").alias("text"))
    pairs = spark.range(200).select(F.col("id").alias("a")).crossJoin(spark.range(200).select(F.col("id").alias("b")))
    pairs.filter("a < b").withColumn("salt", F.xxhash64("a", "b")).write.parquet(f"{tmp_path}/pairs")
    pairs = spark.read.parquet(f"{tmp_path}/pairs").select("a", "b")
    links = near_duplicates._confirmed(pairs, docs, 5, f"{tmp_path}/asked")
    semi = [line for line in _plan(links).splitlines() if "LeftSemi" in line]
    assert semi and all("BroadcastHashJoin" in line for line in semi)
    assert links.count() == 200 * 199 // 2


@pytest.fixture
def tiny_broadcasts(spark):
    """Nothing is small enough to broadcast by its size, as with long lists of ids."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "1")
    yield
    spark.conf.set(name, before)


def test_texts_of_many_candidates_are_picked_without_shuffling_all(spark, tiny_broadcasts, tmp_path):
    docs = spark.range(1000).select(F.col("id").alias("doc_id"), F.lit("one text of six words here").alias("text"))
    pairs = spark.range(100).select((F.col("id") * 2).alias("a"), (F.col("id") * 2 + 1).alias("b"))
    links = near_duplicates._confirmed(pairs, docs, 5, f"{tmp_path}/asked")
    semi = [line for line in _plan(links).splitlines() if "LeftSemi" in line]
    assert semi and all("BroadcastHashJoin" in line for line in semi)
    assert {tuple(r) for r in links.collect()} == {(n, n + 1) for n in range(0, 200, 2)}


def test_rows_perhaps_wanted_are_all_wanted_ones_and_few_others(spark, tmp_path):
    rows = spark.range(-5000, 5000).withColumn("bucket", F.lit("a column of the rows"))
    spark.range(-5000, 5000, 10).write.parquet(f"{tmp_path}/wanted")
    wanted = spark.read.parquet(f"{tmp_path}/wanted")
    found = [r.id for r in near_duplicates._perhaps_in(rows, "id", wanted).collect()]
    rest = [r.id for r in near_duplicates._perhaps_in(rows, "id", wanted, "left_anti").collect()]
    assert set(range(-5000, 5000, 10)) <= set(found) and len(found) < 1000 + 500
    assert sorted(found + rest) == list(range(-5000, 5000))
    none = wanted.filter("id is null")
    assert near_duplicates._perhaps_in(rows, "id", none).count() == 0
    assert near_duplicates._perhaps_in(rows, "id", none, "left_anti").count() == 10_000


def test_only_marked_texts_are_shuffled_to_leave_near_duplicates_out(spark, tiny_broadcasts):
    words = random.Random(2)
    texts = [" ".join(f"w{words.randrange(10**8)}" for _ in range(40)) for _ in range(300)]
    rows = [*enumerate(texts), (1000, texts[0]), (1001, texts[1]), (5, texts[5]), (None, texts[7]), (None, texts[7])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = near_duplicates.without_near_duplicates(docs)
    anti = [line for line in _plan(left).splitlines() if "LeftAnti" in line]
    assert any("BroadcastHashJoin" in line for line in anti)
    assert sorted(left.collect(), key=str) == sorted(
        spark.createDataFrame([*enumerate(texts), (None, texts[7])], docs.schema).collect(), key=str)


def test_long_texts_reach_python_in_batches_of_bounded_size(spark):
    docs = spark.range(0, 40, 1, 1).select(F.repeat(F.lit("long text "), 50_000).alias("text"))

    def batch_size(column):
        yield 0, len(column), [pa.array([column.nbytes] * len(column))]

    sized = W.with_text_struct(docs, "text", "batch", T.StructType([T.StructField("size", T.LongType())]), batch_size, [])
    sizes = [r.batch["size"] for r in sized.collect()]
    assert len(sizes) == 40 and max(sizes) < (4 << 20) + 600_000


def test_a_bound_of_the_session_is_kept(spark):
    spark.conf.set(S.BATCH_SETTING, "1000000")
    try:
        S.bound_batches(spark)
        assert spark.conf.get(S.BATCH_SETTING) == "1000000"
    finally:
        spark.conf.unset(S.BATCH_SETTING)
