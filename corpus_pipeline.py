"""A training corpus from ``documents``, in stages.

``run`` applies ``STAGES`` in order.  Each stage is a function of (spark, docs,
data_dir); its result is written as Parquet and read again as the next one's
documents, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capstan import session as S
from capstan.llm import contamination, near_duplicates, pieces, quality, secret_spans
from capstan.llm.runs import tokenizer_file
from capstan.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    return quality.good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents free of ``benchmark`` passages: mostly copied ones go, others lose the passage."""
    return _counted(contamination.without_passages(docs, spark.read.parquet(table_path(data_dir, "benchmark"))))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with the secrets in their texts masked."""
    return _counted(secret_spans.mask_secrets(docs, secret_spans.train(docs)))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The SentencePiece ids of each document."""
    made = pieces.encode_and_decode(docs, tokenizer_file("piece_bpe_32k.model"), keep=["doc_id", "lang", "source"],
                                    decode=False)
    return made.select("doc_id", "lang", "source", F.col("pieces.ids").alias("ids"),
                       F.size("pieces.ids").alias("n_tokens"))


def _counted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars`` counted anew, as their texts may have changed."""
    return docs.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("secrets", mask_secrets),
    ("pieces", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; returns what the last one wrote."""
    folder = S.work_dir(spark, "corpus")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
