"""Corpus runs: read ``documents`` (and its companion tables) from a data folder
and apply one operator with production parameters.

Each function takes ``(spark, data_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from capstan import session as S
from capstan.llm import byte_pairs as B
from capstan.llm import contamination as C
from capstan.llm import language as L
from capstan.llm import near_duplicates as N
from capstan.llm import pieces as P
from capstan.llm import quality as Q
from capstan.llm import secret_spans as X
from capstan.llm import shards as H
from capstan.llm import surrogates as U
from capstan.llm import toxicity as T
from capstan.sources.tables import table_path


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: word, symbol and repetition counts, and whether it is worth keeping."""
    path = S.work_dir(spark, "quality")
    Q.measure(_read(spark, data_dir, "documents"), keep=["doc_id", "lang", "source"]).write.parquet(path)
    measured = spark.read.parquet(path)
    return Q.judge(measured, Q.usual_ranges(measured)).select(
        "doc_id", *[f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                             "base_failed")], "kept")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the group of near duplicates by four-word shingles it belongs to, and whether it stays."""
    return N.near_duplicates(_read(spark, data_dir, "documents"), shingle_words=4).select(
        "doc_id", "n_shingles", "component_id", "kept")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words inside passages of the ``benchmark`` table, and the items found."""
    found = C.find_passages(_read(spark, data_dir, "documents"), _read(spark, data_dir, "benchmark"), keep=["doc_id"])
    items = F.col("passages.items")
    return found.select("doc_id", "passages.n_words", "passages.n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), "passages.contaminated",
                        "passages.spans")


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: number and digest of its SentencePiece ids, and digest of the text they decode to."""
    made = P.encode_and_decode(_read(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"),
                               keep=["doc_id"])
    ids = F.array_join(F.col("pieces.ids").cast("array<string>"), " ")
    return made.select("doc_id", F.size("pieces.ids").cast("long").alias("n_tokens"),
                       F.sha2(ids, 256).alias("ids_sha256"), F.sha2("pieces.decoded", 256).alias("decoded_sha256"))


def byte_pair_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: number and digest of its byte-level BPE ids, and digest of the bytes they decode to."""
    made = B.encode_and_decode(_read(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"), keep=["doc_id"])
    return made.select("doc_id", (F.octet_length("tokens.ids") / B.IDS.itemsize).cast("long").alias("n_tokens"),
                       F.sha2("tokens.ids", 256).alias("ids_sha256"), F.sha2("tokens.decoded", 256).alias("decoded_sha256"))


def secrets_in_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: secrets found by each pattern, and all spans with those of the tagger."""
    docs = _read(spark, data_dir, "documents")
    spans = F.col("secrets.spans")

    def joined(part):
        return F.array_join(F.transform(part, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return X.find_secrets(docs, X.train(docs), keep=["doc_id"]).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(joined(F.filter(spans, lambda s: s["kind"] != "tagged")), 256).alias("base_sha256"),
        joined(spans).alias("spans"))


def _learnable(docs: DataFrame, folds: int, held_out: int):
    """Rows a model may learn from: all but one fold of the documents, by id."""
    return docs.filter(F.crc32(F.col("doc_id").cast("string")) % folds != held_out)


def _held_out(folds: int, held_out: int):
    return (F.crc32(F.col("doc_id").cast("string")) % folds == held_out).alias("held_out")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: the language its text is written in, learned from three quarters of the documents."""
    docs = _read(spark, data_dir, "documents")
    models = L.train(_learnable(docs, 4, 2), tokenizer_file("piece_bpe_32k.model"))
    return L.identify(docs, models, keep=["doc_id"]).select(
        "doc_id", _held_out(4, 2), F.col("language.name").alias("lang_pred"), "language.score")


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: how toxic its text is, learned from four fifths of the ``labels``."""
    docs = _read(spark, data_dir, "documents")
    labelled = _learnable(docs, 5, 0).join(_read(spark, data_dir, "labels").select("doc_id", "toxic"), "doc_id")
    grammar = T.learn(labelled)
    return T.score(docs, grammar, keep=["doc_id"]).select(
        "doc_id", _held_out(5, 0), "toxicity.score", (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"))


def shard_plan(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Per document: its size, its shard among ``shards`` of equal bytes, and its place there."""
    placed = H.balanced_shards(_read(spark, data_dir, "documents"), shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def private_data_replaced(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """Documents with surrogates for personal data.  The key is that of the
    setting ``spark.capstan.surrogate.key`` unless given; without either, each
    run draws a new one."""
    key = key or spark.conf.get("spark.capstan.surrogate.key", None) or uuid.uuid4().hex
    return U.replace_entities(_read(spark, data_dir, "documents").select("doc_id", "text"), key)
