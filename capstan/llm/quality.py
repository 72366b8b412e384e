"""Quality rules whose thresholds follow the data.

Fixed rules reject a text that is too short or mostly repeats itself.  The
other measures (share of symbols, of capital letters, of repeated lines and of
repeated words) have no fixed cutoff: their usual range is read from mergeable
quantile sketches for each language and source, and a text far above the range
of its own group is rejected.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capstan import session as S
from capstan.llm import words as W

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = b"#*$%&|<>"

# A value is far above its group when it exceeds the third quartile by more
# than SPREADS times the distance between the quartiles.  The least distance
# keeps a group of nearly equal texts from rejecting slight deviations.
SPREADS = 3.0
LEAST_SPREAD = {"symbol_share": 0.02, "capital_share": 0.05, "repeated_line_share": 0.15, "repeated_word_share": 0.15}
# The quartiles of a group are averaged with those of its language, which count
# as much as this many texts; those of a language likewise with the corpus's.
PRIOR_TEXTS = 10
SKETCH_K = 400

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_lines"]


def _measure(column):
    space, line = W.byte_mask(W.WHITE_SPACE), W.byte_mask(b"\n")
    symbol, capital = ~W.byte_mask(SYMBOLS), np.zeros(256, dtype=bool)
    capital[65:91] = True
    for first, last, texts in W.slices(column):
        words = W.find_words(texts, space)
        data = texts.data
        inside = space[data]
        # Lines that hold a word, and those equal to an earlier one of the row.
        lines = W.find_words(texts, line)
        seen = np.concatenate([[0], np.cumsum(inside)])
        worded = seen[lines.end] > seen[lines.start]
        row, keys = lines.row[worded], W.mix(lines.hash[worded] + lines.row[worded].astype(np.uint64))
        n_lines = np.bincount(row, minlength=texts.rows)
        _, at = np.unique(keys, return_index=True)
        dup_lines = n_lines - np.bincount(row[at], minlength=texts.rows)
        # Words inside a three-word window that the row holds more than once.
        start, window = words.windows(3)
        _, group, size = np.unique(W.mix(window + words.row[start].astype(np.uint64)), return_inverse=True,
                                   return_counts=True)
        repeated = np.zeros(len(words.row), dtype=bool)
        again = start[size[group] > 1]
        for k in range(3):
            repeated[again + k] = True
        yield first, last, [
            words.counts(),
            texts.per_row(inside & ((data & 0xC0) != 0x80)),
            texts.per_row(symbol[data]),
            dup_lines,
            np.bincount(words.row[repeated], minlength=texts.rows),
            texts.per_row(capital[data]),
            n_lines,
        ]


def measure(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` (all by default) and a last struct column
    of counts and shares, called ``quality`` (with underscores before it when
    ``docs`` has that name already).

    Words are runs of anything but white space.  A null text has no words.
    """
    name = W.fresh_name(docs.columns, "quality")
    counted = W.with_text_struct(docs, text, name, T.StructType([T.StructField(c, T.LongType()) for c in _COUNTS]),
                                 _measure, keep)
    count = {c: F.col(f"{name}.{c}") for c in _COUNTS}

    def share(part: str, whole: str):
        return F.coalesce(F.try_divide(count[part], count[whole]), F.lit(0.0))

    base_failed = (count["n_words"] < MIN_WORDS) | (
        100 * count["n_repeat_words"] > MAX_REPEAT_PERCENT * count["n_words"])
    return counted.withColumn(name, F.struct(
        *[v.alias(k) for k, v in count.items()],
        share("n_symbols", "word_chars").alias("symbol_share"),
        share("n_capitals", "word_chars").alias("capital_share"),
        share("n_dup_lines", "n_lines").alias("repeated_line_share"),
        share("n_repeat_words", "n_words").alias("repeated_word_share"),
        base_failed.alias("base_failed")))


def usual_ranges(measured: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """The highest usual value of each share, per language and source.

    One quantile sketch per group is built where the rows lie and merged, then
    merged again into sketches per language and for the corpus.  The more texts
    a group has, the less its language counts.  Texts that fail the fixed rules
    do not count.
    """
    quality = measured.columns[-1]
    base = measured.filter(~F.col(f"{quality}.base_failed"))
    groups = base.groupBy(F.col(f"`{lang}`").alias("lang"), F.col(f"`{source}`").alias("source")).agg(
        F.count("*").alias("n"),
        *[F.kll_sketch_agg_double(f"{quality}.{m}", F.lit(SKETCH_K)).alias(m) for m in LEAST_SPREAD])
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(m, F.lit(SKETCH_K)).alias(m) for m in LEAST_SPREAD]]

    def quartiles(sketches: DataFrame, name: str, *keys) -> DataFrame:
        return sketches.select(*keys, F.struct("n", *[
            F.array(*[F.kll_sketch_get_quantile_double(m, F.lit(q)) for q in (0.25, 0.75)]).alias(m)
            for m in LEAST_SPREAD]).alias(name))

    def blended(name: str, m: str, k: int, wider):
        n = F.col(f"{name}.n")
        return (n * F.col(f"{name}.{m}")[k] + PRIOR_TEXTS * wider) / (n + PRIOR_TEXTS)

    limits = []
    for m, least in LEAST_SPREAD.items():
        low, high = (blended("own", m, k, blended("by_lang", m, k, F.col(f"corpus.{m}")[k])) for k in (0, 1))
        limits.append((high + SPREADS * F.greatest(high - low, F.lit(least))).alias(m))
    own = quartiles(groups, "own", "lang", "source")
    by_lang = quartiles(groups.groupBy("lang").agg(*merged), "by_lang", F.col("lang").alias("l"))
    corpus = quartiles(groups.agg(*merged), "corpus", F.lit(1).alias("one"))
    return (own.join(by_lang, own["lang"].eqNullSafe(by_lang["l"]), "left")
            .withColumn("one", F.lit(1)).join(corpus, "one", "left")
            .select("lang", "source", F.struct(*limits).alias("limit")))


def judge(measured: DataFrame, ranges: DataFrame, lang: str = "lang", source: str = "source") -> DataFrame:
    """``measured`` with a last column: whether each text is worth keeping.

    A text fails by the fixed rules, or when one of its shares lies above the
    usual range of its language and source.  Rows with a null language or
    source form groups of their own.
    """
    quality = measured.columns[-1]
    kept = W.fresh_name(measured.columns, "kept")
    m = measured.alias("m")
    r = ranges.select(F.struct("lang", "source").alias("range_of"), "limit").alias("r")
    joined = m.join(r, F.col(f"m.`{lang}`").eqNullSafe(F.col("r.range_of.lang"))
                    & F.col(f"m.`{source}`").eqNullSafe(F.col("r.range_of.source")), "left")
    above = F.lit(False)
    for share in LEAST_SPREAD:
        above = above | F.coalesce(F.col(f"m.{quality}.{share}") > F.col(f"r.limit.{share}"), F.lit(False))
    return joined.select("m.*", (~F.col(f"m.{quality}.base_failed") & ~above).alias(kept))


def good_documents(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """The rows of ``docs`` worth keeping.

    The measured documents are written once, since the ranges must be known
    before the first row can be judged.  The ranges are written too: Spark then
    knows how few they are, and does not shuffle the texts to join them.
    """
    spark, path = docs.sparkSession, S.work_dir(docs.sparkSession, "quality")
    measure(docs, text).write.parquet(f"{path}/measured")
    measured = spark.read.parquet(f"{path}/measured")
    usual_ranges(measured, lang, source).write.parquet(f"{path}/ranges")
    judged = judge(measured, spark.read.parquet(f"{path}/ranges"), lang, source)
    return judged.filter(F.col(judged.columns[-1])).select(*[F.col(f"`{c}`") for c in docs.columns])
