"""Near duplicates by MinHash, with odd sketches to check candidates.

Two texts are linked when their sets of word shingles (five words each, unless
the caller says otherwise) have a Jaccard similarity of 0.8 or more; linked
texts form groups.

1. Texts with equal shingle sets form a class; one representative goes on.
2. 128 MinHash samples per class give 32 band keys (classes that share one are
   candidates) and an odd sketch: the samples folded into a parity bitmap.  The
   population count of two XORed bitmaps estimates how many samples differ,
   sharply where few do, so most false candidates end there.
3. What remains is confirmed on the full shingle sets.
4. Candidates of a band key are never all paired.  First each class is
   compared with the key's smallest one, which joins most groups.  Where a key
   still holds several groups, the sketches gather its classes into clusters
   that no link can leave.  Each cluster is then compared on its full sets, a
   bounded block at a time, and only links that join two groups come out.

A pair at similarity 0.8 shares no band with a probability of about 5e-8.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from capstan import session as S
from capstan.llm import words as W
from capstan.llm.components import connected

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
SAMPLES, BAND_ROWS, SKETCH_BITS = 128, 4, 512
# At similarity 0.8, 26 of 128 samples differ on average and 48 at five
# standard deviations; so many flip about 80 of the 512 bits.
MOST_BITS = 84
# Classes whose sketches, and shingles whose sets, are compared at once.
BLOCK_CLASSES = 5000
BLOCK_SHINGLES = 2_000_000
# Bits per key, rounded up to a power of two, and most bits (32 MB) of the bitmap
# that tells every task which rows are wanted.
KEY_BITS, MOST_KEY_BITS = 32, 1 << 28

_U = np.uint64
_SEEDS = W.mix(np.arange(1, 2 * SAMPLES + 1, dtype=_U))
_LONGS = T.ArrayType(T.LongType())


def _shingles(texts: W.Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every distinct shingle of ``width`` words, ordered by row.
    A text of fewer words is one shingle."""
    words = W.find_words(texts, W.byte_mask(W.WHITE_SPACE))
    first, hashes = words.windows(width)
    counts = words.counts()
    short = np.flatnonzero((counts > 0) & (counts < width))
    begin = np.searchsorted(words.row, short)
    row = np.concatenate([words.row[first], short])
    hashes = np.concatenate([hashes, words.runs(begin, begin + counts[short])])
    _, at = np.unique(W.mix(hashes + W.mix(row.astype(_U))), return_index=True)
    at = at[np.argsort(row[at], kind="stable")]
    return row[at], hashes[at]


def _grouped(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.LargeListArray.from_arrays(pa.array(bounds, pa.int64()), pa.array(values.view(np.int64))).cast(
        pa.list_(pa.int64()))


def _sketches(column, width: int):
    for first, last, texts in W.slices(column, W.lower_ascii()):
        row, hashes = _shingles(texts, width)
        sizes = np.bincount(row, minlength=texts.rows)
        filled = np.flatnonzero(sizes)
        low, high = np.zeros(texts.rows, _U), np.zeros(texts.rows, _U)
        bands = np.zeros((texts.rows, SAMPLES // BAND_ROWS), _U)
        sketch = np.zeros((texts.rows, SKETCH_BITS // 64), _U)
        if len(filled):
            begin = np.searchsorted(row, filled)
            low[filled] = np.add.reduceat(W.mix(hashes ^ _SEEDS[0]), begin)
            high[filled] = np.add.reduceat(W.mix(hashes ^ _SEEDS[1]), begin)
            flips = np.zeros(len(filled) * SKETCH_BITS, np.int64)
            own = np.arange(len(filled)) * SKETCH_BITS
            band = np.zeros(len(filled), _U)
            for k in range(SAMPLES):
                sample = np.minimum.reduceat((hashes ^ _SEEDS[k]) * (_SEEDS[SAMPLES + k] | _U(1)), begin)
                sample = W.mix(sample + _SEEDS[k])
                flips[own + (sample % _U(SKETCH_BITS)).astype(np.int64)] += 1
                band = W.mix(band + sample)
                if k % BAND_ROWS == BAND_ROWS - 1:
                    bands[filled, k // BAND_ROWS], band = band, np.zeros(len(filled), _U)
            odd = np.packbits((flips & 1).astype(np.uint8)).view(_U)
            sketch[filled] = odd.reshape(len(filled), -1)
        bounds = lambda width, used: np.concatenate([[0], np.cumsum(np.where(used, width, 0))])
        used = sizes > 0
        yield first, last, [sizes, low.view(np.int64), high.view(np.int64),
                            _grouped(bands[used].ravel(), bounds(bands.shape[1], used)),
                            _grouped(sketch[used].ravel(), bounds(sketch.shape[1], used))]


def _sets(column, width: int):
    for first, last, texts in W.slices(column, W.lower_ascii()):
        row, hashes = _shingles(texts, width)
        yield first, last, [_grouped(hashes, np.searchsorted(row, np.arange(texts.rows + 1)))]


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _differing_bits(a: str, b: str):
    return sum((F.bit_count(F.col(a)[k].bitwiseXOR(F.col(b)[k])) for k in range(SKETCH_BITS // 64)), F.lit(0))


def _perhaps_in(rows: DataFrame, key: str, wanted: DataFrame, how: str = "left_semi") -> DataFrame:
    """``rows`` whose ``key`` may be the first column of ``wanted``, a written table.

    None that is wanted is missing, and few others are there.  With ``left_anti``,
    the remaining rows.  The tasks get a bitmap of hashed keys, of bounded size, so
    the rows are not shuffled however many are wanted.
    """
    bits = min(MOST_KEY_BITS, max(1 << 15, 1 << (KEY_BITS * wanted.count()).bit_length()))

    def place(column: str):
        return F.pmod(F.xxhash64(F.col(f"`{column}`")), F.lit(bits)) + 1

    # Dealt by bucket first, or each task would send a bitmap of its own.
    maps = (wanted.select(place(wanted.columns[0]).alias("place"))
            .select(F.bitmap_bucket_number("place").alias("bucket"), F.bitmap_bit_position("place").alias("bit"))
            .repartition("bucket").groupBy("bucket").agg(F.bitmap_construct_agg("bit").alias("bitmap")))
    bit = F.bitmap_bit_position(place(key))
    byte = F.conv(F.hex(F.substring(maps["bitmap"], F.shiftright(bit, 3).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    held = F.getbit(byte, bit.bitwiseAND(F.lit(7)).cast("int")) == 1
    return rows.join(F.broadcast(maps), (F.bitmap_bucket_number(place(key)) == maps["bucket"]) & held, how)


def _confirmed(pairs: DataFrame, docs: DataFrame, width: int, path: str) -> DataFrame:
    """Those ``pairs`` (``a``, ``b``) whose full shingle sets are similar enough.

    Their ids are written under ``path`` first, to pick their texts without
    shuffling any.  A text picked in vain finds no pair.
    """
    asked = _written(pairs.select(F.explode(F.array("a", "b")).alias("asked")).distinct(), path)
    texts = _perhaps_in(docs.select(F.col("doc_id").alias("id"), "text"), "id", asked)
    sets = W.with_text_struct(texts, "text", "s", T.StructType([T.StructField("set", _LONGS)]),
                              partial(_sets, width=width), ["id"])
    # A repeated id means a repeated row, or texts that share an id: the class
    # was represented by any of them, so the union stands for the id.
    sets = sets.groupBy("id").agg(F.first("s.set").alias("set"))
    both = (pairs.join(sets.select(F.col("id").alias("b"), F.col("set").alias("set_b")), "b")
            .join(sets.select(F.col("id").alias("a"), F.col("set").alias("set_a")), "a"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return both.filter(100 * shared >= SIMILAR_PERCENT * (F.size("set_a") + F.size("set_b") - shared)).select("a", "b")


def _short_sets(column, width: int):
    """Shingle sets as 32-bit values, to compare many sets in one task."""
    for first, last, texts in W.slices(column, W.lower_ascii()):
        row, hashes = _shingles(texts, width)
        bounds = pa.array(np.searchsorted(row, np.arange(texts.rows + 1)), pa.int32())
        yield first, last, [pa.ListArray.from_arrays(bounds, pa.array((hashes >> _U(32)).astype(np.uint32).view(np.int32)))]


def _bits(sketches: pd.Series) -> np.ndarray:
    return np.concatenate(sketches.to_numpy()).astype(np.int64).view(_U).reshape(len(sketches), -1)


def _near_tree(rows: pd.DataFrame) -> pd.DataFrame:
    """For the classes of one band key (of two blocks of it): just enough pairs
    with close sketches to connect all that such pairs connect."""
    ids, sketch = rows["id"].to_numpy(), _bits(rows["sketch"])
    left, pairs = np.arange(len(ids)), []
    while len(left):
        todo, left = [left[0]], left[1:]
        while todo and len(left):
            i = todo.pop()
            close = np.bitwise_count(sketch[left] ^ sketch[i]).sum(axis=1) <= MOST_BITS
            pairs += [(ids[i], ids[k]) for k in left[close]]
            todo += left[close].tolist()
            left = left[~close]
    return pd.DataFrame(pairs, columns=["a", "b"], dtype="int64")


def _joining_links(rows: pd.DataFrame) -> pd.DataFrame:
    """Links between different groups of one cluster (of two blocks of it),
    enough to join all groups that have any."""
    ids, part = rows["id"].to_numpy(), rows["part"].to_numpy()
    names, group = np.unique(rows["component"].to_numpy(), return_inverse=True)
    sketch = _bits(rows["sketch"])
    sizes = np.array([len(s) for s in rows["set"]])
    begin = np.cumsum(sizes) - sizes
    _, shingle = np.unique(np.concatenate(rows["set"].to_numpy()), return_inverse=True)
    held = np.zeros(shingle.max() + 1, np.int32)
    lo, hi = rows["lo"].iloc[0], rows["hi"].iloc[0]
    links = []
    # Every link between groups has an end outside the largest one.
    for i in np.flatnonzero(group != np.bincount(group).argmax()):
        other = (group != group[i]) & ((part != part[i]) | (lo == hi))
        near = np.flatnonzero(other)
        near = near[np.bitwise_count(sketch[near] ^ sketch[i]).sum(axis=1) <= MOST_BITS]
        if not len(near):
            continue
        own = shingle[begin[i]: begin[i] + sizes[i]]
        held[own] = 1
        if len(near) * 4 > len(rows):
            common = np.add.reduceat(held[shingle], begin)[near]
        else:
            common = np.array([held[shingle[begin[k]: begin[k] + sizes[k]]].sum() for k in near])
        held[own] = 0
        # Different shingles rarely share a 32-bit value.  Links are confirmed
        # on full sets later, so one in doubt comes out but joins nothing yet.
        slack = 1 + sizes[i] // 5000
        similar = lambda c: 100 * c >= SIMILAR_PERCENT * (sizes[i] + sizes[near] - c)
        sure = similar(common - slack)
        for k in near[sure]:
            if group[k] != group[i]:
                links.append((min(ids[i], ids[k]), max(ids[i], ids[k])))
                group[group == group[k]] = group[i]
        links += [(min(ids[i], ids[k]), max(ids[i], ids[k])) for k in near[similar(common + slack) & ~sure]
                  if group[k] != group[i]]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _in_blocks(rows: DataFrame, blocks) -> DataFrame:
    """``rows`` once per pair of blocks (``lo``, ``hi``) that their own block
    ``part`` belongs to, so that all blocks meet."""
    return (rows.withColumn("blocks", blocks).withColumn("part", F.pmod(F.xxhash64("id"), F.col("blocks")))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .withColumn("lo", F.least("part", "other")).withColumn("hi", F.greatest("part", "other"))
            .drop("blocks", "other"))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_shingles``, ``component_id``, ``kept`` per row.

    ``component_id`` is the smallest id reachable over links, and a row is
    kept when that is its own id.  Null texts and texts without words are
    linked with nothing.  A row without an id has no component and is kept.
    Ids must be whole numbers; rows that repeat an id are judged each by its
    own text.
    """
    spark = docs.sparkSession
    folder = S.work_dir(spark, "near_duplicates")
    slim = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.xxhash64(f"`{text}`").alias("text_hash"),
                       F.col(f"`{text}`").alias("text"))
    fields = [T.StructField("n_shingles", T.LongType()), T.StructField("low", T.LongType()),
              T.StructField("high", T.LongType()), T.StructField("bands", _LONGS), T.StructField("sketch", _LONGS)]
    sketched = _written(W.with_text_struct(slim, "text", "s", T.StructType(fields),
                                           partial(_sketches, width=shingle_words),
                                           ["doc_id", "text_hash"]).select("doc_id", "text_hash", "s.*"),
                        f"{folder}/sketches")
    # One representative per set of shingles.
    classes = _written(
        sketched.filter((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
        .groupBy("low", "high").agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands"),
                                    F.first("sketch").alias("sketch")), f"{folder}/classes")
    sketch = classes.groupBy("id").agg(F.first("sketch").alias("sketch"))
    keys = classes.select("id", F.explode("bands").alias("key"))
    heads = keys.groupBy("key").agg(F.min("id").alias("head"), F.count("*").alias("n")).filter("n > 1")
    shared = _written(keys.join(heads, "key"), f"{folder}/shared")

    def near(pairs: DataFrame) -> DataFrame:
        return (pairs.join(sketch.select(F.col("id").alias("b"), F.col("sketch").alias("sketch_b")), "b")
                .join(sketch.select(F.col("id").alias("a"), F.col("sketch").alias("sketch_a")), "a")
                .filter(_differing_bits("sketch_a", "sketch_b") <= MOST_BITS).select("a", "b"))

    heads_first = shared.filter("id > head").select(F.col("head").alias("a"), F.col("id").alias("b")).distinct()
    checked = _written(near(heads_first), f"{folder}/checked-0")
    links = _written(_confirmed(checked, slim, shingle_words, f"{folder}/asked-0"), f"{folder}/links-0")
    component = connected(links, f"{folder}/groups-0")
    # Keys that still hold several groups.  Keys with the same members are one,
    # and a key of two is settled already.
    grouped = shared.select("key", "id", "n").filter("n > 2").join(component, "id", "left").withColumn(
        "component", F.coalesce("component", "id"))
    spread = grouped.groupBy("key").agg(
        F.count("*").alias("n"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("sum"),
        F.min("component").alias("m"), F.max("component").alias("x")).filter("m < x")
    open_keys = spread.groupBy("n", "sum").agg(F.min("key").alias("key")).select("key")
    dealt = _in_blocks(grouped.select("key", "id", "n").join(open_keys, "key"), F.ceil(F.col("n") / BLOCK_CLASSES))
    near_pairs = _written(dealt.select("key", "lo", "hi", "id").join(sketch, "id").groupBy("key", "lo", "hi")
                          .applyInPandas(_near_tree, "a long, b long").distinct(), f"{folder}/near")
    members = (near_pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
               .join(connected(near_pairs, f"{folder}/clusters").withColumnRenamed("component", "cluster"), "id", "left")
               .join(component, "id", "left")
               .select("id", F.coalesce("cluster", "id").alias("cluster"), F.coalesce("component", "id").alias("component")))
    unsettled = members.groupBy("cluster").agg(F.min("component").alias("m"), F.max("component").alias("x")).filter("m < x")
    members = _written(members.join(unsettled.select("cluster"), "cluster"), f"{folder}/members")
    texts = _perhaps_in(slim, "doc_id", members.select("id"))
    sets = _written(W.with_text_struct(
        texts, "text", "s", T.StructType([T.StructField("set", T.ArrayType(T.IntegerType()))]),
        partial(_short_sets, width=shingle_words), ["doc_id"])
        .groupBy(F.col("doc_id").alias("id")).agg(F.first("s.set").alias("set")).join(sketch, "id"), f"{folder}/sets")
    weight = members.join(sets.select("id", F.size("set").alias("size")), "id").groupBy("cluster").agg(
        F.ceil(F.sum("size") / BLOCK_SHINGLES).alias("blocks"))
    dealt = _in_blocks(members.join(weight, "cluster"), F.col("blocks")).join(sets, "id")
    joining = _written(dealt.groupBy("cluster", "lo", "hi").applyInPandas(_joining_links, "a long, b long").distinct(),
                       f"{folder}/joining")
    links = links.unionByName(_confirmed(joining, slim, shingle_words, f"{folder}/asked-1"))
    component = connected(links, f"{folder}/groups-1")
    classes = classes.select("low", "high", "id").join(component, "id", "left").select(
        "low", "high", F.coalesce("component", "id").alias("component"))
    return (sketched.select("doc_id", "text_hash", "n_shingles", "low", "high")
            .join(classes, ["low", "high"], "left")
            .select("doc_id", "text_hash", "n_shingles",
                    F.when(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0), F.col("component"))
                    .otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def without_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                            shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one row left of each group; rows equal in id and text count once.

    Rows that go and rows that repeat are found from their ids and hashes.  Only
    they, and the few rows mistaken for them at first, are shuffled with their texts.
    """
    spark = docs.sparkSession
    found = near_duplicates(docs, doc_id, text, shingle_words).groupBy("doc_id", "text_hash").agg(
        F.min("kept").alias("stays"), F.count("*").alias("times")).filter("not stays or times > 1")
    name = W.fresh_name(docs.columns, "row_key")
    marked = _written(found.select(F.struct("doc_id", "text_hash").alias(name), "stays"), S.work_dir(spark, "marked_rows"))
    keyed = docs.withColumn(name, F.struct(F.col(f"`{doc_id}`").cast("long").alias("doc_id"),
                                           F.xxhash64(f"`{text}`").alias("text_hash")))
    unmarked = _perhaps_in(keyed, name, marked.select(name), "left_anti")
    doubtful = _perhaps_in(keyed, name, marked.select(name))
    once = doubtful.join(marked.select(name), name, "left_anti")
    repeated = doubtful.join(marked.filter("stays").select(name), name, "left_semi").dropDuplicates([name])
    return unmarked.unionByName(once).unionByName(repeated).drop(name)
