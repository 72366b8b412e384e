"""The tree of shared beginnings of conversations.

A node is a distinct sequence of first turns; the root is the empty one.  The
tree tells how much text is saved when shared beginnings are stored or computed
once.

1. A turn becomes two hashes of its place, role and text.  The exclusive or of the
   first ``d`` turns' hashes names a node at depth ``d``; taking a turn's own hashes
   out again names the parent.
2. Equal whole conversations collapse to one weighted sequence, named by the
   smallest ``conv_id``.  Only those are spelled out into beginnings.
3. A sequence that is a proper beginning of another one is no leaf: an anti-join
   finds the leaves.
4. Beginnings are aggregated with their weights.  A node belongs to the sequence
   of its smallest member; what each sequence owns is always its tail, so sums
   over subtrees need no walk through the tree.

Conversations are numbered in pieces of the global order, with totals carried
over from piece to piece, so a long one is spread over many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from capstan import session as S

NODE = ["depth", "key", "key2"]
PIECE = ["conv_id", "piece"]


@dataclass
class PrefixTree:
    """``nodes`` has one row per node: ``depth``, ``key`` and ``key2`` name it;
    ``conv_id`` is its smallest member, ``parent_conv_id`` that of its parent
    (null for the root), ``n_convs`` counts members, ``n_children`` and ``n_leaves``
    the nodes below it, and ``saved_chars`` the text saved in its subtree.

    ``ends`` has one row per conversation: the node it ends at."""

    nodes: DataFrame
    ends: DataFrame


def _running(turns: DataFrame, sums: list[str] = [], xors: list[str] = []) -> DataFrame:
    """``turns`` with the running total of each named column within its conversation."""
    inside = Window.partitionBy(*PIECE).orderBy("row")
    earlier = Window.partitionBy("conv_id").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    steps = [(c, F.sum) for c in sums] + [(c, F.bit_xor) for c in xors]
    totals = turns.groupBy(*PIECE).agg(*[f(c).alias(c) for c, f in steps])
    carried = totals.select(*PIECE, *[F.coalesce(f(c).over(earlier), F.lit(0)).alias(f"_{c}") for c, f in steps])
    rest = [c for c in turns.columns if c not in PIECE]
    here = turns.select(*PIECE, *rest, *[f(c).over(inside).alias(f"run_{c}") for c, f in steps]).join(carried, PIECE)
    return here.select(*PIECE, *rest, *[(F.col(f"run_{c}") + F.col(f"_{c}")).alias(f"run_{c}") for c in sums],
                       *[F.col(f"run_{c}").bitwiseXOR(F.col(f"_{c}")).alias(f"run_{c}") for c in xors])


def prefix_tree(conversations: DataFrame, everyone: DataFrame | None = None) -> PrefixTree:
    """The tree of ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``; other
    columns are ignored).

    ``everyone``, if given, has the ``conv_id`` of all conversations, so that those
    without turns count as well.  Turns without a number come first; equal numbers
    are ordered by hashes of role and text.  A null role or text is empty.  Rows
    without a ``conv_id`` belong to no conversation and are left out.
    """
    spark = conversations.sparkSession
    folder = S.work_dir(spark, "prefixes")

    def written(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    order = ["conv_id", F.col("turn").asc_nulls_first(), "hash", "hash2"]
    slim = conversations.filter("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(role, text).alias("hash"), F.xxhash64(F.lit(1), role, text).alias("hash2"),
        F.char_length(text).cast("long").alias("n_chars"))
    ordered = written(slim.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id", "hash", "hash2", "n_chars", F.monotonically_increasing_id().alias("row")), "ordered")
    ordered = ordered.withColumn("piece", F.shiftright("row", 33)).withColumn("one", F.lit(1).cast("long"))
    placed = _running(ordered, sums=["one"]).select(
        *PIECE, "row", "n_chars", F.col("run_one").alias("depth"),
        F.xxhash64("run_one", "hash", "hash2").alias("key"), F.xxhash64("run_one", "hash2", "hash").alias("key2"))
    placed = written(placed, "placed")

    # Whole conversations, and one sequence for each group of equal ones.
    whole = placed.groupBy("conv_id").agg(F.count("*").alias("depth"), F.bit_xor("key").alias("key"),
                                          F.bit_xor("key2").alias("key2"), F.sum("n_chars").alias("chars"))
    if everyone is not None:
        turnless = everyone.filter("conv_id is not null").select("conv_id").distinct().join(whole, "conv_id", "left_anti")
        nothing = F.lit(0).cast("long")
        whole = whole.unionByName(turnless.select("conv_id", *[nothing.alias(c) for c in (*NODE, "chars")]))
    ends = written(whole, "ends")
    sequences = written(ends.groupBy(*NODE).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("weight"),
                                                F.first("chars").alias("chars")), "sequences")

    # Every beginning of every sequence; ``rest`` is the text from its last turn on.
    named = sequences.select("conv_id", "weight", "chars", F.col("depth").alias("length"))
    spelled = _running(placed.join(named.select("conv_id"), "conv_id", "left_semi"), ["n_chars"], ["key", "key2"])
    beginnings = spelled.join(named, "conv_id").select(
        "conv_id", "weight", "length", "depth", F.col("run_key").alias("key"), F.col("run_key2").alias("key2"),
        F.col("run_key").bitwiseXOR(F.col("key")).alias("up"), F.col("run_key2").bitwiseXOR(F.col("key2")).alias("up2"),
        "n_chars", (F.col("chars") - F.col("run_n_chars") + F.col("n_chars")).alias("rest"))
    zero = [F.lit(0).cast("long").alias(c) for c in (*NODE, "up", "up2", "n_chars")]
    beginnings = written(beginnings.unionByName(named.select("conv_id", "weight", "length", *zero, F.col("chars").alias("rest"))),
                         "beginnings")

    nodes = written(beginnings.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.sum("weight").alias("n_convs"), F.min("up").alias("up"), F.min("up2").alias("up2"),
        F.min("n_chars").alias("n_chars"), F.sum(F.col("weight") * F.col("rest")).alias("all_chars")), "nodes")

    proper = beginnings.filter("depth < length").select(*NODE).distinct()
    leaves = sequences.join(proper, NODE, "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    owned = nodes.groupBy("conv_id").agg(F.sum("n_chars").alias("owned"))
    shares = named.select("conv_id").join(leaves, "conv_id", "left").join(owned, "conv_id", "left").na.fill(0)
    below = beginnings.join(shares, "conv_id").groupBy(*NODE).agg(
        F.sum("leaf").alias("n_leaves"), F.sum(F.least("owned", "rest")).alias("distinct_chars"))

    above = nodes.filter("depth > 0").select((F.col("depth") - 1).alias("depth"), F.col("up").alias("key"), F.col("up2").alias("key2"))
    children = above.groupBy(*NODE).agg(F.count("*").alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("key").alias("up"), F.col("key2").alias("up2"),
                           F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(parents, ["depth", "up", "up2"], "left").join(below, NODE).join(children, NODE, "left")
    return PrefixTree(found.select(
        *NODE, "conv_id", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"), "n_leaves",
        (F.col("all_chars") - F.col("distinct_chars")).alias("saved_chars")), ends.select("conv_id", *NODE))
