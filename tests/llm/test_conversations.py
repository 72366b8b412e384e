"""Conversation operators and byte-level BPE against plain versions.  All turns are made up."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from capstan.llm import byte_pairs, digests, prefix_tree, turn_repair

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
SCHEMA = "conv_id long, turn long, role string, text string, hash string, audit int, piece string"


def table(spark, rows):
    return spark.createDataFrame([(*r, "x", 1, None) for r in rows], SCHEMA)


def all_repairs(symbols):
    """Every repair of a few turns with at most two inserts in a place: cost and letters."""
    def go(at, roles, cost, letters, inserts):
        if at == len(symbols) and re.fullmatch("(s?(ua)+)?", roles):
            yield cost, letters
        if inserts < 2:
            for role in "ua":
                yield from go(at, roles + role, cost + 3, letters + "I", inserts + 1)
        if at < len(symbols):
            role, fault = divmod(symbols[at], 4)
            yield from go(at + 1, roles, cost + 4, letters + "D", 0)
            if fault in (0, 3):
                yield from go(at + 1, roles + "osua"[role], cost + fault, letters + "K", 0)
                for new in "ua":
                    yield from go(at + 1, roles + new, cost + fault + 3, letters + "R", 0)
    return go(0, "", 0, "", 0)


def test_cheapest_edits_match_all_repairs():
    rng = random.Random(1)
    for n in (0, 1, 2, 3):
        for _ in range(60 if n else 1):
            symbols = bytes(rng.choice([rng.randrange(16), 8, 12]) for _ in range(n))
            assert turn_repair.cheapest_edits(symbols) == min(all_repairs(symbols)), symbols


def test_long_runs_equal_single_steps():
    rng = random.Random(2)
    for _ in range(30):
        symbols = b"".join(bytes([rng.randrange(16)]) * rng.choice([1, 2, 7, 100, 1000]) for _ in range(6))
        cost, letters = turn_repair.cheapest_edits(symbols)
        left = turn_repair.AT_END
        for symbol in reversed(symbols):
            left = turn_repair._before(symbol, 1, left)
        assert cost == left[0] and len(letters.replace("I", "")) == len(symbols)


def test_conversations_are_examined_and_repaired(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hello."), (1, 2, "user", "Hello."), (1, 4, "assistant", "Well"),
            (2, None, None, None), (2, 3, "user", " \n"), (3, 1, "user", "Why?"), (None, 1, "user", "Who?"),
            (None, 2, "assistant", "Me.\n"), (4, 0, "assistant", "x" * 3_000_000 + ".")]
    turns = table(spark, rows)
    reports = turn_repair.examine(turns)
    got = {r[0]: tuple(r)[1:] for r in reports.collect()}
    assert got == {1: (1, 0, 1, 1, 1, 7, "KKDK"), 2: (0, 2, 0, 0, 1, 8, "DD"), 3: (0, 0, 0, 0, 0, 3, "KI"),
                   None: (0, 0, 0, 0, 0, 0, "KK"), 4: (0, 0, 0, 0, 0, 3, "IK")}
    fixed = defaultdict(list)
    for r in turn_repair.repair(turns, reports).collect():
        assert r.turn == len(fixed[r.conv_id])
        fixed[r.conv_id].append((r.role, r.text[:9]))
    assert fixed == {1: [("system", "Be brief."), ("user", "Hello."), ("assistant", "Well")], 3: [("user", "Why?"), ("assistant", "")],
                     None: [("user", "Who?"), ("assistant", "Me.\n")], 4: [("user", ""), ("assistant", "x" * 9)]}
    assert turn_repair.examine(turns.limit(0)).count() == turn_repair.repair(turns.limit(0), reports.limit(0)).count() == 0


def plain_tree(conversations):
    """Nodes as {turns: (members, children)} from {conv_id: turns}."""
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    found = []
    for node, own in members.items():
        under = [n for n in members if n[:len(node)] == node]
        found.append((own[0], len(node), members[node[:-1]][0] if node else None, len(own),
                      sum(len(n) == len(node) + 1 for n in under),
                      sum(not any(m[:-1] == n and m for m in members) for n in under),
                      sum((len(members[n]) - 1) * len(n[-1][1]) for n in under if n)))
    return sorted(found, key=str)


@pytest.mark.parametrize("seed", range(2))
def test_prefix_tree(spark, seed):
    rng = random.Random(seed)
    rows, conversations = [], {}
    for conv_id in range(60):
        turns = tuple((rng.choice(["user", "assistant"]), rng.choice(["a", "bb", "", "é🙂"])) for _ in range(rng.choice([0, 1, 2, 3, 5])))
        if conv_id == 7:
            turns = tuple(("user", str(k % 3)) for k in range(150))
        conversations[conv_id] = turns
        rows += [(conv_id, k or None, r if r != "user" or k else "user", t or None) for k, (r, t) in enumerate(turns)]
    turns = table(spark, rows + [(None, 0, "user", "nobody")]).repartition(5)
    tree = prefix_tree.prefix_tree(turns, spark.range(60).withColumnRenamed("id", "conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars"]
    assert sorted(map(tuple, tree.nodes.select(columns).collect()), key=str) == plain_tree(conversations)
    assert {r.conv_id: r.depth for r in tree.ends.collect()} == {c: len(t) for c, t in conversations.items()}
    assert prefix_tree.prefix_tree(turns.limit(0)).nodes.count() == 0


def test_digests_follow_runs_over_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        rows = spark.range(100, numPartitions=1).select(F.when(F.col("id") >= 30, F.col("id") >= 60).alias("key"), F.col("id").cast("string").alias("t"))
        got = {r.key: r.sha256 for r in digests.digest_runs(rows, "key", "t", ",").collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == {k: sha256(",".join(map(str, ids)).encode()).hexdigest()
                   for k, ids in ((None, range(30)), (False, range(30, 60)), (True, range(60, 100)))}


def test_byte_pairs_equal_the_library(spark):
    rng = random.Random(3)
    parts = ["a", " ", "  ", "\n", "é", "the", "ing", "日本", "🙂", "'s", "'", "1234", "½", "\t", "\x00", "zz", "aaaa", "-", "　", "̈"]
    texts = [None, "", "a" * 70_001, "ab" * 40_000 + " c" * 40_000, "日本語" * 9_000, "it's y'all's " * 9_000]
    texts += ["".join(rng.choices(rng.sample(parts, rng.randint(1, 20)), k=rng.choice([3, 30, 300]))) for _ in range(500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("Tokens", F.lit(1))
    encoder = byte_pairs.Encoder(RANKS)
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=encoder.ranks, special_tokens={})
    made = byte_pairs.encode_and_decode(docs, RANKS)
    for r in made.collect():
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r._tokens.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert r._tokens.decoded.decode() == text
    assert byte_pairs.encode_and_decode(docs.limit(0), RANKS).count() == 0
