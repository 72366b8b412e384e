"""Shards, surrogates and licences; personal data and files are made up for the tests."""

from __future__ import annotations

import math
import re
import textwrap
import zlib

from pyspark.sql import functions as F

from capstan.llm import licenses, shards, surrogates


def test_shards_are_contiguous_and_balanced(spark):
    rows = [(k % 900, "é" * (k % 97)) for k in range(1000)] + [(None, None), (None, "x"), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    got = shards.balanced_shards(docs, 10).collect()
    assert sorted((r.doc_id or -1, r.size, r.text_crc32) for r in got) == sorted(
        (i or -1, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t in rows)
    sizes = [sum(r.size for r in got if r.shard == k) for k in range(10)]
    assert sum(sizes) == sum(r.size for r in got) and max(sizes) - min(sizes) < 2 * 202
    last = -1
    for k in range(10):
        own = sorted((r for r in got if r.shard == k), key=lambda r: r.slot)
        assert [r.slot for r in own] == list(range(len(own)))
        ids = [-1 if r.doc_id is None else r.doc_id for r in own]
        assert ids == sorted(ids) and ids[0] >= last
        last = ids[-1]
    assert shards.balanced_shards(docs.limit(0), 10).count() == 0


def test_surrogates_are_consistent_and_distinct(spark):
    texts = ["Write to ann.lee@mail.test or call +1 (212) 555-0147.", "ann.lee@mail.test again", None, "", "nothing here 12",
             "Mrs. Smith met Mr. Jones and Frau Weber; Господин Иванов", "Mrs. Smith left 10.1.2.3 with 4111 1111 1111 1111"]
    texts += [f"user{k}@mail.test Mr. Name{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(400)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("entities", F.lit(1))
    out = surrogates.replace_entities(docs, "key")
    got = {r.doc_id: r for r in out.collect()}
    assert len(got) == len(texts) and got[2].text is None and got[3].text == "" and got[4].text == texts[4]
    mail = re.findall(r"\S+@\S+", got[0].text)[0]
    assert mail != "ann.lee@mail.test" and got[1].text == f"{mail} again"
    assert re.fullmatch(r"Write to \S+@\S+ or call \+\d \(\d{3}\) \d{3}-\d{4}\.", got[0].text)
    assert re.fullmatch(r"Mrs\. \w+ met Mr\. \w+ and Frau \w+; Господин [а-яА-Я]+", got[5].text)
    assert got[6].text.split(" left")[0] == got[5].text.split(" met")[0]
    digits = [int(c) for c in re.findall(r"(?:\d{4} ){3}\d{4}", got[6].text)[0].replace(" ", "")]
    assert sum(sum(divmod(2 * d, 10)) if k % 2 == 0 else d for k, d in enumerate(digits)) % 10 == 0
    mails = {re.findall(r"\S+@\S+", got[k].text)[0] for k in range(7, len(texts))}
    names = {got[k].text.split("Mr. ")[1] for k in range(7, len(texts))}
    assert len(mails) == 400 and len(names) == len({t.split("Mr. ")[1] for t in texts[7:]})
    assert surrogates.replace_entities(docs.limit(0), "key").count() == 0


def test_licences_are_own_or_inherited(spark):
    files = spark.createDataFrame([
        ("a/LICENSE", "Released under the MIT License."), ("a/b/c/x.py", "print()"), ("a/b/COPYING", "Apache License Version 2.0, January 2004"),
        ("a/y.py", "# Licensed under CC BY-NC 4.0.\nprint()"), ("a/z.py", None), ("top.py", ""), (None, "x"),
        ("a/w.py", "This licence plate is blue and the river runs past many old stone houses"), ("a/w.py", "")], "path string, text string")
    got = {r.path: (r.license, r.origin, r.license_file) for r in licenses.file_licenses(files).collect()}
    assert got == {
        "a/LICENSE": ("MIT", "own", None), "a/b/COPYING": ("Apache-2.0", "own", None), "a/y.py": ("CC-BY-NC-4.0", "own", None),
        "a/b/c/x.py": ("Apache-2.0", "inherited", "a/b/COPYING"), "a/z.py": ("MIT", "inherited", "a/LICENSE"),
        "a/w.py": ("MIT", "inherited", "a/LICENSE"), "top.py": (None, "none", None), None: (None, "none", None)}
    assert licenses.file_licenses(files.limit(0)).count() == 0


def test_whole_licence_texts_and_headers(spark):
    """Licence files are rewrapped and signed, and headers commented, as they are in real trees; all are made for the test."""
    rewrap = lambda text: "Copyright 2024 The Example Authors\n\n" + "\n\n".join(
        textwrap.fill(block, 60) for block in text.split("\n\n"))
    texts = [(f"{name}/LICENSE", rewrap(text)) for name, text in licenses.license_texts()]
    headers = [(f"header-{k}-{name}.c", "/*\n * Copyright 2024 Some Body\n *\n" + textwrap.fill(
        text, 50, initial_indent=" * ", subsequent_indent=" * ") + "\n *\n * More can be found on the project's page.\n */\nint main() { return 0; }\n" * 30)
        for k, (name, text) in enumerate(licenses.NOTICES)]
    long = ("long.c", "word " * 300_000 + "\nReleased under the MIT License.\n" + "other " * 300_000)
    files = spark.createDataFrame([*texts, *headers, long], "path string, text string")
    got = {r.path: r.license for r in licenses.file_licenses(files).collect()}
    assert got == ({path: path.split("/")[0] for path, _ in texts} | {"long.c": "MIT"}
                   | {path: licenses.NOTICES[k][0] for k, (path, _) in enumerate(headers)})


def test_cosine_equals_a_plain_version(spark):
    templates = [("A", "license alpha beta beta"), ("B", "license gamma version 2.0")]
    notices = ["license alpha beta", "license gamma version2x", "license gamma version2x unknown", "license delta"]
    tokens = [["license", "alpha", "beta", "beta"], ["license", "gamma", "version2x"]]
    idf = lambda term: math.log(3) + 0.1 - math.log(max(1, sum(term in t for t in tokens)))
    vector = lambda terms: {t: (1 + math.log(terms.count(t))) * idf(t) for t in terms}
    norm = lambda v: math.sqrt(sum(x * x for x in v.values()))

    def cosine(a, b):
        return sum(x * b.get(t, 0) for t, x in a.items()) / norm(a) / norm(b)

    want = {}
    for notice in notices:
        best = max((cosine(vector(notice.split()), vector(t)), name) for t, (name, _) in zip(tokens, templates))
        if best[0] >= licenses.LEAST_COSINE:
            want[notice] = (best[1], round(best[0], 6))
    table = spark.createDataFrame([(n, n) for n in notices * 2], "key string, notice string")
    assert {r.key: (r.license, r.cosine) for r in licenses.classify(table, templates).collect()} == want


def test_mentions_of_a_person_stay_related(spark):
    texts = ["Mr. John Smith met Ms. Smith. Smith's dog bit SMITH, and John left.", "Mr. McDonald and Mrs. Smith-Jones; McDonald said no.",
             "Call (212) 555-0147 or +1 212-555-0147 or 212 555 0148.", "Mr. Smith The river. The end.", "Jane Miller wrote. Miller slept.",
             "Card 4111 1111 1111 1111, again 4111-1111-1111-1111.", "Sra. O'Brien, O'Brien!", "Smith"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.text for r in surrogates.replace_entities(docs.unionByName(docs), "key").collect()}
    given, family = re.match(r"Mr\. (\S+) (\S+) met", got[0]).groups()
    assert got[0] == f"Mr. {given} {family} met Ms. {family}. {family}'s dog bit {family.upper()}, and {given} left."
    assert not re.search("Donald|Smith|Jones|Miller|Jane|Brien", " ".join(got[k] for k in range(7))) and got[7] == "Smith"
    first, second = re.match(r"Mr\. (\S+) and Mrs\. \S+; (\S+) said no\.", got[1]).groups()
    assert first == second
    one, two, three = re.match(r"Call (.+) or \+1 (.+) or (.+)\.", got[2]).groups()
    digits = [re.sub(r"\D", "", n) for n in (one, two, three)]
    assert digits[0] == digits[1] != digits[2] and digits[0] != "2125550147" and re.fullmatch(r"\(\d{3}\) \d{3}-\d{4}", one)
    assert got[3] == f"Mr. {family} The river. The end."
    assert len(set(re.sub("[ -]", "", c) for c in re.findall(r"(?:\d{4}[ -]){3}\d{4}", got[5]))) == 1
