"""Fingerprints: equal texts, half-edited texts and unrelated ones."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from parcelwise.llm.fingerprints import CLASSES, compare_with_spliced, fingerprint, lexicon, likeness


def test_spliced_copies_and_likeness(spark):
    rng = random.Random(9)
    words = [f"term{i}" for i in range(30000)]
    texts = {i: " ".join(rng.choice(words) for _ in range(rng.randrange(40, 900))) for i in range(0, 900, 3)}
    texts |= {901: None, 905: "", 907: "é🎉x", 911: texts[0]}
    docs = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, fingerprint string")
    rows = (compare_with_spliced(docs).withColumn("near", likeness(F.col("fingerprint"), F.col("edited_fingerprint")))
            .withColumn("far", likeness(F.col("fingerprint"), F.col("next_fingerprint"))).collect())
    ids = sorted(texts)
    assert len(rows) == len(ids)
    by_id = {r.doc_id: r for r in rows}
    for i, n in zip(ids, ids[1:] + ids[:1]):
        own, other = texts[i] or "", texts[n] or ""
        half = len(own) // 2
        assert by_id[i].edited == own[:len(own) - half] + other[:half]
        assert by_id[i].n_chars == len(own) and by_id[i].next_fingerprint == by_id[n].fingerprint
    long = [by_id[i] for i in range(0, 890, 3)]
    assert sum(r.near > r.far for r in long) > 0.95 * len(long)
    assert sum(r.near for r in long) > 5 * sum(r.far for r in long)
    assert by_id[911].fingerprint == by_id[0].fingerprint


def test_large_groups_of_copies_keep_their_terms(spark):
    rng = random.Random(5)
    words = [f"term{i}" for i in range(20000)]
    some = lambda n: [rng.choice(words) for _ in range(n)]
    copied, edited = some(300), some(300)
    # Two groups with a third of the rows each: exact copies, and copies with a few words of their own.
    texts = [copied] * 200 + [edited[:i] + [f"own{i}"] + edited[i + 1:] for i in range(200)] + [some(300) for _ in range(200)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    rows = (compare_with_spliced(docs).withColumn("near", likeness(F.col("fingerprint"), F.col("edited_fingerprint")))
            .withColumn("far", likeness(F.col("fingerprint"), F.col("next_fingerprint"))).collect())
    by_id = {r.doc_id: r for r in rows}
    assert by_id[0].fingerprint.count(".") < len(by_id[0].fingerprint) / 2
    assert by_id[199].far < 0.2 and 0 < by_id[199].near < 1
    assert all(by_id[i].far > 0.8 for i in range(200, 399))


def test_odd_rows(spark):
    rows = [(1, "a b"), (1, "a c"), (None, "a b"), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.edited) for r in compare_with_spliced(docs).collect()}
    assert got == {(1, "a "), (None, "a "), (2, "")}
    assert compare_with_spliced(docs.limit(0)).count() == 0
    plain = docs.withColumn("band", lexicon(docs)).select(fingerprint(F.col("text"), F.col("band")).alias("f"))
    assert "Python" not in plain._jdf.queryExecution().toString()


def test_texts_outside_the_lexicon_differ(spark):
    texts = ["a b", "b c", "c", "!!", "?", " ", ""]
    docs = spark.createDataFrame([(t,) for t in texts + [None, "b a"]], "text string")
    blank = F.array_repeat(F.lit(0).cast("bigint"), CLASSES // 64)
    got = {r.text: r.f for r in docs.withColumn("band", blank).select("text", fingerprint(F.col("text"), F.col("band")).alias("f")).collect()}
    assert len({got[t] for t in texts}) == len(texts)
    assert got[None] == got[""] == "." * len(got[""]) and got["b a"] == got["a b"]
