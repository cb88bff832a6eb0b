"""Toxicity and quality: parts against brute force, models on a held-out fold."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from parcelwise.llm import quality, toxicity
from parcelwise.llm.labels import held_out


def best_by_brute_force(hits, n):
    scores = [-toxicity.PENALTY] * n
    for at, score in hits:
        scores[at] = score
    return max((sum(scores[a:b + 1]), a, b) for a in range(n) for b in range(a, n))


def test_segments_hold_the_maximum_and_do_not_overlap():
    rng = random.Random(8)
    assert toxicity.segments([]) == []
    for _ in range(300):
        n = rng.randrange(1, 40)
        hits = [(i, rng.choice([0.3, 1.0, 2.5]) + rng.random()) for i in sorted(rng.sample(range(n), rng.randrange(1, n + 1)))]
        found = toxicity.segments(hits)
        assert max(found)[0] == pytest.approx(best_by_brute_force(hits, n)[0])
        assert all(a[2] < b[1] for a, b in zip(found, found[1:]))
        for score, first, last in found:
            inside = [(i - first, s) for i, s in hits if first <= i <= last]
            assert score == pytest.approx(best_by_brute_force(inside, last - first + 1)[0])


def test_passages_do_not_weaken_later_ones():
    # Made-up insults that only mark the toxic passages of this test.
    scanner = toxicity.Scanner(toxicity.ToxicityModel({"zorg": 3.0, "blap": 2.0}, 1.0, 0.0))
    rest, passage = "fine words " * 1000, "zorg blap zorg "
    text = "".join(rest + word for word in ("zorg ", "blap ", "zorg ", "blap ", "zorg ")) + (rest + passage) * 3
    found = scanner.scan(text)[1]
    assert [round(score, 6) for score, _, _ in found] == [3, 2, 3, 2, 3, 8, 8, 8]


def test_very_many_scattered_hits_take_linear_time():
    hits = [(i * (3 + i % 5), 1.0 + i % 3) for i in range(300_000)]
    assert len(toxicity.segments(hits, 2.0)) > 1000
    assert len(toxicity.segments([(i * 9, 1.0) for i in range(300_000)], 0.5)) == 300_000


@pytest.mark.parametrize("size", [900, 9000])
def test_weak_words_do_not_hide_insults_however_many_labels_there_are(spark, size):
    # Made-up insults mark the toxic rows; their other words are only somewhat more frequent than in clean ones.
    rng = random.Random(size)
    words = [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(200)]
    rows = []
    for i in range(size):
        toxic = i % 9 == 0
        text = [rng.choice(words[:100] if rng.random() < (0.6 if toxic else 0.45) else words[100:]) for _ in range(rng.randrange(20, 200))]
        for _ in range(2 * toxic):
            text.insert(rng.randrange(len(text)), rng.choice(["zorg", "blap", "quix"]))
        rows.append((i, " ".join(text), int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int").cache()
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs.drop("toxic"), docs.drop("text")), keep=("toxic",))
    rows = scored.where(held_out("doc_id")).collect()
    assert np.mean([r.score >= 0.5 for r in rows if r.toxic]) > 0.9
    assert np.mean([r.score >= 0.5 for r in rows if not r.toxic]) < 0.02


@pytest.fixture(scope="module")
def tables(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    return spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")


def test_toxicity_on_the_held_out_fold(spark, tables):
    docs, labels = tables
    model = toxicity.fit_toxicity(docs, labels)
    scored = toxicity.score_toxicity(docs, model)
    rows = scored.join(labels, "doc_id").where(held_out("doc_id")).select("score", "toxic").collect()
    assert np.mean([(r.score >= 0.5) == bool(r.toxic) for r in rows]) > 0.99
    first = scored.join(docs, "doc_id").where("size(passages) > 0").select("text", "passages").limit(20).collect()
    scanner = toxicity.Scanner(model)
    for r in first:
        assert all(scanner._score(toxicity.TOKEN.findall(r.text[p.start:p.end].lower())[0]) > 0 for p in r.passages)


def test_quality_on_the_held_out_fold(spark, tables):
    docs, labels = tables
    measured = quality.measure(docs)
    scored = quality.score_quality(measured, quality.fit_quality(measured, labels))
    rows = scored.join(labels, "doc_id").where(held_out("doc_id")).select("score", "quality").collect()
    assert np.mean([(r.score >= 0.3) == bool(r.quality) for r in rows]) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_isotonic_shares_do_not_fall():
    got = quality._isotonic(np.array([0, 3, 1, 4.0]), np.array([4, 4, 4, 4.0]))
    assert got.tolist() == [0, 0.5, 0.5, 1]


def test_odd_texts_and_missing_labels(spark):
    # Made-up insults that only mark the toxic rows of this test.
    rows = [(i, f"fine words {'zorg blap' if i % 3 == 0 else 'and more'} here {i}", "s") for i in range(90)]
    rows += [(200, None, None), (201, "", "s"), (None, "zorg blap", "s"), (5, "repeated", "s"), (202, "İ zorg " * 9000, "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0), int(i % 3 > 0)) for i in range(60)] + [(None, 1, None), (3, None, 1)],
                                   "doc_id long, toxic int, quality int")
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).collect()
    assert len(scored) == len(rows)
    by_id = {r.doc_id: r.score for r in scored}
    assert by_id[200] == by_id[201] == 0 and by_id[None] > 0.5 and by_id[63] > 0.5 and by_id[64] < 0.5
    for known in (labels, labels.limit(0)):
        measured = quality.measure(docs)
        got = quality.score_quality(measured, quality.fit_quality(measured, known)).collect()
        assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    none = toxicity.fit_toxicity(docs, labels.limit(0))
    assert toxicity.score_toxicity(docs, none).where("score > 0").count() == 0
    assert toxicity.score_toxicity(docs.limit(0), none).count() == 0
