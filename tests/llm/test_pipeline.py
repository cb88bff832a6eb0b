"""The corpus pipeline on rows built by the test."""

from __future__ import annotations

import corpus_pipeline


def test_stages_take_effect(spark, tmp_path):
    # Made-up insults and a made-up credential that only mark rows of this test.
    plain = lambda i: " ".join(f"w{i}x{j}" for j in range(30))
    rows = [(i, plain(i) + (" zorg blap" if i % 3 == 0 else ""), "en", f"s{i % 4}", 5) for i in range(60)]
    rows += [(100, plain(1) + " more", "en", None, None), (101, None, None, "s1", 0), (102, 'token = "abcdef123456" ' + plain(102), "en", "s2", 9)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 3 == 0)) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    seen = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path)).checkpoint()
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        seen[name] = {r.doc_id: r.text for r in docs.collect()}
    clean = {i for i in range(60) if i % 3}
    assert set(seen["toxicity"]) == clean | {100, 101, 102}
    assert set(seen["near duplicates"]) == clean | {101, 102}
    assert seen["secrets"][102].startswith("[secret]")
    assert set(seen["mixing"]) <= clean | {102}
    assert corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).count() > 0


def test_extra_columns_with_the_names_of_results_survive(spark, tmp_path):
    names = ["spans", "redacted", "mix", "score", "kept"]
    docs = spark.createDataFrame([(i, f"some words {i}", "en", f"s{i % 2}", 12, *(f"{n}{i}" for n in names)) for i in range(40)],
                                 "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{n} string" for n in names))
    for _, stage in corpus_pipeline.STAGES[2:4]:
        found = stage(spark, docs, str(tmp_path))
        assert found.columns == docs.columns
        rows = found.collect()
        assert rows and all(r[n] == f"{n}{r['doc_id']}" for r in rows for n in names)
