"""The metric range join against all cosines."""

from __future__ import annotations

import numpy as np

from parcelwise.llm import similar_vectors as V
from tests.llm.test_near_duplicates import smallest_reachable


def check(spark, rows):
    ids = [i for i, _ in rows]
    usable = [v is not None and len(v) > 0 and all(x is not None and np.isfinite(x) for x in v) and any(v)
              for _, v in rows]
    linked = [set() for _ in rows]
    for a, (i, v) in enumerate(rows):
        for b, (j, w) in enumerate(rows):
            if a != b and usable[a] and usable[b] and i is not None and j is not None and len(v) == len(w):
                x, y = np.array(v) / max(map(abs, v)), np.array(w) / max(map(abs, w))
                if x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.95:
                    linked[a].add(b)
    pairs = [(ids[a], ids[b]) for a in range(len(rows)) for b in linked[a]]
    want = smallest_reachable([i for i in ids if i is not None], pairs)
    got = V.similar_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>"))
    assert sorted(map(str, got.collect())) == sorted(
        f"Row(vec_id={i}, n_links={len(linked[a])}, component_id={want.get(i)}, kept={i is None or want[i] == i})"
        for a, i in enumerate(ids))
    return linked


def test_links_match_all_cosines_with_several_cells_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(V, "ROWS_PER_PIVOT", 40)
    monkeypatch.setattr(V, "BLOCK", 30)
    monkeypatch.setattr(V, "TILE", 7)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 6))
    rows = [(int(i), (centres[rng.integers(12)] * rng.uniform(0.5, 2) + rng.normal(size=6) * 0.25).tolist())
            for i in rng.permutation(260)]
    rows += [(300 + i, rows[0][1]) for i in range(20)]
    assert sum(map(len, check(spark, rows))) > 1000


def test_odd_vectors_link_with_nothing(spark):
    check(spark, [(1, None), (2, []), (3, [0.0, 0.0]), (4, [1.0, None]), (5, [float("nan"), 1.0]),
                  (6, [float("inf"), 1.0]), (7, [1.0, 0.0]), (8, [2.0, 0.1]), (9, [1.0, 0.0, 0.0]),
                  (10, [1e300, 1e299]), (11, [1e-300, 0.0]), (None, [1.0, 0.0])])
    empty = spark.createDataFrame([], "vec_id bigint, embedding array<float>, kept string")
    assert V.similar_vectors(empty).count() == 0
