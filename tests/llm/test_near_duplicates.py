"""Sketches, components and near-duplicate groups against brute force."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa

from parcelwise.llm.components import connected_components
from parcelwise.llm.near_duplicates import _search, near_duplicates, sketch
from parcelwise.llm.shingles import shingle_set, word_hashes


def word_runs(text, width):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall("[^\x20\x09-\x0D]+", lower)
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)}


def smallest_reachable(ids, links):
    group = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            if group[a] != low or group[b] != low:
                group[a] = group[b] = low
                changed = True
    return group


def test_shingle_sets_have_the_size_of_brute_force_sets():
    rng = random.Random(3)
    texts = [None, "", " \n", "one", "  One TWO ", "a b c d e a b c d", "x\ty\x0bz  w", "v" * 5000 + " b c d e"]
    texts += [" ".join(rng.choice("abcdefg") for _ in range(n)) for n in range(60)]
    for text in texts:
        assert len(shingle_set(text, 4)) == len(word_runs(text, 4)), text
    assert (word_hashes(b"  aB ab") == word_hashes(b"AB  Ab ")).all()
    assert len(np.unique(word_hashes(" ".join(map(str, range(50000))).encode()))) == 50000


def test_sketch_fills_every_bin_and_estimates_similarity():
    rng = np.random.default_rng(5)
    assert (sketch(np.array([7], np.uint64)) < 2**64 - 1).all()
    for share in (0.2, 0.5, 0.8):
        found = []
        for _ in range(40):
            both, rest = int(600 * share), 600 - int(600 * share)
            pool = rng.integers(1, 2**63, 600, dtype=np.uint64)
            a, b = pool[:both + rest // 2], np.concatenate([pool[:both], pool[both + rest // 2:]])
            found.append((sketch(a) == sketch(b)).mean())
        assert abs(np.mean(found) - share) < 0.02


def test_components_match_brute_force(spark):
    rng = random.Random(1)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)]
    links += [(i, i + 1) for i in range(1000, 1040)] + [(5000, i) for i in range(2000, 2100)] + [(None, 4), (9, 9)]
    known = [(a, b) for a, b in links if a is not None and a != b]
    want = smallest_reachable({i for link in known for i in link}, known)
    got = connected_components(spark.createDataFrame(links, "a bigint, b bigint"))
    assert {r.id: r.component_id for r in got.collect()} == want
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_groups_match_brute_force_and_odd_rows(spark):
    rng = random.Random(11)
    words = [f"w{i}" for i in range(400)]
    texts = {}
    for base in range(12):
        start = [rng.choice(words) for _ in range(rng.randrange(30, 120))]
        for _ in range(8):
            copy = list(start)
            for _ in range(rng.randrange(0, 5)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts[len(texts)] = " ".join(copy)
    texts |= {200: None, 201: "", 202: " ", 203: "Only Three Words", 204: "only three  words", 205: "only three"}
    sets = {i: word_runs(t, 4) for i, t in texts.items()}
    links = [(a, b) for a in texts for b in texts if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    want = smallest_reachable(texts, links)
    rows = [(i, t, "x") for i, t in texts.items()] + [(3, texts[3], "x"), (None, texts[4], None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, component_id string")
    got = near_duplicates(docs, width=4).collect()
    assert len(got) == len(rows)
    for r in got:
        if r.doc_id is None:
            assert r.component_id is None and r.kept
        else:
            assert (r.n_shingles, r.component_id, r.kept) == (
                len(sets[r.doc_id]), want[r.doc_id], want[r.doc_id] == r.doc_id)
    assert len({want[i] for i in range(96)}) < 90
    assert near_duplicates(docs.limit(0)).count() == 0


def test_a_block_lists_only_as_many_links_as_join_its_members():
    rng = np.random.default_rng(6)
    base = rng.integers(1, 2**63, 200, dtype=np.uint64)
    sets = [np.unique(np.concatenate([base[rng.random(200) > 0.06], rng.integers(1, 2**63, 8, dtype=np.uint64)])) for _ in range(80)]
    alike = {(i, j) for i in range(80) for j in range(i) if 100 * len(np.intersect1d(sets[i], sets[j])) >= 80 * len(np.union1d(sets[i], sets[j]))}
    marks = [(sketch(s) & np.uint64(255)).astype(np.uint8).tobytes() for s in sets]
    block = pa.table({"id": range(80), "component_id": range(80), "marks": marks, "shingles": [s.tobytes() for s in sets], "side": [0] * 80})
    found = _search(80)(block).to_pylist()
    assert len(alike) > 1000 and len(found) < 80 and all((max(r.values()), min(r.values())) in alike for r in found)
    assert smallest_reachable(range(80), [(r["a"], r["b"]) for r in found]) == smallest_reachable(range(80), alike)
