"""Packing round trips and mixes against plain arithmetic."""

from __future__ import annotations

import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest

from parcelwise.llm.mixing import mixed_documents, plan_mix
from parcelwise.llm.packing import ByteEncoder, pack, pack_documents


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


TEXTS = ["", " ", "one", " lead", "trail ", "two  spaces", "tab\tand \nline", "don't we'll ' s", "é ñ x  y",
         "<|endoftext|> a <|endoftext|>", "x" * 3000, "emoji 🎉🎉 12 345,6 !!", "a\n\n b", "\x1c \x1c a"]


def test_ids_equal_those_of_the_tokenizers_library(tokenizer):
    rng = random.Random(2)
    texts = TEXTS + ["".join(rng.choice("ab'1. \n\té!") for _ in range(rng.randrange(40))) for _ in range(3000)]
    texts += ["".join(rng.choice(["<|endoftext|>", "<|endof", "|>", " ", "\n", "a", "'s"]) for _ in range(9)) for _ in range(1000)]
    encoder = ByteEncoder(tokenizer.to_str())
    assert encoder.encode("<|endoftext|>") == (50256).to_bytes(4, "little")
    for text in texts:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids, text


def test_pack_places_every_token_once_and_fills_sequences():
    rng = random.Random(3)
    for _ in range(200):
        lengths = [rng.choice([1, 5, 60, 300, 900, 5000]) + rng.randrange(50) for _ in range(rng.randrange(1, 40))]
        sequences, left = pack(lengths, [2048, 1024, 512, 256], last=True)
        assert not left
        spans = defaultdict(list)
        for size, parts in sequences:
            assert sum(p[0] for p in parts) == size and size & (size - 1) == 0 and size <= 2048
            for length, doc, start in parts:
                spans[doc].append((start, length))
        for doc, length in enumerate(lengths):
            at = 0
            for start, size in sorted(spans[doc]):
                assert start == at and size > 0
                at += size
            assert at == length


def test_packed_pieces_give_the_documents_back(spark, tokenizer):
    rng = random.Random(4)
    texts = TEXTS + [None] + [" ".join(rng.choice(["and", "of", "tion", "zx9"]) for _ in range(rng.randrange(3000)))
                              for _ in range(40)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, offset int")
    rows = pack_documents(docs.repartition(3), group_tokens=20000).collect()
    whole = defaultdict(bytes)
    for r in sorted(rows, key=lambda r: r.start):
        assert len(whole[r.doc_id]) == 4 * r.start
        whole[r.doc_id] += r.token_ids
    for i, text in enumerate(texts):
        assert np.frombuffer(whole[i], "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    offsets = defaultdict(int)
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == offsets[r.sequence_id]
        offsets[r.sequence_id] += r.length
    assert all(offsets[r.sequence_id] == r.sequence_length for r in rows)
    assert pack_documents(docs.limit(0)).count() == 0


def fair_targets(sizes, passes=3):
    """Sizes in source order; shares refilled until no source is above its limit."""
    weights = [(5, 2, 1)[i % 3] for i in range(len(sizes))]
    target, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        share = left / sum(weights[i] for i in open_)
        over = [i for i in open_ if weights[i] * share > passes * sizes[i]]
        if not over:
            for i in open_:
                target[i] = weights[i] * share
            break
        for i in over:
            target[i] = passes * sizes[i]
            left -= target[i]
            open_.remove(i)
    return target


def test_mix_reaches_targets(spark):
    rng = random.Random(6)
    rows = []
    for source, count in (("a", 3), ("b", 200), ("é", 40), ("z", 1), (None, 30), ("B", 0), ("c", 60)):
        rows += [(len(rows) + i, " w\t" * rng.randrange(60), source, "x") for i in range(count)]
    rows += [(900, None, "a", None), (901, "", "only", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size string")
    size = defaultdict(int)
    for _, text, source, _ in rows:
        size[source] += len(re.findall("w", text or ""))
    order = sorted(size, key=lambda s: (s is None, s or ""))
    want = dict(zip(order, fair_targets([size[s] for s in order])))
    got = plan_mix(docs).select("doc_id", "source", "mix.*").collect()
    taken = defaultdict(int)
    for r in got:
        assert 0 <= r.taken <= 3 * r.size and r.source_size == size[r.source]
        assert r.target == pytest.approx(want[r.source])
        taken[r.source] += r.taken
    assert len(got) == len(rows)
    assert all(abs(taken[s] - want[s]) <= 1 for s in order)
    mixed = mixed_documents(docs)
    assert mixed.columns == docs.columns
    words = defaultdict(int)
    for r in mixed.collect():
        words[r.source] += r.text.count("w")
    assert words == {s: n for s, n in taken.items() if n}
    assert plan_mix(docs.limit(0)).count() == 0 and mixed_documents(docs.limit(0)).count() == 0


def test_long_blank_runs_get_the_ids_of_the_tokenizer_library(tokenizer):
    encoder = ByteEncoder(tokenizer.to_str())
    for text in ("a" + " " * 1_000_000 + "b", " \n\t" * 400_000, "x " * 50_000 + " " * 99_999):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids
