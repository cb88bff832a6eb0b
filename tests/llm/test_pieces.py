"""Subword ids against the sentencepiece library and the definition by merging."""

from __future__ import annotations

import hashlib
import os
import random

import pytest

from parcelwise.llm.pieces import PieceEncoder, encode_pieces
from parcelwise.llm.queries import piece_ids

PARTS = ["a", "b", "the", " ", "  ", "\n", "\t", "é", "▁", "ing", "0", "<s>", "<0x41>", "🎉", "\x00", "中", "國", "er", "st",
         "        ", "　", "\xa0", "==", "---", "﻿", "é", "\r\n", ".."]


@pytest.fixture(scope="module")
def encoder():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return PieceEncoder(file.read())


def test_ids_equal_those_of_the_library(encoder):
    rng = random.Random(1)
    for _ in range(10_000):
        text = "".join(rng.choice(PARTS) for _ in range(rng.randrange(25)))
        assert encoder.encode(text) == encoder.model.encode(text), text
    for text in (" " * 50_000, "ab" * 50_000, "=-" * 20_000 + " " + "é" * 20_000):
        assert encoder.encode(text) == encoder.model.encode(text)


def test_prefix_table_gives_the_merged_pieces(encoder):
    rng = random.Random(2)
    for _ in range(3000):
        word = "▁" + "".join(rng.choice("aeinrst▁") for _ in range(rng.randrange(14)))
        assert [encoder.pieces[i] for i in encoder._encode(word)] == encoder.merged(word), word


def test_words_end_where_no_piece_goes_on(encoder):
    assert encoder.words.findall("▁▁end.\nNext▁(2)▁") == ["▁▁end", ".\n", "Next", "▁(2)", "▁"]
    rng = random.Random(3)
    parts = ["▁", "²", ".", "½", "_", "\n", "é", "ab", "er", "Ⅷ", "9", "🎉", "٣", "'s", "”", "中"]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(12)))
        assert encoder.encode(text) == encoder.model.encode(text), text


def test_each_row_is_encoded_and_decoded(spark, encoder):
    texts = [None, "", " ", "x", "two  spaces \n", "long word " * 30_000, "x", "🎉 é\x00"]
    docs = spark.createDataFrame([(None if i == 3 else i // 2, t, [1]) for i, t in enumerate(texts)],
                                 "doc_id long, text string, ids array<int>")
    rows = encode_pieces(docs.coalesce(1)).collect()
    assert [r.doc_id for r in rows] == [0, 0, 1, None, 2, 2, 3, 3]
    assert [r.ids for r in rows] == [encoder.model.encode(t or "") for t in texts]
    assert [r.decoded for r in rows] == [t or "" for t in texts]
    assert encode_pieces(docs.where("false")).collect() == []


def test_digests_of_a_folder(spark, encoder, tmp_path):
    spark.createDataFrame([(7, "some text"), (8, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    ids = encoder.model.encode("some text")
    assert {tuple(r) for r in piece_ids(spark, str(tmp_path)).collect()} == {
        (7, len(ids), digest(",".join(map(str, ids))), digest("some text")), (8, 0, digest(""), digest(""))}
