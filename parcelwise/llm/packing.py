"""Hierarchical packing of tokenised documents into training sequences.

Context sizes form tiers (2048, 1024, 512, ... by default).  The part of a
document that exceeds the largest window fills whole windows of its own; the
rest is routed to the smallest tier that holds it and opens a sequence there.
What the sequence lacks is filled from shorter tiers: whole documents first,
then the head of one that is cut.  Sequences are thus full at their tier's size,
and steps of about equal token counts are dealt from every tier.

Each task packs the documents it reads, holding a bounded number of tokens at a
time, so packing needs no shuffle and a repeated task packs alike.
"""

from __future__ import annotations

import json
import os
import re
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Texts with a blank run from this length on go to the slower encoder, as the run exhausts the faster one's stack.
LONG_BLANK = 100_000
# How byte-level tokenizers split text before merging bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_BLANKS = re.compile(r"\s{64,}")


class ByteEncoder:
    """Token ids as little-endian 32-bit bytes, by the vocabulary of a byte-level tokenizer file.

    The vocabulary lists tokens in the order in which they were merged, which is
    all that a faster encoder needs to give the same ids.  Where a text spells out
    an added token, such as an end-of-text mark, it becomes that token's single id.
    """

    def __init__(self, model: str):
        import tiktoken

        settings = json.loads(model)
        # Bytes that are no visible character are written as characters from U+0100 on.
        visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
        hidden = [b for b in range(256) if b not in visible]
        byte = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}
        special = {t["content"]: t["id"] for t in settings["added_tokens"]}
        ranks = {bytes(byte[c] for c in token): i for token, i in settings["model"]["vocab"].items() if token not in special}
        self.model = model
        self.encoding = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)

    @cached_property
    def slower(self):
        from tokenizers import Tokenizer

        return Tokenizer.from_str(self.model)

    def encode(self, text: str) -> bytes:
        if len(text) >= LONG_BLANK and max(len(run) for run in _BLANKS.findall(text) or [""]) >= LONG_BLANK:
            return np.array(self.slower.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return self.encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()


class _Pool:
    """Document parts waiting for a place, in order of length."""

    def __init__(self):
        self.parts: list[tuple[int, int, int]] = []  # length, document, start

    def take(self, room: int) -> tuple[int, int, int]:
        """The longest part that fits; if none does, the head of the shortest."""
        at = bisect_right(self.parts, (room, float("inf"), 0))
        if at:
            return self.parts.pop(at - 1)
        length, doc, start = self.parts.pop(0)
        insort(self.parts, (length - room, doc, start + room))
        return room, doc, start


def pack(lengths: list[int], tiers: list[int], last: bool) -> tuple[list[tuple[int, list]], list]:
    """Pack documents of the given lengths.

    Returns full sequences as (tier, parts), parts being (length, document,
    start), and the parts left over.  With ``last`` nothing is left over: the
    rest is cut into sequences whose sizes are powers of two.
    """
    window = tiers[0]
    sequences, pool = [], _Pool()
    for doc, length in enumerate(lengths):
        whole = length - length % window
        sequences += [(window, [(window, doc, start)]) for start in range(0, whole, window)]
        if length > whole:
            pool.parts.append((length - whole, doc, whole))
    pool.parts.sort()
    waiting = sum(part[0] for part in pool.parts)
    while pool.parts:
        longest = pool.parts.pop()
        tier = next(t for t in reversed(tiers) if t >= longest[0])
        if waiting < tier:
            pool.parts.append(longest)
            break
        parts, room = [longest], tier - longest[0]
        while room:
            parts.append(pool.take(room))
            room -= parts[-1][0]
        sequences.append((tier, parts))
        waiting -= tier
    while last and waiting:
        size = room = 1 << (waiting.bit_length() - 1)
        parts = []
        while room:
            parts.append(pool.take(room))
            room -= parts[-1][0]
        sequences.append((size, parts))
        waiting -= size
    return sequences, pool.parts


def _steps(sizes: list[int], step_tokens: int) -> list[int]:
    """A step for each sequence so that steps have about equal tokens from every tier."""
    load = [(0, step) for step in range(max(1, round(sum(sizes) / step_tokens)))]
    steps = [0] * len(sizes)
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        tokens, steps[i] = load.pop(0)
        at = bisect_left(load, (tokens + sizes[i], steps[i]))
        load.insert(at, (tokens + sizes[i], steps[i]))
    return steps


SCHEMA = ("id bigint, start bigint, length bigint, token_ids binary, doc_tokens bigint, "
          "sequence_id bigint, offset bigint, sequence_length bigint, step_id bigint")


def _packed(model, tiers: list[int], end_id: int, group_tokens: int, step_tokens: int):
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteEncoder(model.value)
        sequence = step = TaskContext.get().partitionId() << 36
        docs: list[tuple] = []  # id, token ids not yet placed, their start, all tokens
        held = 0

        def flush(last: bool) -> pa.RecordBatch:
            nonlocal docs, sequence, step
            sequences, left = pack([len(d[1]) // 4 for d in docs], tiers, last)
            steps = _steps([size for size, _ in sequences], step_tokens)
            rows = []
            for (size, parts), own_step in zip(sequences, steps):
                offset = 0
                for length, doc, start in parts:
                    key, ids, before, total = docs[doc]
                    rows.append((key, before + start, length, ids[4 * start:4 * (start + length)], total,
                                 sequence, offset, size, step + own_step))
                    offset += length
                sequence += 1
            step += max(steps, default=-1) + 1
            docs = [(docs[d][0], docs[d][1][4 * s:4 * (s + n)], docs[d][2] + s, docs[d][3]) for n, d, s in left]
            kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 5
            names = [c.split()[0] for c in SCHEMA.split(", ")]
            columns = list(zip(*rows)) or [[]] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encoder.encode(text or "") + end
                docs.append((key, ids, 0, len(ids) // 4))
                held += len(ids) // 4
                if held >= group_tokens:
                    yield flush(False)
                    held = sum(len(d[1]) // 4 for d in docs)
        if docs:
            yield flush(True)
    return run


def pack_documents(docs: DataFrame, tokenizer_file: str | None = None, tiers: tuple[int, ...] = (2048, 1024, 512, 256),
                   end_id: int = 1, group_tokens: int = 1 << 20, step_tokens: int = 1 << 16,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise and pack all documents; one row per piece of a document.

    ``tokenizer_file`` (default ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR
    names) must be a byte-level tokenizer; it is read once and sent to the tasks.
    Every document is its ids followed by ``end_id``; a null or empty text is
    ``end_id`` alone.  ``tiers`` are descending powers of two.

    A row holds the document's id, the piece's ``start`` among the document's
    ids, its ``length`` and ``token_ids`` (little-endian unsigned 32 bit),
    ``doc_tokens``, the ``sequence_id`` it lies in, its ``offset`` there, the
    ``sequence_length`` and the ``step_id`` that trains on the sequence.  Rows
    with a null or repeated id are documents of their own; other columns are ignored.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    return (docs.select(F.col(id_col).cast("bigint"), F.col(text_col).cast("string"))
            .mapInArrow(_packed(model, list(tiers), end_id, group_tokens, step_tokens), SCHEMA)
            .withColumnRenamed("id", id_col))
