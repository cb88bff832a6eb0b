"""Encoding and decoding with the vocabulary of a SentencePiece BPE model.

Merging pairs by rank, as such a model defines its ids, has a property that spares
the merging: of all vocabulary pieces that end a given prefix of a text, exactly
one is the last piece of that prefix's encoding.  It is the one that is compatible
with the last piece of the prefix before it, two pieces being compatible if their
joined characters are merged back into just these two.  So one pass of an automaton
that reports all pieces ending at a position fills a table with the last piece of
every prefix, and the ids follow from the end of the text backwards.  The work grows
with the length of a text, however long its words are.
"""

from __future__ import annotations

import os
import re
import string
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
# Words up to this length are remembered with their ids, and how many of them.
SHORT, REMEMBERED = 40, 1 << 18


class PieceEncoder:
    """Encoder and decoder for the bytes of a model file (BPE without user-defined pieces)."""

    def __init__(self, model: bytes):
        import ahocorasick
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = [i for i in range(len(self.model)) if not (
            self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i) or self.model.is_unused(i))]
        self.pieces = {i: self.model.id_to_piece(i) for i in ids}
        self.scores = {piece: self.model.get_score(i) for i, piece in self.pieces.items()}
        self.first_byte = self.model.piece_to_id("<0x00>")
        self.automaton = ahocorasick.Automaton()
        for i, piece in self.pieces.items():
            self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        # Where no piece goes on past the end of a word, words can be encoded one by one.
        # The finest such cut sets letters apart from other characters; the last one leaves the text whole.
        joined = {c for piece in self.scores if len(piece) > 1 for c in piece if not c.isalpha()} - {SPACE}
        marks = re.escape("".join(sorted(joined | set(string.digits + string.punctuation + string.whitespace))))
        cuts = (f"{SPACE}*(?:[^{SPACE}{marks}]+|[{marks}]+)|{SPACE}+", f"{SPACE}*[^{SPACE}]+|{SPACE}+", r"(?s).+")
        self.words = next(cut for cut in map(re.compile, cuts) if all(cut.fullmatch(piece) for piece in self.scores))
        self.compatible = lru_cache(1 << 20)(self._compatible)
        self.remembered = lru_cache(REMEMBERED)(self._encode)

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text by the definition: merge the best pair, the leftmost first, until none is left."""
        parts = list(text)
        while True:
            best, at = float("-inf"), None
            for i in range(1, len(parts)):
                score = self.scores.get(parts[i - 1] + parts[i])
                if score is not None and score > best:
                    best, at = score, i
            if at is None:
                return parts
            parts[at - 1:at + 1] = [parts[at - 1] + parts[at]]

    def _compatible(self, left: int, right: int) -> bool:
        return self.merged(self.pieces[left] + self.pieces[right]) == [self.pieces[left], self.pieces[right]]

    def _encode(self, word: str) -> tuple[int, ...]:
        # Last piece of each prefix and its length; a character outside the vocabulary is -1, as nothing merges with it.
        last, sizes = [-1] * (len(word) + 1), [1] * (len(word) + 1)
        compatible, done = self.compatible, -1
        for end, (piece, size) in self.automaton.iter(word):
            if end != done:
                before = last[end + 1 - size]
                if before < 0 or compatible(before, piece):
                    last[end + 1], sizes[end + 1], done = piece, size, end
        found, at = [], len(word)
        while at:
            if last[at] < 0:
                found += [self.first_byte + b for b in reversed(word[at - 1].encode())]
            else:
                found.append(last[at])
            at -= sizes[at]
        return tuple(reversed(found))

    def encode(self, text: str) -> list[int]:
        found: list[int] = []
        for word in self.words.findall(self.model.normalize(text)):
            found += self.remembered(word) if len(word) <= SHORT else self._encode(word)
        return found

    def decode(self, ids: list[int]) -> str:
        return self.model.decode(ids)


@lru_cache(1)
def _encoder(model: bytes) -> PieceEncoder:
    """The encoder of a model; the tasks of one worker share what it remembers."""
    return PieceEncoder(model)


def encode_pieces(docs: DataFrame, model_file: str | None = None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Encode every whole text and decode it again.

    ``model_file`` (default ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR names)
    is read once and sent to the tasks.  Returns one row per row of ``docs``: its id,
    ``ids`` (no begin or end ids) and ``decoded``.  Null and empty texts have no ids
    and decode to an empty text; ids may repeat or be null; other columns are ignored.
    """
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model.value)
        for batch in batches:
            # Long texts leave in batches of their own, so memory holds few of them at a time.
            keys, ids, texts, held = [], [], [], 0
            for key, text in zip(batch.column(0), batch.column(1)):
                found = encoder.encode(text.as_py() or "")
                keys.append(key.as_py())
                ids.append(pa.array(found, pa.int32()))
                texts.append(encoder.decode(found))
                held += len(found)
                if held > 1 << 20:
                    yield _batch(keys, ids, texts)
                    keys, ids, texts, held = [], [], [], 0
            if keys:
                yield _batch(keys, ids, texts)

    return (docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
            .mapInArrow(run, "id bigint, ids array<int>, decoded string").withColumnRenamed("id", id_col))


def _batch(keys: list, ids: list[pa.Array], texts: list[str]) -> pa.RecordBatch:
    ends = pa.array([0, *accumulate(map(len, ids))], pa.int32())
    return pa.RecordBatch.from_arrays(
        [pa.array(keys, pa.int64()), pa.ListArray.from_arrays(ends, pa.concat_arrays(ids)), pa.array(texts, pa.string())],
        ["id", "ids", "decoded"])
