"""Secrets in texts: fixed patterns, and a linear-chain conditional random field.

Patterns find credentials of known form.  The random field finds others: it tags
every token of a text as begin, inside or outside of a secret, from the shape of
the token, the words around it and features of the whole file, and is decoded by
Viterbi.  It learns from the documents themselves, with made-up credentials of
many forms planted in them, so it knows more shapes and names than the patterns.
"""

from __future__ import annotations

import math
import random
import re
import string
import zlib
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# kind, pattern, group whose length counts, least length
PATTERNS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.I | re.A), 2, 6),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
    # Runs are matched whole, so only long ones need to be tried.
    ("hex", re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}"), 0, 24),
)
# Every name that the first pattern takes holds one of these; looking for them is much faster than the pattern.
ASSIGNED = ("passw", "secret", "token", "api")
TAGGED = "tagged"
ORDER = {kind: i for i, kind in enumerate([p[0] for p in PATTERNS] + [TAGGED])}

_TOKEN = re.compile(r"""[^\s"'`<>()\[\]{},;:=|]+=*""")
_PARTS = re.compile(f"({_TOKEN.pattern})")
_SET = re.compile("[:=](?:(?<=[A-Za-z_].)|(?<=[A-Za-z_] .))")
_WORD = re.compile(r"[^\W\d]+")
NEAR = 3
# Tokens whose scores are remembered.
REMEMBERED = 1 << 18
OUTSIDE, BEGIN, INSIDE = 0, 1, 2
# Probability a tagged secret must have; keeps prose with numbers alone.
LEAST_PROBABILITY = 0.9


def pattern_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of all pattern matches that are long enough."""
    lower = text.lower()
    named = any(name in lower for name in ASSIGNED)
    return [(m.start(), m.end(), kind) for kind, pattern, group, least in PATTERNS if named or kind != "assign"
            for m in pattern.finditer(text) if len(m[group]) >= least]


_KINDS = str.maketrans(string.ascii_lowercase + string.ascii_uppercase + string.digits, "a" * 26 + "A" * 26 + "9" * 10)
_REPEATED, _FOREIGN = re.compile(r"(.)\1+"), re.compile(r"[^\x00-\x7f]")


@lru_cache(1 << 16)
def _form(kinds: str) -> tuple:
    """What the kinds of a token's characters tell of its shape."""
    size = len(kinds)
    return (_REPEATED.sub(r"\1", kinds)[:8], "".join(sorted(set(kinds))), min(size, 65), 5 * kinds.count("9") // size,
            min(9, kinds.count("a9") + kinds.count("A9")))


def _shape(token: str) -> tuple:
    """What a token looks like: its kinds of characters in order and as a set, length, digits, variety and changes."""
    kinds = token.translate(_KINDS)
    if not kinds.isascii():
        kinds = _FOREIGN.sub("a", kinds)
    *form, changes = _form(kinds) if len(kinds) <= 64 else _form.__wrapped__(kinds)
    return (*form, min(len(set(token)), 24), not token.strip("0123456789abcdefABCDEF"), changes)


def _shape_names(shape: tuple) -> list[str]:
    names = ("shape", "kinds", "exact", "digits", "distinct", "hex", "changes")
    return ["bias", f"length={min(shape[2], 64).bit_length()}", *(f"{n}={v}" for n, v in zip(names, shape))]


def _word(token: str) -> str:
    """The token as a neighbouring word; empty if it is none."""
    word = token.rstrip(".!?=").lower()
    return word if len(word) <= 24 and _WORD.fullmatch(word) else ""


def _tokens(text: str) -> tuple[np.ndarray, list[str], np.ndarray]:
    """Spans and texts of all tokens, and whether each follows an assignment and a quote (0 to 3)."""
    # Tokens and what lies between them, in turn.
    parts = _PARTS.split(text)
    places = np.cumsum(np.fromiter(map(len, parts), int, len(parts)))[:-1].reshape(-1, 2)
    codes = np.concatenate([np.zeros(3, "<u4"), np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")])
    near = codes[places[:, :1] + np.arange(3)]
    last = near[:, 2]
    return places, parts[1::2], 2 * ((near == 58) | (near == 61)).any(axis=1) + ((last == 34) | (last == 39) | (last == 96))


def _features(text: str) -> list[str]:
    """Names of the features of every token, joined by blanks."""
    _, tokens, gaps = _tokens(text)
    words = ["", *map(_word, tokens), ""]
    return [" ".join([*_shape_names(_shape(tokens[i])), f"left={words[i]}", f"right={words[i + 2]}", f"gap={gaps[i]}"])
            for i in range(len(tokens))]


def _file_features(text: str) -> list[str]:
    return [f"file_set={sum(1 for _ in islice(_SET.finditer(text), 3))}",
            f"file_length={int(math.log10(len(text) + 1))}"]


class SecretModel:
    """Weights of features for the three tags, and transition scores ``steps[from, to]``."""

    def __init__(self, weights: dict[str, tuple[float, float, float]], steps: np.ndarray):
        self.weights, self.steps = weights, steps
        self.gaps = np.array([self._sum([f"gap={g}"]) for g in range(4)])
        self.edges = self._sum(["left="]), self._sum(["right="])
        # The least that transitions gain when a tag y becomes outside between p and n, and n, if inside, begin before m.
        tags = (OUTSIDE, BEGIN, INSIDE)
        allowed = [(p, y, n) for p in tags for y in (BEGIN, INSIDE) for n in tags if np.isfinite(steps[p, y] + steps[y, n])]
        gain = {y: [steps[p, 0] + steps[0, n] - steps[p, y] - steps[y, n] for p, t, n in allowed if t == y and n != INSIDE]
                for y in (BEGIN, INSIDE)}
        begun = {y: [steps[p, 0] + steps[0, BEGIN] + steps[BEGIN, m] - steps[p, y] - steps[y, n] - steps[INSIDE, m]
                     for p, t, n in allowed if t == y and n == INSIDE for m in tags] for y in (BEGIN, INSIDE)}
        # The next token may also be the last, which has no transition after it.
        last = {y: [steps[p, 0] + steps[0, BEGIN] - steps[p, y] - steps[y, n] for p, t, n in allowed if t == y and n == INSIDE]
                for y in (BEGIN, INSIDE)}
        self.gain = np.array([min(gain[y] + [steps[p, 0] - steps[p, y] for p, t, _ in allowed if t == y]) for y in (BEGIN, INSIDE)])
        self.begun = np.array([min(begun[y] + last[y]) for y in (BEGIN, INSIDE)])
        self._shapes: dict[tuple, tuple[float, ...]] = {}
        self._forget()

    def _forget(self) -> None:
        """Empty what is remembered of tokens: a row of ``_rows`` for each."""
        self._places: dict[str, int] = {}
        self._rows, self._used = np.empty((1 << 12, 9)), 0

    def __getstate__(self):
        return self.weights, self.steps

    def __setstate__(self, state):
        self.__init__(*state)

    def _sum(self, names: list[str]) -> tuple[float, ...]:
        known = [self.weights[f] for f in names if f in self.weights]
        return tuple(map(sum, zip(*known))) if known else (0.0, 0.0, 0.0)

    def _scores(self, token: str) -> tuple[float, ...]:
        """Scores a token gives to its own tags, to those of the next token and to those of the one before."""
        shape, word = _shape(token), _word(token)
        own = self._shapes.get(shape)
        if own is None:
            own = self._shapes[shape] = self._sum(_shape_names(shape))
        none = (0.0, 0.0, 0.0)
        return own + self.weights.get(f"left={word}", none) + self.weights.get(f"right={word}", none)

    def emissions(self, tokens: list[str], gaps: np.ndarray, file: list[str]) -> np.ndarray:
        """Scores of the tags of every token."""
        if len(self._shapes) > 1 << 17:
            self._shapes.clear()
        if self._used > REMEMBERED:
            self._forget()
        places = self._places
        new = [t for t in dict.fromkeys(tokens) if t not in places]
        if new:
            first, self._used = self._used, self._used + len(new)
            if self._used > len(self._rows):
                self._rows = np.concatenate([self._rows, np.empty((self._used, 9))])
            self._rows[first:self._used] = [self._scores(t) for t in new]
            places.update(zip(new, range(first, self._used)))
        scores = self._rows[[places[t] for t in tokens]].reshape(-1, 3, 3)
        for token in new:
            # Long tokens hardly come again and would take much memory.
            if len(token) > 64:
                del places[token]
        found = scores[:, 0] + self.gaps[gaps] + self._sum(file)
        found[1:] += scores[:-1, 1]
        found[:-1] += scores[1:, 2]
        found[0] += self.edges[0]
        found[-1] += self.edges[1]
        return found

    def open_runs(self, emissions: np.ndarray) -> list[tuple[int, int]]:
        """Runs of tokens that may belong to a secret.

        Any other token is outside in the best tagging whatever its neighbours are:
        making it so gains more than transitions can lose.  Decoding the runs alone
        thus gives the tags of the whole text.
        """
        lead = emissions[:, :1] - emissions[:, 1:]
        follow = np.append(emissions[1:, BEGIN] - emissions[1:, INSIDE], 0.0)[:, None]
        sure = ((lead + self.gain > 0) & (lead + self.begun + follow > 0)).all(axis=1)
        edge = np.flatnonzero(np.diff(np.concatenate([[True], sure, [True]]).astype(int)))
        return [(int(a), int(b)) for a, b in zip(edge[::2], edge[1::2])]


def _forbid(steps: np.ndarray) -> np.ndarray:
    """Inside may only follow begin or inside."""
    steps = steps.copy()
    steps[OUTSIDE, INSIDE] = -np.inf
    return steps


def _marginals(emissions: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tag probabilities per token, and summed probabilities of each transition.

    ``emissions`` hold one chain, or several of one length along a first axis.
    """
    chains = emissions if emissions.ndim == 3 else emissions[None]
    n = chains.shape[1]
    forward, backward = np.empty_like(chains), np.zeros_like(chains)
    forward[:, 0] = steps[OUTSIDE] + chains[:, 0]
    for i in range(1, n):
        forward[:, i] = np.logaddexp.reduce(forward[:, i - 1, :, None] + steps, axis=1) + chains[:, i]
    for i in range(n - 2, -1, -1):
        backward[:, i] = np.logaddexp.reduce(steps + (chains[:, i + 1] + backward[:, i + 1])[:, None], axis=2)
    total = np.logaddexp.reduce(forward[:, -1], axis=1)[:, None]
    found = np.exp(forward + backward - total[:, None])
    moves = np.zeros((3, 3))
    moves[OUTSIDE] += found[:, 0].sum(axis=0)
    for i in range(1, n):
        moves += np.exp(forward[:, i - 1, :, None] + steps + (chains[:, i] + backward[:, i] - total)[:, None]).sum(axis=0)
    return found.reshape(emissions.shape), moves


def viterbi(emissions: np.ndarray, steps: np.ndarray) -> list[int]:
    """The most likely tags of a chain; the token before it is outside."""
    best, back = steps[OUTSIDE] + emissions[0], []
    for row in emissions[1:]:
        options = best[:, None] + steps
        back.append(options.argmax(axis=0))
        best = options.max(axis=0) + row
    tags = [int(best.argmax())]
    for choice in reversed(back):
        tags.append(int(choice[tags[-1]]))
    return tags[::-1]


# Names and forms of made-up credentials for training, and of harmless settings beside them.
NAMES = "password passwd pwd passphrase secret token api_key apikey access_key auth credential credentials".split()
HARMLESS = "date phone version id note size total page mail see time number".split()
SETS = (": ", " = ", "=", ":", ' = "', ": '")
CHAIN, CHAINS = 8, 6


def _made_up(rng: random.Random, words: list[str]) -> str:
    """A made-up credential: random characters, a passphrase, or a word with symbols."""
    form, size = rng.randrange(5), rng.randrange(10, 41)
    if form == 0:
        return "-".join(rng.choice(words) for _ in range(rng.randrange(3, 6)))
    if form == 1:
        word = rng.choice(words).title().translate(str.maketrans("aeiost", "@3!0$7"))
        return f"{word}{rng.choice('!#$%&*?')}{rng.randrange(1000)}{rng.choice('!#$%&*?')}"
    letters = (string.ascii_lowercase, string.ascii_letters + string.digits, "0123456789abcdef")[form - 2]
    return "".join(rng.choice(letters) for _ in range(size))


def _examples(text: str) -> Iterator[tuple[list[str], list[int]]]:
    """Chains of a text and of made-up settings planted in it: features per token, and tags."""
    rng = random.Random(zlib.crc32(text.encode("utf-8", "replace")))
    file = " ".join(_file_features(text))

    def chain(part: str, spans: list[tuple[int, int]]) -> tuple[list[str], list[int]]:
        part = part[:[m.end() for m in _TOKEN.finditer(part)][:CHAIN + 1][-1]]
        places, tags, last = _tokens(part)[0][:CHAIN], [], None
        for begin, end in places.tolist():
            span = next((s for s in spans if s[0] < end and begin < s[1]), None)
            tags.append(OUTSIDE if span is None else INSIDE if span == last else BEGIN)
            last = span
        return [f"{names} {file}" for names in _features(part)[:CHAIN]], tags

    places = [m.start() for m in _TOKEN.finditer(text)]
    if not places:
        return
    known = [m.span(group) for _, pattern, group, least in PATTERNS for m in pattern.finditer(text) if len(m[group]) >= least]
    for _ in range(min(CHAINS, 1 + len(places) // CHAIN)):
        at = places[rng.randrange(max(1, len(places) - CHAIN))]
        yield chain(text[at:at + 60 * CHAIN], [(a - at, b - at) for a, b in known])
    words = [w for w in (m[0] for m in _WORD.finditer(text, 0, 4_000)) if 2 < len(w) < 12] or ["word"]
    for secret in (True, False, False):
        before, after = (" ".join(rng.choice(words) for _ in range(3)) for _ in range(2))
        name = rng.choice(NAMES if secret else HARMLESS)
        value = _made_up(rng, words) if secret else rng.choice(
            (rng.choice(words), f"20{rng.randrange(10, 40)}-{rng.randrange(10, 13)}-{rng.randrange(10, 29)}", str(rng.randrange(10 ** rng.randrange(1, 17))),
             f"{rng.randrange(9)}.{rng.randrange(20)}.{rng.randrange(20)}", f"{rng.choice(words)}.{rng.randrange(99)}@mail.example.com",
             f"https://www.example.com/{rng.choice(words)}?page={rng.randrange(99)}"))
        head = f"{before} {name}{rng.choice(SETS)}"
        quote = head[-1] if head[-1] in "\"'" else ""
        yield chain(f"{head}{value}{quote} {after}", [(len(head), len(head) + len(value))] if secret else [])


def fit_secrets(docs: DataFrame, max_rows: int = 3_000, rounds: int = 12, id_col: str = "doc_id",
                text_col: str = "text") -> SecretModel:
    """Train the random field on short chains of at most ``max_rows`` documents.

    The documents are the first in order of a hash of the id.  Each gives CHAINS
    chains of CHAIN tokens, tagged by the patterns, and three more with made-up
    settings planted among its words, one of them a credential.  No labels are needed.
    """
    ids = (docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(id_col).distinct()
           .orderBy(F.xxhash64(id_col), id_col).limit(max_rows))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [c for text in batch.column(0).to_pylist() for c in _examples(text)]
            yield pa.RecordBatch.from_arrays([pa.array([x for x, _ in found], pa.list_(pa.string())),
                                              pa.array([t for _, t in found], pa.list_(pa.int32()))], ["features", "tags"])
    # Equal texts, as from copies of a document, count once, and so do rows that repeat an id.
    rows = (docs.join(F.broadcast(ids), id_col).select(F.col(text_col).cast("string").alias("text")).distinct()
            .orderBy(F.xxhash64("text")).limit(max_rows).mapInArrow(run, "features array<string>, tags array<int>")
            .orderBy(F.xxhash64("features"), "features").toArrow())
    return _fitted(_chains(rows), rounds)


class Chains(Sequence):
    """Features per token and tags of every chain in stored rows, each chain read when it is asked for.

    A feature is held once, however many tokens have it.
    """

    def __init__(self, features: pa.Array, tags: pa.Array):
        self.features, self.tags = features, tags
        self.names: dict[str, str] = {}

    def __len__(self) -> int:
        return len(self.tags)

    def __getitem__(self, i: int) -> tuple[list[list[str]], list[int]]:
        return [[self.names.setdefault(f, f) for f in token.split()] for token in self.features[i].as_py()], self.tags[i].as_py()


def _chains(rows: pa.Table) -> Chains:
    return Chains(rows["features"].combine_chunks(), rows["tags"].combine_chunks())


def _fitted(chains: Sequence[tuple[list[list[str]], list[int]]], rounds: int, batch: int = 64) -> SecretModel:
    names = Counter(f for features, _ in chains for token in features for f in token)
    index = {f: i for i, f in enumerate(sorted(f for f, n in names.items() if n > 2))}
    none = len(index)
    width = max((len(t) for features, _ in chains for t in features), default=1)
    # Chains are filled up with tokens without features that are outside.
    known = np.full((len(chains), CHAIN, width), none, np.int32)
    truth = np.zeros((len(chains), CHAIN), np.int8)
    for i, (features, tags) in enumerate(chains):
        truth[i, :len(tags)] = tags
        for j, token in enumerate(features):
            known[i, j, :len(token)] = [index.get(f, none) for f in token]
    words = np.array([f.startswith(("left=", "right=")) for f in index] + [False])
    weights, steps = np.zeros((none + 1, 3)), np.zeros((3, 3))
    seen_w, seen_s = np.full_like(weights, 1e-3), np.full_like(steps, 1e-3)
    for turn in range(rounds):
        for at in range(0, len(chains), batch):
            tokens, tags = known[at:at + batch], truth[at:at + batch]
            # Every third round hides the neighbouring words, so that shape counts where a name was never seen.
            if turn % 3 == 1:
                tokens = np.where(words[tokens], none, tokens)
            expected, moves = _marginals(weights[tokens].sum(axis=2), _forbid(steps))
            before = np.concatenate([np.zeros((len(tags), 1), int), tags[:, :-1]], axis=1)
            np.subtract.at(moves, (before, tags), 1)
            gap = (expected - np.eye(3)[tags]).reshape(-1, 3)
            slope = np.stack([np.bincount(tokens.ravel(), np.repeat(gap[:, k], width), none + 1) for k in range(3)], axis=1)
            slope[none] = 0
            for value, own, seen in ((weights, slope + 1e-3 * weights, seen_w), (steps, moves + 1e-3 * steps, seen_s)):
                seen += own ** 2
                value -= 0.2 * own / np.sqrt(seen)
    return SecretModel({f: tuple(weights[i].tolist()) for f, i in index.items()}, _forbid(steps))


def tagged_spans(text: str, model: SecretModel) -> list[tuple[int, int, str]]:
    """Spans that the random field tags as secret."""
    places, tokens, gaps = _tokens(text)
    if not tokens:
        return []
    emissions = model.emissions(tokens, gaps, _file_features(text))
    found: list[tuple[int, int, str]] = []
    for first, last in model.open_runs(emissions):
        # The token after a run is outside; it takes part, as the step to it counts.
        run = emissions[first:last + 1]
        tags = viterbi(run, model.steps)
        if not any(tags):
            continue
        sure = 1 - _marginals(run, model.steps)[0][:, OUTSIDE]
        for (start, end), tag, p in zip(places[first:last + 1].tolist(), tags, sure):
            if tag == INSIDE and found and found[-1][1] >= start - NEAR:
                found[-1] = (found[-1][0], end, TAGGED)
            elif tag != OUTSIDE and p >= LEAST_PROBABILITY:
                found.append((start, end, TAGGED))
    return found


def find_secrets(docs: DataFrame, model: SecretModel, id_col: str = "doc_id", text_col: str = "text",
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Secrets in every whole text.

    Returns per row the id, the columns named in ``keep`` and ``spans``: structs of
    ``kind`` (``assign``, ``access`` and ``hex`` for the patterns, ``tagged`` for
    what only the random field finds), ``start`` and ``end`` in characters, end
    exclusive, by start and kind.  Pattern matches cover the whole match, with the
    name a value is assigned to.  ``redacted`` is the text with every secret
    replaced by ``[secret]``; a null text stays null and has no spans.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
    head = docs.select(id_col, *keep).schema
    names = [*head.names, "spans", "redacted"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, redacted = [], []
            for text in batch.column(batch.num_columns - 1).to_pylist():
                own = pattern_spans(text or "")
                own += [s for s in tagged_spans(text or "", shared.value) if not any(p[0] < s[1] and s[0] < p[1] for p in own)]
                own.sort(key=lambda s: (s[0], ORDER[s[2]]))
                spans.append([{"kind": k, "start": a, "end": b} for a, b, k in own])
                pieces, at = [], 0
                for start, end, _ in own:
                    if start >= at:
                        pieces += [text[at:start], "[secret]"]
                    at = max(at, end)
                redacted.append(text if not own else "".join(pieces) + text[at:])
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(spans, kinds), pa.array(redacted, pa.string())],
                                             names)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in head)
    return docs.select(*head.names, F.col(text_col).cast("string").alias("_text")).mapInArrow(
        run, f"{schema}, spans array<struct<kind: string, start: bigint, end: bigint>>, redacted string")
