"""Word-shingle sets of a text as 64-bit hashes, computed with NumPy on its bytes.

Words are runs of characters other than space and U+0009 to U+000D, with A-Z
in lower case.  Every word is hashed by a polynomial over random byte values,
every shingle by a polynomial over its words, so a text costs a few array
passes and no Python work per word.
"""

from __future__ import annotations

import numpy as np

# Texts are hashed in slices of about this many bytes, cut at white space, so
# temporary arrays stay small whatever the length of a text.
SLICE_BYTES = 1 << 20

_random = np.random.default_rng(20240607)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_BYTE[_SPACE] = 0
_BASE = _random.integers(1, 2**63, 2, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _powers_of_base(n: int) -> np.ndarray:
    factors = np.full(n, _BASE[0])
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


_POWERS = _powers_of_base(256)


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit affects every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _slices(data: bytes):
    start = 0
    while start < len(data):
        end = start + SLICE_BYTES
        while end < len(data) and not _SPACE[data[end]]:
            end += 1
        yield data[start:end]
        start = end


def distinct(values: np.ndarray) -> np.ndarray:
    """Sorted distinct values."""
    values = np.sort(values)
    return values[np.concatenate([[True], values[1:] != values[:-1]])] if len(values) else values


def word_hashes(data: bytes) -> np.ndarray:
    """One hash per word of a UTF-8 text, in order."""
    found = []
    for part in _slices(data):
        b = np.frombuffer(part, np.uint8)
        space = _SPACE[b]
        begins = ~space
        begins[1:] &= space[:-1]
        starts = np.flatnonzero(begins)
        if not len(starts):
            continue
        b = b[starts[0]:]
        starts -= starts[0]
        place = np.arange(len(b)) - np.repeat(starts, np.diff(starts, append=len(b)))
        # Spaces after a word have the value 0 and so add nothing to its hash.
        longest = int(place.max()) + 1
        powers = _POWERS if longest <= len(_POWERS) else _powers_of_base(longest)
        found.append(mix(np.add.reduceat(_BYTE[b] * powers[place], starts)))
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``width`` words.

    A text with fewer words gives one hash of its whole word sequence; a null,
    empty or blank text gives the empty set.
    """
    words = word_hashes(text.encode("utf-8", "surrogatepass")) if text else np.empty(0, np.uint64)
    if not len(words):
        return words
    size = min(width, len(words))
    runs = np.full(len(words) - size + 1, np.uint64(size))
    for i in range(size):
        runs = runs * _BASE[1] + words[i:len(words) - size + 1 + i]
    return distinct(mix(runs))
