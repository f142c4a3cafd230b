"""Words, word hashes and shingles of one text, as NumPy arrays.

A word is a run of bytes other than the ASCII white space ``[\\x20\\x09-\\x0D]``,
with A-Z lower-cased.  Hashes are 64-bit, the same in every process, and are
treated as equal exactly when the words are.
"""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SPREAD = np.uint64(0xD6E8FEB86659FD93)
_BYTE_VALUE = np.random.Generator(np.random.PCG64(1)).integers(0, 2**64, 256, dtype=np.uint64)
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def _powers(count: int) -> np.ndarray:
    steps = np.full(count, _MULTIPLIER, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWER = _powers(1 << 16)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(32))) * _SPREAD
    values = (values ^ (values >> np.uint64(29))) * _SPREAD
    return values ^ (values >> np.uint64(32))


def word_spans(text: bytes, outside: np.ndarray = _IS_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets at which the words of a text start and end.

    ``outside`` marks the byte values that separate words.
    """
    gap = np.ones(len(text) + 2, dtype=bool)
    gap[1:-1] = outside[np.frombuffer(text, np.uint8)]
    turns = np.flatnonzero(gap[1:] != gap[:-1])
    return turns[0::2], turns[1::2]


def span_hashes(text: bytes, starts: np.ndarray, *ends: np.ndarray) -> list[np.ndarray]:
    """For each array of ends, a hash of every span from its start to its end.

    ``starts`` are the rising word starts; an end lies before the next start.
    """
    if not len(starts):
        return [np.empty(0, dtype=np.uint64) for _ in ends]
    raw = np.frombuffer(text.lower() + b" ", np.uint8)
    origin = np.repeat(starts, np.diff(np.append(starts[1:], len(raw)), prepend=0))
    terms = _BYTE_VALUE[raw] * _POWER[(np.arange(len(raw)) - origin) & 0xFFFF]
    return [mix(np.add.reduceat(terms, np.column_stack([starts, end]).ravel())[0::2])
            for end in ends]


def word_hashes(text: bytes) -> np.ndarray:
    """One hash per word, in order of appearance."""
    starts, ends = word_spans(text)
    return span_hashes(text, starts, ends)[0]


def shingle_set(text: bytes | None) -> np.ndarray:
    """Sorted distinct hashes of the five-word shingles of a text.

    A text of one to four words has one shingle, the whole sequence; a text
    without words (or null) has none.
    """
    words = word_hashes(text or b"")
    if not len(words):
        return words
    size = min(SHINGLE_WORDS, len(words))
    rolled = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        rolled = rolled * _MULTIPLIER + words[k:len(words) - size + 1 + k]
    return np.unique(mix(rolled))


def same_share(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """Sizes of the intersection and of the union of two shingle sets."""
    small, large = (a, b) if len(a) <= len(b) else (b, a)
    if not len(small):
        return 0, len(large)
    at = np.minimum(np.searchsorted(large, small), len(large) - 1)
    both = int(np.count_nonzero(large[at] == small))
    return both, len(a) + len(b) - both
