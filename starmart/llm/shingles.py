"""Sets of hashed five-word shingles, computed with numpy on the bytes of whole Arrow columns.

Words are runs of anything but ASCII white space, A-Z in lower case. A text with fewer than
five words has its whole sequence as one shingle; a text without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORDS = 5
_SLICE = 500_000  # bytes hashed at a time; a longer text is hashed alone
_rng = np.random.default_rng(20)
_BYTE = _rng.integers(1, 1 << 63, 256, np.uint64)
_BYTE[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_BYTE[_SPACE] = 0
_PLACE = _rng.integers(1, 1 << 63, WORDS, np.uint64) | np.uint64(1)
_P = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of the numbers over all 64."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def _hash_slice(data: np.ndarray, ends: np.ndarray, powers: np.ndarray, inverse: np.ndarray) -> list[np.ndarray]:
    word = ~_SPACE[data]
    before = np.empty(len(data), bool)
    before[1:] = ~word[:-1]
    before[ends[:-1][ends[:-1] < len(data)]] = True
    starts = np.flatnonzero(word & before)
    texts = np.searchsorted(starts, ends)
    if not len(starts):
        return [np.empty(0, np.uint64)] * (len(ends) - 1)
    words = mix(np.add.reduceat(_BYTE[data] * powers[: len(data)], starts) * inverse[starts])
    padded = np.concatenate([words, np.zeros(WORDS, np.uint64)])
    grams = sum(padded[j : j + len(words)] * _PLACE[j] for j in range(WORDS))
    out = []
    for a, b in zip(texts[:-1].tolist(), texts[1:].tolist()):
        if b - a >= WORDS:
            out.append(np.unique(mix(grams[a : b - WORDS + 1])))
        else:
            out.append(mix((words[a:b] * _PLACE[: b - a]).sum(dtype=np.uint64, keepdims=True)) if b > a else words[:0])
    return out


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of every text; null counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    ends = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    longest = max(_SLICE, int(np.diff(ends).max(initial=0)))
    powers, inverse = _powers(_P, longest), _powers(pow(_P, -1, 1 << 64), longest)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + longest, "right")) - 1)
        yield from _hash_slice(data[ends[at] : ends[to]], ends[at : to + 1] - ends[at], powers, inverse)
        at = to
