"""Sets of hashed word shingles of whole texts, computed in numpy over many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

_BYTES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Bytes hashed at a time, unless one text is longer; few enough to stay in a processor's cache.
_AT_ONCE = 1 << 17


def mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of unsigned 64-bit values over all bits, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, and where each text's words begin in them, with the end added."""
    data = np.frombuffer(b" ".join([*texts, b""]), dtype=np.uint8)
    data = np.where(data - np.uint8(65) < 26, data | np.uint8(32), data)
    white = (data == 32) | (data - np.uint8(9) < 5)
    starts = np.flatnonzero(~white[1:] & white[:-1]) + 1
    if len(data) and not white[0]:
        starts = np.concatenate([[0], starts])
    edges = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(edges), np.int64)
    sizes = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, sizes)
    powers = np.cumprod(np.full(int(sizes.max()), _BASE, dtype=np.uint64))
    parts = np.where(white[starts[0]:], np.uint64(0), _BYTES[data[starts[0]:]] * powers[place])
    return mixed(np.add.reduceat(parts, starts - starts[0])), np.searchsorted(starts, edges)


def shingle_sets(texts: list[str | None], words: int) -> Iterator[np.ndarray]:
    """For each text its distinct shingles of ``words`` words, as sorted hashes.

    Words are runs of characters other than space, tab and line breaks, with A-Z
    lower-cased. A text with fewer words has its whole sequence as one shingle; a
    null text or one without words has none.
    """
    encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    at = 0
    while at < len(encoded):
        to, held = at, 0
        while to < len(encoded) and (to == at or held + len(encoded[to]) < _AT_ONCE):
            held += len(encoded[to])
            to += 1
        hashes, begins = _word_hashes(encoded[at:to])
        joined = hashes[:max(0, len(hashes) - words + 1)].copy()
        for k in range(1, words):
            joined = mixed(joined * _BASE + hashes[k:len(hashes) - words + 1 + k])
        for a, b in zip(begins, begins[1:]):
            if b - a >= words:
                found = np.sort(joined[a:b - words + 1])
                yield found[np.append(True, found[1:] != found[:-1])]
            elif b > a:
                whole = np.array([b - a], dtype=np.uint64)
                for k in range(a, b):
                    whole = mixed(whole * _BASE + hashes[k:k + 1])
                yield whole
            else:
                yield np.zeros(0, np.uint64)
        at = to
