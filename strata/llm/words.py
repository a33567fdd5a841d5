"""Words of a text as 64-bit hashes, and shingles of them, in numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return: exactly what ``bytes.split()`` yields.  The hash of
a word is a polynomial in its bytes, so the hashes of all words of a text come
from one running sum over the text, without creating the words themselves.
"""

from __future__ import annotations

import numpy as np

SHINGLE_WORDS = 5

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_RUN_BASE = 0xD1342543DE82EF95

#: Texts are hashed in pieces of about this many bytes, cut between words.
_PIECE = 1 << 16

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_FOLDED = _VALUES.copy()
_FOLDED[65:91] = _VALUES[97:123]


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, np.uint64)
    done = 1
    while done < n:
        more = min(done, n - done)
        out[done : done + more] = out[:more] * np.uint64(pow(base, done, 1 << 64))
        done += more
    return out


class _Powers:
    """Powers of the base and of its inverse, as far as the longest piece so far."""

    up = _powers(_BASE, _PIECE)
    down = _powers(pow(_BASE, -1, 1 << 64), _PIECE)

    @classmethod
    def reach(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n <= len(cls.up):
            return cls.up, cls.down
        return _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)


def text_bytes(text: str | None) -> bytes:
    """The text in UTF-8; nothing for a NULL text."""
    return b"" if text is None else text.encode("utf-8", "surrogatepass")


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word in an array of bytes."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~_SPACE[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return edges[::2], edges[1::2]


def _pieces(raw: bytes):
    """The text in pieces that end at white space or at its end."""
    start = 0
    while len(raw) - start > _PIECE:
        end = start + _PIECE
        window = np.frombuffer(raw, np.uint8, _PIECE, start)
        spaces = np.flatnonzero(_SPACE[window])
        if len(spaces):
            end = start + int(spaces[-1]) + 1
        else:
            while end < len(raw) and not _SPACE[raw[end]]:
                end += 1
        yield np.frombuffer(raw, np.uint8, end - start, start)
        start = end
    yield np.frombuffer(raw, np.uint8, len(raw) - start, start)


def hash_words(raw: bytes, fold_case: bool = False) -> np.ndarray:
    """64-bit hash of each word of a text; with ``fold_case``, A-Z count as a-z."""
    values = _FOLDED if fold_case else _VALUES
    out = []
    for data in _pieces(raw):
        starts, ends = word_spans(data)
        up, down = _Powers.reach(len(data))
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * up[: len(data)], out=total[1:])
        out.append((total[ends] - total[starts]) * down[starts])
    return out[0] if len(out) == 1 else np.concatenate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of each run of ``length`` consecutive words, by start position."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    factor = 1
    for offset in range(length - 1, -1, -1):
        total += hashes[offset : offset + n] * np.uint64(factor)
        factor = factor * _RUN_BASE & _MASK
    return mix(total)


def place_free_sums(hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A number for each run of words from start to end that depends on the
    words and their order only, not on where the run stands."""
    up, down = _Powers.reach(len(hashes) + 1)
    total = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(mix(hashes) * up[: len(hashes)], out=total[1:])
    return (total[ends] - total[starts]) * down[starts]


def shingles(hashes: np.ndarray, length: int = SHINGLE_WORDS) -> np.ndarray:
    """Hash of each shingle by start position, repeats included.

    A text with fewer than ``length`` words has one shingle, its whole word
    sequence; one without words has none.
    """
    if 0 < len(hashes) < length:
        return run_hashes(hashes, len(hashes)) ^ np.uint64(len(hashes))
    return run_hashes(hashes, length)


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order."""
    values = np.sort(values)
    return values[np.r_[True, values[1:] != values[:-1]]] if len(values) else values
