"""Words of Arrow text columns as 64-bit codes, computed with numpy for a whole batch at once.

A word is a run of bytes other than ASCII white space; letters A-Z count as a-z. Codes are
hashes: two different words share one with a chance of about 1 in 2**64, so counts keyed by
code are exact for any vocabulary a corpus can hold.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

#: Bytes of text hashed in one step, and the bytes of text that one batch piece holds.
BLOCK = 1 << 20
PIECE = 1 << 21

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers = {_BASE: np.ones(1, np.uint64), _INVERSE: np.ones(1, np.uint64)}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 ... base**(n-1) modulo 2**64."""
    if len(_powers[base]) < n:
        table = np.full(max(n, BLOCK), base, np.uint64)
        table[0] = 1
        _powers[base] = np.multiply.accumulate(table)
    return _powers[base][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """All words of some texts, in order. `data` is the texts' bytes, one after the other."""

    data: np.ndarray
    code: np.ndarray  # uint64 per word
    start: np.ndarray  # first byte of each word in `data`
    end: np.ndarray  # one past its last byte
    offsets: np.ndarray  # words of text i: offsets[i]:offsets[i + 1]
    begin: np.ndarray  # bytes of text i: begin[i]:begin[i + 1]

    @property
    def row(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def pieces(batches: Iterable[pa.RecordBatch], column: str = "text") -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose texts hold at most `PIECE` bytes, or a single row."""
    for batch in batches:
        texts = batch.column(column).fill_null("").cast(pa.large_string())
        ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
        at = 0
        while at < len(texts):
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + PIECE, "right")) - 1)
            yield batch.slice(at, to - at)
            at = to


def spans(texts: pa.Array, space: np.ndarray = SPACE) -> tuple[np.ndarray, ...]:
    """(data, start, end, offsets, begin) of the texts' words, as in `Words`; a null is an empty text.

    `space` says of each byte value whether it stands between words.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    begin = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[begin[0] : begin[-1]] if raw is not None else np.zeros(0, np.uint8)
    begin = begin - begin[0]
    inside = ~space[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[begin] = True
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return data, start, end, np.searchsorted(start, begin), begin


def words(texts: pa.Array, space: np.ndarray = SPACE) -> Words:
    """Split and hash the texts; a null counts as an empty text."""
    data, start, end, offsets, begin = spans(texts, space)
    code = np.empty(len(start), np.uint64)
    at = 0
    while at < len(start):
        to = max(at + 1, int(np.searchsorted(end, start[at] + BLOCK, "right")))
        a, b = int(start[at]), int(end[to - 1])
        sums = np.zeros(b - a + 1, np.uint64)
        np.cumsum((LOWER[data[a:b]] + np.uint64(1)) * _power_table(_BASE, b - a), out=sums[1:])
        code[at:to] = (sums[end[at:to] - a] - sums[start[at:to] - a]) * _power_table(_INVERSE, b - a)[start[at:to] - a]
        at = to
    return Words(data, mix(code), start, end, offsets, begin)


def ngrams(code: np.ndarray, n: int) -> np.ndarray:
    """The code of each run of `n` words, at its first word. Runs over text ends are included."""
    if len(code) < n:
        return np.zeros(0, np.uint64)
    out = code[: len(code) - n + 1].copy()
    for k in range(1, n):
        out = mix(out * np.uint64(0xD1342543DE82EF95) + code[k : len(code) - n + 1 + k])
    return out


def whole(offsets: np.ndarray, n: int, total: int) -> np.ndarray:
    """Which of the runs that `ngrams` gives lie inside one text."""
    keep = np.ones(max(0, total - n + 1), bool)
    for k in range(1, n):
        cut = offsets[1:-1] - k
        keep[cut[(cut >= 0) & (cut < len(keep))]] = False
    return keep


def signed(x: np.ndarray) -> np.ndarray:
    """Codes as Spark's signed longs."""
    return x.view(np.int64)
