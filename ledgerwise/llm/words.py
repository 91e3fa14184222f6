"""Words and word shingles of whole Arrow text columns as 64-bit hashes.

Words are maximal runs of bytes other than the ASCII white space characters
(space, tab to carriage return); ASCII letters compare in lower case.  All
functions work on whole columns with numpy, in blocks of bounded size, so a
very long text costs memory for its words only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SHINGLE = 5
_BLOCK = 1 << 16
_ODD = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_MARK, _PLAIN = np.zeros((2, 256), dtype=bool)
_MARK[list(b".,;:!?")] = True
_PLAIN[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one (the finaliser of SplitMix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
    if fold_case:
        values[ord("A"): ord("Z") + 1] = values[ord("a"): ord("z") + 1]
    return values


_VALUES = _byte_values(True)
_INVERSE = np.uint64(pow(int(_ODD), -1, 1 << 64))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    p = np.full(n, base, dtype=np.uint64)
    p[0] = 1
    return np.cumprod(p, dtype=np.uint64)


_POWERS = _powers(_ODD, _BLOCK + 1), _powers(_INVERSE, _BLOCK + 1)


@dataclass
class Words:
    """Words of a text column: ``hashes``, byte spans, and for row ``i`` the
    words ``first[i]`` to ``first[i + 1]``."""

    data: np.ndarray
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text(self, i: int) -> str:
        return self.data[self.starts[i]: self.ends[i]].tobytes().decode("utf-8", "replace")


def column_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column and the offset of each row; nulls are empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0]: offsets[-1]], offsets - offsets[0]


def _block_end(data: np.ndarray, offsets: np.ndarray, begin: int, gaps: np.ndarray) -> int:
    """End of a block that cuts no word: a row boundary or a gap."""
    size = _BLOCK
    while begin + size < len(data):
        row = offsets[np.searchsorted(offsets, begin + size, side="right") - 1]
        spaces = np.flatnonzero(gaps[data[begin: begin + size]])
        end = max(int(row), begin + int(spaces[-1]) if len(spaces) else 0)
        if end > begin:
            return end
        size *= 2
    return len(data)


def words_of(texts: pa.Array, split_marks: bool = False, gaps: np.ndarray = _SPACE) -> Words:
    """All words of a text column.

    With ``split_marks``, one closing ``.,;:!?`` after an ASCII letter or digit
    is a word of its own.  ``gaps`` tells which of the 256 byte values end words.
    """
    data, offsets = column_bytes(texts)
    hashes, starts, ends = [], [], []
    begin = 0
    while begin < len(data):
        end = _block_end(data, offsets, begin, gaps)
        block = data[begin:end]
        up, down = _POWERS if len(block) <= _BLOCK else (_powers(_ODD, len(block)), _powers(_INVERSE, len(block)))
        solid = ~gaps[block]
        edge = np.zeros(len(block) + 1, dtype=bool)
        edge[0] = edge[-1] = True
        rows = offsets[np.searchsorted(offsets, begin): np.searchsorted(offsets, end, side="right")] - begin
        edge[rows] = True
        if split_marks:
            last = solid & (edge[1:] | np.append(~solid[1:], True))
            edge[1:-1] |= (last & _MARK[block])[1:] & _PLAIN[block[:-1]]
        opens = solid.copy()
        opens[1:] &= ~solid[:-1] | edge[1:-1]
        closes = solid.copy()
        closes[:-1] &= ~solid[1:] | edge[1:-1]
        a, b = np.flatnonzero(opens), np.flatnonzero(closes)
        sums = np.zeros(len(block) + 1, dtype=np.uint64)
        np.cumsum(_VALUES[block] * up[: len(block)], out=sums[1:])
        hashes.append(mix((sums[b + 1] - sums[a]) * down[a] + (b - a).astype(np.uint64)))
        starts.append(a + begin)
        ends.append(b + 1 + begin)
        begin = end
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    starts = join(starts, np.int64)
    return Words(data, join(hashes, np.uint64), starts, join(ends, np.int64), np.searchsorted(starts, offsets))


def shingles_of(words: Words, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all ``size``-word shingles and, for row ``i``, their range.

    A row with fewer words has one shingle, its whole word sequence; a row
    without words has none.
    """
    h, first, counts = words.hashes, words.first, words.counts
    factors = mix(np.arange(1, size + 1, dtype=np.uint64) * _ODD) | np.uint64(1)
    number = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(number)])
    out = np.zeros(bounds[-1], dtype=np.uint64)
    at = np.arange(bounds[-1]) + np.repeat(first[:-1] - bounds[:-1], number)
    length = np.repeat(np.minimum(counts, size), number)
    whole = length == size
    for j in range(size):
        if whole.all():
            out += h[at + j] * factors[j]
        else:
            has = length > j
            out[has] += h[at[has] + j] * factors[j]
    return mix(out + length.astype(np.uint64)), bounds


def slices(batch: pa.RecordBatch, column: str = "text", most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``most`` bytes of text each."""
    _, offsets = column_bytes(batch.column(column))
    begin = 0
    while begin < len(batch):
        end = max(begin + 1, int(np.searchsorted(offsets, offsets[begin] + most, side="right")) - 1)
        yield batch.slice(begin, end - begin)
        begin = end
