"""Benchmark passages in documents, found by SimHash windows.

A SimHash of a run of words has one bit per place, set where most of the words'
hashes have it set; runs that share most words differ in few bits.  For every
benchmark item, windows of about its size slide over each document one word at
a time.  A window's 64 bits fall into ``BLOCKS`` blocks; fingerprints within
``RADIUS`` bits of each other are within ``RADIUS // BLOCKS`` bits in one block
at least, so looking up every block among the items' blocks and their near
values finds all fingerprints within the radius.  The passage around each such
window is then compared with the item exactly, by the Jaccard similarity of
their five-word shingles.  It is taken twice: plain, and with shingles that
weigh less the more items of the benchmark share them.  The larger one must
reach ``SIMILARITY``.

Items are searched for in runs of ``ITEMS`` at a time, whose index tasks
receive whole; a larger benchmark takes more passes over the documents.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.words import SHINGLE, Words, mix, slices, words_of

SIMILARITY = 0.8
RADIUS = 7
BLOCKS = 4
ITEMS = 20_000
#: A near copy begins and ends at most one word in so many of the item's length away from where it should.
SLACK = 5
#: Window sizes: each item uses the largest that is no longer than itself.
SIZES = (1, 2, 3, 4, 6, 8, 12, 16, 24, 32, 48, 64, 96, 125)

# Eight counters in one integer: a byte's bits, each in a byte of its own.
_SPREAD = np.array([sum((b >> i & 1) << 8 * i for i in range(8)) for b in range(256)], np.uint64)
#: Windows that go through the counters together, so that they stay in the cache.
_RUN = 1 << 13


def _words(texts: pa.Array) -> Words:
    """Words in lower case, letters beyond ASCII as well."""
    return words_of(pc.utf8_lower(texts))


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """Running sums of each bit over the words: 8 rows of 8 packed counters."""
    sums = np.zeros((8, len(hashes) + 1), np.uint64)
    for lane, byte in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        np.cumsum(_SPREAD[byte], out=sums[lane, 1:])
    return sums


def _window_hashes(sums: np.ndarray, size: int) -> np.ndarray:
    """SimHash of every run of ``size`` words, at most 127."""
    out = np.zeros(sums.shape[1] - size, np.uint64)
    high = np.uint64(0x8080808080808080)
    # A counter above half the window reaches the top bit of its byte.
    raise_by = np.uint64((127 - size // 2) * 0x0101010101010101)
    scratch = np.zeros(min(len(out), _RUN), np.uint64)
    for low in range(0, len(out), _RUN):
        part = out[low: low + _RUN]
        x = scratch[: len(part)]
        for lane in range(8):
            np.subtract(sums[lane, low + size: low + size + len(part)], sums[lane, low: low + len(part)], out=x)
            np.add(x, raise_by, out=x)
            np.bitwise_and(x, high, out=x)
            np.right_shift(x, np.uint64(7 - lane), out=x)
            np.bitwise_or(part, x, out=part)
    return out


@dataclass
class Item:
    """A benchmark item: words, shingle weights and their sum."""

    id: int
    words: np.ndarray
    weights: dict[int, float]


def _shingles(words: np.ndarray) -> np.ndarray:
    size = min(SHINGLE, len(words))
    out = np.zeros(len(words) - size + 1, np.uint64)
    for j in range(size):
        out = mix(out + words[j: len(words) - size + 1 + j])
    return out


def _item_words(items: list[tuple[int, str]]) -> list[np.ndarray]:
    words = _words(pa.array([t or "" for _, t in items], pa.large_string()))
    return [words.hashes[a:b] for a, b in zip(words.first[:-1], words.first[1:], strict=True)]


def shared_shingles(items: list[tuple[int, str]]) -> dict[int, int]:
    """Number of items that hold a shingle, for those in more than one."""
    held = [np.zeros(0, np.uint64)]
    for low in range(0, len(items), ITEMS):
        held += [np.unique(_shingles(w)) for w in _item_words(items[low: low + ITEMS]) if len(w)]
    found, times = np.unique(np.concatenate(held), return_counts=True)
    return dict(zip(found[times > 1].tolist(), times[times > 1].tolist(), strict=True))


class Index:
    """Fingerprints of items by window size, looked up by blocks.

    ``spread`` has the ``shared_shingles`` of the whole benchmark.
    """

    def __init__(self, items: list[tuple[int, str]], spread: dict[int, int]):
        self.items = [Item(i, w, {s: 1 / spread.get(s, 1) for s in set(_shingles(w).tolist())} if len(w) else {})
                      for (i, _), w in zip(items, _item_words(items), strict=True)]
        targets = defaultdict(list)
        for number, item in enumerate(self.items):
            if len(item.words):
                size = max(s for s in SIZES if s <= len(item.words))
                hashes = _window_hashes(_bit_counts(item.words), size)
                # The item's first and last window; an edit at one end leaves the other whole.
                for shift in {0, len(item.words) - size}:
                    targets[size].append((int(hashes[shift]), number, shift))
        self.sizes = {}
        for size, found in sorted(targets.items()):
            prints = np.array([f[0] for f in found], np.uint64)
            blocks = prints.view(np.uint16).reshape(-1, BLOCKS)
            flips = [np.uint16(sum(1 << i for i in bits)) for n in range(RADIUS // BLOCKS + 1) for bits in combinations(range(16), n)]
            tables = []
            for b in range(BLOCKS):
                values = np.concatenate([blocks[:, b] ^ f for f in flips])
                which = np.tile(np.arange(len(prints)), len(flips))
                order = np.argsort(values, kind="stable")
                starts = np.searchsorted(values[order], np.arange((1 << 16) + 1))
                tables.append((np.diff(starts) > 0, starts, which[order]))
            self.sizes[size] = prints, [f[1:] for f in found], tables

    def _similarity(self, item: Item, passage: np.ndarray) -> float:
        """The larger of the plain and the weighted Jaccard similarity."""
        there = set(_shingles(passage).tolist()) if len(passage) else set()
        shared = [w for s, w in item.weights.items() if s in there]
        others = len(there) - len(shared)
        return max(len(shared) / (len(item.weights) + others), sum(shared) / (sum(item.weights.values()) + others))

    def _passage(self, item: Item, hashes: np.ndarray, low: int, begin: int, end: int) -> tuple[float, int, int]:
        """The passage most like the item near word ``low``, where the item would begin if nothing was edited.

        Words put in or left out move the ends of a copy.  The best passage
        begins and ends with a shingle of the item, so only such places are
        tried, first for the beginning and then for the end.
        """
        length = len(item.words)
        slack = length // SLACK if length >= 2 * SHINGLE else 0
        a, z = max(low - slack, begin), min(low + length + slack, end)
        if not slack:
            return self._similarity(item, hashes[a:z]), a, z
        known = np.array([s in item.weights for s in _shingles(hashes[a:z]).tolist()])
        if 2 * np.count_nonzero(known) < len(item.weights):
            return 0.0, a, z
        begins = a + np.flatnonzero(known & ~np.append(False, known[:-1]))
        ends = a + np.flatnonzero(known & ~np.append(known[1:], False)) + SHINGLE
        rate = lambda a, z: (self._similarity(item, hashes[a:z]), a, z)
        first = max(rate(a, int(ends[-1])) for a in begins.tolist())
        return max([first, *(rate(first[1], z) for z in ends.tolist()[:-1] if z > first[1])])

    def search(self, hashes: np.ndarray, first: np.ndarray) -> dict[tuple[int, int], tuple[float, int, int]]:
        """(similarity, first word, end word) by (row, item number)."""
        best: dict[tuple[int, int], tuple[float, int, int]] = {}
        sums = _bit_counts(hashes)
        for size, (prints, targets, tables) in self.sizes.items():
            if len(hashes) < size:
                continue
            windows = _window_hashes(sums, size)
            blocks = windows.view(np.uint16).reshape(-1, BLOCKS)
            hits = []
            for b, (used, starts, which) in enumerate(tables):
                at = np.flatnonzero(used[blocks[:, b]])
                value = blocks[at, b].astype(np.int64)
                number = starts[value + 1] - starts[value]
                begin = np.repeat(starts[value] - np.cumsum(number) + number, number)
                targeted = which[begin + np.arange(len(begin))]
                at = np.repeat(at, number)
                differ = np.bitwise_count(windows[at] ^ prints[targeted])
                near = differ <= RADIUS
                hits.append(np.stack([differ[near], at[near], targeted[near]], axis=1).astype(np.int64))
            # The nearest windows come first; once one shows the item, its neighbours need no look.
            for _, at, target in np.unique(np.concatenate(hits), axis=0).tolist():
                row = int(np.searchsorted(first, at, side="right")) - 1
                number, shift = targets[target]
                if at + size > first[row + 1] or (row, number) in best:
                    continue  # the window runs into the next document, or the item is known
                likeness, a, z = self._passage(self.items[number], hashes, at - shift, int(first[row]), int(first[row + 1]))
                if likeness >= SIMILARITY:
                    best[row, number] = likeness, a, z
        return best


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", id: str = "doc_id") -> DataFrame:
    """Benchmark items (``item_id``, ``text``) in documents, one row per pair.

    Returns ``id``, ``item_id``, ``similarity`` and the passage's ``start`` and
    ``end`` as word numbers in the document.  Null and wordless texts and items
    match nothing.  Other columns are ignored.
    """
    spark = docs.sparkSession
    schema = "doc long, item_id long, similarity double, start long, end long"
    rows = docs.select(F.col(id).cast("long").alias("doc"), F.col(text).alias("text"))
    items = [(r.item_id, r.text) for r in benchmark.where("text is not null").select("item_id", "text").distinct().orderBy("item_id", "text").toLocalIterator()]
    spread = shared_shingles(items)
    found = None
    for low in range(0, max(len(items), 1), ITEMS):
        index = spark.sparkContext.broadcast(Index(items[low: low + ITEMS], spread))

        def search(batches, index=index):
            for batch in batches:
                for part in slices(batch, "text", 1 << 20):
                    words = _words(part.column("text"))
                    best = index.value.search(words.hashes, words.first)
                    ids, begins = part.column("doc").to_pylist(), words.first.tolist()
                    yield pa.RecordBatch.from_pylist([
                        {"doc": ids[row], "item_id": index.value.items[number].id, "similarity": s, "start": a - begins[row], "end": z - begins[row]}
                        for (row, number), (s, a, z) in best.items()],
                        pa.schema([("doc", pa.int64()), ("item_id", pa.int64()), ("similarity", pa.float64()), ("start", pa.int64()), ("end", pa.int64())]))

        more = rows.mapInArrow(search, schema)
        found = more if found is None else found.unionByName(more)
    return found.withColumnRenamed("doc", id)
