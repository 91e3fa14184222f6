"""Token ids of whole text columns, each distinct word encoded once per worker.

For tokenizers that split at white space before anything else and forget it,
such as lower-casing word-level BPE, a text's ids are its words' ids in order.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ledgerwise.llm.words import words_of

_SLOTS = 1 << 21
_MOST_WORDS = 1 << 20
_PROBES = 6
# Words that are encoded at a time: an encoding is far larger than its ids.
_BATCH = 4096


class WordTokens:
    """A tokenizer with a table of the words that it has met.

    The table is emptied when it holds ``_MOST_WORDS`` words.
    """

    def __init__(self, file: str):
        self.tokenizer = Tokenizer.from_file(file)
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(_SLOTS, np.uint64)
        self.places = np.zeros(_SLOTS, np.int32)
        self.ids = np.zeros(1 << 20, np.uint16 if self.tokenizer.get_vocab_size() < 1 << 16 else np.uint32)
        self.bounds = np.zeros(_MOST_WORDS + 1, np.int64)
        self.count = 0

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """Place of each word in the table, -1 where it is missing."""
        found = np.full(len(hashes), -1, np.int64)
        open_ = np.arange(len(hashes))
        for probe in range(_PROBES):
            slot = ((hashes[open_] >> np.uint64(7)) + np.uint64(probe)) & np.uint64(_SLOTS - 1)
            hit = self.keys[slot] == hashes[open_]
            found[open_[hit]] = self.places[slot[hit]]
            open_ = open_[~hit]
            if not len(open_):
                break
        return found

    def _add(self, hashes: np.ndarray, words: list[str]) -> None:
        lengths, parts = np.zeros(len(words), np.int64), []
        for i in range(0, len(words), _BATCH):
            encoded = [e.ids for e in self.tokenizer.encode_batch_fast(words[i: i + _BATCH], add_special_tokens=False)]
            lengths[i: i + _BATCH] = [len(ids) for ids in encoded]
            parts.append(np.fromiter(chain.from_iterable(encoded), self.ids.dtype))
        flat = np.concatenate(parts)
        at = self.bounds[self.count]
        while at + len(flat) > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[at: at + len(flat)] = flat
        places = np.arange(self.count, self.count + len(hashes))
        self.bounds[places + 1] = at + np.cumsum(lengths)
        self.count += len(hashes)
        left = np.arange(len(hashes))
        for probe in range(_PROBES):
            slot = ((hashes[left] >> np.uint64(7)) + np.uint64(probe)) & np.uint64(_SLOTS - 1)
            free = self.keys[slot] == 0
            self.keys[slot[free]] = hashes[left[free]]
            self.places[slot[free]] = places[left[free]]
            left = left[self.keys[slot] != hashes[left]]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and the bounds of each text's ids."""
        words = words_of(texts, split_marks=True)
        hashes = np.maximum(words.hashes, np.uint64(1))
        places = self._find(hashes)
        missing = np.flatnonzero(places < 0)
        if len(missing):
            new, first = np.unique(hashes[missing], return_index=True)
            if self.count + len(new) > _MOST_WORDS:
                self._clear()
                missing = np.arange(len(hashes))
                new, first = np.unique(hashes, return_index=True)
                self.bounds = np.zeros(max(_MOST_WORDS, len(new)) + 1, np.int64)
            self._add(new, [words.text(i) for i in missing[first].tolist()])
            places[missing] = self.count - len(new) + np.searchsorted(new, hashes[missing])
        begin = self.bounds[places]
        lengths = self.bounds[places + 1] - begin
        ends = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.arange(ends[-1]) + np.repeat(begin - ends[:-1], lengths)]
        return ids, ends[words.first]


@lru_cache(1)
def word_tokens(file: str) -> WordTokens:
    """The worker's table for a tokenizer file, at most some 50 MB; most words of a task are in it already."""
    return WordTokens(file)
