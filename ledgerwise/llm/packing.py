"""Packing training examples into sequences under several limits at once.

Vector bin packing with the dot-product heuristic: an example takes tokens, one
segment and loss-bearing tokens, and the open sequence has so much of each left.
Of the waiting examples that fit, the one whose needs point most in the
direction of what is left goes in.  Each task packs the rows of its partition
as they stream by, holding ``waiting`` examples or as many as fill a sequence, so
no row crosses the network and no task needs to see the whole table.

Where examples may be cut, a sequence that nothing fits is filled with the head
of a waiting example, and a task's last tokens form sequences whose lengths are
powers of two, so that no sequence needs padding for want of tokens.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from ledgerwise.llm.tokens import word_tokens
from ledgerwise.llm.words import slices

END_OF_TEXT = 2


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold."""

    tokens: int = 4096
    segments: int = 128
    loss_tokens: int = 4096


class Packer:
    """Streaming vector bin packing of ``(key, tokens, loss_tokens)`` examples.

    Placed pieces are ``(key, start, length, sequence, offset)`` tuples.  With
    ``cut``, every token of an example bears loss; without it, an example that
    is over a limit by itself is an error.
    """

    def __init__(self, limits: Limits, cut: bool = True, waiting: int = 512):
        self.limits = np.array([limits.tokens, limits.segments, limits.loss_tokens], np.float64)
        self.whole = min(limits.tokens, limits.loss_tokens)
        self.cut, self.waiting, self.sequence, self.tokens = cut, waiting, 0, 0
        # Short examples wait until they fill a sequence, so there may be as many as it has segments.
        self.needs = np.zeros((max(waiting, limits.segments), 3))
        self.items: list[tuple[object, int]] = []
        self.placed: list[tuple[object, int, int, int, int]] = []

    def add(self, key: object, tokens: int, loss_tokens: int) -> None:
        start = 0
        while self.cut and tokens - start >= self.whole:
            self.placed.append((key, start, self.whole, self.sequence, 0))
            self.sequence += 1
            start += self.whole
        if not self.cut and (tokens > self.limits[0] or loss_tokens > self.limits[2]):
            raise ValueError(f"example {key!r} is larger than a sequence")
        if tokens > start or not self.cut:
            self.needs[len(self.items)] = tokens - start, 1, tokens - start if self.cut else loss_tokens
            self.items.append((key, start))
            self.tokens += tokens - start
            if len(self.items) == len(self.needs) or len(self.items) >= self.waiting and self.tokens >= self.limits[0]:
                self._fill(self.limits)

    def finish(self) -> None:
        """Place all that still waits."""
        while self.items:
            needs = self.needs[: len(self.items)].sum(axis=0)
            limits = self.limits
            if self.cut and needs[0] < self.whole:
                limits = limits.copy()
                limits[0] = limits[2] = 1 << int(needs[0]).bit_length() - 1
            self._fill(limits)

    def _fill(self, limits: np.ndarray) -> None:
        """One sequence within ``limits`` from the waiting examples."""
        left, offset = limits.copy(), 0
        while self.items:
            needs = self.needs[: len(self.items)]
            fits = (needs <= left).all(axis=1)
            if fits.any():
                i = int(np.where(fits, (needs / limits) @ (left / limits), -1).argmax())
                need = needs[i].copy()
            else:
                room = min(left[0], left[2])
                if not self.cut or room < 1 or left[1] < 1:
                    break
                i, need = int(needs[:, 0].argmax()), np.array([room, 1, room])
            key, start = self.items[i]
            self.placed.append((key, start, int(need[0]), self.sequence, offset))
            offset += int(need[0])
            self.tokens -= int(need[0])
            left -= need
            if need[0] < needs[i, 0]:
                self.items[i] = key, start + int(need[0])
                needs[i] -= need[0], 0, need[2]
            else:
                self.items[i], needs[i] = self.items[-1], needs[-1]
                self.items.pop()
        self.sequence += 1


#: A document's piece has one token at least, so only tokens limit a sequence of documents.
DOCUMENTS = Limits(segments=4096)


def pack_documents(docs: DataFrame, tokenizer: str, limits: Limits = DOCUMENTS, text: str = "text", id: str = "doc_id") -> DataFrame:
    """All documents as pieces of packed sequences, one row per piece.

    A document's ids are those of its whole text (null: empty) and a closing
    ``END_OF_TEXT``; ``tokenizer`` names a file that every task can read.  A
    piece has ``id``, ``start`` (ids before it in its document), ``length``,
    ``ids`` (unsigned little-endian 32-bit integers), ``doc_tokens``,
    ``sequence_id`` and its ``offset`` there.  Sequences are at most
    ``limits.tokens`` long.  Rows are packed as they are, also repeated ones
    and those with a null id; other columns are ignored.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        words, packer = word_tokens(tokenizer), Packer(limits)
        base = TaskContext.get().partitionId() << 36

        def rows() -> pa.RecordBatch:
            placed, packer.placed = packer.placed, []
            keys, start, length, sequence, offset = zip(*placed, strict=True) if placed else ((),) * 5
            whole = lambda v: pa.array(v, pa.int64())
            return pa.RecordBatch.from_arrays([
                whole([k[0] for k in keys]), whole(start), whole(length),
                pa.array([k[1][a: a + n].astype("<u4").tobytes() for k, a, n in zip(keys, start, length, strict=True)], pa.binary()),
                whole([len(k[1]) for k in keys]), whole([base + s for s in sequence]), whole(offset),
            ], ["doc", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                ids, bounds = words.encode(part.column("text"))
                for doc, a, b in zip(part.column("doc").to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                    own = np.append(ids[a:b], END_OF_TEXT).astype(ids.dtype)
                    packer.add((doc, own), len(own), len(own))
                yield rows()
        packer.finish()
        yield rows()

    columns = docs.select(F.col(id).cast("long").alias("doc"), F.col(text).alias("text"))
    return columns.mapInArrow(pack, "doc long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long").withColumnRenamed("doc", id)


def pack_examples(examples: DataFrame, limits: Limits = Limits(), tokens: str = "tokens", loss_tokens: str = "loss_tokens") -> DataFrame:
    """Instruction examples packed whole, within all three ``limits``.

    ``tokens`` and ``loss_tokens`` name columns with an example's numbers of
    tokens and of those that bear loss; null is 0.  Returns ``examples`` with
    ``sequence_id`` and the ``offset`` there, in place of columns of these
    names.  Both are null for an example that is over a limit by itself.
    """
    kept = [f for f in examples.schema if f.name.lower() not in ("sequence_id", "offset")]
    schema = StructType([*kept, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    names = [f.name for f in kept]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer, base = Packer(limits, cut=False), TaskContext.get().partitionId() << 36

        def rows(alone: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            placed, packer.placed = packer.placed, []
            parts = [(row, base + sequence, offset) for row, _, _, sequence, offset in placed] + [(row, None, None) for row in alone]
            if parts:
                table = pa.Table.from_batches([p[0] for p in parts])
                for i, name in ((1, "sequence_id"), (2, "offset")):
                    table = table.append_column(name, pa.array([p[i] for p in parts], pa.int64()))
                yield from table.combine_chunks().to_batches()

        for batch in batches:
            batch, alone = batch.select(names), []
            counts = [batch.column(c).fill_null(0).to_pylist() for c in (tokens, loss_tokens)]
            for i, (n, loss) in enumerate(zip(*counts, strict=True)):
                row = batch.slice(i, 1)
                if n > limits.tokens or loss > limits.loss_tokens:
                    alone.append(row)
                else:
                    packer.add(row, n, loss)
            yield from rows(alone)
        packer.finish()
        yield from rows([])

    return examples.select(*[F.col(f"`{n}`") for n in names]).mapInArrow(pack, schema)
