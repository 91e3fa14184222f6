"""Document fingerprints by one-permutation MinHash.

Each five-word shingle is hashed once; the hash names a bin and competes for
that bin's minimum.  Empty bins borrow from full ones by optimal densification
(a sequence of bins fixed by the empty bin's number, tried until one is full),
and only the lowest ``BITS`` bits of each bin are kept.  Two fingerprints'
matching bins estimate the Jaccard similarity of the shingle sets once chance
matches, one in ``2 ** BITS``, are taken out.

A text of fewer than five words is one shingle.  A text without words has the
empty fingerprint, which is like itself (1) and unlike all others (0).
"""

from __future__ import annotations

import hashlib
from base64 import b64decode, b64encode
from collections.abc import Iterator
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.columns import add_columns
from ledgerwise.llm.words import mix, shingles_of, words_of

BINS = 512
BITS = 4


def _minima(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Densified minimum of every bin, one row per text that has shingles."""
    number = np.diff(bounds)
    full = np.flatnonzero(number)
    row = np.repeat(np.arange(len(full)), number[full])
    least = np.full(len(full) * BINS, np.iinfo(np.uint64).max, np.uint64)
    np.minimum.at(least, row * BINS + (hashes >> np.uint64(55)).astype(np.int64), hashes)
    taken = least != np.iinfo(np.uint64).max
    empty = np.flatnonzero(~taken)
    attempt = 0
    while len(empty):
        attempt += 1
        bins = (mix(np.arange(BINS, dtype=np.uint64) + np.uint64(attempt * BINS)) >> np.uint64(55)).astype(np.int64)
        source = empty - empty % BINS + bins[empty % BINS]
        found = taken[source]
        least[empty[found]] = least[source[found]]
        empty = empty[~found]
    return least.reshape(len(full), BINS)


def fingerprints(texts: pa.Array) -> list[bytes]:
    """Packed low-order bits of every text's bins; empty without words."""
    hashes, bounds = shingles_of(words_of(texts))
    # Bits differ from bin to bin, so that a value borrowed by many bins matches
    # another text's by chance in a share of them, not in all or none.
    bins = mix(np.arange(BINS, dtype=np.uint64))
    low = (mix(_minima(hashes, bounds) ^ bins) & np.uint64((1 << BITS) - 1)).astype(np.uint8)
    packed = low[:, 0::2] << 4 | low[:, 1::2]
    rows = iter(packed)
    return [next(rows).tobytes() if n else b"" for n in np.diff(bounds).tolist()]


def likeness(a: bytes, b: bytes) -> float:
    """Estimated Jaccard similarity of two fingerprinted texts, 0 to 1."""
    if not a or not b:
        return float(a == b)
    differ = np.frombuffer(a, np.uint8) ^ np.frombuffer(b, np.uint8)
    same = (np.count_nonzero(differ & 15 == 0) + np.count_nonzero(differ >> 4 == 0)) / BINS
    chance = 2.0**-BITS
    return max(0.0, (same - chance) / (1 - chance))


def to_text(fingerprint: bytes) -> str:
    return b64encode(fingerprint).decode()


def from_text(fingerprint: str) -> bytes:
    return b64decode(fingerprint)


def with_fingerprints(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with the column ``fingerprint`` (base64) of the whole text."""
    return add_columns(df, text, "fingerprint string",
                       lambda batch: {"fingerprint": pa.array([to_text(f) for f in fingerprints(batch.column(text))], pa.string())})


def edited_neighbours(docs: DataFrame, text: str = "text", id: str = "doc_id", ranges: int | None = None) -> DataFrame:
    """Every document's fingerprint beside that of an edited copy.

    The copy's last ``n_chars // 2`` characters give way to the first as many
    (or all) of the next document by ``id``; the first follows the last.  Null
    texts are empty; rows with a null id are left out; rows that repeat an id
    follow each other by text.  Returns ``id``, ``n_chars``,
    ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited``
    and ``near_next``, the likeness to the copy and to the next document.

    Documents are dealt by ranges of ids, and each range also gets the first
    document of the next one, so one shuffle brings all neighbours together.
    """
    spark = docs.sparkSession
    schema = (f"`{id}` long, n_chars long, edited_sha256 string, fingerprint string, "
              "edited_fingerprint string, near_edited double, near_next double")
    rows = docs.select(F.col(id).cast("long").alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text")).where("doc is not null")
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.approxQuantile("doc", [i / ranges for i in range(1, ranges)], 0.2 / ranges) if ranges > 1 else []
    ranged = Bucketizer(splits=[-inf, *(sorted(set(cuts)) or [0.0]), inf], inputCol="doc", outputCol="part").transform(rows)
    firsts = ranged.groupBy("part").agg(F.min("doc").alias("doc")).orderBy("part").collect()
    if not firsts:
        return spark.createDataFrame([], schema)
    lenders = {r.doc: firsts[i - 1].part for i, r in enumerate(firsts)}
    borrower = F.create_map(*[F.lit(x) for pair in lenders.items() for x in pair])
    own = F.struct("part", F.lit(False).alias("borrowed"))
    lent = F.struct(F.element_at(borrower, F.col("doc")).alias("part"), F.lit(True).alias("borrowed"))
    dealt = ranged.select("doc", "text", F.explode(
        F.when(F.col("doc").isin(list(lenders)), F.array(own, lent)).otherwise(F.array(own))).alias("to")).select("to.*", "doc", "text")
    ordered = dealt.repartition(ranges, "part").sortWithinPartitions("part", "borrowed", "doc", "text")
    return ordered.mapInArrow(_compare_neighbours, schema)


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str, str]]:
    """(id, text, next text) of each own row of ordered ranges."""
    last = None
    for batch in batches:
        for part, borrowed, doc, text in zip(*(batch.column(c).to_pylist() for c in ("part", "borrowed", "doc", "text")), strict=True):
            if last is not None and last[0] == part:
                yield last[1], last[2], text
            last = None if borrowed else (part, doc, text)


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]

    def compared(rows: list[tuple[int, str, str]]) -> pa.RecordBatch:
        docs, texts, nexts = map(list, zip(*rows, strict=True))
        edited = [t[: len(t) - len(t) // 2] + n[: len(t) // 2] for t, n in zip(texts, nexts, strict=True)]
        own = fingerprints(pa.array(texts + nexts[-1:], pa.large_string()))
        # Most next texts are the following row's; those at a range's end are not.
        other = [i for i in range(len(texts) - 1) if nexts[i] is not texts[i + 1]]
        after = own[1:]
        for i, f in zip(other, fingerprints(pa.array([nexts[i] for i in other], pa.large_string())), strict=True):
            after[i] = f
        changed = fingerprints(pa.array(edited, pa.large_string()))
        return pa.RecordBatch.from_arrays([
            pa.array(docs, pa.int64()), pa.array([len(t) for t in texts], pa.int64()),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]),
            pa.array([to_text(f) for f in own[:-1]]), pa.array([to_text(f) for f in changed]),
            pa.array([likeness(a, b) for a, b in zip(own, changed, strict=False)]),
            pa.array([likeness(a, b) for a, b in zip(own, after, strict=False)]),
        ], names)

    rows, size = [], 0
    for row in _neighbours(batches):
        rows.append(row)
        size += len(row[1])
        if size > 1 << 20:
            yield compared(rows)
            rows, size = [], 0
    if rows:
        yield compared(rows)
