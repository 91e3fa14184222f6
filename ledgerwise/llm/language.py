"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  A letter trigram is bound into
one vector by multiplying its letters' vectors, each rotated by its place; a
text is the bundle (sum) of its trigrams, a language the bundle of its texts.
The language whose profile has the largest cosine with the text wins.

Null texts and texts without a letter get ``und`` and score 0.  Equal cosines
go to the language first in alphabetical order.

The score of a text in a learned language grows with its distinct trigrams n,
much like n / (n + half); in any other language it stays low.  ``learn_limits``
finds both from texts that the profiles have not seen.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.columns import add_columns
from ledgerwise.llm.words import column_bytes, slices
from ledgerwise.session import written_table

UNKNOWN = "und"
DIMENSIONS = 512
_SYMBOLS = 4096
#: Distinct trigrams whose vectors a task holds at a time.
_GRAMS = 2048
#: Bytes of text that a task bundles at a time.
SLICE = 1 << 19
#: Texts with fewer distinct trigrams, about five words, score alike in all languages.
TELLING = 32
#: Share of the texts in a learned language that may score below its limit.
MISSED = 0.001


@dataclass
class Profiles:
    """Unit-length language prototypes, one row per language."""

    languages: list[str]
    vectors: np.ndarray


@dataclass
class Limits:
    """Least scores of texts in a learned language, as shares of the usual score."""

    half: float
    shares: dict[str, float]

    def is_known(self) -> Column:
        """Whether a row of ``identify_language`` is in a learned language, or too short to tell."""
        named = F.col("lang_pred") != UNKNOWN
        if not self.shares:
            return named
        share = F.element_at(F.create_map(*[F.lit(x) for pair in self.shares.items() for x in pair]), F.col("lang_pred"))
        usual = F.col("trigrams") / (F.col("trigrams") + self.half)
        return named & ((F.col("trigrams") < TELLING) | (F.col("score") >= share * usual))


@lru_cache(1)
def _letters() -> np.ndarray:
    """Symbol of every code point: 0 for what is no letter, else 1 to 4095.

    Code points below 2048 have a symbol of their own, later ones share 2,048.
    """
    table = np.zeros(0x110000, dtype=np.uint16)
    for c in range(0x110000):
        if chr(c).isalpha():
            low = ord(chr(c).lower()[0])
            table[c] = low if low < 2048 else 2048 + low % 2048
    return table


@lru_cache(1)
def _letter_vectors() -> np.ndarray:
    rng = np.random.default_rng(7)
    return rng.integers(0, 2, (_SYMBOLS, DIMENSIONS), dtype=np.int8) * 2 - 1


def _bundle(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bundled vector, number of letters and of distinct trigrams of each text."""
    data, offsets = column_bytes(texts)
    n = len(offsets) - 1
    points = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    heads = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    symbols, row = _letters()[points], np.repeat(np.arange(n), np.diff(heads[offsets]))
    letters = np.bincount(row[symbols > 0], minlength=n)
    # Between words stays one gap symbol; every text starts and ends with one.
    keep = symbols > 0
    keep[1:] |= symbols[:-1] > 0
    symbols, row = symbols[keep], row[keep]
    vectors, distinct = np.zeros((n, DIMENSIONS), dtype=np.float32), np.zeros(n, dtype=np.int64)
    if len(symbols) < 3:
        return vectors, letters, distinct
    used = np.flatnonzero(np.bincount(symbols, minlength=_SYMBOLS))
    size = len(used)
    small = np.zeros(_SYMBOLS, dtype=np.int64)
    small[used] = np.arange(size)
    small = small[symbols]
    grams = (small[:-2] * size + small[1:-1]) * size + small[2:]
    inside = row[:-2] == row[2:]
    grams, at = grams[inside], row[:-2][inside]
    if size <= 128:
        seen = np.zeros(size**3, dtype=bool)
        seen[grams] = True
        present = np.flatnonzero(seen)
        place = np.zeros(size**3, dtype=np.int32)
        place[present] = np.arange(len(present))
        grams = place[grams]
    else:
        present, grams = np.unique(grams, return_inverse=True)
    book = _letter_vectors()[used].astype(np.float32)
    first, second = np.roll(book, 2, axis=1), np.roll(book, 1, axis=1)
    for low in range(0, len(present), _GRAMS):
        part = present[low: low + _GRAMS]
        bound = first[part // size**2]
        bound *= second[part // size % size]
        bound *= book[part % size]
        for top in range(0, n, 256):
            a, b = np.searchsorted(at, [top, top + 256])
            mine = (grams[a:b] >= low) & (grams[a:b] < low + len(part))
            rows = min(256, n - top)
            cells = (at[a:b][mine] - top) * len(part) + grams[a:b][mine] - low
            counts = np.bincount(cells, minlength=rows * len(part)).reshape(rows, len(part))
            vectors[top: top + rows] += counts.astype(np.float32) @ bound
            distinct[top: top + rows] += np.count_nonzero(counts, axis=1)
    return vectors, letters, distinct


def _unit(vectors: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(length > 0, length, 1)


def learn_profiles(labelled: DataFrame) -> Profiles:
    """Language profiles from the columns ``text`` and ``lang`` of all rows.

    Rows with a null in either column teach nothing.
    """

    def bundle(batches):
        sums: dict[str, np.ndarray] = {}
        for part in (part for batch in batches for part in slices(batch, "text", SLICE)):
            # Whole numbers add up to the same sum in any order.
            vectors = np.rint(_unit(_bundle(part.column("text"))[0]) * (1 << 20)).astype(np.int64)
            langs = np.array(part.column("lang").to_pylist(), dtype=object)
            for lang in set(langs):
                sums[lang] = sums.get(lang, 0) + vectors[langs == lang].sum(axis=0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.string()), pa.array([v.tolist() for v in sums.values()], pa.list_(pa.int64()))], ["lang", "vector"])

    parts = labelled.select("text", "lang").where("text is not null and lang is not null").mapInArrow(bundle, "lang string, vector array<long>")
    cells = parts.select("lang", F.posexplode("vector").alias("place", "value")).groupBy("lang", "place").agg(F.sum("value").alias("value")).toPandas()
    names = sorted(cells["lang"].unique())
    vectors = np.zeros((len(names), DIMENSIONS))
    vectors[np.searchsorted(np.array(names, dtype=object), cells["lang"].to_numpy(object)), cells["place"]] = cells["value"]
    return Profiles(names, _unit(vectors).astype(np.float32))


def _quantile(counts: pd.DataFrame, value: str, share: float) -> float:
    """The ``value`` that ``share`` of the rows lie below, where each stands for ``count`` rows."""
    ordered = counts.sort_values(value)
    below = ordered["count"].cumsum().to_numpy()
    return float(ordered[value].iloc[np.searchsorted(below, int(share * (below[-1] - 1)), "right")])


def learn_limits(labelled: DataFrame) -> Limits:
    """Score limits from the columns ``text`` and ``lang`` of all rows.

    Half of the texts, by checksum, are scored with profiles of the other half.
    A language's limit is a low quantile of its scores, or that of all
    languages where this is lower, as few texts may miss a language's odd ones.
    Quantiles come from the counts of all scores, which are rounded for it.
    """
    half = F.pmod(F.crc32("text"), F.lit(2))
    unseen = labelled.select("text", "lang").where(half == 1).where("text is not null and lang is not null")
    scored = identify_language(unseen, learn_profiles(labelled.where(half == 0)), ("text", "lang"))
    found = written_table(scored.where((F.col("trigrams") >= TELLING) & (F.col("score") > 0)), "language-scores")
    halves = found.groupBy(F.round(F.log1p(F.col("trigrams") * (1 / F.col("score") - 1)), 4).alias("half")).count().toPandas()
    if halves.empty:
        return Limits(0.0, {})
    middle = float(np.expm1(_quantile(halves, "half", 0.5)))
    share = F.floor(F.col("score") * (1 + middle / F.col("trigrams")) * 10_000) / 10_000
    shares = found.groupBy("lang_pred", share.alias("share")).count().toPandas()
    every, own = _quantile(shares, "share", MISSED), {k: _quantile(v, "share", MISSED) for k, v in shares.groupby("lang_pred")}
    languages = [r.lang for r in labelled.where("lang is not null").select("lang").distinct().collect()]
    return Limits(middle, {k: min(every, own.get(k, every)) for k in languages})


def identify_language(df: DataFrame, profiles: Profiles, drop: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with ``lang_pred``, ``score``, the cosine cut to 0 to 1, and ``trigrams``, the distinct ones."""

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        vectors, letters, distinct = _bundle(batch.column("text"))
        if not profiles.languages:
            return {"lang_pred": pa.array([UNKNOWN] * len(batch)), "score": pa.array(np.zeros(len(batch))), "trigrams": pa.array(distinct)}
        cosines = _unit(vectors) @ profiles.vectors.T
        best = cosines.argmax(axis=1)
        known = letters > 0
        names = np.where(known, np.array(profiles.languages, dtype=object)[best], UNKNOWN)
        score = np.where(known, np.clip(cosines[np.arange(len(best)), best], 0, 1), 0).astype(np.float64)
        return {"lang_pred": pa.array(names, pa.string()), "score": pa.array(score), "trigrams": pa.array(distinct)}

    return add_columns(df, "text", "lang_pred string, score double, trigrams long", compute, drop, SLICE)
