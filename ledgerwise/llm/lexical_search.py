"""The documents that match queries best by their words, found with max-sketches.

A document's score for a query is the sum, over the query's terms, of the
term's weight, which grows with its rarity, and its impact, which grows with
its share in the document.  Scores are whole numbers, so that they are the same
wherever they are computed.

The impacts of a document's terms are folded into a sketch: terms are hashed to
``places`` of them, and each place holds the largest impact of its terms.  A
query looks up its terms' places; as no place is below a term's own impact, the
weighted sum bounds the score from above.  One matrix product gives the bounds
of many documents for many queries.  Each query then scores documents exactly
in the order of their bounds, until no bound reaches the last of its best.

A first pass over the documents counts terms, a second one searches.  Every
task returns its best documents for each query, and the best of all remain.
Queries go to the tasks in runs of ``QUERIES``; more of them take more passes.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.llm.words import Words, slices, words_of

PLACES = 1024
QUERIES = 20_000
#: Queries whose bounds are computed together.
_TOGETHER = 1024
#: Documents that a query scores at a time.
_STEP = 32

# Terms are runs of ASCII letters and digits and of all characters beyond ASCII.
_GAPS = np.zeros(256, dtype=bool)
_GAPS[[*range(0x00, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)]] = True


def _terms(texts: pa.Array) -> Words:
    return words_of(texts, gaps=_GAPS)


@dataclass
class Queries:
    """Terms of a run of queries: ``terms`` has all distinct ones in ascending
    order, ``used[first[i]: first[i + 1]]`` the numbers of query ``i``'s."""

    terms: np.ndarray
    used: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: list[str]) -> Queries:
        words = _terms(pa.array(texts, pa.large_string()))
        terms, used = np.unique(words.hashes, return_inverse=True)
        return cls(terms, used, words.first)

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """(row, term number) of all words that a query has."""
        at = np.minimum(np.searchsorted(self.terms, words.hashes), len(self.terms) - 1)
        hit = np.flatnonzero(self.terms[at] == words.hashes) if len(self.terms) else np.zeros(0, np.int64)
        return np.searchsorted(words.first, hit, side="right") - 1, at[hit]


@dataclass
class Statistics:
    """Documents with a term, terms of all documents, and documents holding each query term."""

    documents: int
    length: int
    holding: np.ndarray

    def weights(self) -> np.ndarray:
        """Weight of each query term: the rarer, the larger."""
        return np.array([math.floor(1000 * math.log((2 * self.documents + 2) / (2 * n + 1))) for n in self.holding.tolist()], np.int64)


def _count(docs: DataFrame, queries: Queries) -> Statistics:
    """Statistics of all texts, summed by term number; -1 and -2 stand for the totals."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents = length = 0
        holding = np.zeros(len(queries.terms), np.int64)
        for batch in batches:
            for part in slices(batch):
                words = _terms(part.column("text"))
                documents += int(np.count_nonzero(words.counts))
                length += len(words.hashes)
                row, term = queries.find(words)
                holding += np.bincount(np.unique(row * len(holding) + term) % max(len(holding), 1), minlength=len(holding))
        held = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(held, [-1, -2])), pa.array(np.append(holding[held], [documents, length]))], ["term", "n"])

    sums = {r.term: r.n for r in docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()}
    return Statistics(sums.pop(-1, 0), sums.pop(-2, 0), np.array([sums.get(i, 0) for i in range(len(queries.terms))], np.int64))


class Ranking:
    """The ``best`` documents of each query among the texts that it meets."""

    def __init__(self, queries: Queries, statistics: Statistics, best: int, places: int):
        self.queries, self.statistics, self.weights, self.places = queries, statistics, statistics.weights(), places
        number = len(queries.first) - 1
        self.scores = np.zeros((number, best), np.int64)
        # A missing id comes after all others.
        self.ids = np.full((number, best), np.iinfo(np.int64).max)

    def add(self, ids: np.ndarray, texts: pa.Array) -> None:
        words = _terms(texts)
        row, term = self.queries.find(words)
        number = max(len(self.queries.terms), 1)
        cells, times = np.unique(row * number + term, return_counts=True)
        row, term = cells // number, cells % number
        shape = 25 + 75 * words.counts * self.statistics.documents // max(self.statistics.length, 1)
        impacts = 1_000_000_000 * times // (1000 * times + 8 * shape[row])
        sketches = np.zeros((len(texts), self.places), np.float32)
        np.maximum.at(sketches, (row, term % self.places), impacts)
        for low in range(0, len(self.scores), _TOGETHER):
            bounds = self._bounds(sketches, low)
            open_ = np.flatnonzero((bounds >= np.maximum(self.scores[low: low + _TOGETHER, -1], 1)).any(axis=0))
            for query in open_.tolist():
                self._score(low + query, bounds[:, query], ids, cells, impacts)

    def _bounds(self, sketches: np.ndarray, low: int) -> np.ndarray:
        """Upper bounds of the scores for a run of queries, a column each."""
        first = self.queries.first[low: low + _TOGETHER + 1]
        used = self.queries.used[first[0]: first[-1]]
        table = np.zeros((self.places, len(first) - 1), np.float32)
        np.add.at(table, (used % self.places, np.repeat(np.arange(len(first) - 1), np.diff(first))), self.weights[used])
        # Room for the rounding of single-precision sums.
        return sketches @ table * np.float32(1.001)

    def _score(self, query: int, bounds: np.ndarray, ids: np.ndarray, cells: np.ndarray, impacts: np.ndarray) -> None:
        """Score texts in the order of their bounds while these reach the best ones."""
        used = self.queries.used[self.queries.first[query]: self.queries.first[query + 1]]
        near = np.flatnonzero(bounds >= max(self.scores[query, -1], 1))
        near = near[np.argsort(-bounds[near], kind="stable")]
        for low in range(0, len(near), _STEP):
            part = near[low: low + _STEP]
            if bounds[part[0]] < self.scores[query, -1]:
                break
            wanted = part[:, None] * len(self.queries.terms) + used
            at = np.minimum(np.searchsorted(cells, wanted), len(cells) - 1)
            scores = (np.where(cells[at] == wanted, impacts[at], 0) * self.weights[used]).sum(axis=1)
            scores, names = np.append(self.scores[query], scores), np.append(self.ids[query], ids[part])
            order = np.lexsort([names, -scores])[: len(self.scores[query])]
            self.scores[query], self.ids[query] = scores[order], names[order]


def rank_documents(docs: DataFrame, queries: DataFrame, best: int = 10, text: str = "text", id: str = "doc_id",
                   places: int = PLACES) -> DataFrame:
    """The ``best`` documents for each row of ``queries`` (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` from 1, ``id`` and ``score``, highest scores
    first and equal ones in ascending order of ``id``; documents without a term
    of the query are left out.  Equal rows of ``queries`` count once.  Every row
    of ``docs`` is a document of its own, also where ids repeat; null texts have
    no terms, and a null id comes last.  Other columns are ignored.  ``places``
    is the size of a sketch; it changes the work, not the result.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id).cast("long").alias("doc"), F.col(text).alias("text"))
    items = queries.where("text is not null").select("item_id", "text").distinct().orderBy("item_id", "text").toLocalIterator()
    schema = "query long, doc long, score long"
    found = []
    while (run := list(islice(items, QUERIES))) or not found:
        asked = Queries.of([r.text for r in run])
        shared = spark.sparkContext.broadcast((asked, _count(rows, asked)))

        def search(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            ranking = Ranking(*shared.value, best, places)
            for batch in batches:
                for part in slices(batch, "text", 2 << 20):
                    ranking.add(part.column("doc").fill_null(np.iinfo(np.int64).max).to_numpy(), part.column("text"))
            query, place = np.nonzero(ranking.scores)
            ids = pa.array(ranking.ids[query, place], mask=ranking.ids[query, place] == np.iinfo(np.int64).max)
            yield pa.RecordBatch.from_arrays([pa.array(query), ids, pa.array(ranking.scores[query, place])], ["query", "doc", "score"])

        first = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc"))
        top = rows.mapInArrow(search, schema).withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= best)
        names = spark.createDataFrame([(i, r.item_id) for i, r in enumerate(run)], "query long, item_id long")
        found.append(top.join(names, "query").select("item_id", "rank", F.col("doc").alias(id), "score"))
    return reduce(DataFrame.unionByName, found)
