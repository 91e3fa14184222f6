"""Text quality by naive Bayes support vectors.

A text is the set of its word n-grams (one and two words, case-blind) and of
the shapes of its words (lower, upper or title case, digits, closing marks) in
runs of up to three, each hashed to one of ``SLOTS`` features.  Every feature's
indicator is scaled by the log ratio of its share among good and among bad
texts, and a linear model with hinge loss is fitted to the scaled indicators
by dual coordinate descent.  A logistic curve fitted to the margins of texts
left out of the fit turns margins into probabilities.

Null texts are empty; an empty text gets the share of good texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.columns import add_columns
from ledgerwise.llm.words import Words, mix, slices, words_of

SLOTS = 1 << 18
THRESHOLD = 0.3


@dataclass
class QualityModel:
    """Feature weights, intercept and the logistic curve over margins."""

    weights: np.ndarray
    intercept: float
    slope: float
    shift: float
    share: float


_KIND = np.full(256, 5, np.uint8)
_KIND[ord("a"): ord("z") + 1] = 1
_KIND[ord("A"): ord("Z") + 1] = 2
_KIND[ord("0"): ord("9") + 1] = 3
_KIND[128:] = 1
_KIND[list(b".,;:!?'\"()-")] = 4


def _shapes(w: Words) -> np.ndarray:
    """A small integer per word: kinds of its first, second and last character and a length class."""
    last = w.ends - 1
    second = np.minimum(w.starts + 1, last)
    before = np.maximum(last - 1, w.starts)
    length = np.minimum(w.ends - w.starts, 15) // 4
    out = length.astype(np.uint64)
    for at in (w.starts, second, before, last):
        out = out * np.uint64(8) + _KIND[w.data[at]]
    return out + np.uint64(1)


def features_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct feature slots of all texts, and the bounds of each text's."""
    w = words_of(texts)
    n = len(w.counts)
    row = np.repeat(np.arange(n), w.counts)
    shape = _shapes(w)
    h = w.hashes
    parts = [(row, h), (row, mix(shape))]
    same2 = np.flatnonzero(row[:-1] == row[1:])
    parts.append((row[same2], h[same2] * np.uint64(3) + h[same2 + 1]))
    parts.append((row[same2], mix(shape[same2] * np.uint64(4096 * 8) + shape[same2 + 1])))
    # Texts that go round in circles: tenths of the words that repeat one of the two before.
    same3 = np.flatnonzero(row[:-2] == row[2:])
    for kind, again in enumerate((same2[h[same2] == h[same2 + 1]], same3[h[same3] == h[same3 + 2]])):
        tenths = 10 * np.bincount(row[again], minlength=n) // np.maximum(w.counts, 1)
        for level in range(1, 10):
            rows = np.flatnonzero(tenths >= level)
            parts.append((rows, np.full(len(rows), 100 * kind + level, np.uint64)))
    keys = np.concatenate([r.astype(np.int64) * SLOTS + (mix(x) & np.uint64(SLOTS - 1)).astype(np.int64) for r, x in parts])
    keys.sort()
    keys = keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys
    return keys % SLOTS, np.searchsorted(keys, np.arange(n + 1) * SLOTS)


def _descend(slots: list[np.ndarray], values: list[np.ndarray], y: np.ndarray, cost: float, rounds: int) -> tuple[np.ndarray, float]:
    """Linear model with hinge loss by dual coordinate descent; the intercept is a feature of value 1."""
    w, b = np.zeros(SLOTS), 0.0
    alpha = np.zeros(len(y))
    norm = np.array([v @ v for v in values]) + 1
    rng = np.random.default_rng(3)
    for _ in range(rounds):
        moved = 0.0
        for i in rng.permutation(len(y)):
            s, v = slots[i], values[i]
            gradient = y[i] * (w[s] @ v + b) - 1
            new = min(max(alpha[i] - gradient / norm[i], 0.0), cost)
            step = (new - alpha[i]) * y[i]
            if step:
                w[s] += step * v
                b += step
                moved = max(moved, abs(step))
                alpha[i] = new
        if moved < 1e-4:
            break
    return w, b


def _logistic(margin: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the curve that gives the labels most likelihood (Newton's method)."""
    a, b = 1.0, 0.0
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a * margin + b, -30, 30)))
        weight = np.maximum(p * (1 - p), 1e-9)
        x = np.stack([margin, np.ones_like(margin)])
        step = np.linalg.solve((x * weight) @ x.T + 1e-6 * np.eye(2), x @ (target - p))
        a, b = a + step[0], b + step[1]
        if np.abs(step).max() < 1e-6:
            break
    return max(a, 1e-3), b


def learn_quality(docs: DataFrame, labels: DataFrame, most: int = 12_000, cost: float = 0.05, rounds: int = 20, id: str = "doc_id") -> QualityModel:
    """A model from ``docs`` (``id``, ``text``) and ``labels`` (``id``, ``quality``, 1: good, 0: bad).

    At most about ``most`` labels are used, half of each kind where there are
    enough, chosen by a hash of the id.  So few are sent to all tasks, and no
    text is shuffled to find its label; the chosen texts' features come to the
    driver.
    """
    known = labels.where("quality in (0, 1)").select(id, F.col("quality").cast("int").alias("quality"))
    counts = {r.quality: r["count"] for r in known.groupBy("quality").count().collect()}
    total = sum(counts.values())
    share = (counts.get(1, 0) + 1) / (total + 2)
    if len(counts) < 2:
        return QualityModel(np.zeros(SLOTS), 0.0, 1.0, float(np.log(share / (1 - share))), share)
    keep = {k: min(1.0, most / 2 / v) for k, v in counts.items()}
    chosen = known.where(F.pmod(F.xxhash64(id), F.lit(1 << 20)) < F.when(F.col("quality") == 1, keep[1]).otherwise(keep[0]) * (1 << 20))
    rows = docs.select(id, F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), id).select("text", "quality")

    def extract(batches):
        for batch in batches:
            for part in slices(batch):
                slots, bounds = features_of(part.column("text"))
                yield pa.RecordBatch.from_arrays([
                    part.column("quality"),
                    pa.array([slots[a:b].astype(np.int32).tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary())], ["quality", "slots"])

    got = rows.mapInArrow(extract, "quality int, slots binary").orderBy("slots").collect()
    slots = [np.frombuffer(r.slots, np.int32) for r in got]
    good = np.array([r.quality == 1 for r in got])
    weight = np.where(good, 1 / keep[1], 1 / keep[0])
    fold = np.arange(len(got)) % 5

    def fit(use: np.ndarray) -> tuple[np.ndarray, float]:
        count = lambda mask: np.bincount(np.concatenate([slots[i] for i in np.flatnonzero(mask)] or [np.zeros(0, np.int32)]), minlength=SLOTS)
        p, q = count(use & good) + 1.0, count(use & ~good) + 1.0
        ratio = np.log(p / p.sum() / (q / q.sum()))
        own = [slots[i] for i in np.flatnonzero(use)]
        # Unit length keeps long texts from outweighing short ones.
        values = [ratio[s] / np.sqrt(len(s) or 1) for s in own]
        w, b = _descend(own, values, np.where(good[use], 1.0, -1.0), cost, rounds)
        return w * ratio, b

    w, b = fit(fold > 0)
    left = np.flatnonzero(fold == 0)
    margin = np.array([w[slots[i]].sum() / np.sqrt(len(slots[i]) or 1) + b for i in left])
    slope, shift = _logistic(margin, good[left])
    # The sample's odds turn into the table's.
    shift += float(np.log(weight[good].mean() / weight[~good].mean())) if good.any() and (~good).any() else 0.0
    return QualityModel(w.astype(np.float32), float(b), float(slope), float(shift), share)


def score_quality(df: DataFrame, model: QualityModel, drop: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with ``score``, the probability of a good text, and ``predicted`` (1 from ``THRESHOLD``)."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        m = shared.value
        slots, bounds = features_of(batch.column("text"))
        number = np.diff(bounds)
        sums = np.concatenate([[0.0], np.cumsum(m.weights[slots], dtype=np.float64)])
        margin = (sums[bounds[1:]] - sums[bounds[:-1]]) / np.sqrt(np.maximum(number, 1)) + m.intercept
        score = 1 / (1 + np.exp(-np.clip(m.slope * margin + m.shift, -30, 30)))
        score = np.where(number > 0, score, m.share)
        return {"score": pa.array(score), "predicted": pa.array((score >= THRESHOLD).astype(np.int32))}

    return add_columns(df, "text", "score double, predicted int", compute, drop)
