"""Near-duplicate documents by an n-gram Jaccard join with grouped prefixes.

A document's set holds its distinct five-word shingles (the whole word
sequence where it has fewer words).  Two documents link when their sets'
Jaccard similarity is at least ``percent`` / 100; linked documents, also over
others, form a component.

1. Shingles get one global order, common ones last.  Sets as similar as asked
   share a shingle among their first few in that order, their *prefix*.
2. Documents with identical prefixes and size form one group, and only groups
   enter the join on prefix shingles; copies therefore cost nothing there.
   Groups then expand to their members' distinct sets.
3. The sets behind a shingle are compared pairwise where they are few.  The
   number of prefix shingles that two sets share bounds their overlap from above
   and discards most pairs, bitmaps most others, before whole sets are compared.
4. Where they are many, all are compared with one *hub* among them.  Two sets
   that link, but not both with the hub, share a shingle that the hub lacks (or
   are found by their sizes), so the list splits by those shingles and each
   part is treated likewise.  A huge family of near copies thus links through
   its hub without its pairs ever being formed.

Order, bitmaps and hubs steer the amount of work only; the links are exact.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.llm.columns import add_columns
from ledgerwise.llm.words import mix, shingles_of, slices, words_of
from ledgerwise.operators.graph import connected_components
from ledgerwise.session import written_table

#: Longest list of common shingles that tasks get to order prefixes by.
COMMON = 200_000
#: Shingles that a task counts at a time.
RUN = 1 << 22
#: Bytes of text that a task turns into shingles at a time.
SLICE = 1 << 20
#: Lists of up to so many sets are compared pairwise, longer ones by way of a hub.
FEW = 40
#: Bits of the bitmap that tells tasks which ids may be among given ones.
FILTER = 1 << 24


def _sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    hashes, bounds = shingles_of(words_of(texts))
    out = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        s = np.sort(hashes[a:b])
        out.append(s[np.concatenate([[True], s[1:] != s[:-1]])] if len(s) else s)
    return out


def _repeated(parts: list[np.ndarray]) -> pa.RecordBatch:
    """Shingles that occur at least three times in ``parts``, which it empties, and how often."""
    hashes = np.concatenate([np.zeros(0, np.uint64), *parts])
    parts.clear()
    hashes.sort()
    many = np.unique(hashes[2:][hashes[2:] == hashes[:-2]])
    times = np.searchsorted(hashes, many, "right") - np.searchsorted(hashes, many)
    return pa.RecordBatch.from_arrays([pa.array(many.view(np.int64)), pa.array(times.astype(np.int64))], ["shingle", "times"])


def common_shingles(docs: DataFrame, text: str = "text", most: int = COMMON) -> np.ndarray:
    """Hashes of the most frequent shingles, rarer ones first.

    A shingle counts where it occurs at least three times in a run of about
    ``RUN`` shingles of one task.
    """

    def count(batches):
        parts, size = [], 0
        for batch in batches:
            for part in slices(batch, text, SLICE):
                parts.append(shingles_of(words_of(part.column(text)))[0])
                size += len(parts[-1])
                if size >= RUN:
                    yield _repeated(parts)
                    size = 0
        yield _repeated(parts)

    top = (docs.select(text).mapInArrow(count, "shingle long, times long")
           .groupBy("shingle").agg(F.sum("times").alias("times"))
           .orderBy(F.desc("times"), "shingle").limit(most).toPandas())
    return top["shingle"].to_numpy(np.int64, copy=True).view(np.uint64)[::-1].copy()


def _ordered_sets(texts: pa.Array, common: tuple[np.ndarray, np.ndarray]) -> tuple[list[np.ndarray], list[int]]:
    """Each text's distinct shingles in the global order, and how many of them are not common."""
    known, rank = common
    sets = _sets(texts)
    flat = np.concatenate([np.zeros(0, np.uint64), *sets])
    place = np.minimum(np.searchsorted(known, flat), max(len(known) - 1, 0))
    is_common = known[place] == flat if len(known) else np.zeros(len(flat), bool)
    out, rare, begin = [], [], 0
    for s in sets:
        late = is_common[begin: begin + len(s)]
        order = np.argsort(rank[place[begin: begin + len(s)][late]], kind="stable")
        out.append(np.concatenate([s[~late], s[late][order]]))
        rare.append(len(s) - len(order))
        begin += len(s)
    return out, rare


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.uint64), *arrays]).view(np.int64)))


def _bitmap(s: np.ndarray) -> bytes:
    """Parity of the set's elements in each of some slots, two per element at least.

    Two sets differ in at least as many elements as their bitmaps in bits.
    """
    size = max(1024, 1 << int(2 * len(s)).bit_length())
    slots = (s >> np.uint64(20)).astype(np.int64) & (size - 1)
    return np.packbits(np.bincount(slots, minlength=size) & 1).tobytes()


def _differing(a: bytes, b: bytes) -> int:
    """Bits that differ, once the longer bitmap is folded to the shorter one's slots."""
    x, y = (a, b) if len(a) >= len(b) else (b, a)
    number = int.from_bytes(x)
    bits = 8 * len(x)
    while bits > 8 * len(y):
        bits //= 2
        number = number >> bits ^ number & (1 << bits) - 1
    return (number ^ int.from_bytes(y)).bit_count()


def _prefixes(docs: DataFrame, text: str, id: str, percent: int, common) -> DataFrame:
    """Per document: set size, signature and bitmap of the set, and its prefix."""

    def compute(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        sets, rare = _ordered_sets(batch.column(text), common.value)
        whole = lambda values: pa.array(np.array(values, np.uint64).view(np.int64))
        prefixes = [s[: prefix_length(len(s), percent)] for s in sets]
        return {
            "n": pa.array(np.array([len(s) for s in sets], np.int64)), "rare": pa.array(np.array(rare, np.int64)),
            "set_a": whole([mix(s).sum() for s in sets]), "set_b": whole([mix(~s).sum() for s in sets]),
            "prefix_key": whole([mix(s).sum() for s in prefixes]), "prefix": _lists(prefixes),
            "bits": pa.array([_bitmap(s) for s in sets], pa.binary()),
        }

    return add_columns(docs.select(F.col(id).alias("doc"), F.col(text).alias(text)), text,
                       "n long, rare long, set_a long, set_b long, prefix_key long, prefix array<long>, bits binary", compute, (text,), SLICE)


def prefix_length(n, percent: int):
    """Shingles of a set of ``n`` (a number or a column) of which one at least is in each similar set."""
    needed = F.floor((percent * n + 99) / 100) if isinstance(n, Column) else (percent * n + 99) // 100
    return n - needed + 1


def may_be_among(rows: DataFrame, key: str, ids: DataFrame) -> DataFrame:
    """``rows`` with ``_maybe``: false where ``key`` is surely not in the only column of ``ids``.

    The ids go to all tasks as a bitmap of ``FILTER`` bits over their hashes, so
    long rows need no shuffle to find the few that are meant.
    """
    slot = lambda c: F.pmod(F.xxhash64(F.col(c).cast("long")), F.lit(FILTER))
    words = ids.select(slot(ids.columns[0]).alias("slot")).groupBy(F.shiftright("slot", 6).alias("_word")).agg(
        F.expr("bit_or(shiftleft(1L, int(slot & 63)))").alias("_bits"))
    bit = F.expr("shiftrightunsigned(_bits, int(_slot & 63)) & 1")
    return rows.withColumn("_slot", slot(key)).join(F.broadcast(words), F.shiftright("_slot", 6) == F.col("_word"), "left").select(
        *rows.columns, F.coalesce(bit == 1, F.lit(False)).alias("_maybe"))


def _whole_sets(docs: DataFrame, wanted: DataFrame, text: str, id: str, common) -> DataFrame:
    """Whole ordered sets of the documents named in ``wanted`` (node), and of a few others."""

    def compute(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [part.column("node"), _lists(_ordered_sets(part.column("text"), common.value)[0])], ["node", "shingles"])

    named = docs.select(F.col(id).alias("node"), F.col(text).alias("text"))
    return may_be_among(named, "node", wanted).where("_maybe").select("node", "text").mapInArrow(compute, "node long, shingles array<long>")


def _may_link(pairs: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose bitmaps leave room for the overlap that a link needs."""
    side = lambda c: nodes.select(F.col("doc").alias(c), F.col("n").alias(f"n{c}"), F.col("bits").alias(f"bits_{c}"))

    def keep(batches):
        for batch in batches:
            bits = zip(batch.column("bits_a").to_pylist(), batch.column("bits_b").to_pylist(), strict=True)
            differ = np.array([_differing(a, b) for a, b in bits], np.int64)
            total = batch.column("na").to_numpy() + batch.column("nb").to_numpy()
            yield batch.select(["a", "b"]).filter(pa.array(((total - differ) // 2) * (100 + percent) >= total * percent))

    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "na", "nb", "bits_a", "bits_b").mapInArrow(keep, "a long, b long")


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) whose sets are as similar as asked."""
    side = lambda c: sets.select(F.col("node").alias(c), F.col("shingles").alias(f"s{c}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").select(
        "a", "b", F.size(F.array_intersect("sa", "sb")).alias("shared"), (F.size("sa") + F.size("sb")).alias("total"))
    return both.where(F.col("shared") * (100 + percent) >= F.col("total") * percent).select("a", "b")


def _pairs(lists: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs of sets within each list whose sizes allow a link."""
    a = lists.select("list", F.col("node").alias("a"), F.col("n").alias("na"))
    b = lists.select("list", F.col("node").alias("b"), F.col("n").alias("nb"))
    fits = F.least("na", "nb") * 100 >= F.greatest("na", "nb") * percent
    return a.join(b, "list").where((F.col("a") < F.col("b")) & fits).select("a", "b").distinct()


def _sharing_enough(lists: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs of sets that share enough prefix shingles for a link.

    ``shared`` is the number of prefix shingles behind a list.  All common
    shingles up to the end of the prefix that ends first lie in both prefixes,
    so at most what follows that prefix adds to them.  Pairs that also meet in
    a list too long to be here are found there.
    """
    side = lambda c: lists.select("list", F.col("node").alias(c), F.col("n").alias(f"n{c}"), F.col("shared").alias(f"shared_{c}"))
    fits = F.least("na", "nb") * 100 >= F.greatest("na", "nb") * percent
    pairs = side("a").join(side("b"), "list").where((F.col("a") < F.col("b")) & fits)
    pairs = pairs.groupBy("a", "b").agg(F.sum(F.greatest("shared_a", "shared_b")).alias("shared"), F.max("na").alias("na"), F.max("nb").alias("nb"))
    beyond = F.greatest("na", "nb") - prefix_length(F.greatest("na", "nb"), percent)
    return pairs.where((F.col("shared") + beyond) * (100 + percent) >= (F.col("na") + F.col("nb")) * percent).select("a", "b")


def _by_length(lists: DataFrame, name: str) -> DataFrame:
    """``lists`` with the number of sets in each and its hub, the set with the fewest rare shingles."""
    same = Window.partitionBy("list")
    return written_table(lists.select(
        "*", F.count("*").over(same).alias("long"), F.min(F.struct("rare", "node")).over(same)["node"].alias("hub")).where("long > 1"), name)


def near_duplicates(docs: DataFrame, text: str = "text", id: str = "doc_id", percent: int = 80) -> DataFrame:
    """One row per document: ``id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id reachable by links.  Null texts and
    texts without words have no shingles and link with nothing.  Ids are
    integers, one per document; null ids are left out.  Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col(id).cast("long").alias(id), F.col(text).alias(text)).where(F.col(id).isNotNull())
    frequent = common_shingles(docs, text)
    by_hash = np.argsort(frequent)
    common = spark.sparkContext.broadcast((frequent[by_hash], by_hash))
    table = written_table(_prefixes(docs, text, id, percent, common), "near-prefixes")
    filled = table.where("n > 0")

    # One node for each distinct set, one group for each prefix and size.
    same_set = ["n", "prefix_key", "set_a", "set_b"]
    firsts = written_table(filled.groupBy(*same_set).agg(F.min("doc").alias("node"), F.min("rare").alias("rare")), "near-nodes")
    groups = firsts.groupBy("n", "prefix_key").agg(F.min("node").alias("grp"), F.count("*").alias("sets"))
    members = written_table(firsts.join(groups, ["n", "prefix_key"]).select("grp", "node", "n", "rare", "sets"), "near-members")
    copies = filled.select("doc", *same_set).join(firsts, same_set).where("doc <> node").select("doc")
    others = written_table(copies.union(members.where("node <> grp").select("node")), "near-others")

    # Groups that share a prefix shingle; shingles with the same groups make one list.
    posts = filled.select("doc", "prefix").join(others, "doc", "left_anti").select(
        F.explode("prefix").alias("shingle"), F.col("doc").alias("grp"))
    same = Window.partitionBy("shingle")
    shared = posts.select("grp", F.count("*").over(same).alias("groups"), F.sum(F.shiftright(F.xxhash64("grp"), 20)).over(same).alias("who"))
    shared = shared.where("groups > 1").groupBy(F.xxhash64("groups", "who").alias("list"), "grp").agg(F.count("*").alias("shared"))
    alone = members.where("sets > 1").groupBy(F.xxhash64("grp").alias("list"), "grp").agg(prefix_length(F.max("n"), percent).alias("shared"))
    lists = shared.unionByName(alone).join(members, "grp").select("list", "node", "n", "rare", "shared")
    lists = _by_length(lists, "near-lists")

    pairs = written_table(_sharing_enough(lists.where(F.col("long") <= FEW), percent), "near-pairs")
    likely = written_table(_may_link(pairs, filled, percent), "near-likely")
    wanted = likely.select(F.col("a").alias("node")).union(likely.select("b")).union(lists.where(F.col("long") > FEW).select("node")).distinct()
    sets = written_table(_whole_sets(docs, wanted, text, id, common), "near-sets")
    links = [_links(likely, sets, percent)]

    many = lists.where(F.col("long") > FEW).select("hub", "node", "n", "rare").distinct()
    while not many.isEmpty():
        hub = sets.select(F.col("node").alias("hub"), F.col("shingles").alias("of_hub"))
        rest = many.where("node <> hub").join(sets, "node").join(hub, "hub").select(
            "hub", "node", "n", "rare", F.size("of_hub").alias("hub_n"), F.array_except("shingles", "of_hub").alias("rest"))
        rest = written_table(rest.withColumn("inside", F.col("n") - F.size("rest")).withColumn(
            "linked", F.col("inside") * (100 + percent) >= (F.col("n") + F.col("hub_n")) * percent), "near-rest")
        links.append(rest.where("linked").select(F.col("hub").alias("a"), F.col("node").alias("b")))
        # Pairs whose whole overlap may lie within the hub: one of them is smaller than the hub.
        x = rest.where(F.col("n") < F.col("hub_n")).select("hub", F.col("node").alias("a"), F.col("n").alias("na"), F.col("inside").alias("ia"))
        y = rest.where("not linked").select("hub", F.col("node").alias("b"), F.col("n").alias("nb"), F.col("inside").alias("ib"))
        within = x.join(y, "hub").where((F.col("a") != F.col("b")) & (
            F.least("ia", "ib") * (100 + percent) >= (F.col("na") + F.col("nb")) * percent)).select("a", "b").distinct()
        links.append(_links(within, sets, percent))
        # All other pairs share a shingle outside the hub.
        length = F.expr(f"int(n - (({percent} * n + 99) div 100) + 1)")
        posts = rest.select("hub", "node", "n", "rare", "linked", F.explode(F.slice("rest", F.lit(1), length)).alias("shingle"))
        same = Window.partitionBy("hub", "shingle")
        parts = posts.withColumn("open", F.min("linked").over(same)).withColumn(
            "who", F.sum(F.shiftright(F.xxhash64("node"), 20)).over(same)).where("not open")
        lists = _by_length(parts.select(F.xxhash64("hub", "who").alias("list"), "node", "n", "rare").distinct(), "near-parts")
        links.append(_links(_pairs(lists.where(F.col("long") <= FEW), percent), sets, percent))
        many = lists.where(F.col("long") > FEW).select("hub", "node", "n", "rare").distinct()

    linked = links[0]
    for more in links[1:]:
        linked = linked.unionByName(more)
    components = connected_components(written_table(linked.distinct(), "near-links"), "a", "b")
    named = firsts.join(components, "node", "left").select(
        "n", "prefix_key", "set_a", "set_b", F.coalesce("component", "node").alias("component_id"))
    return table.select("doc", "n", "prefix_key", "set_a", "set_b").join(named, ["n", "prefix_key", "set_a", "set_b"], "left").select(
        F.col("doc").alias(id), F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc").alias("component_id"))
