"""Chat conversations repaired at least cost and rendered for training.

A legal conversation may open with a system turn and then alternates user and
assistant turns, beginning with the user and ending with the assistant.  Where
turns don't fit, dynamic programming over that automaton chooses the cheapest
repairs: merging a turn into the one before, giving it another role, or
inserting an empty turn.  Only system turns merge into a system turn.  Equal costs go to the repair listed first in ``COST``.

Rows stream by in turn order.  A repair is final once all best paths share it,
so a conversation of any length takes little memory, and each row's rendered
piece comes out by itself: a conversation's text is its pieces in order.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
#: Roles that may follow a role; None stands for the start.
NEXT = {None: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
LAST = "assistant"
COST = {"merge": 2, "insert": 3, "relabel": 5}
#: Relabelling a turn whose role is missing or unknown.
UNKNOWN_ROLE = 1
END = "<|end|>\n"
#: Pending turns after which paths are checked for a common start.
_PENDING = 64


def _bridges() -> dict[tuple[str | None, str], tuple[str, ...]]:
    """Fewest empty turns between a role and a role that is to follow it."""
    found = {}
    for start in NEXT:
        reached, edge = {}, [((), r) for r in NEXT[start]]
        while edge:
            path, role = edge.pop(0)
            if role not in reached:
                reached[role] = path
                edge += [((*path, role), r) for r in NEXT[role]]
        found |= {(start, role): path for role, path in reached.items()}
    return found


BRIDGES = _bridges()


def _steps(state: str | None, role: str | None) -> Iterator[tuple[str, int, tuple[str, ...], bool]]:
    """(new role, cost, inserted roles, merged) of all ways to place a turn."""
    for new in ROLES:
        if new == "system" and state is not None and role != "system":
            continue  # only system turns join a system turn
        change = 0 if role == new else COST["relabel"] if role in ROLES else UNKNOWN_ROLE
        if state == new:
            yield new, change + COST["merge"], (), True
        if (state, new) in BRIDGES:
            between = BRIDGES[state, new]
            yield new, change + COST["insert"] * len(between), between, False


STEPS = {(s, r): tuple(_steps(s, r)) for s in (None, *ROLES) for r in (None, *ROLES)}


class Repair:
    """Repairs of one conversation as its turns arrive.

    ``add`` and ``finish`` return ``(turn, role, inserted, merged)`` of turns whose
    repair is final; ``finish`` also returns the roles to append at the end.
    """

    def __init__(self) -> None:
        # Per role of the last message: cost and path, a chain of (rest, turn, role, inserted, merged).
        self.best: dict[str | None, tuple[int, tuple | None]] = {None: (0, None)}
        self.pending = 0

    def add(self, turn: object, role: str | None) -> list[tuple]:
        role = role if role in ROLES else None
        new: dict[str | None, tuple[int, tuple | None]] = {}
        for state, (cost, path) in self.best.items():
            for to, more, between, merged in STEPS[state, role]:
                if to not in new or cost + more < new[to][0]:
                    new[to] = cost + more, (path, turn, to, between, merged)
        self.best = new
        self.pending += 1
        return self._settled() if self.pending % _PENDING == 0 else []

    @staticmethod
    def _chain(path: tuple | None) -> list[tuple]:
        out = []
        while path is not None:
            out.append(path)
            path = path[0]
        return out[::-1]

    def _settled(self) -> list[tuple]:
        """Take off the start that all paths share."""
        chains = {s: self._chain(path) for s, (_, path) in self.best.items()}
        common = 0
        for links in zip(*chains.values(), strict=True):
            if any(x is not links[0] for x in links):
                break
            common += 1
        done = next(iter(chains.values()))[:common]
        for state, chain in chains.items():
            path = None
            for link in chain[common:]:
                path = (path, *link[1:])
            self.best[state] = self.best[state][0], path
        if len(self.best) > 1:
            self._share()
        self.pending -= common
        return [link[1:] for link in done]

    def _share(self) -> None:
        """Let equal starts of the rebuilt paths be one object again."""
        known: dict[tuple, tuple] = {}
        for state, (cost, path) in self.best.items():
            rebuilt = None
            for link in self._chain(path):
                key = (id(rebuilt), id(link[1]), *link[2:])
                rebuilt = known.setdefault(key, (rebuilt, *link[1:]))
            self.best[state] = cost, rebuilt

    def finish(self) -> tuple[list[tuple], tuple[str, ...]]:
        def total(state: str | None) -> int:
            return self.best[state][0] + COST["insert"] * len(self._closing(state))

        state = min(self.best, key=total)
        return [link[1:] for link in self._chain(self.best[state][1])], self._closing(state)

    @staticmethod
    def _closing(state: str | None) -> tuple[str, ...]:
        return () if state in (None, LAST) else (*BRIDGES[state, LAST], LAST)


def header(role: str) -> str:
    return f"<|{role}|>\n"


def safe(text: str | None) -> str:
    """A turn's text, unable to pass for markers of the format."""
    return (text or "").replace("<|", "< |")


_NAMES = ["conv", "piece", "turn", "original_role", "role", "action", "rendered"]
_SCHEMA = pa.schema([("conv", pa.int64()), ("piece", pa.int64()), ("turn", pa.int64()), ("original_role", pa.string()),
                     ("role", pa.string()), ("action", pa.string()), ("rendered", pa.string())])


class _Writer:
    """Pieces of one conversation, one per turn, and one for turns appended to it."""

    def __init__(self, conv: int | None):
        self.conv, self.repair, self.pieces = conv, Repair(), 0

    def _rows(self, settled: list[tuple]) -> Iterator[tuple]:
        for (turn, role, text), new, between, merged in settled:
            close = END if self.pieces else ""
            rendered = "\n" + safe(text) if merged else close + "".join(header(r) + END for r in between) + header(new) + safe(text)
            done = [*(["insert"] if between else []), *(["merge"] if merged else []), *(["relabel"] if new != role else [])]
            yield self.conv, self.pieces, turn, role, new, "+".join(done) or "keep", rendered
            self.pieces += 1

    def add(self, turn: int | None, role: str | None, text: str | None) -> Iterator[tuple]:
        return self._rows(self.repair.add((turn, role, text), role))

    def finish(self) -> Iterator[tuple]:
        settled, closing = self.repair.finish()
        yield from self._rows(settled)
        yield (self.conv, self.pieces, None, None, closing[-1] if closing else None, "insert" if closing else "end",
               END + "".join(header(r) + END for r in closing))


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    writer, rows = None, []
    for batch in batches:
        for conv, turn, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv", "turn", "role", "text")), strict=True):
            if writer is None or writer.conv != conv:
                rows += writer.finish() if writer else ()
                writer = _Writer(conv)
            rows += writer.add(turn, role, text)
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(_SCHEMA)], schema=_SCHEMA)
        rows = []
    if writer:
        rows += writer.finish()
        yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(_SCHEMA)], schema=_SCHEMA)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Repaired conversations from ``conv_id``, ``turn``, ``role`` and ``text``.

    One row per turn and one that ends the conversation: ``conv_id``, ``piece``
    (0, 1, ...), ``turn``, ``original_role``, ``role``, ``action`` (``keep``,
    ``end``, or repairs joined by ``+``) and ``rendered``.  Turns with equal
    numbers, also repeated rows, follow each other by role and text; a null
    number comes first; a null text is empty; a null or unknown role takes the
    cheapest one; rows with a null ``conv_id`` are one conversation.  Other
    columns are ignored.
    """
    rows = turns.select(F.col("conv_id").cast("long").alias("conv"), F.col("turn").cast("long").alias("turn"), "role", "text")
    ordered = rows.repartition(F.col("conv")).sortWithinPartitions("conv", "turn", "role", "text")
    return ordered.mapInArrow(_format, "conv long, piece long, turn long, original_role string, role string, action string, rendered string").withColumnRenamed("conv", "conv_id")
