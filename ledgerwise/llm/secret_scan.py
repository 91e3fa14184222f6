"""Secrets in texts: known shapes, and strings too random to be words.

Known shapes are assignments to names such as ``password``, cloud access keys
and long hexadecimal strings.  Beyond them, every run of at least
``MIN_LENGTH`` characters of an encoding alphabet is a candidate: a window of
``WINDOW`` characters slides over it with counts that are updated, not
recounted, at each step, and where the Shannon entropy in some window reaches
the limit for the candidate's character class, the candidate is a secret.
Strings of letters, or of one letter case with some digits, may be words joined
together: those are secrets only if few of their letter pairs are common ones.
Strings on the allow list (digests of public files, identifiers, links) are not.

Spans count code points, end exclusive.  Null texts are empty.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerwise.llm.columns import add_columns

#: The kinds of known shapes, in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

MIN_LENGTH, WINDOW = 20, 20
#: Bits per character from which a window of each character class is random.
ENTROPY = {"digits": 3.2, "hex": 3.3, "mixed": 3.9, "letters": 3.2}
#: Letter pairs common in European languages: at least three of five in words, three of ten in random letters.
PAIRS = frozenset(
    "ab ac ad ag ai al am an ap ar as at au av ay be bi bl bo br ca ce ch ci ck cl co cr ct cu da de di do du ea ec ed ee ef eg ei el em en "
    "ep er es et eu ev ex fe ff fi fo fr ga ge gh gi gl gn go gr gu ha he hi ho ht ia ic id ie if ig il im in io ir is it iv ke ki la ld le "
    "li ll lo lt lu ly ma me mi mm mo mp mu na nc nd ne ng ni nn no ns nt nu ob oc od of og oi ol om on oo op or os ot ou ov ow pa pe ph pi "
    "pl po pp pr pu qu ra rd re ri rk rm rn ro rr rs rt ru ry sa sc se sh si so sp ss st su ta te th ti to tr ts tt tu ty tz ub uc ue ui ul "
    "um un up ur us ut va ve vi vo wa we wh wi wo".split())
#: Stretches long enough to tell random letters from abbreviations.
STRETCH = re.compile(r"[a-z0-9]{10,}")
#: Public strings that look random: UUIDs, digests named as such, alphabets.
ALLOWED = (re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"), re.compile(r"(sha\d+|md5)[-_=].*", re.I),
           re.compile(r"(abcdefghijklmnopqrstuvwxyz|qwertyuiopasdfghjklzxcvbnm)+[\d+/_=-]*", re.I))


def reads_as_words(s: str) -> bool:
    """Whether the letter pairs of ``s`` are mostly common ones, or too few to tell."""
    pairs = [a + b for run in STRETCH.findall(s.lower()) for a, b in zip(run, run[1:], strict=False) if a.isalpha() and b.isalpha()]
    return len(pairs) < 8 or sum(p in PAIRS for p in pairs) * 5 >= len(pairs) * 3


def character_class(s: str) -> str | None:
    """Class of a candidate; None for words, with few digits if any."""
    digits = sum(c.isdigit() for c in s)
    if digits == len(s):
        return "digits"
    if digits and all(c in "0123456789abcdef" for c in s.lower()):
        return "hex"
    if digits and s.lower() != s and s.upper() != s:
        return "mixed"
    if not reads_as_words(s):
        return "letters"
    return "mixed" if digits * 5 >= len(s) else None


def peak_entropy(s: str, window: int = WINDOW) -> float:
    """Largest Shannon entropy, in bits per character, of any window of ``s``."""
    size = min(window, len(s))
    if not size:
        return 0.0
    term = [0.0] + [k * log2(k) for k in range(1, size + 1)]
    counts = Counter(s[:size])
    total = sum(term[k] for k in counts.values())
    least = total
    for gone, come in zip(s, s[size:], strict=False):
        if gone != come:
            a, b = counts[gone], counts[come]
            total += term[a - 1] - term[a] + term[b + 1] - term[b]
            counts[gone], counts[come] = a - 1, b + 1
            least = min(least, total)
    return log2(size) - least / size


def is_random(s: str) -> bool:
    kind = character_class(s)
    return kind is not None and not any(a.fullmatch(s) for a in ALLOWED) and peak_entropy(s) >= ENTROPY[kind]


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all secrets, by start, then by kind as listed.

    Assignments span name and value.  A random string that touches a span of
    a known shape is part of it and not listed again.
    """
    low = text.lower() if any(c in text for c in "=:") else ""
    found = []
    if any(k in low for k in ("passw", "secret", "token", "api")):
        found += [("assign", m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", m.start(), m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    candidates = list(CANDIDATE.finditer(text))
    if candidates:
        found += [("hex", m.start(), m.end()) for m in HEX.finditer(text)]
        known = list(found)
        for m in candidates:
            if is_random(m[0]) and not any(a < m.end() and m.start() < b for _, a, b in known):
                found.append(("random", m.start(), m.end()))
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0])))


def _per_text(texts: pa.Array, one: Callable[[str], object], kind: pa.DataType) -> pa.Array:
    return pa.array([one(t or "") for t in texts.to_pylist()], kind)


def scan_secrets(df: DataFrame, text: str = "text", drop: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with ``secrets``, an array of (kind, start, end) per text."""
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
    as_rows = lambda t: [{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t)]
    return add_columns(df, text, "secrets array<struct<kind: string, start: long, end: long>>",
                       lambda batch: {"secrets": _per_text(batch.column(text), as_rows, pa.list_(span))}, drop)


def mask_text(text: str, mask: str = "[secret]") -> str:
    """``text`` with every secret replaced by ``mask``; overlapping ones by one."""
    out, done = [], 0
    for _, a, b in find_secrets(text):
        if a >= done:
            out += [text[done:a], mask]
        done = max(done, b)
    return "".join([*out, text[done:]])


def mask_secrets(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with secrets in ``text`` masked; null texts stay null."""
    hidden = lambda t: None if t is None else mask_text(t)
    masked = add_columns(df, text, "masked_text string",
                         lambda batch: {"masked_text": pa.array([hidden(t) for t in batch.column(text).to_pylist()], pa.string())})
    return masked.withColumn(text, masked["masked_text"]).select(*df.columns)
