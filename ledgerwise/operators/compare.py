"""Comparison predicates and the values they look at.

Every rule compares a left value ``a`` with a right value ``b``.  A kind
decides the *compared* text of each side (stripped, mapped, normalised) and,
for numbers, a decimal.  Kinds fall in three families:

* equality kinds: the pair differs when the compared texts differ;
* numeric kinds: when both sides are numbers (blank counting as 0) the pair
  differs when the decimal gap exceeds the tolerance, otherwise when the
  stripped texts differ;
* the allowed-set kind: the right side's bar-separated flags must all lie in
  the set the left code allows; a left code without a set compares as text.

The same definitions drive row pairs, per-key aggregates and the report, so
every output agrees on what "differs" means.  All predicates are never NULL.
"""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerwise.functions import text as T
from ledgerwise.operators import rules as R

EQUALITY = "equality"
NUMERIC = "numeric"
SET = "set"


def family(c: R.Comparison) -> str:
    if c.kind in R.NUMERIC_KINDS:
        return NUMERIC
    if c.kind == R.ALLOWED_SET:
        return SET
    return EQUALITY


def _numeric_value(c: R.Comparison, b: Column) -> Column:
    x = T.to_number(b, stripped=True)
    if c.kind == R.MAGNITUDE:
        x = F.abs(x)
    if c.digits is not None:
        x = F.round(x, c.digits)
    return x


def needs_date_stage(c: R.Comparison) -> bool:
    return c.kind == R.DATE


def left_values(c: R.Comparison, v: Column, b: Column | None = None, mapped: Column | None = None,
                allowed: Column | None = None, t: Column | None = None) -> dict[str, Column]:
    """Compared text ``c``, number ``n`` and allowed set ``a`` of a left value.

    ``b`` is the blank-normalised value when already computed, ``t`` the
    stripped date text without time of day; ``mapped`` is the looked-up code
    for the category and enum kinds and ``allowed`` the allowed flag array
    for the allowed-set kind.
    """
    b = T.normalize_blank(v) if b is None else b
    k = c.kind
    out: dict[str, Column] = {}
    if k in R.NUMERIC_KINDS:
        out["c"] = b
        out["n"] = _numeric_value(c, b)
    elif k == R.DATE:
        out["c"] = T.date_from_text(T.drop_time(b) if t is None else t)
    elif k == R.TEXT:
        out["c"] = F.lower(b) if c.ignore_case else b
    elif k == R.YES_NO:
        out["c"] = T.normalize_yes_no(b, stripped=True)
    elif k == R.ALIAS:
        out["c"] = b
    elif k == R.PATH_LEAF:
        out["c"] = T.last_segment(b, stripped=True)
    elif k == R.CATEGORY_PREFIX:
        out["c"] = F.substring(F.coalesce(mapped, b), 1, 2)
    elif k == R.ENUM:
        out["c"] = F.coalesce(mapped, b)
    elif k == R.ALLOWED_SET:
        out["c"] = b
        out["a"] = allowed
    else:
        out["c"] = F.coalesce(v, F.lit(""))
    return out


def right_values(c: R.Comparison, v: Column, b: Column | None = None, t: Column | None = None) -> dict[str, Column]:
    """Compared text ``c``, number ``n`` and flag pieces ``p`` of a right value."""
    b = T.normalize_blank(v) if b is None else b
    k = c.kind
    out: dict[str, Column] = {}
    if k in R.NUMERIC_KINDS:
        out["c"] = b
        out["n"] = _numeric_value(c, b)
    elif k == R.DATE:
        out["c"] = T.date_from_text(T.drop_time(b) if t is None else t)
    elif k == R.TEXT:
        out["c"] = F.lower(b) if c.ignore_case else b
    elif k == R.YES_NO:
        out["c"] = T.normalize_yes_no(b, stripped=True)
    elif k == R.ALIAS:
        out["c"] = T.apply_aliases(b, dict(c.aliases) if c.aliases is not None else None, stripped=True)
    elif k == R.PATH_LEAF:
        out["c"] = T.last_segment(b, stripped=True)
    elif k == R.CATEGORY_PREFIX:
        out["c"] = F.substring(b, 1, 2)
    elif k == R.ENUM:
        out["c"] = b
    elif k == R.ALLOWED_SET:
        out["c"] = b
        out["p"] = F.split(b, r"\|", -1)
    else:
        out["c"] = F.coalesce(v, F.lit(""))
    return out


def _tol(c: R.Comparison) -> Column:
    return F.lit(Decimal(c.tolerance))


def pair_differs(c: R.Comparison, lc: Column, rc: Column, ln: Column | None = None, rn: Column | None = None,
                 la: Column | None = None, rp: Column | None = None) -> Column:
    """True when one left value and one right value differ under ``c``."""
    fam = family(c)
    text_diff = lc != rc
    if fam == NUMERIC:
        both = ln.isNotNull() & rn.isNotNull()
        return F.when(both, F.abs(ln - rn) > _tol(c)).otherwise(text_diff)
    if fam == SET:
        return F.when(la.isNotNull(), F.size(F.array_except(rp, la)) > 0).otherwise(text_diff)
    return text_diff


def differs(a, b, comparison: R.Comparison, mapped: Column | None = None, allowed: Column | None = None) -> Column:
    """True when raw left value ``a`` and raw right value ``b`` differ.

    ``mapped`` is the looked-up code of ``a`` for the category and enum kinds;
    ``allowed`` the allowed flag array of ``a`` for the allowed-set kind.
    Two blanks never differ, whatever the kind.
    """
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    left, right = left_values(comparison, a, mapped=mapped, allowed=allowed), right_values(comparison, b)
    return pair_differs(comparison, left["c"], right["c"], left.get("n"), right.get("n"), left.get("a"), right.get("p"))


#: Flags that share one integer of a mask; the sign bit stays unused.
_MASK_BITS = 63


def _words(flags: list[str]) -> int:
    """Integers that a mask of ``flags`` takes."""
    return len(flags) // _MASK_BITS + 1


def flag_masks(pieces: Column, flags: list[str]) -> list[Column]:
    """The set ``pieces`` as bit masks, one integer for each 63 of ``flags``.

    The first bit stands for every flag that is not among ``flags``, so a set
    lies in another exactly when its masks do.
    """
    places = {flag: i + 1 for i, flag in enumerate(flags)}

    def mask(word: int) -> Column:
        other = F.lit(int(word == 0)).cast("long")
        bits = [(F.lit(f), F.lit(1 << n % _MASK_BITS if n // _MASK_BITS == word else 0).cast("long")) for f, n in places.items()]
        bit = lambda x: F.coalesce(F.try_element_at(F.create_map(*[c for pair in bits for c in pair]), x), other) if bits else other
        return F.aggregate(pieces, F.lit(0).cast("long"), lambda found, x: found.bitwiseOR(bit(x)))

    return [mask(word) for word in range(_words(flags))]


def side_aggregates(c: R.Comparison, i: int, side: str, flags: list[str] | None = None) -> list[Column]:
    """Per-key summaries of one side's values that decide whether any pair differs.

    ``side`` is ``l`` or ``r``.  All kinds keep the smallest and the largest
    compared text, on the left by the order of the messages they begin.
    Numbers add the range of the numbers and of the texts that are none.  The
    allowed-set kind adds the flags that all of a key's left codes allow, and
    those that any right value has, as masks; left codes without a set add the
    range of their texts.
    """
    p, text = f"_{side}", F.col(f"_c{i}")
    head = F.concat(text, F.lit(T.MESSAGE_RIGHT)) if side == "l" else text
    aggs = [F.min(head).alias(f"{p}min{i}"), F.max(head).alias(f"{p}max{i}")]
    fam = family(c)
    plain = None
    if fam == NUMERIC:
        n = F.col(f"_n{i}")
        aggs += [F.min(n).alias(f"{p}lo{i}"), F.max(n).alias(f"{p}hi{i}")]
        plain = F.when(n.isNull(), text)
    elif fam == SET and side == "l":
        allowed = F.col(f"_a{i}")
        aggs += [F.bit_and(F.when(allowed.isNotNull(), m)).alias(f"{p}m{i}_{k}") for k, m in enumerate(flag_masks(allowed, flags))]
        plain = F.when(allowed.isNull(), text)
    elif fam == SET:
        aggs += [F.bit_or(m).alias(f"{p}m{i}_{k}") for k, m in enumerate(flag_masks(F.col(f"_p{i}"), flags))]
    if plain is not None:
        aggs += [F.min(plain).alias(f"{p}tlo{i}"), F.max(plain).alias(f"{p}thi{i}")]
    return aggs


def smallest_heads(i: int) -> list[Column]:
    """The left texts whose messages come first and last, without the rest of the message."""
    return [F.expr(f"left({name}, length({name}) - {len(T.MESSAGE_RIGHT)}) AS {name}") for name in (f"_lmin{i}", f"_lmax{i}")]


def _all_one(*texts: str) -> str:
    """SQL: whether all the texts are the same one; false where one is missing."""
    return f"coalesce({' AND '.join(f'{a} = {b}' for a, b in zip(texts, texts[1:]))}, false)"


def any_pair_differs(c: R.Comparison, i: int, flags: list[str] | None = None) -> Column:
    """True when some left value and some right value of a key differ,
    decided from both sides' :func:`side_aggregates`.

    Equality kinds differ unless every compared text on both sides is the
    same.  Numbers differ when the widest numeric gap exceeds the tolerance,
    when a non-number meets a number, or when the non-numbers' texts are not
    all one text.  Flags differ when one lies outside what all codes allow.
    """
    fam, texts = family(c), (f"_ltlo{i}", f"_lthi{i}")
    if fam == EQUALITY:
        return F.expr("NOT " + _all_one(f"_lmin{i}", f"_lmax{i}", f"_rmin{i}", f"_rmax{i}"))
    if fam == SET:
        outside = " OR ".join(f"coalesce(_rm{i}_{k} & ~_lm{i}_{k} != 0, false)" for k in range(_words(flags)))
        return F.expr(f"{outside} OR (_ltlo{i} IS NOT NULL AND NOT {_all_one(*texts, f'_rmin{i}', f'_rmax{i}')})")
    gap = f"coalesce(greatest(_rhi{i} - _llo{i}, _lhi{i} - _rlo{i}) > {c.tolerance}BD, false)"
    return F.expr(f"""{gap} OR (_ltlo{i} IS NOT NULL AND _rlo{i} IS NOT NULL) OR (_rtlo{i} IS NOT NULL AND _llo{i} IS NOT NULL)
        OR (_ltlo{i} IS NOT NULL AND _rtlo{i} IS NOT NULL AND NOT {_all_one(*texts, f'_rtlo{i}', f'_rthi{i}')})""")


def has_partner(c: R.Comparison, i: int, flags: list[str] | None = None) -> Column:
    """True when a left row's value differs from at least one right value of its key.

    Evaluated against the right side's :func:`side_aggregates`, so no row pairs
    are formed.
    """
    not_all_same = F.expr("NOT " + _all_one(f"_rmin{i}", f"_rmax{i}", f"_c{i}"))
    fam = family(c)
    if fam == NUMERIC:
        n, tol = F.col(f"_n{i}"), _tol(c)
        hit = F.col(f"_rtlo{i}").isNotNull() | F.coalesce((F.col(f"_rlo{i}") < n - tol) | (F.col(f"_rhi{i}") > n + tol), F.lit(False))
        return F.when(n.isNotNull(), hit).otherwise(not_all_same)
    if fam == SET:
        allowed = F.col(f"_a{i}")
        outside = [F.col(f"_rm{i}_{k}").bitwiseAND(F.bitwise_not(m)) != 0 for k, m in enumerate(flag_masks(allowed, flags))]
        return F.when(allowed.isNotNull(), reduce(Column.__or__, outside)).otherwise(not_all_same)
    return not_all_same


def first_message(c: R.Comparison, i: int) -> tuple[Column, Column]:
    """The smallest message of a key whose values differ, and whether it is certain.

    The smallest texts of both sides give it where they differ.  Where they
    agree, the largest texts are tried too, which are all others that a key
    with two values or rows a side can have.  Other keys stay uncertain, as
    do several values of the allowed-set kind.
    """
    left, right = (F.col(f"_lmin{i}"), F.col(f"_lmax{i}")), (F.col(f"_rmin{i}"), F.col(f"_rmax{i}"))
    single = (left[0] == left[1]) & (right[0] == right[1])
    if family(c) == SET:
        return T.difference_message(left[0], right[0]), single

    def differ(a, b):
        return pair_differs(c, a, b, *(_numeric_value(c, x) for x in (a, b))) if family(c) == NUMERIC else a != b

    found = [F.when(differ(a, b), T.difference_message(a, b)) for a in left for b in right]
    few = ((left[0] == left[1]) | (F.col("left_rows") <= 2)) & ((right[0] == right[1]) | (F.col("right_rows") <= 2))
    return F.least(*found), found[0].isNotNull() | few
