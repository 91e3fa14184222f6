"""Right-side derivations named in a rule's ``calc_rule`` cell.

Three forms exist:

* ``field[:n]`` – the first ``n`` characters of a column;
* ``a+b+...`` – text concatenation of columns (for text rules and keys);
* arithmetic over columns and numbers with ``+ - * /`` and brackets (for
  number rules), e.g. ``life_years+life_months/12``.

Formulas are validated with Python's ``ast`` module and turned directly into
Spark ``Column`` expressions, so nothing from the sheet is ever pasted into SQL
text.  Anything other than known columns, numbers, the four operators and
brackets is rejected.
"""

from __future__ import annotations

import ast
import re
from collections.abc import Iterable
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerwise.functions.text import NUMBER_TYPE, parse_decimal

# Derived numbers are kept at four decimals.
DERIVED_NUMBER_TYPE = "decimal(20,4)"
# Columns of formulas that divide: narrow enough for a quotient of two to keep
# twelve decimals within Spark's 38 digits.
FRACTION_TYPE = "decimal(26,8)"

_PREFIX = re.compile(r"^\s*(?P<field>.+?)\s*\[\s*:\s*(?P<n>[0-9]+)\s*\]\s*$")


class FormulaError(ValueError):
    """A derivation names an unknown column or uses a forbidden token."""


@dataclass(frozen=True)
class Derivation:
    """A parsed ``calc_rule``: its form and the columns it reads."""

    form: str  # "prefix", "concat" or "arithmetic"
    text: str
    columns: tuple[str, ...]
    length: int | None = None
    tree: ast.AST | None = None


def _arith_columns(tree: ast.AST) -> list[str]:
    names: list[str] = []
    allowed = (ast.Expression, ast.BinOp, ast.UnaryOp, ast.Name, ast.Load, ast.Constant,
               ast.Add, ast.Sub, ast.Mult, ast.Div, ast.USub, ast.UAdd)
    for node in ast.walk(tree):
        if not isinstance(node, allowed):
            raise FormulaError(f"forbidden element {type(node).__name__} in formula")
        if isinstance(node, ast.Constant) and (isinstance(node.value, bool) or not isinstance(node.value, (int, float))):
            raise FormulaError(f"forbidden constant {node.value!r} in formula")
        if isinstance(node, ast.Name) and node.id not in names:
            names.append(node.id)
    return names


def parse_derivation(text: str, numeric: bool) -> Derivation:
    """Classify and validate a ``calc_rule`` cell.

    ``numeric`` says whether the rule compares numbers: then ``+`` means
    addition, otherwise ``a+b`` means concatenation.
    """
    text = text.strip()
    m = _PREFIX.match(text)
    if m:
        return Derivation("prefix", text, (m.group("field"),), length=int(m.group("n")))
    if not numeric:
        parts = [p.strip() for p in text.split("+")]
        if all(parts):
            return Derivation("concat", text, tuple(parts))
        raise FormulaError(f"malformed concatenation {text!r}")
    try:
        tree = ast.parse(text, mode="eval")
    except SyntaxError as exc:
        raise FormulaError(f"malformed formula {text!r}") from exc
    return Derivation("arithmetic", text, tuple(_arith_columns(tree)), tree=tree)


def check_columns(d: Derivation, available: Iterable[str]) -> list[str]:
    """Columns a derivation reads that are absent from ``available``."""
    have = set(available)
    return [c for c in d.columns if c not in have]


def _fraction(node: ast.AST, dtype: str) -> tuple[Column, Column | None]:
    """Numerator and denominator of a formula; no denominator where nothing divides."""
    if isinstance(node, ast.Expression):
        return _fraction(node.body, dtype)
    if isinstance(node, ast.Constant):
        return F.lit(Decimal(str(node.value))), None
    if isinstance(node, ast.Name):
        return parse_decimal(F.col(node.id), dtype), None
    if isinstance(node, ast.UnaryOp):
        n, d = _fraction(node.operand, dtype)
        return (-n if isinstance(node.op, ast.USub) else n), d
    (n1, d1), (n2, d2) = _fraction(node.left, dtype), _fraction(node.right, dtype)
    if isinstance(node.op, ast.Mult):
        return F.try_multiply(n1, n2), _product(d1, d2)
    if isinstance(node.op, ast.Div):
        # A zero divisor makes the whole formula NULL.
        return _product(n1, d2), _product(d1, F.nullif(n2, F.lit(0)))
    combine = F.try_add if isinstance(node.op, ast.Add) else F.try_subtract
    return combine(_product(n1, d2), _product(n2, d1)), _product(d1, d2)


def _product(a: Column | None, b: Column | None) -> Column | None:
    if a is None or b is None:
        return b if a is None else a
    return F.try_multiply(a, b)


def arithmetic_value(d: Derivation) -> Column:
    """Decimal result rounded half up to four places; 0 when undefined or too large.

    A formula is kept as one fraction and divided at the end.  Where it divides,
    columns count with eight decimals, and the quotient of two of them has
    twelve before it is rounded.
    """
    divides = any(isinstance(node, ast.Div) for node in ast.walk(d.tree))
    n, below = _fraction(d.tree, FRACTION_TYPE if divides else NUMBER_TYPE)
    value = n if below is None else F.try_divide(n, below)
    return F.coalesce(F.round(value, 4).try_cast(DERIVED_NUMBER_TYPE), F.lit(0).cast(DERIVED_NUMBER_TYPE))


def derivation_column(d: Derivation, null_as_empty: bool = True) -> Column:
    """The derived value as text.

    ``null_as_empty`` controls concatenation: fields treat a NULL part as '',
    while keys pass ``False`` so that a NULL part makes the key NULL.
    """
    if d.form == "prefix":
        return F.substring(F.col(d.columns[0]), 1, d.length)
    if d.form == "concat":
        parts = [F.col(c) for c in d.columns]
        if null_as_empty:
            parts = [F.coalesce(p, F.lit("")) for p in parts]
        return F.concat(*parts)
    return arithmetic_value(d).cast("string")
