"""Column preparation: names, text form, signs and positional repair."""

from __future__ import annotations

import regex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.functions.derive import check_columns, derivation_column
from ledgerwise.functions.text import absolute_text, double_text
from ledgerwise.operators import rules as R

MAX_NAME = 64
EMPTY_NAME = "unnamed_column"

_WS_OR_STAR = regex.compile(r"[\s*\x1c-\x1f]+")
_NOT_WORD = regex.compile(r"[^\p{L}\p{N}_]")


def clean_name(raw: str | None) -> str:
    """One header name made safe.

    In order: delete '*' and Unicode white space; every other character that
    is not a letter, digit or '_' becomes '_'; a leading digit gets ``col_``;
    the name is cut to 64 characters; an empty name becomes
    ``unnamed_column``.
    """
    s = _WS_OR_STAR.sub("", raw or "")
    s = _NOT_WORD.sub("_", s)
    if s[:1].isdigit():
        s = "col_" + s
    s = s[:MAX_NAME]
    return s or EMPTY_NAME


def unique_names(names: list[str]) -> list[str]:
    """Later repeats of a name get _2, _3, ... in order, skipping names in use."""
    used, seen, out = set(names), {}, []
    for n in names:
        k = seen.get(n, 0) + 1
        name = n if k == 1 else f"{n}_{k}"
        while k > 1 and name in used:
            k += 1
            name = f"{n}_{k}"
        seen[n] = k
        used.add(name)
        out.append(name)
    return out


def clean_column_names(df: DataFrame) -> DataFrame:
    """``df`` with cleaned, unique column names."""
    return df.toDF(*unique_names([clean_name(c) for c in df.columns]))


def stringify(df: DataFrame) -> DataFrame:
    """Every column as text; NaN becomes NULL and doubles avoid exponents."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        t = f.dataType.typeName()
        if t in ("double", "float"):
            c = double_text(c)
        cols.append(c.cast("string").alias(f.name))
    return df.select(*cols)


def abs_columns(df: DataFrame, name_contains: str = "accum_dep") -> DataFrame:
    """Absolute values in columns whose name contains ``name_contains``."""
    cols = [absolute_text(F.col(f"`{c}`")).alias(c) if name_contains in c else F.col(f"`{c}`") for c in df.columns]
    return df.select(*cols)


def rename_plan(spark: SparkSession, rules: R.RuleSet, columns: list[str]) -> DataFrame:
    """(position, old_name, new_name) renames giving column i the right-field
    name of rule i when that name is absent (an opt-in repair)."""
    have = set(columns)
    rows = []
    for i, r in enumerate(rules.rules, start=1):
        if r.right_field not in have and i <= len(columns):
            rows.append((i, columns[i - 1], r.right_field))
    return spark.createDataFrame(rows, "position int, old_name string, new_name string")


def rename_by_position(df: DataFrame, rules: R.RuleSet) -> DataFrame:
    """``df`` with the renames of :func:`rename_plan` applied."""
    plan = rename_plan(df.sparkSession, rules, df.columns).collect()
    mapping = {r.old_name: r.new_name for r in plan}
    return df.withColumnsRenamed(mapping) if mapping else df


def align_fields(right: DataFrame, rules: R.RuleSet, keep: tuple[str, ...] = ()) -> DataFrame:
    """Right rows presented under the left field names of the non-key rules,
    in rule order; a derivation takes priority over the mapped column.

    Raises ``ValueError`` when a rule names a column the table lacks.
    """
    cols = [F.col(f"`{c}`") for c in keep]
    for r in rules.fields:
        d = r.derivation
        if d is not None:
            if check_columns(d, right.columns):
                raise ValueError(f"derivation {r.calc_rule!r} names absent columns")
            cols.append(derivation_column(d).cast("string").alias(r.left_field))
        elif r.right_field in right.columns:
            cols.append(F.col(f"`{r.right_field}`").cast("string").alias(r.left_field))
        else:
            raise ValueError(f"column {r.right_field!r} is absent")
    return right.select(*cols)
