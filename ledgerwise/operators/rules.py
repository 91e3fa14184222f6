"""The rule sheet: which left field is compared with which right field, how.

A rule sheet has six positional columns – left field, right field, data type,
tail difference, key flag and derivation – plus the sheet row number.  The
sheet is small and shapes the plan (one flag column per rule), so after the
Spark-side clean-up the rules are collected into frozen dataclasses.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.functions.derive import Derivation, parse_derivation

# Data types of the rule sheet: number, date, text.
TYPE_NUMBER = "数值"
TYPE_DATE = "日期"
TYPE_TEXT = "文本"
# The key flag: 是 means the rule is part of the match key.
KEY_YES = "是"

# Positional names of the six rule columns plus the sheet row.
RULE_COLUMNS = ["row_no", "left_field", "right_field", "data_type", "tail_diff", "is_key", "calc_rule"]

# Comparison kinds.
KEY = "key"
TOLERANCE = "tolerance"
MAGNITUDE = "magnitude"
DIGITS = "digits"
DATE = "date"
TEXT = "text"
YES_NO = "yes_no"
ALIAS = "alias"
PATH_LEAF = "path_leaf"
CATEGORY_PREFIX = "category_prefix"
ENUM = "enum"
ALLOWED_SET = "allowed_set"
RAW = "raw"

NUMERIC_KINDS = (TOLERANCE, MAGNITUDE, DIGITS)


class RuleError(ValueError):
    """The rule sheet cannot drive a comparison."""


def rule_table(sheet: DataFrame) -> DataFrame:
    """One clean rule per left field.

    Rows lacking a left or right field are skipped.  A repeated left field
    keeps its first position and the definition of its last row.  The data
    type is lower-cased and the key flag is true only for exactly 是.
    """
    cols = sheet.columns
    if cols[:7] != RULE_COLUMNS:
        sheet = sheet.toDF(*RULE_COLUMNS, *cols[7:])
    kept = sheet.filter(F.col("left_field").isNotNull() & F.col("right_field").isNotNull())
    last = F.max_by(
        F.struct("right_field", "data_type", "tail_diff", "is_key", "calc_rule"), F.col("row_no")
    )
    grouped = kept.groupBy("left_field").agg(F.min("row_no").alias("position"), last.alias("r"))
    return grouped.select(
        F.col("position").cast("long").alias("position"),
        "left_field",
        F.col("r.right_field").alias("right_field"),
        F.lower(F.col("r.data_type")).alias("data_type"),
        F.col("r.tail_diff").cast("decimal(10,4)").alias("tail_diff"),
        F.coalesce(F.col("r.is_key") == KEY_YES, F.lit(False)).alias("is_key"),
        F.col("r.calc_rule").alias("calc_rule"),
    )


@dataclass(frozen=True)
class AssetPreset:
    """Picks a comparison by data type and field name.

    Numbers whose left name contains ``depreciation_marker`` ignore the sign;
    text rules named ``category_field`` compare mapped category codes, those
    named ``regulatory_field`` compare path leaves, those containing
    ``method_marker`` read right-side synonyms; other text compares yes/no
    spellings.  Unknown types compare raw text.  A ledger with Chinese headers
    would pass its own names here.
    """

    depreciation_marker: str = "accum_dep"
    category_field: str = "asset_category"
    regulatory_field: str = "regulatory_attr"
    method_marker: str = "dep_method"

    def kind_column(self):
        """The preset as a column expression over the rule table."""
        lf = F.col("left_field")
        dt = F.col("data_type")
        return (
            F.when(F.col("is_key"), F.lit(KEY))
            .when(dt == TYPE_NUMBER, F.when(lf.contains(self.depreciation_marker), F.lit(MAGNITUDE)).otherwise(F.lit(TOLERANCE)))
            .when(dt == TYPE_DATE, F.lit(DATE))
            .when(
                dt == TYPE_TEXT,
                F.when(lf == self.category_field, F.lit(CATEGORY_PREFIX))
                .when(lf == self.regulatory_field, F.lit(PATH_LEAF))
                .when(lf.contains(self.method_marker), F.lit(ALIAS))
                .otherwise(F.lit(YES_NO)),
            )
            .otherwise(F.lit(RAW))
        )

    def kind(self, left_field: str, data_type: str | None, is_key: bool) -> str:
        if is_key:
            return KEY
        if data_type == TYPE_NUMBER:
            return MAGNITUDE if self.depreciation_marker in left_field else TOLERANCE
        if data_type == TYPE_DATE:
            return DATE
        if data_type == TYPE_TEXT:
            if left_field == self.category_field:
                return CATEGORY_PREFIX
            if left_field == self.regulatory_field:
                return PATH_LEAF
            if self.method_marker in left_field:
                return ALIAS
            return YES_NO
        return RAW


def rule_comparisons(sheet: DataFrame, preset: AssetPreset | None = None) -> DataFrame:
    """Each rule with the comparison kind the preset gives it."""
    preset = preset or AssetPreset()
    rules = rule_table(sheet)
    kind = preset.kind_column()
    return rules.select(
        "position",
        "left_field",
        "right_field",
        kind.alias("kind"),
        F.when(kind.isin(TOLERANCE, MAGNITUDE), F.coalesce(F.col("tail_diff"), F.lit(0).cast("decimal(10,4)")))
        .cast("decimal(10,4)")
        .alias("tolerance"),
        F.col("calc_rule").isNotNull().alias("derived"),
    )


@dataclass(frozen=True)
class Comparison:
    """How one rule decides that a left and a right value differ."""

    kind: str
    tolerance: Decimal = Decimal(0)
    digits: int | None = None
    ignore_case: bool = False
    aliases: tuple[tuple[str, str], ...] | None = None

    @property
    def numeric(self) -> bool:
        return self.kind in NUMERIC_KINDS


@dataclass(frozen=True)
class Rule:
    position: int
    left_field: str
    right_field: str
    data_type: str | None
    tail_diff: Decimal | None
    is_key: bool
    calc_rule: str | None
    comparison: Comparison = field(default_factory=lambda: Comparison(RAW))

    @property
    def derivation(self) -> Derivation | None:
        if self.calc_rule is None:
            return None
        return parse_derivation(self.calc_rule, numeric=self.comparison.numeric)

    def right_columns(self) -> tuple[str, ...]:
        """Right-side columns this rule reads."""
        d = self.derivation
        return d.columns if d is not None else (self.right_field,)


@dataclass(frozen=True)
class RuleSet:
    rules: tuple[Rule, ...]

    @property
    def keys(self) -> tuple[Rule, ...]:
        return tuple(r for r in self.rules if r.is_key)

    @property
    def fields(self) -> tuple[Rule, ...]:
        return tuple(r for r in self.rules if not r.is_key)

    @property
    def key_label(self) -> str:
        return " + ".join(r.left_field for r in self.keys)

    def with_comparison(self, left_field: str, comparison: Comparison) -> RuleSet:
        """A copy with one rule's comparison replaced."""
        return RuleSet(tuple(replace(r, comparison=comparison) if r.left_field == left_field else r for r in self.rules))

    def only(self, *left_fields: str) -> RuleSet:
        """A copy keeping the key rules and the named field rules."""
        return RuleSet(tuple(r for r in self.rules if r.is_key or r.left_field in left_fields))


def load_rules(sheet: DataFrame, preset: AssetPreset | None = None, tail_diff_mode: str = "tolerance") -> RuleSet:
    """Collect the cleaned rule sheet into a :class:`RuleSet`.

    ``tail_diff_mode`` says how a number rule's tail difference t is read:
    ``tolerance`` (a gap above t differs), ``digits`` (round to t places and
    allow 10^-t) or ``rounded`` (round to t places and allow t).  Raises
    :class:`RuleError` when no rule is a key rule.
    """
    preset = preset or AssetPreset()
    rows = rule_table(sheet).orderBy("position").collect()
    rules = []
    for r in rows:
        kind = preset.kind(r.left_field, r.data_type, r.is_key)
        t = r.tail_diff if r.tail_diff is not None else Decimal(0)
        comp = Comparison(kind)
        if kind in (TOLERANCE, MAGNITUDE):
            if tail_diff_mode == "digits" and kind == TOLERANCE and t > 0:
                comp = Comparison(DIGITS, tolerance=Decimal(1).scaleb(-int(t)), digits=int(t))
            elif tail_diff_mode == "rounded" and kind == TOLERANCE and t > 0:
                comp = Comparison(TOLERANCE, tolerance=t, digits=int(round(t)))
            else:
                comp = Comparison(kind, tolerance=t)
        rules.append(Rule(int(r.position), r.left_field, r.right_field, r.data_type, r.tail_diff, bool(r.is_key), r.calc_rule, comp))
    ruleset = RuleSet(tuple(rules))
    if not ruleset.keys:
        raise RuleError("the rule sheet has no key rule")
    return ruleset
