"""Ledger reconciliation: match two tables by key and compare them rule by rule.

Design for scale
----------------
* Each side is projected once to positional internal columns (key parts,
  raw value, compared text and number per rule), so Chinese, dotted or
  clashing field names never make a column ambiguous and only rule fields
  leave the scan.
* Key statuses never form row pairs.  Each side is aggregated per key (range of
  compared texts and numbers, masks of flags) with map-side partial
  aggregation, and the two summaries meet one-to-one.  A key holding a third of
  all rows therefore costs one pass, not a quadratic pair set.
* The report's per-key message (the smallest message over differing pairs)
  comes from the same summary.  Keys with more than two values on a side may
  need a search: the smallest left part first, then the smallest right value
  that differs from it.
* Row pairs are formed only where the output itself is a list of pairs
  (matched pairs, field differences).
* Rows whose key is NULL or has an empty part match nothing and never enter
  a join; each is reported on its own side.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwise.functions import text as T
from ledgerwise.functions.derive import check_columns, derivation_column
from ledgerwise.operators import compare as C
from ledgerwise.operators import rules as R
from ledgerwise.session import written_table

ONLY_LEFT = "only_left"
ONLY_RIGHT = "only_right"
DIFFERENT = "different"
EQUAL = "equal"

# Report labels of the statuses, per side.
LEFT_LABELS = {ONLY_LEFT: "此数据不存在于SAP", DIFFERENT: "不一致", EQUAL: "一致"}
RIGHT_LABELS = {ONLY_RIGHT: "此数据不存在于平台", DIFFERENT: "不一致", EQUAL: "一致"}


class MissingColumnsError(ValueError):
    """A rule names a column that its ledger lacks."""


@dataclass(frozen=True)
class Lookups:
    """Clean maps used by lookup-based comparisons (all optional)."""

    categories: DataFrame | None = None  # (name, code), for category_prefix
    enum: DataFrame | None = None  # (name, code), for enum
    allowed: DataFrame | None = None  # (code, allowed array), for allowed_set


def required_columns(rules: R.RuleSet) -> tuple[list[str], list[str]]:
    """Columns each side must have for a rule set: (left, right)."""
    left: list[str] = []
    right: list[str] = []
    for r in rules.rules:
        if r.left_field not in left:
            left.append(r.left_field)
        for c in r.right_columns():
            if c not in right:
                right.append(c)
    return left, right


def missing_columns(rules: R.RuleSet, left_cols, right_cols) -> list[tuple[str, str]]:
    """(side, column) pairs that rules require but the tables lack."""
    need_l, need_r = required_columns(rules)
    lc, rc = set(left_cols), set(right_cols)
    out = [("left", c) for c in need_l if c not in lc]
    out += [("right", c) for c in need_r if c not in rc]
    return out


def _key_parts(rules: R.RuleSet, side: str, ignore_case: bool) -> list[Column]:
    parts = []
    for r in rules.keys:
        if side == "left":
            p = F.col(r.left_field)
        else:
            d = r.derivation
            p = derivation_column(d, null_as_empty=False) if d is not None else F.col(r.right_field)
        parts.append(F.lower(p) if ignore_case else p)
    return parts


def _display_key(parts: list[Column]) -> Column:
    return parts[0] if len(parts) == 1 else F.concat_ws(" + ", *parts)


class Reconciliation:
    """Compare ``left`` and ``right`` under ``rules``.

    ``left_ids`` and ``right_ids`` name the columns that identify a row (for
    example the exported file and sheet row); they are carried into pair and
    report outputs.  Every output is a lazy DataFrame; persist the ones you
    read more than once.
    """

    def __init__(self, left: DataFrame, right: DataFrame, rules: R.RuleSet, lookups: Lookups | None = None,
                 left_ids: tuple[str, ...] = ("src_file", "src_row"),
                 right_ids: tuple[str, ...] = ("src_file", "src_row"), key_ignore_case: bool = False,
                 hot_key_rows: int = 1_000_000):
        if not rules.keys:
            raise R.RuleError("the rule set has no key rule")
        missing = missing_columns(rules, left.columns, right.columns)
        missing += [("left", c) for c in left_ids if c not in left.columns]
        missing += [("right", c) for c in right_ids if c not in right.columns]
        if missing:
            raise MissingColumnsError(f"columns absent from their ledger: {missing}")
        for r in rules.rules:
            d = r.derivation
            if d is not None and check_columns(d, right.columns):
                raise MissingColumnsError(f"derivation {r.calc_rule!r} names absent columns")
        self.left = left
        self.right = right
        self.rules = rules
        self.fields = rules.fields
        self.lookups = lookups or Lookups()
        self.left_ids = tuple(left_ids)
        self.right_ids = tuple(right_ids)
        self.key_ignore_case = key_ignore_case
        self.hot_key_rows = hot_key_rows
        self._shared = False
        self.nkeys = len(rules.keys)
        self.key_cols = [f"_k{j}" for j in range(self.nkeys)]

    # ------------------------------------------------------------------ sides
    def _with_lookups(self, df: DataFrame) -> DataFrame:
        """Attach map codes needed by lookup kinds to the left rows."""
        for i, r in enumerate(self.fields):
            kind = r.comparison.kind
            name = T.normalize_blank(F.col(r.left_field))
            if kind in (R.CATEGORY_PREFIX, R.ENUM):
                mapping = self.lookups.categories if kind == R.CATEGORY_PREFIX else self.lookups.enum
                if mapping is None:
                    df = df.withColumn(f"_map{i}", F.lit(None).cast("string"))
                    continue
                m = mapping.select(F.col("name").alias(f"_mn{i}"), F.col("code").alias(f"_map{i}"))
                df = df.join(m, name == F.col(f"_mn{i}"), "left").drop(f"_mn{i}")
            elif kind == R.ALLOWED_SET:
                if self.lookups.allowed is None:
                    df = df.withColumn(f"_map{i}", F.lit(None).cast("array<string>"))
                    continue
                m = self.lookups.allowed.select(F.col("code").alias(f"_mn{i}"), F.col("allowed").alias(f"_map{i}"))
                df = df.join(m, name == F.col(f"_mn{i}"), "left").drop(f"_mn{i}")
        return df

    def _project(self, side: str) -> DataFrame:
        if side == "left":
            src, ids = self._with_lookups(self.left), self.left_ids
        else:
            src, ids = self.right, self.right_ids
        parts = _key_parts(self.rules, side, self.key_ignore_case)
        valid = F.lit(True)
        for p in parts:
            valid = valid & p.isNotNull() & (p != "")
        base = [F.col(f"_id{j}") for j in range(len(ids))] + [F.col(k) for k in self.key_cols] + [F.col("_key"), F.col("_valid")]
        # Stage 1: raw value and its stripped form, once per field.
        first = [F.col(c).alias(f"_id{j}") for j, c in enumerate(ids)]
        first += [p.alias(k) for p, k in zip(parts, self.key_cols)]
        first += [_display_key(parts).alias("_key"), F.coalesce(valid, F.lit(False)).alias("_valid")]
        for i, r in enumerate(self.fields):
            if side == "left":
                v = F.col(r.left_field)
            else:
                d = r.derivation
                v = derivation_column(d) if d is not None else F.col(r.right_field)
            first += [v.cast("string").alias(f"_v{i}"), T.normalize_blank(v.cast("string")).alias(f"_b{i}")]
            if side == "left" and r.comparison.kind in (R.CATEGORY_PREFIX, R.ENUM, R.ALLOWED_SET):
                first.append(F.col(f"_map{i}"))
        staged = src.select(*first)
        # Stage 2: dates lose their time of day.
        second = base + [F.col(f"_v{i}") for i in range(len(self.fields))] + [F.col(f"_b{i}") for i in range(len(self.fields))]
        second += [F.col(f"_map{i}") for i, r in enumerate(self.fields)
                   if side == "left" and r.comparison.kind in (R.CATEGORY_PREFIX, R.ENUM, R.ALLOWED_SET)]
        second += [T.drop_time(F.col(f"_b{i}")).alias(f"_t{i}") for i, r in enumerate(self.fields) if C.needs_date_stage(r.comparison)]
        staged = staged.select(*second)
        # Stage 3: the compared values.
        cols = list(base)
        for i, r in enumerate(self.fields):
            comp = r.comparison
            v, b = F.col(f"_v{i}"), F.col(f"_b{i}")
            t = F.col(f"_t{i}") if C.needs_date_stage(comp) else None
            if side == "left":
                mapped = F.col(f"_map{i}") if comp.kind in (R.CATEGORY_PREFIX, R.ENUM, R.ALLOWED_SET) else None
                vals = C.left_values(comp, v, b, mapped=mapped if comp.kind != R.ALLOWED_SET else None,
                                     allowed=mapped if comp.kind == R.ALLOWED_SET else None, t=t)
            else:
                vals = C.right_values(comp, v, b, t=t)
            cols.append(v)
            for tag, expr in vals.items():
                cols.append(expr.alias(f"_{tag}{i}"))
        return staged.select(*cols)

    @cached_property
    def left_rows(self) -> DataFrame:
        """Left rows projected to internal columns."""
        return self._project("left")

    @cached_property
    def right_rows(self) -> DataFrame:
        """Right rows projected to internal columns."""
        return self._project("right")

    def _differs(self, i: int, lp: str = "l.", rp: str = "r.") -> Column:
        comp = self.fields[i].comparison
        fam = C.family(comp)
        lc, rc = F.col(f"{lp}_c{i}"), F.col(f"{rp}_c{i}")
        ln = F.col(f"{lp}_n{i}") if fam == C.NUMERIC else None
        rn = F.col(f"{rp}_n{i}") if fam == C.NUMERIC else None
        la = F.col(f"{lp}_a{i}") if fam == C.SET else None
        rpc = F.col(f"{rp}_p{i}") if fam == C.SET else None
        return C.pair_differs(comp, lc, rc, ln, rn, la, rpc)

    # ------------------------------------------------------------------ pairs
    def pairs(self) -> DataFrame:
        """Every (left row, right row) pair with equal valid keys.

        Internal columns are prefixed ``l_`` and ``r_``; ``differs_<i>`` holds
        each field rule's verdict.
        """
        l = self.left_rows.filter("_valid").alias("l")
        r = self.right_rows.filter("_valid").alias("r")
        cond = [F.col(f"l.{k}") == F.col(f"r.{k}") for k in self.key_cols]
        joined = l.join(r, cond, "inner")
        cols = [F.col("l._key").alias("match_key")]
        cols += [F.col(f"l._id{j}").alias(f"l_id{j}") for j in range(len(self.left_ids))]
        cols += [F.col(f"r._id{j}").alias(f"r_id{j}") for j in range(len(self.right_ids))]
        for i in range(len(self.fields)):
            cols += [F.col(f"l._v{i}").alias(f"l_v{i}"), F.col(f"r._v{i}").alias(f"r_v{i}"),
                     F.col(f"l._c{i}").alias(f"l_c{i}"), F.col(f"r._c{i}").alias(f"r_c{i}"),
                     self._differs(i).alias(f"differs_{i}")]
        return joined.select(*cols)

    def matched_pairs(self, left_names=("left_file", "left_row"), right_names=("right_file", "right_row")) -> DataFrame:
        """match_key and both sides' row identities for every matched pair."""
        l = self.left_rows.filter("_valid").select(*self.key_cols, "_key", *[f"_id{j}" for j in range(len(self.left_ids))]).alias("l")
        r = self.right_rows.filter("_valid").select(*self.key_cols, *[f"_id{j}" for j in range(len(self.right_ids))]).alias("r")
        cond = [F.col(f"l.{k}") == F.col(f"r.{k}") for k in self.key_cols]
        return l.join(r, cond, "inner").select(
            F.col("l._key").alias("match_key"),
            *[F.col(f"l._id{j}").alias(n) for j, n in enumerate(left_names)],
            *[F.col(f"r._id{j}").alias(n) for j, n in enumerate(right_names)],
        )

    def field_differences(self, left_names=("left_file", "left_row"), right_names=("right_file", "right_row")) -> DataFrame:
        """One row per matched pair and field rule that differs."""
        p = self.pairs()
        items = [
            F.struct(
                F.lit(r.left_field).alias("field"), F.col(f"l_v{i}").alias("left_value"), F.col(f"r_v{i}").alias("right_value"),
                F.col(f"l_c{i}").alias("left_compared"), F.col(f"r_c{i}").alias("right_compared"),
                F.col(f"differs_{i}").alias("d"),
            )
            for i, r in enumerate(self.fields)
        ]
        base = [F.col("match_key")] + [F.col(f"l_id{j}").alias(n) for j, n in enumerate(left_names)]
        base += [F.col(f"r_id{j}").alias(n) for j, n in enumerate(right_names)]
        if not items:
            empty = F.filter(F.array(F.struct(F.lit("").alias("field"))), lambda x: F.lit(False))
            return p.select(*base, F.inline(empty)).select(*base, "field")
        exploded = p.select(*base, F.inline(F.filter(F.array(*items), lambda x: x["d"])))
        names = list(left_names) + list(right_names)
        return exploded.select("match_key", *names, "field", "left_value", "right_value", "left_compared", "right_compared")

    # --------------------------------------------------------------- per key
    @cached_property
    def _flags(self) -> list[str] | None:
        """All flags of the allowed-set sheet, a few, that give masks their bits."""
        if self.lookups.allowed is None or not any(C.family(r.comparison) == C.SET for r in self.fields):
            return []
        return sorted(r.flag for r in self.lookups.allowed.select(F.explode("allowed").alias("flag")).distinct().collect())

    def _side_summary(self, side: str) -> DataFrame:
        """One row per valid key of a side with its number of rows and values'
        summaries, and one with null key parts that counts all other rows."""
        rows = self.left_rows if side == "l" else self.right_rows
        aggs = [F.count(F.lit(1)).alias(f"_{side}rows")]
        for i, r in enumerate(self.fields):
            aggs += C.side_aggregates(r.comparison, i, side, self._flags)
        return rows.groupBy(*[F.when(F.col("_valid"), F.col(k)).alias(k) for k in self.key_cols]).agg(*aggs)

    @cached_property
    def key_summary(self) -> DataFrame:
        """One row per valid key of either side: ``left_rows``, ``right_rows``,
        whether any pair differs by rule (``_d<i>``) and both sides' values'
        summaries; rows without a valid key are counted in one more row for
        each side, whose key parts are null.

        Both sides are summarised per key (map-side partial aggregation) and
        the summaries meet one-to-one, so each ledger is read once and a key
        holding a third of all rows costs no more than any other.
        """
        sides = [self._side_summary(side) for side in "lr"]
        kept = [c for side in sides for c in side.columns if c not in (*self.key_cols, "_lrows", "_rrows")]
        heads = {f"_l{end}{i}": column for i in range(len(self.fields)) for end, column in zip(("min", "max"), C.smallest_heads(i))}
        joined = sides[0].join(sides[1], self.key_cols, "full_outer").select(
            *self.key_cols, *[F.coalesce(f"_{s}rows", F.lit(0)).alias(f"{n}_rows") for s, n in (("l", "left"), ("r", "right"))],
            *[heads.get(c, F.col(c)) for c in kept])
        matched = (F.col("left_rows") > 0) & (F.col("right_rows") > 0)
        return joined.select("*", *[(matched & C.any_pair_differs(r.comparison, i, self._flags)).alias(f"_d{i}") for i, r in enumerate(self.fields)])

    def _share_summary(self) -> None:
        """Write the per-key summary for outputs that read it several times.

        It has one row per key, far fewer than the ledger rows.  Writing it to
        the shared checkpoint folder replaces a rescan of both ledgers per use,
        cuts the lineage that a lost executor would replay and gives the
        planner its real size.
        """
        if not self._shared:
            self.__dict__["key_summary"] = written_table(self.key_summary, "key-summary")
            self._shared = True

    def _valid_keys(self) -> DataFrame:
        return self.key_summary.filter(F.col(self.key_cols[0]).isNotNull())

    def _any_differs(self) -> Column:
        return F.expr(" OR ".join([f"_d{i}" for i in range(len(self.fields))]) or "false")

    def _status(self) -> Column:
        """Status of a row of the per-key summary."""
        return (
            F.when(F.col("left_rows") == 0, F.lit(ONLY_RIGHT))
            .when(F.col("right_rows") == 0, F.lit(ONLY_LEFT))
            .when(self._any_differs(), F.lit(DIFFERENT))
            .otherwise(F.lit(EQUAL))
        )

    def _rows_to_key_rows(self, rows: DataFrame, per_key: DataFrame, count_col: str, salt_cols: list[str]) -> DataFrame:
        """Inner join of ``rows`` to ``per_key`` (one row per key) on the key.

        Keys with more than ``hot_key_rows`` rows, by ``count_col`` of
        ``per_key``, are salted: their rows are spread over
        ``ceil(rows / hot_key_rows)`` buckets by a hash of ``salt_cols`` and
        their ``per_key`` row is repeated once per bucket, so one hot key is
        processed by many tasks.  The hot-key table is broadcast: it has at
        most ``total rows / hot_key_rows`` entries (a thousand-billion-row side
        with the default threshold gives at most a million small rows), a
        bound that holds without counting it first.
        """
        buckets = F.ceil(F.col(count_col) / F.lit(self.hot_key_rows)).cast("int")
        hot = F.broadcast(per_key.filter(F.col(count_col) > self.hot_key_rows).select(*self.key_cols, buckets.alias("_buckets")))
        salted = rows.join(hot, self.key_cols, "left").withColumn(
            "_salt", F.when(F.col("_buckets").isNull(), F.lit(0))
            .otherwise(F.pmod(F.xxhash64(*[F.col(c) for c in salt_cols]), F.col("_buckets")).cast("int"))).drop("_buckets")
        repeated = per_key.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.greatest(buckets, F.lit(1)) - 1))).drop(count_col)
        return salted.join(repeated, self.key_cols + ["_salt"], "inner")

    def key_status(self, with_flags: bool = False, valid_only: bool = False) -> DataFrame:
        """Per-key result: one row per distinct valid key found on either side,
        plus one row per input row whose key is NULL or has an empty part.

        Columns: match_key, left_rows, right_rows, status, differing_fields;
        with ``with_flags`` also the key parts and ``diff_<i>`` per field rule.
        """
        n = len(self.fields)
        flags = [F.col(f"_d{i}") for i in range(n)]
        cols = [_display_key([F.col(k) for k in self.key_cols]).alias("match_key"), "left_rows", "right_rows", self._status().alias("status"),
                sum((f.cast("int") for f in flags), F.lit(0)).cast("int").alias("differing_fields")]
        if with_flags:
            cols += self.key_cols + [f.alias(f"diff_{i}") for i, f in enumerate(flags)]
        valid_part = self._valid_keys().select(*cols)
        if valid_only:
            return valid_part

        def invalid(side: str) -> DataFrame:
            rows = (self.left_rows if side == "left" else self.right_rows).filter(~F.col("_valid"))
            c = [F.col("_key").alias("match_key"),
                 F.lit(1 if side == "left" else 0).cast("long").alias("left_rows"),
                 F.lit(0 if side == "left" else 1).cast("long").alias("right_rows"),
                 F.lit(ONLY_LEFT if side == "left" else ONLY_RIGHT).alias("status"),
                 F.lit(0).alias("differing_fields")]
            if with_flags:
                c += [F.col(k) for k in self.key_cols] + [F.lit(False).alias(f"diff_{i}") for i in range(n)]
            return rows.select(*c)

        return valid_part.unionByName(invalid("left")).unionByName(invalid("right"))

    def summary(self) -> DataFrame:
        """The one-row summary: totals, missing, extra, common, different,
        equal and the differing ratio.  Always exactly one row.

        A single aggregate over the per-key summary, in which every row without
        a valid key counts as a key of its own.
        """
        valid = F.col(self.key_cols[0]).isNotNull()
        number = lambda status, rows: F.sum(F.when(valid, (F.col("status") == status).cast("long")).otherwise(F.col(rows)))
        totals = self.key_summary.withColumn("status", self._status()).agg(
            F.sum("left_rows").alias("left_rows"),
            F.sum("right_rows").alias("right_rows"),
            number(ONLY_LEFT, "left_rows").alias("missing"),
            number(ONLY_RIGHT, "right_rows").alias("extra"),
            F.count_if(F.col("status").isin(DIFFERENT, EQUAL)).alias("common"),
            F.count_if(F.col("status") == DIFFERENT).alias("different"),
        )
        ratio = F.when(F.col("common") > 0, F.col("different").cast("double") / F.col("common").cast("double")).otherwise(F.lit(0.0))
        counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("left_rows", "right_rows", "missing", "extra", "common", "different")]
        return totals.select(F.lit(self.rules.key_label).alias("key_label"), *counts,
                             (F.col("common") - F.col("different")).cast("long").alias("equal"), ratio.alias("diff_ratio"))

    def _value_counts(self, side: str) -> DataFrame:
        """Rows per (key, field rule, compared value) on one side."""
        rows = (self.left_rows if side == "left" else self.right_rows).filter("_valid")
        items = []
        for i, r in enumerate(self.fields):
            fam = C.family(r.comparison)
            n = F.col(f"_n{i}").cast(T.NUMBER_TYPE) if fam == C.NUMERIC else F.lit(None).cast(T.NUMBER_TYPE)
            if fam == C.SET:
                extra = F.col(f"_a{i}") if side == "left" else F.col(f"_p{i}")
            else:
                extra = F.lit(None).cast("array<string>")
            items.append(F.struct(F.lit(i).alias("i"), F.col(f"_c{i}").alias("c"), n.alias("n"), extra.alias("x")))
        long = rows.select(*self.key_cols, F.inline(F.array(*items)))
        return long.groupBy(*self.key_cols, "i", "c", "n", "x").agg(F.count(F.lit(1)).alias("cnt"))

    def differing_pair_counts(self) -> DataFrame:
        """Per field rule: keys with a differing pair and the number of
        differing pairs, without forming row pairs.

        Differing pairs = Σ m·n over matched keys − equal pairs, where equal
        pairs are counted from each side's (key, field, value) counts: equal
        compared text for equality kinds and between non-numbers, numbers
        within the tolerance through a bucketed band join on distinct values,
        and allowed-set rules by testing distinct left and right values.
        """
        n = len(self.fields)
        spark = self.left.sparkSession
        matched = self._valid_keys().filter((F.col("left_rows") > 0) & (F.col("right_rows") > 0))
        totals = matched.agg(F.coalesce(F.sum(F.col("left_rows") * F.col("right_rows")), F.lit(0)).alias("_all"),
                             *[F.count_if(F.col(f"_d{i}")).alias(f"_k{i}") for i in range(n)])
        lv = self._value_counts("left").alias("l")
        rv = self._value_counts("right").alias("r")
        fam = {i: C.family(r.comparison) for i, r in enumerate(self.fields)}
        tol = {i: Decimal(r.comparison.tolerance) for i, r in enumerate(self.fields)}
        set_ids = [i for i in range(n) if fam[i] == C.SET]
        num_ids = [i for i in range(n) if fam[i] == C.NUMERIC]
        keys_eq = [F.col(f"l.{k}") == F.col(f"r.{k}") for k in self.key_cols]
        # Equal text: equality kinds, and numeric kinds where both are non-numbers.
        text_ok = ~F.col("l.i").isin(*set_ids) if set_ids else F.lit(True)
        text_eq = lv.join(rv, _and(keys_eq + [F.col("l.i") == F.col("r.i"), F.col("l.c") == F.col("r.c")]), "inner").filter(
            text_ok & F.col("l.n").isNull() & F.col("r.n").isNull())
        parts = [text_eq.select(F.col("l.i").alias("i"), (F.col("l.cnt") * F.col("r.cnt")).alias("eq"))]
        if num_ids:
            width = F.create_map(*[x for i in num_ids for x in (F.lit(i), F.lit(tol[i]))])
            w = width[F.col("i")]
            ln = lv.filter(F.col("n").isNotNull() & F.col("i").isin(*num_ids))
            rn = rv.filter(F.col("n").isNotNull() & F.col("i").isin(*num_ids))
            lb = ln.select("*", F.when(w > 0, F.floor(F.col("n") / w).cast("string")).otherwise(F.col("n").cast("string")).alias("_bk")).alias("l")
            offsets = F.when(w > 0, F.array(F.lit(-1), F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
            rb = rn.select("*", F.explode(offsets).alias("_off")).select(
                "*", F.when(w > 0, (F.floor(F.col("n") / w) + F.col("_off")).cast("string")).otherwise(F.col("n").cast("string")).alias("_bk")
            ).alias("r")
            band = lb.join(rb, _and(keys_eq + [F.col("l.i") == F.col("r.i"), F.col("l._bk") == F.col("r._bk")]), "inner")
            band = band.filter(F.abs(F.col("l.n") - F.col("r.n")) <= width[F.col("l.i")])
            parts.append(band.select(F.col("l.i").alias("i"), (F.col("l.cnt") * F.col("r.cnt")).alias("eq")))
        for i in set_ids:
            comp = self.fields[i].comparison
            li, ri = lv.filter(F.col("i") == i).alias("l"), rv.filter(F.col("i") == i).alias("r")
            sj = li.join(ri, _and(keys_eq), "inner")
            same = ~C.pair_differs(comp, F.col("l.c"), F.col("r.c"), la=F.col("l.x"), rp=F.col("r.x"))
            parts.append(sj.filter(same).select(F.lit(i).alias("i"), (F.col("l.cnt") * F.col("r.cnt")).alias("eq")))
        eq = parts[0]
        for p in parts[1:]:
            eq = eq.unionByName(p)
        eq_by_field = eq.groupBy("i").agg(F.sum("eq").alias("eq"))
        fields = spark.createDataFrame([(i, r.left_field, int(r.position)) for i, r in enumerate(self.fields)],
                                       "i int, field string, position long")
        per_field = fields.join(eq_by_field, "i", "left")
        k_of = F.create_map(*[x for i in range(n) for x in (F.lit(i), F.col(f"_k{i}"))]) if n else F.create_map()
        # Both sides carry one constant join key: the one-row totals meet every
        # field row in an equi-join.
        out = per_field.withColumn("_one", F.lit(1)).join(F.broadcast(totals.withColumn("_one", F.lit(1))), "_one", "left")
        return out.select("field", "position", k_of[F.col("i")].cast("long").alias("keys"),
                          (F.col("_all") - F.coalesce(F.col("eq"), F.lit(0))).cast("long").alias("pairs"))

    def conflicting_copies(self, side: str) -> DataFrame:
        """Keys repeated within one side whose copies disagree in a field.

        Copies are compared on the rule's compared value (numbers by value, so
        '100' and '100.0' agree).  One row per (key, field) with the number of
        copies; min/max per key decide, so no copies are paired.
        """
        rows = (self.left_rows if side == "left" else self.right_rows).filter("_valid")
        aggs = [F.count(F.lit(1)).alias("copies")]
        for i, r in enumerate(self.fields):
            canon = F.col(f"_c{i}")
            if C.family(r.comparison) == C.NUMERIC:
                canon = F.coalesce(F.col(f"_n{i}").cast("string"), canon)
            aggs += [F.min(canon).alias(f"_lo{i}"), F.max(canon).alias(f"_hi{i}")]
        per_key = rows.groupBy(*self.key_cols).agg(*aggs).filter("copies > 1")
        items = [F.struct(F.lit(r.left_field).alias("field"), (F.col(f"_lo{i}") != F.col(f"_hi{i}")).alias("d"))
                 for i, r in enumerate(self.fields)]
        key = _display_key([F.col(k) for k in self.key_cols])
        if not items:
            return per_key.select(F.lit(side).alias("side"), key.alias("match_key"), F.lit("").alias("field"),
                                  F.col("copies").cast("long")).limit(0)
        out = per_key.select(key.alias("match_key"), "copies", F.inline(F.filter(F.array(*items), lambda x: x["d"])))
        return out.select(F.lit(side).alias("side"), "match_key", "field", F.col("copies").cast("long"))

    # ------------------------------------------------------------- messages
    def key_messages(self) -> DataFrame:
        """Every valid key with its counts, its ``_status`` and ``_m<i>``, the
        smallest report message over the differing pairs of field rule i ('' when none).

        The summary gives the messages of nearly all keys.  Only for those with
        more values are the ledgers read again.
        """
        self._share_summary()
        keys = self._valid_keys().withColumn("_status", self._status())
        firsts = [C.first_message(r.comparison, i) for i, r in enumerate(self.fields)]
        certain = reduce(Column.__and__, [~F.col(f"_d{i}") | sure for i, (_, sure) in enumerate(firsts)], F.lit(True))
        base = [*self.key_cols, "left_rows", "right_rows", "_status"]
        messages = [F.when(F.col(f"_d{i}"), text).otherwise(F.lit("")).alias(f"_m{i}") for i, (text, _) in enumerate(firsts)]
        open_keys = keys.filter(~certain)
        if open_keys.isEmpty():
            return keys.select(*base, *messages)
        searched = open_keys.select(*base).join(self._searched_messages(open_keys), self.key_cols, "left").fillna("", [f"_m{i}" for i in range(len(firsts))])
        return keys.filter(certain).select(*base, *messages).unionByName(searched)

    def _searched_messages(self, keys: DataFrame) -> DataFrame:
        """``_m<i>`` of the keys in ``keys``, rows of the per-key summary, from the ledgers' rows.

        The smallest message starts with the smallest left part among left
        values that differ from some right value; its right part is the
        smallest right value that differs from that left value.
        """
        right_side = [c for c in keys.columns if c.startswith("_r")]
        left = self.left_rows.filter("_valid")
        joined = self._rows_to_key_rows(left, keys.select(*self.key_cols, "left_rows", *right_side), "left_rows", [f"_id{j}" for j in range(len(self.left_ids))])
        heads = []
        for i, r in enumerate(self.fields):
            fam = C.family(r.comparison)
            fields = [F.concat(F.col(f"_c{i}"), F.lit(T.MESSAGE_RIGHT)).alias("u"), F.col(f"_c{i}").alias("c")]
            fields += [F.col(f"_n{i}").alias("n")] if fam == C.NUMERIC else [F.col(f"_a{i}").alias("a")] if fam == C.SET else []
            heads.append(F.min(F.when(C.has_partner(r.comparison, i, self._flags), F.struct(*fields))).alias(f"_h{i}"))
        heads = joined.groupBy(*self.key_cols).agg(*heads)
        heads = heads.join(keys.select(*self.key_cols, "right_rows"), self.key_cols)
        right = self.right_rows.filter("_valid")
        joined = self._rows_to_key_rows(right, heads, "right_rows", [f"_id{j}" for j in range(len(self.right_ids))])
        best = []
        for i, r in enumerate(self.fields):
            fam, h = C.family(r.comparison), F.col(f"_h{i}")
            differs = C.pair_differs(
                r.comparison, h["c"], F.col(f"_c{i}"),
                h["n"] if fam == C.NUMERIC else None, F.col(f"_n{i}") if fam == C.NUMERIC else None,
                h["a"] if fam == C.SET else None, F.col(f"_p{i}") if fam == C.SET else None)
            best.append(F.min(F.when(h.isNotNull() & differs, T.difference_message(h["c"], F.col(f"_c{i}")))).alias(f"_m{i}"))
        return joined.groupBy(*self.key_cols).agg(*best)

    def difference_messages(self, ids=("src_file", "src_row")) -> DataFrame:
        """Per left row and differing field of its key: the report message."""
        if not self.fields:
            return self.left_rows.select(*[F.col(f"_id{j}").alias(n) for j, n in enumerate(ids)], F.lit("").alias("field"), F.lit("").alias("message")).limit(0)
        messages = self.key_messages().filter(F.col("_status") == DIFFERENT).drop("right_rows", "_status")
        rows = self.left_rows.filter("_valid").select(*self.key_cols, *[F.col(f"_id{j}").alias(n) for j, n in enumerate(ids)])
        joined = self._rows_to_key_rows(rows, messages, "left_rows", list(ids))
        items = [F.struct(F.lit(r.left_field).alias("field"), F.col(f"_m{i}").alias("message")) for i, r in enumerate(self.fields)]
        return joined.select(*ids, F.inline(F.filter(F.array(*items), lambda x: x["message"] != "")))

    def annotate(self, side: str = "left", labels: dict[str, str] | None = None, status_column: str = "compare_result",
                 suffix: str = "_diff") -> DataFrame:
        """Every row of one ledger, unchanged and in order, then its status
        label and one detail column per field rule (in rule order).

        Each row meets its key's status and messages in one join; hot keys
        are salted as in the message search.
        """
        labels = labels or (LEFT_LABELS if side == "left" else RIGHT_LABELS)
        src = self.left if side == "left" else self.right
        ids = list(self.left_ids if side == "left" else self.right_ids)
        one_sided = ONLY_LEFT if side == "left" else ONLY_RIGHT
        parts = _key_parts(self.rules, side, self.key_ignore_case)
        valid = F.coalesce(reduce(Column.__and__, [p.isNotNull() & (p != "") for p in parts]), F.lit(False))
        keyed = src.select("*", *[p.alias(k) for p, k in zip(parts, self.key_cols)], valid.alias("_avalid"))
        rows = f"{side}_rows"
        per_key = self.key_messages().filter(F.col(rows) > 0).drop("left_rows" if side == "right" else "right_rows")
        matched = self._rows_to_key_rows(keyed.filter("_avalid"), per_key, rows, ids)
        messages = [f"_m{i}" for i in range(len(self.fields))]
        rest = keyed.filter(~F.col("_avalid")).select("*", F.lit(one_sided).alias("_status"), *[F.lit("").alias(m) for m in messages])
        label = F.create_map(*[F.lit(x) for pair in labels.items() for x in pair])[F.col("_status")]
        details = [F.col(m).alias(f"{r.left_field}{suffix}") for m, r in zip(messages, self.fields)]
        return matched.drop("_salt").unionByName(rest).select(*[F.col(f"`{c}`") for c in src.columns], label.alias(status_column), *details)


def _and(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out
