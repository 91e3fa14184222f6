"""Fixed-asset ledger jobs: a platform ledger (left) against an ERP ledger (right).

Every public function takes ``(spark, folder)``, where ``folder`` holds the
tables as ``<name>.parquet``: ``platform_assets``, ``erp_assets``,
``compare_rules``, ``category_codes``, ``voltage_codes`` and ``system_flags``.
Each returns a lazy DataFrame.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwise.functions import text as T
from ledgerwise.functions.derive import arithmetic_value, parse_derivation
from ledgerwise.operators import keys as K
from ledgerwise.operators import lookups as LK
from ledgerwise.operators import rules as R
from ledgerwise.operators.reconcile import DIFFERENT, EQUAL, ONLY_LEFT, ONLY_RIGHT, Lookups, Reconciliation
from ledgerwise.operators.trend import status_trend
from ledgerwise.session import written_table
from ledgerwise.sources.tables import read_table

LEFT = "platform_assets"
RIGHT = "erp_assets"
IDS = ("src_file", "src_row")
PAIR_COLUMNS = ["match_key", "left_file", "left_row", "right_file", "right_row"]

# The asset key: the platform code against ERP company code + asset number.
KEY_RULE = R.Rule(0, "orig_asset_code", "asset_no", R.TYPE_TEXT, None, True, "company_code+asset_no", R.Comparison(R.KEY))


def _left(spark, folder):
    return read_table(spark, folder, LEFT)


def _right(spark, folder):
    return read_table(spark, folder, RIGHT)


def left_key(df: DataFrame | None = None):
    """Key parts of a platform row: the asset code as stored."""
    return [F.col("orig_asset_code")]


def right_key(df: DataFrame | None = None):
    """Key parts of an ERP row: company code followed by asset number (NULL if either is NULL)."""
    return [F.concat(F.col("company_code"), F.col("asset_no"))]


def rules_from_sheet(spark: SparkSession, folder: str) -> R.RuleSet:
    """The cleaned rule sheet of ``folder`` with the asset preset applied."""
    return R.load_rules(read_table(spark, folder, "compare_rules"))


def lookups(spark: SparkSession, folder: str) -> Lookups:
    """The category map, voltage enum and allowed flag sets of ``folder``."""
    return Lookups(
        categories=LK.category_map(read_table(spark, folder, "category_codes")),
        enum=LK.enum_map(read_table(spark, folder, "voltage_codes")),
        allowed=LK.allowed_sets(read_table(spark, folder, "system_flags")),
    )


def reconciliation(spark: SparkSession, folder: str, rules: R.RuleSet | None = None) -> Reconciliation:
    """The rule-sheet reconciliation of the two asset ledgers."""
    return Reconciliation(_left(spark, folder), _right(spark, folder), rules or rules_from_sheet(spark, folder),
                          lookups(spark, folder), IDS, IDS)


def single_rule(left_field: str, right_field: str, comparison: R.Comparison, calc_rule: str | None = None) -> R.RuleSet:
    """The asset key plus one field rule."""
    field = R.Rule(1, left_field, right_field, None, None, False, calc_rule, comparison)
    return R.RuleSet((KEY_RULE, field))


def _field_pairs(spark, folder, left_field, right_field, comparison, calc_rule=None) -> DataFrame:
    rec = Reconciliation(_left(spark, folder), _right(spark, folder), single_rule(left_field, right_field, comparison, calc_rule),
                         lookups(spark, folder), IDS, IDS)
    return rec.field_differences().select(*PAIR_COLUMNS, "left_value", "right_value")


# ---------------------------------------------------------------- rule sheet
def rule_set(spark: SparkSession, folder: str) -> DataFrame:
    """The rule sheet as one clean rule per left field; fails without a key rule."""
    sheet = read_table(spark, folder, "compare_rules")
    R.load_rules(sheet)
    return R.rule_table(sheet)


def rule_comparisons(spark: SparkSession, folder: str) -> DataFrame:
    """Each rule with the comparison kind the asset preset assigns it."""
    return R.rule_comparisons(read_table(spark, folder, "compare_rules"))


def category_map(spark: SparkSession, folder: str) -> DataFrame:
    """One code per category full name: the first row's stripped code, blank codes ignored."""
    return LK.category_map(read_table(spark, folder, "category_codes"))


def voltage_enum(spark: SparkSession, folder: str) -> DataFrame:
    """Voltage name → code, both stripped; the last duplicate name wins."""
    return LK.enum_map(read_table(spark, folder, "voltage_codes"))


def allowed_flag_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Per platform system code, the sorted distinct ERP flags it allows."""
    return LK.allowed_sets(read_table(spark, folder, "system_flags"))


# ---------------------------------------------------------- scalar columns
def normalized_blanks(spark: SparkSession, folder: str) -> DataFrame:
    """Platform keeper and cost with blanks as '' and other text stripped."""
    return _left(spark, folder).select(*IDS, T.normalize_blank("keeper").alias("keeper"), T.normalize_blank("end_cost").alias("cost"))


def normalized_yes_no(spark: SparkSession, folder: str) -> DataFrame:
    """The ERP strategic flag in its canonical yes/no spelling (是/否)."""
    return _right(spark, folder).select(*IDS, T.normalize_yes_no("strategic_flag").alias("flag"))


def method_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """ERP depreciation methods with 直线法 read as 年限平均法."""
    return _right(spark, folder).select(*IDS, T.apply_aliases("dep_method").alias("method"))


def path_leaves(spark: SparkSession, folder: str) -> DataFrame:
    """Leaf of each platform regulatory attribute path."""
    return _left(spark, folder).select(*IDS, T.last_segment("regulatory_attr").alias("leaf"))


def normalized_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Platform booking and start dates in one ``YYYY-MM-DD`` spelling where the text allows."""
    return _left(spark, folder).select(*IDS, T.normalize_date("booked_on").alias("booked"), T.normalize_date("start_use_date").alias("started"))


def formatted_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Platform cost and net value as two-decimal display text."""
    return _left(spark, folder).select(*IDS, T.format_fixed("end_cost", 2).alias("cost"), T.format_fixed("end_net_value", 2).alias("net"))


def depreciation_magnitudes(spark: SparkSession, folder: str) -> DataFrame:
    """ERP accumulated depreciation with the sign removed from numbers."""
    return _right(spark, folder).select(*IDS, T.absolute_text("accum_dep").alias("dep"))


def derived_service_life(spark: SparkSession, folder: str) -> DataFrame:
    """ERP service life in years: years + months / 12, four decimals, 0 when undefined."""
    d = parse_derivation("life_years+life_months/12", numeric=True)
    return _right(spark, folder).select(*IDS, arithmetic_value(d).alias("life"))


def asset_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Display key of every row of both ledgers."""
    rules = rules_from_sheet(spark, folder)
    rec = Reconciliation(_left(spark, folder), _right(spark, folder), rules.only(), None, IDS, IDS)
    l = rec.left_rows.select(F.lit("left").alias("side"), F.col("_id0").alias("src_file"), F.col("_id1").alias("src_row"), F.col("_key").alias("match_key"))
    r = rec.right_rows.select(F.lit("right").alias("side"), F.col("_id0").alias("src_file"), F.col("_id1").alias("src_row"), F.col("_key").alias("match_key"))
    return l.unionByName(r)


def aligned_erp_fields(spark: SparkSession, folder: str) -> DataFrame:
    """ERP rows under the platform's field names, derivations applied."""
    from ledgerwise.operators.prepare import align_fields

    return align_fields(_right(spark, folder), rules_from_sheet(spark, folder), keep=IDS)


def category_code_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each platform row with the code of its category name (else the name) and whether it was mapped."""
    return LK.category_code_lookup(_left(spark, folder), category_map(spark, folder))


def ledger_column_check(spark: SparkSession, folder: str) -> DataFrame:
    """(table, column) pairs that rules or the statement need but lack."""
    from ledgerwise.plans.statements import JOURNAL_REQUIRED, VOUCHER_REQUIRED
    from ledgerwise.operators.reconcile import required_columns

    rules = rules_from_sheet(spark, folder)
    need_l, need_r = required_columns(rules)
    tables = {
        LEFT: (need_l, _left(spark, folder).columns),
        RIGHT: (need_r, _right(spark, folder).columns),
        "voucher_refs": (VOUCHER_REQUIRED, read_table(spark, folder, "voucher_refs").columns),
        "journal_lines": (JOURNAL_REQUIRED, read_table(spark, folder, "journal_lines").columns),
    }
    rows = [(t, c) for t, (need, have) in tables.items() for c in need if c not in set(have)]
    return spark.createDataFrame(rows, "table_name string, column_name string")


def positional_rename(spark: SparkSession, folder: str) -> DataFrame:
    """Renames that would give ERP columns the rules' right-field names by position."""
    from ledgerwise.operators.prepare import rename_plan

    rules = rules_from_sheet(spark, folder)
    return rename_plan(spark, rules, _right(spark, folder).columns)


# ----------------------------------------------------------- key operations
def matched_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Every (platform row, ERP row) pair sharing a non-empty asset key."""
    rec = Reconciliation(_left(spark, folder), _right(spark, folder), R.RuleSet((KEY_RULE,)), None, IDS, IDS)
    return rec.matched_pairs()


def missing_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Whole platform rows whose key has no ERP row (or is NULL/empty)."""
    left, right = _left(spark, folder), _right(spark, folder)
    return K.rows_without_partner(left, left_key(), right, right_key())


def extra_assets(spark: SparkSession, folder: str) -> DataFrame:
    """Whole ERP rows whose key has no platform row (or is NULL/empty)."""
    left, right = _left(spark, folder), _right(spark, folder)
    return K.rows_without_partner(right, right_key(), left, left_key())


def common_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct asset keys present in both ledgers."""
    return K.common_keys(_left(spark, folder), left_key(), _right(spark, folder), right_key())


def one_sided_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct asset keys present in only one ledger, with the side."""
    return K.one_sided_keys(_left(spark, folder), left_key(), _right(spark, folder), right_key())


def duplicate_asset_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Asset keys occurring more than once within a ledger, with their row counts."""
    l = K.duplicate_keys(_left(spark, folder), left_key(), "left")
    r = K.duplicate_keys(_right(spark, folder), right_key(), "right")
    return l.unionByName(r).select("side", "match_key", F.col("rows").cast("long"))


# --------------------------------------------------------- single-field checks
def cost_differences(spark, folder):
    """Matched pairs whose cost differs by more than 0.01."""
    return _field_pairs(spark, folder, "end_cost", "acquisition_value", R.Comparison(R.TOLERANCE, Decimal("0.01")))


def depreciation_differences(spark, folder):
    """Matched pairs whose accumulated depreciation differs in magnitude by more than 0.01."""
    return _field_pairs(spark, folder, "end_accum_dep", "accum_dep", R.Comparison(R.MAGNITUDE, Decimal("0.01")))


def net_value_differences(spark, folder):
    """Matched pairs whose net value differs by more than 0.01."""
    return _field_pairs(spark, folder, "end_net_value", "net_value", R.Comparison(R.TOLERANCE, Decimal("0.01")))


def net_value_digit_differences(spark, folder):
    """Matched pairs whose net values rounded to two decimals differ by more than 0.01."""
    return _field_pairs(spark, folder, "end_net_value", "net_value", R.Comparison(R.DIGITS, Decimal("0.01"), digits=2))


def service_life_differences(spark, folder):
    """Matched pairs whose expected life differs from ERP years + months / 12."""
    return _field_pairs(spark, folder, "expected_life", "life_years", R.Comparison(R.TOLERANCE, Decimal(0)),
                        calc_rule="life_years+life_months/12")


def booked_date_differences(spark, folder):
    """Matched pairs whose booking dates fall on different days after normalising formats."""
    return _field_pairs(spark, folder, "booked_on", "capitalized_on", R.Comparison(R.DATE))


def start_date_differences(spark, folder):
    """Matched pairs whose start-of-use dates fall on different days after normalising formats."""
    return _field_pairs(spark, folder, "start_use_date", "start_use_date", R.Comparison(R.DATE))


def keeper_differences(spark, folder):
    """Matched pairs whose keeper differs after stripping white space (case counts)."""
    return _field_pairs(spark, folder, "keeper", "keeper", R.Comparison(R.YES_NO))


def keeper_differences_ignore_case(spark, folder):
    """Matched pairs whose keeper differs after stripping white space, ignoring case."""
    return _field_pairs(spark, folder, "keeper", "keeper", R.Comparison(R.TEXT, ignore_case=True))


def strategic_flag_differences(spark, folder):
    """Matched pairs whose strategic-industry flag differs, yes/no spellings read alike."""
    return _field_pairs(spark, folder, "is_strategic", "strategic_flag", R.Comparison(R.YES_NO))


def method_differences(spark, folder):
    """Matched pairs whose depreciation method differs, the ERP 直线法 read as 年限平均法."""
    return _field_pairs(spark, folder, "dep_method", "dep_method", R.Comparison(R.ALIAS))


def regulatory_leaf_differences(spark, folder):
    """Matched pairs whose regulatory attribute paths end in different leaves."""
    return _field_pairs(spark, folder, "regulatory_attr", "regulatory_attr", R.Comparison(R.PATH_LEAF))


def category_differences(spark, folder):
    """Matched pairs whose mapped category code and ERP category differ in the first two characters."""
    return _field_pairs(spark, folder, "asset_category", "category_code", R.Comparison(R.CATEGORY_PREFIX))


def voltage_code_differences(spark, folder):
    """Opt-in check: matched pairs whose voltage name, translated by the enum, differs from the ERP code."""
    return _field_pairs(spark, folder, "station_voltage", "voltage_level", R.Comparison(R.ENUM))


def flag_set_differences(spark, folder):
    """Opt-in check: matched pairs whose ERP flags are not all allowed for the platform system code."""
    return _field_pairs(spark, folder, "system_code", "pm_abc_flags", R.Comparison(R.ALLOWED_SET))


def wbs_raw_differences(spark, folder):
    """Matched pairs whose WBS codes differ as raw text (the rule's type is unknown)."""
    return _field_pairs(spark, folder, "wbs_code", "wbs_element", R.Comparison(R.RAW))


def project_prefix_differences(spark, folder):
    """Matched pairs whose project code differs from the first twelve characters of the WBS element."""
    return _field_pairs(spark, folder, "project_code", "wbs_element", R.Comparison(R.YES_NO), calc_rule="wbs_element[:12]")


# ------------------------------------------------------------ reconciliation
def _status_table(spark: SparkSession, rec: Reconciliation) -> DataFrame:
    """Write the per-key result to the shared work folder and read it back,
    so later outputs reuse it instead of recomputing its lineage."""
    return written_table(rec.key_status(), "asset-reconciliation")


def asset_ledger_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Per-key status of the rule-sheet reconciliation, written as a table."""
    return _status_table(spark, reconciliation(spark, folder))


def reconciliation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The one-row summary: totals, missing, extra, common, different, equal keys and the ratio."""
    rec = reconciliation(spark, folder)
    return rec.summary()


def field_differences(spark: SparkSession, folder: str) -> DataFrame:
    """One row per matched pair and differing field, with raw and compared values."""
    return reconciliation(spark, folder).field_differences()


def difference_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Per platform row and differing field of its key, the report message."""
    return reconciliation(spark, folder).difference_messages()


def annotated_platform_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every platform row with its status label and one difference message per field rule."""
    return reconciliation(spark, folder).annotate("left")


def annotated_erp_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every ERP row with its status label and one difference message per field rule."""
    return reconciliation(spark, folder).annotate("right")


def rows_by_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Platform rows whose key is among the keys with status different."""
    rec = reconciliation(spark, folder)
    diff = rec.key_status().filter(F.col("status") == DIFFERENT).select("match_key")
    return K.rows_with_keys(_left(spark, folder), left_key(), diff, ["match_key"])


def conflicting_asset_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Asset keys repeated within one ledger whose copies disagree in a
    compared field of the rule sheet (re-exports that changed), per side."""
    rec = reconciliation(spark, folder)
    return rec.conflicting_copies("left").unionByName(rec.conflicting_copies("right"))


def _statuses_valid(rec: Reconciliation) -> DataFrame:
    return rec.key_status(valid_only=True)


def key_lists(spark: SparkSession, folder: str, limit: int = 1000, sep: str = "||") -> DataFrame:
    """Common, missing and extra keys, the first ``limit`` of each joined
    into one text in key order, with the full count of each."""
    kinds = {EQUAL: "common", DIFFERENT: "common", ONLY_LEFT: "missing", ONLY_RIGHT: "extra"}
    kind = F.create_map(*[F.lit(x) for pair in kinds.items() for x in pair])[F.col("status")]
    listed, totals = _first_keys(_statuses_valid(reconciliation(spark, folder)).withColumn("status", kind), {k: limit for k in kinds.values()})
    joined = listed.groupBy("status").agg(F.array_join(F.sort_array(F.collect_list("match_key")), sep).alias("keys"))
    base = spark.createDataFrame([(k,) for k in dict.fromkeys(kinds.values())], "status string")
    return base.join(joined, "status", "left").join(totals, "status", "left").select(
        "status", F.coalesce("keys", F.lit("")).alias("keys"), F.coalesce("total", F.lit(0)).alias("total"))


def _first_keys(keys: DataFrame, limits: dict[str, int]) -> tuple[DataFrame, DataFrame]:
    """The first keys of each ``status`` by ``rank``, and the ``total`` of each.

    The rank limit applies within every task before keys are sent on, so the
    task that ranks a status gets ``limit`` keys from each other one at most.
    """
    keys = written_table(keys.select("status", "match_key"), "keys-by-status")
    ranked = keys.withColumn("rank", F.row_number().over(Window.partitionBy("status").orderBy("match_key"))).where(F.col("rank") <= max(limits.values()))
    limit = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair])[F.col("status")]
    return ranked.where(F.col("rank") <= limit), keys.groupBy("status").agg(F.count("*").alias("total"))


def reconciliation_preview(spark: SparkSession, folder: str, missing: int = 5, extra: int = 5, different: int = 10) -> DataFrame:
    """The first keys of each kind by key order and how many more there are."""
    limits = {ONLY_LEFT: missing, ONLY_RIGHT: extra, DIFFERENT: different}
    listed, totals = _first_keys(_statuses_valid(reconciliation(spark, folder)).where(F.col("status") != EQUAL), limits)
    limit = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair])[F.col("status")]
    return listed.join(totals, "status").select("status", "rank", "match_key", F.greatest(F.col("total") - limit, F.lit(0)).alias("remaining"))


def field_difference_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per field rule: keys with a differing pair and the number of such
    pairs, counted from per-value counts without forming row pairs."""
    return reconciliation(spark, folder).differing_pair_counts()


def reconciliation_by_company(spark: SparkSession, folder: str) -> DataFrame:
    """Status counts per company code (first four key characters)."""
    st = _statuses_valid(reconciliation(spark, folder))
    g = st.groupBy(F.substring("match_key", 1, 4).alias("company")).agg(
        *[F.count_if(F.col("status") == s).alias(s) for s in (ONLY_LEFT, ONLY_RIGHT, DIFFERENT, EQUAL)]
    )
    denom = F.col(DIFFERENT) + F.col(EQUAL)
    return g.select(
        "company", *[F.col(s).cast("long") for s in (ONLY_LEFT, ONLY_RIGHT, DIFFERENT, EQUAL)],
        F.when(denom > 0, F.col(DIFFERENT).cast("double") / denom.cast("double")).otherwise(F.lit(0.0)).alias("diff_ratio"),
    )


def category_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Per left category name and right category prefix: matched pairs.

    Pair counts are products of per-key counts, so no row pairs are formed.
    """
    left, right = _left(spark, folder), _right(spark, folder)
    lk, rk = left_key()[0], right_key()[0]
    lvalid = lk.isNotNull() & (lk != "")
    rvalid = rk.isNotNull() & (rk != "")
    lc = left.filter(lvalid).groupBy(lk.alias("_k"), T.normalize_blank("asset_category").alias("name")).agg(F.count(F.lit(1)).alias("_ln"))
    rc = right.filter(rvalid).groupBy(rk.alias("_k"), F.substring(T.normalize_blank("category_code"), 1, 2).alias("prefix")).agg(
        F.count(F.lit(1)).alias("_rn"))
    pairs = lc.join(rc, "_k").groupBy("name", "prefix").agg(F.sum(F.col("_ln") * F.col("_rn")).cast("long").alias("pairs"))
    cmap = category_map(spark, folder).select(F.col("name").alias("_mn"), F.col("code").alias("mapped_code"))
    return pairs.join(cmap, F.col("name") == F.col("_mn"), "left").select("name", "prefix", "pairs", "mapped_code")


def approx_distinct_assets_by_company(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct keys per side and company code."""
    def side(df, key, name):
        valid = key.isNotNull() & (key != "")
        return df.filter(valid).groupBy(F.lit(name).alias("side"), F.substring(key, 1, 4).alias("company")).agg(
            F.approx_count_distinct(key, rsd).cast("long").alias("approx_keys"))

    return side(_left(spark, folder), left_key()[0], "left").unionByName(side(_right(spark, folder), right_key()[0], "right"))


def approx_cost_gap_quantiles(spark: SparkSession, folder: str, qs=(0.5, 0.9, 0.99, 0.999)) -> DataFrame:
    """Quantiles of |platform cost − ERP cost| over matched asset pairs
    (both costs numbers, blank as 0; repeated rows count per pair).

    Pairs are never listed: each side is reduced to (key, cost, copies), the
    distinct costs of a key meet once with weight copies × copies, equal gaps
    are combined, and exact weighted quantiles are read from a
    range-partitioned cumulative sum (within any allowed rank error).
    """
    from ledgerwise.operators.ordering import weighted_quantiles

    left, right = _left(spark, folder), _right(spark, folder)
    lk, rk = left_key()[0], right_key()[0]
    lx, ry = T.to_number(F.col("end_cost")), T.to_number(F.col("acquisition_value"))
    lc = left.filter(lk.isNotNull() & (lk != "") & lx.isNotNull()).groupBy(lk.alias("_k"), lx.alias("_x")).agg(
        F.count(F.lit(1)).alias("_cl"))
    rc = right.filter(rk.isNotNull() & (rk != "") & ry.isNotNull()).groupBy(rk.alias("_k"), ry.alias("_y")).agg(
        F.count(F.lit(1)).alias("_cr"))
    gaps = lc.join(rc, "_k").select(F.abs(F.col("_x") - F.col("_y")).alias("gap"), (F.col("_cl") * F.col("_cr")).alias("w"))
    out = weighted_quantiles(gaps, "gap", "w", qs)
    return out.select(F.col("q").cast("double"), F.col("value").cast("decimal(28,2)").alias("value"))


class RepeatedKeyError(ValueError):
    """A ledger that must have unique keys repeats one."""


def keyed_asset_ledgers(spark: SparkSession, folder: str, fail_on_repeats: bool = False) -> DataFrame:
    """Both ledgers under a unique asset key: which rows are loaded, copies, in conflict or without a key.

    Each ledger is written as a table partitioned by outcome, so that
    ``outcome=loaded`` holds the ledger with unique keys and the other folders
    the rows set aside.  With ``fail_on_repeats`` a repeated key is an error.
    """
    sides = []
    for side, ledger, key in (("left", _left(spark, folder), left_key()), ("right", _right(spark, folder), right_key())):
        rows = written_table(K.key_outcomes(ledger, key, IDS), f"keyed-{side}", "outcome")
        if fail_on_repeats:
            repeated = [r.match_key for r in rows.filter(F.col("outcome").isin(K.COPY, K.CONFLICT)).select("match_key").limit(5).collect()]
            if repeated:
                raise RepeatedKeyError(f"{side} ledger repeats keys, among them {repeated}")
        sides.append(rows.select(F.lit(side).alias("side"), *IDS, "match_key", "outcome"))
    return sides[0].unionByName(sides[1])


def recoded_asset_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Assets found only in one ledger beside assets found only in the other
    with the same project element and cost, and how many fields agree."""
    def keyed(rows, key, project, cost):
        return rows.withColumn("_asset", key[0]).withColumn("_project", T.strip_ws(project)).withColumn(
            "_cost", T.parse_decimal(cost).cast("string"))

    left = keyed(missing_assets(spark, folder), left_key(), "wbs_code", "end_cost")
    right = keyed(extra_assets(spark, folder), right_key(), "wbs_element", "acquisition_value")
    same = tuple(R.Rule(0, c, c, None, None, True, None, R.Comparison(R.KEY)) for c in ("_project", "_cost"))
    rules = R.RuleSet((*same, *rules_from_sheet(spark, folder).fields))
    pairs = Reconciliation(left, right, rules, lookups(spark, folder), (*IDS, "_asset"), (*IDS, "_asset")).pairs()
    agreeing = sum(((~F.col(f"differs_{i}")).cast("int") for i in range(len(rules.fields))), F.lit(0))
    names = ("file", "row", "key")
    columns = {f"{side}_{n}": F.col(f"{side[0]}_id{j}") for side in ("left", "right") for j, n in enumerate(names)}
    order = ("left_file", "left_row", "right_file", "right_row", "left_key", "right_key")
    return pairs.select(*[columns[c].alias(c) for c in order], agreeing.cast("int").alias("agreeing_fields"))


def reconciliation_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per asset key, the status across successive exports of both ledgers."""
    exports = (read_table(spark, folder, t) for t in ("platform_exports", "erp_exports"))
    categories = Lookups(categories=LK.category_map(read_table(spark, folder, "category_codes")))
    return status_trend(*exports, rules_from_sheet(spark, folder), categories)


def category_code_suggestion(spark: SparkSession, folder: str, min_pairs: int = 1) -> DataFrame:
    """Suggested category-code prefix for platform category names that the
    category map lacks, learned from the ERP categories of matched assets.

    For each name: the most frequent right prefix among its matched pairs
    (ties to the smaller prefix), its pair count, all pairs of the name and the
    share of the winner.  Names already in the map are left out; their mapped
    codes serve to measure how often the learned prefix is right.
    """
    cw = category_crosswalk(spark, folder)
    learned = learned_prefixes(cw)
    return learned.filter(F.col("mapped_code").isNull() & (F.col("name") != "") & (F.col("pairs") >= min_pairs)).select(
        "name", "suggested_prefix", "pairs", "total_pairs", "confidence")


def learned_prefixes(crosswalk: DataFrame) -> DataFrame:
    """Best prefix per name from (name, prefix, pairs, mapped_code) counts."""
    cw = crosswalk.filter(F.col("prefix") != "")
    best = cw.groupBy("name").agg(F.sum("pairs").alias("total_pairs"), F.first("mapped_code", ignorenulls=True).alias("mapped_code"))
    # Highest pair count; among ties the smallest prefix.
    ranked = cw.groupBy("name").agg(F.min_by(F.col("prefix"), F.struct(-F.col("pairs"), F.col("prefix"))).alias("suggested_prefix"),
                                    F.max("pairs").alias("pairs"))
    out = ranked.join(best.select("name", "total_pairs", "mapped_code"), "name")
    return out.select("name", "suggested_prefix", F.col("pairs").cast("long"), F.col("total_pairs").cast("long"),
                      (F.col("pairs") / F.col("total_pairs")).cast("double").alias("confidence"), "mapped_code")
