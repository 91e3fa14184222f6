"""Reference SQL (DuckDB dialect) stating what the jobs return on the bundled
table layout, used by the test-suite to check the Spark jobs.

Each constant is one query over tables registered as views under their table
names.  The SQL is deliberately brute force – differences are found by
forming every matched row pair – so it checks the Spark jobs, which reach the
same answers through per-key aggregates.  Helper functions below only build
the repeated expressions of these constants.
"""

from __future__ import annotations

# Unicode white space (tab, no-break space, U+3000, ...) plus the ASCII
# separators, as a regular-expression class.
_WS = r"[\t\n\x0b\x0c\r\x1c-\x1f\x85\p{Z}]"
_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"


def blank(x: str) -> str:
    """SQL for the blank-normalised text of ``x``."""
    return f"coalesce(regexp_replace({x}, '^{_WS}+|{_WS}+$', '', 'g'), '')"


def num(x: str) -> str:
    """SQL for the decimal value of ``x``, blank as 0, NULL for other text."""
    b = blank(x)
    return f"(CASE WHEN {b} = '' THEN 0::DECIMAL(38,18) WHEN regexp_full_match({b}, '{_NUMBER}') THEN TRY_CAST({b} AS DECIMAL(38,18)) END)"


def dec(x: str) -> str:
    """SQL for the decimal value of ``x``, NULL for blank and other text."""
    b = blank(x)
    return f"(CASE WHEN regexp_full_match({b}, '{_NUMBER}') THEN TRY_CAST({b} AS DECIMAL(38,18)) END)"


def yes_no(x: str) -> str:
    """SQL for the canonical yes/no spelling of ``x``."""
    b = blank(x)
    return f"(CASE WHEN {b} IN ('是', 'Y', 'y') THEN '是' WHEN {b} IN ('否', 'N', 'n') THEN '否' ELSE {b} END)"


def alias(x: str) -> str:
    """SQL for the right-side depreciation method with its synonym replaced."""
    b = blank(x)
    return f"(CASE WHEN {b} = '直线法' THEN '年限平均法' ELSE {b} END)"


def leaf(x: str) -> str:
    """SQL for the leaf of the path ``x``."""
    b = blank(x)
    return (f"(CASE WHEN contains({b}, '\\') THEN {blank(f'string_split({b}, chr(92))[-1]')} "
            f"WHEN contains({b}, '-') THEN {blank(f'string_split({b}, chr(45))[-1]')} ELSE {b} END)")


def _pad(p: str) -> str:
    t = f"ltrim({p}, '0')"
    return f"(CASE length({t}) WHEN 0 THEN '00' WHEN 1 THEN '0' || {t} ELSE {t} END)"


def norm_date(x: str) -> str:
    """SQL for the normalised date text of ``x``."""
    nt = f"regexp_replace({blank(x)}, '{_WS}+[0-9]{{1,2}}:[0-9]{{2}}:[0-9]{{2}}$', '')"
    digits = f"regexp_replace({nt}, '[^\\p{{Nd}}]', '', 'g')"
    parts = f"string_split({nt}, '-')"
    return (
        f"(CASE WHEN length({digits}) = 8 THEN substr({digits}, 1, 4) || '-' || substr({digits}, 5, 2) || '-' || substr({digits}, 7, 2) "
        f"WHEN len({parts}) = 3 AND regexp_full_match({parts}[2], '[0-9]+') AND regexp_full_match({parts}[3], '[0-9]+') "
        f"THEN {parts}[1] || '-' || {_pad(parts + '[2]')} || '-' || {_pad(parts + '[3]')} ELSE {nt} END)"
    )


def life(y: str, m: str) -> str:
    """SQL for years + months / 12 rounded to four decimals, 0 when undefined."""
    return (f"(CASE WHEN {dec(y)} IS NULL OR {dec(m)} IS NULL THEN 0::DECIMAL(20,4) "
            f"ELSE round(({dec(y)} + {dec(m)} / 12)::DECIMAL(38,10), 4)::DECIMAL(20,4) END)")


def numeric_differs(a: str, b: str, tol: str, magnitude: bool = False, digits: int | None = None) -> str:
    """SQL deciding whether two numeric cells differ under a tolerance."""
    na, nb = num(a), num(b)
    if magnitude:
        na, nb = f"abs({na})", f"abs({nb})"
    if digits is not None:
        na, nb = f"round({na}, {digits})", f"round({nb}, {digits})"
    return f"(CASE WHEN {num(a)} IS NOT NULL AND {num(b)} IS NOT NULL THEN abs({na} - {nb}) > {tol} ELSE {blank(a)} <> {blank(b)} END)"


CATEGORY_MAP = (
    f"SELECT category_full_name AS name, arg_min({blank('category_map_code')}, row_no) AS code FROM category_codes "
    f"WHERE category_full_name IS NOT NULL AND {blank('category_map_code')} <> '' GROUP BY category_full_name"
)
VOLTAGE_ENUM = (
    f"SELECT {blank('voltage_name')} AS name, arg_max({blank('voltage_code')}, row_no) AS code FROM voltage_codes "
    "WHERE voltage_name IS NOT NULL AND voltage_code IS NOT NULL GROUP BY 1"
)
ALLOWED_FLAG_SETS = (
    "SELECT code, list_sort(list(DISTINCT flag)) AS allowed FROM ("
    "SELECT platform_system_code AS code, unnest(string_split(allowed_abc_flags, '|')) AS flag FROM system_flags "
    "WHERE platform_system_code IS NOT NULL AND allowed_abc_flags IS NOT NULL) GROUP BY code"
)

# The asset ledger rules of the bundled rule sheet: left field, right
# expression, compared left value, compared right value, differs predicate.


def _category_code(a: str) -> str:
    return f"coalesce((SELECT code FROM cmap WHERE cmap.name = {blank(a)}), {blank(a)})"


FIELD_RULES = [
    ("end_cost", "r.acquisition_value", blank("l.end_cost"), blank("r.acquisition_value"),
     numeric_differs("l.end_cost", "r.acquisition_value", "0.01")),
    ("end_accum_dep", "r.accum_dep", blank("l.end_accum_dep"), blank("r.accum_dep"),
     numeric_differs("l.end_accum_dep", "r.accum_dep", "0.01", magnitude=True)),
    ("end_net_value", "r.net_value", blank("l.end_net_value"), blank("r.net_value"),
     numeric_differs("l.end_net_value", "r.net_value", "0.01")),
    ("expected_life", f"CAST({life('r.life_years', 'r.life_months')} AS VARCHAR)", blank("l.expected_life"),
     f"CAST({life('r.life_years', 'r.life_months')} AS VARCHAR)",
     numeric_differs("l.expected_life", f"CAST({life('r.life_years', 'r.life_months')} AS VARCHAR)", "0")),
    ("keeper", "r.keeper", yes_no("l.keeper"), yes_no("r.keeper"), f"{yes_no('l.keeper')} <> {yes_no('r.keeper')}"),
    ("booked_on", "r.capitalized_on", norm_date("l.booked_on"), norm_date("r.capitalized_on"),
     f"{norm_date('l.booked_on')} <> {norm_date('r.capitalized_on')}"),
    ("start_use_date", "r.start_use_date", norm_date("l.start_use_date"), norm_date("r.start_use_date"),
     f"{norm_date('l.start_use_date')} <> {norm_date('r.start_use_date')}"),
    ("is_strategic", "r.strategic_flag", yes_no("l.is_strategic"), yes_no("r.strategic_flag"),
     f"{yes_no('l.is_strategic')} <> {yes_no('r.strategic_flag')}"),
    ("dep_method", "r.dep_method", blank("l.dep_method"), alias("r.dep_method"), f"{blank('l.dep_method')} <> {alias('r.dep_method')}"),
    ("regulatory_attr", "r.regulatory_attr", leaf("l.regulatory_attr"), leaf("r.regulatory_attr"),
     f"{leaf('l.regulatory_attr')} <> {leaf('r.regulatory_attr')}"),
    ("asset_category", "r.category_code", f"substr({_category_code('l.asset_category')}, 1, 2)", f"substr({blank('r.category_code')}, 1, 2)",
     f"substr({_category_code('l.asset_category')}, 1, 2) <> substr({blank('r.category_code')}, 1, 2)"),
    ("wbs_code", "r.wbs_element", "coalesce(l.wbs_code, '')", "coalesce(r.wbs_element, '')",
     "coalesce(l.wbs_code, '') <> coalesce(r.wbs_element, '')"),
    ("project_code", "substr(r.wbs_element, 1, 12)", yes_no("l.project_code"), yes_no("substr(r.wbs_element, 1, 12)"),
     f"{yes_no('l.project_code')} <> {yes_no('substr(r.wbs_element, 1, 12)')}"),
]

_KEYED = (
    f"cmap AS ({CATEGORY_MAP}), "
    "lk AS (SELECT *, orig_asset_code AS k FROM platform_assets), "
    "rk AS (SELECT *, company_code || asset_no AS k FROM erp_assets)"
)
_PAIRS_FROM = "FROM lk l JOIN rk r ON l.k = r.k AND l.k <> ''"


def _single_field(left: str, right: str, differs: str, right_value: str | None = None) -> str:
    rv = right_value or f"r.{right}"
    return (
        f"WITH {_KEYED} SELECT l.k AS match_key, l.src_file AS left_file, l.src_row AS left_row, "
        f"r.src_file AS right_file, r.src_row AS right_row, l.{left} AS left_value, {rv} AS right_value "
        f"{_PAIRS_FROM} WHERE {differs}"
    )


COST_DIFFERENCES = _single_field("end_cost", "acquisition_value", numeric_differs("l.end_cost", "r.acquisition_value", "0.01"))
DEPRECIATION_DIFFERENCES = _single_field("end_accum_dep", "accum_dep",
                                         numeric_differs("l.end_accum_dep", "r.accum_dep", "0.01", magnitude=True))
NET_VALUE_DIFFERENCES = _single_field("end_net_value", "net_value", numeric_differs("l.end_net_value", "r.net_value", "0.01"))
NET_VALUE_DIGIT_DIFFERENCES = _single_field("end_net_value", "net_value",
                                            numeric_differs("l.end_net_value", "r.net_value", "0.01", digits=2))
SERVICE_LIFE_DIFFERENCES = _single_field(
    "expected_life", "life_years", FIELD_RULES[3][4], right_value=FIELD_RULES[3][1])
BOOKED_DATE_DIFFERENCES = _single_field("booked_on", "capitalized_on", FIELD_RULES[5][4])
START_DATE_DIFFERENCES = _single_field("start_use_date", "start_use_date", FIELD_RULES[6][4])
KEEPER_DIFFERENCES = _single_field("keeper", "keeper", FIELD_RULES[4][4])
KEEPER_DIFFERENCES_IGNORE_CASE = _single_field("keeper", "keeper", f"lower({blank('l.keeper')}) <> lower({blank('r.keeper')})")
STRATEGIC_FLAG_DIFFERENCES = _single_field("is_strategic", "strategic_flag", FIELD_RULES[7][4])
METHOD_DIFFERENCES = _single_field("dep_method", "dep_method", FIELD_RULES[8][4])
REGULATORY_LEAF_DIFFERENCES = _single_field("regulatory_attr", "regulatory_attr", FIELD_RULES[9][4])
CATEGORY_DIFFERENCES = _single_field("asset_category", "category_code", FIELD_RULES[10][4])
WBS_RAW_DIFFERENCES = _single_field("wbs_code", "wbs_element", FIELD_RULES[11][4])
PROJECT_PREFIX_DIFFERENCES = _single_field("project_code", "wbs_element", FIELD_RULES[12][4], right_value=FIELD_RULES[12][1])
VOLTAGE_CODE_DIFFERENCES = (
    f"WITH vmap AS ({VOLTAGE_ENUM}), {_KEYED} SELECT l.k AS match_key, l.src_file AS left_file, l.src_row AS left_row, "
    "r.src_file AS right_file, r.src_row AS right_row, l.station_voltage AS left_value, r.voltage_level AS right_value "
    f"{_PAIRS_FROM} WHERE coalesce((SELECT code FROM vmap WHERE vmap.name = {blank('l.station_voltage')}), {blank('l.station_voltage')}) "
    f"<> {blank('r.voltage_level')}"
)
FLAG_SET_DIFFERENCES = (
    f"WITH fs AS ({ALLOWED_FLAG_SETS}), {_KEYED}, p AS (SELECT l.k AS match_key, l.src_file AS left_file, l.src_row AS left_row, "
    "r.src_file AS right_file, r.src_row AS right_row, l.system_code AS left_value, r.pm_abc_flags AS right_value, "
    f"{blank('l.system_code')} AS a, {blank('r.pm_abc_flags')} AS b {_PAIRS_FROM}) "
    "SELECT match_key, left_file, left_row, right_file, right_row, left_value, right_value FROM p LEFT JOIN fs ON fs.code = p.a "
    "WHERE CASE WHEN fs.allowed IS NOT NULL THEN len(list_filter(string_split(p.b, '|'), lambda x: NOT list_contains(fs.allowed, x))) > 0 "
    "ELSE p.a <> p.b END"
)

MATCHED_PAIRS = (
    f"WITH {_KEYED} SELECT l.k AS match_key, l.src_file AS left_file, l.src_row AS left_row, "
    f"r.src_file AS right_file, r.src_row AS right_row {_PAIRS_FROM}"
)

FIELD_DIFFERENCES = f"WITH {_KEYED}, p AS (SELECT l.k AS match_key, l.src_file AS left_file, l.src_row AS left_row, " \
    "r.src_file AS right_file, r.src_row AS right_row, [" + ", ".join(
        f"{{'field': '{f}', 'left_value': l.{f}, 'right_value': {rv}, 'left_compared': {lc}, 'right_compared': {rc}, 'd': {d}}}"
        for f, rv, lc, rc, d in FIELD_RULES) + f"] AS items {_PAIRS_FROM}) " \
    "SELECT match_key, left_file, left_row, right_file, right_row, it.field, it.left_value, it.right_value, " \
    "it.left_compared, it.right_compared FROM (SELECT *, unnest(items) AS it FROM p) WHERE it.d"

ASSET_LEDGER_RECONCILIATION = (
    f"WITH fd AS ({FIELD_DIFFERENCES}), "
    "lk AS (SELECT orig_asset_code AS k FROM platform_assets), rk AS (SELECT company_code || asset_no AS k FROM erp_assets), "
    "lc AS (SELECT k, count(*) AS n FROM lk WHERE k <> '' GROUP BY k), rc AS (SELECT k, count(*) AS n FROM rk WHERE k <> '' GROUP BY k), "
    "dk AS (SELECT match_key AS k, count(DISTINCT field) AS nd FROM fd GROUP BY 1), "
    "keys AS (SELECT coalesce(lc.k, rc.k) AS k, coalesce(lc.n, 0) AS ln, coalesce(rc.n, 0) AS rn FROM lc FULL JOIN rc ON lc.k = rc.k) "
    "SELECT keys.k AS match_key, ln::BIGINT AS left_rows, rn::BIGINT AS right_rows, "
    "CASE WHEN ln = 0 THEN 'only_right' WHEN rn = 0 THEN 'only_left' WHEN coalesce(nd, 0) > 0 THEN 'different' ELSE 'equal' END AS status, "
    "coalesce(nd, 0)::INTEGER AS differing_fields FROM keys LEFT JOIN dk ON dk.k = keys.k "
    "UNION ALL SELECT k, 1, 0, 'only_left', 0 FROM lk WHERE k IS NULL OR k = '' "
    "UNION ALL SELECT k, 0, 1, 'only_right', 0 FROM rk WHERE k IS NULL OR k = ''"
)

RECONCILIATION_SUMMARY = (
    f"WITH st AS ({ASSET_LEDGER_RECONCILIATION}), c AS (SELECT count(*) FILTER (status = 'only_left') AS missing, "
    "count(*) FILTER (status = 'only_right') AS extra, count(*) FILTER (status IN ('different', 'equal')) AS common, "
    "count(*) FILTER (status = 'different') AS different FROM st) "
    "SELECT 'orig_asset_code' AS key_label, (SELECT count(*) FROM platform_assets)::BIGINT AS left_rows, "
    "(SELECT count(*) FROM erp_assets)::BIGINT AS right_rows, missing::BIGINT AS missing, extra::BIGINT AS extra, "
    "common::BIGINT AS common, different::BIGINT AS different, greatest(common - different, 0)::BIGINT AS equal, "
    "CASE WHEN common > 0 THEN different::DOUBLE / common ELSE 0.0 END AS diff_ratio FROM c"
)

DIFFERENCE_MESSAGES = (
    f"WITH fd AS ({FIELD_DIFFERENCES}), km AS (SELECT match_key, field, min('不一致：平台表=' || left_compared || ', ERP表=' || right_compared) "
    "AS message FROM fd GROUP BY 1, 2) SELECT p.src_file, p.src_row, km.field, km.message FROM platform_assets p "
    "JOIN km ON km.match_key = p.orig_asset_code"
)

MISSING_ASSETS = (
    "SELECT * FROM platform_assets p WHERE p.orig_asset_code IS NULL OR p.orig_asset_code = '' OR NOT EXISTS "
    "(SELECT 1 FROM erp_assets r WHERE r.company_code || r.asset_no = p.orig_asset_code)"
)
EXTRA_ASSETS = (
    "SELECT * FROM erp_assets r WHERE (r.company_code || r.asset_no) IS NULL OR (r.company_code || r.asset_no) = '' OR NOT EXISTS "
    "(SELECT 1 FROM platform_assets p WHERE r.company_code || r.asset_no = p.orig_asset_code)"
)
COMMON_KEYS = (
    "SELECT DISTINCT orig_asset_code AS match_key FROM platform_assets WHERE orig_asset_code <> '' "
    "INTERSECT SELECT DISTINCT company_code || asset_no FROM erp_assets"
)
ONE_SIDED_KEYS = (
    "WITH l AS (SELECT DISTINCT orig_asset_code AS k FROM platform_assets WHERE orig_asset_code <> ''), "
    "r AS (SELECT DISTINCT company_code || asset_no AS k FROM erp_assets WHERE company_code || asset_no <> '') "
    "SELECT 'left' AS side, k AS match_key FROM l WHERE k NOT IN (SELECT k FROM r) "
    "UNION ALL SELECT 'right', k FROM r WHERE k NOT IN (SELECT k FROM l)"
)
DUPLICATE_ASSET_KEYS = (
    "SELECT 'left' AS side, orig_asset_code AS match_key, count(*)::BIGINT AS rows FROM platform_assets "
    "WHERE orig_asset_code IS NOT NULL GROUP BY 2 HAVING count(*) > 1 "
    "UNION ALL SELECT 'right', company_code || asset_no, count(*)::BIGINT FROM erp_assets "
    "WHERE company_code || asset_no IS NOT NULL GROUP BY 2 HAVING count(*) > 1"
)

RULE_SET = (
    "SELECT position, left_field, r.right_field, lower(r.data_type) AS data_type, r.tail_diff, "
    "coalesce(r.is_key = '是', false) AS is_key, r.calc_rule FROM (SELECT min(row_no)::BIGINT AS position, left_field, "
    "arg_max({'right_field': right_field, 'data_type': data_type, 'tail_diff': tail_diff, 'is_key': is_key, "
    "'calc_rule': calc_rule}, row_no) AS r FROM compare_rules WHERE left_field IS NOT NULL AND right_field IS NOT NULL "
    "GROUP BY left_field)"
)

NORMALIZED_BLANKS = f"SELECT src_file, src_row, {blank('keeper')} AS keeper, {blank('end_cost')} AS cost FROM platform_assets"
NORMALIZED_YES_NO = f"SELECT src_file, src_row, {yes_no('strategic_flag')} AS flag FROM erp_assets"
METHOD_ALIASES = f"SELECT src_file, src_row, {alias('dep_method')} AS method FROM erp_assets"
PATH_LEAVES = f"SELECT src_file, src_row, {leaf('regulatory_attr')} AS leaf FROM platform_assets"
NORMALIZED_DATES = (
    f"SELECT src_file, src_row, {norm_date('booked_on')} AS booked, {norm_date('start_use_date')} AS started FROM platform_assets"
)
DERIVED_SERVICE_LIFE = f"SELECT src_file, src_row, {life('life_years', 'life_months')} AS life FROM erp_assets"
CATEGORY_CODE_LOOKUP = (
    f"WITH cmap AS ({CATEGORY_MAP}) SELECT p.src_file, p.src_row, p.asset_category AS category_name, "
    f"CASE WHEN {blank('p.asset_category')} = '' THEN '' ELSE coalesce(cmap.code, {blank('p.asset_category')}) END AS category_code, "
    f"cmap.code IS NOT NULL AND {blank('p.asset_category')} <> '' AS mapped "
    f"FROM platform_assets p LEFT JOIN cmap ON cmap.name = {blank('p.asset_category')}"
)

# ---------------------------------------------------------------- statements
_KEPT = (
    "kept AS (SELECT * FROM journal_lines j WHERE j.voucher_no IN "
    "(SELECT voucher_no FROM voucher_refs WHERE voucher_no IS NOT NULL))"
)
STATEMENT_DETAIL_LINES = f"WITH {_KEPT} SELECT * FROM kept"
PAIR_TOTALS = (
    f"WITH {_KEPT} SELECT unit, counterparty AS org, coalesce(sum(debit), 0)::DECIMAL(28,2) AS debit, "
    "coalesce(sum(credit), 0)::DECIMAL(28,2) AS credit, count(*)::BIGINT AS lines FROM kept "
    "WHERE unit IS NOT NULL AND counterparty IS NOT NULL GROUP BY 1, 2"
)
COUNTERPARTY_STATEMENT = (
    f"WITH t AS ({PAIR_TOTALS}) SELECT t.unit, t.org, t.debit, t.credit, "
    "CASE WHEN m.unit IS NOT NULL THEN t.org END AS mirror_unit, CASE WHEN m.unit IS NOT NULL THEN t.unit END AS mirror_org, "
    "coalesce(m.debit, 0)::DECIMAL(28,2) AS mirror_debit, coalesce(m.credit, 0)::DECIMAL(28,2) AS mirror_credit "
    "FROM t LEFT JOIN t m ON m.unit = t.org AND m.org = t.unit"
)
ORDERED_STATEMENT = (
    f"SELECT row_number() OVER (ORDER BY unit, org)::BIGINT AS rank, * FROM ({COUNTERPARTY_STATEMENT})"
)
INTERCOMPANY_MISMATCHES = (
    f"SELECT unit, org, (debit - mirror_credit)::DECIMAL(29,2) AS debit_gap, (credit - mirror_debit)::DECIMAL(29,2) AS credit_gap, "
    f"mirror_unit IS NOT NULL AS has_mirror FROM ({COUNTERPARTY_STATEMENT}) "
    "WHERE unit <> org AND (debit <> mirror_credit OR credit <> mirror_debit)"
)
MONTHLY_COUNTERPARTY_STATEMENT = (
    f"WITH {_KEPT}, t AS (SELECT date_trunc('month', posting_date)::DATE AS month, unit, counterparty AS org, "
    "coalesce(sum(debit), 0)::DECIMAL(28,2) AS debit, coalesce(sum(credit), 0)::DECIMAL(28,2) AS credit FROM kept "
    "WHERE unit IS NOT NULL AND counterparty IS NOT NULL GROUP BY 1, 2, 3) "
    "SELECT t.month, t.unit, t.org, t.debit, t.credit, coalesce(m.debit, 0)::DECIMAL(28,2) AS mirror_debit, "
    "coalesce(m.credit, 0)::DECIMAL(28,2) AS mirror_credit FROM t LEFT JOIN t m "
    "ON m.month = t.month AND m.unit = t.org AND m.org = t.unit"
)
VOUCHER_COVERAGE = (
    "WITH jv AS (SELECT voucher_no AS v, count(*) AS lines, sum(debit) AS debit, sum(credit) AS credit FROM journal_lines "
    "WHERE voucher_no IS NOT NULL GROUP BY 1), lv AS (SELECT DISTINCT voucher_no AS v FROM voucher_refs WHERE voucher_no IS NOT NULL), "
    "b AS (SELECT CASE WHEN lv.v IS NOT NULL AND jv.v IS NOT NULL THEN 'found' WHEN lv.v IS NOT NULL THEN 'list_only' "
    "ELSE 'journal_only' END AS status, jv.lines, jv.debit, jv.credit FROM jv FULL JOIN lv ON jv.v = lv.v), "
    "s AS (SELECT * FROM (VALUES ('found'), ('list_only'), ('journal_only')) t(status)) "
    "SELECT s.status, count(b.status)::BIGINT AS vouchers, coalesce(sum(b.lines), 0)::BIGINT AS lines, "
    "coalesce(sum(b.debit), 0)::DECIMAL(28,2) AS debit, coalesce(sum(b.credit), 0)::DECIMAL(28,2) AS credit "
    "FROM s LEFT JOIN b ON b.status = s.status GROUP BY s.status"
)
LATE_JOURNAL_LINES = (
    "SELECT line_id, voucher_no, unit, posting_date, loaded_at, "
    "floor((epoch_us(loaded_at) - epoch_us(posting_date::TIMESTAMP)) / 3600000000)::BIGINT AS delay_hours FROM journal_lines "
    "WHERE epoch_us(loaded_at) > epoch_us(posting_date::TIMESTAMP) + 7 * 86400000000"
)
DUPLICATE_JOURNAL_LINES = (
    "SELECT voucher_no, line_item, count(*)::BIGINT AS rows, count(DISTINCT j)::BIGINT AS distinct_rows FROM journal_lines j "
    "GROUP BY 1, 2 HAVING count(*) > 1"
)


_MSG = "'不一致：平台表=' || left_compared || ', ERP表=' || right_compared"
_FIELDS = [f for f, *_ in FIELD_RULES]


def _annotated(table: str, key: str, one_sided: str, label: str) -> str:
    details = ", ".join(
        f"coalesce((SELECT m FROM km WHERE km.match_key = {key} AND km.field = '{f}'), '') AS {f}_diff" for f in _FIELDS)
    return (
        f"WITH st AS ({ASSET_LEDGER_RECONCILIATION}), fd AS ({FIELD_DIFFERENCES}), "
        f"km AS (SELECT match_key, field, min({_MSG}) AS m FROM fd GROUP BY 1, 2), "
        "sk AS (SELECT match_key, status FROM st WHERE match_key <> '') "
        f"SELECT t.*, CASE WHEN {key} IS NULL OR {key} = '' OR sk.status = '{one_sided}' THEN '{label}' "
        "WHEN sk.status = 'different' THEN '不一致' ELSE '一致' END AS compare_result, "
        f"{details} FROM {table} t LEFT JOIN sk ON sk.match_key = {key}"
    )


ANNOTATED_PLATFORM_REPORT = _annotated("platform_assets", "t.orig_asset_code", "only_left", "此数据不存在于SAP")
ANNOTATED_ERP_REPORT = _annotated("erp_assets", "(t.company_code || t.asset_no)", "only_right", "此数据不存在于平台")

_VALID_STATUS = f"st AS (SELECT * FROM ({ASSET_LEDGER_RECONCILIATION}) WHERE match_key IS NOT NULL AND match_key <> '')"
KEY_LISTS = (
    f"WITH {_VALID_STATUS}, lab AS (SELECT CASE WHEN status IN ('different', 'equal') THEN 'common' "
    "WHEN status = 'only_left' THEN 'missing' ELSE 'extra' END AS s, match_key FROM st) "
    "SELECT v.status, coalesce((SELECT string_agg(match_key, '||' ORDER BY match_key) FROM "
    "(SELECT match_key FROM lab WHERE lab.s = v.status ORDER BY match_key LIMIT 1000)), '') AS keys, "
    "(SELECT count(*) FROM lab WHERE lab.s = v.status)::BIGINT AS total FROM (VALUES ('common'), ('missing'), ('extra')) v(status)"
)
RECONCILIATION_PREVIEW = (
    f"WITH {_VALID_STATUS}, r AS (SELECT status, match_key, row_number() OVER (PARTITION BY status ORDER BY match_key) AS rank, "
    "count(*) OVER (PARTITION BY status) AS n FROM st WHERE status IN ('only_left', 'only_right', 'different')), "
    "lim AS (SELECT * FROM (VALUES ('only_left', 5), ('only_right', 5), ('different', 10)) t(status, k)) "
    "SELECT r.status, r.rank::INTEGER AS rank, r.match_key, greatest(r.n - least(r.n, lim.k), 0)::BIGINT AS remaining "
    "FROM r JOIN lim ON lim.status = r.status WHERE r.rank <= lim.k"
)
FIELD_DIFFERENCE_COUNTS = (
    f"WITH fd AS ({FIELD_DIFFERENCES}), rs AS ({RULE_SET}) "
    "SELECT rs.left_field AS field, rs.position, count(DISTINCT fd.match_key)::BIGINT AS keys, count(fd.field)::BIGINT AS pairs "
    "FROM rs LEFT JOIN fd ON fd.field = rs.left_field WHERE NOT rs.is_key GROUP BY 1, 2"
)
RECONCILIATION_BY_COMPANY = (
    f"WITH {_VALID_STATUS} SELECT substr(match_key, 1, 4) AS company, "
    "count(*) FILTER (status = 'only_left')::BIGINT AS only_left, count(*) FILTER (status = 'only_right')::BIGINT AS only_right, "
    "count(*) FILTER (status = 'different')::BIGINT AS different, count(*) FILTER (status = 'equal')::BIGINT AS equal, "
    "CASE WHEN count(*) FILTER (status IN ('different', 'equal')) > 0 THEN "
    "(count(*) FILTER (status = 'different'))::DOUBLE / count(*) FILTER (status IN ('different', 'equal')) ELSE 0.0 END AS diff_ratio "
    "FROM st GROUP BY 1"
)
CATEGORY_CROSSWALK = (
    f"WITH {_KEYED}, p AS (SELECT {blank('l.asset_category')} AS name, substr({blank('r.category_code')}, 1, 2) AS prefix "
    f"{_PAIRS_FROM}) SELECT p.name, p.prefix, count(*)::BIGINT AS pairs, any_value(cmap.code) AS mapped_code "
    "FROM p LEFT JOIN cmap ON cmap.name = p.name GROUP BY 1, 2"
)
ASSET_KEYS = (
    "SELECT 'left' AS side, src_file, src_row, orig_asset_code AS match_key FROM platform_assets "
    "UNION ALL SELECT 'right', src_file, src_row, company_code || asset_no FROM erp_assets"
)
ALIGNED_ERP_FIELDS = "SELECT r.src_file, r.src_row, " + ", ".join(
    f"{rv} AS {f}" for f, rv, *_ in FIELD_RULES) + " FROM erp_assets r"
FORMATTED_AMOUNTS = "SELECT src_file, src_row, " + ", ".join(
    f"(CASE WHEN {blank(c)} = '' THEN '' WHEN {dec(c)} IS NOT NULL THEN round({dec(c)}, 2)::DECIMAL(38,2)::VARCHAR "
    f"ELSE {blank(c)} END) AS {a}" for c, a in (("end_cost", "cost"), ("end_net_value", "net"))) + " FROM platform_assets"
DEPRECIATION_MAGNITUDES = (
    f"SELECT src_file, src_row, CASE WHEN {blank('accum_dep')} <> '' AND regexp_full_match({blank('accum_dep')}, '{_NUMBER}') "
    f"THEN regexp_replace({blank('accum_dep')}, '^[+-]', '') ELSE accum_dep END AS dep FROM erp_assets"
)
ROWS_BY_KEYS = (
    f"WITH st AS ({ASSET_LEDGER_RECONCILIATION}) SELECT * FROM platform_assets WHERE orig_asset_code IN "
    "(SELECT match_key FROM st WHERE status = 'different')"
)
RULE_COMPARISONS = (
    "SELECT position, left_field, right_field, CASE WHEN is_key THEN 'key' "
    "WHEN data_type = '数值' THEN CASE WHEN contains(left_field, 'accum_dep') THEN 'magnitude' ELSE 'tolerance' END "
    "WHEN data_type = '日期' THEN 'date' WHEN data_type = '文本' THEN CASE WHEN left_field = 'asset_category' THEN 'category_prefix' "
    "WHEN left_field = 'regulatory_attr' THEN 'path_leaf' WHEN contains(left_field, 'dep_method') THEN 'alias' ELSE 'yes_no' END "
    "ELSE 'raw' END AS kind, CASE WHEN NOT is_key AND data_type = '数值' THEN coalesce(tail_diff, 0)::DECIMAL(10,4) END AS tolerance, "
    f"calc_rule IS NOT NULL AS derived FROM ({RULE_SET})"
)
JOURNAL_AS_TEXT = (
    "SELECT line_id::VARCHAR AS line_id, voucher_no, line_item::VARCHAR AS line_item, unit, counterparty, debit::VARCHAR AS debit, "
    "credit::VARCHAR AS credit, posting_date::VARCHAR AS posting_date, account, currency, memo, "
    "strftime(loaded_at, '%Y-%m-%d %H:%M:%S') AS loaded_at FROM journal_lines"
)
SHEET_CATALOG = (
    "SELECT path, sheet, min(sheet_pos)::INTEGER AS position, count(*) FILTER (row_no >= 1)::BIGINT AS rows, "
    "coalesce(bool_or(row_no = 0 AND len(coalesce(merges, [])) > 0), false) AS has_merges FROM sheet_cells GROUP BY 1, 2"
)


def _copies(side: str) -> str:
    table = "platform_assets" if side == "left" else "erp_assets"
    key = "t.orig_asset_code" if side == "left" else "(t.company_code || t.asset_no)"
    alias_ = "l" if side == "left" else "r"
    per_field = []
    for f, rv, lc, rc, _ in FIELD_RULES:
        val = lc if side == "left" else rc
        if f in ("end_cost", "end_accum_dep", "end_net_value", "expected_life"):
            raw = f"{alias_}.{f}" if side == "left" else rv
            n = num(raw)
            if f == "end_accum_dep":
                n = f"abs({n})"
            val = f"coalesce(CAST({n} AS VARCHAR), {blank(raw)})"
        per_field.append(f"SELECT '{f}' AS field, k, {val} AS v FROM x {alias_}")
    return (
        f"WITH cmap AS ({CATEGORY_MAP}), x AS (SELECT t.*, {key} AS k FROM {table} t WHERE {key} <> ''), "
        f"c AS (SELECT k, count(*) AS copies FROM x GROUP BY k HAVING count(*) > 1), "
        f"v AS ({' UNION ALL '.join(per_field)}) "
        f"SELECT '{side}' AS side, v.k AS match_key, v.field, any_value(c.copies)::BIGINT AS copies FROM v JOIN c ON c.k = v.k "
        "GROUP BY v.k, v.field HAVING count(DISTINCT v.v) > 1"
    )


CONFLICTING_ASSET_COPIES = f"SELECT * FROM ({_copies('left')}) UNION ALL SELECT * FROM ({_copies('right')})"

UNIT_CONFIRMATION_LETTERS = (
    "SELECT unit, org, (debit - credit)::DECIMAL(29,2) AS balance, (mirror_credit - mirror_debit)::DECIMAL(29,2) AS mirror_balance, "
    "(debit - credit - mirror_credit + mirror_debit)::DECIMAL(30,2) AS gap, mirror_unit IS NOT NULL AS has_mirror "
    f"FROM ({COUNTERPARTY_STATEMENT}) WHERE unit <> org"
)
CONFIRMATION_REPLIES = (
    "WITH stated AS (SELECT DISTINCT * FROM balance_replies WHERE confirmed_balance IS NOT NULL), "
    "counting AS (SELECT * FROM stated QUALIFY row_number() OVER (PARTITION BY unit, org, book ORDER BY replied_on DESC, reply_id DESC) = 1), "
    "sums AS (SELECT unit, org, sum(confirmed_balance)::DECIMAL(28,2) AS confirmed_balance, max(replied_on) AS replied_on FROM counting GROUP BY ALL) "
    "SELECT l.unit, l.org, l.balance, s.confirmed_balance, (l.balance - s.confirmed_balance)::DECIMAL(30,2) AS difference, s.replied_on "
    f"FROM ({UNIT_CONFIRMATION_LETTERS}) l JOIN sums s ON l.unit = s.unit AND l.org = s.org WHERE l.balance <> s.confirmed_balance"
)
INTERCOMPANY_LINE_MATCHING = (
    f"WITH {_KEPT}, a AS (SELECT line_id, voucher_no, unit, counterparty AS org, posting_date, "
    "(coalesce(debit, 0) - coalesce(credit, 0))::DECIMAL(19,2) AS amount FROM kept WHERE unit <> counterparty), "
    "p AS (SELECT *, row_number() OVER (PARTITION BY unit, org, amount ORDER BY posting_date, line_id) AS place FROM a WHERE amount <> 0) "
    "SELECT l.line_id, l.voucher_no, l.unit, l.org, l.posting_date, l.amount, m.line_id AS matched_line_id FROM p l LEFT JOIN p m "
    "ON m.unit = l.org AND m.org = l.unit AND m.amount = -l.amount AND m.place = l.place"
)


def _keyed_ledger(side: str, table: str, key: str) -> str:
    return (
        f"SELECT '{side}' AS side, src_file, src_row, k AS match_key, CASE WHEN k IS NULL OR k = '' THEN 'blank_key' "
        "WHEN count(DISTINCT content) OVER (PARTITION BY k) > 1 THEN 'conflict' "
        "WHEN row_number() OVER (PARTITION BY k ORDER BY src_file, src_row) = 1 THEN 'loaded' ELSE 'copy' END AS outcome "
        f"FROM (SELECT src_file, src_row, {key} AS k, [*COLUMNS(* EXCLUDE (src_file, src_row))]::VARCHAR[] AS content FROM {table})"
    )


KEYED_ASSET_LEDGERS = (
    f"{_keyed_ledger('left', 'platform_assets', 'orig_asset_code')} UNION ALL {_keyed_ledger('right', 'erp_assets', 'company_code || asset_no')}"
)
RECODED_ASSET_CANDIDATES = (
    f"WITH {_KEYED}, l AS (SELECT * FROM lk WHERE k IS NULL OR k = '' OR k NOT IN (SELECT k FROM rk WHERE k IS NOT NULL)), "
    "r AS (SELECT * FROM rk WHERE k IS NULL OR k = '' OR k NOT IN (SELECT k FROM lk WHERE k IS NOT NULL)) "
    "SELECT l.src_file AS left_file, l.src_row AS left_row, r.src_file AS right_file, r.src_row AS right_row, l.k AS left_key, "
    "r.k AS right_key, (" + " + ".join(f"(NOT ({d}))::INTEGER" for *_, d in FIELD_RULES) + ") AS agreeing_fields FROM l JOIN r "
    f"ON {blank('l.wbs_code')} = {blank('r.wbs_element')} AND {blank('l.wbs_code')} <> '' "
    f"AND {blank('l.end_cost')} <> '' AND {blank('r.acquisition_value')} <> '' "
    f"AND {num('l.end_cost')} AND {num('r.acquisition_value')} AND {dec('l.end_cost')} = {dec('r.acquisition_value')}"
)
_N = range(len(FIELD_RULES))
RECONCILIATION_TREND = (
    f"WITH cmap AS ({CATEGORY_MAP}), days AS (SELECT exported_on AS d, row_number() OVER (ORDER BY exported_on) AS n FROM "
    "(SELECT exported_on FROM platform_exports INTERSECT SELECT exported_on FROM erp_exports)), "
    "lk AS (SELECT *, orig_asset_code AS k FROM platform_exports WHERE orig_asset_code <> ''), "
    "rk AS (SELECT *, company_code || asset_no AS k FROM erp_exports WHERE company_code || asset_no <> ''), "
    "dk AS (SELECT l.k, l.exported_on AS d, " + ", ".join(f"bool_or({r[4]}) AS f{i}" for i, r in enumerate(FIELD_RULES)) +
    " FROM lk l JOIN rk r ON l.k = r.k AND l.exported_on = r.exported_on GROUP BY 1, 2), "
    "sides AS (SELECT k, d, bool_or(a) AS a, bool_or(b) AS b FROM (SELECT k, exported_on AS d, true AS a, false AS b FROM lk "
    "UNION ALL SELECT k, exported_on, false, true FROM rk) GROUP BY 1, 2), "
    "st AS (SELECT k, d, n, " + ", ".join(f"coalesce(f{i}, false) AS f{i}" for i in _N) +
    ", (" + " + ".join(f"coalesce(f{i}, false)::INTEGER" for i in _N) + ")::INTEGER AS nd, "
    "CASE WHEN NOT a THEN 'only_right' WHEN NOT b THEN 'only_left' WHEN nd > 0 THEN 'different' ELSE 'equal' END AS status "
    "FROM sides JOIN days USING (d) LEFT JOIN dk USING (k, d)), "
    "before AS (SELECT l.*, p.status AS was, (" + " + ".join(f"coalesce(l.f{i} AND p.f{i}, false)::INTEGER" for i in _N) +
    ")::INTEGER AS again FROM st l LEFT JOIN st p ON p.k = l.k AND p.n = l.n - 1) "
    "SELECT k AS match_key, d AS exported_on, status, nd AS differing_fields, "
    "(n - max(CASE WHEN was IS DISTINCT FROM status THEN n END) OVER upto + 1)::INTEGER AS run, again AS repeated_fields, "
    "(count(*) FILTER (status = 'different') OVER upto)::INTEGER AS times_different "
    "FROM before WINDOW upto AS (PARTITION BY k ORDER BY n)"
)


# Query name → reference SQL, for the queries whose result SQL can state.
ORACLES = {
    "normalized_blanks": NORMALIZED_BLANKS,
    "normalized_yes_no": NORMALIZED_YES_NO,
    "method_aliases": METHOD_ALIASES,
    "path_leaves": PATH_LEAVES,
    "normalized_dates": NORMALIZED_DATES,
    "derived_service_life": DERIVED_SERVICE_LIFE,
    "category_code_lookup": CATEGORY_CODE_LOOKUP,
    "category_map": CATEGORY_MAP,
    "voltage_enum": VOLTAGE_ENUM,
    "allowed_flag_sets": ALLOWED_FLAG_SETS,
    "rule_set": RULE_SET,
    "cost_differences": COST_DIFFERENCES,
    "depreciation_differences": DEPRECIATION_DIFFERENCES,
    "net_value_differences": NET_VALUE_DIFFERENCES,
    "net_value_digit_differences": NET_VALUE_DIGIT_DIFFERENCES,
    "service_life_differences": SERVICE_LIFE_DIFFERENCES,
    "booked_date_differences": BOOKED_DATE_DIFFERENCES,
    "start_date_differences": START_DATE_DIFFERENCES,
    "keeper_differences": KEEPER_DIFFERENCES,
    "keeper_differences_ignore_case": KEEPER_DIFFERENCES_IGNORE_CASE,
    "strategic_flag_differences": STRATEGIC_FLAG_DIFFERENCES,
    "method_differences": METHOD_DIFFERENCES,
    "regulatory_leaf_differences": REGULATORY_LEAF_DIFFERENCES,
    "category_differences": CATEGORY_DIFFERENCES,
    "voltage_code_differences": VOLTAGE_CODE_DIFFERENCES,
    "flag_set_differences": FLAG_SET_DIFFERENCES,
    "wbs_raw_differences": WBS_RAW_DIFFERENCES,
    "project_prefix_differences": PROJECT_PREFIX_DIFFERENCES,
    "matched_pairs": MATCHED_PAIRS,
    "field_differences": FIELD_DIFFERENCES,
    "asset_ledger_reconciliation": ASSET_LEDGER_RECONCILIATION,
    "reconciliation_summary": RECONCILIATION_SUMMARY,
    "difference_messages": DIFFERENCE_MESSAGES,
    "missing_assets": MISSING_ASSETS,
    "extra_assets": EXTRA_ASSETS,
    "common_keys": COMMON_KEYS,
    "one_sided_keys": ONE_SIDED_KEYS,
    "duplicate_asset_keys": DUPLICATE_ASSET_KEYS,
    "statement_detail_lines": STATEMENT_DETAIL_LINES,
    "pair_totals": PAIR_TOTALS,
    "counterparty_statement": COUNTERPARTY_STATEMENT,
    "ordered_statement": ORDERED_STATEMENT,
    "intercompany_mismatches": INTERCOMPANY_MISMATCHES,
    "monthly_counterparty_statement": MONTHLY_COUNTERPARTY_STATEMENT,
    "voucher_coverage": VOUCHER_COVERAGE,
    "late_journal_lines": LATE_JOURNAL_LINES,
    "duplicate_journal_lines": DUPLICATE_JOURNAL_LINES,
    "annotated_platform_report": ANNOTATED_PLATFORM_REPORT,
    "annotated_erp_report": ANNOTATED_ERP_REPORT,
    "key_lists": KEY_LISTS,
    "reconciliation_preview": RECONCILIATION_PREVIEW,
    "field_difference_counts": FIELD_DIFFERENCE_COUNTS,
    "reconciliation_by_company": RECONCILIATION_BY_COMPANY,
    "category_crosswalk": CATEGORY_CROSSWALK,
    "asset_keys": ASSET_KEYS,
    "aligned_erp_fields": ALIGNED_ERP_FIELDS,
    "formatted_amounts": FORMATTED_AMOUNTS,
    "depreciation_magnitudes": DEPRECIATION_MAGNITUDES,
    "rows_by_keys": ROWS_BY_KEYS,
    "rule_comparisons": RULE_COMPARISONS,
    "journal_as_text": JOURNAL_AS_TEXT,
    "conflicting_asset_copies": CONFLICTING_ASSET_COPIES,
    "intercompany_line_matching": INTERCOMPANY_LINE_MATCHING,
    "keyed_asset_ledgers": KEYED_ASSET_LEDGERS,
    "recoded_asset_candidates": RECODED_ASSET_CANDIDATES,
    "reconciliation_trend": RECONCILIATION_TREND,
}
