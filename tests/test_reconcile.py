"""The per-key reconciliation against a pure-Python brute force over row pairs.

The Spark engine never forms row pairs for statuses and report messages; the
brute force below does, so agreement on random ledgers with a hot key and odd
values checks the aggregate logic.
"""

import random
from decimal import Decimal, InvalidOperation

import pytest

from ledgerwise.operators import rules as R
from ledgerwise.operators.reconcile import Lookups, Reconciliation

WS = " \t　 "
NUMBERS = [None, "", " ", "1", "1.0", "1.004", "1.02", "-1", "abc", "2.5", " -2.50 ", "100", "\t3　"]
DATES = [None, "", "2019-12-19", "20191219", "2019-12-19 00:00:00", "2019/12/19", "2019-1-5", "2019-01-05", "junk"]
FLAGS = [None, "", "是", "Y", "y", "否", "N", "n", "yes", " Y "]
METHODS = [None, "年限平均法", "直线法", " 直线法", "工作量法"]
PATHS = [None, "a\\b-c", "x-b-c", "b-c", "c", "a-", " c "]
RAWS = [None, "", " a", "a", "A"]
CATS = [None, "cat1", "cat2", " cat3 ", "zz99"]
CATEGORY_MAP = {"cat1": "1101", "cat2": "2201", "cat3": "1109"}

LEFT_SCHEMA = "id long, k string, cost string, dep string, d string, flag string, method string, path string, raw string, cat string"
RIGHT_SCHEMA = "id long, co string, no string, cost string, dep string, d string, flag string, method string, path string, raw string, cat string"


def py_blank(x):
    return "" if x is None else x.strip()


def py_num(x):
    b = py_blank(x)
    if b == "":
        return Decimal(0)
    import re

    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", b):
        return None
    try:
        return Decimal(b)
    except InvalidOperation:
        return None


def py_yn(x):
    b = py_blank(x)
    return "是" if b in ("是", "Y", "y") else "否" if b in ("否", "N", "n") else b


def py_date(x):
    import re

    b = re.sub(r"\s+[0-9]{1,2}:[0-9]{2}:[0-9]{2}$", "", py_blank(x))
    digits = re.sub(r"\D", "", b)
    if len(digits) == 8:
        return f"{digits[:4]}-{digits[4:6]}-{digits[6:]}"
    parts = b.split("-")
    if len(parts) == 3 and parts[1].isdigit() and parts[2].isdigit():
        return f"{parts[0]}-{int(parts[1]):02d}-{int(parts[2]):02d}"
    return b


def py_leaf(x):
    b = py_blank(x)
    if "\\" in b:
        return b.split("\\")[-1].strip()
    if "-" in b:
        return b.split("-")[-1].strip()
    return b


def compared(field, lv, rv):
    """(left compared, right compared, differs) for one pair."""
    if field in ("cost", "dep"):
        a, b = py_num(lv), py_num(rv)
        tol = Decimal("0.01") if field == "cost" else Decimal(0)
        if a is not None and b is not None:
            d = abs(abs(a) - abs(b)) > tol if field == "dep" else abs(a - b) > tol
        else:
            d = py_blank(lv) != py_blank(rv)
        return py_blank(lv), py_blank(rv), d
    if field == "d":
        a, b = py_date(lv), py_date(rv)
    elif field == "flag":
        a, b = py_yn(lv), py_yn(rv)
    elif field == "method":
        a, b = py_blank(lv), py_blank(rv)
        b = "年限平均法" if b == "直线法" else b
    elif field == "path":
        a, b = py_leaf(lv), py_leaf(rv)
    elif field == "cat":
        code = CATEGORY_MAP.get(py_blank(lv), py_blank(lv))
        a, b = code[:2], py_blank(rv)[:2]
    else:
        a, b = lv or "", rv or ""
    return a, b, a != b


FIELDS = ["cost", "dep", "d", "flag", "method", "path", "raw", "cat"]


def rule_set():
    key = R.Rule(1, "k", "no", R.TYPE_TEXT, None, True, "co+no", R.Comparison(R.KEY))
    comps = [R.Comparison(R.TOLERANCE, Decimal("0.01")), R.Comparison(R.MAGNITUDE, Decimal(0)), R.Comparison(R.DATE),
             R.Comparison(R.YES_NO), R.Comparison(R.ALIAS), R.Comparison(R.PATH_LEAF), R.Comparison(R.RAW),
             R.Comparison(R.CATEGORY_PREFIX)]
    rules = [key] + [R.Rule(i + 2, f, f, None, None, False, None, c) for i, (f, c) in enumerate(zip(FIELDS, comps))]
    return R.RuleSet(tuple(rules))


def make_ledgers(seed, n_left=60, n_right=60, hot=25):
    # Made-up ledgers for the test: random keys and cell values, one hot key.
    rnd = random.Random(seed)
    keys = [f"K{i:03d}" for i in range(12)] + [None, ""]
    pools = {"cost": NUMBERS, "dep": NUMBERS, "d": DATES, "flag": FLAGS, "method": METHODS, "path": PATHS, "raw": RAWS, "cat": CATS}

    def vals():
        return [rnd.choice(pools[f]) for f in FIELDS]

    left = [(i, rnd.choice(keys), *vals()) for i in range(n_left)]
    left += [(1000 + i, "HOT1", *vals()) for i in range(hot)]
    right = []
    for i in range(n_right):
        k = rnd.choice(keys)
        co, no = (k[:1], k[1:]) if k else (rnd.choice([None, ""]), rnd.choice([None, "x"]))
        right.append((i, co, no, *vals()))
    right += [(2000 + i, "H", "OT1", *vals()) for i in range(hot)]
    return left, right


def brute_force(left, right):
    """Per valid key: (left_rows, right_rows, status, differing fields, messages)."""
    lk = {}
    for row in left:
        if row[1]:
            lk.setdefault(row[1], []).append(row)
    rk = {}
    for row in right:
        k = None if row[1] is None or row[2] is None else row[1] + row[2]
        if k:
            rk.setdefault(k, []).append(row)
    out = {}
    for k in set(lk) | set(rk):
        ls, rs = lk.get(k, []), rk.get(k, [])
        msgs = {}
        for lrow in ls:
            for rrow in rs:
                for j, f in enumerate(FIELDS):
                    a, b, d = compared(f, lrow[2 + j], rrow[3 + j])
                    if d:
                        m = f"不一致：平台表={a}, ERP表={b}"
                        msgs[f] = min(msgs.get(f, m), m)
        status = "only_right" if not ls else "only_left" if not rs else "different" if msgs else "equal"
        out[k] = (len(ls), len(rs), status, len(msgs), msgs)
    return out


def reconcile(spark, left, right, partitions=None, hot_key_rows=1_000_000):
    l = spark.createDataFrame(left, LEFT_SCHEMA)
    r = spark.createDataFrame(right, RIGHT_SCHEMA)
    if partitions:
        l, r = l.repartition(partitions), r.repartition(partitions)
    cmap = spark.createDataFrame(list(CATEGORY_MAP.items()), "name string, code string")
    return Reconciliation(l, r, rule_set(), Lookups(categories=cmap), ("id",), ("id",), hot_key_rows=hot_key_rows)


@pytest.mark.parametrize("seed,hot_key_rows", [(1, 1_000_000), (2, 1_000_000), (4, 4)])
def test_status_and_messages_match_brute_force(spark, seed, hot_key_rows):
    left, right = make_ledgers(seed)
    want = brute_force(left, right)
    rec = reconcile(spark, left, right, hot_key_rows=hot_key_rows)
    got = {r.match_key: (r.left_rows, r.right_rows, r.status, r.differing_fields)
           for r in rec.key_status().collect() if r.match_key}
    assert got == {k: v[:4] for k, v in want.items()}
    # Invalid keys: each such row reported once on its own side.
    invalid = [r for r in rec.key_status().collect() if not r.match_key]
    n_bad_left = sum(1 for row in left if not row[1])
    n_bad_right = sum(1 for row in right if row[1] is None or row[2] is None or not (row[1] + row[2]))
    assert sorted(r.status for r in invalid) == sorted(["only_left"] * n_bad_left + ["only_right"] * n_bad_right)
    report = rec.annotate("left", suffix="_diff").collect()
    for row in report:
        k = row["k"]
        for f in FIELDS:
            expect = want[k][4].get(f, "") if k and k in want else ""
            assert row[f"{f}_diff"] == expect, (k, f)


def test_field_differences_agree_with_status(spark):
    left, right = make_ledgers(7)
    rec = reconcile(spark, left, right)
    fd_keys = {r.match_key for r in rec.field_differences(("lid",), ("rid",)).select("match_key").distinct().collect()}
    different = {r.match_key for r in rec.key_status().filter("status = 'different'").collect()}
    assert fd_keys == different


def test_results_do_not_depend_on_partitioning(spark):
    left, right = make_ledgers(11)
    a = sorted(map(tuple, reconcile(spark, left, right, 1).key_status().collect()), key=str)
    b = sorted(map(tuple, reconcile(spark, left, right, 7).key_status().collect()), key=str)
    assert a == b


def test_swapping_sides_swaps_missing_and_extra(spark):
    left, right = make_ledgers(5)
    sym = R.RuleSet((R.Rule(1, "k", "k", R.TYPE_TEXT, None, True, None, R.Comparison(R.KEY)),
                     R.Rule(2, "d", "d", None, None, False, None, R.Comparison(R.DATE))))
    l = spark.createDataFrame(left, LEFT_SCHEMA)
    r = spark.createDataFrame([(row[0], (row[1] + row[2]) if row[1] is not None and row[2] is not None else None, *row[3:]) for row in right],
                              LEFT_SCHEMA)
    ab = Reconciliation(l, r, sym, None, ("id",), ("id",)).summary().collect()[0]
    ba = Reconciliation(r, l, sym, None, ("id",), ("id",)).summary().collect()[0]
    assert (ab.missing, ab.extra, ab.common, ab.different) == (ba.extra, ba.missing, ba.common, ba.different)


def test_table_equals_itself(spark):
    left, _ = make_ledgers(9)
    l = spark.createDataFrame([row for row in left if row[1]], LEFT_SCHEMA)
    sym = R.RuleSet((R.Rule(1, "k", "k", R.TYPE_TEXT, None, True, None, R.Comparison(R.KEY)),
                     R.Rule(2, "flag", "flag", None, None, False, None, R.Comparison(R.YES_NO))))
    s = Reconciliation(l.dropDuplicates(["k"]), l.dropDuplicates(["k"]), sym, None, ("id",), ("id",)).summary().collect()[0]
    assert s.different == 0 and s.missing == 0 and s.extra == 0


def test_larger_tolerance_never_adds_differences(spark):
    left, right = make_ledgers(13)
    l = spark.createDataFrame(left, LEFT_SCHEMA)
    r = spark.createDataFrame(right, RIGHT_SCHEMA)
    key = R.Rule(1, "k", "no", R.TYPE_TEXT, None, True, "co+no", R.Comparison(R.KEY))
    counts = []
    for t in ("0", "0.01", "1", "100"):
        rules = R.RuleSet((key, R.Rule(2, "cost", "cost", None, None, False, None, R.Comparison(R.TOLERANCE, Decimal(t)))))
        counts.append(Reconciliation(l, r, rules, None, ("id",), ("id",)).summary().collect()[0].different)
    assert counts == sorted(counts, reverse=True)


def test_annotate_keeps_rows_and_columns(spark):
    left, right = make_ledgers(17)
    rec = reconcile(spark, left, right)
    rep = rec.annotate("right")
    assert rep.count() == len(right)
    assert rep.columns[: len(RIGHT_SCHEMA.split(","))] == [c.split()[0] for c in RIGHT_SCHEMA.split(", ")]


def test_missing_rule_column_raises(spark):
    l = spark.createDataFrame([(1, "a")], "id long, k string")
    r = spark.createDataFrame([(1, "a")], "id long, k string")
    rules = R.RuleSet((R.Rule(1, "k", "k", R.TYPE_TEXT, None, True, None, R.Comparison(R.KEY)),
                       R.Rule(2, "absent", "k", None, None, False, None, R.Comparison(R.RAW))))
    with pytest.raises(ValueError):
        Reconciliation(l, r, rules, None, ("id",), ("id",))


def test_no_common_key_still_gives_a_summary(spark):
    l = spark.createDataFrame([(1, "a")], "id long, k string")
    r = spark.createDataFrame([(1, "b")], "id long, k string")
    rules = R.RuleSet((R.Rule(1, "k", "k", R.TYPE_TEXT, None, True, None, R.Comparison(R.KEY)),))
    s = Reconciliation(l, r, rules, None, ("id",), ("id",)).summary().collect()
    assert len(s) == 1 and s[0].common == 0 and s[0].diff_ratio == 0.0


def test_composite_keys_match_part_by_part(spark):
    l = spark.createDataFrame([(1, "a", "b"), (2, None, "x")], "id long, p1 string, p2 string")
    r = spark.createDataFrame([(1, "a", "b"), (2, "ab", "")], "id long, q1 string, q2 string")
    rules = R.RuleSet((R.Rule(1, "p1", "q1", R.TYPE_TEXT, None, True, None, R.Comparison(R.KEY)),
                       R.Rule(2, "p2", "q2", R.TYPE_TEXT, None, True, None, R.Comparison(R.KEY))))
    st = {(r.match_key, r.status) for r in Reconciliation(l, r, rules, None, ("id",), ("id",)).key_status().collect()}
    assert ("a + b", "equal") in st
    assert ("x", "only_left") in st
    assert ("ab + ", "only_right") in st


def test_load_rules_needs_a_key(spark):
    sheet = spark.createDataFrame([(1, "a", "b", "文本", None, "否", None)],
                                  "row_no long, left_field string, right_field string, data_type string, "
                                  "tail_diff decimal(10,4), is_key string, calc_rule string")
    with pytest.raises(R.RuleError):
        R.load_rules(sheet)


def test_duplicate_key_counts(spark):
    # One key twice on the left, both rows differing from the right.
    l = spark.createDataFrame([(1, "k", "1"), (2, "k", "2")], "id long, k string, v string")
    r = spark.createDataFrame([(1, "k", "3")], "id long, k string, v string")
    rules = R.RuleSet((R.Rule(1, "k", "k", R.TYPE_TEXT, None, True, None, R.Comparison(R.KEY)),
                       R.Rule(2, "v", "v", None, None, False, None, R.Comparison(R.TOLERANCE, Decimal(0)))))
    s = Reconciliation(l, r, rules, None, ("id",), ("id",)).summary().collect()[0]
    assert (s.common, s.different, s.equal) == (1, 1, 0)


@pytest.mark.parametrize("seed", [21, 22])
def test_differing_pair_counts_match_brute_force(spark, seed):
    left, right = make_ledgers(seed)
    lk, rk = {}, {}
    for row in left:
        if row[1]:
            lk.setdefault(row[1], []).append(row)
    for row in right:
        k = None if row[1] is None or row[2] is None else row[1] + row[2]
        if k:
            rk.setdefault(k, []).append(row)
    pairs = {f: 0 for f in FIELDS}
    keys = {f: set() for f in FIELDS}
    for k in set(lk) & set(rk):
        for lrow in lk[k]:
            for rrow in rk[k]:
                for j, f in enumerate(FIELDS):
                    if compared(f, lrow[2 + j], rrow[3 + j])[2]:
                        pairs[f] += 1
                        keys[f].add(k)
    got = {r.field: (r.keys, r.pairs) for r in reconcile(spark, left, right).differing_pair_counts().collect()}
    assert got == {f: (len(keys[f]), pairs[f]) for f in FIELDS}


def test_allowed_flags_match_all_pairs(spark):
    # More flags than one integer has bits; unknown flags, codes without a set, and repeated keys.
    rnd = random.Random(3)
    flags = [f"F{i}" for i in range(70)]
    allowed = {f"S{i}": rnd.sample(flags, 60) for i in range(5)} | {"S9": flags}
    rows = lambda n, value: [(i, f"K{rnd.randrange(40)}" if i % 4 else "HOT", value()) for i in range(n)]
    left = rows(120, lambda: rnd.choice([*allowed, " S9 ", "none", "F1", None]))
    right = rows(120, lambda: "|".join(rnd.sample(flags, rnd.randint(1, 3))) if rnd.random() < 0.9 else rnd.choice(["F1", "X", "", None, "none"]))
    messages = {}
    for _, k, code in left:
        for _, key, own in right:
            a, b = (code or "").strip(), own or ""
            if k == key and (set(b.split("|")) - set(allowed[a]) if a in allowed else a != b):
                text = f"不一致：平台表={a}, ERP表={b}"
                messages[k] = min(messages.get(k, text), text)
    key = R.Rule(1, "k", "k", R.TYPE_TEXT, None, True, None, R.Comparison(R.KEY))
    rules = R.RuleSet((key, R.Rule(2, "v", "v", None, None, False, None, R.Comparison(R.ALLOWED_SET))))
    sets = spark.createDataFrame(list(allowed.items()), "code string, allowed array<string>")
    frame = lambda data: spark.createDataFrame(data, "id long, k string, v string")
    rec = Reconciliation(frame(left), frame(right), rules, Lookups(allowed=sets), ("id",), ("id",))
    assert {r.match_key for r in rec.key_status().filter("status = 'different'").collect()} == set(messages)
    assert {(r.k, r.v_diff) for r in rec.annotate("left").collect()} == {(k, messages.get(k, "")) for _, k, _ in left}


def test_summary_reads_each_ledger_once(spark, tmp_path):
    left, right = make_ledgers(3)
    paths = [str(tmp_path / side) for side in ("left", "right")]
    for path, data, schema in zip(paths, (left, right), (LEFT_SCHEMA, RIGHT_SCHEMA)):
        spark.createDataFrame(data, schema).write.parquet(path)
    cmap = spark.createDataFrame(list(CATEGORY_MAP.items()), "name string, code string")
    rec = Reconciliation(*map(spark.read.parquet, paths), rule_set(), Lookups(categories=cmap), ("id",), ("id",))
    summary = rec.summary()
    plan = summary._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 2, plan
    want, row = brute_force(left, right), summary.collect()[0]
    invalid = sum(not r[1] for r in left), sum(r[1] is None or not r[1] + (r[2] or "") or r[2] is None for r in right)
    count = lambda *kinds: sum(v[2] in kinds for v in want.values())
    assert (row.left_rows, row.right_rows) == (len(left), len(right))
    assert (row.missing, row.extra) == (count("only_left") + invalid[0], count("only_right") + invalid[1])
    assert (row.different, row.equal) == (count("different"), count("equal"))
