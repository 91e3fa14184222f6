"""Scalar functions and comparison predicates on small hand-built values."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerwise.functions import text as T
from ledgerwise.functions.derive import FormulaError, arithmetic_value, derivation_column, parse_derivation
from ledgerwise.operators import compare as C
from ledgerwise.operators import rules as R
from ledgerwise.operators.prepare import clean_name, stringify, unique_names


def values(spark, fn, xs, dtype="string"):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(xs)], f"i int, x {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("x"))).collect()]


def pair_values(spark, fn, pairs):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, a string, b string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("a"), F.col("b"))).collect()]


def test_blank_strips_unicode_white_space(spark):
    got = values(spark, T.normalize_blank, [None, "", "  ", "\t a b 　", " x ", "x"])
    assert got == ["", "", "", "a b", "x", "x"]


def test_blank_is_idempotent(spark):
    xs = [" \t a ", None, "　", "b"]
    once = values(spark, T.normalize_blank, xs)
    assert values(spark, T.normalize_blank, once) == once


def test_yes_no_spellings(spark):
    got = values(spark, T.normalize_yes_no, ["是", " y", "Y", "n", "N ", "否", "yes", None, "Yes"])
    assert got == ["是", "是", "是", "否", "否", "否", "yes", "", "Yes"]


def test_method_alias_is_whole_value(spark):
    got = values(spark, T.apply_aliases, ["直线法", " 直线法 ", "直线法X", "工作量法", None])
    assert got == ["年限平均法", "年限平均法", "直线法X", "工作量法", ""]


def test_last_segment(spark):
    got = values(spark, T.last_segment, ["a\\b-c", "a-b-c", "a-", "abc", None, "x\\ y "])
    assert got == ["b-c", "c", "", "abc", "", "y"]


def test_normalize_date_forms(spark):
    got = values(spark, T.normalize_date, [
        "2019-12-19 00:00:00", "20191219", "2019/12/19", "2019-1-5", "2019/1/5", None, "junk", "2019-13-45",
    ])
    assert got == ["2019-12-19", "2019-12-19", "2019-12-19", "2019-01-05", "2019/1/5", "", "junk", "2019-13-45"]


def test_format_fixed(spark):
    got = values(spark, lambda c: T.format_fixed(c, 2), ["1.005", "-2.5", "12345678.9", "", None, "-", "abc ", "0.004"])
    assert got == ["1.01", "-2.50", "12345678.90", "", "", "-", "abc", "0.00"]


def test_absolute_text_keeps_scale(spark):
    got = values(spark, T.absolute_text, ["-12.50", "3", "+4.0", "", None, "n/a"])
    assert got == ["12.50", "3", "4.0", "", None, "n/a"]


def test_prefix_and_concat_derivations(spark):
    df = spark.createDataFrame([("ab", "cd"), ("ab", None), (None, None)], "a string, b string")
    pre = derivation_column(parse_derivation("a[:1]", numeric=False))
    cat = derivation_column(parse_derivation("a+b", numeric=False))
    key = derivation_column(parse_derivation("a+b", numeric=False), null_as_empty=False)
    got = [tuple(r) for r in df.select(pre, cat, key).collect()]
    assert got == [("a", "abcd", "abcd"), ("a", "ab", None), (None, "", None)]


def test_arithmetic_derivation(spark):
    d = parse_derivation("y+m/12", numeric=True)
    df = spark.createDataFrame([("10", "5"), ("10", None), ("10", "abc"), ("1", "0")], "y string, m string")
    got = [r[0] for r in df.select(arithmetic_value(d)).collect()]
    assert got == [Decimal("10.4167"), Decimal("0.0000"), Decimal("0.0000"), Decimal("1.0000")]
    div = parse_derivation("y/m", numeric=True)
    assert [r[0] for r in df.select(arithmetic_value(div)).collect()][3] == Decimal("0.0000")


@pytest.mark.parametrize("bad", ["a; drop", "__import__('os')", "a**2", "a.b", "f(a)", "'x'"])
def test_formula_rejects_other_tokens(bad):
    with pytest.raises(FormulaError):
        parse_derivation(bad, numeric=True)


def differs(spark, comparison, pairs, mapped=None):
    def fn(a, b):
        lv = C.left_values(comparison, a)
        rv = C.right_values(comparison, b)
        return C.pair_differs(comparison, lv["c"], rv["c"], lv.get("n"), rv.get("n"))
    return pair_values(spark, fn, pairs)


def test_tolerance_is_strict(spark):
    c = R.Comparison(R.TOLERANCE, Decimal("0.01"))
    assert differs(spark, c, [("1.00", "1.01"), ("1.00", "1.02"), ("100", "100.0"), (None, "0"), ("abc", "0"), (None, " ")]) == [
        False, True, False, False, True, False]


def test_tail_modes(spark):
    tol = R.Comparison(R.TOLERANCE, Decimal(2))
    rounded = R.Comparison(R.TOLERANCE, Decimal(2), digits=2)
    digits = R.Comparison(R.DIGITS, Decimal("0.01"), digits=2)
    pair = [("10.00", "11.50")]
    assert differs(spark, tol, pair) == [False]
    assert differs(spark, rounded, pair) == [False]
    assert differs(spark, digits, pair) == [True]


def test_magnitude_ignores_sign(spark):
    c = R.Comparison(R.MAGNITUDE, Decimal(0))
    assert differs(spark, c, [("25.5", "-25.5"), ("25.5", "-25.6")]) == [False, True]


def test_date_comparison(spark):
    c = R.Comparison(R.DATE)
    assert differs(spark, c, [("2019-12-19 00:00:00", "20191219"), ("2019-1-5", "2019/01/05"), ("2019-01-05", None), (None, " ")]) == [
        False, False, True, False]


def test_text_case(spark):
    assert differs(spark, R.Comparison(R.TEXT), [("abc", "ABC")]) == [True]
    assert differs(spark, R.Comparison(R.TEXT, ignore_case=True), [("abc", "ABC")]) == [False]


def test_yes_no_and_alias_and_raw(spark):
    assert differs(spark, R.Comparison(R.YES_NO), [("是", "y"), ("是", "yes")]) == [False, True]
    assert differs(spark, R.Comparison(R.ALIAS), [("年限平均法", "直线法"), ("直线法", "直线法")]) == [False, True]
    assert differs(spark, R.Comparison(R.RAW), [(" a", "a"), (None, "")]) == [True, False]


def test_clean_names():
    assert clean_name("* 资产 名称") == "资产名称"
    assert clean_name("期末余额-净值") == "期末余额_净值"
    assert clean_name("2024") == "col_2024"
    assert clean_name("") == "unnamed_column"
    assert clean_name("x" * 80) == "x" * 64
    assert unique_names([clean_name("a-b"), clean_name("a.b"), "a_b"]) == ["a_b", "a_b_2", "a_b_3"]


def test_differs_on_raw_values(spark):
    pairs = [(" 1.00", "1.001"), ("1.00", "1.02"), (None, " ")]
    got = pair_values(spark, lambda a, b: C.differs(a, b, R.Comparison(R.TOLERANCE, Decimal("0.01"))), pairs)
    assert got == [False, True, False]


def test_format_percent(spark):
    assert values(spark, T.format_percent, [0.12345, 0.0, None], "double") == ["12.35%", "0.00%", ""]


def test_long_amounts_are_formatted(spark):
    rows = [("123456789012345678901234.5", "123456789012345678901234.50"), ("-0.005", "-0.01"), ("2.675", "2.68"), ("0.0049999", "0.00")]
    got = spark.createDataFrame(rows, "x string, want string").select(T.format_fixed("x").alias("got"), "want").collect()
    assert all(r.got == r.want for r in got), got


def test_quotients_are_rounded_once(spark):
    rows = [("1.4999949", "10000"), ("1.5", "10000"), ("-1.5", "10000"), ("1", "3"), ("-2", "-3"), ("5", "0"), (None, "3"),
            ("900000000000000", "0.5"), ("99999999999999999", "0.001")]
    df = spark.createDataFrame(rows, "a string, b string")
    value = lambda text: [str(r[0]) for r in df.select(arithmetic_value(parse_derivation(text, numeric=True))).collect()]
    assert value("a/b") == ["0.0001", "0.0002", "-0.0002", "0.3333", "0.6667", "0.0000", "0.0000", "1800000000000000.0000", "0.0000"]
    # A zero divisor anywhere leaves the formula undefined.
    assert value("1 + 1/(a/b)")[3:6] == ["4.0000", "2.5000", "0.0000"]
    assert value("(a - b/3) * 2")[3] == "0.0000"


def test_floating_numbers_as_text(spark):
    numbers = [1e-11, -2.5e-9, 1e22, 1.2345678901e9, -1.5e300, 2.0, 100.0, 0.1, 0.0, 12345678.25, float("nan"), None]
    got = [r.v for r in stringify(spark.createDataFrame([(x,) for x in numbers], "v double")).collect()]
    want = [None if x is None or x != x else format(Decimal(repr(x)), "f") for x in numbers]
    assert got == [w if w is None or "." not in w else w.rstrip("0").rstrip(".") for w in want]
