"""Generated strings: the Spark column functions agree with plain Python."""

import re
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerwise.functions import text as T

ALPHABET = list("0123456789-/: \t　\xa0 .+abYyNn是否\\资产") + ["\n"]
texts = st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=14))
batches = st.lists(texts, min_size=1, max_size=60)


def evaluate(spark, fn, xs):
    df = spark.createDataFrame([(i, x) for i, x in enumerate(xs)], "i int, x string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("x"))).collect()]


def py_blank(x):
    return "" if x is None else x.strip()


def py_yes_no(x):
    b = py_blank(x)
    return "是" if b in ("是", "Y", "y") else "否" if b in ("否", "N", "n") else b


def py_leaf(x):
    b = py_blank(x)
    if "\\" in b:
        return b.rsplit("\\", 1)[1].strip()
    if "-" in b:
        return b.rsplit("-", 1)[1].strip()
    return b


def py_date(x):
    b = re.sub(r"\s+[0-9]{1,2}:[0-9]{2}:[0-9]{2}\Z", "", py_blank(x))
    digits = re.sub(r"\D", "", b)
    if len(digits) == 8:
        return f"{digits[:4]}-{digits[4:6]}-{digits[6:]}"
    parts = b.split("-")
    if len(parts) == 3 and re.fullmatch(r"[0-9]+", parts[1]) and re.fullmatch(r"[0-9]+", parts[2]):
        return f"{parts[0]}-{int(parts[1]):02d}-{int(parts[2]):02d}"
    return b


def py_fixed(x):
    b = py_blank(x)
    if b == "":
        return ""
    if re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", b):
        return str(Decimal(b).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP) + 0)  # + 0 turns -0.00 into 0.00
    return b


SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(batches)
def test_blank_matches_python_strip(spark, xs):
    assert evaluate(spark, T.normalize_blank, xs) == [py_blank(x) for x in xs]


@SETTINGS
@given(batches)
def test_yes_no_matches_python(spark, xs):
    assert evaluate(spark, T.normalize_yes_no, xs) == [py_yes_no(x) for x in xs]


@SETTINGS
@given(batches)
def test_leaf_matches_python(spark, xs):
    assert evaluate(spark, T.last_segment, xs) == [py_leaf(x) for x in xs]


@SETTINGS
@given(batches)
def test_date_matches_python(spark, xs):
    assert evaluate(spark, T.normalize_date, xs) == [py_date(x) for x in xs]


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.from_regex(r"\A[ ]?-?[0-9]{1,6}(\.[0-9]{0,5})?[ ]?\Z"), st.text(alphabet=ALPHABET, max_size=6)),
                min_size=1, max_size=60))
def test_fixed_decimals_match_python(spark, xs):
    assert evaluate(spark, lambda c: T.format_fixed(c, 2), xs) == [py_fixed(x) for x in xs]
