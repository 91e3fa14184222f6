"""Scalar text functions used by every comparison.

Each function takes and returns a ``Column`` and is built only from Spark's
built-in expressions, so it runs inside whole-stage code generation.  Ledger
cells arrive as exported text, so these functions decide when two spellings of
the same value count as equal.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space: the characters Python's ``str.strip`` removes – tab, line
# feed, vertical tab, form feed, carriage return, the four ASCII separators
# U+001C..U+001F, space, U+0085, no-break space, U+1680, U+2000..U+200A,
# U+2028, U+2029, U+202F, U+205F and the ideographic space U+3000.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Comparison decimal: wide enough for exported money and 18 fraction digits.
NUMBER_TYPE = "decimal(38,18)"

YES = "是"
NO = "否"
# Spellings read as yes and as no.
YES_SPELLINGS = ["是", "Y", "y"]
NO_SPELLINGS = ["否", "N", "n"]

# Right-side depreciation method synonyms: straight-line has two names.
METHOD_ALIASES = {"直线法": "年限平均法"}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL.

    A character-set trim, not a regular expression, so it stays cheap.
    """
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def normalize_blank(c) -> Column:
    """NULL or white space becomes ''; other text is stripped.  Never NULL."""
    return F.coalesce(strip_ws(c), F.lit(""))


def normalize_yes_no(c, stripped: bool = False) -> Column:
    """Canonical yes/no: 是/Y/y → 是, 否/N/n → 否, other text unchanged.

    ``stripped`` says the input is already blank-normalised.
    """
    b = _col(c) if stripped else normalize_blank(c)
    return (
        F.when(b.isin(*YES_SPELLINGS), F.lit(YES))
        .when(b.isin(*NO_SPELLINGS), F.lit(NO))
        .otherwise(b)
    )


def apply_aliases(c, aliases: dict[str, str] | None = None, stripped: bool = False) -> Column:
    """Whole-value synonym replacement after stripping; NULL reads as ''."""
    aliases = METHOD_ALIASES if aliases is None else aliases
    b = _col(c) if stripped else normalize_blank(c)
    if not aliases:
        return b
    pairs = []
    for k, v in aliases.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), b), b)


def last_segment(c, stripped: bool = False) -> Column:
    """Leaf of a hierarchical path.

    Text after the last backslash; if there is none, after the last dash;
    otherwise the whole value.  The result is stripped; NULL reads as ''.
    """
    b = _col(c) if stripped else normalize_blank(c)
    leaf = (
        F.when(F.instr(b, "\\") > 0, F.substring_index(b, "\\", -1))
        .when(F.instr(b, "-") > 0, F.substring_index(b, "-", -1))
        .otherwise(b)
    )
    return normalize_blank(leaf)


def _pad2(part: Column) -> Column:
    """An integer's digits with leading zeros removed, padded to two digits."""
    digits = F.regexp_replace(part, "^0+", "")
    return (
        F.when(F.length(digits) == 0, F.lit("00"))
        .when(F.length(digits) == 1, F.concat(F.lit("0"), digits))
        .otherwise(digits)
    )


def drop_time(b: Column) -> Column:
    """A stripped date text without a trailing time of day (hh:mm:ss)."""
    return F.when(
        F.instr(b, ":") > 0, F.regexp_replace(b, r"(?U)\s+[0-9]{1,2}:[0-9]{2}:[0-9]{2}\z", "")
    ).otherwise(b)


def date_from_text(t: Column) -> Column:
    """``YYYY-MM-DD`` from a stripped date text without time of day."""
    digits = F.regexp_replace(t, r"\P{Nd}", "")
    parts = F.split(t, "-")
    year = F.element_at(parts, 1)
    month = F.element_at(parts, 2)
    day = F.element_at(parts, 3)
    dashed_ok = (F.size(parts) == 3) & month.rlike("^[0-9]+$") & day.rlike("^[0-9]+$")
    general = (
        F.when(
            F.length(digits) == 8,
            F.concat_ws("-", F.substring(digits, 1, 4), F.substring(digits, 5, 2), F.substring(digits, 7, 2)),
        )
        .when(dashed_ok, F.concat_ws("-", year, _pad2(month), _pad2(day)))
        .otherwise(t)
    )
    # Fast paths for the two common spellings skip the general rules.
    return (
        F.when(t.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), t)
        .when(t.rlike("^[0-9]{8}$"), F.concat_ws("-", F.substring(t, 1, 4), F.substring(t, 5, 2), F.substring(t, 7, 2)))
        .otherwise(general)
    )


def normalize_date(c, stripped: bool = False) -> Column:
    """One ``YYYY-MM-DD`` spelling of a date held as text.

    A trailing time of day is dropped.  If exactly eight digits remain when
    other characters are ignored, they are read as ``YYYYMMDD``; otherwise a
    value of three dash-separated parts gets its month and day padded to two
    digits; otherwise the value is kept.  There is no calendar check.  NULL
    reads as ''.
    """
    b = _col(c) if stripped else normalize_blank(c)
    return date_from_text(drop_time(b))


def is_number(c) -> Column:
    """True when the stripped text is blank or a plain decimal number."""
    b = normalize_blank(c)
    return (b == "") | b.rlike(PLAIN_NUMBER)


def to_number(c, stripped: bool = False) -> Column:
    """Decimal value of the stripped text, '' counting as 0; NULL for junk."""
    b = _col(c) if stripped else normalize_blank(c)
    return (
        F.when(b == "", F.lit(0).cast(NUMBER_TYPE))
        .when(b.rlike(PLAIN_NUMBER), b.try_cast(NUMBER_TYPE))
    )


def parse_decimal(c, dtype: str = NUMBER_TYPE) -> Column:
    """Decimal value of the stripped text; NULL for blank and junk."""
    b = normalize_blank(c)
    return F.when(b.rlike(PLAIN_NUMBER), b.try_cast(dtype))


def decimal_text(c) -> Column:
    """A decimal as plain text without exponent or grouping."""
    return _col(c).cast("string")


def double_text(c) -> Column:
    """A floating-point number as digits that read back as the same number; NaN is NULL.

    There is no exponent, and whole numbers have no decimal point: 1e-11 is
    '0.00000000001', 1e12 is '1000000000000' and 2.0 is '2'.
    """
    number = _col(c)
    written = number.cast("string")
    exponent = F.regexp_extract(written, r"E(-?[0-9]+)$", 1).try_cast("int")
    sign = F.when(written.startswith("-"), F.lit("-")).otherwise(F.lit(""))
    digits = F.regexp_replace(F.regexp_extract(written, r"^-?([0-9.]+)E", 1), r"\.0$|\.", "")
    small = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    padded = F.rpad(digits, F.greatest(exponent + 1, F.length(digits)), F.lit("0"))
    large = F.concat(sign, F.substr(padded, F.lit(1), exponent + 1), F.lit("."), F.substr(padded, exponent + 2))
    plain = F.when(exponent.isNull(), written).when(exponent < 0, small).otherwise(large)
    return F.when(~F.isnan(number), F.regexp_replace(plain, r"\.0*$", ""))


def format_fixed(c, digits: int = 2) -> Column:
    """Fixed-decimal display text.

    '' for NULL or blank; a plain number rounded half away from zero to
    ``digits`` places with exactly that many decimals and no grouping; other
    text stripped and unchanged.
    """
    b = normalize_blank(c)
    # The cast rounds once, half away from zero.
    rounded = b.try_cast(f"decimal(38,{digits})")
    return (
        F.when(b == "", F.lit(""))
        .when(b.rlike(PLAIN_NUMBER) & rounded.isNotNull(), rounded.cast("string"))
        .otherwise(b)
    )


def format_percent(c, digits: int = 2) -> Column:
    """A ratio as a percentage text with fixed decimals, e.g. 0.12345 → '12.35%'."""
    pct = F.round(_col(c).cast("decimal(38,18)") * F.lit(100), digits).cast(f"decimal(38,{digits})")
    return F.when(_col(c).isNull(), F.lit("")).otherwise(F.concat(pct.cast("string"), F.lit("%")))


def absolute_text(c) -> Column:
    """Absolute value of a numeric cell as text with its own scale.

    '-12.50' becomes '12.50'; NULL, blank and junk stay as they are.
    """
    raw = _col(c)
    b = normalize_blank(raw)
    numeric = (b != "") & b.rlike(PLAIN_NUMBER)
    return F.when(numeric, F.regexp_replace(b, "^[+-]", "")).otherwise(raw)


DIFF_LABEL = "不一致"
MESSAGE_LEFT = "不一致：平台表="
MESSAGE_RIGHT = ", ERP表="


def difference_message(left: Column, right: Column, differs: Column | None = None) -> Column:
    """The report's message for a difference, or '' when values agree."""
    msg = F.concat(F.lit(MESSAGE_LEFT), F.coalesce(left, F.lit("")), F.lit(MESSAGE_RIGHT), F.coalesce(right, F.lit("")))
    if differs is None:
        return msg
    return F.when(differs, msg).otherwise(F.lit(""))
