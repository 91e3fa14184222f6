"""Lookup sheets: category codes, an enum map and allowed flag sets.

Each loader turns a dirty sheet into a clean map with one row per name, so a
lookup join can never multiply ledger rows.  Spark chooses the join by the
maps' sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwise.functions.text import normalize_blank, strip_ws

def category_map(sheet: DataFrame, name: str = "category_full_name", code: str = "category_map_code",
                 order: str = "row_no") -> DataFrame:
    """One code per category full name: the first row's stripped code.

    Rows whose code is NULL or blank are ignored; names are exact text.
    """
    code_s = strip_ws(F.col(code))
    kept = sheet.filter(F.col(name).isNotNull() & code_s.isNotNull() & (code_s != ""))
    return kept.groupBy(F.col(name).alias("name")).agg(F.min_by(code_s, F.col(order)).alias("code"))


def enum_map(sheet: DataFrame, name: str = "voltage_name", code: str = "voltage_code", order: str = "row_no") -> DataFrame:
    """Name → code with both sides stripped; the last duplicate name wins."""
    kept = sheet.filter(F.col(name).isNotNull() & F.col(code).isNotNull())
    return kept.groupBy(strip_ws(F.col(name)).alias("name")).agg(F.max_by(strip_ws(F.col(code)), F.col(order)).alias("code"))


def allowed_sets(sheet: DataFrame, code: str = "platform_system_code", flags: str = "allowed_abc_flags") -> DataFrame:
    """Per code, the sorted distinct flags it allows.

    Flags are split on a bar without trimming, so 'A| B' allows 'A' and ' B'.
    """
    kept = sheet.filter(F.col(code).isNotNull() & F.col(flags).isNotNull())
    pieces = kept.select(F.col(code).alias("code"), F.explode(F.split(F.col(flags), r"\|", -1)).alias("flag"))
    return pieces.groupBy("code").agg(F.sort_array(F.collect_set("flag")).alias("allowed"))


def lookup_code(df: DataFrame, value: Column, mapping: DataFrame, out: str = "mapped_code") -> DataFrame:
    """Attach the code of ``value`` from a clean ``(name, code)`` map.

    The map has one row per name, so the row count never changes.  ``out`` is
    NULL when the value is not in the map.
    """
    m = mapping.select(F.col("name").alias("_lk_name"), F.col("code").alias(out))
    return df.join(m, value == F.col("_lk_name"), "left").drop("_lk_name")


def category_code_lookup(ledger: DataFrame, mapping: DataFrame, category: str = "asset_category",
                         ids: tuple[str, ...] = ("src_file", "src_row")) -> DataFrame:
    """Each ledger row with the code of its category name, else the name."""
    name_b = normalize_blank(F.col(category))
    with_code = lookup_code(ledger.select(*ids, category), name_b, mapping, out="_code")
    return with_code.select(
        *ids,
        F.col(category).alias("category_name"),
        F.coalesce(F.col("_code"), normalize_blank(F.col(category))).alias("category_code"),
        F.col("_code").isNotNull().alias("mapped"),
    )
