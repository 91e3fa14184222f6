"""Counterparty statement jobs over ``journal_lines`` and ``voucher_refs``.

Every public function takes ``(spark, folder)`` with the tables stored as
``<name>.parquet`` in ``folder`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.operators import statement as S
from ledgerwise.operators.graph import connected_components
from ledgerwise.operators.ordering import global_rank
from ledgerwise.session import written_table
from ledgerwise.sources.tables import read_table

JOURNAL_REQUIRED = S.JOURNAL_REQUIRED
VOUCHER_REQUIRED = S.VOUCHER_REQUIRED


def _journal(spark, folder):
    return read_table(spark, folder, "journal_lines")


def _vouchers(spark, folder):
    return read_table(spark, folder, "voucher_refs")


def statement_detail_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Journal lines whose voucher is listed, every copy, amounts exact."""
    return S.kept_lines(_journal(spark, folder), _vouchers(spark, folder))


def pair_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Debit, credit and line count per (unit, counterparty) over kept journal lines."""
    return S.pair_totals(statement_detail_lines(spark, folder))


def statement(spark: SparkSession, folder: str) -> DataFrame:
    """Per (unit, counterparty): debit and credit beside the mirror pair's (lazy)."""
    _, st = S.counterparty_statement(_journal(spark, folder), _vouchers(spark, folder))
    return st


def counterparty_statement(spark: SparkSession, folder: str) -> DataFrame:
    """The statement, written sorted by unit then counterparty (a range-
    partitioned sort) to the shared work folder, and read back."""
    return written_table(statement(spark, folder).orderBy("unit", "org"), "counterparty-statement")


def ordered_statement(spark: SparkSession, folder: str) -> DataFrame:
    """The statement with its 1-based presentation rank by unit, then org."""
    ranked = global_rank(statement(spark, folder), ["unit", "org"])
    return ranked.select("rank", "unit", "org", "debit", "credit", "mirror_unit", "mirror_org", "mirror_debit", "mirror_credit")


def intercompany_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs (unit ≠ counterparty) whose amounts do not offset the mirror pair's."""
    return S.intercompany_mismatches(statement(spark, folder))


def intercompany_line_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Kept lines between two parties, paired off with the lines that offset them."""
    return S.match_lines(statement_detail_lines(spark, folder))


def monthly_counterparty_statement(spark: SparkSession, folder: str) -> DataFrame:
    """The statement per posting month; mirrors come from the same month."""
    lines = statement_detail_lines(spark, folder).withColumn("month", F.trunc("posting_date", "month"))
    totals = S.pair_totals(lines, extra_keys=("month",))
    m = S.mirror_pairs(totals, extra_keys=("month",))
    return m.select("month", "unit", "org", "debit", "credit", "mirror_debit", "mirror_credit")


def voucher_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Listed vouchers found in the journal, listed only, and journal only, with lines and amounts."""
    return S.voucher_coverage(_journal(spark, folder), _vouchers(spark, folder))


def late_journal_lines(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """Journal lines that arrived more than ``days`` days after their posting date."""
    return S.late_lines(_journal(spark, folder), days)


def journal_as_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every journal value as the text a spreadsheet export holds."""
    tz = spark.conf.get("spark.sql.session.timeZone")
    return S.as_text(_journal(spark, folder), tz)


def duplicate_journal_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Journal line keys (voucher, line number) occurring more than once."""
    return S.duplicate_lines(_journal(spark, folder))


def counterparty_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Connected groups of units and counterparties linked by kept lines."""
    lines = statement_detail_lines(spark, folder).filter(F.col("unit").isNotNull() & F.col("counterparty").isNotNull())
    edges = lines.select(F.col("unit").alias("src"), F.col("counterparty").alias("dst")).distinct()
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component").select(F.col("node").alias("party"), F.col("component").alias("group_id"),
                                                F.col("group_size").cast("long"))


def approx_top_counterparties(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The heaviest counterparties by kept lines.

    Counts are exact hash-aggregate counts (which meet any error allowance);
    the top ``k`` are taken with a per-partition top-k merge.
    """
    lines = statement_detail_lines(spark, folder).filter(F.col("counterparty").isNotNull())
    counts = lines.groupBy(F.col("counterparty").alias("org")).agg(F.count(F.lit(1)).alias("approx_lines"))
    return counts.orderBy(F.col("approx_lines").desc(), F.col("org")).limit(k)
