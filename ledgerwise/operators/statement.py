"""Counterparty statements over a journal and a voucher list.

Journal lines whose voucher is listed are kept; debits and credits are summed
per (unit, counterparty) and every pair is set beside its mirror pair
(counterparty, unit).  The voucher filter is a semi join, so list repeats add
nothing and no voucher list reaches the driver; the sums are hash aggregates
with map-side partial aggregation, so a unit holding a large share of all
lines is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwise.operators.ordering import global_rank
from ledgerwise.session import written_table

JOURNAL_REQUIRED = ["voucher_no", "unit", "counterparty", "debit", "credit"]
VOUCHER_REQUIRED = ["voucher_no"]
TOTAL_TYPE = "decimal(28,2)"


class MissingJournalColumns(ValueError):
    """The journal or the voucher list lacks a required column."""


def missing_columns(journal: DataFrame, vouchers: DataFrame) -> list[tuple[str, str]]:
    """(table, column) pairs required by the statement and absent."""
    out = [("voucher_refs", c) for c in VOUCHER_REQUIRED if c not in vouchers.columns]
    out += [("journal_lines", c) for c in JOURNAL_REQUIRED if c not in journal.columns]
    return out


def check_columns(journal: DataFrame, vouchers: DataFrame) -> None:
    missing = missing_columns(journal, vouchers)
    if missing:
        raise MissingJournalColumns(f"required columns absent: {missing}")


def exact_amounts(df: DataFrame, cols=("debit", "credit"), dtype: str = "decimal(18,2)") -> DataFrame:
    """Amount columns as exact decimals; text is cast, blank is NULL, junk raises under ANSI."""
    out = df
    for c in cols:
        if not df.schema[c].dataType.typeName().startswith("decimal"):
            value = F.nullif(F.trim(F.col(c)), F.lit("")) if df.schema[c].dataType.typeName() == "string" else F.col(c)
            out = out.withColumn(c, value.cast(dtype))
    return out


def kept_lines(journal: DataFrame, vouchers: DataFrame, on: str = "voucher_no") -> DataFrame:
    """Journal lines whose voucher equals a listed voucher exactly.

    Repeated journal lines all stay; repeats in the list add nothing; a NULL
    voucher never matches.
    """
    check_columns(journal, vouchers)
    listed = vouchers.select(F.col(on).cast("string").alias("_vno")).filter(F.col("_vno").isNotNull())
    kept = journal.join(listed, F.col(on).cast("string") == F.col("_vno"), "left_semi")
    return exact_amounts(kept)


def _sum0(c: str) -> Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast(TOTAL_TYPE)


def pair_totals(lines: DataFrame, unit: str = "unit", org: str = "counterparty", extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Debit, credit and line count per (unit, counterparty); NULL names left out."""
    named = lines.filter(F.col(unit).isNotNull() & F.col(org).isNotNull())
    return named.groupBy(*extra_keys, F.col(unit).alias("unit"), F.col(org).alias("org")).agg(
        _sum0("debit").alias("debit"), _sum0("credit").alias("credit"), F.count(F.lit(1)).alias("lines")
    )


def mirror_pairs(totals: DataFrame, extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """Each (unit, org) beside the totals of (org, unit).

    An absent mirror gives NULL names and zero amounts; (A, A) mirrors itself.
    Both directions of a pair meet in one group, so totals are read once.
    """
    swapped = F.col("unit") > F.col("org")
    total = F.struct("unit", "org", "debit", "credit")
    pairs = totals.groupBy(*extra_keys, F.least("unit", "org").alias("_low"), F.greatest("unit", "org").alias("_high")).agg(
        F.max(F.when(~swapped, total)).alias("one"), F.max(F.when(swapped, total)).alias("other"))
    other = F.when(F.col("_low") == F.col("_high"), F.col("one")).otherwise(F.col("other"))
    side = lambda own, mirror: F.struct(own.alias("own"), mirror.alias("mirror"))
    sides = pairs.select(*extra_keys, F.explode(F.array(side(F.col("one"), other), side(F.col("other"), F.col("one")))).alias("side"))
    zero = F.lit(0).cast(TOTAL_TYPE)
    return sides.where("side.own is not null").select(
        *extra_keys, "side.own.*", F.col("side.mirror.unit").alias("mirror_unit"), F.col("side.mirror.org").alias("mirror_org"),
        F.coalesce("side.mirror.debit", zero).alias("mirror_debit"), F.coalesce("side.mirror.credit", zero).alias("mirror_credit"))


def counterparty_statement(journal: DataFrame, vouchers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(detail lines, statement) for a journal and a voucher list."""
    detail = kept_lines(journal, vouchers)
    statement = mirror_pairs(pair_totals(detail))
    return detail, statement


def intercompany_mismatches(statement: DataFrame) -> DataFrame:
    """Pairs (unit ≠ org) whose amounts do not offset the mirror pair's."""
    s = statement.filter(F.col("unit") != F.col("org"))
    gap_d = (F.col("debit") - F.col("mirror_credit")).cast("decimal(29,2)")
    gap_c = (F.col("credit") - F.col("mirror_debit")).cast("decimal(29,2)")
    return s.filter((gap_d != 0) | (gap_c != 0)).select(
        "unit", "org", gap_d.alias("debit_gap"), gap_c.alias("credit_gap"), F.col("mirror_unit").isNotNull().alias("has_mirror"))


def voucher_coverage(journal: DataFrame, vouchers: DataFrame) -> DataFrame:
    """Listed vouchers found in the journal, listed only, and journal only,
    with their journal line counts and amounts."""
    spark = journal.sparkSession
    per_voucher = journal.filter(F.col("voucher_no").isNotNull()).groupBy(F.col("voucher_no").cast("string").alias("v")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("debit").alias("debit"), F.sum("credit").alias("credit"))
    listed = vouchers.filter(F.col("voucher_no").isNotNull()).select(F.col("voucher_no").cast("string").alias("v")).distinct().withColumn("_in", F.lit(True))
    both = per_voucher.join(listed, "v", "full_outer")
    status = (
        F.when(F.col("_in").isNotNull() & F.col("lines").isNotNull(), F.lit("found"))
        .when(F.col("_in").isNotNull(), F.lit("list_only"))
        .otherwise(F.lit("journal_only"))
    )
    agg = both.groupBy(status.alias("status")).agg(
        F.count(F.lit(1)).alias("vouchers"), F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"),
        _sum0("debit").alias("debit"), _sum0("credit").alias("credit"))
    base = spark.createDataFrame([("found",), ("list_only",), ("journal_only",)], "status string")
    zero = F.lit(0).cast(TOTAL_TYPE)
    return base.join(agg, "status", "left").select(
        "status", F.coalesce("vouchers", F.lit(0)).cast("long").alias("vouchers"), F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
        F.coalesce("debit", zero).alias("debit"), F.coalesce("credit", zero).alias("credit"))


def late_lines(journal: DataFrame, days: int = 7) -> DataFrame:
    """Lines that arrived more than ``days`` days after their posting date
    (midnight UTC), with the delay in whole hours."""
    posted = F.unix_date("posting_date").cast("long") * F.lit(86_400_000_000)
    arrived = F.unix_micros("loaded_at")
    late = journal.filter(arrived > posted + F.lit(days * 86_400_000_000))
    return late.select("line_id", "voucher_no", "unit", "posting_date", "loaded_at",
                       F.floor((arrived - posted) / F.lit(3_600_000_000)).cast("long").alias("delay_hours"))


def as_text(df: DataFrame, session_tz: str = "UTC") -> DataFrame:
    """Every value as the text a spreadsheet export would hold; NULL stays NULL.

    Decimals are plain, dates ``YYYY-MM-DD`` and timestamps UTC
    ``YYYY-MM-DD HH:MM:SS`` (a fraction only when non-zero).
    """
    cols = []
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    for f in df.schema.fields:
        t = f.dataType.typeName()
        c = F.col(f"`{f.name}`")
        if t == "timestamp":
            c = epoch + F.make_dt_interval(secs=F.unix_micros(c).cast("decimal(20,0)") / F.lit(1_000_000).cast("decimal(7,0)"))
            c = c.cast("string")
        else:
            c = c.cast("string")
        cols.append(c.alias(f.name))
    return df.select(*cols)


def duplicate_lines(journal: DataFrame, keys=("voucher_no", "line_item")) -> DataFrame:
    """Line keys occurring more than once, with row and distinct-row counts.

    Repeated keys are found with a partially aggregated count; only the rows
    of those keys are then compared whole, so the journal is not shuffled row
    by row to count distinct rows of keys that occur once.
    """
    counts = journal.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1")
    dup_keys = counts.select(*[F.col(k).alias(f"_d{i}") for i, k in enumerate(keys)])
    cond = None
    for i, k in enumerate(keys):
        c = journal[k].eqNullSafe(dup_keys[f"_d{i}"])
        cond = c if cond is None else cond & c
    repeated = journal.join(dup_keys, cond, "left_semi")
    whole = F.struct(*[F.col(f"`{c}`") for c in journal.columns])
    distinct = repeated.groupBy(*[F.col(k).alias(f"_d{i}") for i, k in enumerate(keys)]).agg(
        F.count_distinct(whole).alias("distinct_rows"))
    jcond = None
    for i, k in enumerate(keys):
        c = counts[k].eqNullSafe(distinct[f"_d{i}"])
        jcond = c if jcond is None else jcond & c
    return counts.join(distinct, jcond, "inner").select(*[counts[k] for k in keys], counts["rows"].cast("long").alias("rows"),
                                                        F.col("distinct_rows").cast("long"))


def confirmation_balances(statement: DataFrame) -> DataFrame:
    """Per pair of different parties: its balance, the same balance as the
    other side's lines show it (0 without any), and the gap between the two."""
    balance = (F.col("debit") - F.col("credit")).cast("decimal(29,2)")
    mirror = (F.col("mirror_credit") - F.col("mirror_debit")).cast("decimal(29,2)")
    return statement.filter(F.col("unit") != F.col("org")).select(
        "unit", "org", balance.alias("balance"), mirror.alias("mirror_balance"),
        (balance - mirror).cast("decimal(30,2)").alias("gap"), F.col("mirror_unit").isNotNull().alias("has_mirror"))


def match_lines(lines: DataFrame) -> DataFrame:
    """Lines between two different parties, each with the line that offsets it.

    A line of (A, B) and one of (B, A) with the opposite amount offset each
    other; within a pair and amount, lines meet in the order of posting date
    and line id, one to one.  ``matched_line_id`` is NULL for a line left over.

    Places within a pair and amount come from one ranking over range
    partitions, so no task holds all lines of a busy pair.
    """
    amount = (F.coalesce("debit", F.lit(0)) - F.coalesce("credit", F.lit(0))).cast("decimal(19,2)")
    between = lines.filter(F.col("unit") != F.col("counterparty")).select(
        "line_id", "voucher_no", "unit", F.col("counterparty").alias("org"), "posting_date", amount.alias("amount")).filter("amount <> 0")
    group = ["unit", "org", "amount"]
    ranked = written_table(global_rank(between, [*group, "posting_date", "line_id"]), "ranked-lines")
    placed = ranked.join(ranked.groupBy(*group).agg(F.min("rank").alias("_first")), group).withColumn("_place", F.col("rank") - F.col("_first"))
    partners = placed.select(F.col("org").alias("unit"), F.col("unit").alias("org"), (-F.col("amount")).cast("decimal(19,2)").alias("amount"),
                             "_place", F.col("line_id").alias("matched_line_id"))
    return placed.join(partners, [*group, "_place"], "left").select(
        "line_id", "voucher_no", "unit", "org", "posting_date", "amount", "matched_line_id")


def disputed_balances(letters: DataFrame, replies: DataFrame) -> DataFrame:
    """Letters (``unit``, ``org``, ``balance``) that the replies to them contradict.

    Each account ``book`` of ``org`` confirms its share; of its replies the
    latest that states a balance counts, by ``replied_on`` and then
    ``reply_id``.  The shares' sum is the confirmed balance.
    """
    latest = replies.where("confirmed_balance is not null").groupBy("unit", "org", "book").agg(
        F.max(F.struct("replied_on", "reply_id", "confirmed_balance")).alias("last"))
    confirmed = latest.groupBy("unit", "org").agg(
        F.sum("last.confirmed_balance").alias("confirmed_balance"), F.max("last.replied_on").alias("replied_on"))
    gap = F.col("balance") - F.col("confirmed_balance")
    return letters.join(confirmed, ["unit", "org"]).where(gap != 0).select(
        "unit", "org", F.col("balance").cast("decimal(29,2)").alias("balance"), F.col("confirmed_balance").cast("decimal(28,2)").alias("confirmed_balance"),
        gap.cast("decimal(30,2)").alias("difference"), "replied_on")
