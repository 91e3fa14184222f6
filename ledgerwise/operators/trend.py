"""How the status of each key develops over successive comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.operators import rules as R
from ledgerwise.operators.reconcile import DIFFERENT, Lookups, Reconciliation


def status_trend(left: DataFrame, right: DataFrame, rules: R.RuleSet, lookups: Lookups, day: str = "exported_on",
                 ids: tuple[str, ...] = ("src_file", "src_row")) -> DataFrame:
    """One row per key and export date that both ledgers have.

    ``left`` and ``right`` hold successive exports, told apart by ``day``; the
    date joins the match key, so one pass compares them all.  Beside status and
    number of differing fields: ``run``, the comparisons in a row with this
    status; ``repeated_fields``, the rules that also differed in the comparison
    before; ``times_different``, the comparisons so far with a difference.
    """
    days = left.select(day).distinct().join(right.select(day).distinct(), day, "left_semi")
    # One row per export date: a few rows, numbered in one task.
    days = days.withColumn("_n", F.row_number().over(Window.orderBy(day)))
    on_days = lambda df: df.join(days.select(day), day, "left_semi").withColumn(day, F.col(day).cast("string"))
    per_day = R.Rule(0, day, day, None, None, True, None, R.Comparison(R.KEY))
    compared = Reconciliation(on_days(left), on_days(right), R.RuleSet((*rules.rules, per_day)), lookups, ids, ids)
    status = compared.key_status(with_flags=True, valid_only=True)
    keys = compared.key_cols[:-1]
    status = status.withColumn(day, F.col(compared.key_cols[-1]).cast("date")).join(days, day)

    over = Window.partitionBy(*keys).orderBy("_n")
    just_before = F.coalesce(F.lag("_n").over(over) == F.col("_n") - 1, F.lit(False))
    flags = [F.col(f"diff_{i}") for i in range(len(rules.fields))]
    again = sum(((f & F.lag(f).over(over)).cast("int") for f in flags), F.lit(0))
    staged = status.select(
        "*", F.when(just_before & (F.lag("status").over(over) == F.col("status")), F.lit(0)).otherwise(F.lit(1)).alias("_new"),
        F.when(just_before, again).otherwise(F.lit(0)).cast("int").alias("repeated_fields"),
        F.count_if(F.col("status") == DIFFERENT).over(over).cast("int").alias("times_different"))
    staged = staged.withColumn("_run", F.sum("_new").over(over))
    run = F.row_number().over(Window.partitionBy(*keys, "_run").orderBy("_n")).cast("int")
    key = F.col(keys[0]) if len(keys) == 1 else F.concat_ws(" + ", *keys)
    return staged.select(key.alias("match_key"), day, "status", "differing_fields", run.alias("run"), "repeated_fields", "times_different")
