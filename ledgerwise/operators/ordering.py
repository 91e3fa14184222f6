"""Distributed ordering: consecutive ranks without a single-task window."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def global_rank(df: DataFrame, order_by: list[str], name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add 1-based consecutive ranks in ``order_by`` order (ties broken by
    row content is the caller's job: the order should be unique).

    The rows are range-partitioned and sorted, then each partition's local
    row numbers are shifted by the row counts of the partitions before it.
    Only one count per partition is brought together, so no task ever holds
    more than its own range.  The partitioned rows are checkpointed so that
    counts and ranks come from the same partitioning.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    from ledgerwise.session import reliable_checkpoint

    ranged = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by).withColumn("_pid", F.spark_partition_id())
    ranged = reliable_checkpoint(ranged)
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order_by)))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, so the running sum and the
    # broadcast below are cheap.
    offsets = counts.select("_pid", (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    offsets = F.broadcast(offsets.select("_pid", F.coalesce("_off", F.lit(0)).alias("_off")))
    ranked = local.join(offsets, "_pid").withColumn(name, (F.col("_off") + F.col("_local")).cast("long"))
    return ranked.drop("_pid", "_local", "_off")


def weighted_quantiles(values: DataFrame, value: str, weight: str, qs, partitions: int | None = None) -> DataFrame:
    """Exact weighted quantiles ``(q, value)``: for each q the smallest value
    whose cumulative weight reaches ``q`` times the total weight.

    Equal values are combined first (partial aggregation), then the distinct
    values are range-partitioned and sorted; cumulative weights are local
    running sums shifted by the totals of the partitions before, as in
    :func:`global_rank`.
    """
    spark = values.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    from ledgerwise.session import reliable_checkpoint

    grouped = values.groupBy(F.col(value).alias("_v")).agg(F.sum(weight).alias("_w"))
    ranged = grouped.repartitionByRange(n, "_v").sortWithinPartitions("_v").withColumn("_pid", F.spark_partition_id())
    ranged = reliable_checkpoint(ranged)
    sums = ranged.groupBy("_pid").agg(F.sum("_w").alias("_s"))
    offsets = sums.select("_pid", F.coalesce(F.sum("_s").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                                             F.lit(0)).alias("_off"), F.sum("_s").over(Window.partitionBy()).alias("_total"))
    local = ranged.withColumn("_cum", F.sum("_w").over(Window.partitionBy("_pid").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)))
    cum = local.join(F.broadcast(offsets), "_pid").select("_v", (F.col("_off") + F.col("_cum")).alias("_c"), "_total")
    picks = cum.agg(*[F.min(F.when(F.col("_c") >= F.lit(q) * F.col("_total"), F.col("_v"))).alias(f"q{i}") for i, q in enumerate(qs)])
    items = [F.struct(F.lit(float(q)).alias("q"), F.col(f"q{i}").alias("value")) for i, q in enumerate(qs)]
    return picks.select(F.inline(F.array(*items)))
