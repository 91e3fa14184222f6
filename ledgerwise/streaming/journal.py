"""Structured Streaming over arriving journal lines.

* :func:`start_statement_stream` keeps the counterparty statement current:
  arriving lines are semi-joined to the static voucher list, summed per
  (unit, counterparty) in the state store, and after every micro-batch the
  mirrored statement is written as a new version of a table.  Progress and
  state live under the checkpoint location, so a restarted query neither
  loses nor double-counts a line; a replayed batch rewrites its own version.
* :func:`start_dedup_stream` drops repeated arrivals of the same line.  Copies
  of a line are identical, arrival time included, so each micro-batch is
  compared with the lines already written for its own arrival days, however
  late its files come; a replayed batch rewrites its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StructField, StructType

from ledgerwise.operators import statement as S

#: Lines of one arrival day that one task writes.
DAY_LINES = 1_000_000
VERSION_COLUMN = "batch_id"
DAY_COLUMN = "arrival_day"


def journal_stream(spark: SparkSession, source: str, schema, glob: str | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Journal lines arriving as Parquet files in ``source``."""
    r = spark.readStream.schema(schema)
    if glob:
        r = r.option("pathGlobFilter", glob)
    if files_per_batch:
        r = r.option("maxFilesPerTrigger", files_per_batch)
    return r.parquet(source)


def start_statement_stream(lines: DataFrame, vouchers: DataFrame, out: str, checkpoint: str,
                           available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start the running statement; every batch writes ``out/batch_id=<n>``."""
    kept = S.kept_lines(lines, vouchers)
    named = kept.filter(F.col("unit").isNotNull() & F.col("counterparty").isNotNull())
    totals = named.groupBy(F.col("unit"), F.col("counterparty").alias("org")).agg(
        F.sum("debit").alias("_d"), F.sum("credit").alias("_c"), F.count(F.lit(1)).alias("lines"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        t = batch.select("unit", "org", F.coalesce("_d", F.lit(0)).cast(S.TOTAL_TYPE).alias("debit"),
                         F.coalesce("_c", F.lit(0)).cast(S.TOTAL_TYPE).alias("credit"))
        t.persist()  # the mirror join reads it twice
        try:
            # Overwriting its own version makes a replayed batch idempotent.
            S.mirror_pairs(t).write.mode("overwrite").parquet(f"{out.rstrip('/')}/{VERSION_COLUMN}={batch_id:012d}")
        finally:
            t.unpersist()

    w = totals.writeStream.outputMode("complete").foreachBatch(publish).option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


def latest_statement(spark: SparkSession, out: str) -> DataFrame:
    """The newest complete version written by :func:`start_statement_stream`."""
    versions = spark.read.parquet(out)
    latest = versions.agg(F.max(VERSION_COLUMN).alias("v")).collect()[0]["v"]
    return versions.filter(F.col(VERSION_COLUMN) == latest).drop(VERSION_COLUMN)


def start_dedup_stream(lines: DataFrame, out: str, checkpoint: str, key: str = "line_id", arrival: str = "loaded_at",
                       available_now: bool = True) -> StreamingQuery:
    """Keep one copy of each line in the table at ``out`` (see :func:`unique_lines`)."""

    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        dated = batch.withColumn(DAY_COLUMN, F.to_date(arrival))
        sizes = dated.groupBy(DAY_COLUMN).count().collect()
        # A day's lines meet in one task, or in a few for a long day, so that each day has few files.
        long_days = [(r[0], r[1] // DAY_LINES + 1) for r in sizes if r[1] > DAY_LINES]
        parts = spark.createDataFrame(long_days, "_day date, _parts long")
        dealt = dated.join(F.broadcast(parts), F.col(DAY_COLUMN).eqNullSafe(F.col("_day")), "left").withColumn(
            "_part", F.pmod(F.xxhash64(key), F.coalesce("_parts", F.lit(1))))
        together = [DAY_COLUMN, "_part"]
        new = dealt.repartition(*together).dropDuplicates([*together, key, arrival]).select(*dated.columns)
        if batch_id:
            days = [r[0] for r in sizes]
            schema = StructType([*dated.schema.fields, StructField(VERSION_COLUMN, LongType())])
            earlier = spark.read.schema(schema).parquet(out).where(
                (F.col(VERSION_COLUMN) < batch_id) & (F.col(DAY_COLUMN).isin(days) | F.col(DAY_COLUMN).isNull()))
            same = [new[c].eqNullSafe(earlier[c]) for c in (key, arrival)]
            new = new.join(earlier, same, "left_anti")
        new.write.mode("overwrite").partitionBy(DAY_COLUMN).parquet(f"{out.rstrip('/')}/{VERSION_COLUMN}={batch_id:012d}")

    w = lines.writeStream.foreachBatch(publish).option("checkpointLocation", checkpoint)
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def unique_lines(spark: SparkSession, out: str, schema: StructType) -> DataFrame:
    """The lines written by :func:`start_dedup_stream`, in the journal's columns."""
    stored = StructType([*schema.fields, StructField(DAY_COLUMN, DateType()), StructField(VERSION_COLUMN, LongType())])
    return spark.read.schema(stored).parquet(out).select(*schema.names)
