"""Jobs give whole results whatever the order, layout and spelling of their input."""

import datetime as dt
import os
import shutil
import tempfile
from collections import Counter

from ledgerwise.operators import statement as S
from ledgerwise.plans import assets, statements, streams
from ledgerwise.streaming import journal as J


def folder_journal(spark, small) -> str:
    """A folder of tables whose journal is a folder of part files."""
    folder = tempfile.mkdtemp(prefix="lw-parts-")
    journal = spark.read.parquet(os.path.join(small, "journal_lines.parquet"))
    journal.repartition(3).write.parquet(f"{folder}/journal_lines.parquet")
    shutil.copy(os.path.join(small, "voucher_refs.parquet"), folder)
    return folder


def test_streams_read_a_journal_of_part_files(spark, small):
    folder = folder_journal(spark, small)
    streamed = streams.journal_stream_statement(spark, folder)
    batch = statements.counterparty_statement(spark, folder)
    assert Counter(map(tuple, streamed.select(*batch.columns).collect())) == Counter(map(tuple, batch.collect()))
    lines = spark.read.parquet(f"{folder}/journal_lines.parquet")
    kept = streams.journal_stream_dedup(spark, folder)
    assert kept.columns == lines.columns
    assert Counter(r.line_id for r in kept.select("line_id").collect()) == Counter(r.line_id for r in lines.select("line_id").distinct().collect())


def test_lines_of_an_old_file_delivered_last_are_kept(spark):
    land, base = tempfile.mkdtemp(prefix="lw-late-"), tempfile.mkdtemp(prefix="lw-late-out-")
    schema = "line_id long, loaded_at timestamp"
    new, old = dt.datetime(2025, 6, 1, 12), dt.datetime(2025, 1, 1, 12)
    for rows in ([(1, new), (2, new)], [(3, old), (1, new)], [(3, old), (4, old)]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(land)
        J.start_dedup_stream(J.journal_stream(spark, land, spark.createDataFrame([], schema).schema), f"{base}/lines", f"{base}/ckpt").awaitTermination()
    got = J.unique_lines(spark, f"{base}/lines", spark.createDataFrame([], schema).schema)
    assert sorted(r.line_id for r in got.collect()) == [1, 2, 3, 4]


def test_a_file_added_to_a_ledger_changes_the_summary(spark, small):
    folder = tempfile.mkdtemp(prefix="lw-grown-")
    for name in os.listdir(small):
        if name != "platform_assets.parquet":
            os.symlink(os.path.join(small, name), os.path.join(folder, name))
    ledger = spark.read.parquet(os.path.join(small, "platform_assets.parquet"))
    ledger.write.partitionBy("dep_method").parquet(f"{folder}/platform_assets.parquet")
    before = assets.reconciliation_summary(spark, folder).collect()[0].left_rows
    ledger.write.mode("append").partitionBy("dep_method").parquet(f"{folder}/platform_assets.parquet")
    assert assets.reconciliation_summary(spark, folder).collect()[0].left_rows == 2 * before


def test_blank_amounts_are_null_and_timestamps_utc(spark):
    df = spark.createDataFrame([(" ", "1.5")], "debit string, credit string")
    row = S.exact_amounts(df).collect()[0]
    assert row.debit is None and str(row.credit) == "1.50"
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        moment = spark.sql("select timestamp '2025-03-09 02:30:00 UTC' as t")
        assert S.as_text(moment, "America/New_York").collect()[0].t == "2025-03-09 02:30:00"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
