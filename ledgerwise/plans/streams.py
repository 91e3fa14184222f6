"""Streaming jobs over the ``journal_lines`` table of a folder.

The table's files are read as a stream (as a landing folder would deliver
them); output and checkpoints go to a new folder under the session's shared
checkpoint folder.  Each function runs its query until every available file
has been processed and returns the resulting table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwise.session import work_folder
from ledgerwise.sources.tables import read_table, table_path
from ledgerwise.streaming import journal as J


def _stream(spark: SparkSession, folder: str) -> DataFrame:
    schema = read_table(spark, folder, "journal_lines").schema
    # As a pattern that only its own name matches, the path may be a file or a folder.
    path = table_path(folder, "journal_lines")
    return J.journal_stream(spark, f"{path[:-1]}[{path[-1]}]", schema)


def journal_stream_statement(spark: SparkSession, folder: str) -> DataFrame:
    """The counterparty statement kept current over the journal stream."""
    base = work_folder(spark, "journal-statement")
    vouchers = read_table(spark, folder, "voucher_refs")
    q = J.start_statement_stream(_stream(spark, folder), vouchers, f"{base}/statement", f"{base}/checkpoint")
    q.awaitTermination()
    return J.latest_statement(spark, f"{base}/statement")


def journal_stream_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One copy of every journal line, appended as lines arrive."""
    base = work_folder(spark, "journal-dedup")
    q = J.start_dedup_stream(_stream(spark, folder), f"{base}/lines", f"{base}/checkpoint")
    q.awaitTermination()
    return J.unique_lines(spark, f"{base}/lines", read_table(spark, folder, "journal_lines").schema)
