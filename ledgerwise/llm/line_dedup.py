"""Lines that many documents share, dropped from all of them.

A line's key is the line without the ASCII white space at its ends and with
ASCII letters in lower case.  Lines are exploded to hashes of their keys, each
hash counts the distinct documents that have it, and lines whose key stands in
``documents`` of them or more go.  What stays is put together in its old order
from the runs between the positions of dropped lines.

Only hashes and positions are exploded, never the texts.  Blank lines have no
key and always stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.columns import ascii_lower
from ledgerwise.session import written_table

#: A key is hot when a document in so many has it.  There are then at most so
#: many times a document's mean number of lines, few enough to broadcast.
HOT = 1000
_SPACES = " \t\n\v\f\r"


def _lines(text: str) -> Column:
    """Lines of a text; a null or empty one has one empty line."""
    return F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)


def _key(line: Column) -> Column:
    """A line's key, '' for a blank line."""
    return ascii_lower(F.btrim(line, F.lit(_SPACES)))


def _key_hashes(text: str) -> Column:
    """64-bit hashes of the keys of a text's lines, null for blank ones."""
    return F.transform(F.transform(_lines(text), _key), lambda key: F.when(key != "", F.xxhash64(key)))


def _without(lines: Column, dropped: Column) -> Column:
    """The runs of ``lines`` between the ascending, 0-based positions ``dropped``."""
    begins = F.concat(F.array(F.lit(0)), F.transform(dropped, lambda p: p + 1))
    # Binding the lines to a lambda's variable splits the text once, not once for each run.
    runs = lambda all_: F.flatten(F.zip_with(begins, F.concat(dropped, F.array(F.size(all_))), lambda a, b: F.slice(all_, a + 1, b - a)))
    return F.transform(F.array(lines), runs)[0]


def drop_shared_lines(docs: DataFrame, documents: int = 10, text: str = "text", id: str = "doc_id") -> DataFrame:
    """``docs`` without the lines that at least ``documents`` documents have.

    ``text`` holds the other lines, joined by a line feed; ``n_lines`` and
    ``n_dropped`` count lines before and dropped, and replace columns of these
    names.  Rows with one ``id`` count as one document, rows without an id as
    one for each text.  Every row is returned; a null text becomes empty.
    """
    rows = docs.drop("n_lines", "n_dropped").withColumn("_same", F.xxhash64(text))
    found = rows.select(F.col(id).alias("_id"), "_same", F.posexplode(_key_hashes(text)).alias("_at", "_key")).where("_key is not null")
    shared = found.groupBy("_key").agg(F.count_distinct(F.struct("_id", F.when(F.col("_id").isNull(), F.col("_same")))).alias("_n"))
    shared = written_table(shared.where(F.col("_n") >= documents), "shared-lines")
    # The lines of very common keys are dealt to many tasks, each with about a thousandth of the documents.
    buckets = F.ceil(F.col("_n") * HOT / max(docs.count(), 1)).cast("int")
    common = shared.select("_key", buckets.alias("_buckets"))
    hot = F.broadcast(common.where("_buckets > 1"))
    dealt = found.join(hot, "_key", "left").withColumn("_bucket", F.coalesce(F.pmod("_same", "_buckets"), F.lit(0)).cast("int")).drop("_buckets")
    repeated = common.select("_key", F.explode(F.sequence(F.lit(0), F.col("_buckets") - 1)).alias("_bucket"))
    dropped = dealt.join(repeated, ["_key", "_bucket"]).groupBy("_id", "_same").agg(F.array_sort(F.collect_set("_at")).alias("_dropped"))
    # Rows that share both id and text have their dropped lines at the same positions.
    at = dropped.withColumnRenamed("_same", "_text")
    joined = rows.join(at, F.col(id).eqNullSafe(F.col("_id")) & (F.col("_same") == F.col("_text")), "left")
    gone = F.coalesce("_dropped", F.array().cast("array<int>"))
    counted = joined.withColumn("n_lines", F.size(_lines(text)).cast("long")).withColumn("n_dropped", F.size(gone).cast("long"))
    kept = F.when(F.size(gone) == 0, F.coalesce(text, F.lit(""))).otherwise(F.array_join(_without(_lines(text), gone), "\n"))
    return counted.withColumn(text, kept).select(*rows.drop("_same").columns, "n_lines", "n_dropped")
