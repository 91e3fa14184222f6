"""Column helpers: ASCII lower case, and columns computed one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from ledgerwise.llm.words import slices


def ascii_lower(text: Column) -> Column:
    """``text`` with the letters A to Z in lower case and all others as they are."""
    # Text of ASCII only takes the faster function; the result is the same.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def add_columns(
    df: DataFrame,
    text: str,
    new: str,
    compute: Callable[[pa.RecordBatch], dict[str, pa.Array]],
    drop: Iterable[str] = (),
    most: int = 4 << 20,
) -> DataFrame:
    """``df`` with the columns of the DDL schema ``new``.

    ``compute`` gets runs of rows with about ``most`` bytes in the column
    ``text`` and returns the new columns.  An incoming column whose name
    equals a new one, upper and lower case alike, is replaced; columns named
    in ``drop`` are read but not returned.
    """
    added = _parse_datatype_string(new)
    gone = {f.name.lower() for f in added} | {c.lower() for c in drop}
    kept = [f for f in df.schema if f.name.lower() not in gone]
    names = [f.name for f in kept]
    schema = StructType(kept + [StructField(f.name, f.dataType) for f in added])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text, most):
                out = compute(part)
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in names] + [out[f.name] for f in added],
                    names + [f.name for f in added])

    return df.mapInArrow(run, schema)
