"""Computing new columns from Arrow batches while the other columns pass through."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

# A function from some columns of a batch to the values of the new columns.
BatchFunction = Callable[[pa.RecordBatch], list[pa.Array]]

# Batches of long texts are handed on in parts of about this size, or of single rows; bounds
# the memory that new columns take, here and where Spark reads them.
PART_BYTES = 4 << 20


def add_columns(df: DataFrame, new: str, make: Callable[[], BatchFunction]) -> DataFrame:
    """``df`` with the columns of the schema text ``new``; columns of these names that it
    already has are replaced. ``make`` runs once in every task and returns the function
    applied to each part of a batch, so that tables it builds are shared by the parts."""
    fields = T._parse_datatype_string(new).fields
    names = {f.name.lower() for f in fields}
    kept = [i for i, f in enumerate(df.schema.fields) if f.name.lower() not in names]
    schema = T.StructType([df.schema.fields[i] for i in kept] + fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in batches:
            rows = max(1, len(batch) * PART_BYTES // max(batch.nbytes, PART_BYTES))
            for start in range(0, len(batch), rows):
                part = batch.slice(start, rows)
                columns = [part.column(i) for i in kept] + function(part)
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return df.mapInArrow(run, schema)


def text_groups(texts: pa.Array, max_chars: int) -> Iterator[list[str]]:
    """The texts in order (null: empty), as lists of about ``max_chars`` characters."""
    group: list[str] = []
    chars = 0
    for text in texts:
        value = text.as_py() or ""
        group.append(value)
        chars += len(value)
        if chars >= max_chars:
            yield group
            group, chars = [], 0
    if group:
        yield group
