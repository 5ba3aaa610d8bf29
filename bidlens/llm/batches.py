"""Arrow helpers shared by the text operators: computed columns beside a table's own columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from bidlens.session import ARROW_ROWS_KEY, apply_recommended

# Text handled at once by one Python worker; a longer single text is handled alone.
SLICE_BYTES = 8 << 20


def arrow_schema(fields: str) -> pa.Schema:
    """The Arrow schema of a DDL string, made on the driver; tasks can't parse DDL."""
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(StructType.fromDDL(fields))


def slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cuts a batch into runs of rows whose texts add up to about ``limit`` bytes."""
    texts = batch.column(column)
    if texts.nbytes <= limit:
        yield batch
        return
    start, size = 0, 0
    for i, n in enumerate(pc.binary_length(texts).to_pylist()):
        size += n or 0
        if size >= limit:
            yield batch.slice(start, i + 1 - start)
            start, size = i + 1, 0
    if start < batch.num_rows:
        yield batch.slice(start)


def text_bytes(batch: pa.RecordBatch, column: str) -> list[bytes]:
    """The texts as UTF-8 bytes; null is the empty text."""
    return [x or b"" for x in batch.column(column).cast(pa.binary()).to_pylist()]


def sampled_values(df: DataFrame, id_column: str, value_column: str, most: int) -> list[str]:
    """At most ``most`` values of rows chosen by a hash of their id, for fitting a model on the driver.

    Ids are chosen first, so that no other row's value leaves its task.
    """
    ids = df.where(F.col(id_column).isNotNull()).select(id_column).distinct().orderBy(F.xxhash64(id_column), id_column).limit(most)
    rows = df.select(id_column, value_column).join(F.broadcast(ids), id_column).select(value_column).limit(most).collect()
    return sorted(row[0] for row in rows if row[0])


def with_computed(
    df: DataFrame, column: str, compute: Callable[[list[bytes]], list[list]], fields: str, keep: list[str] | None = None
) -> DataFrame:
    """The table with columns that ``compute`` derives from whole texts.

    ``compute`` gets texts as UTF-8 bytes and returns one list per new field.
    ``fields`` is a DDL string. Kept columns (all, unless ``keep`` names
    some) that share a name with a new field are replaced by it.
    """
    apply_recommended(df.sparkSession, [ARROW_ROWS_KEY])
    added = StructType.fromDDL(fields)
    new = {f.name.lower() for f in added}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in new]
    # A kept text is sent to the Python worker once.
    text = column if column in kept else "_text"
    source = df.select(*[df[c] for c in kept], *([] if column in kept else [df[column].alias("_text")]))
    schema = StructType([f for f in source.schema if f.name != "_text"] + list(added))

    types = arrow_schema(fields).types

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                values = compute(text_bytes(part, text))
                arrays = [part.column(c) for c in kept] + [pa.array(v, t) for v, t in zip(values, types, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, names=schema.names)
        # Workers outlive their tasks; what one no longer needs goes back to the machine.
        pa.default_memory_pool().release_unused()

    return source.mapInArrow(run, schema)
