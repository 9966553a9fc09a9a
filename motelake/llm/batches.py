"""Apply NumPy functions to a text column in chunks whose size is independent of the partition size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from motelake.llm.arrays import sizes_to_bounds

CHUNK_BYTES = 2 << 20

ColumnData = dict[str, np.ndarray | pa.Array | list]
ChunkIterator = Iterator[tuple[pa.RecordBatch, list[bytes]]]


def apply_text_udf(
    func: Callable[[list[bytes]], ColumnData],
    schema: str,
    text_col: Column | str = "text",
) -> Column:
    """Apply ``func`` as an Arrow UDF that returns one struct per UTF-8 text. Nulls are passed as empty texts."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    @F.arrow_udf(schema)
    def compute(column: pa.Array) -> pa.Array:
        results = (
            _to_record_batch(func(texts), arrow_schema)
            for _, texts in iter_chunks(to_utf8_bytes(column))
        )
        return pa.concat_arrays([result.to_struct_array() for result in results])

    # Mark as nondeterministic so that filter pushdown does not evaluate the UDF twice.
    return compute.asNondeterministic()(text_col)


def map_chunks(
    df: DataFrame, func: Callable[[ChunkIterator], Iterable[ColumnData]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition, passed as chunks of rows paired with their UTF-8 ``text`` values."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def split_batches(batches: Iterator[pa.RecordBatch]) -> ChunkIterator:
        for batch in batches:
            for start, texts in iter_chunks(to_utf8_bytes(batch["text"])):
                yield batch.slice(start, len(texts)), texts

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(split_batches(batches)):
            yield _to_record_batch(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def to_utf8_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return column.cast(pa.large_binary()).fill_null(b"").to_pylist()


def iter_chunks(
    texts: Sequence[bytes], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[int, Sequence[bytes]]]:
    """Yield ``(start index, texts)`` chunks of about ``chunk_bytes`` each, without splitting any text."""
    chunk_ids = sizes_to_bounds([len(text) + 1 for text in texts])[:-1] // chunk_bytes
    bounds = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(texts)]
    for start, end in zip(bounds, bounds[1:]):
        yield start, texts[start:end]


def _to_record_batch(columns: ColumnData, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema=schema
    )
