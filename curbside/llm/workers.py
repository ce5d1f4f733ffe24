"""Helpers for running Python functions on executors over size-bounded chunks of text."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from curbside.shipping import ship_library

CHUNK_BYTES = 4 << 20

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, shipping this library so it need not be installed on the executors."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_texts(
    df: DataFrame, func: Callable[[list[str | None]], Iterable[tuple]], result_ddl: str
) -> DataFrame:
    """Replace the `text` column with the columns in `result_ddl`, which `func` returns for each text in a chunk.

    Chunks hold about `CHUNK_BYTES` and never split a text. Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    result_schema = StructType.fromDDL(result_ddl)
    result_type = to_arrow_type(result_schema)

    def process_batches(batches: Batches) -> Batches:
        for chunk in chunk_text_batches(batches):
            results = pa.array(list(func(chunk["text"].to_pylist())), result_type)
            passthrough = chunk.drop_columns("text")
            yield pa.record_batch(
                [*passthrough.columns, *results.flatten()],
                [*passthrough.schema.names, *result_schema.names],
            )

    return map_batches(
        sanitize_utf8(df),
        process_batches,
        StructType([*df.drop("text").schema, *result_schema]),
    )


def sanitize_utf8(df: DataFrame) -> DataFrame:
    """Replace invalid UTF-8 in the `text` column so that Python can decode it."""
    return df.withColumn("text", make_valid_utf8(col("text").cast("string")))


def chunk_text_batches(batches: Batches) -> Batches:
    """Split batches at row boundaries into chunks with about `CHUNK_BYTES` of `text` each."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        _, chunk_starts = np.unique(np.cumsum(sizes) // CHUNK_BYTES, return_index=True)
        for start, end in pairwise([*chunk_starts, len(batch)]):
            yield batch.slice(start, end - start)
