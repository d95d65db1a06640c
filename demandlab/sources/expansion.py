"""Executor-side file processing for operations that require Python."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def flat_map_rows(
    df: DataFrame,
    passthrough_cols: Sequence[str],
    func: Callable[[dict], Iterable[dict]],
    schema: str,
    batch_size: int = 5000,
) -> DataFrame:
    """Flat-map ``func`` over the rows, copying ``passthrough_cols`` to each output record.

    Records follow ``schema``, with missing fields set to null. They are emitted in batches, so
    neither the full input nor the full output has to fit in memory.
    """
    passthrough_cols, record_schema = list(passthrough_cols), StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(record_schema)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_records = (
                (index, record)
                for index, row in enumerate(batch.to_struct_array())
                for record in func(row.as_py())
            )
            for chunk in batched(indexed_records, batch_size):
                indexes, records = zip(*chunk)
                passthrough = batch.select(passthrough_cols).take(list(indexes))
                results = pa.RecordBatch.from_pylist(records, arrow_schema)
                yield pa.record_batch(
                    passthrough.columns + results.columns,
                    passthrough_cols + arrow_schema.names,
                )

    return df.mapInArrow(
        process_batches,
        StructType([*df.select(*passthrough_cols).schema, *record_schema]),
    )
