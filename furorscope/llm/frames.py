"""Row-wise text operators over Arrow batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

from furorscope.llm.words import SLICE_BYTES, slices


def map_texts(
    docs: DataFrame,
    text: str,
    fields: list[StructField],
    compute: Callable[[pa.Array], list[pa.Array]],
    slice_bytes: int = SLICE_BYTES,
    finish: Callable[[], None] = lambda: None,
) -> DataFrame:
    """``docs`` with one more column for each of ``fields``, computed from the text column.

    ``compute`` gets about ``slice_bytes`` of texts at a time, and ``finish`` is
    called when a task is done. A column of ``docs``
    whose name equals that of a new one, ignoring case, is replaced by it.
    """
    new = {f.name.lower() for f in fields}
    kept = [i for i, f in enumerate(docs.schema) if f.name.lower() not in new]
    at = docs.columns.index(text)
    schema = StructType([*(docs.schema[i] for i in kept), *fields])
    names = schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            for batch in slices(batches, at, slice_bytes):
                yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in kept), *compute(batch.column(at))], names)
        finally:
            finish()

    return docs.mapInArrow(run, schema)
