"""Flattening of list columns to text, as the fact table stores them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from furorscope.schema import RECORD_LISTS, STRING_LISTS

LIST_SEPARATOR = ", "
MISSING_ITEM = "NA"


def join_strings(items: Column) -> Column:
    """Items joined by ``", "``; a null item is written ``NA``; empty or null list gives ``""``."""
    return F.coalesce(F.array_join(items, LIST_SEPARATOR, MISSING_ITEM), F.lit(""))


def join_records(records: Column) -> Column:
    """Each record as JSON (its fields in order, nulls written), joined like :func:`join_strings`."""
    return join_strings(F.transform(records, lambda r: F.to_json(r, {"ignoreNullFields": "false"})))


def flatten_list_columns(df):
    """Replace the five list columns of a post frame by their text form."""
    replaced = {c: join_strings(F.col(c)) for c in STRING_LISTS}
    replaced.update({c: join_records(F.col(c)) for c in RECORD_LISTS})
    return df.withColumns(replaced)
