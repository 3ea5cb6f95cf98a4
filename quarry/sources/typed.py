"""Binding a table to a declared record type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T


def bind(df: DataFrame, record: T.StructType | str) -> DataFrame:
    """Select and cast the declared fields by name, in declared order.

    Every declared field must exist (a missing one raises); extra columns
    are dropped and fields stay nullable.
    """
    schema = T.StructType.fromDDL(record) if isinstance(record, str) else record
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"columns missing for the record type: {missing}")
    return df.to(T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields]))
