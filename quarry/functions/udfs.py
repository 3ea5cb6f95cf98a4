"""Extension points for user code: scalar, struct-returning and vector
pandas UDFs.

The library's own jobs use native expressions; these run user logic on
Arrow batches (never row by row) where no built-in function fits.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def scalar_udf(fn, return_type: T.DataType):
    """Wrap ``fn(pandas.Series) -> pandas.Series`` as a vectorised UDF."""
    return F.pandas_udf(fn, return_type)


def _count_whitespace_tokens(s: pd.Series) -> pd.Series:
    low = s.str.lower()
    trimmed = low.str.replace(r"\s+$", "", regex=True)
    counts = trimmed.str.split(r"\s", regex=True).map(lambda xs: len(xs) if isinstance(xs, list) else None)
    counts = counts.where(~((trimmed == "") & (low != "")), 0)
    return counts.astype("Int32")


whitespace_token_count = scalar_udf(_count_whitespace_tokens, T.IntegerType())


LOCATION = T.StructType([T.StructField("lat", T.DoubleType()), T.StructField("long", T.DoubleType())])


@F.pandas_udf(LOCATION)
def location(lat: pd.Series, lon: pd.Series) -> pd.DataFrame:
    """(lat, long) record; the caller nulls rows where a coordinate is missing."""
    return pd.DataFrame({"lat": lat, "long": lon})


def vector_udf(fn, return_type: T.DataType = T.ArrayType(T.DoubleType())):
    """Wrap ``fn(matrix) -> matrix`` as a UDF over array<double> columns of one
    length. It gets the vectors of a whole Arrow batch as rows; null stays null."""
    def run(col: pd.Series) -> pd.Series:
        there = col.notna()
        if not there.any():
            return col
        rows = iter(fn(np.stack(col[there].to_list()).astype(float)))
        return pd.Series([next(rows) if known else None for known in there])
    return F.pandas_udf(run, return_type)
