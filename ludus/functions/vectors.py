"""Vector arithmetic on array columns, computed in double precision."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from ludus.functions.text import as_column
from ludus.session import ship_by_value

ship_by_value(__name__)


def dot(a, b) -> Column:
    """Inner product of two equal-length numeric arrays."""
    pairs = F.arrays_zip(as_column(a).alias("x"), as_column(b).alias("y"))
    return F.aggregate(pairs, F.lit(0.0).cast("double"),
                       lambda acc, p: acc + p["x"].cast("double") * p["y"].cast("double"))


def l2_norm(a) -> Column:
    arr = as_column(a)
    return F.sqrt(F.aggregate(arr, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double")))


def scale(a, factor) -> Column:
    f = as_column(factor)
    return F.transform(as_column(a), lambda x: x.cast("double") * f)


def to_float_array(a) -> Column:
    return F.transform(as_column(a), lambda x: x.cast("float"))


def scatter_dense(indices: pd.Series, values: pd.Series, size: int) -> pd.Series:
    """Rows of (indices, values) lists scattered into dense rows of ``size`` zeros-filled doubles."""
    n = len(indices)
    out = np.zeros((n, size), dtype=np.float64)
    lengths = np.fromiter((0 if x is None else len(x) for x in indices), dtype=np.int64, count=n)
    if lengths.sum():
        rows = np.repeat(np.arange(n), lengths)
        cols = np.concatenate([np.asarray(x, dtype=np.int64) for x in indices if x is not None and len(x)])
        vals = np.concatenate([np.asarray(v, dtype=np.float64) for x, v in zip(indices, values)
                               if x is not None and len(x)])
        out[rows, cols] = vals
    return pd.Series(list(out))


def _dense_udf(size: int):
    @pandas_udf(T.ArrayType(T.DoubleType()))
    def dense(indices: pd.Series, values: pd.Series) -> pd.Series:
        return scatter_dense(indices, values, size)
    return dense


def dense_from_entries(entries, size: int) -> Column:
    """Dense array of ``size`` doubles from an array of (idx, value) structs; absent slots are 0.

    The scatter runs on Arrow batches in NumPy: one vectorized assignment per
    batch instead of a per-slot lookup.
    """
    e = as_column(entries)
    return _dense_udf(size)(e.getField("feature_idx"), e.getField("value"))
