"""Shared steps of the vector searches: usable vectors, and queries against all rows in blocks."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludus.llm.common import ship_package

BLOCK_ROWS = 4096           # queries of a block


def usable(vector: str) -> Column:
    """True for vectors without null, NaN or infinite components, and not null themselves."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite), F.lit(False))


def matrix(column: pa.ChunkedArray | pa.Array, kind: str = "<f8") -> np.ndarray:
    """Rows of equally long lists as a matrix."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False).reshape(len(values), -1)


def parts_of(rows: int, size: int) -> int:
    """Number of parts of about ``size`` rows."""
    return max(1, math.ceil(rows / size))


def against_all(queries: DataFrame, rows: DataFrame, blocks: int, shards: int,
                compare: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``compare(rows of a shard, queries of a block)`` for every shard and block.

    Both sides have the columns dim and shard or block, which bound what a task holds;
    vectors meet only vectors with as many components.
    """
    ship_package(rows.sparkSession)
    left = rows.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    right = queries.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
    key = ["dim", "shard", "block"]
    return left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(compare, schema)
