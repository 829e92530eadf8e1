"""Helpers shared by the corpus operators: column-wise Arrow work and shipping this package."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludus.session import new_run_dir

SLICE_ROWS = 256
_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors once per application, so that their Python
    workers can import it (and keep its caches between tasks) without an installation."""
    app = spark.sparkContext.applicationId
    if app not in _SHIPPED:
        package = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        target = os.path.join(tempfile.mkdtemp(prefix="ludus-package-"), "ludus-package")
        spark.sparkContext.addPyFile(
            shutil.make_archive(target, "zip", os.path.dirname(package), os.path.basename(package)))
        _SHIPPED.add(app)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under the shared checkpoint folder and read back: cuts the
    lineage, survives lost executors and gives the optimizer real sizes."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_path(name: str) -> str:
    """A tokenizer file: ``name`` itself if it is a path, else that file in TOKENIZER_DIR."""
    return name if os.path.dirname(name) else os.path.join(os.environ["TOKENIZER_DIR"], name)


def replace_column(df: DataFrame, source: str, target: str, kind: T.DataType,
                   make: Callable[[], Callable[[pa.Array], pa.Array]]) -> DataFrame:
    """Replace column ``source`` by ``target``, computed from Arrow arrays of a few hundred rows.

    ``make()`` runs once per task and returns the function for the arrays.  Other columns
    pass through; one that is already called ``target`` is replaced.
    """
    ship_package(df.sparkSession)
    gone = {source.lower(), target.lower()}
    others = [f for f in df.schema if f.name.lower() not in gone]
    schema = T.StructType([*others, T.StructField(target, kind)])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert = make()
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], convert(part.column(len(names) - 1))], names=names)

    return df.select(*[F.col(f"`{f.name}`") for f in others], F.col(f"`{source}`")).mapInArrow(run, schema)


def int_lists(parts: list[bytes]) -> pa.Array:
    """list<int32> array from one little-endian int32 byte string per row."""
    offsets = pa.array([0, *_running(len(p) // 4 for p in parts)], pa.int32())
    values = pa.Array.from_buffers(pa.int32(), offsets[-1].as_py(), [None, pa.py_buffer(b"".join(parts))])
    return pa.ListArray.from_arrays(offsets, values)


def int_rows(column: pa.ListArray) -> list[list[int]]:
    """The rows of a column of integer lists; null lists are empty, nulls in them are left out."""
    if column.values.null_count:
        return [[i for i in row or [] if i is not None] for row in column.to_pylist()]
    offsets, values = column.offsets.to_numpy(), column.values.to_numpy()
    return [[] if null else values[a:b].tolist() for null, a, b in zip(column.is_null().to_pylist(), offsets, offsets[1:])]


def _running(lengths) -> Iterator[int]:
    total = 0
    for n in lengths:
        total += n
        yield total
