"""Session helpers: recommended settings and the shared scratch folder.

Jobs that must cut lineage or hand a table to the next stage write it under
the folder the cluster names in ``spark.checkpoint.dir``.  That setting is
read from the session; only a local-mode session without it gets a private
temporary folder, so tests and laptops work without configuration.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Settings a job runner should use for these jobs; all are standard Spark keys.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app: str = "ludus", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.master(master).appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for intermediate tables: the session's checkpoint folder.

    A cluster must name it in ``spark.checkpoint.dir``.  A local-mode session
    without it gets a fresh temporary folder (local disk is shared there).
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="ludus-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of one job under the scratch root."""
    root = scratch_root(spark).rstrip("/")
    return f"{root}/ludus/{job}-{uuid.uuid4().hex[:12]}"


def fresh_dir(parent: str, job: str) -> str:
    """A folder of its own for one run of a job that keeps its results under ``parent``."""
    return f"{parent.rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"


def note_written(spark: SparkSession, record: str, path: str) -> None:
    """Add the table at ``path``, now complete, to the list at ``record``."""
    spark.range(1).select(F.lit(path).alias("path"), F.current_timestamp().alias("at")).write.mode("append").json(record)


def last_written(spark: SparkSession, record: str) -> str | None:
    """The table noted last at ``record``, if it is still complete."""
    if not path_exists(spark, record):
        return None
    row = spark.read.schema("path string, at timestamp").json(record).orderBy(F.desc("at")).first()
    return row.path if row and path_exists(spark, f"{row.path}/_SUCCESS") else None


def all_written(spark: SparkSession, record: str) -> list[str]:
    """The tables noted at ``record``, in the order of their names."""
    if not path_exists(spark, record):
        return []
    return sorted(r.path for r in spark.read.schema("path string, at timestamp").json(record).collect())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder exists at ``path`` on the session's file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def delete_path(spark: SparkSession, path: str) -> bool:
    """Recursively delete ``path``; callers pass only folders their own run created."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.delete(hpath, True))


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local paths can be used by Python file APIs."""
    if path.startswith("file:"):
        path = path[5:]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)


def ship_by_value(module_name: str) -> None:
    """Serialize functions of ``module_name`` with their code, so Python workers
    can run them even where the package is not installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def list_files(spark: SparkSession, path: str, with_mtime: bool = False) -> list[tuple]:
    """(path, size[, modification time]) of every file under ``path``, from the file
    system's listing (metadata only)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    it = fs.listFiles(hpath, True)
    out = []
    while it.hasNext():
        status = it.next()
        entry = (status.getPath().toString(), int(status.getLen()))
        out.append(entry + (int(status.getModificationTime()),) if with_mtime else entry)
    return out
