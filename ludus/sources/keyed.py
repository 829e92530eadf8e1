"""Tables that are changed by key: hash buckets, of which a change rewrites only the touched ones.

A table is a folder.  Each write puts the buckets that it changed into a new sub-folder and then
notes where they are; readers take the last note of each bucket.  Files that are in use are
never changed, so a stopped write leaves the table as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludus.session import fresh_dir

BUCKETS = 64
RECORD = "bucket int, path string, at timestamp"


class KeyedTable:
    """The table in ``folder``, dealt by the text column ``key`` into ``buckets`` parts."""

    def __init__(self, spark: SparkSession, folder: str, schema: T.StructType, key: str, buckets: int = BUCKETS):
        self.spark, self.folder, self.schema, self.key, self.buckets = spark, folder, schema, key, buckets

    def _bucketed(self, df: DataFrame) -> DataFrame:
        return df.withColumn("bucket_no", F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int"))

    def _places(self) -> dict[int, str]:
        """The folder of each bucket that has rows."""
        notes = self.spark.read.schema(RECORD).json(f"{self.folder}/buckets")
        last = notes.groupBy("bucket").agg(F.max_by(F.struct("path"), "at").alias("r")).select("bucket", "r.path").collect()
        return {r.bucket: r.path for r in last if r.path}

    def read(self, buckets: list[int] | None = None) -> DataFrame:
        """All rows, or those of some buckets."""
        paths = [path for b, path in sorted(self._places().items()) if buckets is None or b in buckets]
        return self.spark.read.schema(self.schema).parquet(*paths) if paths else self.spark.createDataFrame([], self.schema)

    def write(self, rows: DataFrame, buckets: list[int] | None = None) -> None:
        """Make ``rows`` the content of the table, or of some buckets that hold all their keys."""
        self._store(self._bucketed(rows.select(self.schema.names)).repartition("bucket_no"), buckets)

    def _store(self, bucketed: DataFrame, buckets: list[int] | None) -> None:
        path = fresh_dir(self.folder, "rows")
        bucketed.write.partitionBy("bucket_no").option("compression", "zstd").parquet(path)
        filled = {r[0] for r in self.spark.read.parquet(path).select("bucket_no").distinct().collect()} if _has_rows(self.spark, path) else set()
        notes = [(b, f"{path}/bucket_no={b}" if b in filled else None) for b in (range(self.buckets) if buckets is None else buckets)]
        (self.spark.createDataFrame(notes, "bucket int, path string").withColumn("at", F.current_timestamp()).coalesce(1)
         .write.mode("append").option("ignoreNullFields", "false").json(f"{self.folder}/buckets"))

    def _touched(self, keys: DataFrame) -> list[int]:
        return sorted(r[0] for r in self._bucketed(keys.select(self.key)).select("bucket_no").distinct().collect())

    def merge(self, rows: DataFrame) -> None:
        """Put ``rows`` in the place of those with the same keys."""
        touched = self._touched(rows)
        if touched:
            kept = self.read(touched).join(rows.select(self.key).distinct(), self.key, "left_anti")
            self.write(kept.select(self.schema.names).unionByName(rows.select(self.schema.names)), touched)

    def erase(self, keys: DataFrame) -> None:
        """Remove all rows with these keys; buckets without one stay as they are.

        Every task gets all keys, so the rows that are left stay in the order of their buckets and aren't sent around.
        """
        gone = F.broadcast(keys.select(self.key).distinct())
        touched = self._touched(self.read(self._touched(keys)).join(gone, self.key, "left_semi"))
        if touched:
            left = self.read(touched).join(gone, self.key, "left_anti")
            self._store(self._bucketed(left.select(self.schema.names)), touched)


def _has_rows(spark: SparkSession, path: str) -> bool:
    """False for a folder that a write without rows left."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return any(s.isDirectory() for s in hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(hadoop))
