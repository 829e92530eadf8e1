"""Token-id files: ORC tables of encoded documents in ascending id order.

ORC stores the ids with its integer run-length encoding in stripes that tasks read in
parallel.  A small table lists the ids and token counts of each file, so that a lookup opens
only files that may hold the document; row indexes and Bloom filters on the document id let it
skip most of their stripes.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ludus.llm.common import int_lists, ship_package, tokenizer_path
from ludus.llm.words import texts_of, word_tokenizer

STRIPE_BYTES = 64 << 20
SLICE_ROWS = 256
COLUMNS = "doc_id long, file_start long, n_tokens long, ids array<int>"


def write_token_files(df: DataFrame, path: str, tokenizer: str, end_id: int, doc_id: str = "doc_id",
                      text: str = "text") -> None:
    """Encode every text, add ``end_id`` and write the ids to ``path`` in ascending id order.

    Rows are dealt by id ranges and encoded where they are written, so only texts are
    shuffled.  A null text is the end token alone; rows without an id come first; rows that
    share an id stand together, ordered by text.  ``file`` numbers the files in id order and
    ``file_start`` counts the ids before a document in its file.

    The documents go to ``path``/documents and one row per file to ``path``/files.
    """
    spark = df.sparkSession
    ship_package(spark)

    def encode_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_tokenizer(tokenizer_path(tokenizer)).encode
        end, start = end_id.to_bytes(4, "little"), 0
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                ids = [encode(t) + end for t in texts_of(part.column(1))]
                starts, counts = [], [len(i) // 4 for i in ids]
                for n in counts:
                    starts.append(start)
                    start += n
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(starts, pa.int64()), pa.array(counts, pa.int64()), int_lists(ids)],
                    names=["doc_id", "file_start", "n_tokens", "ids"])

    ordered = (df.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    (ordered.mapInArrow(encode_rows, COLUMNS).withColumn("file", F.spark_partition_id())
     .write.partitionBy("file").option("compression", "zstd").option("orc.stripe.size", str(STRIPE_BYTES))
     .option("orc.bloom.filter.columns", "doc_id").option("orc.create.index", "true").orc(f"{path}/documents"))
    files = _documents(spark, path).groupBy("file").agg(F.sum("n_tokens").alias("tokens"), F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    before = F.coalesce(F.sum("tokens").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    files.select("file", before.alias("before"), "tokens", "first_id", "last_id").coalesce(1).write.orc(f"{path}/files")


def _documents(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(COLUMNS + ", file int").orc(f"{path}/documents")


def read_token_files(spark: SparkSession, path: str, doc_id: int | None = None) -> DataFrame:
    """Documents of the files: doc_id, start (ids of all documents before it), n_tokens, ids.

    With a ``doc_id`` only this document is read, from the files whose range of ids has it.
    """
    files = spark.read.schema("file int, before long, tokens long, first_id long, last_id long").orc(f"{path}/files")
    docs = _documents(spark, path)
    if doc_id is not None:
        holding = [r.file for r in files.filter((F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id)).select("file").collect()]
        docs = docs.filter(F.col("file").isin(holding) & (F.col("doc_id") == doc_id))
    return docs.join(files.select("file", "before"), "file").select(
        "doc_id", (F.col("before") + F.col("file_start")).alias("start"), "n_tokens", "ids")
