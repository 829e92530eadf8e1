"""From raw documents to packed training sequences.

Low-quality documents go, one document of each near-duplicate group stays, personal data is
masked, and what is left is packed into token sequences.  Every stage reads what the stage
before it wrote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludus.llm import packing, pii, quality, simhash
from ludus.llm.queries import PACKED_END, RADIUS_BITS, SHINGLE_WORDS, TOKEN_LIMIT, WORD_TOKENIZER
from ludus.session import new_run_dir


def free_name(docs: DataFrame) -> str:
    """A column name that the documents don't have, whatever its case."""
    taken, name = {c.lower() for c in docs.columns}, "row_key"
    while name in taken:
        name += "_"
    return name


def row_key(docs: DataFrame) -> Column:
    """A hash of the whole row: rows with the same id and the same key are repeats of one row."""
    return F.xxhash64(*[docs[f"`{c}`"] for c in docs.columns])


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the rows rated below the quality threshold."""
    keyed = docs.select("doc_id", "source", "lang", "text", row_key(docs).alias("row_key"))
    rated = quality.rate_documents(keyed, spark.read.parquet(f"{sf_dir}/labels.parquet"), also=["row_key"])
    rejected = rated.filter(~F.col("keep")).select(F.col("doc_id").alias("rejected_id"), "row_key").distinct()
    same = docs["doc_id"].eqNullSafe(rejected["rejected_id"]) & (row_key(docs) == rejected["row_key"])
    return docs.join(rejected, same, "left_anti")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group, once; those without an id stay."""
    known = docs.filter("doc_id is not null")
    key = free_name(docs)
    keyed = known.select("doc_id", row_key(known).alias(key), "text")
    first = simhash.first_of_each_group(keyed, ["doc_id", key], SHINGLE_WORDS, RADIUS_BITS)
    left = known.withColumn(key, row_key(known)).join(first, ["doc_id", key], "left_semi")
    return left.dropDuplicates(["doc_id", key]).select(docs.columns).unionByName(docs.filter("doc_id is null"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with personal data replaced by its kind, and n_chars to match if there is one."""
    masked = pii.mask_pii(docs)
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return masked.select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents with their tokens and their places in the sequences."""
    return packing.pack_documents(docs, WORD_TOKENIZER, PACKED_END, capacity=TOKEN_LIMIT)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; each result is written as Parquet and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
