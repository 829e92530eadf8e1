"""Corpus queries over the tables under one folder, with production parameters.

Each applies one operator to its whole table; digests of texts and ids stand in for them in
results, so that two runs can be compared cheaply.
"""

from __future__ import annotations

import zlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludus.llm import alignment, bpe, collocations, counts, graph_index, packing, pii, quality, rules, simhash, token_files, top_k
from ludus.llm.common import replace_column
from ludus.session import new_run_dir

BYTE_TOKENIZER = "byte_bpe_50k.json"    # files in TOKENIZER_DIR
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
TOKEN_LIMIT = 2048                      # tokens that fit the context window
SHINGLE_WORDS, RADIUS_BITS = 3, 3
PACKED_END, FILED_END = 1, 2            # ids that end a document


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def top_inner_products(spark: SparkSession, root: str) -> DataFrame:
    """The 5 highest integer inner products of every 50th vector with all others."""
    vectors = top_k.usable_vectors(_table(spark, root, "embeddings"), "embedding")
    return top_k.exact_top_k(vectors.filter("vec_id % 50 = 0"), vectors, 5)


def tokenizer_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded to byte-level BPE ids and decoded again, as digests."""
    ids = bpe.encode_column(_table(spark, root, "documents").select("doc_id", "text"), BYTE_TOKENIZER)
    ids = ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                     F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"), "ids")
    return bpe.decode_column(ids, BYTE_TOKENIZER).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 10 nearest neighbours of every 100th vector, found with the graph index."""
    vectors = _table(spark, root, "embeddings")
    return graph_index.nearest(vectors.filter("vec_id % 100 = 0"), vectors, 10)


def token_file_index(spark: SparkSession, root: str) -> DataFrame:
    """All documents written as token-id files and read back: place, length and checksum of each."""
    path = new_run_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, root, "documents"), path, WORD_TOKENIZER, FILED_END)

    def make():
        def checksums(column: pa.Array) -> pa.Array:
            offsets, values = column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
            return pa.array([zlib.crc32(values[a:b].data) for a, b in zip(offsets, offsets[1:])], pa.int64())
        return checksums

    return replace_column(token_files.read_token_files(spark, path), "ids", "ids_crc32", T.LongType(), make)


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(_table(spark, root, "documents"), SHINGLE_WORDS, RADIUS_BITS)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document packed into token sequences: place and checksum of each piece."""
    pieces = packing.pack_documents(_table(spark, root, "documents"), WORD_TOKENIZER, PACKED_END, capacity=TOKEN_LIMIT)
    return pieces.select("doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context window."""
    docs = _table(spark, root, "documents").select("doc_id", "text", F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"))
    return counts.count_tokens(docs, WORD_TOKENIZER).withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality rating of every document and whether it is kept."""
    return quality.rate_documents(_table(spark, root, "documents"), _table(spark, root, "labels"))


def _listed(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts and digest of the plain finds, places of all."""
    found = pii.find_pii(_table(spark, root, "documents").select("doc_id", "text"))
    plain = found.withColumn("found", F.filter("spans", lambda s: s.plain))
    count = lambda kind: F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return plain.select("doc_id", *[count(kind) for kind in pii.KINDS],
                        F.sha2(_listed(F.col("found")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def aligned_tokenizers(spark: SparkSession, root: str) -> DataFrame:
    """Every document aligned in two tokenizers: figures, and a digest of its token groups."""
    found = alignment.align_documents(_table(spark, root, "documents"), BYTE_TOKENIZER, PIECE_TOKENIZER)
    digest = F.when(F.col("groups") != "", F.sha2("groups", 256)).otherwise("")
    return found.withColumn("groups_sha256", digest).drop("groups")


def collocated_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.collocations(_table(spark, root, "documents"))


def judged_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the figures that quality rules look at, and whether it and its host pass."""
    return rules.judge_documents(_table(spark, root, "documents"))
