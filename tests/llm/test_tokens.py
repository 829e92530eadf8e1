"""Encoding, decoding, counting, packing and token files against the tokenizers library."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ludus.llm import bpe, counts, packing, token_files, words
from ludus.llm.common import int_rows
from ludus.session import new_run_dir
from tests.llm.conftest import TEXTS

BYTE, WORD = "byte_bpe_50k.json", "word_bpe_49k.json"


def library_ids(folder: str, name: str, text: str) -> list[int]:
    return Tokenizer.from_file(os.path.join(folder, name)).encode(text, add_special_tokens=False).ids


def unpacked(ids: bytes) -> list[int]:
    return np.frombuffer(ids, "<u4").tolist()


@pytest.mark.parametrize("name,make", [(BYTE, bpe.ByteBpe), (WORD, words.WordTokenizer)])
def test_ids_equal_the_library_on_random_mixtures(tokenizers_dir, name, make):
    own, library = make(os.path.join(tokenizers_dir, name)), Tokenizer.from_file(os.path.join(tokenizers_dir, name))
    parts = ["a", "ab", " ", "  ", "\n", "\t", "'s", "'ll", "é", "É", "é", "<|endoftext|>", "<|", "aaaa", "the", "\x1c", "\xa0",
             "1", "²", "!!", "ß", "漢字", "😀", "　", "ΑΣ", "İ", "_"]
    rng = random.Random(5)
    for _ in range(4000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 25)))
        assert unpacked(own.encode(text)) == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_encoding_survives_full_caches(tokenizers_dir, monkeypatch):
    monkeypatch.setattr(bpe, "MAX_CHUNKS", 3)
    monkeypatch.setattr(bpe, "MAX_PAIRS", 2)
    monkeypatch.setattr(words, "MAX_WORDS", 3)
    for name, make in ((BYTE, bpe.ByteBpe), (WORD, words.WordTokenizer)):
        own = make(os.path.join(tokenizers_dir, name))
        for text in ["one two three four five", "six seven eight nine", "one ten eleven two"]:
            assert unpacked(own.encode(text)) == library_ids(tokenizers_dir, name, text)


def test_tokenizers_that_keep_white_space_are_refused(tokenizers_dir):
    with pytest.raises(ValueError):
        words.WordTokenizer(os.path.join(tokenizers_dir, BYTE))


def test_round_trip_of_odd_documents(odd_documents, tokenizers_dir):
    encoded = bpe.encode_column(odd_documents, BYTE)
    assert "text" not in encoded.columns and encoded.schema["ids"].dataType.simpleString() == "array<int>"
    rows = encoded.select("doc_id", "ids", F.lit("kept").alias("extra"))
    decoded = bpe.decode_column(rows, BYTE).collect()
    assert sorted(((r.doc_id or 0, r.text) for r in decoded)) == sorted((i or 0, t or "") for i, t in TEXTS)
    assert {r.extra for r in decoded} == {"kept"}
    for r in rows.filter("doc_id in (1, 6, 7)").collect():
        assert r.ids == library_ids(tokenizers_dir, BYTE, dict(TEXTS)[r.doc_id])


def test_int_rows_of_slices_and_nulls():
    rows = [[1, 2], None, [], [3], [4, 5, 6], None, [7]]
    column = pa.array(rows, pa.list_(pa.int32()))
    for at in range(len(rows)):
        assert int_rows(column.slice(at, 4)) == [r or [] for r in rows[at:at + 4]]
    assert int_rows(pa.array([[1, None, 2], None], pa.list_(pa.int32()))) == [[1, 2], []]


def test_counts_of_odd_documents(odd_documents, tokenizers_dir):
    got = counts.count_tokens(odd_documents, WORD).select("doc_id", "n_tokens").collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in got) == sorted(
        (i or 0, len(library_ids(tokenizers_dir, WORD, t or ""))) for i, t in TEXTS)


def test_counts_do_not_depend_on_the_frequent_words(tokenizers_dir, monkeypatch):
    monkeypatch.setattr(counts, "MAX_WORDS", 2)
    tokenizer = words.WordTokenizer(os.path.join(tokenizers_dir, WORD))
    frequent = counts.frequent_lengths(tokenizer, 2000)
    assert frequent["the"] == frequent["The"] == 1 and len(frequent) > 2000
    for table in ({}, {"the": 1}, frequent):
        for text in ("the fox and the hound", "another <|endoftext|>fox", "the the the", "the Grüße\0 Привет it's 1984", "x" * 5000):
            assert counts.TokenCounts(tokenizer, table).count(text) == len(library_ids(tokenizers_dir, WORD, text))


def test_differencing_balances_and_places_every_item():
    rng = random.Random(2)
    sizes = [rng.randint(1, 300) for _ in range(400)]
    loads = np.bincount(packing.difference(sizes, 20), sizes, 20)
    assert loads.sum() == sum(sizes) and loads.max() - loads.min() <= 3
    assert packing.difference([5, 4, 3], 1).tolist() == [0, 0, 0]


@pytest.mark.parametrize("seed", range(20))
def test_packed_windows_hold_every_token_once(seed):
    rng = random.Random(seed)
    lengths = [rng.choice([1, 7, 16, 40, rng.randint(1, 60)]) for _ in range(rng.randint(0, 40))]
    windows = packing.pack(lengths, 16)
    assert all(0 < sum(n for _, _, n in w) <= 16 for w in windows)
    assert len(windows) == -(-sum(lengths) // 16)
    covered = sorted((d, s, n) for w in windows for d, s, n in w)
    assert sorted(t for d, s, n in covered for t in ((d, i) for i in range(s, s + n))) == [(d, i) for d, n in enumerate(lengths) for i in range(n)]


def test_packing_odd_documents(odd_documents, tokenizers_dir):
    pieces = packing.pack_documents(odd_documents, WORD, end_id=1, capacity=64).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for p in pieces:
        sequences[p.sequence_id].append((p.offset, p.length))
        texts[p.doc_id].append((p.start, unpacked(p.tokens), p.doc_tokens))
    for parts in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)]).tolist()]
        assert [o for o, _ in sorted(parts)] == ends[:-1]
        assert ends[-1] == 64 or ends[-1] & (ends[-1] - 1) == 0      # full, or a power of two
    for doc, text in TEXTS:
        ids = library_ids(tokenizers_dir, WORD, text or "") + [1]
        times = sum(d == doc for d, _ in TEXTS)
        assert sum(len(t) for _, t, _ in texts[doc]) == times * len(ids)
        assert all(t == ids[s:s + len(t)] and n == len(ids) for s, t, n in texts[doc])


def test_token_files_of_odd_documents(spark, odd_documents, tokenizers_dir):
    path = new_run_dir(spark, "token-files-test")
    token_files.write_token_files(odd_documents, path, WORD, end_id=2)
    rows = sorted(token_files.read_token_files(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == sorted((i for i, _ in TEXTS), key=lambda i: (i is not None, i or 0))
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows]).tolist()][:-1]
    for r in rows:
        assert r.ids == library_ids(tokenizers_dir, WORD, dict(TEXTS)[r.doc_id] or "") + [2] and r.n_tokens == len(r.ids)
    assert token_files.read_token_files(spark, path, doc_id=4).collect() == [r for r in rows if r.doc_id == 4]
    assert token_files.read_token_files(spark, path, doc_id=99).count() == 0


def test_a_lookup_opens_only_the_file_that_has_the_document(spark, small):
    path, part = new_run_dir(spark, "token-files-test"), new_run_dir(spark, "token-files-test")
    docs = spark.read.parquet(f"{small}/documents.parquet")
    token_files.write_token_files(docs.repartition(8), path, WORD, end_id=2)
    want = next(r for r in token_files.read_token_files(spark, path).collect() if r.doc_id == 77)
    files = spark.read.orc(f"{path}/files")
    number = files.filter("first_id <= 77 and last_id >= 77").first().file
    # A copy without the other files gives the same document.
    spark.read.orc(f"{path}/documents").filter(F.col("file") == number).write.partitionBy("file").orc(f"{part}/documents")
    files.write.orc(f"{part}/files")
    assert token_files.read_token_files(spark, part, doc_id=77).collect() == [want]


def test_empty_tables(spark, odd_documents):
    none = odd_documents.limit(0)
    assert bpe.decode_column(bpe.encode_column(none, BYTE), BYTE).count() == 0
    assert counts.count_tokens(none, WORD).count() == 0
    assert packing.pack_documents(none, WORD, 1).count() == 0
    path = new_run_dir(spark, "token-files-test")
    token_files.write_token_files(none, path, WORD, end_id=2)
    assert token_files.read_token_files(spark, path).count() == 0


def test_checksums_of_the_packed_query(spark, small, tokenizers_dir):
    from ludus.llm.queries import packed_documents, token_file_index

    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    library = Tokenizer.from_file(os.path.join(tokenizers_dir, WORD))
    crc = lambda ids: zlib.crc32(np.array(ids, "<u4").tobytes())
    filed = token_file_index(spark, small).collect()
    packed = packed_documents(spark, small).collect()
    ids = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in docs.items()}
    assert {(r.doc_id, r.n_tokens, r.ids_crc32) for r in filed} == {(i, len(x) + 1, crc([*x, 2])) for i, x in ids.items()}
    assert all(r.ids_crc32 == crc([*ids[r.doc_id], 1][r.start:r.start + r.length]) for r in packed)
    assert sum(r.length for r in packed) == sum(len(x) + 1 for x in ids.values())
