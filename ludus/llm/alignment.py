"""Alignment of two tokenizers: which tokens of one cover the same bytes as which of the other.

Each text is encoded twice and its tokens are linked where their bytes overlap.  How many
documents link two ids is counted corpus-wide: a minimal perfect hash function over the pairs
that occur gives each a slot, tasks count in dense vectors indexed by slot, and the vectors are
added up in a tree.  A second pass aligns the texts again and looks the counts up.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cache, cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludus.llm.bpe import PRE_TOKEN, byte_characters
from ludus.llm.common import ship_package, tokenizer_path, written
from ludus.llm.vectors import parts_of

ID_BITS = 20                # bits of a token id in a pair
SLICE_ROWS, SLICE_CHARS = 256, 1 << 20          # texts aligned at a time
CUT = re.compile(r"(?<=\S)(?= )")
HIDDEN_BEFORE_BLANK = re.compile(r"[^\S ] ")
MAX_CHUNKS = 300_000        # chunks a worker keeps
LONG_CHUNK = 4000           # characters; longer chunks take the fast encoder quadratic time
COUNTED_PAIRS = 1 << 20     # pairs a task counts before it passes them on
PART_PAIRS = 1 << 22        # pairs of one hash function, about 70 MB with keys and counts
BLOCK_SLOTS = 1 << 16
BRANCHES = 16               # vectors are added up in this many groups first
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string"


class Aligned(NamedTuple):
    """The tokens of several texts side by side, and their links (pairs of overlapping tokens).

    The last array gives, for each text, how many first tokens, second tokens, groups and links
    all texts up to it have.
    """

    first: np.ndarray
    second: np.ndarray
    first_group: np.ndarray     # group of each token
    second_group: np.ndarray
    links: np.ndarray
    ends: np.ndarray

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Per text, the sum of one value for each link."""
        return np.diff(np.r_[0, values.cumsum(dtype=np.int64)][self.ends[:, 3]], prepend=0)


class Aligner:
    """Aligns a byte-level BPE file (``.json``) with a sentencepiece model."""

    def __init__(self, first: str, second: str):
        import sentencepiece
        import tiktoken

        self.path = first
        with open(first, encoding="utf-8") as f:
            spec = json.load(f)
        byte = byte_characters()
        ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if i not in {t["id"] for t in spec["added_tokens"]}}
        self.fast = tiktoken.Encoding("first", pat_str=PRE_TOKEN.pattern, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_file=second)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.bytes_of = [bytes([int(name[3:5], 16)]) if self.pieces.is_byte(i) else name.replace("▁", " ").encode()
                         for i, name in enumerate(names)]
        self.first_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.first_sizes[list(ranks.values())] = list(map(len, ranks))
        self.second_sizes = np.array(list(map(len, self.bytes_of)))
        if max(len(self.first_sizes), len(names)) > 1 << ID_BITS or any(re.search("[^▁]▁", name) for name in names):
            raise ValueError("a vocabulary has too many ids, or pieces that go on after a blank")
        self.blank = self.pieces.piece_to_id("▁")
        self.first: dict[str, bytes] = {}
        self.second: dict[str, bytes] = {}
        self.misspelt: set[str] = set()
        # How each id is written before the next one of its group, and as the last one.
        self.written = [f"{i}{end}" for ends, n in ((",|", len(self.first_sizes)), (",;", len(names))) for i in range(n) for end in ends]

    @cached_property
    def library(self):
        """The file's own library, for very long chunks."""
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(self.path)
        tokenizer.encode_special_tokens = True
        return tokenizer

    def chunks(self, text: str) -> list[str]:
        """The text cut before each blank that follows a visible character, without these blanks.

        Neither tokenizer joins bytes across such a cut.
        """
        parts = text.split(" ")
        if "" in parts or HIDDEN_BEFORE_BLANK.search(text):
            return [part[1:] for part in CUT.split(" " + text)]
        return parts

    def encode(self, texts: list[str | None]) -> list[tuple[bytes, bytes]]:
        """Both token sequences of each text as 64-bit integers; empty ones if the second doesn't spell it."""
        if len(self.first) > MAX_CHUNKS:
            self.first.clear()
            self.second.clear()
            self.misspelt.clear()
        known = self.first
        chunked = [self.chunks(t) if t else [] for t in texts]
        self._learn(list(dict.fromkeys([c for chunks in chunked for c in chunks if c not in known])))
        return [(b"".join(map(known.__getitem__, chunks)), b"".join(map(self.second.__getitem__, chunks)))
                if not self.misspelt or self.misspelt.isdisjoint(chunks) else (b"", b"") for chunks in chunked]

    def _learn(self, chunks: list[str]) -> None:
        """Encode chunks: common ones in one go, as a text of their own that is cut again."""
        common = [c for c in chunks if c and len(c) < LONG_CHUNK and not c[-1].isspace()]
        text = " ".join(common)
        second = self.pieces.encode(text)
        if b"".join(map(self.bytes_of.__getitem__, second)) == (" " + text).encode():
            first, second = np.array(self.fast.encode_ordinary(" " + text)), np.array(second)
            ends = np.cumsum([len(c.encode()) + 1 for c in common])
            for ids, sizes, known in ((first, self.first_sizes, self.first), (second, self.second_sizes, self.second)):
                cuts = (np.searchsorted(sizes[ids].cumsum(), ends) + 1).tolist()
                known.update(zip(common, [ids[a:b].tobytes() for a, b in zip([0, *cuts], cuts)], strict=True))
        for chunk in chunks:
            if chunk not in self.first:
                self._encode_chunk(chunk)

    def _encode_chunk(self, chunk: str) -> None:
        plain = " " + chunk
        first = self.fast.encode_ordinary(plain) if len(chunk) < LONG_CHUNK else self.library.encode(plain, add_special_tokens=False).ids
        second = self.pieces.encode(chunk) if chunk else [self.blank]
        if b"".join(map(self.bytes_of.__getitem__, second)) != plain.encode():
            self.misspelt.add(chunk)
        self.first[chunk], self.second[chunk] = np.array(first).tobytes(), np.array(second).tobytes()

    def align(self, texts: list[str | None]) -> Aligned:
        """All texts at once: they are laid end to end, where both sequences have a token border."""
        tokens = self.encode(texts)
        first, second = (np.frombuffer(b"".join(side), np.int64) for side in zip(*tokens, strict=True))
        first_end, second_end = self.first_sizes[first].cumsum(), self.second_sizes[second].cumsum()
        size = int(first_end[-1]) + 1 if len(first) else 1
        in_first, in_second = np.zeros(size, bool), np.zeros(size, bool)
        in_first[first_end], in_second[second_end] = True, True
        # Between two borders of any kind lies one link; a border of both kinds ends a group.
        borders = np.flatnonzero(in_first | in_second)
        before = lambda marks: marks.cumsum() - marks
        links = first[before(in_first[borders])] << ID_BITS | second[before(in_second[borders])]
        groups = before(in_first & in_second)
        counts = np.array([[len(a), len(b)] for a, b in tokens]).cumsum(axis=0) // 8
        text_end = np.r_[0, first_end][counts[:, 0]]
        upto = lambda marks: np.where(text_end > 0, marks.cumsum()[text_end], 0)
        ends = np.column_stack([counts, upto(in_first & in_second), upto(in_first | in_second)])
        return Aligned(first, second, groups[first_end], groups[second_end], links, ends)

    def listed(self, found: Aligned) -> list[str]:
        """Each text's groups as ``a1,a2|b1;a3|b2``."""
        n = int(found.ends[-1, 2]) if len(found.ends) else 0
        first_sizes, second_sizes = (np.bincount(g, minlength=n) for g in (found.first_group, found.second_group))
        order = np.empty(len(found.first) + len(found.second), np.int64)
        last = lambda group: np.r_[group[1:] != group[:-1], True][:len(group)]
        at = np.arange(len(found.first)) + (second_sizes.cumsum() - second_sizes)[found.first_group]
        order[at] = 2 * found.first + last(found.first_group)
        at = np.arange(len(found.second)) + first_sizes.cumsum()[found.second_group]
        order[at] = 2 * (found.second + len(self.first_sizes)) + last(found.second_group)
        words = list(map(self.written.__getitem__, order.tolist()))
        ends = found.ends[:, :2].sum(axis=1).tolist()
        return ["".join(words[a:b])[:-1] for a, b in zip([0, *ends], ends)]


@cache
def aligner(first: str, second: str) -> Aligner:
    """One aligner per pair of files and Python worker, kept between tasks."""
    return Aligner(first, second)


def slices(batches: Iterator[pa.RecordBatch], text: int) -> Iterator[tuple[pa.RecordBatch, list[str | None]]]:
    """Batches in slices of bounded text length, with their texts."""
    for batch in batches:
        texts = batch.column(text).to_pylist()
        start = size = 0
        for at, value in enumerate(texts):
            size += len(value or "")
            if size >= SLICE_CHARS or at - start + 1 == SLICE_ROWS or at == len(texts) - 1:
                yield batch.slice(start, at + 1 - start), texts[start:at + 1]
                start, size = at + 1, 0


# --- Counting in slots ---------------------------------------------------------------------

class PerfectHash:
    """Minimal perfect hash function over distinct 64-bit keys, in about four bits a key.

    At each level the keys fall into a bit array; those that are alone at their place stay,
    the others go on to the next level.  A key's slot is the number of set bits before its own.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []     # size, bits in words, bits before each word
        slots = 0
        while len(keys):
            size = -(-len(keys) * 3 // 2 // 64) * 64
            at = self._place(keys, len(self.levels), size)
            alone = np.bincount(at, minlength=size) == 1
            words = np.packbits(alone, bitorder="little").view("<u8")
            bits = np.bitwise_count(words).astype(np.int64)
            self.levels.append((size, words, slots + bits.cumsum() - bits))
            slots += int(bits.sum())
            keys = keys[~alone[at]]

    @staticmethod
    def _place(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        x = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(level)
        x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0x94D049BB133111EB)
        return ((x ^ (x >> np.uint64(31))) % np.uint64(size)).astype(np.int64)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Slot of each key; a key that the function wasn't made for gets any slot or -1."""
        out, left = np.full(len(keys), -1, np.int64), np.arange(len(keys))
        for level, (size, words, before) in enumerate(self.levels):
            at = self._place(keys[left], level, size)
            word, bit = words[at >> 6], (at & 63).astype(np.uint64)
            hit = (word >> bit & np.uint64(1)).astype(bool)
            lower = word & ((np.uint64(1) << bit) - np.uint64(1))
            out[left[hit]] = (before[at >> 6] + np.bitwise_count(lower))[hit]
            left = left[~hit]
        return out


class PairCounts(NamedTuple):
    """How many documents link each id pair, by slot, and whether that is the most of its first id."""

    places: PerfectHash
    keys: np.ndarray
    counts: np.ndarray
    best: np.ndarray

    def of(self, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Counts and marks of links; those of other parts have neither."""
        if not len(self.keys):
            return np.zeros(len(links), np.int64), np.zeros(len(links), bool)
        slots = self.places.slots(links)
        own = (slots >= 0) & (self.keys[slots] == links)
        return np.where(own, self.counts[slots], 0), own & self.best[slots]


def _part(pair: str, parts: int) -> Column:
    """Part of a pair: pairs with the same first id are together."""
    return F.pmod(F.xxhash64(F.shiftright(pair, ID_BITS)), F.lit(parts)).cast("int")


def count_pairs(texts: DataFrame, first: str, second: str) -> DataFrame:
    """(pair, n): documents of each task that link a pair of ids, over a column of texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = aligner(tokenizer_path(first), tokenizer_path(second)).align
        held, waiting, size = (np.zeros(0, np.int64), np.zeros(0, np.int64)), [], 0

        def added() -> tuple[np.ndarray, np.ndarray]:
            pairs, n = map(np.concatenate, zip(held, *waiting, strict=True))
            pairs, at = np.unique(pairs, return_inverse=True)
            return pairs, np.bincount(at, n, len(pairs)).astype(np.int64)

        emitted = lambda: pa.RecordBatch.from_arrays([pa.array(held[0]), pa.array(held[1])], names=["pair", "n"])
        for _, some in slices(batches, 0):
            found = align(some)
            text = np.repeat(np.arange(len(some)), np.diff(found.ends[:, 3], prepend=0))
            once = np.unique(text << 2 * ID_BITS | found.links) & ((1 << 2 * ID_BITS) - 1)      # once for each text
            waiting.append(np.unique(once, return_counts=True))
            size += len(waiting[-1][0])
            if size >= COUNTED_PAIRS:
                held, waiting, size = added(), [], 0
                if len(held[0]) >= COUNTED_PAIRS:
                    yield emitted()
                    held = tuple(h[:0] for h in held)
        held = added()
        yield emitted()

    return texts.mapInArrow(run, "pair long, n long")


def _sums(table: pa.Table) -> pa.Table:
    """One dense vector for the vectors of a block."""
    total = np.zeros(BLOCK_SLOTS, np.int64)
    for vector in table["vector"]:
        total += np.frombuffer(vector.as_buffer(), "<i8")
    return pa.table({"block": table["block"][:1], "vector": pa.array([total.tobytes()], pa.binary())})


def summed(pairs: DataFrame) -> PairCounts:
    """The counts (pair, n) of one part, added up in dense vectors indexed by a perfect hash."""
    spark = pairs.sparkSession
    keys = pairs.select("pair").distinct().toArrow()["pair"].to_numpy()
    places = PerfectHash(keys)
    table = spark.sparkContext.broadcast(places)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks: dict[int, np.ndarray] = {}
        for batch in batches:
            slots, n = table.value.slots(batch.column(0).to_numpy()), batch.column(1).to_numpy()
            order = np.argsort(slots, kind="stable")
            slots, n = slots[order], n[order]
            found, start = np.unique(slots // BLOCK_SLOTS, return_index=True)
            for block, at, end in zip(found.tolist(), start, [*start[1:], len(slots)], strict=True):
                np.add.at(blocks.setdefault(block, np.zeros(BLOCK_SLOTS, np.int64)), slots[at:end] % BLOCK_SLOTS, n[at:end])
        branch = TaskContext.get().partitionId() % BRANCHES
        yield pa.RecordBatch.from_arrays([pa.array([branch] * len(blocks), pa.int32()), pa.array(list(blocks), pa.int32()),
                                          pa.array([v.tobytes() for v in blocks.values()], pa.binary())], names=["branch", "block", "vector"])

    vectors = pairs.mapInArrow(count, "branch int, block int, vector binary")
    for level in (["branch", "block"], ["block"]):
        vectors = vectors.groupBy(*level).applyInArrow(
            (lambda t: _sums(t).append_column("branch", t["branch"][:1]).select(["branch", "block", "vector"])) if len(level) > 1 else _sums,
            "branch int, block int, vector binary" if len(level) > 1 else "block int, vector binary")
    counts = np.zeros(-(-len(keys) // BLOCK_SLOTS) * BLOCK_SLOTS, np.int64)
    for row in vectors.toLocalIterator():
        counts[row.block * BLOCK_SLOTS:(row.block + 1) * BLOCK_SLOTS] = np.frombuffer(row.vector, "<i8")

    by_slot = np.empty_like(keys)
    by_slot[places.slots(keys)] = keys
    counts = counts[:len(keys)]
    most = np.zeros(int((by_slot >> ID_BITS).max(initial=0)) + 1, np.int64)
    np.maximum.at(most, by_slot >> ID_BITS, counts)
    return PairCounts(places, by_slot, counts, counts == most[by_slot >> ID_BITS])


def align_documents(df: DataFrame, first: str, second: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups) of every row.

    ``first`` is a byte-level BPE file (``.json``), ``second`` a sentencepiece model; both encode
    the text with a blank before it, and strings of special tokens are plain text.  Where
    tokens of both end together, a group ends: ``groups`` lists their ids as ``a1,a2|b1;a3|b2``.
    A link is a pair of tokens whose bytes overlap; its count is the number of documents
    with a link of the same two ids.  ``count_sum`` adds up the counts, ``n_best`` counts the
    links that no other pair with the same first id beats.

    A text that is null, empty or not what its tokens spell has zeros and empty groups.
    Repeated rows are documents of their own.
    """
    ship_package(df.sparkSession)
    docs = df.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    pairs = written(count_pairs(docs.select("text"), first, second), "pair-counts")
    parts = parts_of(pairs.select(F.count_distinct("pair")).first()[0], PART_PAIRS)
    docs = docs.select("*", F.lit(0).cast("long").alias("n_best"), F.lit(0).cast("long").alias("count_sum"))

    for number in range(parts):
        table = df.sparkSession.sparkContext.broadcast(summed(pairs.filter(_part("pair", parts) == number)))
        last = number == parts - 1

        def run(batches: Iterator[pa.RecordBatch], table=table, last=last) -> Iterator[pa.RecordBatch]:
            tokenizers, counts = aligner(tokenizer_path(first), tokenizer_path(second)), table.value
            for rows, texts in slices(batches, 1):
                found = tokenizers.align(texts)
                n, best = counts.of(found.links)
                sums = [pa.array(rows.column(c).to_numpy() + found.sums(v)) for c, v in ((2, best), (3, n))]
                if last:
                    figures = map(pa.array, np.diff(found.ends, axis=0, prepend=0).T)
                    yield pa.RecordBatch.from_arrays([rows.column(0), *figures, *sums, pa.array(tokenizers.listed(found), pa.string())],
                                                     names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"])
                else:
                    yield pa.RecordBatch.from_arrays([rows.column(0), rows.column(1), *sums], names=["doc_id", "text", "n_best", "count_sum"])

        docs = docs.mapInArrow(run, RESULT if last else "doc_id long, text string, n_best long, count_sum long")
        docs = docs if last else written(docs, "aligned")
    return docs
