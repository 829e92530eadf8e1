"""Byte-level BPE encoding and decoding with exact ids, by dynamic programming over prefixes.

BPE gives every prefix of a pre-token exactly one last token.  An automaton over the
vocabulary lists the tokens that end at each byte; the last token of a prefix is the one
that may follow the last token of what stands before it.  Two tokens may stand next to
each other if BPE never merges across their border.  Following the last tokens back from
the end gives the ids.
"""

from __future__ import annotations

import json
import re
from functools import cache

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ludus.llm.common import int_lists, int_rows, replace_column, tokenizer_path

# White space as Unicode defines it (Python's \s also takes the separators U+001C to U+001F).
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Pieces that pre-tokens never cross: words with the blank before them, and white space.
CHUNK = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
# The published split pattern of byte-level BPE vocabularies.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
MAX_CHUNKS = 400_000        # chunks of a generation; a worker keeps two
MAX_PAIRS = 4_000_000
NEVER = 1 << 60


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies: printable
    Latin-1 characters stand for themselves, the other bytes follow from U+0100 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class ByteBpe:
    """Encoder and decoder of one byte-level tokenizer file (``.json``).

    Strings of special tokens inside a text become those tokens.  Memory is bounded: of the
    chunks met, those of the current and the last generation are kept.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        byte = byte_characters()
        vocab = {"".join(chr(byte[c]) for c in token): i for token, i in spec["model"]["vocab"].items()}
        size = max([*vocab.values(), *(t["id"] for t in spec["added_tokens"])]) + 1
        self.bytes_of = [b""] * size
        for token, i in vocab.items():
            self.bytes_of[i] = token.encode("latin-1")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        for content, i in self.special.items():
            self.bytes_of[i] = content.encode()
        self.special_split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

        # Rank of each merge, and for each token the two it is made of and the rank that makes it.
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: list[tuple[int, int]] = [(-1, -1)] * size
        self.made = [-1] * size
        plain = lambda token: "".join(chr(byte[c]) for c in token)
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = map(plain, merge.split(" ") if isinstance(merge, str) else merge)
            pair, whole = (vocab[left], vocab[right]), vocab[left + right]
            self.rank[pair] = rank
            if self.made[whole] < 0:
                self.parts[whole], self.made[whole] = pair, rank

        # Tokens that BPE really makes of their own bytes; no other can be in a result.
        self.automaton = ahocorasick.Automaton()
        stable = [True] * size
        for token, i in sorted(vocab.items(), key=lambda x: self.made[x[1]]):
            left, right = self.parts[i]
            if left >= 0:
                stable[i] = stable[left] and stable[right] and self._apart(left, right, self.made[i])
            elif len(token) > 1:
                stable[i] = False
            if stable[i]:
                self.automaton.add_word(token, (len(token), i))
        self.automaton.make_automaton()
        self.pairs: dict[tuple[int, int], bool] = {}
        self.chunks: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.packed = [i.to_bytes(4, "little") for i in range(size)]

    def _apart(self, left: int, right: int, until: int = NEVER) -> bool:
        """True if no merge before rank ``until`` joins bytes of ``left`` with bytes of ``right``.

        Goes back in time: of the two tokens at the border, the one made last is split, and
        the part of it that lies at the border is looked at next.  A merge across the border
        happens if it comes before both are taken into larger tokens; between equal merges
        the left one comes first.
        """
        rank, made, parts = self.rank, self.made, self.parts
        left_until = right_until = until
        while True:
            across = rank.get((left, right))
            if across is not None and across < left_until and (across < right_until or across == right_until != until):
                return False
            if made[left] > made[right]:
                left_until, left = made[left], parts[left][1]
            elif made[right] >= 0:
                right_until, right = made[right], parts[right][0]
            else:
                return True

    def _word(self, word: str) -> list[int]:
        """Ids of one pre-token, given as Latin-1 text of its bytes."""
        pairs = self.pairs
        last: list[tuple[int, int] | None] = [None] * (len(word) + 1)
        for end, match in self.automaton.iter(word):
            end += 1
            if last[end] is None:
                start = end - match[0]
                if start:
                    pair = (last[start][1], match[1])
                    fits = pairs.get(pair)
                    if fits is None:
                        if len(pairs) >= MAX_PAIRS:
                            pairs.clear()
                        fits = pairs[pair] = self._apart(*pair)
                    if not fits:
                        continue
                last[end] = match
        at, ids = len(word), []
        while at:
            length, token = last[at]
            ids.append(token)
            at -= length
        return ids[::-1]

    def _chunk(self, chunk: str) -> bytes:
        letters = chunk[1:] if chunk[0] == " " else chunk
        words = [chunk] if letters.isalpha() else PRE_TOKEN.findall(chunk)
        ids = [i for word in words for i in self._word(word.encode().decode("latin-1"))]
        return b"".join(map(self.packed.__getitem__, ids))

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian 32-bit integers."""
        if self.special_split and any(s in text for s in self.special):
            return b"".join(self.special[part].to_bytes(4, "little") if part in self.special else self._plain(part)
                            for part in self.special_split.split(text))
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        chunks, known = CHUNK.findall(text), self.chunks
        try:
            return b"".join(map(known.__getitem__, chunks))
        except KeyError:
            if len(known) >= MAX_CHUNKS:
                self.older, self.chunks = known, {}
                known = self.chunks
            for chunk in chunks:
                if chunk not in known:
                    known[chunk] = self.older.get(chunk) or self._chunk(chunk)
            return b"".join(map(known.__getitem__, chunks))

    def decode(self, ids: list[int]) -> str:
        """Text of the ids; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace")


@cache
def byte_bpe(path: str) -> ByteBpe:
    """One encoder per file and Python worker, kept between tasks."""
    return ByteBpe(path)


def encode_column(df: DataFrame, tokenizer: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Replace the texts by their token ids (array of int); a null text gives no ids."""
    def make():
        encode = byte_bpe(tokenizer_path(tokenizer)).encode
        return lambda column: int_lists([encode(t or "") for t in column.to_pylist()])

    return replace_column(df, text, ids, T.ArrayType(T.IntegerType()), make)


def decode_column(df: DataFrame, tokenizer: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """Replace token ids by their text; null ids give an empty text."""
    def make():
        decode = byte_bpe(tokenizer_path(tokenizer)).decode
        return lambda column: pa.array([decode(ids) for ids in int_rows(column)], pa.string())

    return replace_column(df, ids, text, T.StringType(), make)
