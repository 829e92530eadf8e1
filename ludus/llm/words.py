"""Token ids of whole texts for tokenizers whose tokens never cross white space.

Such a tokenizer gives each white-space-delimited word the same ids wherever it stands, so
a worker encodes a word once and then looks it up.  The ids are those of the ``tokenizers``
library: its own model encodes the parts of a word.
"""

from __future__ import annotations

import json
import os
import re
import struct
from functools import cache

import numpy as np
import pyarrow as pa
import regex

from ludus.llm.bpe import SPACE, byte_characters

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker per core already

MAX_WORDS = 400_000         # words of a generation; a worker keeps two
# str.split() also splits at these, which are no white space for a tokenizer.
SEPARATORS = re.compile("[\x1c-\x1f]")
MARK = 0
LONG_WORD = 2000            # characters; BPE takes quadratic time for longer ones when encoded together
BETWEEN = b"\xff" * 4       # stands between the ids of two words; no id has these bytes
BLANKS = re.compile(f"[{SPACE}]+")


def split_words(text: str) -> list[str]:
    """The white-space-delimited words of a text."""
    if SEPARATORS.search(text):
        return [w for w in BLANKS.split(text) if w]
    return text.split()


class WordTokenizer:
    """Word-wise encoder for one tokenizer file (``.json``).

    The file must drop white space between tokens, as word-level BPE does; others raise a
    ValueError.  Of the words met, those of the current and the last generation are kept.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if self.encode_word("a b") != self.encode_word("a") + self.encode_word("b"):
            raise ValueError(f"{path}: its tokens depend on white space")
        self.words: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        spec = json.loads(self.tokenizer.to_str())
        steps = (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        norms = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
        # With this common build Latin words are encoded together; everything else takes the
        # library's whole path.
        self.together = None
        if norms == ["NFC", "Replace", "Lowercase"] and [s["type"] for s in steps] == ["Split", "ByteLevel"] \
                and spec["model"]["end_of_word_suffix"]:
            self.together = PartEncoder(spec, steps[0]["pattern"]["Regex"])

    def encode_word(self, word: str) -> bytes:
        """Ids as the library gives them, as little-endian 32-bit integers."""
        return _packed(self.tokenizer.encode(word, add_special_tokens=False).ids)

    def encode_words(self, words: list[str]) -> dict[str, bytes]:
        """Ids of each word: those of the common build are encoded together, the others one by one."""
        out: dict[str, bytes] = {}
        if self.together is not None:
            plain = [w for w in words if self.together.fits(w) and not any(s in w for s in self.special)]
            out.update(zip(plain, self.together.encode(plain), strict=True))
        out.update((word, self.encode_word(word)) for word in words if word not in out)
        return out

    def vocabulary_words(self) -> list[str]:
        """The whole words among the tokens, most frequent first; none for other builds than the common one."""
        return self.together.whole_words if self.together else []

    def encode(self, text: str) -> bytes:
        """Ids of a whole text as little-endian 32-bit integers."""
        words, known = split_words(text), self.words
        try:
            return b"".join(map(known.__getitem__, words))
        except KeyError:
            if len(known) >= MAX_WORDS:
                self.older, self.words = known, {}
                known = self.words
            new = []
            for word in set(words).difference(known):
                ids = self.older.get(word)
                if ids is None:
                    new.append(word)
                else:
                    known[word] = ids
            known.update(self.encode_words(new))
            return b"".join(map(known.__getitem__, words))


class PartEncoder:
    """Encodes many words of a common build at once: lower-cased, split by one pattern, each part
    encoded by byte-level BPE with a mark at its end.

    The mark is a byte of its own here, and joining it to the last byte of a part is the first
    merge of all; the others follow in the file's order.
    """

    def __init__(self, spec: dict, pattern: str):
        import tiktoken

        byte, vocab = byte_characters(), spec["model"]["vocab"]
        suffix = spec["model"]["end_of_word_suffix"]
        letters = {b: c for c, b in byte.items()}
        ranks = {bytes([b, MARK]): b for b in range(256)} | {bytes([b]): 256 + b for b in range(256)}
        ids = [vocab[letters[b] + suffix] for b in range(256)] + [vocab[letters[b]] for b in range(256)]
        for merge in spec["model"]["merges"]:
            token = "".join(merge.split(" ") if isinstance(merge, str) else merge)
            end = b"" if not token.endswith(suffix) else bytes([MARK])
            ranks[bytes(byte[c] for c in token.removesuffix(suffix)) + end] = len(ids)
            ids.append(vocab[token])
        ids[256 + ord(" ")] = int.from_bytes(BETWEEN, "little")     # a blank stands between words only
        self.ids = np.array(ids, "<u4")
        self.whole_words = [token[:-1].decode() for token in ranks if token[-1] == MARK and token[:-1].isalpha()]
        self.parts = regex.compile(pattern)
        self.encoding = tiktoken.Encoding("parts", pat_str=r"[^\x00 ]+\x00| ", mergeable_ranks=ranks, special_tokens={})

    def fits(self, word: str) -> bool:
        """False for words that need the library's whole path, or take too long here."""
        return max(word) < "\u0250" and "\0" not in word and len(word) < LONG_WORD

    def encode(self, words: list[str]) -> list[bytes]:
        """Ids of each word as little-endian 32-bit integers."""
        marked = self.parts.sub("\\g<0>\0", " ".join(words).lower())
        return self.ids[self.encoding.encode_ordinary(marked)].tobytes().split(BETWEEN) if words else []


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@cache
def word_tokenizer(path: str) -> WordTokenizer:
    """One encoder per file and Python worker, kept between tasks."""
    return WordTokenizer(path)


def texts_of(column: pa.Array) -> list[str]:
    """The texts of a column, empty ones for nulls."""
    return [t or "" for t in column.to_pylist()]
