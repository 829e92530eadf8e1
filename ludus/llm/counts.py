"""Token counts of whole texts by a two-tier lookup on the map side.

Tier one is a compact table of frequent words with their token counts, broadcast to every
worker: the whole words of the tokenizer's own vocabulary, which it has because they are
frequent.  Tier two is each worker's cache of the other words, encoded when first met.  Neither
documents nor words are shuffled.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ludus.llm.common import replace_column, tokenizer_path
from ludus.llm.words import WordTokenizer, split_words, texts_of, word_tokenizer

FREQUENT_WORDS = 32_768     # vocabulary words in the broadcast table, small and capitalized
MAX_WORDS = 500_000         # words a worker keeps besides


def frequent_lengths(tokenizer: WordTokenizer, size: int = FREQUENT_WORDS) -> dict[str, int]:
    """Token counts of the first ``size`` vocabulary words, as they are and with a capital."""
    words = tokenizer.vocabulary_words()[:size]
    words = list(dict.fromkeys([*words, *(w.capitalize() for w in words)]))
    return {word: len(ids) // 4 for word, ids in tokenizer.encode_words(words).items()}


class TokenCounts(dict):
    """Token count of each word: the frequent ones from the start, others when first met."""

    def __init__(self, tokenizer: WordTokenizer, frequent: dict[str, int]):
        super().__init__(frequent)
        self.frequent = frequent
        self.tokenizer = tokenizer

    def count(self, text: str) -> int:
        words = split_words(text)
        try:
            return sum(map(self.__getitem__, words))
        except KeyError:
            if len(self) > MAX_WORDS:
                self.clear()
                self.update(self.frequent)
            new = self.tokenizer.encode_words([w for w in set(words) if w not in self])
            self.update((word, len(ids) // 4) for word, ids in new.items())
            return sum(map(self.__getitem__, words))


def count_tokens(df: DataFrame, tokenizer: str, text: str = "text", tokens: str = "n_tokens") -> DataFrame:
    """Replace the texts by their number of tokens (long); a null or empty text has none.

    Counts are those of the ``tokenizers`` library without begin, end or padding tokens,
    whatever words the broadcast table holds.
    """
    table = df.sparkSession.sparkContext.broadcast(frequent_lengths(word_tokenizer(tokenizer_path(tokenizer))))

    def make():
        counts = TokenCounts(word_tokenizer(tokenizer_path(tokenizer)), table.value)
        return lambda column: pa.array([counts.count(t) for t in texts_of(column)], pa.int64())

    return replace_column(df, text, tokens, T.LongType(), make)
