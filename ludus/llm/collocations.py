"""Collocations: phrases whose words stand together far more often than chance would have it.

Frequent words get ids.  Each task counts the two- and three-word phrases of its texts in
quotient filters: the packed word ids of a phrase go through an invertible permutation, whose
top bits (the quotient) say where an entry stands and whose other bits (the remainder) are
stored in full, so a filter is compact and loses nothing.  Filters are sorted, so those of all
tasks are merged by ranges of quotients, which the permutation makes equally full.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ludus.llm.common import SLICE_ROWS, ship_package, written
from ludus.llm.vectors import parts_of

END = b"."                          # stands for any character that ends a piece of a text
CHARACTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + END * 9)
UNKNOWN_LANGUAGE = "und"

COUNTED_WORDS = 100_000             # distinct words a task counts before it passes them on
PART_WORDS, PART_BYTES = 1 << 19, 1 << 25       # words broadcast at a time, and their letters
ID_BITS = 21                        # ids of one part; 2,048 parts fit 32 bits
BATCH_PHRASES = 1 << 19             # places of phrases sorted at a time
KEPT_BATCHES = 2                    # entries a task keeps before its filter goes out, in batches
RANGE_PHRASES = 1 << 20             # phrases whose filters one task merges, at most
QUOTIENT_BITS = 16
MIN_RANGE_BITS = 5
FILTER = "range int, runs binary, upper binary, lower binary, counts binary"
ODD = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))

SCORE_SCALE = 1_000_000


def words_of(text: str | None) -> list[bytes]:
    """The words of a text, A-Z in lower case, with END wherever a piece of it ends."""
    return (text or "").encode().translate(CHARACTERS).replace(END, b" . ").split()


# --- The filter ----------------------------------------------------------------------------

def _mixed(x: np.ndarray, odd: np.uint64) -> np.ndarray:
    x = x * odd
    return x ^ (x >> np.uint64(29))


def permuted(first: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An invertible permutation of 96-bit numbers given as 32 upper and 64 lower bits."""
    rest = rest ^ _mixed(first, ODD[0])
    return first ^ (_mixed(rest, ODD[1]) >> np.uint64(32)), rest


def restored(upper: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What `permuted` was given."""
    first = upper ^ (_mixed(lower, ODD[1]) >> np.uint64(32))
    return first, lower ^ _mixed(first, ODD[0])


def counted(upper: np.ndarray, lower: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted distinct entries with the sums of their counts."""
    if not len(upper):
        return upper, lower, counts
    order = np.lexsort((lower, upper))
    upper, lower = upper[order], lower[order]
    first = np.flatnonzero(np.r_[True, (upper[1:] != upper[:-1]) | (lower[1:] != lower[:-1])])
    return upper[first], lower[first], np.add.reduceat(counts[order], first)


def filter_rows(upper: np.ndarray, lower: np.ndarray, counts: np.ndarray, range_bits: int) -> pa.RecordBatch:
    """A filter cut into ranges of quotients: run lengths of the quotients, remainders, counts."""
    rest_bits = np.uint64(32 - QUOTIENT_BITS)
    size = 1 << (QUOTIENT_BITS - range_bits)
    runs = np.bincount((upper >> rest_bits).astype(np.int64), minlength=1 << QUOTIENT_BITS).astype("<u4").reshape(-1, size)
    ends = runs.sum(axis=1).cumsum()
    used = np.flatnonzero(np.diff(ends, prepend=0))
    cut = lambda a, kind: [a[(ends[i - 1] if i else 0):ends[i]].astype(kind).tobytes() for i in used]
    columns = [[runs[i].tobytes() for i in used], cut(upper & np.uint64((1 << int(rest_bits)) - 1), "<u2"), cut(lower, "<u8"), cut(counts, "<u4")]
    return pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), *[pa.array(c, pa.binary()) for c in columns]],
                                      names=["range", "runs", "upper", "lower", "counts"])


def merged(filters: pa.Table, range_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The filters of one range as a single one."""
    size = 1 << (QUOTIENT_BITS - range_bits)
    parts = []
    for row in filters.to_pylist():
        quotient = np.repeat(np.arange(size, dtype=np.uint64) + np.uint64(row["range"] * size), np.frombuffer(row["runs"], "<u4"))
        parts.append((quotient << np.uint64(32 - QUOTIENT_BITS) | np.frombuffer(row["upper"], "<u2"),
                      np.frombuffer(row["lower"], "<u8"), np.frombuffer(row["counts"], "<u4").astype(np.int64)))
    return counted(*map(np.concatenate, zip(*parts, strict=True)))


# --- Words ---------------------------------------------------------------------------------

class WordIds(dict):
    """Ids of the words of one language; 0 for all others."""

    def __missing__(self, word: bytes) -> int:
        return 0


def count_words(docs: DataFrame) -> DataFrame:
    """(lang, word, n) over rows (lang, text); tasks add up their own words first."""
    ship_package(docs.sparkSession)

    def emitted(seen: dict[str, Counter[bytes]]) -> Iterator[pa.RecordBatch]:
        for lang, counts in seen.items():
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(counts), pa.string()),
                                              pa.array(list(counts), pa.binary()).cast(pa.string()),
                                              pa.array(list(counts.values()), pa.int64())], names=["lang", "word", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, Counter[bytes]] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(at, SLICE_ROWS)
                for lang, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    seen.setdefault(lang, Counter()).update(words_of(text))
                if sum(map(len, seen.values())) > COUNTED_WORDS:
                    yield from emitted(seen)
                    seen = {}
        yield from emitted(seen)

    return (docs.mapInArrow(run, "lang string, word string, n long").filter(F.col("word") != END.decode())
            .groupBy("lang", "word").agg(F.sum("n").alias("n")))


def numbered(words: DataFrame) -> DataFrame:
    """Words (lang, word, n) with an id and the number of the part it is broadcast in."""
    size = words.agg(F.count("*").alias("n"), F.sum(F.octet_length("word")).alias("bytes")).first()
    parts = max(parts_of(size.n, PART_WORDS), parts_of(size.bytes or 0, PART_BYTES))
    part = F.pmod(F.xxhash64("lang", "word"), F.lit(parts)).cast("int")
    place = F.row_number().over(Window.partitionBy("part").orderBy("lang", "word"))
    return words.withColumn("part", part).withColumn("id", F.col("part").cast("long") * (1 << ID_BITS) + place)


def _ids_of(part: DataFrame) -> dict[str, WordIds]:
    table = part.select("lang", "word", "id").toArrow()
    ids: dict[str, WordIds] = {}
    for lang, word, i in zip(table["lang"].to_pylist(), table["word"].cast(pa.binary()).to_pylist(), table["id"].to_pylist(), strict=True):
        ids.setdefault(lang, WordIds())[word] = i
    return ids


# --- Phrases -------------------------------------------------------------------------------

def count_phrases(docs: DataFrame, words: DataFrame, total: int, least: int) -> DataFrame:
    """(w1, w2, w3, a): phrases of two words (w3 is 0) or three that occur ``least`` times or more.

    ``words`` come from `numbered`.  Texts meet one part of them at a time; with more than one
    part, what is known so far is written down in between.
    """
    spark = docs.sparkSession
    range_bits = min(QUOTIENT_BITS, max(MIN_RANGE_BITS, parts_of(2 * total, RANGE_PHRASES).bit_length()))
    docs = docs.withColumn("ids", F.lit(None).cast("binary"))
    parts = (words.agg(F.max("part")).first()[0] or 0) + 1

    def encoded(batch: pa.RecordBatch, ids: dict[str, WordIds]) -> Iterator[np.ndarray]:
        nothing = WordIds()
        for at in range(0, batch.num_rows, SLICE_ROWS):
            for lang, text, before in zip(*(c.to_pylist() for c in batch.slice(at, SLICE_ROWS).columns), strict=True):
                found = words_of(text)
                now = np.fromiter(map(ids.get(lang, nothing).__getitem__, found), np.uint64, len(found))
                yield now if before is None else np.maximum(now, np.frombuffer(before, "<u8"))

    for number in range(parts):
        table = spark.sparkContext.broadcast(_ids_of(words.filter(F.col("part") == number)))
        if number < parts - 1:
            def fill(batches: Iterator[pa.RecordBatch], table=table) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    lists = pa.array([i.tobytes() for i in encoded(batch, table.value)], pa.binary())
                    yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), lists], names=["lang", "text", "ids"])
            docs = written(docs.mapInArrow(fill, docs.schema), "word-ids")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = tuple(np.zeros(0, kind) for kind in (np.uint64, np.uint64, np.int64))
        gap = np.zeros(1, np.uint64)
        waiting, size = [], 0

        def added(waiting: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
            """Count the phrases of the waiting texts; a filter that is full goes out."""
            nonlocal held
            ids = np.concatenate([*waiting, gap, gap])
            for at in range(0, len(ids) - 2, BATCH_PHRASES):
                a, b, c = (ids[at + k:min(at + BATCH_PHRASES, len(ids) - 2) + k] for k in range(3))
                two = (a > 0) & (b > 0)
                three = two & (c > 0)
                start = np.concatenate([a[two], a[three]])
                rest = np.concatenate([b[two] << np.uint64(32), b[three] << np.uint64(32) | c[three]])
                new = counted(*permuted(start, rest), np.ones(len(start), np.int64))
                held = counted(*map(np.concatenate, zip(held, new, strict=True)))
                if len(held[0]) >= KEPT_BATCHES * BATCH_PHRASES:
                    yield filter_rows(*held, range_bits)
                    held = tuple(h[:0] for h in held)

        for batch in batches:
            for ids in encoded(batch, table.value):
                waiting += [ids, gap]
                size += len(ids)
                if size >= BATCH_PHRASES // 2:
                    yield from added(waiting)
                    waiting, size = [], 0
        yield from added(waiting)
        yield filter_rows(*held, range_bits)

    def merge(filters: pa.Table) -> pa.Table:
        upper, lower, counts = merged(filters, range_bits)
        often = counts >= least
        first, rest = restored(upper[often], lower[often])
        return pa.table({"w1": first.astype(np.int64), "w2": (rest >> np.uint64(32)).astype(np.int64),
                         "w3": (rest & np.uint64(0xFFFFFFFF)).astype(np.int64), "a": counts[often]})

    return written(docs.mapInArrow(count, FILTER).groupBy("range").applyInArrow(merge, "w1 long, w2 long, w3 long, a long"), "phrases")


def _score(l: str, r: str) -> Column:
    """floor(SCORE_SCALE * a * a / (l * r)), exact for counts of up to 15 digits."""
    exact = lambda c: f"cast({c} as decimal(15, 0))"
    return F.expr(f"cast({SCORE_SCALE} as decimal(7, 0)) * ({exact('a')} * {exact('a')}) div ({exact(l)} * {exact(r)})")


def collocations(df: DataFrame, lang: str = "lang", text: str = "text", least: int = 10, top: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the ``top`` phrases of two or three words per language.

    Pieces of a text end at punctuation and line ends; A-Z count as lower case.  ``a`` counts
    a phrase, ``n`` all words of the language.  Cut in two after the first or second word,
    the parts of a phrase occur ``l`` and ``r`` times, and the score is a * a / (l * r) in
    millionths, of the cut where it is lowest.  A phrase goes if a longer one that occurs at
    least half as often holds it.  Ties go to the more frequent phrase, then by bytes.

    A null language is "und", a null text is empty, and repeated rows count as often as they
    occur.
    """
    docs = df.select(F.coalesce(F.col(f"`{lang}`").cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col(f"`{text}`").alias("text"))
    counts = written(count_words(docs), "word-counts")
    words = written(numbered(counts.filter(F.col("n") >= least)), "frequent-words")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("n"))
    phrases = count_phrases(docs, words, counts.agg(F.sum("n")).first()[0] or 0, least)

    named = lambda i: words.select(F.col("id").alias(f"w{i}"), F.col("word").alias(f"word{i}"), F.col("n").alias(f"f{i}"))
    pairs, triples = phrases.filter("w3 = 0").drop("w3"), phrases.filter("w3 > 0")
    longer = triples.select(F.explode(F.array(F.struct("w1", "w2"), F.struct(F.col("w2").alias("w1"), F.col("w3").alias("w2")))).alias("p"), "a")
    longer = longer.groupBy("p.w1", "p.w2").agg(F.max("a").alias("longer"))
    language = words.select(F.col("id").alias("w1"), "lang")

    two = (pairs.join(longer, ["w1", "w2"], "left").filter("longer is null or 100 * longer < 50 * a")
           .join(named(1), "w1").join(named(2), "w2").select("w1", F.concat_ws(" ", "word1", "word2").alias("phrase"), "a",
                                                             F.col("f1").alias("l"), F.col("f2").alias("r")).withColumn("score", _score("l", "r")))
    three = (triples.join(pairs.select("w1", "w2", F.col("a").alias("f12")), ["w1", "w2"])
             .join(pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("a").alias("f23")), ["w2", "w3"])
             .join(named(1), "w1").join(named(2), "w2").join(named(3), "w3")
             .withColumn("one", _score("f1", "f23")).withColumn("other", _score("f12", "f3")))
    late = F.col("other") < F.col("one")
    three = three.select("w1", F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"), "a",
                         F.when(late, F.col("f12")).otherwise(F.col("f1")).alias("l"), F.when(late, F.col("f3")).otherwise(F.col("f23")).alias("r"),
                         F.least("one", "other").alias("score"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = two.unionByName(three).join(language, "w1").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
