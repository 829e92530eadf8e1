"""Near-duplicate groups by SimHash fingerprints and exact tiled comparison.

Equal fingerprints are one row from the start.  Distinct ones are dealt into tiles by the
population counts of their two halves; two fingerprints within the radius cannot lie in
tiles whose counts differ by more, so only the other tile pairs are compared, with numpy's
exclusive-or and bit counts.  A tile pair returns a spanning forest of its links, never all
of them, and star contraction joins the forests to components.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludus.llm.common import replace_column, ship_package, written

SEED = 42
TILE_ROWS = 16_384          # fingerprints of a tile
STRIP_CELLS = 1 << 22       # comparisons held in memory at a time
HASH_BLOCK = 1 << 16        # shingles hashed at a time, so that long texts need no more memory
HALF = 0xFFFFFFFF


def fingerprint(text: str, shingle: int) -> int:
    """SimHash of the ``shingle``-word shingles of a text, A-Z in lower case; 0 without words."""
    words = text.encode().lower().split()    # bytes: splits at ASCII white space, lowers A-Z only
    n = max(len(words) - shingle + 1, min(len(words), 1))
    ones = np.zeros(64, np.int64)
    for at in range(0, n, HASH_BLOCK):
        last = min(at + HASH_BLOCK, n)
        runs = zip(*(words[at + k:last + k] for k in range(min(shingle, len(words)))), strict=False)
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(r), SEED) for r in runs), ">u8", last - at)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big") if n else 0


def fingerprint_column(df: DataFrame, shingle: int, text: str = "text", target: str = "fingerprint") -> DataFrame:
    """Replace the texts by their fingerprints (long, the 64 bits as they are); null counts as empty."""
    def make():
        return lambda column: pa.array(
            np.array([fingerprint(t or "", shingle) for t in column.to_pylist()], np.uint64).view(np.int64))

    return replace_column(df, text, target, T.LongType(), make)


def _roots(n: int, a: np.ndarray, b: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Component labels (smallest member) of ``n`` nodes after links a-b join those in ``label``."""
    while True:
        la, lb = label[a], label[b]
        apart = la != lb
        if not apart.any():
            return label
        a, b, la, lb = a[apart], b[apart], la[apart], lb[apart]
        np.minimum.at(label, np.maximum(la, lb), np.minimum(la, lb))
        while True:
            up = label[label]
            if (up == label).all():
                break
            label = up


def tile_links(left: np.ndarray, right: np.ndarray | None, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what fingerprints within ``radius`` bits connect, as positions in
    ``left`` followed by ``right`` (None: ``left`` with itself): at most one per fingerprint."""
    both = left if right is None else np.concatenate([left, right])
    base = 0 if right is None else len(left)
    other = left if right is None else right
    # Sub-tiles by the counts of the quarters, under the same rule as the tiles.
    quarters = np.bitwise_count(both[:, None] >> np.array([0, 16, 32, 48], np.uint64) & np.uint64(0xFFFF)).astype(np.int64)
    key = quarters @ np.array([17 ** 3, 17 ** 2, 17, 1])
    label = np.arange(len(both))

    def parts(first: int, last: int) -> list[np.ndarray]:
        order = np.argsort(key[first:last], kind="stable") + first
        return np.split(order, np.flatnonzero(np.diff(key[order])) + 1) if len(order) else []

    ours, theirs = parts(0, len(left)), parts(base, base + len(other))
    counts = np.array([quarters[p[0]] for p in theirs]).reshape(-1, 4)
    for i, rows in enumerate(ours):
        near = np.flatnonzero(np.abs(counts - quarters[rows[0]]).sum(axis=1) <= radius)
        near = near[near >= i] if right is None else near
        if not len(near):
            continue
        columns = np.concatenate([theirs[j] for j in near])
        step = max(1, STRIP_CELLS // len(columns))
        for at in range(0, len(rows), step):
            strip = rows[at:at + step]
            hit = np.bitwise_count(both[strip][:, None] ^ both[columns][None, :]) <= radius
            a, b = np.nonzero(hit)
            label = _roots(len(both), strip[a], columns[b], label)
    linked = np.flatnonzero(label != np.arange(len(both)))
    return linked, label[linked]


def links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) between the ids of distinct fingerprints (id, fingerprint) that connect
    all fingerprints within ``radius`` bits of each other."""
    high = F.bit_count(F.shiftrightunsigned("fingerprint", 32))
    low = F.bit_count(F.col("fingerprint").bitwiseAND(F.lit(HALF)))
    cells = prints.select("id", "fingerprint", high.alias("high"), low.alias("low"))
    # At most 33 x 33 rows: how many tiles each pair of counts needs.
    tiles = cells.groupBy("high", "low").agg(F.ceil(F.count("*") / TILE_ROWS).alias("n"))
    near = (tiles.alias("l").join(tiles.alias("r"),
                                  (F.abs(F.col("l.high") - F.col("r.high")) + F.abs(F.col("l.low") - F.col("r.low")) <= radius)
                                  & (F.struct("l.high", "l.low") <= F.struct("r.high", "r.low")))
            .select(F.struct("l.high", "l.low").alias("a"), F.struct("r.high", "r.low").alias("b"),
                    F.col("l.n").alias("na"), F.col("r.n").alias("nb")))
    # Every fingerprint goes to each tile pair that its tile is part of: (a, i) with (b, j).
    one = lambda column, n: F.pmod(F.xxhash64("id"), n)
    fp = cells.select("id", "fingerprint", F.struct("high", "low").alias("cell"))
    left = (fp.join(near, fp.cell == near.a).withColumn("i", one("id", F.col("na")))
            .withColumn("j", F.explode(F.sequence(F.lit(0), F.col("nb") - 1)))
            .filter((F.col("a") != F.col("b")) | (F.col("i") <= F.col("j"))))
    right = (fp.join(near, fp.cell == near.b).withColumn("j", one("id", F.col("nb")))
             .withColumn("i", F.explode(F.sequence(F.lit(0), F.col("na") - 1)))
             .filter((F.col("a") != F.col("b")) | (F.col("i") < F.col("j"))))
    key = ["a", "b", "i", "j"]
    sides = left.select(*key, "id", "fingerprint", F.lit(0).alias("side")).unionByName(
        right.filter((F.col("a") != F.col("b")) | (F.col("i") != F.col("j"))).select(*key, "id", "fingerprint", F.lit(1).alias("side")))

    def compare(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        bits = table["fingerprint"].to_numpy().view(np.uint64)
        side = table["side"].to_numpy()
        order = np.argsort(side, kind="stable")
        ids, bits, first = ids[order], bits[order], int((side == 0).sum())
        same = table["a"][0] == table["b"][0] and table["i"][0] == table["j"][0]
        if not first or (not same and first == len(ids)):
            return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        a, b = tile_links(bits[:first], None if same else bits[first:], radius)
        return pa.table({"a": ids[a], "b": ids[b]})

    ship_package(prints.sparkSession)
    return sides.groupBy(*key).applyInArrow(compare, "a long, b long")


def components(edges: DataFrame) -> DataFrame:
    """(id, component): the smallest id each linked id can reach, by star contraction.

    In turns every node's larger and smaller neighbours are tied to its smallest one; each
    turn is written to the shared folder, and stars are left after about log(n) turns.
    """
    edges = written(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        # Large star: neighbours above a node go to the smallest node around it.
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Small star: a node and its neighbours below it go to the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least, "a").filter("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(least.select("a", F.col("m").alias("b"))).distinct())
        after = written(small, "links")
        same = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first() == same:
            return after.select(F.col("a").alias("id"), F.col("b").alias("component"))
        edges = after


def near_duplicates(df: DataFrame, shingle: int, radius: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``df``.

    ``component_id`` is the smallest document id that links reach, its own included; two
    documents are linked if their fingerprints differ in at most ``radius`` bits.  Null and
    empty texts have fingerprint 0 and are linked like any other.  Repeated rows come out as
    often as they go in; a row without an id is left in, alone in component null.
    """
    docs = df.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    docs = written(fingerprint_column(docs, shingle), "fingerprints")
    known = docs.filter("doc_id is not null")
    prints = written(known.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    joined = components(links(prints, radius))
    groups = prints.join(joined, "id", "left").select(
        F.col("fingerprint"), F.coalesce("component", "id").alias("component_id"))
    return docs.join(groups, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def first_of_each_group(df: DataFrame, order: Sequence[str], shingle: int, radius: int, text: str = "text") -> DataFrame:
    """The smallest values of the columns ``order`` in each near-duplicate group.

    Groups are those of the texts alone: rows that share an id but not their text are not linked by it.
    """
    rows = fingerprint_column(df.select(*order, F.col(f"`{text}`").alias("text")), shingle)
    prints = written(rows.groupBy("fingerprint").agg(F.min(F.struct(*order)).alias("first")), "distinct-fingerprints")
    joined = components(links(prints.select(F.col("fingerprint").alias("id"), "fingerprint"), radius))
    return (prints.join(joined, F.col("fingerprint") == F.col("id"), "left")
            .groupBy(F.coalesce("component", "fingerprint").alias("component")).agg(F.min("first").alias("first")).select("first.*"))
