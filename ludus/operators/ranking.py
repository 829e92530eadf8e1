"""Ranking building blocks: exact global ranks, per-group top-n and blocked
inner-product top-n.

None of them moves a whole table, group or pair set through one task:

* ``exact_rank`` numbers rows 1..n in a total order with one shuffle on a
  bucket column that is monotone in the order (for example the top bits of a
  hash).  Rows are ranked inside their bucket; a per-bucket count table,
  whose size is bounded by the number of buckets, supplies the offsets.
* ``top_n_per_group`` is ``row_number() <= n``; Spark plans it with a partial
  ``WindowGroupLimit`` before the shuffle, so a hot group sends at most n rows
  per map task.
* ``blocked_top_n`` scores every left vector against every right vector: a task
  holds a block of left rows while the right rows pass by (NumPy matrix products)
  and emits only each left row's best ones, never all pairs.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludus.functions.text import as_column

from ludus.session import ship_by_value

ship_by_value(__name__)

LEFT_ROWS = 512         # left rows whose scores are in memory at a time


def exact_rank(df: DataFrame, order: list, bucket: Column, rank_col: str = "rank",
               total_col: str | None = None) -> DataFrame:
    """Add ``rank_col`` = 1-based rank of each row in ``order`` (must be a total order).

    ``bucket`` must be monotone in ``order``: every row of a smaller bucket
    precedes every row of a larger one.  With ``total_col`` the row count of
    the whole frame is added as well.
    """
    b = df.withColumn("_bucket", bucket)
    local = b.withColumn("_local", F.row_number().over(Window.partitionBy("_bucket").orderBy(*order)))
    counts = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_bucket_rows"))
    # The count table has one row per non-empty bucket: bounded by the bucket count.
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_bucket_rows").over(before), F.lit(0)))
    if total_col:
        counts = counts.withColumn(total_col, F.sum("_bucket_rows").over(Window.partitionBy()))
    out = local.join(counts.drop("_bucket_rows"), "_bucket")
    out = out.withColumn(rank_col, (F.col("_before") + F.col("_local")).cast("long"))
    return out.drop("_bucket", "_local", "_before")


def top_n_per_group(df: DataFrame, keys: list, order: list, n, rank_col: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows per ``keys`` in ``order`` and number them 1..n."""
    w = Window.partitionBy(*keys).orderBy(*order)
    limit = as_column(n) if not isinstance(n, int) else F.lit(n)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= limit)


def first_per_group(df: DataFrame, keys: list, order: list) -> DataFrame:
    """The first row per ``keys`` in ``order`` (a deterministic keep-first dedupe)."""
    return top_n_per_group(df, keys, order, 1, "_first").drop("_first")


def _block_scores(n, exclude_self, has_n_col):
    def score(lp: pd.DataFrame, rp: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"lkey": pd.Series([], dtype=object), "rkey": pd.Series([], dtype=object),
                              "score": pd.Series([], dtype="float64")})
        if lp.empty or rp.empty:
            return empty
        rp = rp.sort_values("_key")                 # of equal scores the first ones are kept
        rmat = np.stack(rp["_vec"].to_list()).astype(np.float64)
        rkeys = rp["_key"].to_numpy(dtype=object)
        m = rmat.shape[0]
        outs = []
        for start in range(0, len(lp), 64):
            chunk = lp.iloc[start:start + 64]
            lmat = np.stack(chunk["_vec"].to_list()).astype(np.float64)
            s = lmat @ rmat.T
            lkeys = chunk["_key"].to_numpy(dtype=object)
            if exclude_self:
                s[np.equal.outer(lkeys, rkeys)] = -np.inf
            need = chunk["_n"].to_numpy(dtype=np.int64) if has_n_col else np.full(len(chunk), n, dtype=np.int64)
            need = np.clip(need, 0, m)
            at = np.minimum(m - need, m - 1)
            thr = np.partition(s, np.unique(at), axis=1)[np.arange(len(chunk)), at][:, None]
            better, tied = s > thr, s == thr
            room = need[:, None] - better.sum(axis=1, keepdims=True)
            rows, cols = np.nonzero((better | tied & (tied.cumsum(axis=1, dtype=np.int32) <= room)) & np.isfinite(s) & (need > 0)[:, None])
            outs.append(pd.DataFrame({"lkey": lkeys[rows], "rkey": rkeys[cols], "score": s[rows, cols]}))
        return pd.concat(outs, ignore_index=True) if outs else empty
    return score


def grouped_top_n(left: DataFrame, right: DataFrame, groups: list[str], n: int | None = None,
                  n_col: str | None = None, exclude_self: bool = False) -> DataFrame:
    """Like ``blocked_top_n`` but scores left rows only against right rows of the same group.

    Both sides carry ``key``, ``vec`` and the ``groups`` columns; a left row
    may appear in several groups (for example several probed clusters).
    Returns the per-group candidates (lkey, rkey, score); the caller ranks them.
    """
    lcols = [F.col("key").alias("_key"), F.col("vec").alias("_vec")] + [F.col(g) for g in groups]
    if n_col:
        lcols.append(F.col(n_col).cast("long").alias("_n"))
    lp = left.select(*lcols)
    rp = right.select(F.col("key").alias("_key"), F.col("vec").alias("_vec"), *[F.col(g) for g in groups])
    schema = T.StructType([T.StructField("lkey", T.StringType()), T.StructField("rkey", T.StringType()),
                           T.StructField("score", T.DoubleType())])
    fn = _block_scores(n or 0, exclude_self, bool(n_col))
    return lp.groupBy(*groups).cogroup(rp.groupBy(*groups)).applyInPandas(fn, schema)


def _vectors(column: pa.ListArray) -> np.ndarray:
    """The vectors of a column as a matrix in their own number type; missing numbers are NaN."""
    lengths = np.diff(column.offsets.to_numpy())
    if len(set(lengths.tolist())) > 1:
        raise ValueError("vectors of different lengths can't be compared")
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def apart(column: pa.Array) -> pa.Array:
    """The column in memory of its own: what is kept of a batch that was read keeps all its columns in memory."""
    return pa.concat_arrays([column])


class _BestRows:
    """The best right rows so far of a few left rows.

    Right rows come in the order of their keys, so one that only equals the last of a full list is
    no better.  Most are ruled out by a product in single precision, whose error is bounded by the
    lengths of the vectors; scores are computed in double precision.
    """

    def __init__(self, keys: pa.Array, vectors: np.ndarray, need: np.ndarray):
        self.keys, self.vectors, self.need = keys, vectors, need
        self.whole = np.issubdtype(vectors.dtype, np.integer)
        self.lengths = np.linalg.norm(vectors.astype(np.float64), axis=1)
        self.least = np.where((need > 0) & np.isfinite(self.lengths), -np.inf, np.inf)   # what a score must exceed
        self.row, self.item, self.score = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0)
        self.kept = 0

    def meet(self, others: np.ndarray, lengths: np.ndarray, first: int) -> None:
        """Compare with right rows, the first of which has the number ``first``."""
        filling = self.least.min() == -np.inf
        if filling:
            scores = self.vectors.astype(np.float64) @ others.astype(np.float64).T
            need = np.clip(self.need, 0, len(others))
            at = np.minimum(len(others) - need, len(others) - 1)
            last = np.partition(scores, np.unique(at), axis=1)[np.arange(len(scores)), at][:, None]
            better, tied = scores > last, scores == last
            room = need[:, None] - better.sum(axis=1, keepdims=True)
            row, item = np.nonzero(better | tied & (tied.cumsum(axis=1, dtype=np.int32) <= room))
        else:
            size = self.lengths * lengths.max()
            exact = self.whole and np.issubdtype(others.dtype, np.integer) and size.max() < 1 << 24
            plain = all(((x == 0) | (x > 1e-12) & (x < 1e12) | ~np.isfinite(x)).all() for x in (self.lengths, lengths))
            kind = np.float32 if plain else np.float64
            error = 0 if exact else (others.shape[1] + 8) * 2.0 ** -23 * size
            bound = np.where(np.isfinite(self.least), self.least - error, np.inf).astype(kind)
            row, item = np.nonzero(self.vectors.astype(kind) @ others.astype(kind).T > bound[:, None])
        step = max(1, (1 << 20) // others.shape[1])
        score = np.concatenate([np.zeros(0), *(np.vecdot(self.vectors[row[i:i + step]].astype(np.float64), others[item[i:i + step]].astype(np.float64))
                                               for i in range(0, len(row), step))])
        new = score > self.least[row]
        self.row = np.concatenate([self.row, row[new].astype(np.int32)])
        self.item = np.concatenate([self.item, item[new] + first])
        self.score = np.concatenate([self.score, score[new]])
        if filling or len(self.row) > 1.5 * self.kept:
            self.trim()

    def trim(self) -> np.ndarray:
        """Keep what each left row needs, best first, and return the places in its list."""
        order = np.lexsort((-self.score, self.row))         # stable: of equal scores the first key leads
        row = self.row[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        keep = place < self.need[row]
        self.row, self.item, self.score, place = row[keep], self.item[order][keep], self.score[order][keep], place[keep]
        full = place == self.need[self.row] - 1
        self.least[self.row[full]] = self.score[full]
        self.kept = len(self.row)
        return place


def blocked_top_n(left: DataFrame, right: DataFrame, n: int | None = None, n_col: str | None = None,
                  exclude_self: bool = False, right_block_rows: int = 8192,
                  left_block_rows: int = 1 << 17) -> DataFrame:
    """Best right rows per left row by inner product, exactly.

    ``left`` and ``right`` have columns ``key`` (string, each once) and ``vec`` (array);
    ``left`` may carry a per-row limit in ``n_col``.  Returns (lkey, rkey,
    score, rank) with rank 1..n by score descending, ties by rkey ascending.
    Vectors with missing or non-finite numbers take no part.

    A task holds about ``left_block_rows`` left rows with their best right rows so far, while all
    right rows pass by, ``right_block_rows`` at a time.  So left rows are sent once, right rows once
    for each task, and nothing but the result leaves a task.
    """
    cores = left.sparkSession.sparkContext.defaultParallelism
    blocks = cores * max(1, math.ceil(left.count() / (left_block_rows * cores)))
    need = F.col(n_col).cast("long") if n_col else F.lit(n).cast("long")
    nothing = lambda side: F.lit(None).cast(side.schema["vec"].dataType)
    usable = lambda side: side.filter(F.forall("vec", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf"))))
    rows = (usable(left).select(F.pmod(F.xxhash64("key"), F.lit(blocks)).cast("int").alias("block"), "key", need.alias("need"),
                                F.col("vec").alias("own"), nothing(right).alias("other"))
            .unionAll(usable(right).select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))), "key", F.lit(None).cast("long"),
                                           nothing(left), F.col("vec"))))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, names, seen = [], [], 0
        for batch in batches:
            split = batch.num_rows - batch["need"].null_count           # left rows come first
            for at in range(0, split, LEFT_ROWS):
                part = batch.slice(at, min(LEFT_ROWS, split - at))
                best.append(_BestRows(part["key"], _vectors(part["own"]), part["need"].to_numpy() + exclude_self))
            for at in range(split, batch.num_rows if best else split, right_block_rows):
                part = batch.slice(at, right_block_rows)
                others = _vectors(part["other"])
                lengths = np.linalg.norm(others.astype(np.float64), axis=1)
                for rows in best:
                    rows.meet(others, lengths, seen)
                names.append(apart(part["key"]))
                seen += len(part)
        keys = pa.chunked_array(names, pa.string()).combine_chunks()
        for rows in best:
            place = rows.trim()
            lkey, rkey = rows.keys.take(pa.array(rows.row)), keys.take(pa.array(rows.item))
            found = pa.table({"lkey": lkey, "rkey": rkey, "score": rows.score, "rank": (place + 1).astype(np.int32)})
            if exclude_self:
                own = pc.equal(lkey, rkey).to_numpy(zero_copy_only=False)
                before = np.full(len(rows.need), np.iinfo(np.int64).max)
                before[rows.row[own]] = place[own]
                rank = place + 1 - (place > before[rows.row])
                found = found.set_column(3, "rank", pa.array(rank.astype(np.int32))).filter(pa.array(~own & (rank < rows.need[rows.row])))
            yield from found.to_batches()

    return (rows.repartitionById(blocks, F.col("block")).sortWithinPartitions(F.col("need").isNull(), "key")
            .select("key", "need", "own", "other").mapInArrow(compare, "lkey string, rkey string, score double, rank int"))


def best_products(left: DataFrame, right: DataFrame, n: int, block_rows: int = 8192) -> DataFrame:
    """(left_id, rank, right_id, score): the ``n`` right rows with the highest inner product for each left row.

    Both sides have ``id`` (long) and ``vector``; ``left`` also has ``taken``, ids of right rows
    that are no candidates for it.  Ties go to the smaller id.  Tasks compare a block of one side with a
    block of the other and pass on ``n`` candidates a row.
    """
    blocks = [max(1, math.ceil(side.count() / block_rows)) for side in (left, right)]
    dealt = lambda side, own, other, mine, its: side.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(mine)).cast("int")).withColumn(
        other, F.explode(F.sequence(F.lit(0), F.lit(its - 1)))).groupBy("l", "r")

    def compare(rows: pa.Table, others: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(rows) and len(others):
            others = others.sort_by("id")
            matrix = lambda t: t["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(t), -1)
            ids, names, vectors, wanted = others["id"].to_numpy(), rows["id"].to_numpy(), matrix(others), matrix(rows)
            taken = rows["taken"].to_pylist()
            for at in range(0, len(names), 256):
                scores = wanted[at:at + 256] @ vectors.T
                for row, gone in enumerate(taken[at:at + 256]):
                    place = np.minimum(np.searchsorted(ids, gone), len(ids) - 1)
                    scores[row, place[ids[place] == gone]] = -np.inf
                least = np.partition(scores, max(len(ids) - n, 0), axis=1)[:, max(len(ids) - n, 0), None]
                tied = scores == least
                room = n - (scores > least).sum(axis=1, keepdims=True)
                row, place = np.nonzero(((scores > least) | tied & (tied.cumsum(axis=1) <= room)) & (scores > -np.inf))
                found.append((names[at:at + 256][row], ids[place], scores[row, place]))
        return pa.table(dict(zip(("left_id", "right_id", "score"), map(np.concatenate, zip(*found, strict=True)), strict=True)))

    pairs = dealt(left.select("id", "vector", "taken"), "l", "r", *blocks).cogroup(
        dealt(right.select(F.col("id").alias("id"), F.col("vector").alias("vector")), "r", "l", *blocks[::-1])).applyInArrow(compare, "left_id long, right_id long, score double")
    return top_n_per_group(pairs, ["left_id"], [F.desc("score"), F.asc("right_id")], n).select("left_id", "rank", "right_id", "score")


def exact_percentiles(df: DataFrame, keys: list[str], value: str, qs: list[float],
                      accuracy: int = 10000) -> DataFrame:
    """Exact linear-interpolation percentiles per group, without holding a group in one task.

    For each q the needed 0-based ranks are floor(q * (n - 1)) and the next
    one.  ``percentile_approx`` (mergeable summaries, rank error at most
    n / accuracy) gives two pivots a little below and above q; the exact
    ranks then lie among values between the pivots.  Rows below the lower
    pivot are only counted; rows between the pivots are counted per distinct
    value (so repeated values cost nothing) and only those few distinct values
    are ranked.  Groups where the pivots missed (not expected) fall back to
    Spark's exact ``percentile`` on that group alone.  Returns ``keys``,
    ``n`` and one column ``p<q*100>`` per q.
    """
    eps = 4.0 / accuracy
    probs = []
    for q in qs:
        probs += [max(0.0, q - eps), min(1.0, q + eps)]
    rows = df.select(*keys, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    stats = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"),
                                    F.percentile_approx("_v", probs, accuracy).alias("_piv"))
    tagged = rows.join(stats, keys).select(*keys, "_v", F.explode(F.array(*[
        F.struct(F.lit(i).alias("q"), (F.col("_v") < F.col("_piv")[2 * i]).alias("below"),
                 ((F.col("_v") >= F.col("_piv")[2 * i]) & (F.col("_v") <= F.col("_piv")[2 * i + 1])).alias("inside"))
        for i in range(len(qs))])).alias("_t")).select(*keys, "_v", "_t.*")
    below = tagged.groupBy(*keys, "q").agg(F.count_if("below").alias("_below"))
    window = tagged.filter("inside").groupBy(*keys, "q", "_v").agg(F.count(F.lit(1)).alias("_c"))
    cum = window.withColumn("_cum", F.sum("_c").over(
        Window.partitionBy(*keys, "q").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)))
    cum = (cum.join(below, keys + ["q"], "left").join(stats.select(*keys, "n"), keys)
           .withColumn("_first", F.coalesce("_below", F.lit(0)) + F.col("_cum") - F.col("_c"))
           .withColumn("_last", F.coalesce("_below", F.lit(0)) + F.col("_cum") - 1))
    qv = F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("q") + 1)
    pos = qv * (F.col("n") - 1)
    lo_rank, hi_rank = F.floor(pos), F.ceil(pos)
    picked = (cum.withColumn("_pos", pos)
              .groupBy(*keys, "q").agg(
                  F.first("_pos").alias("_pos"),
                  F.max(F.when((F.col("_first") <= lo_rank) & (lo_rank <= F.col("_last")), F.col("_v"))).alias("_lo"),
                  F.max(F.when((F.col("_first") <= hi_rank) & (hi_rank <= F.col("_last")), F.col("_v"))).alias("_hi"))
              .withColumn("_p", F.col("_lo") + (F.col("_pos") - F.floor("_pos")) * (F.col("_hi") - F.col("_lo"))))
    wide = picked.groupBy(*keys).agg(*[F.max(F.when(F.col("q") == i, F.col("_p"))).alias(f"p{int(round(q * 100))}")
                                       for i, q in enumerate(qs)])
    out = stats.select(*keys, "n").join(wide, keys, "left")
    names = [f"p{int(round(q * 100))}" for q in qs]
    any_missing = functools.reduce(lambda a, b: a | b, [F.col(c).isNull() for c in names])
    missed = out.filter(any_missing & (F.col("n") > 0)).select(*keys)
    exact = (rows.join(missed, keys, "left_semi").groupBy(*keys)
             .agg(*[F.percentile("_v", q).alias(f"_x{c}") for q, c in zip(qs, names)]))
    out = out.join(exact, keys, "left")
    return out.select(*keys, "n", *[F.coalesce(c, f"_x{c}").alias(c) for c in names])
