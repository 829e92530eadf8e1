"""Document quality by hierarchical empirical Bayes.

A logistic model rates each document by its own text.  Grouped aggregation turns the
ratings into posteriors of its host and, below that, its path: a place with few documents
is shrunk towards the level above, and the more so the less places differ.  A document's
final rating adds what its place says, without its own share, to what its text says.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ludus.llm.common import replace_column, written
from ludus.llm.words import texts_of

FIT_ROWS = 20_000           # labelled documents that the text model is fitted on; of more, a share this large
HASH_SPACE = 1 << 30
THRESHOLD = 0.5             # documents rated lower are rejected
RIDGE = 1.0
LETTERS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
FEATURES = ("log words", "capitals", "digits", "symbols", "punctuation", "distinct words", "repeated lines",
            "lines per word", "word length", "bars")


def features(text: str) -> list[float]:
    """Shape of a text: shares of capitals, symbols, repeated words and lines, and the like."""
    raw = text.encode()
    size, words, lines = len(raw) + 1, raw.split(), text.split("\n")
    share = lambda characters: len(raw) - len(raw.translate(None, characters))
    n = len(words) + 1
    return [math.log(n), share(LETTERS) / size, share(b"0123456789") / size, share(b"!#$%&*+/<=>?@\\^_`{|}~[]") / size,
            share(b".,;:") / n, len(set(words)) / n, 1 - len(set(lines)) / len(lines), len(lines) / n,
            sum(map(len, words)) / n, raw.count(b"|") / n]


def fit(x: np.ndarray, y: np.ndarray) -> tuple[float, list[float]]:
    """Intercept and weights of a logistic model with a ridge penalty, by Newton's method."""
    if not len(y):
        return 0.0, [0.0] * len(FEATURES)
    middle, spread = x.mean(axis=0), x.std(axis=0) + 1e-9
    z = np.c_[np.ones(len(x)), (x - middle) / spread]
    w = np.zeros(z.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        step = np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z + RIDGE * np.eye(len(w)), z.T @ (p - y) + RIDGE * w)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    weights = w[1:] / spread
    return float(w[0] - weights @ middle), weights.tolist()


def _logit(p: Column) -> Column:
    p = F.greatest(F.lit(1e-6), F.least(F.lit(1 - 1e-6), p))
    return F.log(p / (1 - p))


def _strength(means: DataFrame) -> Column:
    """How many documents the level above is worth to a place: by the method of moments, the
    variance of single documents over that between places."""
    inside = F.sum("squares") - F.sum(F.col("total") ** 2 / F.col("n"))
    within = inside / F.greatest(F.sum("n") - F.count("*"), F.lit(1))
    grand = F.sum("total") / F.sum("n")
    spread = F.sum(F.col("total") ** 2 / F.col("n")) - grand * F.sum("total")
    size = F.greatest((F.sum("n") - F.sum(F.col("n") ** 2) / F.sum("n")), F.lit(1))
    between = (spread - within * (F.count("*") - 1)) / size
    return F.least(within / F.greatest(between, F.lit(1e-9)), F.lit(1e6))


def rate_documents(df: DataFrame, labels: DataFrame, host: str = "source", path: str = "lang", doc_id: str = "doc_id",
                   text: str = "text", fit_rows: int = FIT_ROWS, threshold: float = THRESHOLD,
                   also: Sequence[str] = ()) -> DataFrame:
    """(doc_id, host, path, text_quality, host_quality, path_quality, quality, keep) for every row.

    ``labels`` has doc_id and quality (1 good, 0 bad; nulls are left out).  The text model is
    fitted on about ``fit_rows`` labelled documents or all there are, picked by a hash of their ids; every
    document counts in the posteriors of its host and path.  A null text counts as empty, and
    a null host or path is a place of its own.  Without labels every document is rated 0.5
    and kept.  Columns named in ``also`` go along with their rows.
    """
    docs = df.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"), F.col(f"`{host}`").cast("string").alias("host"),
                     F.col(f"`{path}`").cast("string").alias("path"), F.col(f"`{text}`").alias("text"), *also)
    def make():
        return lambda column: pa.array([features(t) for t in texts_of(column)], pa.list_(pa.float64()))

    docs = written(replace_column(docs, "text", "features", T.ArrayType(T.DoubleType()), make), "document-features")
    known = labels.filter("quality is not null").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("quality").cast("int").alias("label"))
    labelled = docs.join(known, "doc_id")
    share = min(1.0, fit_rows / max(1, labelled.count()))
    picked = F.pmod(F.xxhash64("doc_id"), F.lit(HASH_SPACE)) < int(share * HASH_SPACE)
    sample = labelled.filter(picked).select("features", "label").toPandas()
    x = np.array(sample["features"].tolist()).reshape(-1, len(FEATURES))
    intercept, weights = fit(x, sample["label"].to_numpy(float))

    score = F.lit(intercept)
    for i, w in enumerate(weights):
        score = score + F.col("features")[i] * w
    docs = docs.select("doc_id", "host", "path", (1 / (1 + F.exp(-score))).alias("p"), *also)

    paths = written(docs.groupBy("host", "path").agg(F.count("*").alias("n"), F.sum("p").alias("total"),
                                                     F.sum(F.col("p") ** 2).alias("squares")), "places")
    hosts = paths.groupBy("host").agg(*[F.sum(c).alias(c) for c in ("n", "total", "squares")])
    top = hosts.agg((F.sum("total") / F.sum("n")).alias("mean"), _strength(hosts).alias("strength")).first()
    low = paths.agg(_strength(paths).alias("strength")).first()
    mean, host_strength, path_strength = (v if v is not None else 0.5 for v in (top.mean, top.strength, low.strength))
    places = paths.select("host", "path", F.col("n").alias("path_n"), F.col("total").alias("path_total")).join(
        hosts.select(F.col("host").alias("h"), F.col("n").alias("host_n"), F.col("total").alias("host_total")),
        F.col("host").eqNullSafe(F.col("h"))).drop("h")

    here = docs.join(places.withColumnsRenamed({"host": "h", "path": "q"}),
                     F.col("host").eqNullSafe(F.col("h")) & F.col("path").eqNullSafe(F.col("q")))
    # Each posterior leaves the document itself out, whose text is counted on its own.
    host_quality = (host_strength * F.lit(mean) + F.col("host_total") - F.col("p")) / (host_strength + F.col("host_n") - 1)
    here = here.withColumn("host_quality", host_quality)
    path_quality = (path_strength * F.col("host_quality") + F.col("path_total") - F.col("p")) / (path_strength + F.col("path_n") - 1)
    here = here.withColumn("path_quality", path_quality)
    rated = _logit(F.col("p")) + _logit(F.col("path_quality")) - _logit(F.lit(mean))
    return here.select("doc_id", "host", "path", F.col("p").alias("text_quality"), "host_quality", "path_quality",
                       (1 / (1 + F.exp(-rated))).alias("quality"), *also).withColumn("keep", F.col("quality") >= threshold)
