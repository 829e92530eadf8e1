"""Quality rules for documents and for the hosts they come from.

Simple rules find documents that are too short, repeat themselves or hold more symbols than
prose.  Their failures are added up by host; an empirical beta prior, fitted over all hosts,
shrinks the failure rate of hosts with few documents towards that of all.  A host whose rate
stays above a limit is rejected with all its documents.

Everything is DataFrame functions; no Python runs on the workers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ludus.llm.common import written

BLANKS = " \\t-\\r"                  # what stands between words, as a character class
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
HOST_LIMIT = 0.5                    # shrunk failure rate from which on a host is rejected
MAX_WEIGHT = 1e6                    # documents the prior may be worth, if hosts hardly differ
SALTS = 16                          # parts of a host's rows when verdicts are joined back

# What makes a document junk, whatever its length; hosts are judged by these.
JUNK = {
    "repeats": "100 * n_repeat_words > 50 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "lines": "100 * n_dup_lines > 50 * n_lines",
    "capitals": "100 * n_capitals > 50 * word_chars",
}


def _only(text: str, characters: str) -> Column:
    """How many characters of ``text`` are in the given class."""
    return F.length(F.regexp_replace(text, f"[^{characters}]+", "")).cast("long")


def document_rules(df: DataFrame, doc_id: str = "doc_id", host: str = "source", text: str = "text") -> DataFrame:
    """(doc_id, host, n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words,
    n_capitals) of every row.

    Words are what stands between white space.  ``n_lines`` counts lines with a word and
    ``n_dup_lines`` those of them that equal an earlier line; ``n_repeat_words`` counts the
    words in windows of three that occur twice or more.  A null text has no words.  Rows are
    taken one by one, so repeated rows and ids appear as often as they occur.

    Windows are compared by 64-bit hashes within their document: at ten million words, one
    document in 300,000 may have a window counted that only looks repeated.
    """
    docs = df.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{host}`").cast("string").alias("host"),
                     F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    docs = docs.select("doc_id", "host", _only("text", SYMBOLS).alias("n_symbols"), _only("text", "A-Z").alias("n_capitals"),
                       F.array_remove(F.split("text", f"[{BLANKS}]+"), "").alias("words"),
                       F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{BLANKS}]")).alias("lines"))
    # Sorted by their hashes, equal windows stand side by side; this takes n log n steps
    # however often a window occurs.
    window = lambda word, at: F.struct(F.xxhash64(word, F.get("words", at + 1), F.get("words", at + 2)).alias("hash"), at.alias("at"))
    windows = F.sort_array(F.slice(F.transform("words", window), 1, F.greatest(F.size("words") - 2, F.lit(0))))
    docs = docs.select("doc_id", "host", F.size("words").cast("long").alias("n_words"),
                       F.length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols",
                       F.size("lines").cast("long").alias("n_lines"),
                       (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"), "n_capitals",
                       windows.alias("windows"))
    twins = F.zip_with("windows", F.slice("windows", 2, F.size("windows") + 1),
                       lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["at"], b["at"])))
    docs = docs.withColumn("starts", F.array_distinct(F.flatten(F.filter(twins, lambda t: t.isNotNull())))).drop("windows")
    covered = F.flatten(F.transform("starts", lambda at: F.array(at, at + 1, at + 2)))
    return docs.withColumn("n_repeat_words", F.size(F.array_distinct(covered)).cast("long")).drop("starts")


def host_rates(rules: DataFrame) -> DataFrame:
    """(host, n, rate): documents of each host and its failure rate, shrunk by a beta prior.

    The prior's mean is the rate of all documents.  Its weight follows from how much rates
    differ between hosts beyond what chance explains (method of moments): the less they
    do, the more a host is taken for one like the others.
    """
    junk = F.lit(False)
    for rule in JUNK.values():
        junk = junk | F.expr(rule)
    hosts = rules.groupBy("host").agg(F.count("*").alias("n"), F.sum(junk.cast("long")).alias("failed"))
    mean = F.sum("failed") / F.sum("n")
    # Weighted variance of the rates, and the size of host that it stands for.
    spread = F.sum(F.col("failed") ** 2 / F.col("n")) / F.sum("n") - mean ** 2
    chance = mean * (1 - mean) * F.count("*") / F.sum("n")
    prior = hosts.agg(mean.alias("mean"), (spread - chance).alias("between")).first()
    rate = prior.mean or 0.0
    weight = min(max(rate * (1 - rate) / max(prior.between or 0.0, 1e-12) - 1, 1.0), MAX_WEIGHT)
    return hosts.select("host", "n", ((F.col("failed") + rate * weight) / (F.col("n") + weight)).alias("rate"))


def judge_documents(df: DataFrame, doc_id: str = "doc_id", host: str = "source", text: str = "text",
                    limit: float = HOST_LIMIT) -> DataFrame:
    """The figures of `document_rules` with base_failed, host_rate and kept, for every row.

    ``base_failed``: fewer than 50 words, or over half of them in repeated windows.  A
    document is kept if it isn't, breaks no other rule and its host isn't rejected.  A null
    host is a host of its own.
    """
    rules = written(document_rules(df, doc_id, host, text), "document-rules")
    salted = host_rates(rules).select(F.col("host").alias("of"), "rate", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("part"))
    rules = rules.withColumn("salt", F.pmod(F.xxhash64("doc_id", "n_words", "word_chars"), F.lit(SALTS)).cast("int"))
    judged = rules.join(salted, F.col("host").eqNullSafe(F.col("of")) & (F.col("salt") == F.col("part"))).drop("of", "part", "salt")
    failed = (F.col("n_words") < MIN_WORDS) | F.expr(JUNK["repeats"])
    good = ~failed & (F.col("rate") < limit)
    for rule in JUNK.values():
        good = good & ~F.expr(rule)
    return judged.select("*", failed.alias("base_failed"), good.alias("kept")).withColumnRenamed("rate", "host_rate")
