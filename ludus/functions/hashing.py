"""Deterministic, partition-independent randomness from keyed hashes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ludus.functions.text import as_column


def sha256_hex(*parts) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 concatenation of ``parts``."""
    return F.sha2(F.concat(*[as_column(p) if not isinstance(p, str) else F.lit(p) for p in parts]), 256)


def sha256_mod(hex_digest, modulus: int) -> Column:
    """The digest read as one unsigned big-endian integer, modulo ``modulus``.

    Horner's rule over eight 32-bit chunks keeps every step inside a long:
    acc = (acc * (2**32 mod m) + chunk) mod m.
    """
    h = as_column(hex_digest)
    step = (1 << 32) % modulus
    acc = F.lit(0).cast("long")
    for i in range(8):
        chunk = F.conv(F.substring(h, 8 * i + 1, 8), 16, 10).cast("long")
        acc = F.pmod(acc * F.lit(step) + chunk, F.lit(modulus))
    return acc


def seeded_hash(seed: int, *cols) -> Column:
    """A 64-bit hash of ``cols`` under ``seed``; stable across runs and partitionings."""
    return F.xxhash64(F.lit(seed), *[as_column(c) for c in cols])


def hash_bucket(h, bits: int = 20) -> Column:
    """Top ``bits`` bits of a signed 64-bit hash, monotone in the hash value."""
    return F.shiftright(as_column(h), 64 - bits)


def unit_interval(seed: int, *cols) -> Column:
    """A uniform value in [0, 1) from a keyed hash."""
    h = seeded_hash(seed, *cols)
    return F.pmod(h, F.lit(1 << 53)).cast("double") / F.lit(float(1 << 53))
