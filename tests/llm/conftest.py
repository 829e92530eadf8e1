"""Made-up documents with every odd case, and the tokenizer folder."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

# All texts are made up for the tests.
LONG = "alpha beta gamma delta " * 20_000
TEXTS = [(1, "The quick brown fox jumps over the lazy dog."), (2, None), (3, ""), (4, LONG), (5, "  \n\t "),
         (6, "Grüße, ça va?\x1c Привет 漢字 😀"), (6, "Grüße, ça va?\x1c Привет 漢字 😀"), (None, "no id here"),
         (7, "ends with special <|endoftext|>  and more"), (-3, "x" * 30_000)]


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null, empty, blank, very long and repeated texts, and columns named like those of results."""
    df = spark.createDataFrame(TEXTS, "doc_id long, text string")
    clashing = ["ids", "fingerprint", "component_id", "spans", "n_tokens", "tokens", "file", "p", "host", "keep", "features", "id"]
    return df.select("*", F.lit("en").alias("lang"), F.lit(None).cast("string").alias("source"), *[F.lit(-1).alias(c) for c in clashing])


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]
