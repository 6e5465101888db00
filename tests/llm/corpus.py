"""Helpers for building small synthetic corpora."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

WHITESPACE_TOKEN_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

# Names that the operators use internally for intermediate columns.
CONFLICTING_COLUMNS = (
    "key doc row page rank count size slot block fingerprint cell n_words shingle host path "
    "digest payload record_id scan name weight literal"
).split()


def generate_text(n_words: int, seed: int, alphabet: str = "etaoinshrdlcum") -> str:
    """Generate text with Zipf-like word frequencies from a vocabulary determined by `alphabet`."""
    rng = random.Random(alphabet)
    vocabulary = [
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(3000)
    ]
    weights = [1 / rank for rank in range(3, 3003)]
    return " ".join(random.Random(seed).choices(vocabulary, weights, k=n_words))


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) pairs."""
    return spark.createDataFrame(list(rows), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumns(
        dict.fromkeys([*CONFLICTING_COLUMNS, *extra_columns], lit("mine"))
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
