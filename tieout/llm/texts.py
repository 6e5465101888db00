"""Tokenization helpers, and Arrow UDFs that pass UTF-8 text to Python in size-limited batches."""

import string
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    col,
    lit,
    regexp_count,
    regexp_extract_all,
    translate,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

_BYTES_PER_BATCH = 1 << 20

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: str) -> Column:
    """Count the words in a column, splitting on ASCII whitespace. Return 0 for null."""
    return zeroifnull(regexp_count(text, lit(r"\S+"))).cast("long")


def plain_words(text: bytes) -> list[bytes]:
    """Tokenize text into runs of lowercased ASCII letters, digits and non-ASCII characters."""
    return text.translate(_NORMALIZATION_TABLE).split()


def tokenize_column(text: str) -> Column:
    """Tokenize a column using the same rules as `plain_words`."""
    return regexp_extract_all(ascii_lower(col(text)), lit(_WORD_PATTERN), 0)


def apply_text_udf(
    batch_fn: Callable[[list[bytes]], Iterable], schema: str, text: str
) -> Column:
    """Apply `batch_fn` to a text column. It must return one value of type `schema` per text.

    Nulls are passed as empty bytes. Each batch holds about a megabyte, or a single longer text,
    which bounds working memory regardless of Spark's batch size.
    """
    spark_type = DataType.fromDDL(schema)
    arrow_type = to_arrow_type(spark_type)

    def process_arrow_batch(texts: pa.Array) -> pa.Array:
        batches = batch_by_size(
            (value.as_py() or b"" for value in texts), _BYTES_PER_BATCH
        )
        chunks = [pa.array(batch_fn(batch), arrow_type) for batch in batches]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return arrow_udf(process_arrow_batch, spark_type)(col(text).cast("binary"))


def batch_by_size[T](
    items: Iterable[T], max_size: int, size_fn: Callable[[T], int] = len
) -> Iterator[list[T]]:
    """Batch consecutive items up to a total of `max_size`. An oversized item gets its own batch."""
    batch, batch_size = [], 0
    for item in items:
        if batch and batch_size + size_fn(item) > max_size:
            yield batch
            batch, batch_size = [], 0
        batch.append(item)
        batch_size += size_fn(item)
    if batch:
        yield batch
