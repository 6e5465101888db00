"""Helpers for filtering and deduplicating full document rows by compact row keys."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import row_number, struct, to_json, xxhash64

from tieout.operators.skew import broadcast_if_small
from tieout.workspace import materialize


def row_key(*content_cols: str) -> Column:
    """Build the `key` struct from `doc_id` and a hash of each content column.

    The key is never null, and distinguishes rows even if their ids are null or duplicated.
    """
    return struct(
        "doc_id", *(xxhash64(name).alias(name) for name in content_cols)
    ).alias("key")


def with_row_key(docs: DataFrame, *content_cols: str) -> DataFrame:
    """Return `key` and the full row nested in `doc`, avoiding column name collisions."""
    return docs.select(row_key(*content_cols), struct("*").alias("doc"))


def exclude_keys(keyed_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop rows whose key is in `excluded_df`. No text is shuffled if the keys can be broadcast."""
    return keyed_df.join(
        broadcast_if_small(_materialize_distinct_keys(excluded_df)), "key", "anti"
    )


def deduplicate_by_key(keyed_df: DataFrame, duplicate_keys_df: DataFrame) -> DataFrame:
    """Deterministically keep one row per key in `duplicate_keys_df`. Other rows pass through."""
    duplicate_keys_df = broadcast_if_small(
        _materialize_distinct_keys(duplicate_keys_df)
    )
    if duplicate_keys_df.isEmpty():
        return keyed_df
    # Spark also applies this rank limit before the shuffle, so heavily skewed keys are safe.
    rank = row_number().over(
        Window.partitionBy("key").orderBy(xxhash64(to_json("doc")))
    )
    deduplicated_df = (
        keyed_df.join(duplicate_keys_df, "key", "semi")
        .withColumn("rank", rank)
        .filter("rank = 1")
    )
    return keyed_df.join(duplicate_keys_df, "key", "anti").unionByName(
        deduplicated_df.drop("rank")
    )


def _materialize_distinct_keys(keyed_df: DataFrame) -> DataFrame:
    return materialize(keyed_df.select("key").distinct())
