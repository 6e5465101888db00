"""Operators for counted rows, where `copies` is the number of identical rows each one represents.

Duplicates matter in a reconciliation, because a duplicated payroll row also duplicates the invoice
line it matches. Storing them as a count keeps large duplicate groups out of shuffles and joins.
Only `expand_copies` expands them into individual rows, for outputs that list every duplicate.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, format_string, raise_error, when

from tieout.operators.columns import union_by_name
from tieout.operators.skew import skew_outer_join
from tieout.schemas import FILE_KEYS, SCOPE_KEYS
from tieout.session import rows_per_task

_MAX_EXACT_PRODUCT = 2.0**53
_SMALL_COPY_COUNT_THRESHOLD = 16
_TOO_MANY_COPIES_MESSAGE = (
    "A row of employer %s for %s repeats in too many files to be merged"
)


def fingerprint_rows(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Add `fingerprint`, a 128-bit hash of the raw row that treats null as a distinct value.

    This lets rows be cleaned, filtered and projected before their files are merged.
    """
    # xxhash64 skips nulls, so follow each value with a null indicator.
    hash_args = ", ".join(f"`{name}`, `{name}` IS NULL" for name in columns)
    hash_fields = f"xxhash64({hash_args}) AS low, xxhash64(1, {hash_args}) AS high"
    return df.selectExpr("*", f"struct({hash_fields}) AS fingerprint")


def merge_extracts(
    df: DataFrame, *columns: str, carried: Sequence[str] = ()
) -> DataFrame:
    """Merge the files of each scope into counted rows, keeping only the given columns.

    Rows are compared by `fingerprint`. `copies` is the product of a row's counts in the files that
    contain it, so a redelivered row counts once and duplicates within a file are preserved.

    The `carried` columns must be functionally dependent on the other columns and the fingerprint.
    They are not grouping keys, so Spark can prune unused ones before the shuffle.
    """
    group_keys = [
        *(name for name in SCOPE_KEYS if name not in columns),
        *columns,
        "fingerprint",
    ]
    agg_exprs = [expr(f"first(`{name}`) AS `{name}`") for name in carried]
    per_file = df.groupBy(*group_keys, "source_file").agg(
        *agg_exprs, expr("count(*) AS count")
    )
    return (
        per_file.groupBy(*group_keys)
        .agg(*agg_exprs, merged_copy_count("count"))
        .drop("fingerprint")
    )


def merged_copy_count(count_col: str) -> Column:
    """Aggregate `copies` as the product of counts. The grouping must include the scope keys.

    For a row duplicated in many files, such as one without identifiers, the product can be too
    large to represent exactly. This fails the job, so first exclude the scopes returned by
    `find_unmergeable_scopes`.
    """
    product = F.product(count_col)
    error_message = format_string(
        _TOO_MANY_COPIES_MESSAGE, "employer_id", expr("string(bill_month)")
    )
    exact_count = when(product < _MAX_EXACT_PRODUCT, product.cast("bigint"))
    return exact_count.otherwise(raise_error(error_message)).alias("copies")


def find_unmergeable_scopes(*extracts: DataFrame) -> DataFrame:
    """Find scopes where merging and joining the fingerprinted extracts may give inexact counts."""
    tagged_dfs = (
        df.selectExpr(*FILE_KEYS, "fingerprint", f"{n} side")
        for n, df in enumerate(extracts)
    )
    row_keys = [*SCOPE_KEYS, "side", "fingerprint"]
    per_file = (
        union_by_name(*tagged_dfs)
        .groupBy(*row_keys, "source_file")
        .count()
        .filter("count > 1")
    )
    merged = per_file.groupBy(*row_keys).agg(F.product("count").alias("copies"))
    max_per_side = merged.groupBy(*SCOPE_KEYS, "side").agg(
        F.max("copies").alias("copies")
    )
    upper_bounds = max_per_side.groupBy(*SCOPE_KEYS).agg(
        F.product("copies").alias("copies")
    )
    return upper_bounds.filter(col("copies") >= _MAX_EXACT_PRODUCT).select(*SCOPE_KEYS)


def sum_copies(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Group counted rows by `columns` and sum their `copies`."""
    return df.groupBy(*columns).agg(expr("sum(copies) AS copies"))


def join_counted(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    match_condition: str | None = None,
    crowded: DataFrame | None = None,
) -> DataFrame:
    """Join counted rows as if each copy were a separate row. Null keys never match.

    In a left join, `match_condition` restricts which left rows may match; the rest are kept
    unmatched. To handle skew in an outer join, pass `skew.find_skewed_keys` output as `crowded`.
    """

    def join(left_df: DataFrame, right_df: DataFrame, join_type: str) -> DataFrame:
        if match_condition is None:
            return left_df.join(right_df, list(keys), join_type)
        key_aliases = {key: f"their_{key}" for key in keys}
        condition = " AND ".join(
            [*(f"{key} = {key_aliases[key]}" for key in keys), f"({match_condition})"]
        )
        joined = left_df.join(
            right_df.withColumnsRenamed(key_aliases), expr(condition), join_type
        )
        return joined.drop(*key_aliases.values())

    right = right.withColumnRenamed("copies", "matches")
    if crowded is None:
        joined = join(left, right, how)
    else:
        joined = skew_outer_join(left, right, keys, how, crowded, join)
    copies_expr = "coalesce(copies, 1) * coalesce(matches, 1) AS copies"
    return joined.selectExpr("* EXCEPT (copies, matches)", copies_expr)


def expand_copies(
    df: DataFrame, numbered: str | None = None, spread: bool = True
) -> DataFrame:
    """Explode counted rows into one row per copy, adding the copy index to the `numbered` column.

    Nearly all rows have few copies and are expanded without a shuffle. The rest are split into
    chunks and rebalanced, so large duplicate groups are distributed across tasks. This evaluates
    the last stage of `df` twice, so disable `spread` when the input has no such groups.
    """
    chunk_size = rows_per_task(df.sparkSession)
    chunks = df.selectExpr(
        "*", f"explode(sequence(0, copies - 1, {chunk_size})) AS chunk"
    )
    if spread:
        is_small = col("copies") <= min(_SMALL_COPY_COUNT_THRESHOLD, chunk_size)
        rebalanced = (
            chunks.filter(~is_small)
            .selectExpr("*", "hash(*) AS place")
            .hint("rebalance", "place")
        )
        chunks = chunks.filter(is_small).union(rebalanced.drop("place"))
    chunk_end = f"least(chunk + {chunk_size}, copies) - 1"
    expanded = chunks.selectExpr(
        "*", f"explode(sequence(chunk, {chunk_end})) AS copy_no"
    )
    if numbered:
        expanded = expanded.withColumn(numbered, expr(f"{numbered} + copy_no"))
    return expanded.drop("copies", "chunk", "copy_no")
