"""Skew-tolerant joins, running totals and row numbering.

Aggregations need no skew handling, because they partially aggregate before the shuffle. Adaptive
query execution splits most skewed joins; these helpers cover the joins and windows it cannot split.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    octet_length,
    spark_partition_id,
    struct,
    to_json,
    zeroifnull,
)

from tieout.operators.columns import union_by_name
from tieout.session import partition_count, rows_per_task
from tieout.workspace import materialize

Join = Callable[[DataFrame, DataFrame, str], DataFrame]
Repartitioner = Callable[[DataFrame, Sequence[str]], DataFrame]

_SAMPLES_PER_SKEWED_KEY = 100
_MAX_BROADCAST_BYTES = 16 << 20


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Mark a materialized DataFrame for broadcast if it fits the per-task row limit and 16 MB.

    A larger DataFrame is returned unchanged, and so uses a shuffle join.
    """
    if df.count() > rows_per_task(df.sparkSession):
        return df
    size_bytes = df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    return broadcast(df) if size_bytes <= _MAX_BROADCAST_BYTES else df


def join_aggregate(
    rows: DataFrame, aggregate: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to an aggregate with one row per key.

    Spark splits a skewed join only if both sides come directly from a shuffle, and it skips the
    shuffle of a side that is already grouped by the keys. The extra hash key forces that shuffle.
    """
    key_hash = expr(f"xxhash64({', '.join(keys)})")
    hashed = aggregate.withColumn("route", key_hash)
    return (
        rows.withColumn("route", key_hash)
        .join(hashed, ["route", *keys], how)
        .drop("route")
    )


def find_skewed_keys(keys: Sequence[str], *dfs: DataFrame) -> DataFrame | None:
    """Find keys with too many rows for one task, such as a placeholder SSN.

    Samples the inputs eagerly. Returns the keys as the struct `crowded`, or None if there are none.
    """
    row_limit = rows_per_task(dfs[0].sparkSession)
    fraction = min(_SAMPLES_PER_SKEWED_KEY / row_limit, 1.0)
    sample = union_by_name(*(df.sample(fraction, 1).select(*keys) for df in dfs))
    counts = sample.groupBy(*keys).count().filter(col("count") > row_limit * fraction)
    skewed_keys = counts.select(struct(*keys).alias("crowded"))
    return (
        None if skewed_keys.isEmpty() else broadcast_if_small(materialize(skewed_keys))
    )


def filter_to_skewed_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows with skewed keys. A finer-grained key can only be skewed within these."""
    skewed_keys = find_skewed_keys(keys, rows)
    if skewed_keys is None:
        return rows.limit(0)
    return rows.join(skewed_keys, struct(*keys) == col("crowded"), "semi")


def make_repartitioner(*inputs: DataFrame, crowded: bool) -> Repartitioner:
    """Return a function that repartitions rows by key, with a partition count sized for `inputs`.

    Groupings that include those keys, and joins on them, then need no further shuffle. For skewed
    keys, set `crowded`: it skips repartitioning so that partial aggregation precedes the shuffle.
    """
    if crowded:
        return left_in_place
    row_count = union_by_name(*(df.select() for df in inputs)).count()
    num_partitions = partition_count(inputs[0].sparkSession, row_count)
    return lambda rows, keys: rows.repartition(num_partitions, *keys)


def left_in_place(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `rows` unchanged, as a no-op `Repartitioner`."""
    return rows


def skew_outer_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    crowded: DataFrame,
    join: Join,
) -> DataFrame:
    """Run a left or full `join`, handling the skewed keys or partial keys in `crowded` separately.

    Spark cannot split the right side of a left join, or either side of a full join. Skewed keys use
    an inner join instead, which it can split on both sides, and their unmatched rows are appended.
    """
    is_skewed = struct(*crowded.schema["crowded"].dataType.names) == col("crowded")

    def anti_join(rows: DataFrame, other: DataFrame) -> DataFrame:
        return join(rows, materialize(other.select(*keys).distinct()), "anti")

    non_skewed = join(
        left.join(crowded, is_skewed, "anti"),
        right.join(crowded, is_skewed, "anti"),
        how,
    )
    left, right = (
        materialize(side.join(crowded, is_skewed, "semi")) for side in (left, right)
    )
    parts = [non_skewed, join(left, right, "inner"), anti_join(left, right)]
    return (
        union_by_name(*parts, anti_join(right, left))
        if how == "full"
        else union_by_name(*parts)
    )


def add_running_totals(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column | str], **amounts: str
) -> DataFrame:
    """Add a column for each SQL expression in `amounts`, summed over the group's preceding rows.

    Rows are range-partitioned and summed per partition, with totals from earlier partitions added
    as offsets. Groups can therefore be any size, and an empty `group` covers the whole table.
    Group columns must not be null, and `order` should leave no large ties.
    """
    partitioned = rows.repartitionByRange(*group, *order)
    partitioned = materialize(partitioned.withColumn("range_no", spark_partition_id()))
    range_keys = [*group, "range_no"]
    subtotals = partitioned.groupBy(*range_keys).agg(
        *(expr(f"sum({x}) {name}") for name, x in amounts.items())
    )
    offset = struct(
        *(_sum_preceding(name, group, ["range_no"]).alias(name) for name in amounts)
    )
    # Only a partition's first group can have an offset, so this has at most one row per partition.
    offsets = (
        subtotals.select(
            *range_keys,
            offset.alias("carried"),
            _sum_preceding("1", group, ["range_no"]).alias("nth"),
        )
        .filter("nth > 0")
        .drop("nth")
    )
    totals = (
        (
            zeroifnull(f"carried.{name}") + _sum_preceding(amount, range_keys, order)
        ).alias(name)
        for name, amount in amounts.items()
    )
    return partitioned.join(broadcast(offsets), range_keys, "left").select(
        *rows.columns, *totals
    )


def _sum_preceding(
    amount: str, partition_cols: Sequence[str], order: Sequence[Column | str]
) -> Column:
    window = Window.partitionBy(*partition_cols).orderBy(*order)
    total = F.sum(expr(amount)).over(window.rowsBetween(Window.unboundedPreceding, -1))
    return coalesce(total, lit(0))


def add_preceding_total(
    rows: DataFrame,
    output_col: str,
    value: str,
    group: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    """Add `output_col`, the sum of integer `value` times `copies` over the group's preceding rows.

    Uses a single window if every group fits in one task, and `add_running_totals` otherwise. `rows`
    is read more than once: materialize it first if it is expensive to compute.
    """
    weighted_value = f"({value}) * copies"
    group_sizes = rows.groupBy(*group).count()
    if (group_sizes.agg(F.max("count")).first()[0] or 0) <= rows_per_task(
        rows.sparkSession
    ):
        return rows.withColumn(output_col, _sum_preceding(weighted_value, group, order))

    # Range partitioning cannot split identical rows, so deduplicate them first.
    deduplicated = rows.groupBy(*rows.drop("copies").columns).agg(
        F.sum("copies").alias("copies")
    )
    totals = add_running_totals(
        deduplicated, group, order, **{output_col: weighted_value}
    )
    return totals.select(*rows.columns, output_col)


def number_lines(
    rows: DataFrame, group: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Number each group's rows from 1, counting `copies`; `line_no` refers to a row's first copy.

    Ties are broken by all columns, so numbering is deterministic across task retries.
    """
    numbered = add_preceding_total(rows, "line_no", "1", group, [*order, *rows.columns])
    return numbered.withColumn("line_no", expr("line_no + 1"))
