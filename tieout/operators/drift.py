"""Merge extract files with schema drift.

An extract's files, which share a scope and kind, are merged in arrival order using a null-safe full
outer join on their common columns.

A naive implementation needs one join per file. However, only a file that *widens* the schema with a
new column can change the values of existing rows. Any other file only multiplies the rows it
matches and appends its unmatched rows. Files are therefore merged one *stage* at a time, where a
stage is a widening file plus all files before the next one, regardless of how many there are.

Each row is represented as a `record`: a sorted array of the names and values of its non-null cells.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    expr,
    row_number,
    sort_array,
    when,
)

from tieout.operators.columns import union_by_name, null_if_token_sql
from tieout.operators.copies import join_counted, merged_copy_count, sum_copies
from tieout.operators.skew import join_aggregate, find_skewed_keys
from tieout.schemas import SCOPE_KEYS
from tieout.workspace import materialize

_EXTRACT_KEYS = [*SCOPE_KEYS, "file_kind"]
_FILE_KEYS = [*_EXTRACT_KEYS, "source_file"]
_RECORD_KEYS = [*_EXTRACT_KEYS, "record"]
_SHARED_CELLS_EXPR = "filter(record, cell -> array_contains(shared_names, cell.name))"


def merge_drifting_extracts(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Merge each extract's files into counted rows whose `record` maps column names to values.

    `rows` holds each file's data rows as `cells`; missing-value tokens are treated as null. `files`
    holds `received_at` and the `header` cells for every file, including those with no data rows.
    """
    files = materialize(_describe_files(files))
    value_expr = null_if_token_sql("get(cells, int(array_position(header, name)) - 1)")
    cells_expr = (
        f"transform(names, name -> named_struct('name', name, 'value', {value_expr}))"
    )
    incoming = materialize(
        rows.join(files, _FILE_KEYS)
        .withColumn(
            "record", expr(f"filter({cells_expr}, cell -> cell.value IS NOT NULL)")
        )
        .groupBy(*_RECORD_KEYS, "file_no", "stage", "widens", "shared_names")
        .agg(F.count("*").alias("copies"))
    )
    current = incoming.filter("file_no = 1")
    completed = []
    for stage in range(1, (files.agg(F.max("stage")).first()[0] or 0) + 1):
        is_widening = f"stage = {stage} AND widens"
        if stage > 1:
            shared_names = files.filter(is_widening).select(
                *_EXTRACT_KEYS, "shared_names"
            )
            existing = materialize(current.select(*_RECORD_KEYS, "copies"))
            completed.append(existing.join(shared_names, _EXTRACT_KEYS, "anti"))
            current = _join_file(
                existing.join(shared_names, _EXTRACT_KEYS), incoming.filter(is_widening)
            )
        non_widening = incoming.filter(f"stage = {stage} AND NOT widens")
        if not non_widening.isEmpty():
            current = _merge_known_column_files(current, non_widening)
    merged = union_by_name(*completed, current)
    return merged.selectExpr(
        *_EXTRACT_KEYS, "map_from_entries(record) AS record", "copies"
    )


def _describe_files(files: DataFrame) -> DataFrame:
    """Compute each file's `file_no`, `stage`, column `names` and those shared with earlier files.

    A file with no columns matches nothing and also starts a new stage.
    """
    arrival_window = Window.partitionBy(*_EXTRACT_KEYS).orderBy(
        "received_at", "source_file"
    )
    first_file_no = F.min("file_no").over(Window.partitionBy(*_EXTRACT_KEYS, "name"))
    return (
        files.withColumn("file_no", row_number().over(arrival_window))
        .selectExpr(
            "*", "explode_outer(array_distinct(array_remove(header, ''))) AS name"
        )
        .withColumn("shared_name", when(first_file_no < col("file_no"), col("name")))
        .groupBy(*_FILE_KEYS, "received_at", "file_no", "header")
        .agg(
            sort_array(collect_list("name")).alias("names"),
            sort_array(collect_list("shared_name")).alias("shared_names"),
        )
        .withColumn("widens", expr("names != shared_names OR size(names) = 0"))
        .withColumn("stage", count_if("widens").over(arrival_window))
    )


def _join_file(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Full outer join one file to the existing rows. Without shared columns, no rows match."""
    select_exprs = (
        *_EXTRACT_KEYS,
        f"IF(size(shared_names) > 0, {_SHARED_CELLS_EXPR}, NULL) AS part",
        "copies",
    )
    old = existing.selectExpr(*select_exprs, "record old")
    new = incoming.selectExpr(*select_exprs, "record new")
    merged_record = expr("coalesce(sort_array(array_union(old, new)), old, new)").alias(
        "record"
    )
    join_keys = [*_EXTRACT_KEYS, "part"]
    joined = join_counted(
        old, new, join_keys, "full", crowded=find_skewed_keys(join_keys, old, new)
    )
    return sum_copies(joined, *_EXTRACT_KEYS, merged_record)


def _merge_known_column_files(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge any number of files that add no new columns.

    A record is inserted by the first file in which it is unmatched. From then on, each file with
    matching rows multiplies the record's `copies` by the number of matches.
    """
    existing = existing.selectExpr(*_RECORD_KEYS, "0 AS file_no", "copies")
    rows = union_by_name(existing, incoming).select(*_RECORD_KEYS, "file_no")
    file_schemas = incoming.select(*_EXTRACT_KEYS, "shared_names").distinct()
    matches = materialize(
        join_aggregate(
            rows.select(*_RECORD_KEYS).distinct(), file_schemas, _EXTRACT_KEYS
        )
        .withColumn("part", expr(_SHARED_CELLS_EXPR))
        .join(
            incoming.withColumnRenamed("record", "part"),
            [*_EXTRACT_KEYS, "shared_names", "part"],
        )
        .select(*_RECORD_KEYS, "part", "file_no", "copies")
    )
    factors = union_by_name(existing, matches).join(
        _find_first_unmatched(rows, matches), _RECORD_KEYS
    )
    return (
        factors.filter("file_no >= since")
        .groupBy(*_RECORD_KEYS)
        .agg(merged_copy_count("copies"))
    )


def _find_first_unmatched(rows: DataFrame, matches: DataFrame) -> DataFrame:
    """Return each surviving record with `since`, the first file in which it is unmatched.

    A row is subsumed by a more complete record only if that record survives, which may depend on
    an even more complete one. Iterations alternately overestimate and underestimate the subsumed
    rows, and converge after at most one iteration per column.
    """
    unmatched, previous_count = rows, 0
    while True:
        records = unmatched.groupBy(*_RECORD_KEYS).agg(F.min("file_no").alias("since"))
        supersets = (
            matches.filter("record != part")
            .join(records, _RECORD_KEYS)
            .filter("since < file_no")
        )
        subsumed = materialize(
            supersets.selectExpr(*_EXTRACT_KEYS, "part AS record", "file_no").distinct()
        )
        if (count := subsumed.count()) == previous_count:
            return records
        unmatched = rows.join(subsumed, rows.columns, "anti")
        previous_count = count
