"""Tests for file merges and skew handling on rows with copy counts."""

import itertools
import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr, spark_partition_id

from tests.support.books import month, ssn
from tests.support.compare import to_multiset, collect_rows
from tieout.operators.copies import expand_copies, fingerprint_rows, join_counted
from tieout.operators.skew import (
    join_aggregate,
    broadcast_if_small,
    find_skewed_keys,
    number_lines,
    add_running_totals,
)
from tieout.plans.audits import medical_bill_audit
from tieout.plans.loads import payroll_load
from tieout.session import ROWS_PER_TASK, tune_session


def test_copy_counts_multiply_across_files_within_scope(spark, books, tmp_path):
    counts_by_member = {1: (1, 1, 1), 2: (2, 0, 0), 3: (2, 2, 0), 4: (2, 3, 1)}
    for member, counts_per_file in counts_by_member.items():
        for file, count in zip("abc", counts_per_file):
            for _ in range(count):
                books.deduction(member, None, source_file=file)
    books.deduction(1, None, source_file="a", bill_month=month(1))
    ssn_counts = collect_rows(payroll_load(spark, books.write(tmp_path)), "ssn")
    assert ssn_counts == {(ssn(1),): 2, (ssn(2),): 2, (ssn(3),): 4, (ssn(4),): 6}


def test_copy_count_overflow_error_includes_scope(spark, books, tmp_path):
    for file_index, _ in itertools.product(range(60), range(2)):
        books.deduction(1, "1", source_file=str(file_index))
    with pytest.raises(
        PySparkException, match="employer 1 for 2024-08-01 repeats in too many"
    ):
        payroll_load(spark, books.write(tmp_path)).first()


def test_files_are_merged_after_nullifying_tokens_and_before_cleaning(
    spark, books, tmp_path
):
    for file, raw_number, missing_value in (("a", "7", "NA"), ("b", " 7", None)):
        books.deduction(1, "1", source_file=file, employee_number=raw_number)
        books.deduction(2, "1", source_file=file, employee_number=missing_value)
    merged_df = payroll_load(spark, books.write(tmp_path))
    assert collect_rows(merged_df, "employee_number") == {("7",): 2, (None,): 1}


def test_fingerprints_distinguish_shifted_values_and_nulls(spark):
    strings = [None, "", "a", "aa"]
    numbers = [None, 0, 1]
    rows = list(itertools.product(strings, strings, numbers, numbers))
    df = spark.createDataFrame(rows, "a string, b string, c int, d int")
    assert fingerprint_rows(df, "abcd").select("fingerprint").distinct().count() == len(
        rows
    )


def test_expand_copies_splits_large_copy_count_across_partitions(spark, tiny_tasks):
    df = spark.createDataFrame([("a", 1, 1000), ("b", 1001, 1)], ["key", "n", "copies"])
    expanded_df = expand_copies(df, numbered="n").withColumn(
        "task", spark_partition_id()
    )
    assert sorted(row.n for row in expanded_df.collect()) == list(range(1, 1002))
    assert max(collect_rows(expanded_df, "task").values()) < 500


def test_expand_copies_distributes_identical_rows_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k"})
    df = spark.range(40_000, numPartitions=4).selectExpr(
        "'same' AS key", "1L AS copies"
    )
    partition_sizes = collect_rows(expand_copies(df).select(spark_partition_id()))
    assert sorted(partition_sizes.values()) == [10_000] * 4


@pytest.mark.parametrize("copies", [2, 300])
def test_audit_rebalances_only_for_large_groups(
    spark, books, tmp_path, tiny_tasks, capsys, copies
):
    for _ in range(copies):
        books.medical_line(1, "100")
    audit_df = medical_bill_audit(spark, books.write(tmp_path))
    partition_sizes = collect_rows(audit_df.select(spark_partition_id()))
    audit_df.explain()
    assert partition_sizes.total() == copies
    assert (
        ("REBALANCE" in capsys.readouterr().out)
        == (len(partition_sizes) > 1)
        == (copies == 300)
    )


@pytest.mark.parametrize(
    "how, only", [("left", None), ("left", "ours < 2"), ("full", None)]
)
@pytest.mark.parametrize("limit", [4, 1000])
def test_join_counted_matches_join_of_expanded_rows(spark, settings, how, only, limit):
    def make_counted_df(value_column: str, keys: list):
        rows = [(key, i % 4, 1 + i % 3) for i, key in enumerate(keys)]
        return spark.createDataFrame(
            rows, f"key string, {value_column} int, copies long"
        )

    left_df = make_counted_df(
        "ours", ["both"] * 6 + ["left"] * 6 + [None] * 6 + ["rare", "alone"]
    )
    right_df = make_counted_df(
        "theirs", ["both"] * 9 + ["right"] * 6 + [None] * 6 + ["rare", "other"]
    )
    reference_df = (
        expand_copies(left_df)
        .alias("l")
        .join(
            expand_copies(right_df).alias("r"),
            expr(f"l.key = r.key AND {only or 'true'}"),
            how,
        )
    )
    expected = collect_rows(
        reference_df.selectExpr("coalesce(l.key, r.key)", "ours", "theirs")
    )
    settings({ROWS_PER_TASK: str(limit)})
    skewed_keys_df = find_skewed_keys(["key"], left_df, right_df)
    assert (skewed_keys_df is not None) == (limit == 4)
    joined_df = join_counted(left_df, right_df, ["key"], how, only, skewed_keys_df)
    assert collect_rows(expand_copies(joined_df), "key", "ours", "theirs") == expected


def test_find_skewed_keys_does_not_truncate_results(spark, tiny_tasks):
    df = spark.range(1500 * 6 + 3).selectExpr("id DIV 6 AS key")
    assert collect_rows(find_skewed_keys(["key"], df), "crowded.key") == to_multiset(
        zip(range(1500))
    )


def test_broadcast_if_small_enforces_row_and_byte_limits(spark, tiny_tasks):
    small_df, long_df = spark.range(5), spark.range(6)
    wide_df = small_df.selectExpr("repeat('x', 4000000 + int(id)) AS text")
    assert [broadcast_if_small(df) is df for df in (small_df, long_df, wide_df)] == [
        False,
        True,
        True,
    ]


def test_running_totals_without_partition_keys(spark, tiny_tasks):
    totals_df = add_running_totals(spark.range(100), [], ["id"], rank="1", amount="id")
    assert collect_rows(totals_df) == to_multiset(
        (n, n, sum(range(n))) for n in range(100)
    )


def test_line_numbers_continue_across_range_partitions(spark, tiny_tasks):
    rng = random.Random(3)
    rows = [
        (rng.choice("bbbbbbac"), rng.random(), rng.randint(1, 3)) for _ in range(300)
    ]
    expected = []
    for _, group_rows in itertools.groupby(sorted(rows), lambda row: row[0]):
        line_no = 1
        for group_key, sort_key, copies in group_rows:
            expected.append((group_key, sort_key, line_no))
            line_no += copies
    counted_df = spark.createDataFrame(rows, "key string, place double, copies long")
    numbered_df = number_lines(counted_df, ["key"], ["place"])
    assert collect_rows(numbered_df, "key", "place", "line_no") == to_multiset(expected)


def test_join_aggregate_supports_aqe_skew_join(spark, settings, capsys):
    tune_session(spark)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(50_000, numPartitions=4).selectExpr(
        "id", "IF(id % 50 = 0, id, 0) AS key"
    )
    joined_df = join_aggregate(df, df.groupBy("key").count(), ["key"]).filter(
        "id < count"
    )
    joined_df.collect()
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out
