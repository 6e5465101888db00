"""Tests for projections and filters on raw extract columns."""

import datetime as dt
from decimal import Decimal

from tests.support.compare import to_multiset, collect_rows
from tieout.operators import columns


def test_nullify_missing_tokens_requires_exact_match(spark):
    non_tokens = [" NA", "na", "Missing data", "None"]
    rows = [(value, value) for value in (*columns.MISSING_TOKENS, *non_tokens)]
    cleaned_df = columns.nullify_missing_tokens(
        spark.createDataFrame(rows, ["CERT NO.", "other"]), ["CERT NO."]
    )
    assert collect_rows(cleaned_df) == to_multiset(
        (value if value in non_tokens else None, value) for value, _ in rows
    )


def test_apply_schema_preserves_identifiers_and_nullifies_invalid_values(spark):
    schema = {
        "id": "string",
        "pay": "decimal(18,4)",
        "size": "int",
        "hours": "double",
        "on": "date",
    }
    rows = [
        ("007", "20.12345", "2.5", "37.5", "2024-02-29"),
        ("NA", "9" * 15, "9" * 12, "NaN", "2023-02-29"),
    ]
    typed_df = columns.apply_schema(spark.createDataFrame(rows, list(schema)), schema)
    assert dict(typed_df.dtypes) == schema
    assert collect_rows(typed_df) == to_multiset(
        [
            ("007", "20.1234", 2, 37.5, dt.date(2024, 2, 29)),
            ("NA", None, None, None, None),
        ]
    )


def test_drop_columns_by_name_and_range(spark):
    df = spark.createDataFrame([tuple("abcdef")], list("abcdef"))
    assert columns.drop_columns(df, ["a"], [("c", "e")]).columns == ["b", "f"]


def test_drop_empty_columns_respects_keep_list(spark):
    df = spark.createDataFrame(
        [(None, None, 0), (None, None, None)], "a int, b int, c int"
    )
    assert columns.drop_empty_columns(df, keep=["b"]).columns == ["b", "c"]


def test_drop_zero_amounts_keeps_nulls(spark):
    df = spark.createDataFrame(
        [(0, "a"), (0, "b"), (None, "a"), (-1, "a")], "n int, kind string"
    )
    filtered_df = columns.drop_zero_amounts(df, "n", unless="kind = 'b'")
    assert collect_rows(filtered_df) == to_multiset([(0, "b"), (None, "a"), (-1, "a")])


def test_filter_member_rows_requires_all_digit_key(spark):
    keys = ["0012", "12 ", "12\n", "XXX-12", "CERT NO.", "١٢", "", None]
    df = spark.createDataFrame([(key,) for key in keys], "key string")
    assert collect_rows(columns.filter_member_rows(df, "key")) == to_multiset(
        [("0012",)]
    )


def test_union_by_name_pads_with_nulls_that_can_be_filled_or_dropped(spark):
    complete_df = spark.createDataFrame(
        [("x", Decimal("1.50"))], "code string, cost decimal(18,2)"
    )
    union_df = columns.union_by_name(
        complete_df, complete_df.select("cost"), complete_df.select("code")
    )
    filled_df = columns.fill_defaults(union_df, code="0", cost=0)
    assert collect_rows(filled_df) == to_multiset(
        [("x", "1.50"), ("0", "1.50"), ("x", "0.00")]
    )
    assert collect_rows(columns.drop_incomplete_rows(union_df)) == to_multiset(
        [("x", "1.50")]
    )
