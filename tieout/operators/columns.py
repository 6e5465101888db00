"""Projections and filters for cleaning raw extract columns."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, when

from tieout.functions.dates import parse_date
from tieout.functions.money import is_number, parse_number
from tieout.functions.text import to_sql_literals
from tieout.schemas import SCOPE_KEYS

# Placeholders that HR systems and spreadsheet tools use for missing values.
MISSING_TOKENS = (
    "",
    "NA",
    "Missing",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "NaN",
    "-NaN",
    "nan",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def null_if_token_sql(expr: str, tokens: Sequence[str] = MISSING_TOKENS) -> str:
    """Build SQL that returns `expr`, or null if its untrimmed value is a missing-value token."""
    length_check = (
        f"octet_length({expr}) <= {max(len(token.encode()) for token in tokens)}"
    )
    return f"IF({length_check} AND {expr} IN ({to_sql_literals(tokens)}), NULL, {expr})"


def nullify_missing_tokens(
    df: DataFrame, columns: Iterable[str], tokens: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Replace missing-value tokens with null in `columns`, skipping non-string columns."""
    string_cols = {name for name, dtype in df.dtypes if dtype == "string"}.intersection(
        columns
    )
    cleaned = {name: null_if_token_sql(f"`{name}`", tokens) for name in string_cols}
    return df.selectExpr(
        *(
            f"{cleaned[name]} AS `{name}`" if name in string_cols else f"`{name}`"
            for name in df.columns
        )
    )


def apply_schema(df: DataFrame, dtypes: Mapping[str, str]) -> DataFrame:
    """Cast columns to the declared types. Identifiers stay strings; invalid values become null."""
    return df.withColumns(
        {
            name: _cast_text(col(name), dtype)
            for name, dtype in dtypes.items()
            if dtype != "string"
        }
    )


def _cast_text(text: Column, dtype: str) -> Column:
    if dtype == "date":
        return parse_date(text)
    if dtype == "double":
        return when(is_number(text), text.try_cast(dtype))
    scale = (
        int(dtype.rstrip(")").partition(",")[2]) if dtype.startswith("decimal") else 0
    )
    return parse_number(text, scale).try_cast(dtype)


def drop_columns(
    df: DataFrame, columns: Iterable[str] = (), ranges: Iterable[tuple[str, str]] = ()
) -> DataFrame:
    """Drop columns by name and by inclusive (first, last) range."""
    all_cols = df.columns
    col_groups = (
        all_cols[all_cols.index(first) : all_cols.index(last) + 1]
        for first, last in ranges
    )
    return df.drop(*columns, *(name for group in col_groups for name in group))


def drop_empty_columns(df: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Drop all-null columns, except those in `keep`. This eagerly runs one aggregation."""
    candidates = sorted(set(df.columns) - set(keep))
    non_null_counts = df.agg(
        array(*(F.count(f"`{name}`") for name in candidates))
    ).first()[0]
    return df.drop(
        *(name for name, count in zip(candidates, non_null_counts) if count == 0)
    )


def select_report(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the scope keys and report columns in order, followed by `copies` if present."""
    count_cols = ["copies"] if "copies" in df.columns else []
    return df.selectExpr(*SCOPE_KEYS, *columns, *count_cols)


def add_constant_columns(df: DataFrame, **values) -> DataFrame:
    """Add a literal column for each keyword argument."""
    return df.withColumns({name: lit(value) for name, value in values.items()})


def fill_defaults(df: DataFrame, **defaults) -> DataFrame:
    """Replace nulls with per-column defaults. Unlike `fillna`, this preserves decimal precision."""
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {
            name: coalesce(name, lit(value).cast(dtypes[name]))
            for name, value in defaults.items()
        }
    )


def filter_benefit(df: DataFrame, *codes: str) -> DataFrame:
    """Keep census or payroll rows whose deduction code exactly matches one of `codes`."""
    return df.filter(col("deduction_benefit_code").isin(*codes))


def drop_null_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, this allows filter pushdown."""
    return df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Drop rows with a null in any column."""
    return drop_null_rows(df, *df.columns)


def drop_zero_amounts(
    df: DataFrame, amount_col: str, unless: str = "false"
) -> DataFrame:
    """Drop rows with a zero amount, except those matching `unless`. Null amounts are kept."""
    return df.filter(f"({unless}) OR {amount_col} IS DISTINCT FROM 0")


def filter_member_rows(df: DataFrame, key_col: str) -> DataFrame:
    """Keep rows whose key is all digits, which removes banners, page headers and totals."""
    return df.filter(col(key_col).rlike(r"\A[0-9]+\z"))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
