"""Input tables: one Parquet file or directory per table, read with its declared schema."""

import copy
import datetime as dt
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from tieout.schemas import FILE_KEYS, SCOPE_KEYS, TABLE_SCHEMAS, to_ddl
from tieout.session import tune_session
from tieout.workspace import is_file, materialize

RowFilter = Callable[[DataFrame], DataFrame]

_REFERENCE_TABLES = (
    "employers",
    "life_ledger_codes",
    "rate_cards",
    "subscriber_crosswalk",
)
_STRICT_CSV_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
    "escape": '"',
}


class Tables:
    """Catalog of input tables, read from `<data_dir>/<name>.parquet` unless passed as DataFrames.

    Settings, rates and the crosswalk are maintained manually, and may be a `<name>.csv` instead.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str | None = None, **overrides: DataFrame
    ):
        if unknown := sorted(overrides.keys() - TABLE_SCHEMAS.keys()):
            raise ValueError(f"Not an input table: {', '.join(unknown)}")
        tune_session(spark)
        self.spark = spark
        self._data_dir = data_dir
        self._frames = overrides
        self._wanted: dict[str, Sequence] = {}

    def __getitem__(self, name: str) -> DataFrame:
        return self.chosen(
            self._frames[name] if name in self._frames else self._read(name)
        )

    def only(
        self, employers: Sequence[int] = (), months: Sequence[dt.date] = ()
    ) -> "Tables":
        """Return a copy filtered by employer or bill month, using predicate pushdown."""
        filtered = copy.copy(self)
        filtered._wanted = dict(zip(SCOPE_KEYS, (employers, months)))
        return filtered

    def chosen(self, df: DataFrame) -> DataFrame:
        """Filter `df` to the employers and months selected by `only`."""
        for column, values in self._wanted.items():
            if values and column in df.columns:
                df = df.filter(col(column).isin(*values))
        return df

    def replacing(self, **overrides: DataFrame) -> "Tables":
        """Return a copy with the given tables overridden."""
        updated = copy.copy(self)
        updated._frames = self._frames | overrides
        return updated

    def narrowed(self, names: Iterable[str], row_filter: RowFilter) -> "Tables":
        """Return a copy with `row_filter` applied to the named tables."""
        return self.replacing(**{name: row_filter(self[name]) for name in names})

    def _read(self, name: str) -> DataFrame:
        if self._data_dir is None:
            raise ValueError(
                f"The table {name} was not given, and there is no data folder"
            )
        reader = self.spark.read.schema(to_ddl(TABLE_SCHEMAS[name]))
        stem = f"{self._data_dir}/{name}"
        if name in _REFERENCE_TABLES and is_file(self.spark, f"{stem}.csv"):
            return reader.csv(f"{stem}.csv", **_STRICT_CSV_OPTIONS)
        return reader.parquet(f"{stem}.parquet")


# The input to every batch job: a data directory path or a prebuilt `Tables` instance.
Data = str | Tables


def open_tables(spark: SparkSession, data: Data) -> Tables:
    """Resolve a job's input to a `Tables` instance."""
    return data if isinstance(data, Tables) else Tables(spark, str(data))


def bill_months(df: DataFrame) -> list[dt.date]:
    """Return the distinct bill months in `df`, oldest first."""
    return sorted(
        row.bill_month for row in df.select("bill_month").distinct().collect()
    )


def delivered_files(df: DataFrame) -> DataFrame:
    """Return one row per source file, with a `delivery` struct to detect same-name redeliveries."""
    delivery = struct(
        F.max("received_at").alias("received_at"), count("*").alias("n_rows")
    )
    return df.groupBy(*FILE_KEYS).agg(delivery.alias("delivery"))


def changed_keys_filter(
    changes: DataFrame, keys: Sequence[str] = SCOPE_KEYS
) -> RowFilter:
    """Return a filter that semi-joins to `changes` on `keys`, which identify a scope or part of one.

    The bill month predicate is pushed down to the scan, so files for other months are skipped.
    """
    changed_keys = materialize(changes.select(*keys).distinct())
    in_months = col("bill_month").isin(bill_months(changed_keys))
    return lambda df: df.filter(in_months).join(changed_keys, list(keys), "semi")


def create_rate_cards(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a `rate_cards` DataFrame from manual rates, to test a card before it is ingested.

    Each row is (employer_id, bill_month, benefit, tier_no, tier, premium, ee_cost, er_cost).
    """
    return spark.createDataFrame(list(rows), to_ddl(TABLE_SCHEMAS["rate_cards"]))
