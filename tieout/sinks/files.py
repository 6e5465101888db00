"""Parallel writers for output files with custom names.

The ledger import and the benefits team expect one file per invoice with a fixed name, which Spark's
writers do not support. Rows are shuffled and sorted by target path, then streamed out by each task.
"""

import csv
import io
import itertools
from collections.abc import Callable, Iterable, Iterator, Sequence
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, expr, lit, replace

from tieout.session import task_count, tuned
from tieout.sources.folders import Folder
from tieout.workspace import materialize, qualify_path

Encoder = Callable[[BinaryIO, Iterable[pa.RecordBatch]], None]
SortOrder = Sequence[Column | str]

_ENTRIES_PER_BATCH = 500

# A row may hold a whole file, so row count alone is a poor limit on Arrow batch size.
_SMALL_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


def scope_path(*parts: Column | str) -> Column:
    """Build a relative path under the scope's directory, replacing `/` in each part with `_`."""
    scope = expr("concat('employer_id=', employer_id, '/bill_month=', bill_month)")
    return concat_ws("/", scope, *(replace(part, lit("/"), lit("_")) for part in parts))


def write_files(
    df: DataFrame, root: str, keys: Sequence[str], order_by: SortOrder, encoder: Encoder
) -> DataFrame:
    """Write one file per `path` value under `root`, overwriting any existing file.

    `encoder` receives a file's rows sorted by `order_by`, without `path` and `keys`, and repeated
    `copies` times if that column exists. Returns a manifest with each file's `keys` and `path`.
    """
    partitioned_df = df.repartition(task_count(df.sparkSession), "path")
    return write_partitioned_files(partitioned_df, root, keys, order_by, encoder)


def write_partitioned_files(
    df: DataFrame,
    root: str,
    keys: Sequence[str],
    order_by: SortOrder,
    encoder: Encoder,
    output_cols: Sequence[Column | str] = (),
) -> DataFrame:
    """Like `write_files`, but skip the shuffle. `df` must already be partitioned by `path`.

    If `output_cols` is given, `encoder` receives only those columns, evaluated after the sort.
    """
    root, manifest_cols = qualify_path(df.sparkSession, root), [*keys, "path"]

    def write_partition(batches):
        folder, entries = Folder(root), []
        for path, chunks in itertools.groupby(
            _split_batches_by_path(batches, manifest_cols), itemgetter(0)
        ):
            _, entry, first_batch = next(chunks)
            with folder.writing(path) as stream:
                encoder(
                    stream, itertools.chain([first_batch], map(itemgetter(2), chunks))
                )
            entries.append(entry)
            if len(entries) == _ENTRIES_PER_BATCH:
                yield pa.concat_batches(entries)
                entries = []
        if entries:
            yield pa.concat_batches(entries)

    sorted_df = df.sortWithinPartitions("path", *order_by)
    if "copies" in df.columns:
        exploded_df = sorted_df.selectExpr(
            "*", "explode(sequence(1, copies)) AS copy_no"
        )
        sorted_df = exploded_df.drop("copies", "copy_no")
    if output_cols:
        sorted_df = sorted_df.select(*manifest_cols, *output_cols)

    with tuned(df.sparkSession, _SMALL_BATCH_CONF):
        return materialize(
            sorted_df.mapInArrow(write_partition, df.select(*manifest_cols).schema)
        )


def _split_batches_by_path(batches: Iterator[pa.RecordBatch], manifest_cols: list[str]):
    """Split batches at path boundaries, yielding (path, manifest entry, data) tuples."""
    for batch in batches:
        ends = pc.run_end_encode(batch["path"]).run_ends.to_pylist()
        starts = [0, *ends[:-1]]
        entries = batch.select(manifest_cols).take(starts)
        data = batch.drop_columns(manifest_cols)
        for i, (path, start, end) in enumerate(
            zip(entries["path"].to_pylist(), starts, ends)
        ):
            yield path, entries.slice(i, 1), data.slice(start, end - start)


def csv_encoder(columns: Sequence[str], headers: Sequence[str]) -> Encoder:
    """Return an encoder that writes the given columns as UTF-8 CSV with a header row."""

    def encode(stream, batches):
        row_batches = (
            zip(*(batch[name].to_pylist() for name in columns)) for batch in batches
        )
        for records in itertools.chain([[headers]], row_batches):
            buffer = io.StringIO()
            csv.writer(buffer, lineterminator="\n").writerows(records)
            stream.write(buffer.getvalue().encode())

    return encode


def parquet_encoder(columns: Sequence[str]) -> Encoder:
    """Return an encoder that writes the given columns as Parquet."""

    def encode(stream, batches):
        projected_batches = (batch.select(columns) for batch in batches)
        first_batch = next(projected_batches)
        with pq.ParquetWriter(stream, first_batch.schema, store_schema=False) as writer:
            for record_batch in itertools.chain([first_batch], projected_batches):
                writer.write_batch(record_batch)

    return encode
