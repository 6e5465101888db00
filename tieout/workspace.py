"""Shared storage for intermediate results, and for outputs with no configured directory."""

import contextlib
import tempfile
import uuid
from collections.abc import Iterator
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tieout.session import is_single_node

_SHARED_FOLDER_KEY = "spark.checkpoint.dir"
_cleanup: ContextVar[contextlib.ExitStack | None] = ContextVar("cleanup", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only local mode may leave it unset."""
    checkpoint_dir = (
        spark.conf.get(_SHARED_FOLDER_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_single_node(spark):
        raise ValueError(
            f"Set {_SHARED_FOLDER_KEY} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tieout-"))
    return spark.sparkContext.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{shared_folder(spark)}/tieout/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write `rows` to the shared directory as Parquet and read them back.

    This truncates the lineage and survives executor loss. The files are deleted when the enclosing
    `short_lived_stages` block exits or, if there is none, when the application ends.
    """
    spark = rows.sparkSession
    staging_dir = new_temp_path(spark, "stage")
    rows.write.parquet(staging_dir, partitionBy=partition_by)
    file_system, path = _get_fs_and_path(spark, staging_dir)
    if cleanup := _cleanup.get():
        cleanup.callback(file_system.delete, path, True)
    else:
        file_system.deleteOnExit(path)
    return spark.read.schema(rows.schema).parquet(staging_dir)


@contextlib.contextmanager
def short_lived_stages() -> Iterator[None]:
    """On exit, delete the data that this thread materialized inside the block."""
    with contextlib.ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of `location`, so that it resolves the same on every node."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.makeQualified(path).toString()


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether `location` exists and is a file."""
    file_system, path = _get_fs_and_path(spark, location)
    return file_system.isFile(path)


def list_folder(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names of a small directory, or an empty list if it does not exist."""
    file_system, path = _get_fs_and_path(spark, directory)
    entries = file_system.listStatus(path) if file_system.exists(path) else ()
    return sorted(entry.getPath().getName() for entry in entries)


def _get_fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
