"""Distributed listing and reading of raw files on shared storage."""

import contextlib
import fnmatch
import posixpath
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from tieout.session import task_count
from tieout.workspace import materialize, qualify_path

_URI = re.compile(
    r"(?P<scheme>[^:/]+):(?://(?P<authority>[^/]*))?(?P<path>.*)", re.DOTALL
)
_WILDCARD = re.compile(r"[*?\[]")
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_BYTES_PER_BATCH = 2 << 20
_FILES_PER_TASK = 1000
_IGNORED_PREFIXES = (".", "~$")


class Folder:
    """A directory at a qualified URI (see `workspace.qualify_path`). Paths are relative to it."""

    def __init__(self, uri: str):
        scheme, authority, path = _URI.fullmatch(uri).groups("")
        if scheme == "file":
            self._files, base = fs.LocalFileSystem(), ""
        else:
            scheme = _ARROW_SCHEMES.get(scheme, scheme)
            self._files, base = fs.FileSystem.from_uri(f"{scheme}://{authority}/")
        self._root = base.rstrip("/") + path

    def entries(self, path: str = "") -> list[fs.FileInfo]:
        """List a directory's entries, or return an empty list if it does not exist."""
        return self._files.get_file_info(
            fs.FileSelector(self._at(path), allow_not_found=True)
        )

    def read(self, path: str) -> bytes:
        """Read an entire file as bytes."""
        with self._files.open_input_stream(self._at(path), compression=None) as stream:
            return stream.read()

    def open(self, path: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        return self._files.open_input_file(self._at(path))

    @contextlib.contextmanager
    def writing(self, path: str) -> Iterator[pa.NativeFile]:
        """Yield an output stream to a temporary file that is moved to `path` on success.

        Readers never see a partial file, even if a task fails or runs twice.
        """
        target = self._at(path)
        parent_dir = posixpath.dirname(target)
        temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.tmp"
        self._files.create_dir(parent_dir)
        stream = self._files.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 16
        )
        try:
            with stream:
                yield stream
        except BaseException:
            self._files.delete_file(temp_path)
            raise
        self._files.move(temp_path, target)

    def move(self, path: str, target: str) -> None:
        """Move a file within this directory. Do nothing if the source file does not exist."""
        if self._files.get_file_info(self._at(path)).is_file:
            self._files.create_dir(posixpath.dirname(self._at(target)))
            self._files.move(self._at(path), self._at(target))

    def _at(self, path: str) -> str:
        if ".." in path.split("/"):
            raise ValueError("A relative path must stay inside its folder")
        return f"{self._root.rstrip('/')}/{path}" if path else self._root


def match_files(spark: SparkSession, pattern: str) -> tuple[str, DataFrame]:
    """Expand a glob, returning its base directory and the `path` and `modified_at` of each file.

    Unlike Spark's file sources, this includes names that start with an underscore. It skips hidden
    files and the lock files of open workbooks. Each directory level is listed in parallel across
    tasks, so no single node holds the full listing.
    """
    *dir_parts, file_glob = pattern.split("/")
    root_depth = next(
        (i for i, part in enumerate(dir_parts) if _WILDCARD.search(part)),
        len(dir_parts),
    )
    root = qualify_path(spark, "/".join([*dir_parts[:root_depth], "."]))
    paths = spark.range(1, numPartitions=1).selectExpr("'' AS path")
    for dir_glob in dir_parts[root_depth:]:
        paths = _list_matching_children(paths, root, dir_glob, files=False).repartition(
            task_count(spark), "path"
        )
    paths = materialize(_list_matching_children(paths, root, file_glob, files=True))
    if paths.isEmpty():
        raise FileNotFoundError(f"No file matches {pattern}")
    return root, paths


def _list_matching_children(
    parents: DataFrame, root: str, pattern: str, files: bool
) -> DataFrame:
    schema = pa.schema([("path", pa.string()), ("modified_at", pa.timestamp("us"))])

    def list_directories(batches):
        folder = Folder(root)
        for batch in batches:
            matches = [
                {
                    "path": posixpath.join(parent, entry.base_name),
                    "modified_at": entry.mtime,
                }
                for parent in batch["path"].to_pylist()
                for entry in folder.entries(parent)
                if entry.is_file == files
                and fnmatch.fnmatchcase(entry.base_name, pattern)
                and not entry.base_name.startswith(_IGNORED_PREFIXES)
            ]
            yield pa.RecordBatch.from_pylist(matches, schema)

    return parents.mapInArrow(
        list_directories, "path string, modified_at timestamp_ntz"
    )


def read_files(files: DataFrame, root: str, output_col: str) -> DataFrame:
    """Read the file at each row's `path` under `root` into the binary column `output_col`.

    The task count scales with the file count, because Spark passes all of a task's files to the
    decoding step at once, up to its batch size limits. `files` is evaluated twice.
    """

    def read_partition(batches):
        folder = Folder(root)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, path in enumerate(batch["path"].to_pylist(), start=1):
                contents.append(folder.read(path))
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= _BYTES_PER_BATCH or end == batch.num_rows:
                    chunk = batch.slice(end - len(contents), len(contents))
                    yield chunk.append_column(
                        output_col, pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    root = qualify_path(files.sparkSession, root)
    num_tasks = max(
        task_count(files.sparkSession), -(-files.count() // _FILES_PER_TASK)
    )
    partitioned_df = files.repartition(num_tasks, "path")
    return partitioned_df.mapInArrow(
        read_partition, files.selectExpr("*", f"binary(NULL) AS {output_col}").schema
    )
