"""Tests that file I/O is batched to bound per-task memory, regardless of file count."""

import pyarrow as pa

from tieout.sinks.files import write_files
from tieout.sources.folders import read_files


def test_read_files_limits_files_per_batch(spark, tmp_path):
    num_files = 8000
    for file_index in range(num_files):
        (tmp_path / str(file_index)).write_text(str(file_index))

    def count_files_per_batch(batches):
        for batch in batches:
            assert batch["content"].cast(pa.string()) == batch["path"]
            yield pa.record_batch({"files": [batch.num_rows]})

    files_df = read_files(
        spark.range(num_files).selectExpr("string(id) path"), str(tmp_path), "content"
    )
    batch_sizes = [
        row.files
        for row in files_df.mapInArrow(count_files_per_batch, "files bigint").collect()
    ]
    assert sum(batch_sizes) == num_files and max(batch_sizes) < 1200


def test_write_files_limits_bytes_per_batch(spark, tmp_path):
    def write_batch_size(stream, batches):
        stream.write(str(next(batches).get_total_buffer_size()).encode())

    df = spark.range(400).selectExpr(
        "string(id) AS path", "rpad(id, 100000, 'x') AS content"
    )
    assert write_files(df, str(tmp_path), [], [], write_batch_size).count() == 400
    assert max(int(path.read_text()) for path in tmp_path.iterdir()) < 3 << 20
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None
