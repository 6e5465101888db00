"""Streaming reads of landed tables, with exactly-once writes of the results."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tieout.schemas import TABLE_SCHEMAS, to_ddl
from tieout.session import task_count, tune_session
from tieout.sinks.versioned import VersionedTable
from tieout.sources.tables import changed_keys_filter
from tieout.workspace import new_temp_path, is_file, short_lived_stages

Transform = Callable[[DataFrame], DataFrame]

_BYTES_PER_BATCH = 256 << 30
# By default Spark skips a new file whose timestamp is a week older than the newest file's.
_MAX_FILE_AGE = "36500d"
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamingJob:
    """Manages a streaming job's sources, output tables and checkpoint."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        files_per_batch: int | None = None,
    ):
        tune_session(spark)
        self._spark = spark
        self._data_dir = data_dir
        self._output_dir = output_dir or new_temp_path(spark, "stream")
        self._batch_size = {"maxBytesPerTrigger": _BYTES_PER_BATCH}
        if files_per_batch:
            self._batch_size = {"maxFilesPerTrigger": files_per_batch}

    def read(self, name: str) -> DataFrame:
        """Read a landed table as a file stream with its declared schema."""
        source = f"{name}.parquet"
        if is_file(self._spark, f"{self._data_dir}/{source}"):
            # The file source accepts a directory or a glob, but not the path of a single file.
            source = "{" + source + "}"
        reader = self._spark.readStream.options(
            maxFileAge=_MAX_FILE_AGE, **self._batch_size
        )
        return reader.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(
            f"{self._data_dir}/{source}"
        )

    def table(self, name: str, keys: Sequence[str] = ()) -> VersionedTable:
        """Return the job's output table with the given name."""
        return VersionedTable(self._spark, f"{self._output_dir}/{name}", keys)

    def upsert(self, aggregate: DataFrame, name: str, keys: Sequence[str]) -> DataFrame:
        """Upsert the changed rows of a streaming aggregate into the table `name`.

        State is never evicted, so this suits aggregates that are far smaller than their input.
        """
        table = self.table(name, keys)

        def upsert_batch(updates: DataFrame, label: str) -> None:
            if label in table.labels():
                # A replayed batch must still be evaluated, or its state would not be committed.
                updates.write.format("noop").mode("append").save()
            table.replace(updates, label)

        return self.drain(aggregate, upsert_batch, table, "update")

    def refresh(
        self,
        stream: DataFrame,
        name: str,
        keys: Sequence[str],
        reduce_batch: Transform,
        compute_result: Transform,
    ) -> DataFrame:
        """Incrementally maintain the table `name` as `compute_result` over all rows received.

        Use this for results that need the full row history. Each batch is reduced and appended to
        the `received` table instead of a state store, so closed months add no overhead. Only the
        keys present in the batch are recomputed. `keys` must include the scope keys.
        """
        received = self.table("received")
        table = self.table(name, keys)

        def refresh_changed_keys(batch: DataFrame, label: str) -> None:
            new_rows = received.append(reduce_batch(batch), label)
            history = (
                changed_keys_filter(new_rows, keys)(received.read())
                if table.exists()
                else new_rows
            )
            table.replace(compute_result(history), label, cleared=new_rows)

        return self.drain(stream, refresh_changed_keys, table)

    def drain(
        self,
        stream: DataFrame,
        batch_handler: Callable[[DataFrame, str], None],
        output_table: VersionedTable,
        output_mode: str = "append",
    ) -> DataFrame:
        """Process all available micro-batches with `batch_handler`, then read `output_table`.

        After a failure Spark replays the last batch. `batch_handler` receives a label that is
        stable across retries, which makes its writes idempotent.
        """

        def handle_batch(batch: DataFrame, batch_id: int) -> None:
            with short_lived_stages():
                batch_handler(batch, f"batch-{batch_id}")

        writer = (
            stream.writeStream.outputMode(output_mode)
            .option("checkpointLocation", f"{self._output_dir}/checkpoint")
            .trigger(availableNow=True)
            .foreachBatch(handle_batch)
        )
        self._start(writer).awaitTermination()
        if not output_table.exists():
            batch_handler(self._spark.createDataFrame([], stream.schema), "")
        return output_table.read()

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query. It copies the session config, so overrides can be unset right away."""
        shuffle_conf = {"spark.sql.shuffle.partitions": str(task_count(self._spark))}
        applied_keys = tune_session(self._spark, _ROCKSDB_STATE_CONF | shuffle_conf)
        try:
            return writer.start()
        finally:
            for key in applied_keys:
                self._spark.conf.unset(key)
