"""SparkSession creation and the Spark configuration that the jobs rely on."""

import contextlib
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Skew threshold: a key or group with more rows is split across tasks (see `operators.skew`).
ROWS_PER_TASK = "spark.tieout.rowsPerTask"
_DEFAULT_ROWS_PER_TASK = 200_000
# Target number of rows per partition when repartitioning by key.
ROWS_PER_PARTITION = "spark.tieout.rowsPerPartition"
_DEFAULT_ROWS_PER_PARTITION = 400_000

# Runtime settings. They affect performance only, never results.
_TUNING_CONF = {
    # An audit chains three joins on the same key. Without this, AQE does not split a skewed
    # join when the next join would reuse its partitioning.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods above this size, which codegen can exceed on wide rows.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

_STARTUP_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # The extracts go through many identical stages, which can share codegen cache entries.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site per column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the SparkSession for the jobs. Omit `master` under spark-submit."""
    builder = SparkSession.builder.appName("tieout").config(
        map={**_STARTUP_CONF, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def tune_session(
    spark: SparkSession, settings: Mapping[str, str] = _TUNING_CONF
) -> list[str]:
    """Apply the settings that are not already set on the session, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextlib.contextmanager
def tuned(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply `settings` with `tune_session`, and revert them on exit."""
    applied_keys = tune_session(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows per key or group that a single task should process."""
    return int(spark.conf.get(ROWS_PER_TASK, None) or _DEFAULT_ROWS_PER_TASK)


def task_count(spark: SparkSession) -> int:
    """Return the parallelism for stages that Spark cannot size by bytes, such as file decoding."""
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = max(
        int(spark.conf.get("spark.sql.shuffle.partitions", None) or 1), num_cores
    )
    # A cluster may scale out, but a single node gains nothing beyond a few tasks per core.
    return min(num_tasks, 4 * num_cores) if is_single_node(spark) else num_tasks


def partition_count(spark: SparkSession, num_rows: int) -> int:
    """Return a partition count that scales with `num_rows`, keeping partition size bounded."""
    target_size = int(
        spark.conf.get(ROWS_PER_PARTITION, None) or _DEFAULT_ROWS_PER_PARTITION
    )
    return max(task_count(spark), -(-num_rows // target_size))


def is_single_node(spark: SparkSession) -> bool:
    """Return whether all executors run on the driver's machine."""
    return spark.sparkContext.master.partition("[")[0] in ("local", "local-cluster")


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently, so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
