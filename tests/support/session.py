"""A local SparkSession tuned for small test datasets."""

from pathlib import Path

from pyspark.sql import SparkSession

from tieout.session import build_session


def build_test_session(temp_dir: Path) -> SparkSession:
    spark_conf = {
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "3",
        "spark.buffer.pageSize": "1m",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
    }
    return build_session("local[4]", spark_conf)
