"""Raw input tables as landed from the message bus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

APP_LOG = "app_log"
DB_CHANGES = "db_changes"
DB_BOOTSTRAP = "db_bootstrap"
TABLE_PROCESS = "table_process"
RULE_CHANGES = "rule_changes"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A raw table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def app_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, APP_LOG)


def change_feed(spark: SparkSession, root: str) -> DataFrame:
    """The initial dump and the live change feed as one feed ordered by ``seq``."""
    cols = ["seq", "received_at", "line"]
    return (read_table(spark, root, DB_BOOTSTRAP).select(*cols)
            .unionByName(read_table(spark, root, DB_CHANGES).select(*cols)))


def table_process(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TABLE_PROCESS)


def rule_changes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, RULE_CHANGES)
