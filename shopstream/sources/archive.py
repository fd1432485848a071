"""The raw behaviour-log archive: every line, unchanged, in JSON-lines files split by local arrival day.

JSON lines keep the text of every line byte for byte and still tell a null line
from an empty one, which plain text files cannot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shopstream.functions.timefmt import local_date

ARCHIVE_SCHEMA = "line string, dt date"


def with_arrival_day(raw: DataFrame, offset: str = "+08:00") -> DataFrame:
    """(dt, line): the local calendar day of ``received_at`` and the line as sent."""
    return raw.select(local_date(F.unix_millis(F.col("received_at")), offset).alias("dt"), "line")


def archive_raw_log(raw: DataFrame, path: str, offset: str = "+08:00") -> None:
    """Append the lines of a batch DataFrame to the archive, partitioned by ``dt``."""
    (with_arrival_day(raw, offset).write.mode("append").partitionBy("dt")
     .option("ignoreNullFields", "false").json(path))


def archive_raw_log_stream(raw_stream: DataFrame, path: str, checkpoint: str, offset: str = "+08:00",
                           trigger: dict | None = None):
    """Start a streaming query landing the raw stream in the archive (exactly once per batch)."""
    writer = (with_arrival_day(raw_stream, offset).writeStream.format("json").partitionBy("dt")
              .option("ignoreNullFields", "false").option("checkpointLocation", checkpoint)
              .outputMode("append"))
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    return writer.start(path)


def read_archive(spark: SparkSession, path: str, from_dt: str | None = None,
                 to_dt: str | None = None) -> DataFrame:
    """Archived lines of the inclusive day range, read with a fixed schema (partition-pruned)."""
    df = spark.read.schema(ARCHIVE_SCHEMA).json(path)
    if from_dt is not None:
        df = df.filter(F.col("dt") >= F.lit(from_dt).cast("date"))
    if to_dt is not None:
        df = df.filter(F.col("dt") <= F.lit(to_dt).cast("date"))
    return df
