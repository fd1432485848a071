"""Statistics tables stored by local day, in which single days can be replaced.

Each run writes a folder of its own, and of every day the newest complete run counts. So
nothing is deleted, readers never meet a half-replaced day, and earlier figures stay at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shopstream.sources import fs


def _runs(spark: SparkSession, path: str) -> list[str]:
    return sorted(n for n in fs.list_names(spark, path) if n.startswith("run="))


def store_days(stats: DataFrame, path: str, day: str | None = None) -> None:
    """Store statistics rows under the local day of ``stt``.

    Without ``day``, all days in ``stats`` are stored. With it, only that day's rows are; they replace
    what was stored for it, also when there are none.
    """
    runs = _runs(stats.sparkSession, path)
    run = f"{path.rstrip('/')}/run={int(runs[-1][4:]) + 1 if runs else 0:08d}"
    dated = stats.withColumn("dt", F.to_date(F.substring("stt", 1, 10)))
    if day is None:
        dated.repartition("dt", F.pmod(F.xxhash64("stt"), F.lit(8))).write.partitionBy("dt").parquet(run)
    else:
        dated.filter(F.col("dt") == F.lit(day).cast("date")).drop("dt").write.parquet(f"{run}/dt={day}")


def read_days(spark: SparkSession, path: str, day: str | None = None) -> DataFrame:
    """The stored rows with their day ``dt``; only the files of ``day`` are read when it is given."""
    root, newest = path.rstrip("/"), {}
    for run in reversed(_runs(spark, path)):
        whole = fs.exists(spark, f"{root}/{run}/_SUCCESS")
        for name in fs.list_names(spark, f"{root}/{run}"):
            if name.startswith("dt=") and (whole or fs.exists(spark, f"{root}/{run}/{name}/_SUCCESS")):
                newest.setdefault(name, f"{root}/{run}/{name}")
    chosen = [p for name, p in newest.items() if day is None or name == f"dt={day}"]
    reader = spark.read.option("basePath", root)
    rows = reader.parquet(*chosen) if chosen else reader.parquet(*newest.values()).limit(0)
    return rows.withColumn("dt", F.col("dt").cast("date")).drop("run")
