"""Session helpers: the settings every job here expects, and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on. UTC keeps timestamp rendering independent of the
# machine; all business-time conversions use explicit offsets.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def local_session(app: str = "shopstream", cores: int | str = "*", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    """A local session configured like the cluster jobs (for tests and single-node runs)."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this setting names shared storage and is only read here; without it an
    error is raised, since executors can't read each other's local folders. In a local
    session without it, a fresh folder under the system temp dir is made and registered
    so that ``DataFrame.checkpoint()`` and stream checkpoints work.
    """
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None)
    if current:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(current)
        return current
    existing = spark.sparkContext.getCheckpointDir()
    if existing:
        return existing
    if spark.sparkContext.master.split("[")[0] != "local":
        raise ValueError("spark.checkpoint.dir must name a folder that the whole cluster shares")
    path = tempfile.mkdtemp(prefix="shopstream-ckpt-")
    try:
        spark.conf.set("spark.checkpoint.dir", path)
    except Exception:
        pass
    spark.sparkContext.setCheckpointDir(path)
    return path


def job_folder(spark: SparkSession, name: str) -> str:
    """A path not used before under the checkpoint folder, for one run of a job."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and return a DataFrame reading it.

    Used for layers that several later stages read (routed change records, parsed
    events), so the raw input is scanned and parsed once per job. The write is a
    reliable checkpoint: it survives lost executors, unlike a cache.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
