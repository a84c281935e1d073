"""Spark session settings for the attendance jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings the jobs rely on: adaptive execution (runtime broadcast, skew-join
# splitting, and partition coalescing to the advisory size rather than to a
# task count, so small shuffles do not fan out into many tiny tasks), UTC
# session time, no web UI, and streaming
# state kept in RocksDB on local disk (checkpointed) instead of the JVM heap,
# and checkpoint files removed once nothing refers to them.
DEFAULTS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(
    app_name: str = "rollcall",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the defaults above; ``conf`` entries override them."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    settings = dict(DEFAULTS)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for k, v in settings.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job-owned tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir). Jobs
    that write state or tables need it; there is no machine-local fallback.
    """
    d = spark.sparkContext.getCheckpointDir() if hasattr(spark.sparkContext, "getCheckpointDir") else None
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder shared by the cluster"
        )
    return d.rstrip("/")
