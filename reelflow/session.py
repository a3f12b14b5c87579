"""Spark session settings and the shared working folder.

Business times in the cinema tables carry no zone, so the session clock is
pinned to UTC: extraction instants (``TIMESTAMP``) then print and compare the
same way on every machine, and casts between the two timestamp kinds are exact.
Adaptive execution stays on so joins on popular films, cinemas and the
walk-in customer are split at run time when one key dominates a partition.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job of the library expects.  Shuffle width is left to the
# caller: it depends on the cluster, not on the queries.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "reelflow",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_session_settings(spark)
    return spark


def apply_session_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    It is the session's ``spark.checkpoint.dir``.  Only a local session
    without one gets a fresh temporary folder, which is then registered as its
    checkpoint folder so ``DataFrame.checkpoint()`` uses the same place.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    folder = tempfile.mkdtemp(prefix="reelflow-")
    sc.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder name under the shared folder for one run."""
    return f"{shared_dir(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def checkpointed(df, purpose: str = "stage"):
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    This cuts the lineage like a reliable checkpoint, so a lost executor
    never forces a recomputation that could differ (sampling, partition ids)
    from what was already used, but it computes ``df`` once (a checkpoint
    computes it twice) and keeps exact column types.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


MB = 1024 * 1024


def scale_settings(input_bytes: int, total_cores: int, target_partition_mb: int = 256) -> dict[str, str]:
    """Session settings sized for ``input_bytes`` of input on ``total_cores`` task slots.

    Shuffle partitions aim at ``target_partition_mb`` per partition (and at
    least two waves of tasks), input splits use the same size, and adaptive
    execution coalesces small partitions and splits skewed ones around that
    target.  For 100 TB on 8,000 cores this gives about 400,000 shuffle
    partitions of 256 MB.
    """
    target = target_partition_mb * MB
    partitions = max(2 * total_cores, -(-input_bytes // target))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target),
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(4 * target),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": str(target // 4),
    }
