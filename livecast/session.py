"""Session construction and the shared folders jobs write to."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Setting that names where jobs write their tables; falls back to the
# checkpoint folder the cluster names.
OUTPUT_DIR_CONF = "livecast.output.dir"

_RUN_ID = uuid.uuid4().hex[:12]


def build_session(app: str = "livecast", master: str | None = None, **conf: str) -> SparkSession:
    """A session configured for these jobs: UTC, AQE, no UI.

    On a cluster, leave ``master`` unset and let spark-submit choose it.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
        # Checkpoints written by jobs are removed once nothing references them.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.ui.enabled": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, ready for ``checkpoint()``.

    Uses the context's checkpoint folder, else ``spark.checkpoint.dir`` (and
    gives it to the context). A local session with neither gets a fresh
    temporary folder; a cluster session with neither is an error, since a
    machine-local folder would not be shared by the executors.
    """
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return (spark.sparkContext.getCheckpointDir() or configured).rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="livecast-checkpoint-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def output_dir(spark: SparkSession, name: str, source: str | None = None) -> str:
    """The folder of table ``name``.

    With ``livecast.output.dir`` set it is always the same, so that later runs
    find what earlier ones wrote. Otherwise it lies in the checkpoint folder,
    is new to this process, and differs by ``source``.
    """
    base = spark.conf.get(OUTPUT_DIR_CONF, None)
    if base:
        return f"{base.rstrip('/')}/{name}"
    suffix = "" if source is None else "-" + hashlib.sha1(source.encode()).hexdigest()[:10]
    return f"{checkpoint_dir(spark).rstrip('/')}/livecast-run-{_RUN_ID}/{name}{suffix}"


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A folder path no earlier call has returned, for one job's output."""
    return f"{checkpoint_dir(spark).rstrip('/')}/livecast-run-{_RUN_ID}/{name}-{uuid.uuid4().hex[:8]}"


def table_path(root: str, name: str) -> str:
    """Path of input table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"
