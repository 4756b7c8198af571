"""Session settings and the shared working folder.

Every job pins the session time zone to UTC, because all times in the inputs are
UTC epoch values and calendar parts must not depend on the machine.  Jobs that
write intermediate tables (staging, extracts, stream checkpoints) put them
under the folder the cluster names in ``spark.checkpoint.dir``; a folder of our
own is only created when that setting is absent and Spark runs in local mode.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_WORK_CONF = "spark.starloom.workDir"


def ensure_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC (idempotent)."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def build_session(app_name: str = "starloom", master: str = "local[*]",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create a session with the settings the jobs assume (UTC, adaptive execution)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def scale_settings(input_bytes: int, total_cores: int, target_partition_bytes: int = 256 << 20,
                   shuffle_bytes: int | None = None) -> dict[str, str]:
    """Session settings sized for a given input volume and cluster.

    Shuffle partitions are chosen so each holds about ``target_partition_bytes``
    of the largest shuffle (at least two per core); adaptive execution then coalesces small
    ones and splits skewed ones.  ``shuffle_bytes`` is that shuffle's volume as an earlier run
    showed it; without it a tenth of the input is assumed, since jobs read few columns and combine
    rows before they shuffle.  Scans read splits of the same size.  The
    broadcast threshold stays small and fixed, so only tables whose estimated
    size is under it are broadcast, whatever the input volume.
    """
    if shuffle_bytes is None:
        shuffle_bytes = input_bytes // 10
    partitions = max(2 * total_cores, -(-shuffle_bytes // target_partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * target_partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
        "spark.sql.session.timeZone": "UTC",
    }


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting one only in local mode.

    On a cluster the folder must be shared storage named by the deployment in
    ``spark.checkpoint.dir``; a machine-local folder would be lost with its
    executor, so outside local mode a missing setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
        if not current:
            if not sc.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
            current = tempfile.mkdtemp(prefix="starloom-checkpoint-")
        sc.setCheckpointDir(current)
        current = sc.getCheckpointDir() or current
    return current


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for one run of one job, under the shared working root.

    The root is ``spark.starloom.workDir`` when set, else a ``starloom-work``
    folder inside the checkpoint folder.  Each call gets its own sub-folder, so
    runs never collide and no earlier output has to be removed.
    """
    root = spark.conf.get(_WORK_CONF, None)
    if not root:
        root = checkpoint_root(spark).rstrip("/") + "/starloom-work"
        spark.conf.set(_WORK_CONF, root)
    return f"{root.rstrip('/')}/{purpose}/{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so that Python can inspect a local folder."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
