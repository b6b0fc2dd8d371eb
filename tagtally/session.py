"""Session defaults and the shared work folder.

Jobs that must write (file outputs, streaming checkpoints, tables cut from
long lineages) write below the folder the cluster names in
``spark.checkpoint.dir``. That folder is shared storage on a cluster; a
machine-local fallback is only taken when Spark runs in local mode.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_FALLBACK_ROOT: dict[str, str] = {}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session with adaptive execution on and the web UI off."""
    builder = (
        SparkSession.builder.master(master)
        .appName("tagtally")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        # Streaming state (first arrivals per tweet id) grows with the feed;
        # RocksDB keeps it on local disk instead of the executor heap.
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for outputs and checkpoints of this session.

    Read from ``spark.checkpoint.dir``. When it is unset and Spark runs
    locally, a fresh temporary folder is made once per session and also
    registered as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    key = spark.sparkContext.applicationId
    if key not in _FALLBACK_ROOT:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder on shared storage"
            )
        _FALLBACK_ROOT[key] = tempfile.mkdtemp(prefix="tagtally-")
        spark.sparkContext.setCheckpointDir(os.path.join(_FALLBACK_ROOT[key], "rdd"))
    return _FALLBACK_ROOT[key]


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A folder name no earlier run used, below the work root."""
    return f"{work_root(spark)}/tagtally/{name}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable, reusing the configured folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{work_root(spark)}/tagtally/rdd-checkpoints")
