"""Session and scratch-space helpers.

Every job in this package is defined on UTC; :func:`utc_session` makes sure a
session renders and parses times in UTC.  Jobs that write intermediate files
(exports, archives, checkpoints) put them below the cluster's shared
checkpoint folder, read from ``spark.checkpoint.dir``.  Only when that setting
is absent and Spark runs in local mode is a private folder created, as in
tests.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app: str = "qoscube",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or fetch) a session configured the way the jobs expect."""
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def utc_session(spark: SparkSession) -> SparkSession:
    """Render and parse times in UTC; the log week and all windows are UTC."""
    if spark.conf.get("spark.sql.session.timeZone") not in ("UTC", "Etc/UTC", "GMT", "Z"):
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Read from ``spark.checkpoint.dir``.  If it is unset and the session is
    local, a private folder is created and registered; on a cluster an unset
    setting is an error, because a machine-local folder would not be shared.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running jobs that write")
        root = tempfile.mkdtemp(prefix="qoscube-")
        spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path below the checkpoint root (not created)."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")
