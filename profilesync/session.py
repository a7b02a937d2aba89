"""Where jobs keep their tables: the shared checkpoint folder of the session.

On a cluster, ``spark.checkpoint.dir`` names a folder that every executor can
reach; all tables this package writes (signup channels, profiles, payloads,
ledgers, stream checkpoints) go below it unless a job is given explicit paths.
Only a local-mode session without that setting gets a fresh private folder,
which is also registered as its checkpoint directory.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_DIRS: dict[str, str] = {}


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """Return the session's shared folder for tables and checkpoints."""
    conf = spark.sparkContext.getConf()
    configured = conf.get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir", None)
        except Exception:
            configured = None
    if configured:
        return configured.rstrip("/")
    app = spark.sparkContext.applicationId
    if app in _LOCAL_DIRS:
        return _LOCAL_DIRS[app]
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    folder = tempfile.mkdtemp(prefix="profilesync-")
    spark.sparkContext.setCheckpointDir(folder + "/rdd-checkpoints")
    _LOCAL_DIRS[app] = folder
    return folder


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder below the shared folder for one run of one job."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/runs/{label}-{stamp}-{uuid.uuid4().hex[:8]}"
