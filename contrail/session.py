"""Session helpers: building a session for command-line runs and locating shared storage.

Jobs that write intermediate or result tables put them under the folder the cluster names
in ``spark.checkpoint.dir``, which on a cluster is shared storage that survives the loss of
an executor. Only when it is unset (a local run) does :func:`shared_dir` choose a folder.
"""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that suit every job of this package: adaptive execution to coalesce small
# shuffles and split skewed join partitions, UTC timestamps, and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "contrail", **conf: str) -> SparkSession:
    """Create or reuse a session with the package defaults and any extra settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Only a session whose executors run on this machine may do without the setting; it gets a
    temporary folder. On a cluster each executor would write to its own disk, so that is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext._jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get()
    if not configured and not re.match(r"local(\[|$)", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    root = configured or tempfile.mkdtemp(prefix="contrail-checkpoint-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext._jsc.sc().getCheckpointDir().get()


def shared_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder below the shared checkpoint folder, for one run of one job."""
    return f"{checkpoint_root(spark).rstrip('/')}/contrail/{name}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on whichever file system it names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
