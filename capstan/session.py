"""Session settings and the shared working folder.

The jobs only rely on standard Spark SQL.  ``configure`` applies the settings
they are tuned for; ``work_dir`` hands out folders under the cluster's shared
checkpoint location for written intermediate tables and stream checkpoints.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs assume.  Times are stored as UTC instants and every date the
# jobs derive is a UTC date; AQE coalesces the many small shuffle partitions of
# per-key summaries and splits skewed join partitions (one video can hold a
# large share of all rows).
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # JSON objects with a repeated key keep the last value, as common parsers do.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Spark's own bound on a batch of rows sent to Python counts rows, whose texts can
# be of any length, and both sides hold a batch several times over meanwhile.
BATCH_SETTING, BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 4 << 20


def configure(spark: SparkSession) -> SparkSession:
    """Apply ``SESSION_SETTINGS`` to a running session and return it."""
    for key, value in SESSION_SETTINGS.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # a static setting on a shared session stays as it is
            pass
    return spark


def bound_batches(spark: SparkSession) -> None:
    """Send at most about ``BATCH_BYTES`` to Python at once, unless the session has a bound of its own."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))


def build_session(master: str | None = None, app_name: str = "capstan",
                  shuffle_partitions: int | None = None, checkpoint_dir: str | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return configure(builder.getOrCreate())


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must name shared storage; a session that is not local
    and has no setting is refused.  Only a local session without the setting,
    as in tests, gets a new local folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to shared storage: work tables and stream "
                "checkpoints must survive the loss of any one machine")
        root = tempfile.mkdtemp(prefix="capstan-checkpoints-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/capstan/{name}-{uuid.uuid4().hex[:12]}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so plain Python file calls can use the path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
