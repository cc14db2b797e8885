"""Session helpers: a tuned local session and the shared working folder."""

from __future__ import annotations

import os
import tempfile
import threading

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", app_name: str = "strata",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """A session configured the way the library expects: UTC, AQE on, no UI.

    On a local master there are 8 shuffle partitions unless
    ``shuffle_partitions`` says otherwise; a cluster keeps its own setting.

    On a cluster, pass the shared checkpoint folder in ``extra`` (or in the
    cluster's defaults); locally a fresh folder under the system temp dir is
    used when none is set.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions or master.startswith("local"):
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions or 8))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if _context(spark) is not None:
        spark.sparkContext.setLogLevel("ERROR")
    shared_dir(spark)
    return spark


def _context(spark: SparkSession):
    """The SparkContext, or None for a session without one (Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def _is_local(spark: SparkSession) -> bool:
    sc = _context(spark)
    master = sc.master if sc is not None else spark.conf.get("spark.master", "")
    return master.startswith("local")


_LOCAL_DIRS: dict[str, str] = {}
_LOCAL_DIRS_LOCK = threading.Lock()


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    Tables the jobs keep between runs and reliable checkpoints live here.  On
    a local master with the setting absent, a new private folder is made and
    registered; on a cluster the setting is required, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = _context(spark)
    if sc is None:
        configured = spark.conf.get(CHECKPOINT_CONF, None)
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        return configured.rstrip("/")
    configured = sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    key = run_id(spark)
    with _LOCAL_DIRS_LOCK:
        if key in _LOCAL_DIRS:
            return _LOCAL_DIRS[key]
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder shared by the cluster; "
                "strata keeps its tables and checkpoints there")
        folder = tempfile.mkdtemp(prefix="strata-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(os.path.join(folder, "checkpoints"))
        _LOCAL_DIRS[key] = folder
        return folder


def run_id(spark: SparkSession) -> str:
    """Identifier of this Spark application, used to scope working tables."""
    sc = _context(spark)
    app = sc.applicationId if sc is not None else spark.conf.get("spark.app.id", None)
    return app or f"pid{os.getpid()}"
