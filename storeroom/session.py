"""Session settings the jobs rely on, and the shared folder for intermediate tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job needs: calendar days are UTC unless a job takes a zone,
# and the legacy Java charset table provides Windows-1253 and Shift_JIS.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.legacy.javaCharsets": "true",
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on. Safe to call repeatedly."""
    for key, value in SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Uses the folder the cluster names in ``spark.checkpoint.dir``. Only a
    local-mode session without that setting gets a fresh private folder; on a
    cluster an unset directory is an error, because executors must share it.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        # Spark Connect clients have no SparkContext; the server's setting applies.
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("spark.checkpoint.dir is not set on the server session") from None
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder all executors share"
            )
        configured = tempfile.mkdtemp(prefix="storeroom-ckpt-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused location under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/storeroom-{name}-{uuid.uuid4().hex[:12]}"


def table_path(root: str, name: str) -> str:
    """Location of a stored table under ``root``: ``<root>/<name>.parquet`` if
    present, else ``<root>/<name>``."""
    candidate = f"{root.rstrip('/')}/{name}.parquet"
    return candidate if path_kind(candidate) else f"{root.rstrip('/')}/{name}"


def path_kind(path: str) -> str | None:
    """"file", "folder" or None if there is nothing, asked of the file system that Spark reads ``path`` from."""
    spark = SparkSession.active()
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = where.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).globStatus(where)
    if not found:
        return None
    return "folder" if found[0].isDirectory() else "file"
