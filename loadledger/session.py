"""Session settings and the shared working folder of a job.

Jobs that write intermediate tables, snapshots or streaming checkpoints put
them under the folder the cluster names in ``spark.checkpoint.dir``; that
folder must be on shared storage so that a lost executor or a restarted driver
finds them again.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a production session should carry; tests use the same.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "loadledger", **conf: str) -> SparkSession:
    """A session with the recommended settings; extra settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local session without the setting, a fresh folder under the system's
    temporary directory is used and registered; on a cluster the setting is
    required, because a machine-local folder would not survive an executor or
    driver loss.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example an HDFS or object-store folder) before running jobs"
        )
    root = tempfile.mkdtemp(prefix="loadledger-")
    sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the shared checkpoint root for one job run."""
    root = checkpoint_root(spark)
    path = f"{root}/loadledger/{purpose}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Write a small intermediate result to the shared checkpoint folder and
    cut its lineage, so that a result used twice is computed once and a lost
    executor does not send the job back to the raw log."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def materialize_table(df: DataFrame, purpose: str) -> DataFrame:
    """Write a log-sized intermediate result as Parquet to a new folder under
    the shared checkpoint root and read it back.  Compared with
    :func:`materialize`, the copy is columnar and compressed, and later reads
    prune columns and push filters into it; like it, the lineage is cut, so a
    lost executor re-reads the table instead of re-parsing the log."""
    spark = df.sparkSession
    path = work_dir(spark, purpose)
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    hpath, fs = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, on any Hadoop-compatible file system."""
    hpath, fs = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def list_subfolders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty if it is absent)."""
    hpath, fs = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def delete_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller itself has written in this run.  Paths
    that come from arguments, settings or data are not for this function."""
    hpath, fs = _fs(spark, path)
    fs.delete(hpath, True)
