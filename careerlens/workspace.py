"""Where jobs write their own tables.

Every job that materializes something (a regional subset, a report, appended postings, a
fitted model) writes below the folder that the cluster names in ``spark.checkpoint.dir``, so
all executors see it and a lost executor can be replaced without losing the written rows.
When no checkpoint folder is configured and Spark runs in local mode, a fresh temporary
folder is registered as the checkpoint folder; on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, registering one in local mode if unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="careerlens-checkpoints-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder that no earlier run used, for one run of ``job``."""
    return f"{checkpoint_root(spark)}/careerlens/{job}-{uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def write_once(df, path: str, partition_by: list[str] | None = None) -> bool:
    """Write ``df`` as Parquet to ``path`` unless a committed copy is already there.

    The rows are written into a hidden staging folder next to ``path`` and renamed into place,
    so readers see the folder whole or not at all, and a repeated call (a replayed stream
    batch) leaves the first copy untouched.  Nothing is ever deleted.  Returns whether it wrote.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        return False
    parent, name = path.rstrip("/").rsplit("/", 1)
    staging = f"{parent}/_staging-{name}-{uuid.uuid4().hex}"
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(staging)
    fs, src = _fs(spark, staging)
    _, dst = _fs(spark, path)
    if not fs.rename(src, dst) and not path_exists(spark, path):
        raise OSError(f"could not commit {path}")
    return True


def latest_version(spark: SparkSession, folder: str, prefix: str = "v=") -> str | None:
    """The last committed ``<prefix>...`` subfolder of ``folder`` in name order, if any."""
    fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return None
    names = sorted(s.getPath().getName() for s in fs.listStatus(hpath)
                   if s.isDirectory() and s.getPath().getName().startswith(prefix))
    return f"{folder.rstrip('/')}/{names[-1]}" if names else None
