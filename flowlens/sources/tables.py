"""Reading the flow tables and choosing where a job may write."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Location of table `name` under `tables_dir` (a parquet file or folder)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one parquet table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_path(path: str) -> str:
    """A path the file stream source accepts for a table stored as one file or a folder.

    The file source lists a folder; a table kept as a single parquet file is
    matched through a glob on its own name instead.
    """
    if path.endswith("*") or "://" in path or os.path.isdir(path):
        return path
    return path.rstrip("/") + "*"


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    It is the cluster's `spark.checkpoint.dir`. Only a local session that has
    none gets a fresh folder under the system temporary directory.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running flowlens jobs")
        root = tempfile.mkdtemp(prefix="flowlens-")
        try:
            spark.conf.set("spark.checkpoint.dir", root)
        except Exception:
            pass
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of `job` under the shared work root."""
    path = os.path.join(work_root(spark), "flowlens", f"{job}-{uuid.uuid4().hex}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path
