"""Session settings and the shared work folder.

Jobs that write intermediate or published tables put them under the shared
folder the cluster names in ``spark.checkpoint.dir``. Each run takes a fresh,
uniquely named subfolder, so concurrent runs never collide and nothing has to
be deleted first.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job output: ``spark.checkpoint.dir`` of this session.

    On a cluster this setting must name storage every executor can reach.
    Only when it is unset and the session runs in local mode is a fresh
    temporary folder chosen (and registered as the checkpoint folder).
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="ledgerlake-")
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused folder path under the shared root for one run of one job."""
    return f"{shared_root(spark)}/ledgerlake/{purpose}-{uuid.uuid4().hex[:12]}"


def table_path(source_dir: str, name: str) -> str:
    """Path of a raw table stored as ``{name}.parquet`` in ``source_dir``."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"
