"""File-level operations on job output through Hadoop's FileSystem API.

Only metadata moves: listing and renaming files never reads their contents
on the driver. Works on any Hadoop-compatible store the session can reach.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> list[tuple[str, int]]:
    """``(path, size)`` of the data files directly in ``folder`` (hidden and marker files skipped)."""
    fs, jpath = _fs(spark, folder)
    out = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isFile() and not name.startswith(("_", ".")) and name.endswith(suffix):
            out.append((status.getPath().toString(), status.getLen()))
    return sorted(out)


def list_dirs(spark: SparkSession, folder: str) -> list[str]:
    """Paths of the subfolders of ``folder``."""
    fs, jpath = _fs(spark, folder)
    return sorted(s.getPath().toString() for s in fs.listStatus(jpath) if s.isDirectory())


def rename(spark: SparkSession, source: str, target: str, mtime_ms: int | None = None) -> None:
    """Move a file within one file system, creating the target folder; optionally set its modification time."""
    fs, src = _fs(spark, source)
    _, dst = _fs(spark, target)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"could not rename {source} to {target}")
    if mtime_ms is not None:
        fs.setTimes(dst, mtime_ms, -1)


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a file or folder that the running job has made itself."""
    fs, jpath = _fs(spark, path)
    fs.delete(jpath, True)


def data_file_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """``path`` and ``length`` of all Parquet files below ``folder``, listed by Spark without opening them."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").option("recursiveFileLookup", "true")
    return files.load(folder).select("path", "length")
