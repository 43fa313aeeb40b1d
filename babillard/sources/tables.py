"""Parquet tables of one dataset folder, read with their declared schemas."""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from babillard.schema import TABLES


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` (``forum_posts``, ``feed_lines``, ``topic_pages``,
    ``index_pages`` or ``bookmarks``) from ``folder`` with its fixed schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(folder, name))


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Read table ``name`` of ``folder`` as a stream of files.

    The stream picks up ``name.parquet``, be it a file or a folder of part
    files, and anything later that matches ``name*.parquet`` in the same
    folder, in arrival order."""
    reader = spark.readStream.schema(TABLES[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{folder.rstrip('/')}/{name}*.parquet")


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def write_version(df: DataFrame, table: str, tag: str | None = None) -> str:
    """Replace table ``table`` atomically: the rows go to a new version folder
    whose ``_SUCCESS`` marker is written last, and readers only ever open the
    newest complete version.  ``tag`` (no ``-``) is recorded in the version's
    name.  Returns the version's path."""
    version = f"{table.rstrip('/')}/version={time.time_ns():020d}-{tag or uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(version)
    return version


def latest_version(spark: SparkSession, table: str) -> str | None:
    """Path of the newest complete version of ``table`` (None if none)."""
    fs, root = _hadoop_fs(spark, table.rstrip("/"))
    if not fs.exists(root):
        return None
    names = sorted(
        (s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory()), reverse=True
    )
    for name in names:
        if name.startswith("version=") and fs.exists(
            spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table.rstrip('/')}/{name}/_SUCCESS")
        ):
            return f"{table.rstrip('/')}/{name}"
    return None


def read_latest(spark: SparkSession, table: str, schema) -> DataFrame | None:
    """The newest complete version of ``table``, or None when it has none."""
    path = latest_version(spark, table)
    return None if path is None else spark.read.schema(schema).parquet(path)


def latest_epoch(spark: SparkSession, path: str, before: int | None = None) -> str | None:
    """The last of the folders ``epoch=<20 digits>`` below ``path`` (None if none),
    given ``before`` the last one with a smaller number."""
    fs, root = _hadoop_fs(spark, path.rstrip("/"))
    if not fs.exists(root):
        return None
    names = [s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory()]
    names = [name for name in names if name.startswith("epoch=") and (before is None or int(name[6:]) < before)]
    return f"{path.rstrip('/')}/{max(names)}" if names else None


def write_whole(df: DataFrame, path: str, source: str = "parquet", by: str | None = None) -> None:
    """Write ``df`` to the folder ``path``, in subfolders for each value of ``by``,
    unless it is there already.  The rows
    go to a hidden folder that gets its name at the end, so readers see all of
    them or none, and a repeated call adds nothing."""
    spark = df.sparkSession
    fs, target = _hadoop_fs(spark, path)
    if fs.exists(target):
        return
    hidden = f"{path.rsplit('/', 1)[0]}/.{uuid.uuid4().hex}"
    df.write.format(source).partitionBy(*([by] if by else [])).save(hidden)
    if not fs.rename(_hadoop_fs(spark, hidden)[1], target):
        raise OSError(f"cannot rename {hidden} to {path}")


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _hadoop_fs(spark, path)
    return bool(fs.exists(p))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file (a commit record)."""
    fs, p = _hadoop_fs(spark, path)
    fs.create(p, True).close()
