"""Replace a stored table as a whole, even one that the new rows were read from.

The new version is written beside the old one and takes over its name when it
is complete. Nothing is deleted: the old version stays as ``<path>.before-<time>``
until someone removes it. A job that fails while it writes leaves the table
alone. Should it die just between the two renames, ``restore_table`` (called
before every replacement) gives the old version its name back.

On object stores a rename copies the files, so keep such tables there small or
in a table format with versions of its own.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _files(spark: SparkSession, path: str):
    """Hadoop's file system of a path, and the class of its paths."""
    jvm = spark.sparkContext._jvm
    make = jvm.org.apache.hadoop.fs.Path
    return make(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), make


def _rename(spark: SparkSession, source: str, target: str) -> None:
    files, make = _files(spark, source)
    if not files.rename(make(source), make(target)):
        raise OSError(f"could not rename {source} to {target}")


def restore_table(spark: SparkSession, path: str) -> bool:
    """Bring the latest old version back if the table itself is missing; tells whether there is a table now."""
    files, make = _files(spark, path)
    if files.exists(make(path)):
        return True
    found = files.globStatus(make(f"{path}.before-*"))
    versions = sorted(str(status.getPath().toString()) for status in found or [])
    if versions:
        _rename(spark, versions[-1], path)
    return bool(versions)


def replace_table(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Let ``write`` create a whole table in the new folder it is given, then put that in place of ``path``."""
    path = path.rstrip("/")
    now = f"{time.time_ns():020d}"
    fresh = f"{path}.next-{now}"
    write(fresh)
    if not restore_table(spark, path):
        _rename(spark, fresh, path)
        return
    old = f"{path}.before-{now}"
    _rename(spark, path, old)
    try:
        _rename(spark, fresh, path)
    except Exception:
        _rename(spark, old, path)
        raise


def rewrite_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` as a Parquet table in place of the one at ``path`` and read it back."""
    replace_table(df.sparkSession, path, lambda folder: df.write.partitionBy(*partition_by).parquet(folder))
    return df.sparkSession.read.schema(df.schema).parquet(path)
