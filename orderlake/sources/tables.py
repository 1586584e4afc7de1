"""Stored tables, read as batch or as a stream of appends."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from orderlake.schemas import TABLE_SCHEMAS
from orderlake.session import new_work_dir


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def table_pattern(tables_dir: str, name: str) -> str:
    """A path pattern that matches exactly one stored table, be it a file or a folder."""
    return f"{tables_dir.rstrip('/')}/{{{name}.parquet}}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one stored table (Parquet) by name."""
    return spark.read.parquet(table_path(tables_dir, name))


def table_stream_scan(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a table's existing files, then each later append, as a stream.

    File streams watch a folder; ``glob`` narrows it to some files in it, which
    is how a single stored file is streamed. Formats with their own log
    (``delta``) are passed through.
    """
    reader = spark.readStream.format(fmt)
    if fmt != "delta":
        reader = reader.schema(schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def stored_table_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Stream one stored table of a tables folder from its first row.

    A table is a single Parquet file or a folder of part files. File streams
    only accept a folder or a pattern, so the name is given as a pattern that matches nothing else.
    """
    return table_stream_scan(spark, table_pattern(tables_dir, name), TABLE_SCHEMAS[name])


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read a table a job wrote, with its declared schema; empty when nothing was ever written."""
    try:
        return spark.read.format(fmt).schema(schema).load(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def ensure_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    partition_by: tuple[str, ...] = (),
) -> None:
    """Create an empty table at ``path`` when there is none yet, so streams can start on it."""
    try:
        spark.read.format(fmt).schema(schema).load(path).limit(0).collect()
        return
    except AnalysisException:
        pass
    writer = spark.createDataFrame([], schema).write.format(fmt).mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a step's result under the shared folder and read it back.

    It cuts the lineage: when an executor is lost, later steps read the table
    again and the step itself isn't repeated.
    """
    path = f"{new_work_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
