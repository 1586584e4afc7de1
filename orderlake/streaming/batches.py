"""Idempotent micro-batch output for ``foreachBatch`` jobs.

A ``foreachBatch`` step can run again for the same batch after a failure.
Writing each batch into its own ``batch_id=N`` partition with dynamic
partition overwrite makes the rerun replace exactly what the first attempt
of that same batch wrote, and nothing else, so no row is written twice.

A table that another stream reads must keep its files, since that stream
would take new ones for new rows. There a rerun adds only what is missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderlake.sources.tables import read_or_empty

BATCH_COLUMN = "batch_id"


def write_batch_partition(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Replace the ``batch_id`` partition of the table at ``path`` with ``df``.

    Parquet uses dynamic partition overwrite; Delta (where installed) uses
    ``replaceWhere`` on the batch id, which commits atomically.
    """
    writer = df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long")).write.mode("overwrite").partitionBy(BATCH_COLUMN)
    if fmt == "delta":
        writer = writer.option("replaceWhere", f"{BATCH_COLUMN} = {int(batch_id)}")
    else:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.format(fmt).save(path)


def complete_batch_partition(df: DataFrame, path: str, schema: T.StructType, batch_id: int, key: str, fmt: str = "parquet") -> None:
    """Append those rows of ``df`` that the ``batch_id`` partition lacks, by their unique ``key`` (which may be null).

    The first attempt of a batch finds nothing and writes all. After a crash that
    left some of its files, a rerun adds the rest, and readers that have
    met the earlier files meet no row twice. ``schema`` is that of the stored table.
    """
    if fmt == "delta":
        written = read_or_empty(df.sparkSession, path, schema, fmt).filter(F.col(BATCH_COLUMN) == batch_id)
    else:  # only this batch's folder is listed, however many came before
        written = read_or_empty(df.sparkSession, f"{path}/{BATCH_COLUMN}={batch_id}", schema, fmt)
    if not written.isEmpty():
        known = written.select(F.col(key).alias("_written_key"))
        df = df.join(known, df[key].eqNullSafe(known["_written_key"]), "left_anti")
    rows = df.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
    rows.write.format(fmt).mode("append").partitionBy(BATCH_COLUMN).save(path)
