"""A star schema: facts with numeric keys, and one row per key in each dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.enrich import dedup_dimension
from orderlake.operators.joins import salted_join


def keyed_dimension(facts: DataFrame, ids: Sequence[str], key: str, known: DataFrame | None = None) -> DataFrame:
    """One row per combination of ``ids`` in the facts or in ``known``, with a number ``key``.

    Other columns come from ``known``, null where it lacks the combination. Write the
    result before using it, since another run may number it differently.
    """
    values = facts.select(*ids)
    if known is not None:
        values = values.unionByName(known.select(*ids))
    distinct = values.dropna("all").distinct()
    if known is not None:
        distinct = distinct.join(dedup_dimension(known.dropna("any", subset=list(ids)), ids[0]), list(ids), "left")
    return distinct.select(F.monotonically_increasing_id().alias(key), "*")


def with_key(facts: DataFrame, dimension: DataFrame, ids: Sequence[str], key: str) -> DataFrame:
    """Add the number of each fact's dimension row; null where the ids are null."""
    renamed = dimension.select(key, *[F.col(c).alias(f"_dim_{c}") for c in ids])
    joined = salted_join(facts, renamed, [(c, f"_dim_{c}") for c in ids], "left", null_safe=len(ids) > 1)
    return joined.drop(*[f"_dim_{c}" for c in ids])


def date_key(time_column: str):
    """The UTC date of a time as the number yyyymmdd."""
    return F.date_format(F.to_date(time_column), "yyyyMMdd").cast("int")
