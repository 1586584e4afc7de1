"""What the columns of a table hold, before anyone relies on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def column_profile(df: DataFrame) -> DataFrame:
    """One row per column: missing, blank and distinct values, number range and most frequent value.

    Every value becomes a (column, text) pair and is counted before the shuffle, so
    a value that most rows share is one row of each task. All figures are exact.
    An empty table has a row per column too.
    """
    texts = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    numbers = {f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)}

    def name(column: str, measure: str) -> str:
        return f"{measure}.{column}"

    measures = []
    for c in df.columns:
        value = F.col(f"`{c}`")
        number = F.when(~F.isnan(value.cast("double")), value.cast("double")) if c in numbers else F.lit(None).cast("double")
        blank = value.rlike(r"^(?U:\s)*$") if c in texts else F.lit(False)
        measures += [F.count_if(value.isNull()).alias(name(c, "nulls")), F.count_if(blank).alias(name(c, "blanks"))]
        measures += [F.min(number).alias(name(c, "min")), F.max(number).alias(name(c, "max"))]
    fields = {"nulls": "nulls", "blanks": "blanks", "min": "min_number", "max": "max_number"}
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), *[F.col(f"`{name(c, m)}`").alias(out) for m, out in fields.items()]) for c in df.columns])
    whole = df.agg(*measures).select(F.explode(rows).alias("row")).select("row.*")

    def as_text(c: str):
        value = F.col(f"`{c}`")
        if isinstance(df.schema[c].dataType, T.TimestampType):
            value = F.unix_micros(value)
        return (value + 0 if c in numbers else value).cast("string")  # adding 0 makes one value of 0.0 and -0.0

    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("name"), as_text(c).alias("text")) for c in df.columns])).alias("pair")
    values = df.select(pairs).filter("pair.text is not null").groupBy("pair.name", "pair.text").agg(F.count(F.lit(1)).alias("rows"))
    best = F.min(F.struct((-F.col("rows")).alias("least"), "text")).alias("best")
    counted = values.groupBy(F.col("name").alias("_name")).agg(F.count(F.lit(1)).alias("distinct_values"), best)
    return whole.join(counted, F.col("column_name") == F.col("_name"), "left").select(
        "column_name",
        "nulls",
        "blanks",
        F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"),
        F.when(F.col("column_name").isin(*texts), F.col("best.text")).alias("top_text"),
        F.coalesce(-F.col("best.least"), F.lit(0)).alias("top_count"),
        "min_number",
        "max_number",
    )
