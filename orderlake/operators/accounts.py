"""Customer accounts that belong to one person, and orders without the person behind them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.codec import encode_order_json, flatten_order, parse_order_json
from orderlake.operators.components import components
from orderlake.operators.joins import salted_join
from orderlake.schemas import ORDER_COLUMNS
from orderlake.sources.tables import stored


def _contacts() -> Column:
    """A row's email and phone in the form they are compared in; the first letter keeps the two apart."""
    email = F.regexp_replace(F.lower("email"), r"(?U)^\s+|\s+$", "")
    phone = F.regexp_replace("phone", "[^0-9]", "")
    given = [F.when(value != "", F.concat(F.lit(kind), value)) for kind, value in (("e", email), ("p", phone))]
    return F.array_compact(F.array(*given))


def account_groups(customers: DataFrame) -> DataFrame:
    """The accounts of each person: linked, directly or through others, by an equal email or phone.

    Every account is linked to the smallest one that has the same contact, not
    to all of them, so a contact that very many accounts share costs one link each.
    """
    accounts = customers.select("customer_id").distinct()
    used = stored(customers.select("customer_id", F.explode(_contacts()).alias("contact")).distinct(), "contacts")
    first = used.groupBy(F.col("contact").alias("_contact")).agg(F.min("customer_id").alias("_first"))
    links = salted_join(used, first, [("contact", "_contact")]).select(F.col("customer_id").alias("a"), F.col("_first").alias("b"))
    group = F.coalesce("component", "customer_id").alias("group_id")
    grouped = accounts.join(components(links), F.col("customer_id") == F.col("node"), "left").select("customer_id", group)
    sizes = grouped.groupBy(F.col("group_id").alias("_group")).agg(F.count(F.lit(1)).alias("accounts"))
    return salted_join(grouped, sizes, [("group_id", "_group")]).drop("_group")


def _marked(rows: DataFrame, requests: DataFrame, customer: Column) -> DataFrame:
    """Add ``_erase``: whether a row belongs to one of the customers in ``requests``."""
    ids = requests.select(F.col("customer_id").alias("_asked")).distinct()
    found = salted_join(rows.withColumn("_customer", customer), ids, [("_customer", "_asked")], "left")
    return found.withColumn("_erase", F.col("_asked").isNotNull()).drop("_customer", "_asked")


def unnamed_orders(orders: DataFrame, requests: DataFrame) -> DataFrame:
    """Orders in which the customers of ``requests`` are null; all else, and so every sales figure, stays."""
    marked = _marked(orders, requests, F.col("customer_id"))
    return marked.withColumn("customer_id", F.when(~F.col("_erase"), F.col("customer_id"))).select(*orders.columns)


def customer_in_text(line: str) -> Column:
    """The customer that a line names, whole or broken, however the field's name is cased."""
    return F.regexp_extract(line, r'(?i)"customer_id"\s*:\s*"([^"]*)"', 1)


def unnamed_archive(archive: DataFrame, requests: DataFrame) -> DataFrame:
    """Archived lines without the customers of ``requests``.

    An order keeps its 14 fields except the customer; further fields, such as free
    notes, may name a person and go. A broken line that still names the customer
    becomes blank, since it can't give an order, so no line changes its number. An id
    that the break cuts off can't be recognised and stays.
    """
    sent = F.try_variant_get(parse_order_json("line")["customer_id"], "$", "string")
    marked = _marked(archive, requests, F.coalesce(sent, customer_in_text("line")))
    marked = marked.withColumn("_order", parse_order_json(F.when(F.col("_erase"), F.col("line"))))
    keep = (*[F.col(c).alias(f"_kept_{c}") for c in archive.columns], "_erase", F.col("_order").isNotNull().alias("_whole"))
    fields = flatten_order(marked, "_order", keep=keep).withColumn("customer_id", F.lit(None).cast("string"))
    # JSON has no NaN or Infinity; the order parser reads them as bare words.
    encoded = F.regexp_replace(encode_order_json(fields, ORDER_COLUMNS), r'("(?:price|total_amount|latitude|longitude)":)"(NaN|-?Infinity)"', "$1$2")
    line = F.when(~F.col("_erase"), F.col("_kept_line")).when(F.col("_whole"), encoded).otherwise(F.lit(""))
    return fields.select(*[(line if c == "line" else F.col(f"_kept_{c}")).alias(c) for c in archive.columns])
