"""Separate raw rows that the warehouse can't use, so that one bad row doesn't stop a load.

Each row is kept or set aside for the first reason that applies:

* ``malformed``: a column that staging converts holds text that doesn't parse.
* ``blank``: the table's first column, or the purchase time, is ''.
* ``copy``: all columns equal those of another row; one of the equal rows isn't a copy.
* ``bad_value``: an unknown order status, or a review score outside 1 to 5.
* ``orphan``: the row names a customer, product, seller or order without a kept row.

Orphans depend on what was kept before, so tables are stored parents first: an
order without a customer is set aside, and then so are its items.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.audit import column_kind, parses
from marketlens.operators.matching import key_digest, missing_keys, split_repeated
from marketlens.schemas import ORDER_STATUSES, RAW_SCHEMAS, RAW_TABLES
from marketlens.session import run_together
from marketlens.sources.raw import RawTables

KEPT = "kept"

# Raw columns that staging converts; others may hold any text.
CONVERTED_COLUMNS = {
    "order_headers": ("order_purchase_timestamp", "order_delivered_customer_date", "order_estimated_delivery_date"),
    "order_items": ("order_item_id", "price", "freight_value"),
    "products": ("product_weight_g",),
    "payments": ("payment_installments", "payment_value"),
    "reviews": ("review_score", "review_creation_date", "review_answer_timestamp"),
}

# For each table the columns that name a row of another table, and that table.
PARENTS = {
    "order_headers": {"customer_id": "customers"},
    "order_items": {"order_id": "order_headers", "product_id": "products", "seller_id": "sellers"},
    "payments": {"order_id": "order_headers"},
    "reviews": {"order_id": "order_headers"},
}

# Tables of one group have their parents in earlier groups.
_GROUPS = (("customers", "products", "sellers", "category_translation"), ("order_headers",), ("order_items", "payments", "reviews"))


def _any(conditions: list[Column]) -> Column:
    return reduce(Column.__or__, (F.coalesce(c, F.lit(False)) for c in conditions), F.lit(False))


def _own_reason(table: str) -> tuple[Column, Column]:
    """Reasons that a row gives by itself: those that come before ``copy``, and the one after."""
    malformed = [(F.col(c) != "") & ~parses(F.col(c), column_kind(c)) for c in CONVERTED_COLUMNS.get(table, ())]
    blank, bad = [F.col(RAW_SCHEMAS[table].fieldNames()[0]) == ""], []
    if table == "order_items":
        malformed.append(F.col("order_item_id") == "")  # staging has no blank line number
    if table == "order_headers":
        blank.append(F.col("order_purchase_timestamp") == "")
        bad.append(~F.col("order_status").isin("", *ORDER_STATUSES))
    if table == "reviews":
        bad.append(~F.col("review_score").try_cast("decimal(38,0)").between(1, 5))
    return F.when(_any(malformed), "malformed").when(_any(blank), "blank"), F.when(_any(bad), "bad_value")


def row_reasons(rows: DataFrame, table: str, kept: Mapping[str, DataFrame]) -> DataFrame:
    """The raw rows of ``table`` with ``reason``: 'kept', or why a row is set aside.

    ``kept`` holds the kept rows of the tables that this one refers to. Only
    rows that come more than once have to meet; they are counted on each
    partition before, however many there are.
    """
    columns = RAW_SCHEMAS[table].fieldNames()
    early, late = _own_reason(table)
    single, repeated = split_repeated(rows.select(*columns), *columns)
    counted = repeated.groupBy(*columns).agg(F.count("*").alias("_times"))
    each = single.withColumn("_copy", F.lit(1).cast("long")).unionByName(counted.select(*columns, F.explode(F.expr("sequence(1L, _times)")).alias("_copy")))
    reason = F.coalesce(early, F.when(F.col("_copy") > 1, "copy"), late)
    each = each.select(*columns, reason.alias("reason"))
    for column, parent in PARENTS.get(table, {}).items():
        known = kept[parent].select(F.col(RAW_SCHEMAS[parent].fieldNames()[0]).alias(column))
        missing = missing_keys(rows, known, column)
        each = each.join(missing, key_digest(column) == missing["_digest"], "left")
        orphan = F.col(column).isNull() | F.col("_digest").isNotNull()
        each = each.withColumn("reason", F.coalesce("reason", F.when(orphan, "orphan"))).drop("_digest")
    return each.select(*columns, F.coalesce("reason", F.lit(KEPT)).alias("reason"))


def graded_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """All rows of one table as ``quarantine_rows`` stored them, with their ``reason``."""
    schema = RAW_SCHEMAS[table].jsonValue()
    schema["fields"].append({"name": "reason", "type": "string", "nullable": True, "metadata": {}})
    return spark.read.schema(type(RAW_SCHEMAS[table]).fromJson(schema)).parquet(f"{folder}/{table}")


def kept_tables(spark: SparkSession, folder: str) -> RawTables:
    """The kept rows of all eight tables, text unchanged, ready for a build."""

    def read(table: str) -> DataFrame:
        return graded_table(spark, folder, table).where(F.col("reason") == KEPT).drop("reason")

    return RawTables({table: partial(read, table) for table in RAW_TABLES})


def quarantine_rows(raw: Mapping[str, DataFrame], folder: str) -> DataFrame:
    """Store each raw table in a new ``folder``, cut by reason, and report ``table_name, reason, rows``.

    Kept and set-aside rows lie in folders of their own, so reading one kind
    skips the other. No row is lost: a table's counts add up to its rows.
    """
    spark = raw["customers"].sparkSession
    kept = kept_tables(spark, folder)

    def store(table: str) -> int:
        row_reasons(raw[table], table, kept).write.partitionBy("reason").parquet(f"{folder}/{table}", compression="zstd")
        return 0

    for group in _GROUPS:
        run_together({table: partial(store, table) for table in group})
    counts = [graded_table(spark, folder, t).groupBy("reason").agg(F.count("*").alias("rows")).select(F.lit(t).alias("table_name"), "reason", "rows") for t in RAW_TABLES]
    return reduce(DataFrame.unionByName, counts)
