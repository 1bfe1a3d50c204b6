"""Referentially consistent subsets: a small dataset cut from a large one without new orphans."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.schemas import DELIVERED, RAW_SCHEMAS, RAW_TABLES
from marketlens.session import run_together, stored
from marketlens.sources.raw import export_csv, read_raw_csv


def seed_orders(order_headers: DataFrame, n: int = 40, order_by: str = "order_id") -> DataFrame:
    """The first ``n`` delivered raw orders by ``order_by`` (binary text order).

    Falls back to all orders only when no order is delivered; it never tops
    up. One scan takes the top ``n`` with delivered orders first; the others
    among them go if there is any delivered one.
    """
    is_delivered = F.coalesce(F.col("order_status") == F.lit(DELIVERED), F.lit(False))
    first = order_headers.withColumn("_delivered", is_delivered).orderBy(F.desc("_delivered"), F.asc_nulls_last(order_by)).limit(n)
    # The window sees n rows.
    any_delivered = F.max("_delivered").over(Window.partitionBy(F.lit(0)))
    kept = first.withColumn("_any", any_delivered).where("_delivered OR NOT _any").drop("_delivered", "_any")
    return kept.orderBy(F.asc_nulls_last(order_by))


def consistent_subset(raw: Mapping[str, DataFrame], seed: DataFrame) -> dict[str, DataFrame]:
    """The seed orders and every raw row tied to them, as eight raw tables.

    Keeps the seed's customers, items, payments and reviews, then the products
    and sellers of the kept items; the category translation is kept whole.
    Semi-joins keep raw rows unchanged, repeated rows included, and every table
    keeps its raw columns in their order. The seed and the kept items are stored
    once, so that each large table is read a single time.
    """
    seed = stored(seed, "subset-seed")

    def tied(name: str, to: DataFrame, key: str) -> DataFrame:
        return raw[name].join(to.select(key), key, "left_semi").select(*RAW_SCHEMAS[name].fieldNames())

    items = stored(tied("order_items", seed, "order_id"), "subset-items")
    return {
        "customers": tied("customers", seed, "customer_id"),
        "order_headers": seed.select(*RAW_SCHEMAS["order_headers"].fieldNames()),
        "order_items": items,
        "products": tied("products", items, "product_id"),
        "sellers": tied("sellers", items, "seller_id"),
        "payments": tied("payments", seed, "order_id"),
        "reviews": tied("reviews", seed, "order_id"),
        "category_translation": raw["category_translation"],
    }


def export_sample(raw: Mapping[str, DataFrame], target: str, n: int = 40) -> dict[str, int]:
    """Write a consistent sample of ``n`` delivered orders as one CSV file per table; return the rows of each."""
    spark = raw["order_headers"].sparkSession
    kept = consistent_subset(raw, seed_orders(raw["order_headers"], n))

    def export(name: str) -> int:
        export_csv(kept[name], f"{target}/{name}.csv", single_file=True)
        return read_raw_csv(spark, f"{target}/{name}.csv", RAW_SCHEMAS[name]).count()

    return run_together({name: partial(export, name) for name in RAW_TABLES})


def subset_keys(subset: Mapping[str, DataFrame]) -> DataFrame:
    """One row per kept raw row: the table name and the row's first column."""
    parts = [
        subset[name].select(
            F.lit(name).alias("table_name"),
            F.col(RAW_SCHEMAS[name].fieldNames()[0]).alias("row_key"),
        )
        for name in RAW_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)
