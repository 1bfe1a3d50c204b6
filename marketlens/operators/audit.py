"""Profiling of the raw exports: NULLs, blanks and text that does not parse as its column's type."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.columns import TIME_PATTERN
from marketlens.schemas import RAW_SCHEMAS, RAW_TABLES

# Raw columns holding whole numbers (optionally signed).
INTEGER_COLUMNS = frozenset(
    {
        "order_item_id",
        "payment_sequential",
        "payment_installments",
        "review_score",
        "product_name_lenght",
        "product_description_lenght",
        "product_photos_qty",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    }
)

# Raw columns holding decimal amounts.
DECIMAL_COLUMNS = frozenset({"price", "freight_value", "payment_value", "product_weight_g"})

# Suffixes of raw columns holding times written as yyyy-MM-dd HH:mm:ss.
TIME_SUFFIXES = ("_timestamp", "_date", "_at")

INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def column_kind(name: str) -> str:
    """'time', 'integer', 'decimal' or 'text' for a raw column name."""
    if name in INTEGER_COLUMNS:
        return "integer"
    if name in DECIMAL_COLUMNS:
        return "decimal"
    if name.endswith(TIME_SUFFIXES):
        return "time"
    return "text"


def parses(value: Column, kind: str) -> Column:
    """Whether non-blank text parses as ``kind``; surrounding spaces make it fail."""
    if kind == "integer":
        return value.rlike(INTEGER_PATTERN)
    if kind == "decimal":
        return value.rlike(DECIMAL_PATTERN)
    if kind == "time":
        real_instant = F.try_to_timestamp(value, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()
        return value.rlike(TIME_PATTERN) & real_instant
    return F.lit(True)


def audit_table(df: DataFrame, table: str) -> DataFrame:
    """One row per column of one raw table: ``table_name, column_name, rows, nulls, blanks, unparseable``.

    All columns are profiled in one pass: a single global aggregate whose
    partial counts are merged after the scan.
    """
    columns = RAW_SCHEMAS[table].fieldNames()
    aggregates = [F.count(F.lit(1)).alias("rows")]
    for i, name in enumerate(columns):
        value = F.col(name)
        filled = value.isNotNull() & (value != F.lit(""))
        aggregates += [
            F.count_if(value.isNull()).alias(f"n{i}"),
            F.count_if(value == F.lit("")).alias(f"b{i}"),
            F.count_if(filled & ~parses(value, column_kind(name))).alias(f"u{i}"),
        ]
    totals = df.agg(*aggregates)
    per_column = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(f"n{i}").alias("nulls"),
                F.col(f"b{i}").alias("blanks"),
                F.col(f"u{i}").alias("unparseable"),
            )
            for i, name in enumerate(columns)
        ]
    )
    return totals.select(F.lit(table).alias("table_name"), "rows", F.inline(per_column)).select(
        "table_name", "column_name", "rows", "nulls", "blanks", "unparseable"
    )


def raw_value_audit(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Profile every column of the eight raw tables."""
    return reduce(DataFrame.unionByName, [audit_table(raw[name], name) for name in RAW_TABLES])
