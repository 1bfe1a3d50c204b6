"""The metric glossary: revenue, freight, orders, order value, delivery, on-time, score, repeat buyers, installments.

Each metric takes a DataFrame shaped like ``orders_enriched`` and optional
grouping columns ``by``; none adds a status filter, so callers filter by
status or period first. With no ``by`` the result is one row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import ratio

By = Sequence[str | Column]


def _grouped(df: DataFrame, by: By, *aggregates: Column) -> DataFrame:
    return df.groupBy(*by).agg(*aggregates) if by else df.agg(*aggregates)


def revenue(df: DataFrame, by: By = ()) -> DataFrame:
    """Sum of item prices, freight excluded."""
    return _grouped(df, by, F.sum("revenue").alias("revenue"))


def freight(df: DataFrame, by: By = ()) -> DataFrame:
    """Sum of shipping charges."""
    return _grouped(df, by, F.sum("freight").alias("freight"))


def order_count(df: DataFrame, by: By = ()) -> DataFrame:
    """Number of distinct orders."""
    return _grouped(df, by, F.countDistinct("order_id").alias("orders"))


def avg_order_value(df: DataFrame, by: By = ()) -> DataFrame:
    """Revenue over distinct orders, never a mean of daily means."""
    return _grouped(df, by, ratio(F.sum("revenue"), F.countDistinct("order_id")).alias("avg_order_value"))


def avg_delivery_days(df: DataFrame, by: By = ()) -> DataFrame:
    """Mean of the per-order whole delivery days, negative ones included."""
    return _grouped(df, by, F.avg("delivery_days").alias("avg_delivery_days"))


def on_time_rate(df: DataFrame, by: By = ()) -> DataFrame:
    """Mean of the 0/1 on-time flag, skipping NULLs, from 0 to 1."""
    return _grouped(df, by, F.avg("on_time").alias("on_time_rate"))


def avg_review_score(df: DataFrame, by: By = ()) -> DataFrame:
    """Mean of the per-order mean score, each reviewed order counting once."""
    return _grouped(df, by, F.avg("avg_score").alias("avg_review_score"))


def repeat_customer_rate(df: DataFrame, by: By = ()) -> DataFrame:
    """People with two or more orders over people with any order (``customer_unique_id``, NULL excluded).

    Orders are first counted per (group, person) with a partial aggregate, so
    a person with very many orders is reduced to one row per partition before
    any shuffle. A group whose orders all lack a person keeps a row with 0
    people and a NULL rate.
    """
    keyed = df.select(*by, "customer_unique_id")
    keys = keyed.columns[:-1]
    per_person = keyed.groupBy(*keys, "customer_unique_id").agg(F.count(F.lit(1)).alias("n"))
    person = F.col("customer_unique_id")
    people = F.count(person)
    repeat = F.count_if(person.isNotNull() & (F.col("n") > 1))
    return _grouped(per_person, keys, people.alias("people"), repeat.alias("repeat_people")).withColumn(
        "rate", ratio("repeat_people", "people")
    )


def avg_installments(df: DataFrame, by: By = ()) -> DataFrame:
    """Mean installments: per payment row given staged payments, per order's modal count given orders."""
    return _grouped(df, by, F.avg("installments").alias("avg_installments"))
