"""Data-quality checks: uniqueness, not-NULL, relationships, accepted values and ranges.

Each check returns the violating rows (or values), so no rows means a pass.
``quality_report`` evaluates a rule set, by default the warehouse's 30
declared checks, into one row per check with its failure count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.matching import key_digest
from marketlens.schemas import ORDER_STATUSES


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """One row per non-NULL value that occurs more than once, with its count ``n``."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
    )


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where the column is NULL; the empty string passes."""
    return df.where(F.col(column).isNull())


def check_relationship(child: DataFrame, column: str, parent: DataFrame, key: str) -> DataFrame:
    """Child rows whose non-NULL key matches no parent row."""
    parent_keys = parent.select(F.col(key).alias(column))
    orphans = child.where(F.col(column).isNotNull()).join(parent_keys, column, "left_anti")
    return orphans.select(*child.columns)


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """One row per non-NULL value outside ``values`` (exact comparison), with its count ``n``."""
    return (
        df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def check_range(df: DataFrame, column: str, lo, hi, where: str | None = None) -> DataFrame:
    """Rows (after the optional ``where`` filter) whose value lies outside ``lo``..``hi`` inclusive."""
    rows = df.where(where) if where else df
    return rows.where(~F.col(column).between(lo, hi))


def check_not_empty(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table: ``table_name, row_count, passed`` where passing means it holds rows."""
    counts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts).withColumn("passed", F.col("row_count") > 0)


def reconcile_revenue(daily_sales_df: DataFrame, category_sales_df: DataFrame) -> DataFrame:
    """Delivered revenue in the daily and the category sales marts, their difference and whether they agree."""
    daily = daily_sales_df.agg(F.sum("revenue").cast("decimal(38,2)").alias("daily_total"))
    category = category_sales_df.agg(F.sum("revenue").cast("decimal(38,2)").alias("category_total"))
    return daily.crossJoin(category).select(
        "daily_total",
        "category_total",
        (F.col("daily_total") - F.col("category_total")).cast("decimal(38,2)").alias("difference"),
        (F.col("daily_total") == F.col("category_total")).alias("passed"),
    )


@dataclass(frozen=True)
class Rule:
    """One declared check on ``table.column``; ``params`` carries the parent, value list or bounds."""

    table: str
    column: str
    check: str
    params: Mapping = field(default_factory=dict)


def _unique_and_not_null(table: str, column: str) -> list[Rule]:
    return [Rule(table, column, "unique"), Rule(table, column, "not_null")]


# The warehouse's 30 declared checks.
DEFAULT_RULES: tuple[Rule, ...] = (
    *_unique_and_not_null("stg_orders", "order_id"),
    *_unique_and_not_null("stg_customers", "customer_id"),
    *_unique_and_not_null("stg_products", "product_id"),
    *_unique_and_not_null("dim_customers", "customer_id"),
    *_unique_and_not_null("dim_products", "product_id"),
    *_unique_and_not_null("dim_sellers", "seller_id"),
    *_unique_and_not_null("dim_date", "day"),
    *_unique_and_not_null("fact_order_items", "item_key"),
    Rule("fact_order_items", "product_id", "relationships", {"to": "dim_products", "field": "product_id"}),
    Rule("fact_order_items", "seller_id", "relationships", {"to": "dim_sellers", "field": "seller_id"}),
    Rule("fact_order_items", "order_id", "relationships", {"to": "fact_orders", "field": "order_id"}),
    *_unique_and_not_null("fact_orders", "order_id"),
    Rule("fact_orders", "customer_id", "relationships", {"to": "dim_customers", "field": "customer_id"}),
    Rule("fact_orders", "order_status", "accepted_values", {"values": ORDER_STATUSES}),
    *_unique_and_not_null("fact_reviews", "review_id"),
    Rule("fact_reviews", "score", "accepted_range", {"min": 1, "max": 5, "where": "score IS NOT NULL"}),
    Rule("fact_reviews", "order_id", "relationships", {"to": "fact_orders", "field": "order_id"}),
    Rule("orders_enriched", "order_id", "not_null"),
    Rule("daily_sales", "purchase_date", "not_null"),
    Rule("category_sales", "category", "not_null"),
)


def violations(rule: Rule, tables: Mapping[str, DataFrame]) -> DataFrame:
    """The rows a rule returns on ``tables``."""
    df = tables[rule.table]
    if rule.check == "unique":
        return check_unique(df, rule.column)
    if rule.check == "not_null":
        return check_not_null(df, rule.column)
    if rule.check == "relationships":
        return check_relationship(df, rule.column, tables[rule.params["to"]], rule.params["field"])
    if rule.check == "accepted_values":
        return check_accepted_values(df, rule.column, rule.params["values"])
    if rule.check == "accepted_range":
        return check_range(df, rule.column, rule.params["min"], rule.params["max"], rule.params.get("where"))
    raise ValueError(f"unknown check: {rule.check}")


def _key_counts(df: DataFrame, column: str) -> DataFrame:
    """Digests of the non-NULL values of a column, ``key``, and how many rows hold each, ``n``."""
    # A join on the keys adds this very filter, so with it here all rules share one shuffle of a column.
    return df.select(key_digest(column).alias("key")).where("key IS NOT NULL").groupBy("key").agg(F.count(F.lit(1)).alias("n"))


def _failures(rule: Rule, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row: how many rows ``violations`` returns, as ``failures``.

    Keys are counted by digest, once for all rules that compare the same column.
    """
    counts = F.count(F.lit(1)).alias("failures")
    if rule.check == "unique":
        return _key_counts(tables[rule.table], rule.column).where("n > 1").agg(counts)
    if rule.check == "relationships":
        # The condition on n keeps it, so that a uniqueness rule on the parents shares their shuffle.
        parents = _key_counts(tables[rule.params["to"]], rule.params["field"]).where("n > 0").select("key")
        orphans = _key_counts(tables[rule.table], rule.column).join(parents, "key", "left_anti")
        return orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("failures"))
    return violations(rule, tables).agg(counts)


def quality_report(tables: Mapping[str, DataFrame], rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """One row per rule: ``table_name, column_name, check_name, failures, passed``.

    ``failures`` is the number of rows the check returns. All rules evaluate in
    one job; scans and shuffles shared between rules are reused by the planner.
    Each rule stays a separate filter, so a not-NULL rule that the plan's own
    constraints already guarantee (a join key, say) is proven empty and pruned
    by the optimizer instead of being counted.
    """
    results = [
        _failures(rule, tables).select(
            F.lit(rule.table).alias("table_name"),
            F.lit(rule.column).alias("column_name"),
            F.lit(rule.check).alias("check_name"),
            "failures",
        )
        for rule in rules
    ]
    return reduce(DataFrame.unionByName, results).withColumn("passed", F.col("failures") == 0)
