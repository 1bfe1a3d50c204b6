"""Approximate aggregates stay within their stated error of the exact figures."""

import math

from pyspark.sql import functions as F

from marketlens.functions import month_start
from marketlens.operators.marts import delivered
from marketlens.plans import queries
from marketlens.plans.warehouse import Warehouse


def test_distinct_buyer_estimates_are_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    enriched = Warehouse.from_folder(spark, folder).orders_enriched
    exact = dict(
        enriched.groupBy(month_start("purchase_date").alias("month"))
        .agg(F.countDistinct("customer_unique_id").alias("buyers"))
        .collect()
    )
    for row in queries.approx_buyers_by_month(spark, folder).collect():
        assert abs(row.buyers_estimate - exact[row.month]) <= 0.05 * exact[row.month]


def test_distinct_order_estimates_are_within_five_percent(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    exact = {r.category: (r.orders, r.revenue) for r in queries.category_sales(spark, folder).collect()}
    for row in queries.approx_category_orders(spark, folder).collect():
        orders, revenue = exact[row.category]
        assert row.revenue == revenue
        assert abs(row.orders_estimate - orders) <= 0.05 * orders


def test_quantiles_are_values_of_nearly_the_exact_rank(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    rows = delivered(Warehouse.from_folder(spark, folder).orders_enriched).where(F.col("delivery_days").isNotNull())
    by_state = {}
    for r in rows.select("customer_state", "delivery_days").collect():
        by_state.setdefault(r.customer_state, []).append(r.delivery_days)
    for row in queries.approx_delivery_quantiles(spark, folder).collect():
        values = sorted(by_state[row.customer_state])
        n = len(values)
        assert row.orders == n
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(rank - target) for rank in ranks) <= max(0.01 * n, 1)
