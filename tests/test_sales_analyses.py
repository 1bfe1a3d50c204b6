"""Baskets, prices, subtotals, comment words, payments and forecasts on rows made up for the tests, and on whole tables."""

import datetime as dt
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from marketlens.functions import month_start
from marketlens.operators import analytics, baskets, comments, forecast, prices, staging, subtotals
from marketlens.operators.marts import delivered_category_items
from marketlens.plans import queries
from marketlens.plans.warehouse import Warehouse
from tests.rows import item, order, payment, raw_table, review


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_an_order_of_thousands_of_products_is_paired_in_tiles(spark):
    lines = [("big", f"p{i}") for i in range(2500)] + [("small", "p1"), ("small", "p2"), ("small", "p2"), ("one", "p1"), ("", "p1"), ("one", "")]
    df = spark.createDataFrame(lines, "order_id string, product_id string")
    pairs = baskets.bought_together(df, tile_products=400)
    assert pairs.agg(F.count("*"), F.countDistinct("product_a", "product_b"), F.count_if(F.col("product_a") >= F.col("product_b"))).first() == (2500 * 2499 // 2,) * 2 + (0,)
    assert _rows(pairs.where("product_a = 'p1' AND product_b = 'p2'")) == [("p1", "p2", 2, 3, 2, 2 * 3 / 6)]


@pytest.mark.parametrize("tile", [1, 2, 1000])
def test_pairs_do_not_depend_on_tiles(spark, tile):
    rng = random.Random(1)
    orders = {f"o{i}": {f"p{rng.randrange(9)}" for _ in range(rng.randint(1, 7))} for i in range(30)}
    expected = {}
    for products in orders.values():
        for pair in combinations(sorted(products), 2):
            expected[pair] = expected.get(pair, 0) + 1
    df = spark.createDataFrame([(o, p) for o, products in orders.items() for p in products], "order_id string, product_id string")
    assert {(r[0], r[1]): r[2] for r in baskets.bought_together(df, tile).collect()} == expected


def test_a_price_change_is_found_within_and_across_days(spark):
    times = ["2018-01-01 10:00:00", "2018-01-01 12:00:00", "2018-01-03 09:00:00", "2018-02-01 00:00:00"]
    orders = [order(f"o{i}", "c", purchased=t) for i, t in enumerate(times)] + [order("same time", "c", purchased=times[1])]
    items = [item("o0", "1", price="5.00"), item("o1", "1", price="6.00"), item("same time", "1", price="5.50"), item("o2", "1", price="5.50"), item("o3", "1", price="0.00")]
    items += [item("o3", "2", seller_id="other", price="9.00"), item("unknown", "1", price="7.00"), items[0]]
    found = prices.product_price_changes(staging.stg_order_items(raw_table(spark, "order_items", items)), staging.stg_orders(raw_table(spark, "order_headers", orders)))
    assert [(str(r["changed_at"]), str(r["previous_at"]), float(r["old_price"]), float(r["new_price"]), round(r["change"], 4)) for r in found.orderBy("changed_at").collect()] == [
        (times[1], times[0], 5.0, 5.5, 0.1),
        (times[3], times[2], 5.5, 0.0, -1.0),
    ]


def test_words_ignore_case_and_the_encoding_of_accents(spark):
    messages = [("r1", "1", "Não chegou, NÃO!"), ("r2", "5", "não ligo 2x"), ("r3", "4", "nao"), ("r4", None, "não"), ("r5", "1", "123 …"), ("r6", "2", None)]
    rows = [review(r, "o", score) | {"review_comment_message": text} for r, score, text in messages]
    staged = staging.stg_reviews(raw_table(spark, "reviews", rows), "review_comment_message")
    # Of three reviews with words, one is low.
    assert _rows(comments.complaint_words(staged)) == [("chegou", 1, 1, 3.0), ("ligo", 1, 0, 0.0), ("nao", 1, 0, 0.0), ("não", 2, 1, 1.5), ("x", 1, 0, 0.0)]


def test_payments_and_items_of_orders_found_in_one_table_only(spark):
    items = [item("a", "1", price="10.00", freight="1.50"), item("a", "1", price="10.00", freight="1.50"), item("b", "1", price="3.00", freight=""), item("even", "1"), item("", "1")]
    paid = [payment("a", "1", value="11.51"), payment("c", "1", value="2.00"), payment("c", "2", value="1.00"), payment("even", "1", value="11.00")]
    found = analytics.payment_reconciliation(raw_table(spark, "order_headers", [order("a", "x"), order("c", "x", "canceled")]), raw_table(spark, "order_items", items), raw_table(spark, "payments", paid))
    assert [tuple(map(str, r)) for r in found.orderBy("order_id").collect()] == [
        ("a", "delivered", "1", "1", "11.50", "11.51", "0.01"),
        ("b", "None", "1", "0", "3.00", "0.00", "-3.00"),
        ("c", "canceled", "0", "2", "0.00", "3.00", "3.00"),
    ]


def test_subtotals_equal_separate_queries_and_buyers_can_be_combined(spark, data_dir):
    w = Warehouse.from_folder(spark, f"{data_dir}/sf0.01")
    groups = subtotals.sales_subtotals(w.fact_order_items, w.dim_products, w.fact_orders, w.dim_customers).cache()
    people = w.dim_customers.join(w.fact_orders.select("order_id", "customer_id"), "customer_id").select("order_id", "customer_state", "customer_unique_id")
    items = delivered_category_items(w.fact_order_items, w.dim_products, w.fact_orders).join(people, "order_id").withColumn("month", month_start("purchase_date")).cache()
    for by in ([], ["month"], ["customer_state", "category"], ["month", "customer_state", "category"]):
        chosen = groups.where(" AND ".join(f"by_{c.removeprefix('customer_')} = {str(c in by).lower()}" for c in subtotals.GROUPS))
        exact = items.groupBy(*by).agg(F.sum("price").cast("decimal(38,2)").alias("revenue"), F.count("*").alias("items"))
        assert _rows(chosen.select(*by, "revenue", "items")) == _rows(exact)
    # Buyers of a quarter, from the summaries of its months.
    quarter = groups.where("by_month AND NOT by_state AND NOT by_category AND month BETWEEN '2018-01-01' AND '2018-03-01'")
    buyers = items.where("month BETWEEN '2018-01-01' AND '2018-03-01'").agg(F.countDistinct("customer_unique_id")).first()[0]
    assert subtotals.combined_buyers(quarter).first()[0] == pytest.approx(buyers, rel=0.05)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_forecasts_beat_repeating_the_last_weeks(spark, data_dir, folder):
    w = Warehouse.from_folder(spark, f"{data_dir}/{folder}")
    daily = forecast.category_daily_revenue(w.fact_order_items, w.dim_products, w.fact_orders).cache()
    last = w.fact_orders.agg(F.date_sub(F.max("purchase_date"), 28)).first()[0]
    ours = naive = 0.0
    for back in (0, 28, 56, 84):
        as_of = daily.select(F.date_sub(F.lit(last), back)).first()[0]
        found = forecast.forecast_category_sales(daily, as_of)
        assert found.where("forecast_revenue IS NULL OR forecast_revenue < 0").isEmpty()
        age = F.datediff("day", F.lit(as_of))
        actual = daily.groupBy("category").agg(F.sum(F.when(age.between(1, 28), F.col("revenue")).otherwise(0)).alias("next"), F.sum(F.when(age.between(-27, 0), F.col("revenue")).otherwise(0)).alias("before"))
        both = found.groupBy("category").agg(F.sum("forecast_revenue").alias("ours")).join(actual, "category")
        a, b = both.agg(F.sum(F.abs(F.col("ours") - F.col("next"))), F.sum(F.abs(F.col("before") - F.col("next")))).first()
        print(folder, back, round(a), round(b), round(a / b, 3))
        ours, naive = ours + a, naive + b
        assert a <= 1.2 * b
    assert ours < naive


def test_forecasts_read_nothing_after_their_day(spark, data_dir):
    folder, as_of = f"{data_dir}/odd", dt.date(2018, 3, 1)
    w = Warehouse.from_folder(spark, folder)
    daily = forecast.category_daily_revenue(w.fact_order_items, w.dim_products, w.fact_orders)
    past = forecast.forecast_category_sales(daily.where(F.col("day") <= as_of), as_of)
    assert _rows(queries.category_sales_forecast(spark, folder, as_of).select("category", "day", F.round("forecast_revenue", 6))) == _rows(past.select("category", "day", F.round("forecast_revenue", 6)))
