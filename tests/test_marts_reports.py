from marketlens.operators import metrics, reports
from marketlens.plans.warehouse import Warehouse
from tests.rows import customer, item, order, product, raw_tables, review, seller


def test_category_score_is_item_weighted_and_orders_are_distinct(spark):
    raw = raw_tables(
        spark,
        customers=[customer("c1", "u1")],
        order_headers=[order("o1", "c1"), order("o2", "c1"), order("o3", "c1", status="shipped")],
        order_items=[item("o1", "1"), item("o1", "2"), item("o2", "1"), item("o3", "1")],
        reviews=[review("r1", "o1", "5"), review("r2", "o2", "2")],
        products=[product("p1")],
        sellers=[seller("s1")],
    )
    row = Warehouse(raw).category_sales.first()
    assert (row.category, row.orders, row.avg_score, str(row.revenue), row.avg_price) == ("cat_local", 2, 4.0, "30.00", 10.0)


def _enriched_with_durations(spark, days):
    """Orders purchased at midnight and delivered ``d`` whole days (plus or minus an hour) later."""
    from datetime import datetime, timedelta

    orders, customers = [], []
    for i, d in enumerate(days):
        hours = d * 24 + 1 if d >= 0 else d * 24 - 1
        delivered = (datetime(2018, 1, 1) + timedelta(hours=hours)).strftime("%Y-%m-%d %H:%M:%S")
        orders.append(order(f"o{i}", f"c{i}", purchased="2018-01-01 00:00:00", delivered=delivered))
        customers.append(customer(f"c{i}", f"u{i}"))
    return Warehouse(raw_tables(spark, order_headers=orders, customers=customers)).orders_enriched


def test_histogram_has_61_bins_and_median_uses_the_same_population(spark):
    enriched = _enriched_with_durations(spark, [-1, 0, 1, 2, 60, 61])
    bins = reports.delivery_histogram(enriched).collect()
    assert len(bins) == 61 and sum(b.orders for b in bins) == 4
    assert {b.delivery_days: b.orders for b in bins if b.orders} == {0: 1, 1: 1, 2: 1, 60: 1}
    assert reports.delivery_median(enriched).first().median_days == 1.5


def test_median_of_empty_population_is_null(spark):
    enriched = _enriched_with_durations(spark, [-3, 70])
    assert reports.delivery_median(enriched).first().median_days is None


def test_repeat_rates_count_people_and_orders(spark):
    customers = [customer(f"c{i}", "a" if i < 3 else "b") for i in range(5)]
    orders = [order(f"o{i}", f"c{i}") for i in range(5)]
    enriched = Warehouse(raw_tables(spark, customers=customers, order_headers=orders)).orders_enriched
    people = metrics.repeat_customer_rate(enriched).first()
    assert (people.people, people.repeat_people, people.rate) == (2, 2, 1.0)
    assert reports.repeat_order_rate(enriched).first().rate == 0.6


def test_metrics_group_by_expressions(spark):
    from pyspark.sql import functions as F

    customers = [customer("c1", "a"), customer("c2", "a"), customer("c3", "b")]
    orders = [
        order("o1", "c1", purchased="2017-05-01 00:00:00"),
        order("o2", "c2", purchased="2018-05-01 00:00:00"),
        order("o3", "c3", purchased="2018-06-01 00:00:00"),
    ]
    enriched = Warehouse(raw_tables(spark, customers=customers, order_headers=orders)).orders_enriched
    got = {r.year: (r.people, r.repeat_people) for r in metrics.repeat_customer_rate(enriched, by=[F.year("purchase_date").alias("year")]).collect()}
    assert got == {2017: (1, 0), 2018: (2, 0)}


def test_top_n_orders_by_revenue_then_label(spark):
    df = spark.createDataFrame(
        [("b", 10), ("a", 10), ("c", 30), ("d", 1)], "category string, revenue int"
    )
    assert [r.category for r in reports.top_categories(df, n=3).collect()] == ["c", "a", "b"]


def test_running_share_reaches_one(spark):
    df = spark.createDataFrame([("a", 30), ("b", 10), ("c", 60)], "category string, revenue int")
    rows = reports.category_revenue_share(df).collect()
    assert [r.category for r in rows] == ["c", "a", "b"]
    assert abs(rows[-1].cumulative_share - 1.0) < 1e-12 and rows[0].share == 0.6
