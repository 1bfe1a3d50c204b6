from marketlens.operators import quality
from marketlens.plans.warehouse import Warehouse
from tests.rows import customer, item, order, payment, product, raw_tables, review, seller


def _clean(**changes):
    tables = dict(
        customers=[customer("c1", "u1"), customer("c2", "u2")],
        order_headers=[
            order("o1", "c1", delivered="2018-01-05 00:00:00"),
            order("o2", "c2", "shipped"),
        ],
        order_items=[item("o1", "1"), item("o2", "1", product_id="p2", seller_id="s2")],
        payments=[payment("o1", "1"), payment("o2", "1")],
        reviews=[review("r1", "o1"), review("r2", "o2", "1")],
        products=[product("p1"), product("p2", "other")],
        sellers=[seller("s1"), seller("s2")],
        category_translation=[{"product_category_name": "cat_local", "product_category_name_english": "local"}],
    )
    tables.update(changes)
    return tables


def _failures(spark, **changes):
    report = quality.quality_report(Warehouse(raw_tables(spark, **_clean(**changes))).tables())
    return {(r.table_name, r.column_name, r.check_name): r.failures for r in report.collect() if r.failures}


def test_all_thirty_checks_pass_on_clean_data(spark):
    report = quality.quality_report(Warehouse(raw_tables(spark, **_clean())).tables()).collect()
    assert len(report) == 30
    assert all(r.passed for r in report)


def test_each_kind_of_defect_is_reported(spark):
    base = _clean()
    failures = _failures(
        spark,
        products=base["products"] + [product("p1")],
        order_headers=base["order_headers"] + [order("o3", "ghost"), order("o4", "c1", "Delivered")],
        order_items=base["order_items"] + [item("o3", "1")],
        reviews=base["reviews"] + [review("r3", "o4", "7")],
    )
    assert failures[("stg_products", "product_id", "unique")] == 1
    assert failures[("dim_products", "product_id", "unique")] == 1
    # The repeated product row doubles both items of product p1 (o1/1 and o3/1).
    assert failures[("fact_order_items", "item_key", "unique")] == 2
    assert failures[("fact_order_items", "order_id", "relationships")] == 2
    assert failures[("fact_orders", "order_status", "accepted_values")] == 1
    assert failures[("fact_reviews", "score", "accepted_range")] == 1


def test_null_keys_fail_not_null_but_not_unique(spark):
    base = _clean()
    failures = _failures(spark, customers=base["customers"] + [customer("", "u9"), customer(None, "u8")])
    assert failures == {("stg_customers", "customer_id", "not_null"): 2, ("dim_customers", "customer_id", "not_null"): 2}


def test_single_checks_return_the_violations(spark):
    df = spark.createDataFrame([("a", 1), ("a", 7), (None, None), ("b", 3)], "k string, v int")
    assert [tuple(r) for r in quality.check_unique(df, "k").collect()] == [("a", 2)]
    assert quality.check_not_null(df, "k").count() == 1
    assert [r.v for r in quality.check_range(df, "v", 1, 5, "v IS NOT NULL").collect()] == [7]
    assert [tuple(r) for r in quality.check_accepted_values(df, "k", ["a"]).collect()] == [("b", 1)]
    parent = spark.createDataFrame([("a",)], "key string")
    assert [r.k for r in quality.check_relationship(df, "k", parent, "key").collect()] == ["b"]


def test_non_empty_and_reconciliation(spark):
    w = Warehouse(raw_tables(spark, **_clean()))
    rows = {r.table_name: r for r in quality.check_not_empty({"daily_sales": w.daily_sales, "empty": w.daily_sales.limit(0)}).collect()}
    assert rows["daily_sales"].passed and not rows["empty"].passed
    reconciled = quality.reconcile_revenue(w.daily_sales, w.category_sales).first()
    assert reconciled.passed and str(reconciled.difference) == "0.00"
