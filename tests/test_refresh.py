"""A refreshed warehouse equals one built from the newer export alone. Older exports are made up from the newer one."""

import pytest
from pyspark.sql import functions as F

from marketlens.plans import refresh
from marketlens.plans.refresh import counted_changes, refresh_warehouse, refreshed_tables
from marketlens.plans.warehouse import SERVING_TABLES, STAR_TABLES, Warehouse
from marketlens.sources import RawTables, read_raw_tables


def _rows(df):
    # Means of means depend on the order in which they are added up, in the last digit.
    return sorted((tuple(float(f"{v:.12g}") if isinstance(v, float) else v for v in row) for row in df.collect()), key=str)


def _older(raw):
    """The export without its last orders and reviews, and with other values here and there."""
    orders = raw["order_headers"].where("order_purchase_timestamp < '2018-06-01'")
    late = F.col("order_delivered_customer_date") >= "2018-05-20"
    orders = orders.withColumn("order_delivered_customer_date", F.when(~late, F.col("order_delivered_customer_date")))
    changed = {
        "order_headers": orders,
        "customers": raw["customers"].withColumn("customer_city", F.expr("if(customer_state = 'RJ', 'old town', customer_city)")).where("customer_state != 'AM' OR customer_state IS NULL"),
        "order_items": raw["order_items"].withColumn("price", F.expr("if(price LIKE '%7.90', '1.00', price)")),
        "products": raw["products"].where("product_weight_g != '500' OR product_weight_g IS NULL"),
        "sellers": raw["sellers"].where("seller_state != 'PR'"),
        "payments": raw["payments"].unionByName(raw["payments"].where("payment_type = 'voucher'")),
        "reviews": raw["reviews"].where("review_answer_timestamp < '2018-05-01'"),
        "category_translation": raw["category_translation"].where("product_category_name < 'm'"),
    }
    return RawTables({**raw, **changed})


def _check(spark, root, raw, old, report):
    """All tables equal a new build, and the report equals the multiset difference."""
    built, stored = Warehouse(raw), refreshed_tables(spark, root)
    assert set(stored) == {*STAR_TABLES, *SERVING_TABLES}
    for name in stored:
        expected = built.table(name).select(*stored[name].columns)
        assert _rows(stored[name]) == _rows(expected), name
    for name in STAR_TABLES:
        new, before = stored[name], Warehouse(old).table(name)
        assert report[name] == (new.count(), new.exceptAll(before).count(), before.exceptAll(new).count()), name


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_refresh_equals_a_build_of_the_newer_export(spark, data_dir, scratch, folder, monkeypatch):
    new = read_raw_tables(spark, f"{data_dir}/{folder}")
    old = _older(new)
    first = refresh_warehouse(spark, old, scratch).collect()
    assert all(r["row_count"] == r["added"] > 0 and r["removed"] == 0 for r in first)
    before = {name: _rows(df) for name, df in refreshed_tables(spark, scratch).items()}

    # Stopped when all tables but the log entry are stored: the former tables stay, and another run completes.
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(refresh, "append_entry", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        refresh_warehouse(spark, new, scratch)
    assert {name: _rows(df) for name, df in refreshed_tables(spark, scratch).items()} == before

    report = {r[0]: tuple(r[1:]) for r in refresh_warehouse(spark, new, scratch).collect()}
    _check(spark, scratch, new, old, report)
    again = refresh_warehouse(spark, new, scratch).collect()
    assert all(r["added"] == r["removed"] == 0 for r in again)


def test_only_tables_with_changed_inputs_are_stored_anew(spark, data_dir, scratch):
    raw = read_raw_tables(spark, f"{data_dir}/sf0.001")
    refresh_warehouse(spark, raw, scratch)
    _, before = refresh._last_version(spark, scratch)
    score = F.when(F.col("review_score") == "2", "1").otherwise(F.col("review_score"))
    refresh_warehouse(spark, RawTables({**raw, "reviews": raw["reviews"].withColumn("review_score", score)}), scratch)
    _, after = refresh._last_version(spark, scratch)
    changed = {name for name in after if after[name] != before[name]}
    assert changed == {"raw_reviews", "fact_reviews", "fact_orders", "orders_enriched", "category_sales"}


def test_changes_count_repeated_rows_singly(spark):
    old = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c")], "i int, t string")
    new = spark.createDataFrame([(1, "a"), (1, "a"), (1, "a"), (2, None), (4, None)], "i int, t string")
    assert _rows(counted_changes(old, new)) == [(1, "a", 1), (3, "c", -1), (4, None, 1)]
