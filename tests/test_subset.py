from marketlens.operators import subset
from marketlens.plans.warehouse import Warehouse
from marketlens.sources import read_raw_tables
from tests.rows import customer, item, order, payment, product, raw_table, raw_tables, review, seller


def test_seed_falls_back_to_all_orders_only_when_none_is_delivered(spark):
    none_delivered = raw_table(spark, "order_headers", [order("b", "c", "shipped"), order("a", "c", "canceled")])
    assert [r.order_id for r in subset.seed_orders(none_delivered).collect()] == ["a", "b"]
    two_delivered = raw_table(
        spark, "order_headers", [order("z", "c"), order("y", "c"), order("a", "c", "shipped"), order("m", "c", "Delivered")]
    )
    assert [r.order_id for r in subset.seed_orders(two_delivered, n=40).collect()] == ["y", "z"]
    assert [r.order_id for r in subset.seed_orders(two_delivered, n=1).collect()] == ["y"]


def test_subset_keeps_related_rows_and_adds_no_orphans(spark):
    raw = raw_tables(
        spark,
        customers=[customer("c1", "u1"), customer("c2", "u2")],
        order_headers=[order("o1", "c1"), order("o2", "c2", "shipped")],
        order_items=[item("o1", "1"), item("o1", "1"), item("o2", "1", product_id="p2", seller_id="s2")],
        payments=[payment("o1", "1"), payment("o2", "1")],
        reviews=[review("r1", "o1"), review("r2", "o2")],
        products=[product("p1"), product("p2")],
        sellers=[seller("s1"), seller("s2")],
        category_translation=[{"product_category_name": "x", "product_category_name_english": "y"}],
    )
    kept = subset.consistent_subset(raw, subset.seed_orders(raw["order_headers"]))
    counts = {name: df.count() for name, df in kept.items()}
    assert counts == {
        "customers": 1,
        "order_headers": 1,
        "order_items": 2,
        "products": 1,
        "sellers": 1,
        "payments": 1,
        "reviews": 1,
        "category_translation": 1,
    }
    small = Warehouse(type(raw)(kept))
    orphans = small.fact_order_items.join(small.fact_orders, "order_id", "left_anti").count()
    assert orphans == 0
    keys = subset.subset_keys(kept).collect()
    assert ("order_items", "o1") in [tuple(k) for k in keys] and len(keys) == sum(counts.values())


def test_each_large_table_is_read_once(spark, data_dir):
    raw = read_raw_tables(spark, f"{data_dir}/odd")
    kept = subset.consistent_subset(raw, subset.seed_orders(raw["order_headers"], 12))
    for name in ("order_items", "order_headers"):
        assert not [f for f in kept[name].inputFiles() if f"{name}.parquet" in f]
