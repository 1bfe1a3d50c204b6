"""Raw rows set aside for the first reason that applies, down a chain of orphans. All rows are made up for the tests."""

from collections import Counter

from marketlens.operators.quarantine import graded_table, kept_tables, quarantine_rows
from marketlens.plans.warehouse import Warehouse
from marketlens.schemas import RAW_TABLES
from marketlens.sources import read_raw_tables
from tests.rows import customer, item, order, payment, product, raw_tables, review, seller


def _reasons(spark, folder, table, *columns):
    return sorted((tuple(r[c] for c in columns), r["reason"]) for r in graded_table(spark, folder, table).collect())


def test_rows_fall_down_a_chain_of_reasons(spark, scratch):
    raw = raw_tables(
        spark,
        customers=[customer("c1", "p1"), customer("c1", "p1"), customer("", "p2"), customer("c3", "p3")],
        products=[product("p1"), product("p2", weight="heavy"), product("p3", weight="")],
        sellers=[seller("s1")],
        order_headers=[
            order("o1", "c1"), order("o1", "c1"), order("o2", "gone"), order("o3", ""), order("o4", "c3", "Delivered"),
            order("o5", "c3", purchased="2018"), order("o6", "c3", purchased=""), order("", "c3", purchased="x"), order("o7", "c3", ""),
        ],
        order_items=[
            item("o1", "1"), item("o1", "2", "p2"), item("o1", "3", "p3"), item("o1", ""), item("o2", "1"), item("o4", "1"),
            item("o1", "4", seller_id="s9"), item("o1", "5", price="1,5"), *[item("o7", "1")] * 3,
        ],
        payments=[payment("o1", "1"), payment("o2", "1"), payment("o5", "1", value="")],
        reviews=[review("r1", "o1", "6"), review("r2", "o1", ""), review("r3", "o2", "1"), review("r4", "o1", "+5"), review("", "o1", None)],
    )
    report = {(r[0], r[1]): r[2] for r in quarantine_rows(raw, scratch + "/q").collect()}
    assert _reasons(spark, scratch + "/q", "order_headers", "order_id") == sorted([
        (("o1",), "kept"), (("o1",), "copy"), (("o2",), "orphan"), (("o3",), "orphan"), (("o4",), "bad_value"),
        (("o5",), "malformed"), (("o6",), "blank"), (("",), "malformed"), (("o7",), "kept"),
    ])
    assert _reasons(spark, scratch + "/q", "order_items", "order_id", "order_item_id") == sorted([
        (("o1", "1"), "kept"), (("o1", "2"), "orphan"), (("o1", "3"), "kept"), (("o1", ""), "malformed"), (("o2", "1"), "orphan"), (("o4", "1"), "orphan"),
        (("o1", "4"), "orphan"), (("o1", "5"), "malformed"), (("o7", "1"), "kept"), (("o7", "1"), "copy"), (("o7", "1"), "copy"),
    ])
    assert {k: v for k, v in report.items() if k[0] in ("payments", "reviews")} == {
        ("payments", "kept"): 1, ("payments", "orphan"): 2,
        ("reviews", "bad_value"): 1, ("reviews", "kept"): 2, ("reviews", "orphan"): 1, ("reviews", "blank"): 1,
    }
    assert kept_tables(spark, scratch + "/q")["category_translation"].count() == 0


def test_kept_rows_build_a_warehouse_and_no_row_is_lost(spark, data_dir, scratch):
    raw = read_raw_tables(spark, f"{data_dir}/odd")
    report = Counter()
    for r in quarantine_rows(raw, scratch + "/q").collect():
        report[r["table_name"]] += r["rows"]
    kept = kept_tables(spark, scratch + "/q")
    for table in RAW_TABLES:
        assert report[table] == raw[table].count()
        assert kept[table].exceptAll(raw[table]).count() == 0
    warehouse = Warehouse(kept)
    assert warehouse.fact_orders.count() == kept["order_headers"].count() > 0
    assert warehouse.fact_order_items.count() == kept["order_items"].count() > 0
