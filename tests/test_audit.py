from marketlens.operators.audit import raw_value_audit
from tests.rows import item, order, raw_tables


def test_audit_counts_nulls_blanks_and_unparseable_values(spark):
    # Made-up malformed values for the test: an all-zero date, an impossible day, padded and comma decimals.
    orders = [
        order("o1", "c1") | {"order_approved_at": "0000-00-00 00:00:00"},
        order("o2", "c1") | {"order_approved_at": "2018-02-30 10:00:00"},
        order("o3", "c1") | {"order_approved_at": "2018-02-28 10:00:00"},
        order("o4", "") | {"order_approved_at": ""},
        order("o5", None) | {"order_approved_at": None},
    ]
    items = [
        item("o1", "1", price=" 10.00"),
        item("o1", "+2", price="10,5"),
        item("o1", "x", price="-3."),
        item("o1", "", price=".5"),
    ]
    report = raw_value_audit(raw_tables(spark, order_headers=orders, order_items=items)).collect()
    got = {(r.table_name, r.column_name): (r.rows, r.nulls, r.blanks, r.unparseable) for r in report}
    assert len(report) == 47
    assert got[("order_headers", "order_approved_at")] == (5, 1, 1, 2)
    assert got[("order_headers", "customer_id")] == (5, 1, 1, 0)
    assert got[("order_items", "order_item_id")] == (4, 0, 1, 1)
    assert got[("order_items", "price")] == (4, 0, 0, 2)
    assert got[("customers", "customer_id")] == (0, 0, 0, 0)
