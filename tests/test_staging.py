import pytest

from marketlens.operators import staging
from tests.rows import item, order, product, raw_table, review, translation


def test_products_resolve_category_english_local_unknown(spark):
    products = raw_table(
        spark,
        "products",
        [product("p1", "beleza"), product("p2", "casa"), product("p3", "vazio"), product("p4", None), product("p5", "")],
    )
    names = raw_table(spark, "category_translation", [translation("beleza", "beauty"), translation("vazio", "")])
    got = {r.product_id: r.category for r in staging.stg_products(products, names).collect()}
    assert got == {"p1": "beauty", "p2": "casa", "p3": "vazio", "p4": "unknown", "p5": "unknown"}


def test_products_repeat_when_a_category_is_translated_twice(spark):
    products = raw_table(spark, "products", [product("p1", "beleza")])
    names = raw_table(spark, "category_translation", [translation("beleza", "beauty"), translation("beleza", "beauty")])
    assert staging.stg_products(products, names).count() == 2


def test_category_match_is_case_sensitive(spark):
    products = raw_table(spark, "products", [product("p1", "Beleza")])
    names = raw_table(spark, "category_translation", [translation("beleza", "beauty")])
    assert staging.stg_products(products, names).first().category == "Beleza"


def test_orders_type_times_and_keep_status_case(spark):
    orders = raw_table(spark, "order_headers", [order("o1", "c1", "Delivered", delivered=""), order("o2", "", "shipped")])
    rows = {r.order_id: r for r in staging.stg_orders(orders).collect()}
    assert rows["o1"].order_status == "Delivered"
    assert rows["o1"].delivered_at is None
    assert rows["o2"].customer_id is None
    assert str(rows["o1"].purchased_at) == "2018-01-01 10:00:00"


def test_orders_never_parse_approval_time(spark):
    row = order("o1", "c1")
    row["order_approved_at"] = "0000-00-00 00:00:00"
    assert staging.stg_orders(raw_table(spark, "order_headers", [row])).count() == 1
    assert staging.stg_orders(raw_table(spark, "order_headers", [row])).collect()[0].order_id == "o1"


def test_malformed_time_fails(spark):
    orders = raw_table(spark, "order_headers", [order("o1", "c1", delivered="yesterday")])
    with pytest.raises(Exception, match="cannot convert"):
        staging.stg_orders(orders).collect()


def test_blank_item_number_fails_but_blank_price_is_null(spark):
    blank_price = raw_table(spark, "order_items", [item("o1", "1", price="")])
    assert staging.stg_order_items(blank_price).first().price is None
    blank_number = raw_table(spark, "order_items", [item("o1", "")])
    with pytest.raises(Exception, match="cannot convert"):
        staging.stg_order_items(blank_number).collect()


def test_states_are_upper_cased_with_spaces_kept(spark):
    from tests.rows import customer

    customers = raw_table(spark, "customers", [customer("c1", "u1", state="sp "), customer("c2", "u2", state="")])
    got = {r.customer_id: r.customer_state for r in staging.stg_customers(customers).collect()}
    assert got == {"c1": "SP ", "c2": None}


@pytest.mark.parametrize("time", ["2018", "2018-03", "2018-01-01", "2018-01-01 5:7", "2018-01-01 10:00:00+05:00", "2018-01-01T10:00:00", " 2018-01-01 10:00:00", "2018-02-30 10:00:00"])
def test_times_that_are_not_written_in_full_fail(spark, time):
    for staged in (staging.stg_orders(raw_table(spark, "order_headers", [order("o", "c", purchased=time)])), staging.stg_reviews(raw_table(spark, "reviews", [review("r", "o", answered=time)]))):
        with pytest.raises(Exception, match="cannot convert"):
            staged.collect()
