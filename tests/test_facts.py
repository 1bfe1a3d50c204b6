from datetime import date

from marketlens.plans.warehouse import Warehouse
from tests.rows import customer, item, order, payment, product, raw_tables, review, seller


def test_payment_modes_are_independent_and_take_the_smallest_tie(spark):
    raw = raw_tables(
        spark,
        payments=[
            payment("o1", "1", "voucher", "2", "10.00"),
            payment("o1", "2", "credit_card", "10", "90.00"),
            payment("o2", "1", "voucher", "1", "5.00"),
            payment("o2", "2", "voucher", "3", "5.00"),
            payment("o2", "3", "credit_card", "3", "50.00"),
            payment("o3", "1", "", "", "1.00"),
        ],
    )
    got = {r.order_id: r for r in Warehouse(raw).order_payment_summary.collect()}
    assert (got["o1"].installments, got["o1"].payment_type, str(got["o1"].payment_value)) == (2, "credit_card", "100.00")
    assert (got["o2"].installments, got["o2"].payment_type) == (3, "voucher")
    assert (got["o3"].installments, got["o3"].payment_type) == (None, None)


def test_delivery_timing_compares_full_timestamps(spark):
    raw = raw_tables(
        spark,
        order_headers=[
            order("exact", "c", delivered="2018-01-10 00:00:00"),
            order("second_late", "c", delivered="2018-01-10 00:00:01"),
            order("night_of_estimate", "c", delivered="2018-01-10 00:59:00"),
            order("missing", "c", delivered=None),
        ],
    )
    got = {r.order_id: r for r in Warehouse(raw).order_delivery_timing.collect()}
    assert got["exact"].on_time is True
    assert got["second_late"].on_time is False
    assert got["night_of_estimate"].on_time is False
    assert got["missing"].on_time is None and got["missing"].delivery_days is None
    assert got["exact"].delivery_days == 8 and got["exact"].estimated_days == 8


def _one_order_with_children(spark):
    return raw_tables(
        spark,
        customers=[customer("c1", "u1")],
        order_headers=[order("o1", "c1", delivered="2018-01-05 10:00:00"), order("o2", "c1"), order("o9", "nobody")],
        order_items=[item("o1", "1", price="10.00", freight="1.00"), item("o1", "2", price="20.00", freight="2.00")],
        payments=[payment("o1", "1", value="11.00"), payment("o1", "2", value="11.00"), payment("o1", "3", value="11.00")],
        reviews=[review("r1", "o1", "5"), review("r2", "o1", "2")],
        products=[product("p1")],
        sellers=[seller("s1")],
    )


def test_fact_orders_summarise_children_before_joining(spark):
    w = Warehouse(_one_order_with_children(spark))
    rows = {r.order_id: r for r in w.fact_orders.collect()}
    assert set(rows) == {"o1", "o2"}
    o1 = rows["o1"]
    assert (str(o1.revenue), str(o1.freight), o1.item_count, str(o1.payment_value)) == ("30.00", "3.00", 2, "33.00")
    assert o1.avg_score == 3.5 and o1.purchase_date == date(2018, 1, 1) and o1.delivery_days == 4
    o2 = rows["o2"]
    assert (str(o2.revenue), o2.item_count, str(o2.payment_value), o2.installments) == ("0.00", 0, "0.00", 0)
    assert o2.payment_type is None and o2.avg_score is None


def test_fact_order_items_need_known_product_and_seller_but_not_order(spark):
    raw = raw_tables(
        spark,
        order_items=[
            item("o1", "1"),
            item("o1", "2", product_id="unknown"),
            item("o1", "3", seller_id="unknown"),
            item("ghost", "1"),
        ],
        products=[product("p1")],
        sellers=[seller("s1")],
    )
    got = sorted((r.order_id, r.item_id) for r in Warehouse(raw).fact_order_items.collect())
    assert got == [("ghost", 1), ("o1", 1)]


def test_one_review_id_on_two_orders_scores_both_and_keeps_one(spark):
    raw = raw_tables(
        spark,
        customers=[customer("c1", "u1")],
        order_headers=[order("o1", "c1"), order("o2", "c1")],
        reviews=[review("r1", "o2", "4"), review("r1", "o1", "4")],
    )
    w = Warehouse(raw)
    assert {r.order_id: r.avg_score for r in w.order_review_score.collect()} == {"o1": 4.0, "o2": 4.0}
    assert [(r.review_id, r.order_id) for r in w.fact_reviews.collect()] == [("r1", "o1")]


def test_dated_row_wins_and_an_orphan_winner_drops_the_review(spark):
    raw = raw_tables(
        spark,
        customers=[customer("c1", "u1")],
        order_headers=[order("o1", "c1")],
        reviews=[
            review("r1", "o1", "3", created=None),
            review("r1", "o1", "4", created="2018-01-12 00:00:00"),
            review("r2", "aaa_unknown", "5", created="2018-01-12 00:00:00"),
            review("r2", "o1", "5", created="2018-01-12 00:00:00"),
        ],
    )
    w = Warehouse(raw)
    dedup = {r.review_id: r for r in w.dedup_reviews.collect()}
    assert dedup["r1"].score == 4
    assert dedup["r2"].order_id == "aaa_unknown"
    assert [r.review_id for r in w.fact_reviews.collect()] == ["r1"]


def test_dedup_breaks_ties_by_answer_time_then_score(spark):
    raw = raw_tables(
        spark,
        reviews=[
            review("r1", "o1", "5", answered="2018-01-14 00:00:00"),
            review("r1", "o1", "2", answered="2018-01-13 00:00:00"),
            review("r2", "o1", "5", answered="2018-01-13 00:00:00"),
            review("r2", "o1", "", answered="2018-01-13 00:00:00"),
            review("r2", "o1", "3", answered="2018-01-13 00:00:00"),
        ],
    )
    got = {r.review_id: r.score for r in Warehouse(raw).dedup_reviews.collect()}
    assert got == {"r1": 2, "r2": 3}


def test_calendar_spans_every_day_and_is_empty_without_dates(spark):
    raw = raw_tables(
        spark,
        order_headers=[order("o1", "c", purchased="2020-02-28 23:00:00"), order("o2", "c", purchased="2020-03-01 01:00:00")],
    )
    days = Warehouse(raw).dim_date.orderBy("day").collect()
    assert [(d.day.isoformat(), d.weekday_name, d.quarter) for d in days] == [
        ("2020-02-28", "Friday", 1),
        ("2020-02-29", "Saturday", 1),
        ("2020-03-01", "Sunday", 1),
    ]
    assert Warehouse(raw_tables(spark)).dim_date.count() == 0
