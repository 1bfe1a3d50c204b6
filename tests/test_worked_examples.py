"""Reports on a marketplace of four orders, small enough to work out every figure by hand. All rows are made up.

ann buys in January: o1 (5 days, on time, score 5) and o2 (12 days, late, score 2).
bob buys o3 in February (one hour short of 3 days, on time, score 4), paid in two ways.
cy's o4 is still under way.
"""

import pytest

from marketlens.plans import queries
from marketlens.plans.warehouse import Warehouse
from tests.rows import customer, item, order, payment, product, raw_tables, review, seller, translation

THIRD = "0.3333333333333333"
TWO_THIRDS = "0.6666666666666666"

EXPECTED = {
    "stg_sellers": "s1 sao_paulo SP",
    "dim_sellers": "s1 sao_paulo SP",
    # date, orders, revenue, freight, items, revenue per order
    "daily_sales": "2018-01-10 1 30.00 3.00 2 30.0 | 2018-01-20 1 12.00 1.50 1 12.0 | 2018-02-05 1 30.00 3.00 1 30.0",
    # SP: (5 + 12) / 2 days
    "delivery_performance": "SP 2018-01-01 2 8.5 0.5 | RJ 2018-02-01 1 2.0 1.0",
    "monthly_revenue": "2018-01-01 42.00 2 | 2018-02-01 30.00 1",
    "top_states": "SP 42.00 | RJ 30.00",
    "review_score_distribution": "2 1 | 4 1 | 5 1 | None 1",
    # o3 was paid by card and voucher once each: the smaller name counts.
    "orders_by_payment_type": "credit_card 3 | boleto 1",
    "payment_type_share": "credit_card 3 0.75 | boleto 1 0.25",
    # The metrics count o4 as well: 10 + 20 + 12 + 30 + 10.
    "metric_revenue": "2018 82.00",
    "metric_freight": "2018 8.50",
    "metric_order_count": "2018 4",
    "metric_avg_order_value": "2018 20.5",
    "metric_avg_delivery_days": "2018 6.333333333333333",
    "metric_on_time_rate": f"2018 {TWO_THIRDS}",
    "metric_avg_review_score": "2018 3.6666666666666665",
    # Payments: (2 + 1 + 3 + 1 + 1) / 5; orders: (2 + 1 + 1 + 1) / 4.
    "metric_avg_installments": "2018 1.6 1.25",
    "dataset_volume": "4 5 3 2 2018-01-10 2018-02-06",
    "review_satisfaction": f"3.6666666666666665 {THIRD} {TWO_THIRDS} {THIRD}",
    "monthly_kpis": "2018-01-01 2 42.00 4.50 21.0 8.5 0.5 3.5 | 2018-02-01 1 30.00 3.00 30.0 2.0 1.0 4.0",
    "seller_performance": f"s1 4 3 72.00 7.50 3.6666666666666665 {TWO_THIRDS}",
    "category_monthly_sales": "home 2018-01-01 20.00 1 1 | home 2018-02-01 30.00 1 1 | beauty 2018-01-01 22.00 2 2",
    "score_by_delivery_timeliness": "1 2 4.5 0.0 | 0 1 2.0 1.0",
    "customer_order_history": "ann 2 2 2018-01-10 2018-01-20 42.00 True | bob 1 1 2018-02-05 2018-02-05 30.00 False | cy 1 0 2018-02-06 2018-02-06 0.00 False",
    "cohort_retention": "2018-01-01 0 1 1 1.0 | 2018-02-01 0 2 2 1.0",
    "payment_mix_by_month": "2018-01-01 credit_card 1 1 33.00 | 2018-01-01 boleto 1 1 13.50 | 2018-02-01 voucher 1 1 13.00 | 2018-02-01 credit_card 2 2 31.00",
    "review_response_times": "2018-01-01 4 1.0 0",
    # Days to the estimate less days to delivery: 9 - 5 and 9 - 12 for SP, 4 - 2 for RJ.
    "delivery_estimate_slack": "SP 2 0.5 1 | RJ 1 2.0 0",
    "order_status_by_month": "2018-01-01 delivered 2 | 2018-02-01 delivered 1 | 2018-02-01 shipped 1",
    "seller_customer_lanes": "SP RJ 1 1 3.00 3.0 2.0 1.0 | SP SP 3 2 4.50 1.5 8.5 0.5",
}


@pytest.fixture(scope="module")
def warehouse(spark):
    raw = raw_tables(
        spark,
        customers=[customer("c1", "ann"), customer("c2", "ann"), customer("c3", "bob", "rj"), customer("c4", "cy", "MG")],
        order_headers=[
            order("o1", "c1", purchased="2018-01-10 10:00:00", delivered="2018-01-15 10:00:00", estimated="2018-01-20 00:00:00"),
            order("o2", "c2", purchased="2018-01-20 12:00:00", delivered="2018-02-01 13:00:00", estimated="2018-01-30 00:00:00"),
            order("o3", "c3", purchased="2018-02-05 09:00:00", delivered="2018-02-08 08:00:00", estimated="2018-02-10 00:00:00"),
            order("o4", "c4", "shipped", purchased="2018-02-06 09:00:00", estimated="2018-02-20 00:00:00"),
        ],
        order_items=[
            item("o1", "1", "p1", price="10.00", freight="1.00"), item("o1", "2", "p2", price="20.00", freight="2.00"),
            item("o2", "1", "p1", price="12.00", freight="1.50"), item("o3", "1", "p2", price="30.00", freight="3.00"),
            item("o4", "1", "p1", price="10.00", freight="1.00"),
        ],
        products=[product("p1", "beleza"), product("p2", "casa")],
        sellers=[seller("s1", "sp")],
        payments=[
            payment("o1", "1", installments="2", value="33.00"), payment("o2", "1", "boleto", value="13.50"),
            payment("o3", "1", installments="3", value="20.00"), payment("o3", "2", "voucher", value="13.00"), payment("o4", "1", value="11.00"),
        ],
        reviews=[review("r1", "o1", "5"), review("r2", "o2", "2"), review("r3", "o3", "4"), review("r4", "o4", None)],
        category_translation=[translation("beleza", "beauty"), translation("casa", "home")],
    )
    return Warehouse(raw)


@pytest.mark.parametrize("name", EXPECTED)
def test_figures_worked_out_by_hand(spark, warehouse, monkeypatch, name):
    monkeypatch.setattr(queries, "_w", lambda *_: warehouse)
    rows = [" ".join(str(value).replace(" ", "_") for value in row) for row in getattr(queries, name)(spark, "").collect()]
    assert sorted(rows) == sorted(EXPECTED[name].split(" | "))
