"""Deduplication, modal payments and whole days against plain-Python versions on random small rows."""

from collections import Counter
from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketlens.plans.warehouse import Warehouse
from tests.rows import payment, raw_tables, review

IDS = st.sampled_from(["a", "b", "c", "", None])
TIMES = st.sampled_from(["2018-01-01 00:00:00", "2018-01-02 12:00:00", "2018-01-02 12:00:01", "", None])
SCORES = st.sampled_from(["1", "3", "5", "", None])


def _none(value):
    return None if value in ("", None) else value


def _rank(value):
    return (value is None, value if value is not None else "")


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(IDS, IDS, SCORES, TIMES, TIMES), min_size=1, max_size=12))
def test_review_deduplication_matches_brute_force(spark, rows):
    raw = raw_tables(spark, reviews=[review(r, o, s, created=c, answered=a) for r, o, s, c, a in rows])
    got = [
        (r.review_id, r.order_id, r.score, r.created_at and str(r.created_at), r.answered_at and str(r.answered_at))
        for r in Warehouse(raw).dedup_reviews.collect()
    ]
    staged = [(_none(r), _none(o), None if _none(s) is None else int(s), _none(c), _none(a)) for r, o, s, c, a in rows]
    expected = []
    for key in {row[0] for row in staged}:
        group = [row for row in staged if row[0] == key]
        expected.append(min(group, key=lambda row: (_rank(row[3]), _rank(row[1]), _rank(row[4]), _rank(row[2]))))
    assert sorted(got, key=repr) == sorted(expected, key=repr)


INSTALLMENTS = st.sampled_from(["1", "2", "10", "", None])
KINDS = st.sampled_from(["boleto", "credit_card", "voucher", "", None])


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["o1", "o2"]), INSTALLMENTS, KINDS), min_size=1, max_size=10))
def test_payment_modes_match_brute_force(spark, rows):
    raw = raw_tables(spark, payments=[payment(o, "1", k, i, "1.00") for o, i, k in rows])
    got = {r.order_id: (r.installments, r.payment_type) for r in Warehouse(raw).order_payment_summary.collect()}

    def mode(values):
        counts = Counter(v for v in values if v is not None)
        if not counts:
            return None
        top = max(counts.values())
        return min(v for v, n in counts.items() if n == top)

    expected = {}
    for order_id in {o for o, _, _ in rows}:
        group = [(i, k) for o, i, k in rows if o == order_id]
        expected[order_id] = (
            mode([None if _none(i) is None else int(i) for i, _ in group]),
            mode([_none(k) for _, k in group]),
        )
    assert got == expected


MOMENTS = st.datetimes(min_value=datetime(2016, 1, 1), max_value=datetime(2019, 1, 1))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(MOMENTS, MOMENTS), min_size=1, max_size=40))
def test_whole_days_match_truncated_elapsed_days(spark, pairs):
    from marketlens.functions import whole_days

    rows = [(a.replace(microsecond=0), b.replace(microsecond=0)) for a, b in pairs]
    df = spark.createDataFrame(rows, "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(whole_days("a", "b")).collect()]
    expected = [int((b - a).total_seconds() / 86400) for a, b in rows]
    assert got == expected
