import os

from marketlens.streaming import (
    daily_orders_stream,
    ingest_raw_stream,
    read_latest_batch,
    review_monitor_result,
    review_monitor_stream,
)
from tests.rows import order, raw_table, review


def _arrive(spark, name, rows, source):
    raw_table(spark, name, rows).coalesce(1).write.mode("append").parquet(source)


def _paths(scratch):
    return (os.path.join(scratch, p) for p in ("source", "target", "checkpoint"))


def test_intake_survives_a_restart_without_loss_or_duplication(spark, scratch):
    source, target, checkpoint = _paths(scratch)
    first = [order(f"o{i}", "c") for i in range(3)]
    second = [order(f"o{i}", "c") for i in range(3, 5)]
    _arrive(spark, "order_headers", first, source)
    ingest_raw_stream(spark, source, target, checkpoint).awaitTermination()
    ingest_raw_stream(spark, source, target, checkpoint).awaitTermination()
    _arrive(spark, "order_headers", second, source)
    ingest_raw_stream(spark, source, target, checkpoint).awaitTermination()
    assert sorted(r.order_id for r in spark.read.parquet(target).collect()) == [f"o{i}" for i in range(5)]


def test_daily_counts_take_late_rows_into_their_own_date(spark, scratch):
    source, target, checkpoint = _paths(scratch)
    _arrive(spark, "order_headers", [order("o1", "c", purchased="2018-03-01 10:00:00")], source)
    daily_orders_stream(spark, source, target, checkpoint).awaitTermination()
    late = [order("o2", "c", purchased="2017-01-01 10:00:00"), order("o3", "c", purchased="2018-03-01 23:00:00")]
    _arrive(spark, "order_headers", late, source)
    daily_orders_stream(spark, source, target, checkpoint).awaitTermination()
    got = {(r.purchase_date.isoformat(), r.order_status): r.orders for r in read_latest_batch(spark, target).collect()}
    assert got == {("2018-03-01", "delivered"): 2, ("2017-01-01", "delivered"): 1}


def test_review_monitor_replaces_a_resent_review(spark, scratch):
    source, target, checkpoint = _paths(scratch)
    first = [
        review("r1", "o1", "5", created="2018-01-12 00:00:00", answered="2018-01-13 00:00:00"),
        review("r2", "o2", "4", created="2018-01-12 00:00:00", answered="2018-01-13 00:00:00"),
        review("r2", "o2", "4", created="2018-01-12 00:00:00", answered="2018-01-13 00:00:00"),
        review("r3", "o3", "", created=None, answered="2018-01-13 00:00:00"),
    ]
    _arrive(spark, "reviews", first, source)
    review_monitor_stream(spark, source, target, checkpoint).awaitTermination()
    before = {r.created_date: (r.reviews, r.avg_score) for r in review_monitor_result(spark, target).collect()}
    assert before[None] == (1, None) and before[min(k for k in before if k)] == (2, 4.5)

    resent = [review("r1", "o1", "1", created="2018-01-12 00:00:00", answered="2018-01-20 00:00:00")]
    _arrive(spark, "reviews", resent, source)
    review_monitor_stream(spark, source, target, checkpoint).awaitTermination()
    after = {r.created_date: r for r in review_monitor_result(spark, target).collect() if r.created_date}
    (day,) = after.values()
    assert (day.reviews, day.avg_score, day.low_share) == (2, 2.5, 0.5)


def test_a_batch_still_being_written_is_not_read(spark, scratch):
    target = os.path.join(scratch, "result")
    for batch in (9, 10, 11):
        spark.range(batch).write.parquet(f"{target}/batch={batch}")
    # The marker is written last, so a batch without it is unfinished.
    os.remove(f"{target}/batch=11/_SUCCESS")
    assert read_latest_batch(spark, target).count() == 10
