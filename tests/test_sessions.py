"""Visits are the same whatever the order in which events arrive. All events are made up for the tests."""

import datetime as dt
import random

import pytest

from marketlens.streaming.sessions import EVENT_SCHEMA, shopping_sessions, shopping_sessions_stream

START = dt.datetime(2024, 1, 1, 22)


def plain_sessions(events):
    """Each user's distinct events in order, cut where more than half an hour passes."""
    out, last = [], None
    for _, ts, user, kind, *_ in sorted({e for e in events if e[1] and e[2]}, key=lambda e: (e[2], e[1])):
        if last and last[0] == user and ts - last[2] <= dt.timedelta(minutes=30):
            last[2], last[3], last[4] = ts, last[3] + 1, last[4] + (kind == "purchase")
        else:
            out.append(last := [user, ts, ts, 1, int(kind == "purchase")])
    return sorted(map(tuple, out))


def made_up_events():
    rng = random.Random(8)
    events = [(i, START + dt.timedelta(minutes=rng.randrange(4000), microseconds=rng.randrange(3)), rng.randrange(1, 9), rng.choice(["view", "purchase", "Purchase", None]), 1.0, None) for i in range(400)]
    # Visits past midnight, with pauses of exactly half an hour and just over it.
    events += [(1000 + i, START + dt.timedelta(minutes=30 * i), 20, "view", None, "x") for i in range(10)]
    events += [(2000 + i, START + dt.timedelta(minutes=30 * i, microseconds=i), 21, "view", None, "x") for i in range(10)]
    return events + events[::5] + [(5, None, 1, "view", 1.0, None), (5, START, None, "view", 1.0, None), (5, START, 30, "view", 1.0, None), (5, START, 30, "view", 2.0, None)]


@pytest.mark.parametrize("seed", [1, 2])
def test_sessions_do_not_depend_on_arrival_or_restarts(spark, scratch, seed):
    events = made_up_events()
    random.Random(seed).shuffle(events)
    for part in range(4):
        spark.createDataFrame(events[part::4], EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        if part % 2:  # the stream stops in between
            shopping_sessions_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/checkpoint", files_per_batch=1).awaitTermination()
    found = shopping_sessions(spark, f"{scratch}/out")
    assert found.columns == ["user_id", "started_at", "ended_at", "events", "purchases"]
    assert sorted(map(tuple, found.collect())) == plain_sessions(events)
