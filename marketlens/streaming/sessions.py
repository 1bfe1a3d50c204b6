"""Visits to the shop, kept up to date while events arrive in any order.

A visit is a longest run of one user's events in which each follows the last
within half an hour. Events are stored by day. A micro-batch works out anew the
visits within the days that it brings events for, however late these come, and
leaves all other days alone. A visit that goes on past midnight is stored in a part
for each day; the parts are put together when the result is read.

A replayed micro-batch reads only what earlier ones stored and writes its own
folders again, so a restart neither loses nor repeats an event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.streaming.jobs import finished_batches, start_stream

EVENT_SCHEMA = "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string"
_VISIT_SCHEMA = "user_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, events bigint, purchases bigint, day date, batch int"

_TOTALS = (F.min, "started_at"), (F.max, "ended_at"), (F.sum, "events"), (F.sum, "purchases")


def joined_visits(parts: DataFrame, gap_minutes: int, *within: str) -> DataFrame:
    """Visits made of ``parts`` that don't overlap: a part belongs to the one before if it begins within the gap."""
    by = ["user_id", *within]
    ordered = Window.partitionBy(*by).orderBy("started_at")
    pause = F.col("started_at") - F.lag("ended_at").over(ordered)
    begins = F.when(pause <= F.make_dt_interval(mins=F.lit(gap_minutes)), 0).otherwise(1)
    numbered = parts.withColumn("_begins", begins).withColumn("_visit", F.sum("_begins").over(ordered))
    return numbered.groupBy(*by, "_visit").agg(*(add(name).alias(name) for add, name in _TOTALS)).drop("_visit")


def _visits_of_days(events: DataFrame, gap_minutes: int) -> DataFrame:
    """The parts of visits within each day. A minute of one user becomes one row first, however busy it was."""
    minutes = events.groupBy("user_id", "day", F.hour("ts").alias("hour"), F.minute("ts").alias("minute")).agg(
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        F.count("*").alias("events"),
        F.count_if(F.col("event_type") == "purchase").alias("purchases"),
    )
    return joined_visits(minutes, gap_minutes, "day")


def shopping_sessions_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    gap_minutes: int = 30,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the visits of all events arriving in ``source`` under ``target``.

    Rows equal in every column are one event that was sent repeatedly. Events
    without a user or a time don't count. The gap must be a minute or more.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        log, columns = f"{target}/events", batch.columns
        known = batch.where("user_id IS NOT NULL AND ts IS NOT NULL").withColumn("day", F.to_date("ts"))
        known.distinct().write.mode("overwrite").parquet(f"{log}/batch={batch_id}")
        days = [r[0] for r in spark.read.parquet(f"{log}/batch={batch_id}").select("day").distinct().collect()]
        folders = [f"{log}/batch={i}" for i in finished_batches(spark, log) if i <= batch_id]
        events = spark.read.schema(known.schema).parquet(*folders).where(F.col("day").isin(days)).select(*columns, "day").distinct()
        _visits_of_days(events, gap_minutes).write.mode("overwrite").parquet(f"{target}/visits/batch={batch_id}")

    reader = spark.readStream.schema(EVENT_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = reader.parquet(source).writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return start_stream(writer, available_now)


def shopping_sessions(spark: SparkSession, target: str, gap_minutes: int = 30) -> DataFrame:
    """The visits as of the last finished micro-batch: ``user_id, started_at, ended_at, events, purchases``."""
    visits = f"{target}/visits"
    stored = spark.read.schema(_VISIT_SCHEMA).option("basePath", visits).parquet(*(f"{visits}/batch={i}" for i in finished_batches(spark, visits)))
    latest = stored.groupBy("day").agg(F.max("batch").alias("batch"))
    parts = stored.join(F.broadcast(latest), ["day", "batch"])
    return joined_visits(parts, gap_minutes)
