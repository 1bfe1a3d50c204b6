"""Streaming jobs over arriving raw exports.

* ``ingest_raw_stream`` appends arriving rows, unchanged, to a raw table. The
  file sink commits each micro-batch in its own log, so with the checkpoint a
  restart neither loses nor repeats rows.
* ``daily_orders_stream`` keeps a running count of orders per purchase date
  and status. Late rows update their own date however late they arrive: the
  state holds one counter per (date, status), bounded by the calendar, so no
  watermark is needed and nothing is dropped.
* ``review_monitor_stream`` keeps, per (review id, order id), the version with
  the latest answer time in the state store; a resent version replaces the
  earlier one, and every micro-batch rolls the current versions up into
  per-date totals. The per-batch roll-up reads the whole state, which is one
  small struct per review, and runs entirely in the JVM.

The stored results of the two aggregating jobs are written once per
micro-batch into ``batch=<id>`` folders; a replayed batch rewrites its own
folder with the same rows, and readers take the latest finished batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marketlens.operators.staging import stg_orders, stg_reviews
from marketlens.schemas import RAW_SCHEMAS


def _arrivals(spark: SparkSession, source: str, table: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def start_stream(writer, available_now: bool) -> StreamingQuery:
    """Start a stream that stops once it has read what has arrived, or one that runs on."""
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingest_raw_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    table: str = "order_headers",
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Append raw rows arriving in ``source`` to the Parquet table at ``target``, text unchanged."""
    rows = _arrivals(spark, source, table, files_per_batch)
    writer = rows.writeStream.format("parquet").option("path", target).option("checkpointLocation", checkpoint)
    return start_stream(writer.outputMode("append"), available_now)


def _write_batch(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    return write


def finished_batches(spark: SparkSession, target: str) -> list[int]:
    """The numbers of the micro-batches that are stored in full under ``target``.

    A finished batch has a success marker, which is written last. Only the
    markers are listed, so a batch still being written is never read.
    """
    markers = spark._jvm.org.apache.hadoop.fs.Path(f"{target.rstrip('/')}/batch=*/_SUCCESS")
    found = markers.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(markers) or []
    return sorted(int(status.getPath().getParent().getName().removeprefix("batch=")) for status in found)


def read_latest_batch(spark: SparkSession, target: str) -> DataFrame:
    """The result stored by the latest finished micro-batch under ``target``; the files of earlier ones are never looked at."""
    batches = finished_batches(spark, target)
    if not batches:
        raise FileNotFoundError(f"no finished micro-batch under {target}")
    return spark.read.parquet(f"{target.rstrip('/')}/batch={batches[-1]}")


def daily_orders_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Running orders per purchase date and exact status over order rows arriving in ``source``."""
    orders = stg_orders(_arrivals(spark, source, "order_headers", files_per_batch))
    counts = orders.groupBy(F.col("purchased_at").cast("date").alias("purchase_date"), "order_status").agg(
        F.count(F.lit(1)).alias("orders")
    )
    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(_write_batch(target))
        .option("checkpointLocation", checkpoint)
    )
    return start_stream(writer, available_now)


def _daily_totals(target: str):
    def write(winners: DataFrame, batch_id: int) -> None:
        version = F.col("version")
        score = version["score"]
        totals = winners.groupBy(version["created_at"].cast("date").alias("created_date")).agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count(score).alias("scored"),
            F.sum(score).alias("score_sum"),
            F.count_if(score <= 2).alias("low"),
        )
        totals.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    return write


def review_monitor_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Per-date review totals over review rows arriving in ``source``; a resent review replaces its earlier version.

    The state keeps one struct per (review id, order id): the maximum of
    (answered_at, score, created_at), that is the version answered last, then
    the higher score, NULLs lowest; identical rows collapse into one. Each
    micro-batch rolls the current versions up by creation date with built-in
    aggregates, so no Python runs per review and a replaced version simply
    stops counting.
    """
    reviews = stg_reviews(_arrivals(spark, source, "reviews", files_per_batch))
    latest = reviews.groupBy("review_id", "order_id").agg(
        F.max(F.struct("answered_at", "score", "created_at")).alias("version")
    )
    writer = (
        latest.writeStream.outputMode("complete")
        .foreachBatch(_daily_totals(target))
        .option("checkpointLocation", checkpoint)
    )
    return start_stream(writer, available_now)


def review_monitor_result(spark: SparkSession, target: str) -> DataFrame:
    """The monitor's stored per-date totals as ``created_date, reviews, avg_score, low_share``."""
    totals = read_latest_batch(spark, target)
    return totals.select(
        "created_date",
        F.col("reviews").cast("bigint").alias("reviews"),
        F.try_divide(F.col("score_sum").cast("double"), F.col("scored").cast("double")).alias("avg_score"),
        F.try_divide(F.col("low").cast("double"), F.col("scored").cast("double")).alias("low_share"),
    )
