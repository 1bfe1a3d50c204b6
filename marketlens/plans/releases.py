"""Releases: put a new build of the warehouse into use only if its checks pass.

Every build is offered. Its tables and quality report are stored apart from those
in use, and the outcome becomes one entry of the release history. The history
alone decides what is in use: the tables of the last offer that was released.
So all tables change together, a stop at any point leaves the former ones in use,
and the history can't disagree with them.
"""

from __future__ import annotations

import hashlib
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import CANNOT_CONVERT
from marketlens.plans.warehouse import SERVING_TABLES, STAR_TABLES, build_warehouse
from marketlens.sources.raw import RawTables, read_stored_table, table_folder
from marketlens.sources.snapshots import TABLES_TYPE, StoredTable, append_entry, log_entries, read_tables

RELEASED_TABLES = STAR_TABLES + SERVING_TABLES

_FAILURE = "struct<table_name: string, column_name: string, check_name: string, failures: bigint>"
HISTORY_SCHEMA = (
    "offer int, export string, offered_at timestamp, released boolean, "
    f"failed array<{_FAILURE}>, quality_report string, tables {TABLES_TYPE}"
)


def _history(spark: SparkSession, root: str) -> DataFrame:
    return log_entries(spark, f"{root.rstrip('/')}/release_history", HISTORY_SCHEMA)


def _in_use(spark: SparkSession, root: str) -> dict[str, StoredTable]:
    last = _history(spark, root).where("released").orderBy(F.desc("offer"), F.desc("offered_at")).select("tables").first()
    return {name: StoredTable(*stored) for name, stored in last["tables"].items()} if last else {}


def tables_in_use(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The star and serving tables in use under ``root``, all of one build; empty before the first release."""
    return read_tables(spark, _in_use(spark, root))


def _build(spark: SparkSession, raw: RawTables, root: str) -> tuple[dict[str, StoredTable], str, list] | None:
    """Tables, folder of the quality report and failed checks of a build; None if malformed text stopped it."""
    # Databases of this root alone, in which no released table is looked up.
    prefix = f"offered_{hashlib.sha256(root.encode()).hexdigest()[:12]}"
    star, serving, quality = (f"{prefix}_{layer}" for layer in ("star", "serving", "quality"))
    try:
        report, _ = build_warehouse(spark, raw, f"{root}/builds", star, serving, quality)
    except Exception as error:
        if CANNOT_CONVERT not in str(error):
            raise
        return None
    rows = {r["table_name"]: r["row_count"] for r in report.collect()}
    tables = {name: StoredTable(table_folder(spark, name, star if name in STAR_TABLES else serving), rows[name]) for name in RELEASED_TABLES}
    failed = read_stored_table(spark, "quality_report", quality).where("NOT passed")
    failed = failed.select("table_name", "column_name", "check_name", "failures").collect()
    return tables, table_folder(spark, "quality_report", quality), [tuple(r) for r in failed]


def offer_release(spark: SparkSession, raw: RawTables, root: str, export: str) -> DataFrame:
    """Build the warehouse from ``raw`` and put it into use under ``root`` if all declared checks pass.

    ``export`` names the offer in the history. A failed check, or malformed text
    that stops the build, holds it back: the tables in use stay as they are. Any
    other error is raised and leaves no entry, so the offer can be repeated.
    Offer one build at a time.

    Returns a row for each star and serving table: ``export``, ``table_name``,
    ``failed_checks`` (NULL if the build was stopped), ``released`` and
    ``row_count`` of the table in use afterwards (NULL if there is none).
    """
    root = root.rstrip("/")
    offer = (_history(spark, root).agg(F.max("offer")).first()[0] or 0) + 1
    built = _build(spark, raw, root)
    tables, report, failed = built or (None, None, [])
    released = built is not None and not failed
    entry = (offer, export, datetime.now(timezone.utc), released, failed, report, tables)
    append_entry(spark, f"{root}/release_history", HISTORY_SCHEMA, entry)

    used, failures = _in_use(spark, root), None if built is None else len(failed)
    rows = [(export, name, failures, released, used[name].rows if name in used else None) for name in RELEASED_TABLES]
    return spark.createDataFrame(rows, "export string, table_name string, failed_checks bigint, released boolean, row_count bigint")


def release_history(spark: SparkSession, root: str) -> DataFrame:
    """One row per offer and failed check: ``offer, export, released, in_use, table_name, column_name, check_name, failures``.

    An offer without a failed check has one row whose check columns are NULL; if
    it wasn't released either, malformed text stopped its build.
    """
    history = _history(spark, root)
    last = history.where("released").agg(F.max("offer").alias("last"))
    rows = history.join(F.broadcast(last), F.col("offer") == F.col("last"), "left")
    return rows.select("offer", "export", "released", F.col("last").isNotNull().alias("in_use"), F.inline_outer("failed"))
