"""Sets of stored tables that change together.

A log beside the tables names the folder of every table in a set. Adding an entry
adds one file, which appears at once or not at all, so a reader finds either the
old set or the new one and never a mixture. Folders are never written twice: tables
that a reader opened stay readable while newer sets follow.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

TABLES_TYPE = "map<string, struct<folder: string, rows: bigint>>"


class StoredTable(NamedTuple):
    """Where a table's files lie and how many rows they hold."""

    folder: str
    rows: int


def append_entry(spark: SparkSession, log: str, schema: str, entry: tuple) -> None:
    """Add one entry to the log in one step."""
    spark.createDataFrame([entry], schema).coalesce(1).write.mode("append").parquet(log)


def log_entries(spark: SparkSession, log: str, schema: str) -> DataFrame:
    """All entries of a log; none if nothing was added yet."""
    try:
        return spark.read.schema(schema).parquet(log)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_tables(spark: SparkSession, tables: Mapping[str, StoredTable]) -> dict[str, DataFrame]:
    """The tables of a set by name."""
    return {name: spark.read.parquet(stored.folder) for name, stored in tables.items()}
