"""Raw exports in, stored tables out.

* ``read_raw_csv`` reads a UTF-8 export with its fixed all-text schema,
  binding columns by position; quoted commas, quotes and line breaks stay in
  one value, an unquoted empty field is NULL, a quoted empty one is ''.
* ``read_raw_table``/``read_raw_tables`` read the same exports stored as
  Parquet, projected onto the fixed schemas.
* ``refresh_table`` replaces a catalog table as a whole: rows go to a new
  version folder and the table is repointed only after the write committed,
  so a failed load keeps the previous rows.
* ``load_dataset`` loads all eight exports; ``export_csv`` writes CSV that
  ``read_raw_csv`` reads back unchanged.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from marketlens.schemas import RAW_SCHEMAS, RAW_TABLES
from marketlens.session import run_together

_CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "quote": '"',
    "mode": "FAILFAST",
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "enforceSchema": "true",
}

_CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class RawTables(Mapping[str, DataFrame]):
    """The eight raw exports by name, each an all-text DataFrame.

    Values may be DataFrames or zero-argument callables that read one; a
    table is read the first time it is asked for, so a query touching three
    tables never resolves the other five.
    """

    def __init__(self, tables: Mapping[str, DataFrame | Callable[[], DataFrame]]):
        missing = [name for name in RAW_TABLES if name not in tables]
        if missing:
            raise ValueError(f"missing raw tables: {missing}")
        self._sources = {name: tables[name] for name in RAW_TABLES}
        self._tables: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            source = self._sources[name]
            self._tables[name] = source if isinstance(source, DataFrame) else source()
        return self._tables[name]

    def __iter__(self) -> Iterator[str]:
        return iter(self._sources)

    def __len__(self) -> int:
        return len(self._sources)


def read_raw_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One raw export stored as Parquet, read with its fixed all-text schema (columns bind by name)."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(path)


def read_raw_tables(
    spark: SparkSession, folder: str, file_format: str = "parquet", files: Mapping[str, str] | None = None
) -> RawTables:
    """All eight raw exports from ``folder``: ``<name>.parquet`` files or ``<name>.csv`` exports.

    ``files`` maps table names to file names for exports that are called otherwise.
    """
    paths = {name: f"{folder.rstrip('/')}/{(files or {}).get(name, f'{name}.{file_format}')}" for name in RAW_TABLES}
    if unknown := set(files or {}) - set(RAW_TABLES):
        raise ValueError(f"unknown raw tables: {sorted(unknown)}")
    if file_format == "parquet":
        return RawTables({name: partial(read_raw_table, spark, paths[name], name) for name in RAW_TABLES})
    if file_format == "csv":
        return RawTables({name: partial(read_raw_csv, spark, paths[name], RAW_SCHEMAS[name]) for name in RAW_TABLES})
    raise ValueError(f"unsupported raw format: {file_format}")


def read_raw_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A UTF-8 CSV export with a header, columns bound by position to ``schema``.

    A row with too few or too many fields fails the read. Multi-line records
    make each file a single split, so large exports should be converted to
    Parquet once (``load_dataset``) rather than re-read; ``path`` may be a
    folder of many files, which are read side by side.
    """
    # With a NULL marker that no text holds, an unquoted empty field reads as
    # NULL while a quoted empty one stays ''. It is drawn anew for each read.
    marker = f"null-{uuid.uuid4().hex}"
    return spark.read.options(**_CSV_READ_OPTIONS, nullValue=marker).schema(schema).csv(path)


def export_csv(df: DataFrame, path: str, mode: str = "errorifexists", single_file: bool = False) -> None:
    """Write ``df`` as UTF-8 CSV with a header, keeping column order, NULL and '' apart and spaces intact.

    An empty DataFrame still produces a file holding the header. ``single_file``
    writes small tables as one part file.
    """
    (df.coalesce(1) if single_file else df).write.mode(mode).options(**_CSV_WRITE_OPTIONS).csv(path)


def _version_folder(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}/v-{uuid.uuid4().hex}"


def _is_partitioned(spark: SparkSession, qualified_name: str) -> bool:
    return any(column.isPartition for column in spark.catalog.listColumns(qualified_name))


def refresh_table(
    df: DataFrame,
    table: str,
    root: str,
    database: str | None = None,
    partition_by: Sequence[str] = (),
) -> int:
    """Replace ``database.table`` with the rows of ``df`` and return how many rows were stored.

    The rows are written to a fresh version folder under ``root``; the catalog
    entry moves to it only after the write committed, so a failure leaves the
    previous version in place and a rerun stores the same rows again. The row
    count comes from the committed files' footers, without reading any column.

    With ``partition_by`` the rows are range-partitioned on those columns
    before the write, so each task writes a few contiguous folders, and reads
    that filter on them skip the other folders. A partitioned table is
    re-registered (external, so no file is removed) and its partitions
    recovered, so no partition entry keeps pointing at an older version.
    """
    spark = df.sparkSession
    folder = _version_folder(root, table)
    if partition_by:
        df.repartitionByRange(*partition_by).write.partitionBy(*partition_by).parquet(folder, compression="zstd")
    else:
        df.write.parquet(folder, compression="zstd")
    rows = spark.read.parquet(folder).count()
    if database:
        ensure_database(spark, database, root)
    point_table(spark, folder, table, database, bool(partition_by))
    return rows


def table_folder(spark: SparkSession, table: str, database: str) -> str:
    """The folder that holds the current version of a stored table."""
    described = spark.sql(f"DESCRIBE TABLE EXTENDED `{database}`.`{table}`")
    return described.where("col_name = 'Location'").first()["data_type"]


def point_table(spark: SparkSession, folder: str, table: str, database: str | None, partitioned: bool = False) -> None:
    """Make ``folder``, written before, the contents of a catalog table.

    A table whose columns stay the same moves in place. One whose columns or
    types changed is registered anew, so no column is lost; its old files stay.
    """
    name = f"{database}.{table}" if database else table
    qualified = f"`{database}`.`{table}`" if database else f"`{table}`"
    exists = spark.catalog.tableExists(name)
    same = exists and spark.table(qualified).dtypes == spark.read.parquet(folder).dtypes
    if same and not partitioned and not _is_partitioned(spark, name):
        spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{folder}'")
        spark.sql(f"REFRESH TABLE {qualified}")
        return
    if exists:
        spark.sql(f"DROP TABLE {qualified}")
    spark.sql(f"CREATE TABLE {qualified} USING parquet LOCATION '{folder}'")
    if partitioned:
        spark.sql(f"ALTER TABLE {qualified} RECOVER PARTITIONS")


def ensure_database(spark: SparkSession, database: str, root: str) -> None:
    """Create ``database`` if missing, keeping its folder under ``root``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{root.rstrip('/')}/_{database}.db'")


def read_stored_table(spark: SparkSession, table: str, database: str | None = None) -> DataFrame:
    """The current version of a table stored by ``refresh_table``."""
    return spark.table(f"`{database}`.`{table}`" if database else f"`{table}`")


def load_dataset(
    spark: SparkSession,
    source: str | RawTables,
    root: str,
    database: str = "raw",
    file_format: str = "parquet",
    files: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load the eight raw exports into ``database`` and report ``table_name, row_count``.

    ``source`` is a folder of exports (``file_format`` 'parquet' or 'csv', and
    ``files`` as in ``read_raw_tables``) or already-read raw tables. Each table is replaced as a whole and committed on
    its own, by concurrent jobs; the rows are stored exactly as read, text
    unchanged.
    """
    tables = source if isinstance(source, RawTables) else read_raw_tables(spark, source, file_format, files)
    target = f"{root.rstrip('/')}/{database}"
    ensure_database(spark, database, target)
    counts = run_together(
        {name: (lambda name=name: refresh_table(tables[name], name, target, database)) for name in RAW_TABLES}
    )
    return spark.createDataFrame([(name, counts[name]) for name in RAW_TABLES], "table_name string, row_count bigint")
