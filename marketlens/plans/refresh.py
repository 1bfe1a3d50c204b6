"""Bring a stored warehouse up to date from a newer export.

The newer export is compared with a copy of the last one, row by row, with equal
rows counted. Only orders, item lines and reviews that a changed row can touch are
computed again; all others are carried over as they are stored. A table whose
inputs didn't change is left alone, file by file.

Every refresh ends with one log entry that names the folders of all tables, the
copies of the export included. Until it is written the former tables stay valid, so
a refresh that was stopped can be run again, with the same result.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import facts, marts
from marketlens.operators.matching import row_digest
from marketlens.plans.warehouse import STAR_TABLES, Warehouse
from marketlens.schemas import RAW_SCHEMAS, RAW_TABLES
from marketlens.session import run_together, stored
from marketlens.sources.raw import RawTables
from marketlens.sources.snapshots import TABLES_TYPE, StoredTable, append_entry, log_entries, read_tables

LOG_SCHEMA = f"version int, tables {TABLES_TYPE}"

_RAW = "raw_"  # before the names of the export's copies
_OF_ORDERS = ("order_headers", "order_items", "payments", "reviews")

# The columns of a changed raw row that tell what it can touch.
_TOUCHING = {
    "customers": ("customer_id",),
    "order_headers": ("order_id",),
    "order_items": ("order_id",),
    "payments": ("order_id",),
    "reviews": ("review_id", "order_id"),
    "products": ("product_id",),
    "sellers": ("seller_id",),
    "category_translation": ("product_category_name",),
}


def counted_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows that ``new`` holds more or less often than ``old``, with ``change``: how many times more.

    NULLs are equal. Equal rows are added up on each partition before they meet.
    """
    signed = old.withColumn("_times", F.lit(-1)).unionByName(new.withColumn("_times", F.lit(1)))
    return signed.groupBy(*old.columns).agg(F.sum("_times").alias("change")).where("change != 0")


def _digests(df: DataFrame, *columns: str) -> DataFrame:
    """A short digest of each row, which is all that a comparison has to move, and ``columns``."""
    return df.select(row_digest(*df.columns).alias("row"), *columns)


def _text(column: str) -> Column:
    # Staging reads '' as NULL, so both are one key.
    return F.coalesce(column, F.lit("")).alias("key")


def _keys(*sources: tuple[DataFrame, str]) -> DataFrame:
    return reduce(DataFrame.union, (df.select(_text(column)) for df, column in sources)).distinct()


def _with(df: DataFrame, column: str, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    return df.join(keys, F.coalesce(df[column], F.lit("")) == keys["key"], how)


class _Refresh:
    """The last set of tables, and the new one as far as it is stored."""

    def __init__(self, spark: SparkSession, root: str, last: Mapping[str, StoredTable]):
        self.spark, self.root, self.last = spark, root, last
        self.tables: dict[str, StoredTable] = {}
        #: How often rows were added to and removed from each star table.
        self.counts: dict[str, tuple[int, int]] = {}
        #: Digests of the changed rows of each raw table, with the columns that tell what they touch.
        self.changes: dict[str, DataFrame] = {}

    def old(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.last[name].folder)

    def now(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.tables[name].folder)

    def changed(self, *names: str) -> bool:
        return any(self.tables[name] != self.last.get(name) for name in names)

    def keep(self, name: str) -> None:
        self.tables[name], self.counts[name] = self.last[name], (0, 0)

    def write(self, name: str, df: DataFrame) -> StoredTable:
        folder = f"{self.root}/{name}/v-{uuid.uuid4().hex}"
        df.write.parquet(folder, compression="zstd")
        return StoredTable(folder, self.spark.read.parquet(folder).count())

    def store(self, name: str, df: DataFrame) -> None:
        self.tables[name] = self.write(name, df)

    def compare_export(self, table: str, new: DataFrame) -> int:
        """Keep the copy of a raw table if it has the same rows; else store the new one and what changed."""
        name, new = _RAW + table, new.select(*RAW_SCHEMAS[table].fieldNames())
        if name in self.last:
            old, new_rows = (_digests(df, *_TOUCHING[table]) for df in (self.old(name), new))
            self.changes[table] = stored(counted_changes(old, new_rows), f"changed-{table}")
            if self.changes[table].isEmpty():
                self.keep(name)
                return 0
        self.store(name, new)
        return 0

    def replace(self, name: str, new: DataFrame, column: str | None = None, keys: DataFrame | None = None) -> int:
        """Store ``new`` in place of the old rows whose ``column`` is among ``keys``, or of all, and count the changes."""
        if name not in self.last:
            self.store(name, new)
            self.counts[name] = (self.tables[name].rows, 0)
            return 0
        # A whole table is stored where it will stay; of others, the new rows are added to those that stay.
        whole = self.write(name, new) if keys is None else None
        old, new = self.old(name), self.spark.read.parquet(whole.folder) if whole else stored(new, f"refreshed-{name}")
        sums = [F.coalesce(F.sum(F.greatest(sign * F.col("change"), F.lit(0))), F.lit(0)) for sign in (1, -1)]
        before = _digests(old) if keys is None else _with(_digests(old, column), column, keys).select("row")
        added, removed = counted_changes(before, _digests(new)).agg(*sums).first()
        if added or removed:
            self.tables[name] = whole or self.write(name, _with(old, column, keys, "left_anti").unionByName(new))
            self.counts[name] = (added, removed)
        else:
            self.keep(name)
        return 0


def _touched_orders(run: _Refresh, raw: RawTables) -> DataFrame:
    """Orders with a changed row of their own, and those of changed customers."""
    customers = _with(raw["order_headers"], "customer_id", _keys((run.changes["customers"], "customer_id")))
    return stored(_keys(*((run.changes[table], "order_id") for table in _OF_ORDERS), (customers, "order_id")), "touched-orders")


def _touched_lines(run: _Refresh, raw: RawTables) -> DataFrame:
    """Orders with a changed item line, or a line whose product or seller changed."""
    renamed = _with(raw["products"], "product_category_name", _keys((run.changes["category_translation"], "product_category_name")))
    products = _with(raw["order_items"], "product_id", _keys((run.changes["products"], "product_id"), (renamed, "product_id")))
    sellers = _with(raw["order_items"], "seller_id", _keys((run.changes["sellers"], "seller_id")))
    return stored(_keys((run.changes["order_items"], "order_id"), (products, "order_id"), (sellers, "order_id")), "touched-lines")


def _restricted(raw: RawTables, column: str, keys: DataFrame, *tables: str) -> Warehouse:
    """A warehouse that reads only the rows of ``tables`` that belong to ``keys``."""
    return Warehouse(RawTables({**raw, **{t: _with(raw[t], column, keys) for t in tables}}))


def refresh_warehouse(spark: SparkSession, raw: RawTables, root: str) -> DataFrame:
    """Make the warehouse under ``root`` hold what a build from ``raw`` alone would, and report the star tables' changes.

    The first refresh builds everything. Returns ``table_name, row_count, added,
    removed`` for each star table: whole rows that only the new or only the old
    version holds, repeats counted singly, so that a changed row is one removed
    and one added. Refreshing again from the same export changes nothing.
    Run one refresh at a time; malformed text in a converted column stops it.
    """
    root = root.rstrip("/")
    version, last = _last_version(spark, root)
    run = _Refresh(spark, root, last)
    run_together({table: partial(run.compare_export, table, raw[table]) for table in RAW_TABLES})

    raw = RawTables({table: run.now(_RAW + table) for table in RAW_TABLES})
    whole = Warehouse(raw)
    orders, lines = (_touched_orders(run, raw), _touched_lines(run, raw)) if last else (None, None)

    def fact(name: str, keys: DataFrame | None, *tables: str) -> int:
        new = whole.stored_fact(name) if keys is None else _restricted(raw, "order_id", keys, *tables).table(name)
        return run.replace(name, new, "order_id", keys)

    jobs = {
        "dim_customers": lambda: run.replace("dim_customers", whole.dim_customers),
        "dim_products": lambda: run.replace("dim_products", whole.dim_products),
        "dim_sellers": lambda: run.replace("dim_sellers", whole.dim_sellers),
        "dim_date": lambda: run.replace("dim_date", whole.dim_date),
        "fact_orders": lambda: fact("fact_orders", orders, *_OF_ORDERS),
        "fact_order_items": lambda: fact("fact_order_items", lines, "order_items"),
    }
    _run_changed(run, jobs)

    def reviews() -> int:
        if not last:
            return run.replace("fact_reviews", facts.stored_fact_reviews(whole.stg_reviews, run.now("fact_orders")))
        of_orders = _with(raw["reviews"].select("review_id", "order_id"), "order_id", orders)
        ids = stored(_keys((run.changes["reviews"], "review_id"), (of_orders, "review_id")), "touched-reviews")
        winners = _restricted(raw, "review_id", ids, "reviews").dedup_reviews
        return run.replace("fact_reviews", facts.fact_reviews(winners, run.now("fact_orders")), "review_id", ids)

    def enriched() -> int:
        touched = run.now("fact_orders") if orders is None else _with(run.now("fact_orders"), "order_id", orders)
        return run.replace("orders_enriched", marts.orders_enriched(touched, run.now("dim_customers")), "order_id", orders)

    jobs = {
        "fact_reviews": reviews,
        "orders_enriched": enriched,
        "daily_sales": lambda: run.replace("daily_sales", marts.daily_sales(run.now("fact_orders"))),
        "category_sales": lambda: run.replace(
            "category_sales", marts.category_sales(run.now("fact_order_items"), run.now("dim_products"), run.now("fact_orders"))
        ),
    }
    _run_changed(run, jobs)
    _run_changed(run, {"delivery_performance": lambda: run.replace("delivery_performance", marts.delivery_performance(run.now("orders_enriched")))})

    if run.tables != last:
        append_entry(spark, f"{root}/refresh_log", LOG_SCHEMA, (version + 1, run.tables))
    rows = [(name, run.tables[name].rows, *run.counts[name]) for name in STAR_TABLES]
    return spark.createDataFrame(rows, "table_name string, row_count bigint, added bigint, removed bigint")


# The tables that each stored table is made from.
_INPUTS = {
    "dim_customers": ("raw_customers",),
    "dim_products": ("raw_products", "raw_category_translation"),
    "dim_sellers": ("raw_sellers",),
    "dim_date": ("raw_order_headers",),
    "fact_orders": ("raw_order_headers", "raw_customers", "raw_order_items", "raw_payments", "raw_reviews"),
    "fact_order_items": ("raw_order_items", "raw_products", "raw_category_translation", "raw_sellers"),
    "fact_reviews": ("raw_reviews", "fact_orders"),
    "orders_enriched": ("fact_orders", "dim_customers"),
    "daily_sales": ("fact_orders",),
    "category_sales": ("fact_order_items", "dim_products", "fact_orders"),
    "delivery_performance": ("orders_enriched",),
}


def _run_changed(run: _Refresh, jobs: Mapping[str, Callable[[], int]]) -> None:
    """Run the jobs of tables whose inputs changed; the other tables stay."""
    changed = {name: job for name, job in jobs.items() if run.changed(*_INPUTS[name])}
    for name in jobs.keys() - changed.keys():
        run.keep(name)
    if changed:
        run_together(changed)


def _last_version(spark: SparkSession, root: str) -> tuple[int, dict[str, StoredTable]]:
    entry = log_entries(spark, f"{root}/refresh_log", LOG_SCHEMA).orderBy(F.desc("version")).first()
    return (entry["version"], {name: StoredTable(*table) for name, table in entry["tables"].items()}) if entry else (0, {})


def refreshed_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The star and serving tables as the last refresh under ``root`` left them."""
    tables = read_tables(spark, _last_version(spark, root.rstrip("/"))[1])
    return {name: df for name, df in tables.items() if not name.startswith(_RAW)}
