"""The layered warehouse: staging, star schema and serving marts composed from raw tables.

``Warehouse`` builds each layer lazily and returns the same DataFrame object
every time a layer is asked for, so a query that reads a layer twice shares
its scans and shuffles in one plan. ``build_warehouse`` stores the star and
serving layers (the order fact once, read back by its four consumers), runs
the declared checks on the stored tables and reports every table's row count.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import dimensions, facts, marts, quality, reports, staging
from marketlens.session import run_together
from marketlens.sources.raw import RawTables, ensure_database, read_raw_tables, read_stored_table, refresh_table

STAGING_TABLES = (
    "stg_customers",
    "stg_orders",
    "stg_order_items",
    "stg_products",
    "stg_sellers",
    "stg_payments",
    "stg_reviews",
)
STAR_TABLES = (
    "dim_customers",
    "dim_products",
    "dim_sellers",
    "dim_date",
    "fact_orders",
    "fact_order_items",
    "fact_reviews",
)
SERVING_TABLES = ("orders_enriched", "daily_sales", "category_sales", "delivery_performance")
LAYERS = {"staging": STAGING_TABLES, "star": STAR_TABLES, "serving": SERVING_TABLES}


class Warehouse:
    """Every warehouse table as a lazily built DataFrame over one set of raw tables."""

    def __init__(self, raw: RawTables):
        self.raw = raw

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, file_format: str = "parquet") -> Warehouse:
        return cls(read_raw_tables(spark, folder, file_format))

    # staging
    @cached_property
    def stg_customers(self) -> DataFrame:
        return staging.stg_customers(self.raw["customers"])

    @cached_property
    def stg_orders(self) -> DataFrame:
        return staging.stg_orders(self.raw["order_headers"])

    @cached_property
    def stg_order_items(self) -> DataFrame:
        return staging.stg_order_items(self.raw["order_items"])

    @cached_property
    def stg_products(self) -> DataFrame:
        return staging.stg_products(self.raw["products"], self.raw["category_translation"])

    @cached_property
    def stg_sellers(self) -> DataFrame:
        return staging.stg_sellers(self.raw["sellers"])

    @cached_property
    def stg_payments(self) -> DataFrame:
        return staging.stg_payments(self.raw["payments"])

    @cached_property
    def stg_reviews(self) -> DataFrame:
        return staging.stg_reviews(self.raw["reviews"])

    # star
    @cached_property
    def dim_customers(self) -> DataFrame:
        return dimensions.dim_customers(self.stg_customers)

    @cached_property
    def dim_products(self) -> DataFrame:
        return dimensions.dim_products(self.stg_products)

    @cached_property
    def dim_sellers(self) -> DataFrame:
        return dimensions.dim_sellers(self.stg_sellers)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dimensions.dim_date(self.stg_orders)

    @cached_property
    def order_item_totals(self) -> DataFrame:
        return facts.order_item_totals(self.stg_order_items)

    @cached_property
    def order_payment_summary(self) -> DataFrame:
        return facts.order_payment_summary(self.stg_payments)

    @cached_property
    def order_review_score(self) -> DataFrame:
        return facts.order_review_score(self.stg_reviews)

    @cached_property
    def order_delivery_timing(self) -> DataFrame:
        return facts.order_delivery_timing(self.stg_orders)

    @cached_property
    def orders_with_buyers(self) -> DataFrame:
        """Order-fact rows with the buyer columns, from a single customer join."""
        buyers = self.dim_customers.select("customer_id", *facts.BUYER_COLUMNS)
        return facts.orders_with_buyers(
            self.order_delivery_timing,
            buyers,
            self.order_item_totals,
            self.order_payment_summary,
            self.order_review_score,
        )

    @cached_property
    def fact_orders(self) -> DataFrame:
        return self.orders_with_buyers.select(*facts.FACT_ORDER_COLUMNS)

    def stored_fact(self, name: str) -> DataFrame:
        """The order or item fact for a table that is stored; small jobs run first, so that fewer rows move."""
        if name == "fact_orders":
            parts = (self.stg_order_items, self.stg_payments, self.stg_reviews)
            return facts.stored_fact_orders(self.order_delivery_timing, self.dim_customers, *parts)
        return facts.stored_fact_order_items(self.stg_order_items, self.dim_products, self.dim_sellers)

    @cached_property
    def fact_order_items(self) -> DataFrame:
        return facts.fact_order_items(self.stg_order_items, self.dim_products, self.dim_sellers)

    @cached_property
    def dedup_reviews(self) -> DataFrame:
        return facts.dedup_reviews(self.stg_reviews)

    @cached_property
    def fact_reviews(self) -> DataFrame:
        return facts.fact_reviews(self.dedup_reviews, self.fact_orders)

    # serving
    @cached_property
    def orders_enriched(self) -> DataFrame:
        # Same rows as joining the order fact to the customers again, since
        # customer ids are unique; one customer join serves both tables.
        return marts.enriched_columns(self.orders_with_buyers)

    @cached_property
    def daily_sales(self) -> DataFrame:
        return marts.daily_sales(self.fact_orders)

    @cached_property
    def category_sales(self) -> DataFrame:
        return marts.category_sales(self.fact_order_items, self.dim_products, self.fact_orders)

    @cached_property
    def delivery_performance(self) -> DataFrame:
        return marts.delivery_performance(self.orders_enriched)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def tables(self) -> dict[str, DataFrame]:
        """The 18 layer tables by name."""
        return {name: self.table(name) for names in LAYERS.values() for name in names}


# Column order of the tables that may be stored partitioned (partition columns
# come last when read back).
_COLUMN_ORDER = {"fact_orders": facts.FACT_ORDER_COLUMNS, "orders_enriched": marts.ENRICHED_COLUMNS}

# Tables stored partitioned by purchase date when a build asks for it.
DATE_PARTITIONED = ("fact_orders", "orders_enriched")


def _stored(name: str) -> property:
    def read(self: StoredWarehouse) -> DataFrame:
        database = self._star_db if name in STAR_TABLES else self._serving_db
        df = read_stored_table(self._spark, name, database)
        return df.select(*_COLUMN_ORDER[name]) if name in _COLUMN_ORDER else df

    return property(read, doc=f"The stored {name} table.")


class StoredWarehouse(Warehouse):
    """A warehouse whose star and serving tables are read from a stored build.

    Staging tables and the per-order summaries stay lazy views over the raw
    tables; every star and serving table, by attribute or by ``table(name)``,
    is the stored copy.
    """

    def __init__(self, raw: RawTables, spark: SparkSession, star_db: str, serving_db: str):
        super().__init__(raw)
        self._spark = spark
        self._star_db = star_db
        self._serving_db = serving_db

    dim_customers = _stored("dim_customers")
    dim_products = _stored("dim_products")
    dim_sellers = _stored("dim_sellers")
    dim_date = _stored("dim_date")
    fact_orders = _stored("fact_orders")
    fact_order_items = _stored("fact_order_items")
    fact_reviews = _stored("fact_reviews")
    orders_enriched = _stored("orders_enriched")
    daily_sales = _stored("daily_sales")
    category_sales = _stored("category_sales")
    delivery_performance = _stored("delivery_performance")


def _staging_counts(warehouse: Warehouse) -> dict[str, int]:
    """Rows of each staging table. Every converted column is counted too, so malformed text fails here on any row."""
    counts = []
    for name in STAGING_TABLES:
        df = warehouse.table(name)
        converted = [F.count(column) for column, kind in df.dtypes if kind != "string"]
        totals = df.agg(F.count(F.lit(1)).alias("row_count"), F.array(F.lit(0).cast("long"), *converted).alias("converted"))
        # Comparing the counts keeps the planner from dropping them.
        counts.append(totals.where("array_max(converted) <= row_count").select(F.lit(name).alias("table_name"), "row_count"))
    return {row["table_name"]: int(row["row_count"]) for row in reduce(DataFrame.unionByName, counts).collect()}


def build_warehouse(
    spark: SparkSession,
    raw: RawTables,
    root: str,
    star_db: str = "star",
    serving_db: str = "serving",
    quality_db: str = "quality",
    run_checks: bool = True,
    partition_by_date: bool = False,
) -> tuple[DataFrame, StoredWarehouse]:
    """Build and store the warehouse from ``raw``; return ``layer, table_name, row_count`` and the stored view of it.

    Staging is exposed as temporary views. Star tables are stored in
    ``star_db`` and serving tables in ``serving_db`` under ``root``, each
    replaced as a whole; consumers of the order fact read the stored copy, so
    it is computed once. The declared checks run on the stored tables and
    their report is stored in ``quality_db`` (``run_checks=False`` skips
    them). Malformed text in a converted column fails the build before any table
    is stored.

    ``partition_by_date`` stores the order fact and the wide order table
    partitioned by purchase date, so date-filtered reads of a very large
    build prune folders; it costs one range shuffle of each and makes many
    small folders on small data, so it is off by default.
    """
    base = root.rstrip("/")
    lazy = Warehouse(raw)
    for name in STAGING_TABLES:
        lazy.table(name).createOrReplaceTempView(name)
    for database in (star_db, serving_db, quality_db):
        ensure_database(spark, database, f"{base}/{database}")

    stored = StoredWarehouse(raw, spark, star_db, serving_db)
    counts = _staging_counts(lazy)

    def store(name: str, make: Callable[[], DataFrame], database: str) -> Callable[[], int]:
        partitions = ("purchase_date",) if partition_by_date and name in DATE_PARTITIONED else ()
        return lambda: refresh_table(make(), name, f"{base}/{database}", database, partitions)

    # Tables of one wave depend only on raw data or on earlier waves.
    counts.update(
        run_together(
            {
                **{name: store(name, lambda name=name: lazy.stored_fact(name), star_db) for name in ("fact_orders", "fact_order_items")},
                **{
                    name: store(name, lambda name=name: lazy.table(name), star_db)
                    for name in ("dim_customers", "dim_products", "dim_sellers", "dim_date")
                },
            }
        )
    )
    counts.update(
        run_together(
            {
                "fact_reviews": store(
                    "fact_reviews", lambda: facts.stored_fact_reviews(lazy.stg_reviews, stored.table("fact_orders")), star_db
                ),
                "orders_enriched": store(
                    "orders_enriched",
                    lambda: marts.orders_enriched(stored.table("fact_orders"), stored.table("dim_customers")),
                    serving_db,
                ),
                "daily_sales": store("daily_sales", lambda: marts.daily_sales(stored.table("fact_orders")), serving_db),
                "category_sales": store(
                    "category_sales",
                    lambda: marts.category_sales(
                        stored.table("fact_order_items"), stored.table("dim_products"), stored.table("fact_orders")
                    ),
                    serving_db,
                ),
            }
        )
    )
    counts.update(
        run_together(
            {
                "delivery_performance": store(
                    "delivery_performance", lambda: marts.delivery_performance(stored.table("orders_enriched")), serving_db
                ),
            }
        )
    )
    if run_checks:
        checked = {name: stored.table(name) for names in LAYERS.values() for name in names}
        refresh_table(quality.quality_report(checked), "quality_report", f"{base}/{quality_db}", quality_db)

    rows = [(layer, name, counts[name]) for layer, names in LAYERS.items() for name in names]
    report = spark.createDataFrame(rows, "layer string, table_name string, row_count bigint")
    return report, stored


# Report datasets stored by ``build_chart_datasets``, each from the stored warehouse.
CHART_DATASETS = {
    "monthly_revenue": lambda w: reports.monthly_revenue(w.table("daily_sales")),
    "top_categories": lambda w: reports.top_categories(w.table("category_sales")),
    "top_states": lambda w: reports.top_states(w.table("orders_enriched")),
    "delivery_histogram": lambda w: reports.delivery_histogram(w.table("orders_enriched")),
    "delivery_median": lambda w: reports.delivery_median(w.table("orders_enriched")),
    "review_score_distribution": lambda w: reports.review_score_distribution(w.table("fact_reviews")),
    "orders_by_payment_type": lambda w: reports.orders_by_payment_type(w.table("orders_enriched")),
}


def build_chart_datasets(spark: SparkSession, raw: RawTables, root: str, charts_db: str = "charts") -> DataFrame:
    """Build the warehouse once, store the seven chart datasets and report ``dataset, row_count``.

    The build behind the charts skips the data checks and is stored in databases
    of its own, ``<charts_db>_star`` and ``<charts_db>_serving``, so that it never
    replaces a checked one.
    """
    base = root.rstrip("/")
    own = {part: f"{charts_db}_{part}" for part in ("star", "serving", "quality")}
    _, stored = build_warehouse(spark, raw, f"{base}/warehouse", *own.values(), run_checks=False)
    ensure_database(spark, charts_db, f"{base}/{charts_db}")
    counts = run_together(
        {
            name: (lambda name=name, make=make: refresh_table(make(stored), name, f"{base}/{charts_db}", charts_db))
            for name, make in CHART_DATASETS.items()
        }
    )
    return spark.createDataFrame(list(counts.items()), "dataset string, row_count bigint")
