"""Named queries over a folder of raw exports.

Each function takes a Spark session and the folder holding the eight raw
tables (``<name>.parquet``) and returns a lazy DataFrame, except the jobs that
store data (loading, building, exporting), which run their writes and return
a small report of what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators import analytics, approximate, audit, baskets, comments, forecast, metrics, prices, quality, reports, risk, staging, subset, subtotals
from marketlens.operators.quarantine import kept_tables, quarantine_rows
from marketlens.plans.releases import offer_release
from marketlens.plans.warehouse import SERVING_TABLES, Warehouse, build_chart_datasets, build_warehouse as _build
from marketlens.schemas import ORDER_STATUSES, RAW_SCHEMAS, RAW_TABLES
from marketlens.session import stored, work_root
from marketlens.sources.raw import export_csv, load_dataset, read_raw_csv, read_raw_tables


def _w(spark: SparkSession, folder: str) -> Warehouse:
    return Warehouse.from_folder(spark, folder)


# --- loading, building and exporting ---------------------------------------------------------


def load_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load the eight raw exports into the ``raw`` database and report each table's row count."""
    return load_dataset(spark, folder, work_root(spark, "raw"))


def build_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Build and store the staging, star and serving layers with their checks; report row counts."""
    report, _ = _build(spark, read_raw_tables(spark, folder), work_root(spark, "warehouse"))
    return report


def chart_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Store the seven chart datasets from one build of the warehouse; report their row counts."""
    return build_chart_datasets(spark, read_raw_tables(spark, folder), work_root(spark, "charts"))


def export_raw_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw reviews to CSV with a header and read the file back with the all-text schema."""
    target = f"{work_root(spark, 'export')}/reviews"
    export_csv(read_raw_tables(spark, folder)["reviews"], target)
    return read_raw_csv(spark, target, RAW_SCHEMAS["reviews"])


def sample_extract(spark: SparkSession, folder: str, n: int = 40) -> DataFrame:
    """Cut a consistent sample of ``n`` delivered orders and write it as eight CSV exports; report rows written.

    The eight exports are written by concurrent jobs; each count is read back
    from the written files.
    """
    counts = subset.export_sample(read_raw_tables(spark, folder), work_root(spark, "sample"), n)
    return spark.createDataFrame([(name, counts[name]) for name in RAW_TABLES], "table_name string, row_count bigint")


def raw_value_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every raw column: rows, NULLs, blanks and values that do not parse as its type."""
    return audit.raw_value_audit(read_raw_tables(spark, folder))


def quarantine_raw_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Store the raw rows apart by whether and why the warehouse can't use them; report how many there are."""
    return quarantine_rows(read_raw_tables(spark, folder), work_root(spark, "quarantine"))


def guarded_release(spark: SparkSession, folder: str) -> DataFrame:
    """Release a warehouse of the fit rows, offer one of all rows, and report what is in use after each."""
    raw, root = read_raw_tables(spark, folder), work_root(spark, "releases")
    quarantine_rows(raw, f"{root}/rows")
    screened = offer_release(spark, kept_tables(spark, f"{root}/rows"), f"{root}/warehouse", "screened")
    return screened.unionByName(offer_release(spark, raw, f"{root}/warehouse", "full"))


# --- staging and star ------------------------------------------------------------------------


def stg_customers(spark, folder):
    """Staged customers: ids, city and upper-cased state, one row per raw customer row."""
    return _w(spark, folder).stg_customers


def stg_orders(spark, folder):
    """Staged orders: ids, status and typed purchase, delivery and estimated delivery times."""
    return _w(spark, folder).stg_orders


def stg_order_items(spark, folder):
    """Staged item lines: order, line number, product, seller, typed price and freight."""
    return _w(spark, folder).stg_order_items


def stg_products(spark, folder):
    """Staged products with the category resolved to its English name when translated, and typed weight."""
    return _w(spark, folder).stg_products


def stg_sellers(spark, folder):
    """Staged sellers: id, city and upper-cased state."""
    return _w(spark, folder).stg_sellers


def stg_payments(spark, folder):
    """Staged payment rows: order, type, typed installments and value."""
    return _w(spark, folder).stg_payments


def stg_reviews(spark, folder):
    """Staged review rows: id, order, typed score, creation and answer times."""
    return _w(spark, folder).stg_reviews


def dim_customers(spark, folder):
    """Customer dimension on its natural key, without deduplication."""
    return _w(spark, folder).dim_customers


def dim_products(spark, folder):
    """Product dimension with the resolved category and weight."""
    return _w(spark, folder).dim_products


def dim_sellers(spark, folder):
    """Seller dimension."""
    return _w(spark, folder).dim_sellers


def dim_date(spark, folder):
    """Calendar of every day from the first to the last purchase date."""
    return _w(spark, folder).dim_date


def order_item_totals(spark, folder):
    """Per order: summed prices, summed freight and number of item rows."""
    return _w(spark, folder).order_item_totals


def order_payment_summary(spark, folder):
    """Per order: total paid, most frequent installment count and payment type."""
    return _w(spark, folder).order_payment_summary


def order_review_score(spark, folder):
    """Per order: mean score over all its review rows, before deduplication."""
    return _w(spark, folder).order_review_score


def order_delivery_timing(spark, folder):
    """Per order: whole days to delivery and to the estimate, and the on-time flag."""
    return _w(spark, folder).order_delivery_timing


def fact_orders(spark, folder):
    """Order fact: one row per order with a known customer, with item, payment, review and delivery measures."""
    return _w(spark, folder).fact_orders


def fact_order_items(spark, folder):
    """Item fact: items whose product and seller exist, with a hashed key."""
    return _w(spark, folder).fact_order_items


def dedup_reviews(spark, folder):
    """One review row per review id: earliest created, then smallest order, earliest answer, smallest score."""
    return _w(spark, folder).dedup_reviews


def fact_reviews(spark, folder):
    """Review fact: deduplicated reviews whose winning row names a known order, with days to the answer."""
    return _w(spark, folder).fact_reviews


# --- serving ---------------------------------------------------------------------------------


def orders_enriched(spark, folder):
    """Wide order table: the order fact with the buyer person, state and city, all statuses."""
    return _w(spark, folder).orders_enriched


def daily_sales(spark, folder):
    """Delivered orders' sales per purchase date."""
    return _w(spark, folder).daily_sales


def category_sales(spark, folder):
    """Delivered item sales per product category."""
    return _w(spark, folder).category_sales


def delivery_performance(spark, folder):
    """Delivery days and on-time rate per customer state and purchase month, delivered orders."""
    return _w(spark, folder).delivery_performance


# --- reports and headline figures ------------------------------------------------------------


def monthly_revenue(spark, folder):
    """Delivered revenue and order count per purchase month, ascending."""
    return reports.monthly_revenue(_w(spark, folder).daily_sales)


def top_categories(spark, folder):
    """The ten categories with the highest delivered item revenue."""
    return reports.top_categories(_w(spark, folder).category_sales)


def top_states(spark, folder):
    """The twelve customer states with the most delivered revenue."""
    return reports.top_states(_w(spark, folder).orders_enriched)


def delivery_histogram(spark, folder):
    """Orders per whole delivery day from 0 to 60, any status."""
    return reports.delivery_histogram(_w(spark, folder).orders_enriched)


def delivery_median(spark, folder):
    """Exact median delivery days over orders with 0 to 60 days."""
    return reports.delivery_median(_w(spark, folder).orders_enriched)


def review_score_distribution(spark, folder):
    """Deduplicated reviews per score, ascending, NULL last."""
    return reports.review_score_distribution(_w(spark, folder).fact_reviews)


def orders_by_payment_type(spark, folder):
    """Orders per most frequent payment type, descending."""
    return reports.orders_by_payment_type(_w(spark, folder).orders_enriched)


def dataset_volume(spark, folder):
    """Headline sizes: orders, items, unique customers, categories and the purchase span."""
    w = _w(spark, folder)
    return reports.dataset_volume(w.fact_orders, w.fact_order_items, w.dim_customers, w.dim_products)


def category_revenue_share(spark, folder):
    """Each category's share of delivered item revenue and the running share."""
    return reports.category_revenue_share(_w(spark, folder).category_sales)


def state_revenue_share(spark, folder):
    """Each customer state's share of delivered revenue and the running share."""
    return reports.state_revenue_share(_w(spark, folder).orders_enriched)


def review_satisfaction(spark, folder):
    """Mean score and score-band shares over deduplicated scored reviews."""
    return reports.review_satisfaction(_w(spark, folder).fact_reviews.where(F.col("score").isNotNull()))


def payment_type_share(spark, folder):
    """Each most frequent payment type's share of orders."""
    return reports.payment_type_share(reports.orders_by_payment_type(_w(spark, folder).orders_enriched))


def repeat_order_rate(spark, folder):
    """Share of orders beyond each person's first."""
    return reports.repeat_order_rate(_w(spark, folder).orders_enriched)


# --- metrics by purchase year ----------------------------------------------------------------

def _purchase_year():
    return F.year("purchase_date").alias("year")


def _yearly(metric, spark, folder):
    return metric(_w(spark, folder).orders_enriched, by=[_purchase_year()])


def metric_revenue(spark, folder):
    """Revenue (item prices) per purchase year."""
    return _yearly(metrics.revenue, spark, folder)


def metric_freight(spark, folder):
    """Freight per purchase year."""
    return _yearly(metrics.freight, spark, folder)


def metric_order_count(spark, folder):
    """Distinct orders per purchase year."""
    return _yearly(metrics.order_count, spark, folder)


def metric_avg_order_value(spark, folder):
    """Revenue over distinct orders per purchase year."""
    return _yearly(metrics.avg_order_value, spark, folder)


def metric_avg_delivery_days(spark, folder):
    """Mean whole delivery days per purchase year."""
    return _yearly(metrics.avg_delivery_days, spark, folder)


def metric_on_time_rate(spark, folder):
    """On-time rate per purchase year."""
    return _yearly(metrics.on_time_rate, spark, folder)


def metric_avg_review_score(spark, folder):
    """Mean per-order review score per purchase year."""
    return _yearly(metrics.avg_review_score, spark, folder)


def metric_repeat_customer_rate(spark, folder):
    """People with two or more orders over people with any, per purchase year."""
    return _yearly(metrics.repeat_customer_rate, spark, folder)


def metric_avg_installments(spark, folder):
    """Mean installments per purchase year, per payment row and per order's modal count."""
    w = _w(spark, folder)
    order_years = w.fact_orders.select("order_id", _purchase_year())
    per_payment = metrics.avg_installments(w.stg_payments.join(order_years, "order_id", "inner"), by=["year"])
    per_order = metrics.avg_installments(w.orders_enriched, by=[_purchase_year()])
    per_payment = per_payment.select(F.col("year").alias("_year"), F.col("avg_installments").alias("per_payment"))
    # Orders without a purchase time have a NULL year on both sides.
    joined = per_order.join(per_payment, F.col("year").eqNullSafe(F.col("_year")), "left")
    return joined.select("year", "per_payment", F.col("avg_installments").alias("per_order"))


# --- data-quality checks ---------------------------------------------------------------------


def duplicate_product_ids(spark, folder):
    """Uniqueness check: product ids listed more than once among staged products."""
    return quality.check_unique(_w(spark, folder).stg_products, "product_id")


def orders_missing_delivery_time(spark, folder):
    """Not-NULL check: staged orders with no delivery time."""
    return quality.check_not_null(_w(spark, folder).stg_orders, "delivered_at")


def orphan_fact_items(spark, folder):
    """Relationship check: item fact rows whose order is not in the order fact."""
    w = _w(spark, folder)
    return quality.check_relationship(w.fact_order_items, "order_id", w.fact_orders, "order_id")


def unexpected_order_status(spark, folder):
    """Accepted-values check: order statuses outside the eight known ones, with counts."""
    return quality.check_accepted_values(_w(spark, folder).fact_orders, "order_status", ORDER_STATUSES)


def review_score_out_of_range(spark, folder):
    """Range check: review fact rows with a score outside 1 to 5."""
    return quality.check_range(_w(spark, folder).fact_reviews, "score", 1, 5, "score IS NOT NULL")


def non_empty_serving(spark, folder):
    """Check that each serving table holds rows."""
    w = _w(spark, folder)
    return quality.check_not_empty({name: w.table(name) for name in SERVING_TABLES})


def revenue_reconciliation(spark, folder):
    """Delivered revenue in the daily and category sales marts and their difference."""
    w = _w(spark, folder)
    return quality.reconcile_revenue(w.daily_sales, w.category_sales)


def quality_report(spark, folder):
    """The 30 declared checks with their failure counts."""
    w = _w(spark, folder)
    # Many checks read the facts, and the serving tables derive from them.
    w.orders_with_buyers = stored(w.orders_with_buyers, "checked-orders")
    w.fact_order_items = stored(w.fact_order_items, "checked-items")
    w.fact_reviews = stored(w.fact_reviews, "checked-reviews")
    return quality.quality_report(w.tables())


# --- subsetting ------------------------------------------------------------------------------


def seed_orders(spark, folder):
    """The first 40 delivered raw orders by order id (all orders if none is delivered)."""
    return subset.seed_orders(read_raw_tables(spark, folder)["order_headers"])


def consistent_subset(spark, folder):
    """Table name and first column of every raw row tied to the seed orders."""
    raw = read_raw_tables(spark, folder)
    return subset.subset_keys(subset.consistent_subset(raw, subset.seed_orders(raw["order_headers"])))


# --- analyses --------------------------------------------------------------------------------


def monthly_kpis(spark, folder):
    """Monthly dashboard of delivered orders."""
    return analytics.monthly_kpis(_w(spark, folder).orders_enriched)


def seller_performance(spark, folder):
    """Per seller: delivered item revenue, items, orders, mean order score and on-time rate."""
    w = _w(spark, folder)
    return analytics.seller_performance(w.fact_order_items, w.fact_orders)


def category_monthly_sales(spark, folder):
    """Delivered item revenue, items and distinct orders per category and purchase month."""
    w = _w(spark, folder)
    return analytics.category_monthly_sales(w.fact_order_items, w.dim_products, w.fact_orders)


def score_by_delivery_timeliness(spark, folder):
    """Mean review score and low-score share for delivered orders, on time versus late."""
    return analytics.score_by_delivery_timeliness(_w(spark, folder).orders_enriched)


def customer_order_history(spark, folder):
    """Per person: orders, first and last purchase, delivered revenue, repeat flag."""
    return analytics.customer_order_history(_w(spark, folder).orders_enriched)


def cohort_retention(spark, folder):
    """Monthly buyer cohorts and how many of each buy again in later months."""
    return analytics.cohort_retention(_w(spark, folder).orders_enriched)


def payment_mix_by_month(spark, folder):
    """Payment rows, orders and paid value per payment type and purchase month."""
    w = _w(spark, folder)
    return analytics.payment_mix_by_month(w.stg_payments, w.stg_orders)


def review_response_times(spark, folder):
    """Per creation month: deduplicated reviews and mean whole days to the answer."""
    w = _w(spark, folder)
    return analytics.review_response_times(w.dedup_reviews, w.fact_orders)


def delivery_estimate_slack(spark, folder):
    """Per customer state: mean whole days delivered ahead of the estimate, late orders."""
    w = _w(spark, folder)
    return analytics.delivery_estimate_slack(w.fact_orders, w.dim_customers)


def order_status_by_month(spark, folder):
    """Orders per purchase month and exact status."""
    return analytics.order_status_by_month(_w(spark, folder).stg_orders)


def seller_customer_lanes(spark, folder):
    """Delivery days, on-time rate and freight per seller state to customer state lane, delivered orders."""
    w = _w(spark, folder)
    return analytics.seller_customer_lanes(w.fact_order_items, w.dim_sellers, w.fact_orders, w.dim_customers)


def payment_reconciliation(spark, folder):
    """Orders whose payments don't add up to their items and freight."""
    raw = read_raw_tables(spark, folder)
    return analytics.payment_reconciliation(raw["order_headers"], raw["order_items"], raw["payments"])


def seller_dispatch_delays(spark, folder):
    """Per seller: orders handed to the carrier too late, and who began late deliveries."""
    raw = read_raw_tables(spark, folder)
    return analytics.seller_dispatch_delays(raw["order_headers"], raw["order_items"])


def bought_together(spark, folder):
    """Pairs of products in one order, and how much more often than chance they meet."""
    return baskets.bought_together(read_raw_tables(spark, folder)["order_items"])


def product_price_changes(spark, folder):
    """Sales of a seller's product at another price than at the sale before."""
    w = _w(spark, folder)
    return prices.product_price_changes(w.stg_order_items, w.stg_orders)


def review_complaint_words(spark, folder):
    """Words of review comments, and how much more often than usual reviews with them are low."""
    reviews = read_raw_tables(spark, folder)["reviews"]
    return comments.complaint_words(staging.stg_reviews(reviews, "review_comment_message"))


def category_sales_forecast(spark, folder, as_of=None):
    """Expected revenue per category and day for the 28 days after ``as_of``, by default the last 28 on record."""
    w = _w(spark, folder)
    if as_of is None:
        as_of = w.fact_orders.agg(F.date_sub(F.max("purchase_date"), forecast.HORIZON_DAYS)).first()[0]
    return forecast.forecast_category_sales(forecast.category_daily_revenue(w.fact_order_items, w.dim_products, w.fact_orders), as_of)


# --- approximate aggregates ------------------------------------------------------------------


def approx_buyers_by_month(spark, folder):
    """Per purchase month: orders and an estimate of distinct buying persons."""
    return approximate.approx_buyers_by_month(_w(spark, folder).orders_enriched)


def approx_delivery_quantiles(spark, folder):
    """Per customer state: approximate p50, p90 and p99 delivery days."""
    return approximate.approx_delivery_quantiles(_w(spark, folder).orders_enriched)


def approx_category_orders(spark, folder):
    """Per category: delivered item revenue and an estimate of distinct orders."""
    w = _w(spark, folder)
    return approximate.approx_category_orders(w.fact_order_items, w.dim_products, w.fact_orders)


def sales_subtotals(spark, folder):
    """Delivered sales by month, state and category with all subtotals; each row's buyers are estimated from its stored summary."""
    w = _w(spark, folder)
    groups = stored(subtotals.sales_subtotals(w.fact_order_items, w.dim_products, w.fact_orders, w.dim_customers), "sales-subtotals")
    return groups.select("*", F.hll_sketch_estimate("buyers").cast("double").alias("buyers_estimate")).drop("buyers")


# --- prediction ------------------------------------------------------------------------------


def late_delivery_risk(spark, folder):
    """Probability of late arrival for open and recent orders, learned from past delivered orders."""
    w = _w(spark, folder)
    return risk.late_delivery_risk(w.fact_orders, w.dim_customers, w.fact_order_items)
