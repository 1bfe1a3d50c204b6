"""What the named queries return, stated as DuckDB SQL over the raw tables.

Each constant is a complete statement that reads the eight raw tables as
views under their own names (``customers``, ``order_headers``, ...). The
tests run them in DuckDB and compare the results with the Spark queries; a
second engine, written independently of the DataFrame code, catches mistakes
that a test built from the same code would share.
"""

from marketlens.functions.columns import NULL_KEY_PART as _NULL_KEY_PART

# Marker for a NULL part of the item surrogate key, as a SQL literal.
_NULL_PART = f"'{_NULL_KEY_PART}'"

WAREHOUSE_CTES = f"""
WITH
stg_customers AS (
    SELECT nullif(customer_id, '') AS customer_id,
           nullif(customer_unique_id, '') AS customer_unique_id,
           nullif(customer_city, '') AS customer_city,
           upper(nullif(customer_state, '')) AS customer_state
    FROM customers
),
stg_orders AS (
    SELECT nullif(order_id, '') AS order_id,
           nullif(customer_id, '') AS customer_id,
           nullif(order_status, '') AS order_status,
           CAST(nullif(order_purchase_timestamp, '') AS TIMESTAMP) AS purchased_at,
           CAST(nullif(order_delivered_customer_date, '') AS TIMESTAMP) AS delivered_at,
           CAST(nullif(order_estimated_delivery_date, '') AS TIMESTAMP) AS estimated_at
    FROM order_headers
),
stg_order_items AS (
    SELECT nullif(order_id, '') AS order_id,
           CAST(order_item_id AS INTEGER) AS item_id,
           nullif(product_id, '') AS product_id,
           nullif(seller_id, '') AS seller_id,
           CAST(nullif(price, '') AS DECIMAL(18,2)) AS price,
           CAST(nullif(freight_value, '') AS DECIMAL(18,2)) AS freight
    FROM order_items
),
stg_products AS (
    SELECT nullif(p.product_id, '') AS product_id,
           coalesce(nullif(t.product_category_name_english, ''), nullif(p.product_category_name, ''), 'unknown') AS category,
           CAST(nullif(p.product_weight_g, '') AS DECIMAL(18,2)) AS weight_g
    FROM products p
    LEFT JOIN category_translation t ON p.product_category_name = t.product_category_name
),
stg_sellers AS (
    SELECT nullif(seller_id, '') AS seller_id,
           nullif(seller_city, '') AS seller_city,
           upper(nullif(seller_state, '')) AS seller_state
    FROM sellers
),
stg_payments AS (
    SELECT nullif(order_id, '') AS order_id,
           nullif(payment_type, '') AS payment_type,
           CAST(nullif(payment_installments, '') AS INTEGER) AS installments,
           CAST(nullif(payment_value, '') AS DECIMAL(18,2)) AS payment_value
    FROM payments
),
stg_reviews AS (
    SELECT nullif(review_id, '') AS review_id,
           nullif(order_id, '') AS order_id,
           CAST(nullif(review_score, '') AS INTEGER) AS score,
           CAST(nullif(review_creation_date, '') AS TIMESTAMP) AS created_at,
           CAST(nullif(review_answer_timestamp, '') AS TIMESTAMP) AS answered_at
    FROM reviews
),
dim_customers AS (SELECT customer_id, customer_unique_id, customer_city, customer_state FROM stg_customers),
dim_products AS (SELECT product_id, category, weight_g FROM stg_products),
dim_sellers AS (SELECT seller_id, seller_city, seller_state FROM stg_sellers),
order_item_totals AS (
    SELECT order_id,
           CAST(sum(price) AS DECIMAL(28,2)) AS revenue,
           CAST(sum(freight) AS DECIMAL(28,2)) AS freight,
           count(*) AS item_count
    FROM stg_order_items
    GROUP BY order_id
),
installment_counts AS (
    SELECT order_id, installments,
           row_number() OVER (PARTITION BY order_id ORDER BY count(*) DESC, installments ASC) AS rank_in_order
    FROM stg_payments WHERE installments IS NOT NULL GROUP BY order_id, installments
),
type_counts AS (
    SELECT order_id, payment_type,
           row_number() OVER (PARTITION BY order_id ORDER BY count(*) DESC, payment_type ASC) AS rank_in_order
    FROM stg_payments WHERE payment_type IS NOT NULL GROUP BY order_id, payment_type
),
order_payment_summary AS (
    SELECT s.order_id, s.payment_value, i.installments, t.payment_type
    FROM (SELECT order_id, CAST(sum(payment_value) AS DECIMAL(28,2)) AS payment_value
          FROM stg_payments GROUP BY order_id) s
    LEFT JOIN installment_counts i ON i.order_id IS NOT DISTINCT FROM s.order_id AND i.rank_in_order = 1
    LEFT JOIN type_counts t ON t.order_id IS NOT DISTINCT FROM s.order_id AND t.rank_in_order = 1
),
order_review_score AS (
    SELECT order_id, avg(score) AS avg_score FROM stg_reviews GROUP BY order_id
),
order_delivery_timing AS (
    SELECT order_id, customer_id, order_status, purchased_at, delivered_at, estimated_at,
           CAST(date_part('day', delivered_at - purchased_at) AS INTEGER) AS delivery_days,
           CAST(date_part('day', estimated_at - purchased_at) AS INTEGER) AS estimated_days,
           delivered_at <= estimated_at AS on_time
    FROM stg_orders
),
fact_orders AS (
    SELECT o.order_id, o.customer_id, CAST(o.purchased_at AS DATE) AS purchase_date, o.order_status,
           CAST(coalesce(i.revenue, 0) AS DECIMAL(28,2)) AS revenue,
           CAST(coalesce(i.freight, 0) AS DECIMAL(28,2)) AS freight,
           CAST(coalesce(i.item_count, 0) AS BIGINT) AS item_count,
           CAST(coalesce(p.payment_value, 0) AS DECIMAL(28,2)) AS payment_value,
           p.payment_type,
           CAST(coalesce(p.installments, 0) AS INTEGER) AS installments,
           r.avg_score, o.delivery_days, o.estimated_days, o.on_time
    FROM order_delivery_timing o
    JOIN dim_customers c ON c.customer_id = o.customer_id
    LEFT JOIN order_item_totals i ON i.order_id = o.order_id
    LEFT JOIN order_payment_summary p ON p.order_id = o.order_id
    LEFT JOIN order_review_score r ON r.order_id = o.order_id
),
fact_order_items AS (
    SELECT md5(coalesce(i.order_id, {_NULL_PART}) || '-' || coalesce(CAST(i.item_id AS VARCHAR), {_NULL_PART})) AS item_key,
           i.order_id, i.item_id, i.product_id, i.seller_id, i.price, i.freight
    FROM stg_order_items i
    JOIN dim_products p ON p.product_id = i.product_id
    JOIN dim_sellers s ON s.seller_id = i.seller_id
),
dedup_reviews AS (
    SELECT review_id, order_id, score, created_at, answered_at
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY review_id
            ORDER BY created_at ASC NULLS LAST, order_id ASC NULLS LAST, answered_at ASC NULLS LAST, score ASC NULLS LAST
        ) AS rank_in_review
        FROM stg_reviews
    )
    WHERE rank_in_review = 1
),
fact_reviews AS (
    SELECT review_id, order_id, score,
           CAST(date_part('day', answered_at - created_at) AS INTEGER) AS response_days
    FROM dedup_reviews
    WHERE order_id IN (SELECT order_id FROM fact_orders)
),
orders_enriched AS (
    SELECT f.order_id, f.purchase_date, f.order_status, c.customer_unique_id, c.customer_state, c.customer_city,
           f.revenue, f.freight, f.item_count, f.payment_value, f.payment_type, f.installments, f.delivery_days,
           CAST(f.on_time AS INTEGER) AS on_time, f.avg_score
    FROM fact_orders f
    JOIN dim_customers c ON c.customer_id = f.customer_id
),
daily_sales AS (
    SELECT purchase_date, count(*) AS orders,
           CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
           CAST(sum(freight) AS DECIMAL(38,2)) AS freight,
           CAST(sum(item_count) AS BIGINT) AS item_count,
           CAST(sum(revenue) AS DOUBLE) / count(*) AS avg_order_value
    FROM fact_orders WHERE order_status = 'delivered'
    GROUP BY purchase_date
),
delivered_category_items AS (
    SELECT i.*, p.category, f.purchase_date, f.avg_score
    FROM fact_order_items i
    JOIN dim_products p ON p.product_id = i.product_id
    JOIN fact_orders f ON f.order_id = i.order_id
    WHERE f.order_status = 'delivered'
),
category_sales AS (
    SELECT category,
           CAST(sum(price) AS DECIMAL(38,2)) AS revenue,
           count(DISTINCT order_id) AS orders,
           CAST(sum(price) AS DOUBLE) / count(price) AS avg_price,
           avg(avg_score) AS avg_score
    FROM delivered_category_items
    GROUP BY category
),
delivery_performance AS (
    SELECT customer_state, CAST(date_trunc('month', purchase_date) AS DATE) AS month,
           count(*) AS orders, avg(delivery_days) AS avg_delivery_days, avg(on_time) AS on_time_rate
    FROM orders_enriched
    WHERE order_status = 'delivered' AND delivery_days IS NOT NULL
    GROUP BY customer_state, CAST(date_trunc('month', purchase_date) AS DATE)
),
state_revenue AS (
    SELECT customer_state, CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue
    FROM orders_enriched WHERE order_status = 'delivered'
    GROUP BY customer_state
)
"""


def _over_warehouse(select: str) -> str:
    return WAREHOUSE_CTES + select


def _table(name: str, columns: str = "*") -> str:
    return _over_warehouse(f"SELECT {columns} FROM {name}")


STG_CUSTOMERS = _table("stg_customers")
STG_ORDERS = _table("stg_orders")
STG_ORDER_ITEMS = _table("stg_order_items")
STG_PRODUCTS = _table("stg_products")
STG_SELLERS = _table("stg_sellers")
STG_PAYMENTS = _table("stg_payments")
STG_REVIEWS = _table("stg_reviews")
DIM_CUSTOMERS = _table("dim_customers")
DIM_PRODUCTS = _table("dim_products")
DIM_SELLERS = _table("dim_sellers")
DIM_DATE = _over_warehouse(
    """
SELECT CAST(day AS DATE) AS day,
       CAST(year(day) AS INTEGER) AS year,
       CAST(month(day) AS INTEGER) AS month,
       CAST(quarter(day) AS INTEGER) AS quarter,
       dayname(day) AS weekday_name
FROM (
    SELECT unnest(generate_series(min(CAST(purchased_at AS DATE)), max(CAST(purchased_at AS DATE)), INTERVAL 1 DAY)) AS day
    FROM stg_orders
    HAVING min(purchased_at) IS NOT NULL
)
"""
)
ORDER_ITEM_TOTALS = _table("order_item_totals")
ORDER_PAYMENT_SUMMARY = _table("order_payment_summary")
ORDER_REVIEW_SCORE = _table("order_review_score")
ORDER_DELIVERY_TIMING = _table("order_delivery_timing")
FACT_ORDERS = _table("fact_orders")
FACT_ORDER_ITEMS = _table("fact_order_items")
DEDUP_REVIEWS = _table("dedup_reviews")
FACT_REVIEWS = _table("fact_reviews")
ORDERS_ENRICHED = _table("orders_enriched")
DAILY_SALES = _table("daily_sales")
CATEGORY_SALES = _table("category_sales")
DELIVERY_PERFORMANCE = _table("delivery_performance")

MONTHLY_REVENUE = _over_warehouse(
    """
SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS month,
       CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(orders) AS BIGINT) AS orders
FROM daily_sales GROUP BY 1 ORDER BY 1
"""
)
TOP_CATEGORIES = _over_warehouse(
    "SELECT category, revenue FROM category_sales ORDER BY revenue DESC, category ASC LIMIT 10"
)
TOP_STATES = _over_warehouse(
    "SELECT customer_state, revenue FROM state_revenue ORDER BY revenue DESC, customer_state ASC NULLS LAST LIMIT 12"
)
DELIVERY_HISTOGRAM = _over_warehouse(
    """
SELECT CAST(d.delivery_days AS INTEGER) AS delivery_days, CAST(coalesce(c.orders, 0) AS BIGINT) AS orders
FROM range(0, 61) d(delivery_days)
LEFT JOIN (SELECT delivery_days, count(*) AS orders FROM orders_enriched
           WHERE delivery_days BETWEEN 0 AND 60 GROUP BY delivery_days) c
  ON c.delivery_days = d.delivery_days
ORDER BY 1
"""
)
DELIVERY_MEDIAN = _over_warehouse(
    """
SELECT CAST(quantile_cont(delivery_days, 0.5) AS DOUBLE) AS median_days
FROM orders_enriched WHERE delivery_days BETWEEN 0 AND 60
"""
)
REVIEW_SCORE_DISTRIBUTION = _over_warehouse(
    "SELECT score, count(*) AS reviews FROM fact_reviews GROUP BY score ORDER BY score ASC NULLS LAST"
)
ORDERS_BY_PAYMENT_TYPE = _over_warehouse(
    """
SELECT payment_type, count(*) AS orders FROM orders_enriched
WHERE payment_type IS NOT NULL GROUP BY payment_type ORDER BY orders DESC, payment_type ASC
"""
)
DATASET_VOLUME = _over_warehouse(
    """
SELECT (SELECT count(*) FROM fact_orders) AS orders,
       (SELECT count(*) FROM fact_order_items) AS items,
       (SELECT count(DISTINCT customer_unique_id) FROM dim_customers) AS unique_customers,
       (SELECT count(DISTINCT category) FROM dim_products) AS categories,
       (SELECT min(purchase_date) FROM fact_orders) AS first_day,
       (SELECT max(purchase_date) FROM fact_orders) AS last_day
"""
)
CATEGORY_REVENUE_SHARE = _over_warehouse(
    """
SELECT category, revenue, share,
       sum(share) OVER (ORDER BY revenue DESC, category ASC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_share
FROM (SELECT category, revenue,
             CASE WHEN sum(revenue) OVER () = 0 THEN NULL
                  ELSE CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) END AS share
      FROM category_sales)
"""
)
STATE_REVENUE_SHARE = _over_warehouse(
    """
SELECT customer_state, revenue, share,
       sum(share) OVER (ORDER BY revenue DESC, customer_state ASC NULLS LAST
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_share
FROM (SELECT customer_state, revenue,
             CASE WHEN sum(revenue) OVER () = 0 THEN NULL
                  ELSE CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE) END AS share
      FROM state_revenue)
"""
)
REVIEW_SATISFACTION = _over_warehouse(
    """
SELECT avg(score) AS avg_score,
       CAST(count(*) FILTER (WHERE score = 5) AS DOUBLE) / nullif(count(score), 0) AS share_5,
       CAST(count(*) FILTER (WHERE score >= 4) AS DOUBLE) / nullif(count(score), 0) AS share_4_plus,
       CAST(count(*) FILTER (WHERE score <= 3) AS DOUBLE) / nullif(count(score), 0) AS share_3_minus
FROM fact_reviews WHERE score IS NOT NULL
"""
)
PAYMENT_TYPE_SHARE = _over_warehouse(
    """
SELECT payment_type, orders, CAST(orders AS DOUBLE) / CAST(sum(orders) OVER () AS DOUBLE) AS share
FROM (SELECT payment_type, count(*) AS orders FROM orders_enriched
      WHERE payment_type IS NOT NULL GROUP BY payment_type)
"""
)
REPEAT_ORDER_RATE = _over_warehouse(
    """
SELECT count(*) AS orders, count(DISTINCT customer_unique_id) AS unique_customers,
       CAST(count(*) - count(DISTINCT customer_unique_id) AS DOUBLE) / nullif(count(*), 0) AS rate
FROM orders_enriched
"""
)


def _yearly(measures: str) -> str:
    return _over_warehouse(
        f"SELECT CAST(year(purchase_date) AS INTEGER) AS year, {measures} FROM orders_enriched GROUP BY 1"
    )


METRIC_REVENUE = _yearly("CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue")
METRIC_FREIGHT = _yearly("CAST(sum(freight) AS DECIMAL(38,2)) AS freight")
METRIC_ORDER_COUNT = _yearly("count(DISTINCT order_id) AS orders")
METRIC_AVG_ORDER_VALUE = _yearly(
    "CAST(sum(revenue) AS DOUBLE) / nullif(count(DISTINCT order_id), 0) AS avg_order_value"
)
METRIC_AVG_DELIVERY_DAYS = _yearly("avg(delivery_days) AS avg_delivery_days")
METRIC_ON_TIME_RATE = _yearly("avg(on_time) AS on_time_rate")
METRIC_AVG_REVIEW_SCORE = _yearly("avg(avg_score) AS avg_review_score")
METRIC_REPEAT_CUSTOMER_RATE = _over_warehouse(
    """
SELECT year, count(customer_unique_id) AS people,
       count(*) FILTER (WHERE customer_unique_id IS NOT NULL AND n > 1) AS repeat_people,
       CAST(count(*) FILTER (WHERE customer_unique_id IS NOT NULL AND n > 1) AS DOUBLE)
           / nullif(count(customer_unique_id), 0) AS rate
FROM (SELECT CAST(year(purchase_date) AS INTEGER) AS year, customer_unique_id, count(*) AS n
      FROM orders_enriched GROUP BY 1, 2)
GROUP BY year
"""
)
METRIC_AVG_INSTALLMENTS = _over_warehouse(
    """
SELECT o.year, p.per_payment, o.per_order
FROM (SELECT CAST(year(purchase_date) AS INTEGER) AS year, avg(installments) AS per_order
      FROM orders_enriched GROUP BY 1) o
LEFT JOIN (SELECT CAST(year(f.purchase_date) AS INTEGER) AS year, avg(s.installments) AS per_payment
           FROM stg_payments s JOIN fact_orders f ON f.order_id = s.order_id GROUP BY 1) p
  ON p.year = o.year
"""
)

DUPLICATE_PRODUCT_IDS = _over_warehouse(
    "SELECT product_id, count(*) AS n FROM stg_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1"
)
ORDERS_MISSING_DELIVERY_TIME = _over_warehouse("SELECT * FROM stg_orders WHERE delivered_at IS NULL")
ORPHAN_FACT_ITEMS = _over_warehouse(
    """
SELECT * FROM fact_order_items i
WHERE i.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM fact_orders f WHERE f.order_id = i.order_id)
"""
)
UNEXPECTED_ORDER_STATUS = _over_warehouse(
    """
SELECT order_status, count(*) AS n FROM fact_orders
WHERE order_status IS NOT NULL
  AND order_status NOT IN ('delivered', 'shipped', 'canceled', 'unavailable', 'invoiced', 'processing', 'created', 'approved')
GROUP BY order_status
"""
)
REVIEW_SCORE_OUT_OF_RANGE = _over_warehouse(
    "SELECT * FROM fact_reviews WHERE score IS NOT NULL AND (score < 1 OR score > 5)"
)
NON_EMPTY_SERVING = _over_warehouse(
    """
SELECT table_name, row_count, row_count > 0 AS passed FROM (
    SELECT 'orders_enriched' AS table_name, (SELECT count(*) FROM orders_enriched) AS row_count
    UNION ALL SELECT 'daily_sales', (SELECT count(*) FROM daily_sales)
    UNION ALL SELECT 'category_sales', (SELECT count(*) FROM category_sales)
    UNION ALL SELECT 'delivery_performance', (SELECT count(*) FROM delivery_performance)
)
"""
)
REVENUE_RECONCILIATION = _over_warehouse(
    """
SELECT daily_total, category_total, CAST(daily_total - category_total AS DECIMAL(38,2)) AS difference,
       daily_total = category_total AS passed
FROM (SELECT CAST((SELECT sum(revenue) FROM daily_sales) AS DECIMAL(38,2)) AS daily_total,
             CAST((SELECT sum(revenue) FROM category_sales) AS DECIMAL(38,2)) AS category_total)
"""
)


def _unique(table: str, column: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, 'unique' AS check_name, "
        f"(SELECT count(*) FROM (SELECT {column} FROM {table} WHERE {column} IS NOT NULL "
        f"GROUP BY {column} HAVING count(*) > 1)) AS failures"
    )


def _not_null(table: str, column: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, 'not_null' AS check_name, "
        f"(SELECT count(*) FROM {table} WHERE {column} IS NULL) AS failures"
    )


def _relationship(table: str, column: str, parent: str, key: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, '{column}' AS column_name, 'relationships' AS check_name, "
        f"(SELECT count(*) FROM {table} c WHERE c.{column} IS NOT NULL "
        f"AND NOT EXISTS (SELECT 1 FROM {parent} p WHERE p.{key} = c.{column})) AS failures"
    )


_CHECKS = [
    check
    for table, column in (
        ("stg_orders", "order_id"),
        ("stg_customers", "customer_id"),
        ("stg_products", "product_id"),
        ("dim_customers", "customer_id"),
        ("dim_products", "product_id"),
        ("dim_sellers", "seller_id"),
        ("fact_order_items", "item_key"),
        ("fact_orders", "order_id"),
        ("fact_reviews", "review_id"),
    )
    for check in (_unique(table, column), _not_null(table, column))
] + [
    _relationship("fact_order_items", "product_id", "dim_products", "product_id"),
    _relationship("fact_order_items", "seller_id", "dim_sellers", "seller_id"),
    _relationship("fact_order_items", "order_id", "fact_orders", "order_id"),
    _relationship("fact_orders", "customer_id", "dim_customers", "customer_id"),
    _relationship("fact_reviews", "order_id", "fact_orders", "order_id"),
    "SELECT 'fact_orders', 'order_status', 'accepted_values', (SELECT count(DISTINCT order_status) FROM fact_orders "
    "WHERE order_status IS NOT NULL AND order_status NOT IN "
    "('delivered', 'shipped', 'canceled', 'unavailable', 'invoiced', 'processing', 'created', 'approved'))",
    "SELECT 'fact_reviews', 'score', 'accepted_range', "
    "(SELECT count(*) FROM fact_reviews WHERE score IS NOT NULL AND NOT (score BETWEEN 1 AND 5))",
    _not_null("orders_enriched", "order_id"),
    _not_null("daily_sales", "purchase_date"),
    _not_null("category_sales", "category"),
]

# The calendar checks need the calendar, which has its own statement above;
# they are stated through the same generate_series.
_CALENDAR = (
    "(SELECT unnest(generate_series(min(CAST(purchased_at AS DATE)), max(CAST(purchased_at AS DATE)), "
    "INTERVAL 1 DAY)) AS day FROM stg_orders HAVING min(purchased_at) IS NOT NULL)"
)
_CHECKS += [
    f"SELECT 'dim_date', 'day', 'unique', (SELECT count(*) FROM (SELECT day FROM {_CALENDAR} "
    "WHERE day IS NOT NULL GROUP BY day HAVING count(*) > 1))",
    f"SELECT 'dim_date', 'day', 'not_null', (SELECT count(*) FROM {_CALENDAR} WHERE day IS NULL)",
]

QUALITY_REPORT = _over_warehouse(
    "SELECT table_name, column_name, check_name, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM ("
    + "\nUNION ALL ".join(_CHECKS)
    + ")"
)

SEED_ORDERS = """
SELECT * FROM order_headers
WHERE order_status = 'delivered'
   OR NOT EXISTS (SELECT 1 FROM order_headers WHERE order_status = 'delivered')
ORDER BY order_id ASC NULLS LAST
LIMIT 40
"""

CONSISTENT_SUBSET = f"""
WITH seed AS ({SEED_ORDERS}),
kept_items AS (SELECT * FROM order_items WHERE order_id IN (SELECT order_id FROM seed))
SELECT 'customers' AS table_name, customer_id AS row_key FROM customers WHERE customer_id IN (SELECT customer_id FROM seed)
UNION ALL SELECT 'order_headers', order_id FROM seed
UNION ALL SELECT 'order_items', order_id FROM kept_items
UNION ALL SELECT 'products', product_id FROM products WHERE product_id IN (SELECT product_id FROM kept_items)
UNION ALL SELECT 'sellers', seller_id FROM sellers WHERE seller_id IN (SELECT seller_id FROM kept_items)
UNION ALL SELECT 'payments', order_id FROM payments WHERE order_id IN (SELECT order_id FROM seed)
UNION ALL SELECT 'reviews', review_id FROM reviews WHERE order_id IN (SELECT order_id FROM seed)
UNION ALL SELECT 'category_translation', product_category_name FROM category_translation
"""

EXPORT_RAW_CSV = "SELECT * FROM reviews"

MONTHLY_KPIS = _over_warehouse(
    """
SELECT CAST(date_trunc('month', purchase_date) AS DATE) AS month,
       count(DISTINCT order_id) AS orders,
       CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue,
       CAST(sum(freight) AS DECIMAL(38,2)) AS freight,
       CAST(sum(revenue) AS DOUBLE) / nullif(count(DISTINCT order_id), 0) AS avg_order_value,
       avg(delivery_days) AS avg_delivery_days,
       avg(on_time) AS on_time_rate,
       avg(avg_score) AS avg_review_score
FROM orders_enriched WHERE order_status = 'delivered'
GROUP BY 1 ORDER BY 1
"""
)
SELLER_PERFORMANCE = _over_warehouse(
    """
SELECT seller_id, CAST(sum(items) AS BIGINT) AS items, count(*) AS orders,
       CAST(sum(revenue) AS DECIMAL(38,2)) AS revenue, CAST(sum(freight) AS DECIMAL(38,2)) AS freight,
       avg(avg_score) AS avg_score, avg(CAST(on_time AS INTEGER)) AS on_time_rate
FROM (SELECT i.seller_id, i.order_id, count(*) AS items, sum(i.price) AS revenue, sum(i.freight) AS freight,
             max(f.avg_score) AS avg_score, bool_or(f.on_time) AS on_time
      FROM fact_order_items i JOIN fact_orders f ON f.order_id = i.order_id
      WHERE f.order_status = 'delivered'
      GROUP BY i.seller_id, i.order_id)
GROUP BY seller_id
"""
)
CATEGORY_MONTHLY_SALES = _over_warehouse(
    """
SELECT category, CAST(date_trunc('month', purchase_date) AS DATE) AS month,
       CAST(sum(price) AS DECIMAL(38,2)) AS revenue, count(*) AS items, count(DISTINCT order_id) AS orders
FROM delivered_category_items GROUP BY 1, 2
"""
)
SCORE_BY_DELIVERY_TIMELINESS = _over_warehouse(
    """
SELECT on_time, count(*) AS orders, avg(avg_score) AS avg_score,
       CAST(count(*) FILTER (WHERE avg_score <= 2) AS DOUBLE) / count(*) AS share_low
FROM orders_enriched WHERE order_status = 'delivered' AND avg_score IS NOT NULL
GROUP BY on_time
"""
)
CUSTOMER_ORDER_HISTORY = _over_warehouse(
    """
SELECT customer_unique_id, count(*) AS orders,
       count(*) FILTER (WHERE order_status = 'delivered') AS delivered_orders,
       min(purchase_date) AS first_purchase, max(purchase_date) AS last_purchase,
       CAST(coalesce(sum(revenue) FILTER (WHERE order_status = 'delivered'), 0) AS DECIMAL(38,2)) AS delivered_revenue,
       count(*) > 1 AS is_repeat
FROM orders_enriched WHERE customer_unique_id IS NOT NULL
GROUP BY customer_unique_id
"""
)
COHORT_RETENTION = _over_warehouse(
    """
WITH person_months AS (
    SELECT DISTINCT customer_unique_id, CAST(date_trunc('month', purchase_date) AS DATE) AS month
    FROM orders_enriched WHERE customer_unique_id IS NOT NULL AND purchase_date IS NOT NULL
),
cohorts AS (SELECT customer_unique_id, min(month) AS cohort_month FROM person_months GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT c.cohort_month,
       CAST(date_diff('month', c.cohort_month, m.month) AS INTEGER) AS months_since,
       s.cohort_size, count(*) AS active,
       CAST(count(*) AS DOUBLE) / s.cohort_size AS retention
FROM person_months m JOIN cohorts c USING (customer_unique_id) JOIN sizes s USING (cohort_month)
GROUP BY c.cohort_month, months_since, s.cohort_size
"""
).replace("\nWITH person_months AS (", ",\nperson_months AS (")
PAYMENT_MIX_BY_MONTH = _over_warehouse(
    """
SELECT CAST(date_trunc('month', o.purchased_at) AS DATE) AS month, p.payment_type,
       count(*) AS payments, count(DISTINCT p.order_id) AS orders,
       CAST(sum(p.payment_value) AS DECIMAL(38,2)) AS payment_value
FROM stg_payments p JOIN stg_orders o ON o.order_id = p.order_id
GROUP BY 1, 2
"""
)
REVIEW_RESPONSE_TIMES = _over_warehouse(
    """
SELECT CAST(date_trunc('month', d.created_at) AS DATE) AS month, count(*) AS reviews,
       avg(f.response_days) AS avg_response_days,
       count(*) FILTER (WHERE f.response_days > 3) AS late_answers
FROM fact_reviews f JOIN dedup_reviews d ON d.review_id = f.review_id
GROUP BY 1
"""
)
DELIVERY_ESTIMATE_SLACK = _over_warehouse(
    """
SELECT c.customer_state, count(*) AS orders,
       avg(f.estimated_days - f.delivery_days) AS avg_slack,
       count(*) FILTER (WHERE NOT f.on_time) AS late_orders
FROM fact_orders f JOIN dim_customers c ON c.customer_id = f.customer_id
WHERE f.order_status = 'delivered' AND f.delivery_days IS NOT NULL AND f.estimated_days IS NOT NULL
GROUP BY c.customer_state
"""
)
SELLER_CUSTOMER_LANES = _over_warehouse(
    """
SELECT seller_state, customer_state, CAST(sum(items) AS BIGINT) AS items, count(*) AS orders,
       CAST(sum(freight) AS DECIMAL(38,2)) AS freight,
       CAST(sum(freight) AS DOUBLE) / sum(items) AS avg_freight,
       avg(delivery_days) AS avg_delivery_days,
       avg(CAST(on_time AS INTEGER)) AS on_time_rate
FROM (SELECT s.seller_state, c.customer_state, i.order_id, count(*) AS items, sum(i.freight) AS freight,
             max(f.delivery_days) AS delivery_days, bool_or(f.on_time) AS on_time
      FROM fact_order_items i
      JOIN dim_sellers s ON s.seller_id = i.seller_id
      JOIN fact_orders f ON f.order_id = i.order_id
      JOIN dim_customers c ON c.customer_id = f.customer_id
      WHERE f.order_status = 'delivered'
      GROUP BY 1, 2, 3)
GROUP BY seller_state, customer_state
"""
)
ORDER_STATUS_BY_MONTH = _over_warehouse(
    """
SELECT CAST(date_trunc('month', purchased_at) AS DATE) AS month, order_status, count(*) AS orders
FROM stg_orders GROUP BY 1, 2
"""
)

PAYMENT_RECONCILIATION = """
WITH due AS (
    SELECT order_id, count(*) AS items, sum(amount) AS due FROM (
        SELECT DISTINCT order_id, order_item_id,
               coalesce(CAST(nullif(price, '') AS DECIMAL(18,2)), 0) + coalesce(CAST(nullif(freight_value, '') AS DECIMAL(18,2)), 0) AS amount
        FROM order_items WHERE order_id <> ''
    ) GROUP BY order_id
), paid AS (
    SELECT order_id, count(*) AS payments, sum(amount) AS paid FROM (
        SELECT DISTINCT order_id, payment_sequential, coalesce(CAST(nullif(payment_value, '') AS DECIMAL(18,2)), 0) AS amount
        FROM payments WHERE order_id <> ''
    ) GROUP BY order_id
), both_sides AS (
    SELECT coalesce(due.order_id, paid.order_id) AS order_id, coalesce(items, 0) AS items, coalesce(payments, 0) AS payments,
           CAST(coalesce(due, 0) AS DECIMAL(38,2)) AS due, CAST(coalesce(paid, 0) AS DECIMAL(38,2)) AS paid
    FROM due FULL JOIN paid ON due.order_id = paid.order_id
)
SELECT b.order_id, o.order_status, items, payments, due, paid, paid - due AS difference
FROM both_sides b LEFT JOIN order_headers o ON o.order_id = b.order_id
WHERE paid <> due
"""
SELLER_DISPATCH_DELAYS = """
WITH valid AS (
    SELECT order_id,
           try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') AS carrier,
           try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') AS delivered,
           try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') AS estimated
    FROM order_headers
), sales AS (
    SELECT i.seller_id, i.order_id, max(try_strptime(i.shipping_limit_date, '%Y-%m-%d %H:%M:%S')) AS last_limit
    FROM order_items i WHERE i.seller_id <> '' AND i.order_id <> '' GROUP BY ALL
), judged AS (
    SELECT seller_id, carrier > last_limit AS slow, delivered > estimated AS late
    FROM sales JOIN valid USING (order_id)
    WHERE last_limit IS NOT NULL AND carrier IS NOT NULL AND delivered IS NOT NULL AND estimated IS NOT NULL
)
SELECT seller_id, count(*) AS orders, count(*) FILTER (slow) AS late_dispatches,
       count(*) FILTER (slow)::DOUBLE / count(*) AS late_dispatch_rate,
       count(*) FILTER (late AND slow) AS late_by_seller, count(*) FILTER (late AND NOT slow) AS late_by_carrier
FROM judged GROUP BY seller_id
"""
BOUGHT_TOGETHER = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE order_id <> '' AND product_id <> ''),
each AS (SELECT product_id, count(*) AS orders FROM b GROUP BY product_id),
pairs AS (
    SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together
    FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL
)
SELECT product_a, product_b, orders_together, p.orders AS orders_a, q.orders AS orders_b,
       orders_together::DOUBLE * (SELECT count(DISTINCT order_id) FROM b) / (p.orders::DOUBLE * q.orders) AS lift
FROM pairs JOIN each p ON p.product_id = product_a JOIN each q ON q.product_id = product_b
"""
PRODUCT_PRICE_CHANGES = _over_warehouse(
    """
, moments AS (
    SELECT seller_id, product_id, purchased_at, min(price) AS price
    FROM stg_order_items JOIN stg_orders USING (order_id)
    WHERE price IS NOT NULL AND seller_id IS NOT NULL AND product_id IS NOT NULL AND purchased_at IS NOT NULL GROUP BY ALL
), compared AS (
    SELECT *, lag(purchased_at) OVER w AS previous_at, lag(price) OVER w AS old_price
    FROM moments WINDOW w AS (PARTITION BY seller_id, product_id ORDER BY purchased_at)
)
SELECT seller_id, product_id, purchased_at AS changed_at, previous_at, old_price, price AS new_price,
       price::DOUBLE / nullif(old_price, 0)::DOUBLE - 1 AS change
FROM compared WHERE price <> old_price
"""
)
REVIEW_COMPLAINT_WORDS = _over_warehouse(
    r"""
, kept AS (
    SELECT review_id, nullif(review_score, '')::INT AS score,
           regexp_extract_all(nfc_normalize(lower(review_comment_message)), '\p{L}+') AS words
    FROM reviews
    QUALIFY row_number() OVER (
        PARTITION BY nullif(review_id, '')
        ORDER BY nullif(review_creation_date, '')::TIMESTAMP NULLS LAST, nullif(order_id, '') NULLS LAST,
                 nullif(review_answer_timestamp, '')::TIMESTAMP NULLS LAST, nullif(review_score, '')::INT NULLS LAST,
                 review_comment_message NULLS LAST
    ) = 1
), counted AS (SELECT * FROM kept WHERE score IS NOT NULL AND len(words) > 0),
words AS (SELECT score <= 3 AS low, unnest(list_distinct(words)) AS word FROM counted)
SELECT word, count(*) AS reviews, count(*) FILTER (low) AS low_reviews,
       count(*) FILTER (low)::DOUBLE / count(*) / nullif((SELECT count(*) FILTER (score <= 3)::DOUBLE / count(*) FROM counted), 0) AS lift
FROM words GROUP BY word
"""
)


def _audit_select(table: str) -> str:
    from marketlens.operators.audit import DECIMAL_PATTERN, INTEGER_PATTERN, TIME_PATTERN, column_kind
    from marketlens.schemas import RAW_SCHEMAS

    checks = {
        "integer": lambda c: f"regexp_matches({c}, '{INTEGER_PATTERN}')",
        "decimal": lambda c: f"regexp_matches({c}, '{DECIMAL_PATTERN}')",
        "time": lambda c: f"(regexp_matches({c}, '{TIME_PATTERN}') AND try_strptime({c}, '%Y-%m-%d %H:%M:%S') IS NOT NULL)",
        "text": lambda c: "TRUE",
    }
    parts = []
    for name in RAW_SCHEMAS[table].fieldNames():
        valid = checks[column_kind(name)](name)
        parts.append(
            f"SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS rows, "
            f"count(*) FILTER (WHERE {name} IS NULL) AS nulls, "
            f"count(*) FILTER (WHERE {name} = '') AS blanks, "
            f"count(*) FILTER (WHERE {name} <> '' AND NOT {valid}) AS unparseable FROM {table}"
        )
    return "\nUNION ALL ".join(parts)


def _raw_value_audit() -> str:
    from marketlens.schemas import RAW_TABLES

    return "\nUNION ALL ".join(_audit_select(table) for table in RAW_TABLES)


RAW_VALUE_AUDIT = _raw_value_audit()
