"""Late-delivery risk: the chance that an order arrives after its estimated date.

A logistic regression is trained on past delivered orders whose lateness is
known and then scores open orders (not yet delivered, canceled or
unavailable) and recent ones (purchased in the last ``recent_days`` of the
data, kept out of training). Features are computed with Spark aggregations:

* the promised delivery span (whole days to the estimate), basket size,
  price, freight and freight share, purchase month and weekday;
* how often deliveries to the customer's state, and from the order's
  sellers, arrived late in the training period, smoothed toward the overall
  rate so that states and sellers with few orders are not over-trusted.
  Training orders are dealt into folds, and a fold's rates come from the
  other folds, so that no order's own outcome is among its features.

Statuses are compared case-insensitively here ('Delivered' counts as
delivered), since the status is a model input rather than a reported figure.
Training uses MLlib's distributed optimiser, and the lateness rates are
grouped aggregates joined back by key, so no orders are collected to the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.schemas import DELIVERED
from marketlens.session import stored

# Statuses of orders that are finished without a delivery.
CLOSED_STATUSES = ("delivered", "canceled", "unavailable")

FEATURES = (
    "estimated_days",
    "item_count",
    "revenue_value",
    "freight_value",
    "freight_share",
    "purchase_month",
    "purchase_weekday",
    "state_late_rate",
    "seller_late_rate",
)


# Folds of training orders; all other orders form one more.
FOLDS = 5


def late_rates(outcomes: DataFrame, key: str, prior: DataFrame, smoothing: float) -> DataFrame:
    """``key``, ``fold`` and ``rate``, the smoothed share of late orders with this key in all other folds.

    ``outcomes`` holds ``key``, ``fold`` and ``late``, which is NULL where the
    outcome must not count. ``prior`` is the overall share, as one row.
    """
    by_fold = outcomes.groupBy(key, "fold").agg(
        F.coalesce(F.sum("late"), F.lit(0.0)).alias("late"), F.count("late").alias("orders")
    )
    every_fold = Window.partitionBy(key)
    late = F.sum("late").over(every_fold) - F.col("late")
    orders = F.sum("orders").over(every_fold) - F.col("orders")
    return (
        by_fold.select(key, "fold", late.alias("late"), orders.alias("orders"))
        .crossJoin(prior)
        .select(key, "fold", ((F.col("late") + F.col("prior") * smoothing) / (F.col("orders") + smoothing)).alias("rate"))
    )


def order_features(fact_orders: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Per order: identifiers, status, the lateness label where known, and the order-level features."""
    customers = dim_customers.select("customer_id", "customer_state")
    orders = fact_orders.join(customers, "customer_id", "inner")
    revenue = F.col("revenue").cast("double")
    freight = F.col("freight").cast("double")
    return orders.select(
        "order_id",
        "purchase_date",
        "order_status",
        "customer_state",
        F.when(F.col("on_time").isNotNull(), (~F.col("on_time")).cast("double")).alias("late"),
        F.coalesce(F.col("estimated_days"), F.lit(0)).cast("double").alias("estimated_days"),
        F.col("item_count").cast("double").alias("item_count"),
        revenue.alias("revenue_value"),
        freight.alias("freight_value"),
        F.coalesce(F.try_divide(freight, revenue + freight), F.lit(0.0)).alias("freight_share"),
        F.month("purchase_date").cast("double").alias("purchase_month"),
        F.dayofweek("purchase_date").cast("double").alias("purchase_weekday"),
    )


def late_delivery_risk(
    fact_orders: DataFrame,
    dim_customers: DataFrame,
    fact_order_items: DataFrame,
    recent_days: int = 30,
    smoothing: float = 20.0,
    max_iterations: int = 50,
    found_share: float = 0.6,
) -> DataFrame:
    """Score open and recent orders with their probability of arriving late.

    Returns ``order_id, purchase_date, order_status, customer_state,
    estimated_days, late_probability, predicted_late, delivered_late`` where
    ``delivered_late`` is the observed outcome for recent orders that were
    already delivered (NULL otherwise), so the scores can be checked against
    what happened. ``predicted_late`` marks orders above the probability that
    ``found_share`` of the late training orders reach.
    """
    features = stored(order_features(fact_orders, dim_customers), "late-delivery-orders")
    last_day = features.agg(F.max("purchase_date").alias("last_day"))
    status = F.lower(F.col("order_status"))
    recent = F.col("purchase_date") > F.date_sub(F.col("last_day"), recent_days)
    is_training = (status == F.lit(DELIVERED)) & F.col("late").isNotNull() & ~F.col("recent")
    orders = (
        features.crossJoin(last_day)
        .withColumn("recent", recent)
        .withColumn("is_training", F.coalesce(is_training, F.lit(False)))
        .withColumn("fold", F.when(F.col("is_training"), F.pmod(F.xxhash64("order_id"), F.lit(FOLDS))).otherwise(FOLDS))
    )
    outcomes = orders.select("order_id", "customer_state", "fold", F.when(F.col("is_training"), F.col("late")).alias("late"))
    prior = outcomes.agg(F.avg("late").alias("prior"))

    # A few rows for each state: stored, so that the planner sees how small they are and broadcasts them.
    state_rates = stored(late_rates(outcomes, "customer_state", prior, smoothing), "late-delivery-state-rates")
    sales = stored(
        fact_order_items.select("order_id", "seller_id").distinct().join(outcomes.drop("customer_state"), "order_id"),
        "late-delivery-sales",
    )
    order_seller_rate = (
        sales.join(late_rates(sales, "seller_id", prior, smoothing), ["seller_id", "fold"])
        .groupBy("order_id")
        .agg(F.max("rate").alias("seller_late_rate"))
    )
    enriched = (
        orders.join(state_rates.withColumnRenamed("rate", "state_late_rate"), ["customer_state", "fold"], "left")
        .join(order_seller_rate, "order_id", "left")
        .crossJoin(prior)
        .withColumn("state_late_rate", F.coalesce("state_late_rate", "prior"))
        .withColumn("seller_late_rate", F.coalesce("seller_late_rate", "prior"))
    )
    # Training reads the features many times and scoring once more.
    enriched = stored(enriched, "late-delivery-features")

    model = fit_late_model(enriched.where(F.col("is_training")), max_iterations)
    probability = vector_to_array(F.col("probability"))[1]
    late_training = model.transform(enriched.where("is_training AND late = 1")).select(probability.alias("chance"))
    # Without a late order to learn from, none is predicted.
    cutoff = (late_training.approxQuantile("chance", [1 - found_share], 0.001) or [1.0])[0]
    is_open = ~F.coalesce(status, F.lit("")).isin(list(CLOSED_STATUSES))
    to_score = enriched.where(is_open | (F.col("recent") & (status == F.lit(DELIVERED))))
    scored = model.transform(to_score)
    return scored.select(
        "order_id",
        "purchase_date",
        "order_status",
        "customer_state",
        F.col("estimated_days").cast("int").alias("estimated_days"),
        probability.alias("late_probability"),
        (probability >= F.lit(cutoff)).alias("predicted_late"),
        F.when(status == F.lit(DELIVERED), F.col("late") == F.lit(1.0)).alias("delivered_late"),
    )


def fit_late_model(training: DataFrame, max_iterations: int = 50) -> PipelineModel:
    """Fit scaler and logistic regression on rows with the ``late`` label and the ``FEATURES`` columns."""
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(FEATURES), outputCol="raw_features", handleInvalid="keep"),
            StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
            LogisticRegression(
                featuresCol="features",
                labelCol="late",
                maxIter=max_iterations,
                regParam=0.01,
                elasticNetParam=0.0,
            ),
        ]
    )
    return pipeline.fit(training)
