"""Plan shape: built-in expressions only, pruned scans, no pairwise joins, partial aggregation."""

import pytest

from marketlens.plans import queries

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["fact_orders", "orders_enriched", "category_sales", "quality_report", "cohort_retention", "seller_performance"],
)
def test_no_python_evaluation_and_no_pairwise_join(spark, data_dir, name):
    plan = _plan(getattr(queries, name)(spark, f"{data_dir}/sf0.001"))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "CartesianProduct" not in plan


def test_scans_read_only_needed_columns(spark, data_dir):
    df = queries.monthly_revenue(spark, f"{data_dir}/sf0.001")
    df.collect()
    plan = _plan(df)
    assert "order_approved_at" not in plan and "review_comment_message" not in plan
    assert "payment_installments" not in plan


def test_review_deduplication_aggregates_partially_without_a_window(spark, data_dir):
    plan = _plan(queries.dedup_reviews(spark, f"{data_dir}/sf0.001"))
    assert "Window" not in plan
    assert "partial_min" in plan


def test_one_row_pairings_only(spark, data_dir):
    for name in ("dataset_volume", "revenue_reconciliation", "seed_orders"):
        df = getattr(queries, name)(spark, f"{data_dir}/sf0.001")
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan


def test_a_hot_seller_is_split_across_tasks(spark, data_dir):
    from marketlens.plans.warehouse import Warehouse
    from marketlens.sources import read_raw_tables
    from marketlens.sources.raw import RawTables

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.shuffle.partitions": "16",
    }
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        raw = read_raw_tables(spark, f"{data_dir}/sf0.1")
        # Several input splits, as a large table has; a split point falls between map outputs.
        tables = {name: raw[name] for name in raw}
        tables["order_items"] = raw["order_items"].repartition(8)
        df = Warehouse(RawTables(tables)).fact_order_items
        df.collect()
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin(skew=true) [seller_id" in plan
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
