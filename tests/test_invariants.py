"""Results that must not change: roll-ups, partitioning, time zone and reloads."""

from pyspark.sql import functions as F

from marketlens.plans import queries


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_monthly_totals_equal_daily_totals(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    monthly = queries.monthly_revenue(spark, folder).agg(F.sum("revenue"), F.sum("orders")).first()
    daily = queries.daily_sales(spark, folder).agg(F.sum("revenue"), F.sum("orders")).first()
    assert tuple(monthly) == tuple(daily)


def test_results_do_not_depend_on_partitioning_or_time_zone(spark, data_dir):
    folder = f"{data_dir}/odd"
    names = ("fact_orders", "dedup_reviews", "delivery_performance", "cohort_retention")
    baseline = {name: _rows(getattr(queries, name)(spark, folder)) for name in names}
    previous = (spark.conf.get("spark.sql.shuffle.partitions"), spark.conf.get("spark.sql.session.timeZone"))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        for name in names:
            assert _rows(getattr(queries, name)(spark, folder)) == baseline[name], name
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous[0])
        spark.conf.set("spark.sql.session.timeZone", previous[1])


def test_reloading_and_rebuilding_give_the_same_counts(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    assert _rows(queries.load_raw_tables(spark, folder)) == _rows(queries.load_raw_tables(spark, folder))
    first = _rows(queries.build_warehouse(spark, folder))
    assert first == _rows(queries.build_warehouse(spark, folder))
    built = {name: count for _, name, count in first}
    assert built["fact_orders"] == queries.fact_orders(spark, folder).count()
    assert built["delivery_performance"] == queries.delivery_performance(spark, folder).count()
    assert len(first) == 18


def test_chart_datasets_have_their_fixed_sizes(spark, data_dir):
    got = dict(map(tuple, queries.chart_datasets(spark, f"{data_dir}/sf0.001").collect()))
    assert got["delivery_histogram"] == 61 and got["delivery_median"] == 1
    assert got["top_categories"] <= 10 and got["top_states"] <= 12 and len(got) == 7


def test_sample_extract_writes_the_consistent_subset(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    written = dict(map(tuple, queries.sample_extract(spark, folder).collect()))
    kept = queries.consistent_subset(spark, folder).groupBy("table_name").count()
    assert written == {**{name: 0 for name in written}, **dict(map(tuple, kept.collect()))}
    assert written["order_headers"] == 40


def test_stored_and_lazy_wide_order_tables_agree(spark, data_dir):
    from marketlens.operators import marts
    from marketlens.plans.warehouse import Warehouse

    w = Warehouse.from_folder(spark, f"{data_dir}/odd")
    assert _rows(w.orders_enriched) == _rows(marts.orders_enriched(w.fact_orders, w.dim_customers))


def test_stored_warehouse_reads_stored_tables(spark, data_dir, scratch):
    from marketlens.plans.warehouse import Warehouse, build_warehouse
    from marketlens.sources import read_raw_tables

    folder = f"{data_dir}/sf0.001"
    _, stored = build_warehouse(spark, read_raw_tables(spark, folder), scratch, run_checks=False)
    plan = stored.fact_orders._jdf.queryExecution().optimizedPlan().toString()
    assert "star.fact_orders" in plan and "order_headers" not in plan
    assert _rows(stored.table("daily_sales")) == _rows(Warehouse.from_folder(spark, folder).daily_sales)


def test_date_partitioned_build_stores_the_same_rows_and_prunes(spark, data_dir, scratch):
    from marketlens.plans.warehouse import build_warehouse
    from marketlens.sources import read_raw_tables

    raw = read_raw_tables(spark, f"{data_dir}/sf0.001")
    plain_report, plain = build_warehouse(spark, raw, f"{scratch}/plain", run_checks=False)
    dated_report, dated = build_warehouse(
        spark, raw, f"{scratch}/dated", star_db="star_dated", serving_db="serving_dated", run_checks=False,
        partition_by_date=True,
    )
    assert _rows(plain_report) == _rows(dated_report)
    assert dated.fact_orders.columns == plain.fact_orders.columns
    assert _rows(dated.orders_enriched) == _rows(plain.orders_enriched)
    one_day = dated.fact_orders.where(F.col("purchase_date") == F.lit("2017-11-24").cast("date"))
    one_day.collect()
    assert "PartitionFilters: [isnotnull(purchase_date" in one_day._jdf.queryExecution().executedPlan().toString()
