"""Refreshed tables whose columns change, and samples that read back unchanged."""

import os

import pytest
from pyspark.sql import functions as F

from marketlens.__main__ import main
from marketlens.operators import audit, subset
from marketlens.plans.warehouse import build_warehouse
from marketlens.schemas import RAW_SCHEMAS, RAW_TABLES
from marketlens.sources import RawTables, export_csv, read_raw_csv, read_raw_tables, read_stored_table, refresh_table


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_a_sample_reads_back_unchanged_from_one_file_per_table(spark, data_dir, scratch):
    raw = read_raw_tables(spark, f"{data_dir}/odd")
    spread = RawTables({name: raw[name].repartition(3) for name in RAW_TABLES})
    counts = subset.export_sample(spread, scratch, 12)
    kept = subset.consistent_subset(raw, subset.seed_orders(raw["order_headers"], 12))
    for name in RAW_TABLES:
        assert kept[name].columns == RAW_SCHEMAS[name].fieldNames()
        written = read_raw_csv(spark, f"{scratch}/{name}.csv", RAW_SCHEMAS[name])
        assert _rows(written) == _rows(kept[name]) and counts[name] == kept[name].count()
        assert len([f for f in os.listdir(f"{scratch}/{name}.csv") if f.startswith("part-")]) == 1


def test_a_refresh_takes_new_columns_and_types(spark, scratch):
    for df in (spark.range(2), spark.range(2).selectExpr("id", "'new' AS extra"), spark.range(2).selectExpr("cast(id AS string) AS id")):
        refresh_table(df, "changing", scratch, "changing_test")
        stored = read_stored_table(spark, "changing", "changing_test")
        assert stored.dtypes == df.dtypes and _rows(stored) == _rows(df)


def test_control_characters_survive_csv_under_any_file_name(spark, scratch):
    df = spark.createDataFrame([("\u0001", "a"), ("b", None), ("c", "")], RAW_SCHEMAS["category_translation"])
    export_csv(df, f"{scratch}/names of 2018.csv")
    raw = read_raw_tables(spark, scratch, "csv", {"category_translation": "names of 2018.csv"})
    assert _rows(raw["category_translation"]) == _rows(df)
    with pytest.raises(ValueError):
        read_raw_tables(spark, scratch, "csv", {"no_such_table": "x.csv"})


@pytest.mark.parametrize(
    ("table", "blank", "column"),
    [("payments", "order_id", "payment_value"), ("order_items", "seller_id", "order_item_id"), ("order_headers", "customer_id", "order_estimated_delivery_date")],
)
def test_malformed_values_fail_the_build_even_on_rows_without_a_key(spark, data_dir, scratch, table, blank, column):
    raw = read_raw_tables(spark, f"{data_dir}/sf0.001")
    bad = raw[table].limit(1).withColumns({blank: F.lit(""), column: F.lit("not a value")})
    with pytest.raises(Exception):
        build_warehouse(spark, RawTables({**raw, table: raw[table].unionByName(bad)}), scratch, "bad_star", "bad_serving", "bad_quality")
    assert not spark.catalog.tableExists("bad_star.fact_orders")


def test_a_value_with_a_line_break_after_it_does_not_parse(spark):
    df = spark.createDataFrame([("12\n", "1.5\n", "2018-01-01 00:00:00\n"), ("12", "1.5", "2018-01-01 00:00:00")], "i string, d string, t string")
    found = df.select(*(audit.parses(F.col(c), kind).alias(c) for c, kind in (("i", "integer"), ("d", "decimal"), ("t", "time")))).collect()
    assert [tuple(r) for r in found] == [(False,) * 3, (True,) * 3]


def test_all_rows_of_a_query_are_printed(data_dir, capsys):
    assert main(["query", "stg_customers", f"{data_dir}/sf0.01"]) == 0
    assert len(capsys.readouterr().out.splitlines()) > 2000
