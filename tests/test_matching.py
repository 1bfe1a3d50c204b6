"""Rows are matched as plain joins match them, without moving the rows that nothing is wrong with."""

import pytest
from pyspark.sql import functions as F

from marketlens.operators import facts
from marketlens.operators.matching import inner_matches, row_digest, semi_matches, split_repeated


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture()
def small_broadcasts(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10k")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_repeated_missing_and_null_keys_match_as_in_joins(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), ("c", 3), ("", 4), (None, 5)], "key string, v int")
    parents = spark.createDataFrame([("a",), ("b",), ("b",), ("",), ("d",), (None,)], "key string")
    assert _rows(inner_matches(rows, parents, "key")) == _rows(rows.join(parents, "key"))
    assert _rows(semi_matches(rows, parents, "key")) == _rows(rows.join(parents, "key", "left_semi"))


def test_rows_are_told_apart_by_where_their_nulls_are(spark):
    rows = spark.createDataFrame([("a", None), (None, "a"), ("a", ""), ("", "a"), ("1:a", "-"), ("1", "a:-"), (None, None)], "x string, y string")
    assert rows.select(row_digest("x", "y")).distinct().count() == 7
    single, repeated = split_repeated(rows.unionByName(rows.where("y = ''")), "x", "y")
    assert _rows(single.unionByName(repeated)) == _rows(rows.unionByName(rows.where("y = ''")))
    assert repeated.where("x = 'a' AND y = ''").count() == 2


def test_stored_item_facts_stay_where_they_are_read(spark, small_broadcasts, scratch):
    numbers = spark.range(5000).select(F.md5(F.col("id").cast("string")).alias("id"))
    items = numbers.select(F.col("id").alias("order_id"), F.lit(1).alias("item_id"), F.col("id").alias("product_id"), F.col("id").alias("seller_id"), F.lit(1).alias("price"), F.lit(0).alias("freight"))
    items.write.parquet(f"{scratch}/items")
    items = spark.read.parquet(f"{scratch}/items")
    products, sellers = items.select("product_id"), items.select("seller_id")
    stored = facts.stored_fact_order_items(items, products, sellers)
    assert "hashpartitioning" not in stored._jdf.queryExecution().executedPlan().toString()
    assert _rows(stored) == _rows(facts.fact_order_items(items, products, sellers))


def test_rows_stay_where_they_are_read_when_many_keys_are_missing(spark, small_broadcasts, scratch):
    numbers = spark.range(8000).select(F.md5(F.col("id").cast("string")).alias("key"), "id")
    numbers.write.parquet(f"{scratch}/rows")
    rows = spark.read.parquet(f"{scratch}/rows")
    parents = rows.where("id % 4 = 0")
    matched = semi_matches(rows, parents, "key")
    assert "hashpartitioning" not in matched._jdf.queryExecution().executedPlan().toString()
    assert _rows(matched) == _rows(parents)
