import os

import pytest
from pyspark.sql import functions as F

from marketlens.schemas import RAW_SCHEMAS, RAW_TABLES
from marketlens.sources import export_csv, load_dataset, read_raw_csv, read_stored_table, refresh_table
from marketlens.sources.raw import RawTables
from tests.rows import raw_table, review

# Made-up review text for the test: commas, quotes, CR/LF line breaks, padding, accents and emoji.
AWKWARD_TEXTS = [None, "", " padded ", 'a, "quoted" word', "line one\nline two\r\nline three", "back\\slash", "ação 🙂"]


def _awkward_reviews(spark):
    rows = [review(f"r{i}", f"o{i}") | {"review_comment_message": text} for i, text in enumerate(AWKWARD_TEXTS)]
    rows.append(rows[-1])
    return raw_table(spark, "reviews", rows)


def test_csv_round_trip_keeps_null_blank_and_text(spark, scratch):
    df = _awkward_reviews(spark)
    target = os.path.join(scratch, "reviews")
    export_csv(df, target)
    back = read_raw_csv(spark, target, RAW_SCHEMAS["reviews"])
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)


def test_empty_export_still_has_a_header(spark, scratch):
    target = os.path.join(scratch, "empty")
    export_csv(raw_table(spark, "reviews", []), target)
    texts = [open(os.path.join(target, f), encoding="utf-8").read() for f in os.listdir(target) if f.endswith(".csv")]
    assert any(t.startswith("review_id,order_id,review_score") for t in texts)
    assert read_raw_csv(spark, target, RAW_SCHEMAS["reviews"]).count() == 0


def test_csv_binds_by_position_and_skips_a_byte_order_mark(spark, scratch):
    path = os.path.join(scratch, "translation.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("﻿name,english\nbeleza,beauty\nvazio,\"\"\nnada,\n")
    rows = read_raw_csv(spark, path, RAW_SCHEMAS["category_translation"]).collect()
    assert [tuple(r) for r in rows] == [("beleza", "beauty"), ("vazio", ""), ("nada", None)]


@pytest.mark.parametrize("line", ["a,b,c", "a"])
def test_wrong_field_count_fails(spark, scratch, line):
    path = os.path.join(scratch, "bad.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write(f"product_category_name,product_category_name_english\n{line}\n")
    with pytest.raises(Exception):
        read_raw_csv(spark, path, RAW_SCHEMAS["category_translation"]).collect()


def test_refresh_replaces_and_a_failed_load_keeps_old_rows(spark, scratch):
    good = spark.createDataFrame([("1",), ("2",)], "v string")
    assert refresh_table(good, "numbers", scratch, "refresh_test") == 2
    assert refresh_table(good, "numbers", scratch, "refresh_test") == 2
    assert sorted(r.v for r in read_stored_table(spark, "numbers", "refresh_test").collect()) == ["1", "2"]
    failing = spark.createDataFrame([("x",)], "v string").select(F.raise_error(F.lit("boom")).cast("string").alias("v"))
    with pytest.raises(Exception):
        refresh_table(failing, "numbers", scratch, "refresh_test")
    assert sorted(r.v for r in read_stored_table(spark, "numbers", "refresh_test").collect()) == ["1", "2"]


def test_load_dataset_from_csv_exports_twice_gives_same_rows(spark, scratch):
    exports = os.path.join(scratch, "exports")
    tables = {name: raw_table(spark, name, []) for name in RAW_TABLES}
    tables["reviews"] = _awkward_reviews(spark)
    for name in RAW_TABLES:
        export_csv(tables[name], os.path.join(exports, f"{name}.csv"))
    first = {r.table_name: r.row_count for r in load_dataset(spark, exports, scratch, "raw_test", "csv").collect()}
    second = {r.table_name: r.row_count for r in load_dataset(spark, exports, scratch, "raw_test", "csv").collect()}
    assert first == second and first["reviews"] == len(AWKWARD_TEXTS) + 1 and first["customers"] == 0
    stored = read_stored_table(spark, "reviews", "raw_test")
    assert sorted(map(tuple, stored.collect()), key=str) == sorted(map(tuple, tables["reviews"].collect()), key=str)
    assert isinstance(RawTables(tables), RawTables)
