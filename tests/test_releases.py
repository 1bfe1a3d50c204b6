"""Builds are put into use as a whole or not at all."""

import pytest
from pyspark.sql import functions as F

from marketlens.__main__ import main
from marketlens.operators.quarantine import kept_tables, quarantine_rows
from marketlens.plans import releases
from marketlens.plans.releases import RELEASED_TABLES, offer_release, release_history, tables_in_use
from marketlens.schemas import RAW_TABLES
from marketlens.sources import RawTables, export_csv, read_raw_tables


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def _contents(tables):
    return {name: _rows(df) for name, df in tables.items()}


@pytest.fixture(scope="module")
def screened(spark, data_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("screened"))
    quarantine_rows(read_raw_tables(spark, f"{data_dir}/sf0.001"), f"{folder}/rows")
    return kept_tables(spark, f"{folder}/rows")


def test_only_builds_that_pass_all_checks_come_into_use(spark, screened, scratch, monkeypatch):
    repeated = RawTables({**screened, "sellers": screened["sellers"].unionByName(screened["sellers"])})
    # Made up for the test: a price that isn't a number.
    malformed = RawTables({**screened, "order_items": screened["order_items"].withColumn("price", F.lit("cheap"))})

    assert tables_in_use(spark, scratch) == {}
    held = offer_release(spark, repeated, scratch, "repeated sellers").collect()
    assert {r["table_name"] for r in held} == set(RELEASED_TABLES)
    assert all(r["failed_checks"] > 0 and not r["released"] and r["row_count"] is None for r in held)

    first = offer_release(spark, screened, scratch, "screened").collect()
    before = tables_in_use(spark, scratch)
    contents = _contents(before)
    assert {r["table_name"]: r["row_count"] for r in first} == {name: len(rows) for name, rows in contents.items()}
    assert all(r["failed_checks"] == 0 and r["released"] for r in first)

    stopped = offer_release(spark, malformed, scratch, "malformed").collect()
    assert all(r["failed_checks"] is None and not r["released"] for r in stopped)
    assert [r["row_count"] for r in stopped] == [r["row_count"] for r in first]
    offer_release(spark, repeated, scratch, "repeated again")
    assert _contents(tables_in_use(spark, scratch)) == contents

    # A stop after the build and before the entry leaves no trace.
    fewer = RawTables({**screened, "reviews": screened["reviews"].limit(3)})
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(releases, "append_entry", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        offer_release(spark, fewer, scratch, "stopped")
    assert _contents(tables_in_use(spark, scratch)) == contents

    offer_release(spark, fewer, scratch, "fewer reviews")
    assert tables_in_use(spark, scratch)["fact_reviews"].count() == 3
    # Tables opened before the switch still belong to one build.
    assert _contents(before) == contents

    history = release_history(spark, scratch).orderBy("offer").collect()
    assert [(r["offer"], r["export"], r["released"], r["in_use"]) for r in history if r["check_name"] is None] == [
        (2, "screened", True, False), (3, "malformed", False, False), (5, "fewer reviews", True, True),
    ]
    failed = {(r["offer"], r["table_name"], r["column_name"], r["check_name"]) for r in history if r["check_name"]}
    assert {(1, "dim_sellers", "seller_id", "unique"), (4, "dim_sellers", "seller_id", "unique")} <= failed


def test_other_errors_are_raised(spark, screened, scratch):
    broken = RawTables({**screened, "sellers": screened["sellers"].withColumn("seller_id", F.raise_error(F.lit("disk lost")))})
    with pytest.raises(Exception, match="disk lost"):
        offer_release(spark, broken, scratch, "broken")
    assert release_history(spark, scratch).count() == 0


def test_csv_exports_under_their_own_names_are_released(spark, screened, scratch, capsys):
    for table in RAW_TABLES:
        export_csv(screened[table], f"{scratch}/in/export of {table}.csv")
    names = [part for table in RAW_TABLES for part in ("--file", f"{table}=export of {table}.csv")]
    assert main(["release", f"{scratch}/in", f"{scratch}/out", "--format", "csv", "--name", "monthly", *names]) == 0
    assert "monthly" in capsys.readouterr().out
    assert tables_in_use(spark, f"{scratch}/out")["fact_orders"].count() == screened["order_headers"].count()
