"""The bitmap that comes before a join misses no partner and lets few others through."""

from marketlens.llm.storage import likely_in


def test_no_partner_is_missed_and_few_others_pass(spark):
    ids = spark.range(0, 60_000, 3)
    found = likely_in(spark.range(60_000), ids, "id", 20_000)
    assert ids.join(found, "id", "left_anti").isEmpty() and found.columns == ["id"]
    assert found.count() < 20_000 + 40_000 / 8
