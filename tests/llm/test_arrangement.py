from collections import Counter

import numpy as np

from marketlens.llm.chat import rotate_perspectives
from marketlens.llm.mixing import block_windows, earliest_deadline_first, mix_sources, tempered_weights
from tests.llm.texts import frame


def most_rows_off(order: list, weights: dict) -> float:
    """How far sources get from what an exact division of the places by their weights gives them, up to the last row."""
    size, number = Counter(order), {source: i for i, source in enumerate(weights)}
    rows, weight = np.array([size[s] for s in weights]), np.array([*weights.values()], float)
    ends = np.unique(rows / weight)
    places = [np.minimum(weight * end, rows).sum() for end in ends]
    served, most = np.zeros(len(rows)), 0.0
    for place, source in enumerate(order, 1):
        served[number[source]] += 1
        if place % 7 == 0:
            time = np.interp(place, [0, *places], [0, *ends])
            most = max(most, np.abs(served - np.minimum(weight * time, rows)).max())
    return most


def test_sources_keep_to_their_exact_weights_however_many_rows(spark):
    docs = spark.range(260_000).selectExpr("id AS doc_id", "if(id % 3 = 0, 'large', concat('s', id % 19)) AS source")
    weights = {r["source"]: r["weight"] for r in tempered_weights(docs).collect()}
    order = [r["source"] for r in mix_sources(docs, weights).orderBy("position").select("source").collect()]
    assert len(order) == 260_000 and most_rows_off(order, weights) < 1
    for weights in ({"a": 1, "b": 2, "c": 7}, {"a": 500, "b": 499, "c": 1}, {"a": 1, "b": 0.0004}, {str(i): i + 1 for i in range(40)}):
        rows = spark.createDataFrame([(s,) for s in weights], "source string").crossJoin(spark.range(3000).withColumnRenamed("id", "doc_id"))
        assert most_rows_off([r["source"] for r in mix_sources(rows, weights).orderBy("position").collect()], weights) < 1


def test_every_block_meets_its_deadline_and_none_is_early():
    rng = np.random.default_rng(4)
    for sources in (1, 2, 7, 300):
        blocks, weights = rng.integers(0, 400, sources), rng.random(sources) ** 4 + 1e-6
        release, deadline = block_windows(blocks, weights)
        places = earliest_deadline_first(release, deadline)
        assert sorted(places.tolist()) == list(range(blocks.sum()))
        assert (places >= release).all() and (places < deadline).all()


def test_sources_stay_within_a_block_when_blocks_hold_many_rows(spark):
    docs = spark.range(30_000).selectExpr("id AS doc_id", "if(id % 3 = 0, 'large', concat('s', id % 7)) AS source")
    weights = {r["source"]: r["weight"] for r in tempered_weights(docs).collect()}
    mixed = mix_sources(docs, weights, blocks=600).orderBy("position").collect()
    # Blocks of 50 rows; a source's last one may be short.
    assert len({r["doc_id"] for r in mixed}) == 30_000 and most_rows_off([r["source"] for r in mixed], weights) < 2 * 50


def test_all_rows_get_a_position(spark):
    rows = [(i, "big" if i % 3 else "small") for i in range(500)] + [(7, None), (7, None), (None, "big"), (9, "rare")]
    docs = frame(spark, rows, "doc_id long, source string")
    mixed = mix_sources(docs, {"big": 1, "small": 1, "absent": 3})
    found = mixed.orderBy("position").collect()
    assert len({r["position"] for r in found}) == len(rows) and sorted(mixed.columns) == sorted(docs.columns)
    named = [r["source"] if r["source"] in ("big", "small") else "others" for r in found]
    assert abs(named[:120].count("big") - named[:120].count("small")) <= 4
    assert mix_sources(docs.limit(0), {"big": 1}).count() == 0


def test_whole_rows_are_placed_without_python_workers(spark):
    docs = spark.range(500).selectExpr("id AS doc_id", "if(id % 3 = 0, 'a', 'b') AS source", "repeat('text ', 50) AS text")
    plan = mix_sources(docs, tempered_weights(docs)).orderBy("position")._jdf.queryExecution().toString()
    assert "Python" not in plan and "ExistingRDD" not in plan


def test_every_small_source_and_rows_without_one_get_their_weight(spark):
    # A third of the rows has no source, a third comes from one source and the rest from 3000 sources.
    docs = spark.range(90_000).selectExpr("id AS doc_id", "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 'large' ELSE concat('site', id % 3000 + id % 7 * 3000) END AS source")
    weights = {r["source"]: r["weight"] for r in tempered_weights(docs).collect()}
    order = [r["source"] for r in mix_sources(docs, tempered_weights(docs)).orderBy("position").collect()]
    assert None in weights and len(weights) > 3000 and most_rows_off(order, weights) < 1


def test_each_participant_speaks_as_the_assistant(spark):
    # Invented dialogue.
    turns = [
        (1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Hello"), (1, 2, "bob", "Hello"), (1, 3, None, None), (1, 4, "cy", "é"),
        (2, 0, "system", "alone"), (None, None, "ann", "lost"), (3, 0, "ann", "start"), (3, 2000, "bob", "much later"),
    ]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS part", "2 AS messages")
    found = {(r["conv_id"], r["perspective"], r["part"]): r for r in rotate_perspectives(df).collect()}
    assert set(found) == {(1, "ann", 0), (1, "bob", 0), (1, "cy", 0), (None, "ann", 0), (3, "ann", 0), (3, "bob", 0)}
    row = found[1, "bob", 0]
    assert row["rendered"] == "<|system|>\nBe kind.\n<|user name=ann|>\nHi\n<|assistant|>\nHello\n<|assistant|>\nHello\n<|user|>\n\n<|user name=cy|>\né\n"
    own = "".join(c for c, m in zip(row["rendered"], row["loss_mask"]) if m == "1")
    assert own == "Hello\nHello\n" and len(row["loss_mask"]) == len(row["rendered"])


def test_long_conversations_are_cut_by_number_of_turns(spark):
    # Invented dialogue: most turns have lost their conversation, and one of them is repeated 500 times.
    turns = [(None, i % 21, "ann" if i % 2 else "bob", f"line {i}") for i in range(900)] + [(None, 3, "bob", "again")] * 500
    turns += [(7, i, "ann", f"step {i}") for i in range(250)] + [(8, None, "cy", "short")] * 3
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(5)
    found = rotate_perspectives(df, turns_per_part=100).orderBy("part").collect()
    for conv, person in ((None, "ann"), (None, "bob"), (7, "ann"), (8, "cy")):
        parts = [r for r in found if (r["conv_id"], r["perspective"]) == (conv, person)]
        texts = [m["text"] for r in parts for m in r["messages"]]
        own = sorted((t for t in turns if t[0] == conv), key=lambda t: (t[1] or 0, t[2], t[3]))
        assert texts == [t[3] for t in own] and [r["part"] for r in parts] == list(range(-(-len(own) // 100)))
        assert all(len(r["messages"]) == 100 for r in parts[:-1])
