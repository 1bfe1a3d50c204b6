"""The filter audit equals running every order of the filters over the documents one by one."""

import re
from itertools import permutations

from pyspark.sql import functions as F

from marketlens.llm.filter_audit import audit_filters, failures
from tests.llm.texts import documents, frame


def fails(rows, doc_id, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
        "E": any((t or "") == text and i < doc_id for i, t, *_ in rows),
    }


def plain_audit(rows):
    """Each part's documents taken through all orders, filter by filter."""
    out, shares = {}, {}
    marked = [(part or "", good, toxic, fails(rows, i, text)) for i, text, part, good, toxic in rows]
    for part in {m[0] for m in marked}:
        own = [m[1:] for m in marked if m[0] == part]
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, letter in enumerate(order, 1):
                gone = [d for d in left if d[2][letter]]
                left = [d for d in left if not d[2][letter]]
                shares[part, letter] = shares.get((part, letter), 0) + len(gone)
                alone = sum(d[2][letter] and sum(d[2].values()) == 1 for d in own)
                redundant = sum(d[2][letter] for d in own) - len(gone)
                lost = (sum(d[0] == 1 for d in gone), sum(d[1] == 1 for d in gone))
                out[part, order, step] = (len(left), len(gone), redundant, alone, *lost)
    return {k: (*v, shares[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def labelled():
    rows = []
    for i, (doc_id, text) in enumerate(documents()):
        text = text if i % 7 or text is None else text + " A&B " + "LOUD " * (i % 3)
        rows.append((doc_id, text, ["x", "y", None, ""][i % 4], [None, 0, 1][i % 3], i % 5 == 0 or None))
        if i % 6 == 0:
            rows.append((doc_id + 1, text, "x", 1, 1))
    return [(*r[:4], int(r[4]) if r[4] else None) for r in rows]


def test_audit_equals_every_order_run_one_by_one(spark):
    rows = labelled()
    failed = failures(frame(spark, rows, "doc_id long, text string, lang string, good int, toxic int"))
    losses = {"good_lost": F.col("good") == 1, "toxic_lost": F.col("toxic") == 1}
    found = audit_filters(failed, F.col("lang"), losses=losses)
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    expected = plain_audit(rows)
    assert len({k[0] for k in expected}) == 3 and any(v[2] for v in expected.values())
    assert {tuple(r[:3]): tuple(r[3:]) for r in found.collect()} == expected


def test_copies_with_repeated_and_missing_ids(spark):
    rows = [(1, "a"), (1, "a"), (2, "a"), (None, "a"), (2, None), (3, ""), (None, "b"), (4, "c")]
    found = failures(frame(spark, rows).withColumn("E", F.lit("replaced")))
    assert sorted((r["doc_id"] or 99, r["E"]) for r in found.collect()) == [(1, False), (1, False), (2, False), (2, True), (3, True), (4, False), (99, False), (99, True)]


def test_no_documents(spark):
    assert audit_filters(failures(frame(spark, [])), F.lit("all")).count() == 0
