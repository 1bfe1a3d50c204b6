"""Resampling by a target equals a plain version that counts every text by itself."""

import hashlib
import math
import zlib

import pytest

from marketlens.llm.resampling import feature_counts, resample
from tests.llm.texts import documents, frame, plain_words


def features(text, longest, buckets):
    words = plain_words(text)
    runs = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return [zlib.crc32(run.encode()) % buckets for run in runs]


def plain_counts(rows, longest, buckets):
    out = [0] * buckets
    for _, text in rows:
        for bucket in features(text, longest, buckets):
            out[bucket] += 1
    return out


def plain_draw(rows, target, longest, buckets, percent, least, seed):
    s, t = plain_counts(rows, longest, buckets), plain_counts(target, longest, buckets)
    gains = [math.floor(1000 * math.log((b + 1) * (sum(s) + buckets) / ((a + 1) * (sum(t) + buckets)))) for a, b in zip(s, t)]
    out, fit = {}, []
    for doc_id, text in rows:
        own = features(text, longest, buckets)
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        weight = sum(gains[b] for b in own)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[doc_id] = [len(own), weight, score, None]
        if len(plain_words(text)) >= least:
            fit.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(fit)[: percent * len(fit) // 100], 1):
        out[doc_id][3] = rank
    return out


def target():
    return [(i, text) for i, text in enumerate(["the of and to", None, "La que é\nß der"] * 3)]


@pytest.mark.parametrize("longest", [1, 3])
def test_draw_equals_a_plain_version(spark, longest):
    rows = documents()
    found = resample(frame(spark, rows), frame(spark, target()), 30, longest, 500, 20, "7").collect()
    expected = plain_draw(rows, target(), longest, 500, 30, 20, "7")
    assert {r[0]: list(r[1:]) for r in found} == expected and len(found) == len(rows)
    assert sum(v[3] is not None for v in expected.values()) > 10


@pytest.mark.parametrize("longest", [1, 2, 4])
def test_lines_counted_once_add_up_to_all_features(spark, longest):
    rows = [(i, t) for i, t in enumerate(["a b\nc\n\nd e f", "a b\nc", "a b", "\n", "c\na b\r\nA-b", None, "x"] * 5)]
    assert feature_counts(frame(spark, rows), longest, 97).tolist() == plain_counts(rows, longest, 97)


def test_repeated_rows_and_empty_tables(spark):
    text = " ".join(["the", "of"] * 15)
    found = resample(frame(spark, [(1, text), (1, text), (None, text), (2, None)]), frame(spark, []), percent=100).collect()
    assert sorted(r["rank"] for r in found if r["rank"]) == [1, 2, 3] and len(found) == 4
    assert resample(frame(spark, []), frame(spark, target())).count() == 0
