import hashlib
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from marketlens.llm import near_duplicates as near
from marketlens.llm.exact_duplicates import _pack, exact_duplicates, golomb_decode, golomb_encode
from marketlens.llm.graph import connected_components
from tests.llm.texts import documents, frame, spaced_words


@pytest.mark.parametrize("bits", [0, 3, 40])
def test_golomb_codes_round_trip(bits):
    gaps = np.array([0, 1, 7, 8, 300, 5 << bits, 0], np.uint64)
    assert golomb_decode(golomb_encode(gaps, bits), len(gaps), bits).tolist() == gaps.tolist()


def test_exact_duplicates_keep_the_largest_id(spark):
    rows = documents()
    expected = {}
    for doc_id, text in rows:
        same = [i for i, t in rows if (t or "") == (text or "")]
        expected[doc_id] = (max(same), len(same), max(same) == doc_id, hashlib.sha256((text or "").encode()).hexdigest())
    found = exact_duplicates(frame(spark, rows)).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == expected and len(found) == len(rows)
    assert exact_duplicates(frame(spark, [])).count() == 0


def test_a_partition_sends_each_owner_one_message_whatever_the_batches(spark):
    rng = np.random.default_rng(6)
    for rows in (10, 700):  # rows in each batch that Spark hands over
        prints = [pa.RecordBatch.from_pydict({"doc_id": np.arange(rows), "fingerprint": rng.integers(-(1 << 63), 1 << 63, rows)}) for _ in range(7000 // rows)]
        messages = list(_pack(5)(iter(prints)))
        assert sorted(m.column("owner")[0].as_py() for m in messages) == list(range(5))
        assert sum(len(m.column("doc_ids")[0]) for m in messages) == 7000


def components(rows, n, threshold):
    """Every pair compared."""
    sets, root = {}, {}
    for doc_id, text in rows:
        words = spaced_words(text)
        sets[doc_id] = {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()
        root[doc_id] = doc_id
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    return {k: (len(sets[k]), root[k]) for k in sets}


@pytest.mark.parametrize(("n", "threshold", "tile"), [(3, "0.9", 1 << 20), (1, "0.8", 200)])
def test_near_duplicates_equal_comparing_every_pair(spark, monkeypatch, n, threshold, tile):
    monkeypatch.setattr(near, "TILE_SHINGLES", tile)
    rows = documents()
    found = near.near_duplicates(frame(spark, rows), n, threshold).collect()
    assert {r[0]: (r[1], r[2]) for r in found} == components(rows, n, Fraction(threshold)) and len(found) == len(rows)


def kept_keys(own, threshold, last):
    """Keys left after each band has left out the last ones it can spare."""
    left = set()
    for band, spare, keys in near.bucket_keys(own, threshold):
        ordered = sorted(keys.tolist(), key=lambda key: hash((key, last)))
        left |= {(band, key) for key in ordered[: len(ordered) - spare]}
    return left


def test_linked_sets_share_a_bucket_whichever_they_leave_out():
    rng = np.random.default_rng(2)
    for size in [*range(1, 40), 100, 1000]:
        for threshold in (Fraction("0.9"), Fraction("0.8")):
            own = np.unique(rng.integers(0, 1 << 63, size).astype(np.uint64) * np.uint64(2))
            other = own[int((1 - threshold) * len(own)) :]
            for last in range(10):
                assert kept_keys(own, threshold, last) & kept_keys(other, threshold, last)


def test_components_of_a_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 120)] + [(7, 7)]
    found = {r[0]: r[1] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 120), 100)}
