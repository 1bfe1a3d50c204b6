import numpy as np
import pyarrow as pa

from marketlens.llm.words import ALPHANUMERIC, UNSPACED, KeyTable, ranked, slices, words
from tests.llm.texts import documents, plain_words, spaced_words


def test_words_match_the_patterns_and_keys_stand_for_words():
    texts = [t for _, t in documents()]
    for kind, plain in ((UNSPACED, spaced_words), (ALPHANUMERIC, plain_words)):
        found, expected = words(pa.array(texts), kind), [plain(t) for t in texts]
        assert np.diff(found.bounds).tolist() == [len(e) for e in expected]
        flat = [w for e in expected for w in e]
        assert len(set(zip(found.key.tolist(), flat))) == len(set(flat)) == len(set(found.key.tolist()))


def test_slices_keep_all_rows_in_order():
    batch = pa.RecordBatch.from_pydict({"text": ["abc", None, "x" * 50, "", "de"]})
    parts = list(slices(batch, most=4))
    assert [t for p in parts for t in p.column("text").to_pylist()] == batch.column("text").to_pylist()
    assert all(p.num_rows == 1 or sum(len(t or "") for t in p.column("text").to_pylist()) <= 4 for p in parts)


def test_key_table_finds_what_was_added():
    key = np.unique(np.random.default_rng(1).integers(2, 1 << 63, 150_000).astype(np.uint64))
    clustered = np.arange(2, 3000, dtype=np.uint64)
    table, known = KeyTable(), np.concatenate([clustered, key])
    for part in np.array_split(known, 7):
        table.add(part)
    assert (table.find(known) == np.arange(len(known))).all()
    assert (table.find(np.array([1 << 63], np.uint64)) == -1).all()


def test_ranked_equals_unique_also_for_keys_that_differ_in_low_bits():
    key = np.array([5, 4, 1 << 60, (1 << 60) + 1, 5, 4], np.uint64)
    for a, b in zip(ranked(key), np.unique(key, return_inverse=True)):
        assert a.tolist() == b.tolist()
