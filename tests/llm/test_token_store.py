import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from marketlens.llm import token_store
from marketlens.llm.token_store import read_document, read_token_store, write_token_store
from tests.llm.texts import documents, frame

FILES = ("word_bpe_49k.json", "byte_bpe_50k.json")


def test_stored_ids_are_the_tokenizers_own(spark, scratch):
    rows = documents() + [(1000, "<|endoftext|>a <|ENDOFTEXT|>"), (1001, "é İ Σας ,.; it's")]
    for name in FILES:
        path = os.path.join(os.environ["TOKENIZER_DIR"], name)
        tokenizer, start = Tokenizer.from_file(path), 0
        write_token_store(frame(spark, rows), f"{scratch}/{name}", path, end_id=2)
        found = {r["doc_id"]: r for r in read_token_store(spark, f"{scratch}/{name}").collect()}
        assert len(found) == len(rows)
        for doc_id, text in rows:
            ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
            row = found[doc_id]
            assert (row["start"], row["n_tokens"], np.frombuffer(row["ids"], "<u4").tolist()) == (start, len(ids), ids)
            start += len(ids)
    assert read_document(spark, f"{scratch}/{name}", 1000) == [tokenizer.encode(rows[-2][1], add_special_tokens=False).ids + [2]]


def test_an_empty_table_gives_an_empty_store(spark, scratch):
    write_token_store(frame(spark, []), f"{scratch}/none", os.path.join(os.environ["TOKENIZER_DIR"], FILES[0]), end_id=2)
    assert read_token_store(spark, f"{scratch}/none").count() == 0


def test_a_worker_that_forgets_words_still_finds_their_ids(monkeypatch):
    monkeypatch.setattr(token_store, "KNOWN_WORDS", 20)
    monkeypatch.setattr(token_store, "_encoders", {})
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, most = Tokenizer.from_file(path), 0
    for i in range(12):
        text = " ".join(f"word{i * j % 50}, again" for j in range(15))
        ids, counts = token_store._encoder(path).encode(pa.array([text]))
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids and counts.tolist() == [len(ids)]
        most = max(most, token_store._encoders[path].table.size)
    assert most <= 20 + 2 * 15 + 2
