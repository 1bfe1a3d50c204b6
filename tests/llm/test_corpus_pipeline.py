"""The corpus pipeline on documents made up for the test: what each stage drops, cuts and orders."""

import os

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.texts import LETTERS

PASSAGE = "when the quick ship left port at dawn nobody on the pier waved"


def _documents():
    prose = [" ".join(f"{LETTERS[(i * j) % len(LETTERS)]}{i * j % 97}" for j in range(1, 60)) for i in range(1, 41)]
    rows = [(i, text, "de" if i % 2 else "en", "big" if i % 4 else "small") for i, text in enumerate(prose)]
    rows += [(100, prose[3], "en", "big"), (101, prose[5] + " more", "de", "small")]  # copies, exact and near
    rows += [(102, "123 456 ...", None, "big"), (103, None, "en", None), (104, "", "en", "big")]  # no language
    rows += [(105, f"Begin here. {PASSAGE}. End of it all.", "en", None)]
    return rows


def test_each_stage_decides_what_the_next_one_gets(spark, scratch, monkeypatch):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    rows = [(*r, len(r[1] or "")) for r in _documents()]
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    seen = {}

    def watched(name, stage):
        def run(spark, docs, folder):
            seen[name] = docs
            return stage(spark, docs, folder)

        return name, run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [watched(*stage) for stage in corpus_pipeline.STAGES])
    found = corpus_pipeline.run(spark, scratch).orderBy("start").collect()

    ids = {name: {r["doc_id"] for r in docs.collect()} for name, docs in seen.items()}
    assert ids["near duplicates"] == {*range(40), 100, 101, 105}
    assert ids["decontamination"] == ids["source mix"] == ids["token store"] == {*range(40), 105}
    assert all(docs.columns == [c.split()[0] for c in schema.split(", ")] for docs in seen.values())
    cut = seen["source mix"].where("doc_id = 105").first()
    assert cut["text"] == "Begin here. . End of it all." and cut["n_chars"] == len(cut["text"])

    # Tokens lie in the mixed order, one document after the other.
    mixed = [(r["doc_id"], r["text"]) for r in seen["token store"].orderBy("_metadata.file_name", "_metadata.row_index").collect()]
    assert [r["doc_id"] for r in found] == [doc_id for doc_id, _ in mixed] != sorted(doc_id for doc_id, _ in mixed)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    lengths = [len(tokenizer.encode(text, add_special_tokens=False).ids) + 1 for _, text in mixed]
    assert [r["n_tokens"] for r in found] == lengths and [r["start"] for r in found] == (np.cumsum(lengths) - lengths).tolist()
