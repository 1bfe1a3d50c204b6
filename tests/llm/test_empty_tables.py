"""Every operator gives an empty result with its usual columns for an empty table."""

import os

import pytest

from marketlens.llm.chat import rotate_perspectives
from marketlens.llm.decontamination import benchmark_spans, remove_benchmark_spans
from marketlens.llm.exact_duplicates import exact_duplicates
from marketlens.llm.languages import fit_languages, identify_languages, keep_known_languages
from marketlens.llm.license_texts import LICENSE_NOTICES
from marketlens.llm.licenses import find_licenses
from marketlens.llm.markov import score_texts
from marketlens.llm.mixing import mix_sources, tempered_weights
from marketlens.llm.near_duplicates import near_duplicates
from marketlens.llm.word_pieces import count_word_pieces
from tests.llm.texts import frame

OPERATORS = {
    "licence notices": (lambda docs: find_licenses(docs, LICENSE_NOTICES), "license"),
    "perspectives": (lambda docs: rotate_perspectives(docs.selectExpr("doc_id AS conv_id", "doc_id AS turn", "text AS role", "text")), "rendered"),
    "exact duplicates": (exact_duplicates, "keep_id"),
    "sequence scores": (lambda docs: score_texts(docs.selectExpr("*", "true AS learn")), "score"),
    "languages": (lambda docs: identify_languages(docs, fit_languages(docs.selectExpr("*", "text AS lang"))), "lang_pred"),
    "known languages": (lambda docs: keep_known_languages(docs, fit_languages(docs.selectExpr("*", "text AS lang"))), "text"),
    "benchmark passages": (lambda docs: benchmark_spans(docs, docs.selectExpr("doc_id AS item_id", "text")), "spans"),
    "passages cut out": (lambda docs: remove_benchmark_spans(docs, docs.selectExpr("doc_id AS item_id", "text")), "text"),
    "word pieces": (lambda docs: count_word_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")), "n_pieces"),
    "mixed sources": (lambda docs: mix_sources(docs.selectExpr("*", "text AS source"), tempered_weights(docs.selectExpr("text AS source"))), "position"),
    "near duplicates": (near_duplicates, "component_id"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_no_rows(spark, name):
    run, column = OPERATORS[name]
    found = run(frame(spark, []))
    assert column in found.columns and found.collect() == []
