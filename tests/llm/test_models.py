import itertools
import math
from collections import Counter

import numpy as np

from marketlens.llm.languages import fit_languages, identify_languages
from marketlens.llm.markov import CLASSES, MarkovModel, _expected, _forward, coded_shares, score_texts, shares_of
from tests.llm.texts import documents, frame, spaced_words


def test_held_out_languages_are_found(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    model = fit_languages(docs.where("doc_id % 4 != 2"))
    found = identify_languages(docs, model).join(docs.select("doc_id", "lang"), "doc_id").where("doc_id % 4 = 2").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in found]) > 0.98
    text = {r["lang"]: r["text"] for r in docs.where("n_chars > 1000 AND lang IN ('de', 'fr')").orderBy("doc_id").collect()}
    both = spark.createDataFrame([(1, text["de"][:900] + " " + text["fr"][:500])], "doc_id long, text string")
    row = identify_languages(both, model).first()
    assert row["lang_pred"] == "de" and set(row["languages"]) == {"de", "fr"}


def test_texts_in_four_languages_keep_all_of_them(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    text = {r["lang"]: r["text"][:600] for r in docs.where("n_chars > 600").orderBy("doc_id").collect()}
    every = spark.createDataFrame([(1, " ".join(text[lang] for lang in sorted(text)))], "doc_id long, text string")
    row = identify_languages(every, fit_languages(docs)).first()
    assert len(text) == 4 and set(row["languages"]) == set(text) and row["score"] < 0.4


def test_texts_without_letters_have_no_language(spark):
    rows = documents()
    docs = frame(spark, rows).selectExpr("*", "if(doc_id % 2 = 0, 'a', 'b') AS lang")
    found = {r["doc_id"]: r for r in identify_languages(docs, fit_languages(docs)).collect()}
    for doc_id, text in rows:
        row, letters = found[doc_id], any(map(str.isalpha, text or ""))
        assert (row["lang_pred"] in ("a", "b")) == letters and 0 <= row["score"] <= 1
    unlearned = identify_languages(docs, fit_languages(docs.limit(0))).collect()
    assert {(r["lang_pred"], r["score"]) for r in unlearned} == {("und", 0.0)} and len(unlearned) == len(rows)


def test_forward_recursion_sums_over_all_paths():
    rng = np.random.default_rng(3)
    start, follow, emit = rng.dirichlet([1, 1]), rng.dirichlet([1, 1], 2), rng.dirichlet(np.ones(CLASSES), 2).T
    observed = np.array([5, 9, 5, 1, 2])
    paths = [[s >> i & 1 for i in range(3)] for s in range(8)]
    chance = sum(start[p[0]] * np.prod(follow[p[:-1], p[1:]]) * np.prod(emit[observed[:3], p]) for p in map(np.array, paths))
    likely = _forward(MarkovModel(start, follow, emit), observed, np.array([0, 3]), np.array([3, 2]), False)[0]
    assert math.isclose(likely[0], math.log(chance), rel_tol=1e-9)


def test_baum_welch_counts_equal_a_sum_over_all_paths():
    rng, states, kinds = np.random.default_rng(7), 3, 4
    start, follow, emit = rng.dirichlet(np.ones(states)), rng.dirichlet(np.ones(states), states), rng.dirichlet(np.ones(kinds), states).T
    texts = [[0, 3, 1, 1, 2], [2], [3, 3, 0]]
    starts, moves, emitted = np.zeros(states), np.zeros((states, states)), np.zeros((kinds, states))
    for text in texts:
        chances = {}
        for path in itertools.product(range(states), repeat=len(text)):
            steps = [follow[a, b] for a, b in itertools.pairwise(path)]
            chances[path] = start[path[0]] * math.prod(steps) * math.prod(emit[w, s] for w, s in zip(text, path))
        for path, chance in chances.items():
            chance /= sum(chances.values())
            starts[path[0]] += chance
            for a, b in itertools.pairwise(path):
                moves[a, b] += chance
            for word, state in zip(text, path):
                emitted[word, state] += chance
    length = np.array([len(t) for t in texts])
    found = _expected(MarkovModel(start, follow, emit), np.concatenate(texts), np.cumsum(length) - length, length)
    assert np.allclose(found, np.concatenate([starts, moves.ravel(), emitted.ravel()]), rtol=1e-5)


def test_states_of_words_keep_their_shares():
    counts = np.random.default_rng(1).random((50, 8)) ** 6 * np.logspace(0, 9, 50)[:, None]
    counts[7] = 0
    shares = shares_of(coded_shares(counts), np.full(8, 1 / 8))
    expected = np.where(counts.sum(axis=1, keepdims=True) > 0, counts / np.maximum(counts.sum(axis=1, keepdims=True), 1e-9), 1 / 8)
    assert np.abs(shares - expected).max() < 0.01 and np.allclose(shares.sum(axis=1), 1)


def test_words_of_one_spelling_class_are_told_apart_by_their_neighbours(spark):
    # Both middle words begin and end alike, so only the last round can tell them apart.
    kinds = ["aa xxaxx cc ", "bb xxbxx dd "]
    rows = [(i, kinds[i % 2] * 20) for i in range(60)] + [(100, kinds[0] * 10), (101, "aa xxbxx cc " * 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "doc_id < 100 AS learn")
    found = {r["doc_id"]: r for r in score_texts(docs, states=4).collect()}
    assert math.isclose(found[100]["base_score"], found[101]["base_score"], rel_tol=1e-9)
    assert found[100]["score"] > found[100]["base_score"] + 5 and found[100]["score"] > found[101]["score"] + 5


def test_word_counts_are_exact_and_states_help(spark):
    rows = documents()
    found = {r["doc_id"]: r for r in score_texts(frame(spark, rows).selectExpr("*", "nullif(doc_id % 5 != 0, false) AS learn"), rounds=3).collect()}
    tokens = {i: [*spaced_words(t), None] for i, t in rows}
    count = Counter(w for i, t in tokens.items() if math.fmod(i, 5) for w in t)
    total = sum(count.values())
    assert len(found) == len(rows)
    for doc_id, own in tokens.items():
        row = found[doc_id]
        base = sum(math.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in own)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(own), sum(w in count for w in own), total)
        assert math.isclose(row["base_score"], base, rel_tol=1e-9) and row["score"] < 0
