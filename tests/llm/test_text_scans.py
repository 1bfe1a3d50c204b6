import os
import re

from tokenizers.models import WordPiece

from marketlens.llm import decontamination
from marketlens.llm.license_texts import LICENSE_NOTICES
from marketlens.llm.licenses import find_licenses
from marketlens.llm.word_pieces import PieceCounter, count_word_pieces, sentencepiece_vocabulary
from tests.llm.texts import documents, frame, plain_words


def windows(text, n):
    words = plain_words(text)
    return [tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))] if words else []


def test_benchmark_passages_equal_a_search_for_each_phrase(spark, monkeypatch):
    rows = documents()
    items = [(i, rows[j][1]) for i, j in enumerate((20, 30, 31, 40))] + [(10, "der die"), (2, "Que"), (11, None), (12, "--"), (None, "the")]
    phrases = {}
    for item, text in items:
        for phrase in windows(text, 10) if item is not None else []:
            phrases.setdefault(phrase, set()).add(str(item))
    expected = {}
    for doc_id, text in rows:
        words, hit, found = plain_words(text), set(), set()
        for n in {len(p) for p in phrases}:
            for i in range(len(words) - n + 1):
                if (phrase := tuple(words[i : i + n])) in phrases:
                    hit.update(range(i, i + n))
                    found |= phrases[phrase]
        expected[doc_id] = (len(words), sorted(hit), sorted(found))
    docs, benchmark = frame(spark, rows), spark.createDataFrame(items, "item_id long, text string")
    for most in (1 << 18, 5):
        monkeypatch.setattr(decontamination, "BLOCK_PHRASES", most)
        found = decontamination.benchmark_spans(docs, benchmark).collect()
        hits = {r["doc_id"]: (r["n_words"], [i for s in r["spans"] for i in range(s["first"], s["last"])], list(r["items"])) for r in found}
        assert hits == expected


def test_passages_are_cut_out_and_other_rows_stay(spark):
    passage = "eins zwei drei vier fünf sechs sieben acht neun zehn"
    rows = [(1, f"Ä, {passage.upper().replace('Ü', 'ü')}! end"), (2, None), (3, "kept  as it is"), (4, "")]
    clean = decontamination.remove_benchmark_spans(frame(spark, rows), spark.createDataFrame([(1, passage)], "item_id long, text string"))
    assert {r["doc_id"]: r["text"] for r in clean.collect()} == {1: "Ä, ! end", 2: None, 3: "kept  as it is", 4: ""}
    assert clean.columns == frame(spark, rows).columns
    clashing = frame(spark, rows).selectExpr("*", "'own' AS _spans", "1 AS spans")
    again = decontamination.remove_benchmark_spans(clashing, spark.createDataFrame([(1, passage)], "item_id long, text string"))
    assert {(r["text"], r["_spans"]) for r in again.collect()} == {("Ä, ! end", "own"), (None, "own"), ("kept  as it is", "own"), ("", "own")}


def test_licence_notices_are_found_by_containment(spark):
    mit = LICENSE_NOTICES["MIT permission notice"]
    rows = documents() + [(1000 + i, f"so {text.upper()} on") for i, text in enumerate(LICENSE_NOTICES.values())] + [(2000, mit[:300]), (2001, mit.replace("limitation", "limits"))]
    notices = {name: set(windows(text, 5)) for name, text in LICENSE_NOTICES.items()}
    expected = {}
    for doc_id, text in rows:
        own = set(windows(text, 5))
        expected |= {(doc_id, name): len(own & s) / len(s) for name, s in notices.items() if len(own & s) >= 0.8 * len(s)}
    # Notices of the GNU licences fit each other's texts; only the one that fits best is reported.
    best = {doc_id: max(c for (i, _), c in expected.items() if i == doc_id) for doc_id, _ in expected}
    expected = {k: c for k, c in expected.items() if c == best[k[0]] or "header" not in k[1] or "GPL" not in k[1]}
    found = find_licenses(frame(spark, rows), LICENSE_NOTICES).collect()
    assert {(r["doc_id"], r["license"]): r["containment"] for r in found} == expected and len(expected) > 17
    names = {1000 + i: name for i, name in enumerate(LICENSE_NOTICES)}
    assert all((i, name) in expected for i, name in names.items())


def test_piece_counts_equal_a_word_piece_tokenizer(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    initial, inner = sentencepiece_vocabulary(path)
    names = dict.fromkeys(["[UNK]", *initial, *("##" + p for p in inner)])
    plain = WordPiece(vocab={n: i for i, n in enumerate(names)}, unk_token="[UNK]", max_input_chars_per_word=10**6, continuing_subword_prefix="##")
    rows = [(i, t) for i, t in documents() if len(t or "") < 5000] + [(1000, "unbelievable 漢字 ꙮ🙂 x́")]
    expected = {i: sum(len(plain.tokenize(w)) for w in re.findall(r"\w+|[^\w\s]", t or "")) for i, t in rows}
    assert {r["doc_id"]: r["n_pieces"] for r in count_word_pieces(frame(spark, rows), path).collect()} == expected


def test_words_the_vocabulary_cannot_spell_are_one_piece():
    counter = PieceCounter(["ab", "a"], ["b", "cd"])
    assert [counter.word(w) for w in ("ab", "abb", "abcd", "abc", "x", "abcdcd")] == [1, 2, 2, 1, 1, 3]
