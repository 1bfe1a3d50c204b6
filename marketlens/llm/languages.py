"""The languages of each text and their shares, by a mixture model learned from labelled texts.

Each language is a character model: how likely a character is after the two
before it. A text's words come from a mix of languages whose shares
expectation-maximisation estimates. Of the sets of languages that could make up
the text, the one with the highest penalised likelihood is taken, so a few odd
words don't add a language.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketlens.llm.tables import summed
from marketlens.llm.words import joined, slices

#: Classes of bytes: 0 for all but letters, one per ASCII letter, and 37 for the bytes of other characters.
_CLASS = np.zeros(256, np.int32)
_CLASS[0x41:0x5B] = _CLASS[0x61:0x7B] = np.arange(1, 27)
_CLASS[0x80:0xC0] = 27 + (np.arange(64) & 31)
_CLASS[0xC0:0xC4], _CLASS[0xC4:0xD0], _CLASS[0xD0:0xE0], _CLASS[0xE0:0xF0], _CLASS[0xF0:] = 59, 60, 61, 62, 63
_TRIPLES = 1 << 18


class LanguageModel(NamedTuple):
    """Language names, and the log-likelihood of each three classes' last by language."""

    languages: list[str]
    likelihood: np.ndarray


def _triples(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte classes of the joined texts, each with the two before it as one number, and where texts begin."""
    data, offsets = joined(texts)
    kind = _CLASS[data]
    triple = kind.copy()
    triple[1:] |= kind[:-1] << 6
    triple[2:] |= kind[:-2] << 12
    return kind, triple, offsets


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Learn from all rows of ``text, lang`` in which neither is NULL."""
    docs = docs.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    languages = sorted(r[0] for r in docs.select("lang").distinct().collect())
    number = {name: i for i, name in enumerate(languages)}

    def count(batches):
        total = np.zeros(len(languages) * _TRIPLES)
        for batch in batches:
            for part in slices(batch):
                kind, triple, offsets = _triples(part.column("text"))
                own = np.repeat([number[x] * _TRIPLES for x in part.column("lang").to_pylist()], np.diff(offsets))
                seen = (triple & 4095) != 0
                total += np.bincount(own[seen] + triple[seen], minlength=len(total))
        return total

    counts = summed(docs, count, len(languages) * _TRIPLES).reshape(len(languages), _TRIPLES // 64, 64)
    chance = (counts + 0.5) / (counts.sum(axis=2, keepdims=True) + 32)
    return LanguageModel(languages, np.log(chance).reshape(len(languages), _TRIPLES).T.astype(np.float32).copy())


def _mix(odds: np.ndarray, count: np.ndarray, first: np.ndarray, share: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
    """Shares after some rounds of expectation-maximisation, and each text's log-likelihood under the last but one."""
    for _ in range(rounds):
        each = np.repeat(share, count, axis=0) * odds
        whole = each.sum(axis=1, keepdims=True)
        share = np.add.reduceat(each / whole, first, axis=0) / count[:, None]
    return share, np.add.reduceat(np.log(whole[:, 0]), first)


def _most_likely(odds: np.ndarray, count: np.ndarray, first: np.ndarray, share: np.ndarray) -> np.ndarray:
    """A log-likelihood that no shares of a text exceed: as it is concave, its slopes at ``share`` bound it."""
    whole = (np.repeat(share, count, axis=0) * odds).sum(axis=1, keepdims=True)
    slope = np.add.reduceat(odds / whole, first, axis=0) / count[:, None]
    return np.add.reduceat(np.log(whole[:, 0]), first) + count * np.log(slope.max(axis=1))


def language_shares(texts: pa.Array, model: LanguageModel, penalty: float = 3.0) -> np.ndarray:
    """A row of shares for each text, all 0 if it has no word with a letter.

    Each further language must raise the log-likelihood by more than ``penalty``
    times the logarithm of the number of words. Only that limits their number.
    """
    shares = np.zeros((len(texts), len(model.languages)))
    kind, triple, offsets = _triples(texts)
    inside = np.diff((kind > 0).astype(np.int8), prepend=0, append=0)
    start, end = np.flatnonzero(inside == 1), np.flatnonzero(inside == -1)
    if not len(start) or not model.languages:
        return shares
    # A word's likelihood takes in the gap after it.
    total = np.add.reduceat(model.likelihood[triple], np.stack([start, np.minimum(end + 1, len(triple) - 1)], axis=1).ravel(), axis=0)[::2]
    bounds = np.searchsorted(start, offsets)
    texts_with = np.flatnonzero(np.diff(bounds))
    first, count = bounds[texts_with], np.diff(bounds)[texts_with]
    best = total.max(axis=1, keepdims=True)
    odds, single = np.exp(total - best), np.add.reduceat(total - best, first, axis=0, dtype=np.float64)
    every, _ = _mix(odds, count, first, np.full((len(count), total.shape[1]), 1 / total.shape[1]), 8)
    rank = np.argsort(np.argsort(-every, axis=1, kind="stable"), axis=1)
    chosen = (single == single.max(axis=1, keepdims=True)).astype(float)
    chosen /= chosen.sum(axis=1, keepdims=True)
    value = single.max(axis=1)
    limit, cost = _most_likely(odds, count, first, every), penalty * np.log(count + 1)
    for size in range(2, total.shape[1] + 1):
        # Texts that no set of this size or a larger one can suit better are done.
        left = np.flatnonzero(limit - (size - 1) * cost > value)
        if not len(left):
            break
        own = count[left]
        begin = np.cumsum(own) - own
        words = np.repeat(first[left] - begin, own) + np.arange(own.sum())
        share = np.where(rank[left] < size, every[left] + 1e-9, 0)
        share, likely = _mix(odds[words], own, begin, share / share.sum(axis=1, keepdims=True), 5)
        likely -= (size - 1) * cost[left]
        better = likely > value[left]
        chosen[left[better]], value[left[better]] = share[better], likely[better]
    shares[texts_with] = chosen
    return shares


def _known(texts: pa.Array, shares: np.ndarray) -> np.ndarray:
    """Which texts have shares and a letter; bytes alone don't tell letters from other non-ASCII characters."""
    known = shares.any(axis=1)
    for i in np.flatnonzero(known):
        text = texts[i].as_py()
        known[i] = text[:1].isalpha() or any(map(str.isalpha, text))
    return known


def keep_known_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs``, all columns included, in whose ``text`` a language was found."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in batches:
            for part in slices(batch):
                yield part.filter(pa.array(_known(part.column("text"), language_shares(part.column("text"), shared.value))))

    return docs.mapInArrow(run, docs.schema)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id``, ``lang_pred``, ``score`` and ``languages`` for each row of ``doc_id, text``.

    ``languages`` maps each language found to its share of the words; the
    largest, the first by name of equals, is ``lang_pred`` and its share the
    ``score``. A text that is NULL or has no letter is ``und`` with score 0, as is
    every text if the model has learned no language. Only ``text`` is looked at.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        names = shared.value.languages
        for batch in batches:
            for part in slices(batch):
                shares = language_shares(part.column("text"), shared.value)
                known = _known(part.column("text"), shares)
                shares[~known] = 0
                top = shares.argmax(axis=1) if names else np.zeros(len(shares), int)
                found = [[(names[j], float(row[j])) for j in np.flatnonzero(row > 0)] for row in shares]
                columns = [
                    part.column("doc_id"),
                    pa.array([names[i] if k else "und" for i, k in zip(top, known)], pa.string()),
                    pa.array(shares.max(axis=1, initial=0.0)),
                    pa.array(found, pa.map_(pa.string(), pa.float64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score", "languages"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, lang_pred string, score double, languages map<string, double>")
