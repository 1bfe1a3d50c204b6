"""Draw the documents that are most like a target collection.

Documents and target are compared by hashed runs of words. Lines repeat a lot
across documents, as with menus, notices and copies, so each distinct line is
counted once and its counts are multiplied by its occurrences. Runs of words that
go on from one line into the next are added from the whole texts. A bucket that is
more common in the target than in the documents adds to a document's weight, and
random noise added to the weights turns taking the highest ones into drawing
without replacement.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from marketlens.llm.storage import numbered, stored
from marketlens.llm.tables import summed
from marketlens.llm.words import ALPHANUMERIC, Words, ranked, shingles, slices, sums, words


def _runs(found: Words, longest: int, buckets: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each length up to ``longest``: the length, the first word of each run within a text, and the run's bucket."""
    lower = found.data.tobytes().lower()  # bytes: only A-Z change
    text = np.repeat(np.arange(len(found.bounds) - 1), np.diff(found.bounds))
    for length in range(1, longest + 1):
        first = np.flatnonzero(text[length - 1 :] == text[: len(text) - length + 1]) if len(text) >= length else text[:0]
        # Equal runs have equal keys, so each is hashed once.
        distinct, number = ranked(shingles(found.key, length)[first])
        example = np.zeros(len(distinct), np.int64)
        example[number] = first
        spans = list(zip(found.start.tolist(), found.end.tolist())) if length > 1 else None
        if spans:
            hashes = [zlib.crc32(b" ".join(lower[a:b] for a, b in spans[i : i + length])) for i in example.tolist()]
        else:
            hashes = [zlib.crc32(lower[a:b]) for a, b in zip(found.start[example].tolist(), found.end[example].tolist())]
        yield length, first, (np.array(hashes, np.int64) % buckets)[number]


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Words]]:
    for batch in batches:
        for part in slices(batch):
            yield part, words(part.column("text"), ALPHANUMERIC)


def feature_counts(docs: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many runs of 1 to ``longest`` words of all texts fall into each bucket."""

    def in_lines(batches) -> np.ndarray:
        total = np.zeros(buckets)
        for part, found in _found(batches):
            times = np.repeat(part.column("times").to_numpy(), np.diff(found.bounds))
            for _, first, bucket in _runs(found, longest, buckets):
                total += np.bincount(bucket, times[first], buckets)
        return total

    def across_lines(batches) -> np.ndarray:
        total = np.zeros(buckets)
        for _, found in _found(batches):
            line = np.searchsorted(np.flatnonzero(found.data == 0x0A), found.start)
            for length, first, bucket in _runs(found, longest, buckets):
                total += np.bincount(bucket[line[first] != line[first + length - 1]], minlength=buckets)
        return total

    texts = docs.select("text").where("text IS NOT NULL")
    lines = texts.select(F.explode(F.split("text", "\n")).alias("text")).where("text != ''")
    total = summed(lines.groupBy("text").agg(F.count("*").alias("times")), in_lines, buckets)
    if longest > 1:
        total += summed(texts.where(F.contains("text", F.lit("\n"))), across_lines, buckets)
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket, 1000 times the logarithm of how much more common it is in the target, rounded down; 1 is added to each count."""
    size = len(source)
    ratios = (target + 1) * (source.sum() + size) / ((source + 1) * (target.sum() + size))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios.tolist()], np.int64)


def _weighed(docs: DataFrame, gains: np.ndarray, longest: int) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def run(batches):
        for part, found in _found(batches):
            features, weight = np.zeros((2, part.num_rows), np.int64)
            for _, first, bucket in _runs(found, longest, len(shared.value)):
                bounds = np.searchsorted(first, found.bounds)
                features += np.diff(bounds)
                weight += sums(shared.value[bucket], bounds).astype(np.int64)
            columns = [part.column("doc_id"), *map(pa.array, (np.diff(found.bounds).astype(np.int64), features, weight))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_features", "weight"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def _noise(seed: str) -> Column:
    """1000 times a Gumbel-distributed number for each ``doc_id``, rounded down; the same for each run."""
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    chance = (F.conv(F.substring(hashed, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return F.floor(-1000 * F.ln(-F.ln(chance)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, longest: int = 2, buckets: int = 10_000, least_words: int = 20, seed: str = "2024") -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, by how much they are like ``target``.

    Both tables have a column ``text``, and ``docs`` a ``doc_id``. Features are all
    runs of 1 to ``longest`` consecutive words; words are runs of ASCII letters,
    digits and non-ASCII characters, whatever the case of A-Z. Returns a row for
    each of ``docs``: ``doc_id``, ``n_features``, ``weight``, ``score`` (weight and
    noise) and ``rank``, which counts the drawn documents from 1 in order of score,
    the smaller id first of equals, and is NULL for the rest.

    NULL and empty texts have no features and weight 0. Repeated rows count each;
    they have the same score and neighbouring ranks. Without a target, all words
    count alike but for how rare they are. An empty table gives an empty one.
    """
    gains = bucket_gains(feature_counts(docs, longest, buckets), feature_counts(target, longest, buckets))
    # Sorting looks at its input twice, so the weights are stored first.
    scored = stored(_weighed(docs, gains, longest), "document-weights").withColumn("score", F.col("weight") + _noise(seed))
    scored = numbered(scored.withColumn("fit", F.col("n_words") >= least_words), F.desc("fit"), F.desc("score"), "doc_id", purpose="resampling-order")
    drawn = percent * scored.where("fit").count() // 100
    return scored.select("doc_id", "n_features", "weight", "score", F.when(F.col("number") < drawn, F.col("number") + 1).alias("rank"))
