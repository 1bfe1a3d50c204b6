"""Exact duplicates, found by exchanging compressed fingerprints instead of texts.

Blocks of documents send their distinct 64-bit fingerprints, sorted and
Golomb-coded, to the owner of each fingerprint range. The owner answers with one
bit per fingerprint: met elsewhere too or not. Only documents whose bit is set,
or whose fingerprint came twice within a block, are suspects, and only suspects'
texts are shuffled and compared byte by byte.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from marketlens.llm.storage import likely_in, stored
from marketlens.llm.tables import gathered

BLOCK_ROWS = 1 << 16
OWNER_FINGERPRINTS = 1 << 20


def golomb_encode(gaps: np.ndarray, bits: int) -> bytes:
    """Non-negative gaps as a quotient in unary and ``bits`` low bits each (a Golomb code whose divisor is a power of two)."""
    high = (gaps >> np.uint64(bits)).astype(np.int64)
    ends = np.cumsum(high + 1) - 1
    unary = np.zeros(int(ends[-1]) + 1 if len(ends) else 0, np.uint8)
    unary[ends] = 1
    low = (gaps[:, None] >> np.arange(bits, dtype=np.uint64)) & np.uint64(1)
    return np.packbits(np.concatenate([low.astype(np.uint8).ravel(), unary])).tobytes()


def golomb_decode(data: bytes, count: int, bits: int) -> np.ndarray:
    """The ``count`` gaps that ``golomb_encode`` wrote."""
    every = np.unpackbits(np.frombuffer(data, np.uint8))
    low = every[: count * bits].reshape(count, bits).astype(np.uint64) << np.arange(bits, dtype=np.uint64)
    ends = np.flatnonzero(every[count * bits :])[:count]
    high = np.diff(ends, prepend=-1) - 1
    return low.sum(axis=1, dtype=np.uint64) + (high.astype(np.uint64) << np.uint64(bits))


def _pack(owners: int):
    """Blocks of fingerprints, cut by owner: the code, which of them repeat in the block, and their documents in order."""
    width = np.uint64(((1 << 64) - 1) // owners)

    def pack(batches):
        for batch in gathered(batches, BLOCK_ROWS):
            for first in range(0, batch.num_rows, BLOCK_ROWS):
                part = batch.slice(first, BLOCK_ROWS)
                key = part.column("fingerprint").to_numpy().view(np.uint64)
                order = np.argsort(key, kind="stable")
                key, ids = key[order], part.column("doc_id").take(pa.array(order))
                owner = np.minimum(key // width, np.uint64(owners - 1)).astype(np.int64)
                cuts = np.flatnonzero(np.diff(owner, prepend=-1, append=owners))
                for a, b in zip(cuts[:-1], cuts[1:]):
                    distinct, copies = np.unique(key[a:b], return_counts=True)
                    gaps = np.diff(distinct, prepend=np.uint64(int(owner[a]) * int(width)))
                    bits = max(0, int(math.log2(max(1, int(gaps.mean() * 0.69)))))
                    yield pa.RecordBatch.from_pydict(
                        {
                            "owner": pa.array([owner[a]], pa.int64()),
                            "count": pa.array([len(distinct)], pa.int32()),
                            "bits": pa.array([bits], pa.int32()),
                            "codes": pa.array([golomb_encode(gaps, bits)], pa.binary()),
                            "copies": pa.array([copies.tolist()], pa.list_(pa.int32())),
                            "doc_ids": pa.array([ids[a:b].to_pylist()], pa.list_(pa.int64())),
                        }
                    )

    return pack


def _answer(key, blocks):
    """For each block, a bit per fingerprint that another block has too."""
    import pandas as pd

    each = [np.cumsum(golomb_decode(c, n, b), dtype=np.uint64) for c, n, b in zip(blocks.codes, blocks["count"], blocks.bits)]
    every, inverse, times = np.unique(np.concatenate(each), return_inverse=True, return_counts=True)
    shared = np.split(times[inverse] > 1, np.cumsum([len(x) for x in each])[:-1])
    return pd.DataFrame({"block": blocks.block, "shared": [np.packbits(x).tobytes() for x in shared]})


def _suspects(batches):
    """The documents behind set bits and behind fingerprints repeated within a block."""
    for batch in batches:
        for row in batch.to_pylist():
            copies = np.array(row["copies"])
            shared = np.unpackbits(np.frombuffer(row["shared"], np.uint8))[: len(copies)].astype(bool)
            chosen = np.repeat(shared | (copies > 1), copies)
            ids = pa.array(row["doc_ids"], pa.int64()).filter(pa.array(chosen))
            yield pa.RecordBatch.from_arrays([ids], ["doc_id"])


def suspects(docs: DataFrame) -> DataFrame:
    """``doc_id`` of every document whose text's fingerprint also belongs to another row."""
    prints = docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("fingerprint"))
    owners = max(1, math.ceil(docs.count() / OWNER_FINGERPRINTS))
    packed = "owner long, count int, bits int, codes binary, copies array<int>, doc_ids array<long>"
    blocks = stored(prints.mapInArrow(_pack(owners), packed).withColumn("block", F.expr("uuid()")), "fingerprints")
    answers = blocks.select("owner", "block", "count", "bits", "codes").groupBy("owner").applyInPandas(_answer, "block string, shared binary")
    return blocks.select("block", "copies", "doc_ids").join(answers, "block").select("copies", "doc_ids", "shared").mapInArrow(_suspects, "doc_id long")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """For each row of ``doc_id, text``, the row that stays of all with the same text.

    Returns ``doc_id``, ``keep_id`` (the largest doc_id with that text),
    ``group_size``, ``kept`` and ``text_sha256``. Texts are equal when their bytes
    are; NULL counts as empty. Other columns are ignored. ``doc_id`` must be
    unique and not NULL.
    """
    text = F.coalesce("text", F.lit("")).alias("text")
    found = stored(suspects(docs), "suspects")
    texts = likely_in(docs.select("doc_id", text), found, "doc_id", found.count()).join(found, "doc_id", "left_semi")
    texts = stored(texts, "suspect-texts")
    # Copies are combined before the shuffle, so a group of any size is a few rows.
    groups = texts.groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1")
    verified = texts.join(groups, "text").select("doc_id", "keep_id", "group_size")
    own = docs.select("doc_id", F.sha2(text.cast("binary"), 256).alias("text_sha256"))
    keep = F.coalesce("keep_id", "doc_id")
    return own.join(verified, "doc_id", "left").select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (keep == F.col("doc_id")).alias("kept"),
        "text_sha256",
    )
