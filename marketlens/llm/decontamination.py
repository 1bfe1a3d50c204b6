"""Benchmark passages inside training documents.

Each task indexes its documents, a shard of about a quarter of a million words at a time, and
searches all benchmark phrases in the index. The phrases are sent to the tasks
in blocks of bounded size, one pass over the documents for each block.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from marketlens.llm.fm_index import FMIndex
from marketlens.llm.storage import stored
from marketlens.llm.words import ALPHANUMERIC, slices, words

SHARD_BYTES = 3 << 19
BLOCK_PHRASES = 1 << 18


def _windows(window: int):
    """Each item's phrases, as the bytes of their word keys."""

    def run(batches):
        for batch in batches:
            for part in slices(batch):
                found = words(part.column("text"), ALPHANUMERIC)
                phrases, owner = [], []
                for item, (a, b) in enumerate(zip(found.bounds[:-1].tolist(), found.bounds[1:].tolist())):
                    if b > a:
                        own = np.lib.stride_tricks.sliding_window_view(found.key[a:b], min(window, b - a))
                        phrases += [phrase.tobytes() for phrase in own]
                        owner += [item] * len(own)
                yield pa.RecordBatch.from_arrays([pa.array(phrases, pa.binary()), part.column("item").take(pa.array(owner, pa.int64()))], ["phrase", "item"])

    return run


def _blocks(benchmark: DataFrame, window: int) -> Iterator[tuple[np.ndarray, np.ndarray, list[list[str]]]]:
    """Blocks of distinct phrases: word keys, lengths, and the items that hold each.

    Tasks cut and gather the phrases; the driver fetches one block at a time.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text").where("item IS NOT NULL")
    phrases = items.mapInArrow(_windows(window), "phrase binary, item string").groupBy("phrase").agg(F.sort_array(F.collect_set("item")).alias("items"))
    phrases = stored(phrases, "benchmark-phrases")
    blocks = -(-phrases.count() // BLOCK_PHRASES)
    for block in range(blocks):
        rows = phrases.where(F.pmod(F.xxhash64("phrase"), F.lit(blocks)) == block).collect()
        keys, lengths = np.zeros((len(rows), window), np.uint64), np.array([len(r["phrase"]) // 8 for r in rows], np.int64)
        for row, r in zip(keys, rows):
            row[: len(r["phrase"]) // 8] = np.frombuffer(r["phrase"], np.uint64)
        yield keys, lengths, [r["items"] for r in rows]


def _merged(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Overlapping and touching spans made one."""
    order = np.argsort(first, kind="stable")
    first, reach = first[order], np.maximum.accumulate(last[order])
    new = np.concatenate([[True], first[1:] > reach[:-1]])
    return first[new], reach[np.append(np.flatnonzero(new)[1:] - 1, len(reach) - 1)]


_SPAN = pa.struct({"first": pa.int64(), "last": pa.int64(), "from_byte": pa.int64(), "to_byte": pa.int64()})
_FOUND = pa.schema({"doc_id": pa.int64(), "n_words": pa.int64(), "spans": pa.list_(_SPAN), "items": pa.list_(pa.string())})


def _search(part: pa.RecordBatch, keys: np.ndarray, lengths: np.ndarray, items: list[list[str]]) -> pa.RecordBatch:
    """Index one shard and find all phrases in it; adds to what an earlier block of phrases found."""
    w = words(part.column("text"), ALPHANUMERIC)
    index = FMIndex(w.key, w.bounds)
    which, place = index.locate(*index.search(keys, lengths))
    owner = np.searchsorted(index.first, place, "right") - 1
    held: list[set[str]] = [set() for _ in range(part.num_rows)]
    for text, phrase in set(zip(owner.tolist(), which.tolist())):
        held[text].update(items[phrase])
    first, last = place, place + lengths[which]
    if "spans" in part.schema.names:
        earlier = [(index.first[t] + s["first"], index.first[t] + s["last"]) for t, each in enumerate(part.column("spans").to_pylist()) for s in each]
        first, last = (np.concatenate([x, np.array(y, np.int64)]) for x, y in zip((first, last), zip(*earlier) if earlier else ([], [])))
        held = [a | set(b) for a, b in zip(held, part.column("items").to_pylist())]
    spans: list[list[tuple[int, int, int, int]]] = [[] for _ in held]
    if len(first):
        first, last = _merged(first, last)
        owner = np.searchsorted(index.first, first, "right") - 1
        # The sequence counts a break after each text, the arrays of words don't.
        a, b, text = first - owner, last - owner, w.offsets[owner]
        for t, *span in zip(owner, a - w.bounds[owner], b - w.bounds[owner], w.start[a] - text, w.end[b - 1] - text):
            spans[t].append(dict(zip(("first", "last", "from_byte", "to_byte"), map(int, span))))
    found = [part.column("doc_id"), np.diff(w.bounds), spans, [sorted(x) for x in held]]
    return pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x, f.type) for x, f in zip(found, _FOUND)], schema=_FOUND)


def benchmark_spans(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Where documents repeat ``window`` consecutive words of a benchmark item, or a whole shorter item.

    Words are runs of ASCII letters, digits and non-ASCII characters, whatever
    the case of A-Z. Returns for each row of ``doc_id, text`` its ``n_words``,
    ``spans`` (merged; ``first`` word from 0 and ``last``, exclusive, and the same
    span in UTF-8 bytes) and ``items`` (their ids as strings, in order). NULL
    texts have no words; items without words or id are never found. Repeated
    rows are reported each; other columns are ignored.
    """
    def search(phrases, with_text: bool):
        def run(batches):
            for batch in batches:
                for part in slices(batch, most=SHARD_BYTES):
                    found = _search(part, *phrases.value)
                    yield found.append_column("text", part.column("text")) if with_text else found

        return run

    schema, rows = from_arrow_schema(_FOUND), docs.select("doc_id", "text")
    context, last = docs.sparkSession.sparkContext, (np.zeros((0, window), np.uint64), np.zeros(0, np.int64), [])
    for number, block in enumerate(_blocks(benchmark, window)):
        if number:
            schema_with_text = StructType([*schema.fields, StructField("text", StringType())])
            rows = stored(rows.mapInArrow(search(context.broadcast(last), True), schema_with_text), "benchmark-spans")
        last = block
    return rows.mapInArrow(search(context.broadcast(last), False), schema)


def remove_benchmark_spans(docs: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """``docs`` with every benchmark passage cut out of ``text``; all columns and rows stay.

    Rows without a passage are untouched. ``doc_id`` must be unique.
    """
    spans = "_spans"
    while spans in docs.columns:
        spans = f"_{spans}"
    found = benchmark_spans(docs, benchmark, window).where("size(spans) > 0").select("doc_id", F.col("spans").alias(spans))
    found = stored(found, "benchmark-passages")
    raw = F.col("text").cast("binary")
    start = F.expr(f"concat(array(0L), transform({spans}, s -> s.to_byte))")
    end = F.expr(f"concat(transform({spans}, s -> s.from_byte), array(cast(octet_length(text) as long)))")
    pieces = F.transform(F.arrays_zip(start.alias("a"), end.alias("b")), lambda x: F.substring(raw, x["a"].cast("int") + 1, (x["b"] - x["a"]).cast("int")).cast("string"))
    clean = F.when(F.col(spans).isNull(), F.col("text")).otherwise(F.array_join(pieces, ""))
    return docs.join(found, "doc_id", "left").withColumn("text", clean).select(*docs.columns)
