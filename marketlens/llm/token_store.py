"""A store of token ids in which every document can be read alone.

Each document's ids are one zstandard frame, compressed with a dictionary that
all documents share, so that short documents compress well too. Frames lie one
after the other in segments of a few megabytes; a segment keeps the offset of
each frame and the dictionary's hash. The store is a folder of two Parquet
tables, ``segments`` and ``dictionary``, so any storage that Spark writes to
can hold it, and a failed write leaves no half-written file behind.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from marketlens.llm.words import UNSPACED, KeyTable, ragged, slices, words

SEGMENT_BYTES = 2 << 20
#: Words that a Python worker remembers, in about 60 bytes each, before it starts anew.
KNOWN_WORDS = 1 << 19
_SEGMENT = pa.schema(
    {
        "shard": pa.int32(),
        "segment": pa.int32(),
        "start_in_shard": pa.int64(),
        "tokens": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "n_tokens": pa.list_(pa.int64()),
        "offsets": pa.list_(pa.int64()),
        "frames": pa.binary(),
        "id_bytes": pa.int32(),
        "dictionary": pa.string(),
    }
)
_encoders: dict[str, "Encoder"] = {}


class Encoder:
    """Ids of whole texts by a tokenizer file, asking the library once for each distinct word.

    That is exact for tokenizers that drop white space, since no token then
    spans it; texts of other tokenizers are encoded whole.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab()
        self.dtype = np.dtype("<u2" if max(vocabulary.values(), default=0) < 1 << 16 else "<u4")
        self.ends = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        spaced = ("a b", " the\n\tcat  ran ", "it's, so. 1 2", "é ß\r\nx")
        self.by_word = all(self._ids(t) == [i for w in t.split() for i in self._ids(w)] for t in spaced)
        self.forget()

    def forget(self) -> None:
        """Give up all words met so far."""
        self.table, self.first, self.count = KeyTable(), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, self.dtype)

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def _of_words(self, texts: list[str]) -> list[list[int]]:
        """Plain words go to the library many at a time; their last tokens, marked as word ends, tell them apart."""
        parts = [1 if t.isalpha() else 0 for t in texts]
        plain = [t for t, n in zip(texts, parts) if n]
        runs = [plain[i : i + 200] for i in range(0, len(plain), 200)]
        found: list[list[int]] = []
        for run, encoded in zip(runs, self.tokenizer.encode_batch_fast([" ".join(r) for r in runs], add_special_tokens=False)):
            ids = np.array(encoded.ids, np.int64)
            cuts = np.flatnonzero(self.ends[ids]) + 1
            found += [x.tolist() for x in np.split(ids, cuts[:-1])] if len(cuts) == len(run) else [self._ids(t) for t in run]
        rest = iter(self.tokenizer.encode_batch_fast([t for t, n in zip(texts, parts) if not n], add_special_tokens=False))
        plain_ids = iter(found)
        return [next(plain_ids) if n else next(rest).ids for n in parts]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after the other, and how many each has."""
        if not self.by_word:
            each = [x.ids for x in self.tokenizer.encode_batch_fast([t or "" for t in texts.to_pylist()], add_special_tokens=False)]
            return np.array([i for ids in each for i in ids], self.dtype), np.array([len(x) for x in each], np.int64)
        found = words(texts, UNSPACED, fold_case=False, part_stops=True)
        row = self.table.find(found.key)
        new, where = np.unique(found.key[row < 0], return_index=True)
        if len(new):
            at = np.flatnonzero(row < 0)[where]
            spans = zip(found.start[at].tolist(), found.end[at].tolist())
            each = self._of_words([found.data[a:b].tobytes().decode() for a, b in spans])
            count = np.array([len(x) for x in each], np.int64)
            self.first = np.concatenate([self.first, len(self.ids) + np.cumsum(count) - count])
            self.count = np.concatenate([self.count, count])
            self.ids = np.concatenate([self.ids, np.array([i for x in each for i in x], self.dtype)])
            self.table.add(new)
            row = self.table.find(found.key)
        count = self.count[row]
        total = np.concatenate([[0], np.cumsum(count)])
        return self.ids[ragged(self.first[row], count)], np.diff(total[found.bounds])


def _shared(dictionary: bytes) -> zstandard.ZstdCompressionDict:
    return zstandard.ZstdCompressionDict(dictionary)


def _encoder(path: str) -> Encoder:
    """One per Python worker, so that words met by an earlier task are known."""
    if path not in _encoders:
        # Spark runs a task for each core; threads of the library's own would only take memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _encoders[path] = Encoder(path)
    if _encoders[path].table.size > KNOWN_WORDS:
        _encoders[path].forget()
    return _encoders[path]


def _documents(batches: Iterator[pa.RecordBatch], path: str, end_id: int) -> Iterator[tuple[int | None, np.ndarray]]:
    for batch in batches:
        for part in slices(batch):
            encoder = _encoder(path)
            ids, counts = encoder.encode(part.column("text"))
            last = np.cumsum(counts)
            for doc_id, a, b in zip(part.column("doc_id").to_pylist(), last - counts, last):
                yield doc_id, np.append(ids[a:b], encoder.dtype.type(end_id))


def train_dictionary(docs: DataFrame, tokenizer: str, sample: int = 1000, sample_bytes: int = 8192, size: int = 65536) -> bytes:
    """A zstandard dictionary for arrays of token ids, from a bounded sample: ``sample`` documents, ``sample_bytes`` of each.

    It affects only how small the frames get. With too few documents to train
    on, the sampled ids themselves are the dictionary.
    """
    chosen = [r[0] for r in docs.where("doc_id IS NOT NULL").select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).collect()]

    def serialized(batches):
        for _, ids in _documents(batches, tokenizer, 0):
            yield pa.RecordBatch.from_pydict({"ids": [ids[: sample_bytes // ids.itemsize].tobytes()]})

    picked = docs.where(F.col("doc_id").isin(chosen)).select("doc_id", "text").limit(sample)
    samples = [bytes(r[0]) for r in picked.mapInArrow(serialized, "ids binary").collect()]
    try:
        return zstandard.train_dictionary(size, samples, k=256, d=8).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b"".join(samples)[-size:]


def write_token_store(docs: DataFrame, folder: str, tokenizer: str, end_id: int, order: tuple[str | Column, ...] = ("doc_id",)) -> None:
    """Encode ``doc_id, text`` and write them to a new ``folder`` in ascending ``order``.

    NULL texts count as empty. Every document ends with ``end_id``. Repeated
    rows are stored as often as they come; a NULL doc_id stays NULL and comes
    first. Other columns are ignored. An empty table gives an empty store.
    """
    order = tuple(F.col(c) if isinstance(c, str) else c for c in order)
    placed = docs.select("doc_id", "text", *(c.alias(f"_order{i}") for i, c in enumerate(order)))
    by = [f"_order{i}" for i in range(len(order))]
    dictionary = train_dictionary(placed.select("doc_id", "text"), tokenizer)
    name = hashlib.sha256(dictionary).hexdigest()
    spark = docs.sparkSession
    # An Arrow table reaches Spark without Python workers of its own.
    spark.createDataFrame(pa.table({"dictionary": [name], "bytes": [dictionary]})).write.parquet(f"{folder}/dictionary")

    def segments(batches):
        shard, segment, start, size = TaskContext.get().partitionId(), 0, 0, 0
        packer = zstandard.ZstdCompressor(level=3, dict_data=_shared(dictionary))
        ids_of, counts, frames, width = [], [], [], 2

        def row() -> pa.RecordBatch:
            offsets = [0, *accumulate(map(len, frames))]
            values = (shard, segment, start, sum(counts), ids_of, counts, offsets, b"".join(frames), width, name)
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(values, _SEGMENT)], schema=_SEGMENT)

        for doc_id, ids in _documents(batches, tokenizer, end_id):
            if size >= SEGMENT_BYTES:
                yield row()
                segment, start, size = segment + 1, start + sum(counts), 0
                ids_of, counts, frames = [], [], []
            ids_of.append(doc_id)
            counts.append(len(ids))
            frames.append(packer.compress(ids.tobytes()))
            size, width = size + len(frames[-1]), ids.itemsize
        if frames:
            yield row()

    spread = placed.repartitionByRange(*by).sortWithinPartitions(*by).select("doc_id", "text")
    spread.mapInArrow(segments, from_arrow_schema(_SEGMENT)).write.parquet(f"{folder}/segments")


def read_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Every stored document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    segments = spark.read.parquet(f"{folder}/segments")
    # One row for each task that wrote: small at any size of the store.
    shards = segments.groupBy("shard").agg(F.sum("tokens").alias("tokens"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("shard_start"))
    dictionaries = {r["dictionary"]: bytes(r["bytes"]) for r in spark.read.parquet(f"{folder}/dictionary").collect()}

    def documents(batches):
        unpackers = {k: zstandard.ZstdDecompressor(dict_data=_shared(v)) for k, v in dictionaries.items()}
        for batch in batches:
            for i in range(batch.num_rows):
                row = {k: batch.column(k)[i] for k in batch.schema.names}
                frames, offsets = memoryview(row["frames"].as_buffer()), row["offsets"].values.to_numpy()
                unpack, kind = unpackers[row["dictionary"].as_py()].decompress, f"<u{row['id_bytes'].as_py()}"
                ids = [np.frombuffer(unpack(frames[a:b]), kind).astype("<u4").tobytes() for a, b in zip(offsets[:-1], offsets[1:])]
                counts = row["n_tokens"].values.to_numpy()
                start = row["shard_start"].as_py() + row["start_in_shard"].as_py() + np.cumsum(counts) - counts
                columns = [row["doc_ids"].values, pa.array(start), pa.array(counts), pa.array(ids, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids"])

    placed = segments.join(F.broadcast(shards), "shard").drop("tokens", "segment")
    return placed.mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")


def read_document(spark: SparkSession, folder: str, doc_id: int) -> list[list[int]]:
    """The ids of each stored document with this id, unpacking no other document."""
    rows = spark.read.parquet(f"{folder}/segments").where(F.array_contains("doc_ids", doc_id))
    at = F.posexplode("doc_ids").alias("at", "id")
    frame = F.expr("substring(frames, int(offsets[at]) + 1, int(offsets[at + 1] - offsets[at]))")
    found = rows.select("offsets", "frames", "id_bytes", "dictionary", at).where(F.col("id") == doc_id)
    dictionaries = {r["dictionary"]: bytes(r["bytes"]) for r in spark.read.parquet(f"{folder}/dictionary").collect()}
    return [
        np.frombuffer(zstandard.ZstdDecompressor(dict_data=_shared(dictionaries[r[1]])).decompress(bytes(r[2])), f"<u{r[0]}").tolist()
        for r in found.select("id_bytes", "dictionary", frame).collect()
    ]
