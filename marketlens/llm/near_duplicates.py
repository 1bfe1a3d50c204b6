"""Groups of documents whose sets of word n-grams overlap almost wholly.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. The join finds groups of connected documents without missing a link:

1. Documents with the same set are one node, whatever their number.
2. Documents fall into size bands. In a band, hashing deals a set's shingles into
   more buckets than two linked sets can differ in, so linked sets share several
   whole buckets. Each set can therefore do without some: those that most sets
   have, which come from passages that many documents share. Sets that still
   have a bucket in common get into one cluster.
3. A cluster is compared band by band, in tiles of bounded size. Within a tile, sizes rule out
   pairs first, then bit counts of hashed bitmaps bound the overlap from above,
   and only then are the sorted shingles intersected. Sets already known to be
   connected are not compared again.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from marketlens.llm.graph import connected_components
from marketlens.llm.storage import likely_in, stored
from marketlens.llm.words import UNSPACED, mixed, shingles, slices, words

#: Shingles that one side of a tile holds, about.
TILE_SHINGLES = 1 << 20
#: Buckets beyond those that linked sets need, as a share of these. More of them single out
#: longer shared passages and take more keys.
SPARE = Fraction(1, 4)
#: Parts of the bucket keys that are counted by tasks of their own, which bounds what a task holds.
KEY_PARTS = 4


def size_bands(size: int, threshold: Fraction) -> list[tuple[int, int]]:
    """Number and largest set size of each band in which a set of this size may meet a linked one.

    The larger of two linked sets names the band, and the smaller one lies in it
    or in the band below, whose sets may reach up. A band's largest size is about
    1.4 times its smallest, or more for low thresholds.
    """
    ratio, starts = max(Fraction("1.4"), 1 / threshold), [1]
    while len(starts) < 3 or starts[-3] <= size:
        starts.append(max(starts[-1] + 1, math.ceil(starts[-1] * ratio)))
    band = max(i for i, start in enumerate(starts) if start <= size)
    return [(at, starts[at + 1] - 1) for at in (band, band + 1) if at == band or size >= threshold * starts[at]]


def shingle_sets(texts: pa.Array, n: int) -> list[np.ndarray]:
    """The sorted distinct shingle keys of each text; a text of fewer than ``n`` words has one shingle of all its words."""
    found = words(texts, UNSPACED)
    every = shingles(found.key, n)
    out = []
    for a, b in zip(found.bounds[:-1].tolist(), found.bounds[1:].tolist()):
        own = every[a : b - n + 1] if b - a >= n else shingles(found.key[a:b], b - a) if b > a else found.key[:0]
        own = np.sort(own)
        out.append(own[np.append(True, own[1:] != own[:-1])] if len(own) else own)
    return out


def bucket_keys(own: np.ndarray, threshold: Fraction) -> list[tuple[int, int, np.ndarray]]:
    """For each band of a set its number, how many keys the set can spare, and the keys.

    Linked sets still have a key in common after each has left out as many as it
    can spare, if all leave out the last ones in one order of all keys. Empty
    buckets come last in that order, so their keys are left out here.
    """
    out = []
    for at, largest in size_bands(len(own), threshold):
        needed = math.floor((1 - threshold) / (1 + threshold) * 2 * largest) + 1
        spare = 2 + math.floor(needed * SPARE)
        buckets = needed + spare
        cuts = np.array([(i << 64) // buckets for i in range(buckets)], np.uint64)
        first = np.searchsorted(own, cuts)
        full = np.diff(first, append=len(own)) > 0
        total = np.zeros(buckets, np.uint64)
        total[full] = np.add.reduceat(mixed(own), first[full])
        empty = np.flatnonzero(~full)
        kept = np.concatenate([np.flatnonzero(full), empty[: max(0, len(empty) - spare)]])
        keys = mixed(total[kept] + mixed(kept.astype(np.uint64) + np.uint64(at << 32)))
        out.append((at, max(0, spare - len(empty)), keys.view(np.int64)))
    return out


def _sets(n: int, threshold: Fraction):
    band = pa.struct([("band", pa.int32()), ("spare", pa.int32()), ("keys", pa.list_(pa.int64()))])

    def run(batches):
        for batch in batches:
            for part in slices(batch):
                sets = shingle_sets(part.column("text"), n)
                digest = [mixed(np.array([s.sum(), np.bitwise_xor.reduce(mixed(s + np.uint64(1)))])).tobytes() if len(s) else None for s in sets]
                bands = [bucket_keys(s, threshold) if len(s) else None for s in sets]
                columns = [
                    part.column("doc_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(digest, pa.binary()),
                    pa.array(bands, pa.list_(band)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "digest", "bands"])

    return run


def _bitmaps(sets: list[np.ndarray], bits: int) -> np.ndarray:
    """A row of 64-bit words for each set, with a bit for each hashed shingle."""
    out = np.zeros((len(sets), bits // 8), np.uint8)
    for row, own in zip(out, sets):
        hit = np.zeros(bits, np.uint8)
        hit[(own % np.uint64(bits)).astype(np.int64)] = 1
        row[:] = np.packbits(hit)
    return out.view(np.uint64)


def linked(ids: np.ndarray, sets: list[np.ndarray], side: np.ndarray, threshold: Fraction) -> list[tuple[int, int]]:
    """Links that connect all sets which links connect, at most one fewer than there are sets.

    Pairs within one side are left out if there are two sides, as other tiles compare them.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    ids, sets, side = ids[order], [sets[i] for i in order], side[order]
    size, up, down = np.array([len(s) for s in sets]), threshold.numerator, threshold.denominator
    bits = max(64, 1 << int(size[-1] - 1).bit_length())
    maps, group, two, links = _bitmaps(sets, bits), np.arange(len(sets)), side.min() != side.max(), []
    for i in range(len(sets) - 1):
        last = int(np.searchsorted(size, size[i] * down // up, "right"))
        near = np.arange(i + 1, last)
        near = near[(group[near] != group[i]) & ((side[near] != side[i]) | (not two))]
        # Bits that only one set has stand for at least as many shingles that only it has.
        for part in np.array_split(near, len(near) * bits // (1 << 26) + 1):
            only = np.bitwise_count(maps[i] & ~maps[part]).sum(axis=1, dtype=np.int64)
            others = np.bitwise_count(maps[part] & ~maps[i]).sum(axis=1, dtype=np.int64)
            most = np.minimum(size[i] - only, size[part] - others)
            for j in part[down * most >= up * (size[i] + size[part] - most)].tolist():
                if group[j] == group[i]:
                    continue
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if down * common >= up * (size[i] + size[j] - common):
                    links.append((int(ids[i]), int(ids[j])))
                    group[group == group[j]] = group[i]
    return links


def _compare(n: int, threshold: Fraction):
    def run(key, table):
        import pandas as pd

        sets, links = shingle_sets(table.column("text").combine_chunks(), n), []
        frame = pd.DataFrame({"cluster": table.column("cluster"), "id": table.column("doc_id"), "side": table.column("side")})
        for _, rows in frame.groupby("cluster"):
            links += linked(rows.id.to_numpy(), [sets[i] for i in rows.index], rows.side.to_numpy(), threshold)
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def _candidates(sets: DataFrame) -> DataFrame:
    """Pairs ``a, b`` that tie all sets together which have a bucket in common, but for those they can spare."""
    keys = sets.select("doc_id", F.explode("bands").alias("own")).select("doc_id", "own.band", "own.spare", F.explode("own.keys").alias("key"))
    # Few sets share a bucket, so there are about as many groups as keys: each task counts a part of them.
    parts = [keys.where(F.pmod("key", F.lit(KEY_PARTS)) == i) for i in range(KEY_PARTS)]
    common = stored(reduce(DataFrame.union, (p.groupBy("key").agg(F.count("*").alias("sets")).where("sets > 1") for p in parts)), "shared-buckets")
    found = likely_in(keys, common, "key", common.count()).join(common, "key")
    # A set's own buckets are few, however many sets share them.
    rank = F.expr("row_number() over (partition by doc_id, band order by sets desc, key)")
    kept = stored(found.select("doc_id", "key", "spare", rank.alias("rank")).where("rank > spare").select("doc_id", "key"), "kept-buckets")
    smallest = kept.groupBy("key").agg(F.min("doc_id").alias("a"))
    return kept.join(smallest, "key").select("a", F.col("doc_id").alias("b")).where("a != b").distinct()


def near_duplicates(docs: DataFrame, n: int = 5, threshold: str = "0.8") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``doc_id, text``.

    A shingle is ``n`` consecutive words; words are runs between ASCII white
    space, whatever the case of A-Z. ``component_id`` is the smallest doc_id
    reachable over links of at least ``threshold``, the row's own included. NULL
    texts and texts without words have no shingles and no links. ``doc_id`` must
    not be NULL; rows that repeat one are returned each. Other columns are
    ignored.
    """
    least = Fraction(threshold)
    text = docs.select("doc_id", "text")
    schema = "doc_id long, n_shingles long, digest binary, bands array<struct<band: int, spare: int, keys: array<long>>>"
    sets = stored(text.mapInArrow(_sets(n, least), schema), "shingle-sets")

    classes = stored(sets.where("digest IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("node")), "shingle-classes")
    distinct = likely_in(sets, classes.select(F.col("node").alias("doc_id")), "doc_id", classes.count())
    clusters = stored(connected_components(_candidates(distinct)), "shingle-clusters")

    # Sets of different bands can't link, so a cluster falls apart into one for each band.
    banded = sets.select("doc_id", "n_shingles", F.explode("bands.band").alias("band"))
    cluster = F.xxhash64("component", "band").alias("cluster")
    members = clusters.join(banded, F.col("node") == F.col("doc_id")).select(cluster, "doc_id", "n_shingles").distinct()
    sizes = members.groupBy("cluster").agg(F.sum("n_shingles").alias("total"))
    total = sizes.agg(F.sum("total")).first()[0] or 0
    parts = F.ceil(F.col("total") / TILE_SHINGLES)
    part = F.pmod(F.xxhash64("doc_id"), parts)
    # A cluster larger than a tile is cut into parts; each tile holds one part or two.
    other = F.explode(F.expr("sequence(0L, parts - 1)"))
    tiles = (
        members.join(sizes, "cluster")
        .select("cluster", "doc_id", parts.alias("parts"), part.alias("part"))
        .select("*", other.alias("other"))
        .select(
            "cluster",
            "doc_id",
            (F.col("part") > F.col("other")).cast("int").alias("side"),
            F.when(F.col("parts") > 1, F.col("cluster")).otherwise(F.pmod("cluster", F.lit(total // TILE_SHINGLES + 1))).alias("tile"),
            F.least("part", "other").alias("low"),
            F.greatest("part", "other").alias("high"),
        )
    )
    found = clusters.select(F.col("node").alias("doc_id"))
    texts = likely_in(text, found, "doc_id", found.count())
    links = tiles.join(texts, "doc_id").groupBy("tile", "low", "high").applyInArrow(_compare(n, least), "a long, b long")
    components = connected_components(links)

    groups = classes.join(components, "node", "left").select("digest", F.coalesce("component", "node").alias("component_id"))
    every = sets.select("doc_id", "n_shingles", "digest").join(groups, "digest", "left")
    return every.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
