"""An order of all documents in which sources keep to their target weights.

Sources are scheduled like tasks that share a processor fairly. Each has its rows
cut into blocks. If all sources were served at once, each at the pace of its
weight, a block would begin at one time and be complete at another: its release
and its deadline. One block after the other is then placed, always the released
one with the earliest deadline. As the paces add up to one, every block meets its
deadline, so no source is ever a whole block off its share. When a source is used
up, the others share its pace by their weights.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from marketlens.llm.storage import numbered
from marketlens.llm.words import ragged

#: Blocks that all rows are cut into, about. Their schedule takes the driver a second, whatever the number of rows.
BLOCKS = 1 << 18


def tempered_weights(docs: DataFrame, exponent: float = 0.5) -> DataFrame:
    """``source`` and ``weight``: its number of documents to the power ``exponent``.

    Below 1, small sources get more than their part. Documents whose source is
    NULL count as one source.
    """
    return docs.groupBy("source").count().select("source", F.pow("count", F.lit(exponent)).alias("weight"))


def block_windows(blocks: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Release and deadline of each source's blocks, one source after the other, in blocks placed by then.

    ``blocks`` is the number of blocks of each source.
    """
    ends = blocks / weights
    order = np.argsort(ends, kind="stable")
    # At a source's end, all have had their weight's share since the start, or all they have.
    later = np.append(np.cumsum(weights[order][::-1])[::-1][1:], 0)
    times, placed = np.append(0, ends[order]), np.append(0, np.cumsum(blocks[order]) + later * ends[order])
    number, pace = ragged(np.zeros_like(blocks), blocks), np.repeat(weights, blocks)
    begin, end = (np.interp(n / pace, times, placed) for n in (number, number + 1))
    return np.floor(begin).astype(np.int64), np.ceil(end).astype(np.int64)


def earliest_deadline_first(release: np.ndarray, deadline: np.ndarray) -> np.ndarray:
    """The place of each block, from 0: each place goes to the block that is due first among those released."""
    places, waiting, following = np.empty(len(release), np.int64), [], 0
    order = np.argsort(release, kind="stable")
    released, due, block = release[order].tolist(), deadline[order].tolist(), order.tolist()
    for place in range(len(order)):
        while following < len(order) and (released[following] <= place or not waiting):
            heapq.heappush(waiting, (due[following], block[following]))
            following += 1
        places[heapq.heappop(waiting)[1]] = place
    return places


def mix_sources(docs: DataFrame, weights: DataFrame | Mapping[str | None, float], others: float = 1.0, blocks: int = BLOCKS) -> DataFrame:
    """``docs`` with ``position``, which orders all rows so that sources keep to their weights.

    Needs ``doc_id`` and ``source``; all rows and columns stay, and an earlier
    column ``position`` is replaced. ``weights`` has one row for each ``source``
    with its ``weight``, or is a mapping. At each point each source is less than
    one block off its share of the rows; a block is one row of up to ``blocks``
    rows, and a ``blocks``-th part of more. Once a source is used up, the rest
    share by their weights. Rows of a source come in an order hashed from
    ``doc_id``.

    Sources smaller than a block are mixed in together, with the sum of their
    weights; sources without a weight above 0 join them, with the weight
    ``others`` for all. Rows with a NULL source are a source of their own.
    Positions increase, with gaps. An empty table gives an empty one.
    """
    spark = docs.sparkSession
    if not isinstance(weights, DataFrame):
        columns = pa.array(weights.keys(), pa.string()), pa.array(map(float, weights.values()), pa.float64())
        weights = spark.createDataFrame(pa.table(columns, ["source", "weight"]))
    given = weights.where("weight > 0").select(F.col("source").alias("given"), F.col("weight").cast("double"))
    sizes = docs.groupBy("source").count()
    sizes = sizes.join(given, sizes["source"].eqNullSafe(given["given"]), "left").select("source", "count", "weight").persist()
    size = max(1, -(-(sizes.agg(F.sum("count")).first()[0] or 0) // blocks))
    own = (F.col("count") >= size) & F.col("weight").isNotNull()
    # A source of its own fills a block, so there are no more of them than blocks.
    large = sizes.where(own).orderBy("source").collect()
    pool = sizes.where(~own).agg(F.sum("count"), F.sum("weight"), F.count_if(F.col("weight").isNull())).first()
    sizes.unpersist()

    rows = np.array([pool[0] or 0, *(r["count"] for r in large)], np.int64)
    weight = np.array([(pool[1] or 0) + (others if pool[2] or not pool[1] else 0), *(r["weight"] for r in large)], float)
    count = -(-rows // size)
    places = pa.ListArray.from_arrays(np.append(0, np.cumsum(count)).astype(np.int32), earliest_deadline_first(*block_windows(count, weight)))
    # Arrow tables reach Spark without Python workers, which would take up the executors' memory beside the sort of whole rows.
    names = pa.array([None, *(r["source"] for r in large)], pa.string())
    entries = spark.createDataFrame(pa.table({"name": names, "entry": np.arange(len(rows))})).where("entry > 0")
    schedule = spark.createDataFrame(pa.table({"_entry": np.arange(len(rows)), "_first": np.cumsum(rows) - rows, "_places": places}))

    whole = docs.select(F.struct(*docs.columns).alias("row"), F.col("source").alias("source"), "doc_id")
    whole = whole.join(F.broadcast(entries), F.col("source").eqNullSafe(F.col("name")), "left")
    whole = whole.select("row", F.coalesce("entry", F.lit(0).cast("long")).alias("entry"), F.xxhash64("doc_id").alias("hash"), "doc_id")
    # Sorting deals a source of any size to many tasks.
    placed = numbered(whole, "entry", "hash", "doc_id", purpose="rows-by-source")
    placed = placed.join(F.broadcast(schedule), F.col("entry") == F.col("_entry"))
    within = F.col("number") - F.col("_first")
    position = F.get("_places", F.expr(f"int((number - _first) div {size})")) * size + within % size
    return placed.select(*(F.col("row")[c].alias(c) for c in docs.columns if c != "position"), position.alias("position"))
