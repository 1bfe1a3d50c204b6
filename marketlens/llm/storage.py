"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from marketlens.session import work_root


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back: later steps survive lost executors and never redo it."""
    path = work_root(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def numbered(df: DataFrame, *order: str | Column, purpose: str) -> DataFrame:
    """``df`` with ``number``, which counts all rows from 0 in the given order.

    Many tasks sort and store the rows, ties at random. The upper bits of the
    increasing id tell which task, so only one row a task is added up. A column
    ``number`` of ``df`` is replaced; names that begin with an underscore must be free.
    """
    placed = stored(df.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()), purpose)
    tasks = placed.groupBy(F.shiftright("_place", 33).alias("_task")).agg(F.count("*").alias("_rows"))
    before = F.sum("_rows").over(Window.partitionBy(F.lit(0)).orderBy("_task")) - F.col("_rows")
    found = placed.join(F.broadcast(tasks.select("_task", before.alias("_before"))), F.shiftright("_place", 33) == F.col("_task"))
    number = F.col("_before") + F.col("_place").bitwiseAND((1 << 33) - 1)
    return found.withColumn("number", number).drop("_place", "_task", "_before")


def likely_in(df: DataFrame, ids: DataFrame, column: str, rows: int) -> DataFrame:
    """Rows of ``df`` that may have a partner in ``ids``, so that few others are shuffled by the join that follows.

    ``rows`` is the number of rows in ``ids``. Their hashes set bits in a
    bitmap of 16 bits a row and 32 MB at most, which is small enough to
    broadcast at any input size. No partner is missed.
    """
    bits = min(1 << 28, max(1 << 15, 1 << (16 * rows).bit_length()))
    slot = F.pmod(F.xxhash64(F.col(column)), F.lit(bits))
    page, place = F.shiftright(slot, 15).cast("int"), slot.bitwiseAND(32767)
    pages = ids.groupBy(page.alias("_page")).agg(F.bitmap_construct_agg(place).alias("bitmap"))
    # As whole numbers of 64 bits, a page is read without making an object for each row.
    words = F.transform(F.sequence(F.lit(0), F.lit(511)), lambda i: F.conv(F.hex(F.substring("bitmap", i * 8 + 1, F.lit(8))), 16, -10).cast("long"))
    found = df.join(F.broadcast(pages.select("_page", words.alias("_words"))), page == F.col("_page"), "inner")
    # The first byte of a bitmap is the highest of a number.
    word, bit = F.shiftright(place, 6).cast("int"), place.bitwiseAND(63).bitwiseXOR(F.lit(56)).cast("int")
    return found.where(F.call_function("getbit", F.get("_words", word), bit) == 1).drop("_page", "_words")
