"""Match rows by digests of their keys, so that whole rows move only where they have to.

Nearly every order has one customer, and nearly no row comes twice. So the short
digests are compared first, and only the keys that differ from this are stored. Then
it is known how many there are: up to ``BROADCAST_KEYS`` go to every task and the rows
stay where they are, while more are joined by a shuffle. The result is the same.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.session import stored

# Digests that each executor holds at once, some 100 bytes each. Left to itself, the planner moves all rows from a fifth of that on.
BROADCAST_KEYS = 3_000_000


def key_digest(key: str | Column) -> Column:
    """12 bytes that stand for a key, NULL for NULL; two keys share them with a chance of 2**-96."""
    return F.unhex(F.substring(F.md5((F.col(key) if isinstance(key, str) else key).cast("string")), 1, 24))


def row_digest(*columns: str) -> Column:
    """12 bytes that stand for all values of a row, NULLs included."""
    texts = [F.col(c).cast("string") for c in columns]
    # With its length before each value, no two rows read the same.
    return key_digest(F.concat(*(F.coalesce(F.concat(F.length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)))


def with_digests(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` with digests in place of ``keys``, for joins and distinct counts that don't return them."""
    return df.withColumns({key: key_digest(key) for key in keys})


def _exceptions(rows: DataFrame, parents: DataFrame, column: str, condition: str) -> DataFrame:
    """Digests of the keys in ``rows`` for which ``condition`` holds of ``_times``, how often ``parents`` has them."""
    sides = (df.select(key_digest(column).alias("_digest"), F.lit(held).alias("_held")) for df, held in ((rows, 0), (parents, 1)))
    counts = reduce(DataFrame.unionByName, sides).where("_digest IS NOT NULL").groupBy("_digest")
    counts = counts.agg(F.sum("_held").alias("_times"), F.min("_held").alias("_least")).where(f"_least = 0 AND {condition}")
    exceptions = stored(counts.select("_digest", "_times"), f"unmatched-{column}")
    return F.broadcast(exceptions) if exceptions.count() <= BROADCAST_KEYS else exceptions


def missing_keys(rows: DataFrame, parents: DataFrame, column: str) -> DataFrame:
    """``_digest`` of each key that ``column`` holds in ``rows`` and not in ``parents``."""
    return _exceptions(rows, parents, column, "_times = 0").select("_digest")


def semi_matches(rows: DataFrame, parents: DataFrame, column: str) -> DataFrame:
    """The ``rows`` whose ``column`` names a row of ``parents``."""
    missing = missing_keys(rows, parents, column)
    return rows.where(F.col(column).isNotNull()).join(missing, key_digest(column) == missing["_digest"], "left_anti")


def inner_matches(rows: DataFrame, parents: DataFrame, column: str) -> DataFrame:
    """The ``rows`` whose ``column`` names a row of ``parents``, once for each row that it names."""
    exceptions = _exceptions(rows, parents, column, "_times != 1")
    found = rows.where(F.col(column).isNotNull()).join(exceptions, key_digest(column) == exceptions["_digest"], "left")
    copies = F.array_repeat(F.lit(0), F.coalesce("_times", F.lit(1)).cast("int"))
    return found.select(*rows.columns, F.explode(copies).alias("_copy")).drop("_copy")


def split_repeated(rows: DataFrame, *columns: str) -> tuple[DataFrame, DataFrame]:
    """The ``rows`` in two parts: values in ``columns`` that occur more than once are all in the second.

    Short hashes decide, so the second part may also hold a few rows that occur once.
    """
    counts = rows.groupBy(F.xxhash64(*columns).alias("_hash")).agg(F.count("*").alias("_times"))
    repeated = stored(counts.where("_times > 1").select("_hash"), "repeated-rows")
    same = F.xxhash64(*columns) == repeated["_hash"]
    return rows.join(repeated, same, "left_anti"), rows.join(repeated, same, "left_semi")
