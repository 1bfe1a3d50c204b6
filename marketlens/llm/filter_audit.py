"""What each filter of a corpus removes, alone, together with others, and in every order.

Filters play a removal game: a coalition of filters is worth the number of
documents that fail at least one of them. Documents are first counted by the exact
set of filters they fail, which leaves one short array per part of the corpus.
Everything else is arithmetic on those arrays:

* In an order of filters, a step removes what the coalition up to it is worth more
  than the coalition before it.
* The potential of a coalition is its worth plus the potentials of the
  coalitions with one filter less, divided by its size. A filter's Shapley
  value, its fair share of all removals, is the potential of all filters less
  the potential without it.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from itertools import permutations

from pyspark.sql import Column, DataFrame, functions as F

from marketlens.llm.storage import stored

#: Runs of anything but ASCII white space.
_SPACES = r"[ \t-\r]+"


def text_filters(text: Column) -> dict[str, Column]:
    """Whether a text fails each quality rule, by letter; NULL counts as empty.

    A: fewer than 200 words. B: under half of the words are distinct. C: capital
    letters A-Z make up over 3 % of the characters. D: holds one of ``#$%&*|``.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, _SPACES), "")
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 3 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failures(docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` but ``text``, and whether each row fails the filters ``A`` to ``E``.

    A to D are the rules of ``text_filters``; E fails texts that a row with a
    smaller ``doc_id`` has too. A NULL text equals an empty one, and a NULL id is
    larger than all others. Equal texts are found by their SHA-256 hash, and only
    the first id of each text is joined back, so copies never meet in one task.
    Columns named like a filter are replaced.
    """
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    rules = text_filters(F.col("text"))
    others = [c for c in docs.columns if c != "text" and c.upper() not in (*rules, "E")]
    rows = stored(docs.select(F.struct(*others).alias("row"), digest.alias("digest"), F.struct(*(c.alias(n) for n, c in rules.items())).alias("fails")), "filter-failures")
    first = rows.groupBy(F.col("digest").alias("of")).agg(F.min("row.doc_id").alias("first"))
    marked = rows.join(first, (F.col("digest") == F.col("of")) & F.col("row.doc_id").eqNullSafe(F.col("first")), "left")
    return marked.select("row.*", "fails.*", F.col("of").isNull().alias("E"))


def _potentials(worth: Column, filters: int, scale: int) -> Column:
    """``scale`` times the potential of every coalition, numbered by its set bits; ``scale`` makes all of them whole."""

    def add(done: Column, coalition: Column) -> Column:
        smaller = (F.when(coalition.bitwiseAND(1 << i) != 0, F.get(done, coalition.bitwiseXOR(1 << i))).otherwise(0) for i in range(filters))
        potential = F.call_function("div", scale * F.get(worth, coalition) + sum(smaller), F.bit_count(coalition))
        return F.concat(done, F.array(potential))

    # A coalition's number is larger than those of all coalitions within it.
    return F.aggregate(F.sequence(F.lit(1), F.lit((1 << filters) - 1)), F.array(F.lit(0).cast("long")), add)


def audit_filters(failed: DataFrame, part: Column, filters: str = "ABCDE", losses: Mapping[str, Column] | None = None) -> DataFrame:
    """The work of each filter at each step of every order of ``filters``, for each part of the corpus.

    ``failed`` has one row per document and a boolean column for each letter of
    ``filters``; NULL counts as passed. Returns ``part``, ``filter_order``,
    ``step`` (from 1), and numbers of documents: ``kept`` after the step,
    ``removed`` by it, ``redundant`` (fail its filter but were removed earlier),
    ``unique_fails`` (fail only its filter), for each name in ``losses`` the
    removed ones for which its condition holds, and ``shapley``: what the filter
    removes at whichever step, summed over all orders. Documents whose part is
    NULL belong to ''. An empty table gives an empty one.
    """
    everything, losses = (1 << len(filters)) - 1, losses or {}

    def coalition(letters: Column) -> Column:
        return sum(F.when(letters.contains(F.lit(c)), 1 << i).otherwise(0) for i, c in enumerate(filters))

    fails = sum(F.when(F.col(c), 1 << i).otherwise(0) for i, c in enumerate(filters))
    numbers = [F.count("*").alias("documents"), *(F.count_if(held).alias(name) for name, held in losses.items())]
    cells = failed.groupBy(F.coalesce(part, F.lit("")).alias("part"), fails.alias("fails")).agg(*numbers)
    games = cells.groupBy("part").agg(F.collect_list(F.struct("fails", "documents", *losses)).alias("cells"), F.sum("documents").alias("total"))

    def worth(name: str) -> Column:
        def value(c: Column) -> Column:
            return F.aggregate("cells", F.lit(0).cast("long"), lambda n, cell: n + F.when(cell["fails"].bitwiseAND(c) != 0, cell[name]).otherwise(0))

        return F.transform(F.sequence(F.lit(0), F.lit(everything)), value)

    games = games.select("part", "total", *(worth(name).alias(name) for name in ("documents", *losses)))
    games = games.withColumn("potentials", _potentials(F.col("documents"), len(filters), math.factorial(len(filters))))

    orders = F.explode(F.lit(["".join(order) for order in permutations(filters)])).alias("filter_order")
    steps = games.select("*", orders).select("*", F.explode(F.sequence(F.lit(1), F.lit(len(filters)))).alias("step"))
    before = coalition(F.substr("filter_order", F.lit(1), F.col("step") - 1))
    own = coalition(F.substr("filter_order", F.col("step"), F.lit(1)))
    steps = steps.withColumns({"before": before, "own": own}).withColumn("after", F.col("before") + F.col("own"))

    def at(name: str, coalition: Column | str) -> Column:
        return F.get(name, F.col(coalition) if isinstance(coalition, str) else coalition)

    removed, others = at("documents", "after") - at("documents", "before"), F.lit(everything) - F.col("own")
    return steps.select(
        "part",
        "filter_order",
        "step",
        (F.col("total") - at("documents", "after")).alias("kept"),
        removed.alias("removed"),
        (at("documents", "own") - removed).alias("redundant"),
        (at("documents", F.lit(everything)) - at("documents", others)).alias("unique_fails"),
        *((at(name, "after") - at(name, "before")).alias(name) for name in losses),
        (at("potentials", F.lit(everything)) - at("potentials", others)).alias("shapley"),
    )
