"""One training dialogue for each participant's point of view."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from marketlens.llm.storage import stored


def _rendered(piece: Column, header: str, footer: str) -> Column:
    name = F.when(piece["name"].isNotNull(), F.concat(F.lit(" name="), piece["name"])).otherwise("")
    return F.concat(F.format_string(header, piece["role"], name), piece["text"], F.lit(footer))


def _cut_long(turns: DataFrame, size: int) -> DataFrame:
    """``conv_id``, ``part``, ``turn``, ``name``, ``text`` and ``copies``: turns in order, cut after every ``size`` of them.

    Equal turns are counted, and the rest is sorted by many tasks and numbered
    range by range, so a conversation of any length is spread out.
    """
    equal = turns.groupBy("conv_id", "turn", "name", "text").agg(F.count("*").alias("copies"))
    # The upper bits of the increasing id are the sorted range that a row is in.
    placed = stored(equal.orderBy("conv_id", "turn", "name", "text").withColumn("place", F.monotonically_increasing_id()), "long-conversations")
    placed = placed.withColumn("range", F.shiftright("place", 33))
    ranges = placed.groupBy(F.col("conv_id").alias("_conv"), F.col("range").alias("_range")).agg(F.sum("copies").alias("count"))
    before = F.sum("count").over(Window.partitionBy("_conv").orderBy("_range")) - F.col("count")
    ranges = ranges.select("_conv", "_range", before.alias("before"))
    upto = F.sum("copies").over(Window.partitionBy("conv_id", "range").orderBy("place").rowsBetween(Window.unboundedPreceding, 0))
    numbered = placed.withColumn("upto", upto).join(ranges, F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("range") == F.col("_range")))
    numbered = numbered.withColumn("end", F.col("before") + F.col("upto")).withColumn("start", F.col("end") - F.col("copies"))
    parts = numbered.withColumn("part", F.explode(F.expr(f"sequence(start div {size}, (end - 1) div {size})")))
    copies = F.least("end", (F.col("part") + 1) * size) - F.greatest("start", F.col("part") * size)
    return parts.select("conv_id", "part", "turn", "name", "text", copies.alias("copies"))


def rotate_perspectives(
    turns: DataFrame,
    speaker: str = "role",
    narrators: tuple[str, ...] = ("system",),
    turns_per_part: int = 1024,
    header: str = "<|%s%s|>\n",
    footer: str = "\n",
) -> DataFrame:
    """Render every conversation once for each participant, who then speaks as the assistant.

    Takes ``conv_id``, ``turn``, ``text`` and the ``speaker`` column. In a
    rendering, the chosen participant's turns have the role ``assistant``, the
    other participants' turns the role ``user`` and their names, and the turns
    of ``narrators``, who never take the assistant's place, the role ``system``.

    Returns ``conv_id``, ``perspective`` (the participant), ``part``,
    ``messages`` (role, name, text and whether to ``train`` on it), ``rendered``
    text and ``loss_mask``: for each character of ``rendered`` a 1 if it belongs
    to the text of the participant's own turns or the footer that ends them,
    else a 0. Conversations come whole as part 0; ones with more than
    ``turns_per_part`` turns continue in further parts, so no row grows without bound.

    Turns are ordered by number, then speaker, then text. Every row is a turn,
    also if it equals another. A NULL text is empty, a NULL speaker is a user without
    a name, a NULL turn comes first, and turns with a NULL conv_id belong
    together. A conversation without participants has no rendering. Other
    columns are ignored.
    """
    who = F.col(speaker).cast("string")
    rows = turns.select("conv_id", "turn", who.alias("name"), F.coalesce("text", F.lit("")).alias("text"))
    long = stored(rows.groupBy("conv_id").count().where(F.col("count") > turns_per_part).select(F.col("conv_id").alias("_long")), "long-conversation-ids")
    pieces = rows.select("conv_id", F.lit(0).cast("long").alias("part"), "turn", "name", "text", F.lit(1).cast("long").alias("copies"))
    if not long.isEmpty():
        is_long = F.col("conv_id").eqNullSafe(F.col("_long"))
        pieces = pieces.join(long, is_long, "left_anti").union(_cut_long(rows.join(long, is_long, "left_semi"), turns_per_part))
    parts = pieces.groupBy("conv_id", "part").agg(F.array_sort(F.collect_list(F.struct("turn", "name", "text", "copies"))).alias("pieces"))
    parts = parts.withColumn("pieces", F.flatten(F.transform("pieces", lambda p: F.array_repeat(p, p["copies"].cast("int")))))
    people = turns.select("conv_id", who.alias("perspective")).where(F.col("perspective").isNotNull() & ~F.col("perspective").isin(*narrators)).distinct()
    people = people.select(F.col("conv_id").alias("_conv"), "perspective")

    def seen(p: Column) -> Column:
        own, narrator = p["name"].eqNullSafe(F.col("perspective")), F.coalesce(p["name"].isin(*narrators), F.lit(False))
        return F.struct(
            F.when(own, "assistant").when(narrator, "system").otherwise("user").alias("role"),
            F.when(~own & ~narrator, p["name"]).alias("name"),
            p["text"].alias("text"),
            own.alias("train"),
        )

    def mask(m: Column) -> Column:
        whole, own = F.length(_rendered(m, header, footer)), F.length(m["text"]) + len(footer)
        return F.concat(F.repeat(F.lit("0"), whole - own), F.repeat(F.when(m["train"], "1").otherwise("0"), own))

    views = parts.join(people, F.col("conv_id").eqNullSafe(F.col("_conv"))).withColumn("messages", F.transform("pieces", seen))
    return views.select(
        "conv_id",
        "perspective",
        "part",
        "messages",
        F.array_join(F.transform("messages", lambda m: _rendered(m, header, footer)), "").alias("rendered"),
        F.array_join(F.transform("messages", mask), "").alias("loss_mask"),
    )
