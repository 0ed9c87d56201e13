"""Mixing sources to target weights with a proportionately fair schedule, earliest deadline first.

Each source's documents form a stream of blocks of equal volume. With the share w, its j-th block is
released at (j - 1) / w and due by j / w, in slots of one block each. A slot goes to the released block that is due first.
Runs of ``RUN`` slots are scheduled side by side: what each source has given where a run ends is its exact share, rounded
down or up, and those whose next block is due first are rounded up. So errors don't add up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from facturalake.session import write_and_read

BLOCK_CHARS = 100_000
# A source without a usable weight has one block in so many, or in ten for each source if that is more.
LEAST_SHARE_BLOCKS = 1000
# Slots that are scheduled together, one after another.
RUN = 256
# Parts into which a source's documents are spread before their volumes are added up.
PARTS = 1024


def tempered_weights(sizes: DataFrame, exponent: float = 0.5) -> DataFrame:
    """(source, weight) from (source, n_chars): each source's volume raised to ``exponent``, so that small sources gain."""
    return sizes.groupBy("source").agg(F.pow(F.sum(F.col("n_chars") + 1).cast("double"), F.lit(exponent)).alias("weight"))


def shares(weights: DataFrame) -> DataFrame:
    """(source, share) from (source, weight), one row for each source; the shares add up to 1.

    A weight that is null, infinite or not above 0 gives the least share; the others divide the rest exactly by weight.
    """
    usable = F.when((F.col("weight") > 0) & (F.col("weight") < float("inf")), F.col("weight").cast("double"))
    weights = weights.select("source", usable.alias("weight"))
    totals = weights.agg(F.count("*").alias("n"), F.count("weight").alias("n_given"), F.sum("weight").alias("total"))
    least = 1 / F.greatest(F.lit(LEAST_SHARE_BLOCKS), 10 * F.col("n"))
    given = (1 - (F.col("n") - F.col("n_given")) * least) * F.col("weight") / F.col("total")
    return weights.crossJoin(totals).select("source", F.when(F.col("n_given") == 0, 1 / F.col("n")).otherwise(F.coalesce(given, least)).alias("share"))


def deal_to_runs(blocks: DataFrame) -> DataFrame:
    """(source, block, release, due, run) from (source, block, share), for ``earliest_deadline_first``.

    A block belongs to the run that its deadline lies in, or to an earlier one at whose end it is among the blocks under way
    that are due first, as many as there are slots left over. A source has one block under way at a time.
    """
    # Rounded first, so that a time that is a whole number stays one.
    release, due = F.floor(F.round(F.col("block") / F.col("share"), 6)), F.ceil(F.round((F.col("block") + 1) / F.col("share"), 6))
    timed = blocks.select("source", "block", "share", release.alias("release"), due.alias("due")).withColumn("run", F.ceil(F.col("due") / RUN) - 1)
    total = blocks.agg(F.ceil(F.count("*") / RUN).alias("runs"))
    first_end, last_end = F.floor(F.col("release") / RUN) + 1, F.least("run", "runs")  # after all slots the order is by deadline alone
    ends = timed.crossJoin(total).where(first_end <= last_end).withColumn("end", F.explode(F.sequence(first_end, last_end)))
    at_end = Window.partitionBy("end")
    given = F.greatest(F.lit(0), F.col("share") * F.col("end") * RUN - F.col("block"))
    early = (ends.withColumn("left_over", F.round(F.sum(given).over(at_end))).withColumn("n", F.row_number().over(at_end.orderBy("due", "source")))
             .where("n <= left_over").withColumn("run", F.col("end") - 1))
    columns = ["source", "block", "release", "due"]
    return timed.select(*columns, "run").unionByName(early.select(*columns, "run")).groupBy(*columns).agg(F.min("run").alias("run"))


def earliest_deadline_first(blocks: DataFrame) -> DataFrame:
    """(source, block, slot, width) from (source, block, share): where each block begins in the schedule, and its room there.

    Blocks count from 0. In each slot of a run the released block with the earliest deadline goes first, equal ones by source. With nothing
    released, the clock moves on to the next release, as happens once some sources have no blocks left.
    The width is 1, or less in a run that has more blocks than slots.
    """
    runs = deal_to_runs(blocks).groupBy("run").agg(F.collect_list(F.struct("release", "due", "source", "block")).alias("jobs"))

    # The clock, what is left to do, and the blocks done so far in their order.
    def next_slot(state: Column, _: Column) -> Column:
        ready = F.array_min(F.transform(state["left"], lambda j: F.struct(
            F.greatest(j["release"], state["clock"]).alias("at"), j["due"].alias("due"), j["source"].alias("source"), j["block"].alias("block"))))
        return F.get(F.transform(F.array(ready), lambda b: F.struct(
            (b["at"] + 1).alias("clock"),
            F.filter(state["left"], lambda j: ~(j["source"].eqNullSafe(b["source"]) & (j["block"] == b["block"]))).alias("left"),
            F.concat(state["done"], F.array(F.struct(b["source"].alias("source"), b["block"].alias("block")))).alias("done"))), 0)

    done = F.transform(F.slice("jobs", 1, 0), lambda j: F.struct(j["source"].alias("source"), j["block"].alias("block")))
    begin = F.struct((F.col("run") * RUN).alias("clock"), F.col("jobs").alias("left"), done.alias("done"))
    order = F.aggregate("jobs", begin, next_slot, lambda state: state["done"])
    width = F.lit(RUN) / F.greatest(F.lit(RUN), F.size("jobs"))
    placed = runs.select("run", width.alias("width"), F.posexplode(order).alias("at", "b"))
    return placed.select("b.source", "b.block", (F.col("run") * RUN + F.col("at") * F.col("width")).alias("slot"), "width")


def schedule(docs: DataFrame, weights: DataFrame | None = None, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """(doc_id, source, n_chars, block, slot) of every document of ``docs`` (doc_id, text, source).

    Documents in the order of ``slot`` are the mixture; its whole part stands for the block that a document begins in,
    the rest for its place there. Every row is placed once, also those that repeat. When a source has
    no documents left, the others go on in their proportions. A null source is a source
    of its own, and so are sources that ``weights`` doesn't name, at the least share. A null text has no characters.
    """
    size = F.length(F.coalesce("text", F.lit(""))).cast("long")
    rows = docs.select("doc_id", "source", size.alias("n_chars"), F.pmod(F.xxhash64("doc_id", size), F.lit(PARTS)).alias("part"))
    rows = write_and_read(rows, "mix-sizes")
    weights = tempered_weights(rows) if weights is None else weights
    weights = rows.select("source").distinct().alias("n").join(weights.alias("w"), F.expr("n.source <=> w.source"), "left")
    share = shares(weights.groupBy("n.source").agg(F.max("w.weight").alias("weight")))

    # Where each document begins in its source's stream: the parts before its own, then its place within the part.
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("source", "part").agg(F.sum(F.col("n_chars") + 1).alias("chars"))
    parts = parts.withColumn("part_start", F.coalesce(F.sum("chars").over(earlier), F.lit(0)))
    parts = parts.alias("p").join(share.alias("s"), F.expr("p.source <=> s.source")).select("p.*", "share")
    within = Window.partitionBy("source", "part").orderBy("doc_id", "n_chars").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("own_start", F.coalesce(F.sum(F.col("n_chars") + 1).over(within), F.lit(0))).alias("d")
    placed = placed.join(parts, F.expr("d.source <=> p.source and d.part = p.part"))
    start = F.col("part_start") + F.col("own_start")
    placed = write_and_read(placed.select("doc_id", "d.source", "n_chars", "share", start.alias("start"), F.floor(start / block_chars).alias("block")), "mix-blocks")

    slots = earliest_deadline_first(placed.select("source", "block", "share").distinct())
    place = F.col("slot") + F.col("width") * (F.col("start") % block_chars) / block_chars
    return placed.alias("d").join(slots.alias("s"), F.expr("d.source <=> s.source and d.block = s.block")).select(
        "doc_id", "d.source", "n_chars", "d.block", place.alias("slot"))
