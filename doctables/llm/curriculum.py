"""Mixing sources to target weights with a curriculum that changes over training.

Each source has a weight that moves linearly from the start of training to
its end; the integral of that schedule is the source's share.  A source's
cumulative demand, inverted, says at which point of training (0 to 1) each of
its documents is due, and a range sort by that position gives the training
order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doctables.llm.frames import numbered, restored

WORD = r"[^\x20\x09-\x0D]+"

#: Weights at the start and at the end of training, dealt to the sources in turn; their means are 3, 1 and 2.
SCHEDULES = ((4.0, 2.0), (1.0, 1.0), (1.0, 3.0))

#: Parts into which each source's documents are dealt for running totals.
PARTS = 1024


def _targets(sources: DataFrame, schedules: Sequence[tuple[float, float]], budget: float, repeats: int) -> DataFrame:
    """Words to take from each source: one row per source goes in and out.

    Shares follow the integrated weights.  A source gives at most ``repeats``
    times its size; what it can't give goes to the others by weight.  With
    sources in order of size / weight, the level at which the budget is met
    is the largest of the levels that do not exceed their own source's limit.
    """
    everything = Window.partitionBy()
    turn = F.pmod(F.row_number().over(Window.orderBy("source_key")) - 1, F.lit(len(schedules)))
    start, end = (F.element_at(F.array(*[F.lit(float(s[i])) for s in schedules]), turn.cast("int") + 1) for i in (0, 1))
    rows = sources.withColumns({"start_weight": start, "end_weight": end}).withColumns({
        "weight": (F.col("start_weight") + F.col("end_weight")) / 2, "most": F.col("source_size") * F.lit(float(repeats))})
    rows = rows.withColumn("ratio", F.col("most") / F.col("weight"))
    below = Window.orderBy("ratio", "source_key").rowsBetween(Window.unboundedPreceding, -1)
    onward = Window.orderBy("ratio", "source_key").rowsBetween(0, Window.unboundedFollowing)
    rows = rows.withColumn("level", (budget * F.sum("source_size").over(everything)
                                     - F.coalesce(F.sum("most").over(below), F.lit(0.0))) / F.sum("weight").over(onward))
    level = F.max(F.when(F.col("level") <= F.col("ratio"), F.col("level"))).over(everything)
    return rows.withColumn("target", F.least("most", F.coalesce(level, F.col("ratio")) * F.col("weight"))).select(
        "source_key", "source_size", "target", "start_weight", "end_weight")


def _due(share: Column) -> Column:
    """The time t at which a source has met ``share`` of its demand.

    The integral of its weight up to t is a t + (b - a) t^2 / 2, of (a + b) / 2 in all.
    """
    a, b = F.col("start_weight"), F.col("end_weight")
    root = F.sqrt(F.greatest(F.lit(0.0), a * a + (b - a) * (a + b) * share))
    return F.least(F.lit(1.0), (a + b) * share / (a + root))


def _placed(docs: DataFrame, text: str, source: str, identifier: str, schedules: Sequence[tuple[float, float]],
            budget: float, repeats: int) -> tuple[DataFrame, dict[str, str]]:
    if repeats < budget:
        raise ValueError("the budget needs more repeats than are allowed")
    if any(a < 0 or b < 0 or a + b <= 0 for a, b in schedules):
        raise ValueError("weights are not negative, and not 0 throughout")
    frame, at = numbered(docs)
    key = F.col(at[identifier])
    # "t" sorts behind every "s...": sources by code point, null last.
    rows = frame.withColumns({
        "source_key": F.coalesce(F.concat(F.lit("s"), F.col(at[source]).cast("string")), F.lit("t")),
        "size": F.coalesce(F.regexp_count(F.col(at[text]), F.lit(WORD)), F.lit(0)).cast("long"),
        "draw": F.xxhash64(key, F.lit("curriculum"))})
    rows = rows.withColumn("part", F.pmod("draw", F.lit(PARTS)))

    parts = rows.groupBy("source_key", "part").agg(F.sum("size").alias("part_size"))
    before = Window.partitionBy("source_key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("part_start", F.coalesce(F.sum("part_size").over(before), F.lit(0)))
    sources = parts.groupBy("source_key").agg(F.sum("part_size").alias("source_size"))
    parts = parts.join(_targets(sources, schedules, budget, repeats), "source_key").drop("part_size")

    rows = rows.join(parts, ["source_key", "part"])
    so_far = Window.partitionBy("source_key", "part").orderBy("draw", at[identifier], "size").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("start", F.col("part_start") + F.sum("size").over(so_far) - F.col("size"))
    # A copy is taken if more than half of it lies within the target.
    middle = lambda turn: F.col("start") + turn * F.col("source_size") + F.col("size") / 2
    turns = F.filter(F.array(*[F.lit(i) for i in range(repeats)]),
                     lambda turn: (F.col("size") > 0) & (middle(turn) < F.col("target")))
    return rows.withColumn("positions", F.transform(turns, lambda turn: _due(middle(turn) / F.col("target")))), at


def place_documents(docs: DataFrame, *, text: str = "text", source: str = "source", identifier: str = "doc_id",
                    schedules: Sequence[tuple[float, float]] = SCHEDULES, budget: float = 1.5,
                    repeats: int = 2) -> DataFrame:
    """One row per row of ``docs``: how often the mix takes it and when, in order of first use.

    Columns: the identifier, ``size`` (words), ``source_size``, ``target``
    (words wanted from its source), ``taken`` (words taken, repeats counted)
    and ``positions`` (0 to 1, one per copy taken).  ``budget`` is the size
    of the mix as a multiple of all words.  Documents come whole, so a
    source misses its target by half a document at most.  The choice hangs
    on identifiers alone, so reruns agree.

    A null source is a source of its own, after the others.  Null and empty
    texts have size 0 and are never taken.  Rows that repeat an identifier
    are drawn one after the other.  An empty table gives an empty result.
    """
    rows, at = _placed(docs, text, source, identifier, schedules, budget, repeats)
    return rows.select(F.col(at[identifier]).alias(identifier), "size", "source_size", "target",
                       (F.col("size") * F.size("positions")).alias("taken"), "positions").orderBy(
        F.element_at(F.concat("positions", F.array(F.lit(2.0))), 1), identifier)


def curriculum(docs: DataFrame, *, text: str = "text", source: str = "source", identifier: str = "doc_id",
               schedules: Sequence[tuple[float, float]] = SCHEDULES, budget: float = 1.5,
               repeats: int = 2) -> DataFrame:
    """The mix itself: the rows of ``docs``, once per copy taken, in training order."""
    rows, at = _placed(docs, text, source, identifier, schedules, budget, repeats)
    rows = rows.withColumn("position", F.explode("positions"))
    return restored(rows.orderBy("position", at[identifier]), docs)
