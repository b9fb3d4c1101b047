"""Removal of passages that repeat across documents, by windows of lines.

Every three consecutive lines of a document form a window, and so do one or
two lines that have many words, as passages can fill a single long line.
Windows found again anywhere in the corpus are repeats of their first
occurrence, and the lines that they cover, merged over overlapping windows,
are removed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doctables.llm.frames import numbered
from doctables.session import materialize


def remove_repeated_lines(docs: DataFrame, *, text: str = "text", identifier: str = "doc_id", lines: int = 3,
                          words: int = 50) -> DataFrame:
    """One row per row of ``docs``: its identifier, ``n_lines``, ``removed`` (0-based numbers of lines) and ``text`` without them.

    A passage stays where it comes first, by identifier and then by line,
    and keeps all its lines there.  It has ``lines`` lines or more, or fewer
    with over ``words`` words.  Blank lines belong to no window and are never
    removed.  All other lines of a document with fewer than ``lines`` of them
    are one window, however few words they have, so its copies are repeats.
    A null text has no lines and stays null.  Rows that share identifier and
    text are one document and get the same result.
    """
    frame, at = numbered(docs)
    rows = frame.select(F.col(at[identifier]).alias("id"), F.col(at[text]).alias("text")).withColumn("same", F.xxhash64("text"))
    numbers = F.transform(F.split("text", "\n"), lambda line, i: F.struct(
        i.alias("i"), line.alias("line"), F.regexp_count(line, F.lit(r"[^\x20\x09-\x0D]+")).alias("words")))
    full = rows.select("id", "same", F.filter(numbers, lambda x: x.words > 0).alias("full")).where(F.size("full") > 0)

    def runs(n: int) -> Column:
        run = lambda k: F.slice("full", k, n)
        many = lambda k: F.aggregate(run(k), F.lit(0), lambda total, x: total + x.words) > words
        starts = F.filter(F.sequence(F.lit(1), F.size("full")), lambda k: (k <= F.size("full") - (n - 1)) & (
            F.lit(True) if n == lines else (F.size("full") == n) | many(k)))
        return F.transform(starts, lambda k: F.struct(
            k.alias("at"), F.transform(run(k), lambda x: x.i).alias("covers"), F.xxhash64(F.transform(run(k), lambda x: x.line)).alias("code"),
            F.xxhash64(F.lit(n), F.transform(run(k), lambda x: x.line)).alias("code2")))

    windows = full.select("id", "same", F.explode(F.concat(*[runs(n) for n in range(1, lines + 1)])).alias("w")).select("id", "same", "w.*")

    # Stored, so that Spark can split the join at passages that are very common.
    first = materialize(windows.groupBy("code", "code2").agg(F.min(F.struct("id", "same", "at")).alias("first"), F.count("*").alias("n")).where("n > 1"))
    later = windows.join(first, ["code", "code2"]).where(~F.struct("id", "same", "at").eqNullSafe(F.col("first")))
    # Where a passage repeats at once, as in equal lines, the lines of its first occurrence stay.
    own = F.col("id").eqNullSafe(F.col("first.id")) & (F.col("same") == F.col("first.same"))
    kept = F.when(own, F.greatest(F.lit(0), F.col("first.at") + F.size("covers") - F.col("at"))).otherwise(F.lit(0))
    later = later.withColumn("line", F.explode(F.slice("covers", kept.cast("int") + 1, F.lit(lines))))
    removed = later.groupBy("id", "same").agg(F.sort_array(F.collect_set("line")).alias("removed"))

    out = rows.alias("d").join(removed.alias("r"), F.col("d.id").eqNullSafe(F.col("r.id")) & (F.col("d.same") == F.col("r.same")), "left")
    gone = F.coalesce("r.removed", F.array().cast("array<int>"))
    out = out.select("d.id", "d.text", gone.alias("removed"), F.split("d.text", "\n").alias("lines"))
    numbers = F.when(F.size("removed") > 0, F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "removed"))
    left = F.array_join(F.transform(numbers, lambda i: F.get("lines", i)), "\n")
    return out.select(F.col("id").alias(identifier), F.coalesce(F.size("lines"), F.lit(0)).alias("n_lines"), "removed", F.coalesce(left, "text").alias(text))
