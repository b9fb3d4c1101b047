"""Training-log curves: rolling statistics and smoothed loss curves per run.

Every epoch of a training run logs one JSON line.  A resumed run logs
earlier epochs again, and the later line (larger ``line_no``) replaces the
earlier one.  All statistics are window functions partitioned by run, so a
run's epochs are sorted once within one task; runs are spread over tasks by
the shuffle on ``run_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Fields read from each log line; other keys are ignored.
PAYLOAD_SCHEMA = "epoch int, train_loss double, test_loss double, _corrupt string"
WINDOW_SIZE = 20


def parse_log(train_log: DataFrame) -> DataFrame:
    """(run_id, epoch, train_loss, test_loss, line_no) of well-formed lines.

    Lines that are not a JSON object are dropped; ``NaN`` numbers parse.
    Per (run_id, epoch) the line with the largest ``line_no`` wins.
    """
    parsed = train_log.select(
        "run_id", "line_no",
        F.from_json("payload", PAYLOAD_SCHEMA,
                    {"columnNameOfCorruptRecord": "_corrupt", "allowNonNumericNumbers": "true"}).alias("p"))
    ok = parsed.where(F.col("p").isNotNull() & F.col("p._corrupt").isNull() & F.col("p.epoch").isNotNull())
    best = F.max_by(F.struct("p.train_loss", "p.test_loss"), F.col("line_no"))
    return (ok.groupBy("run_id", F.col("p.epoch").alias("epoch"))
            .agg(best.alias("b"), F.max("line_no").alias("line_no"))
            .select("run_id", "epoch", "b.train_loss", "b.test_loss", "line_no"))


def _finite(c):
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf"))


def rolling_metrics(epochs: DataFrame, value: str = "train_loss", size: int = WINDOW_SIZE) -> DataFrame:
    """Rolling median (lower middle), mean and max over the last ``size`` values, plus the running mean."""
    v = epochs.where(_finite(F.col(value))).select("run_id", "epoch", F.col(value).alias("v"))
    by_epoch = Window.partitionBy("run_id").orderBy("epoch")
    frame = by_epoch.rowsBetween(-(size - 1), 0)
    so_far = by_epoch.rowsBetween(Window.unboundedPreceding, 0)
    window = F.array_sort(F.collect_list("v").over(frame))
    return v.select(
        "run_id", "epoch", F.col("v").alias("last"),
        F.element_at(window, F.floor((F.size(window) - 1) / 2).cast("int") + 1).alias("median"),
        F.avg("v").over(frame).alias("mean"), F.max("v").over(frame).alias("max"),
        F.avg("v").over(so_far).alias("global_avg"))


def _filled(col: str) -> list:
    """Linear interpolation on position between present values; forward fill after the last."""
    present = F.when(_finite(F.col(col)), F.col(col))
    pos = F.when(_finite(F.col(col)), F.col("_pos"))
    w = Window.partitionBy("run_id").orderBy("_pos")
    before = w.rowsBetween(Window.unboundedPreceding, 0)
    after = w.rowsBetween(0, Window.unboundedFollowing)
    pv, pp = F.last(present, True).over(before), F.last(pos, True).over(before)
    nv, np_ = F.first(present, True).over(after), F.first(pos, True).over(after)
    interp = pv + (nv - pv) * (F.col("_pos") - pp) / (np_ - pp)
    return [F.when(present.isNotNull(), present)
            .when(pv.isNotNull() & nv.isNotNull(), interp)
            .when(pv.isNotNull(), pv).alias(col)]


def _ewm_step(col: str, q: float):
    def step(acc, x):
        present = x[col].isNotNull()
        num = F.when(present, acc["num"] * q + x[col]).otherwise(acc["num"] * q)
        den = F.when(present, acc["den"] * q + 1.0).otherwise(acc["den"] * q)
        val = F.when(den > 0, num / den)
        return F.struct(num.alias("num"), den.alias("den"), F.array_append(acc["out"], val).alias("out"))
    return step


def smoothed_curves(epochs: DataFrame, com: float = 0.0,
                    columns: tuple[str, ...] = ("train_loss", "test_loss")) -> DataFrame:
    """Per run: gaps filled linearly, then an exponentially weighted mean (weights ``(1-alpha)^k``).

    The weighted mean is carried as ``num = q*num + x`` and ``den = q*den + 1``
    (present values only), an order-dependent fold over each run's epochs
    sorted by position; a run's epoch list is bounded by its training length.
    For ``com = 0`` (``q = 0``) the mean is the filled value itself.
    """
    alpha = 1.0 / (1.0 + com)
    q = 1.0 - alpha
    w = Window.partitionBy("run_id").orderBy("epoch")
    base = epochs.withColumn("_pos", F.row_number().over(w) - 1)
    filled = base.select("run_id", "epoch", "_pos", *[c for col in columns for c in _filled(col)])
    if q == 0.0:
        return filled.select("run_id", "epoch", *columns)
    per_run = filled.groupBy("run_id").agg(
        F.array_sort(F.collect_list(F.struct("_pos", "epoch", *columns))).alias("e"))
    out_cols = [F.col("run_id"), F.col("t.epoch")]
    for col in columns:
        init = F.struct(F.lit(0.0).alias("num"), F.lit(0.0).alias("den"),
                        F.array().cast("array<double>").alias("out"))

        per_run = per_run.withColumn(f"_s_{col}", F.aggregate("e", init, _ewm_step(col, q))["out"])
    exploded = per_run.select("run_id", F.posexplode("e").alias("i", "t"),
                              *[f"_s_{c}" for c in columns])
    return exploded.select(*out_cols, *[F.element_at(f"_s_{c}", F.col("i") + 1).alias(c) for c in columns])


#: Reference SQL (DuckDB) for the rolling training metrics.
ROLLING_TRAIN_METRICS_SQL = r"""
WITH parsed AS (
  SELECT run_id, line_no, CAST(regexp_replace(payload, '\bNaN\b', '"NaN"', 'g') AS JSON) AS p
  FROM train_log WHERE json_valid(regexp_replace(payload, '\bNaN\b', '"NaN"', 'g'))),
lines AS (
  SELECT run_id, line_no, CAST(p->>'epoch' AS INTEGER) AS epoch, TRY_CAST(p->>'train_loss' AS DOUBLE) AS v
  FROM parsed WHERE p->>'epoch' IS NOT NULL),
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, epoch ORDER BY line_no DESC) AS rn FROM lines)
  WHERE rn = 1),
vals AS (SELECT run_id, epoch, v FROM latest WHERE v IS NOT NULL AND isfinite(v)),
win AS (
  SELECT run_id, epoch, v AS last,
         list_sort(list(v) OVER w) AS sorted_window,
         avg(v) OVER w AS mean, max(v) OVER w AS max,
         avg(v) OVER (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS global_avg
  FROM vals
  WINDOW w AS (PARTITION BY run_id ORDER BY epoch ROWS BETWEEN 19 PRECEDING AND CURRENT ROW))
SELECT run_id, epoch, last, sorted_window[(len(sorted_window) - 1) // 2 + 1] AS median, mean, max, global_avg
FROM win
"""
