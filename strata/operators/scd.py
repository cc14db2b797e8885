"""Type-2 slowly changing dimension histories.

A run is a maximal sequence of consecutive periods with equal tracked values,
compared NULL-safely, so (a, NULL, a) gives three runs and (NULL, NULL) one.
Both ends of a run are inclusive; the open run ends at the snapshot period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def scd2_streaks(df: DataFrame, keys: list[str], period: str, tracked: list[str],
                 start: str, end: str, carry_last: list[str] | None = None) -> DataFrame:
    """Collapse each entity's periods into runs of equal ``tracked`` values.

    Periods the entity is missing do not break a run.  A change flag from
    ``lag`` and its running sum number the runs; a ``groupBy`` then takes the
    first and last period.  Columns in ``carry_last`` take their value from
    the run's last period.  The window is partitioned by entity, whose rows
    are bounded by the number of periods.
    """
    carry_last = carry_last or []
    order = Window.partitionBy(*keys).orderBy(period)
    values = F.struct(*[F.col(c) for c in tracked])
    changed = (~values.eqNullSafe(F.lag(values).over(order))).cast("int")
    runs = (df.select(*keys, period, *tracked, *carry_last, changed.alias("_chg"))
            .withColumn("_run", F.sum("_chg").over(
                order.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    return (runs.groupBy(*keys, "_run")
            .agg(*[F.first(c, ignorenulls=True).alias(c) for c in tracked],
                 *[F.max_by(c, period).alias(c) for c in carry_last],
                 F.min(period).alias(start), F.max(period).alias(end))
            .drop("_run"))


def scd2_backfill(snapshots: DataFrame, keys: list[str], period: str, tracked: list[str],
                  as_of: int, start: str, end: str, current: str,
                  carry_last: list[str] | None = None) -> DataFrame:
    """Full history from every snapshot up to ``as_of``, stamped ``current = as_of``."""
    runs = scd2_streaks(snapshots.where(F.col(period) <= as_of), keys, period, tracked,
                        start, end, carry_last)
    return runs.withColumn(current, F.lit(as_of).cast("int"))


def scd2_incremental(history: DataFrame, snapshot: DataFrame, keys: list[str],
                     tracked: list[str], period: int, start: str, end: str, current: str,
                     carry_last: list[str] | None = None) -> DataFrame:
    """Advance a history stamped ``period - 1`` by the snapshot of ``period``.

    Closed runs pass through.  Open runs (ending at ``period - 1``) are joined
    to the snapshot once: an equal run extends to ``period``; a changed entity
    yields its old run, closed, and a new one-period run; a new entity opens a
    run; an entity missing from the snapshot keeps its run, closed.  Every row
    is restamped ``current = period``.
    """
    carry_last = carry_last or []
    prev_period = period - 1
    closed = history.where(F.col(end) < prev_period)
    open_runs = history.where(F.col(end) >= prev_period).alias("h")
    snap = snapshot.select(*keys, *tracked, *carry_last, F.lit(True).alias("_present")).alias("s")
    cond = None
    for k in keys:
        c = F.col(f"h.{k}").eqNullSafe(F.col(f"s.{k}"))
        cond = c if cond is None else cond & c
    joined = open_runs.join(snap, cond, "full")
    in_hist = F.col(f"h.{start}").isNotNull()
    in_snap = F.col("s._present").isNotNull()
    same = F.struct(*[F.col(f"h.{c}") for c in tracked]).eqNullSafe(
        F.struct(*[F.col(f"s.{c}") for c in tracked]))

    def run(src: str, first, last, extra_src: str):
        return F.struct(
            *[F.coalesce(F.col(f"h.{k}"), F.col(f"s.{k}")).alias(k) for k in keys],
            *[F.col(f"{src}.{c}").alias(c) for c in tracked],
            *[F.col(f"{extra_src}.{c}").alias(c) for c in carry_last],
            first.cast("int").alias(start), last.cast("int").alias(end))

    kept = run("h", F.col(f"h.{start}"), F.col(f"h.{end}"), "h")
    extended = run("h", F.col(f"h.{start}"), F.lit(period), "s")
    fresh = run("s", F.lit(period), F.lit(period), "s")
    out = (F.when(in_hist & in_snap & same, F.array(extended))
           .when(in_hist & in_snap, F.array(kept, fresh))
           .when(in_snap, F.array(fresh))
           .otherwise(F.array(kept)))
    advanced = joined.select(F.inline(out))
    cols = keys + tracked + carry_last + [start, end]
    return (closed.select(*cols).unionByName(advanced.select(*cols))
            .withColumn(current, F.lit(period).cast("int")))
