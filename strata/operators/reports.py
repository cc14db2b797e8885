"""Dashboard tables: grouping sets, rolling windows, channel rules, streaks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROLLED_UP = "(overall)"
UNKNOWN = "unknown"


def grouping_sets_report(df: DataFrame, sets: list[list[str]], labels: dict[tuple, str],
                         measures: list[Column], null_label: str = UNKNOWN,
                         rolled_label: str = ROLLED_UP) -> DataFrame:
    """Several groupings in one scan (``Expand``), each labelled by its set.

    Source NULLs read ``null_label`` before grouping, so they cannot be
    confused with the ``rolled_label`` that marks a column outside the set.
    """
    cols = list(dict.fromkeys(c for s in sets for c in s))
    base = df.select(*[F.coalesce(F.col(c), F.lit(null_label)).alias(c) for c in cols],
                     *[c for c in df.columns if c not in cols])
    grouped = base.groupingSets([[F.col(c) for c in s] for s in sets], *cols)
    out = grouped.agg(*measures, F.grouping_id(*cols).alias("_gid"))
    level = None
    for s in sets:
        gid = sum(1 << (len(cols) - 1 - i) for i, c in enumerate(cols) if c not in s)
        cond = F.col("_gid") == gid
        label = labels[tuple(s)]
        level = F.when(cond, label) if level is None else level.when(cond, label)
    return out.select(level.alias("aggregation_level"),
                      *[F.coalesce(F.col(c), F.lit(rolled_label)).alias(c) for c in cols],
                      *[m for m in out.columns if m not in cols and m != "_gid"])


def classify_by_rules(col: str, rules: list[tuple[str, str]]) -> Column:
    """First rule whose substring occurs in ``col`` (case-sensitive) names it;
    otherwise the value passes through unchanged (NULL stays NULL)."""
    c = F.col(col)
    expr = None
    for needle, label in rules:
        cond = c.contains(needle)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(c) if expr is not None else c


def rolling_metrics(daily: DataFrame, keys: list[str], date: str, count: str,
                    min_total: int, frame: str = "rows") -> DataFrame:
    """Rolling sums and shares over each series of daily counts.

    Frames count rows, not days: this week is the current and 6 previous
    rows, the previous week rows 13 to 6 before (NULL when empty).  Shares
    are of the series' calendar month and of its whole total; the running
    total is the sum so far.  Series with total above ``min_total`` are kept.
    A series has one row per active day, so each window partition is small.
    With ``frame="days"`` the weeks are calendar days instead: this week the
    day and the 6 before it, the previous week the 7 days before that.
    """
    ordered = Window.partitionBy(*keys).orderBy(date)
    if frame == "days":
        by_day = Window.partitionBy(*keys).orderBy(F.unix_date(F.col(date)))
        this_week, last_week = by_day.rangeBetween(-6, 0), by_day.rangeBetween(-13, -7)
    else:
        this_week, last_week = ordered.rowsBetween(-6, 0), ordered.rowsBetween(-13, -6)
    whole = Window.partitionBy(*keys)
    month = Window.partitionBy(*keys, F.trunc(date, "month"))
    c = F.col(count)
    out = daily.select(
        *keys, date, c,
        F.sum(c).over(this_week).alias("weekly_rolling_count"),
        F.sum(c).over(last_week).alias("previous_weekly_rolling_count"),
        F.sum(c).over(ordered.rowsBetween(Window.unboundedPreceding, 0)).alias("rolling_total"),
        (c / F.sum(c).over(month)).alias("pct_of_month"),
        (c / F.sum(c).over(whole)).alias("pct_of_total"),
        F.sum(c).over(whole).alias("_total"))
    return out.where(F.col("_total") > min_total).drop("_total")


def best_rolling_stretch(df: DataFrame, keys: list[str], order: list, measure: str,
                         n: int) -> DataFrame:
    """Largest sum of ``measure`` over any ``n`` consecutive rows per key, and row count."""
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(-(n - 1), 0)
    return (df.select(*keys, F.sum(measure).over(w).alias("_s"))
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("num_rows"),
                                F.max("_s").alias("best")))


def longest_streak(df: DataFrame, keys: list[str], order: list, condition: Column,
                   carry_max: list[str] | None = None) -> DataFrame:
    """Longest run of consecutive rows meeting ``condition`` per key (0 if none).

    The running count of failing rows numbers the runs; counting passing rows
    per run and taking the maximum gives the streak.  Columns in
    ``carry_max`` come out as their greatest value per key, in the same
    aggregates.
    """
    carry_max = carry_max or []
    w = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    ok = F.coalesce(condition, F.lit(False))
    runs = df.select(*keys, *carry_max, ok.alias("_ok"),
                     F.sum((~ok).cast("int")).over(w).alias("_run"))
    per_run = runs.groupBy(*keys, "_run").agg(F.count_if("_ok").alias("_len"),
                                              *[F.max(c).alias(c) for c in carry_max])
    return per_run.groupBy(*keys).agg(F.max("_len").cast("bigint").alias("longest_streak"),
                                      *[F.max(c).alias(c) for c in carry_max])


def leaders(report: DataFrame, level: str, measures: list[str], tie_break: list[str]) -> DataFrame:
    """The top row of each aggregation level for each measure (ties by ``tie_break``).

    One row per (level, measure) that has a value; the window runs per level
    over the already aggregated report, which is small.
    """
    out = None
    for m in measures:
        w = Window.partitionBy(level).orderBy(F.col(m).desc_nulls_last(),
                                              *[F.col(c).asc_nulls_last() for c in tie_break])
        top = (report.where(F.col(m).isNotNull())
               .withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
               .drop("_rank").withColumn("measure", F.lit(m)))
        out = top if out is None else out.unionByName(top)
    return out
