"""Growth accounting and retention.

States per user and day, with g the days from the user's latest active day
before today to today:

* first active day: New (daily and weekly);
* active: daily Retained if g = 1 else Resurrected; weekly Retained if g <= 7
  else Resurrected;
* inactive: daily Churned if g = 1 else Stale; weekly Retained if g <= 7,
  Churned if g = 8, else Stale.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ACTIVE_STATES = ["New", "Retained", "Resurrected"]

GROWTH_COLUMNS = ["user_id", "first_active_date", "last_active_date", "daily_active_state",
                  "weekly_active_state", "dates_active", "date"]


def _states(is_first: Column, active: Column, gap: Column) -> tuple[Column, Column]:
    daily = (F.when(is_first, "New")
             .when(active & (gap == 1), "Retained").when(active, "Resurrected")
             .when(gap == 1, "Churned").otherwise("Stale"))
    weekly = (F.when(is_first, "New")
              .when(active & (gap <= 7), "Retained").when(active, "Resurrected")
              .when(gap <= 7, "Retained").when(gap == 8, "Churned").otherwise("Stale"))
    return daily, weekly


def growth_accounting(activity: DataFrame, user: str, end: dt.date,
                      date: str = "date", only_end: bool = False) -> DataFrame:
    """States of every user on every day from first activity to ``end``, in one job.

    ``activity`` holds distinct (user, date).  One ``groupBy`` per user sorts
    its active days; ``explode(sequence(first, end))`` gives the day spine and
    array functions find the latest active day before each day, so there is
    no self-join and no second shuffle.  ``only_end`` builds just the rows of
    ``end``.
    """
    per_user = (activity.where(F.col(date) <= F.lit(end))
                .groupBy(user).agg(F.sort_array(F.collect_list(date)).alias("_days")))
    days = F.array(F.lit(end)) if only_end else F.sequence(F.col("_days")[0], F.lit(end))
    spine = per_user.select(user, "_days", F.explode(days).alias(date))
    upto = F.filter("_days", lambda d: d <= F.col(date))
    spine = spine.withColumn("dates_active", upto)
    active = F.element_at("dates_active", -1) == F.col(date)
    is_first = F.col("_days")[0] == F.col(date)
    previous = F.when(active, F.try_element_at("dates_active", F.lit(-2))) \
        .otherwise(F.element_at("dates_active", -1))
    gap = F.datediff(F.col(date), previous)
    daily, weekly = _states(is_first, active, gap)
    return spine.select(
        user, F.col("_days")[0].alias("first_active_date"),
        F.element_at("dates_active", -1).alias("last_active_date"),
        daily.alias("daily_active_state"), weekly.alias("weekly_active_state"),
        "dates_active", date)


def growth_accounting_step(prev: DataFrame | None, today: DataFrame, user: str,
                           day: dt.date, date: str = "date") -> DataFrame:
    """Advance yesterday's states by today's distinct active users (full join)."""
    cur = today.select(user).distinct().withColumn("_today", F.lit(True)).alias("c")
    if prev is None:
        return cur.select(user, F.lit(day).alias("first_active_date"),
                          F.lit(day).alias("last_active_date"),
                          F.lit("New").alias("daily_active_state"),
                          F.lit("New").alias("weekly_active_state"),
                          F.array(F.lit(day)).alias("dates_active"), F.lit(day).alias(date))
    p = prev.select(user, "first_active_date", "last_active_date", "dates_active").alias("p")
    joined = p.join(cur, F.col(f"p.{user}") == F.col(f"c.{user}"), "full")
    active = F.col("c._today").isNotNull()
    is_first = F.col("p.first_active_date").isNull()
    gap = F.datediff(F.lit(day), F.col("p.last_active_date"))
    daily, weekly = _states(is_first, active, gap)
    return joined.select(
        F.coalesce(F.col(f"c.{user}"), F.col(f"p.{user}")).alias(user),
        F.coalesce(F.col("p.first_active_date"), F.lit(day)).alias("first_active_date"),
        F.when(active, F.lit(day)).otherwise(F.col("p.last_active_date")).alias("last_active_date"),
        daily.alias("daily_active_state"), weekly.alias("weekly_active_state"),
        F.concat(F.coalesce(F.col("p.dates_active"), F.array_repeat(F.lit(day), 0)),
                 F.when(active, F.array(F.lit(day))).otherwise(F.array_repeat(F.lit(day), 0)))
        .alias("dates_active"),
        F.lit(day).alias(date))


def retention_from_states(states: DataFrame, date: str = "date") -> DataFrame:
    """J-curve from a growth-accounting table: users and active share by days since first."""
    since = F.datediff(F.col(date), F.col("first_active_date")).cast("int")
    return (states.groupBy(since.alias("days_since_first_active"))
            .agg(F.count(F.lit(1)).alias("num_users"),
                 (F.count_if(F.col("daily_active_state").isin(ACTIVE_STATES))
                  / F.count(F.lit(1))).alias("pct_active")))


def retention_curve(activity: DataFrame, user: str, end: dt.date,
                    date: str = "date", cohort=None) -> DataFrame:
    """The same J-curve without materialising a row per user and day.

    Users counted at k days since first activity are those whose first day is
    at most ``end - k`` (cohort sizes, one row per first day); active ones are
    the active (user, day) pairs at distance k.  Work is proportional to the
    active pairs, not to users times days.  ``cohort`` (a function of the
    first-activity date column, e.g. its week) splits the curve by cohort,
    returned as ``cohort``.
    """
    acts = activity.where(F.col(date) <= F.lit(end))
    per_user = acts.groupBy(user).agg(F.sort_array(F.collect_list(date)).alias("_days"))
    first = F.col("_days")[0]
    group = [cohort(first).alias("cohort")] if cohort is not None else []
    gcols = ["cohort"] if cohort is not None else []
    active = (per_user.select(*group, F.explode(F.transform(
        "_days", lambda d: F.datediff(d, first))).alias("k"))
        .groupBy(*gcols, "k").agg(F.count(F.lit(1)).alias("active_users")))
    cohorts = per_user.groupBy(first.alias("first")).agg(F.count(F.lit(1)).alias("size"))
    if cohort is not None:
        cohorts = cohorts.withColumn("cohort", cohort(F.col("first")))
    users = (cohorts.select(*gcols, F.explode(F.sequence(F.lit(0),
                                                         F.datediff(F.lit(end), "first")))
                            .alias("k"), "size")
             .groupBy(*gcols, "k").agg(F.sum("size").alias("num_users")))
    joined = users.join(active, gcols + ["k"], "left")
    return joined.select(
        *gcols,
        F.col("k").cast("int").alias("days_since_first_active"),
        F.col("num_users").cast("bigint").alias("num_users"),
        (F.coalesce(F.col("active_users"), F.lit(0)) / F.col("num_users")).alias("pct_active"))
