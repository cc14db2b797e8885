"""Activity facts: cumulative date lists, 32-day bitmaps and reduced monthly arrays.

Raw events are first reduced to one row per (key, day) - a ``distinct`` or a
count that Spark combines map-side, so a crawler holding a tenth of all rows
shrinks to one row per day before any shuffle.  Everything after that works
on the reduced rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.dates import in_range, utc_date


def keys_match(left: str, right: str, keys: list[str]) -> Column:
    """NULL-safe equality of the key columns of two aliased frames."""
    cond = None
    for k in keys:
        c = F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}"))
        cond = c if cond is None else cond & c
    return cond


def daily_activity(events: DataFrame, keys: list[str], ts: str = "event_time",
                   date: str = "date") -> DataFrame:
    """Distinct (keys, UTC date) pairs: who was active on which day."""
    return events.select(*keys, utc_date(ts).alias(date)).distinct()


def activity_snapshot(activity: DataFrame, keys: list[str], day: dt.date,
                      date: str = "date", out: str = "dates_active") -> DataFrame:
    """Active dates up to ``day`` per key, ascending, in one pass (no folding)."""
    return (activity.where(F.col(date) <= F.lit(day))
            .groupBy(*keys).agg(F.sort_array(F.collect_list(date)).alias(out))
            .withColumn(date, F.lit(day)))


def cumulate_activity(prev: DataFrame | None, today: DataFrame, keys: list[str],
                      day: dt.date, date: str = "date", out: str = "dates_active"
                      ) -> DataFrame:
    """One daily step: yesterday's lists, plus ``day`` for keys active today.

    Keys inactive today carry their list unchanged; new keys enter.  The join
    is a full outer join on the keys, NULL-safe so a NULL key is a group.
    """
    cur = today.select(*keys).distinct().withColumn("_today", F.lit(True)).alias("c")
    if prev is None:
        return cur.select(*keys, F.array(F.lit(day)).alias(out), F.lit(day).alias(date))
    p = prev.select(*keys, out).alias("p")
    joined = p.join(cur, keys_match("p", "c", keys), "full")
    active = F.col("c._today").isNotNull()
    return joined.select(
        *[F.coalesce(F.col(f"c.{k}"), F.col(f"p.{k}")).alias(k) for k in keys],
        F.concat(F.coalesce(F.col(f"p.{out}"), F.array_repeat(F.lit(day), 0)),
                 F.when(active, F.array(F.lit(day)))
                 .otherwise(F.array_repeat(F.lit(day), 0))).alias(out),
        F.lit(day).alias(date))


def activity_map(per_dim: DataFrame, keys: list[str], dim: str,
                 dates: str = "dates_active") -> DataFrame:
    """Per-dimension date lists folded into one map per key (dimension -> dates).

    A NULL dimension value cannot be a map key, so it is stored under the
    text ``"null"``.
    """
    entry = F.struct(F.coalesce(F.col(dim).cast("string"), F.lit("null")).alias("k"),
                     F.col(dates).alias("v"))
    return per_dim.groupBy(*keys).agg(F.map_from_entries(F.collect_list(entry)).alias(dates))


def datelist_to_bits(dates: str, as_of: str, width: int = 32,
                     include_as_of: bool = True) -> Column:
    """Bit (width - 1 - k) set when the key was active ``k`` days before ``as_of``.

    The newest day is the top bit; days ``width`` or more back are ignored, so
    the value stays below 2^width.  An array fold, so no calendar join.  With
    ``include_as_of=False`` the as-of day itself is dropped and every older
    day moves up one bit (day k in bit width - k), the layout of a weight of
    2^(width - k) truncated to ``width`` bits.
    """
    shift = 0 if include_as_of else 1
    return F.aggregate(
        F.filter(dates, lambda d: F.datediff(F.col(as_of), d).between(shift, width - 1 + shift)),
        F.lit(0).cast("bigint"),
        lambda acc, d: acc.bitwiseOR(F.call_function(
            "shiftleft", F.lit(1).cast("bigint"),
            F.lit(width - 1 + shift) - F.datediff(F.col(as_of), d))))


# Masks over the 32-day bitmap: the last 7 days are bits 31..25, the 7 days
# before them bits 24..18.
LAST_WEEK_MASK = 0xFE000000
PREVIOUS_WEEK_MASK = 0x01FC0000


def activity_flags(bits: str) -> list[Column]:
    """Monthly, weekly and previous-week flags and counts from a 32-day bitmap."""
    b = F.col(bits)
    week = b.bitwiseAND(F.lit(LAST_WEEK_MASK).cast("bigint"))
    previous = b.bitwiseAND(F.lit(PREVIOUS_WEEK_MASK).cast("bigint"))
    return [
        (b > 0).alias("dim_is_monthly_active"),
        F.bit_count(b).cast("int").alias("l32"),
        (week > 0).alias("dim_is_weekly_active"),
        F.bit_count(week).cast("int").alias("l7"),
        (previous > 0).alias("dim_is_active_previous_week"),
    ]


def day_counts(events: DataFrame, keys: list[str], ts: str, first: dt.date, last: dt.date,
               measures: dict[str, Column]) -> DataFrame:
    """Per key and UTC day in [first, last]: the given aggregates, plus ``dom``."""
    day = utc_date(ts)
    return (events.where(in_range(ts, first, last))
            .groupBy(*keys, day.alias("day"))
            .agg(*[expr.alias(name) for name, expr in measures.items()])
            .withColumn("dom", F.dayofmonth("day")))


def month_arrays(counts: DataFrame, keys: list[str], day: dt.date, values: list[str],
                 fill_before_first, element_type: str) -> DataFrame:
    """Month-to-date arrays (length = day of month of ``day``) from per-day values.

    Days with no row hold 0; days before the key's first day hold
    ``fill_before_first`` (NULL or 0).  Also returns ``first_dom``.
    """
    n = day.day
    agg = counts.groupBy(*keys).agg(
        F.min("dom").alias("first_dom"),
        *[F.map_from_entries(F.collect_list(F.struct("dom", v))).alias(f"_m_{v}")
          for v in values])
    def element_of(v: str):
        def element(i):
            value = F.coalesce(F.try_element_at(F.col(f"_m_{v}"), i),
                               F.lit(0)).cast(element_type)
            if fill_before_first is None:
                return F.when(i < F.col("first_dom"), F.lit(None).cast(element_type)) \
                        .otherwise(value)
            return value
        return element

    cols = [F.transform(F.sequence(F.lit(1), F.lit(n)), element_of(v)).alias(v)
            for v in values]
    return agg.select(*keys, "first_dom", *cols)


def append_month_day(prev: DataFrame | None, today: DataFrame, keys: list[str],
                     day: dt.date, value: str, array: str, first_found: str) -> DataFrame:
    """Daily step of a month-to-date array that is NULL before the first-seen day.

    ``prev`` holds yesterday's arrays of the same month (length day - 1);
    ``today`` one count per key.  Known keys append today's count or 0; new
    keys get NULLs for the earlier days and today's count.
    """
    n = day.day
    cur = today.select(*keys, F.col(value).cast("bigint").alias("_v")).alias("c")
    if prev is None or n == 1:
        return cur.select(*keys, F.concat(F.array_repeat(F.lit(None).cast("bigint"), n - 1),
                                          F.array(F.col("_v"))).alias(array),
                          F.lit(day).alias(first_found))
    p = prev.select(*keys, array, first_found).alias("p")
    joined = p.join(cur, keys_match("p", "c", keys), "full")
    known = F.col(f"p.{first_found}").isNotNull()
    return joined.select(
        *[F.coalesce(F.col(f"c.{k}"), F.col(f"p.{k}")).alias(k) for k in keys],
        F.concat(F.coalesce(F.col(f"p.{array}"),
                            F.array_repeat(F.lit(None).cast("bigint"), n - 1)),
                 F.array(F.when(known, F.coalesce(F.col("c._v"), F.lit(0)))
                         .otherwise(F.col("c._v")).cast("bigint"))).alias(array),
        F.coalesce(F.col(f"p.{first_found}"), F.lit(day)).alias(first_found))


def upsert_positions(target: DataFrame | None, updates: DataFrame, keys: list[str],
                     position: int, arrays: dict[str, str]) -> DataFrame:
    """Upsert one position of each array, keyed by ``keys``.

    Every array of the target grows to at least ``position`` elements (new
    elements 0); element ``position`` takes the update's value, or 0 where
    the key has no update.  Keys new to the target enter with zeros before
    ``position``.  Running the positions in any order, or a position twice,
    gives the same table.  ``arrays`` maps array column to its element type;
    ``updates`` carries one value column per array, named like the array.
    """
    u = updates.select(*keys, *[F.col(a).alias(f"_u_{a}") for a in arrays],
                       F.lit(True).alias("_upd")).alias("u")
    if target is None:
        t = u.select(*keys, *[F.array().cast(f"array<{t}>").alias(a)
                              for a, t in arrays.items()]).limit(0).alias("t")
    else:
        t = target.select(*keys, *arrays).alias("t")
    joined = t.join(u, keys_match("t", "u", keys), "full")
    cols = []
    for a, etype in arrays.items():
        base = F.coalesce(F.col(f"t.{a}"), F.array().cast(f"array<{etype}>"))
        length = F.greatest(F.size(base), F.lit(position))
        new = F.transform(F.sequence(F.lit(1), length), _position_setter(base, a, etype, position))
        cols.append(new.alias(a))
    return joined.select(
        *[F.coalesce(F.col(f"u.{k}"), F.col(f"t.{k}")).alias(k) for k in keys], *cols)


def _position_setter(base: Column, name: str, etype: str, position: int):
    def setter(i):
        return (F.when(i == position, F.coalesce(F.col(f"u._u_{name}").cast(etype),
                                                 F.lit(0).cast(etype)))
                .otherwise(F.coalesce(F.try_element_at(base, i), F.lit(0).cast(etype))))
    return setter


def sum_array_positions(df: DataFrame, group: list[str], array: str,
                        positions: dict[str, int]) -> DataFrame:
    """Sums over rows of chosen 1-based array positions; missing or NULL counts 0."""
    return df.groupBy(*group).agg(*[
        F.sum(F.coalesce(F.try_element_at(array, F.lit(i)), F.lit(0))).cast("bigint").alias(name)
        for name, i in positions.items()])


def arrays_to_daily(df: DataFrame, group: list[str], month: str, array: str,
                    date: str = "date", value: str = "value") -> DataFrame:
    """Element-wise sums across rows, back to one row per (group, date)."""
    exploded = df.select(*group, month, F.posexplode(array).alias("_pos", "_val"))
    return (exploded.groupBy(*group, F.date_add(month, F.col("_pos")).alias(date))
            .agg(F.sum("_val").alias(value)))
