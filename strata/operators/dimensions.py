"""Cumulative dimension tables: one row per entity and period carrying history.

Two shapes are offered for each table:

* a *step* that merges one period into the previous snapshot (what a daily or
  yearly job runs, reading only the previous partition), and
* a *one-pass* form that builds any period's snapshot, or every snapshot of a
  range, straight from the facts with one ``groupBy`` per entity and array
  functions, so a backfill never loops period by period on the driver.

Both give the same rows; the tests fold the step from an empty table and
compare with the one-pass form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.tiers import classify


def _empty_array_of(element: Column) -> Column:
    return F.array_repeat(element, 0)


def _merge_attr(prefer: str, present: Column, old: Column, new: Column) -> Column:
    if prefer == "new":
        return F.when(present, new).otherwise(old)
    if prefer == "old":
        return F.coalesce(old, new)
    if prefer == "max":
        return F.greatest(old, new)
    raise ValueError(f"prefer must be new, old or max, not {prefer!r}")


def _history_attr(prefer: str, history: Column, latest: Column, attr: str) -> Column:
    values = F.transform(history, lambda x: x[attr])
    if prefer == "new":
        return latest[attr]
    if prefer == "old":
        return F.try_element_at(F.filter(values, lambda v: v.isNotNull()), F.lit(1))
    if prefer == "max":
        return F.array_max(values)
    raise ValueError(f"prefer must be new, old or max, not {prefer!r}")


def cumulate_dimension(prev: DataFrame | None, current: DataFrame, key: str, period: int,
                       period_col: str, measures: list[str], attrs: list[str],
                       tier: tuple, out_period: str, history: str, since: str,
                       tier_col: str, prefer: str = "new") -> DataFrame:
    """Merge one period's rows into the previous snapshot.

    Present entities append a struct of (period, measures) to ``history``, take
    the new tier and attributes, become active and reset ``since`` to 0.
    Absent ones keep history, tier and attributes, turn inactive and add one
    to ``since``.  New entities enter.  ``prev`` of None seeds the table.
    ``tier`` is (measure, thresholds, default).  ``prefer`` decides the static
    attributes: ``"new"`` the latest period's values, ``"old"`` the first
    non-NULL value ever seen, ``"max"`` the greatest value seen.
    """
    measure, thresholds, default = tier
    cur = current.select(
        key, *attrs,
        F.struct(F.col(period_col).cast("int").alias(period_col),
                 *[F.col(m) for m in measures]).alias("_entry"),
        classify(measure, thresholds, default).alias("_tier"))
    if prev is None:
        prev = cur.select(key, *attrs, F.array("_entry").alias(history),
                          F.col("_tier").alias(tier_col), F.lit(0).alias(since),
                          F.lit(period - 1).alias(out_period),
                          F.lit(False).alias("is_active")).limit(0)
    p, c = prev.alias("p"), cur.alias("c")
    present = F.col(f"c.{key}").isNotNull()
    joined = p.join(c, F.col(f"p.{key}") == F.col(f"c.{key}"), "full")
    return joined.select(
        F.coalesce(F.col(f"c.{key}"), F.col(f"p.{key}")).alias(key),
        *[_merge_attr(prefer, present, F.col(f"p.{a}"), F.col(f"c.{a}")).alias(a)
          for a in attrs],
        F.concat(F.coalesce(F.col(f"p.{history}"), _empty_array_of(F.col("c._entry"))),
                 F.when(present, F.array(F.col("c._entry")))
                 .otherwise(_empty_array_of(F.col("c._entry")))).alias(history),
        F.when(present, F.col("c._tier")).otherwise(F.col(f"p.{tier_col}")).alias(tier_col),
        F.when(present, F.lit(0)).otherwise(F.col(f"p.{since}") + 1).cast("int").alias(since),
        F.lit(period).cast("int").alias(out_period),
        present.alias("is_active"),
    )


def backfill_dimension(df: DataFrame, key: str, period_col: str, measures: list[str],
                       attrs: list[str], tier: tuple, out_period: str, history: str,
                       since: str, tier_col: str, end: int, only: int | None = None,
                       prefer: str = "new") -> DataFrame:
    """Every snapshot from each entity's first period to ``end`` in one job.

    One ``groupBy`` per entity gathers its period rows sorted by period (an
    entity has one row per period, so the array is bounded by the number of
    periods); ``explode(sequence(first, end))`` makes the snapshot rows and
    ``filter`` cuts the history at each snapshot.  With ``only`` set, just
    that period's snapshot is built (rows after it are pruned before the
    shuffle).  ``prefer`` picks static attributes as in
    :func:`cumulate_dimension`, so both forms agree under each policy.
    """
    measure, thresholds, default = tier
    df = df.where(F.col(period_col) <= (only if only is not None else end))
    rows = df.select(
        key,
        F.struct(F.col(period_col).cast("int").alias("p"),
                 F.struct(F.col(period_col).cast("int").alias(period_col),
                          *[F.col(m) for m in measures]).alias("entry"),
                 classify(measure, thresholds, default).alias("tier"),
                 *[F.col(a) for a in attrs]).alias("r"))
    per_entity = rows.groupBy(key).agg(F.sort_array(F.collect_list("r")).alias("rs"))
    if only is None:
        periods = F.sequence(F.col("rs")[0]["p"], F.lit(end))
    else:
        periods = F.array(F.lit(only))
    snap = per_entity.select(key, "rs", F.explode(periods).alias(out_period))
    snap = snap.withColumn("h", F.filter("rs", lambda x: x["p"] <= F.col(out_period)))
    latest = F.element_at("h", -1)
    return snap.select(
        key,
        *[_history_attr(prefer, F.col("h"), latest, a).alias(a) for a in attrs],
        F.transform("h", lambda x: x["entry"]).alias(history),
        latest["tier"].alias(tier_col),
        (F.col(out_period) - latest["p"]).cast("int").alias(since),
        F.col(out_period).cast("int").alias(out_period),
        (latest["p"] == F.col(out_period)).alias("is_active"),
    )


def unnest_history(snapshot: DataFrame, keys: list[str], history: str) -> DataFrame:
    """Back to one row per entity and period, the struct fields as columns."""
    return snapshot.select(*keys, F.inline(history))


def first_latest_ratio(snapshot: DataFrame, key: str, history: str, field: str,
                       extra: list[str]) -> DataFrame:
    """First and latest value of a history field and their ratio, with no aggregation.

    A first value of 0 is replaced by 1, so the ratio then equals the latest
    value; a NULL on either side gives a NULL ratio.
    """
    first = F.col(history)[0][field]
    latest = F.element_at(history, -1)[field]
    denominator = F.when(first == 0, F.lit(1.0)).otherwise(first.cast("double"))
    return snapshot.select(
        key, first.alias(f"first_{field}"), latest.alias(f"latest_{field}"),
        (latest.cast("double") / denominator).alias("improvement"), *extra)


def cumulate_items(prev: DataFrame | None, items: DataFrame, key: str, period: int,
                   period_col: str, item_fields: list[str], sort_field: str, score: str,
                   name_col: str, tier: tuple, out_period: str, history: str,
                   tier_col: str) -> DataFrame:
    """Merge one period's items (many per entity) into the previous snapshot.

    All of the period's items are appended, sorted by ``sort_field``; the tier
    comes from the mean ``score`` of that period; the name from the period's
    greatest name.  Absent entities keep history, tier and name and turn
    inactive.
    """
    thresholds, default = tier

    def to_entry(x):
        return F.struct(*[(F.lit(period).cast("int") if f == period_col else x[f]).alias(f)
                          for f in item_fields])

    year_agg = (items.where(F.col(period_col) == period)
                .groupBy(key)
                .agg(F.sort_array(F.collect_list(F.struct(
                    F.col(sort_field).alias("_s"),
                    *[F.col(f) for f in item_fields]))).alias("_items"),
                     F.avg(score).alias("_score"),
                     F.max(name_col).alias("_name"))
                .withColumn("_entries", F.transform("_items", to_entry)))
    empty = F.array().cast(year_agg.schema["_entries"].dataType)
    if prev is None:
        prev = year_agg.select(
            F.col(key), F.col("_name").alias(name_col), F.col("_entries").alias(history),
            F.lit(None).cast("string").alias(tier_col), F.lit(False).alias("is_active"),
            F.lit(period - 1).alias(out_period)).limit(0)
    p, c = prev.alias("p"), year_agg.alias("c")
    present = F.col(f"c.{key}").isNotNull()
    joined = p.join(c, F.col(f"p.{key}") == F.col(f"c.{key}"), "full")
    return joined.select(
        F.when(present, F.col("c._name")).otherwise(F.col(f"p.{name_col}")).alias(name_col),
        F.coalesce(F.col(f"c.{key}"), F.col(f"p.{key}")).alias(key),
        F.concat(F.coalesce(F.col(f"p.{history}"), empty),
                 F.coalesce(F.col("c._entries"), empty)).alias(history),
        F.when(present, classify(F.col("c._score"), thresholds, default))
        .otherwise(F.col(f"p.{tier_col}")).alias(tier_col),
        present.alias("is_active"),
        F.lit(period).cast("int").alias(out_period),
    )


def backfill_items(items: DataFrame, key: str, period_col: str, item_fields: list[str],
                   sort_field: str, score: str, name_col: str, tier: tuple,
                   out_period: str, history: str, tier_col: str, start: int, end: int,
                   only: int | None = None) -> DataFrame:
    """Snapshots of an item history for every period from ``start`` to ``end``.

    Items are first reduced to one row per (entity, period) holding the
    period's sorted items, mean score and greatest name; a second ``groupBy``
    per entity sorts those by period; ``explode(sequence())`` and ``filter``
    give each snapshot, ``flatten`` its item list.  No driver loop.
    """
    thresholds, default = tier
    items = items.where(F.col(period_col) <= (only if only is not None else end))
    per_period = (items.groupBy(key, period_col)
                  .agg(F.sort_array(F.collect_list(F.struct(
                      F.col(sort_field).alias("_s"),
                      *[F.col(f) for f in item_fields]))).alias("items"),
                       F.avg(score).alias("score"), F.max(name_col).alias("name")))
    per_entity = (per_period
                  .select(key, F.struct(F.col(period_col).cast("int").alias("p"), "score",
                                        "name", "items").alias("r"))
                  .groupBy(key).agg(F.sort_array(F.collect_list("r")).alias("rs")))
    if only is None:
        periods = F.sequence(F.greatest(F.col("rs")[0]["p"], F.lit(start)), F.lit(end))
    else:
        periods = F.array(F.lit(only))
    snap = per_entity.select(key, "rs", F.explode(periods).alias(out_period))
    snap = snap.withColumn("h", F.filter("rs", lambda x: x["p"] <= F.col(out_period)))
    latest = F.element_at("h", -1)
    films = F.flatten(F.transform("h", lambda y: F.transform(
        y["items"], lambda x: F.struct(*[
            (y["p"] if f == period_col else x[f]).alias(f) for f in item_fields]))))
    return snap.select(
        latest["name"].alias(name_col), key, films.alias(history),
        classify(latest["score"], thresholds, default).alias(tier_col),
        (latest["p"] == F.col(out_period)).alias("is_active"),
        F.col(out_period).cast("int").alias(out_period),
    )


def state_transitions(snapshots: DataFrame, key: str, period: str, history: str,
                      history_period: str) -> DataFrame:
    """Lifecycle label per entity and period from cumulative snapshots.

    Whether the entity was active in the previous period is read from the
    snapshot's own history (``array_contains``), so no window or second
    shuffle is needed: New for the first period, then Continued Playing,
    Retired, Returned from Retirement or Stayed Retired.
    """
    periods = F.transform(history, lambda x: x[history_period])
    now = F.array_contains(periods, F.col(period))
    before = F.array_contains(periods, F.col(period) - 1)
    first = F.col(history)[0][history_period] == F.col(period)
    state = (F.when(first, "New")
             .when(before & now, "Continued Playing")
             .when(before & ~now, "Retired")
             .when(~before & now, "Returned from Retirement")
             .otherwise("Stayed Retired"))
    return snapshots.select(key, F.col(period).alias("season"), now.alias("is_active"),
                            state.alias("state"))
