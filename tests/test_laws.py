"""Invariants between the incremental and one-pass forms of each job."""

import datetime as dt

import pytest

from pyspark.sql import functions as F

from strata.functions.dates import on_day, utc_date
from strata.operators.activity import (activity_snapshot, cumulate_activity, daily_activity,
                                       day_counts, month_arrays, upsert_positions)
from strata.operators.dimensions import (backfill_dimension, backfill_items,
                                         cumulate_dimension, cumulate_items)
from strata.operators.growth import (growth_accounting, growth_accounting_step,
                                     retention_curve, retention_from_states)
from strata.operators.scd import scd2_backfill, scd2_incremental
from strata.plans import actors, players, traffic, web
from strata.sources.tables import read_table


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def freeze(spark, df):
    """Collect and recreate, so a fold's lineage stays short."""
    return spark.createDataFrame(df.collect(), df.schema)


def test_daily_fold_equals_one_pass(spark, sf_small):
    events = read_table(spark, sf_small, "web_events").where(F.col("user_id").isNotNull())
    activity = daily_activity(events, ["user_id"], "event_time").cache()
    end = dt.date(2023, 3, 31)
    start = end - dt.timedelta(days=6)
    state = freeze(spark, activity_snapshot(activity, ["user_id"], start - dt.timedelta(days=1)))
    for i in range(7):
        day = start + dt.timedelta(days=i)
        today = daily_activity(events.where(on_day("event_time", day)), ["user_id"], "event_time")
        state = freeze(spark, cumulate_activity(state, today, ["user_id"], day))
    assert same_rows(state, activity_snapshot(activity, ["user_id"], end))


def test_player_fold_from_empty_equals_backfill(spark, sf_small):
    seasons = players.player_seasons(spark, sf_small).cache()
    first, last = seasons.agg(F.min("season"), F.max("season")).first()
    args = players._dimension_args()
    state = None
    for season in range(first, last + 1):
        step = cumulate_dimension(state, seasons.where(F.col("season") == season),
                                  period=season, **args)
        state = freeze(spark, step.select(*players.PLAYER_COLUMNS))
    full = backfill_dimension(seasons, end=last, **args).select(*players.PLAYER_COLUMNS)
    assert same_rows(state, full.where(F.col("current_season") == last))


def test_actor_fold_equals_backfill(spark, sf_small):
    items = actors.credits(spark, sf_small).cache()
    first, last = items.agg(F.min("year"), F.max("year")).first()
    args = actors._item_args()
    state = None
    for year in range(first, last + 1):
        state = freeze(spark, cumulate_items(state, items, period=year, **args)
                       .select(*actors.ACTOR_COLUMNS))
    full = backfill_items(items, start=first, end=last, **args).select(*actors.ACTOR_COLUMNS)
    assert same_rows(state, full.where(F.col("current_year") == last))


def test_scd_incremental_equals_backfill_each_season(spark, sf_small):
    seasons = players.player_seasons(spark, sf_small).cache()
    last = seasons.agg(F.max("season")).first()[0]
    snaps = backfill_dimension(seasons, end=last, **players._dimension_args()).cache()
    tracked = players.SCD_TRACKED
    for season in (last - 2, last - 1, last):
        history = scd2_backfill(snaps, ["player_name"], "current_season", tracked, season - 1,
                                "start_season", "end_season", "current_season")
        snapshot = snaps.where(F.col("current_season") == season)
        step = scd2_incremental(history, snapshot, ["player_name"], tracked, season,
                                "start_season", "end_season", "current_season")
        full = scd2_backfill(snaps, ["player_name"], "current_season", tracked, season,
                             "start_season", "end_season", "current_season")
        assert same_rows(step.select(*players.SCD_COLUMNS), full.select(*players.SCD_COLUMNS))


def test_scd_runs_never_overlap(spark, sf_mid):
    runs = players.players_scd_backfill(spark, sf_mid)
    a, b = runs.alias("a"), runs.alias("b")
    overlaps = a.join(b, (F.col("a.player_name") == F.col("b.player_name"))
                      & (F.col("a.start_season") < F.col("b.start_season"))
                      & (F.col("b.start_season") <= F.col("a.end_season")))
    assert overlaps.count() == 0


def test_upsert_any_order_and_rerun_give_the_one_pass_table(spark, sf_small):
    events = read_table(spark, sf_small, "web_events").where(F.col("user_id").isNotNull())
    month = dt.date(2023, 3, 1)
    keys = ["user_id"]
    counts = day_counts(events, keys, "event_time", month, dt.date(2023, 3, 5),
                        {"v": F.count(F.lit(1))}).cache()
    target = None
    for day in (3, 1, 5, 2, 4, 5):
        updates = counts.where(F.col("dom") == day).select(
            "user_id", F.col("v").cast("double").alias("metric_array"))
        target = freeze(spark, upsert_positions(target, updates, keys, day,
                                                {"metric_array": "double"}))
    expected = month_arrays(counts, keys, dt.date(2023, 3, 5), ["v"], 0, "double") \
        .select("user_id", F.col("v").alias("metric_array"))
    assert same_rows(target, expected)


def test_growth_step_equals_one_pass(spark, sf_small):
    events = read_table(spark, sf_small, "web_events").where(F.col("user_id").isNotNull())
    activity = daily_activity(events, ["user_id"], "event_time").cache()
    day = dt.date(2023, 3, 20)
    prev = growth_accounting(activity, "user_id", day - dt.timedelta(days=1), only_end=True)
    today = activity.where(F.col("date") == F.lit(day)).select("user_id")
    step = growth_accounting_step(prev, today, "user_id", day)
    full = growth_accounting(activity, "user_id", day).where(F.col("date") == F.lit(day))
    assert same_rows(step.select(*full.columns), full)


def test_retention_without_spine_equals_states(spark, sf_small):
    events = read_table(spark, sf_small, "web_events").where(F.col("user_id").isNotNull())
    activity = daily_activity(events, ["user_id"], "event_time").cache()
    end = dt.date(2023, 3, 31)
    direct = retention_curve(activity, "user_id", end)
    from_states = retention_from_states(growth_accounting(activity, "user_id", end))
    rounded = [F.col("days_since_first_active"), F.col("num_users"),
               F.round("pct_active", 12).alias("pct_active")]
    assert same_rows(direct.select(*rounded), from_states.select(*rounded))


def test_array_metrics_daily_equals_plain_daily_count(spark, sf_small):
    daily = web.array_metrics_daily(spark, sf_small)
    events = read_table(spark, sf_small, "web_events").where(F.col("user_id").isNotNull())
    plain = (events.groupBy(utc_date("event_time").alias("date")).count()
             .where(F.col("date") >= F.lit(dt.date(2023, 3, 1))))
    joined = daily.join(plain, "date", "left").where(
        F.col("value") != F.coalesce(F.col("count"), F.lit(0)).cast("double"))
    assert joined.count() == 0


def test_rerun_of_a_day_changes_nothing(spark, sf_small):
    first = freeze(spark, web.users_cumulated(spark, sf_small))
    again = web.users_cumulated(spark, sf_small)
    assert same_rows(first, again)


def test_stream_equals_batch(spark, sf_small):
    rows = traffic.stream_batch_equivalence(spark, sf_small)
    assert rows.count() > 0
    assert rows.where(F.col("stream_hits") != F.col("batch_hits")).count() == 0


def test_approximate_visitors_within_bounds(spark, sf_mid):
    approx = web.host_daily_visitors_approx(spark, sf_mid)
    events = read_table(spark, sf_mid, "web_events")
    exact = events.groupBy("host", utc_date("event_time").alias("event_date")) \
        .agg(F.count_distinct("user_id").alias("exact"))
    joined = approx.join(exact, [approx["host"].eqNullSafe(exact["host"]),
                                 approx["event_date"] == exact["event_date"]])
    err = F.abs(F.col("approx_visitors") - F.col("exact"))
    bad = joined.where(F.when(F.col("exact") >= 100, err > 0.05 * F.col("exact"))
                       .otherwise(err > 2))
    assert bad.count() == 0


def test_weekly_sketch_merge_within_bounds(spark, sf_mid):
    approx = web.host_weekly_visitors_approx(spark, sf_mid)
    events = read_table(spark, sf_mid, "web_events")
    exact = events.groupBy("host", F.date_trunc("week", utc_date("event_time")).cast("date")
                           .alias("week_start")).agg(F.count_distinct("user_id").alias("exact"),
                                                     F.count(F.lit(1)).alias("hits"))
    joined = approx.join(exact, [approx["host"].eqNullSafe(exact["host"]),
                                 approx["week_start"] == exact["week_start"]])
    assert joined.count() == approx.count() == exact.count()
    err = F.abs(F.col("approx_visitors") - F.col("exact"))
    bad = joined.where((F.col("num_hits") != F.col("hits"))
                       | F.when(F.col("exact") >= 100, err > 0.05 * F.col("exact"))
                       .otherwise(err > 2))
    assert bad.count() == 0


def test_bucketed_sessions_equal_event_sessions(spark, sf_mid, odd_dir):
    from strata.streaming.traffic import sessions, sessions_bucketed
    for folder in (sf_mid, odd_dir):
        parsed = traffic.parsed_log(spark, folder)
        assert same_rows(sessions(parsed, ["ip", "host"]),
                         sessions_bucketed(parsed, ["ip", "host"]))


def test_kept_tables_chain_across_days(spark, sf_small, tmp_path):
    spark.conf.set("spark.strata.tables", str(tmp_path / "kept"))
    try:
        yesterday = web.users_cumulated(spark, sf_small, "2023-03-30")
        assert yesterday.count() > 0
        today = freeze(spark, web.users_cumulated(spark, sf_small, "2023-03-31"))
        events = read_table(spark, sf_small, "web_events").where(F.col("user_id").isNotNull())
        one_pass = activity_snapshot(daily_activity(events, ["user_id"], "event_time"),
                                     ["user_id"], dt.date(2023, 3, 31))
        assert same_rows(today, one_pass)
        assert str(tmp_path / "kept") in web._store(spark, sf_small).root
    finally:
        spark.conf.unset("spark.strata.tables")


@pytest.mark.parametrize("prefer", ["old", "max"])
def test_attribute_policies_agree_between_fold_and_backfill(spark, sf_small, prefer):
    seasons = players.player_seasons(spark, sf_small).cache()
    first, last = seasons.agg(F.min("season"), F.max("season")).first()
    args = players._dimension_args()
    state = None
    for season in range(first, last + 1):
        step = cumulate_dimension(state, seasons.where(F.col("season") == season),
                                  period=season, prefer=prefer, **args)
        state = freeze(spark, step.select(*players.PLAYER_COLUMNS))
    full = backfill_dimension(seasons, end=last, prefer=prefer, **args) \
        .select(*players.PLAYER_COLUMNS)
    assert same_rows(state, full.where(F.col("current_season") == last))


def test_daily_job_rerun_changes_nothing(spark, sf_small):
    first = freeze(spark, web.daily_web_refresh(spark, sf_small, "2023-03-31"))
    arrays = freeze(spark, web.array_metrics_upsert(spark, sf_small, "2023-03-31"))
    again = web.daily_web_refresh(spark, sf_small, "2023-03-31")
    assert same_rows(first, again)
    assert same_rows(arrays, web.array_metrics_upsert(spark, sf_small, "2023-03-31"))
