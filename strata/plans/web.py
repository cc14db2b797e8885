"""Daily web-event facts: cumulative lists, bitmaps, monthly arrays, growth,
funnels and dashboards over ``web_events`` and ``devices``.

Day-keyed jobs read only the previous day's partition of their table and the
events of the day itself, and write the day's partition.  When the previous
partition is missing (the first run), it is built once in one pass from the
history and written, so the chain continues from there.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.dates import (before_day_end, last_event_date, month_start, on_day,
                                    to_date, utc_date)
from strata.operators.activity import (activity_flags, activity_snapshot, append_month_day,
                                       arrays_to_daily, cumulate_activity, datelist_to_bits,
                                       day_counts, daily_activity, month_arrays,
                                       sum_array_positions, upsert_positions)
from strata.operators.contracts import array_length_profile, conform
from strata.operators.enrich import (device_user_rollup as _device_user_rollup, enrich_left,
                                     user_device_activity as _user_device_activity,
                                     user_device_rollup as _user_device_rollup)
from strata.operators.funnel import funnel_conversion
from strata.operators.growth import (GROWTH_COLUMNS, growth_accounting,
                                     growth_accounting_step, retention_curve as _retention)
from strata.operators.layout import gathered
from strata.operators.reports import classify_by_rules, grouping_sets_report, rolling_metrics
from strata.sources.schemas import DEVICES, WEB_EVENTS
from strata.session import shared_dir
from strata.sources.store import TableStore, input_version
from strata.sources.tables import read_as_stored, read_table

TS = "event_time"
USER = "user_id"

# Ordered referrer rules: the first case-sensitive substring found names the
# channel; an unmatched referrer passes through unchanged.
REFERRER_RULES = [
    ("linkedin", "Linkedin"),
    ("t.co", "Twitter"),
    ("google", "Google"),
    ("lnkd", "Linkedin"),
    ("brightlane.io", "On Site"),
]

SIGNUP_PATH = "/signup"


def web_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_events")


def devices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "devices")


def _resolve_day(events: DataFrame, day) -> dt.date:
    return to_date(day) if day is not None else last_event_date(events, TS)


def _store(spark, data_dir) -> TableStore:
    return TableStore.for_source(spark, data_dir)


# --- cumulative date lists -------------------------------------------------

def _user_activity(events: DataFrame) -> DataFrame:
    return daily_activity(events.where(F.col(USER).isNotNull()), [USER], TS)


def _host_activity(events: DataFrame) -> DataFrame:
    return daily_activity(events, ["host"], TS)


def _browser_activity_of(device_table: DataFrame):
    def build(events: DataFrame) -> DataFrame:
        used = daily_activity(
            events.where(F.col(USER).isNotNull() & F.col("device_id").isNotNull()),
            [USER, "device_id"], TS)
        return (used.join(device_table.select("device_id", "browser_type"), "device_id")
                .select(USER, "browser_type", "date").distinct())
    return build


def _cumulate_table(store: TableStore, events: DataFrame, table: str, keys: list[str],
                    build, day: dt.date, today: DataFrame | None = None) -> DataFrame:
    cols = keys + ["dates_active", "date"]
    prev_day = day - dt.timedelta(days=1)
    prev = store.read_partition(table, "date", prev_day, cols)
    if prev is None:
        seed = activity_snapshot(build(events.where(before_day_end(TS, prev_day))), keys,
                                 prev_day)
        store.write(seed.select(*cols), table, partition_by="date")
        prev = store.read_partition(table, "date", prev_day, cols)
    today = today if today is not None else events.where(on_day(TS, day))
    step = cumulate_activity(prev, build(today), keys, day)
    return store.write_and_read(step.select(*cols), table, "date", day, cols)


def users_cumulated(spark: SparkSession, data_dir: str, day=None,
                    today: DataFrame | None = None) -> DataFrame:
    """Each user's ascending list of active UTC dates up to ``day``."""
    ev = web_events(spark, data_dir)
    day = _resolve_day(ev, day)
    return _cumulate_table(_store(spark, data_dir), ev, "users_cumulated", [USER],
                           _user_activity, day, today)


def user_devices_cumulated(spark: SparkSession, data_dir: str, day=None,
                           today: DataFrame | None = None) -> DataFrame:
    """Active dates per (user, browser type as stored) from events joined to devices."""
    ev = web_events(spark, data_dir)
    day = _resolve_day(ev, day)
    return _cumulate_table(_store(spark, data_dir), ev, "user_devices_cumulated",
                           [USER, "browser_type"],
                           _browser_activity_of(devices(spark, data_dir)), day, today)


def hosts_cumulated(spark: SparkSession, data_dir: str, day=None,
                    today: DataFrame | None = None) -> DataFrame:
    """Dates on which each host (as stored, NULL its own host) received any hit."""
    ev = web_events(spark, data_dir)
    day = _resolve_day(ev, day)
    return _cumulate_table(_store(spark, data_dir), ev, "hosts_cumulated", ["host"],
                           _host_activity, day, today)


# --- bitmaps ---------------------------------------------------------------

def _bits_from(cumulated: DataFrame) -> DataFrame:
    return cumulated.select(USER, datelist_to_bits("dates_active", "date").alias("datelist_int"),
                            "date")


def user_datelist_bits(spark: SparkSession, data_dir: str, day=None,
                       cumulated: DataFrame | None = None) -> DataFrame:
    """The last 32 days of each user's activity as a bitmap, newest day in bit 31."""
    if cumulated is None:
        cumulated = users_cumulated(spark, data_dir, day)
    ev = web_events(spark, data_dir)
    day = _resolve_day(ev, day)
    cols = [USER, "datelist_int", "date"]
    return _store(spark, data_dir).write_and_read(_bits_from(cumulated).select(*cols),
                                                  "user_datelist_int", "date", day, cols)


def user_device_datelist_bits(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """The last 32 days of activity per user and browser type as a bitmap, newest day in bit 31."""
    day = _resolve_day(web_events(spark, data_dir), day)
    cols = [USER, "browser_type", "datelist_int", "date"]
    bits = user_devices_cumulated(spark, data_dir, day).withColumn("datelist_int", datelist_to_bits("dates_active", "date"))
    return _store(spark, data_dir).write_and_read(bits.select(*cols), "user_device_datelist_int", "date", day, cols)


def user_activity_flags(spark: SparkSession, data_dir: str, day=None,
                        bits: DataFrame | None = None) -> DataFrame:
    """Monthly, weekly and previous-week activity flags and counts per user."""
    if bits is None:
        bits = user_datelist_bits(spark, data_dir, day)
    return bits.select(USER, "date", *activity_flags("datelist_int"))


# --- monthly arrays ----------------------------------------------------------

MONTHLY_COLUMNS = [USER, "hit_array", "month_start", "first_found_date", "date_partition"]


def monthly_user_site_hits(spark: SparkSession, data_dir: str, day=None,
                           today: DataFrame | None = None) -> DataFrame:
    """Daily snapshot of month-to-date hits per user; NULL before the first-seen day."""
    ev = web_events(spark, data_dir)
    day = _resolve_day(ev, day)
    first = month_start(day)
    store = _store(spark, data_dir)
    prev = None
    if day.day > 1:
        prev_day = day - dt.timedelta(days=1)
        prev = store.read_partition("monthly_user_site_hits", "date_partition", prev_day,
                                    MONTHLY_COLUMNS)
        if prev is None:
            counts = day_counts(ev.where(F.col(USER).isNotNull()), [USER], TS, first,
                                prev_day, {"hits": F.count(F.lit(1))})
            seed = month_arrays(counts, [USER], prev_day, ["hits"], None, "bigint").select(
                USER, F.col("hits").alias("hit_array"), F.lit(first).alias("month_start"),
                F.date_add(F.lit(first), F.col("first_dom") - 1).alias("first_found_date"),
                F.lit(prev_day).alias("date_partition"))
            store.write(seed, "monthly_user_site_hits", partition_by="date_partition")
            prev = store.read_partition("monthly_user_site_hits", "date_partition", prev_day,
                                        MONTHLY_COLUMNS)
        if prev is not None:
            prev = prev.where(F.col("month_start") == F.lit(first))
    today = today if today is not None else ev.where(on_day(TS, day))
    hits = today.where(F.col(USER).isNotNull()).groupBy(USER).agg(F.count(F.lit(1)).alias("hits"))
    step = append_month_day(prev, hits, [USER], day, "hits", "hit_array", "first_found_date")
    step = step.select(USER, "hit_array", F.lit(first).alias("month_start"), "first_found_date",
                       F.lit(day).alias("date_partition"))
    return store.write_and_read(step, "monthly_user_site_hits", "date_partition", day,
                                MONTHLY_COLUMNS)


def monthly_site_hits_first_days(spark: SparkSession, data_dir: str, partition=None
                                 ) -> DataFrame:
    """Total hits on days 1-3 of each month, from one partition of the monthly arrays."""
    rows = monthly_user_site_hits(spark, data_dir, partition)
    day = _resolve_day(web_events(spark, data_dir), partition)
    return sum_array_positions(rows.where(F.col("date_partition") == F.lit(day)),
                               ["month_start"], "hit_array",
                               {"num_hits_first_day": 1, "num_hits_second_day": 2,
                                "num_hits_third_day": 3})


def _upsert_month(store: TableStore, table: str, keys: list[str], arrays: dict[str, str],
                  day: dt.date, seed_builder, updates: DataFrame) -> DataFrame:
    """Upsert day ``day`` into the month partition of a positional-array table.

    All arrays of a partition are as long as its last loaded day, and every run
    fills the days before its own, so a shorter array shows that days were
    skipped: the month is then counted anew up to the day before.  The result
    ends at ``day`` and has the keys with a hit by then, whatever later days
    the partition already holds.
    """
    first = month_start(day)
    cols = keys + list(arrays)
    lead = next(iter(arrays))
    target = store.read_partition(table, "month_start", first, cols)
    row = target.select(F.size(lead)).first() if target is not None else None
    if (row[0] if row else 0) < day.day - 1:
        target = seed_builder(day - dt.timedelta(days=1)).select(*cols)
    merged = upsert_positions(target, updates, keys, day.day, arrays).select(*cols)
    # The month partition is read and replaced by the same job: materialise the
    # merge in the reliable checkpoint folder first, so the overwrite never
    # reads files it is deleting.
    shared_dir(store.spark)
    merged = merged.checkpoint(eager=True)
    month = store.write_and_read(merged, table, "month_start", first, cols)
    upto = month.select(*keys, *[F.slice(a, 1, day.day).alias(a) for a in arrays])
    return upto.where(F.exists(lead, lambda hits: hits > 0))


ARRAY_METRIC_KEYS = [USER, "month_start", "metric_name"]


def array_metrics_upsert(spark: SparkSession, data_dir: str, day=None,
                         today: DataFrame | None = None) -> DataFrame:
    """One month-to-date ``site_hits`` array per user, upserted by day position."""
    ev = web_events(spark, data_dir)
    day = _resolve_day(ev, day)
    first = month_start(day)
    users = ev.where(F.col(USER).isNotNull())

    def seed(last: dt.date) -> DataFrame:
        counts = day_counts(users, [USER], TS, first, last, {"v": F.count(F.lit(1))})
        return month_arrays(counts, [USER], last, ["v"], 0, "double").select(
            USER, F.lit(first).alias("month_start"), F.lit("site_hits").alias("metric_name"),
            F.col("v").alias("metric_array"))

    today = today if today is not None else ev.where(on_day(TS, day))
    updates = (today.where(F.col(USER).isNotNull()).groupBy(USER)
               .agg(F.count(F.lit(1)).cast("double").alias("metric_array"))
               .select(USER, F.lit(first).alias("month_start"),
                       F.lit("site_hits").alias("metric_name"), "metric_array"))
    return _upsert_month(_store(spark, data_dir), "array_metrics", ARRAY_METRIC_KEYS,
                         {"metric_array": "double"}, day, seed, updates)


def array_metrics_daily(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """The monthly metric arrays expanded back to one total per metric and date."""
    arrays = array_metrics_upsert(spark, data_dir, day)
    return arrays_to_daily(arrays, ["metric_name"], "month_start", "metric_array")


def array_length_check(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """Rows per metric-array length; one length per month after a correct run."""
    arrays = array_metrics_upsert(spark, data_dir, day)
    return array_length_profile(arrays, ["month_start", "metric_name"], "metric_array")


def host_activity_reduced(spark: SparkSession, data_dir: str, day=None,
                          today: DataFrame | None = None) -> DataFrame:
    """Per host and month: daily hits and daily distinct visitors, upserted by position."""
    ev = web_events(spark, data_dir)
    day = _resolve_day(ev, day)
    first = month_start(day)
    measures = {"hit_array": F.count(F.lit(1)), "unique_visitors": F.count_distinct(USER)}

    def seed(last: dt.date) -> DataFrame:
        counts = day_counts(ev, ["host"], TS, first, last, measures)
        return month_arrays(counts, ["host"], last, list(measures), 0, "bigint").select(
            "host", F.lit(first).alias("month_start"), "hit_array", "unique_visitors")

    today = today if today is not None else ev.where(on_day(TS, day))
    updates = today.groupBy("host").agg(*[m.alias(n) for n, m in measures.items()]) \
        .withColumn("month_start", F.lit(first))
    return _upsert_month(_store(spark, data_dir), "host_activity_reduced",
                         ["host", "month_start"],
                         {"hit_array": "bigint", "unique_visitors": "bigint"}, day, seed,
                         updates)


# --- growth accounting and retention ----------------------------------------

def user_growth_accounting(spark: SparkSession, data_dir: str, end=None) -> DataFrame:
    """Daily and weekly lifecycle state of every user on every day since first activity."""
    ev = web_events(spark, data_dir)
    end = _resolve_day(ev, end)
    states = growth_accounting(_user_activity(ev), USER, end).select(*GROWTH_COLUMNS)
    store = _store(spark, data_dir)
    store.write(states, "users_growth_accounting", partition_by="date", cluster_by=[USER])
    return store.read("users_growth_accounting").where(F.col("date") <= F.lit(end)).select(*GROWTH_COLUMNS)


def growth_accounting_incremental(spark: SparkSession, data_dir: str, day=None,
                                  today: DataFrame | None = None) -> DataFrame:
    """Advance the growth table by one day from yesterday's partition and today's events."""
    ev = web_events(spark, data_dir)
    day = _resolve_day(ev, day)
    prev_day = day - dt.timedelta(days=1)
    store = _store(spark, data_dir)
    prev = store.read_partition("users_growth_accounting", "date", prev_day, GROWTH_COLUMNS)
    if prev is None:
        seed = growth_accounting(_user_activity(ev.where(before_day_end(TS, prev_day))), USER,
                                 prev_day, only_end=True)
        store.write(seed.select(*GROWTH_COLUMNS), "users_growth_accounting",
                    partition_by="date")
        prev = store.read_partition("users_growth_accounting", "date", prev_day,
                                    GROWTH_COLUMNS)
    today = today if today is not None else ev.where(on_day(TS, day))
    users = today.where(F.col(USER).isNotNull()).select(USER)
    step = growth_accounting_step(prev, users, USER, day).select(*GROWTH_COLUMNS)
    return store.write_and_read(step, "users_growth_accounting", "date", day, GROWTH_COLUMNS)


def retention_curve(spark: SparkSession, data_dir: str, end=None) -> DataFrame:
    """Share of users active by days since their first activity (the J-curve)."""
    ev = web_events(spark, data_dir)
    end = _resolve_day(ev, end)
    return _retention(_user_activity(ev), USER, end)


def retention_by_cohort_week(spark: SparkSession, data_dir: str, end=None) -> DataFrame:
    """The J-curve per weekly cohort (users grouped by the Monday of their first
    active week), to see whether newer cohorts retain better."""
    ev = web_events(spark, data_dir)
    end = _resolve_day(ev, end)
    curve = _retention(_user_activity(ev), USER, end,
                       cohort=lambda first: F.date_trunc("week", first).cast("date"))
    return curve.withColumnRenamed("cohort", "cohort_week")


# --- funnels and dashboards ---------------------------------------------------

def url_funnel_conversion(spark: SparkSession, data_dir: str, min_hits: int = 100,
                          target: str = SIGNUP_PATH) -> DataFrame:
    """Per URL, the share of hits followed later the same day by the sign-up page."""
    ev = web_events(spark, data_dir)
    return funnel_conversion(ev, USER, TS, "url", target, min_hits,
                             identity=["url", USER, TS])


DEVICE_SETS = [["os_type", "device_type", "browser_type"], ["browser_type"], ["device_type"],
               ["os_type"]]
DEVICE_LABELS = {("os_type", "device_type", "browser_type"): "os_type__device_type__browser",
                 ("browser_type",): "browser_type", ("device_type",): "device_type",
                 ("os_type",): "os_type"}


def device_hits_grouping_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits by (browser, device, OS) and by each alone, written as the dashboard table.

    Events are counted per device before the join, so the join and the
    ``Expand`` of the grouping sets see one row per device, not per event.
    """
    ev = web_events(spark, data_dir)
    per_device = (ev.where(F.col("device_id").isNotNull()).groupBy("device_id")
                  .agg(F.count(F.lit(1)).alias("_hits")))
    joined = per_device.join(devices(spark, data_dir)
                             .select("device_id", "browser_type", "device_type", "os_type"),
                             "device_id")
    report = grouping_sets_report(joined, DEVICE_SETS, DEVICE_LABELS,
                                  [F.sum("_hits").alias("number_of_hits")])
    store = _store(spark, data_dir)
    store.write(report, "device_hits_dashboard")
    return store.read("device_hits_dashboard").select(*report.columns)


def referrer_channels(spark: SparkSession, data_dir: str,
                      rules: list[tuple[str, str]] | None = None) -> DataFrame:
    """Each distinct referrer (NULL included) with its channel and row count."""
    ev = web_events(spark, data_dir)
    counted = ev.groupBy("referrer").agg(F.count(F.lit(1)).alias("num_hits"))
    return counted.select("referrer", classify_by_rules("referrer", rules or REFERRER_RULES)
                          .alias("channel"), "num_hits")


def referrer_rolling_metrics(spark: SparkSession, data_dir: str, min_total: int = 500,
                             rules: list[tuple[str, str]] | None = None,
                             frame: str = "rows") -> DataFrame:
    """Daily hits per referrer channel and URL with rolling and share metrics."""
    ev = web_events(spark, data_dir)
    partial = (ev.where(F.col("device_id").isNotNull())
               .groupBy("device_id", "referrer", "url", utc_date(TS).alias("event_date"))
               .agg(F.count(F.lit(1)).alias("_n")))
    known = partial.join(devices(spark, data_dir).select("device_id"), "device_id", "left_semi")
    daily = (known.select(classify_by_rules("referrer", rules or REFERRER_RULES).alias("referrer"),
                          "url", "event_date", "_n")
             .where(F.col("referrer").isNotNull())
             .groupBy("referrer", "url", "event_date").agg(F.sum("_n").alias("count")))
    return rolling_metrics(daily, ["referrer", "url"], "event_date", "count", min_total, frame)


def referrer_rolling_metrics_days(spark: SparkSession, data_dir: str, min_total: int = 500
                                  ) -> DataFrame:
    """The rolling referrer metrics with calendar-day weeks: this week is the day
    and the 6 before it, the previous week the 7 days before that, so days
    without hits count as zero instead of stretching the window."""
    return referrer_rolling_metrics(spark, data_dir, min_total, frame="days")


# --- enrichment and rollups ---------------------------------------------------

ENRICH_COLUMNS = [USER, "device_id", "url", "referrer", "host", TS, "event_date",
                  "browser_type", "os_type", "device_type"]


def web_events_device_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event with its device's browser, OS and type (NULL when unknown) and UTC date."""
    ev = web_events(spark, data_dir).withColumn("event_date", utc_date(TS))
    out = enrich_left(ev, devices(spark, data_dir), "device_id",
                      ["browser_type", "os_type", "device_type"])
    return out.select(*ENRICH_COLUMNS)


def web_events_typed_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, cleaned join: known users and devices, referrer filled, browser upper-cased.

    Rows whose values do not fit the declared types are written to a
    quarantine table instead of flowing on.
    """
    ev = conform(read_as_stored(spark, data_dir, "web_events"), WEB_EVENTS)
    dv = conform(read_as_stored(spark, data_dir, "devices"), DEVICES)
    store = _store(spark, data_dir)
    store.write(ev.where(F.size("_type_errors") > 0), "web_events_type_rejects")
    good_ev = ev.where((F.size("_type_errors") == 0) & F.col(USER).isNotNull()
                       & F.col("device_id").isNotNull()).drop("_type_errors")
    good_dv = dv.where(F.size("_type_errors") == 0).select("device_id", "browser_type", "os_type")
    joined = good_ev.join(good_dv, "device_id")
    return joined.select(USER, "device_id", "url",
                         F.coalesce("referrer", F.lit("unknown")).alias("referrer"), "host", TS,
                         F.upper("browser_type").alias("browser_type"), "os_type")


def user_device_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event count and distinct hosts per (user, device), kept as a table for reuse."""
    store = _store(spark, data_dir)
    ev = web_events(spark, data_dir)
    version = input_version(ev)
    if not store.built_here("user_device_activity", version):
        store.write(_user_device_activity(ev), "user_device_activity")
        store.mark_built("user_device_activity", version)
    return store.read("user_device_activity").select(USER, "device_id", "num_events", "hosts")


def user_device_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: busiest device's hits, true total hits and the devices, each once."""
    return _user_device_rollup(user_device_activity(spark, data_dir))


def device_user_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device and device type: the users seen on it and their events."""
    return _device_user_rollup(user_device_activity(spark, data_dir), devices(spark, data_dir))


# --- ingest -------------------------------------------------------------------

INGEST_COLUMNS = ["url", "referrer", USER, "device_id", "host", TS, "event_date"]


def ingest_web_events(spark: SparkSession, data_dir: str, day=None) -> DataFrame:
    """Validate raw events, quarantine bad rows with a reason, and write the good ones
    partitioned by UTC event date (a rerun of a date replaces only that date).

    A row is bad when ``event_time`` is NULL, ``url`` is NULL or empty, or a
    value cannot take its declared type.  Repeats are kept.  Rows without a
    valid time belong to no day; runs without ``day`` set them apart.
    """
    typed = conform(read_as_stored(spark, data_dir, "web_events"), WEB_EVENTS)
    if day is not None:
        typed = typed.where(on_day(TS, to_date(day)))
    reason = (F.when(F.size("_type_errors") > 0,
                     F.concat(F.lit("type:"), F.array_join("_type_errors", ",")))
              .when(F.col(TS).isNull(), "event_time missing")
              .when(F.col("url").isNull() | (F.col("url") == ""), "url missing"))
    marked = typed.withColumn("_reason", reason).drop("_type_errors")
    store = _store(spark, data_dir)
    # Quarantined rows are kept per UTC event date (NULL when the time is
    # missing), so a rerun of one day replaces only that day's rejects.
    bad = (marked.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
           .withColumn("event_date", utc_date(TS)))
    good = marked.where(F.col("_reason").isNull()).select(*INGEST_COLUMNS[:-1], utc_date(TS).alias("event_date"))
    if day is not None:
        day = to_date(day)
        store.write_and_read(bad, "web_events_quarantine", "event_date", day, bad.columns)
        return store.write_and_read(good, "web_events_clean", "event_date", day, INGEST_COLUMNS)
    store.write(bad, "web_events_quarantine", partition_by="event_date")
    store.write(gathered(good, "event_date"), "web_events_clean", partition_by="event_date")
    return store.read("web_events_clean").select(*INGEST_COLUMNS)


def web_events_health(spark: SparkSession, data_dir: str, baseline_days: int = 7) -> DataFrame:
    """Daily volume of the raw web events beside what is usual, and repeats and gaps in them.

    ``usual_rows`` is the mean of the ``baseline_days`` calendar days before.
    Repeats are counted once per distinct row, then everything is summed per
    device, so the devices table meets few rows.  Rows without a time come last.
    """
    ev = web_events(spark, data_dir)
    distinct = ev.groupBy(*ev.columns).agg(F.count("*").alias("n"))
    per_device = distinct.groupBy(utc_date(TS).alias("event_date"), "device_id").agg(
        F.sum("n").alias("num_rows"), F.sum(F.col("n") - 1).alias("repeated_rows"),
        F.sum(F.when(F.col(USER).isNull(), F.col("n")).otherwise(0)).alias("null_user_rows"))
    known = devices(spark, data_dir).select("device_id", F.lit(True).alias("known"))
    counts = ["num_rows", "repeated_rows", "null_user_rows", "unknown_device_rows"]
    daily = (per_device.join(known, "device_id", "left")
             .withColumn("unknown_device_rows", F.when(F.col("known").isNull(), F.col("num_rows")).otherwise(0))
             .groupBy("event_date").agg(*[F.sum(name).alias(name) for name in counts]))
    calendar = (daily.agg(F.min("event_date").alias("first"), F.max("event_date").alias("last")).where("first IS NOT NULL")
                .select(F.explode(F.sequence("first", "last")).alias("event_date")))
    before = Window.orderBy("event_date").rowsBetween(-baseline_days, -1)
    dated = (calendar.join(daily, "event_date", "left").fillna(0, counts)
             .withColumn("usual_rows", F.avg("num_rows").over(before)))
    undated = daily.where("event_date IS NULL").withColumn("usual_rows", F.lit(None).cast("double"))
    return dated.unionByName(undated).withColumn("volume_ratio", F.try_divide("num_rows", "usual_rows"))


def host_daily_visitors_approx(spark: SparkSession, data_dir: str, lg_k: int = 14
                               ) -> DataFrame:
    """Exact hits and approximate distinct visitors per host and UTC day.

    Visitors are counted with HyperLogLog sketches (2^lg_k buckets, about
    0.8% relative standard error at the default); the daily sketches are
    kept so weekly or monthly uniques can be merged without rescanning.
    """
    ev = web_events(spark, data_dir)
    version = input_version(ev)
    daily = ev.groupBy("host", utc_date(TS).alias("event_date")).agg(
        F.count(F.lit(1)).alias("num_hits"),
        F.hll_sketch_agg(USER, lg_k).alias("visitor_sketch"))
    store = _store(spark, data_dir)
    store.write(daily, "host_daily_visitor_sketches")
    store.mark_built("host_daily_visitor_sketches", version)
    kept = store.read("host_daily_visitor_sketches")
    return kept.select("host", "event_date", "num_hits",
                       F.hll_sketch_estimate("visitor_sketch").alias("approx_visitors"))


def host_weekly_visitors_approx(spark: SparkSession, data_dir: str, lg_k: int = 14
                                ) -> DataFrame:
    """Approximate distinct visitors per host and week (weeks start on Monday),
    merged from the stored daily sketches without rescanning the events."""
    store = _store(spark, data_dir)
    if not store.built_here("host_daily_visitor_sketches", input_version(web_events(spark, data_dir))):
        host_daily_visitors_approx(spark, data_dir, lg_k)
    daily = store.read("host_daily_visitor_sketches")
    weekly = daily.groupBy("host", F.date_trunc("week", "event_date").cast("date")
                           .alias("week_start")).agg(
        F.sum("num_hits").alias("num_hits"),
        F.hll_union_agg("visitor_sketch").alias("_sketch"))
    return weekly.select("host", "week_start", "num_hits",
                         F.hll_sketch_estimate("_sketch").alias("approx_visitors"))


# --- history and the daily job --------------------------------------------------

BIT_COLUMNS = [USER, "datelist_int", "date"]
# Tables with a partition per day: its column, and what the report adds up.
DAILY_TABLES = {
    "users_cumulated": ("date", F.size), "user_devices_cumulated": ("date", F.size), "hosts_cumulated": ("date", F.size),
    "users_growth_accounting": ("date", F.size),
    "monthly_user_site_hits": ("date_partition", lambda hits: F.aggregate(
        hits, F.lit(0).cast("bigint"), lambda total, n: total + F.coalesce(n, F.lit(0)))),
}


def _daily_snapshots(activity: DataFrame, keys: list[str], start: dt.date, end: dt.date) -> DataFrame:
    """Each key's active dates so far, for every day from ``start`` to ``end`` since its first."""
    per_key = activity.groupBy(*keys).agg(F.sort_array(F.collect_list("date")).alias("days"))
    spine = F.explode(F.sequence(F.greatest(F.col("days")[0], F.lit(start)), F.lit(end))).alias("date")
    return (per_key.select(*keys, "days", spine)
            .select(*keys, F.filter("days", lambda day: day <= F.col("date")).alias("dates_active"), "date"))


def _months(counts: DataFrame, keys: list[str], values: list[str], fill, kind: str) -> DataFrame:
    """Arrays of 31 daily values per key and month, with the month's ``first_dom``."""
    dated = counts.withColumn("month_start", F.trunc("date", "month")).withColumn("dom", F.dayofmonth("date"))
    return month_arrays(dated, [*keys, "month_start"], dt.date(2000, 1, 31), values, fill, kind)


def web_history_bootstrap(spark: SparkSession, data_dir: str, start=None, end=None, concurrency: int = 4) -> DataFrame:
    """Load all tables of the daily job for the dates from ``start`` to ``end``, so that it can go on from there.

    The events are read once and reduced to one row per user, device, host and
    day, from which every table follows; no table is built from another day of
    itself.  By default all days with events are loaded.  Returns the rows and the
    total length or sum of the lists in each daily table, per date.
    """
    ev = web_events(spark, data_dir)
    end = _resolve_day(ev, end)
    shared_dir(spark)
    base = (ev.where(before_day_end(TS, end)).groupBy(USER, "device_id", "host", utc_date(TS).alias("date"))
            .agg(F.count("*").alias("hits")).checkpoint())
    start = to_date(start if start is not None else base.agg(F.min("date")).first()[0] or end)
    users = base.where(F.col(USER).isNotNull())
    user_days = users.groupBy(USER, "date").agg(F.sum("hits").alias("hits"))
    browsers = (users.select(USER, "device_id", "date").distinct()
                .join(devices(spark, data_dir).select("device_id", "browser_type"), "device_id")
                .select(USER, "browser_type", "date").distinct())
    host_days = base.groupBy("host", "date").agg(F.sum("hits").alias("hit_array"), F.count_distinct(USER).alias("unique_visitors"))
    cumulated = _daily_snapshots(user_days, [USER], start, end)
    month_end = F.least(F.last_day("month_start"), F.lit(end))
    loaded = lambda months, names: months.where(F.last_day("month_start") >= F.lit(start)).select(
        "*", *[F.slice(name, F.lit(1), F.dayofmonth(month_end)).alias(f"{name}_") for name in names]).drop(*names) \
        .withColumnsRenamed({f"{name}_": name for name in names})

    by_day = _months(user_days, [USER], ["hits"], None, "bigint")
    first_day = F.date_add("month_start", F.col("first_dom") - 1)
    to_load = by_day.where((first_day <= F.lit(end)) & (F.last_day("month_start") >= F.lit(start)))
    monthly = (to_load.select(USER, "hits", "month_start", first_day.alias("first_found_date"), F.explode(F.sequence(
        F.greatest(first_day, F.lit(start)), month_end)).alias("date_partition"))
        .withColumn("hit_array", F.slice("hits", F.lit(1), F.dayofmonth("date_partition"))))
    arrays = loaded(_months(user_days, [USER], ["hits"], 0, "double"), ["hits"]).withColumnRenamed("hits", "metric_array") \
        .withColumn("metric_name", F.lit("site_hits"))
    states = growth_accounting(user_days.select(USER, "date"), USER, end, only_end=start == end)
    tables = {
        "users_cumulated": (cumulated, [USER, "dates_active", "date"]),
        "user_datelist_int": (_bits_from(cumulated), BIT_COLUMNS),
        "user_devices_cumulated": (_daily_snapshots(browsers, [USER, "browser_type"], start, end),
                                   [USER, "browser_type", "dates_active", "date"]),
        "hosts_cumulated": (_daily_snapshots(host_days, ["host"], start, end), ["host", "dates_active", "date"]),
        "monthly_user_site_hits": (monthly, MONTHLY_COLUMNS),
        "array_metrics": (arrays, [*ARRAY_METRIC_KEYS, "metric_array"]),
        "host_activity_reduced": (loaded(_months(host_days, ["host"], ["hit_array", "unique_visitors"], 0, "bigint"),
                                         ["hit_array", "unique_visitors"]),
                                  ["host", "month_start", "hit_array", "unique_visitors"]),
        "users_growth_accounting": (states.where(F.col("date") >= F.lit(start)), GROWTH_COLUMNS),
    }
    store = _store(spark, data_dir)

    def load(name: str) -> None:
        rows, columns = tables[name]
        part = next(column for column in ("date", "date_partition", "month_start") if column in columns
                    and (column != "month_start" or name not in DAILY_TABLES))
        store.write(rows.select(*columns), name, partition_by=part, cluster_by=columns[:1])

    with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
        list(pool.map(load, tables))
    return _loaded_days(spark, store, start, end)


def _loaded_days(spark: SparkSession, store: TableStore, start: dt.date, end: dt.date) -> DataFrame:
    """Rows and totals of the daily tables for every date of a range, also those without rows."""
    span = F.explode(F.sequence(F.lit(start), F.lit(end))).alias("date")
    days = spark.range(1).select(F.explode(F.array(*map(F.lit, DAILY_TABLES))).alias("table_name"), F.lit(0).alias("none")) \
        .select("table_name", span, F.lit(0).cast("bigint").alias("num_rows"), F.lit(0).cast("bigint").alias("total"))
    for name, (part, measure) in DAILY_TABLES.items():
        rows = store.read(name)
        if rows is not None:
            lists = "hit_array" if part == "date_partition" else "dates_active"
            days = days.unionByName(rows.where(F.col(part).between(F.lit(start), F.lit(end)))
                                    .groupBy(F.lit(name).alias("table_name"), F.col(part).alias("date"))
                                    .agg(F.count("*").alias("num_rows"), F.sum(measure(lists)).cast("bigint").alias("total")))
    return days.groupBy("table_name", "date").agg(F.sum("num_rows").alias("num_rows"), F.sum("total").alias("total"))


def daily_web_refresh(spark: SparkSession, data_dir: str, day=None,
                      concurrency: int = 4, first_run: bool = True) -> DataFrame:
    """The daily fact job for day D.

    If the day before isn't loaded, it is loaded from history once; with
    ``first_run=False`` the job stops instead, so that a scheduled run never
    rescans history unnoticed.

    Ingests D, then advances every day-keyed table from its D-1 partition and
    all events of D only, as each table's own job does (rows without a url are
    hits, too); each table's D partition is replaced, so a
    rerun or a resumed failed day leaves no duplicates.  The steps do not
    depend on one another (except the bitmap on the date lists), so they are
    submitted from ``concurrency`` threads and Spark runs their jobs side by
    side.  Returns the activity flags of D.
    """
    ev = web_events(spark, data_dir)
    day = _resolve_day(ev, day)
    before = day - dt.timedelta(days=1)
    if _store(spark, data_dir).read_partition("users_growth_accounting", "date", before) is None:
        if not first_run:
            raise ValueError(f"{before} isn't loaded; run web_history_bootstrap up to that day first")
        web_history_bootstrap(spark, data_dir, before, before)
    ingest_web_events(spark, data_dir, day)
    today = ev.where(on_day(TS, day))

    def bits_step():
        cumulated = users_cumulated(spark, data_dir, day, today)
        return user_datelist_bits(spark, data_dir, day, cumulated)

    steps = [bits_step,
             lambda: user_devices_cumulated(spark, data_dir, day, today),
             lambda: hosts_cumulated(spark, data_dir, day, today),
             lambda: monthly_user_site_hits(spark, data_dir, day, today),
             lambda: array_metrics_upsert(spark, data_dir, day, today),
             lambda: host_activity_reduced(spark, data_dir, day, today),
             lambda: growth_accounting_incremental(spark, data_dir, day, today)]
    with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
        results = [f.result() for f in [pool.submit(step) for step in steps]]
    return user_activity_flags(spark, data_dir, day, results[0])
