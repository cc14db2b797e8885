"""Edge cases on small hand-built rows, each compared with a brute-force answer."""

import datetime as dt
import hashlib
import json
import random

import pytest
from pyspark.sql import functions as F

from reference_stats import normal_two_sided, t_two_sided
from strata.operators.activity import activity_flags, datelist_to_bits
from strata.operators.contracts import check_contract, conform
from strata.operators.dedupe import dedupe
from strata.operators.funnel import funnel_conversion
from strata.operators.growth import growth_accounting
from strata.operators.reports import classify_by_rules, grouping_sets_report
from strata.operators.scd import scd2_incremental, scd2_streaks
from strata.plans.experiments import bucket_value, variant_of
from strata.plans.web import REFERRER_RULES
from strata.sources.schemas import TRAFFIC_LOG
from strata.streaming.traffic import disjoint_ranges, geo_enrich, parse_records, parsed_events, sessions

UTC = dt.timezone.utc


def test_scd_compares_null_safely(spark):
    rows = spark.createDataFrame(
        [("a", 1, "x"), ("a", 2, None), ("a", 3, "x"), ("b", 1, None), ("b", 2, None),
         ("c", 1, "y"), ("c", 5, "y")],
        "k string, p int, v string")
    runs = {(r.k, r.s, r.e, r.v) for r in scd2_streaks(rows, ["k"], "p", ["v"], "s", "e").collect()}
    assert runs == {("a", 1, 1, "x"), ("a", 2, 2, None), ("a", 3, 3, "x"), ("b", 1, 2, None),
                    ("c", 1, 5, "y")}


def test_scd_incremental_cases(spark):
    history = spark.createDataFrame(
        [("same", "x", 1, 4), ("changed", "x", 2, 4), ("missing", "x", 3, 4),
         ("closed", "x", 1, 2), ("closed", "y", 3, 4)],
        "k string, v string, s int, e int")
    snapshot = spark.createDataFrame(
        [("same", "x"), ("changed", "z"), ("closed", "y"), ("new", None)], "k string, v string")
    out = {(r.k, r.v, r.s, r.e, r.c) for r in
           scd2_incremental(history, snapshot, ["k"], ["v"], 5, "s", "e", "c").collect()}
    assert out == {("same", "x", 1, 5, 5), ("changed", "x", 2, 4, 5), ("changed", "z", 5, 5, 5),
                   ("missing", "x", 3, 4, 5), ("closed", "x", 1, 2, 5), ("closed", "y", 3, 5, 5),
                   ("new", None, 5, 5, 5)}


def test_bitmap_positions_and_flags(spark):
    as_of = dt.date(2023, 3, 31)
    ago = [0, 6, 7, 13, 14, 31, 32]
    dates = [as_of - dt.timedelta(days=k) for k in ago]
    df = spark.createDataFrame([(1, dates, as_of)], "u int, d array<date>, date date")
    row = df.select(datelist_to_bits("d", "date").alias("b")).select(
        "b", *activity_flags("b")).first()
    assert row.b == sum(1 << (31 - k) for k in ago if k <= 31)
    assert (row.l32, row.l7) == (6, 2)
    assert row.dim_is_weekly_active and row.dim_is_active_previous_week


@pytest.mark.parametrize("gap,active,daily,weekly", [
    (1, True, "Retained", "Retained"), (2, True, "Resurrected", "Retained"),
    (7, True, "Resurrected", "Retained"), (8, True, "Resurrected", "Resurrected"),
    (1, False, "Churned", "Retained"), (2, False, "Stale", "Retained"),
    (7, False, "Stale", "Retained"), (8, False, "Stale", "Churned"),
    (9, False, "Stale", "Stale")])
def test_growth_states_by_gap(spark, gap, active, daily, weekly):
    first = dt.date(2023, 1, 1)
    today = first + dt.timedelta(days=gap)
    days = [first, today] if active else [first]
    act = spark.createDataFrame([(1, d) for d in days], "user_id int, date date")
    row = growth_accounting(act, "user_id", today).where(F.col("date") == F.lit(today)).first()
    assert (row.daily_active_state, row.weekly_active_state) == (daily, weekly)


def test_funnel_counts_only_strictly_later_hits(spark):
    t0 = dt.datetime(2023, 1, 1, 10, tzinfo=UTC)

    def s(minutes):
        return t0 + dt.timedelta(minutes=minutes)
    rows = [("/a", "h", 1, s(0)), ("/signup", "h", 1, s(0)),   # same instant: not after
            ("/a", "h", 2, s(0)), ("/signup", "h", 2, s(5)),   # converts
            ("/a", "h", 3, s(0)), ("/a", "h", 3, s(1)),        # follow-up, no goal
            ("/a", "h", 4, s(0)),                              # last hit of the day
            ("/a", "h", 5, s(0)), ("/signup", "h", 5, s(60 * 24))]  # goal next day
    df = spark.createDataFrame(rows, "url string, host string, user_id int, event_time timestamp")
    out = {r.url: (r.num_hits, r.conversion_rate) for r in
           funnel_conversion(df, "user_id", "event_time", "url", "/signup", 0,
                             ["url", "host", "user_id", "event_time"]).collect()}
    assert out == {"/a": (2, 0.5)}


def test_funnel_threshold_is_strict(spark):
    t0 = dt.datetime(2023, 1, 1, tzinfo=UTC)
    rows = [("/a", "h", i, t0) for i in range(3)] + [("/signup", "h", i, t0 + dt.timedelta(1 / 24))
                                                     for i in range(3)]
    df = spark.createDataFrame(rows, "url string, host string, user_id int, event_time timestamp")
    assert funnel_conversion(df, "user_id", "event_time", "url", "/signup", 3).count() == 0
    assert funnel_conversion(df, "user_id", "event_time", "url", "/signup", 2).count() == 1


def test_grouping_sets_tell_real_null_from_rollup(spark):
    df = spark.createDataFrame([("chrome", None), ("chrome", "ios"), (None, "ios")],
                               "browser string, os string")
    out = grouping_sets_report(df, [["os", "browser"], ["browser"]],
                               {("os", "browser"): "both", ("browser",): "browser"},
                               [F.count(F.lit(1)).alias("n")])
    got = {(r.aggregation_level, r.os, r.browser, r.n) for r in out.collect()}
    assert got == {("both", "unknown", "chrome", 1), ("both", "ios", "chrome", 1),
                   ("both", "ios", "unknown", 1), ("browser", "(overall)", "chrome", 2),
                   ("browser", "(overall)", "unknown", 1)}


def test_referrer_rules_first_match_and_pass_through(spark):
    df = spark.createDataFrame([("https://www.reddit.com/r/x",), (None,), ("",),
                                ("https://www.google.com/",), ("https://example.org/",)], "r string")
    out = [r.c for r in df.select(classify_by_rules("r", REFERRER_RULES).alias("c")).collect()]
    assert out == ["Twitter", None, "", "Google", "https://example.org/"]


def test_dedupe_picks_by_order_then_remaining_columns(spark):
    df = spark.createDataFrame([("k", None, "z"), ("k", 1.0, "a"), ("k", 1.0, "b"),
                                ("j", None, "a"), ("j", None, "b")], "k string, pts double, x string")
    out = {(r.k, r.pts, r.x) for r in dedupe(df, ["k"], ["pts"]).collect()}
    assert out == {("k", 1.0, "b"), ("j", None, "b")}


def test_contract_counts_every_rule_and_splits_rows(spark):
    df = spark.createDataFrame([("a", 2000, 10.0), ("a", 2000, 12.0), (None, 2000, 1.0),
                                ("b", 1900, -1.0)], "name string, season int, pts double")
    counts, quarantine, clean = check_contract(df, ["name", "season"], ["name", "season"],
                                               {"season": (1946, 2100), "pts": (0, None)})
    got = {(r.rule, r.column): r.bad_rows for r in counts.collect()}
    assert got == {("not_null", "name"): 1, ("not_null", "season"): 0,
                   ("unique", "name+season"): 2, ("range", "season"): 1, ("range", "pts"): 1}
    assert quarantine.count() == 4 and clean.count() == 0


def test_conform_rejects_values_that_do_not_fit(spark):
    from pyspark.sql import types as T
    df = spark.createDataFrame([("12", "x"), ("1.5e3", "y"), ("abc", None)], "a string, b string")
    schema = T.StructType([T.StructField("a", T.LongType()), T.StructField("b", T.StringType())])
    errors = [r._type_errors for r in conform(df, schema).collect()]
    assert errors == [[], ["a=1.5e3"], ["a=abc"]]


def _log(spark, values):
    # Broker records made up for the test.
    t = dt.datetime(2023, 3, 1, tzinfo=UTC)
    return spark.createDataFrame([(i, 0, t, v) for i, v in enumerate(values)], TRAFFIC_LOG)


def test_parse_keeps_only_objects_with_millisecond_utc_time(spark):
    log = _log(spark, [
        '{"url": "/", "host": "h", "ip": "1.2.3.4", "event_time": "2023-03-01T00:00:01.123Z"}',
        '{"url": "/", "event_time": "2023-03-01T00:00:01Z"}',
        '{"url": "/", "event_time": "2023-03-01T00:00:01.12',
        '', None, '[1, 2]', '{"url": "/"}'])
    reasons = [r._bad for r in parse_records(log).orderBy("record_offset").collect()]
    assert reasons[0] is None and all(r is not None for r in reasons[1:])
    row = parsed_events(log).first()
    assert row.event_timestamp.replace(tzinfo=None) == dt.datetime(2023, 3, 1, 0, 0, 1, 123000)
    assert row.referrer is None and row.headers is None


def test_sessions_split_only_on_gaps_longer_than_five_minutes(spark):
    t0 = dt.datetime(2023, 3, 1, tzinfo=UTC)
    times = [t0, t0 + dt.timedelta(minutes=5), t0 + dt.timedelta(minutes=10, milliseconds=1)]
    df = spark.createDataFrame([("1.1.1.1", "h", t) for t in times] + [(None, "h", t0)],
                               "ip string, host string, event_timestamp timestamp")
    out = sorted((r.num_events, r.session_end - r.session_start)
                 for r in sessions(df, ["ip", "host"]).collect())
    assert out == [(1, dt.timedelta(minutes=5)), (2, dt.timedelta(minutes=10))]


RANGES = "ip_from bigint, ip_to bigint, country_code string, region_name string, city_name string"


def test_geo_enrich_lookup_and_misses(spark):
    ranges = spark.createDataFrame([(16777216, 33554431, "AA", None, "Town")], RANGES)
    events = spark.createDataFrame([("1.2.3.4",), ("2.0.0.1",), ("not an ip",), (None,)],
                                   "ip string")
    out = [r.geodata for r in geo_enrich(events, disjoint_ranges(ranges)).orderBy(F.col("ip").asc_nulls_last())
           .collect()]
    assert out == ['{"country":"AA","state":"","city":"Town"}', "{}", "{}", "{}"]


def test_every_address_gets_its_narrowest_range(spark):
    draw = random.Random(2)
    ranges = [(low, low + draw.choice([0, 3, 40, 70_000, 200_000]), f"C{k}", None, "")
              for k, low in enumerate(draw.randrange(300_000) for _ in range(40))]
    addresses = sorted({draw.randrange(600_000) for _ in range(500)} | {r[0] for r in ranges} | {r[1] for r in ranges})
    expected = []
    for at in addresses:
        over = [(high - low, low, name) for low, high, name, _, _ in ranges if low <= at <= high]
        expected.append(min(over)[2] if over else None)
    events = spark.createDataFrame([(at, ".".join(str(at >> k & 255) for k in (24, 16, 8, 0))) for at in addresses],
                                   "at bigint, ip string")
    rows = geo_enrich(events, disjoint_ranges(spark.createDataFrame(ranges, RANGES))).orderBy("at").collect()
    assert [json.loads(row.geodata).get("country") for row in rows] == expected


def test_variant_assignment_matches_md5_by_hand(spark):
    ids = [0, 1, 42, 2 ** 62, -7]
    df = spark.createDataFrame([(i,) for i in ids], "user_id bigint")
    got = df.select("user_id", bucket_value("user_id", "exp").alias("u"),
                    variant_of(bucket_value("user_id", "exp"), ["a", "b"], [0.3, 0.7]).alias("v"))
    for r in got.collect():
        u = int(hashlib.md5(f"exp:{r.user_id}".encode()).hexdigest()[:8], 16) / 2 ** 32
        assert r.u == pytest.approx(u, abs=1e-15)
        assert r.v == ("a" if u < 0.3 else "b")


def test_p_values_known_points():
    assert normal_two_sided(1.959963985) == pytest.approx(0.05, abs=1e-7)
    assert t_two_sided(2.228138852, 10) == pytest.approx(0.05, abs=1e-7)
    assert t_two_sided(0.0, 5) == pytest.approx(1.0)


def test_jvm_p_values_match_the_reference(spark):
    from strata.functions.stats import two_sided_p_value
    cases = [(z, None) for z in (0.0, 0.3, 1.0, 1.959963985, 3.5, -2.2, 6.0)]
    cases += [(t, d) for t in (0.0, 0.5, 2.228138852, -3.1, 8.0) for d in (1.0, 2.5, 10.0, 287.3)]
    df = spark.createDataFrame(cases, "s double, d double")
    for r in df.select("s", "d", two_sided_p_value(F.col("s"), F.col("d")).alias("p")).collect():
        want = normal_two_sided(r.s) if r.d is None else t_two_sided(r.s, r.d)
        assert r.p == pytest.approx(want, rel=1e-6, abs=1e-9)


def test_bitmap_without_the_as_of_day(spark):
    as_of = dt.date(2023, 3, 31)
    ago = [0, 1, 31, 32, 33]
    df = spark.createDataFrame([(1, [as_of - dt.timedelta(days=k) for k in ago], as_of)],
                               "u int, d array<date>, date date")
    bits = df.select(datelist_to_bits("d", "date", include_as_of=False).alias("b")).first().b
    assert bits == sum(1 << (32 - k) for k in ago if 1 <= k <= 32)


def test_contract_enum_rule(spark):
    df = spark.createDataFrame([("star",), ("good",), ("great",), (None,)], "tier string")
    counts, quarantine, clean = check_contract(df, [], [], {}, {"tier": ["star", "good"]})
    assert {(r.rule, r.column): r.bad_rows for r in counts.collect()} == {("enum", "tier"): 1}
    assert clean.count() == 3


def test_store_append_and_partition_overwrite(spark, tmp_path):
    from strata.sources.store import TableStore
    store = TableStore(spark, str(tmp_path))
    day1 = spark.createDataFrame([(1, "a"), (2, "a")], "v int, p string")
    store.write(day1, "t", partition_by="p")
    store.write(spark.createDataFrame([(3, "b")], "v int, p string"), "t", partition_by="p",
                mode="append")
    store.write(spark.createDataFrame([(9, "a")], "v int, p string"), "t", partition_by="p")
    assert sorted((r.v, r.p) for r in store.read("t").collect()) == [(3, "b"), (9, "a")]
    assert store.read_partition("t", "p", "zzz") is None
