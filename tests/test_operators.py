"""Operators not covered by a registered query: files, writes, maps, options."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.tiers import SCORING_DEFAULT, SCORING_TIERS, classify_tiers
from strata.operators.activity import activity_map
from strata.operators.funnel import funnel_conversion
from strata.operators.layout import file_stats
from strata.operators.reports import leaders, rolling_metrics
from strata.operators.tables import upsert, write_partitioned
from strata.sources.files import load_csv


def test_classify_tiers_thresholds_are_strict(spark):
    df = spark.createDataFrame([(20.0,), (20.1,), (15.0,), (10.5,), (None,)], "pts double")
    out = [r.tier for r in classify_tiers(df, "pts", SCORING_TIERS, SCORING_DEFAULT).collect()]
    assert out == ["good", "star", "average", "average", "bad"]


def test_load_csv_declared_and_text(spark, tmp_path):
    path = tmp_path / "maps.csv"
    path.write_text("mapid,name,size\nm1,Alpha,3\nm2,,\n")
    typed = load_csv(spark, str(path), T.StructType([
        T.StructField("mapid", T.StringType()), T.StructField("name", T.StringType()),
        T.StructField("size", T.IntegerType())]))
    assert [tuple(r) for r in typed.orderBy("mapid").collect()] == [("m1", "Alpha", 3),
                                                                    ("m2", None, None)]
    text = load_csv(spark, str(path), all_strings=True)
    assert dict(text.dtypes)["size"] == "string"


def test_write_partitioned_replaces_only_present_partitions(spark, tmp_path):
    path = str(tmp_path / "t")
    rows = spark.createDataFrame([(dt.date(2021, 5, 1), 1), (dt.date(2022, 5, 1), 2)],
                                 "d date, v int")
    write_partitioned(rows, path, "year", F.year("d"))
    write_partitioned(rows.where("v = 2").withColumn("v", F.lit(3)), path, "year", F.year("d"),
                      mode="overwrite")
    got = sorted((r.year, r.v) for r in spark.read.parquet(path).collect())
    assert got == [(2021, 1), (2022, 3)]
    stats = file_stats(spark, path, "t").first()
    assert stats.num_files >= 2 and stats.total_bytes > 0


def test_keyed_upsert(spark):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "k int, name string, v int")
    updates = spark.createDataFrame([(2, "B", 21), (3, "c", 30)], "k int, name string, v int")
    out = sorted(tuple(r) for r in upsert(target, updates, ["k"], ["v"]).collect())
    assert out == [(1, "a", 10), (2, "b", 21), (3, "c", 30)]


def test_activity_map_by_browser(spark):
    rows = spark.createDataFrame([(1, "chrome", [dt.date(2023, 1, 1)]),
                                  (1, None, [dt.date(2023, 1, 2)])],
                                 "user_id int, browser_type string, dates_active array<date>")
    m = activity_map(rows, ["user_id"], "browser_type").first().dates_active
    assert m == {"chrome": [dt.date(2023, 1, 1)], "null": [dt.date(2023, 1, 2)]}


def test_funnel_terminal_hits_option(spark):
    t0 = dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)
    rows = [("/a", 1, t0), ("/signup", 1, t0 + dt.timedelta(minutes=1)), ("/a", 2, t0)]
    df = spark.createDataFrame(rows, "url string, user_id int, event_time timestamp")
    plain = funnel_conversion(df, "user_id", "event_time", "url", "/signup", 0).first()
    whole = funnel_conversion(df, "user_id", "event_time", "url", "/signup", 0,
                              include_terminal=True).where("url = '/a'").first()
    assert (plain.num_hits, plain.conversion_rate) == (1, 1.0)
    assert (whole.num_hits, whole.conversion_rate) == (2, 0.5)


def test_rolling_day_frames_skip_missing_days(spark):
    days = [dt.date(2023, 1, d) for d in (1, 2, 9, 10)]
    df = spark.createDataFrame([("r", "u", d, 1) for d in days],
                               "referrer string, url string, event_date date, count bigint")
    rows = rolling_metrics(df, ["referrer", "url"], "event_date", "count", 0, frame="days") \
        .orderBy("event_date").collect()
    assert [r.weekly_rolling_count for r in rows] == [1, 2, 1, 2]
    assert [r.previous_weekly_rolling_count for r in rows] == [None, None, 2, 2]
    by_rows = rolling_metrics(df, ["referrer", "url"], "event_date", "count", 0) \
        .orderBy("event_date").collect()
    assert [r.weekly_rolling_count for r in by_rows] == [1, 2, 3, 4]


def test_leaders_per_level(spark):
    report = spark.createDataFrame(
        [("team", "A", 5.0), ("team", "B", 7.0), ("player", "x", 9.0), ("player", "y", 9.0)],
        "aggregation_level string, name string, v double")
    got = {(r.aggregation_level, r.name) for r in
           leaders(report, "aggregation_level", ["v"], ["name"]).collect()}
    assert got == {("team", "B"), ("player", "x")}
