"""Physical plan shape: pushdown, co-bucketed joins, no Python in the hot path."""

import datetime as dt

from pyspark.sql import functions as F

from strata.functions.dates import on_day
from strata.operators.layout import file_stats, write_sorted
from strata.plans import matches, web
from strata.sources.tables import read_table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_and_columns_reach_the_scan(spark, sf_small):
    events = read_table(spark, sf_small, "web_events")
    df = events.where(on_day("event_time", dt.date(2023, 3, 5))).select("user_id")
    plan = plan_of(df)
    assert "PushedFilters: [IsNotNull(event_time), GreaterThanOrEqual(event_time" in plan
    assert "ReadSchema: struct<user_id:bigint,event_time:timestamp>" in plan


def test_bucketed_match_join_has_no_shuffle(spark, sf_small):
    plan = plan_of(matches.match_bucketed_join(spark, sf_small))
    assert "SortMergeJoin" in plan
    assert "Exchange" not in plan


def test_star_join_only_broadcasts_the_medal_list(spark, sf_small):
    plan = plan_of(matches.match_star_join(spark, sf_small))
    assert "Exchange hashpartitioning" not in plan
    assert "BroadcastExchange" in plan


def test_bitmaps_need_no_join(spark, sf_small):
    cumulated = web.users_cumulated(spark, sf_small)
    bits = cumulated.select("user_id", F.lit(1).alias("x"))
    assert "Join" not in plan_of(web._bits_from(cumulated)) and bits.count() >= 0


def test_star_join_keeps_its_setting_to_itself(spark, sf_small):
    name = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(name)
    matches.match_star_join(spark, sf_small)
    assert spark.conf.get(name) == before


def test_few_files_per_partition(spark, tmp_path):
    rows = spark.range(4000, numPartitions=16).selectExpr("id", "id % 5 AS day")
    write_sorted(rows, str(tmp_path / "t"), "day", ["id"])
    assert file_stats(spark, str(tmp_path / "t"), "t").first().num_files == 5


def test_funnel_reads_the_events_once(spark, sf_small):
    report = web.url_funnel_conversion(spark, sf_small)
    report.collect()
    final = plan_of(report).split("Initial Plan")[0]
    assert final.count("FileScan") == 1 and "ReusedExchange" in final
