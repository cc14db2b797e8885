"""Stream jobs: restarts from the checkpoint, republished JSON, quarantine."""

import json
import random

import pytest
from pyspark.sql import functions as F

from strata.plans import traffic
from strata.sources.schemas import TRAFFIC_LOG
from strata.sources.tables import read_table
from strata.streaming.traffic import parse_records, read_log_stream, sessions, window_counts


def test_restart_neither_loses_nor_repeats(spark, sf_small):
    first = traffic.process_traffic_stream(spark, sf_small, run="restart-check")
    n_first = first.count()
    again = traffic.process_traffic_stream(spark, sf_small, run="restart-check")
    assert again.count() == n_first
    assert again.select("record_offset").distinct().count() == n_first
    good = parse_records(read_table(spark, sf_small, "traffic_log")).where(F.col("_bad").isNull())
    assert n_first == good.count()


def test_resumed_windows_count_what_arrived_since(spark, sf_small, tmp_path):
    log = read_table(spark, sf_small, "traffic_log").orderBy("record_offset")
    middle = log.approxQuantile("record_offset", [0.5], 0)[0]
    folder = str(tmp_path / "traffic_log.parquet")
    log.where(F.col("record_offset") <= middle).repartition(2).write.parquet(folder)
    before = traffic.host_hits_5min(spark, str(tmp_path), run="resumed").agg(F.sum("num_hits")).first()[0]
    log.where(F.col("record_offset") > middle).coalesce(1).write.mode("append").parquet(folder)
    after = traffic.host_hits_5min(spark, str(tmp_path), run="resumed").agg(F.sum("num_hits")).first()[0]
    good = parse_records(log).where(F.col("_bad").isNull()).count()
    assert before < after and after > 0.9 * good      # the last windows are still open


@pytest.fixture(scope="module")
def deliveries(spark, sf_small, tmp_path_factory):
    """The log in small files in a random order, some records twice: late, repeated and early copies."""
    draw = random.Random(4)
    rows = read_table(spark, sf_small, "traffic_log").collect()
    rows += [row for row in rows if draw.random() < 0.1]
    draw.shuffle(rows)
    schema = read_table(spark, sf_small, "traffic_log").schema
    folder = tmp_path_factory.mktemp("log")
    for k in range(4):
        part = [tuple(row) for row in rows[k::4]]
        spark.createDataFrame(part, schema).coalesce(1).write.parquet(str(folder / f"part{k}"))
    return rows, schema, str(folder / "*")


def multiset(df):
    return sorted(map(repr, df.collect()))


def test_landing_is_the_same_in_any_delivery(spark, sf_small, deliveries):
    rows, schema, folder = deliveries
    parsed = parse_records(spark.createDataFrame(rows, schema)).where("_bad IS NULL")
    expected = {row["value"]: row["least"] for row in
                parsed.groupBy("value").agg(F.min("record_offset").alias("least")).collect()}
    landed = traffic.traffic_landing_daily(spark, sf_small, run="landing",
                                           log=read_log_stream(spark, folder, files_per_batch=1))
    assert sorted(row["record_offset"] for row in landed.collect()) == sorted(expected.values())
    assert landed.where("event_date <> to_date(event_timestamp)").isEmpty()
    again = traffic.traffic_landing_daily(spark, sf_small, run="landing", log=read_log_stream(spark, folder))
    assert multiset(again) == multiset(landed)


def test_late_records_count_in_windows_and_sessions(spark, sf_small, deliveries):
    rows, schema, folder = deliveries
    events = parse_records(spark.createDataFrame(rows, schema)).where("_bad IS NULL")
    stream = lambda: read_log_stream(spark, folder, files_per_batch=1)
    hits = traffic.host_hits_5min(spark, sf_small, log=stream())
    assert multiset(hits) == multiset(window_counts(events, ["host"]))
    found = traffic.ip_host_sessions(spark, sf_small, log=stream())
    assert multiset(found) == multiset(sessions(events, ["ip", "host"]))


def test_text_after_the_object_is_rejected(spark):
    good = '{"event_time":"2023-03-01T00:00:00.000Z"}'   # records made up for the test
    values = [good, f" {good}\n", f"{good} trailing", f"{good}{good}", f"{good}]", f"{good},0] x", f"[{good}]", good[:-1]]
    log = spark.createDataFrame([(k, 0, None, value) for k, value in enumerate(values)], TRAFFIC_LOG)
    assert [row["record_offset"] for row in parse_records(log).where("_bad IS NULL").collect()] == [0, 1]


def test_json_records_round_trip(spark, sf_small):
    out = traffic.traffic_to_json_topic(spark, sf_small)
    parsed = {r.record_offset: r for r in traffic.parsed_log(spark, sf_small).collect()}
    rows = out.collect()
    assert len(rows) == len(parsed)
    for r in rows:
        value = json.loads(r.value)
        src = parsed[r.record_offset]
        assert set(value) == {"url", "referrer", "user_agent", "host", "ip", "headers",
                              "event_timestamp"}
        for key in ("url", "referrer", "user_agent", "host", "ip", "headers"):
            assert value[key] == getattr(src, key)
        assert value["event_timestamp"] == src.event_timestamp.strftime(
            "%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z"


def test_bad_records_are_quarantined_with_their_offset(spark, odd_dir):
    parsed = traffic.parse_traffic_stream(spark, odd_dir)
    raw = read_table(spark, odd_dir, "traffic_log")
    bad = parse_records(raw).where(F.col("_bad").isNotNull()).count()
    assert parsed.count() + bad == raw.count()


def test_windows_over_another_stream_of_the_log(spark, sf_small, tmp_path):
    read_table(spark, sf_small, "traffic_log").limit(100).write.parquet(str(tmp_path / "topic"))
    hits = traffic.host_hits_5min(spark, sf_small, log=read_log_stream(spark, str(tmp_path / "topic")))
    copied = spark.read.parquet(str(tmp_path / "topic"))
    assert hits.agg(F.sum("num_hits")).first()[0] == parse_records(copied).where("_bad IS NULL AND host IS NOT NULL").count()
