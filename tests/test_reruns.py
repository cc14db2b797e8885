"""Results depend on the parameters of a run, not on what earlier runs wrote."""

import datetime as dt

from pyspark.sql import functions as F

from strata.operators.tables import unwritten, upsert
from strata.plans import actors, players, web
from strata.sources.store import TableStore


def test_narrow_range_after_a_full_run(spark, sf_small):
    actors.actors_backfill(spark, sf_small)
    years = actors.actors_backfill(spark, sf_small, start=2000, end=2005).agg(F.min("current_year"), F.max("current_year"))
    assert tuple(years.first()) == (2000, 2005)
    players.players_backfill(spark, sf_small)
    assert players.players_backfill(spark, sf_small, end=2015).agg(F.max("current_season")).first()[0] == 2015
    web.user_growth_accounting(spark, sf_small)
    last = web.user_growth_accounting(spark, sf_small, end="2023-02-01").agg(F.max("date")).first()[0]
    assert str(last) == "2023-02-01"


def test_rerun_without_rows_leaves_none(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    rows = spark.createDataFrame([(1, 5), (2, 5)], "id int, day int")
    assert store.write_and_read(rows, "kept", "day", 5, ["id", "day"]).count() == 2
    assert store.write_and_read(rows.limit(0), "kept", "day", 5, ["id", "day"]).count() == 0


def test_upsert_of_a_missing_key_keeps_other_columns(spark):
    target = spark.createDataFrame([(None, "old", 1), ("a", "old", 1)], "k string, name string, v int")
    updates = spark.createDataFrame([(None, "new", 2)], "k string, name string, v int")
    found = {tuple(r) for r in upsert(target, updates, ["k"], ["v"]).collect()}
    assert found == {(None, "old", 2), ("a", "old", 1)}


def test_month_arrays_after_skipped_and_repeated_days(spark, sf_small):
    events = web.web_events(spark, sf_small).where("user_id IS NOT NULL")
    month = events.where("event_time >= '2023-03-01' AND event_time < '2023-04-01'")
    for day in (5, 31, 10):
        due = month.where(F.dayofmonth("event_time") <= day)
        users = web.array_metrics_upsert(spark, sf_small, f"2023-03-{day:02}")
        total = F.aggregate("metric_array", F.lit(0.0), lambda a, b: a + b)
        found = users.agg(F.count("*"), F.sum(total), F.min(F.size("metric_array")), F.max(F.size("metric_array"))).first()
        assert tuple(found) == (due.select("user_id").distinct().count(), due.count(), day, day)


def test_replayed_batch_is_completed_not_repeated(spark):
    batch = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2)], "k string, v int")
    stored = spark.createDataFrame([("a", 1)], "k string, v int")
    assert sorted(tuple(r) for r in unwritten(batch, stored).collect()) == [("a", 1), ("b", 2)]
    assert unwritten(batch, batch).count() == 0


def test_rows_of_the_wrong_type_are_set_apart(spark, tmp_path):
    rows = [("/a", None, "7", "1", "h", "2023-01-02 03:04:05"), ("/b", None, "seven", "1", "h", "2023-01-02 03:04:06"),
            ("", None, "8", "1", "h", "2023-01-03 00:00:00")]   # made up for the test
    columns = ["url", "referrer", "user_id", "device_id", "host", "event_time"]
    spark.createDataFrame(rows, ", ".join(f"{c} string" for c in columns)).write.parquet(f"{tmp_path}/web_events.parquet")
    loaded = web.ingest_web_events(spark, str(tmp_path)).collect()
    assert [(r.url, r.user_id, str(r.event_date)) for r in loaded] == [("/a", 7, "2023-01-02")]
    apart = TableStore.for_source(spark, str(tmp_path)).read("web_events_quarantine").collect()
    assert {(r.url, r.reason) for r in apart} == {("/b", "type:user_id=seven"), ("", "url missing")}


# Events made up for the test.
EVENTS = "url string, referrer string, user_id long, device_id long, host string, event_time timestamp"


def write_events(spark, folder, *rows):
    spark.createDataFrame([(url, None, user, 1, "h", dt.datetime(2023, 1, 2, 12)) for url, user in rows], EVENTS) \
        .coalesce(1).write.mode("overwrite").parquet(f"{folder}/web_events.parquet")


def test_rerun_of_a_day_leaves_nothing_of_the_last_run(spark, tmp_path):
    folder = str(tmp_path)
    found = lambda: [r.url for r in web.ingest_web_events(spark, folder, "2023-01-02").collect()]
    apart = lambda: TableStore.for_source(spark, folder).read("web_events_quarantine").count()
    write_events(spark, folder, ("/a", 1), ("", 2))
    assert (found(), apart()) == (["/a"], 1)
    write_events(spark, folder, ("/a", 1), ("/b", 2))
    assert (sorted(found()), apart()) == (["/a", "/b"], 0)
    write_events(spark, folder, ("", 2))
    assert (found(), apart()) == ([], 1)


def test_changed_input_is_not_answered_from_an_old_table(spark, tmp_path):
    folder = str(tmp_path)
    write_events(spark, folder, ("/a", 1))
    assert web.user_device_rollup(spark, folder).count() == 1
    write_events(spark, folder, ("/a", 1), ("/b", 2))
    assert web.user_device_rollup(spark, folder).count() == 2
