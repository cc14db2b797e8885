"""Loading the history of the daily web tables equals running the jobs day by day."""

import pytest
from pyspark.sql import functions as F

from strata.plans import web
from strata.sources.store import TableStore

JOBS = {"users_cumulated": web.users_cumulated, "user_devices_cumulated": web.user_devices_cumulated,
        "hosts_cumulated": web.hosts_cumulated, "monthly_user_site_hits": web.monthly_user_site_hits,
        "users_growth_accounting": web.growth_accounting_incremental, "array_metrics": web.array_metrics_upsert,
        "host_activity_reduced": web.host_activity_reduced, "user_datelist_int": web.user_datelist_bits}


def copied(spark, source, target):
    """The same raw tables in a folder of their own, and so with tables of their own."""
    for name in ("web_events", "devices"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{target}/{name}.parquet")
    return str(target)


def rows(df):
    return sorted(map(repr, df.collect()))


def test_history_equals_the_daily_jobs(spark, odd_dir, tmp_path):
    loaded, daily = copied(spark, odd_dir, tmp_path / "a"), copied(spark, odd_dir, tmp_path / "b")
    report = web.web_history_bootstrap(spark, loaded, "2023-02-25", "2023-03-02")
    assert report.count() == 5 * 6
    store = TableStore.for_source(spark, loaded)
    for name, job in JOBS.items():
        expected = job(spark, daily, "2023-03-02")
        part = next(c for c in ("date", "date_partition", "month_start") if c in expected.columns
                    and (c != "month_start" or name != "monthly_user_site_hits"))
        value = expected.agg(F.max(part)).first()[0]
        assert rows(store.read_partition(name, part, value, expected.columns)) == rows(expected), name
    totals = {(r.table_name, str(r.date)): (r.num_rows, r.total) for r in report.collect()}
    assert totals["users_cumulated", "2023-02-28"] == totals["users_growth_accounting", "2023-02-28"]


def test_daily_job_continues_from_history(spark, sf_small, tmp_path):
    data = copied(spark, sf_small, tmp_path)
    with pytest.raises(ValueError, match="2023-03-04"):
        web.daily_web_refresh(spark, data, "2023-03-05", first_run=False)
    web.web_history_bootstrap(spark, data, "2023-03-03", "2023-03-04")
    flags = web.daily_web_refresh(spark, data, "2023-03-05", first_run=False)
    assert rows(flags) == rows(web.user_activity_flags(spark, sf_small, "2023-03-05"))
