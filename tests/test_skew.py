"""Operators on input where one key holds a third of all rows (generated here)."""

import datetime as dt

from pyspark.sql import functions as F

from strata.operators.dedupe import dedupe
from strata.operators.funnel import funnel_conversion
from strata.streaming.traffic import sessions, sessions_bucketed

UTC = dt.timezone.utc


def skewed_hits(spark, n=30000):
    """Made-up hits: user 0 holds a third of the rows, the rest spread over 500 users."""
    base = dt.datetime(2023, 1, 1, tzinfo=UTC).timestamp()
    df = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 500 + 1).alias("user_id"),
        F.when(F.col("id") % 7 == 0, F.lit("/signup"))
         .otherwise(F.concat(F.lit("/p"), (F.col("id") % 11).cast("string"))).alias("url"),
        F.lit("h").alias("host"),
        F.timestamp_seconds(F.lit(base) + (F.col("id") * 37) % (3 * 86400)).alias("event_time"))
    return df


def test_funnel_on_a_hot_user(spark):
    df = skewed_hits(spark)
    got = {r.url: (r.num_hits, round(r.conversion_rate, 12)) for r in
           funnel_conversion(df, "user_id", "event_time", "url", "/signup", 0,
                             ["url", "host", "user_id", "event_time"]).collect()}
    pdf = df.distinct().toPandas()
    pdf["day"] = pdf.event_time.dt.date
    last = pdf.groupby(["user_id", "day"]).event_time.transform("max")
    goal = pdf[pdf.url == "/signup"].groupby(["user_id", "day"]).event_time.max()
    pdf = pdf.join(goal.rename("last_goal"), on=["user_id", "day"])
    pdf["counted"] = pdf.event_time < last.loc[pdf.index]
    pdf["converted"] = pdf.event_time < pdf.last_goal
    want = {}
    for url, g in pdf.groupby("url"):
        n, c = int(g.counted.sum()), int(g.converted.sum())
        if n > 0 and c > 0:
            want[url] = (n, round(c / n, 12))
    assert got == want


def test_dedupe_on_a_hot_key(spark):
    df = skewed_hits(spark).withColumn("score", F.col("event_time").cast("long") % 13)
    got = {(r.user_id, r.score) for r in dedupe(df, ["user_id"], ["score"]).collect()}
    pdf = df.toPandas()
    assert {(u, g.score.max()) for u, g in pdf.groupby("user_id")} == got


def test_bucketed_sessions_on_a_hot_key(spark):
    df = skewed_hits(spark).select(F.col("user_id").cast("string").alias("ip"), "host",
                                   F.col("event_time").alias("event_timestamp"))
    a, b = sessions(df, ["ip", "host"]), sessions_bucketed(df, ["ip", "host"])
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
