"""What users bring: revenue and cost per acquisition channel and per experiment cell."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.dates import utc_date
from strata.operators.reports import classify_by_rules
from strata.plans.experiments import CELLS, EXPERIMENT, GOAL_PATH, WEIGHTS, bucket_value, variant_of
from strata.plans.web import REFERRER_RULES
from strata.sources.tables import read_table


def known_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "web_events").where("user_id IS NOT NULL AND event_time IS NOT NULL")


def amount(*kinds: str) -> Column:
    """The sum of the entries of these types; a missing amount counts as 0."""
    return F.sum(F.when(F.col("entry_type").isin(*kinds), F.coalesce("amount_cents", F.lit(0))).otherwise(0))


def acquisition_channel_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel of the users' first hit: users, sign-ups, revenue and profit.

    Of several hits at a user's first moment, the smallest known referrer counts,
    so the result doesn't depend on the order of rows.  Hits and ledger entries
    are each reduced to one row per user before they meet.
    """
    users = known_hits(spark, data_dir).groupBy("user_id").agg(
        F.min(F.struct("event_time", F.col("referrer").isNull().alias("unknown"), "referrer"))["referrer"].alias("referrer"),
        F.max((F.coalesce("url", F.lit("")) == GOAL_PATH).cast("bigint")).alias("signed_up"))
    ledger = read_table(spark, data_dir, "ledger_entries").where("user_id IS NOT NULL").groupBy("user_id").agg(
        amount("revenue").alias("revenue"), amount("cost").alias("cost"))
    joined = users.join(ledger, "user_id", "left").fillna(0, ["revenue", "cost"])
    sums = joined.groupBy(classify_by_rules("referrer", REFERRER_RULES).alias("channel")).agg(
        F.count("*").alias("num_users"), F.sum("signed_up").alias("signed_up_users"), F.sum("revenue").alias("revenue_cents"),
        F.sum(F.col("revenue") - F.col("cost")).alias("profit_cents"))
    return sums.withColumn("profit_per_user", F.col("profit_cents") / F.col("num_users"))


def experiment_daily_kpis(spark: SparkSession, data_dir: str, experiment: str = EXPERIMENT,
                          cells: list[str] | None = None, weights: list[float] | None = None) -> DataFrame:
    """Growth and profit of each cell of an experiment, day by day on a full calendar.

    Only what users earn or cost from their first hit on counts.  New users,
    active users and profit are summed per cell and day before the running
    totals, which thus order a few rows per cell.
    """
    cells, weights = cells or CELLS, weights or WEIGHTS
    variant = variant_of(bucket_value("user_id", experiment), cells, weights).alias("variant")
    days = known_hits(spark, data_dir).groupBy("user_id", utc_date("event_time").alias("date")) \
        .agg(F.min("event_time").alias("first"))
    exposed = days.groupBy("user_id").agg(F.min("first").alias("exposed"))
    entries = read_table(spark, data_dir, "ledger_entries").where("user_id IS NOT NULL AND entry_time IS NOT NULL")
    counted = entries.join(exposed, "user_id").where("entry_time >= exposed")
    signed = F.when(F.col("entry_type") == "revenue", F.col("amount_cents")).when(
        F.col("entry_type") == "cost", -F.col("amount_cents"))
    fact = lambda rows, date, **measures: rows.groupBy(variant, date.alias("date")).agg(
        *[measures.get(name, F.lit(0).cast("bigint")).alias(name) for name in ("new_users", "active_users", "profit_cents")])
    facts = (fact(days, F.col("date"), active_users=F.count("*"))
             .unionByName(fact(exposed, utc_date("exposed"), new_users=F.count("*")))
             .unionByName(fact(counted, utc_date("entry_time"), profit_cents=F.coalesce(F.sum(signed), F.lit(0)))))
    daily = facts.groupBy("variant", "date").agg(*[F.sum(name).alias(name) for name in facts.columns[2:]])
    calendar = (daily.agg(F.min("date").alias("first"), F.max("date").alias("last")).where("first IS NOT NULL")
                .select(F.explode(F.sequence("first", "last")).alias("date"))
                .select(F.explode(F.array(*map(F.lit, cells))).alias("variant"), "date"))
    full = calendar.join(daily, ["variant", "date"], "left").fillna(0)
    so_far = Window.partitionBy("variant").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    users = F.sum("new_users").over(so_far)
    return full.select("variant", "date", "new_users", users.alias("exposed_users"), "active_users", "profit_cents",
                       F.try_divide(F.sum("profit_cents").over(so_far), users).alias("profit_per_user"))
