"""Experiments and KPIs over web events: stable assignment, conversion, readout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.dates import utc_date
from strata.functions.stats import two_sided_p_value
from strata.sources.tables import read_table

EXPERIMENT = "signup_button"
CELLS = ["control", "treatment"]
WEIGHTS = [0.5, 0.5]
GOAL_PATH = "/signup"
REVENUE_PER_CONVERSION = 20.0
COST_PER_HIT = 0.01


def bucket_value(unit: str, experiment: str) -> Column:
    """A number in [0, 1) fixed by the experiment and the unit id: the first 8 hex
    digits of MD5(experiment + ':' + id), unsigned, over 2^32."""
    text = F.concat(F.lit(f"{experiment}:"), F.col(unit).cast("string"))
    return (F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double")
            / F.lit(4294967296.0))


def variant_of(u: Column, cells: list[str], weights: list[float]) -> Column:
    """First cell whose cumulative weight exceeds ``u``."""
    expr, total = None, 0.0
    for cell, weight in zip(cells, weights):
        total += weight
        cond = u < F.lit(total)
        expr = F.when(cond, F.lit(cell)) if expr is None else expr.when(cond, F.lit(cell))
    return expr.otherwise(F.lit(cells[-1]))


def assign_variants_to(units: DataFrame, unit: str, experiment: str = EXPERIMENT,
                       cells: list[str] | None = None, weights: list[float] | None = None
                       ) -> DataFrame:
    """Attach a stable cell to each unit: same inputs, same cell, in any process."""
    cells, weights = cells or CELLS, weights or WEIGHTS
    u = bucket_value(unit, experiment)
    return units.select(unit, F.lit(experiment).alias("experiment"),
                        variant_of(u, cells, weights).alias("variant"),
                        u.alias("bucket_value"))


def assign_variants(spark: SparkSession, data_dir: str, experiment: str = EXPERIMENT,
                    cells: list[str] | None = None, weights: list[float] | None = None
                    ) -> DataFrame:
    """One cell per distinct known user of the web events."""
    users = read_table(spark, data_dir, "web_events").where(F.col("user_id").isNotNull()) \
        .select("user_id").distinct()
    return assign_variants_to(users, "user_id", experiment, cells, weights)


def _per_user(spark, data_dir, experiment, cells, weights) -> DataFrame:
    """Per user: cell, hits, and whether the goal was hit after first exposure.

    The cell is a pure function of the user id, so it is computed after the
    per-user aggregate instead of joining an assignment table.
    """
    ev = read_table(spark, data_dir, "web_events").where(F.col("user_id").isNotNull())
    users = ev.groupBy("user_id").agg(
        F.min("event_time").alias("_exposed"),
        F.max(F.when(F.col("url") == GOAL_PATH, F.col("event_time"))).alias("_last_goal"),
        F.count(F.lit(1)).alias("hits"))
    cells, weights = cells or CELLS, weights or WEIGHTS
    return users.select(
        "user_id", variant_of(bucket_value("user_id", experiment), cells, weights).alias("variant"),
        F.coalesce(F.col("_last_goal") > F.col("_exposed"), F.lit(False)).cast("int")
        .alias("converted"),
        F.col("hits").cast("double").alias("hits"))


def experiment_conversion(spark: SparkSession, data_dir: str, experiment: str = EXPERIMENT,
                          cells: list[str] | None = None, weights: list[float] | None = None
                          ) -> DataFrame:
    """Exposed users, converters and conversion rate per cell."""
    users = _per_user(spark, data_dir, experiment, cells, weights)
    return users.groupBy("variant").agg(
        F.count(F.lit(1)).alias("exposed_users"),
        F.sum("converted").cast("bigint").alias("converted_users"),
        (F.sum("converted") / F.count(F.lit(1))).alias("conversion_rate"))


def experiment_readout(spark: SparkSession, data_dir: str, experiment: str = EXPERIMENT,
                       cells: list[str] | None = None, weights: list[float] | None = None,
                       control: str = "control") -> DataFrame:
    """Lift and significance of each cell against control.

    ``converted`` (leading metric) uses the pooled two-proportion z test,
    ``hits`` (lagging metric) Welch's t test; p-values are two-sided.
    """
    users = _per_user(spark, data_dir, experiment, cells, weights)
    long = users.select("variant", F.explode(F.array(
        F.struct(F.lit("converted").alias("metric"), F.col("converted").cast("double").alias("x")),
        F.struct(F.lit("hits").alias("metric"), F.col("hits").alias("x")))).alias("m")) \
        .select("variant", "m.metric", "m.x")
    stats = long.groupBy("metric", "variant").agg(
        F.count(F.lit(1)).alias("n"), F.avg("x").alias("mean"),
        F.var_samp("x").alias("var"))
    # Control's figures beside every cell: a window over the (tiny) per-cell
    # table, so the per-user aggregate is computed once, not once per side.
    by_metric = Window.partitionBy("metric")
    is_control = F.col("variant") == control
    cells_ = stats.select(
        "*", *[F.max(F.when(is_control, F.col(c))).over(by_metric).alias(f"control_{c}")
               for c in ("n", "mean", "var")]
    ).where(~is_control & F.col("control_n").isNotNull())
    n1, m1, v1 = F.col("n"), F.col("mean"), F.col("var")
    n2, m2, v2 = F.col("control_n"), F.col("control_mean"), F.col("control_var")
    pooled = (n1 * m1 + n2 * m2) / (n1 + n2)
    z = F.try_divide(m1 - m2, F.sqrt(pooled * (1 - pooled) * (1.0 / n1 + 1.0 / n2)))
    se2 = v1 / n1 + v2 / n2
    t = F.try_divide(m1 - m2, F.sqrt(se2))
    dof = F.try_divide(se2 * se2,
                       (v1 / n1) * (v1 / n1) / (n1 - 1) + (v2 / n2) * (v2 / n2) / (n2 - 1))
    is_rate = F.col("metric") == "converted"
    stat = F.when(is_rate, z).otherwise(t)
    out = cells_.select(
        "metric", "variant", "n", "mean", "control_n", "control_mean",
        F.try_divide(m1 - m2, m2).alias("lift"), stat.alias("statistic"),
        F.when(is_rate, F.lit(None).cast("double")).otherwise(dof).alias("_dof"))
    return out.select("metric", "variant", "n", "mean", "control_n", "control_mean", "lift",
                      "statistic", two_sided_p_value(F.col("statistic"), F.col("_dof"))
                      .alias("p_value"))


def kpi_rollup(spark: SparkSession, data_dir: str, goal: str = GOAL_PATH,
               revenue_per_conversion: float = REVENUE_PER_CONVERSION,
               cost_per_hit: float = COST_PER_HIT) -> DataFrame:
    """Monthly business KPIs per host and overall (``host`` NULL with level 'overall').

    Engagement: active users, hits, hits per active user and sign-up hits.
    Growth: users new that month and the change in active users against the
    previous month at the same level (NULL if that month had none).  Unit
    economics: revenue, cost and profit, in total and per active user, from a
    revenue per sign-up and a cost per hit; the defaults are placeholders for a
    business's own rates.  Events without a time are left out.  Events are reduced to one row per (user, month, host) before anything
    else.
    """
    ev = read_table(spark, data_dir, "web_events").where(
        F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    per_user = ev.groupBy("user_id", F.trunc(utc_date("event_time"), "month").alias("month"),
                          "host").agg(F.count(F.lit(1)).alias("hits"),
                                      F.count_if(F.col("url") == goal).alias("signups"))
    first = F.min("month").over(Window.partitionBy("user_id"))
    marked = per_user.withColumn("_new", F.col("month") == first)
    rolled = marked.groupingSets([[F.col("month"), F.col("host")], [F.col("month")]],
                                 "month", "host").agg(
        F.grouping("host").alias("_gid"),
        F.count_distinct("user_id").alias("active_users"),
        F.count_distinct(F.when(F.col("_new"), F.col("user_id"))).alias("new_users"),
        F.sum("hits").alias("hits"), F.sum("signups").alias("signups"))
    rolled = rolled.withColumn("level", F.when(F.col("_gid") == 1, "overall").otherwise("host"))
    by_month = Window.partitionBy("level", "host").orderBy("month")
    prev = F.when(F.lag("month").over(by_month) == F.add_months("month", -1), F.lag("active_users").over(by_month))
    revenue = F.col("signups") * F.lit(revenue_per_conversion)
    cost = F.col("hits") * F.lit(cost_per_hit)
    return rolled.select(
        "month", "level", "host", "active_users", "new_users", "hits", "signups",
        F.try_divide(F.col("hits"), F.col("active_users")).alias("hits_per_active_user"),
        F.try_divide(F.col("signups"), F.col("hits")).alias("signup_rate"),
        F.try_divide(F.col("active_users") - prev, prev).alias("active_user_growth"),
        revenue.alias("revenue"), cost.alias("cost"), (revenue - cost).alias("profit"),
        F.try_divide(revenue - cost, F.col("active_users")).alias("profit_per_active_user"))
