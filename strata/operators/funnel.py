"""Funnel conversion: how often a hit is followed later that day by the target."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.dates import utc_date

SHARES = 64  # a power of two


def funnel_conversion(events: DataFrame, user: str, ts: str, step: str, target: str,
                      min_hits: int = 100, identity: list[str] | None = None,
                      include_terminal: bool = False) -> DataFrame:
    """Per ``step`` value: hits followed strictly later the same UTC day by another
    hit of the same user (``num_hits``) and the share followed by the target.

    Instead of a temporal self-join, one aggregate per (user, day) finds the
    day's last hit and last target hit; a hit counts if it is before the
    former and converts if it is before the latter.  The aggregate is
    combined map-side and joined back on (user, day, share), where a hash of
    the hit picks one of ``SHARES``: a hot user-day is spread over that many
    tasks, and other days are listed only for the shares that they have.
    Keeps steps with a positive rate and more than ``min_hits`` hits.  With
    ``include_terminal`` each user's last hit of the day also counts in the
    denominator (it can never convert).
    """
    identity = identity or [step, user, ts]
    hits = (events.where(F.col(user).isNotNull())
            .select(*identity).distinct()
            .withColumn("_day", utc_date(ts))
            .withColumn("_share", F.xxhash64(step, ts).bitwiseAND(SHARES - 1)))
    per_day = (hits.groupBy(user, "_day")
               .agg(F.max(ts).alias("_last"),
                    F.max(F.when(F.col(step) == target, F.col(ts))).alias("_last_target"),
                    F.collect_set("_share").alias("_shares"), F.count("*").alias("_hits"))
               .where(F.lit(include_terminal) | (F.col("_hits") > 1))   # a lone hit has nothing after it
               .withColumn("_share", F.explode("_shares")).drop("_shares", "_hits"))
    joined = hits.join(per_day, [user, "_day", "_share"])
    counted = (joined.groupBy(step)
               .agg((F.count(F.lit(1)) if include_terminal
                     else F.count_if(F.col(ts) < F.col("_last"))).alias("num_hits"),
                    F.count_if(F.col(ts) < F.col("_last_target")).alias("_converted")))
    return (counted.where(F.col("num_hits") > min_hits)
            .select(step, "num_hits",
                    (F.col("_converted") / F.col("num_hits")).alias("conversion_rate"))
            .where(F.col("conversion_rate") > 0))
