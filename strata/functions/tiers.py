"""Tiering of a measure by strict thresholds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Points-per-game tiers for player seasons: above 20 star, above 15 good,
# above 10 average, otherwise bad.
SCORING_TIERS = [(20.0, "star"), (15.0, "good"), (10.0, "average")]
SCORING_DEFAULT = "bad"

# Mean-rating tiers for actors: above 8 star, above 7 good, above 6 average,
# otherwise bad.
QUALITY_TIERS = [(8.0, "star"), (7.0, "good"), (6.0, "average")]
QUALITY_DEFAULT = "bad"


def classify(measure, thresholds, default: str) -> Column:
    """First strictly exceeded threshold names the tier; NULL falls to ``default``."""
    measure = F.col(measure) if isinstance(measure, str) else measure
    expr = None
    for limit, label in thresholds:
        cond = measure > F.lit(limit)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def classify_tiers(df, measure: str, thresholds, default: str, out: str = "tier"):
    """``df`` with a tier column from ``measure`` (see :func:`classify`)."""
    return df.withColumn(out, classify(measure, thresholds, default))
