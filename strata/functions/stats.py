"""Two-sided p-values for z and Student-t statistics as column expressions.

Spark has neither distribution, so the tail is integrated numerically.  With
s = sqrt(dof) * atan(t / sqrt(dof)), the density of Student's t becomes
proportional to cos(s / sqrt(dof)) ** (dof - 1), which tends to the normal
exp(-s * s / 2).  The p-value is the share of the area beyond the statistic, so
no normalising constant is needed.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

STEPS = 4000      # even, as Simpson's rule takes intervals in pairs
REACH = 40.0      # standard deviations after which the normal density counts as 0


def _log_density(s: Column, dof: Column) -> Column:
    student = (dof - 1) * F.log(F.greatest(F.cos(s / F.sqrt(dof)), F.lit(1e-300)))
    return F.when(dof.isNull(), -s * s / 2).otherwise(student)


def _area(low: Column, high: Column, dof: Column) -> Column:
    """Simpson's rule for the density between two bounds."""
    width = (high - low) / STEPS
    weight = lambda k: F.when((k == 0) | (k == STEPS), 1.0).when(k % 2 == 1, 4.0).otherwise(2.0)
    return F.aggregate(F.sequence(F.lit(0), F.lit(STEPS)), F.lit(0.0), lambda total, k: (
        total + weight(k) * F.exp(_log_density(low + width * k, dof)))) * width / 3


def two_sided_p_value(statistic: Column, dof: Column) -> Column:
    """Normal two-sided p-value where ``dof`` is NULL, Student-t otherwise.

    NULL for a missing statistic and for ``dof`` of 0 or less.
    """
    size = F.abs(statistic.cast("double"))
    dof = dof.cast("double")
    end = F.when(dof.isNull(), F.lit(REACH)).otherwise(F.least(F.lit(REACH), F.sqrt(dof) * math.pi / 2))
    place = F.when(dof.isNull(), size).otherwise(F.sqrt(dof) * F.atan(size / F.sqrt(dof)))
    place = F.least(place, end)
    share = _area(place, end, dof) / _area(F.lit(0.0), end, dof)
    return F.when(statistic.isNotNull() & ~F.isnan(statistic) & (dof.isNull() | (dof > 0)), share)
