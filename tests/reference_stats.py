"""P-values straight from the distributions' definitions, for comparison."""

import math

import numpy as np


def normal_two_sided(z):
    return math.erfc(abs(z) / math.sqrt(2))


def t_two_sided(t, dof):
    """Student's density summed over a fine grid from |t| to infinity."""
    y = (np.arange(400_000) + 0.5) / 400_000
    x = abs(t) + y / (1 - y)
    log_scale = math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2) - math.log(dof * math.pi) / 2
    density = np.exp(log_scale - (dof + 1) / 2 * np.log1p(x * x / dof))
    return float(2 * (density / (1 - y) ** 2).mean())
