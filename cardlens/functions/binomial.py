"""Binomial probabilities for columns of counts."""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

# Ship this module's task code with the task itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_TINY = 1e-300


def _fraction(a: np.ndarray, b: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Continued fraction of the incomplete beta function, by Lentz's method."""
    def nonzero(v: np.ndarray) -> np.ndarray:
        return np.where(np.abs(v) < _TINY, _TINY, v)

    c, d = np.ones_like(x), 1 / nonzero(1 - (a + b) * x / (a + 1))
    value, m, change = d.copy(), 0, np.full_like(x, 2.0)
    while (np.abs(change - 1) > 1e-15).any() and m < 10_000 + 10 * np.sqrt(a + b).max():
        m += 1
        for step in (m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m)),
                     -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))):
            d, c = 1 / nonzero(1 + step * d), nonzero(1 + step / c)
            change = c * d
            value = value * change
    return value


def at_most(successes: np.ndarray, trials: np.ndarray, rate: np.ndarray) -> np.ndarray:
    """Probability of at most so many successes in independent trials, for rates strictly between 0 and 1.

    The work grows with the root of the number of trials, and small probabilities keep their precision.
    """
    out = np.ones(len(trials))
    some = np.flatnonzero(successes < trials)
    if not len(some):
        return out
    a, b = (trials - successes)[some].astype(float), successes[some] + 1.0
    x = 1 - rate[some]
    log_gamma = np.frompyfunc(math.lgamma, 1, 1)
    front = np.exp((log_gamma(a + b) - log_gamma(a) - log_gamma(b)).astype(float) + a * np.log(x) + b * np.log(rate[some]))
    direct = x < (a + 1) / (a + b + 2)
    part = front * _fraction(np.where(direct, a, b), np.where(direct, b, a), np.where(direct, x, 1 - x)) / np.where(direct, a, b)
    out[some] = np.clip(np.where(direct, part, 1 - part), 0, 1)
    return out


@F.pandas_udf(DoubleType())
def chance_of_at_most(successes: pd.Series, trials: pd.Series, rate: pd.Series) -> pd.Series:
    return pd.Series(at_most(successes.to_numpy(), trials.to_numpy(), rate.to_numpy()))
