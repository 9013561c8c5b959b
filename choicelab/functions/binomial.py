"""Exact bootstrap intervals of values that are all 0 or 1.

The number of ones among n draws with replacement from n such values is
binomial, so percentiles of resampled means follow from two counts and need no draws.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from choicelab.functions.workers import ship_by_value

#: Deviations around the mean that are computed; the mass beyond them is below 1e-30.
REACH = 12


def _means(ones: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Possible numbers of ones in a resample, ascending, and their probabilities."""
    if ones in (0, n):
        return np.array([ones]), np.array([1.0])
    reach = int(REACH * np.sqrt(ones * (n - ones) / n)) + REACH
    x = np.arange(max(0, ones - reach), min(n, ones + reach) + 1)
    logs = np.concatenate([[0.0], np.cumsum(np.log((n - x[:-1]) / x[1:]) + np.log(ones / (n - ones)))])
    weights = np.exp(logs - logs.max())
    return x, weights / weights.sum()


def mean_quantile(ones: int, n: int, q: float) -> float:
    """Smallest mean that at least a share ``q`` of all resamples reach or stay below."""
    x, p = _means(ones, n)
    return float(x[min(np.searchsorted(np.cumsum(p), q), len(x) - 1)] / n)


def lift_quantile(control: tuple[int, int], treatment: tuple[int, int], q: float) -> float:
    """The same for the treatment's resampled mean minus the control's; each arm is (ones, n)."""
    (xc, pc), (xt, pt) = _means(*control), _means(*treatment)
    below = np.concatenate([[0.0], np.cumsum(pt)])
    low, high = -1.0, 1.0
    while high - low > 1e-12:
        middle = (low + high) / 2
        most = np.floor(treatment[1] * (middle + xc / control[1]) + 1e-9) - xt[0] + 1
        if pc @ below[np.clip(most, 0, len(pt)).astype(int)] >= q:
            high = middle
        else:
            low = middle
    return round(high, 9) + 0.0


def mean_interval(ones: Column, n: Column, confidence: float) -> Column:
    """Struct of ``ci_low`` and ``ci_high`` for the mean."""
    tail = (1 - confidence) / 2

    @F.pandas_udf("ci_low double, ci_high double")
    def interval(k: pd.Series, size: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([[mean_quantile(int(a), int(b), q) for q in (tail, 1 - tail)] for a, b in zip(k, size)],
                            columns=["ci_low", "ci_high"], dtype=float)

    return interval(ones, n)


def lift_interval(ones_c: Column, n_c: Column, ones_t: Column, n_t: Column, confidence: float) -> Column:
    """Struct of ``ci_low`` and ``ci_high`` for the treatment's mean minus the control's."""
    tail = (1 - confidence) / 2

    @F.pandas_udf("ci_low double, ci_high double")
    def interval(kc: pd.Series, nc: pd.Series, kt: pd.Series, nt: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([[lift_quantile((int(a), int(b)), (int(c), int(d)), q) for q in (tail, 1 - tail)]
                             for a, b, c, d in zip(kc, nc, kt, nt)], columns=["ci_low", "ci_high"], dtype=float)

    return interval(ones_c, n_c, ones_t, n_t)


ship_by_value(__name__)
