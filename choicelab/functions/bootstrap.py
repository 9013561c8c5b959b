"""Percentile bootstrap of group means, from a short histogram of each group.

A resample of a group draws as many values as the group has, with replacement, so the
number of draws that each part of the group gets is multinomial. The parts here are bins of
the distance from the group's mean, each two percent wide: at most some 3,500 bins
for any number of rows, and one value each in small groups. Draws within a bin
differ by little; their spread is added as a normal term, which is below a
ten-thousandth of the variance. So every group is resampled in the same way, the rows are read
twice and never sent anywhere, and the work per resample is bounded.

Random draws are seeded by the seed and the group, so results do not depend on
partitioning, row order or retries.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from choicelab.functions.workers import ship_by_value

#: Bins for each doubling of the distance from the mean.
BINS_PER_OCTAVE = 32
#: Distances below this share of the standard deviation fall into one bin.
CLOSE = 1e-3
#: Numbers of draws that a task holds at once.
HELD = 2_000_000


def histogram(df: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    """Bins of each group: rows ``n``, mean distance ``d`` from the group's ``mean``, and variance ``v`` within the bin."""
    stats = df.groupBy(*group_cols).agg(F.avg(value_col).alias("mean"), F.stddev_pop(value_col).alias("_sd"))
    same = [F.col(f"r.{c}").eqNullSafe(F.col(f"s.{c}")) for c in group_cols]
    far = df.select(*group_cols, F.col(value_col).cast("double").alias("_x")).alias("r").join(stats.alias("s"), same).select(
        *[F.col(f"r.{c}") for c in group_cols], "mean", (F.col("_x") - F.col("mean")).alias("_d"), "_sd")
    octaves = F.log2(F.abs("_d") / (F.col("_sd") * CLOSE))
    bin_ = F.when(F.abs("_d") > F.col("_sd") * CLOSE, F.signum("_d") * (F.floor(octaves * BINS_PER_OCTAVE) + 1)).otherwise(0.0)
    return far.groupBy(*group_cols, "mean", bin_.alias("_bin")).agg(
        F.count(F.lit(1)).alias("n"), F.avg("_d").alias("d"), F.var_pop("_d").alias("v"))


def replicate_means(df: DataFrame, group_cols: list[str], value_col: str, n_resamples: int, seed: int = 42) -> DataFrame:
    """One row per group with ``means``, the mean of each of ``n_resamples`` resamples of its values."""
    bins = histogram(df, group_cols, value_col).withColumn("_seed", F.xxhash64(*group_cols, F.lit(seed)))
    schema = T.StructType([*[bins.schema[c] for c in group_cols], T.StructField("means", T.ArrayType(T.DoubleType()))])

    def resample(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("_bin")
        n, d, v = (group[c].to_numpy(float) for c in ("n", "d", "v"))
        rng = np.random.default_rng(int(group["_seed"].iloc[0]) & (1 << 64) - 1)
        size, sums = int(n.sum()), np.empty(n_resamples)
        step = max(1, HELD // len(n))
        for start in range(0, n_resamples, step):
            draws = rng.multinomial(size, n / size, size=min(step, n_resamples - start))
            sums[start:start + step] = draws @ d + np.sqrt(draws @ v) * rng.standard_normal(len(draws))
        out = group[group_cols].iloc[:1].copy()
        out["means"] = [group["mean"].iloc[0] + sums / size]
        return out

    return bins.groupBy(*group_cols).applyInPandas(resample, schema)


def percentile_interval(values: Column, confidence: float = 0.95) -> Column:
    """Struct of ``ci_low`` and ``ci_high``: percentiles of an array, interpolated between ranks."""
    tails = [50 * (1 - confidence), 50 * (1 + confidence)]

    @F.pandas_udf("ci_low double, ci_high double")
    def interval(arrays: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([np.percentile(a, tails) for a in arrays], columns=["ci_low", "ci_high"], dtype=float)

    return interval(values)


ship_by_value(__name__)
