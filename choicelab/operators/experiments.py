"""A/B experiment analysis: cleaning, arm comparison with bootstrap intervals, detectable effects.

Comparisons are grouped (experiment, metric, segment, ...) so one job
analyses every experiment at once. Bootstrap intervals come from
histograms of the groups; each arm is resampled separately and the lift of a
replicate is the difference of its two arm means. Groups whose values are all
0 or 1 get the exact percentiles instead, which need no resampling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from choicelab.functions import binomial
from choicelab.functions.bootstrap import percentile_interval, replicate_means

# Normal quantiles at 0.975 and 0.8: a two-sided 5% test with 80% power.
Z_ALPHA_HALF = 1.959964
Z_POWER = 0.841621
MDE_Z = Z_ALPHA_HALF + Z_POWER


def clean_observations(obs: DataFrame) -> DataFrame:
    """Exact repeats once; arm trimmed and lower-cased, kept if control or treatment; null values dropped."""
    arm = F.lower(F.trim(F.col("arm")))
    return (obs.dropDuplicates(["obs_id"]).withColumn("arm", arm)
            .filter(F.col("arm").isin("control", "treatment") & F.col("value").isNotNull()))


def arm_stats(obs: DataFrame, group_cols: list[str]) -> DataFrame:
    """Sizes, means and control population deviation per group."""
    ctl = F.col("arm") == "control"
    trt = F.col("arm") == "treatment"
    return obs.groupBy(*group_cols).agg(
        F.count_if(ctl).alias("n_control"), F.count_if(trt).alias("n_treatment"),
        F.avg(F.when(ctl, F.col("value"))).alias("mean_control"),
        F.avg(F.when(trt, F.col("value"))).alias("mean_treatment"),
        F.stddev_pop(F.when(ctl, F.col("value"))).alias("std_control"))


def mde(n: F.Column, sigma: F.Column) -> F.Column:
    return F.lit(MDE_Z) * sigma * F.sqrt(F.lit(2.0) / n)


def _all_binary(obs: DataFrame, group_cols: list[str], *counts: F.Column) -> DataFrame:
    """``counts`` of the groups whose values are all 0 or 1."""
    return (obs.groupBy(*group_cols).agg(F.bool_and(F.col("value").isin(0.0, 1.0)).alias("_binary"), *counts)
            .filter("_binary").drop("_binary"))


def compare_arms(obs: DataFrame, group_cols: list[str], n_resamples: int,
                 seed: int = 42, confidence: float = 0.95) -> DataFrame:
    """Per group: sizes, means, lift, bootstrap interval of the lift, verdict and control deviation.

    ``obs`` holds ``group_cols``, ``arm`` ('control' or 'treatment') and ``value``.
    Groups must have both arms.
    """
    stats = arm_stats(obs, group_cols)
    ctl, trt, one = F.col("arm") == "control", F.col("arm") == "treatment", F.col("value") == 1
    counts = _all_binary(obs, group_cols, F.count_if(ctl & one).alias("kc"), F.count_if(ctl).alias("nc"),
                         F.count_if(trt & one).alias("kt"), F.count_if(trt).alias("nt")).filter("nc > 0 and nt > 0")
    exact = counts.select(*group_cols, binomial.lift_interval(
        F.col("kc"), F.col("nc"), F.col("kt"), F.col("nt"), confidence).alias("_ci")).select(*group_cols, "_ci.*")
    obs = obs.join(counts.select(*group_cols), group_cols, "left_anti")
    means = replicate_means(obs, [*group_cols, "arm"], "value", n_resamples, seed)
    of = lambda arm: means.filter(F.col("arm") == arm).select(*group_cols, F.col("means").alias(arm))
    lifts = of("control").join(of("treatment"), group_cols).select(*group_cols, percentile_interval(
        F.zip_with("treatment", "control", lambda t, c: t - c), confidence).alias("_ci"))
    ci = lifts.select(*group_cols, "_ci.*").unionByName(exact)
    verdict = (F.when(F.col("ci_low") > 0, F.lit("better")).when(F.col("ci_high") < 0, F.lit("worse"))
               .otherwise(F.lit("no_difference")))
    return (stats.join(ci, group_cols, "left")
            .select(*group_cols, "n_control", "n_treatment", "mean_control", "mean_treatment",
                    (F.col("mean_treatment") - F.col("mean_control")).alias("lift"),
                    "ci_low", "ci_high", verdict.alias("verdict"), "std_control"))


def require_both_arms(stats: DataFrame, group_cols: list[str]) -> None:
    """Raise if any group lacks an arm."""
    missing = stats.filter((F.col("n_control") == 0) | (F.col("n_treatment") == 0)).select(*group_cols).limit(5).collect()
    if missing:
        raise ValueError(f"groups with an empty arm: {[tuple(r) for r in missing]}")


def mean_interval(obs: DataFrame, group_cols: list[str], n_resamples: int,
                  seed: int = 42, confidence: float = 0.95) -> DataFrame:
    """Per group: n, mean and the percentile bootstrap interval of the mean."""
    stats = obs.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"))
    counts = _all_binary(obs, group_cols, F.count_if(F.col("value") == 1).alias("k"), F.count(F.lit(1)).alias("size"))
    exact = counts.select(*group_cols, binomial.mean_interval(
        F.col("k"), F.col("size"), confidence).alias("_ci")).select(*group_cols, "_ci.*")
    obs = obs.join(counts.select(*group_cols), group_cols, "left_anti")
    means = replicate_means(obs, group_cols, "value", n_resamples, seed)
    drawn = means.select(*group_cols, percentile_interval(F.col("means"), confidence).alias("_ci")).select(*group_cols, "_ci.*")
    return stats.join(drawn.unionByName(exact), group_cols, "left")
