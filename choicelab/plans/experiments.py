"""A/B experiment jobs over experiment observations and logged decisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from choicelab.operators import experiments as ex
from choicelab.operators import offpolicy as op
from choicelab.sources.tables import read_table

GROUP = ["experiment_id", "metric"]


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return ex.clean_observations(read_table(spark, data_dir, "experiment_obs"))


def ab_experiment_report(spark: SparkSession, data_dir: str, n_resamples: int = 10_000,
                         seed: int = 42) -> DataFrame:
    """Per experiment and metric: arm sizes and means, lift, bootstrap interval, verdict and MDE."""
    obs = _clean(spark, data_dir).cache()
    ex.require_both_arms(ex.arm_stats(obs, GROUP), GROUP)
    out = ex.compare_arms(obs, GROUP, n_resamples, seed)
    return out.select(*GROUP, "n_control", "n_treatment", "mean_control", "mean_treatment", "lift",
                      "ci_low", "ci_high", "verdict",
                      ex.mde(F.col("n_control"), F.col("std_control")).alias("mde"))


def ab_segments(spark: SparkSession, data_dir: str, n_resamples: int = 5_000, seed: int = 42) -> DataFrame:
    """The A/B comparison within each segment that has rows in both arms."""
    obs = _clean(spark, data_dir).filter(F.col("segment").isNotNull())
    groups = [*GROUP, "segment"]
    both = (ex.arm_stats(obs, groups).filter((F.col("n_control") > 0) & (F.col("n_treatment") > 0))
            .select(*groups))
    kept = obs.join(both, groups, "left_semi")
    out = ex.compare_arms(kept, groups, n_resamples, seed)
    return out.select(*groups, "n_control", "n_treatment", "mean_control", "mean_treatment", "lift",
                      "ci_low", "ci_high", "verdict")


def min_detectable_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """MDE per experiment, metric and segment ('*' for all rows) from the control arm."""
    obs = _clean(spark, data_dir).filter(F.col("arm") == "control")
    overall = obs.withColumn("segment", F.lit("*"))
    by_segment = obs.filter(F.col("segment").isNotNull())
    stats = overall.unionByName(by_segment).groupBy(*GROUP, "segment").agg(
        F.count(F.lit(1)).alias("n_control"), F.stddev_pop("value").alias("std_control"))
    return stats.select(*GROUP, "segment", "n_control", "std_control",
                        ex.mde(F.col("n_control"), F.col("std_control")).alias("mde"))


def bootstrap_ci(spark: SparkSession, data_dir: str, n_resamples: int = 10_000, seed: int = 42) -> DataFrame:
    """Mean and 95% percentile bootstrap interval per experiment, metric and arm."""
    obs = _clean(spark, data_dir)
    out = ex.mean_interval(obs, [*GROUP, "arm"], n_resamples, seed)
    return out.select(*GROUP, "arm", "n", "mean", "ci_low", "ci_high")


def logged_policy_experiment(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Uniform (control) against softmax (treatment) logging on reward and value, overall and by affinity."""
    log = read_table(spark, data_dir, "decision_log")
    arms = op.arm_catalog(read_table(spark, data_dir, "arm_catalog"))
    valid, _ = op.validate(log, arms)
    price = arms.price_of(F.col("action"))
    arm = (F.when(F.col("logging_policy") == "uniform", F.lit("control"))
           .when(F.col("logging_policy") == "softmax_v1", F.lit("treatment")))
    base = valid.select("decision_id", arm.alias("arm"),
                        F.when(F.col("context")[0] > 0, F.lit("high_affinity"))
                        .otherwise(F.lit("low_affinity")).alias("segment"),
                        F.col("reward"), (F.col("reward") * price).alias("_value")).filter(F.col("arm").isNotNull())
    rows = base.select("decision_id", "arm", "segment", F.explode(F.array(
        F.struct(F.lit("reward").alias("kpi"), F.col("reward").alias("value")),
        F.struct(F.lit("value").alias("kpi"), F.col("_value").alias("value")))).alias("k")
    ).select("decision_id", "arm", "segment", "k.kpi", "k.value").cache()
    groups = ["kpi", "segment"]
    overall = ex.compare_arms(rows.withColumn("segment", F.lit("*")), groups, 10_000, seed)
    overall = overall.withColumn("mde", ex.mde(F.col("n_control"), F.col("std_control")))
    by_segment = ex.compare_arms(rows, groups, 5_000, seed).withColumn(
        "mde", F.lit(None).cast("double"))
    cols = [*groups, "n_control", "n_treatment", "mean_control", "mean_treatment", "lift",
            "ci_low", "ci_high", "verdict", "mde"]
    return overall.select(*cols).unionByName(by_segment.select(*cols))
