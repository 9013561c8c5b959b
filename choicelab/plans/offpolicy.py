"""Off-policy evaluation, bandit log analysis and KPI proxies over logged decisions and outcomes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from choicelab.functions.ranking import bounded_broadcast
from choicelab.functions.scan import running_totals
from choicelab.operators import offpolicy as op
from choicelab.sources.store import materialize, new_job_dir
from choicelab.sources.tables import read_table

#: Largest title table broadcast to served outcomes for price lookups.
TITLE_BROADCAST_ROWS = 2_000_000


def _log_and_arms(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "decision_log"), op.arm_catalog(read_table(spark, data_dir, "arm_catalog"))


def dot_product_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every arm scored for every logged decision context by a dot product."""
    log, arms = _log_and_arms(spark, data_dir)
    return op.arm_scores(log, arms)


def softmax_propensity(spark: SparkSession, data_dir: str, temperature: float = 1.0) -> DataFrame:
    """Softmax target-policy probability of each arm for every logged decision."""
    log, arms = _log_and_arms(spark, data_dir)
    return op.arm_probabilities(log, arms, temperature)


def _valid(spark: SparkSession, data_dir: str, temperature: float, job: str):
    log, arms = _log_and_arms(spark, data_dir)
    valid, quarantined = op.validate(log, arms)
    root = new_job_dir(spark, job)
    quarantined = materialize(quarantined, root + "/quarantined_decisions")
    valid_w = materialize(op.with_target(valid, arms, temperature), root + "/valid_decisions")
    return valid_w, quarantined, arms


def offpolicy_value_report(spark: SparkSession, data_dir: str, temperature: float = 0.5,
                           clip: float = 10.0) -> DataFrame:
    """Validated decision log and IPS and clipped IPS value of the softmax target policy."""
    valid_w, quarantined, _ = _valid(spark, data_dir, temperature, "offpolicy_value_report")
    return op.value_report(valid_w, quarantined, clip)


def reward_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-sample reward probability of a logistic regression on context and chosen-arm features."""
    log, arms = _log_and_arms(spark, data_dir)
    return op.reward_model(materialize(op.validate(log, arms)[0], new_job_dir(spark, "reward_model") + "/valid_decisions"), arms)


def doubly_robust(spark: SparkSession, data_dir: str, temperature: float = 0.5) -> DataFrame:
    """Per-decision doubly robust terms of the softmax target policy's value."""
    valid_w, _, arms = _valid(spark, data_dir, temperature, "doubly_robust")
    return op.dr_terms(valid_w, op.reward_model(valid_w, arms))


def estimator_variance_study(spark: SparkSession, data_dir: str, folds: int = 100,
                             clip: float = 10.0) -> DataFrame:
    """Spread of IPS, clipped IPS and DR estimates over folds of the log, and DR's variance reduction."""
    valid_w, _, arms = _valid(spark, data_dir, 0.5, "estimator_variance_study")
    terms = op.dr_terms(valid_w, op.reward_model(valid_w, arms))
    w, r = F.col("weight"), F.col("reward")
    per_fold = (terms.groupBy(F.pmod(F.col("decision_id"), F.lit(folds)).alias("fold"))
                .agg(F.avg(w * r).alias("ips"), F.avg(F.least(w, F.lit(clip)) * r).alias("clipped_ips"),
                     F.avg("dr_term").alias("dr")))
    long = per_fold.select(F.explode(F.array(*[
        F.struct(F.lit(e).alias("estimator"), F.col(e).alias("v")) for e in ["ips", "clipped_ips", "dr"]
    ])).alias("s")).select("s.*")
    stats = long.groupBy("estimator").agg(F.count(F.lit(1)).alias("folds"), F.avg("v").alias("mean"),
                                          F.stddev_pop("v").alias("std"), F.var_pop("v").alias("_var"))
    variances = {r["estimator"]: r["_var"] for r in stats.collect()}
    ips_var = variances.get("ips")
    reduction = None if not ips_var else 1.0 - variances.get("dr", 0.0) / ips_var
    return stats.select("estimator", "folds", "mean", "std", F.lit(reduction).cast("double").alias("reduction"))


def reward_regret_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running reward and regret of each logging policy against the best arm's mean reward."""
    log = op.distinct_decisions(read_table(spark, data_dir, "decision_log")).filter(F.col("reward").isNotNull())
    best = log.groupBy("action").agg(F.avg("reward").alias("m")).agg(F.max("m")).first()[0]
    curves = running_totals(log.select("logging_policy", "decided_at", "decision_id", "reward"),
                            ["logging_policy"], [F.col("decided_at"), F.col("decision_id")],
                            {"step": F.lit(1).cast("long"), "cum_reward": F.col("reward")})
    return curves.select("logging_policy", "step", "decision_id", "cum_reward",
                         (F.col("step") * F.lit(best) - F.col("cum_reward")).alias("cum_regret"))


def best_static_arm(spark: SparkSession, data_dir: str, warmup_days: int = 7) -> DataFrame:
    """The arm with the best mean reward during the warm-up period; ties go to the lowest arm_id."""
    log = read_table(spark, data_dir, "decision_log")
    start = log.agg(F.min("decided_at")).first()[0]
    end = start + dt.timedelta(days=warmup_days)
    warm = (op.distinct_decisions(log).filter((F.col("decided_at") < F.lit(end)) & F.col("reward").isNotNull())
            .groupBy(F.col("action").alias("arm_id")).agg(F.count(F.lit(1)).alias("n"),
                                                          F.avg("reward").alias("mean_reward")))
    arms = read_table(spark, data_dir, "arm_catalog").select("arm_id")
    return (arms.join(warm, "arm_id", "left")
            .select("arm_id", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                    F.coalesce("mean_reward", F.lit(0.0)).alias("mean_reward"))
            .orderBy(F.col("mean_reward").desc(), F.col("arm_id").asc()).limit(1))


def served_outcomes(outcomes: DataFrame) -> DataFrame:
    """Outcome rows that record a served item rather than an evaluation result."""
    return outcomes.filter(~F.col("action").startswith("eval_"))


def kpi_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reward times the served title's price, per served outcome."""
    served = served_outcomes(read_table(spark, data_dir, "outcome_log")).withColumn(
        "item_id", F.expr("try_cast(action AS BIGINT)"))
    prices = bounded_broadcast(read_table(spark, data_dir, "titles").select("item_id", "price"), TITLE_BROADCAST_ROWS)
    return (served.join(prices, "item_id", "left")
            .select("outcome_id", "policy_id", (F.col("reward") * F.col("price")).alias("value")))


def kpi_retention(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """1 when a served outcome's reward reaches the threshold, else 0; null reward stays null."""
    served = served_outcomes(read_table(spark, data_dir, "outcome_log"))
    return served.select("outcome_id", "policy_id",
                         F.when(F.col("reward").isNull(), F.lit(None))
                         .when(F.col("reward") >= threshold, F.lit(1)).otherwise(F.lit(0))
                         .cast("int").alias("retained"))


def kpi_conversion(spark: SparkSession, data_dir: str, threshold: float = 0.5) -> DataFrame:
    """Per user, the summed served reward and whether it reaches the threshold."""
    served = served_outcomes(read_table(spark, data_dir, "outcome_log"))
    totals = served.groupBy("user_id").agg(F.coalesce(F.sum("reward"), F.lit(0.0)).alias("total_reward"))
    return totals.withColumn("converted", (F.col("total_reward") >= threshold).cast("int"))
