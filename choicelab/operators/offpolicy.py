"""Off-policy evaluation of logged bandit decisions.

The arm catalogue is small and bounded (checked at load), so it travels with the
expressions: the target policy's probability of a logged action is one more column of
the log, with no join and no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from choicelab.functions.workers import ship_by_value

#: Largest arm catalogue carried inside expressions.
MAX_ARMS = 4096


class ArmCatalog:
    """A small arm catalogue held as plain values, turned into column expressions on demand."""

    def __init__(self, rows):
        self.rows = sorted(rows, key=lambda r: r["arm_id"])
        self.ids = [int(r["arm_id"]) for r in self.rows]

    def literal(self) -> Column:
        """The catalogue as a literal array of (arm_id, features, price) structs."""
        return _literal(self.rows)

    def matrix(self) -> np.ndarray:
        """Features of all arms (arms x width); missing ones count as 0."""
        width = max((len(r["features"] or []) for r in self.rows), default=0)
        return np.array([[*(r["features"] or []), *[0.0] * width][:width] for r in self.rows], float).reshape(len(self.rows), width)

    def probabilities(self, context: Column, temperature: float) -> Column:
        """Probability of each arm, in order of arm_id: the softmax of its dot products with ``context``."""
        features = self.matrix()

        @F.pandas_udf("array<double>")
        def all_arms(contexts: pd.Series) -> pd.Series:
            return pd.Series([p for part in _softmax(contexts, features, temperature) for p in part])

        return all_arms(context)

    def probability_of(self, arm_id: Column, context: Column, temperature: float) -> Column:
        """Probability of the arm ``arm_id`` alone, which must be in the catalogue."""
        features, ids = self.matrix(), np.array(self.ids)

        @F.pandas_udf("double")
        def one_arm(chosen: pd.Series, contexts: pd.Series) -> pd.Series:
            at, start, out = np.searchsorted(ids, chosen.to_numpy()), 0, []
            for part in _softmax(contexts, features, temperature):
                out.append(part[np.arange(len(part)), at[start:start + len(part)]])
                start += len(part)
            return pd.Series(np.concatenate([*out, np.zeros(0)]))

        return one_arm(arm_id, context)

    def features_of(self, arm_id: Column) -> Column:
        """The feature array of the arm ``arm_id`` (null for an unknown arm)."""
        pairs = []
        for r in self.rows:
            pairs += [F.lit(int(r["arm_id"])),
                      F.array(*[F.lit(float(x)) for x in (r["features"] or [])]).cast("array<double>")]
        return F.element_at(F.create_map(*pairs), arm_id)

    def price_of(self, arm_id: Column) -> Column:
        """The price of the arm ``arm_id`` (null for an unknown arm)."""
        pairs = []
        for r in self.rows:
            pairs += [F.lit(int(r["arm_id"])), F.lit(r["price"]).cast("double")]
        return F.element_at(F.create_map(*pairs), arm_id)


def _softmax(contexts: pd.Series, features: np.ndarray, temperature: float) -> Iterator[np.ndarray]:
    """Softmax over all arms for a few contexts at a time."""
    step = max(1, 1_000_000 // max(1, len(features)))
    for start in range(0, len(contexts), step):
        scores = np.stack(contexts.iloc[start:start + step].to_numpy()).astype(float) @ features.T
        e = np.exp((scores - scores.max(axis=1, keepdims=True)) / temperature)
        yield e / e.sum(axis=1, keepdims=True)


def arm_catalog(arms: DataFrame) -> ArmCatalog:
    """Collect the arm catalogue after checking it holds at most ``MAX_ARMS`` arms."""
    rows = arms.select("arm_id", "features", "price").limit(MAX_ARMS + 1).collect()
    if len(rows) > MAX_ARMS:
        raise ValueError(f"arm catalogue exceeds {MAX_ARMS} arms")
    return ArmCatalog(rows)


def _literal(rows) -> Column:
    return F.array(*[
        F.struct(F.lit(r["arm_id"]).cast("int").alias("arm_id"),
                 F.array(*[F.lit(float(x)) for x in (r["features"] or [])]).cast("array<double>")
                 .alias("features"),
                 F.lit(r["price"]).cast("double").alias("price"))
        for r in rows]).cast("array<struct<arm_id:int,features:array<double>,price:double>>")


def distinct_decisions(log: DataFrame) -> DataFrame:
    """Decisions with exact repeats collapsed (rows sharing a decision_id are copies)."""
    return log.dropDuplicates(["decision_id"])


def _with_context(decisions: DataFrame) -> DataFrame:
    return distinct_decisions(decisions).filter(F.col("context").isNotNull()).select("decision_id", "context")


def arm_scores(decisions: DataFrame, arms: ArmCatalog) -> DataFrame:
    """One row per decision with a context and per arm: the dot product of context and features."""
    terms = [F.col("context")[i] * F.col("_a.features")[i] for i in range(arms.matrix().shape[1])]
    return _with_context(decisions).select("decision_id", "context", F.explode(arms.literal()).alias("_a")).select(
        "decision_id", F.col("_a.arm_id").alias("arm_id"), reduce(add, terms, F.lit(0.0)).alias("score"))


def arm_probabilities(decisions: DataFrame, arms: ArmCatalog, temperature: float = 1.0) -> DataFrame:
    """One row per decision with a context and per arm: the softmax probability of the arm."""
    ids = F.array(*[F.lit(i) for i in arms.ids]).cast("array<int>")
    return _with_context(decisions).select("decision_id", arms.probabilities(F.col("context"), temperature).alias("prob")).select(
        "decision_id", F.inline(F.arrays_zip(ids.alias("arm_id"), "prob")))


def validate(decisions: DataFrame, arms: ArmCatalog) -> tuple[DataFrame, DataFrame]:
    """Split distinct decisions into valid rows and quarantined rows with a reason."""
    reason = (F.when(F.col("context").isNull(), F.lit("null context"))
              .when(F.col("reward").isNull(), F.lit("null reward"))
              .when(F.col("propensity").isNull(), F.lit("null propensity"))
              .when(F.col("propensity") <= 0, F.lit("propensity not positive"))
              .when(F.col("propensity") > 1, F.lit("propensity above 1"))
              .when(~F.col("action").isin(arms.ids), F.lit("unknown action")))
    staged = distinct_decisions(decisions).withColumn("reason", reason)
    return staged.filter(F.col("reason").isNull()).drop("reason"), staged.filter(F.col("reason").isNotNull())


def with_target(valid: DataFrame, arms: ArmCatalog, temperature: float) -> DataFrame:
    """Add the target policy's probability of the logged action and the importance weight."""
    return (valid.withColumn("target_prob", arms.probability_of(F.col("action"), F.col("context"), temperature))
            .withColumn("weight", F.col("target_prob") / F.col("propensity")))


def value_report(valid_w: DataFrame, quarantined: DataFrame, clip: float = 10.0) -> DataFrame:
    """n, quarantined count, mean reward, IPS, clipped IPS and max weight per logging policy and overall."""
    w, r = F.col("weight"), F.col("reward")
    stats = valid_w.rollup("logging_policy").agg(
        F.count(F.lit(1)).alias("n"), F.avg(r).alias("mean_reward"), F.avg(w * r).alias("ips"),
        F.avg(F.least(w, F.lit(clip)) * r).alias("clipped_ips"), F.max(w).alias("max_weight"))
    quar = quarantined.rollup("logging_policy").agg(F.count(F.lit(1)).alias("n_quarantined"))
    key = F.coalesce(F.col("logging_policy"), F.lit("all"))
    stats = stats.select(key.alias("logging_policy"), "n", "mean_reward", "ips", "clipped_ips", "max_weight")
    quar = quar.select(key.alias("logging_policy"), "n_quarantined")
    return (stats.join(quar, "logging_policy", "full")
            .select("logging_policy", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                    F.coalesce("n_quarantined", F.lit(0)).cast("long").alias("n_quarantined"),
                    *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ["mean_reward", "ips", "clipped_ips", "max_weight"]]))


def reward_model(valid: DataFrame, arms: ArmCatalog, reg_strength: float = 1.0) -> DataFrame:
    """In-sample probability of reward 1 from an L2 logistic regression on context and arm features.

    The penalty matches ``C * sum(loss) + |w|^2 / 2`` on unstandardised
    features (intercept not penalised), which in MLlib's mean-loss form is a
    regularisation parameter of ``1 / (C * n)``.
    """
    arm_feats = arms.features_of(F.col("action"))
    rows = valid.select("decision_id", F.col("reward").alias("label"),
                        array_to_vector(F.concat(F.col("context"), arm_feats)).alias("features"))
    n = rows.count()
    lr = LogisticRegression(regParam=1.0 / (reg_strength * max(n, 1)), elasticNetParam=0.0,
                            standardization=False, fitIntercept=True, maxIter=200, tol=1e-6)
    model = lr.fit(rows)
    return model.transform(rows).select("decision_id", vector_to_array("probability")[1].alias("q"))


def dr_terms(valid_w: DataFrame, q: DataFrame) -> DataFrame:
    """Per decision: q + w * (r - q), the direct term using the logged action's prediction."""
    return (valid_w.join(q, "decision_id")
            .select("decision_id", "target_prob", "weight", "reward", "q",
                    (F.col("q") + F.col("weight") * (F.col("reward") - F.col("q"))).alias("dr_term")))


ship_by_value(__name__)
