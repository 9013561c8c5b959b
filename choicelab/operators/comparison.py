"""Comparing two action distributions: per-action share deltas and total variation distance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def action_deltas(baseline: DataFrame, candidate: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Counts, shares and candidate-minus-baseline share per action on either side.

    Both inputs hold ``(*group_cols, action, n)``. A side's share divides by
    its total, a total of 0 counting as 1; an absent action counts 0.
    """
    g = group_cols or []
    b = baseline.select(*[F.col(c).alias(f"_b_{c}") for c in [*g, "action"]], F.col("n").alias("baseline_n"))
    c = candidate.select(*[F.col(c).alias(f"_c_{c}") for c in [*g, "action"]], F.col("n").alias("candidate_n"))
    cond = None
    for col in [*g, "action"]:
        term = F.col(f"_b_{col}").eqNullSafe(F.col(f"_c_{col}"))
        cond = term if cond is None else cond & term
    joined = (b.join(c, cond, "full")
              .select(*[F.coalesce(F.col(f"_b_{col}"), F.col(f"_c_{col}")).alias(col) for col in [*g, "action"]],
                      "baseline_n", "candidate_n")
              .fillna(0, ["baseline_n", "candidate_n"]))
    w = Window.partitionBy(*g) if g else Window.partitionBy()
    b_tot = F.sum("baseline_n").over(w)
    c_tot = F.sum("candidate_n").over(w)
    with_shares = joined.select(
        *g, "action", F.col("baseline_n").cast("long").alias("baseline_n"),
        F.col("candidate_n").cast("long").alias("candidate_n"),
        (F.col("baseline_n") / F.when(b_tot == 0, 1).otherwise(b_tot)).alias("baseline_share"),
        (F.col("candidate_n") / F.when(c_tot == 0, 1).otherwise(c_tot)).alias("candidate_share"))
    return with_shares.withColumn("delta", F.col("candidate_share") - F.col("baseline_share"))


def total_variation(deltas: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """Half the summed absolute deltas, with both totals; both sides empty give 0."""
    g = group_cols or []
    both_empty = (F.sum("baseline_n") == 0) & (F.sum("candidate_n") == 0)
    one_empty = (F.sum("baseline_n") == 0) | (F.sum("candidate_n") == 0)
    tvd = (F.when(both_empty, F.lit(0.0)).when(one_empty, F.lit(0.5))
           .otherwise(F.sum(F.abs("delta")) / 2))
    return deltas.groupBy(*g).agg(
        F.coalesce(F.sum("baseline_n"), F.lit(0)).cast("long").alias("baseline_total"),
        F.coalesce(F.sum("candidate_n"), F.lit(0)).cast("long").alias("candidate_total"),
        F.coalesce(tvd, F.lit(0.0)).alias("tvd"))
