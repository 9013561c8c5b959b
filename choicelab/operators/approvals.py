"""Operator decisions on the approval queue.

Each queued (entity_id, approval_date) is decided at most once. Decisions
are taken in (decided_at, decision_id) order; the winner per key is a
grouped minimum, so a key with many decisions never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["entity_id", "approval_date"]


def resolve(queue: DataFrame, decisions: DataFrame) -> DataFrame:
    """One row per decision: outcome applied, conflict, not_found or invalid, and the new status."""
    norm = F.lower(F.trim(F.col("decision")))
    valid = norm.isin("approved", "rejected")
    staged = decisions.select("decision_id", *KEY, "operator", "decided_at",
                              F.when(valid, norm).alias("_status"))
    queued = queue.select(*KEY).distinct().withColumn("_queued", F.lit(True))
    with_q = staged.join(queued, KEY, "left")
    order = F.struct("decided_at", "decision_id")
    firsts = (with_q.filter(F.col("_status").isNotNull() & F.col("_queued"))
              .groupBy(*KEY).agg(F.min(order).alias("_first"))
              .select(F.col("_first.decision_id").alias("decision_id"), F.lit(True).alias("_applied")))
    outcome = (F.when(F.col("_status").isNull(), F.lit("invalid"))
               .when(F.col("_queued").isNull(), F.lit("not_found"))
               .when(F.col("_applied"), F.lit("applied"))
               .otherwise(F.lit("conflict")))
    return (with_q.join(firsts, "decision_id", "left")
            .select("decision_id", *KEY, outcome.alias("outcome"),
                    F.when(F.col("_applied"), F.col("_status")).alias("new_status"),
                    "operator"))


def final_statuses(queue: DataFrame, resolved: DataFrame) -> DataFrame:
    """Every queued approval with its final status; undecided ones stay pending."""
    applied = resolved.filter(F.col("outcome") == "applied").select(
        *KEY, F.col("new_status"), F.col("decision_id"))
    return (queue.join(applied, KEY, "left")
            .withColumn("status", F.coalesce(F.col("new_status"), F.col("status")))
            .drop("new_status"))


def operator_audit(queue: DataFrame, resolved: DataFrame) -> DataFrame:
    """One audit row per applied decision, by the operator who made it."""
    applied = resolved.filter(F.col("outcome") == "applied")
    approve = F.col("new_status") == "approved"
    return (applied.join(queue.select(*KEY, "proposed_action"), KEY, "left")
            .select(F.col("operator").alias("actor"),
                    F.when(approve, F.lit("approve")).otherwise(F.lit("reject")).alias("action_type"),
                    F.lit(None).cast("string").alias("run_id"), "entity_id",
                    F.col("proposed_action").alias("action"),
                    F.lit(None).cast("string").alias("rule_matched"),
                    F.when(approve, F.lit("approved_pending_execution")).otherwise(F.lit("rejected"))
                    .alias("permission")))
