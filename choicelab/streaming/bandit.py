"""Epsilon-greedy arm state kept current from a stream of served outcomes.

Each micro-batch of outcome rows is split into applicable feedback and
quarantined rows; the feedback is reduced to per-item sums and written
through the idempotent epoch sink. The current state is the warm start plus
the sums of all committed micro-batches, so it survives restarts and does
not depend on micro-batch sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from choicelab.operators import bandit as bd
from choicelab.session import ensure_utc
from choicelab.sources.tables import SCHEMAS
from choicelab.streaming.sink import EpochTables, new_attempt, read_files


def process_micro_batch(batch: DataFrame, epoch_id: int, tables: EpochTables, policy_id: str) -> None:
    feedback, rejected = bd.feedback_rows(batch, policy_id)
    sums = feedback.groupBy("item_id").agg(F.sum("reward").alias("reward_sum"), F.count(F.lit(1)).alias("pulls"))
    tables.write(epoch_id, new_attempt(), {"feedback_sums": sums, "rejected_feedback": rejected})


def run(spark: SparkSession, outcomes_path: str, root: str, checkpoint: str,
        policy_id: str = "epsilon_greedy", files_per_trigger: int | None = None) -> EpochTables:
    """Fold every not yet processed outcome file into the stored feedback sums, then stop."""
    tables = EpochTables(root)
    ensure_utc(spark)
    stream = read_files(spark, outcomes_path, SCHEMAS["outcome_log"], files_per_trigger)
    query = (stream.writeStream
             .foreachBatch(lambda df, epoch_id: process_micro_batch(df, epoch_id, tables, policy_id))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return tables


def current_state(spark: SparkSession, warm: DataFrame, tables: EpochTables) -> DataFrame:
    """Warm state plus every committed micro-batch's feedback sums."""
    sums = tables.read(spark, "feedback_sums").groupBy("item_id").agg(
        F.sum("reward_sum").alias("reward"), F.sum("pulls").alias("n"))
    merged = warm.select("item_id", "reward_sum", "pulls").join(sums, "item_id", "full")
    reward_sum = F.coalesce("reward_sum", F.lit(0.0)) + F.coalesce("reward", F.lit(0.0))
    pulls = (F.coalesce("pulls", F.lit(0)) + F.coalesce("n", F.lit(0))).cast("long")
    return merged.select("item_id", reward_sum.alias("reward_sum"), pulls.alias("pulls")).withColumn(
        "estimate", F.when(F.col("pulls") > 0, F.col("reward_sum") / F.col("pulls")).otherwise(F.lit(0.0)))
