"""Lead automation as a continuous stream over landed lead batches.

Each micro-batch runs the batch automation on its batches, with the
outcomes of all earlier committed micro-batches as dedup history, and
writes every output table through the idempotent epoch sink. Progress is
checkpointed, so a stop and restart resumes with the next unprocessed files
and a replayed micro-batch rewrites nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from choicelab.operators import automation as au
from choicelab.operators import leads as ld
from choicelab.session import ensure_utc
from choicelab.sources.tables import SCHEMAS
from choicelab.streaming.sink import EpochTables, new_attempt, read_files

RESULTS = "lead_results"


def _history(spark: SparkSession, tables: EpochTables, before_epoch: int, dates: tuple) -> DataFrame:
    """Outcome keys inserted by committed micro-batches before ``before_epoch``, from the first to the last date."""
    try:
        stored = tables.read(spark, "automation_outcomes")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], "entity_id string, as_of date")
        raise
    return stored.filter((F.col("epoch") < before_epoch) & F.col("processed_date").between(*[F.lit(d) for d in dates])).select(
        "entity_id", F.col("processed_date").alias("as_of")).distinct()


def process_micro_batch(batch: DataFrame, epoch_id: int, tables: EpochTables,
                        config: au.AutomationConfig) -> None:
    """Run the automation on one micro-batch of lead batches and write its tables."""
    spark = batch.sparkSession
    leads, rejected = au.unwrap_leads(batch)
    dates = ld.arrival_dates(batch)
    results = ld.process_leads(leads, config, _history(spark, tables, epoch_id, dates)).cache()
    outcomes = results.filter("inserted").select(
        "batch_id", "position", "run_id", "entity_id", "lead", *au.ENRICHED_COLS, "action", "rule_matched",
        "permission", "received_at", F.col("as_of").alias("processed_date"))
    tables.write(epoch_id, new_attempt(), {
        RESULTS: results.select(*ld.RESULT_COLS, "received_at"),
        "automation_outcomes": outcomes,
        "pending_approvals": ld.approval_queue(results),
        "action_audit_log": ld.system_audit(results),
        "failed_entities": ld.failure_records(results, config.retry_limits),
        "rejected_batches": rejected,
    })
    results.unpersist()


def run(spark: SparkSession, batches_path: str, root: str, checkpoint: str,
        config: au.AutomationConfig | None = None, files_per_trigger: int | None = None) -> EpochTables:
    """Process every landed lead-batch file not yet processed, then stop."""
    config = config or au.AutomationConfig()
    tables = EpochTables(root)
    ensure_utc(spark)
    stream = read_files(spark, batches_path, SCHEMAS["lead_batches"], files_per_trigger)
    query = (stream.writeStream
             .foreachBatch(lambda df, epoch_id: process_micro_batch(df, epoch_id, tables, config))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return tables


def results(spark: SparkSession, tables: EpochTables) -> DataFrame:
    """Per-lead results of every committed micro-batch."""
    return tables.read(spark, RESULTS).select(*ld.RESULT_COLS)


def run_summaries(spark: SparkSession, tables: EpochTables) -> DataFrame:
    """One summary per run over every committed micro-batch (a run may span several)."""
    return ld.run_summaries(tables.read(spark, RESULTS))
