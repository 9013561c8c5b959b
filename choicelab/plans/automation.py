"""Lead automation jobs over landed lead payloads and operator decisions.

Jobs that run the automation write its tables (outcomes partitioned by
processed date, approvals, audit log, failures, run summaries, rejected
payloads) under a fresh folder of the session's output root and return the
frame the job is named for.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from choicelab.operators import approvals as ap
from choicelab.operators import automation as au
from choicelab.operators import comparison as cmp
from choicelab.operators import leads as ld
from choicelab.operators import uploads as up
from choicelab.sources.store import append, materialize, new_job_dir, output_root
from choicelab.sources.tables import read_table


def _batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lead_batches")


def _run(spark: SparkSession, data_dir: str, job: str,
         config: au.AutomationConfig | None = None) -> tuple[DataFrame, ld.RunTables]:
    tables = ld.RunTables(new_job_dir(spark, job))
    results = ld.run_lead_automation(_batches(spark, data_dir), tables, uuid.uuid4().hex, config)
    return results, tables


def read_entities_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per lead found in each landed payload; unparseable bodies are stored as rejected."""
    leads, rejected = au.unwrap_leads(_batches(spark, data_dir))
    append(rejected, new_job_dir(spark, "read_entities_json") + "/rejected_batches")
    return leads.select("batch_id", "position", "run_id", "received_at", "as_of", "lead")


def enrich_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enriched fields of every landed lead, or its enrichment error."""
    leads, _ = au.unwrap_leads(_batches(spark, data_dir))
    return au.enrich(leads).select("batch_id", "position", "entity_id", *au.ENRICHED_COLS, "error_type")


def _routed(spark: SparkSession, data_dir: str) -> DataFrame:
    leads, _ = au.unwrap_leads(_batches(spark, data_dir))
    ok = au.enrich(leads).filter(F.col("error_type").isNull())
    return au.route(ok, au.DEFAULT_RULES)


def apply_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Action and rule of the first matching rule for every enriched lead."""
    return _routed(spark, data_dir).select("batch_id", "position", "action", "rule_matched")


def check_permissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Permission level of every routed action; unknown actions are blocked."""
    return _routed(spark, data_dir).select(
        "batch_id", "position", "action",
        au.permission_of(F.col("action"), au.DEFAULT_PERMISSIONS).alias("permission"))


def dedup_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each successfully processed lead is the first of its entity and day."""
    routed = _routed(spark, data_dir)
    return au.first_per_entity_day(routed).select("batch_id", "position", "entity_id", "as_of", "inserted")


def _own_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """The one folder of a job's tables for each source of data, so that a rerun finds what is stored."""
    return f"{output_root(spark)}/{job}/{hashlib.sha256(data_dir.rstrip('/').encode()).hexdigest()[:16]}"


def lead_automation_run(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Process every landed payload end to end and write all automation tables under ``folder``.

    A rerun returns the same rows and stores nothing twice.
    """
    tables = ld.RunTables(folder or _own_folder(spark, "lead_automation_run", data_dir))
    return ld.run_lead_automation(_batches(spark, data_dir), tables, uuid.uuid4().hex).select(*ld.RESULT_COLS)


def upload_automation_run(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Validate operators' CSV uploads, reject faulty ones whole, and run the others through the lead automation.

    All automation tables, and the rejected uploads with their errors, are kept under ``folder``. A rerun
    returns the same rows and stores nothing twice.
    """
    tables = ld.RunTables(folder or _own_folder(spark, "upload_automation_run", data_dir))
    results = ld.run_upload_automation(read_table(spark, data_dir, "lead_uploads"), tables, uuid.uuid4().hex)
    return results.select(F.col("batch_id").alias("upload_id"), F.col("position").alias("line_no"), "run_id", "entity_id",
                          "as_of", "action", "rule_matched", "permission", "inserted")


def automation_dry_run(spark: SparkSession, data_dir: str, shadow_rules: list[au.Rule] | None = None) -> DataFrame:
    """What each run would do under production and shadow rules; nothing is deduplicated or stored."""
    rules = shadow_rules if shadow_rules is not None else _without("low_value_old")
    return ld.preview(_batches(spark, data_dir), rules)[0]


def queue_approvals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pending approvals queued by a run, newest first."""
    results, _ = _run(spark, data_dir, "queue_approvals")
    return ld.approval_queue(results).orderBy(F.col("created_at").desc(), F.col("entity_id").asc())


def quarantine_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed leads with stage, message, payload and retry limit, as stored by a run."""
    results, _ = _run(spark, data_dir, "quarantine_failures")
    return ld.failure_records(results, au.DEFAULT_RETRY_LIMITS).select(
        "batch_id", "position", "run_id", "entity_id", "error_type", "error_message", "payload",
        "retry_count", "max_retries", "status")


def approval_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply operator decisions to the queue; store final statuses and operator audit rows."""
    results, tables = _run(spark, data_dir, "approval_resolution")
    queue = ld.approval_queue(results)
    resolved = materialize(ap.resolve(queue, read_table(spark, data_dir, "approval_decisions")),
                           tables.root + "/approval_resolutions")
    append(ap.final_statuses(queue, resolved), tables.root + "/approval_status")
    append(ap.operator_audit(queue, resolved), tables.audit)
    return resolved.select("decision_id", "entity_id", "approval_date", "outcome", "new_status")


def audit_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """System audit rows of a run plus operator rows of applied approval decisions."""
    results, tables = _run(spark, data_dir, "audit_events")
    queue = ld.approval_queue(results)
    resolved = ap.resolve(queue, read_table(spark, data_dir, "approval_decisions"))
    append(ap.operator_audit(queue, resolved), tables.audit)
    return spark.read.parquet(tables.audit).select(
        "actor", "action_type", "run_id", "entity_id", "action", "rule_matched", "permission")


def freeze_contexts(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Snapshot of every stored decision: raw lead, enriched record, action and rule.

    ``as_of`` enriches every lead as on that date; by default each keeps its own.
    """
    results, tables = _run(spark, data_dir, "freeze_contexts")
    snapshot = _frozen(results)
    if as_of is not None:
        dated = snapshot.select(F.col("entity_id").alias("_id"), F.lit(as_of).alias("as_of"), "lead", "action", "rule_matched")
        snapshot = au.enrich(dated).select(F.col("_id").alias("entity_id"), "as_of", "lead",
                                           F.struct(*au.ENRICHED_COLS).alias("enriched"), "action", "rule_matched")
    return materialize(snapshot, tables.root + "/frozen_contexts")


def _frozen(results: DataFrame) -> DataFrame:
    return results.filter("inserted").select(
        "entity_id", "as_of", "lead",
        F.struct(*au.ENRICHED_COLS).alias("enriched"), "action", "rule_matched")


def _without(rule_name: str) -> list[au.Rule]:
    return [r for r in au.DEFAULT_RULES if r.name != rule_name]


def rules_replay_gate(spark: SparkSession, data_dir: str, candidate_rules: list[au.Rule] | None = None,
                      threshold: float = 0.15) -> DataFrame:
    """Replay candidate rules on frozen contexts and gate the change by total variation distance."""
    rules = candidate_rules if candidate_rules is not None else _without("stale_cold_lead")
    results, tables = _run(spark, data_dir, "rules_replay_gate")
    frozen = materialize(_frozen(results), tables.root + "/frozen_contexts")
    replayed = au.route(frozen.select("*", "enriched.*"), rules, "new_action", "new_rule")
    replayed = materialize(replayed.drop(*au.ENRICHED_COLS), tables.root + "/replayed_contexts")
    changed_rows = replayed.filter(F.col("action") != F.col("new_action"))
    append(changed_rows.select("entity_id", "as_of", F.col("action").alias("old_action"),
                               F.col("rule_matched").alias("old_rule"), "new_action", "new_rule"),
           tables.root + "/changed_contexts")
    base = replayed.groupBy("action").agg(F.count(F.lit(1)).alias("n"))
    cand = replayed.groupBy(F.col("new_action").alias("action")).agg(F.count(F.lit(1)).alias("n"))
    deltas = cmp.action_deltas(base, cand)
    tvd = cmp.total_variation(deltas).first()["tvd"]
    changed = changed_rows.count()
    return deltas.select("action", "baseline_n", "candidate_n", "delta",
                         F.lit(tvd).alias("tvd"), F.lit(changed).cast("long").alias("changed"),
                         F.lit(tvd <= threshold).alias("passed"))


def shadow_rules_run(spark: SparkSession, data_dir: str, shadow_rules: list[au.Rule] | None = None) -> DataFrame:
    """Shadow rule set beside production on inserted outcomes; per-run TVD and deltas stored."""
    rules = shadow_rules if shadow_rules is not None else _without("low_value_old")
    results, tables = _run(spark, data_dir, "shadow_rules_run")
    shadow = au.route(results.filter("inserted"), rules, "shadow_action", "shadow_rule")
    rows = materialize(shadow.select(
        "run_id", "entity_id", "as_of", F.col("action").alias("production_action"),
        F.col("rule_matched").alias("production_rule"), "shadow_action", "shadow_rule",
        (F.col("action") != F.col("shadow_action")).alias("diverged")), tables.root + "/shadow_outcomes")
    prod = rows.groupBy("run_id", F.col("production_action").alias("action")).agg(F.count(F.lit(1)).alias("n"))
    shad = rows.groupBy("run_id", F.col("shadow_action").alias("action")).agg(F.count(F.lit(1)).alias("n"))
    deltas = cmp.action_deltas(prod, shad, ["run_id"])
    append(deltas, tables.root + "/shadow_deltas")
    append(cmp.total_variation(deltas, ["run_id"]), tables.root + "/shadow_runs")
    return rows


def failed_lead_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """One retry pass over the failures a run quarantined; returns the four totals."""
    _, tables = _run(spark, data_dir, "failed_lead_retry")
    return ld.retry_failures(spark, tables, uuid.uuid4().hex)


def validate_entity_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every uploaded lead CSV; store accepted rows and per-upload verdicts with their errors."""
    uploads = read_table(spark, data_dir, "lead_uploads")
    job = new_job_dir(spark, "validate_entity_csv")
    checked = materialize(up.validate(uploads), job + "/checked_rows")
    append(checked.filter("upload_accepted").drop("error"), job + "/accepted_rows")
    append(up.upload_verdicts(uploads, checked), job + "/upload_verdicts")
    return checked
