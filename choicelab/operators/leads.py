"""The lead automation run and the tables derived from it.

``process_leads`` turns unwrapped leads into one decision row per lead.
The run materialises that frame once and derives every output from it:
inserted outcomes, approval queue, audit trail, failure quarantine, run
summaries and rejected payloads. Outputs are appended only for keys not yet
stored, so a rerun over the same input returns the same rows and adds nothing.
Outcomes are stored last: a run that stops half-way is completed by the next one.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from choicelab.operators import automation as au
from choicelab.operators.uploads import LEAD_FIELDS, lead_rows
from choicelab.sources.store import append, materialize, new_job_dir, read_if_exists

RESULT_COLS = ["batch_id", "position", "run_id", "entity_id", "as_of", "status", "error_type",
               "action", "rule_matched", "permission", "inserted"]


def process_leads(leads: DataFrame, config: au.AutomationConfig,
                  history_keys: DataFrame | None = None, owners: DataFrame | None = None) -> DataFrame:
    """Enrich, route, gate and deduplicate leads; one row per lead.

    Failed leads keep their raw id, get status 'failed' and never take a
    dedup slot. Processed leads are inserted when they are the first of their
    (entity_id, as_of) in arrival order and the key is not in history, or when
    they are the lead that took the key, by ``owners``.
    """
    # Written once: rules refer to the enriched fields many times, and each would parse its lead again.
    enriched = materialize(au.enrich(leads), new_job_dir(leads.sparkSession, "enriched_leads"))
    ok = enriched.filter(F.col("error_type").isNull())
    failed = enriched.filter(F.col("error_type").isNotNull())
    routed = au.route(ok, config.rules)
    gated = routed.withColumn("permission", au.permission_of(F.col("action"), config.permissions))
    deduped = au.first_per_entity_day(gated, history_keys, owners).withColumn("status", F.lit("processed"))
    failed_rows = (failed.withColumn("entity_id", F.col("raw_entity_id"))
                   .withColumn("status", F.lit("failed"))
                   .withColumn("action", F.lit(None).cast("string"))
                   .withColumn("rule_matched", F.lit(None).cast("string"))
                   .withColumn("permission", F.lit(None).cast("string"))
                   .withColumn("inserted", F.lit(False)))
    return deduped.unionByName(failed_rows)


def system_audit(results: DataFrame) -> DataFrame:
    """One audit row per inserted outcome, by the system actor."""
    action_type = (F.when(F.col("permission") == "allowed", F.lit("execute"))
                   .when(F.col("permission") == "blocked", F.lit("block"))
                   .otherwise(F.lit("queue_approval")))
    return results.filter("inserted").select(
        F.lit("system").alias("actor"), action_type.alias("action_type"), "run_id", "entity_id",
        "action", "rule_matched", "permission", "as_of")


def approval_queue(results: DataFrame) -> DataFrame:
    """One pending approval per inserted outcome whose action needs approval."""
    return (results.filter(F.col("inserted") & (F.col("permission") == "approval_required"))
            .select("entity_id", F.col("as_of").alias("approval_date"),
                    F.col("action").alias("proposed_action"),
                    F.format_string("Rule '%s' matched, requires approval", F.col("rule_matched"))
                    .alias("reason"),
                    F.lit("pending").alias("status"), F.col("received_at").alias("created_at")))


def failure_records(results: DataFrame, retry_limits: dict[str, int]) -> DataFrame:
    """Quarantine rows for failed leads with their retry limit and status."""
    limit = au.retry_limit_of(F.col("error_type"), retry_limits)
    return (results.filter(F.col("status") == "failed")
            .select("batch_id", "position", "run_id", "entity_id", "error_type", "error_message",
                    F.col("lead").alias("payload"), F.lit(0).alias("retry_count"),
                    limit.alias("max_retries"),
                    F.when(limit == 0, F.lit("dead_letter")).otherwise(F.lit("failed")).alias("status"),
                    "received_at", "as_of", F.lit(0).alias("version")))


def action_key(action, permission, dry_run) -> F.Column:
    """Key of an action in a run's action counts."""
    return (F.when(dry_run, action)
            .when(permission == "blocked", F.concat(action, F.lit(":blocked")))
            .when(permission == "approval_required", F.concat(action, F.lit(":approval_required")))
            .otherwise(action))


def count_map(df: DataFrame, group_cols: list[str], key: F.Column) -> DataFrame:
    """Per group, a map from key to its row count (empty groups are not present)."""
    return (df.groupBy(*group_cols, key.alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
            .groupBy(*group_cols)
            .agg(F.map_from_entries(F.collect_list(F.struct("_key", "_n"))).alias("action_counts")))


def result_counts(results: DataFrame) -> DataFrame:
    """Leads of each batch by how they ended: what summaries of runs add up."""
    return results.groupBy("run_id", "batch_id", "status", "inserted", "action", "permission").agg(
        F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at"), F.count(F.lit(1)).alias("n"))


def run_summaries(results: DataFrame) -> DataFrame:
    """One completed-run summary per run: inserted and failed counts and action counts."""
    return summarise(result_counts(results))


def summarise(counts: DataFrame) -> DataFrame:
    """Run summaries from ``result_counts``; ``leads`` is the number of leads a summary covers."""
    total = lambda wanted: F.sum(F.when(wanted, F.col("n")).otherwise(0))
    key = F.when(F.col("inserted"), action_key(F.col("action"), F.col("permission"), F.lit(False)))
    per_key = counts.groupBy("run_id", key.alias("key")).agg(
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"), F.sum("n").alias("n"),
        total(F.col("status") == "failed").alias("failed"))
    return per_key.groupBy("run_id").agg(
        F.lit(False).alias("dry_run"), F.lit("completed").alias("status"),
        F.min("first_at").alias("started_at"), F.max("last_at").alias("completed_at"),
        total(F.col("key").isNotNull()).alias("processed"), F.sum("failed").alias("failed"),
        F.map_from_entries(F.collect_list(F.when(F.col("key").isNotNull(), F.struct("key", "n")))).alias("action_counts"),
        F.sum("n").alias("leads"))


@dataclass
class RunTables:
    """Paths of the tables a lead automation run maintains under one root."""
    root: str

    @property
    def outcomes(self) -> str:
        return f"{self.root}/automation_outcomes"

    @property
    def approvals(self) -> str:
        return f"{self.root}/pending_approvals"

    @property
    def audit(self) -> str:
        return f"{self.root}/action_audit_log"

    @property
    def failures(self) -> str:
        return f"{self.root}/failed_entities"

    @property
    def runs(self) -> str:
        return f"{self.root}/automation_runs"

    @property
    def run_batches(self) -> str:
        return f"{self.root}/automation_run_batches"

    @property
    def rejected(self) -> str:
        return f"{self.root}/rejected_batches"

    @property
    def rejected_uploads(self) -> str:
        return f"{self.root}/rejected_uploads"

    def staging(self, token: str) -> str:
        return f"{self.root}/_staging/{token}"


OUTCOME_KEY_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("position", T.IntegerType()),
    T.StructField("entity_id", T.StringType()), T.StructField("processed_date", T.DateType())])


def stored_outcome_keys(spark: SparkSession, tables: RunTables, dates: tuple) -> DataFrame:
    """(entity_id, as_of) keys stored for a first to a last date, with the lead that took each.

    The outcome table is partitioned by ``processed_date``, so the date filter
    prunes whole partitions: a run reads the history of the days it touches,
    not every outcome ever stored.
    """
    keys = read_if_exists(spark, tables.outcomes, OUTCOME_KEY_SCHEMA)
    return keys.filter(F.col("processed_date").between(*[F.lit(d) for d in dates])).select(
        "entity_id", F.col("processed_date").alias("as_of"), "batch_id", "position")


def date_range(rows: DataFrame, date: F.Column) -> tuple:
    """First and last of the dates for which leads are processed; nulls without rows."""
    return tuple(rows.agg(F.min(date), F.max(date)).first())


def arrival_dates(batches: DataFrame) -> tuple:
    """First and last UTC date on which the batches arrived (the dates their leads are processed for)."""
    return date_range(batches, F.to_date("received_at"))


def _append_new(df: DataFrame, path: str, keys: list[str], partition_by: list[str] | None = None) -> None:
    """Append rows whose key is not stored yet; null parts of a key count as equal."""
    stored = read_if_exists(df.sparkSession, path, df.schema).select(*[F.col(k).alias(f"_{k}") for k in keys]).distinct()
    same = functools.reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
    append(df.join(stored, same, "left_anti"), path, partition_by)


def store_decisions(results: DataFrame, tables: RunTables, owners: DataFrame) -> None:
    """Queue approvals, audit and store the inserted leads whose key is not in ``owners``; outcomes come last."""
    _append_new(approval_queue(results), tables.approvals, ["entity_id", "approval_date"])
    _append_new(system_audit(results), tables.audit, ["entity_id", "as_of"])
    new = results.filter("inserted").join(owners.select("entity_id", "as_of").distinct(), ["entity_id", "as_of"], "left_anti")
    append(new.select("batch_id", "position", "run_id", "entity_id", "lead", *au.ENRICHED_COLS, "action", "rule_matched",
                      "permission", "received_at", F.col("as_of").alias("processed_date")), tables.outcomes, ["processed_date"])


def run_lead_automation(batches: DataFrame, tables: RunTables, token: str,
                        config: au.AutomationConfig | None = None) -> DataFrame:
    """Process landed batches end to end and write every side table.

    ``token`` names this invocation's staging folder. Returns the per-lead
    result, read back from its materialised copy.
    """
    leads, rejected = au.unwrap_leads(batches)
    _append_new(rejected, tables.rejected, ["batch_id"])
    return run_leads(leads, arrival_dates(batches), tables, token, config)


def run_upload_automation(uploads: DataFrame, tables: RunTables, token: str,
                          config: au.AutomationConfig | None = None) -> DataFrame:
    """Run the leads of all faultless CSV uploads through the automation, each upload as one run.

    Rejected uploads are stored with an error per faulty line. In the result and all
    tables, ``batch_id`` is the upload and ``position`` its line. Leads ask for no e-mail.
    """
    rows = materialize(lead_rows(uploads), tables.staging(token) + "_lines")
    _append_new(rows.filter("error is not null").select("upload_id", "line_no", "uploaded_at", "error"),
                tables.rejected_uploads, ["upload_id", "line_no"])
    leads = rows.filter("accepted").select(
        F.col("upload_id").alias("batch_id"), F.col("line_no").alias("position"),
        F.concat(F.lit("upload_"), F.col("upload_id")).alias("run_id"), F.col("uploaded_at").alias("received_at"),
        F.to_date("uploaded_at").alias("as_of"), F.to_json(F.struct(*LEAD_FIELDS, F.lit(False).alias("request_email"))).alias("lead"))
    return run_leads(leads, date_range(uploads, F.to_date("uploaded_at")), tables, token, config)


def run_leads(leads: DataFrame, dates: tuple, tables: RunTables, token: str,
              config: au.AutomationConfig | None = None) -> DataFrame:
    """Process leads that arrived from the first to the last of ``dates`` and write every table of the automation."""
    config = config or au.AutomationConfig()
    spark = leads.sparkSession
    owners = stored_outcome_keys(spark, tables, dates)
    results = materialize(process_leads(leads, config, owners=owners), tables.staging(token))
    _append_new(failure_records(results, config.retry_limits), tables.failures, ["batch_id", "position"])
    # A run may send batches over several calls: its summary is added up from all of them.
    counts = result_counts(results)
    _append_new(counts, tables.run_batches, ["run_id", "batch_id"])
    of_runs = spark.read.schema(counts.schema).parquet(tables.run_batches).join(
        results.select("run_id").distinct(), "run_id", "left_semi")
    _append_new(summarise(of_runs), tables.runs, ["run_id", "leads"])
    store_decisions(results, tables, owners)
    return results


def current_runs(spark: SparkSession, tables: RunTables) -> DataFrame:
    """The summary of every stored run that covers most of its leads."""
    stored = spark.read.parquet(tables.runs)
    return stored.groupBy("run_id").agg(F.max_by(F.struct(*stored.columns), "leads").alias("r")).select("r.*")


def preview(batches: DataFrame, shadow_rules: list[au.Rule],
            config: au.AutomationConfig | None = None) -> tuple[DataFrame, DataFrame]:
    """What a run over ``batches`` would do, without deduplicating or storing anything.

    Returns one row per run (leads processed and failed, processed leads per action,
    and the total variation distance between the actions of the production and
    the shadow rules) and one row per processed lead with its action, permission and rule.
    """
    config = config or au.AutomationConfig()
    leads, _ = au.unwrap_leads(batches)
    enriched = au.enrich(leads)
    ok = F.col("error_type").isNull()
    routed = au.route(au.route(enriched, config.rules), shadow_rules, "shadow_action", "shadow_rule")
    decided = routed.filter(ok).select("run_id", "entity_id", "action", au.permission_of(
        F.col("action"), config.permissions).alias("permission"), "rule_matched")
    # Runs without leads get a row of zeros; a failed lead has no action.
    counts = routed.groupBy("run_id", F.when(ok, F.col("action")).alias("action"), F.when(ok, F.col("shadow_action")).alias("shadow")).agg(
        F.count_if(ok).alias("done"), F.count_if(~ok).alias("failed")).unionByName(batches.select(
            "run_id", F.lit(None).cast("string").alias("action"), F.lit(None).cast("string").alias("shadow"),
            F.lit(0).cast("long").alias("done"), F.lit(0).cast("long").alias("failed")).distinct())
    none = F.lit(0).cast("long")
    per_action = counts.select("run_id", F.explode(F.array(
        F.struct(F.col("action").alias("action"), F.col("done").alias("done"), none.alias("shadow"), F.col("failed").alias("failed")),
        F.struct(F.col("shadow").alias("action"), none.alias("done"), F.col("done").alias("shadow"), none.alias("failed")))).alias("c")
    ).groupBy("run_id", "c.action").agg(*[F.sum(f"c.{c}").alias(c) for c in ("done", "shadow", "failed")])
    per_run = per_action.groupBy("run_id").agg(
        F.sum("done").alias("processed"), F.sum("failed").alias("failed"),
        F.map_from_entries(F.collect_list(F.when(F.col("done") > 0, F.struct("action", "done")))).alias("action_counts"),
        F.sum(F.abs(F.col("done") - F.col("shadow"))).alias("_moved"))
    return per_run.select("run_id", "processed", "failed", "action_counts", F.when(
        F.col("processed") > 0, F.col("_moved") / 2 / F.col("processed")).otherwise(0.0).alias("shadow_tvd")), decided


FAILURE_KEY = ["batch_id", "position"]


def current_failures(spark: SparkSession, tables: RunTables, schema: T.StructType) -> DataFrame:
    """Latest version of every stored failure that is not resolved."""
    log = read_if_exists(spark, tables.failures, schema)
    latest = (log.groupBy(*FAILURE_KEY)
              .agg(F.max_by(F.struct(*[c for c in log.columns]), F.col("version")).alias("_r"))
              .select("_r.*"))
    return latest.filter(F.col("status") != "resolved")


def retry_failures(spark: SparkSession, tables: RunTables, token: str,
                   config: au.AutomationConfig | None = None) -> DataFrame:
    """One retry pass over stored failures below their retry limit.

    Each retried lead is re-run from its stored payload at its original
    date, oldest first. A success (even a duplicate) resolves the failure and
    writes outcomes, approvals and audit rows like a run; a failure or an
    empty payload adds a retry and dead-letters at the limit. The failure log
    is append-only: each change is a new version of the row. Returns one row
    of totals.
    """
    config = config or au.AutomationConfig()
    probe = failure_records(spark.createDataFrame([], _LEAD_RESULT_SCHEMA), config.retry_limits)
    failures = current_failures(spark, tables, probe.schema)
    due = failures.filter((F.col("status") == "failed") & (F.col("retry_count") < F.col("max_retries")))
    empty_payload = F.col("payload").isNull() | (F.trim(F.col("payload")) == "")
    rerun_input = due.filter(~empty_payload).select(
        *FAILURE_KEY, "run_id", "received_at", "as_of", F.col("payload").alias("lead"))
    owners = stored_outcome_keys(spark, tables, date_range(due, F.col("as_of")))
    rerun = materialize(process_leads(rerun_input, config, owners=owners), tables.staging(token))
    store_decisions(rerun, tables, owners)

    outcome = rerun.select(*FAILURE_KEY, (F.col("status") == "processed").alias("_ok"))
    judged = due.join(outcome, FAILURE_KEY, "left").withColumn(
        "_ok", F.coalesce(F.col("_ok"), F.lit(False)))
    bumped = F.col("retry_count") + 1
    updated = judged.select(
        *[c for c in due.columns if c not in ("retry_count", "status", "version")],
        F.when(F.col("_ok"), F.col("retry_count")).otherwise(bumped).alias("retry_count"),
        F.when(F.col("_ok"), F.lit("resolved"))
        .when(bumped >= F.col("max_retries"), F.lit("dead_letter"))
        .otherwise(F.lit("failed")).alias("status"),
        (F.col("version") + 1).alias("version"), "_ok")
    updated = materialize(updated, tables.staging(token) + "_failures")
    append(updated.drop("_ok").select(*probe.columns), tables.failures)
    return updated.agg(
        F.count(F.lit(1)).alias("retried"),
        F.count_if(F.col("_ok")).alias("succeeded"),
        F.count_if(~F.col("_ok")).alias("failed_again"),
        F.count_if(~F.col("_ok") & (F.col("status") == "dead_letter")).alias("dead_lettered"))


_LEAD_RESULT_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()), T.StructField("position", T.IntegerType()),
    T.StructField("run_id", T.StringType()), T.StructField("entity_id", T.StringType()),
    T.StructField("error_type", T.StringType()), T.StructField("error_message", T.StringType()),
    T.StructField("lead", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("received_at", T.TimestampType()), T.StructField("as_of", T.DateType()),
])
