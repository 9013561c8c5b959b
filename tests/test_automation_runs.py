"""Lead automation writes each table once: a rerun over the same input adds nothing."""

import datetime as dt
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from choicelab.plans import automation
from choicelab.operators import approvals as ap
from choicelab.operators import automation as au
from choicelab.operators import leads as ld
from choicelab.sources.tables import read_table


def _counts(spark, tables):
    return {name: spark.read.parquet(path).count()
            for name, path in [("outcomes", tables.outcomes), ("approvals", tables.approvals),
                               ("audit", tables.audit), ("failures", tables.failures), ("runs", tables.runs)]}


def test_rerun_returns_the_same_and_adds_nothing(spark, sf0001):
    tables = ld.RunTables(tempfile.mkdtemp(prefix="lead-run-"))
    first = sorted(automation.lead_automation_run(spark, sf0001, tables.root).collect())
    before = _counts(spark, tables)
    assert before["outcomes"] == sum(r.inserted for r in first) > 0
    assert sorted(automation.lead_automation_run(spark, sf0001, tables.root).collect()) == first
    assert _counts(spark, tables) == before
    outcomes = spark.read.parquet(tables.outcomes)
    assert outcomes.count() == outcomes.select("entity_id", "processed_date").distinct().count()
    assert "processed_date" in outcomes.columns


def test_next_run_completes_one_that_stopped(spark, sf0001, monkeypatch):
    whole, halted = (ld.RunTables(tempfile.mkdtemp(prefix="lead-run-")) for _ in range(2))
    expected = sorted(automation.lead_automation_run(spark, sf0001, whole.root).collect())

    def stop(*args):
        raise RuntimeError("stopped before decisions are stored")

    with monkeypatch.context() as m, pytest.raises(RuntimeError):
        m.setattr(ld, "system_audit", stop)
        automation.lead_automation_run(spark, sf0001, halted.root)
    assert sorted(automation.lead_automation_run(spark, sf0001, halted.root).collect()) == expected
    assert _counts(spark, halted) == _counts(spark, whole)


def test_run_summary_covers_batches_of_later_calls(spark, sf0001):
    batches = read_table(spark, sf0001, "lead_batches")
    parts, whole = (ld.RunTables(tempfile.mkdtemp(prefix="lead-run-")) for _ in range(2))
    middle = batches.agg(F.expr("percentile(batch_id, 0.5)")).first()[0]
    for part in (F.col("batch_id") <= middle, F.col("batch_id") > middle):
        ld.run_lead_automation(batches.filter(part), parts, uuid.uuid4().hex)
    ld.run_lead_automation(batches, whole, uuid.uuid4().hex)
    leads = lambda t: {r.run_id: (r.leads, r.failed, r.started_at, r.completed_at) for r in ld.current_runs(spark, t).collect()}
    assert leads(parts) == leads(whole)


def test_retry_pass_updates_failure_log(spark, sf0001):
    tables = ld.RunTables(tempfile.mkdtemp(prefix="lead-retry-"))
    ld.run_lead_automation(read_table(spark, sf0001, "lead_batches"), tables, uuid.uuid4().hex)
    stored = ld.current_failures(spark, tables, spark.read.parquet(tables.failures).schema)
    due = stored.filter((F.col("status") == "failed") & (F.col("retry_count") < F.col("max_retries"))).count()
    totals = ld.retry_failures(spark, tables, uuid.uuid4().hex).first()
    assert totals.retried == due
    assert totals.succeeded + totals.failed_again == due
    after = ld.current_failures(spark, tables, spark.read.parquet(tables.failures).schema)
    assert after.filter(F.col("retry_count") > 0).count() == totals.failed_again


def test_each_queued_approval_is_decided_once(spark):
    # Made-up queue and operator decisions for the test.
    queue = spark.createDataFrame(
        [("a", "2026-01-01", "send_external_email", "pending")],
        "entity_id string, approval_date string, proposed_action string, status string"
    ).withColumn("approval_date", F.to_date("approval_date"))
    decisions = spark.createDataFrame([
        (1, "a", "2026-01-01", "operator:kim", " Approved", "2026-01-02 10:00:00"),
        (2, "a", "2026-01-01", "operator:lee", "rejected", "2026-01-02 11:00:00"),
        (3, "b", "2026-01-01", "operator:lee", "approved", "2026-01-02 09:00:00"),
        (4, "a", "2026-01-01", "operator:kim", "escalate", "2026-01-02 08:00:00"),
        (5, "a", "2026-01-01", "operator:kim", None, "2026-01-02 08:30:00"),
    ], "decision_id long, entity_id string, approval_date string, operator string, decision string, decided_at string"
    ).withColumn("approval_date", F.to_date("approval_date")).withColumn("decided_at", F.to_timestamp("decided_at"))
    resolved = {r.decision_id: (r.outcome, r.new_status) for r in ap.resolve(queue, decisions).collect()}
    assert resolved == {1: ("applied", "approved"), 2: ("conflict", None), 3: ("not_found", None),
                        4: ("invalid", None), 5: ("invalid", None)}
    final = ap.final_statuses(queue, ap.resolve(queue, decisions)).first()
    assert final.status == "approved"
    audit = ap.operator_audit(queue, ap.resolve(queue, decisions)).collect()
    assert [(r.actor, r.action_type, r.permission) for r in audit] == [
        ("operator:kim", "approve", "approved_pending_execution")]


def test_frozen_contexts_as_of_one_date(spark, sf0001):
    own = {(r.entity_id, r.as_of): r for r in automation.freeze_contexts(spark, sf0001).collect()}
    fixed = automation.freeze_contexts(spark, sf0001, as_of=dt.date(2027, 1, 1)).collect()
    assert len(fixed) == len(own) > 0 and {r.as_of for r in fixed} == {dt.date(2027, 1, 1)}
    assert max(r.enriched.days_since_signup for r in fixed) >= max(r.enriched.days_since_signup for r in own.values())


def test_dry_run_counts_every_lead_and_stores_nothing(spark):
    # Made-up payloads: a lead that comes twice, one that fails, a run without leads and one with an unreadable body.
    lead = '{"entity_id": "x", "company": "Acme", "role": "cto", "source": "referral", "signup_date": "2026-01-01"}'
    bodies = [(1, "r1", '{"leads": [%s, %s, {"entity_id": null}]}' % (lead, lead)), (2, "r2", '{"leads": []}'), (3, "r3", "{")]
    batches = spark.createDataFrame(bodies, "batch_id long, run_id string, body string").withColumn(
        "received_at", F.lit(dt.datetime(2026, 1, 3)))
    runs, leads = ld.preview(batches, [])
    got = {r.run_id: r for r in runs.collect()}
    decided = leads.collect()
    assert [r.entity_id for r in decided] == ["x", "x"]
    assert (got["r1"].processed, got["r1"].failed, got["r1"].action_counts) == (2, 1, {decided[0].action: 2})
    assert got["r1"].shadow_tvd == float(decided[0].action != au.FALLBACK_ACTION)
    assert [(got[r].processed, got[r].failed, got[r].action_counts, got[r].shadow_tvd) for r in ("r2", "r3")] == [(0, 0, {}, 0.0)] * 2
