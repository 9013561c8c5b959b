"""Uploads in the lead automation, against the same leads sent as JSON payloads."""

import csv
import json
import os
import re
import tempfile
import uuid

import pytest

from choicelab.operators import leads as ld
from choicelab.plans import automation
from choicelab.sources.tables import read_table

FIELDS = ["entity_id", "company", "role", "source", "signup_date"]


def leads_by_hand(lines):
    """(line_no, lead) of an upload's data lines, or None if it is rejected."""
    (_, first), *rest = sorted((n, t[:-1] if t.endswith("\r") else t) for n, t in lines)
    header = next(csv.reader([first]), [])
    where = {name: i for i, name in enumerate(header) if name in FIELDS}
    out = []
    for n, text in rest:
        if text == "":
            continue
        values = next(csv.reader([text]))
        if len(values) > len(header) or any(i >= len(values) for i in where.values()):
            return None
        lead = {f: values[where[f]] if f in where else "" for f in FIELDS}
        if not lead["entity_id"] or not re.fullmatch(r"([0-9]{4}-[0-9]{2}-[0-9]{2})?", lead["signup_date"]):
            return None
        out.append((n, lead))
    return out or None


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_uploads_equal_payloads_and_rerun_adds_nothing(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    uploads = {}
    for r in read_table(spark, data_dir, "lead_uploads").collect():
        uploads.setdefault((r.upload_id, r.uploaded_at), []).append((r.line_no, r.line))
    taken = {key: leads_by_hand(lines) for key, lines in uploads.items()}
    batches = [(i, f"upload_{i}", "webhook", at, at, json.dumps({"leads": [lead for _, lead in leads]})) for (i, at), leads in taken.items() if leads]
    payloads = spark.createDataFrame(batches, "batch_id long, run_id string, channel string, sent_at timestamp, received_at timestamp, body string")
    other = ld.RunTables(tempfile.mkdtemp(prefix="payload-run-"))
    line = {i: [n for n, _ in leads] for (i, _), leads in taken.items() if leads}
    want = sorted((r.batch_id, line[r.batch_id][r.position], r.run_id, r.entity_id, r.as_of, r.action, r.rule_matched, r.permission, r.inserted)
                  for r in ld.run_lead_automation(payloads, other, uuid.uuid4().hex).collect())
    tables = ld.RunTables(tempfile.mkdtemp(prefix="upload-run-"))
    paths = [tables.outcomes, tables.audit, tables.approvals, tables.runs, tables.rejected_uploads]
    count = lambda: [spark.read.parquet(p).count() for p in paths]
    assert sorted(map(tuple, automation.upload_automation_run(spark, data_dir, tables.root).collect())) == want and want
    before = count()
    assert before[0] == before[1] == sum(r[-1] for r in want) and before[3] == len(batches)
    rejected = {r.upload_id for r in spark.read.parquet(tables.rejected_uploads).collect()}
    assert rejected == {i for (i, _), leads in taken.items() if not leads}
    assert sorted(map(tuple, automation.upload_automation_run(spark, data_dir, tables.root).collect())) == want
    assert count() == before


def test_odd_headers(spark):
    # Made-up upload lines.
    lines = [(1, 4, "company,entity_id,note"), (1, 5, "Acme,lead_1"), (1, 6, " ,lead_2,x\r"), (2, 1, "\ufeffentity_id"), (2, 2, "lead_3"),
             (3, 1, "entity_id,role"), (3, 2, "lead_4"), (4, 1, "entity_id"), (4, 2, "\r"), (5, 1, "entity_id"), (5, 2, "lead_5"), (5, 3, "lead_6,x")]
    df = spark.createDataFrame(lines, "upload_id long, line_no int, line string").selectExpr("*", "timestamp'2026-01-02 03:04:05' as uploaded_at")
    rows = sorted((r.upload_id, r.line_no or 0, r.entity_id or "", r.error is None, r.accepted) for r in ld.lead_rows(df).collect())
    assert rows == [(1, 5, "lead_1", True, True), (1, 6, "lead_2", True, True), (2, 2, "", False, False), (3, 2, "lead_4", False, False),
                    (4, 0, "", False, False), (5, 2, "lead_5", True, False), (5, 3, "lead_6", False, False)]
