"""Lead automation jobs on small batches built by the test, with odd payloads."""

import tempfile

import pytest

from choicelab.plans import automation

# Made-up lead payloads for the test, covering each unwrapping and enrichment case.
BODIES = [
    '{"leads": [{"entity_id": "a", "company": "TechCorp", "role": "CTO", "source": "organic", '
    '"signup_date": "2026-01-01", "request_email": "YES"}, 7, "x", {"entity_id": "b"}], "entities": [{"q": 1}]}',
    '{"leads": [], "entities": [{"entity_id": "c", "company": "x"}]}',
    '{"entities": [{"entity_id": "a", "company": "OldCo", "role": "pm", "source": "paid_ad", '
    '"signup_date": "2025-1-5"}, {"entity_id": null, "company": "z"}]}',
    '{"data": [{"entity_id": "d"}]}',
    '{"leads": [{"entity_id": "e"',
    '{"leads": [{"entity_id": "a ", "company": "Big Enterprise", "role": "founder", "source": "referral", '
    '"signup_date": "2026-02-30", "request_email": "off", "utm": {"c": 1}}, '
    '{"entity_id": "f", "request_email": "maybe"}]}',
]


@pytest.fixture(scope="module")
def lead_dir(spark):
    folder = tempfile.mkdtemp(prefix="lead-tables-")
    rows = [(i + 1, f"run{i % 2}", "webhook", f"2026-01-0{1 + i // 3} 10:00:0{i}", f"2026-01-0{1 + i // 3} 10:00:0{i}",
             body) for i, body in enumerate(BODIES)]
    df = spark.createDataFrame(rows, "batch_id long, run_id string, channel string, sent_at string, "
                                     "received_at string, body string")
    df.selectExpr("batch_id", "run_id", "channel", "cast(sent_at as timestamp) as sent_at",
                  "cast(received_at as timestamp) as received_at", "body").write.parquet(f"{folder}/lead_batches.parquet")
    return folder


def test_odd_payload_counts(spark, lead_dir):
    leads = automation.read_entities_json(spark, lead_dir).collect()
    assert sorted((r.batch_id, r.position) for r in leads) == [(1, 0), (1, 3), (3, 0), (3, 1), (6, 0), (6, 1)]
    run = {(r.batch_id, r.position): r for r in automation.lead_automation_run(spark, lead_dir).collect()}
    assert run[(3, 1)].status == "failed" and run[(3, 1)].entity_id is None
    assert run[(6, 1)].error_type == "enrichment_error"
    assert run[(6, 0)].entity_id == "a " and run[(6, 0)].inserted
