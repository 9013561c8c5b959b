"""Streams equal their batch forms after several micro-batches and a stop and restart."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from choicelab.operators import bandit as bd
from choicelab.plans import automation
from choicelab.sources.tables import read_table
from choicelab.streaming import bandit as sbd
from choicelab.streaming import leads as sld
from tests.sqlcheck import normalized


def _land(df, folder, name, n_parts, order_col):
    """Write ``df`` as ``n_parts`` files in ``order_col`` order, oldest first, as if they landed one by one."""
    bounds = df.approxQuantile(order_col, [i / n_parts for i in range(1, n_parts)], 0.0)
    edges = [None, *bounds, None]
    paths = []
    for i in range(n_parts):
        part = df
        if edges[i] is not None:
            part = part.filter(F.col(order_col) > edges[i])
        if edges[i + 1] is not None:
            part = part.filter(F.col(order_col) <= edges[i + 1])
        staging = os.path.join(folder, f"_stage_{name}_{i}")
        part.coalesce(1).write.parquet(staging)
        src = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
        paths.append((os.path.join(staging, src), os.path.join(folder, f"{name}_{i:03d}.parquet")))
    return paths


def _publish(pair, stamp):
    os.link(pair[0], pair[1])
    os.utime(pair[1], (stamp, stamp))


def test_lead_stream_survives_restart_and_matches_batch(spark, sf0001):
    work = tempfile.mkdtemp(prefix="lead-stream-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    batches = read_table(spark, sf0001, "lead_batches")
    parts = _land(batches, work, "batches", 3, "batch_id")
    for i, p in enumerate(parts[:2]):
        _publish((p[0], os.path.join(landing, os.path.basename(p[1]))), 1_000_000 + i)
    root, ckpt = os.path.join(work, "tables"), os.path.join(work, "checkpoint")
    sld.run(spark, landing, root, ckpt, files_per_trigger=1)
    _publish((parts[2][0], os.path.join(landing, os.path.basename(parts[2][1]))), 1_000_010)
    tables = sld.run(spark, landing, root, ckpt, files_per_trigger=1)
    streamed = normalized(sld.results(spark, tables).collect())
    batch = normalized(automation.lead_automation_run(spark, sf0001).collect())
    assert streamed == batch
    outcomes = tables.read(spark, "automation_outcomes")
    assert outcomes.count() == outcomes.select("entity_id", "processed_date").distinct().count()


def test_bandit_stream_independent_of_micro_batches(spark, sf0001):
    work = tempfile.mkdtemp(prefix="bandit-stream-")
    landing = os.path.join(work, "landing")
    os.makedirs(landing)
    outcomes = read_table(spark, sf0001, "outcome_log")
    for i, p in enumerate(_land(outcomes, work, "outcomes", 4, "outcome_id")):
        _publish((p[0], os.path.join(landing, os.path.basename(p[1]))), 2_000_000 + i)
    tables = sbd.run(spark, landing, os.path.join(work, "tables"), os.path.join(work, "checkpoint"), files_per_trigger=1)
    warm = bd.warm_start(read_table(spark, sf0001, "interactions"))
    streamed = normalized(sbd.current_state(spark, warm, tables).collect())
    feedback, _ = bd.feedback_rows(outcomes)
    batch = normalized(bd.apply_feedback(warm, feedback).collect())
    assert streamed == batch
