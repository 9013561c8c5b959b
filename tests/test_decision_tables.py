"""Off-policy jobs on a small decision log built by the test, with every quarantine case."""

import datetime as dt
import tempfile

import pytest

from choicelab.plans import offpolicy, reference_sql
from choicelab.sources.tables import SCHEMAS
from tests.sqlcheck import assert_same_rows, duckdb_rows


@pytest.fixture(scope="module")
def log_dir(spark):
    # Made-up arms and logged decisions for the test.
    folder = tempfile.mkdtemp(prefix="decision-tables-")
    arms = [(0, "a", [1.0, 0.0], 2.0), (1, "b", [0.0, 1.0], 3.0), (2, "c", [0.5, 0.5], 0.0)]
    spark.createDataFrame(arms, SCHEMAS["arm_catalog"]).write.parquet(f"{folder}/arm_catalog.parquet")
    t0 = dt.datetime(2026, 1, 1)
    log = [
        (1, t0, 1, [1.0, 2.0], 0, 1.0, 0.5, "uniform"),
        (1, t0, 1, [1.0, 2.0], 0, 1.0, 0.5, "uniform"),
        (2, t0 + dt.timedelta(days=1), 2, None, 1, 0.0, 0.3, "uniform"),
        (3, t0 + dt.timedelta(days=2), 3, [0.0, -1.0], 1, 1.0, 0.0, "softmax_v1"),
        (4, t0 + dt.timedelta(days=3), 4, [2.0, 0.5], 2, 0.0, 1.5, "softmax_v1"),
        (5, t0 + dt.timedelta(days=8), 5, [0.3, 0.3], 7, 1.0, 0.2, "softmax_v1"),
        (6, t0 + dt.timedelta(days=9), 6, [0.3, 0.1], 1, None, 0.4, "softmax_v1"),
        (7, t0 + dt.timedelta(days=9), 7, [-0.3, 0.9], 2, 1.0, 0.25, "softmax_v1"),
        (8, t0 + dt.timedelta(days=10), 8, [0.9, 0.9], 0, 0.0, 1e-6, "uniform"),
    ]
    spark.createDataFrame(log, SCHEMAS["decision_log"]).write.parquet(f"{folder}/decision_log.parquet")
    return folder


@pytest.mark.parametrize("name", ["dot_product_scores", "softmax_propensity", "offpolicy_value_report",
                                  "reward_regret_curves", "best_static_arm"])
def test_offpolicy_jobs_match_sql(spark, log_dir, name):
    got = getattr(offpolicy, name)(spark, log_dir).collect()
    assert_same_rows(got, duckdb_rows(log_dir, reference_sql.load(name)))


def test_quarantine_reasons_counted_per_policy(spark, log_dir):
    rows = {r.logging_policy: r for r in offpolicy.offpolicy_value_report(spark, log_dir).collect()}
    assert rows["all"].n + rows["all"].n_quarantined == 8
    assert rows["softmax_v1"].n_quarantined == 4 and rows["uniform"].n_quarantined == 1
