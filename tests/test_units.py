"""Small exact cases built in the tests, including odd rows (nulls, repeats, ties, hot keys)."""

import gzip
import math

import pytest
from pyspark.sql import functions as F

from choicelab.functions.ranking import binary_metrics_per_request, key_rank
from choicelab.functions.scan import running_totals
from choicelab.operators import automation as au
from choicelab.operators import bandit
from choicelab.operators import comparison as cmp
from choicelab.operators import interactions as ia
from choicelab.operators import offpolicy as op
from choicelab.operators import rerank as rr
from choicelab.sources import files


def test_running_totals_hot_key_spread_over_partitions(spark):
    # One key holds most rows; its running count must stay exact across partitions.
    rows = [(1, i, 1.0) for i in range(500)] + [(2, i, 2.0) for i in range(7)]
    df = spark.createDataFrame(rows, "k long, t long, v double")
    out = running_totals(df, ["k"], [F.col("t")], {"n": F.lit(1), "s": F.col("v")}, num_partitions=8)
    got = {(r.k, r.t): (r.n, r.s) for r in out.collect()}
    assert got[(1, 499)] == (500, 500.0)
    assert got[(1, 0)] == (1, 1.0)
    assert got[(2, 6)] == (7, 14.0)


def test_key_rank_breaks_ties_by_order_columns(spark):
    df = spark.createDataFrame([(1, 5, 10), (1, 5, 3), (1, 9, 7), (2, 1, 1)], "u long, ts long, item long")
    out = key_rank(df, ["u"], [F.col("ts").desc(), F.col("item").asc()], "r")
    got = {(r.u, r.item): r.r for r in out.collect()}
    assert got == {(1, 7): 1, (1, 3): 2, (1, 10): 3, (2, 1): 1}


def test_ranking_metrics_exact_cases(spark):
    # Request 1: the only hit at rank 1; request 2: at rank 5; request 3: relevant item never ranked.
    truth = spark.createDataFrame([(1, 10, 1), (2, 20, 5), (3, 30, None)], "req long, item long, rank int")
    got = {r.req: r for r in binary_metrics_per_request(truth, ["req"], 5).collect()}
    assert got[1].ndcg == pytest.approx(1.0) and got[1].mrr == 1.0 and got[1].hit_rate == 1.0
    assert got[2].ndcg == pytest.approx(1 / math.log2(6)) and got[2].mrr == pytest.approx(0.2)
    assert got[3].ndcg == 0.0 and got[3].mrr == 0.0 and got[3].hit_rate == 0.0


def test_mrr_is_not_cut_at_k(spark):
    truth = spark.createDataFrame([(1, 10, 3)], "req long, item long, rank int")
    row = binary_metrics_per_request(truth, ["req"], 2).first()
    assert row.mrr == pytest.approx(1 / 3) and row.hit_rate == 0.0


def test_temporal_split_keeps_repeats_and_nulls(spark):
    rows = [(1, 10, 5.0, 1), (1, 20, 4.0, 2), (1, 30, 3.0, 3), (1, 30, 3.0, 3), (1, 40, None, 4),
            (2, 10, 4.0, 1)]
    df = spark.createDataFrame(rows, "user_id long, item_id long, rating double, ts long")
    out = ia.temporal_split(df, n_test=2).collect()
    assert len(out) == 6
    test = sorted((r.user_id, r.item_id) for r in out if r.split == "test")
    assert test == [(1, 30), (1, 40), (2, 10)]


def test_pltv_labels_future_window(spark):
    rows = [(7, 1, 2.5, 10), (7, 2, 1.0, 40), (7, 3, None, 55), (7, 4, 4.5, 70), (8, 1, 3.5, 30), (8, 2, 0.5, 61)]
    df = spark.createDataFrame(rows, "user_id long, item_id long, rating double, ts long")
    got = {(r.user_id, r.ts): r.pltv for r in ia.pltv_labels(df, horizon=30, cutoff=90).collect()}
    assert got == {(7, 10): 1.0, (7, 40): 4.5, (7, 55): 4.5, (8, 30): 0.0}


def test_total_variation_edges(spark):
    schema = "action string, n long"
    empty = spark.createDataFrame([], schema)
    one = spark.createDataFrame([("a", 3)], schema)
    assert cmp.total_variation(cmp.action_deltas(empty, empty)).first().tvd == 0.0
    assert cmp.total_variation(cmp.action_deltas(one, empty)).first().tvd == pytest.approx(0.5)
    b = spark.createDataFrame([("a", 1), ("b", 1)], schema)
    c = spark.createDataFrame([("a", 2)], schema)
    assert cmp.total_variation(cmp.action_deltas(b, c)).first().tvd == pytest.approx(0.5)


def test_enrichment_edge_cases(spark):
    # Made-up leads for the test, covering absent keys, explicit nulls and odd spellings.
    leads = [
        '{"entity_id": "x1", "company": " Tech Corp ", "role": "CTO", "source": "organic", '
        '"signup_date": "2026-3-5", "request_email": "Yes"}',
        '{"company": "BigEnterprise", "role": "manager ", "source": "Organic", "signup_date": "2026-02-30"}',
        '{"entity_id": "x3", "company": null, "role": "pm", "source": "paid_ad", "signup_date": "2026-03-01"}',
        '{"entity_id": "x4", "company": "OldCo", "role": "pm", "source": "paid_ad", "signup_date": "2026-03-01", '
        '"request_email": "maybe"}',
    ]
    df = spark.createDataFrame([(i, lead) for i, lead in enumerate(leads)], "position int, lead string") \
        .withColumn("as_of", F.to_date(F.lit("2026-03-10")))
    got = {r.position: r for r in au.enrich(df).collect()}
    assert got[0].entity_id == "x1" and got[0].request_email is True
    assert got[0].company_size_bucket == "mid" and got[0].days_since_signup == 5
    assert got[0].lead_score == 30 + 20 + 30 + 10
    assert got[1].entity_id == "unknown" and got[1].days_since_signup == 999
    assert got[1].source_quality_tier == "low" and got[1].lead_score == 5 + 5 + 0 + 15
    assert got[1].has_missing_fields is False and got[1].request_email is False
    assert got[2].error_type == "enrichment_error" and got[2].lead_score is None
    assert got[3].error_type == "enrichment_error"


def test_rules_are_checked_before_running(spark):
    df = spark.createDataFrame([(True, 50)], "has_missing_fields boolean, lead_score int")
    with pytest.raises(ValueError):
        au.route(df, [au.Rule("bad", "lead_score + 1", "x")])
    with pytest.raises(ValueError):
        au.permission_of(F.lit("x"), {"x": "maybe"})
    routed = au.route(df, [au.Rule("never", "lead_score > 100", "a")]).first()
    assert (routed.action, routed.rule_matched) == ("standard_sequence", "default_fallback")


def test_ips_and_clipping_exact(spark):
    # Weighted rewards 8, 0, 1.5 and 2; the first weight is clipped to 3.
    df = spark.createDataFrame([(1, "p", 1.0, 8.0), (2, "p", 0.0, 9.0), (3, "p", 1.0, 1.5), (4, "p", 1.0, 2.0)],
                               "decision_id long, logging_policy string, reward double, weight double")
    empty_q = spark.createDataFrame([], "decision_id long, logging_policy string")
    row = op.value_report(df, empty_q, clip=3.0).filter("logging_policy = 'all'").first()
    assert row.ips == pytest.approx(11.5 / 4) and row.clipped_ips == pytest.approx(6.5 / 4)


def test_diversity_rerank_promotes_missing_categories(spark):
    base = spark.createDataFrame(
        [(i, 100 - i, i, "A" if i <= 8 else ("B" if i <= 12 else f"C{i}")) for i in range(1, 21)],
        "item_id long, score long, base_rank int, category string")
    out = rr.diversity_rerank(base, k=5, min_categories=3).collect()
    assert [r.item_id for r in out] == [1, 2, 3, 9, 13]
    assert [r.promoted for r in out] == [False, False, False, True, True]
    capped = rr.share_cap_rerank(base, k=5, max_category_share=0.4).collect()
    assert [r.item_id for r in capped] == [1, 2, 9, 10, 13]


def test_running_totals_over_batches_and_null_keys(spark):
    rows = [(None if i % 3 == 0 else i % 3, i, 1.0) for i in range(3000)]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "70")
    try:
        out = running_totals(spark.createDataFrame(rows, "k long, t long, v double"), ["k"], [F.col("t")], {"s": F.col("v")}, num_partitions=5)
        assert {r.t: r.s for r in out.collect()} == {i: i // 3 + 1.0 for i in range(3000)}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_exploring_requests_get_k_different_items(spark):
    state = spark.createDataFrame([(i * 3, 0.5) for i in range(2001)], "item_id long, estimate double")
    requests = spark.createDataFrame([(u,) for u in range(60)], "user_id long")
    rows = [r for r in bandit.rank(requests, state, epsilon=0.1, k=500).collect() if r.explored]
    for user in {r.user_id for r in rows}:
        own = [r for r in rows if r.user_id == user]
        assert len({r.item_id for r in own}) == 500 and sorted(r["rank"] for r in own) == list(range(1, 501))
    assert rows


def test_enriching_a_lead_looks_its_fields_up_once(spark):
    leads = spark.sql("""select current_date() as as_of, '{"entity_id": "made-up"}' as lead""")
    plan = au.enrich(leads)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("$.company") <= 2


def test_rows_of_one_large_review_file_are_shared_by_tasks(spark, tmp_path):
    # Reviews made up for this test.
    lines = [f'{{"user_id": "u{i}", "asin": "a{i % 50}", "rating": {i % 5 + 1}.0, "timestamp": {i}}}' for i in range(20_000)]
    with gzip.open(tmp_path / "reviews.gz", "wt") as out:
        out.write("\n".join(lines))
    small = {"parquet.block.size": "65536", "spark.sql.files.maxPartitionBytes": "65536", "spark.sql.files.openCostInBytes": "0"}
    before = {key: spark.conf.get(key, None) for key in small}
    for key, value in small.items():
        spark.conf.set(key, value)
    try:
        parts = files.parsed_reviews(spark, str(tmp_path / "reviews.gz")).groupBy(F.spark_partition_id()).count().collect()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    assert sum(r["count"] for r in parts) == 20_000 and max(r["count"] for r in parts) < 10_000
