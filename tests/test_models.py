"""Laws of the learned and randomised jobs, which have no single exact answer."""

import sys
import tracemalloc

import numpy as np
import pytest
from pyspark import StorageLevel
from pyspark.sql import functions as F

from choicelab.operators import attribution as at
from choicelab.operators import bandit as bd
from choicelab.operators import factors as fa
from choicelab.operators import interactions as ia
from choicelab.plans import models, offpolicy
from choicelab.sources.store import new_job_dir
from choicelab.sources.tables import read_table


@pytest.fixture(scope="module")
def inter(spark, sf0001):
    return read_table(spark, sf0001, "interactions").cache()


def _finite_known(df):
    known = df.filter(F.col("score") > float("-inf"))
    return known.filter(F.isnan("score")).count() == 0 and known.count() > 0


def _training_rows(spark, folder):
    split = ia.temporal_split(read_table(spark, folder, "interactions"), 5)
    return ia.training_pairs(ia.train_rows(split)).filter(F.col("rating").isNotNull()).cache()


def _scored(model, rows):
    return rows.withColumn("score", model.score(model.grid.user_cell(), model.grid.item_cell()))


def test_lambdarank_laws(spark, sf0001):
    # Fewer rounds than the job's default keep the suite fast; every law below holds from the first rounds.
    ranked = models.lambdarank_ranker(spark, sf0001, rounds=15).cache()
    assert _finite_known(ranked)
    per_user = ranked.filter(F.col("score") > float("-inf")).groupBy("user_id").agg(
        F.countDistinct("score").alias("d"), F.count(F.lit(1)).alias("n"))
    assert per_user.filter((F.col("n") > 1) & (F.col("d") > 1)).count() > 0


def test_recommendations_are_the_best_of_the_catalogue(spark, sf0001, inter):
    got = models.user_recommendations(spark, sf0001, k=4).toPandas().sort_values(["user_id", "rank"])
    assert got.groupby("user_id")["rank"].apply(list).map(lambda r: r == [1, 2, 3, 4]).all()
    assert set(got["user_id"]) == {r["user_id"] for r in inter.select("user_id").distinct().collect()}
    assert not got.duplicated(["user_id", "item_id"]).any()
    scored = models.pointwise_ranker(spark, sf0001).toPandas().merge(got, on=["user_id", "item_id"], how="left", suffixes=("", "_listed"))
    listed = scored.dropna(subset=["score_listed"])
    assert np.allclose(listed["score"], listed["score_listed"])
    last = got[got["rank"] == 4].set_index("user_id")["score"]
    left_out = scored[scored["score_listed"].isna()]
    assert (left_out["score"].to_numpy() <= last[left_out["user_id"]].to_numpy() + 1e-9).all()


def test_two_tower_epochs_read_one_stored_copy(spark, sf0001):
    train = ia.train_rows(ia.temporal_split(read_table(spark, sf0001, "interactions"), 5))
    triples = models.two_tower_training(spark, train, new_job_dir(spark, "tower_test"), epochs=1)[2]
    assert triples.storageLevel == StorageLevel.NONE
    assert "Exchange" not in triples._jdf.queryExecution().executedPlan().toString()
    assert triples.count() == 4 * train.filter(F.col("rating") >= 4).count()


def test_svd_singular_values_match_numpy(spark, sf0001, inter):
    got = [r.singular_value for r in models.svd_embeddings(spark, sf0001).orderBy("component").collect()]
    pairs = fa.rating_matrix(inter).collect()
    users = sorted({r.user_id for r in inter.select("user_id").distinct().collect()})
    items = sorted({r.item_id for r in inter.select("item_id").distinct().collect()})
    a = np.zeros((len(users), len(items)))
    ui, ii = {u: n for n, u in enumerate(users)}, {v: n for n, v in enumerate(items)}
    for r in pairs:
        a[ui[r.user_id], ii[r.item_id]] = r.value
    want = np.linalg.svd(a, compute_uv=False)[:len(got)]
    assert len(got) == min(16, max(min(len(users), len(items)) - 1, 1))
    assert np.allclose(got, want, rtol=0.01)


@pytest.mark.parametrize("ratings", [np.full((6, 5), 3.0), np.outer(np.arange(1, 9), [1.0, 2, 3, 0]), np.eye(7) * [5, 4, 4, 3, 2, 1, 1], np.full((1, 4), 2.0)])
def test_svd_returns_all_components_of_low_rank_matrices(spark, ratings):
    cells = [(u, 100 + i, float(v), 0) for (u, i), v in np.ndenumerate(ratings)]
    values, users, items = fa.svd(spark.createDataFrame([*cells, (0, 100, None, 1)], "user_id long, item_id long, rating double, ts long"))
    rank = max(min(ratings.shape) - 1, 1)
    assert len(values) == rank and np.allclose(values, np.linalg.svd(ratings, compute_uv=False)[:rank], atol=1e-6)
    u, v = (np.array([r["embedding"] for r in t.orderBy(t.columns[0]).collect()]) for t in (users, items))
    left, s, right = np.linalg.svd(ratings, full_matrices=False)
    best = np.linalg.norm(ratings - (left[:, :rank] * s[:rank]) @ right[:rank])
    assert np.linalg.norm(ratings - u @ v.T) <= 1.01 * best + 1e-6


def test_matrix_products_in_parts(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(fa, "PART_ENTRIES", 100)
    rng = np.random.default_rng(3)
    a = rng.integers(1, 6, (90, 30)) * (rng.random((90, 30)) < 0.6).astype(float)
    x = rng.normal(size=(30, 4))
    cells = [(u, 500 - i, float(v)) for (u, i), v in np.ndenumerate(a) if v]
    entries = spark.createDataFrame([*cells, (None, 500, 1.0), (0, None, 1.0)], "user_id long, item_id long, value double")
    vectors = spark.createDataFrame([(500 - i, row.tolist()) for i, row in enumerate(x)], "item_id long, v array<double>")
    parts = fa.Parts(entries, f"{tmp_path}/job")
    assert parts.rows.select("part").distinct().count() > 8 and parts.rows.count() == 90
    assert np.allclose([r.v for r in parts.times(vectors).orderBy("user_id").collect()], a @ x)
    assert np.allclose([r.v for r in parts.there_and_back(vectors, 4).orderBy(F.desc("item_id")).collect()], a.T @ a @ x)


def test_future_value_labels_store_nothing_and_cross_slices(spark, monkeypatch):
    rng = np.random.default_rng(5)
    # Made-up history: many equal times, a slice of 64 horizons ends at 0, 640 and 1280.
    rows = [(int(u), 1, None if r == 0 else float(r), int(t)) for u, r, t in zip(
        rng.integers(0, 2, 1500), rng.integers(0, 6, 1500), rng.integers(-40, 1400, 1500) // 3 * 3)]
    df = spark.createDataFrame(rows, "user_id long, item_id long, rating double, ts long")
    last = max(r[3] for r in rows)
    want = sorted((u, t, sum(r2 or 0 for u2, _, r2, t2 in rows if u2 == u and t < t2 <= t + 10)) for u, _, _, t in rows if t + 10 <= last)
    with monkeypatch.context() as patch:
        patch.setattr(type(df), "checkpoint", None)
        got = ia.pltv_labels(df, 10)
    assert sorted((r.user_id, r.ts, r.pltv) for r in got.collect()) == want


def test_bpr_triples_and_sample_laws(spark, sf0001, inter):
    triples = models.bpr_triples(spark, sf0001).cache()
    positives = inter.filter(F.col("rating") >= 4).count()
    assert triples.count() == 4 * positives
    catalogue = {r.item_id for r in inter.select("item_id").distinct().collect()}
    assert {r.neg_item for r in triples.select("neg_item").distinct().collect()} <= catalogue
    drawn = [r["count"] for r in triples.groupBy("neg_item").count().collect()]
    expected = 4 * positives / len(catalogue)
    assert len(drawn) == len(catalogue) and max(abs(n - expected) for n in drawn) < 6 * expected ** 0.5
    assert sorted(map(repr, triples.collect())) == sorted(map(repr, models.bpr_triples(spark, sf0001).collect()))
    sample = models.seeded_sample(spark, sf0001, n=1000).collect()
    assert len(sample) == min(1000, inter.count())
    assert sorted(map(repr, sample)) == sorted(map(repr, models.seeded_sample(spark, sf0001, n=1000).collect()))
    other = models.seeded_sample(spark, sf0001, n=1000, seed=7).collect()
    assert sorted(map(repr, other)) != sorted(map(repr, sample))
    assert read_table(spark, sf0001, "interactions").exceptAll(spark.createDataFrame(sample, inter.schema)).count() \
        == inter.count() - len(sample)


def test_epsilon_greedy_laws(spark, sf0001, inter):
    ranked = models.epsilon_greedy_rank(spark, sf0001).cache()
    state = bd.warm_start(inter)
    top = [r.item_id for r in state.orderBy(F.col("estimate").desc(), F.col("item_id")).limit(10).collect()]
    exploit = ranked.filter(~F.col("explored"))
    for user_rows in exploit.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("rank", "item_id")))
                                                     .alias("l")).limit(20).collect():
        assert [x.item_id for x in user_rows.l] == top
    share = ranked.select("user_id", "explored").distinct().agg(F.avg(F.col("explored").cast("double"))).first()[0]
    assert 0.0 < share < 0.3
    with pytest.raises(ValueError):
        bd.rank(inter, state, epsilon=0.2)


def test_attributions_are_computed_once_for_rows_between_the_same_thresholds(spark):
    tree = {"weight": 1.0, "thresholds": {0: np.array([2.0])}, "leaves": [(1.0, [(0, 2.0, True, 0.25)]), (5.0, [(0, 2.0, False, 0.75)])]}
    rows = spark.range(4000).selectExpr("cast(id % 4 as double) + 1 as a", "0.0 as b")
    found = at.mean_abs_attribution(rows, [tree], ["a", "b"])
    # The mean is 4: two quarters of the rows lie 3 below it, the others 1 above.
    assert {r["feature"]: round(r["mean_abs_shap"], 9) for r in found.collect()} == {"a": 2.0, "b": 0.0}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan[plan.index("MapInPandas"):]


def test_doubly_robust_terms_follow_from_the_reward_model(spark, sf0001):
    rows = offpolicy.doubly_robust(spark, sf0001).toPandas()
    log = read_table(spark, sf0001, "decision_log").dropDuplicates(["decision_id"]).toPandas().set_index("decision_id")
    arms = {r["arm_id"]: np.array(r["features"]) for r in read_table(spark, sf0001, "arm_catalog").collect()}
    for r in rows.iloc[::200].itertuples():
        decision = log.loc[r.decision_id]
        e = {a: np.exp(np.dot(decision.context, f) / 0.5) for a, f in arms.items()}
        assert r.target_prob == pytest.approx(e[decision.action] / sum(e.values()))
        assert r.weight == pytest.approx(r.target_prob / decision.propensity) and r.reward == decision.reward
    assert np.allclose(rows["dr_term"], rows["q"] + rows["weight"] * (rows["reward"] - rows["q"])) and rows["q"].between(0, 1).all()
    study = {r["estimator"]: r for r in offpolicy.estimator_variance_study(spark, sf0001, folds=20).collect()}
    folds = rows.groupby(rows["decision_id"] % 20)
    for name, terms in (("dr", rows["dr_term"]), ("ips", rows["weight"] * rows["reward"]), ("clipped_ips", rows["weight"].clip(upper=10) * rows["reward"])):
        means = terms.groupby(rows["decision_id"] % 20).mean()
        assert (study[name]["folds"], study[name]["mean"], study[name]["std"]) == (len(folds), pytest.approx(means.mean()), pytest.approx(means.std(ddof=0)))
    assert study["dr"]["reduction"] == pytest.approx(1 - study["dr"]["std"] ** 2 / study["ips"]["std"] ** 2)


def test_reward_model_laws(spark, sf0001):
    q = offpolicy.reward_model(spark, sf0001)
    log = read_table(spark, sf0001, "decision_log").dropDuplicates(["decision_id"])
    j = q.join(log, "decision_id").agg(
        F.min("q"), F.max("q"), F.avg("q"), F.avg("reward"),
        F.avg(F.when(F.col("reward") == 1, F.col("q"))), F.avg(F.when(F.col("reward") == 0, F.col("q")))).first()
    assert 0 < j[0] and j[1] < 1
    assert abs(j[2] - j[3]) < 0.005
    assert j[4] > j[5]
