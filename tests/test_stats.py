"""Statistical jobs against brute-force computations on the same rows."""

from math import comb, exp, lgamma, log

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from choicelab.functions import bootstrap
from choicelab.operators import experiments as ex
from choicelab.operators.skyline import skyline
from choicelab.plans import experiments


def _clean_obs(data_dir):
    return duckdb.connect().execute(f"""
        SELECT DISTINCT ON (obs_id) obs_id, experiment_id, metric, lower(trim(arm)) AS arm, segment, value
        FROM read_parquet('{data_dir}/experiment_obs.parquet')
        WHERE lower(trim(arm)) IN ('control', 'treatment') AND value IS NOT NULL ORDER BY obs_id""").df()


def _binomial(ones, n):
    rate = ones / n
    return np.array([comb(n, i) * rate ** i * (1 - rate) ** (n - i) for i in range(n + 1)])


def _exact_interval(ones, n):
    """2.5th and 97.5th percentile of the resampled mean of 0/1 values, from binomial coefficients."""
    logs = [lgamma(n + 1) - lgamma(i + 1) - lgamma(n - i + 1) for i in range(n + 1)]
    rate = ones / n
    if rate in (0, 1):
        return rate, rate
    total = np.cumsum([exp(c + i * log(rate) + (n - i) * log(1 - rate)) for i, c in enumerate(logs)])
    return tuple(float(np.argmax(total >= q) / n) for q in (0.025, 0.975))


@pytest.mark.parametrize("control, treatment", [((3, 20), (9, 25)), ((0, 5), (2, 7)), ((4, 4), (4, 4)), ((30, 60), (30, 60))])
def test_lift_interval_of_binary_values_is_exact(spark, control, treatment):
    # Made-up arms, each with a number of ones among n values.
    rows = [("g", arm, i, float(i < ones)) for arm, (ones, n) in (("control", control), ("treatment", treatment)) for i in range(n)]
    got = ex.compare_arms(spark.createDataFrame(rows, "grp string, arm string, key long, value double"), ["grp"], 100).first()
    lifts = sorted((j / treatment[1] - i / control[1], p * q) for i, p in enumerate(_binomial(*control))
                   for j, q in enumerate(_binomial(*treatment)))
    total = np.cumsum([p for _, p in lifts])
    for end, q in ((got.ci_low, 0.025), (got.ci_high, 0.975)):
        assert end == pytest.approx(lifts[int(np.argmax(total >= q))][0], abs=1e-8)
    assert got.verdict == ("better" if got.ci_low > 0 else "no_difference")


def test_bootstrap_interval_matches_brute_force(spark, sf0001):
    obs = _clean_obs(sf0001)
    rng = np.random.default_rng(0)
    for r in experiments.bootstrap_ci(spark, sf0001).collect():
        x = obs[(obs.experiment_id == r.experiment_id) & (obs.metric == r.metric) & (obs.arm == r.arm)].value.to_numpy()
        assert r.n == len(x) and r.mean == pytest.approx(x.mean())
        assert r.ci_low <= r.mean <= r.ci_high
        if set(x) <= {0.0, 1.0}:
            assert (r.ci_low, r.ci_high) == _exact_interval(int(x.sum()), len(x))
            continue
        means = x[rng.integers(0, len(x), size=(100_000, len(x)))].mean(1)
        lo, hi = np.percentile(means, [2.5, 97.5])
        width = hi - lo
        if width > 0:
            assert abs(r.ci_low - lo) <= 0.05 * width and abs(r.ci_high - hi) <= 0.05 * width


def _values(kind):
    rng = np.random.default_rng(5)
    return {"outlier": np.r_[rng.lognormal(0, 1, 400), 50.0], "offset": 1e6 + rng.normal(size=300), "same": np.full(9, 2.5),
            "few": np.array([1.0, 2.0, 2.0, 7.0, 30.0]), "zeros": np.r_[np.zeros(900), rng.exponential(20, 60), -5.0]}[kind]


@pytest.mark.parametrize("kind", ["outlier", "offset", "same", "few", "zeros"])
def test_resampled_means_match_brute_force(spark, kind):
    x = _values(kind)
    rows = spark.createDataFrame([(None, float(v)) for v in x], "grp string, value double")
    ends = bootstrap.replicate_means(rows, ["grp"], "value", 100_000, seed=11).select(
        bootstrap.percentile_interval(F.col("means")).alias("ci")).select("ci.*").first()
    want = np.percentile(x[np.random.default_rng(0).integers(0, len(x), size=(100_000, len(x)))].mean(1), [2.5, 97.5])
    assert np.allclose(tuple(ends), want, rtol=0, atol=0.03 * (want[1] - want[0]) + 1e-9)


def test_histogram_stays_short_for_many_rows(spark):
    # Heavy-tailed values, so that distances from the mean span many doublings.
    rows = spark.range(1_000_000).select(F.lit("g").alias("grp"), F.exp(F.randn(3) * 3).alias("value"))
    bins = bootstrap.histogram(rows, ["grp"], "value").toPandas()
    assert len(bins) < 2000 and bins["n"].sum() == 1_000_000
    spread = (bins["n"] * bins["d"] ** 2).sum()
    assert (bins["n"] * bins["v"]).sum() < 1e-4 * spread and abs((bins["n"] * bins["d"]).sum()) < 1e-6 * spread


def _brute_lift(control, treatment):
    rng = np.random.default_rng(1)
    means = [np.concatenate([x[rng.integers(0, len(x), size=(5_000, len(x)))].mean(1) for _ in range(8)]) for x in (control, treatment)]
    return np.percentile(means[1] - means[0], [2.5, 97.5])


@pytest.mark.parametrize("job, keys", [(experiments.ab_experiment_report, ["experiment_id", "metric"]),
                                       (experiments.ab_segments, ["experiment_id", "metric", "segment"])])
def test_reports_of_experiments_match_brute_force(spark, sf0001, job, keys):
    groups = {k: [g[g.arm == a].value.to_numpy() for a in ("control", "treatment")] for k, g in _clean_obs(sf0001).groupby(keys)}
    rows = {tuple(r[k] for k in keys): r for r in job(spark, sf0001).collect()}
    assert set(rows) == {k for k, (c, t) in groups.items() if len(c) and len(t)}
    for key, r in rows.items():
        control, treatment = groups[key]
        assert (r.n_control, r.n_treatment) == (len(control), len(treatment))
        assert r.lift == pytest.approx(treatment.mean() - control.mean())
        assert r.verdict == ("better" if r.ci_low > 0 else "worse" if r.ci_high < 0 else "no_difference")
        if key[1] != "converted" and len(control) > 5:
            want = _brute_lift(control, treatment)
            assert np.allclose((r.ci_low, r.ci_high), want, rtol=0, atol=0.06 * (want[1] - want[0]) + 1e-9), key


def test_logged_policy_experiment_adds_up(spark, sf0001):
    rows = {(r.kpi, r.segment): r for r in experiments.logged_policy_experiment(spark, sf0001).collect()}
    assert {k for k, _ in rows} == {"reward", "value"} and {s for _, s in rows} == {"*", "high_affinity", "low_affinity"}
    for kpi in ("reward", "value"):
        whole, parts = rows[kpi, "*"], [rows[kpi, s] for s in ("high_affinity", "low_affinity")]
        assert whole.n_control == sum(p.n_control for p in parts) and whole.n_treatment == sum(p.n_treatment for p in parts)
        assert whole.mean_control == pytest.approx(sum(p.mean_control * p.n_control for p in parts) / whole.n_control)
        assert all(r.ci_low <= r.lift <= r.ci_high for r in [whole, *parts])


@pytest.mark.parametrize("n, values", [(1_000_000, 1000), (5000, 10**9), (40, 3)])
def test_skyline_equals_brute_force(spark, n, values):
    # With few values most points tie; the others lie along a falling line, so many survive.
    x = F.abs(F.xxhash64("id", F.lit(1))) % values
    points = spark.range(n).select("id", x.cast("double").alias("x"), (values - x + F.abs(F.xxhash64("id")) % 3).cast("double").alias("y"))
    odd = spark.createDataFrame([(-1, None, 1.0), (-2, float("nan"), 9e9), (-3, 9e9, None)], points.schema)
    got = sorted(r["id"] for r in skyline(points.unionAll(odd), "x", "y", "id").collect())
    want, top = [], -np.inf
    for r in points.toPandas().sort_values(["x", "y", "id"], ascending=[False, False, True]).itertuples():
        if r.y > top:
            want.append(r.id)
            top = r.y
    assert got == sorted(want)
    assert skyline(points.limit(0), "x", "y", "id").count() == 0
