"""Exact tree SHAP attributions for boosted regression trees.

For a tree, the expected output given only the features in a set S follows
each split on a feature in S the way the row goes, and averages the two
children by their training counts on any other split (the path-dependent
expectation of Lundberg et al., 2020). A leaf adds to these expectations by
which features of the row lie within its bounds and by nothing else, so its
exact Shapley values are tabulated once for all 64 such patterns of six
features. Rows between the same thresholds share all their values: they are
counted first, and the work follows the number of such regions, not of rows.
Only the leaves' tables (some megabytes) are broadcast, and only per-feature
sums come back.
"""

from __future__ import annotations

import math
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from choicelab.functions.workers import ship_by_value


def _leaf_tables(trees: list[dict], m: int) -> list[tuple[dict[int, tuple[float, float]], np.ndarray]]:
    """For each leaf, the interval (low, high] of every feature on its path, and Shapley values per pattern.

    Bit ``f`` of a pattern says that a row's feature ``f`` lies in the leaf's interval: that is
    all a leaf's part of the expectations depends on.
    """
    sets = np.arange(1 << m)
    has = (sets[:, None] >> np.arange(m) & 1).astype(bool)
    sizes = has.sum(axis=1)
    weight = np.array([math.factorial(k) * math.factorial(m - k - 1) / math.factorial(m) for k in range(m)])
    out = []
    for tree in trees:
        for value, path in tree["leaves"]:
            bounds, cover = {}, np.ones(m)
            for f, edge, goes_left, share in path:
                low, high = bounds.get(f, (-np.inf, np.inf))
                bounds[f] = (low, min(high, edge)) if goes_left else (max(low, edge), high)
                cover[f] *= share
            expect = np.ones((1 << m, 1 << m))  # pattern x known features
            for f in bounds:
                expect *= np.where(has[:, f][None, :], has[:, f][:, None], cover[f])
            table = np.zeros((1 << m, m))
            for f in bounds:
                without = sets[~has[:, f]]
                table[:, f] = (expect[:, without | 1 << f] - expect[:, without]) @ weight[sizes[without]]
            out.append((bounds, tree["weight"] * value * table))
    return out


def _shapley(leaves: list[tuple[dict[int, tuple[float, float]], np.ndarray]], x: np.ndarray) -> np.ndarray:
    phi = np.zeros(x.shape)
    columns = np.ascontiguousarray(x.T)
    rest = (1 << x.shape[1]) - 1
    for bounds, table in leaves:
        pattern = np.full(len(x), rest & ~sum(1 << f for f in bounds))
        for f, (low, high) in bounds.items():
            pattern |= ((columns[f] > low) & (columns[f] <= high)).astype(np.int64) << f
        phi += table[pattern]
    return phi


def tree_shap(trees: list[dict], x: np.ndarray) -> np.ndarray:
    """Shapley values (rows x features) of the weighted sum of trees at the rows ``x``."""
    return _shapley(_leaf_tables(trees, x.shape[1]), x.astype(float))


def expected_value(trees: list[dict]) -> float:
    """Model output with no feature known: every split averaged by cover."""
    return float(sum(t["weight"] * sum(v * np.prod([p[3] for p in path]) for v, path in t["leaves"])
                     for t in trees))


def mean_abs_attribution(rows: DataFrame, trees: list[dict], feature_names: list[str]) -> DataFrame:
    """Mean absolute Shapley value per feature over ``rows``; missing statistics count as 0.

    Rows between the same thresholds share their values, which are computed once for all of them.
    """
    spark = rows.sparkSession
    m = len(feature_names)
    shared = spark.sparkContext.broadcast(_leaf_tables(trees, m))
    schema = T.StructType([T.StructField("n", T.LongType()),
                           T.StructField("abs_sums", T.ArrayType(T.DoubleType()))])

    def partial(batches):
        n, sums = 0, np.zeros(m)
        for pdf in batches:
            if pdf.empty:
                continue
            copies = pdf["n"].to_numpy()
            sums += copies @ np.abs(_shapley(shared.value, pdf[feature_names].to_numpy(float)))
            n += int(copies.sum())
        yield pd.DataFrame({"n": [n], "abs_sums": [sums]})

    values = rows.select(*[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in feature_names])
    edges = [sorted({float(e) for t in trees for e in t["thresholds"].get(f, ())}) for f in range(m)]
    regions = values.groupBy(*[reduce(add, [(F.col(c) > e).cast("int") for e in cuts], F.lit(0)).alias(f"_{c}")
                               for c, cuts in zip(feature_names, edges)]).agg(
        F.count(F.lit(1)).alias("n"), *[F.min(c).alias(c) for c in feature_names])
    # Few bytes but much work: a region takes some thousand steps.
    parts = regions.select("n", *feature_names).repartition(spark.sparkContext.defaultParallelism).mapInPandas(partial, schema)
    totals = parts.select("n", F.posexplode("abs_sums").alias("i", "s")).groupBy("i").agg(
        F.sum("s").alias("s"), F.sum("n").alias("n"))
    names = F.element_at(F.array(*[F.lit(f) for f in feature_names]), F.col("i") + 1)
    return totals.select(names.alias("feature"), (F.col("s") / F.col("n")).alias("mean_abs_shap"))


ship_by_value(__name__)
