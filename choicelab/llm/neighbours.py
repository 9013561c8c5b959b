"""Approximate nearest neighbours by inner product, over random projections in a kd-tree."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from choicelab.functions.workers import ship_by_value
from choicelab.llm.common import stage

#: Projected dimensions; must be even.
DIMENSIONS = 8
#: Probability that a neighbour has turned up when its query's search stops.
CERTAINTY = 0.95
#: Vectors of a region, which one task searches as a whole, and of a leaf of its tree.
REGION, LEAF = 4096, 128
#: Vectors that the bounds of the regions are fitted on.
SAMPLE = 20_000
#: Queries that a task answers at once.
TOGETHER = 1024


def chi_square_quantile(p: float, k: int) -> float:
    """Value that a chi-square variable with an even number ``k`` of degrees stays below with probability ``p``."""
    low, high = 0.0, 100.0 * k
    while high - low > 1e-9 * high:
        x = (low + high) / 2
        above = math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(k // 2))
        low, high = (x, high) if above > 1 - p else (low, x)
    return high


def grow(points: np.ndarray, size: int) -> tuple | None:
    """Split points at the median of their widest dimension until at most ``size`` are left: (dimension, cut, below, above)."""
    if len(points) <= size:
        return None
    wide = int(np.argmax(points.max(axis=0) - points.min(axis=0)))
    cut = float(np.median(points[:, wide]))
    below = points[:, wide] <= cut
    if below.all():
        return None
    return wide, cut, grow(points[below], size), grow(points[~below], size)


def place(tree: tuple | None, points: np.ndarray) -> np.ndarray:
    """Number of the leaf of each point, counted from the lowest cuts."""
    leaf = np.zeros(len(points), np.int64)

    def descend(node: tuple | None, rows: np.ndarray, first: int) -> int:
        if node is None:
            leaf[rows] = first
            return first + 1
        below = points[rows, node[0]] <= node[1]
        return descend(node[3], rows[~below], descend(node[2], rows[below], first))

    descend(tree, np.arange(len(points)), 0)
    return leaf


def cells(tree: tuple | None, low: np.ndarray, high: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Bounds of every leaf, in the order of their numbers."""
    if tree is None:
        return [(low, high)]
    dimension, cut, below, above = tree
    upper, lower = high.copy(), low.copy()
    upper[dimension] = lower[dimension] = cut
    return cells(below, low, upper) + cells(above, lower, high)


def box_distances(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance from each point to each box; 0 inside."""
    out = np.zeros((len(points), len(low)))
    for d in range(points.shape[1]):
        out += np.maximum(0, np.maximum(low[:, d] - points[:, d, None], points[:, d, None] - high[:, d])) ** 2
    return out


class Space:
    """Vectors with one more component, which makes all lengths equal, and their stable projections.

    Between a query, whose added component is 0, and a vector, the squared distance is
    ``longest`` + |query|^2 - 2 * inner product: the nearest vectors have the largest products.
    A normal projection of a difference, squared, is chi-square distributed in units of that distance.
    """

    def __init__(self, width: int, longest: float):
        self.longest = longest
        self.normal = np.random.default_rng(17).standard_normal((width + 1, DIMENSIONS))
        self.stop = chi_square_quantile(CERTAINTY, DIMENSIONS)

    def project(self, x: np.ndarray, query: bool) -> np.ndarray:
        added = 0 if query else np.sqrt(np.maximum(0, self.longest - np.einsum("ij,ij->i", x, x)))
        return x @ self.normal[:-1] + np.multiply.outer(np.broadcast_to(added, len(x)), self.normal[-1])

    def reach(self, x: np.ndarray, score: np.ndarray) -> np.ndarray:
        """Projected squared distance beyond which hardly any vector has a product above ``score`` with the query."""
        return self.stop * np.maximum(0, self.longest + np.einsum("ij,ij->i", x, x) - 2 * score)


class Region:
    """The vectors of one region in a kd-tree of their projections."""

    def __init__(self, space: Space, x: np.ndarray):
        self.space, self.x = space, x
        at = space.project(x, False)
        leaf = place(grow(at, LEAF), at)
        order = np.argsort(leaf, kind="stable")
        self.leaves = np.split(order, np.flatnonzero(np.diff(leaf[order])) + 1)
        self.low, self.high = (np.array([f(at[rows], axis=0) for rows in self.leaves]) for f in (np.min, np.max))

    def search(self, queries: np.ndarray, floor: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k rows with the largest products for each query, and these; -1 where there are fewer.

        Leaves are taken by projected distance. A query stops when the next leaf lies
        beyond the reach of its k-th best product, or of ``floor``, if that is larger.
        """
        n, k = len(queries), min(k, len(self.x))
        best, who = np.full((n, k), -np.inf), np.full((n, k), -1)
        away = box_distances(self.space.project(queries, True), self.low, self.high)
        order = np.argsort(away, axis=1)
        going = np.arange(n)
        for turn in range(len(self.leaves)):
            leaf = order[going, turn]
            on = away[going, leaf] <= self.space.reach(queries[going], np.maximum(floor[going], best[going].min(axis=1)))
            going, leaf = going[on], leaf[on]
            if not len(going):
                break
            for one in np.unique(leaf):
                asking, rows = going[leaf == one], self.leaves[one]
                products = np.concatenate([best[asking], queries[asking] @ self.x[rows].T], axis=1)
                names = np.concatenate([who[asking], np.broadcast_to(rows, (len(asking), len(rows)))], axis=1)
                top = np.argpartition(-products, k - 1, axis=1)[:, :k]
                best[asking], who[asking] = np.take_along_axis(products, top, 1), np.take_along_axis(names, top, 1)
        return who, best


def _search_regions(space: Space, k: int):
    """Over rows sorted by region, vectors before queries: the best vectors of each query's region."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, held, region = None, [], None
        for batch in batches:
            for at, part in batch.groupby("region", sort=False):
                if at != number:
                    number, held, region = at, [], None
                asks = part["asks"].to_numpy()
                if not asks.all():
                    held.append(part[~asks])
                for start in range(0, int(asks.sum()), TOGETHER):
                    if region is None and held:
                        known = pd.concat(held)
                        region, names, held = Region(space, np.stack(known["embedding"]).astype(float)), known["class"].to_numpy(), []
                    if region is None:
                        break
                    some = part[asks].iloc[start:start + TOGETHER]
                    x = np.stack(some["embedding"]).astype(float)
                    who, _ = region.search(x, some["floor"].to_numpy(), k)
                    row, place_ = np.nonzero(who >= 0)
                    found = who[row, place_]
                    yield pd.DataFrame({"query": some["class"].to_numpy()[row], "class": names[found],
                                        "score": np.einsum("ij,ij->i", x[row], region.x[found])})
    return run


def usable(vector: Column) -> Column:
    """Whether a vector has components, none of them null or infinite, and not only zeros."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
                      & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both tables need ``vec_id`` and ``embedding``; other columns are ignored. A query finds
    no vector that has its own id. Ranks start at 1 and go by falling product in double
    precision, then by ``vec_id``. Null or empty vectors, vectors of zeros, and those with null
    or non-finite components take no part, nor do rows without ``vec_id``; only vectors
    of equal length compare. An id on several rows stands for each of them.

    Every vector is indexed, by a few random projections. A kd-tree fitted on up to 20,000
    vectors cuts these into regions of bounded size. A query searches its own region
    first, then all regions that may hold better vectors, nearest first, until a chi-square
    test says that a nearer vector would have turned up by now with probability 0.95.
    Equal vectors are searched as one, and as one query.
    """
    rows = stage(vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("embedding")).withColumn("class", F.xxhash64("embedding")), "vectors")
    asked = stage(queries.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").alias("query_id"), F.col("embedding").cast("array<double>").alias("embedding")).withColumn(
        "query", F.xxhash64("embedding")), "queries")
    shapes = rows.groupBy(F.size("embedding").alias("width")).agg(
        F.max(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x)).alias("longest"), F.approx_count_distinct("class").alias("n")).collect()
    found = None
    for shape in shapes:  # one for each vector length
        of_width = F.size("embedding") == shape["width"]
        some = _class_neighbours(_distinct(rows.where(of_width), "class"), _distinct(asked.where(of_width), "query"), shape["longest"], shape["n"], k + 1)
        found = some if found is None else found.unionAll(some)
    if found is None:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    # A vector's k + 1 smallest ids are all that any query can need of it.
    members = rows.select("class", "vec_id").withColumn("place", F.row_number().over(Window.partitionBy("class").orderBy("vec_id"))).where(
        F.col("place") <= k + 1).drop("place")
    order = [F.desc("score"), "vec_id"]
    named = _best(found.join(members, "class"), ["query"], order, k + 1)
    lists = named.groupBy("query").agg(F.collect_list(F.struct("vec_id", "score")).alias("near"))  # k + 1 at most
    return _best(asked.select("query_id", "query").join(lists, "query").select("query_id", F.inline("near")).where(
        "vec_id != query_id"), ["query_id"], order, k).select("query_id", "rank", "vec_id", "score")


def _distinct(rows: DataFrame, key: str) -> DataFrame:
    return rows.groupBy(F.col(key).alias("class")).agg(F.first("embedding").alias("embedding"))


def _best(rows: DataFrame, keys: list[str], order: list, k: int) -> DataFrame:
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= k)


def _class_neighbours(points: DataFrame, queries: DataFrame, longest: float, n: int, k: int) -> DataFrame:
    """Best ``k`` distinct vectors of each distinct query: ``query``, ``class``, ``score``."""
    sample = np.array([r["embedding"] for r in points.orderBy("class").select("embedding").limit(SAMPLE).collect()])
    space = Space(sample.shape[1], longest)
    at = space.project(sample, False)
    tree = grow(at, max(1, math.ceil(len(sample) * REGION / max(n, 1))))
    edge = np.full(DIMENSIONS, np.inf)
    low, high = map(np.array, zip(*cells(tree, -edge, edge)))

    @F.pandas_udf("long")
    def home(embeddings: pd.Series) -> pd.Series:
        return pd.Series(place(tree, space.project(np.stack(embeddings), False)))

    @F.pandas_udf("long")
    def nearest_region(embeddings: pd.Series) -> pd.Series:
        return pd.Series(place(tree, space.project(np.stack(embeddings), True)))

    @F.pandas_udf("array<long>")
    def other_regions(embeddings: pd.Series, region: pd.Series, floor: pd.Series) -> pd.Series:
        x = np.stack(embeddings)
        away = box_distances(space.project(x, True), low, high)
        near = away <= space.reach(x, floor.to_numpy())[:, None]
        near[np.arange(len(x)), region] = False
        return pd.Series([np.flatnonzero(row) for row in near])

    placed = stage(points.withColumn("region", home("embedding")), "vector_regions").select(
        "region", F.lit(False).alias("asks"), "class", "embedding", F.lit(0.0).alias("floor"))
    output = "query long, class long, score double"

    def search(asking: DataFrame) -> DataFrame:
        return placed.unionByName(asking.withColumn("asks", F.lit(True))).repartition("region").sortWithinPartitions(
            "region", "asks").mapInPandas(_search_regions(space, k), output)

    asking = stage(queries.withColumn("region", nearest_region("embedding")), "query_regions")
    first = stage(search(asking.withColumn("floor", F.lit(float("-inf")))), "region_neighbours")
    reached = first.groupBy("query").agg(F.min("score").alias("floor"), F.count(F.lit(1)).alias("n"))
    more = asking.join(reached.withColumnRenamed("query", "class"), "class", "left").withColumn(
        "floor", F.when(F.col("n") >= k, F.col("floor")).otherwise(float("-inf"))).withColumn(
        "region", F.explode(other_regions("embedding", "region", "floor"))).select("region", "class", "embedding", "floor")
    return _best(first.unionAll(search(more)), ["query"], [F.desc("score"), "class"], k).drop("rank")


ship_by_value(__name__)
