"""Truncated SVD of the user-by-item rating matrix, with both sides kept as tables.

A block Krylov iteration multiplies a few item vectors by the matrix and then by its
transpose. The matrix lies in parts that hold whole users, so a part does both at once: it
gets the vectors of its items and returns its share of their new ones. No vector of a user
is moved or stored on the way. Singular values and vectors then follow from the inner
products of all blocks, matrices of some 120 rows that the driver solves (Musco and Musco,
2015). Nothing as large as the users or the catalogue leaves the executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from choicelab.functions.workers import ship_by_value
from choicelab.sources.store import materialize, new_job_dir

#: Vectors in a block beyond the components asked for, and blocks.
EXTRA, BLOCKS = 8, 5
#: Matrix entries that one task multiplies at a time.
PART_ENTRIES = 2_000_000


def rating_matrix(interactions: DataFrame) -> DataFrame:
    """(user_id, item_id, value): summed non-null ratings per pair."""
    return (interactions.filter(F.col("rating").isNotNull())
            .groupBy("user_id", "item_id").agg(F.sum("rating").alias("value")))


class Parts:
    """The matrix in parts of some ``PART_ENTRIES`` entries: one row per user, who has an entry per item at most."""

    def __init__(self, entries: DataFrame, job: str):
        n = max(-(-entries.count() // PART_ENTRIES), entries.sparkSession.sparkContext.defaultParallelism)
        dealt = entries.dropna().withColumn("part", F.pmod(F.xxhash64("user_id"), F.lit(n)).cast("int"))
        cells = dealt.groupBy("part", "user_id").agg(F.collect_list(F.struct("item_id", "value")).alias("cells"))
        self.rows = materialize(cells.select("part", "user_id", F.col("cells.item_id").alias("items"), F.col("cells.value").alias("values")), job + "/parts")
        self.items = materialize(self.rows.select("part", F.explode("items").alias("item_id")).distinct(), job + "/items_of_parts")

    def _multiply(self, vectors: DataFrame, back: bool) -> DataFrame:
        key = "item_id" if back else "user_id"

        def product(rows: pa.Table, vectors: pa.Table) -> pa.Table:
            items, users = vectors["item_id"].to_numpy(), rows["user_id"].to_numpy()
            order = np.argsort(items)
            lists = rows["items"].combine_chunks()
            item = order[np.searchsorted(items, lists.flatten().to_numpy(), sorter=order)]
            user = np.repeat(np.arange(len(users)), lists.value_lengths().to_numpy())
            values = rows["values"].combine_chunks().flatten().to_numpy()
            columns = vectors["v"].combine_chunks().flatten().to_numpy().reshape(len(items), -1).T
            out = [np.bincount(user, values * c[item], len(users)) for c in columns]
            if back:
                out = [np.bincount(item, values * c[user], len(items)) for c in out]
            return pa.table({key: items if back else users, "v": list(np.stack(out, axis=1))})

        sent = self.items.join(vectors, "item_id").select("part", "item_id", "v")
        return self.rows.groupBy("part").cogroup(sent.groupBy("part")).applyInArrow(product, f"{key} long, v array<double>")

    def times(self, vectors: DataFrame) -> DataFrame:
        """The matrix times item vectors: a row ``v`` for each user."""
        return self._multiply(vectors, back=False)

    def there_and_back(self, vectors: DataFrame, width: int) -> DataFrame:
        """The transposed matrix times the matrix times item vectors: a row ``v`` for each item."""
        sums = self._multiply(vectors, back=True).groupBy("item_id").agg(*[F.sum(F.col("v")[i]).alias(f"c{i}") for i in range(width)])
        return sums.select("item_id", F.array(*[f"c{i}" for i in range(width)]).alias("v"))


def _inner_products(rows: DataFrame, width: int, other: str = "v") -> np.ndarray:
    """Sum over all rows of the outer product of ``v`` with itself or an ``other`` vector."""
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for batch in batches:
            if len(batch):
                total += np.stack(batch["v"]).T @ np.stack(batch[other])
        yield pd.DataFrame({"at": np.arange(width * width), "x": total.ravel()})

    sums = rows.select(*{"v", other}).mapInPandas(partial, "at int, x double").groupBy("at").agg(F.sum("x").alias("x")).toPandas()
    out = np.zeros(width * width)
    out[sums["at"].to_numpy(int)] = sums["x"]
    return out.reshape(width, width)


def _orthonormal(products: np.ndarray) -> np.ndarray:
    """Matrix that turns vectors with these inner products into orthonormal ones; columns of zeros for lost rank."""
    values, vectors = np.linalg.eigh(products)
    kept = values > 1e-12 * max(values.max(initial=0), 1e-300)
    return np.where(kept, vectors / np.sqrt(np.where(kept, values, 1)), 0)


def _turned(rows: DataFrame, key: str, by: np.ndarray) -> DataFrame:
    @F.pandas_udf("array<double>")
    def turn(v: pd.Series) -> pd.Series:
        return pd.Series(list(np.stack(v) @ by))

    return rows.select(key, turn("v").alias("v"))


def _side_by_side(tables: list[DataFrame], key: str) -> DataFrame:
    named = [t.select(key, F.col("v").alias(f"v{i}")) for i, t in enumerate(tables)]
    return reduce(lambda a, b: a.join(b, key), named).select(key, F.concat(*[f"v{i}" for i in range(len(tables))]).alias("v"))


def svd(interactions: DataFrame, n_components: int = 16) -> tuple[np.ndarray, DataFrame, DataFrame]:
    """Singular values, user vectors U*S and item vectors V of the uncentred matrix of summed ratings.

    The rank is ``min(n_components, max(min(users, items) - 1, 1))``. Components that the matrix
    does not have are 0, as are the vectors of users and items without ratings.
    """
    job = new_job_dir(interactions.sparkSession, "svd")
    entries = materialize(rating_matrix(interactions), job + "/matrix")
    users, items = (materialize(interactions.select(c).distinct(), f"{job}/{c}") for c in ("user_id", "item_id"))
    rank = min(n_components, max(min(users.count(), items.count()) - 1, 1))
    width = rank + EXTRA
    parts = Parts(entries, job)
    signs = F.array(*[F.when(F.xxhash64("item_id", F.lit(i)) > 0, 1.0).otherwise(-1.0) for i in range(width)])
    block, blocks, images = parts.items.select("item_id").distinct().withColumn("v", signs), [], []
    for step in range(BLOCKS):
        blocks.append(_turned(block, "item_id", _orthonormal(_inner_products(block, width))))
        block = materialize(parts.there_and_back(blocks[-1], width), f"{job}/block_{step}")
        images.append(block)
    basis = _side_by_side(blocks, "item_id")
    upright = _orthonormal(_inner_products(basis, BLOCKS * width))
    both = basis.join(_side_by_side(images, "item_id").withColumnRenamed("v", "image"), "item_id")
    products = upright.T @ _inner_products(both, BLOCKS * width, "image") @ upright
    values, vectors = np.linalg.eigh((products + products.T) / 2)
    first = np.argsort(-values)[:rank]
    right = materialize(_turned(basis, "item_id", upright @ vectors[:, first]), job + "/right")
    none = F.array_repeat(F.lit(0.0), rank)
    whole = [materialize(ids.join(rows, key, "left").select(key, F.coalesce("v", none).alias("embedding")), f"{job}/{key}_vectors")
             for ids, rows, key in ((users, parts.times(right), "user_id"), (items, right, "item_id"))]
    return np.sqrt(np.maximum(values[first], 0)), *whole


ship_by_value(__name__)
