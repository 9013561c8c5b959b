"""Near-duplicate vectors, found by binary codes of randomly rotated vectors."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from choicelab.functions.workers import ship_by_value
from choicelab.llm.common import connected_components, stage
from choicelab.llm.tiles import local_roots, map_tiles, tiles

TILE = 2048


def rotations(width: int, bits: int, tables: int, seed: int = 11) -> np.ndarray:
    """``tables`` sets of ``bits`` directions each, taken from random orthogonal matrices."""
    rng = np.random.default_rng(seed)
    rows = [np.linalg.qr(rng.standard_normal((width, width)))[0] for _ in range(-(-bits * tables // width))]
    return np.concatenate(rows)[:bits * tables].reshape(tables, bits, width)


def plan_tables(rows: int, groups: int, threshold: float, miss: float = 1e-4) -> tuple[int, int]:
    """Bits per bucket key, and tables, so that a pair at ``threshold`` is missed with probability ``miss``.

    Keys grow by one bit as the rows double, which holds the usual bucket at some 64 rows.
    """
    bits = max(4, math.ceil(math.log2(max(1, rows / max(1, groups) / 64))))
    together = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(miss) / math.log(1 - together))


def bucket_keys(unit: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """For each row and table, the signs of the rotated vector as one number."""
    tables, bits, width = directions.shape
    signs = (unit @ directions.reshape(-1, width).T > 0).reshape(len(unit), tables, bits)
    return signs @ (1 << np.arange(bits, dtype=np.int64))


def close_pairs(left: np.ndarray, right: np.ndarray, threshold: float, rotation: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of unit rows of ``left`` and ``right`` with cosine at ``threshold`` or more.

    Each left row is coded as the signs of its rotated self, a unit vector x. With
    the stored factor f = <x, row>, <x, other> / f estimates the cosine of a row and
    another without bias. The error is at most sin(angle) * sqrt(1 - f^2) / f, so an
    estimate under the bound at the threshold rules a pair out for certain. Only
    the remaining pairs are computed exactly, in double precision.
    """
    turned = left @ rotation.T
    codes = np.where(turned > 0, 1.0, -1.0).astype(np.float32) / np.float32(math.sqrt(left.shape[1]))
    factor = (codes * turned).sum(axis=1)
    estimate = codes @ (right @ rotation.T).astype(np.float32).T / factor[:, None]
    error = math.sqrt(1 - threshold ** 2) * np.sqrt(np.maximum(0, 1 - factor ** 2)) / factor
    a, b = np.nonzero(estimate >= threshold - error[:, None] - 1e-4)
    exact = np.concatenate([np.einsum("ij,ij->i", left[a[i:i + 65536]], right[b[i:i + 65536]])
                            for i in range(0, len(a), 65536)] or [np.zeros(0)])
    return a[exact >= threshold], b[exact >= threshold]


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Links and group of every vector: ``vec_id``, ``n_links``, ``component_id`` and ``kept``.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``; other columns are
    ignored. Vectors of one label and one length link if their cosine is
    ``threshold`` or more. A null label, a null or empty vector, one of zeros, and
    one with a null, infinite or undefined component link with nothing. Every row
    gives one row; repeated rows count as vectors of their own. A row without ``vec_id``
    counts as a link of others, and its component is that of its copies, or null.

    Equal vectors act as one with a number of copies. Pairs meet in buckets keyed by
    signs of random projections; each bucket returns sums of links per vector and
    links to the smallest reachable one, never its pairs. A pair that meets in
    several tables counts in the first.
    """
    usable = F.col("label").isNotNull() & (F.size("embedding") > 0) & F.forall("embedding", lambda x: F.coalesce(
        ~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False))) & F.exists("embedding", lambda x: x != 0)
    key = F.when(F.coalesce(usable, F.lit(False)), F.struct("label", "embedding"))
    rows = stage(vectors.select("vec_id", key.alias("key"), F.xxhash64("label", "embedding").alias("class")), "vectors")
    classes = stage(rows.where("key is not null").groupBy("class").agg(
        F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("key").alias("key")).select(
        "class", "node", "copies", "key.*"), "vector_classes")
    sizes = classes.groupBy("label", F.size("embedding").alias("width")).count()
    shape = sizes.groupBy("width").agg(F.max("count").alias("n")).collect()  # one row per vector length
    found = [_links(classes.where(F.size("embedding") == r["width"]), r["width"], r["n"], threshold) for r in shape]
    if not found:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    links = found[0]
    for more in found[1:]:
        links = links.unionAll(more)
    links = stage(links, "vector_links")
    sums = links.groupBy("class").agg(F.sum("n").alias("n"))
    ends = links.where("class != root").select("class", "root").distinct()
    groups = connected_components(ends)  # by class, whose smallest vector is found afterwards
    named = classes.select("class", "node", "copies").join(groups.withColumnRenamed("node", "class"), "class", "left").withColumn(
        "component", F.coalesce("component", "class"))
    first = named.groupBy("component").agg(F.min("node").alias("component_id"))
    known = named.join(first, "component").join(sums, "class", "left").select(
        "class", "component_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.lit(True).alias("usable"))
    return rows.select("vec_id", F.when(F.col("key").isNotNull(), F.col("class")).alias("class")).join(known, "class", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.when(F.col("usable"), F.col("component_id")).otherwise(F.col("vec_id")).alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))


def _links(classes: DataFrame, width: int, largest: int, threshold: float) -> DataFrame:
    """Per bucket and vector class: copies linked with it (``n``) and the smallest class it reaches (``root``)."""
    bits, tables = plan_tables(largest, 1, threshold)
    directions, rotation = rotations(width, bits, tables), rotations(width, width, 1, seed=12)[0]

    @F.pandas_udf("array<long>")
    def keys(embeddings: pd.Series) -> pd.Series:
        return pd.Series(list(bucket_keys(np.stack(embeddings.to_numpy()).astype(np.float64), directions)))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        unit = np.stack(rows["embedding"].to_numpy()).astype(np.float64)
        own_keys = bucket_keys(unit, directions)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        name, copies, table, strip = (rows[c].to_numpy() for c in ("class", "copies", "table", "strip"))
        n, ends_a, ends_b = np.zeros(len(rows), np.int64), [], []
        cuts = [0, *(np.flatnonzero(np.diff(rows["tile"].to_numpy())) + 1), len(rows)]
        for start, end in zip(cuts, cuts[1:]):
            left = right = np.arange(start, end)
            if strip[start:end].any():
                left, right = left[strip[start:end] == 0], right[strip[start:end] == 1]
            a, b = close_pairs(unit[left], unit[right], threshold, rotation)
            a, b = left[a], right[b]
            met = np.zeros(len(a), bool)
            for t in range(table[start]):
                met |= own_keys[a, t] == own_keys[b, t]
            fresh = ~met & ((a < b) | (left is not right))
            a, b = a[fresh], b[fresh]
            np.add.at(n, a, copies[b])
            np.add.at(n, b, copies[a])
            ends_a.append(a)
            ends_b.append(b)
        a, b = np.concatenate(ends_a), np.concatenate(ends_b)
        linked = np.flatnonzero(n)
        return pd.DataFrame({"class": name[linked], "n": n[linked], "root": name[local_roots(len(rows), a, b)[linked]]})

    members = classes.select("class", "copies", "embedding", "label", F.posexplode(keys("embedding")).alias("table", "key")).select(
        "class", "copies", "embedding", "table", F.xxhash64("label", "table", "key").alias("bucket"))
    return map_tiles(tiles(members, "class", TILE).drop("bucket"), compare, "class long, n long, root long", 4 * TILE)


ship_by_value(__name__)
