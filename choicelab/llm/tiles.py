"""Compare the members of buckets, splitting large buckets into pairs of strips.

Candidate searches put rows into buckets and compare those that share one. A
bucket can hold a large part of all rows, so a bucket above ``size`` members is
dealt into strips, and each pair of strips is a tile of its own: no task ever
holds more than one tile, and every pair of members still meets exactly once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from choicelab.functions.workers import ship_by_value


def tiles(members: DataFrame, node: str, size: int) -> DataFrame:
    """Give each row of ``members`` (with a ``bucket`` long) the tiles it takes part in.

    Adds ``tile`` (long) and ``strip``; a tile compares strip 0 with strip 1, or
    strip 0 within itself. Buckets of one member are dropped: they hold no pair.
    """
    counts = members.groupBy("bucket").count().where("count > 1").select(
        "bucket", F.ceil(F.col("count") / size).cast("int").alias("_strips"))
    dealt = members.join(counts, "bucket").withColumn(
        "_own", F.when(F.col("_strips") > 1, F.expr(f"pmod(xxhash64({node}), _strips)").cast("int")).otherwise(0))
    pairs = F.transform(F.sequence(F.lit(0), F.col("_strips") - 1), lambda other: F.struct(
        F.least(F.col("_own"), other).alias("a"), F.greatest(F.col("_own"), other).alias("b")))
    return (dealt.withColumn("_pair", F.explode(pairs))
            .select("*", F.when(F.col("_strips") > 1, F.xxhash64("bucket", "_pair.a", "_pair.b"))
                    .otherwise(F.col("bucket")).alias("tile"),
                    F.when(F.col("_own") == F.col("_pair.a"), 0).otherwise(1).alias("strip"))
            .drop("_strips", "_own", "_pair"))


def map_tiles(tiled: DataFrame, work: Callable[[pd.DataFrame], pd.DataFrame], schema: str,
              rows: int) -> DataFrame:
    """Run ``work`` on whole tiles, several at a time, about ``rows`` rows a call.

    The rows of a tile arrive together, in order of ``tile``. Batches are cut only
    between tiles, so memory is bounded by ``rows`` plus one tile.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        n = 0
        for batch in batches:
            held.append(batch)
            n += len(batch)
            if n < rows:
                continue
            whole = pd.concat(held, ignore_index=True)
            last = whole["tile"].to_numpy()
            cut = int(np.searchsorted(last, last[-1]))
            if cut:
                yield work(whole.iloc[:cut].reset_index(drop=True))
            held, n = [whole.iloc[cut:]], len(whole) - cut
        if n:
            yield work(pd.concat(held, ignore_index=True))

    ordered = tiled.repartition("tile").sortWithinPartitions("tile")
    return ordered.mapInPandas(run, schema)


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0..n-1 linked by pairs (a, b): the smallest node each one reaches."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, root[a], low)
        np.minimum.at(new, root[b], low)
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            break
        root = new
    return root


ship_by_value(__name__)
