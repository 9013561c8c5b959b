"""Skyline of a table of points: those that no other point beats on both coordinates."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from choicelab.functions.workers import ship_by_value
from choicelab.sources.store import materialize, new_job_dir


def skyline(points: DataFrame, x: str, y: str, tie: str) -> DataFrame:
    """Rows of ``points`` for which no other row has both ``x`` and ``y`` at least as large.

    Of rows equal in both, the one with the smallest ``tie`` stays. Rows with a null or NaN
    coordinate are left out. Each batch of rows first drops what its own rows beat, so few rows
    are shuffled. These are dealt out in order of falling ``x``; a row then stays if its ``y``
    exceeds every earlier one in its partition, and the largest of the partitions before.
    """
    def best_of_batch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.sort_values([x, y, tie], ascending=[False, False, True])
            top = np.maximum.accumulate(np.r_[-np.inf, batch[y].to_numpy(float)])[:-1]
            first = np.arange(len(batch)) == 0
            yield batch[(batch[y].to_numpy(float) > top) | first]

    whole = points.filter(~F.isnan(F.coalesce(F.col(x).cast("double"), F.lit(float("nan")))) &
                          ~F.isnan(F.coalesce(F.col(y).cast("double"), F.lit(float("nan")))))
    order = [F.col(x).desc(), F.col(y).desc(), F.col(tie).asc()]
    dealt = materialize(whole.mapInPandas(best_of_batch, whole.schema).repartitionByRange(*order).withColumn(
        "_part", F.spark_partition_id()), new_job_dir(points.sparkSession, "skyline"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = dealt.groupBy("_part").agg(F.max(y).alias("_top")).select("_part", F.max("_top").over(before).alias("_earlier"))  # one row per partition
    running = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    ahead = F.greatest(F.max(y).over(running), "_earlier")
    return dealt.join(F.broadcast(parts), "_part").withColumn("_ahead", ahead).filter(
        F.col("_ahead").isNull() | (F.col(y) > F.col("_ahead"))).select(*points.columns)


ship_by_value(__name__)
