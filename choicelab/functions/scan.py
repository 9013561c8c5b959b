"""Running totals per key in a total order, safe for very hot keys.

``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one task,
so a key holding a third of the data (a blockbuster title, a power user, one
of two logging policies) would stall a job. ``running_totals`` instead
cuts the rows into ranges of (key, order) so a hot key spreads over many of
them, accumulates inside each range, and adds a per-(range, key) carry computed
from a table with at most one row per range and key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from choicelab.sources.store import ensure_checkpoint_dir


def _partition_count(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def running_totals(df: DataFrame, keys: list[str], order: list[Column],
                   values: dict[str, Column], num_partitions: int | None = None) -> DataFrame:
    """Add inclusive running sums of ``values`` per ``keys`` in ``order``.

    ``order`` must make the order total within a key, or leave only rows
    whose relative order does not matter. Null values add 0. Each output
    column is named after its ``values`` key; sums of integral columns stay
    ``long``, others are ``double``.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n_parts = num_partitions or _partition_count(df)
    val_names = list(values)
    staged = df.select("*", *[F.coalesce(c, F.lit(0)).alias(f"_v_{n}") for n, c in values.items()])
    ranged = staged.repartitionByRange(n_parts, *keys, *order).withColumn("_pid", F.spark_partition_id())
    w = Window.partitionBy("_pid", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    scanned = ranged.select("*", *[F.sum(f"_v_{n}").over(w).alias(f"_local_{n}") for n in val_names]).checkpoint(eager=True)

    totals = scanned.groupBy("_pid", *keys).agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in val_names])
    carry_w = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1) \
        if keys else Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select("_pid", *keys, *[
        F.coalesce(F.sum(f"_t_{n}").over(carry_w), F.lit(0)).alias(f"_c_{n}") for n in val_names])
    if not keys:
        carry = F.broadcast(carry)
    carry = carry.select(*[F.col(c).alias(f"_of_{c}") for c in ("_pid", *keys)], *[f"_c_{n}" for n in val_names])
    same = F.col("_pid") == F.col("_of__pid")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_of_{k}"))
    joined = scanned.join(carry, same, "left")
    result_cols = [c for c in df.columns]
    return joined.select(*result_cols, *[
        (F.col(f"_local_{n}") + F.coalesce(F.col(f"_c_{n}"), F.lit(0))).cast(
            scanned.schema[f"_local_{n}"].dataType).alias(n) for n in val_names])
