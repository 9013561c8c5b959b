"""Column helpers for ranks, cut-offs and ranking metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from choicelab.functions.scan import running_totals


def global_rank(df: DataFrame, order_cols: list[Column], name: str = "rank") -> DataFrame:
    """Number rows 1..n in a total order without funnelling them into one task."""
    return running_totals(df, [], order_cols, {name: F.lit(1)}).withColumn(name, F.col(name).cast("int"))


def key_rank(df: DataFrame, keys: list[str], order_cols: list[Column], name: str = "rank") -> DataFrame:
    """Number rows 1..n within each key, spreading hot keys over many tasks."""
    return running_totals(df, keys, order_cols, {name: F.lit(1)}).withColumn(name, F.col(name).cast("int"))


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only after checking it holds at most ``max_rows`` rows.

    Beyond the bound the frame is returned as is and the planner shuffles it
    (with adaptive skew handling) instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def discount(rank: Column) -> Column:
    """Positional discount 1 / log2(rank + 1)."""
    return F.lit(1.0) / F.log2(rank.cast("double") + F.lit(1.0))


def ideal_dcg(n_relevant: Column) -> Column:
    """Sum of 1/log2(i+1) for i = 1..n_relevant (0 when n_relevant is 0)."""
    return F.aggregate(
        F.sequence(F.lit(1), F.greatest(n_relevant.cast("int"), F.lit(1))),
        F.lit(0.0),
        lambda acc, i: acc + F.when(n_relevant >= 1, discount(i)).otherwise(F.lit(0.0)))


def binary_metrics_per_request(truth_ranked: DataFrame, request_cols: list[str], k: int) -> DataFrame:
    """NDCG@k, MRR and HitRate@k per request from its relevant items and their ranks.

    ``truth_ranked`` holds one row per distinct relevant item of a request with
    its ``rank`` in that request's ranking (null when the item is not ranked).
    MRR looks at the whole ranking, not just the top k.
    """
    in_top = F.col("rank") <= k
    agg = truth_ranked.groupBy(*request_cols).agg(
        F.count(F.lit(1)).alias("_n_rel"),
        F.sum(F.when(in_top, discount(F.col("rank"))).otherwise(F.lit(0.0))).alias("_dcg"),
        F.min("rank").alias("_best"),
        F.max(F.when(in_top, F.lit(1)).otherwise(F.lit(0))).alias("hit_rate"))
    idcg = ideal_dcg(F.least(F.col("_n_rel"), F.lit(k)))
    return agg.select(
        *request_cols,
        F.when(idcg > 0, F.col("_dcg") / idcg).otherwise(F.lit(0.0)).alias("ndcg"),
        F.coalesce(F.lit(1.0) / F.col("_best"), F.lit(0.0)).alias("mrr"),
        F.col("hit_rate").cast("double").alias("hit_rate"))


def top_k(df: DataFrame, partition_cols: list[str], order_cols: list[Column], k: int,
          rank_name: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows per partition; Spark plans this as a group limit."""
    w = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    return df.withColumn(rank_name, F.row_number().over(w)).filter(F.col(rank_name) <= k)
