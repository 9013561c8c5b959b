"""Constrained re-ranking of a ranked list by item category.

The base list is a global ranking (``item_id``, ``score``, ``base_rank``,
``category``). Both re-rankers only need each category's best titles and
the overall head of the list, which are group-limited windows and ordered
limits, so no step sorts the whole catalogue in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNMAPPED = "(unmapped)"
NO_GENRES = "(no genres listed)"


def primary_category(genres: F.Column) -> F.Column:
    """Text of genres before the first '|'; the no-genre marker becomes '(unmapped)'."""
    first = F.substring_index(genres, "|", 1)
    return F.when(genres == NO_GENRES, F.lit(UNMAPPED)).otherwise(first)


def _head(base: DataFrame, k: int) -> DataFrame:
    return base.orderBy("base_rank").limit(k)


def _finish(chosen: DataFrame, k: int, flag: str) -> DataFrame:
    w = Window.orderBy("base_rank")
    return (chosen.orderBy("base_rank").limit(k)
            .select(F.row_number().over(w).alias("rank"), "item_id", "score", "category", "base_rank",
                    (F.col("base_rank") > k).alias(flag)))


def diversity_rerank(base: DataFrame, k: int = 10, min_categories: int = 6) -> DataFrame:
    """Top k covering at least ``min_categories`` categories when the base head does not.

    The required titles are the best-ranked titles of the first
    ``min_categories`` distinct mapped categories in rank order; the rest of
    the list is filled with the best-ranked other titles.
    """
    head = _head(base, k)
    if head.select("category").distinct().count() >= min_categories:
        return _finish(head, k, "promoted")
    best_per_cat = (base.filter(F.col("category") != UNMAPPED)
                    .withColumn("_r", F.row_number().over(Window.partitionBy("category").orderBy("base_rank")))
                    .filter(F.col("_r") == 1).drop("_r"))
    required = best_per_cat.orderBy("base_rank").limit(min(min_categories, k)).cache()
    n_required = required.count()
    fill = (base.join(required.select("item_id"), "item_id", "left_anti")
            .orderBy("base_rank").limit(k - n_required))
    return _finish(required.unionByName(fill), k, "promoted")


def share_cap_rerank(base: DataFrame, k: int = 10, max_category_share: float = 0.2) -> DataFrame:
    """Top k with at most ``max(1, floor(k * share))`` titles per category, back-filled if it cannot hold."""
    cap = max(1, int(k * max_category_share))
    within = Window.partitionBy("category").orderBy("base_rank")
    eligible = base.withColumn("_cr", F.row_number().over(within)).filter(F.col("_cr") <= cap).drop("_cr")
    kept = eligible.orderBy("base_rank").limit(k)
    fill = base.join(kept.select("item_id"), "item_id", "left_anti").orderBy("base_rank").limit(k)
    n_kept = kept.count()
    chosen = kept if n_kept >= k else kept.unionByName(fill.limit(k - n_kept))
    return _finish(chosen, k, "swapped_in")


def list_metadata(lst: DataFrame, name: str, k: int) -> DataFrame:
    """Categories covered, largest category share (3 decimals) and items from beyond the base top k."""
    per_cat = lst.groupBy("category").agg(F.count(F.lit(1)).alias("_c"),
                                          F.count_if(F.col("base_rank") > k).alias("_sw"))
    return per_cat.agg(F.count(F.lit(1)).alias("n_categories"), F.max("_c").alias("_max"),
                       F.sum("_sw").alias("swapped")).select(
        F.lit(name).alias("constraint"), F.col("n_categories").cast("int").alias("n_categories"),
        F.round(F.coalesce(F.col("_max"), F.lit(0)) / F.lit(k), 3).alias("max_share"),
        F.coalesce(F.col("swapped"), F.lit(0)).cast("int").alias("swapped"))
