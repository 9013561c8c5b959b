"""Splits, rating statistics and labels over the interactions table.

Interactions are ``(user_id, item_id, rating, ts)`` rows. No key is unique:
exact repeats and re-ratings are separate rows, and null ratings are kept as
rows but never enter a mean or a sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from choicelab.functions.ranking import bounded_broadcast, key_rank

#: Largest item-statistics table that is broadcast to the interaction rows.
ITEM_BROADCAST_ROWS = 2_000_000
#: Length of a slice of a user's history, in horizons of the future-value label.
SLICE_HORIZONS = 64

INTERACTION_COLS = ["user_id", "item_id", "rating", "ts"]


def temporal_split(interactions: DataFrame, n_test: int = 5) -> DataFrame:
    """Mark each user's newest ``n_test`` rows as 'test' and the rest as 'train'.

    Rows are ordered by ts descending, then item_id ascending, then rating
    descending with nulls last; ``recency`` is the 1-based position. A user
    with ``n_test`` rows or fewer has only test rows.
    """
    ranked = key_rank(interactions.select(*INTERACTION_COLS), ["user_id"], split_order(), "recency")
    return ranked.withColumn(
        "split", F.when(F.col("recency") <= n_test, F.lit("test")).otherwise(F.lit("train")))


def split_order() -> list:
    """Newest first: ts descending, then item_id ascending, then rating descending with nulls last."""
    return [F.col("ts").desc(), F.col("item_id").asc(), F.col("rating").desc_nulls_last()]


def newest_rows(interactions: DataFrame, n_test: int = 5) -> DataFrame:
    """Each user's newest ``n_test`` rows (the test side of the split) as a per-user top k.

    Spark plans a row-number filter as a group limit that keeps at most
    ``n_test`` rows per user in every partition before the shuffle, so a
    user with a third of all rows moves only ``n_test`` rows per partition.
    Exact repeats tied at the cut are interchangeable.
    """
    w = Window.partitionBy("user_id").orderBy(*split_order())
    return (interactions.select(*INTERACTION_COLS).withColumn("_r", F.row_number().over(w))
            .filter(F.col("_r") <= n_test).drop("_r"))


def train_item_counts(interactions: DataFrame, n_test: int = 5) -> DataFrame:
    """Train rows per item (all rows minus each user's newest ``n_test``), items with none left out."""
    all_counts = interactions.groupBy("item_id").agg(F.count(F.lit(1)).alias("_all"))
    test_counts = newest_rows(interactions, n_test).groupBy("item_id").agg(F.count(F.lit(1)).alias("_test"))
    return (all_counts.join(test_counts, "item_id", "left")
            .select("item_id", (F.col("_all") - F.coalesce(F.col("_test"), F.lit(0))).alias("score"))
            .filter(F.col("score") > 0))


def train_rows(split: DataFrame) -> DataFrame:
    return split.filter(F.col("split") == "train").select(*INTERACTION_COLS)


def test_rows(split: DataFrame) -> DataFrame:
    return split.filter(F.col("split") == "test").select(*INTERACTION_COLS)


def _rating_stats(interactions: DataFrame, key: str, avg_name: str, count_name: str,
                  std_name: str) -> DataFrame:
    rating = F.col("rating")
    return interactions.groupBy(key).agg(
        F.avg(rating).alias(avg_name),
        F.count(rating).alias(count_name),
        F.coalesce(F.stddev_samp(rating), F.lit(0.0)).alias(std_name))


def user_features(interactions: DataFrame) -> DataFrame:
    """Mean, count and sample deviation (0 below two values) of each user's ratings."""
    return _rating_stats(interactions, "user_id", "user_avg_rating", "user_rating_count",
                         "user_rating_std")


def item_features(interactions: DataFrame) -> DataFrame:
    """Mean, popularity count and sample deviation of each item's ratings."""
    return _rating_stats(interactions, "item_id", "item_avg_rating", "item_popularity",
                         "item_rating_std")


USER_FEATURES = ["user_avg_rating", "user_rating_count", "user_rating_std"]
ITEM_FEATURES = ["item_avg_rating", "item_popularity", "item_rating_std"]
SIX_FEATURES = USER_FEATURES + ITEM_FEATURES


def training_pairs(interactions: DataFrame, users: DataFrame | None = None,
                   items: DataFrame | None = None, more: tuple[str, ...] = ()) -> DataFrame:
    """Attach user and item statistics, and ``more`` columns of these two tables, to every interaction row.

    Statistics default to those of ``interactions`` itself. The item table is
    bounded by the catalogue and is broadcast after a size check; the user
    table grows with the data and is joined by shuffle.
    """
    users = users if users is not None else user_features(interactions)
    items = items if items is not None else item_features(interactions)
    items = bounded_broadcast(items, ITEM_BROADCAST_ROWS)
    return (interactions.select(*INTERACTION_COLS)
            .join(users, "user_id", "left")
            .join(items, "item_id", "left")
            .select(*INTERACTION_COLS, *SIX_FEATURES, *more))


def pltv_labels(interactions: DataFrame, horizon: int = 30, cutoff: int | None = None) -> DataFrame:
    """Sum of the same user's ratings with ts in (t, t + horizon], for rows with t + horizon <= cutoff.

    A user's history is cut into slices of many horizons, so a user with very many
    rows is spread over tasks. Each slice also gets the rows of one horizon after its end,
    and the label is the difference of two running sums within the slice.
    """
    rows = interactions.select(*INTERACTION_COLS)
    cutoff_value = cutoff if cutoff is not None else rows.agg(F.max("ts")).first()[0]
    width = SLICE_HORIZONS * max(horizon, 1)
    into = F.pmod("ts", F.lit(width))
    own = F.col("ts") - into
    slices = F.when(into < horizon, F.array(own, own - width)).otherwise(F.array(own))
    w = Window.partitionBy("user_id", "_slice").orderBy("ts")
    until = [F.coalesce(F.sum("rating").over(w.rangeBetween(Window.unboundedPreceding, end)), F.lit(0.0)) for end in (horizon, 0)]
    return (rows.filter(F.col("ts").isNotNull()).withColumn("_slice", F.explode(slices))
            .withColumn("pltv", until[0] - until[1])
            .filter((F.col("_slice") == own) & (F.col("ts") + F.lit(horizon) <= F.lit(cutoff_value)))
            .select(*INTERACTION_COLS, "pltv"))
