"""Epsilon-greedy bandit over items: warm start, batch updates and per-request ranking.

Arm state is ``(item_id, reward_sum, pulls)``. Ratings 1..5 warm-start the
state as rewards 0..1. Randomness (the explore coin, the shuffled order) is
a hash of a seed and the request and item keys, so a rerun reproduces every
row and no state lives outside the tables.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from choicelab.functions.ranking import bounded_broadcast, global_rank

MAX_EPSILON = 0.1
#: Largest catalogue broadcast to map sampled positions back to items.
CATALOGUE_BROADCAST_ROWS = 2_000_000


def hash_uniform(*cols: Column) -> Column:
    """A uniform number in [0, 1) from a hash of the given columns."""
    h = F.xxhash64(*cols)
    return (F.pmod(h, F.lit(1 << 53)).cast("double") + 0.5) / float(1 << 53)


def warm_start(interactions: DataFrame) -> DataFrame:
    """Per item: pulls = rows; reward_sum = (sum of ratings - pulls) / 4; estimate = reward_sum / pulls."""
    state = interactions.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("pulls"),
        ((F.coalesce(F.sum("rating"), F.lit(0.0)) - F.count(F.lit(1))) / 4.0).alias("reward_sum"))
    return state.select("item_id", "reward_sum", "pulls", (F.col("reward_sum") / F.col("pulls")).alias("estimate"))


def feedback_rows(outcomes: DataFrame, policy_id: str = "epsilon_greedy") -> tuple[DataFrame, DataFrame]:
    """Served rewards of a policy split into applicable feedback and rejected rows with a reason."""
    fb = (outcomes.filter((F.col("policy_id") == policy_id) & F.col("action").rlike(r"^[0-9]+$")
                          & F.col("reward").isNotNull())
          .withColumn("item_id", F.col("action").cast("long")))
    bad = (F.col("reward") < 0) | (F.col("reward") > 1)
    rejected = fb.filter(bad).withColumn("reason", F.lit("reward outside [0, 1]"))
    return fb.filter(~bad).select("item_id", "reward"), rejected


def apply_feedback(state: DataFrame, feedback: DataFrame) -> DataFrame:
    """Add each reward and one pull per feedback row; unseen arms start at zero."""
    fb = feedback.groupBy("item_id").agg(F.sum("reward").alias("_r"), F.count(F.lit(1)).alias("_n"))
    merged = state.select("item_id", "reward_sum", "pulls").join(fb, "item_id", "full")
    reward_sum = F.coalesce(F.col("reward_sum"), F.lit(0.0)) + F.coalesce(F.col("_r"), F.lit(0.0))
    pulls = F.coalesce(F.col("pulls"), F.lit(0)) + F.coalesce(F.col("_n"), F.lit(0))
    return merged.select("item_id", reward_sum.alias("reward_sum"), pulls.cast("long").alias("pulls")).withColumn(
        "estimate", F.when(F.col("pulls") > 0, F.col("reward_sum") / F.col("pulls")).otherwise(F.lit(0.0)))


def _draw(seed: int, j: Column) -> Column:
    """A position from 0 to j, by seed and user."""
    return F.pmod(F.xxhash64(F.lit(seed), F.col("user_id"), j), j + 1)


def rank(requests: DataFrame, state: DataFrame, epsilon: float = 0.1, k: int = 10, seed: int = 7,
         max_epsilon: float = MAX_EPSILON) -> DataFrame:
    """Top k (item, score, rank, explored) per request, one explore coin per request.

    Exploiting requests all receive the same list: candidates by estimate
    descending, then item_id. Exploring requests receive the first k items of
    a random permutation of the catalogue, always k different ones if it has as
    many, scored n..1 by rank.
    """
    if epsilon > max_epsilon:
        raise ValueError(f"epsilon {epsilon} exceeds the cap {max_epsilon}")
    cands = state.select("item_id", F.coalesce(F.col("estimate"), F.lit(0.0)).alias("score"))
    exploit_list = cands.orderBy(F.col("score").desc(), F.col("item_id").asc()).limit(k).collect()
    n_items = cands.count()
    coin = hash_uniform(F.lit(seed), F.lit("coin"), F.col("user_id")) < epsilon
    reqs = requests.select("user_id").distinct().withColumn("explored", coin)
    top = F.array(*[F.struct(F.lit(r["item_id"]).cast("long").alias("item_id"),
                             F.lit(float(r["score"])).alias("score")) for r in exploit_list])
    exploit = (reqs.filter(~F.col("explored"))
               .select("user_id", "explored", F.posexplode(top).alias("_p", "_c"))
               .select("user_id", F.col("_c.item_id").alias("item_id"), F.col("_c.score").alias("score"),
                       (F.col("_p") + 1).cast("int").alias("rank"), "explored"))
    take = min(k, n_items)
    if not take:
        return exploit
    # Floyd's sampling: the j-th draw is from the first j positions, and a position already held gives way to j itself.
    held = F.aggregate(F.sequence(F.lit(n_items - take), F.lit(n_items - 1)).cast("array<bigint>"), F.array().cast("array<bigint>"),
                       lambda held, j: F.concat(held, F.array(F.when(F.array_contains(held, _draw(seed, j)), j)
                                                              .otherwise(_draw(seed, j)))))
    shuffled = F.array_sort(F.transform(held, lambda p: F.struct(
        F.xxhash64(F.lit(seed), F.lit("order"), F.col("user_id"), p).alias("h"), p.alias("p"))))
    catalogue = bounded_broadcast(global_rank(cands.select("item_id"), [F.col("item_id")], "_pos"),
                                  CATALOGUE_BROADCAST_ROWS)
    explore = (reqs.filter(F.col("explored"))
               .select("user_id", "explored",
                       F.posexplode(F.transform(shuffled, lambda x: x["p"])).alias("_p", "_idx"))
               .join(catalogue.select((F.col("_pos") - 1).cast("long").alias("_idx"), "item_id"), "_idx")
               .select("user_id", "item_id", (F.lit(n_items) - F.col("_p")).cast("double").alias("score"),
                       (F.col("_p") + 1).cast("int").alias("rank"), "explored"))
    return exploit.unionByName(explore)
