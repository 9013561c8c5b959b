"""Policy jobs over interactions: bandit state and ranking, learned rankers and their inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from choicelab.operators import attribution as at
from choicelab.operators import bandit as bd
from choicelab.operators import boosting as bo
from choicelab.operators import factors as fa
from choicelab.operators import interactions as ia
from choicelab.operators import lambdarank as lr_
from choicelab.operators import models as md
from choicelab.operators import two_tower as tt
from choicelab.sources.store import append, materialize, new_job_dir
from choicelab.sources.tables import read_table


def _interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "interactions")


def bandit_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arm state per item warm-started from ratings."""
    return bd.warm_start(_interactions(spark, data_dir))


def bandit_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm state updated with served epsilon-greedy rewards; out-of-range rewards are stored as rejected."""
    state = bd.warm_start(_interactions(spark, data_dir))
    feedback, rejected = bd.feedback_rows(read_table(spark, data_dir, "outcome_log"))
    append(rejected, new_job_dir(spark, "bandit_update") + "/rejected_feedback")
    return bd.apply_feedback(state, feedback)


def epsilon_greedy_rank(spark: SparkSession, data_dir: str, epsilon: float = 0.1, k: int = 10,
                        seed: int = 7) -> DataFrame:
    """Top k items per user: explore with probability epsilon, else rank by estimated reward."""
    inter = _interactions(spark, data_dir)
    state = bd.warm_start(inter).cache()
    return bd.rank(inter.select("user_id"), state, epsilon, k, seed)


def _split(spark: SparkSession, data_dir: str, n_test: int = 5) -> tuple[DataFrame, DataFrame]:
    """Train and test rows; the split is stored, since rankers read it many times."""
    split = ia.temporal_split(_interactions(spark, data_dir), n_test)
    split = materialize(split.select(*ia.INTERACTION_COLS, "split"), new_job_dir(spark, "temporal_split") + "/rows")
    return ia.train_rows(split), ia.test_rows(split)


def candidate_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train-statistics feature rows for every distinct test (user, item) pair."""
    train, test = _split(spark, data_dir)
    return md.candidate_features(train, test)


def _train_pairs(train: DataFrame) -> DataFrame:
    return ia.training_pairs(train).filter(F.col("rating").isNotNull())


def pointwise_ranker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted regression of rating on the six features; test candidates ranked by prediction."""
    train, test = _split(spark, data_dir)
    job = new_job_dir(spark, "pointwise_ranker")
    rows = materialize(_train_pairs(train), job + "/training_rows")
    model = bo.fit_regression(rows, "rating")
    cands = materialize(md.candidate_features(train, test), job + "/candidates")
    return bo.score_candidates(model, cands).select("user_id", "item_id", "score", "rank")


def pltv_ranker(spark: SparkSession, data_dir: str, horizon: int = 30) -> DataFrame:
    """Boosted regression on the future-value label; test candidates ranked by prediction."""
    train, test = _split(spark, data_dir)
    job = new_job_dir(spark, "pltv_ranker")
    labels = ia.pltv_labels(train, horizon)
    rows = materialize(_labelled_rows(train, labels), job + "/training_rows")
    model = bo.fit_regression(rows, "pltv")
    cands = materialize(md.candidate_features(train, test), job + "/candidates")
    return bo.score_candidates(model, cands).select("user_id", "item_id", "score", "rank")


def _labelled_rows(train: DataFrame, labels: DataFrame) -> DataFrame:
    users, items = ia.user_features(train), ia.item_features(train)
    return (labels.join(users, "user_id", "left").join(items, "item_id", "left")
            .select(*ia.INTERACTION_COLS, *ia.SIX_FEATURES, "pltv"))


def item_clusters(spark: SparkSession, data_dir: str, k: int = 5, starts: int = 10) -> DataFrame:
    """K-means clusters of items on their rating statistics, best of ten starts."""
    return md.item_clusters(ia.item_features(_interactions(spark, data_dir)), k, starts)


def svd_embeddings(spark: SparkSession, data_dir: str, n_components: int = 16) -> DataFrame:
    """Singular values of the user-by-item rating matrix; user and item vectors are written beside them."""
    s, users, items = fa.svd(_interactions(spark, data_dir), n_components)
    job = new_job_dir(spark, "svd_embeddings")
    append(users, job + "/user_embeddings")
    append(items, job + "/item_embeddings")
    return spark.createDataFrame([(i + 1, float(v)) for i, v in enumerate(s)], "component int, singular_value double")


def embedding_features(spark: SparkSession, data_dir: str, n_components: int = 16) -> DataFrame:
    """Training pairs with SVD user and item vectors appended; unknown ids get zero vectors."""
    inter = _interactions(spark, data_dir)
    s, users, items = fa.svd(inter, n_components)
    zeros = F.array_repeat(F.lit(0.0), len(s))
    # Vectors join the statistics first: rows as wide as two vectors are then never shuffled.
    users = ia.user_features(inter).join(users.withColumnRenamed("embedding", "user_embedding"), "user_id", "left")
    items = ia.item_features(inter).join(items.withColumnRenamed("embedding", "item_embedding"), "item_id", "left")
    return (ia.training_pairs(inter, users, items, ("user_embedding", "item_embedding"))
            .withColumns({c: F.coalesce(c, zeros) for c in ("user_embedding", "item_embedding")}))


def bpr_triples(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Liked interactions each paired with four uniformly drawn negative items."""
    return md.bpr_triples(_interactions(spark, data_dir), 4, seed)


def seeded_sample(spark: SparkSession, data_dir: str, n: int = 10_000, seed: int = 42) -> DataFrame:
    """A reproducible sample of min(n, rows) interactions without replacement."""
    return md.seeded_sample(_interactions(spark, data_dir), ia.INTERACTION_COLS, n, seed)


def _standardised(df: DataFrame, cols: list[str], stats: dict[str, tuple[float, float]], name: str) -> DataFrame:
    parts = [(F.coalesce(F.col(c).cast("double"), F.lit(0.0)) - F.lit(stats[c][0])) / F.lit(stats[c][1])
             for c in cols]
    return df.withColumn(name, F.array(*parts))


def _moments(df: DataFrame, cols: list[str]) -> dict[str, tuple[float, float]]:
    row = df.agg(*[F.avg(F.coalesce(F.col(c).cast("double"), F.lit(0.0))).alias(f"m_{c}") for c in cols],
                 *[F.stddev_pop(F.coalesce(F.col(c).cast("double"), F.lit(0.0))).alias(f"s_{c}") for c in cols]
                 ).first()
    return {c: (row[f"m_{c}"] or 0.0, row[f"s_{c}"] or 1.0) for c in cols}


def two_tower_training(spark: SparkSession, train: DataFrame, job: str, epochs: int = 10, lr: float = 1e-3,
                       seed: int = 42):
    """Fit the towers on BPR triples of ``train``; returns weights, epoch losses, triples and feature moments."""
    users = materialize(ia.user_features(train), job + "/users")
    items = materialize(ia.item_features(train), job + "/items")
    u_stats, i_stats = _moments(users, ia.USER_FEATURES), _moments(items, ia.ITEM_FEATURES)
    u = _standardised(users, ia.USER_FEATURES, u_stats, "u").select("user_id", "u")
    i = _standardised(items, ia.ITEM_FEATURES, i_stats, "i").select("item_id", "i")
    i_small = md.bounded_broadcast(i, md.ITEM_BROADCAST_ROWS)
    triples = (md.bpr_triples(train, 4, seed).join(u, "user_id")
               .join(i_small.select(F.col("item_id").alias("pos_item"), F.col("i").alias("p")), "pos_item")
               .join(i_small.select(F.col("item_id").alias("neg_item"), F.col("i").alias("n")), "neg_item"))
    # In random order but with the draws of a liked item together, which compresses well. Every epoch reads this one copy.
    triples = materialize(triples.sortWithinPartitions(F.xxhash64(F.lit(seed), "user_id", "pos_item")).select(
        *[F.col(c).cast("array<float>").alias(c) for c in ("u", "p", "n")]), job + "/triples")
    weights, losses = tt.train(triples, epochs, lr, seed=seed)
    spark.createDataFrame([(e + 1, float(v)) for e, v in enumerate(losses)], "epoch int, loss double") \
        .write.parquet(job + "/epoch_losses")
    return weights, losses, triples, u_stats, i_stats


def two_tower_ranker(spark: SparkSession, data_dir: str, epochs: int = 10, lr: float = 1e-3,
                     seed: int = 42) -> DataFrame:
    """Two towers over standardised user and item statistics, trained on BPR triples; candidates ranked by dot product."""
    train, test = _split(spark, data_dir)
    job = new_job_dir(spark, "two_tower_ranker")
    weights, _, _, u_stats, i_stats = two_tower_training(spark, train, job, epochs, lr, seed)
    cands = md.candidate_features(train, test)
    cands = _standardised(cands, ia.USER_FEATURES, u_stats, "u")
    cands = _standardised(cands, ia.ITEM_FEATURES, i_stats, "i")
    return tt.score(cands, weights).select("user_id", "item_id", "score", "rank")


def lambdarank_ranker(spark: SparkSession, data_dir: str, rounds: int = 100) -> DataFrame:
    """Boosted trees trained with the LambdaRank objective per user on integer grades; candidates ranked by score."""
    train, test = _split(spark, data_dir)
    model = lr_.fit(_graded_pairs(train), rounds)
    return bo.score_candidates(model, md.candidate_features(train, test)).select("user_id", "item_id", "score", "rank")


def _graded_pairs(train: DataFrame) -> DataFrame:
    return _train_pairs(train).withColumn("grade", F.floor("rating").cast("int"))


def user_recommendations(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Every user's ``k`` best items of the whole catalogue under the pointwise ranker.

    Items are ranked once for each cell of user statistics, and users take the list of their cell.
    """
    inter = _interactions(spark, data_dir)
    train, _ = _split(spark, data_dir)
    train = materialize(train, new_job_dir(spark, "user_recommendations") + "/train")
    model = bo.fit_regression(_train_pairs(train), "rating")
    users = inter.select("user_id").distinct().join(ia.user_features(train), "user_id", "left")
    best = bo.catalogue_ranking(model, users, ia.item_features(train)).filter(F.col("rank") <= k)
    lists = F.broadcast(best) if k <= 1000 else best  # k rows for each of at most 768 cells
    return users.select("user_id", model.grid.user_cell().alias("user_cell")).join(lists, "user_cell").select(
        "user_id", "rank", "item_id", "score")


def catalogue_ranks(train: DataFrame, test: DataFrame, rounds: int = 100, epochs: int = 10) -> dict[str, DataFrame]:
    """Fit every learned ranker on ``train`` and rank the items of ``test`` among all train items.

    One table for each ranker, with ``user_id``, ``item_id`` and ``rank`` for every distinct test
    pair; items without train rows have no rank. Users without train rows have zero statistics.
    """
    job = new_job_dir(train.sparkSession, "catalogue_ranks")
    pairs = materialize(_train_pairs(train), job + "/training_rows")
    items = materialize(ia.item_features(train), job + "/items")
    relevant = materialize(test.select("user_id", "item_id").distinct(), job + "/relevant")
    users = materialize(relevant.select("user_id").distinct().join(ia.user_features(train), "user_id", "left"), job + "/users")
    future = materialize(_labelled_rows(train, ia.pltv_labels(train, 30)), job + "/future_rows")
    trees = {"pointwise": bo.fit_regression(pairs, "rating"), "pltv": bo.fit_regression(future, "pltv"),
             "lambdarank": lr_.fit(pairs.withColumn("grade", F.floor("rating").cast("int")), rounds)}
    ranks = {}
    for policy, model in trees.items():
        ranked = bo.catalogue_ranking(model, users, items).select("user_cell", "item_id", "rank")
        ranks[policy] = relevant.join(users.select("user_id", model.grid.user_cell().alias("user_cell")), "user_id").join(
            ranked, ["user_cell", "item_id"], "left").select("user_id", "item_id", "rank")
    weights, _, _, u_stats, i_stats = two_tower_training(train.sparkSession, train, job + "/two_tower", epochs)
    user_vectors = tt.embed(_standardised(users, ia.USER_FEATURES, u_stats, "u"), "user_id", "u", weights, "user")
    item_vectors = tt.embed(_standardised(items, ia.ITEM_FEATURES, i_stats, "i"), "item_id", "i", weights, "item")
    found = tt.catalogue_ranks(relevant, user_vectors, materialize(item_vectors, job + "/item_vectors"))
    return ranks | {"two_tower": relevant.join(found, ["user_id", "item_id"], "left")}


def feature_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute tree SHAP value per feature of the pointwise ranker over its training rows."""
    train, _ = _split(spark, data_dir)
    job = new_job_dir(spark, "feature_attribution")
    rows = materialize(_train_pairs(train), job + "/training_rows")
    trees = bo.fit_regression(rows, "rating").trees
    attributions = at.mean_abs_attribution(rows, trees, ia.SIX_FEATURES)
    return attributions.withColumn("expected_value", F.lit(at.expected_value(trees)))
