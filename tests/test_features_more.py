"""Embedding features, search scoring and leaderboard parsing on small built inputs."""

import math

from pyspark.sql import functions as F

from choicelab.operators import interactions as ia
from choicelab.plans import models


def test_embedding_features_width_and_rows(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    out = models.embedding_features(spark, data_dir).cache()
    inter = spark.read.parquet(f"{data_dir}/interactions.parquet")
    assert out.count() == inter.count()
    widths = out.select(F.size("user_embedding").alias("u"), F.size("item_embedding").alias("i")).distinct().collect()
    assert len(widths) == 1 and widths[0].u == widths[0].i > 0


def test_training_pairs_carry_more_columns_of_users_and_items(spark):
    rows = spark.createDataFrame([(1, 10, 4.0, 5), (1, 10, 4.0, 5), (2, 11, None, 6)], "user_id long, item_id long, rating double, ts long")
    users = ia.user_features(rows).withColumn("u", F.col("user_id") * 2)
    items = ia.item_features(rows).filter("item_id = 10").withColumn("i", F.col("item_id") * 3)
    got = ia.training_pairs(rows, users, items, ("u", "i"))
    assert got.columns[-3:] == ["item_rating_std", "u", "i"]
    assert sorted((r.user_id, r.u, r.i) for r in got.collect()) == [(1, 2, 30), (1, 2, 30), (2, 4, None)]
