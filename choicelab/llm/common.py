"""What the corpus operators share: reading tables, written intermediates, components of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from choicelab.sources.store import materialize, new_job_dir

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """One corpus table of ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def stage(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared store and read it back.

    The written rows survive lost executors, and later steps read them
    instead of repeating the work behind them.
    """
    return materialize(df, new_job_dir(df.sparkSession, f"llm/{job}"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node for every node that isn't the smallest itself.

    ``edges`` has two long columns, the ends of undirected links; the result
    has ``node`` and ``component``. Links are contracted in rounds: each node
    hands its larger neighbours, then its smaller ones, to the smallest node it
    knows, until every link points from a node to its component's smallest.
    Rounds grow with the logarithm of the longest chain. Only minima per node are
    aggregated, so a node with very many links needs no list of them.
    """
    a, b = (F.col(c) for c in edges.columns[:2])
    links = stage(edges.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
                  .distinct(), "links")
    seen = _digest(links)
    while seen[0]:
        both = links.select(F.col("node").alias("u"), F.col("component").alias("v")).unionAll(
            links.select(F.col("component").alias("u"), F.col("node").alias("v")))
        low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = (both.join(low, "u").where("v > u and v != m")
                  .select(F.col("v").alias("node"), F.col("m").alias("component")).distinct())
        low = larger.groupBy("node").agg(F.min("component").alias("m"))
        smaller = (larger.join(low, "node").where("component != m")
                   .select(F.col("component").alias("node"), F.col("m").alias("component")))
        links = stage(smaller.unionAll(low.select("node", F.col("m").alias("component"))).distinct(), "links")
        before, seen = seen, _digest(links)
        if seen == before:
            break
    return links


def _digest(links: DataFrame) -> tuple[int, int]:
    row = links.agg(F.count(F.lit(1)).alias("n"),
                    F.expr("bit_xor(xxhash64(node, component))").alias("x")).first()
    return row["n"], row["x"] or 0
