"""From raw documents to training shards: five steps, each over all documents that the one before kept.

Every step takes the documents, drops those its operator decides against, and
returns the columns it was given; the last adds each document's ``shard``. A row
without ``doc_id`` can't be named in a decision, so only the language step, which
judges row by row, may drop it. Null and empty texts have no language and leave
in the first step. Other columns pass through untouched, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from choicelab.llm import contamination, language, mixing, sharding, simhash
from choicelab.llm.common import read, stage

SHARDS = 8


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` whose ``doc_id`` isn't in ``ids``. The ids grow with the corpus, so they are never broadcast."""
    return docs.join(ids.hint("merge"), "doc_id", "left_anti").select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that resemble no language of the corpus, or have no letters."""
    if not {"text", "lang"} <= set(docs.columns):
        raise ValueError("documents need the columns text and lang")
    model = language.fit(docs)
    judged = docs.withColumn("_language", language.identify(F.col("text"), model))
    return judged.where("not _language.rejected").drop("_language")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, once if its row repeats."""
    groups = stage(simhash.near_duplicate_groups(docs, shingle=3, radius=2).groupBy("doc_id").agg(
        F.max(F.col("component_id") != F.col("doc_id")).alias("copy"), F.count(F.lit(1)).alias("n")), "groups")
    kept = without(docs, groups.where("copy").select("doc_id"))
    repeated = groups.where("n > 1 and not copy").select("doc_id")
    if repeated.isEmpty():
        return kept
    return without(kept, repeated).unionAll(
        kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    leaks = contamination.contaminated(docs, read(spark, data_dir, "benchmark")).select("doc_id").distinct()
    return without(docs, stage(leaks, "leaks"))


def sample_mixture(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Sample documents so that token shares of sources, languages and topics meet their targets."""
    left_out = mixing.mix(docs).where("not sampled and doc_id is not null").select("doc_id").distinct()
    return without(docs, stage(left_out, "left_out"))


def add_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add each document's shard; rows that repeat an id share one, rows without an id go by their text."""
    nodes = stage(sharding.text_nodes(docs.where("doc_id is not null")).dropDuplicates(["doc_id"]), "text_nodes")
    shards = sharding.assign_shards(nodes.drop("related"), sharding.text_links(nodes), SHARDS).select("doc_id", "shard")
    others = [c for c in docs.columns if c != "shard"]
    return docs.select(others).join(stage(shards, "shards").hint("merge"), "doc_id", "left").select(
        *others, F.coalesce("shard", F.pmod(F.xxhash64("text"), F.lit(SHARDS)).cast("int")).alias("shard"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mixture", sample_mixture),
    ("shards", add_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All steps over the table of documents, each written before the next one reads it."""
    docs = read(spark, data_dir, "documents")
    for name, step in STAGES[:-1]:
        docs = stage(step(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return STAGES[-1][1](spark, docs, data_dir)
