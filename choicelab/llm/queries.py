"""Corpus jobs over whole tables, one function per job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from choicelab.llm import contamination, credentials, divergence, language, mixing, neighbours, sharding, simhash, tokens, toxicity, vectors
from choicelab.llm import personal_data as pii
from choicelab.llm.common import read, stage
from choicelab.llm.spans import listed, of_kind


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training documents that hold a benchmark passage, with the item and the place."""
    return contamination.contaminated(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight shards of all documents: counts at most one apart, equal texts together as far as they fit, related ones if they can."""
    nodes = stage(sharding.text_nodes(read(spark, data_dir, "documents")), "text_nodes")
    return sharding.assign_shards(nodes.drop("related"), sharding.text_links(nodes)).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of them and held out from the rest."""
    docs = read(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.fit(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language.identify(F.col("text"), model).alias("p")).select(
        "doc_id", "held_out", "p.*")


def mixture_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sampling decision for every document under flattened source, language and topic shares."""
    return mixing.mix(read(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(read(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, as counts and places."""
    kinds, direct = pii.KINDS, F.col("direct")
    return pii.personal_spans(read(spark, data_dir, "documents")).select(
        "doc_id", *[of_kind(direct, k).alias(f"n_{k}") for k in kinds], F.sha2(listed(direct, kinds, True), 256).alias("base_sha256"),
        listed(F.concat(direct, F.col("revealing")), [*kinds, pii.TERM], True).alias("spans"))


def credential_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document, as counts and places."""
    kinds, plain = credentials.KINDS, F.col("plain")
    return credentials.credential_spans(read(spark, data_dir, "documents")).select(
        "doc_id", *[of_kind(plain, k).alias(f"n_{k}") for k in kinds], F.sha2(listed(plain, kinds, False), 256).alias("base_sha256"),
        listed(F.concat(plain, F.col("linked")), [*kinds, *credentials.WEAK], False).alias("spans"))


def token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document under the word-end vocabulary in ``tokenizer_dir``, or in TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return tokens.count_tokens(read(spark, data_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))


def duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and group of every embedding among those of its label."""
    return vectors.near_duplicate_vectors(read(spark, data_dir, "embeddings"))


def toxic_documents(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Documents found toxic, with their probability in each category."""
    docs = read(spark, data_dir, "documents")
    model = toxicity.fit(docs, read(spark, data_dir, "labels"))
    return docs.select("doc_id", toxicity.toxicity(F.col("text"), model).alias("p")).select("doc_id", "p.*").where(
        F.col(toxicity.OVERALL) >= threshold)


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the word use of each source differs from other sources and from its language."""
    return divergence.source_divergence(read(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty nearest vectors, by inner product, of every twentieth vector."""
    rows = read(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(rows, rows.where("vec_id % 20 = 0"))
