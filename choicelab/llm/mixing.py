"""Sampling a corpus so that its token shares meet targets for source, language and topic."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from choicelab.functions.workers import ship_by_value
from choicelab.llm.common import stage
from choicelab.llm.profiles import spherical_kmeans, unit, word_counts

BUCKETS = 1024
PASSES_PER_JOB = 4
MARGINS = ("source", "lang", "topic")


@dataclass
class TopicModel:
    """Inverse document frequencies of hashed words, and one unit centroid per topic."""

    idf: np.ndarray
    centroids: np.ndarray


def fit_topics(docs: DataFrame, topics: int = 8, sample: int = 2000) -> TopicModel:
    """Cluster the word profiles of at most ``sample`` documents, those with the smallest hash of their id.

    Words are weighed by the number of documents that hold them, counted over the whole corpus.
    Clusters start from different profiles, so that copies don't take each other's place.
    """
    @F.pandas_udf("array<float>")
    def profile(texts: pd.Series) -> pd.Series:
        return pd.Series([word_counts(t, BUCKETS) for t in texts])

    chosen = docs.where("doc_id is not null").select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = docs.where("text is not null").join(F.broadcast(chosen), "doc_id", "left_semi").select(
        "doc_id", profile("text").alias("v")).orderBy("doc_id").limit(sample).toPandas()
    counts = np.stack([*rows["v"], np.zeros(BUCKETS, np.float32)])
    counts = counts[counts.any(axis=1)]
    first = np.sort(np.unique(counts, axis=0, return_index=True)[1])
    counts = np.concatenate([counts[first], np.delete(counts, first, axis=0)])
    n, held = _document_frequencies(docs)
    idf = np.log((1 + n) / (1 + held)).astype(np.float32)
    vectors = unit(np.log1p(counts) * idf)
    return TopicModel(idf, spherical_kmeans(vectors, topics) if len(vectors) else np.zeros((1, BUCKETS), np.float32))


def _document_frequencies(docs: DataFrame) -> tuple[int, np.ndarray]:
    """Number of documents with words, and of those that hold each hashed word."""
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = np.zeros(BUCKETS + 1, np.int64)  # the last one counts documents
        for batch in batches:
            for text in batch["text"]:
                counts = word_counts(text, BUCKETS) > 0
                held += np.append(counts, counts.any())
        yield pd.DataFrame({"at": np.arange(BUCKETS + 1), "n": held})

    sums = docs.where("text is not null").select("text").mapInPandas(partial, "at int, n long").groupBy("at").agg(F.sum("n").alias("n")).toPandas()
    held = np.zeros(BUCKETS + 1)
    held[sums["at"].to_numpy(int)] = sums["n"]
    return int(held[-1]), held[:-1]


def topic_and_tokens(text: Column, model: TopicModel) -> Column:
    """Struct of the nearest ``topic`` ("t0", "t1", ...; "none" without words) and the number of words in ``tokens``."""
    @F.pandas_udf("topic string, tokens long")
    def of(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            counts = word_counts(text or "", BUCKETS)
            n = int(counts.sum())
            out.append((f"t{int(np.argmax(model.centroids @ (np.log1p(counts) * model.idf)))}" if n else "none", n))
        return pd.DataFrame(out, columns=["topic", "tokens"])

    return of(text)


def flattened(cells: DataFrame, margin: str, power: float) -> DataFrame:
    """Target ``share`` per value of ``margin``: its token share raised to ``power``, scaled to sum to 1."""
    sums = cells.groupBy(margin).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("w"))
    return sums.join(F.broadcast(sums.agg(F.sum("w").alias("all"))), F.lit(True)).select(
        margin, F.when(F.col("all") > 0, F.col("w") / F.col("all")).otherwise(0.0).alias("share"))


def rake(cells: DataFrame, targets: dict[str, DataFrame], keep: float = 0.5, rounds: int = 12,
         tolerance: float = 0.01) -> DataFrame:
    """Add to ``cells`` the sampling ``probability`` that brings token shares to their targets.

    ``cells`` has the ``tokens`` of each combination of margins; ``targets`` has a
    ``share`` per value of each margin. Probabilities start at ``keep``, the share
    of all tokens wanted. Each pass scales them margin by margin to the targets,
    never above 1, and passes end when no cell changes by more than ``tolerance``.
    A value without a target isn't sampled.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    aimed = cells
    for margin, target in targets.items():
        aimed = aimed.join(target.select(margin, (F.col("share") * total * keep).alias(f"_{margin}")), margin, "left")
    current = stage(aimed.fillna(0.0, [f"_{m}" for m in targets]).withColumn("probability", F.lit(float(keep))), "mix_cells")
    for _ in range(0, rounds, PASSES_PER_JOB):
        step = current
        for _ in range(PASSES_PER_JOB):
            step = step.withColumn("_old", F.col("probability"))
            for margin in targets:
                now = F.sum(F.col("tokens") * F.col("probability")).over(Window.partitionBy(margin))
                step = step.withColumn("_now", now).withColumn("probability", F.when(F.col("_now") > 0, F.least(
                    F.lit(1.0), F.col("probability") * F.col(f"_{margin}") / F.col("_now"))).otherwise(F.col("probability")))
        step = stage(step.drop("_now"), "mix_cells")
        change = step.agg(F.max(F.abs(F.col("probability") - F.col("_old")))).first()[0] or 0
        current = step.drop("_old")
        if change <= tolerance:
            break
    return current.drop(*[f"_{m}" for m in targets])


def mix(docs: DataFrame, targets: dict[str, DataFrame] | None = None, keep: float = 0.5, power: float = 0.7,
        seed: int = 7) -> DataFrame:
    """Sampling decision for every document: ``doc_id``, margins, ``tokens``, ``probability`` and ``sampled``.

    ``docs`` needs ``doc_id``, ``text``, ``source`` and ``lang``; topics are clusters
    of word profiles learned from the corpus. Without ``targets``, shares are the
    corpus' own raised to ``power``, which lifts small groups. A document is sampled
    if a number drawn from ``seed`` and its id is below its cell's probability, so
    repeated rows share one fate. A null source or language counts as "". Texts
    without words weigh nothing and are sampled at their cell's rate.
    """
    topics = fit_topics(docs)
    known = stage(docs.select("doc_id", *[F.coalesce(m, F.lit("")).alias(m) for m in MARGINS[:2]],
                              topic_and_tokens(F.col("text"), topics).alias("_t"))
                  .select("doc_id", *MARGINS[:2], "_t.topic", "_t.tokens"), "mix_documents")
    cells = stage(known.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")), "mix_cells")
    rates = rake(cells, targets or {m: flattened(cells, m, power) for m in MARGINS}, keep).drop("tokens")
    drawn = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 30)) / float(1 << 30)
    return known.join(rates, list(MARGINS)).select(
        "doc_id", *MARGINS, "tokens", "probability", (drawn < F.col("probability")).alias("sampled"))


ship_by_value(__name__)
