"""Language identification by the nearest of several centroids per language."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from choicelab.functions.workers import ship_by_value
from choicelab.llm.profiles import letter_ngrams, spherical_kmeans, unit

UNKNOWN = "und"
BUCKETS = 4096


@dataclass
class LanguageModel:
    """Inverse document frequencies, and unit centroids with their language and usual closeness."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    closeness: np.ndarray


def fit(labelled: DataFrame, sample_per_language: int = 500, clusters: int = 4) -> LanguageModel:
    """Learn centroids from the ``text`` and ``lang`` of ``labelled``.

    N-gram document frequencies cover every labelled row. The centroids are
    clustered from at most ``sample_per_language`` rows of each language, those
    with the smallest hash of their text. Rows with a null text or language teach
    nothing; without any other row the model knows no language.
    """
    rows = labelled.select("text", "lang").where("text is not null and lang is not null")

    def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen, n = np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            for text in batch["text"]:
                seen += letter_ngrams(text, BUCKETS) > 0
            n += len(batch)
        yield pd.DataFrame({"bucket": np.arange(-1, BUCKETS), "n": np.append(n, seen)})

    counted = {r["bucket"]: r["n"] for r in
               rows.select("text").mapInPandas(frequencies, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()}
    idf = np.log((1 + counted.get(-1, 0)) / (1 + np.array([counted.get(b, 0) for b in range(BUCKETS)]))).astype(np.float32) + 0.1

    def cluster(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        counts = np.stack([letter_ngrams(t, BUCKETS) for t in group["text"]])
        counts = counts[counts.any(axis=1)]
        vectors = unit(np.log1p(counts) * idf)
        if not len(vectors):
            return pd.DataFrame(columns=["lang", "centroid", "closeness"], dtype=object)
        centroids = spherical_kmeans(vectors, clusters)
        cosines = vectors @ centroids.T
        own, usual = cosines.argmax(axis=1), cosines.max(axis=1) / fullness((counts > 0).sum(axis=1))
        return pd.DataFrame({"lang": key[0], "centroid": list(centroids),
                             "closeness": [float(np.median(usual[own == c])) if (own == c).any() else 1.0
                                           for c in range(len(centroids))]})

    ranked = rows.select("lang", F.xxhash64("text").alias("h")).distinct().selectExpr(
        "lang", "h", "row_number() over (partition by lang order by h) as place").where(F.col("place") <= sample_per_language)
    sample = rows.withColumn("h", F.xxhash64("text")).join(F.broadcast(ranked), ["lang", "h"], "left_semi").dropDuplicates(["lang", "h"])
    found = sample.select("lang", "text").groupBy("lang").applyInPandas(
        cluster, "lang string, centroid array<float>, closeness double").orderBy("lang", "centroid").collect()
    return LanguageModel(idf, np.array([r["centroid"] for r in found], np.float32).reshape(-1, BUCKETS),
                         [r["lang"] for r in found], np.array([r["closeness"] for r in found]))


def fullness(ngrams: int | np.ndarray) -> np.ndarray:
    """Share of its final cosine that a text of so many different n-grams reaches: short profiles are sparse."""
    return np.sqrt(ngrams / (ngrams + 900))


def identify(text: Column, model: LanguageModel, slack: float = 0.15) -> Column:
    """Struct of ``lang_pred``, ``score`` and ``rejected`` for every whole text.

    The score is the cosine to the nearest centroid. A text is rejected if that
    is below ``slack`` times what is usual for the centroid's own texts at this
    length: it resembles no language learned. Null texts and texts without a letter are
    ``und``, with score 0, and rejected.
    """
    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def of(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            counts = letter_ngrams(text, BUCKETS) if text and len(model.languages) else np.zeros(1)
            if not counts.any():
                out.append((UNKNOWN, 0.0, True))
                continue
            cosines = model.centroids @ unit(np.log1p(counts) * model.idf)
            best = int(np.argmax(cosines))
            out.append((model.languages[best], float(np.clip(cosines[best], 0, 1)),
                        bool(cosines[best] < slack * model.closeness[best] * fullness((counts > 0).sum()))))
        return pd.DataFrame(out, columns=["lang_pred", "score", "rejected"])

    return of(text)


ship_by_value(__name__)
