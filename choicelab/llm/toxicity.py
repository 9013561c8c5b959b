"""Toxicity of documents, category after category, by a chain of linear classifiers."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from choicelab.functions.workers import ship_by_value
from choicelab.llm.profiles import unit

OVERALL = "toxic"
#: Categories before the overall one, each a group of words that toxic documents use together.
KINDS = ["kind_1", "kind_2", "kind_3"]
#: Standard errors by which a word's share among toxic documents must exceed that among others.
CLEAR = 1.5
WORDS = re.compile(r"[^\W\d_]+")


@dataclass
class ToxicityChain:
    """Words that serve as features, and for each category in turn the weights of its classifier."""

    terms: list[str]
    categories: list[str]
    weights: list[np.ndarray] = field(default_factory=list)


def presence(texts: list[str | None], terms: list[str]) -> np.ndarray:
    """Which of ``terms`` each whole text holds as words, whatever their case."""
    place = {t: i for i, t in enumerate(terms)}
    out = np.zeros((len(texts), len(terms)))
    for row, text in enumerate(texts):
        for word in place.keys() & set(WORDS.findall((text or "").lower())):
            out[row, place[word]] = 1
    return out


def _with_constant(features: np.ndarray) -> np.ndarray:
    return np.hstack([features, np.ones((len(features), 1))])


def fit_logistic(features: np.ndarray, target: np.ndarray, penalty: float = 0.05, steps: int = 25) -> np.ndarray:
    """Weights of an L2-penalised logistic regression, the constant last, by Newton steps."""
    x = _with_constant(features)
    w, ridge = np.zeros(x.shape[1]), np.full(x.shape[1], penalty)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge), x.T @ (target - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def apply_chain(features: np.ndarray, weights: list[np.ndarray]) -> np.ndarray:
    """Probability of each category per row; every classifier also sees the probabilities before it."""
    for w in weights:
        p = 1 / (1 + np.exp(-np.clip(_with_constant(features) @ w, -30, 30)))
        features = np.hstack([features, p[:, None]])
    return features[:, features.shape[1] - len(weights):]


def fit_chain(features: np.ndarray, targets: np.ndarray, folds: int = 3) -> list[np.ndarray]:
    """Train one classifier per column of ``targets``, in order.

    Later classifiers learn from predictions that earlier ones made for rows they were
    not trained on, so they trust them no more than new documents warrant.
    """
    weights, fold = [], np.arange(len(features)) % folds
    for target in targets.T:
        unseen = np.zeros(len(features))
        for k in range(folds):
            if (fold == k).any():
                w = fit_logistic(features[fold != k], target[fold != k])
                unseen[fold == k] = apply_chain(features[fold == k], [w])[:, 0]
        weights.append(fit_logistic(features, target))
        features = np.hstack([features, unseen[:, None]])
    return weights


def group_terms(features: np.ndarray, kinds: int) -> np.ndarray:
    """Number of the group of each word, given which toxic documents hold which words.

    Words group by the documents they share. The most frequent word starts the first group, and
    each further one starts from the frequent word that shares least with the groups so far.
    """
    words, frequent = unit(features.T), np.sqrt(features.sum(axis=0))
    first = [int(np.argmax(frequent))]
    while len(first) < min(kinds, len(words)):
        shared = (words @ words[first].T).max(axis=1)
        first.append(int(np.argmax(np.where(np.isin(np.arange(len(words)), first), -1, frequent * (1 - shared)))))
    centres = words[first]
    for _ in range(15):
        own = np.argmax(words @ centres.T, axis=1)
        centres = np.stack([unit(words[own == k].sum(axis=0)) if (own == k).any() else centres[k] for k in range(len(centres))])
    return own


def fit(docs: DataFrame, labels: DataFrame, sample: int = 10_000, terms: int = 256) -> ToxicityChain:
    """Learn the chain from at most ``sample`` labelled documents, those with the smallest hash of their id.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null teaches nothing; of
    repeated labels the highest counts). The features are the ``terms`` words whose
    share among toxic documents exceeds that among others most clearly. Those that toxic
    documents use together form a category, whose examples are the toxic documents with one of
    them; the last category, ``toxic``, has the labels themselves. Without labelled texts
    there are no features, and all probabilities are 0.
    """
    chosen = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(
        F.xxhash64("doc_id"), "doc_id").limit(sample)
    rows = docs.where("text is not null").select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", F.array_distinct(
        F.split(F.lower("text"), r"[^\p{L}]+")).alias("words")).dropDuplicates(["doc_id"])
    counts = rows.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    n, toxic = counts["n"], counts["toxic"]
    categories = [*KINDS, OVERALL]
    if not 0 < toxic < n:
        return ToxicityChain([], categories)
    share = F.col("toxic") / toxic - F.col("clean") / (n - toxic)
    spread = F.sqrt((F.col("toxic") + 1) / toxic ** 2 + (F.col("clean") + 1) / (n - toxic) ** 2)
    best = (rows.select("toxic", F.explode("words").alias("word")).where("word != ''").groupBy("word")
            .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))
            .withColumn("clear", share / spread).where(F.col("clear") >= CLEAR).orderBy(F.desc("clear"), "word").limit(terms))
    features = [r["word"] for r in best.collect()]
    if not features:
        return ToxicityChain([], categories)
    known = F.array(*[F.lit(w) for w in features])
    table = rows.select("doc_id", "toxic", F.array_intersect("words", known).alias("words")).orderBy("doc_id").toPandas()
    x = presence([" ".join(words) for words in table["words"]], features)
    y = table["toxic"].to_numpy(dtype=float)
    own = group_terms(x[y > 0], len(KINDS))
    held = [x[:, own == k].any(axis=1) * y for k in range(len(KINDS))]
    return ToxicityChain(features, categories, fit_chain(x, np.stack([*held, y], axis=1)))


def toxicity(text: Column, model: ToxicityChain) -> Column:
    """Struct with the probability of each category, ``toxic`` last, for whole texts. Null and empty texts have none of the words."""
    @F.pandas_udf(", ".join(f"{c} double" for c in model.categories))
    def of(texts: pd.Series) -> pd.DataFrame:
        if not model.weights:
            return pd.DataFrame(np.zeros((len(texts), len(model.categories))), columns=model.categories)
        return pd.DataFrame(apply_chain(presence(list(texts), model.terms), model.weights), columns=model.categories)

    return of(text)


ship_by_value(__name__)
