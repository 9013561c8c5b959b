"""Hashed n-gram profiles of texts and spherical k-means over them."""

from __future__ import annotations

import sys

import numpy as np

from choicelab.functions.workers import ship_by_value

_letters: np.ndarray | None = None


def letters() -> np.ndarray:
    """Which code points are letters."""
    global _letters
    if _letters is None:
        _letters = np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)
    return _letters


def letter_ngrams(text: str, buckets: int) -> np.ndarray:
    """Counts of the text's 1- to 3-letter sequences, hashed into ``buckets``.

    Letters are lower-cased and every run of other characters is one word
    boundary, which the sequences include. A text without letters counts nothing.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    is_letter = letters()[codes]
    if not is_letter.any():
        return np.zeros(buckets, np.float32)
    codes = np.where(is_letter, codes, 32)
    codes = codes[np.append(True, is_letter[1:] | is_letter[:-1])]
    codes = np.concatenate([[32], codes, [32]]).astype(np.uint64)
    pairs = codes[:-1] * np.uint64(1_000_003) + codes[1:]
    triples = pairs[:-1] * np.uint64(1_000_003) + codes[2:]
    hashes = np.concatenate([codes[1:-1], pairs, triples]) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(40)
    return np.bincount((hashes % np.uint64(buckets)).astype(np.int64), minlength=buckets).astype(np.float32)


def word_counts(text: str, buckets: int) -> np.ndarray:
    """Counts of the text's words (runs of letters, lower-cased), hashed into ``buckets``."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    is_letter = letters()[codes]
    is_start = is_letter & ~np.append(False, is_letter[:-1])
    starts = np.flatnonzero(is_start)
    if not len(starts):
        return np.zeros(buckets, np.float32)
    place = np.arange(len(codes)) - starts[np.maximum(np.cumsum(is_start) - 1, 0)]
    powers = (np.maximum(place, 0).astype(np.uint64) * np.uint64(2) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    hashes = np.add.reduceat(np.where(is_letter, (codes + np.uint64(7)) * powers, np.uint64(0)), starts)
    hashes = (hashes ^ hashes >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(40)
    return np.bincount((hashes % np.uint64(buckets)).astype(np.int64), minlength=buckets).astype(np.float32)


def unit(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; zero rows stay zero."""
    length = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return vectors / np.where(length > 0, length, 1)


def spherical_kmeans(vectors: np.ndarray, k: int, rounds: int = 15) -> np.ndarray:
    """At most ``k`` unit centroids of unit ``vectors`` by cosine, started from the first ``k`` vectors."""
    centroids = vectors[:k]
    for _ in range(rounds):
        own = np.argmax(vectors @ centroids.T, axis=1)
        kept = np.unique(own)
        new = unit(np.stack([vectors[own == c].mean(axis=0) for c in kept]))
        if new.shape == centroids.shape and np.allclose(new, centroids):
            break
        centroids = new
    return centroids


ship_by_value(__name__)
