"""Token counts of whole texts under a byte-pair vocabulary with word ends."""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame

from choicelab.functions.workers import ship_by_value

NO_RANK = np.iinfo(np.int64).max
CACHED_WORDS = 300_000
WORDS_AT_ONCE = 50_000


@dataclass
class Vocabulary:
    """Merge rules as sorted pair keys with rank and product, symbols of single bytes, and how texts are split."""

    keys: np.ndarray
    ranks: np.ndarray
    products: np.ndarray
    inner: np.ndarray
    final: np.ndarray
    size: int
    split: str
    special: list[str]


def load_vocabulary(path: str) -> Vocabulary:
    """Read a tokenizer JSON file: lower-casing, byte-level BPE whose last symbol of a word carries a suffix."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    ids, suffix, size = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"], len(spec["model"]["vocab"])
    merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
    keys = np.array([ids[a] * size + ids[b] for a, b in merges], np.int64)
    order = np.argsort(keys)
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))  # bytes without a visible character stand as the code points from 256 on
    chars = [chr(b) if b in printable else chr(next(others)) for b in range(256)]
    pattern = next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
    return Vocabulary(keys[order], order.astype(np.int64), np.array([ids[a + b] for a, b in merges], np.int64)[order],
                      np.array([ids[c] for c in chars]), np.array([ids[c + suffix] for c in chars]), size,
                      pattern, [t["content"] for t in spec["added_tokens"] if t["special"]])


def merged_lengths(words: list[str], vocabulary: Vocabulary) -> np.ndarray:
    """Number of symbols left of each word once no rule applies.

    All words lie end to end in one array of symbols. In each round every word
    applies its own lowest-ranked pair, at all its places at once, so the rounds
    follow the longest word, not the number of words.
    """
    raw = [w.encode("utf-8") for w in words]
    left = np.array([len(r) for r in raw], np.int64)
    flat = np.frombuffer(b"".join(raw), np.uint8)
    word = np.repeat(np.arange(len(raw)), left)
    last = np.append(word[1:] != word[:-1], True)
    symbols = np.where(last, vocabulary.final[flat], vocabulary.inner[flat])
    while len(symbols) > 1:
        inside = word[1:] == word[:-1]
        pairs = symbols[:-1] * vocabulary.size + symbols[1:]
        at = np.minimum(np.searchsorted(vocabulary.keys, pairs), len(vocabulary.keys) - 1)
        rank = np.where(inside & (vocabulary.keys[at] == pairs), vocabulary.ranks[at], NO_RANK)
        starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
        lowest = np.minimum.reduceat(np.append(rank, NO_RANK), starts)
        sizes = np.diff(np.append(starts, len(word)))
        hit = (rank != NO_RANK) & (rank == np.repeat(lowest, sizes)[:-1])
        places = np.flatnonzero(hit)
        # Of overlapping places (a pair of equal symbols in a row of them), every second one counts.
        run = np.append(True, np.diff(places) != 1) if len(places) else np.zeros(0, bool)
        places = places[(np.arange(len(places)) - np.maximum.accumulate(np.where(run, np.arange(len(places)), 0))) % 2 == 0]
        symbols[places] = vocabulary.products[at[places]]
        np.subtract.at(left, word[places], 1)
        keep = np.repeat(lowest != NO_RANK, sizes)  # words that are done leave the array
        keep[places + 1] = False
        symbols, word = symbols[keep], word[keep]
    return left


class Counter:
    """Counts tokens of texts; remembers the words it has met, up to a bound."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.words = regex.compile(vocabulary.split)
        self.special = regex.compile("|".join(map(regex.escape, vocabulary.special)) or r"(?!)")
        self.known: dict[str, int] = {}

    def split(self, text: str) -> tuple[list[str], int]:
        """The text's words, and how many special strings stand between them."""
        parts = self.special.split(text)
        # Each capital is lowered alone, so a final sigma stays a common one.
        return [w for part in parts for w in self.words.findall(
            unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())], len(parts) - 1

    def learn(self, words: set[str]) -> None:
        new = list(words - self.known.keys())
        for i in range(0, len(new), WORDS_AT_ONCE):
            some = new[i:i + WORDS_AT_ONCE]
            self.known.update(zip(some, merged_lengths(some, self.vocabulary).tolist()))

    def counts(self, texts: list[str]) -> list[int]:
        """Tokens of each text. Long texts are handled alone, short ones together."""
        out: list[int] = []
        held: list[tuple[list[str], int]] = []
        n = 0
        for i, text in enumerate(texts):
            held.append(self.split(text))
            n += len(held[-1][0])
            if n >= 10 * WORDS_AT_ONCE or i == len(texts) - 1:
                if len(self.known) > CACHED_WORDS:
                    self.known.clear()
                self.learn({w for words, _ in held for w in words})
                out += [sum(map(self.known.__getitem__, words)) + special for words, special in held]
                held, n = [], 0
        return out


def count_tokens(docs: DataFrame, vocabulary_path: str, limit: int = 2048) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Special
    strings of the vocabulary inside a text count as one token each; none are
    added. Null and empty texts have no bytes and no tokens. The vocabulary is
    read once, here, and sent to the tasks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(load_vocabulary(vocabulary_path))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = Counter(shared.value)
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            n = np.array(counter.counts(texts), np.int64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_bytes": [len(t.encode("utf-8")) for t in texts],
                                "n_tokens": n, "over_limit": n > limit})

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")


ship_by_value(__name__)
