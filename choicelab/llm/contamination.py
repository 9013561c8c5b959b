"""Passages of benchmark items inside training documents, found by spaced-seed hashing."""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from choicelab.llm.common import stage

#: Word offsets that a seed hashes. Whatever two words of a window of twelve are
#: replaced, one of the two seeds still fits between them somewhere.
MASKS = ((0, 1, 2, 4, 5), (0, 1, 3, 6, 7))
WINDOW = 12
#: Two ways to replace two words of an item of ten escape those seeds, but not this one.
OF_TEN = (0, 1, 2, 3, 4)
#: Characters of scripts without spaces between words; each counts as a word.
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"
#: Seeds of benchmark items sent to every executor at a time, some 50 MB.
SEED_BLOCK = 1_000_000


def word_hashes(text: Column) -> Column:
    """Hashes of the text's words: runs of letters and digits, lower-cased. Null gives none."""
    lower = F.lower(F.coalesce(text, F.lit("")))
    spaced = F.when(F.rlike(lower, F.lit(UNSPACED)), F.regexp_replace(lower, f"({UNSPACED})", " $1 ")).otherwise(lower)
    return F.transform(F.array_remove(F.split(spaced, r"[^\p{L}\p{N}]+"), ""), lambda w: F.xxhash64(w))


def _seeds(frame: DataFrame, masks: tuple) -> DataFrame:
    """Adds a row per mask and word position at which it fits: ``at`` and ``seed``."""
    masked = frame.withColumn("mask", F.explode(F.array(*[F.lit(i) for i in range(len(masks))])))
    placed = masked.select("*", F.posexplode_outer("words").alias("at", "word"))
    seed = F.coalesce(*[F.when((F.col("mask") == i) & (F.col("at") + mask[-1] < F.size("words")),
                               F.xxhash64(F.lit(i), *[F.get("words", F.col("at") + o) for o in mask]))
                        for i, mask in enumerate(masks)])
    return placed.withColumn("seed", seed).where("seed is not null").drop("mask", "word")


def _around(words: str, at: str) -> list[Column]:
    """The words that a window around a seed can reach, and how many of them lie before the seed."""
    lead = F.least(F.col(at), F.lit(WINDOW - OF_TEN[-1] - 1))
    return [lead, F.slice(words, F.col(at) - lead + 1, lead + WINDOW)]


def contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Documents that hold a passage of a benchmark item, words replaced here and there.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` needs ``item_id`` and
    ``text``; other columns are ignored. Returns one row per document and item:
    ``doc_id``, ``item_id``, ``doc_word`` and ``item_word`` (where the first
    matching window starts, from 0), ``words`` compared there and ``matching`` of them.

    Seeds hash a few words of a window and skip the others. Where a document and an
    item share a seed, the item is laid over the document at that offset, and the
    pair counts if ``similarity`` of the words agree in a window of twelve
    (or in the whole item, if it is shorter). Items under eight words are found where a
    document holds exactly their words in a row. Items without words match nothing, nor do null
    texts or rows without an id. Repeated rows give one result; empty tables give none.
    """
    items = stage(benchmark.where("item_id is not null").select("item_id", word_hashes(F.col("text")).alias("words")).distinct(), "benchmark_items")
    lengths = {r["n"] for r in items.select(F.size("words").alias("n")).where(F.col("n").between(1, 10)).distinct().collect()}
    masks = (*MASKS, OF_TEN) if 10 in lengths else MASKS
    lead, near = _around("words", "at")
    seeds = stage(_seeds(items.where(F.size("words") > MASKS[-1][-1]), masks).select(
        "seed", "item_id", F.col("at").alias("item_at"), lead.alias("item_lead"), near.alias("item_near"),
        F.size("words").alias("item_words")), "benchmark_seeds")
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", word_hashes(F.col("text")).alias("words"))
    blocks = max(1, -(-seeds.count() // SEED_BLOCK))
    found = [_overlaps(texts, seeds.where(F.expr(f"pmod(xxhash64(item_id), {blocks}) = {block}")), masks, similarity)
             for block in range(blocks)]
    short = sorted(n for n in lengths if n <= MASKS[-1][-1])
    return functools.reduce(DataFrame.unionAll, [*found, *([_whole_items(texts, items, short)] if short else [])])


def _whole_items(texts: DataFrame, items: DataFrame, lengths: list[int]) -> DataFrame:
    """First place at which each document holds the words of each item of one of these ``lengths``."""
    whole = items.where(F.size("words").isin(lengths)).select("item_id", F.size("words").alias("n"), F.xxhash64("words").alias("whole"))
    runs = texts.withColumn("n", F.explode(F.array(*[F.lit(n) for n in lengths]))).select(
        "doc_id", "n", "words", F.posexplode_outer("words").alias("at", "word")).where(F.col("at") + F.col("n") <= F.size("words")).select(
        "doc_id", "n", "at", F.xxhash64(F.slice("words", F.col("at") + 1, F.col("n"))).alias("whole"))
    return runs.join(whole, ["n", "whole"]).groupBy("doc_id", "item_id").agg(F.min("at").alias("at"), F.first("n").cast("long").alias("n")).select(
        "doc_id", "item_id", F.col("at").cast("long").alias("doc_word"), F.lit(0).cast("long").alias("item_word"), F.col("n").alias("words"), F.col("n").alias("matching"))


def _overlaps(texts: DataFrame, seeds: DataFrame, masks: tuple, similarity: float) -> DataFrame:
    """Best matching window of each document and item, among the windows around a common seed."""
    width = F.least("item_words", F.lit(WINDOW))
    first = F.greatest(F.col("item_at") + OF_TEN[-1] + 1 - width, F.lit(0))
    last = F.least("item_at", F.col("item_words") - width)
    shift = F.col("lead") - F.col("item_lead")
    same = F.transform("item_near", lambda w, i: F.when(
        (i + shift >= 0) & (i + shift < F.size("near")) & (F.get("near", F.greatest(i + shift, F.lit(0))) == w), 1).otherwise(0))
    start = F.col("item_at") - F.col("item_lead")
    windows = F.transform(F.sequence("first", "last"), lambda i: F.struct(
        F.aggregate(F.slice("same", i - start + 1, F.col("width")), F.lit(0), lambda n, x: n + x).alias("matching"),
        (F.col("item_at") - F.col("at") - i).alias("doc_word"), (-i).alias("item_word"), F.col("width").alias("words")))
    lead, near = _around("words", "at")
    return (_seeds(texts, masks).join(F.broadcast(seeds), "seed")
            .select("*", lead.alias("lead"), near.alias("near")).drop("words")
            .select("*", width.alias("width"), first.alias("first"), last.alias("last")).withColumn("same", same)
            .select("doc_id", "item_id", F.explode_outer(windows).alias("best"))
            .where(F.col("best.matching") >= F.col("best.words") * similarity)
            .groupBy("doc_id", "item_id").agg(F.max("best").alias("best"))
            .select("doc_id", "item_id", (-F.col("best.doc_word")).cast("long").alias("doc_word"),
                    (-F.col("best.item_word")).cast("long").alias("item_word"),
                    F.col("best.words").cast("long").alias("words"), F.col("best.matching").cast("long").alias("matching")))
