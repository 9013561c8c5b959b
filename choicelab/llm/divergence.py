"""How the word use of sources differs within a language."""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from choicelab.functions.workers import ship_by_value
from choicelab.llm.common import stage

#: For UTF-8 bytes: ASCII letters in lower case, all beyond ASCII as it is, and a blank for the rest.
LETTERS = bytes(i if i >= 128 else ord(chr(i).lower()) if chr(i).isalpha() else 32 for i in range(256))
#: Size in bits of the filter that tells tasks which prefixes are still in use.
FILTER_BITS = 1 << 26
#: Entries a task counts before it hands them on.
HELD = 500_000
#: Terms and sources that are compared at once.
TERMS, SOURCES = 2048, 128


def _marked(terms: Counter, lang: str, used: tuple[int, bytes]) -> list[bytes]:
    """Those of a language's ``terms`` whose prefixes are in use."""
    length, held = used
    start = zlib.crc32(lang.encode())
    marks = np.fromiter((zlib.crc32(t[:length], start) for t in terms), np.int64, len(terms)) % FILTER_BITS
    return list(compress(terms, (np.frombuffer(held, np.uint8)[marks >> 3] >> (marks & 7) & 1).tolist()))


def _prefix_filter(prefixes: DataFrame) -> bytes:
    """The prefixes of each language as a bit set of fixed size; a false hit only costs work later."""
    mark = F.crc32(F.concat(F.encode("lang", "UTF-8"), "term")) % FILTER_BITS
    words = prefixes.select(mark.alias("m")).groupBy(F.floor(F.col("m") / 32).cast("int").alias("at")).agg(
        F.expr("bit_or(shiftleft(1L, cast(m % 32 as int)))").alias("bits")).toPandas()
    held = np.zeros(FILTER_BITS // 32, np.uint32)
    held[words["at"].to_numpy(int)] = words["bits"].to_numpy(np.int64)
    return held.tobytes()


def _count(docs: DataFrame, keys: list[str], length: int | None, used: tuple[int, bytes] | None) -> DataFrame:
    """Rows ``keys``, ``term``, ``n``: documents with a term prefix of ``length`` bytes, or occurrences of whole terms.

    Shorter terms count as they are. ``used`` has the length and the filter of the prefixes
    in use; terms with others are counted within a task but never leave it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(used)

    def rows(found: dict[tuple, Counter]) -> pa.RecordBatch:
        names, terms, counts = [[pa.array([], pa.string())] for _ in keys], [], []
        for key, here in found.items():
            sent = list(here) if shared.value is None else _marked(here, key[0], shared.value)
            for column, value in zip(names, key):
                column.append(pa.repeat(pa.scalar(value, pa.string()), len(sent)))
            terms += sent
            counts += map(here.__getitem__, sent)
        return pa.RecordBatch.from_arrays([*map(pa.concat_arrays, names), pa.array(terms, pa.binary()), pa.array(counts, pa.int64())],
                                          [*keys, "term", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = {}, 0
        for batch in batches:
            for text, *key in zip(*[batch.column(c).to_pylist() for c in ("text", *keys)]):
                terms = text.translate(LETTERS).split()
                here = found.setdefault(tuple(key), Counter())
                held -= len(here)
                here.update(terms if length is None else {t[:length] for t in set(terms)})
                held += len(here)
                if held > HELD:
                    yield rows(found)
                    found, held = {}, 0
        yield rows(found)

    schema = "".join(f"{k} string, " for k in keys) + "term binary, n long"
    return docs.select("text", *keys).mapInArrow(count, schema).groupBy(*keys, "term").agg(F.sum("n").alias("n"))


def kept_terms(docs: DataFrame, min_docs: int, first: int = 4) -> tuple[DataFrame, tuple[int, bytes]]:
    """Terms in at least ``min_docs`` documents of their language, and the filter that holds them.

    Documents are counted for term prefixes of ``first`` bytes, then for prefixes four
    times as long among the terms whose shorter prefix is frequent enough, and so on,
    until all that is left are whole terms. Of rare terms, only the first few bytes ever
    leave the task that reads them.
    """
    length, used = first, None
    while True:
        prefixes = stage(_count(docs, ["lang"], length, used).where(F.col("n") >= min_docs), "term_prefixes")
        used = length, _prefix_filter(prefixes)
        if prefixes.where(F.octet_length("term") == length).isEmpty():
            return prefixes.select("lang", "term"), used
        length *= 4


#: Smoothed share of a term in billionths, rounded down, plus one; decimals keep it exact.
SHARE = "case when terms > 0 then 1 + (1000000000BD * (n + 5)) div (total + 5 * terms) else 0 end"


def _differences(part: pd.DataFrame) -> pd.DataFrame:
    """Summed differences of shares between the sources of two blocks, over the terms of one part."""
    base = part[part["term"].isna()].sort_values("number")
    at = pd.Series(np.arange(len(base)), base["number"])
    held = part[part["term"].notna()]
    row, names = pd.factorize(held["term"])
    shares = np.repeat(base["share"].to_numpy(np.int64)[:, None], part["terms"].iloc[0], axis=1)
    shares[at[held["number"]].to_numpy(), row] = held["share"]
    number, block = base["number"].to_numpy(), base["block"].to_numpy()
    left, right = np.flatnonzero(block == part["block_a"].iloc[0]), np.flatnonzero(block == part["block_b"].iloc[0])
    out = [(number[i], number[right], np.abs(shares[right] - shares[i]).sum(axis=1)) for i in left]
    return pd.DataFrame({"lang": part["lang"].iloc[0], "a": np.repeat([x[0] for x in out], len(right)),
                         "b": np.concatenate([x[1] for x in out]), "value": np.concatenate([x[2] for x in out])}).query("a < b")


def source_divergence(documents: DataFrame, min_docs: int = 30, top: int = 50) -> DataFrame:
    """What sets each source apart from others of its language, and from the language.

    ``documents`` needs ``text``, ``lang`` and ``source``, whose nulls count as empty; other
    columns are ignored, and repeated rows count each time. Terms are runs of letters of
    any script, ASCII letters in lower case. A language's terms are those in ``min_docs`` or
    more of its documents. A source's share of a term is smoothed by 5 occurrences and
    given in billionths.

    Rows of part ``pair`` compare a source with every other one of its language: ``value``
    sums the differences of their shares over all terms. Rows of part ``term`` name the
    ``top`` terms that the source uses more than its language does. Ranks go by falling
    ``value``, then by ``item``. No documents give no rows.
    """
    empty = F.lit("")
    docs = documents.select(F.coalesce("text", empty).cast("binary").alias("text"), F.coalesce("lang", empty).alias("lang"),
                            F.coalesce("source", empty).alias("source"))
    kept, used = kept_terms(docs, min_docs)
    counts = stage(_count(docs, ["lang", "source"], None, used).join(kept, ["lang", "term"]), "term_counts")
    size = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    by_name = Window.partitionBy("lang").orderBy("source")
    sources = stage(docs.select("lang", "source").distinct().join(size, "lang", "left").join(totals, ["lang", "source"], "left")
                    .fillna(0, ["terms", "total"]).withColumn("number", F.row_number().over(by_name) - 1), "sources")
    shares = stage(counts.join(sources, ["lang", "source"]).select(
        "lang", "source", "number", "terms", "term", F.expr(SHARE).alias("share")), "term_shares")

    whole = counts.groupBy("lang", "term").agg(F.sum("n").alias("n")).join(
        counts.groupBy("lang").agg(F.sum("n").alias("total")), "lang").join(size, "lang").select(
        "lang", "term", F.expr(SHARE).alias("usual"))
    marked = shares.join(whole, ["lang", "term"]).where("share > usual").select(
        "lang", "source", F.lit("term").alias("part"), F.decode("term", "UTF-8").alias("item"), (F.col("share") - F.col("usual")).alias("value"))
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = marked.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top)

    pairs = _pair_sums(shares, sources)
    both = pairs.unionAll(pairs.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), "value"))
    name = lambda end, column: sources.select("lang", F.col("number").alias(end), F.col("source").alias(column))
    apart = both.join(name("a", "source"), ["lang", "a"]).join(name("b", "item"), ["lang", "b"]).select(
        "lang", "source", F.lit("pair").alias("part"), "item", "value").withColumn("rank", F.row_number().over(ranked))
    return apart.unionByName(terms)


def _pair_sums(shares: DataFrame, sources: DataFrame) -> DataFrame:
    """Summed difference of each two sources of a language (``a`` < ``b``, by number).

    Terms and sources are cut into parts, so a task compares at most 256 sources over some
    thousand terms. Terms that a source lacks have its share of zero occurrences.
    """
    parts = F.greatest(F.lit(1), F.ceil(F.col("terms") / TERMS)).cast("int")
    blocks = F.floor(F.max("number").over(Window.partitionBy("lang")) / SOURCES).cast("int")
    known = sources.withColumn("blocks", blocks).withColumn("n", F.lit(0))
    base = known.select("lang", "number", "blocks", F.lit(None).cast("binary").alias("term"), F.expr(SHARE).alias("share"),
                        F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    cells = shares.join(known.select("lang", "number", "blocks"), ["lang", "number"]).select(
        "lang", "number", "blocks", "term", "share", F.pmod(F.xxhash64("term"), parts).cast("int").alias("part"))
    # Every part needs its number of terms, also those that neither source has.
    widths = shares.select("lang", "term", F.pmod(F.xxhash64("term"), parts).cast("int").alias("part")).distinct().groupBy(
        "lang", "part").agg(F.count(F.lit(1)).cast("int").alias("terms"))
    own = F.floor(F.col("number") / SOURCES).cast("int")
    dealt = base.unionByName(cells).join(widths, ["lang", "part"], "left").fillna(0, ["terms"]).withColumn("block", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks")))).select(
        "lang", "part", "number", "block", "term", "share", "terms", F.least("block", "other").alias("block_a"), F.greatest("block", "other").alias("block_b"))
    found = dealt.groupBy("lang", "part", "block_a", "block_b").applyInPandas(_differences, "lang string, a int, b int, value long")
    return found.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


ship_by_value(__name__)
