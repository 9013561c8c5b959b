"""SimHash fingerprints of documents, and groups of documents whose fingerprints nearly agree."""

from __future__ import annotations

import itertools

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from choicelab.functions.workers import ship_by_value
from choicelab.llm.common import connected_components, stage
from choicelab.llm.tiles import local_roots, map_tiles, tiles

BITS = 64
TILE = 4096


def text_fingerprint(text: str | None, shingle: int) -> int:
    """Signed 64-bit SimHash: each bit is the majority among the hashes of the text's shingles.

    Words are separated by ASCII white space, A-Z is lower-cased, and repeated
    shingles count each time. A text of fewer words is one shingle; one without
    words, or null, has fingerprint 0.
    """
    words = text.encode("utf-8", "replace").lower().split() if text else []
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, n, 1 << 16):
        part = words[start:start + (1 << 16) + shingle - 1]
        runs = zip(*(part[i:] for i in range(shingle))) if len(words) >= shingle else [words]
        hashes = b"".join([xxhash.xxh64_digest(b" ".join(run), seed=42) for run in runs])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """Column of ``text_fingerprint`` as a signed long."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([text_fingerprint(t, shingle) for t in texts], dtype="int64")

    return of(text)


def near_pairs(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs i < j of uint64 ``prints`` that differ in at most ``radius`` bits.

    Bit planes are stored vertically: word w of plane b holds bit b of 64
    fingerprints. One XOR gives a bit of 64 differences, and carry-save counters
    (one word per binary digit of the distance) add it to 64 distances at once.
    Rows of words in which every distance is beyond the radius are given up early.
    """
    n = len(prints)
    width = -(-n // 64)
    bits = np.zeros((width * 64, BITS), np.uint8)
    bits[:n] = np.unpackbits(prints.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
    planes = np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view("<u8")
    flips = np.where(bits[:n] == 1, np.uint64(0xFFFFFFFFFFFFFFFF), np.uint64(0))
    digits = int(radius).bit_length()
    out_a, out_b = [], []
    for first in range(0, n, 256):
        rows, words = np.divmod(np.arange(min(256, n - first) * width), width)
        live = words >= (rows + first) // 64
        rows, words = rows[live] + first, words[live]
        count = np.zeros((digits, len(rows)), np.uint64)
        beyond = np.zeros(len(rows), np.uint64)
        for b in range(BITS):
            carry = planes[b][words] ^ flips[rows, b]
            for d in range(digits):
                count[d], carry = count[d] ^ carry, count[d] & carry
            beyond |= carry
            if b % 8 == 7:
                live = (beyond | _above(count, radius)) != np.uint64(0xFFFFFFFFFFFFFFFF)
                rows, words, count, beyond = rows[live], words[live], count[:, live], beyond[live]
        near = ~(beyond | _above(count, radius))
        lanes = np.unpackbits(near.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        at, lane = np.nonzero(lanes)
        a, b = rows[at], words[at] * 64 + lane
        keep = (a < b) & (b < n)
        out_a.append(a[keep])
        out_b.append(b[keep])
    return np.concatenate(out_a), np.concatenate(out_b)


def _above(count: np.ndarray, limit: int) -> np.ndarray:
    """Lanes whose bit-sliced ``count`` is over ``limit``."""
    above = np.zeros(count.shape[1], np.uint64)
    equal = ~above
    for d in reversed(range(len(count))):
        if limit >> d & 1:
            equal &= count[d]
        else:
            above |= equal & count[d]
            equal &= ~count[d]
    return above


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """Fingerprint and near-duplicate group of every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns one
    row per input row: ``doc_id``, ``fingerprint`` (16 hex digits) and
    ``component_id``, the smallest ``doc_id`` reachable over links between
    fingerprints at most ``radius`` bits apart. Null and empty texts have
    fingerprint 0. A row without ``doc_id`` gets the component of its
    fingerprint, or null if no row there has an id. An empty table gives no rows.

    Documents with one fingerprint act as one. Distinct fingerprints are cut into
    ``radius + 2`` bands: two that differ in at most ``radius`` bits agree in two
    bands at least, so those that share two bands meet in a bucket and none is missed.
    """
    prints = stage(docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("fp")), "fingerprints")
    classes = stage(prints.groupBy("fp").agg(F.min("doc_id").alias("node")).where("node is not null"), "classes")
    edges = np.linspace(0, BITS, radius + 3).astype(int)
    masks = [((1 << int(hi)) - 1) ^ ((1 << int(lo)) - 1) for lo, hi in itertools.pairwise(edges)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in (x | y for x, y in itertools.combinations(masks, 2))]
    buckets = F.array(*[F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        node, fp = rows["node"].to_numpy(), rows["fp"].to_numpy().view(np.uint64)
        starts = np.flatnonzero(np.diff(rows["tile"].to_numpy(), prepend=rows["tile"].iat[0] - 1))
        ends, found, at = [*starts[1:], len(rows)], [], 0
        for k, end in enumerate(ends):  # tiles are compared together up to the size of a block
            if k + 1 < len(ends) and ends[k + 1] - at <= TILE // 4:
                continue
            a, b = near_pairs(fp[at:end], radius)
            root = local_roots(end - at, a, b)
            own = np.flatnonzero(root != np.arange(end - at))
            found.append(pd.DataFrame({"a": node[at + own], "b": node[at + root[own]]}))
            at = end
        return pd.concat(found, ignore_index=True).drop_duplicates()

    members = classes.select("node", "fp", F.explode(buckets).alias("bucket"))
    links = map_tiles(tiles(members, "node", TILE // 2).drop("bucket", "strip"), compare, "a long, b long", 16 * TILE)
    groups = connected_components(links)
    found = classes.join(groups, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return prints.join(found, "fp", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


ship_by_value(__name__)
