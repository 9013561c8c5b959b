"""Places of pattern matches in texts, as columns."""

from __future__ import annotations

import functools

from pyspark.sql import Column
from pyspark.sql import functions as F


#: Matches whose places are added up in one go, and characters of a block of text.
RUN, BLOCK = 128, 1024


def bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def matches(text: Column, kind: str, pattern: str, hint: str | None = None) -> Column:
    """Array of ``kind``, ``start``, ``end`` (code points, end exclusive) and ``value``, in order.

    Matches are leftmost and don't overlap. What lies between them comes from
    splitting the text at the same pattern, so positions are sums of lengths: first
    within runs of matches, then over the runs before, which keeps texts with very many matches
    fast. Texts that don't contain the fixed string ``hint`` are not searched.
    """
    def run(pairs: Column, i: Column) -> Column:
        return F.aggregate(
            F.slice(pairs, i * RUN + 1, F.lit(RUN)),
            F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<struct<kind:string,start:int,end:int,value:string>>)").alias("found")),
            lambda acc, x: F.struct(
                (acc["at"] + F.length(x["gap"]) + F.coalesce(F.length(x["value"]), F.lit(0))).alias("at"),
                F.when(x["value"].isNull(), acc["found"]).otherwise(F.concat(acc["found"], F.array(F.struct(
                    F.lit(kind).alias("kind"), (acc["at"] + F.length(x["gap"])).alias("start"),
                    (acc["at"] + F.length(x["gap"]) + F.length(x["value"])).alias("end"), x["value"].alias("value"))))).alias("found")))

    def shifted(runs: Column) -> Column:
        before = lambda j: F.aggregate(F.slice(runs, F.lit(1), j), F.lit(0), lambda total, r: total + r["at"])
        return F.flatten(F.transform(runs, lambda r, j: bound(before(j), lambda base: F.transform(r["found"], lambda s: F.struct(
            s["kind"].alias("kind"), (s["start"] + base).alias("start"), (s["end"] + base).alias("end"), s["value"].alias("value"))))))

    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"))
    at = bound(bound(pairs, lambda p: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(p) - 1) / RUN).cast("int")), lambda i: run(p, i))), shifted)
    found = F.rlike(text, F.lit(pattern))
    searched = found if hint is None else text.contains(hint) & found
    return F.when(searched, at).otherwise(F.expr("cast(array() as array<struct<kind:string,start:int,end:int,value:string>>)"))


def blocks(text: Column) -> Column:
    """The text in blocks of equal length, for ``cut``."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))


def cut(parts: Column, start: Column, end: Column) -> Column:
    """Characters ``start`` to ``end`` (exclusive) of a text in ``blocks``, without counting from the text's beginning."""
    first = F.floor(start / BLOCK).cast("int")
    return F.substring(F.array_join(F.slice(parts, first + 1, F.floor(end / BLOCK).cast("int") - first + 1), ""),
                       start - first * BLOCK + 1, end - start)


def of_kind(spans: Column, kind: str) -> Column:
    """Number of spans of a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def listed(spans: Column, kinds: list[str], by_kind: bool) -> Column:
    """Comma-joined ``kind:start:end``, by kind as listed and then start, or by start and then kind."""
    rank = lambda s: F.array_position(F.array(*[F.lit(k) for k in kinds]), s["kind"]).cast("int")
    keyed = F.array_sort(F.transform(spans, lambda s: F.struct(
        (rank(s) if by_kind else s["start"]).alias("a"), (s["start"] if by_kind else rank(s)).alias("b"),
        s["end"].alias("end"), s["kind"].alias("kind"), s["start"].alias("start"))))
    return F.array_join(F.transform(keyed, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: Column, spans: Column, replacement) -> Column:
    """The text with each span replaced by ``replacement(span)``; of overlapping spans the first stands."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    done = F.aggregate(
        ordered, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")),
        lambda acc, s: F.when(s["start"] < acc["at"], acc).otherwise(F.struct(s["end"].alias("at"), F.concat(
            acc["out"], F.substring(text, acc["at"] + 1, s["start"] - acc["at"]), replacement(s)).alias("out"))),
        lambda acc: F.struct(acc["at"], acc["out"]))
    return F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text)))


def joined(parts: list[Column]) -> Column:
    """One array of all spans."""
    return functools.reduce(lambda a, b: F.concat(a, b), parts)
