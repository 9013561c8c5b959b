"""Credentials in texts: plain ones, and weak parts that stand together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from choicelab.llm.common import stage
from choicelab.llm.spans import joined, matches

KINDS = ["assign", "access", "hex"]
ASSIGN = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+"""
ASSIGNED = r"""(?i)^(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)$"""
ACCESS = r"AKIA[A-Z0-9]{12,}+"
HEX = r"(?<![0-9a-f])[0-9a-f]{32,}+"
#: Parts that say little alone: who, with what, and where.
WEAK = {
    "identifier": r"(?i)\b(?:user(?:name)?|login|account|client_?id|access_?key(?:_?id)?)[\"']?\x20*[:=]\x20*[\"']?[A-Za-z0-9@._-]{3,}+",
    "secret": r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[a-z0-9+/_=-]*[A-Z])(?=[A-Z0-9+/_=-]*[a-z])[A-Za-z0-9+/_=-]{16,}+",
    "endpoint": r"(?i)\b(?:https?|ftp|jdbc:[a-z]++|postgres(?:ql)?|mysql|redis|mongodb|amqp|ssh)://[^\s\"'<>]++",
}
#: What tells texts apart: rows may share an id and still hold different texts.
TEXT = ["doc_id", "copy"]
#: What a plain finding counts as when parts are linked.
ROLE = {"assign": "secret", "hex": "secret", "access": "identifier"}


def plain_spans(text: Column) -> Column:
    """Spans of assigned values of 8 or more characters, access ids and long hexadecimal keys. Null has none."""
    text = F.coalesce(text, F.lit(""))
    return joined([
        F.filter(matches(text, "assign", ASSIGN), lambda s: F.length(F.regexp_extract(s["value"], ASSIGNED, 1)) >= 8),
        matches(text, "access", ACCESS, "AKIA"), matches(text, "hex", HEX)])


def credential_spans(docs: DataFrame, scope: int = 200) -> DataFrame:
    """All credential spans of every document: ``doc_id``, ``plain`` and ``linked``, arrays of spans.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``linked`` has
    weak parts (``identifier``, ``secret``, ``endpoint``) that another part completes:
    an identifier and a secret that begin within ``scope`` characters of each other, and
    an endpoint near both. Plain findings complete weak parts as well. Null and empty
    texts have no spans; every row gives one row. Rows without ``doc_id`` keep their
    plain spans and link nothing.

    Instead of pairing all parts of a text, each stretch of ``scope`` characters
    is reduced to its first and last part of a role. A part then meets three
    stretches, its own and those beside it, which is enough to tell whether any
    partner is near.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = stage(docs.select("doc_id", F.xxhash64("text").alias("copy"), plain_spans(F.col("text")).alias("plain"),
                              joined([matches(text, kind, pattern, "://" if kind == "endpoint" else None)
                                      for kind, pattern in WEAK.items()]).alias("weak")), "credentials")
    role = F.coalesce(*[F.when(F.col("s.kind") == k, r) for k, r in ROLE.items()], F.col("s.kind"))
    parts = found.where("doc_id is not null and size(weak) > 0").distinct().select(*TEXT, F.explode(F.concat("plain", "weak")).alias("s")).select(
        *TEXT, role.alias("role"), "s", F.floor(F.col("s.start") / scope).alias("stretch"))
    ends = parts.groupBy(*TEXT, "stretch", "role").agg(F.min("s.start").alias("first"), F.max("s.start").alias("last"))
    beside = ends.select(*TEXT, "role", "first", "last", F.explode(F.array(*[F.col("stretch") + d for d in (-1, 0, 1)])).alias("stretch"))
    near = parts.where(F.col("s.kind").isin(*WEAK)).join(beside.withColumnRenamed("role", "partner"), [*TEXT, "stretch"]).where(
        (F.col("partner") != F.col("role")) & (
            (F.abs(F.col("first") - F.col("s.start")) <= scope) | (F.abs(F.col("last") - F.col("s.start")) <= scope)))
    partners = near.groupBy(*TEXT, "role", "s").agg(
        F.max(F.col("partner") == "identifier").alias("who"), F.max(F.col("partner") == "secret").alias("what"))
    linked = partners.where("(role = 'identifier' and what) or (role = 'secret' and who) or (who and what)").groupBy(*TEXT).agg(
        F.array_sort(F.collect_list("s"), lambda a, b: F.when(a["start"] != b["start"], a["start"] - b["start"])
                     .otherwise(a["end"] - b["end"])).alias("linked"))
    return found.join(linked, TEXT, "left").select(
        "doc_id", "plain", F.coalesce("linked", F.expr("filter(plain, s -> false)")).alias("linked"))
