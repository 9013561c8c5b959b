"""Shards of near-equal document counts that keep linked documents together."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from choicelab.llm.common import stage

CELL_ROWS = 4096
#: A link of more than this part of a shard (one in so many) may be spread over several.
LARGE = 16
#: Part of a shard (one in so many) that it may hold beyond its size between rounds; without it, full shards trade nothing.
SLACK = 16
#: Characters of a sentence that says something about its text.
SENTENCE = 40


def _draw(*parts: Column | int) -> Column:
    """Number in [0, 1) that depends on ``parts`` alone."""
    hashed = F.xxhash64(*[F.lit(p) if isinstance(p, int) else p for p in parts])
    return F.pmod(hashed, F.lit(1 << 30)) / float(1 << 30)


def _admitted(room: list[int], flow: dict[tuple[int, int], int]) -> list[float]:
    """Share of the documents asking for each shard that fits, counting the places that leaving ones free."""
    asked = [sum(n for (_, to), n in flow.items() if to == s) for s in range(len(room))]
    admitted = [1.0] * len(room)
    for _ in range(100):
        left = [sum(n * admitted[to] for (own, to), n in flow.items() if own == s) for s in range(len(room))]
        admitted = [min(1.0, max(0.0, room[s] + left[s]) / max(asked[s], 1)) for s in range(len(room))]
    return admitted


def propagate(links: DataFrame, shards: int, capacity: int, rounds: int = 5) -> DataFrame:
    """Shard ``label`` of every document that shares a link with another one, its ``home`` and its ``circle``.

    ``links`` has a row (``doc_id``, ``link``) for each link value a document
    carries; documents with one value are neighbours. The documents of one ``home``, their
    rarest shared link, move as one. Homes start apart, by a hash, in proportion to the
    room left, and their wider links draw them together. Documents whose links all hold more than a
    sixteenth of a shard have no home (null): they are laid over the shards, one link after the other, and stay.
    ``circle`` is the widest of a home's links, for callers that have to move some homes on and want to keep them together.

    In each round a link proposes the shard that most of its documents are in, except
    shards that turned most away the round before, and a home wants the proposal
    with most documents behind it. A shard admits what is left of ``capacity``, a
    little more, and as many as leave it in the same round. Votes are counts per link and shard, so the
    number of pairs in a group doesn't matter.
    """
    sizes = links.groupBy("link").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    live = stage(links.join(sizes, "link").select("doc_id", "link", "n").distinct(), "links")
    is_large = F.col("n") * LARGE > capacity
    rarest = live.groupBy("doc_id").agg(F.min(F.struct("n", "link")).alias("h")).select("doc_id", "h.*")
    large = rarest.where(is_large).groupBy("link").agg(F.count(F.lit(1)).alias("held")).selectExpr(
        "link", "held", "sum(held) over (order by link) - held as begin")
    homes = stage(rarest.join(F.broadcast(large), "link", "left").select("doc_id", F.when(F.col("begin").isNull(), F.col("link")).alias("home"), F.pmod(
        F.floor((F.col("begin") + _draw(F.col("doc_id")) * F.col("held")) / capacity), F.lit(shards)).cast("int").alias("label")), "homes")
    laid = {r["label"]: r["count"] for r in homes.where("label is not null").groupBy("label").count().collect()}
    room = [max(0, capacity - laid.get(s, 0)) for s in range(shards)]
    ends = F.array(*[F.lit(sum(room[:s + 1]) / max(1, sum(room))) for s in range(shards - 1)])
    start = F.size(F.filter(ends, lambda end: end <= _draw(F.col("home"))))
    labels, refusing = homes.withColumn("label", F.coalesce("label", start)), []
    # Documents of one home that carry the same link count as one row from here on.
    ties = stage(live.where(~is_large).join(homes.where("home is not null"), "doc_id").groupBy("home", "link").agg(
        F.count(F.lit(1)).alias("n"), F.max("n").alias("size")), "ties")
    places = stage(labels.where("home is not null").groupBy("home", "label").agg(F.count(F.lit(1)).alias("docs")), "places")
    for turn in range(rounds):
        votes = ties.join(places, "home").groupBy("link", "label").agg(F.sum("n").alias("count"))
        proposals = votes.where(~F.col("label").isin(refusing)).groupBy("link").agg(F.max(F.struct(
            "count", F.xxhash64("link", "label", F.lit(turn)).alias("tie"), "label")).alias("p"))
        wishes = ties.where("link != home").join(proposals, "link").groupBy("home").agg(F.max("p").alias("p")).select("home", F.col("p.label").alias("wish"))
        moving = stage(places.join(wishes, "home", "left").withColumn("wish", F.coalesce("wish", "label")), "places")
        flow = {(r["label"], r["wish"]): r["n"] for r in moving.groupBy("label", "wish").agg(F.sum("docs").alias("n")).collect()}
        held = [laid.get(s, 0) + sum(n for (own, _), n in flow.items() if own == s) for s in range(shards)]
        flow = {way: n for way, n in flow.items() if way[0] != way[1]}
        if not flow:
            break
        admitted = _admitted([capacity + capacity // SLACK - n for n in held], flow)
        refusing = [s for s in range(shards) if admitted[s] < 0.5]
        places = moving.select("home", "docs", F.when(
            _draw(F.col("home"), turn) < F.get(F.array(*[F.lit(a) for a in admitted]), F.col("wish")), F.col("wish"))
            .otherwise(F.col("label")).alias("label"))
    circles = ties.groupBy("home").agg(F.max(F.struct("size", "link")).alias("c"))
    moved = places.join(circles, "home").select("home", F.col("c.link").alias("circle"), F.col("label").alias("moved"))
    return labels.join(moved, "home", "left").select("doc_id", "home", "circle", F.coalesce("moved", "label").alias("label"))


def assign_shards(nodes: DataFrame, links: DataFrame, shards: int = 8, rounds: int = 5) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard) to ``nodes``.

    Shard sizes differ by one row at most. Linked documents go where
    ``propagate`` has put them; those beyond a shard's size, and documents
    without a neighbour, fill what is left. ``nodes`` needs ``doc_id``; columns
    named shard or slot are replaced, others stay. Repeated rows each get a slot.
    Rows without an id have no neighbours. An empty table gives no rows.
    """
    total = nodes.count()
    capacity = [total // shards + (s < total % shards) for s in range(shards)]
    labels = propagate(links.where("doc_id is not null and link is not null"), shards, max(1, min(capacity)), rounds)
    # Small groups come last in their shard and in one piece, so a surplus is made of whole groups.
    cells = max(1, total // (CELL_ROWS * (shards + 1)))
    labelled = stage(nodes.drop("shard", "slot").join(labels.select(
        "doc_id", F.col("label").alias("_label"), F.col("home").alias("_home"), F.col("circle").alias("_circle")), "doc_id", "left")
                     .withColumn("_label", F.coalesce("_label", F.lit(shards)))
                     .withColumn("_cell", F.when(F.col("_home").isNotNull(), cells + F.pmod(F.xxhash64("_circle"), F.lit(cells))).otherwise(
                         F.pmod(F.xxhash64(*[c for c in nodes.columns if c not in ("shard", "slot")]), F.lit(cells)))), "labelled")
    counts = labelled.groupBy("_label", "_cell").agg(F.count(F.lit(1)).alias("_n"))
    before = counts.selectExpr("_label", "_cell", "sum(_n) over (partition by _label order by _cell) - _n as _before")
    numbered = labelled.selectExpr("*", "row_number() over (partition by _label, _cell order by _circle, _home, doc_id) - 1 as _row").join(
        before, ["_label", "_cell"]).withColumn("_row", F.col("_row") + F.col("_before"))
    held = {r["_label"]: r["n"] for r in counts.groupBy("_label").agg(F.sum("_n").alias("n")).collect()}
    kept = [min(held.get(s, 0), capacity[s]) for s in range(shards)]
    over, free = [0], [0]  # where each label's surplus rows, and each shard's free slots, begin
    for s in range(shards):
        over.append(over[-1] + held.get(s, 0) - kept[s])
        free.append(free[-1] + capacity[s] - kept[s])
    longs = lambda values: F.array(*[F.lit(v).cast("long") for v in values])
    surplus = F.col("_row") - F.get(longs([*kept, 0]), F.col("_label"))
    place = F.when(surplus >= 0, surplus + F.get(longs(over), F.col("_label")))
    shard = F.coalesce(F.size(F.filter(longs(free[1:]), lambda end: end <= F.col("_place"))), F.lit(0))
    return (numbered.withColumn("_place", place)
            .withColumn("shard", F.when(F.col("_place").isNull(), F.col("_label")).otherwise(shard).cast("int"))
            .withColumn("slot", F.when(F.col("_place").isNull(), F.col("_row")).otherwise(
                F.get(longs(kept), F.col("shard")) + F.col("_place") - F.get(longs(free), F.col("shard"))).cast("long"))
            .drop("_label", "_home", "_circle", "_cell", "_row", "_before", "_place"))


def text_nodes(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``size`` (UTF-8 bytes plus 1), ``text_crc32``, ``link``, equal for equal texts, and ``related``.

    ``related`` has the smallest and the largest hash of the text's sentences of 40
    characters and more. Texts that share most of their sentences mostly share these
    as well. A null text has no bytes and links with no other.
    """
    sentences = F.filter(F.split("text", r"[.!?\n]+"), lambda s: F.length(s) >= SENTENCE)
    hashes = F.transform(sentences, lambda s: F.xxhash64(F.lower(F.trim(s))))
    return docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
                       F.coalesce(F.crc32("text"), F.lit(0)).cast("long").alias("text_crc32"),
                       F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("link"), hashes.alias("hashes")).select(
        "doc_id", "size", "text_crc32", "link", F.array(F.array_min("hashes"), F.array_max("hashes")).alias("related"))


def text_links(nodes: DataFrame) -> DataFrame:
    """All links of ``text_nodes``, one row (``doc_id``, ``link``) each."""
    return nodes.select("doc_id", F.explode(F.array_distinct(F.concat(F.array("link"), F.coalesce("related", F.array())))).alias("link")).where(
        "link is not null")
