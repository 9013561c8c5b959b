"""Personal data in texts, and terms whose company gives it away."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from choicelab.llm.common import stage
from choicelab.llm.spans import blocks, bound, cut, joined, matches, redact

KINDS = ["email", "ip", "card", "phone"]
TERM = "term"
#: A search may start only where a run of its characters starts (or a match has
#: just ended), which finds the same matches without trying every place of a long run.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
VALUE = "|".join([EMAIL, IP, CARD, PHONE])
WORD = r"[\p{L}\p{N}]{3,}+"
#: Words written like names: letters with digits, or a capital within a sentence, before another one or right before the value.
NAME = (r"(?<![\p{L}\p{N}])(?:(?=\p{L}*+\p{N})(?=\p{N}*+\p{L})[\p{L}\p{N}]{3,}+|(?<=[\p{L}\p{N},;:(] )\p{Lu}\p{Ll}{2,}+(?![\p{L}\p{N}])"
        r"|\p{Lu}\p{Ll}{2,}+(?= \p{Lu}\p{Ll}|[ :,(<]*+\x00))")
#: Texts that a name beside the value counts for.
NAMED = 8
#: Different surroundings of a value from which words count that aren't names.
WITNESSES = 3
#: Rows of a table that is sent to every executor, some 80 MB.
SENT_ROWS = 2_000_000


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the digits pass the Luhn check: every second digit from the right counts double."""
    digits = F.transform(F.split(F.reverse(_digits(value)), "(?!^)(?!$)"), lambda d: d.cast("int"))
    weighed = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(weighed, F.lit(0), lambda a, b: a + b) % 10 == 0


def direct_spans(text: Column) -> Column:
    """Spans of e-mail addresses, IPv4 addresses, payment card numbers and phone numbers. Null has none."""
    text = F.coalesce(text, F.lit(""))
    small = lambda part: F.length(F.ltrim(part, F.lit("0"))) <= 3
    return joined([
        matches(text, "email", EMAIL, "@"),
        F.filter(matches(text, "ip", IP), lambda s: F.forall(F.split(s["value"], r"\."), lambda p: small(p) & (
            F.coalesce(F.substring(F.ltrim(p, F.lit("0")), 1, 3).try_cast("int"), F.lit(0)) <= 255))),
        F.filter(matches(text, "card", CARD), lambda s: _luhn(s["value"])),
        F.filter(matches(text, "phone", PHONE, "+"), lambda s: F.length(_digits(s["value"])).between(9, 15))])


def _words(text: Column) -> Column:
    """The text's different words of three letters or digits and more."""
    return F.filter(F.array_distinct(F.split(text, r"[^\p{L}\p{N}]+")), lambda w: F.length(w) >= 3)


def _sent(frame: DataFrame) -> DataFrame:
    """``frame`` as the smaller side of a join: sent to every executor if it is small enough."""
    return F.broadcast(frame) if frame.count() <= SENT_ROWS else frame.hint("merge")


def _sure_share(k: Column, n: Column) -> Column:
    """Lower end of the Wilson interval, one standard error wide to each side, of a share seen as ``k`` of ``n``."""
    p = k / n
    return (p + 0.5 / n - F.sqrt(p * (1 - p) / n + 0.25 / (n * n))) / (1 + 1 / n)


def telling_terms(docs: DataFrame, reach: int = 80, generalise: float = 0.7) -> DataFrame:
    """Hashed lower-case ``term`` and ``disclosure`` of all terms that give a value of some text away.

    Of the texts with a term, those that also hold the value speak for it, the others
    against it. Copies of a text count once, and so do texts in which the same two words
    stand beside the value, since they repeat one passage. A word written like a name within ``reach``
    characters of the value counts for eight texts, which covers values mentioned once.
    ``disclosure`` is what the term adds for certain: the lower confidence bound of the share of its texts
    that hold the value, between the share of all texts that do (0) and all (1).
    It depends on the texts with the term or the value, not on how many others there are.
    """
    texts = docs.where("text is not null").select("text", F.xxhash64("text").alias("copy"))
    copies = stage(texts.groupBy("copy").agg(F.count(F.lit(1)).alias("n")), "personal_copies")
    total = float(copies.count())
    hashed = lambda words: F.transform(words, lambda w: F.xxhash64(F.lower(w)))

    def mention(parts: Column, s: Column) -> Column:
        left = cut(parts, F.greatest(s["start"] - reach, F.lit(0)), s["start"])
        right = cut(parts, s["end"], s["end"] + reach)
        return F.struct(
            F.xxhash64(F.lower(s["value"])).alias("entity"),
            F.xxhash64(F.regexp_extract(left, r"([\p{L}\p{N}]*)[^\p{L}\p{N}]*$", 1), F.regexp_extract(right, r"[\p{L}\p{N}]+", 0)).alias("beside"),
            hashed(F.regexp_extract_all(F.concat(left, F.lit("\0"), right), F.lit(NAME), F.lit(0))).alias("names"))

    holders = stage(texts.withColumn("direct", direct_spans(F.col("text"))).where("size(direct) > 0").dropDuplicates(["copy"]).select(
        "copy", F.array_distinct(hashed(_words(F.regexp_replace("text", VALUE, " ")))).alias("words"),
        bound(blocks(F.col("text")), lambda parts: F.transform("direct", lambda s: mention(parts, s))).alias("mentions")), "personal_values")
    mentions = stage(holders.select("copy", F.explode("mentions").alias("m")).select("copy", "m.*"), "personal_mentions")
    spread = mentions.groupBy("entity").agg(F.count_distinct("copy").alias("n_entity"), F.count_distinct("beside").alias("n_beside"))
    names = mentions.select("copy", "entity", "beside", F.explode("names").alias("term")).join(
        holders.select("copy", F.explode("words").alias("term")), ["copy", "term"], "left_semi").withColumn("named", F.lit(1))
    often = mentions.join(spread.where(F.col("n_beside") >= WITNESSES), "entity").select("copy", "entity", "beside").distinct()
    words = often.join(holders.select("copy", "words"), "copy").select("copy", "entity", "beside", F.explode("words").alias("term"), F.lit(0).alias("named"))
    together = names.select(words.columns).unionAll(words).groupBy("entity", "term").agg(
        F.count_distinct("copy").alias("n_both"), F.count_distinct("beside").alias("n_beside"), F.max("named").alias("named")).where(
        (F.col("named") == 1) | (F.col("n_beside") >= WITNESSES))
    # Words are counted within each task first, so the shuffle sees a word once a task, however frequent it is.
    counted = texts.join(_sent(copies.where("n > 1")), "copy", "left").select(
        (1 / F.coalesce("n", F.lit(1))).alias("part"), F.explode(_words(F.lower("text"))).alias("word"))
    terms = counted.groupBy(F.xxhash64("word").alias("term")).agg(F.round(F.sum("part")).alias("n_term"))
    speak = F.col("n_beside") + F.col("named") * (NAMED - 1)
    usual = F.col("n_entity") / F.lit(total)
    sure = _sure_share(speak, speak + F.greatest(F.col("n_term") - F.col("n_both"), F.lit(0)))
    disclosure = F.when(usual < 1, (sure - usual) / (1 - usual)).otherwise(0.0)
    return stage(together.join(terms, "term").join(spread.select("entity", "n_entity"), "entity").select(
        "term", disclosure.alias("disclosure")).where(F.col("disclosure") >= generalise).groupBy("term").agg(
        F.max("disclosure").alias("disclosure")), "personal_telling")


def personal_spans(docs: DataFrame, reach: int = 80, generalise: float = 0.7, remove: float = 0.9) -> DataFrame:
    """All personal spans of every document: ``doc_id``, ``direct`` and ``revealing``, arrays of spans.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. A term is
    revealing if who knows it can tell, nearly for certain, that a text with it goes with some value (an
    address, a number) of the corpus: its disclosure, which ``telling_terms`` defines, reaches
    ``generalise``; from ``remove`` on, the span's ``value`` is "remove". Such a term is marked wherever it
    stands, also in texts without the value. Null and empty texts have no spans; every row gives one row.
    """
    telling = telling_terms(docs, reach, generalise)
    text, copy = F.col("text"), F.xxhash64("text").alias("copy")
    texts = docs.where("text is not null").select("text", copy)
    holding = stage(texts.select("copy", F.explode(_words(F.lower("text"))).alias("word")).select(
        "copy", F.xxhash64("word").alias("term")).join(_sent(telling), "term", "left_semi").select("copy").distinct(), "personal_holding")
    # Only texts with such a term are searched for its places, each word looked up once.
    placed = texts.join(_sent(holding), "copy").dropDuplicates(["copy"]).select(
        "copy", F.explode(matches(F.col("text"), TERM, WORD)).alias("s")).withColumn("term", F.xxhash64(F.lower("s.value"))).join(
        _sent(telling), "term").groupBy("copy").agg(F.array_sort(F.collect_list(F.struct(
            F.col("s.kind").alias("kind"), F.col("s.start").alias("start"), F.col("s.end").alias("end"),
            F.when(F.col("disclosure") >= remove, "remove").otherwise("generalise").alias("value")))).alias("terms"))
    apart = F.filter("terms", lambda t: ~F.exists("direct", lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])))
    return docs.select("doc_id", "text", copy).join(stage(placed, "personal_terms").hint("merge"), "copy", "left").withColumn(
        "direct", direct_spans(text)).select("doc_id", "direct", F.coalesce(apart, F.expr("filter(direct, s -> false)")).alias("revealing"))


def sanitised(text: Column, direct: Column, revealing: Column) -> Column:
    """The text with direct spans replaced by their kind, revealing terms removed or replaced by "[term]"."""
    removed = F.transform(revealing, lambda s: F.struct(
        F.when(s["value"] == "remove", "").otherwise("[term]").alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    named = F.transform(direct, lambda s: F.struct(
        F.concat(F.lit("["), s["kind"], F.lit("]")).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return redact(text, F.concat(named, removed), lambda s: s["kind"])
