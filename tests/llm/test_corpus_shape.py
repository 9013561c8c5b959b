"""Token counts, languages, toxicity, mixing, sharding, and the steps in a row."""

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from choicelab.llm import language, mixing, queries, sharding, tokens, toxicity
from choicelab.llm.common import read, stage


def test_token_counts_equal_the_tokenizer_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rng = random.Random(4)
    texts = ["", " \n", "a" * 3000, "aaaa aaa aa", "ΟΔΟΣ ΣΑΣ", "İstanbul", "x<|endoftext|>y <|startoftext|>", "WE'LL don't 'S", "日本語 1234 ½", "👩‍👧 ok", "\x00\x85​"]
    texts += ["".join(rng.choice("abcdeths 'éßÄ1,.\n") for _ in range(rng.randrange(200))) for _ in range(300)]
    library = Tokenizer.from_file(path)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate([*texts, None])], "doc_id long, text string, n_tokens int")
    rows = {r["doc_id"]: r for r in tokens.count_tokens(docs, path, limit=50).collect()}
    for i, text in enumerate([*texts, ""]):
        n = len(library.encode(text, add_special_tokens=False).ids)
        assert tuple(rows[i])[1:] == (len(text.encode()), n, n > 50), text
    assert tokens.count_tokens(docs.limit(0), path).count() == 0


def test_held_out_languages(spark, data_root):
    docs = read(spark, f"{data_root}/sf0.01", "documents")
    rows = queries.document_languages(spark, f"{data_root}/sf0.01").join(docs.select("doc_id", "lang"), "doc_id").where("held_out").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in rows) >= 0.97 * len(rows) > 100
    assert sum(r["rejected"] for r in rows) <= 0.01 * len(rows)


def test_language_of_odd_texts(spark):
    known = [("the cat and the dog sat on the mat " * 3 + str(i), "en") for i in range(8)] + [("der hund und die katze im haus " * 3 + str(i), "de") for i in range(8)]
    model = language.fit(spark.createDataFrame([*known, (None, "en"), ("hola", None), ("123", "xx")], "text string, lang string"))
    texts = [None, "", "12 + 3", "The dog", "die katze", "Привет мир это русский текст " * 20, "the " * 50_000]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").select("i", language.identify(F.col("text"), model).alias("p")).select("i", "p.*").orderBy("i").collect()
    assert [r["lang_pred"] for r in rows[:5]] == ["und", "und", "und", "en", "de"] and rows[6]["lang_pred"] == "en"
    assert [r["rejected"] for r in rows] == [True, True, True, False, False, True, False]
    nothing = language.fit(spark.createDataFrame([], "text string, lang string"))
    assert spark.createDataFrame([("x",)], "text string").select(language.identify(F.col("text"), nothing).alias("p")).first()["p"]["lang_pred"] == "und"


def test_toxicity_chain(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    # Invented words stand for insults: two pairs of them go together, one stands alone.
    bad = ["grolm vask", "snerp", "tuffle brock", "vask", "tuffle"]
    rows = [(i, " ".join([*[word() for _ in range(20)], *([bad[i // 5 % 5]] if i % 5 == 0 else [])]), int(i % 5 == 0)) for i in range(600)]
    docs = spark.createDataFrame([(*r[:2], 9) for r in rows], "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows[:400]] + [(0, 1), (None, 1), (599, None)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    got = docs.unionAll(spark.createDataFrame([(700, None, 1), (701, "", 1), (702, "You VASK!", 1), (703, "tuffle " * 50_000, 1)], docs.schema)).select("doc_id", toxicity.toxicity(F.col("text"), model).alias("p")).select("doc_id", "p.*").toPandas().set_index("doc_id")
    assert all((got.toxic[r[0]] >= 0.3) == r[2] for r in rows[400:])
    assert got.toxic[[700, 701]].max() < 0.3 <= got.toxic[[702, 703]].min()
    kinds = got.loc[[702, 703], toxicity.KINDS].to_numpy()
    assert (kinds.max(axis=1) > 0.5).all() and kinds[0].argmax() != kinds[1].argmax()
    none = toxicity.fit(docs, labels.limit(0))
    assert docs.select(toxicity.toxicity(F.col("text"), none).alias("p")).agg(F.max("p.toxic")).first()[0] == 0


def test_raking_meets_all_targets(spark):
    cells = spark.createDataFrame([(s, g, 100 * (1 + i) * (2 + j)) for i, s in enumerate("abc") for j, g in enumerate("xy")], "source string, lang string, tokens long")
    share = lambda name, values: spark.createDataFrame(list(values.items()), f"{name} string, share double")
    targets = {"source": {"a": 0.25, "b": 0.35, "c": 0.4}, "lang": {"x": 0.45, "y": 0.55}}
    rows = mixing.rake(cells, {m: share(m, t) for m, t in targets.items()}, keep=0.4, rounds=40, tolerance=1e-6).collect()
    total = sum(r["tokens"] * r["probability"] for r in rows)
    assert total == pytest.approx(0.4 * sum(r["tokens"] for r in rows), rel=1e-3)
    for margin, wanted in targets.items():
        for value, aim in wanted.items():
            assert sum(r["tokens"] * r["probability"] for r in rows if r[margin] == value) / total == pytest.approx(aim, rel=1e-3)


def test_mixture_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None, None, 1), (2, "", "en", "a", 1), (None, "some words", "en", "a", 1), (3, "more words here", None, "b", 1)] * 2, "doc_id long, text string, lang string, source string, tokens int")
    rows = mixing.mix(docs).collect()
    assert len(rows) == 8 and all(0 <= r["probability"] <= 1 for r in rows)
    assert mixing.mix(docs.limit(0)).count() == 0


@pytest.mark.parametrize("hot", [0, 400])
def test_shards_are_even_and_keep_groups(spark, hot):
    texts = [f"text {i % 150}" for i in range(450)] + [f"single {i}" for i in range(351)] + ["hot"] * hot + [None, None]
    nodes = sharding.text_nodes(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, label string"))
    rows = sharding.assign_shards(nodes, nodes.select("doc_id", "link")).collect()
    sizes = Counter(r["shard"] for r in rows)
    assert len(rows) == len(texts) and max(sizes.values()) - min(sizes.values()) <= 1 and set(sizes) == set(range(8))
    for shard, size in sizes.items():
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(size))
    where = {}
    for r in rows:
        where.setdefault(texts[r["doc_id"]], set()).add(r["shard"])
    split = [t for t, shards in where.items() if t and t.startswith("text") and len(shards) > 1]
    assert len(split) <= 0.2 * 150
    assert sharding.assign_shards(nodes.limit(0), nodes.limit(0).select("doc_id", "link")).count() == 0


@pytest.mark.parametrize("hot", [0, 800])
def test_full_shards_keep_pairs_and_large_groups_together(spark, hot):
    links = [0] * hot + [1 + i // 2 for i in range(2400 - hot)]
    nodes = spark.createDataFrame(list(enumerate(links)), "doc_id long, link long")
    where = {}
    for r in sharding.assign_shards(nodes, nodes).collect():
        where.setdefault(r["link"], set()).add(r["shard"])
    assert len(where.pop(0, [])) <= 4 and sum(len(s) > 1 for s in where.values()) <= 16


def test_documents_with_several_links_follow_their_neighbours(spark):
    rows = [(i, link) for i in range(1200) for link in (i // 3, 10_000 + i // 6)]
    nodes = spark.range(1200).withColumnRenamed("id", "doc_id")
    where = {}
    for r in sharding.assign_shards(nodes, spark.createDataFrame(rows, "doc_id long, link long")).collect():
        where.setdefault(r["doc_id"] // 6, set()).add(r["shard"])
    assert sum(len(s) > 1 for s in where.values()) <= 16


def test_rounds_cut_fewer_links_of_the_documents(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    nodes = stage(sharding.text_nodes(read(spark, data_dir, "documents")), "nodes")
    links = stage(sharding.text_links(nodes), "links")

    def cut(labels):
        spread = links.join(labels.select("doc_id", "label"), "doc_id").groupBy("link", "label").count().groupBy("link").agg(
            (F.sum("count") - F.max("count")).alias("away"))
        return spread.agg(F.sum("away")).first()[0]

    capacity = nodes.count() // 8
    before, after = (cut(sharding.propagate(links, 8, capacity, rounds)) for rounds in (0, 5))
    assert before >= 100 and after <= before / 2
    where = {}
    for r in queries.document_shards(spark, data_dir).join(nodes.select("doc_id", "link"), "doc_id").collect():
        where.setdefault(r["link"], set()).add(r["shard"])
    assert sum(len(s) > 1 for s in where.values()) <= 8


def test_pipeline_steps_on_odd_rows(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    docs = read(spark, data_dir, "documents").withColumns({c: F.lit(1) for c in ("label", "link", "fp", "words", "shard", "topic")})
    leak = read(spark, data_dir, "benchmark").orderBy("item_id").first()["text"]
    extra = [(9001, None), (9002, "12 34"), (9003, leak), (None, docs.first()["text"])]
    rows = docs.unionByName(spark.createDataFrame(extra, "doc_id long, text string"), allowMissingColumns=True)
    rows = rows.unionAll(rows.where("doc_id < 20"))
    counts = []
    for _, step in corpus_pipeline.STAGES[:-1]:
        out = step(spark, rows, data_dir)
        assert out.columns == docs.columns
        rows = stage(out, "step")
        counts.append({r["doc_id"] for r in rows.select("doc_id").collect()})
    assert not {9001, 9002} & counts[0] and 9003 in counts[0] and 9003 not in counts[2] and None in counts[2]
    last = corpus_pipeline.add_shards(spark, rows, data_dir)
    assert set(last.columns) == set(docs.columns) and last.count() == rows.count()
    for _, step in corpus_pipeline.STAGES:
        assert step(spark, docs.limit(0), data_dir).count() == 0
