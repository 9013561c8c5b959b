"""Conversation prefixes, word use of sources and nearest vectors against brute force."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from choicelab.llm import conversations, divergence, neighbours


def prefixes_by_hand(paths):
    """``paths`` maps ids to tuples of (role, text)."""
    members, children = defaultdict(list), Counter()
    for conv, path in paths.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(conv)
    for path in members:
        if path:
            children[path[:-1]] += 1
    leaves, saved = Counter(), Counter()
    for path, convs in members.items():
        for d in range(len(path) + 1):
            leaves[path[:d]] += path not in children
            saved[path[:d]] += (len(convs) - 1) * len(path[-1][1].encode()) if path else 0
    ends = lambda path: ",".join(str(c) for c in sorted(members[path]) if paths[c] == path)
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), children[p], leaves[p], saved[p],
                   hashlib.sha256(ends(p).encode()).hexdigest()) for p, m in members.items())


@pytest.mark.parametrize("part, held", [(256, 500_000), (3, 5)])
def test_conversation_trie(spark, monkeypatch, part, held):
    monkeypatch.setattr(conversations, "PART", part)
    monkeypatch.setattr(conversations, "HELD", held)
    rng = random.Random(part)
    # Invented chat turns of one letter.
    paths = {i: tuple((rng.choice("ua"), rng.choice(["", "x", "é"])) for _ in range(rng.randrange(7))) for i in range(150)}
    paths |= {200 + i: (("u", "hi"),) * 4 for i in range(40)} | {300: (("u", "hi"),) * 90, 301: (("u", "hi"),) * 89 + (("a", "x"),)}
    rows = [(c, t or None, r or None, x or None, 1) for c, path in paths.items() for t, (r, x) in enumerate(path)]
    rng.shuffle(rows)
    schema = "conv_id long, turn int, role string, text string, depth int"
    ids = spark.createDataFrame([(c,) for c in [*paths, None]], "conv_id long")
    turns = spark.createDataFrame([*rows, (None, 1, "u", "x", 1)], schema)
    got = conversations.conversation_trie(turns, ids).fillna(-1, ["parent_conv_id"])
    assert sorted(map(tuple, got.collect())) == prefixes_by_hand(paths)
    assert conversations.conversation_trie(turns.limit(0)).count() == 0


def test_trie_finds_the_exit_node_of_random_paths():
    rng = random.Random(8)
    trie, counts = conversations.ZFastTrie(), Counter()
    for i in range(2000):
        path = [rng.randrange(2) for _ in range(rng.randrange(1, 40))]
        keys = [(tuple(path[:d]), 0) for d in range(1, len(path) + 1)]
        trie.insert(((), 0), 0, keys, [1] * len(keys), i)
        counts.update(k for k, _ in keys)
    rows = trie.prefixes()
    assert dict(zip(rows["a"], rows["n"])) == counts and len(rows) == len(counts)


def differences_by_hand(rows, min_docs, top):
    docs, uses, groups = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower)
        groups[lang].add(source)
        docs[lang].update(set(terms))
        uses[lang, source].update(terms)
    out = []
    for lang, sources in groups.items():
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        share = lambda c: [1 + 10 ** 9 * (c[t] + 5) // (sum(c[x] for x in kept) + 5 * len(kept)) for t in kept]
        usual, shares = share(sum((uses[lang, s] for s in sources), Counter())), {s: share(uses[lang, s]) for s in sources}
        for s in sources:
            apart = [(-sum(abs(p - q) for p, q in zip(shares[s], shares[o])), o.encode()) for o in sources - {s}]
            more = [(q - p, t.encode()) for t, p, q in zip(kept, shares[s], usual) if uses[lang, s][t] and p > q]
            for part, found in (("pair", sorted(apart)), ("term", sorted(more)[:top])):
                out += [(lang, s, part, item.decode(), -value, i) for i, (value, item) in enumerate(found, 1)]
    return sorted(out)


def test_source_divergence(spark, monkeypatch):
    monkeypatch.setattr(divergence, "TERMS", 7)
    monkeypatch.setattr(divergence, "SOURCES", 3)
    monkeypatch.setattr(divergence, "HELD", 40)
    rng = random.Random(3)
    words = ["A", "the", "THEm", "theme", "thematically", "naïve", "Ünder", "under", "日本語", "x" * 90, "x" * 89 + "y", *[f"word{chr(97 + i)}{'z' * i}" for i in range(20)]]
    rows = [(rng.choice([" ", "\n", "1", "."]).join(rng.choices(words, range(1, len(words) + 1), k=rng.randrange(30))), rng.choice(["en", "de", None]),
             f"s{rng.randrange(8)}") for _ in range(300)]
    rows += [(None, "en", None), ("", "xx", "b"), ("rare", "xx", "a"), *[("same text " * 5000, "en", "s1")] * 12]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "text string, lang string, source string, n int, term string")
    assert sorted(map(tuple, divergence.source_divergence(docs, 12, 5).collect())) == differences_by_hand(rows, 12, 5)
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_nearest_neighbours(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "REGION", 200)
    monkeypatch.setattr(neighbours, "LEAF", 16)
    rng = np.random.default_rng(4)
    x = rng.standard_normal((1200, 24)) * rng.uniform(0.2, 3, (1200, 1))
    x[300:700] = x[299]  # copies
    x[700:900] = x[5] + 0.01 * rng.standard_normal((200, 24))
    rows = [(i, [float(v) for v in r]) for i, r in enumerate(x)]
    odd = [(2000, None), (2020, []), (2040, [0.0] * 24), (2060, [float("nan")] * 24), (2080, [None] * 24), (None, rows[0][1]), (2100, [1.0, 2.0]), (2101, [3.0, 0.0])]
    table = spark.createDataFrame([(*r, 1, 2) for r in rows + odd], "vec_id long, embedding array<double>, region int, class int")
    got = defaultdict(list)
    for r in neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0"), 10).orderBy("query_id", "rank").collect():
        assert r["rank"] == len(got[r["query_id"]]) + 1
        got[r["query_id"]].append((r["vec_id"], r["score"]))
    assert got.pop(2100) == [(2101, 3.0)] and set(got) == set(range(0, 1200, 20))
    hits = 0
    for q, found in got.items():
        products = x @ x[q]
        assert np.allclose([s for _, s in found], products[[v for v, _ in found]]) and q not in dict(found)
        want = sorted((-round(p, 9), i) for i, p in enumerate(products) if i != q)[:10]
        hits += len({i for _, i in want} & set(dict(found)))
    assert hits >= 0.97 * 10 * len(got)
    assert neighbours.nearest_neighbours(table.limit(0), table).count() == 0


def test_chi_square_quantile():
    assert neighbours.chi_square_quantile(0.95, 8) == pytest.approx(15.507, abs=1e-3)
    assert neighbours.chi_square_quantile(0.5, 2) == pytest.approx(1.386, abs=1e-3)


def test_only_terms_with_prefixes_in_use_are_sent(spark):
    used = divergence._prefix_filter(spark.createDataFrame([("en", bytearray(b"wort")), ("en", bytearray(b"an"))], "lang string, term binary"))
    terms = Counter({b"worthy": 3, b"an": 2, b"and": 9, b"rare": 1, b"worth": 1})
    assert divergence._marked(terms, "en", (4, used)) == [b"worthy", b"an", b"worth"]
    assert divergence._marked(terms, "de", (4, used)) == []
