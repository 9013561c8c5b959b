"""Near-duplicate groups of texts and vectors against comparison of all pairs."""

import numpy as np
import pytest
import xxhash

from choicelab.llm import simhash, tiles, vectors
from choicelab.llm.common import connected_components


def groups(linked, ids):
    label = np.array(ids)
    while True:
        new = np.array([label[row].min() for row in linked])
        if (new == label).all():
            return dict(zip(ids, label.tolist()))
        label = new


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 5])
def test_bit_sliced_comparison_finds_all_pairs(radius):
    rng = np.random.default_rng(radius)
    prints = rng.integers(0, 2 ** 63, 300).astype(np.uint64)
    for i in range(100, 300):
        prints[i] = prints[i - 100]
        for bit in rng.integers(0, 64, rng.integers(0, 7)):
            prints[i] ^= np.uint64(1) << np.uint64(bit)
    a, b = simhash.near_pairs(prints, radius)
    want = np.nonzero(np.triu(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= radius, 1))
    assert sorted(zip(a, b)) == sorted(zip(*want))


def test_fingerprint_is_the_majority_of_shingle_hashes():
    text = "A b\tc  d\x0be f É g a b c"
    words = text.encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert simhash.text_fingerprint(text, 3) % 2 ** 64 == want
    assert simhash.text_fingerprint("One TWO", 3) % 2 ** 64 == xxhash.xxh64_intdigest(b"one two", 42)
    assert simhash.text_fingerprint(None, 3) == simhash.text_fingerprint(" \n", 3) == 0


def test_text_groups_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = [" ".join(rng.choice(list("abcdefghij"), 200)) for _ in range(30)]
    texts = [*base, *[t + " tail" for t in base], *[t.upper() for t in base[:10]], None, "", " ", "x", *["copy of one"] * 40]
    docs = spark.createDataFrame([(i * 7 % 997, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, fp int, node int")
    rows = simhash.near_duplicate_groups(docs).collect()
    ids, prints = [r["doc_id"] for r in rows], np.array([int(r["fingerprint"], 16) for r in rows], np.uint64)
    assert {r["doc_id"]: r["component_id"] for r in rows} == groups(np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 2, ids)
    assert len(rows) == len(texts) and simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(100, 160)] + [(5, i) for i in range(200, 260)] + [(9, 9), (300, 301), (301, 300)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {i: 100 for i in range(101, 161)} | {i: 5 for i in range(200, 260)} | {301: 300}


def embeddings(rng, width):
    base = rng.standard_normal((60, width))
    rows = [*base, *(base[:30] + 0.1 * rng.standard_normal((30, width))), *[base[0]] * 20, *(base[1] + 0.05 * rng.standard_normal((80, width)))]
    return [(i, [float(np.float32(x)) for x in v], i % 2 if i < 60 else 1) for i, v in enumerate(rows)]


def test_vector_links_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vectors, "TILE", 16)  # large buckets are split into strips
    rows = embeddings(np.random.default_rng(3), 48)
    odd = [(900, None, 1), (901, [], 1), (902, [0.0] * 48, 1), (903, [float("nan")] * 48, 1), (904, [1.0, None], 1),
           (905, rows[0][1], None), (906, [1.0, 2.0], 1), (907, [2.0, 4.0], 1), (908, [float("inf"), 1.0], 1)]
    table = spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<float>, label int, class int")
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in vectors.near_duplicate_vectors(table).collect()}
    x, label = np.array([r[1] for r in rows]), np.array([r[2] for r in rows])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    linked = (x @ x.T >= 0.98) & (label[:, None] == label[None, :])
    want = groups(linked, list(range(len(rows))))
    for i in range(len(rows)):
        assert got[i] == (linked[i].sum() - 1, want[i], want[i] == i)
    for i in (900, 901, 902, 903, 904, 905, 908):
        assert got[i] == (0, i, True)
    assert got[906] == (1, 906, True) and got[907] == (1, 906, False)
    assert vectors.near_duplicate_vectors(table.limit(0)).count() == 0


def test_binary_codes_rule_out_no_close_pair():
    rng = np.random.default_rng(5)
    a = rng.standard_normal((400, 64))
    b = a + 0.18 * rng.standard_normal((400, 64))
    a, b = (v / np.linalg.norm(v, axis=1, keepdims=True) for v in (a, b))
    got = set(zip(*vectors.close_pairs(a, b, 0.98, vectors.rotations(64, 64, 1)[0])))
    assert got == set(zip(*np.nonzero(a @ b.T >= 0.98))) and got


def test_strips_let_every_pair_meet_once(spark):
    members = spark.createDataFrame([(i, i % 3 if i < 90 else 9) for i in range(91)], "node long, bucket long")
    met = {}
    for r in tiles.tiles(members, "node", 7).groupBy("tile", "bucket").agg({"*": "count"}).collect():
        assert r["count(1)"] <= 40 and r["bucket"] != 9
    rows = tiles.tiles(members, "node", 7).collect()
    for a in rows:
        for b in rows:
            if a["tile"] == b["tile"] and a["node"] < b["node"]:
                strips = {r["strip"] for r in rows if r["tile"] == a["tile"]}
                if len(strips) == 1 or a["strip"] != b["strip"]:
                    met[a["node"], b["node"]] = met.get((a["node"], b["node"]), 0) + 1
    assert set(met.values()) == {1} and len(met) == 3 * 30 * 29 // 2
