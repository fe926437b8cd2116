"""Vector search, ranked lexical search and the prefix trie, each against a brute-force version."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from stancemeter.llm import lexical_search, prefix_trie, top_lists, vector_search

VECTORS = "vec_id long, embedding array<float>, label int"


def nearest_by_hand(queries, rows, k):
    whole = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows]
    found = []
    for q, vector in {q: v for q, v in queries}.items():
        own = [math.floor(1024 * x) for x in vector]
        scores = sorted((-sum(a * b for a, b in zip(own, v)), i) for i, v in whole if i != q)[:k]
        found += [(q, rank, i, -score) for rank, (score, i) in enumerate(scores, 1)]
    return sorted(found)


def test_nearest_equals_brute_force_with_ties(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "TILE_ROWS", 16)
    monkeypatch.setattr(vector_search, "TILE_QUERIES", 3)
    monkeypatch.setattr(vector_search, "SLICE_BYTES", 200)
    monkeypatch.setattr(top_lists, "FAN_IN", 2)
    rng = random.Random(3)
    rows = [(i, [rng.randint(-8, 8) / 8 + 0.01 for _ in range(5)]) for i in range(300)]
    rows += [(i, rows[7][1]) for i in range(300, 400)]  # copies tie
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, label int").repartition(7)
    found = vector_search.nearest(table.where("vec_id % 20 = 0"), table, 4)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, found.collect())) == nearest_by_hand([r for r in rows if r[0] % 20 == 0], rows, 4)


def test_nearest_with_odd_vectors(spark):
    rows = [
        (0, [1.0, 0.0]), (1, None), (2, [float("nan"), 1.0]), (3, [float("inf"), 1.0]), (4, [None, 1.0]), (None, [1.0, 1.0]),
        (5, [0.5]), (6, []), (7, [0.5, 9.0, 9.0]), (8, [1e30, 0.0]), (9, [-1e30, 0.0]), (100, None),
    ]
    table = spark.createDataFrame([(i, v, None) for i, v in rows], "vec_id long, embedding array<double>, score string")
    found = vector_search.nearest(table.where("vec_id % 100 = 0"), table).orderBy("rank").collect()
    assert [(r.query_id, r.vec_id) for r in found] == [(0, 8), (0, 5), (0, 7), (0, 6), (0, 9)]
    assert [r.score for r in found] == [2**63 - 1, 512 * 1024, 512 * 1024, 0, -(2**63) + 1]
    assert vector_search.nearest(table.limit(0), table).count() == 0
    assert vector_search.nearest(table.where("vec_id = 0"), table.limit(0)).count() == 0


def test_inner_products_are_exact_beyond_doubles():
    import numpy as np

    a, b = np.array([[2.0**30 + 1, 3.0], [1.0, 2.0]]), np.array([[2.0**30 + 1, 5.0], [7.0, 1.0]])
    assert vector_search.inner_products(a, b).tolist() == [[(2**30 + 1) ** 2 + 15, 7 * (2**30 + 1) + 3], [2**30 + 11, 9]]


def rank_by_hand(docs, items, k):
    def words(text):
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)

    counts = {i: Counter(words(t)) for i, t in docs}
    sizes = {i: sum(c.values()) for i, c in counts.items()}
    n, length = sum(s > 0 for s in sizes.values()), sum(sizes.values())
    df = Counter(t for c in counts.values() for t in c)
    found = []
    for item, text in items:
        scores = []
        for doc, own in counts.items():
            m = 100 - 50 + 50 * sizes[doc] * n // length
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 20 * m))
                for t in set(words(text)) if t in own
            )
            scores.append((-score, doc))
        found += [(item, r, d, -s) for r, (s, d) in enumerate(sorted(x for x in scores if x[0] < 0)[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("block", [300, 1 << 24])
def test_lexical_ranking_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block)
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", 400)
    monkeypatch.setattr(lexical_search, "CARRIED", 2)
    rng = random.Random(5)
    # Made-up words; the first are very common.
    vocabulary = ["The", "of", "é", "Éa", "x1", "İs"] + [f"w{i}" for i in range(60)]
    weights = [40, 30, 20, 10, 5, 5] + [1] * 60

    def text(n):
        return rng.choice([" ", ", ", "\n", "_"]).join(rng.choices(vocabulary, weights, k=n))

    docs = [(i, text(rng.randint(1, 60))) for i in range(150)]
    docs += [(i, docs[3][1]) for i in range(150, 170)] + [(170, None), (171, ""), (172, "?!"), (173, text(30_000))]
    items = [(i, text(12)) for i in range(12)] + [(20, None), (21, "absent"), (22, "THE the"), (23, docs[3][1])]
    found = lexical_search.ranked_documents(
        spark.createDataFrame([(i, t, "a") for i, t in docs], "doc_id long, text string, item_id string").repartition(5),
        spark.createDataFrame(items, "item_id long, text string"), 5,
    )
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == rank_by_hand(docs, items, 5)


def test_lexical_ranking_of_empty_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a"), (2, "c"), (None, "a")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a"), (1, "c"), (None, "a")], "item_id long, text string")
    assert [(r.item_id, r.doc_id) for r in lexical_search.ranked_documents(docs, items).orderBy("rank").collect()] == [(1, 1), (1, 2)]
    assert lexical_search.ranked_documents(docs.limit(0), items).count() == 0
    assert lexical_search.ranked_documents(docs, items.limit(0)).count() == 0


def trie_by_hand(turns, others=()):
    own = defaultdict(list)
    for conv, turn, role, text in turns:
        own[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(own.get(c, []))) for c in {*own, *others}}
    members = defaultdict(list)
    for conv, path in paths.items():
        for d in range(len(path) + 1):
            members[path[:d]].append(conv)
    below = defaultdict(list)
    for node in members:
        if node:
            below[node[:-1]].append(node)
    found = []

    def visit(node):
        parts = [visit(b) for b in below[node]]
        leaves = sum(p[0] for p in parts) or 1
        saved = sum(p[1] for p in parts) + (len(members[node]) - 1) * (len(node[-1][1].encode()) if node else 0)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(paths[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        found.append((
            min(members[node]), len(node), parent, len(members[node]), len(below[node]), leaves, saved,
            hashlib.sha256(ends.encode()).hexdigest(),
        ))
        return leaves, saved

    if members:
        visit(())
    return sorted(found, key=repr)


# Made-up turns: few different ones, so that many conversations begin alike.
def made_up_turns(rng, convs, longest):
    return [
        (c, t, rng.choice(["user", "user", None]), rng.choice(["a", "a", "é", ""]))
        for c in range(convs) for t in range(rng.randint(1, longest))
    ]


@pytest.mark.parametrize("size", [60, 1000, 1 << 22])
def test_trie_equals_brute_force(spark, monkeypatch, size):
    monkeypatch.setattr(prefix_trie, "PARTITION_BYTES", size)
    monkeypatch.setattr(prefix_trie, "FAN_IN", 3)
    monkeypatch.setattr(prefix_trie, "IDS_AT_ONCE", 4)
    rng = random.Random(size)
    turns = made_up_turns(rng, 120, 7) + [(500 + c, t, "user", "a") for c in range(40) for t in range(3)]
    turns += [(700, t, "user", "a") for t in range(150)] + [(701, None, "user", "a"), (701, 0, "user", None), (701, 0, "user", None)]
    table = spark.createDataFrame([(*t, 1) for t in turns], "conv_id long, turn long, role string, text string, depth int")
    others = spark.createDataFrame([(3,), (900,), (901,)], "conv_id long")
    found = prefix_trie.prefix_trie(table.repartition(6), others)
    assert sorted(map(tuple, found.collect()), key=repr) == trie_by_hand(turns, (3, 900, 901))


def test_trie_of_few_conversations(spark):
    table = spark.createDataFrame([(None, 0, "user", "a"), (4, 0, "user", "a")], "conv_id long, turn long, role string, text string")
    assert sorted(map(tuple, prefix_trie.prefix_trie(table).collect()), key=repr) == trie_by_hand([(4, 0, "user", "a")])
    assert prefix_trie.prefix_trie(table.limit(0)).count() == 0
    only = prefix_trie.prefix_trie(table.limit(0), table.select("conv_id").where(F.col("conv_id").isNotNull())).collect()
    assert [(r.conv_id, r.depth, r.n_convs) for r in only] == [(4, 0, 1)]
