import random

import pytest
from pyspark.sql import functions as F

from tokenlens.llm import jaccard_join
from tokenlens.llm.components import connected_components


def brute_force(rows, size, percent):
    """Components by comparing all pairs of shingle sets."""
    sets = []
    for _, text in rows:
        words = (text or "").lower().encode().split()
        grams = [tuple(words[k : k + size]) for k in range(len(words) - size + 1)] or [tuple(words)]
        sets.append(frozenset(g for g in grams if g))
    up = list(range(len(rows)))

    def root(i):
        while up[i] != i:
            i = up[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                up[root(i)] = root(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        if doc is not None:
            least[root(i)] = min(doc, least.get(root(i), doc))
    return sorted(((d, len(s), least.get(root(i))) for i, ((d, _), s) in enumerate(zip(rows, sets))), key=str)


def near_copies(rng, texts, copies, length):
    """Word sequences with a few words replaced at random."""
    out = []
    for _ in range(texts):
        base = [f"w{int(rng.paretovariate(0.7))}" for _ in range(rng.randrange(1, length))]
        for _ in range(rng.randrange(1, copies)):
            copy = list(base)
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                copy[rng.randrange(len(copy))] = f"x{rng.randrange(9)}"
            out.append(" ".join(copy))
    return out


@pytest.mark.parametrize("size,percent", [(3, 90), (5, 80), (1, 50)])
def test_components_match_all_pairs(spark, documents, monkeypatch, size, percent):
    rng = random.Random(size)
    monkeypatch.setattr(jaccard_join, "BLOCK_NODES", 7)
    texts = near_copies(rng, 25, 14, 80) + [None, "", " \n", "one", "One", "one two", "one two"]
    rows = list(zip(rng.sample(range(9999), len(texts)), texts))
    rows += [rows[3], (None, rows[5][1]), (None, "no such other text here at all")]
    got = jaccard_join.link_documents(documents(rows).withColumn("node", F.lit("x")), size, percent)
    assert sorted(map(tuple, got.collect()), key=str) == brute_force(rows, size, percent)


def test_no_documents(spark, documents):
    assert jaccard_join.link_documents(documents([])).collect() == []


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(k, k + 1) for k in range(100, 180)] + [(7, k) for k in range(20, 60)] + [(5, 5), (None, 3)]
    random.Random(3).shuffle(edges)
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {k: 100 for k in range(100, 181)} | {k: 7 for k in [7, *range(20, 60)]}


def test_a_common_passage_makes_no_large_group(spark, documents):
    rng = random.Random(4)
    words = lambda n: " ".join(f"v{rng.randrange(10**6)}" for _ in range(n))
    passage, twin = words(12), words(30)
    docs = documents([(k, f"{words(14)} {passage}") for k in range(60)] + [(k, f"{twin} x{k}") for k in (70, 71)])
    rarity = jaccard_join.word_rarity(docs)
    nodes = jaccard_join.set_table(docs, rarity, 5).select("node", "doc_id")
    sets = jaccard_join.grouped_sets(docs, nodes, nodes.select("node", F.lit(1).cast("long").alias("component")), rarity, 5)
    found = jaccard_join.split_groups(sets, 80).join(nodes, "node")
    assert sorted(r.doc_id for r in found.collect()) == [70, 71]
