import random
from collections import defaultdict

from pyspark.sql import functions as F

from tokenlens.llm import mixing


def expected_targets(sizes, weights, share, most):
    """Targets found by capping one source after the other."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free, total = {}, set(names), share * sum(sizes.values())
    while free:
        level = (total - sum(target.values())) / sum(weight[s] for s in free)
        over = {s for s in free if weight[s] * level > most * sizes[s]}
        if not over:
            return target | {s: weight[s] * level for s in free}
        target |= {s: most * sizes[s] for s in over}
        free -= over
    return target


def test_mix_meets_its_targets(documents):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randrange(1, 60), rng.choice(["b", "a", "a", "a", "é", None, "c"])) for i in range(900)]
    rows += [(1000, None, "a"), (1001, "", "only empty"), (None, "x y", "b"), rows[0], rows[0]]
    docs = documents(rows).withColumn("size", F.lit("x"))
    got = mixing.mix_sources(docs).collect()
    assert len(got) == len(rows)
    sizes, taken, target, source = defaultdict(int), defaultdict(int), {}, {r[0]: r[2] for r in rows}
    for r in rows:
        sizes[r[2]] += len((r[1] or "").split())
    want = expected_targets(sizes, (5, 2, 1), 1.5, 2)
    for r in got:
        s = source[r.doc_id]
        taken[s] += r.taken
        assert r.taken in (0, r.size, 2 * r.size) and r.source_size == sizes[s]
        assert abs(r.target - want[s]) < 1e-6
    assert {s: (taken[s], want[s], sizes[s]) for s in sizes if abs(taken[s] - want[s]) > 30} == {}
    assert sorted(map(str, got)) == sorted(map(str, mixing.mix_sources(docs.repartition(5)).collect()))


def test_better_documents_are_taken_more_often(documents):
    rows = [(i, "word " * 9 if i % 2 else "w### " * 9, "a" if i < 900 else "b") for i in range(1000)]
    got = mixing.mix_sources(documents(rows), weights=(1, 1000), share=0.4).collect()
    good, bad = (sum(r.copies for r in got if r.doc_id < 900 and r.doc_id % 2 == k) for k in (1, 0))
    assert good > 4 * bad > 0


def test_no_documents(documents):
    assert mixing.mix_sources(documents([])).collect() == []
