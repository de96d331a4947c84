import math
import random

import pytest
from pyspark.sql import functions as F

from tokenlens.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<float>, id string, anchor int"


def brute_force(rows, positives=5, negatives=3):
    """The same triples from all pairs; rows are (vec_id, label, vector)."""
    fit = {}
    for i, label, vector in rows:
        if None not in (i, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            fit[i] = (label, [math.floor(256 * x) for x in vector])
    out = []
    for a, (label, v) in fit.items():
        if a % 7:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, u)), i, l) for i, (l, u) in fit.items() if i != a)
        for score, p, _ in [s for s in scored if s[2] == label][:positives]:
            fitting = [s for s in scored if s[2] != label and 50 * -score <= 100 * -s[0] <= 95 * -score]
            out += [(a, p, k + 1, n, -score, -s) for k, (s, n, _) in enumerate(fitting[:negatives])]
    return sorted(out)


def vectors(rng, n, spread):
    """Clustered vectors with eighths as components, so there are many equal scores."""
    centres = [[rng.randrange(-8, 9) / 8 for _ in range(6)] for _ in range(4)]
    for i in range(n):
        centre = rng.choice(centres)
        yield i, rng.randrange(3), [x + rng.randrange(-spread, spread + 1) / 8 for x in centre]


@pytest.mark.parametrize("spread", [1, 6])
def test_triples_match_all_pairs(spark, monkeypatch, spread):
    monkeypatch.setattr(hard_negatives, "CELL", 90)
    monkeypatch.setattr(hard_negatives, "GROUP", 2)
    monkeypatch.setattr(hard_negatives, "WINDOW", 8)
    rng = random.Random(spread)
    rows = list(vectors(rng, 400, spread))
    rows += [(7000, None, [1.0]), (7007, 1, None), (7014, 1, [1.0, None]), (7021, 1, [math.nan]), (7028, 1, [math.inf])]
    rows += [(None, 1, [1.0]), (7035, 1, [0.0] * 6), (7042, 2, []), (7049, 9, [1.0] * 6), rows[14]]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    got = hard_negatives.mine_hard_negatives(df, F.col("vec_id") % 7 == 0)
    assert sorted(map(tuple, got.collect())) == brute_force(rows)


def test_long_vectors_stay_exact(spark):
    rows = [(0, 1, [3.0e6 + 1, 1.0]), (1, 1, [3.0e6, 5.0]), (2, 2, [2.0e6, 3.0]), (3, 2, [2.0e6, 3.5]), (4, 2, [2.9e6, 3.0])]
    df = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    got = hard_negatives.mine_hard_negatives(df, F.col("vec_id") % 7 == 0)
    assert sorted(map(tuple, got.collect())) == brute_force(rows)


def test_no_vectors(spark):
    assert hard_negatives.mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []


def test_bounds_hold_for_every_pair():
    import numpy as np

    rng = np.random.default_rng(5)
    axes = rng.normal(size=(4, 3))
    axes /= np.linalg.norm(axes, axis=1, keepdims=True)
    a, b = np.floor(rng.normal(size=(50, 3)) * 99), np.floor(rng.normal(size=(60, 3)) * 99)
    size = lambda x: np.linalg.norm(x, axis=1)
    angle = lambda x: np.arccos(np.clip(x @ axes.T / size(x)[:, None], -1, 1))
    starts = np.arange(0, 60, 3)
    part = lambda f, x: f.reduceat(x, starts, axis=0)
    least, most = hard_negatives.score_bounds(
        angle(a), size(a), part(np.minimum, angle(b)), part(np.maximum, angle(b)), part(np.minimum, size(b)), part(np.maximum, size(b))
    )
    score = (a @ b.T).reshape(50, 20, 3)
    assert (score.min(axis=2) >= least).all() and (score.max(axis=2) <= most).all()
    assert (most - least).mean() < 2 * (size(a)[:, None] * size(b)).max()
