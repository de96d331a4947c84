import random

import numpy as np
from pyspark.sql import functions as F

from tokenlens.llm import tiling
from tokenlens.llm.words import ngrams


def plain_tiling(a, b, run):
    """The textbook loop: scan all position pairs for the longest unmarked match, mark it, repeat."""
    used_a, used_b, tiles = set(), set(), []
    while True:
        best = (0, 0, 0)
        for i in range(len(a)):
            for j in range(len(b)):
                n = 0
                while i + n < len(a) and j + n < len(b) and a[i + n] == b[j + n] and i + n not in used_a and j + n not in used_b:
                    n += 1
                best = min(best, (-n, i, j))
        n, i, j = best
        if -n < run:
            return sorted(tiles)
        tiles.append((i, j, -n))
        used_a |= set(range(i, i - n))
        used_b |= set(range(j, j - n))


def test_tiles_match_the_plain_loop():
    rng = random.Random(4)
    for _ in range(150):
        a, b = (np.array([rng.randrange(4) for _ in range(rng.randrange(3, 30))], np.uint64) for _ in "ab")
        runs = ngrams(a, 3), ngrams(b, 3)
        i, j = np.nonzero(runs[0][:, None] == runs[1][None, :])
        assert tiling.tile(a, b, i, j, 3) == plain_tiling(a.tolist(), b.tolist(), 3)


def test_reordered_passages_are_found(spark, documents, monkeypatch):
    monkeypatch.setattr(tiling, "BLOCK_WORDS", 25)
    rng = random.Random(5)
    text = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    items = [(k, " ".join(text(20))) for k in range(4)] + [(7, "too short"), (8, None), (None, " ".join(text(12)))]
    parts = items[1][1].split()
    reordered = " ".join([*text(300), *parts[12:], *text(5), *parts[:12], *text(40)])
    rows = [(1, reordered), (2, items[0][1].upper()), (3, " ".join(parts[:9])), (4, " ".join(text(500))), (5, None), (6, "")]
    rows += [(None, items[2][1]), (9, items[6][1] + " " + items[3][1]), (2, items[0][1].upper()), (10, "too short")]
    table = spark.createDataFrame([*items, items[0]], "item_id long, text string")
    docs = documents(rows).withColumn("item_id", F.lit("x"))
    got = tiling.find_leaks(docs, table).collect()
    assert sorted((str(r.doc_id), str(r.item_id)) for r in got) == sorted(
        [("1", "1"), ("2", "0"), ("2", "0"), ("None", "2"), ("9", "None"), ("9", "3")]
    )
    assert all(r.coverage == 1 for r in got) and [len(r.tiles) for r in got if r.doc_id == 1] == [2]
    kept = tiling.without_leaks(docs, table)
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 6, 10] and kept.columns == docs.columns
    assert tiling.find_leaks(docs.limit(0), table).collect() == tiling.find_leaks(docs, table.limit(0)).collect() == []
