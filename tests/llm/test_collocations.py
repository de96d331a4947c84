import random
import re
from collections import Counter

import numpy as np
import pytest

from tokenlens.llm import bitmaps, collocations

SCHEMA = "doc_id long, lang string, text string, words array<long>, f long, phrase string"


def brute_force(rows, longest, least, percent, most):
    """The same phrases by counting every run of words."""
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    f, n = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(lower)):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            for size in range(1, longest + 1):
                f.update((lang, tuple(words[k : k + size])) for k in range(len(words) - size + 1))
    frequent = {k: a for k, a in f.items() if a >= least and len(k[1]) > 1}
    gone = set()
    for (lang, p), a in frequent.items():
        for i in range(len(p)):
            for j in range(i + 2, len(p) + 1):
                if j - i < len(p) and 100 * a >= percent * f[lang, p[i:j]]:
                    gone.add((lang, p[i:j]))
    out = {}
    for (lang, p), a in frequent.items():
        if (lang, p) not in gone:
            cuts = [(1000 * a * n[lang] // (f[lang, p[:k]] * f[lang, p[k:]]), k) for k in range(1, len(p))]
            score, k = min(cuts)
            out.setdefault(lang, []).append((-score, -a, " ".join(p).encode(), f[lang, p[:k]], f[lang, p[k:]]))
    return sorted(
        (lang, i + 1, p.decode(), -a, l, r, n[lang], -score)
        for lang, found in out.items() for i, (score, a, p, l, r) in enumerate(sorted(found)[:most])
    )


def sample(rng, rows):
    """Texts of few different words, with set phrases and every kind of separator."""
    words = ["the", "of", "The", "New", "york", "é", "É", "a", "b-c", "x" * 30]
    for _ in range(rows):
        parts = []
        for _ in range(rng.randrange(60)):
            parts.append(rng.choice([*words, "in the end of", "ab ovo usque ad mala"]))
            parts.append(rng.choice([" ", " ", " ", " \t", ". ", "\n", ",", "\r\n", "\x0b"]))
        yield rng.choice(["en", "en", "fr", None, "und"]), "".join(parts)


@pytest.mark.parametrize("longest,least,percent,most", [(5, 12, 100, 30), (3, 5, 60, None), (2, 1, 100, None)])
def test_phrases_match_plain_counts(spark, monkeypatch, longest, least, percent, most):
    monkeypatch.setattr(collocations, "HOT", 40)
    monkeypatch.setattr(collocations, "HELD", 300)
    rows = [*sample(random.Random(longest), 250), ("en", None), (None, ""), ("de", " .. "), ("de", "solo")]
    df = spark.createDataFrame([(i % 9, *r, None, 1, "x") for i, r in enumerate(rows)], SCHEMA).repartition(5)
    got = collocations.find_collocations(df, longest, least, percent, most)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, longest, least, percent, most)


def test_crowded_bitmap_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(bitmaps, "MAP_BITS", 5)
    rows = list(sample(random.Random(9), 80))
    df = spark.createDataFrame(rows, "lang string, text string")
    got = collocations.find_collocations(df, 4, 6)
    assert sorted(map(tuple, got.collect())) == brute_force(rows, 4, 6, 100, 2000)


def test_no_documents(spark):
    assert collocations.find_collocations(spark.createDataFrame([], SCHEMA)).collect() == []


def test_stripes_travel_in_bundles(spark):
    """Many prefixes share a row, and no entry is lost or in two bundles."""
    text = " ".join(f"w{k * 7 % 9001}" for k in range(20_000))
    texts = spark.createDataFrame([("en", 1, text)] * 2, "lang string, lang_code long, text string").coalesce(1)
    every = np.full(1 << 20, (1 << 32) - 1, np.uint32)
    rows = collocations.stripes(texts, 1, every, np.zeros(0, np.uint64)).collect()
    assert 0 < len(rows) <= collocations.BUNDLES < len({p for r in rows for p in r.prefix})
    assert sum(sum(r.n) for r in rows) == 2 * 19_999
