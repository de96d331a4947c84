import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tokenlens.llm import bloom_lm
from tokenlens.llm.words import mix

def held():
    return F.col("doc_id") % 5 == 0


def sentences(rng, n):
    """Made-up text in which most words follow from the one before."""
    out = []
    for _ in range(n):
        words = [rng.randrange(60)]
        for _ in range(rng.randrange(30)):
            words.append((words[-1] * 7 + 3) % 60 if rng.random() < 0.7 else int(rng.paretovariate(0.6)))
        out.append(" ".join(f"W{x}" for x in words))
    return out


@pytest.mark.parametrize("share", [1 << 21, 300])
def test_scores_match_plain_counts(documents, monkeypatch, share):
    monkeypatch.setattr(bloom_lm, "WORD_SHARE", share)
    rng = random.Random(6)
    rows = list(enumerate([*sentences(rng, 400), None, "", "never seen before"]))
    rows += [rows[7], rows[7], (None, "W1 W2")]
    got = bloom_lm.score_documents(documents(rows).withColumn("score", F.lit("x")), held()).collect()
    tokens = lambda text: [*(text or "").lower().split(), None]
    count = Counter(t for d, text in rows if d is None or d % 5 for t in tokens(text))
    total = sum(count.values())
    base = lambda text: sum(math.log10((count[t] + 0.1) / (total + 0.1 * (len(count) + 1))) for t in tokens(text))
    want = sorted(
        (str(d), d is not None and d % 5 == 0, len(tokens(t)), sum(count[x] > 0 for x in tokens(t)), total, round(base(t), 6)) for d, t in rows
    )
    assert sorted((str(r.doc_id), *r[1:5], round(r.base_score, 6)) for r in got) == want
    unseen = [r for r in got if r.held_out]
    assert sum(r.score for r in unseen) > 0.9 * sum(r.base_score for r in unseen)


def test_probabilities_sum_to_one_at_most(documents):
    docs = documents(list(enumerate(sentences(random.Random(7), 300))))
    model, _, _ = bloom_lm.train(docs)
    totals = []
    for h in range(len(model.words)):
        pair = model.pairs.levels(bloom_lm.pair_code(np.full(len(model.words), model.words[h]), model.words))
        share = np.maximum(model.pairs.count(pair) - model.discount, 0) / model.counts[h]
        totals.append((share + model.rest[h] * model.base(model.counts)).sum() + model.rest[h] * model.base(np.zeros(1))[0])
    # A false hit of the filter adds a little to one word's probability now and then.
    assert 0.99 < np.median(totals) < 1.01 and 0.98 < np.mean(totals) < 1.03


def test_rare_pairs_count_whatever_the_size(documents, monkeypatch):
    docs = documents(list(enumerate(sentences(random.Random(8), 400))))
    scores = lambda: {r.doc_id: r.score for r in bloom_lm.score_documents(docs, held()).collect()}
    whole = scores()
    # Now few words and pairs are frequent, as in a large corpus, and the others spread over shards.
    monkeypatch.setattr(bloom_lm, "WORD_SHARE", 200)
    monkeypatch.setattr(bloom_lm, "PAIR_SHARE", 30)
    monkeypatch.setattr(bloom_lm, "SHARD", 500)
    cut = scores()
    assert cut.keys() == whole.keys()
    assert all(abs(cut[k] - whole[k]) < 0.02 * abs(whole[k]) + 0.1 for k in whole)


def test_filter_gives_counts_back():
    codes = mix(np.arange(30_000, dtype=np.uint64))
    counts = np.random.default_rng(1).zipf(1.5, 20_000).clip(1, 10**6)
    filter = bloom_lm.LogFrequencyFilter(codes[:20_000], counts, 1)
    found = filter.count(filter.levels(codes))
    assert (found[:20_000] >= counts / 1.4143).all() and (found[:20_000] > counts * 1.01).mean() < 0.01
    assert (found[20_000:] > 0).mean() < 0.01


def test_no_documents(documents):
    assert bloom_lm.score_documents(documents([]), held()).collect() == []
    assert bloom_lm.score_documents(documents([(5, "a b")]), held()).first().n_known == 0
