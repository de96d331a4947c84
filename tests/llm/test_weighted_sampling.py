import hashlib
import random
from collections import Counter

from pyspark.sql import functions as F

from tokenlens.llm import weighted_sampling


def likeness(a, b):
    a, b = Counter(a.split()), Counter(b.split())
    return sum((a & b).values()) / sum((a | b).values()) if a or b else 1.0


def test_edits_and_estimates(documents, monkeypatch):
    monkeypatch.setattr(weighted_sampling, "RANGE_ROWS", 20)
    rng = random.Random(8)
    text = lambda: " ".join(f"é{int(rng.paretovariate(0.5)) % 5000}" for _ in range(rng.randrange(300)))
    rows = [(i * 7, text()) for i in range(200)] + [(3, None), (5, ""), (-9, "one two one")]
    rows += [rows[0], rows[0], (None, "the last one")]
    got = weighted_sampling.fingerprint_documents(documents(rows).withColumn("pos", F.lit("x"))).collect()
    assert len(got) == len(rows)

    ordered = sorted(((d if d is not None else -10**9, t or "") for d, t in rows), reverse=True)
    errors, prints = [], {}
    want = Counter()
    for (doc, a), (_, b) in zip(ordered, ordered[1:] + ordered[:1]):
        edited = a[: len(a) - len(a) // 3] + b[: len(a) // 3]
        want[doc, len(a), hashlib.sha256(edited.encode()).hexdigest()] += 1
    assert Counter((-10**9 if r.doc_id is None else r.doc_id, r.n_chars, r.edited_sha256) for r in got) == want
    # Repeated rows have different next documents, so the edit tells them apart.
    of = {(r.doc_id, r.edited_sha256): r for r in got}
    for (doc, a), (_, b) in zip(ordered[3:-1], ordered[4:]):
        edited = a[: len(a) - len(a) // 3] + b[: len(a) // 3]
        r = of[doc, hashlib.sha256(edited.encode()).hexdigest()]
        errors += [(r.near_edited - likeness(a, edited)), (r.near_next - likeness(a, b))]
        assert prints.setdefault(a, r.fingerprint) == r.fingerprint
    assert abs(sum(errors) / len(errors)) < 0.03 and sum(e * e for e in errors) / len(errors) < 0.06**2


def test_weights_count(documents):
    rows = [(k, " ".join(f"{k // 2}w{i} " * (1 + 3 * ((i + k) % 2)) for i in range(80))) for k in range(400)]
    got = weighted_sampling.fingerprint_documents(documents(rows)).where("doc_id % 2 = 1").collect()
    # Each word counts four times in one text and once in the other.
    assert abs(sum(r.near_next for r in got) / len(got) - 0.25) < 0.03


def test_few_documents(documents):
    assert weighted_sampling.fingerprint_documents(documents([])).collect() == []
    only = weighted_sampling.fingerprint_documents(documents([(1, "a b c")])).first()
    assert only.near_next == 1 and only.n_chars == 5
