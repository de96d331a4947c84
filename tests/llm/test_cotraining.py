import random

from pyspark.sql import functions as F

from tokenlens.llm import cotraining


def made_up(rng, n):
    """Made-up documents: bad ones shout, repeat themselves or hold one of two rude words."""
    rows, labels = [], []
    for i in range(n):
        words = [f"{rng.choice('abcdefgh')}{rng.choice('aeiou')}{rng.choice('klmnop')}" for _ in range(rng.randrange(20, 200))]
        kind = rng.randrange(8)
        if kind == 0:
            words[rng.randrange(len(words))] = rng.choice(["blockhead", "Nitwit."])
        elif kind == 1:
            words = [x.upper() + "!!" for x in words]
        elif kind == 2:
            words = [x for x in words[:9] for _ in range(9)]
        rows.append((i, " ".join(words), f"s{rng.randrange(4)}"))
        labels.append((i, int(kind > 2)))
    return rows, labels


def test_held_out_accuracy(spark, documents):
    rows, truth = made_up(random.Random(11), 1600)
    # Columns of other names than the needed ones don't matter.
    docs = documents(rows).withColumn("good", F.lit("x")).withColumn("chance", F.lit(1))
    labels = spark.createDataFrame([*truth[:800], (None, 1), (5, None), truth[3]], "doc_id long, good int")
    model = cotraining.fit_documents(docs, labels, F.col("good") == 1, sample=700, pool=500)
    got = cotraining.score_documents(docs, model).where("doc_id >= 800").collect()
    wrong = [r.doc_id for r in got if r.keep != truth[r.doc_id][1]]
    assert len(got) == 800 and len(wrong) <= 16
    odd = documents([(1, None), (None, ""), (3, "x"), (3, "x")]).withColumn("score", F.lit("x")).withColumn("source", F.lit(None).cast("string"))
    assert len(cotraining.score_documents(odd, model).collect()) == 4
    assert cotraining.score_documents(docs.limit(0), model).collect() == []


def test_without_labels(spark, documents):
    labels = spark.createDataFrame([], "doc_id long, good int")
    docs = documents([(1, "a b"), (2, None)])
    model = cotraining.fit_documents(docs, labels, F.col("good") == 1)
    assert all(r.keep for r in cotraining.score_documents(docs, model).collect())


def test_wordings_are_collected_without_values(spark):
    text = " ".join(f"{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(600))
    rows = spark.createDataFrame([(text, "s", "en", 1)] * 20, "text string, source string, lang string, good int")
    found = cotraining.with_features(rows).toArrow()
    # 600 words and as many beginnings of words, at four bytes each.
    assert found.nbytes < 20 * 1200 * 5
