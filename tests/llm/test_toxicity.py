"""Toxicity: likelihoods that sum to one, passages, held-out accuracy, odd rows."""

import random

import numpy as np

from tillroll.llm import toxicity as tox

#: Invented stems that stand for insults here, and invented harmless syllables.
RUDE = ["grobax", "vilzok", "schmuxi"]
PLAIN = "the ing er tion sh an on re st ea".split()


def made_up_text(rng, toxic):
    words = ["".join(rng.choices(PLAIN, k=rng.randint(1, 4))) for _ in range(rng.randint(5, 300))]
    if toxic:
        words[rng.randrange(len(words))] = rng.choice(RUDE) + rng.choice(["", "er", "ing", "st"])
    return " ".join(words)


def test_each_model_is_a_distribution():
    rng = np.random.default_rng(1)
    toxic, ordinary = rng.poisson(0.5, 500), rng.poisson(2, 500)
    for counts in ((toxic, ordinary), (toxic, 0 * ordinary), (0 * toxic, ordinary)):
        known = counts[0] + counts[1] > 0
        for chances in tox.likelihoods(*counts):
            assert abs(chances.sum() - 1) < 1e-9 and (chances[known] > 0).all() and not chances[~known].any()


def test_the_worst_passage_decides():
    weights = np.zeros(tox.SLOTS, np.float32)
    weights[tox.slots_of(["bad", "rude", "fine"])] = 4, 3, -9
    difference = tox.ToxicityModel(weights).difference
    assert difference("x " * 9999 + "Bad") == difference("bad") == 4 / 1.5
    assert difference("bad, rude") == 7 / 2.5 and difference("bad fine rude") == 4 / 1.5
    assert difference("fine") == difference(None) == difference("12 ##") == 0


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(2)
    rows = [(i, made_up_text(rng, i % 5 == 0), i % 5 == 0) for i in range(2500)]
    docs = spark.createDataFrame([r[:2] for r in rows[:1500]] + [(None, "x"), (3, None)],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], int(r[2])) for r in rows] + [(None, 1), (5, None)],
                                   "doc_id long, toxic int")
    model = tox.fit(docs, labels)
    odd = [(1, None), (1, ""), (2, "12 ##"), (3, "the " * 20_000 + "grobaxer")]
    test = spark.createDataFrame([r[:2] for r in rows[1500:]] + odd, "doc_id long, text string") \
        .selectExpr("*", "'mine' AS score")
    out = tox.score_documents(test, model).collect()
    right = np.array([r.predicted == row[2] for r, row in zip(out, rows[1500:])])
    assert right.mean() > 0.97
    assert [r.predicted for r in out[-4:]] == [0, 0, 0, 1]


def test_every_labelled_text_outside_the_curve_is_counted(spark):
    words = ["".join("abcdefghij"[int(digit)] for digit in f"{i:04}") for i in range(400)]
    docs = spark.createDataFrame(list(enumerate(words)), "doc_id long, text string")
    weights = tox.fit(docs, docs.selectExpr("doc_id", "doc_id % 2 AS toxic"), 40).weights
    assert (weights[tox.slots_of(words[1::2])] > 0).sum() > 160
    assert (weights[tox.slots_of(words[::2])] < 0).sum() > 160


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    out = tox.score_documents(docs, tox.fit(docs, labels)).first()
    assert out.score < 1e-9 and out.predicted == 0
