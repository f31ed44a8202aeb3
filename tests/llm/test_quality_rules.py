"""Quality rules: measures against a plain count, cutoffs against their bound."""

import random
import re
from math import comb

import numpy as np

from tillroll.llm import quality_rules as q


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


def test_measures_equal_a_plain_count():
    rng = random.Random(1)
    texts = ["", None, "   \n\t", "one", "a b c d e", "a b c d e a b c d e", "é é x\u0085y",
             "x " * 40, "l 1\nl 1\n\n \nl 1"]
    texts += [rng.choice(["", "\n"]).join(rng.choice(["a ", "b ", "ü\t", "c# ", "\n"])
                                          for _ in range(rng.randrange(60))) for _ in range(200)]
    for text in texts:
        assert q.measure_text(text)[:5] == plain_measures(text), text


def test_long_texts_with_many_distinct_words_are_compared_exactly():
    words = [f"w{i}" for i in range(20_000)]
    assert q.measure_text(" ".join(words))[4] == 0
    assert q.measure_text(" ".join(words + words[100:110]))[4] == 20


def test_binomial_tail_is_exact():
    for losses, trials, rate in [(0, 10, .1), (3, 40, .05), (12, 100, .1), (5, 5, .2)]:
        exact = sum(comb(trials, i) * rate**i * (1 - rate)**(trials - i)
                    for i in range(losses + 1))
        assert abs(q.binomial_tail(losses, trials, rate) - exact) < 1e-12


def test_cutoff_keeps_the_stated_share_of_good_documents():
    good, bad = np.zeros(q.STEPS + 1, int), np.zeros(q.STEPS + 1, int)
    good[0], good[20], bad[40], bad[20] = 2000, 100, 50, 50
    assert q.certified_cutoff(good, bad, 0.02, 0.01) == (40 / q.STEPS, 0.5)
    assert q.certified_cutoff(good // 100, bad, 0.02, 0.01) == (None, 0)     # too few to prove it
    assert q.certified_cutoff(good * 0, bad, 0.02, 0.01) == (None, 0)


def test_small_strata_use_one_rule_and_large_ones_all():
    def counts(n):
        good, bad = np.zeros(q.STEPS + 1, int), np.zeros(q.STEPS + 1, int)
        good[0], bad[60], bad[0] = n, n // 20, n // 20
        return {r: np.array([good, bad]) for r in q.RULES}

    used = [sum(c is not None for c in q.stratum_cutoffs(counts(n), 0.02, 0.0125).values())
            for n in (200, 320, 4000)]
    assert used == [0, 1, 4]


def test_guarantee_holds_for_fresh_documents():
    """Cutoffs are learnt from many small samples of one population, in which bad
    documents differ little from good ones, and judged by the whole of it."""
    rng, max_loss, error, broken, found = np.random.default_rng(3), 0.05, 0.1, 0, 0
    steps = np.arange(q.STEPS + 1)
    good, bad = (np.exp(-steps / scale) / np.exp(-steps / scale).sum() for scale in (12, 40))
    for _ in range(150):
        cutoffs = q.stratum_cutoffs({r: np.array([rng.multinomial(n, p) for n, p in ((1500, good), (300, bad))])
                                     for r in q.RULES}, max_loss, error)
        kept = np.prod([good[steps < c * q.STEPS - 1e-9].sum() for c in cutoffs.values() if c is not None])
        broken, found = broken + (1 - kept > max_loss), found + any(c is not None for c in cutoffs.values())
    assert found > 145 and broken <= error * 150


def test_judge_learns_a_symbol_cutoff_and_takes_odd_rows(spark):
    clean = "the quick brown fox jumps over a lazy dog while {} birds sing loudly"
    rows = [(i, clean.format(f"n{i}") if i % 5 else clean.format(f"n{i}").replace(" ", "## "),
             "en", "theirs") for i in range(3000)]
    rows += [(None, None, None, None), (5000, "", "en", None), (5000, "", "en", None),
             (5001, clean, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, kept string")
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(0, 3000)] + [(7, None)],
                                   "doc_id long, quality int")
    out = q.judge(docs, q.fit_cutoffs(docs, labels)).collect()
    assert len(out) == len(rows)
    assert all(r.kept == (r.doc_id % 5 > 0) for r in out if r.doc_id is not None and r.doc_id < 3000)
    odd = {r.doc_id: r for r in out if r.doc_id is None or r.doc_id >= 5000}
    assert odd[None].base_failed and odd[5000].base_failed and odd[5001].kept


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert q.judge(docs, q.fit_cutoffs(docs, labels)).count() == 0
