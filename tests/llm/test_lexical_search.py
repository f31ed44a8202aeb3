"""Search against scoring every document for every query."""

import math
import random
import re

from tillroll.llm import lexical_search

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_search(docs, queries, k):
    words = {i: WORD.findall((t or "").translate(LOWER)) for i, t in docs}
    words = {i: w for i, w in words.items() if w}
    n_all, length = len(words), sum(map(len, words.values()))
    out = []
    for item, text in queries:
        scores = []
        for doc, held in words.items():
            m, score = 25 + 75 * len(held) * n_all // length, 0
            for term in WORD.findall((text or "").translate(LOWER)):
                df, tf = sum(term in w for w in words.values()), held.count(term)
                w = math.floor(1000 * math.log((2 * n_all + 2) / (2 * df + 1)))
                score += w * (1000000000 * tf // (1000 * tf + 8 * m))
            if score:
                scores.append((-score, doc))
        out += [(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=str)


def searched(spark, docs, queries, k=4):
    got = lexical_search.rank_documents(
        spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'x' AS score"),
        spark.createDataFrame(queries, "item_id string, text string"), k=k)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    return sorted(map(tuple, got.collect()), key=str)


def made_up(rng, n, words=60):
    return [(i, " ".join(f"w{int(rng.paretovariate(0.7)) % words}" for _ in range(rng.randint(1, 40))))
            for i in range(n)]


def test_equals_scoring_everything(spark, monkeypatch):
    rng = random.Random(5)
    docs = made_up(rng, 300) + [(900, None), (901, "..."), (902, "Über-W3 naïve"), (903, "w3 " * 5000)]
    docs += [(1000 + i, docs[7][1]) for i in range(9)]       # ties
    queries = [(f"q{i}", t) for i, t in made_up(rng, 12)] + [
        ("none", None), ("unknown", "zzz"), ("odd", "ÜBER über naïve w3 w3"), ("q0", "W1\x1cw2"), ("q0", "W1\x1cw2")]
    assert searched(spark, docs, queries) == plain_search(docs, queries, 4)


def test_intervals_lose_no_document(monkeypatch):
    """Tiny leaves, so that almost every interval is split."""
    import numpy as np
    monkeypatch.setattr(lexical_search, "LEAF_POSTINGS", 2)
    rng = np.random.default_rng(1)
    held = [np.unique(rng.integers(0, 30, rng.integers(1, 12))) for _ in range(400)]
    sizes, words = np.array([len(h) for h in held]), np.concatenate(held)
    counts, weights = rng.integers(1, 5, len(words)), rng.integers(0, 900, 30)
    lengths = sizes * 3
    block = lexical_search.PostingBlock(lengths, sizes, words, counts, weights, 400, int(lengths.sum()))
    for _ in range(20):
        asked, repeats = rng.choice(30, 6, replace=False), rng.integers(1, 3, 6)
        docs, scores = block.search(asked, repeats, 10)
        m = 25 + 75 * lengths * 400 // lengths.sum()
        want = np.zeros(400, np.int64)
        for t, q in zip(asked, repeats):
            doc, tf = np.repeat(np.arange(400), sizes)[words == t], counts[words == t]
            want[doc] += q * weights[t] * (10**9 * tf // (1000 * tf + 8 * m[doc]))
        last = np.sort(want)[-10]
        assert dict(zip(block.order[docs].tolist(), scores.tolist())) == {
            d: s for d, s in enumerate(want.tolist()) if s >= max(last, 1)}


def test_empty_tables(spark):
    assert searched(spark, [], [("a", "b")]) == searched(spark, [(1, "b")], []) == []
    assert searched(spark, [(None, "b"), (2, "b c")], [("a", "c b")])[0][:3] == ("a", 1, 2)
