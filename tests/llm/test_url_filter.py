"""URL filter: parts and rules of odd URLs, likelihoods, held-out verdicts."""

import random

from tillroll.llm import url_filter as u

RULES = [u.Rule("allow", "org"), u.Rule("block", "example.org", "/es/"),
         u.Rule("block", "example.org", "/en/1"), u.Rule("allow", "com", "/good/"),
         u.Rule("block", "com", "/bad/")]
SCHEMA = "page_id long, url string, host string"


def test_parts_and_longest_rule(spark):
    cases = {"http://A.Example.ORG/es/x?q=/en": ("a.example.org", "/es/x", "example.org/es/"),
             "http://example.org/en/12#top": ("example.org", "/en/12", "example.org/en/1"),
             "x://badexample.org/es/": ("badexample.org", "/es/", "org/"),
             "http://org": ("org", "", None), "http://x.org?a/b": ("x.org", "", None),
             "a://b://c/d": ("b:", "//c/d", None), "no scheme.org/": ("", "", None),
             "HTTP://É.org/É\n/x": ("É.org", "/É\n/x", "org/"), "": ("", "", None), None: ("", "", None)}
    pages = spark.createDataFrame([(i, url, "mine") for i, url in enumerate(cases)], SCHEMA)
    found = u.judge_urls(pages, RULES).collect()
    assert {r.url: (r.host, r.path, r.rule) for r in found} == cases
    assert all(r.verdict in ("allow", "block") for r in found)


def test_likelihoods_sum_to_less_than_one():
    pair = u.MarkovPair({"a": (3, 1), "b": (1, 0), "ab": (1, 0), "aa": (2, 1)})
    for side in (0, 1):
        assert 0.6 < sum(pair.likelihood("a" + c, side) for c in "ab") <= 1


def test_models_judge_urls_without_a_rule(spark):
    rng = random.Random(3)
    kinds = {"good": "read story garden music".split(), "bad": "casino xxx win pills".split()}
    rows = []
    for i in range(2000):
        kind = rng.choice(list(kinds))
        words = "-".join(rng.choices(kinds[kind], k=3))
        rows.append((i, f"http://h{i % 9}.com/{kind}/{words}" if i % 2 else f"http://h.net/{words}", kind))
    out = u.judge_urls(spark.createDataFrame(rows, SCHEMA), RULES).collect()
    right = [(r.verdict == "allow") == (row[2] == "good") for r, row in zip(out, rows) if r.rule is None]
    assert len(right) == 1000 and sum(right) > 970


def test_models_learn_from_every_decided_url_outside_the_calibration(spark):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=12)) for _ in range(800)]
    decided = [(i, f"http://h.com/{('good', 'bad')[i % 2]}/{word}", "") for i, word in enumerate(words)]
    others = [(i, f"http://h.net/{word}", "") for i, word in enumerate(words)]
    out = u.judge_urls(spark.createDataFrame(decided + others, SCHEMA), RULES, 80).where("rule IS NULL")
    right = [(r.difference > 0) == (r.page_id % 2 == 0) for r in out.collect()]
    assert len(right) == 800 and sum(right) > 680


def test_every_decided_url_counts_for_the_threshold(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(u, "_threshold", lambda found: seen.append(found) or 0.0)
    rows = [(i, f"http://h{i}.com/{('good', 'bad')[i % 2]}/{i * 7919}", "") for i in range(300)]
    u.judge_urls(spark.createDataFrame(rows, SCHEMA), RULES)
    assert (seen[0]["accepted"].sum(), seen[0]["rejected"].sum()) == (150, 150)


def test_empty_table(spark):
    assert u.judge_urls(spark.createDataFrame([], SCHEMA), RULES).count() == 0
