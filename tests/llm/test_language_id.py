"""Language identification: filters against exact sets, held-out accuracy."""

import random

import numpy as np

from tillroll.llm import language_id as lid

SYLLABLES = {"en": "the ing er tion sh".split(), "de": "sch ung ä heit pf".split(),
             "fr": "eau é que oi ç".split()}


def made_up_text(language, rng, words=30):
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
                    for _ in range(words))


def test_filters_report_every_language_of_a_trigram():
    rng = np.random.default_rng(1)
    codes = rng.integers(1, 2**62, 4000).astype(np.uint64)
    languages = tuple(f"l{i}" for i in range(70))          # more than one mask word
    grams = {name: codes[i * 50:i * 50 + 500] for i, name in enumerate(languages)}
    filters = lid.LanguageFilters.build(grams, languages)
    for i, name in enumerate(languages):
        assert filters.hits(grams[name])[i] == len(grams[name])
    foreign = rng.integers(1, 2**62, 50_000).astype(np.uint64)
    assert np.allclose(filters.hits(foreign) / 50_000, filters.false_rates(), atol=0.003)


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(2)
    rows = [(i, made_up_text(lang, rng), lang) for i, lang in
            enumerate(rng.choices(list(SYLLABLES), weights=[6, 2, 1], k=900))]
    train = spark.createDataFrame(rows[:600] + [(None, None, "en"), (1, "the", None)],
                                  "doc_id long, text string, lang string")
    filters = lid.fit(train)
    odd = [(1, None, "a"), (1, "12 ## 3", "a"), (1, "", None), (2, "日", "a"),
           (3, made_up_text("de", rng, 30_000), "x")]
    test = spark.createDataFrame(rows[600:] + odd, "doc_id long, text string, score string")
    out = lid.identify(test, filters).collect()
    assert np.mean([r.lang_pred == row[2] for r, row in zip(out, rows[600:])]) > 0.98
    assert [r.lang_pred for r in out[-5:]] == ["und", "und", "und", "en", "de"]
    assert all(0 <= r.score <= 1 for r in out)


def test_nothing_to_learn_from(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    filters = lid.fit(empty)
    assert lid.identify(empty, filters).count() == 0
    assert filters.predict("text", filters.false_rates()) == ("und", 0.0)
