"""Benchmark passages: recall on edited copies, edits against a plain table."""

import random

import numpy as np

from tillroll.llm import decontamination as d


def made_up_words(rng, n):
    return ["".join(rng.choices(["ka", "lo", "mi", "tu", "ser", "ven"], k=rng.randint(1, 4)))
            for _ in range(n)]


def edited(words, edits, rng):
    words = list(words)
    for _ in range(edits):
        at, kind = rng.randrange(len(words)), rng.randrange(3)
        words[at:at + (kind != 0)] = [] if kind == 1 else ["edit"]
    return words


def plain_edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        diagonal, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            diagonal, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, diagonal + (x != y))
    return min(row)


def test_prefix_edits_equal_the_plain_table():
    rng = random.Random(1)
    for _ in range(300):
        a = [rng.randrange(4) for _ in range(rng.randint(1, 9))]
        b = [rng.randrange(4) for _ in range(rng.randint(0, 12))]
        assert d.prefix_edits(np.array(a), np.array(b, dtype=int)) == plain_edits(a, b)


def test_edited_passages_are_found_and_others_are_not():
    rng = random.Random(2)
    items = [(i, " ".join(made_up_words(rng, rng.randint(12, 60)))) for i in range(60)]
    index, missed = d.ItemIndex(items), 0
    for item_id, text in items:
        words = text.split()
        exact = made_up_words(rng, 50) + words + made_up_words(rng, 50)
        found = index.matches([None, " ".join(exact).upper(), "", text + "!"])
        assert [item_id in {m[0] for m in f} for f in found] == [False, True, False, True]
        near = edited(words, int(0.15 * len(words)), rng)
        text = ", ".join(made_up_words(rng, 300) + near + made_up_words(rng, 300))
        missed += item_id not in {m[0] for m in index.matches([text])[0]}
        assert index.matches([" ".join(made_up_words(rng, 300))]) == [[]]
    assert missed <= 1


def test_tables_with_odd_rows(spark):
    passage = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame(
        [(1, "x " + passage + " y", 5), (1, "x " + passage + " y", 5), (2, None, 5), (3, "", 5),
         (4, "clean", None), (None, passage, 5)], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame([(7, passage), (8, passage), (9, None), (10, "x"), (None, "")],
                                  "item_id long, text string")
    found = d.contaminated_passages(docs, bench, block_chars=50)
    assert sorted((r.doc_id or 0, r.item_id, r.start_word, r.edits) for r in found.collect()) == [
        (0, 7, 0, 0), (0, 8, 0, 0), (1, 7, 1, 0), (1, 7, 1, 0), (1, 8, 1, 0), (1, 8, 1, 0)]
    assert sorted(r.doc_id for r in d.decontaminate(docs, bench).collect()) == [2, 3, 4]
    assert d.decontaminate(docs, bench.limit(0)).count() == 6
    assert d.contaminated_passages(docs.limit(0), bench).count() == 0


def test_short_items_are_found_unedited(spark):
    items = [(1, "Where do penguins sleep at night?"), (2, "企鹅在哪里睡觉"), (3, "!?"), (4, "Grobax")]
    docs = [(1, "He asked: where do penguins sleep, at NIGHT"), (2, "他问企鹅在哪里睡觉。"), (3, "penguins sleep at"),
            (4, "where do penguins sleep at"), (5, "night grobax"), (6, None), (7, "企鹅在哪里"), (8, "grobaxer")]
    got = d.contaminated_passages(
        spark.createDataFrame(docs, "doc_id long, text string").coalesce(1),
        spark.createDataFrame(items, "item_id long, text string"), least_words=1).collect()
    assert sorted((r.doc_id, r.item_id, r.edits) for r in got) == [(1, 1, 0), (2, 2, 0), (5, 4, 0)]
