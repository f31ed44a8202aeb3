"""The audit against applying the filters one by one in every order."""

from itertools import permutations

import pytest

from tillroll.llm import filter_audit

LONG = " ".join(f"word{i}" for i in range(200))


def failed(doc_id, text, docs):
    text = text or ""
    words = [w for w in text.replace("\n", " ").replace("\t", " ").split(" ") if w]
    capitals = sum("A" <= c <= "Z" for c in text)
    return {"A": len(words) < 200, "B": 2 * len(set(words)) < len(words),
            "C": 100 * capitals > 3 * len(text), "D": any(c in "#$%&*|" for c in text),
            "E": any(i < doc_id and (t or "") == text for i, t, _ in docs)}


def plain_audit(docs, labels):
    fails = {i: failed(i, t, docs) for i, t, _ in docs}
    quality, toxic = ({d: row[k] for d, *row in labels} for k in (0, 1))
    rows = {}
    for part in {lang or "" for *_, lang in docs}:
        ids = [i for i, _, lang in docs if (lang or "") == part]
        shares = dict.fromkeys("ABCDE", 0)
        for order in permutations("ABCDE"):
            left = ids
            for step, f in enumerate(order, 1):
                gone = [i for i in left if fails[i][f]]
                left = [i for i in left if not fails[i][f]]
                shares[f] += len(gone)
                rows[part, "".join(order), step] = [
                    len(left), len(gone), sum(fails[i][f] for i in ids) - len(gone),
                    sum(fails[i][f] and sum(fails[i].values()) == 1 for i in ids),
                    sum(quality.get(i) == 1 for i in gone), sum(toxic.get(i) == 1 for i in gone)]
        for (p, order, step), row in rows.items():
            if p == part:
                row.append(shares[order[step - 1]])
    return rows


def audited(spark, docs, labels):
    got = filter_audit.audit_filters(
        spark.createDataFrame(docs, "doc_id long, text string, lang string"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert len(got) == len({tuple(r)[:3] for r in got})
    return {tuple(r)[:3]: list(r)[3:] for r in got}


def test_equals_filtering_in_every_order(spark):
    docs = [(1, LONG, "en"), (2, LONG, "en"), (3, LONG, "fr"), (4, None, None), (5, "", "fr"),
            (6, "# A short ONE", "en"), (7, LONG + " #", "en"), (8, "same\t" * 300, "fr"),
            (9, LONG.upper(), "en"), (10, "same\t" * 300, ""), (11, "É" * 9 + "\x1c x", "en"),
            (12, LONG, "en")]
    labels = [(1, 1, 0), (2, 1, 1), (6, 0, 1), (7, None, 1), (8, 1, None), (12, 1, 0), (99, 1, 1)]
    assert audited(spark, docs, labels) == plain_audit(docs, labels)


def test_odd_tables(spark):
    assert audited(spark, [], []) == {}
    got = audited(spark, [(None, LONG, "en"), (5, LONG, "en"), (5, LONG, "en")], [(None, 1, 1)])
    assert got["en", "EABCD", 1][:2] == [1, 2]      # one of the equal texts passes
    assert len(got) == 600


@pytest.mark.parametrize("filters", [1, 3])
def test_every_order_removes_a_failing_set_once(filters):
    runs = list(filter_audit.removal_runs(filters))
    for mask in range(1, 1 << filters):
        hit = [order for m, _, first, past in runs if m == mask for order in range(first, past)]
        assert sorted(hit) == list(range(len(list(permutations(range(filters))))))
