"""Separator scan against a plain split, with documents across block bounds."""

import random

import numpy as np
import pytest

from tillroll.llm.token_scan import count_tokens

END = 50256


@pytest.mark.parametrize("width", ["<u2", ">u2", "<u4"])
def test_counts_equal_a_plain_split(spark, tmp_path, width):
    rng, want = random.Random(6), {}
    for name in ("a", "b", "c", "empty", "one", "ends"):
        docs = [rng.randrange(40) for _ in range(rng.randrange(1, 60))]
        docs = {"empty": [], "one": [300], "ends": [3, 0, 0]}.get(name, docs)
        ids = [i for n in docs for i in [*rng.choices(range(END), k=n), END]]
        ids = ids if name in ("ends", "b") else ids[:-1]
        np.array(ids, width).tofile(tmp_path / name)
        if name not in ("ends", "b") and docs and docs[-1] == 0:
            docs = docs[:-1]
        starts = np.cumsum([0] + [n + 1 for n in docs])
        want |= {(name, i): (int(starts[i]), n) for i, n in enumerate(docs)}
    for block in (16, 64, 1 << 20):
        found = count_tokens(spark, str(tmp_path), END, width, block).collect()
        assert {(r.file, r.document): (r.first_token, r.n_tokens) for r in found} == want
        assert len(found) == len(want)


def test_files_are_never_loaded_whole(spark, tmp_path):
    np.array([5, 6, END] * 1000, "<u2").tofile(tmp_path / "large")
    limit = "spark.sql.sources.binaryFile.maxLength"
    spark.conf.set(limit, "1000")
    try:
        found = count_tokens(spark, str(tmp_path), END, "<u2", 512).collect()
    finally:
        spark.conf.unset(limit)
    assert sorted((r.document, r.first_token, r.n_tokens) for r in found) == [(i, 3 * i, 2) for i in range(1000)]
