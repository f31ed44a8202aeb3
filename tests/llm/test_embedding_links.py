"""Embedding links against comparing all pairs."""

import numpy as np
import pytest

from tillroll.llm import embedding_links

SCHEMA = "vec_id long, embedding array<float>, node string"


def unit(rng, *shape):
    x = rng.normal(size=shape)
    return x / np.linalg.norm(x, axis=-1, keepdims=True)


def near(rng, centre, n, cosine):
    aside = unit(rng, n, len(centre))
    aside -= (aside @ centre)[:, None] * centre
    aside /= np.linalg.norm(aside, axis=1, keepdims=True)
    return cosine * centre + np.sqrt(1 - cosine**2) * aside


def linked_matrix(vectors, threshold=0.9):
    x = np.float32(vectors).astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    links = x @ x.T >= threshold
    np.fill_diagonal(links, False)
    return links


def run(spark, vectors, **options):
    rows = [(i, [float(x) for x in v], "x") for i, v in enumerate(vectors)]
    got = embedding_links.link_vectors(spark.createDataFrame(rows, SCHEMA).repartition(4), **options)
    return {r.vec_id: r for r in got.collect()}


@pytest.fixture
def vectors():
    """Lone vectors, pairs, a chain, a tight crowd and a wide one."""
    rng = np.random.default_rng(2)
    lone = unit(rng, 900, 24)
    parts = [lone, *[near(rng, v, 1, c) for v, c in zip(lone[:200], np.linspace(0.9, 1, 200))]]
    parts += [near(rng, unit(rng, 24), 150, 0.985), near(rng, unit(rng, 24), 120, 0.95)]
    parts += [parts[1]] * 3                                      # exact copies
    step = unit(rng, 2, 24)
    parts.append(np.array([np.cos(a) * step[0] + np.sin(a) * step[1] for a in np.arange(0, 1.5, 0.3)]))
    x = np.concatenate(parts)
    return x[rng.permutation(len(x))] * rng.uniform(0.1, 50, (len(x), 1))


def test_finds_nearly_all_links_and_no_other(spark, vectors, monkeypatch):
    monkeypatch.setattr(embedding_links, "CELL_ROWS", 40)        # many cells, several tiles
    monkeypatch.setattr(embedding_links, "TILE_ROWS", 60)
    links, got = linked_matrix(vectors), run(spark, vectors)
    want = links.sum(1)
    found = np.array([got[i].n_links for i in range(len(vectors))])
    assert (found <= want).all()
    assert found.sum() >= 0.95 * want.sum() and np.mean(found[want > 0] > 0) >= 0.9


def test_equals_all_pairs_when_all_cells_are_visited(spark, vectors, monkeypatch):
    monkeypatch.setattr(embedding_links, "CELL_ROWS", 150)
    monkeypatch.setattr(embedding_links, "TILE_ROWS", 100)
    monkeypatch.setattr(embedding_links, "measure_margin", lambda *_: 9.0)
    links, got = linked_matrix(vectors), run(spark, vectors)
    assert [got[i].n_links for i in range(len(vectors))] == links.sum(1).tolist()
    low = list(range(len(vectors)))
    changed = True
    while changed:
        new = [min([low[i], *(low[j] for j in np.flatnonzero(links[i]))]) for i in range(len(low))]
        changed, low = new != low, new
    assert [got[i].component_id for i in range(len(low))] == low
    assert all(got[i].kept == (low[i] == i) for i in range(len(low)))


def test_odd_vectors_link_with_nothing(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0, 1.0], "a"), (2, [2.0, 0.0, 2.0], "b"), (3, None, "c"), (4, [], "d"), (5, [0.0] * 3, "e"),
            (6, [1.0, None, 1.0], "f"), (7, [1.0, nan, 1.0], "g"), (8, [inf, 0.0, 1.0], "h"), (9, [1.0, 0.0], "i"),
            (None, [1.0, 0.0, 1.0], "j"), (10, [3e38, 0.0, 3e38], "k"), (10, [1e-40, 0.0, 1e-40], "l")]
    got = embedding_links.link_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    assert {(r.vec_id, r.component_id) for r in got if r.n_links} == {(1, 1), (2, 1), (10, 1)}
    assert all(r.component_id == r.vec_id and r.kept for r in got if not r.n_links)


def test_empty_tables(spark):
    assert embedding_links.link_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    assert run(spark, [[0.0, 0.0]])[0].n_links == 0
