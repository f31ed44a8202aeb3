"""Quintile scores and segments (customers invented for the test)."""

import decimal
import random

from tillroll.functions import quintile_cut_positions
from tillroll.operators import rfm
from tillroll.operators.ranking import exact_positions, rows_at_positions

D = decimal.Decimal
METRICS_SCHEMA = "CustomerID string, Recency long, Frequency long, Monetary decimal(37,7)"

SEVEN = [("1", 1, 9, 900, "555", "Champions"), ("2", 5, 1, 10, "511", "New Customers"),
         ("9", 10, 2, 50, "422", "New Customers"), ("3", 30, 3, 100, "333", "Loyal"),
         ("4", 90, 5, 400, "244", "At Risk"), ("10", 200, 2, 800, "115", "Big Spenders"),
         ("5", 365, 7, 20, "151", "Others")]


def metrics_frame(spark, rows):
    return spark.createDataFrame([(c, r, f, D(m)) for c, r, f, m in rows], METRICS_SCHEMA)


def bucket(r, n):
    """pandas-qcut bucket of 1-based rank r among n, as a closed formula."""
    if n == 1:
        return 1
    return max(1, -(-5 * (r - 1) // (n - 1)))


def brute_force(rows):
    """Scores straight from the definitions, in plain Python."""
    n = len(rows)
    out = {}
    for c, r, f, m in rows:
        rr = 1 + sum(1 for x in rows if x[1] < r)
        fr = 1 + sum(1 for x in rows if (x[2], x[0]) < (f, c))
        mr = 1 + sum(1 for x in rows if (D(x[3]), x[0]) < (D(m), c))
        out[c] = (6 - bucket(rr, n), bucket(fr, n), bucket(mr, n))
    return out


def test_cut_positions_equal_the_bucket_formula():
    for n in range(1, 300):
        cuts = quintile_cut_positions(n)
        for r in range(1, n + 1):
            assert 1 + sum(1 for p in cuts if r > p) == bucket(r, n)


def test_seven_customers_cover_every_segment(spark):
    metrics = metrics_frame(spark, [row[:4] for row in SEVEN])
    got = {r.CustomerID: (r.RFM_score, r.Segment)
           for r in rfm.score(metrics, rfm.exact_cuts(metrics)).collect()}
    assert got == {c: (code, seg) for c, *_, code, seg in SEVEN}


def test_ties_follow_the_id_as_text(spark):
    # '10' sorts before '9', so customer 10 gets the lower frequency score
    scored = {r.CustomerID: r.F_score for r in
              rfm.frequency_scores(metrics_frame(spark, [row[:4] for row in SEVEN])).collect()}
    assert scored["10"] <= scored["9"]


def test_random_metrics_match_brute_force(spark):
    rng = random.Random(5)
    for n in (1, 2, 3, 7, 23, 64):
        rows = [(str(rng.randint(1, 60)) + "x" * i, rng.choice([1, 1, 1, 2, 3, 50]),
                 rng.choice([1, 1, 2, 3, 9]), rng.choice(["1.5", "1.5", "20", "7.25"]))
                for i in range(n)]
        metrics = metrics_frame(spark, rows)
        want = brute_force(rows)
        for cuts in (rfm.exact_cuts(metrics), rfm.approximate_cuts(metrics)):
            got = {r.CustomerID: (r.R_score, r.F_score, r.M_score)
                   for r in rfm.score(metrics, cuts).collect()}
            assert got == want, n


def test_no_customers_give_no_rows(spark):
    empty = metrics_frame(spark, [])
    assert rfm.score(empty, rfm.exact_cuts(empty)).count() == 0


def test_exact_positions_distributed_equal_row_number(spark):
    rng = random.Random(3)
    rows = [(f"c{i}", 1, rng.randint(1, 4), str(rng.choice([1, 2, 3]))) for i in range(300)]
    metrics = metrics_frame(spark, rows).repartition(5)
    spread = exact_positions(metrics, ["Monetary", "CustomerID"])
    ordered = sorted(rows, key=lambda x: (D(x[3]), x[0]))
    assert {r.CustomerID: r.position for r in spread.collect()} == \
        {c: i + 1 for i, (c, *_) in enumerate(ordered)}
    picked = rows_at_positions(metrics, ["Monetary", "CustomerID"], [1, 150, 300])
    assert picked[150]["CustomerID"] == ordered[149][0]


def test_segment_summaries(spark):
    metrics = metrics_frame(spark, [row[:4] for row in SEVEN])
    table = rfm.score(metrics, rfm.exact_cuts(metrics))
    counts = {r.Segment: r.Customers for r in rfm.segment_counts(table).collect()}
    assert counts == {"Champions": 1, "New Customers": 2, "Loyal": 1, "At Risk": 1,
                      "Big Spenders": 1, "Others": 1}
    shares = rfm.segment_revenue(table).collect()
    assert abs(sum(r.share for r in shares) - 1.0) < 1e-12
    top = rfm.top_customers(table, 3).collect()
    assert [(r.rank, r.CustomerID) for r in top] == [(1, "1"), (2, "10"), (3, "4")]


def test_approximate_scores_stay_close(spark):
    rng = random.Random(11)
    n = 20_000
    rows = [(f"{i}", rng.randint(1, 400), rng.randint(1, 30), str(rng.randint(1, 5000)))
            for i in range(n)]
    metrics = metrics_frame(spark, rows)
    exact = {r.CustomerID: (r.R_score, r.F_score, r.M_score)
             for r in rfm.score(metrics, rfm.exact_cuts(metrics)).collect()}
    approx = {r.CustomerID: (r.R_score, r.F_score, r.M_score) for r in rfm.score(
        metrics, rfm.approximate_cuts(metrics, accuracy=200)).collect()}
    same = sum(1 for c in exact if exact[c] == approx[c])
    assert same >= 0.95 * n
    cuts = quintile_cut_positions(n)
    f_pos = {c: i + 1 for i, (c, *_) in enumerate(sorted(rows, key=lambda x: (x[2], x[0])))}
    m_pos = {c: i + 1 for i, (c, *_) in
             enumerate(sorted(rows, key=lambda x: (D(x[3]), x[0])))}
    for c in exact:
        for k, pos in ((1, f_pos), (2, m_pos)):
            if exact[c][k] != approx[c][k]:
                assert abs(exact[c][k] - approx[c][k]) == 1
                assert min(abs(pos[c] - p) for p in cuts) <= 0.01 * n


def test_strict_mode_rejects_coinciding_edges(spark):
    import numpy as np
    import pandas as pd
    import pytest

    # two customers with the same recency: every edge coincides
    tied = metrics_frame(spark, [("1", 1, 1, "10"), ("2", 1, 1, "3")])
    with pytest.raises(rfm.CoincidingEdges):
        rfm.exact_cuts(tied, strict=True)
    assert rfm.exact_cuts(tied).n == 2          # lenient: scores still assigned
    with pytest.raises(rfm.CoincidingEdges):
        rfm.exact_cuts(metrics_frame(spark, [("1", 3, 1, "1")]), strict=True)
    # agreement with pandas on random tied recencies
    rng = random.Random(2)
    for n in (3, 6, 11, 40):
        rows = [(f"c{i}", rng.choice([1, 1, 2, 5, 9, 30]), 1, "1") for i in range(n)]
        values = sorted(r for _, r, _, _ in rows)
        try:
            pd.qcut(pd.Series(values), 5)
            pandas_raises = False
        except ValueError:
            pandas_raises = True
        edges = rfm.interpolated_edges({i + 1: v for i, v in enumerate(values)}, n)
        assert np.allclose(edges, pd.Series(values).quantile([0, .2, .4, .6, .8, 1]).values)
        metrics = metrics_frame(spark, rows)
        if pandas_raises:
            with pytest.raises(rfm.CoincidingEdges):
                rfm.exact_cuts(metrics, strict=True)
        else:
            rfm.exact_cuts(metrics, strict=True)
