"""History, active customers, returns, intervals and merged sheets against plain
computations.  All lines are made up for the tests."""

import collections
import datetime as dt
import decimal
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import sheet_frame
from tillroll.operators import customers, intervals, rfm
from tillroll.operators.repurchase import repurchase_scores
from tillroll.plans import upkeep
from tillroll.schemas import CLEAN_SCHEMA
from tillroll.sources import merge_sheets

DAY = dt.date(2011, 1, 1)


def clean_lines(spark, rng, n=400, people=25, days=200):
    rows = []
    for i in range(n):
        when = dt.datetime(2011, 1, 1, 8) + dt.timedelta(days=rng.randrange(days), minutes=rng.randrange(900))
        q, p = decimal.Decimal(rng.randint(1, 9)), decimal.Decimal(rng.randint(1, 99)) / 4
        rows.append((str(rng.randrange(n // 3)), f"p{i % 7}", None, q, when, p, str(rng.randrange(people)), "UK", q * p))
    return spark.createDataFrame(rows, CLEAN_SCHEMA)


def test_months_added_one_by_one_equal_the_metrics_of_all_lines_so_far(spark, tmp_path):
    lines = clean_lines(spark, random.Random(1)).withColumn("month", F.date_trunc("month", "InvoiceDate").cast("date"))
    months = sorted(r[0] for r in lines.select("month").distinct().collect())
    assert len(months) == 7
    for month in months[:2] + months[1:]:                        # one month is added twice
        upkeep.add_months(spark, lines.where(F.col("month") == F.lit(month)), str(tmp_path))
        got = upkeep.rfm_history(spark, str(tmp_path)).where(F.col("month") == F.lit(month)).drop("month")
        want = rfm.rfm_metrics(lines.where(F.col("month") <= F.lit(month)))
        assert sorted(got.collect()) == sorted(want.collect())
    upkeep.add_months(spark, lines.limit(0), str(tmp_path))
    assert upkeep.rfm_history(spark, str(tmp_path)).select("month").distinct().count() == 7


@pytest.mark.parametrize("back", [0, 6, 90, 1500])
def test_active_customers_of_any_range(spark, back):
    rng = random.Random(back)
    lines = clean_lines(spark, rng, 3000, 900)
    seen = collections.defaultdict(set)
    for when, who in lines.select("InvoiceDate", "CustomerID").collect():
        seen[when.date()].add(who)
    last = [DAY + dt.timedelta(days=i) for i in (-5, 0, 30, 150, 400)]
    ranges = spark.createDataFrame([(d - dt.timedelta(days=back), d) for d in last], "first date, last date")
    sketches = customers.customer_sketches(lines)
    for r in customers.active_customers(sketches, ranges).collect():
        exact = len(set().union(*(s for d, s in seen.items() if r.first <= d <= r.last)))
        assert abs(r.customers - exact) <= max(1, 0.05 * exact) and (exact or not r.customers)


def test_intervals_are_close_to_plain_resampling(spark):
    rng = np.random.default_rng(3)
    groups = {"one": [5.0], "two": [1.0, 9.0], "few": rng.exponential(10, 6), "many": rng.exponential(10, 900)}
    rows = [(g, i, float(round(v, 3))) for g, values in groups.items() for i, v in enumerate(values)]
    frame = spark.createDataFrame(rows, "g string, key long, value double")
    got = {r.g: r for r in intervals.mean_intervals(frame, ["g"], "key", "value", 1).collect()}
    for g in groups:
        values = np.array([v for name, _, v in rows if name == g])
        means = rng.choice(values, (40_000, len(values))).mean(1)
        r, slack = got[g], 1e-5
        assert r.units == len(values) and abs(r.average - values.mean()) < 1e-9
        assert (means < r.low - slack).mean() <= 0.05 and (means <= r.low + slack).mean() >= 0.01
        assert (means > r.high + slack).mean() <= 0.05 and (means >= r.high - slack).mean() >= 0.01
    again = {r.g: r for r in intervals.mean_intervals(frame.repartition(3), ["g"], "key", "value", 1).collect()}
    assert again == got


def test_merged_sheets_keep_repeats_but_not_the_overlap(spark):
    row = lambda *cells: cells + (None,) * (8 - len(cells))
    a, b, c = row("1", "A"), row("1", "A", ""), row("2", "B", None, "bad")
    one, two = [a, a, b, c], [a, c, c, c, row("3", "C")]
    sheets = lambda *parts: [sheet_frame(spark, p).withColumn("sheet", F.lit(i)) for i, p in enumerate(parts)]
    want = collections.Counter(one) | collections.Counter(two)
    for first, second in (sheets(one, two), sheets(two, one), sheets(list(want.elements()), two)):
        assert collections.Counter(map(tuple, merge_sheets(first.union(second)).collect())) == want


def test_repurchase_scores_rank_buyers_and_never_look_ahead(spark):
    rng, rows = random.Random(8), []
    for who in range(300):                     # each customer buys at a pace of their own
        pace, day = rng.choice([20, 60, 200, 500]), 0.0
        while (day := day + rng.expovariate(1 / pace)) < 700:
            rows.append((f"c{who}", f"{who}-{day}", dt.datetime(2010, 1, 1) + dt.timedelta(days=day)))
    lines = spark.createDataFrame(rows, "CustomerID string, InvoiceNo string, InvoiceDate timestamp_ntz")
    cutoff = dt.datetime(2011, 9, 1)
    scores = {r.CustomerID: r.probability for r in repurchase_scores(lines, cutoff).collect()}
    assert set(scores) == {who for who, _, at in rows if at < cutoff}
    buyers = {who for who, _, at in rows if cutoff <= at < cutoff + dt.timedelta(days=90)}
    pairs = [(scores[a] > scores[b]) + (scores[a] == scores[b]) / 2
             for a in scores if a in buyers for b in scores if b not in buyers]
    assert sum(pairs) / len(pairs) > 0.75
    assert abs(np.mean(list(scores.values())) - len(buyers & set(scores)) / len(scores)) < 0.1
    past = lines.where(F.col("InvoiceDate") < F.lit(str(cutoff)).cast("timestamp_ntz"))
    assert {r.CustomerID: r.probability for r in repurchase_scores(past, cutoff).collect()} == pytest.approx(scores)
    assert repurchase_scores(lines.limit(0), cutoff).count() == 0
    assert repurchase_scores(lines.where("CustomerID = 'c1'"), cutoff).first().probability < 1
