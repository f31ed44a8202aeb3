"""Exact-size bootstrap samples and stand-in live batches."""

import collections
import datetime as dt
import decimal

from pyspark.sql import functions as F

from tillroll.operators import sampling
from tillroll.operators.live import stand_in_batch
from tillroll.operators.sampling import bootstrap_sample
from tillroll.schemas import LIVE_SCHEMA


def test_size_is_exact_and_rows_come_from_the_input(spark):
    df = spark.range(0, 1000, 1, 7).withColumn("v", F.col("id") % 13)
    sample = bootstrap_sample(df, 200, seed=3)
    rows = sample.collect()
    assert len(rows) == 200
    assert all(r.v == r.id % 13 and 0 <= r.id < 1000 for r in rows)


def test_small_inputs_give_min_n_rows_with_repeats(spark):
    df = spark.createDataFrame([(i,) for i in range(7)], "x int")
    assert bootstrap_sample(df, 200, seed=1).count() == 7
    many = spark.range(0, 50, 1, 3)
    rows = [r.id for r in bootstrap_sample(many, 49, seed=2).collect()]
    assert len(rows) == 49 and len(set(rows)) < 49     # some row drawn twice
    assert bootstrap_sample(spark.range(0), 200, seed=1).count() == 0


def test_same_seed_same_rows(spark):
    df = spark.range(0, 5000, 1, 4)
    a = sorted(r.id for r in bootstrap_sample(df, 200, seed=9).collect())
    b = sorted(r.id for r in bootstrap_sample(df, 200, seed=9).collect())
    c = sorted(r.id for r in bootstrap_sample(df, 200, seed=10).collect())
    assert a == b and a != c


def test_draws_are_roughly_uniform(spark):
    df = spark.range(0, 10, 1, 3)
    counts = collections.Counter(r.id for r in bootstrap_sample(df, 10, seed=4).collect())
    assert sum(counts.values()) == 10
    big = spark.range(0, 4, 1, 2)
    hits = collections.Counter()
    for seed in range(40):
        hits.update(r.id for r in bootstrap_sample(big, 4, seed=seed).collect())
    assert all(20 <= hits[i] <= 60 for i in range(4))


def test_stand_in_batch(spark):
    lines = spark.createDataFrame(
        [("1", "A", "MUG", decimal.Decimal(2), dt.datetime(2011, 1, 1, 10),
          decimal.Decimal("2.5"), "7", "UK", decimal.Decimal(5))],
        "InvoiceNo string, StockCode string, Description string, Quantity decimal(12,3), "
        "InvoiceDate timestamp_ntz, UnitPrice decimal(14,4), CustomerID string, "
        "Country string, line_total decimal(27,7)")
    batch = stand_in_batch(lines, "2027-01-01", seed=5, n=200,
                           landed_at=dt.datetime(2027, 1, 1, 12))
    assert [(f.name, f.dataType) for f in batch.schema] == \
        [(f.name, f.dataType) for f in LIVE_SCHEMA]
    rows = batch.collect()
    assert len(rows) == 1 and rows[0].invoice == "LIVE-1"
    assert dt.datetime(2026, 12, 26) <= rows[0].invoice_date < dt.datetime(2027, 1, 2)
    assert rows[0].invoice_date.second == 0
    assert rows[0].line_total == 5.0 and rows[0].customer_id_copy == "7"


def test_buckets_are_split_until_small(spark, monkeypatch):
    monkeypatch.setattr(sampling, "SORTED_ROWS", 20)
    monkeypatch.setattr(sampling, "FAN_OUT", 8)
    # half of the rows are equal and can't be told apart
    df = spark.range(0, 3000, 1, 4).selectExpr("IF(id % 2 = 0, -1, id) AS id", "CAST(NULL AS string) AS note")
    rows = [r.id for r in bootstrap_sample(df, 600, seed=5, draw_column="draw").collect()]
    assert len(rows) == 600 and 240 < rows.count(-1) < 360
    assert all(i == -1 or i % 2 for i in rows) and len(set(rows)) > 200
