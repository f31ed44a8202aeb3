"""Which customers are likely to buy again soon."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import ntz_literal
from tillroll.session import cut_lineage


def purchase_habits(lines: DataFrame, cutoff: dt.datetime, days: int) -> DataFrame:
    """What is known at ``cutoff`` of each customer with an earlier line: invoices
    per ``days``, those of the latest ``days``, and time since the last purchase
    and since the first.  Rates make cutoffs with more or less history comparable."""
    before = lines.where(F.col("InvoiceDate") < ntz_literal(cutoff))
    invoices = before.groupBy("CustomerID", "InvoiceNo").agg(F.max("InvoiceDate").alias("at"))
    start = before.agg(F.min("InvoiceDate")).scalar()
    age = lambda ts: F.datediff(ntz_literal(cutoff).cast("date"), ts.cast("date"))
    return invoices.groupBy("CustomerID").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(age(F.col("at")) <= days).alias("lately"),
        F.max("at").alias("last"), F.min("at").alias("first")).select(
        "CustomerID", F.log(0.1 + F.col("n") * days / F.greatest(age(start), F.lit(1))).alias("rate"),
        F.log1p("lately").alias("lately"), F.log1p(age(F.col("last")) / days).alias("since_last"),
        (age(F.col("first")) / F.greatest(age(start), F.lit(1))).alias("known_for"))


def repurchase_scores(lines: DataFrame, cutoff: dt.datetime, days: int = 90) -> DataFrame:
    """The ``probability`` that each customer with a line before ``cutoff`` buys
    again within ``days`` from it; later lines are never looked at.

    A logistic regression learns from the same days a year earlier, so that it sees
    the same season, or from the latest ``days`` if there is no such history.
    Without customers to learn from, or if all of them did the same, everyone gets
    their share of repeat buyers, evened out towards a half.
    """
    known = cut_lineage(lines.where(F.col("InvoiceDate") < ntz_literal(cutoff)).select(
        "CustomerID", "InvoiceNo", "InvoiceDate"))
    start = known.agg(F.min("InvoiceDate")).first()[0]
    year = dt.timedelta(days=365)
    back = year if start and start < cutoff - year - dt.timedelta(days=days) else dt.timedelta(days=days)
    then = cutoff - back
    later = known.where((F.col("InvoiceDate") >= ntz_literal(then))
                        & (F.col("InvoiceDate") < ntz_literal(then + dt.timedelta(days=days))))
    past = cut_lineage(purchase_habits(known, then, days).join(
        later.select("CustomerID", F.lit(1.0).alias("again")).distinct(), "CustomerID", "left").fillna(0.0, ["again"]))
    n, again = past.agg(F.count(F.lit(1)), F.coalesce(F.sum("again"), F.lit(0.0))).first()
    now = purchase_habits(known, cutoff, days)
    if not 0 < again < n:
        return now.select("CustomerID", F.lit((again + 1) / (n + 2)).alias("probability"))
    vectors = VectorAssembler(inputCols=["rate", "lately", "since_last", "known_for"], outputCol="habits")
    model = LogisticRegression(featuresCol="habits", labelCol="again", regParam=0.01).fit(vectors.transform(past))
    return model.transform(vectors.transform(now)).select(
        "CustomerID", vector_to_array("probability")[1].alias("probability"))
