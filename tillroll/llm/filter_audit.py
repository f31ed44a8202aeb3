"""What each of several text filters removes, whatever order they run in.

A filter's share of the removed documents depends on the filters before it.  The
audit therefore reports every order.  It needs only the number of documents per
set of failed filters: of all orders, numbered in lexicographic order, those that
remove such a set at one step with one filter share a prefix, and so they are
consecutive.  Each set adds its documents at the first order of such a run and
takes them off after the last; a running sum over the orders gives the totals.

Defined results: a null text counts as an empty one; documents without a label are
neither good nor toxic; a null ``lang`` and an empty one are the same part.  Of
repeated rows with one id and text, one passes the duplicate filter.  Documents
without an id come after all others there.  Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations
from math import factorial

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StructField, StructType

#: The filters by letter; bit i of a mask is set if the filter with letter i fails.
FILTERS = {
    "A": "under 200 words",
    "B": "fewer than half of the words are distinct",
    "C": "over 3% of the characters are capitals (A-Z)",
    "D": "holds a symbol (#$%&*|)",
    "E": "has the text of a document with a smaller id",
}

_CAPITALS = bytes(range(65, 91))
_SYMBOLS = b"#$%&*|"


def text_mask(text: str | None) -> int:
    """Bits of the filters A to D that one text fails."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()      # bytes split at ASCII white space only
    capitals = len(raw) - len(raw.translate(None, _CAPITALS))
    return ((len(words) < 200) | (100 * len(set(words)) < 50 * len(words)) << 1
            | (100 * capitals > 3 * len(text or "")) << 2
            | (len(raw.translate(None, _SYMBOLS)) < len(raw)) << 3)


@F.pandas_udf(StructType([StructField("mask", IntegerType()), StructField("digest", BinaryType())]))
def _judged(texts: pd.Series) -> pd.DataFrame:
    return pd.DataFrame({
        "mask": [text_mask(t) for t in texts],
        "digest": [hashlib.blake2b((t or "").encode("utf-8", "replace"), digest_size=16).digest()
                   for t in texts]})


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per ``part`` (language) and ``mask`` of failed filters:
    ``docs``, and of these ``good`` (quality 1) and ``toxic`` ones.

    Copies share their text and so the first four filters.  They are counted by
    digest before anything is compared, so a text that fills much of the table
    is a few rows here.
    """
    marks = labels.groupBy("doc_id").agg(
        F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
        F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"),
                       _judged("text").alias("judged")).select("doc_id", "part", "judged.*")
    alike = (rows.join(marks, "doc_id", "left")
             .groupBy("digest", "mask", "part", F.coalesce("good", F.lit(False)).alias("good"),
                      F.coalesce("toxic", F.lit(False)).alias("toxic"))
             .agg(F.count(F.lit(1)).alias("docs"),
                  F.min(F.struct(F.col("doc_id").isNull(), "doc_id")).alias("first")))
    leads = F.row_number().over(Window.partitionBy("digest").orderBy("first")) == 1
    split = alike.withColumn("lead", leads.cast("long")).select(
        "part", "good", "toxic", F.explode(F.array(
            F.struct("mask", F.col("lead").alias("docs")),
            F.struct(F.col("mask").bitwiseOR(16).alias("mask"), (F.col("docs") - F.col("lead")).alias("docs"))
        )).alias("of")).select("part", "good", "toxic", "of.*")
    return split.groupBy("part", "mask").agg(
        F.sum("docs").alias("docs"), *[F.sum(F.when(F.col(c), F.col("docs")).otherwise(0)).alias(c)
                                       for c in ("good", "toxic")])


def removal_runs(filters: int) -> Iterator[tuple[int, int, int, int]]:
    """``(mask, step, first, past)``: the orders numbered ``first`` to
    ``past - 1`` remove documents that fail ``mask`` at ``step``."""
    for step in range(1, filters + 1):
        width = factorial(filters - step)
        for number, (*earlier, last) in enumerate(permutations(range(filters), step)):
            for mask in range(1 << filters):
                if mask >> last & 1 and not any(mask >> f & 1 for f in earlier):
                    yield mask, step, number * width, (number + 1) * width


def audit_orders(counts: DataFrame, filters: str = "".join(FILTERS)) -> DataFrame:
    """Per ``part``, ``filter_order`` and ``step``: documents ``kept`` after the
    step, ``removed`` by it, ``redundant`` (fail its filter but went earlier),
    ``unique_fails`` (fail no other filter), ``good_lost``, ``toxic_lost``, and
    ``shapley``, what the filter removes in all orders together.

    ``counts`` is as :func:`failure_counts` returns it; ``filters`` names one
    letter per bit, in ascending order.
    """
    spark, measures = counts.sparkSession, ("docs", "good", "toxic")
    orders = ["".join(p) for p in permutations(filters)]
    runs = F.broadcast(spark.createDataFrame(       # 840 rows for five filters
        list(removal_runs(len(filters))), "mask int, step int, first int, past int"))
    ends = F.explode(F.array(F.struct(F.col("first").alias("order"), F.lit(1).alias("sign")),
                             F.struct(F.col("past").alias("order"), F.lit(-1).alias("sign"))))
    changes = counts.join(runs, "mask").select("part", "step", ends.alias("end"), *measures).select(
        "part", "step", "end.order", *[(F.col(m) * F.col("end.sign")).alias(m) for m in measures])
    # every order and step is there, whether anything changes at it or not
    steps = F.explode(F.sequence(F.lit(1), F.lit(len(filters))))
    each = (counts.select("part").distinct().select("part", steps.alias("step"))
            .select("part", "step", F.explode(F.sequence(F.lit(0), F.lit(len(orders) - 1))).alias("order"),
                    *[F.lit(0).cast("long").alias(m) for m in measures]))
    running = Window.partitionBy("part", "step").orderBy("order")
    removed = (changes.where(F.col("order") < len(orders)).unionByName(each)
               .groupBy("part", "step", "order").agg(*[F.sum(m).alias(m) for m in measures])
               .select("part", "step", "order", *[F.sum(m).over(running).alias(m) for m in measures])
               .withColumn("filter_order", F.array(*map(F.lit, orders))[F.col("order")])
               .withColumn("filter", F.expr("substring(filter_order, step, 1)")))
    fails = [F.struct(F.lit(name).alias("filter"),
                      F.sum(F.when(F.col("mask").bitwiseAND(1 << bit) > 0, F.col("docs")).otherwise(0)).alias("fails"),
                      F.sum(F.when(F.col("mask") == 1 << bit, F.col("docs")).otherwise(0)).alias("unique_fails"))
             for bit, name in enumerate(filters)]
    totals = (counts.groupBy("part").agg(F.sum("docs").alias("all"), F.array(*fails).alias("of"))
              .select("part", "all", F.explode("of").alias("of")).select("part", "all", "of.*"))
    so_far = F.sum("docs").over(Window.partitionBy("part", "order").orderBy("step"))
    return removed.join(totals, ["part", "filter"]).select(
        "part", "filter_order", "step", (F.col("all") - so_far).alias("kept"), F.col("docs").alias("removed"),
        (F.col("fails") - F.col("docs")).alias("redundant"), "unique_fails",
        F.col("good").alias("good_lost"), F.col("toxic").alias("toxic_lost"),
        F.sum("docs").over(Window.partitionBy("part", "filter")).alias("shapley"))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """:func:`audit_orders` of the :data:`FILTERS` over all documents."""
    return audit_orders(failure_counts(docs, labels))
