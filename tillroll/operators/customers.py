"""Identified customers over time: first purchases, cohorts, monthly history and
how many were active."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import calendar_day, day_after, elapsed_days
from tillroll.schemas import REVENUE_TYPE

#: Size of the customer sketches (2 to this power); their standard error is about 0.8%.
SKETCH_BITS = 14

#: Sketches are stored for runs of up to 2 to this power days.
LONGEST_RUN = 9


def first_purchases(lines: DataFrame) -> DataFrame:
    """First and latest purchase time of each customer."""
    return lines.groupBy("CustomerID").agg(F.min("InvoiceDate").alias("first_purchase"),
                                           F.max("InvoiceDate").alias("latest_purchase"))


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Customers by the month of their first purchase: how many bought again so
    many calendar months later, and for how much.

    Lines are summed up per customer and month first, so the window over a
    customer sees one row per month.
    """
    month = F.trunc(F.col("InvoiceDate").cast("date"), "month")
    monthly = lines.groupBy("CustomerID", month.alias("month")).agg(F.sum("line_total").alias("spent"))
    cohort = F.min("month").over(Window.partitionBy("CustomerID"))
    later = F.months_between("month", "cohort").cast("int")
    cells = (monthly.withColumn("cohort", cohort).groupBy("cohort", later.alias("months_later"))
             .agg(F.count(F.lit(1)).alias("customers"),
                  F.sum("spent").cast(REVENUE_TYPE).alias("revenue")))
    # every customer buys in month 0; one row per cohort and month is left here
    size = F.max("customers").over(Window.partitionBy("cohort"))
    return cells.withColumn("cohort_size", size).select(
        "cohort", "months_later", "cohort_size", "customers",
        (F.col("customers") / F.col("cohort_size")).alias("retention"), "revenue")


# ------------------------------------------------------------ monthly history

def month_of(ts: Column) -> Column:
    """First day of the month of a timestamp."""
    return F.trunc(calendar_day(ts), "month")


def first_invoices(lines: DataFrame) -> DataFrame:
    """Each customer's invoices with the first ``month`` that has lines of them."""
    return lines.groupBy("CustomerID", "InvoiceNo").agg(F.min(month_of(F.col("InvoiceDate"))).alias("month"))


def monthly_activity(lines: DataFrame, new_invoices: DataFrame) -> DataFrame:
    """What each month adds to its customers: latest purchase, invoices that had
    no earlier lines, and spend."""
    new = new_invoices.groupBy("CustomerID", "month").agg(F.count(F.lit(1)).alias("invoices"))
    return (lines.groupBy("CustomerID", month_of(F.col("InvoiceDate")).alias("month"))
            .agg(F.max("InvoiceDate").alias("last_purchase"), F.sum("line_total").cast(REVENUE_TYPE).alias("spent"))
            .join(new, ["CustomerID", "month"], "left")
            .select("CustomerID", "last_purchase", F.coalesce("invoices", F.lit(0)).cast("long").alias("invoices"),
                    "spent", "month"))


def rfm_at_month_ends(activity: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value of every customer so far at the end
    of each month with sales, from :func:`monthly_activity` of all months."""
    # one row per month, whatever the number of customers
    months = (activity.groupBy("month").agg(F.max("last_purchase").alias("latest"))
              .select("month", day_after(F.max("latest").over(Window.orderBy("month"))).alias("anchor")))
    each = Window.partitionBy("CustomerID").orderBy("month")
    so_far = activity.select(
        "CustomerID", F.col("month").alias("since"), F.lead("month").over(each).alias("until"),
        F.max("last_purchase").over(each).alias("last_purchase"),
        F.sum("invoices").over(each).alias("Frequency"), F.sum("spent").over(each).cast(REVENUE_TYPE).alias("Monetary"))
    calendar = F.array_sort(F.collect_list(F.struct("month", "anchor")))
    held = F.filter("calendar", lambda m: (m["month"] >= F.col("since")) & (
        F.col("until").isNull() | (m["month"] < F.col("until"))))
    return so_far.withColumn("calendar", months.agg(calendar).scalar()).select("*", F.explode(held).alias("at")).select(
        "at.month", "CustomerID", elapsed_days(F.col("last_purchase"), F.col("at.anchor")).alias("Recency"),
        "Frequency", "Monetary")


# ------------------------------------------------------------ active customers

def customer_sketches(lines: DataFrame) -> DataFrame:
    """Sketches of the customers of each day and of the 2, 4, 8, ... days from it
    (``run`` is the power of two), from which :func:`active_customers` answers any
    date range.  Days before the first sale start runs too."""
    # a sketch per day needs its lines sorted by day; far fewer are left once repeats are gone
    known = lines.where("CustomerID IS NOT NULL").select(
        calendar_day(F.col("InvoiceDate")).alias("d"), "CustomerID").distinct()
    run = (known.groupBy("d")
           .agg(F.hll_sketch_agg("CustomerID", SKETCH_BITS).alias("customers")))
    runs = run.withColumn("run", F.lit(0))
    for power in range(1, LONGEST_RUN + 1):
        starts = F.explode(F.array("d", F.date_sub("d", 1 << power - 1)))
        run = run.select(starts.alias("d"), "customers").groupBy("d").agg(
            F.hll_union_agg("customers").alias("customers"))
        runs = runs.unionByName(run.withColumn("run", F.lit(power)))
    return runs


def active_customers(sketches: DataFrame, ranges: DataFrame) -> DataFrame:
    """``ranges`` (``first`` and ``last`` day) with the number of different
    ``customers`` in each, about 1% off.

    A range is covered by its longest runs, one from its first day on and so many
    more as reach its last day; days that they share count once.
    """
    length = F.datediff("last", "first") + 1
    asked = (ranges.select("first", "last").distinct().withColumn("length", length).where("length > 0")
             .withColumn("run", F.least(F.floor(F.log2("length")), F.lit(LONGEST_RUN)).cast("int"))
             .withColumn("step", F.expr("shiftleft(1, run)")))
    offsets = F.sequence(F.lit(0), F.col("length") - 1, F.col("step"))
    starts = F.transform(offsets, lambda i: F.date_add("first", F.least(i, F.col("length") - F.col("step"))))
    asked = asked.select("first", "last", "run", F.explode(F.array_distinct(starts)).alias("d"))
    found = (asked.join(sketches, ["run", "d"]).groupBy("first", "last")
             .agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers")))
    return ranges.join(found, ["first", "last"], "left").withColumn("customers", F.coalesce("customers", F.lit(0)))
