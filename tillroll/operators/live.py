"""The live feed as the live-feed page shows it, and stand-in live batches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import ntz_literal
from tillroll.operators.revenue import top_k
from tillroll.operators.sampling import bootstrap_sample

def latest_order() -> list:
    """Ordering of the live-feed page: newest first (undated lines last),
    then the remaining shown columns ascending."""
    return [F.col("invoice_date").desc_nulls_last(),
            F.col("invoice").asc_nulls_last(),
            F.col("stock_code").asc_nulls_last(),
            F.col("quantity").asc_nulls_last(),
            F.col("price").asc_nulls_last(),
            F.col("country").asc_nulls_last()]

LATEST_COLUMNS = ["invoice", "invoice_date", "stock_code", "quantity", "price",
                  "country"]


def latest_live_lines(live: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` newest live lines, uncleaned, numbered 1..k."""
    return top_k(live.select(*LATEST_COLUMNS), k, latest_order())


def live_count(live: DataFrame) -> DataFrame:
    """One row: the number of live lines, uncleaned (0 for an empty feed)."""
    return live.agg(F.count(F.lit(1)).alias("live_lines"))


def stand_in_batch(customer_lines: DataFrame, day: dt.date | str, seed: int,
                   n: int = 200, landed_at: dt.datetime | None = None) -> DataFrame:
    """A batch of recent stand-in sales for the live feed.

    ``min(n, N)`` identified workbook lines are drawn uniformly with
    replacement (:func:`bootstrap_sample`); each keeps its product, quantity,
    price, customer and country, is numbered ``LIVE-1`` … ``LIVE-n`` and gets a
    time in the 7 calendar days ending on ``day`` (whole minutes).  The same
    seed gives the same batch.
    """
    day = day if isinstance(day, dt.date) else dt.date.fromisoformat(day)
    landed = landed_at or dt.datetime.now().replace(microsecond=0)
    drawn = bootstrap_sample(customer_lines, n, seed, draw_column="_draw")
    start = ntz_literal(dt.datetime.combine(day, dt.time()))
    drawn_from = lambda name, below: F.pmod(
        F.xxhash64(F.lit(seed), F.lit(name), "_draw"), F.lit(below)).cast("int")
    day_back, minute = drawn_from("day", 7), drawn_from("minute", 1440)
    when = (start - F.make_dt_interval(day_back) + F.make_dt_interval(
        F.lit(0), F.lit(0), minute))
    quantity = F.col("Quantity").cast("double")
    price = F.col("UnitPrice").cast("double")
    return drawn.select(
        F.concat(F.lit("LIVE-"), (F.col("_draw") + 1).cast("string")).alias("invoice"),
        F.col("StockCode").alias("stock_code"),
        F.col("Description").alias("description"),
        quantity.alias("quantity"),
        when.alias("invoice_date"),
        price.alias("price"),
        F.col("CustomerID").alias("customer_id"),
        F.col("Country").alias("country"),
        F.col("CustomerID").alias("customer_id_copy"),
        (quantity * price).alias("line_total"),
        ntz_literal(landed).alias("landed_at"))
