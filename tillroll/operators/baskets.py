"""Products that customers often buy on the same invoice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import cut_lineage


def bought_together(lines: DataFrame, min_percent: float = 1) -> DataFrame:
    """Ordered pairs of products found together in at least ``min_percent`` % of
    all baskets, with the share of ``item`` baskets that also hold ``other_item``
    (confidence) and how much likelier that is than by chance (lift).

    A basket is the set of products on an invoice.  No pair can be in more
    baskets than its rarer product, so products are counted first and only the
    frequent ones are paired.  There are at most 100 / ``min_percent`` times as
    many of them as products in the average basket, which also bounds what a
    basket with thousands of products adds.
    """
    baskets = cut_lineage(lines.select("InvoiceNo", F.col("StockCode").alias("item")).distinct())
    n = baskets.agg(F.count_distinct("InvoiceNo")).first()[0]
    often = F.col("baskets") * 100 >= F.lit(min_percent * n)
    products = cut_lineage(baskets.groupBy("item").agg(F.count(F.lit(1)).alias("baskets")).where(often)
                           .withColumn("id", F.monotonically_increasing_id()))
    # numbers are paired and counted much faster than product codes
    items = (baskets.join(F.broadcast(products.select("item", "id")), "item").groupBy("InvoiceNo")
             .agg(F.sort_array(F.collect_list("id")).alias("items")).where("size(items) > 1"))
    pairs = (items.select(F.posexplode("items").alias("at", "a"), "items")
             .select("a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("b"))
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("baskets")).where(often))
    both = pairs.select("baskets", F.explode(F.array(
        F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p")).select("p.*", "baskets")
    counts = products.select(F.col("id").alias("a"), "item", F.col("baskets").alias("n_item"))
    others = products.select(F.col("id").alias("b"), F.col("item").alias("other_item"),
                             F.col("baskets").alias("n_other"))
    return both.join(F.broadcast(counts), "a").join(F.broadcast(others), "b").select(
        "item", "other_item", "baskets", (F.col("baskets") / F.col("n_item")).alias("confidence"),
        (F.col("baskets") * F.lit(float(n)) / (F.col("n_item") * F.col("n_other"))).alias("lift"))
