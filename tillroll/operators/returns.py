"""Returned goods and the sales they came from."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import elapsed_days
from tillroll.operators.cleaning import is_complete_sale


def returns_with_sale(typed: DataFrame) -> DataFrame:
    """Every returned line (negative quantity, positive price) of an identified
    customer, with that customer's latest sale of the product up to then: its
    invoice, its time and the whole days in between; NULL if there is none.

    Sales and returns of a customer and product are read in order of time, each
    return keeping the last sale before it, so no sale is paired with every return.
    Of sales at the same time the smallest invoice number counts.
    """
    known = typed.where("CustomerID IS NOT NULL")
    sale = F.struct(F.col("InvoiceNo").alias("sale_invoice"), F.col("InvoiceDate").alias("sold_at"))
    returned = F.col("InvoiceDate").isNotNull() & (F.col("Quantity") < 0) & (F.col("UnitPrice") > 0)
    sales = (known.where(is_complete_sale()).groupBy("CustomerID", "StockCode", "InvoiceDate")
             .agg(F.min("InvoiceNo").alias("InvoiceNo"))
             .select("CustomerID", "StockCode", "InvoiceDate", sale.alias("sale")))
    returns = known.where(returned).select("CustomerID", "StockCode", "InvoiceDate", "InvoiceNo",
                                           (-F.col("Quantity")).cast("decimal(12,3)").alias("units_returned"))
    # at the same time, the sale comes first
    so_far = Window.partitionBy("CustomerID", "StockCode").orderBy(
        "InvoiceDate", F.col("sale").isNull()).rowsBetween(Window.unboundedPreceding, 0)
    return (sales.unionByName(returns, allowMissingColumns=True)
            .withColumn("latest", F.last("sale", ignorenulls=True).over(so_far)).where("sale IS NULL")
            .select("InvoiceNo", "StockCode", "CustomerID", "InvoiceDate", "units_returned", "latest.*",
                    elapsed_days(F.col("latest.sold_at"), F.col("InvoiceDate")).alias("days_kept")))
