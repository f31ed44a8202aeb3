"""Explicit schemas of every table the jobs read or write.

Nothing is inferred: the workbook sheets arrive as text, the live feed arrives
typed, and the derived tables use exact decimals so sums and ranks do not
depend on how rows are partitioned.
"""

from __future__ import annotations

from pyspark.sql.types import (DateType, DecimalType, DoubleType, IntegerType,
                               LongType, StringType, StructField, StructType,
                               TimestampNTZType)

#: Raw column names of a workbook sheet, in sheet order.
RAW_COLUMNS = ["invoice", "stock_code", "description", "quantity",
               "invoice_date", "price", "customer_id", "country"]

QUANTITY_TYPE = DecimalType(12, 3)
PRICE_TYPE = DecimalType(14, 4)
LINE_TOTAL_TYPE = DecimalType(27, 7)   # exact product of the two above
REVENUE_TYPE = DecimalType(37, 7)      # what Spark's sum() gives a line total


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


#: A workbook sheet exported cell by cell as text.
SHEET_SCHEMA = _struct(*[(c, StringType()) for c in RAW_COLUMNS])

#: The live feed as the feed writer lands it.
LIVE_SCHEMA = _struct(
    ("invoice", StringType()), ("stock_code", StringType()),
    ("description", StringType()), ("quantity", DoubleType()),
    ("invoice_date", TimestampNTZType()), ("price", DoubleType()),
    ("customer_id", StringType()), ("country", StringType()),
    ("customer_id_copy", StringType()), ("line_total", DoubleType()),
    ("landed_at", TimestampNTZType()))

#: Live rows reduced to the eight raw workbook columns.
LIVE_RAW_SCHEMA = _struct(*[(f.name, f.dataType) for f in LIVE_SCHEMA.fields
                            if f.name in RAW_COLUMNS])

#: Coerced lines before any filtering (``source`` is 'sheet' or 'live').
TYPED_SCHEMA = _struct(
    ("source", StringType()), ("InvoiceNo", StringType()),
    ("StockCode", StringType()), ("Description", StringType()),
    ("Quantity", QUANTITY_TYPE), ("InvoiceDate", TimestampNTZType()),
    ("UnitPrice", PRICE_TYPE), ("CustomerID", StringType()),
    ("Country", StringType()))

#: transactions_clean: one valid sale line.
CLEAN_COLUMNS = ["InvoiceNo", "StockCode", "Description", "Quantity",
                 "InvoiceDate", "UnitPrice", "CustomerID", "Country",
                 "line_total"]
CLEAN_SCHEMA = _struct(*[(f.name, f.dataType) for f in TYPED_SCHEMA.fields
                         if f.name != "source"], ("line_total", LINE_TOTAL_TYPE))

#: daily_revenue: one row per calendar day with sales.
DAILY_SCHEMA = _struct(("d", DateType()), ("revenue", REVENUE_TYPE))

#: Results that streaming jobs keep current, next to daily_revenue.
COUNTRY_REVENUE_SCHEMA = _struct(("Country", StringType()), ("revenue", REVENUE_TYPE))
TREND_SCHEMA = _struct(("d", DateType()), ("revenue", REVENUE_TYPE), ("7d_avg", DoubleType()))
LIVE_COUNT_SCHEMA = _struct(("live_lines", LongType()))

#: rfm_segments: one row per identified customer.
RFM_COLUMNS = ["CustomerID", "Recency", "Frequency", "Monetary", "R_score",
               "F_score", "M_score", "RFM_score", "Segment"]
RFM_SCHEMA = _struct(
    ("CustomerID", StringType()), ("Recency", LongType()),
    ("Frequency", LongType()), ("Monetary", REVENUE_TYPE),
    ("R_score", IntegerType()), ("F_score", IntegerType()),
    ("M_score", IntegerType()), ("RFM_score", StringType()),
    ("Segment", StringType()))
