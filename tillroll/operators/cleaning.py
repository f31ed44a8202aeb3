"""From raw invoice lines to typed lines and to clean sale lines.

The order of work is fixed: names are standardized and every value coerced
first (unparsable cells become NULL), and only then are lines filtered.  A
clean line has a sale time, a quantity and a unit price, and both numbers are
greater than zero.  Returns are dropped rather than netted, duplicates are
kept, and the 'C' invoice prefix is not looked at: only the signs matter.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import (customer_id_text, decimal_from_text,
                                decimal_from_value, timestamp_from_text)
from tillroll.schemas import (CLEAN_COLUMNS, PRICE_TYPE, QUANTITY_TYPE,
                              TYPED_SCHEMA)

#: Raw workbook column → standard name used by every derived table.
STANDARD_NAMES = {
    "invoice": "InvoiceNo", "stock_code": "StockCode",
    "description": "Description", "quantity": "Quantity",
    "invoice_date": "InvoiceDate", "price": "UnitPrice",
    "customer_id": "CustomerID", "country": "Country",
}

TYPED_COLUMNS = [f.name for f in TYPED_SCHEMA.fields]

#: Reasons a line is not clean, in the order they are checked.
REJECT_REASONS = ["bad_date", "bad_quantity", "bad_price",
                  "nonpositive_quantity", "nonpositive_price"]


def standardize_names(df: DataFrame,
                      mapping: Mapping[str, str] = STANDARD_NAMES) -> DataFrame:
    """Rename raw columns to their standard names; others are left alone."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items()
                                  if k in df.columns})


def drop_duplicate_columns(df: DataFrame) -> DataFrame:
    """Keep the first column of each name (rows are untouched)."""
    seen: set[str] = set()
    keep = []
    for i, name in enumerate(df.columns):
        if name not in seen:
            seen.add(name)
            keep.append(i)
    if len(keep) == len(df.columns):
        return df
    positional = [f"_c{i}" for i in range(len(df.columns))]
    return df.toDF(*positional).select(
        *[F.col(f"_c{i}").alias(df.columns[i]) for i in keep])


def _typed(raw: DataFrame, source: str, text_cells: bool,
           keep_raw: bool, also: Sequence[str] = ()) -> DataFrame:
    df = drop_duplicate_columns(standardize_names(raw))
    if text_cells:
        quantity = decimal_from_text(F.col("Quantity"), QUANTITY_TYPE)
        price = decimal_from_text(F.col("UnitPrice"), PRICE_TYPE)
        when = timestamp_from_text(F.col("InvoiceDate"))
    else:
        quantity = decimal_from_value(F.col("Quantity"), QUANTITY_TYPE)
        price = decimal_from_value(F.col("UnitPrice"), PRICE_TYPE)
        when = F.col("InvoiceDate").cast("timestamp_ntz")
    cols = [F.lit(source).alias("source"),
            F.col("InvoiceNo").cast("string").alias("InvoiceNo"),
            F.col("StockCode").cast("string").alias("StockCode"),
            F.col("Description").cast("string").alias("Description"),
            quantity.alias("Quantity"), when.alias("InvoiceDate"),
            price.alias("UnitPrice"),
            customer_id_text(F.col("CustomerID").cast("string")).alias("CustomerID"),
            F.col("Country").cast("string").alias("Country")]
    if keep_raw:
        cols += [F.col("InvoiceNo").cast("string").alias("raw_invoice"),
                 F.col("StockCode").cast("string").alias("raw_stock_code"),
                 F.col("CustomerID").cast("string").alias("raw_customer_id")]
    return df.select(*cols, *also)


def typed_sheet_lines(sheets: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Coerce workbook lines, whose cells are all text."""
    return _typed(sheets, "sheet", text_cells=True, keep_raw=keep_raw)


def typed_live_lines(live: DataFrame, keep_raw: bool = False,
                     also: Sequence[str] = ()) -> DataFrame:
    """Coerce live lines, which arrive typed (numbers as doubles, times as
    zone-less timestamps taken as they are).  Columns named in ``also`` are kept."""
    return _typed(live, "live", text_cells=False, keep_raw=keep_raw, also=also)


def typed_lines(sheets: DataFrame, live: DataFrame | None = None,
                keep_raw: bool = False) -> DataFrame:
    """Every input line with standard names and coerced types, nothing
    dropped.  ``source`` tells workbook ('sheet') and live ('live') apart."""
    out = typed_sheet_lines(sheets, keep_raw)
    if live is not None:
        out = out.unionByName(typed_live_lines(live, keep_raw))
    return out


def observed(df: DataFrame, what: str = "typed_lines") -> DataFrame:
    """``df`` with an observation point counting the rows that pass it.

    The count (named ``<what>-<id>``) reaches query listeners and streaming
    progress reports.  The point also matters for speed: the optimizer does
    not move a filter across it, so a filter on parsed columns tests the
    values computed below instead of re-parsing every cell inside the filter
    (measured: the clean stage runs about twice as fast).
    """
    return df.observe(f"{what}-{uuid.uuid4().hex[:8]}", F.count(F.lit(1)).alias("rows"))


def is_complete_sale(q: Column | None = None, p: Column | None = None,
                     ts: Column | None = None) -> Column:
    """True for a line with a time, a quantity > 0 and a unit price > 0."""
    q = F.col("Quantity") if q is None else q
    p = F.col("UnitPrice") if p is None else p
    ts = F.col("InvoiceDate") if ts is None else ts
    return ts.isNotNull() & (q > 0) & (p > 0)


def reject_reason(q: Column | None = None, p: Column | None = None,
                  ts: Column | None = None) -> Column:
    """The first rule a typed line fails, or NULL for a clean line."""
    q = F.col("Quantity") if q is None else q
    p = F.col("UnitPrice") if p is None else p
    ts = F.col("InvoiceDate") if ts is None else ts
    return (F.when(ts.isNull(), "bad_date")
            .when(q.isNull(), "bad_quantity")
            .when(p.isNull(), "bad_price")
            .when(q <= 0, "nonpositive_quantity")
            .when(p <= 0, "nonpositive_price"))


def with_line_total(df: DataFrame) -> DataFrame:
    """``line_total`` = Quantity × UnitPrice, exact (no rounding)."""
    return df.withColumn("line_total", F.col("Quantity") * F.col("UnitPrice"))


def clean_typed(typed: DataFrame) -> DataFrame:
    """Keep complete sale lines and add their line total (all columns kept).

    One predicate (time present, quantity > 0, price > 0; the comparisons
    already exclude NULL) so each parsed cell is tested once per line.
    """
    return with_line_total(observed(typed).where(is_complete_sale()))


def clean_transactions(sheets: DataFrame,
                       live: DataFrame | None = None) -> DataFrame:
    """transactions_clean: valid sale lines of the workbook and the live feed.

    Anonymous customers are kept; duplicates are kept.
    """
    return clean_typed(typed_lines(sheets, live)).select(*CLEAN_COLUMNS)


def customer_transactions(sheets: DataFrame) -> DataFrame:
    """RFM input: clean workbook lines with an identified customer.

    The live feed is never part of it.
    """
    return (clean_typed(typed_sheet_lines(sheets))
            .where(F.col("CustomerID").isNotNull())
            .select(*CLEAN_COLUMNS))


def quarantine(sheets: DataFrame, live: DataFrame | None = None) -> DataFrame:
    """Lines that cleaning drops, each with its source and first failed rule
    and the raw invoice, stock code and customer id, so nothing is lost
    silently.  Together with the clean lines it accounts for every input."""
    typed = typed_lines(sheets, live, keep_raw=True)
    return (observed(typed.withColumn("reason", reject_reason()))
            .where(F.col("reason").isNotNull())
            .select("source", "reason",
                    F.col("raw_invoice").alias("invoice"),
                    F.col("raw_stock_code").alias("stock_code"),
                    F.col("raw_customer_id").alias("customer_id")))


def reject_report(sheets: DataFrame, live: DataFrame | None = None) -> DataFrame:
    """Number of dropped lines per (source, first failed rule)."""
    typed = typed_lines(sheets, live)
    return (observed(typed.select("source", reject_reason().alias("reason")))
            .where(F.col("reason").isNotNull())
            .groupBy("source", "reason")
            .agg(F.count(F.lit(1)).alias("lines")))
