"""End-to-end jobs over one store's input tables.

Each job reads the workbook sheets and the live feed with explicit schemas,
writes its derived tables under an output folder (replacing earlier copies)
and returns lazy DataFrames over what it wrote.  Paths are arguments; the
jobs never pick a location themselves.

Output layout under ``out_dir``::

    transactions_clean/   valid sale lines, partitioned by source and load:
        source=sheet/     ... from the workbook
        source=live/      ... from the live feed
    daily_revenue/        (d, revenue), one row per day with sales
    rfm_segments/         one row per identified customer

Partitioning the clean table by source lets the RFM job, which must never see
live rows, read the typed workbook lines back with partition pruning instead
of parsing the raw text a second time.  A full build is load 0;
:mod:`tillroll.plans.upkeep` adds later loads.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tillroll.operators import cleaning, revenue, rfm
from tillroll.operators.clustering import cluster, text_order
from tillroll.operators.live import latest_live_lines, live_count, stand_in_batch
from tillroll.schemas import (CLEAN_COLUMNS, CLEAN_SCHEMA, DAILY_SCHEMA, RFM_SCHEMA,
                              TYPED_SCHEMA)
from tillroll.session import scratch_path
from tillroll.sources import (RetailSource, append_rows, read_live, read_table,
                              union_sheets, write_table)

#: Revenue per (day, country).
DAILY_COUNTRY_SCHEMA = StructType([DAILY_SCHEMA["d"], CLEAN_SCHEMA["Country"],
                                   DAILY_SCHEMA["revenue"]])

#: transactions_clean as stored: the clean columns plus its partitions.
CLEAN_SOURCE_SCHEMA = StructType(CLEAN_SCHEMA.fields + [TYPED_SCHEMA["source"],
                                                        StructField("load", IntegerType())])

CLEAN_TABLE = "transactions_clean"
DAILY_TABLE = "daily_revenue"
RFM_TABLE = "rfm_segments"
DAILY_COUNTRY_TABLE = "daily_revenue_by_country"


def table_path(out_dir: str, table: str) -> str:
    return f"{out_dir.rstrip('/')}/{table}"


def sheets_of(spark: SparkSession, src: RetailSource) -> DataFrame:
    """Both workbook sheets stacked by name (``sheet`` = sheet position)."""
    return union_sheets(spark, src.sheets)


def live_of(spark: SparkSession, src: RetailSource) -> DataFrame | None:
    """The live feed, empty when its table does not exist, None when unused."""
    return None if src.live is None else read_live(spark, src.live)


def clean_lines(spark: SparkSession, src: RetailSource,
                country: str | None = None) -> DataFrame:
    """transactions_clean computed from the inputs (not read from disk).

    With ``country`` only that country's lines (exact text) are read and
    parsed: cleaning leaves the text as it is, so the filter can stand below it
    and reaches the scan.
    """
    sheets, live = sheets_of(spark, src), live_of(spark, src)
    if country is not None:
        sheets = sheets.where(F.col("country") == country)
        live = None if live is None else live.where(F.col("country") == country)
    return cleaning.clean_transactions(sheets, live)


def customer_lines(spark: SparkSession, src: RetailSource) -> DataFrame:
    """Identified, clean workbook lines: the RFM input (never live rows)."""
    return cleaning.customer_transactions(sheets_of(spark, src))


def daily_from(spark: SparkSession, src: RetailSource) -> DataFrame:
    """Daily revenue computed from the inputs."""
    return revenue.daily_revenue(clean_lines(spark, src))


# -------------------------------------------------------------- writers

def read_clean(spark: SparkSession, out_dir: str, source: str | None = None) -> DataFrame:
    """transactions_clean as written by :func:`write_clean` (the nine clean
    columns); ``source`` 'sheet' or 'live' reads only that partition."""
    lines = read_table(spark, table_path(out_dir, CLEAN_TABLE), CLEAN_SOURCE_SCHEMA)
    if source is not None:
        lines = lines.where(F.col("source") == source)
    return lines.select(*CLEAN_COLUMNS)


def write_clean(spark: SparkSession, src: RetailSource, out_dir: str) -> DataFrame:
    """Write transactions_clean (see the module notes) and return it read back."""
    typed = cleaning.typed_lines(sheets_of(spark, src), live_of(spark, src))
    lines = cleaning.clean_typed(typed).select(*CLEAN_COLUMNS, "source", F.lit(0).alias("load"))
    write_table(lines, table_path(out_dir, CLEAN_TABLE), ["source", "load"])
    return read_clean(spark, out_dir)


def write_daily(spark: SparkSession, clean: DataFrame, out_dir: str) -> DataFrame:
    """Write daily_revenue from clean lines and return it read back."""
    path = table_path(out_dir, DAILY_TABLE)
    write_table(revenue.daily_revenue(clean), path)
    return read_table(spark, path, DAILY_SCHEMA)


def write_daily_by_country(spark: SparkSession, clean: DataFrame, out_dir: str) -> DataFrame:
    """Write revenue per (day, country), lines without a country kept as a
    NULL country — the dashboard's pre-aggregate for totals and country
    rankings — and return it read back."""
    path = table_path(out_dir, DAILY_COUNTRY_TABLE)
    write_table(revenue.daily_country_totals(clean), path)
    return spark.read.schema(DAILY_COUNTRY_SCHEMA).parquet(path)


def convert(spark: SparkSession, src: RetailSource, out_dir: str) -> DataFrame:
    """The convert job: transactions_clean, then daily_revenue from the
    written table (two output columns read back, so the second pass is a
    pruned Parquet scan instead of a second parse of the raw text).
    Returns the daily table."""
    clean = write_clean(spark, src, out_dir)
    return write_daily(spark, clean, out_dir)


def write_rfm(spark: SparkSession, src: RetailSource, out_dir: str,
              approximate: bool = False, lines: DataFrame | None = None) -> DataFrame:
    """The RFM job over the workbook only; returns rfm_segments read back.

    ``lines`` are identified clean workbook lines if already at hand (for
    example read back from transactions_clean); by default they are cleaned
    from the sheets.
    """
    path = table_path(out_dir, RFM_TABLE)
    lines = customer_lines(spark, src) if lines is None else lines
    write_table(rfm.rfm_segments(lines, approximate), path)
    return read_table(spark, path, RFM_SCHEMA)


def refresh_tables(spark: SparkSession, src: RetailSource, out_dir: str) -> DataFrame:
    """Rebuild all three derived tables in one run.

    The raw text is parsed once: daily revenue reads two columns of the
    written clean table, and RFM reads its workbook partition (identified
    customers only).  Returns one row per table with the number of rows it
    holds after the run (counted from Parquet footers).
    """
    daily = convert(spark, src, out_dir)
    clean = read_clean(spark, out_dir)
    identified = read_clean(spark, out_dir, "sheet").where(F.col("CustomerID").isNotNull())
    segments = write_rfm(spark, src, out_dir, lines=identified)
    counts = [df.agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("table"), "rows")
              for name, df in ((CLEAN_TABLE, clean), (DAILY_TABLE, daily),
                               (RFM_TABLE, segments))]
    return counts[0].unionByName(counts[1]).unionByName(counts[2])


def write_clean_by_month(spark: SparkSession, src: RetailSource, path: str) -> DataFrame:
    """transactions_clean partitioned by invoice month ('YYYY-MM'), read back.

    Readers filtering on a date range with
    :func:`tillroll.operators.revenue.lines_in_range` skip whole months.
    """
    # rows meet by month; adaptive execution splits large months over more tasks
    # and joins small ones, so that files have a common size whatever the input's
    lines = revenue.add_month(clean_lines(spark, src)).hint("rebalance", "month")
    write_table(lines, path, ["month"])
    return read_table(spark, path, StructType(
        CLEAN_SCHEMA.fields + [StructField("month", StringType())]))


def write_clean_clustered(spark: SparkSession, src: RetailSource, path: str) -> DataFrame:
    """transactions_clean clustered by day and country, read back, so that filters
    on either or both skip most row groups."""
    # clustering reads its input several times, mostly two columns of it
    plain = scratch_path(spark, "unclustered")
    write_table(clean_lines(spark, src), plain)
    lines = read_table(spark, plain, CLEAN_SCHEMA)
    day = F.datediff(F.col("InvoiceDate").cast("date"), F.lit(dt.date(1970, 1, 1))).cast("long")
    write_table(cluster(lines, [day, text_order(F.col("Country"))]), path)
    return read_table(spark, path, CLEAN_SCHEMA)


def write_quarantine(spark: SparkSession, src: RetailSource, path: str) -> DataFrame:
    """Write the lines cleaning drops, with reasons; return them read back."""
    write_table(cleaning.quarantine(sheets_of(spark, src), live_of(spark, src)), path)
    return spark.read.parquet(path)


def append_live_batch(spark: SparkSession, src: RetailSource, day: dt.date | str,
                      seed: int, n: int = 200,
                      landed_at: dt.datetime | None = None) -> DataFrame:
    """Append a stand-in batch to the live table at ``src.live`` and return
    the whole live table.  Earlier files are not rewritten and nothing is
    deduplicated, so invoice labels repeat across batches."""
    if src.live is None:
        raise ValueError("the source has no live table to append to")
    batch = stand_in_batch(customer_lines(spark, src), day, seed, n, landed_at)
    append_rows(batch, src.live)
    return read_live(spark, src.live)


def live_cycle(spark: SparkSession, src: RetailSource, out_dir: str,
               day: dt.date | str, seed: int) -> DataFrame:
    """One auto-generate cycle: append a stand-in live batch, then rebuild the
    clean, daily and RFM tables.  Returns the refresh report plus the live
    table's row count."""
    live = append_live_batch(spark, src, day, seed)
    report = refresh_tables(spark, src, out_dir)
    return report.unionByName(
        live.agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit("live_lines").alias("table"), "rows"))


# ------------------------------------------------------------ dashboard

@dataclass(frozen=True)
class DashboardRequest:
    """Widget values of one dashboard request.  ``None`` dates mean the
    daily table's first and last day; ``None`` country means all."""

    start: dt.date | str | None = None
    end: dt.date | str | None = None
    country: str | None = None
    recent_days: int | None = 90
    history_cutoff: str = "2012-01-01"
    live_days: int = 14
    top_countries: int = 5
    top_customers: int = 20
    latest_lines: int = 20


def dashboard_panels(by_day_country: DataFrame, daily: DataFrame, segments: DataFrame,
                     live: DataFrame, req: DashboardRequest) -> dict[str, DataFrame]:
    """Every panel of one dashboard request, each with its own filter scope:
    totals and top countries follow the date range and country; average and
    peak follow the range and the recent view; trends, segments and the
    live feed ignore the filters.

    ``by_day_country`` holds revenue per day and country, so a request never
    reads the lines.
    """
    kpis = revenue.revenue_kpis_from_daily(by_day_country, daily, req.start, req.end,
                                           req.country, req.recent_days)
    countries = revenue.top_countries_from_daily(
        revenue.filter_country(by_day_country, req.country), req.start, req.end,
        req.top_countries if req.country is None else 1)
    return {
        "kpis": kpis,
        "historical_trend": revenue.historical_trend(daily, req.history_cutoff),
        "top_countries": countries,
        "live_trend": revenue.live_trend(daily, req.live_days),
        "segment_counts": rfm.segment_counts(segments),
        "top_customers": rfm.top_customers(segments, req.top_customers),
        "live_count": live_count(live),
        "latest_live_lines": latest_live_lines(live, req.latest_lines),
    }


def _figures(panel: str, df: DataFrame, order: list, value: Column, label: Column | None = None,
             average: Column | None = None) -> DataFrame:
    """The rows of a panel (never more than one per day) in their order."""
    text, number = F.lit(None).cast("string"), F.lit(None).cast("double")
    return df.select(
        F.lit(panel).alias("panel"), F.row_number().over(Window.orderBy(*order)).alias("position"),
        (text if label is None else label.cast("string")).alias("label"), value.cast("double").alias("value"),
        (number if average is None else average.cast("double")).alias("average"))


def dashboard_figures(spark: SparkSession, out_dir: str, live: DataFrame, req: DashboardRequest) -> DataFrame:
    """Every figure of one dashboard request as ``panel``, ``position``, ``label``,
    ``value`` and ``average`` (trends only).

    It is answered from what :func:`refresh_tables` and
    :func:`write_daily_by_country` have stored, and from the live table; nothing
    is rebuilt and no stored line is read.
    """
    daily = read_table(spark, table_path(out_dir, DAILY_TABLE), DAILY_SCHEMA)
    panels = dashboard_panels(
        read_table(spark, table_path(out_dir, DAILY_COUNTRY_TABLE), DAILY_COUNTRY_SCHEMA), daily,
        read_table(spark, table_path(out_dir, RFM_TABLE), RFM_SCHEMA), live, req)
    peak = revenue.peak_day(revenue.recent_view(daily, req.start, req.end, req.recent_days))
    by, kpis, one = F.col, panels["kpis"], [F.lit(1)]
    trends = [_figures(name, panels[name], ["d"], by("revenue"), by("d"), by("7d_avg"))
              for name in ("historical_trend", "live_trend")]
    return reduce(DataFrame.unionByName, trends + [
        _figures("total_revenue", kpis, one, by("total_revenue")),
        _figures("avg_daily_revenue", kpis, one, by("avg_daily_revenue")),
        _figures("peak_day", peak, one, by("revenue"), by("peak_day")),
        _figures("countries", panels["top_countries"], ["rank"], by("revenue"), by("Country")),
        _figures("segment_counts", panels["segment_counts"], [by("Customers").desc(), "Segment"],
                 by("Customers"), by("Segment")),
        _figures("top_customers", panels["top_customers"], ["rank"], by("Monetary"), by("CustomerID")),
        _figures("live_count", panels["live_count"], one, by("live_lines")),
        _figures("latest_live_lines", panels["latest_live_lines"], ["rank"], by("price"), by("invoice"))])


def dashboard_rows(panels: dict[str, DataFrame]) -> DataFrame:
    """All panels as one table: ``panel`` and each row as JSON text."""
    frames = [df.select(F.lit(name).alias("panel"),
                        F.to_json(F.struct(*df.columns),
                                  {"ignoreNullFields": "false"}).alias("row"))
              for name, df in panels.items()]
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out
