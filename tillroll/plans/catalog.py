"""Named queries over a folder of input tables.

Each function takes a session and the folder holding ``sheet_2009_2010``,
``sheet_2010_2011`` and ``live_lines`` (Parquet), and returns a lazy
DataFrame.  Jobs that write tables put them in a fresh folder under the
session's shared folder (``spark.checkpoint.dir``) and return what they wrote,
read back.  Parameter values are the dashboard's defaults.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import baskets, cleaning, customers, intervals, repurchase, returns, revenue, rfm
from tillroll.operators.live import latest_live_lines as _latest
from tillroll.operators.live import live_count as _live_count
from tillroll.operators.ranking import exact_positions
from tillroll.operators.sampling import bootstrap_sample as _bootstrap
from tillroll.plans import jobs, upkeep
from tillroll.session import scratch_path
from tillroll.sources import RetailSource, live_as_raw as _live_as_raw
from tillroll.schemas import DAILY_SCHEMA, RFM_COLUMNS, RFM_SCHEMA
from tillroll.sources import merge_sheets, read_live, read_sheet, read_table, write_table
from tillroll.sources import union_sheets as _union_sheets


def _src(source_dir: str) -> RetailSource:
    return RetailSource.in_folder(source_dir)


def _clean(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.clean_lines(spark, _src(source_dir))


def _daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return jobs.daily_from(spark, _src(source_dir))


def _metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return rfm.rfm_metrics(jobs.customer_lines(spark, _src(source_dir)))


def _segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return rfm.rfm_segments(jobs.customer_lines(spark, _src(source_dir)))


# ------------------------------------------------------------ ingest

def union_sheets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both sheets stacked by name, every row kept, with the sheet position."""
    return _union_sheets(spark, _src(source_dir).sheets)


def live_as_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """The live feed projected to the eight raw workbook columns."""
    return _live_as_raw(read_live(spark, _src(source_dir).live))


def typed_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every input line with standard names and coerced types."""
    src = _src(source_dir)
    return cleaning.typed_lines(jobs.sheets_of(spark, src), jobs.live_of(spark, src))


def ingest_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest coerced invoice time and lines dated 2020 or later, pre-cleaning."""
    return revenue.ingest_audit(typed_lines(spark, source_dir))


def reject_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dropped lines per source and first failed rule."""
    src = _src(source_dir)
    return cleaning.reject_report(jobs.sheets_of(spark, src), jobs.live_of(spark, src))


def quarantine_bad_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dropped lines with their reasons, written to a quarantine table."""
    return jobs.write_quarantine(spark, _src(source_dir),
                                 scratch_path(spark, "quarantine"))


# ---------------------------------------------------------- clean / daily

def clean_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write transactions_clean (workbook + live) and read it back."""
    return jobs.write_clean(spark, _src(source_dir), scratch_path(spark, "convert"))


def clean_without_live(spark: SparkSession, source_dir: str) -> DataFrame:
    """transactions_clean when the live table does not exist yet."""
    out = scratch_path(spark, "convert")
    src = _src(source_dir).with_live(f"{out}/live_lines_not_landed_yet")
    return jobs.write_clean(spark, src, out)


def clean_transactions_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """transactions_clean written partitioned by month and read back."""
    return jobs.write_clean_by_month(spark, _src(source_dir),
                                     scratch_path(spark, "clean_by_month"))


def customer_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Identified, clean workbook lines (the RFM input)."""
    return jobs.customer_lines(spark, _src(source_dir))


def build_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """The convert job: write clean lines and daily revenue; the daily table."""
    return jobs.convert(spark, _src(source_dir), scratch_path(spark, "convert"))


def refresh_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild clean, daily and RFM tables; their row counts."""
    return jobs.refresh_tables(spark, _src(source_dir), scratch_path(spark, "refresh"))


def live_daily_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue of clean live lines only."""
    live = cleaning.clean_typed(cleaning.typed_live_lines(
        read_live(spark, _src(source_dir).live)))
    return revenue.daily_revenue(live)


def daily_revenue_by_source(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue split into workbook and live parts."""
    src = _src(source_dir)
    typed = cleaning.typed_lines(jobs.sheets_of(spark, src), jobs.live_of(spark, src))
    return revenue.daily_revenue_by_source(cleaning.clean_typed(typed))


# ----------------------------------------------------------- revenue

def revenue_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total revenue per country (exact text) over all clean lines, live included."""
    return revenue.revenue_by_country(_clean(spark, source_dir))


def daily_revenue_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per (day, country), for per-country trends."""
    return revenue.daily_revenue_by_country(_clean(spark, source_dir))


def country_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """The countries the dashboard's filter offers, numbered in text order."""
    return revenue.country_list(_clean(spark, source_dir))


def date_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and last day with sales: the dashboard's default date range."""
    return revenue.date_bounds(_daily(spark, source_dir))


def peak_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """The day of highest revenue over the whole history (earliest on ties)."""
    return revenue.peak_day(_daily(spark, source_dir))


def last_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """The latest 10 days of daily revenue (the convert job's preview)."""
    return revenue.last_days(_daily(spark, source_dir), 10)


def revenue_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """KPIs for 2010-06-01..2011-09-30, United Kingdom, 90-day recent view."""
    return revenue.revenue_kpis_from_lines(_clean(spark, source_dir), "2010-06-01",
                                           "2011-09-30", "United Kingdom", 90)


def revenue_kpis_full_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """KPIs over the full history, all countries, without the recent cut."""
    return revenue.revenue_kpis_from_lines(_clean(spark, source_dir), None, None,
                                           None, None)


def revenue_kpis_all_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Total revenue in 2011 for every country the filter offers (0 if none)."""
    return revenue.revenue_for_every_country(_clean(spark, source_dir),
                                             "2011-01-01", "2011-12-31")


def historical_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue before 2012 with a full 7-row rolling mean."""
    return revenue.historical_trend(_daily(spark, source_dir), "2012-01-01")


def live_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """The last 14 days before the latest sale, with a partial 7-row mean."""
    return revenue.live_trend(_daily(spark, source_dir), 14)


def recent_daily_window(spark: SparkSession, source_dir: str) -> DataFrame:
    """The days behind the recent view's average and peak: 91 dates ending on
    the last sales day of 2009-12-01..2011-12-31."""
    return revenue.recent_view(_daily(spark, source_dir), "2009-12-01",
                               "2011-12-31", 90)


def top_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 5 countries with the highest revenue over the whole history."""
    return revenue.top_countries(_clean(spark, source_dir), 5)


def top_countries_one_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """The country panel with Germany selected, for 2010."""
    lines = jobs.clean_lines(spark, _src(source_dir), "Germany")
    return revenue.country_revenue_in_range(lines, "Germany",
                                            "2010-01-01", "2010-12-31")


def lines_for_country_and_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """France, 2011-11-30 back to 2011-11-01 (reversed bounds are swapped)."""
    return revenue.lines_in_range(jobs.clean_lines(spark, _src(source_dir), "France"),
                                  "2011-11-30", "2011-11-01")


def clustered_lines_for_country_and_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """The same extract from a stored table clustered by day and country."""
    lines = jobs.write_clean_clustered(spark, _src(source_dir), scratch_path(spark, "clustered"))
    return revenue.lines_in_range(lines, "2011-11-01", "2011-11-30", "France")


# -------------------------------------------------------------- RFM

def analysis_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """The RFM anchor: latest identified workbook sale plus 24 hours."""
    return rfm.analysis_date(jobs.customer_lines(spark, _src(source_dir)))


def rfm_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency, frequency and monetary value per customer, before scoring."""
    return _metrics(spark, source_dir)


def recency_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recency quintile per customer (by value; the most recent score 5)."""
    return rfm.recency_scores(_metrics(spark, source_dir))


def frequency_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Frequency quintile per customer (by position, ties by id as text)."""
    return rfm.frequency_scores(_metrics(spark, source_dir))


def monetary_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monetary quintile per customer (by position, ties by id as text)."""
    return rfm.monetary_scores(_metrics(spark, source_dir))


def monetary_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact position 1..n of every customer by ascending monetary value."""
    return rfm.monetary_rank(_metrics(spark, source_dir))


def rfm_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """The RFM job: write rfm_segments and read it back."""
    return jobs.write_rfm(spark, _src(source_dir), scratch_path(spark, "rfm"))


def approx_rfm_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """RFM with cut keys from a quantile sketch."""
    return rfm.rfm_segments(jobs.customer_lines(spark, _src(source_dir)),
                            approximate=True)


def approx_segment_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per segment from the approximate scores."""
    return rfm.segment_counts(approx_rfm_segments(spark, source_dir))


def segment_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per RFM segment."""
    return rfm.segment_counts(_segments(spark, source_dir))


def segment_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers, monetary value and share of it per RFM segment."""
    return rfm.segment_revenue(_segments(spark, source_dir))


def rfm_score_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers per three-digit RFM code, with the segment it implies."""
    return rfm.rfm_score_counts(_segments(spark, source_dir))


def top_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 customers with the highest monetary value, with their segment."""
    return rfm.top_customers(_segments(spark, source_dir), 20)


def rfm_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """The RFM job's preview: the 5 highest-spending customers, all columns."""
    return rfm.top_customers(_segments(spark, source_dir), 5, tuple(RFM_COLUMNS))


def bootstrap_sample(spark: SparkSession, source_dir: str) -> DataFrame:
    """200 identified workbook lines drawn with replacement, seed 42."""
    return _bootstrap(jobs.customer_lines(spark, _src(source_dir)), 200, 42)


# ------------------------------------------------------------- live feed

def latest_live_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The live-feed page: the 20 newest live lines, uncleaned."""
    return _latest(read_live(spark, _src(source_dir).live), 20)


def live_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number of live lines received, uncleaned."""
    return _live_count(read_live(spark, _src(source_dir).live))


def dashboard_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """One dashboard request after a refresh: the derived tables and the
    per-(day, country) revenue are rebuilt (the raw text is parsed once),
    then every panel for the default request (whole range, all countries,
    recent view) is served from those small tables; one JSON row per panel
    row."""
    src = _src(source_dir)
    out = scratch_path(spark, "dashboard")
    jobs.refresh_tables(spark, src, out)
    by_day_country = jobs.write_daily_by_country(spark, jobs.read_clean(spark, out), out)
    panels = jobs.dashboard_panels(
        by_day_country, read_table(spark, jobs.table_path(out, jobs.DAILY_TABLE), DAILY_SCHEMA),
        read_table(spark, jobs.table_path(out, jobs.RFM_TABLE), RFM_SCHEMA),
        read_live(spark, src.live), jobs.DashboardRequest())
    return jobs.dashboard_rows(panels)


def dashboard_request(spark: SparkSession, source_dir: str) -> DataFrame:
    """Germany since June 2011, answered from stored tables: every panel's figures."""
    src, out = _src(source_dir), scratch_path(spark, "dashboard")
    jobs.refresh_tables(spark, src, out)
    jobs.write_daily_by_country(spark, jobs.read_clean(spark, out), out)
    return jobs.dashboard_figures(spark, out, read_live(spark, src.live),
                                  jobs.DashboardRequest("2011-06-01", country="Germany"))


def repair_relanded_batches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily revenue with each live line counted once, and what was overstated."""
    src, out = _src(source_dir), scratch_path(spark, "repair")
    jobs.convert(spark, src, out)
    return upkeep.repair_relanded(spark, src, out, f"{out}/repaired")


# ------------------------------------------------- customers and products

def bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products that share at least 1% of all workbook invoices."""
    return baskets.bought_together(jobs.clean_lines(spark, _src(source_dir).without_live()))


def returns_with_sale(spark: SparkSession, source_dir: str) -> DataFrame:
    """Returned workbook lines with the sale they came from."""
    return returns.returns_with_sale(cleaning.typed_sheet_lines(jobs.sheets_of(spark, _src(source_dir))))


def kpi_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average daily revenue and invoice value per country with 95% intervals."""
    return intervals.country_kpi_intervals(jobs.clean_lines(spark, _src(source_dir).without_live()), seed=42)


def repeat_purchase_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's chance of buying again in the 90 days from 10 September 2011."""
    return repurchase.repurchase_scores(jobs.customer_lines(spark, _src(source_dir)), dt.datetime(2011, 9, 10), 90)


def active_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Different customers in the 91 days up to each day, from stored sketches."""
    src, out = _src(source_dir), scratch_path(spark, "active")
    daily = jobs.convert(spark, src, out)
    write_table(customers.customer_sketches(jobs.read_clean(spark, out)), f"{out}/customer_sketches")
    ranges = daily.select(F.date_sub("d", 90).alias("first"), F.col("d").alias("last"))
    return customers.active_customers(spark.read.parquet(f"{out}/customer_sketches"), ranges).select(
        F.col("last").alias("d"), "customers")


def rfm_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer metrics at each month's end: all months but the last are stored
    first, then the last is added."""
    out = scratch_path(spark, "history")
    lines = jobs.write_clean_by_month(spark, _src(source_dir).without_live(), f"{out}/lines").where(
        "CustomerID IS NOT NULL")
    last = lines.agg(F.max("month")).first()[0]
    upkeep.add_months(spark, lines.where(F.col("month") < last), out)
    upkeep.add_months(spark, lines.where(F.col("month") == last), out)
    return upkeep.rfm_history(spark, out)


def workbook_without_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """The workbook as one written table, lines that both sheets share counted once."""
    path = scratch_path(spark, "workbook")
    write_table(merge_sheets(union_sheets(spark, source_dir)), path)
    return read_sheet(spark, path)


def segment_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers who changed segment when the second sheet joined the workbook."""
    src, out = _src(source_dir), scratch_path(spark, "migration")
    upkeep.snapshot_segments(spark, RetailSource(src.sheets[:1], None), out, "first-sheet")
    upkeep.snapshot_segments(spark, src, out, "both-sheets")
    return upkeep.compare_snapshots(spark, out, "first-sheet", "both-sheets")


def customer_first_purchase(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and latest purchase of every identified customer."""
    return customers.first_purchases(jobs.customer_lines(spark, _src(source_dir)))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many customers of each monthly cohort come back, and their spend."""
    return customers.cohort_retention(jobs.customer_lines(spark, _src(source_dir)))


def product_net_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales, returns and net revenue per product, live lines included."""
    return revenue.product_net_sales(typed_lines(spark, source_dir))


def ordered_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """The written daily revenue and RFM tables, numbered in reading order."""
    src, out = _src(source_dir), scratch_path(spark, "ordered")
    daily = jobs.convert(spark, src, out).select(
        F.date_format("d", "yyyy-MM-dd").alias("id"), F.col("revenue").alias("amount"))
    spent = jobs.write_rfm(spark, src, out).select(
        F.col("CustomerID").alias("id"), F.col("Monetary").alias("amount"))
    ranked = [("daily_revenue", exact_positions(daily, ["id"])),
              ("rfm_segments", exact_positions(spent, [F.col("amount").desc(), "id"]))]
    first, second = (df.select(F.lit(name).alias("table"), "position", "id", "amount")
                     for name, df in ranked)
    return first.unionByName(second)
