"""Revenue reporting over clean lines and the daily revenue table.

The daily table has one row per calendar day with sales, so windows over it
(rolling means, the recent view) are bounded by the length of the history,
not by the number of lines; those run in a single task on purpose.  Work over
lines (totals, per-country and per-day sums) is a partial aggregation
followed by one shuffle on the grouping key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import calendar_day, invoice_month, ntz_literal
from tillroll.operators.ranking import exact_positions
from tillroll.schemas import REVENUE_TYPE
from tillroll.session import cut_lineage

DateLike = dt.date | str


def _date(value: DateLike) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def ordered_range(start: DateLike | None,
                  end: DateLike | None) -> tuple[dt.date | None, dt.date | None]:
    """Both ends as dates, None where the range is open; reversed bounds are
    swapped."""
    a, b = (None if x is None else _date(x) for x in (start, end))
    return (b, a) if a and b and b < a else (a, b)


def _between(value: Column, low: Column | None, high: Column | None) -> Column:
    """``low <= value < high``, where a missing bound always holds."""
    cond = F.lit(True)
    if low is not None:
        cond = cond & (value >= low)
    return cond if high is None else cond & (value < high)


def _zero() -> Column:
    return F.lit(0).cast(REVENUE_TYPE)


# --------------------------------------------------------------- per day

def daily_revenue(clean: DataFrame) -> DataFrame:
    """Sum of ``line_total`` per calendar day; days without sales have no row."""
    return (clean.groupBy(calendar_day(F.col("InvoiceDate")).alias("d"))
            .agg(F.sum("line_total").alias("revenue")))


def daily_revenue_by_country(clean: DataFrame) -> DataFrame:
    """Revenue per (day, country) for lines with a country."""
    return (clean.where(F.col("Country").isNotNull())
            .groupBy(calendar_day(F.col("InvoiceDate")).alias("d"), "Country")
            .agg(F.sum("line_total").alias("revenue")))


def daily_country_totals(clean: DataFrame) -> DataFrame:
    """Revenue per (day, country) with lines lacking a country kept as a NULL
    country: summed over countries it gives the daily table exactly, which
    makes it a complete pre-aggregate for the dashboard's totals."""
    return (clean.groupBy(calendar_day(F.col("InvoiceDate")).alias("d"), "Country")
            .agg(F.sum("line_total").alias("revenue")))


def daily_revenue_by_source(typed_clean: DataFrame) -> DataFrame:
    """Revenue per (day, source) of clean lines that carry ``source``
    ('sheet' or 'live'): what the live feed adds to each day."""
    return (typed_clean.groupBy(calendar_day(F.col("InvoiceDate")).alias("d"), "source")
            .agg(F.sum("line_total").alias("revenue")))


def add_daily(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two daily tables: revenue of a shared day adds up, other days are
    kept as they are."""
    return (left.unionByName(right).groupBy("d")
            .agg(F.sum("revenue").cast(REVENUE_TYPE).alias("revenue")))


# --------------------------------------------------------- filters / slices

def lines_in_range(clean: DataFrame, start: DateLike | None, end: DateLike | None,
                   country: str | None = None) -> DataFrame:
    """Clean lines whose calendar day lies in [start, end] (``None``: open;
    reversed bounds are swapped), optionally of one country (exact,
    case-sensitive text).

    The predicate is on the bare timestamp (``>= start`` and ``< end + 1
    day``), so it reaches the Parquet scan; a table partitioned by ``month``
    also gets a month predicate, so whole months are skipped.
    """
    lo, hi = ordered_range(start, end)
    after = hi and hi + dt.timedelta(days=1)
    midnight = lambda d: d and ntz_literal(dt.datetime.combine(d, dt.time()))
    cond = _between(F.col("InvoiceDate"), midnight(lo), midnight(after))
    if "month" in clean.columns:
        if lo:
            cond = cond & (F.col("month") >= lo.strftime("%Y-%m"))
        if hi:
            cond = cond & (F.col("month") <= hi.strftime("%Y-%m"))
    return filter_country(clean.where(cond), country)


def filter_country(clean: DataFrame, country: str | None) -> DataFrame:
    """Lines of one country (exact, case-sensitive text); ``None`` keeps all."""
    return clean if country is None else clean.where(F.col("Country") == F.lit(country))


def days_in_range(daily: DataFrame, start: DateLike | None,
                  end: DateLike | None) -> DataFrame:
    """Daily rows with ``d`` in [start, end] (``None``: open; reversed bounds
    are swapped)."""
    lo, hi = ordered_range(start, end)
    return daily.where(_between(F.col("d"), lo and F.lit(lo),
                                hi and F.lit(hi + dt.timedelta(days=1))))


def before(daily: DataFrame, cutoff: DateLike) -> DataFrame:
    """Daily rows strictly before ``cutoff``."""
    return daily.where(F.col("d") < F.lit(_date(cutoff)))


def trailing_days(daily: DataFrame, days: int) -> DataFrame:
    """Daily rows with ``d >= last d - days``: a look-back of ``days + 1``
    calendar dates ending on the table's own last day (not today).

    The last day comes from a whole-table window: the daily table has one row
    per day, so that window is bounded by the history's length, and the
    table is computed once instead of again for a separate maximum.
    """
    last = F.max("d").over(Window.partitionBy())
    return (daily.withColumn("_last", last)
            .where(F.col("d") >= F.date_sub(F.col("_last"), days)).drop("_last"))


# ----------------------------------------------------------- aggregates

def total_revenue(clean: DataFrame) -> DataFrame:
    """One row: sum of ``line_total``, 0 on empty input."""
    return clean.agg(F.coalesce(F.sum("line_total"), _zero())
                     .alias("total_revenue"))


def revenue_by_country(clean: DataFrame) -> DataFrame:
    """Revenue per country; lines without a country are left out."""
    return (clean.where(F.col("Country").isNotNull()).groupBy("Country")
            .agg(F.sum("line_total").alias("revenue")))


def date_bounds(daily: DataFrame) -> DataFrame:
    """One row: first and last day with sales (both NULL when empty)."""
    return daily.agg(F.min("d").alias("first_day"), F.max("d").alias("last_day"))


def peak_day(daily: DataFrame) -> DataFrame:
    """One row: the day of highest revenue, the earliest on ties, and that
    revenue; both NULL on empty input."""
    best = F.min_by(F.struct(F.col("d"), F.col("revenue")),
                    F.struct(-F.col("revenue"), F.col("d")))
    return daily.agg(best.alias("best")).select(
        F.col("best.d").alias("peak_day"), F.col("best.revenue").alias("revenue"))


def day_summary(daily: DataFrame) -> DataFrame:
    """One row over a set of days: average daily revenue (0 when there are no
    days), peak day (earliest on ties, NULL when none) and the day count."""
    n = F.count(F.lit(1))
    return daily.agg(
        F.coalesce(F.sum("revenue").cast("double") / F.when(n > 0, n),
                   F.lit(0.0)).alias("avg_daily_revenue"),
        F.min_by(F.col("d"), F.struct(-F.col("revenue"), F.col("d")))
        .alias("peak_day"),
        n.alias("days"))


def country_list(clean: DataFrame) -> DataFrame:
    """Distinct non-NULL countries with their 1-based position in code-point
    order.  Country is free text, so the distinct values are materialized
    and numbered by the distributed ranking."""
    countries = cut_lineage(
        clean.where(F.col("Country").isNotNull()).select("Country").distinct())
    ranked = exact_positions(countries, ["Country"], "position")
    return ranked.select(F.col("position").cast("int").alias("position"), "Country")


def top_k(df: DataFrame, k: int, order: list[Column], rank: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` numbered 1..k.

    The limit runs as a distributed top-k (each task keeps its best ``k``),
    so only ``k`` rows per task ever move; the numbering then sees at most
    ``k`` rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int")
                       .alias(rank), *df.columns)


def top_countries(clean: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` countries with the highest revenue, ties by country text."""
    return top_k(revenue_by_country(clean), k,
                 [F.col("revenue").desc(), F.col("Country").asc()])


def last_days(daily: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` latest days of the daily table, oldest first."""
    return daily.orderBy(F.col("d").desc()).limit(n).orderBy("d")


def ingest_audit(typed: DataFrame, since_year: int = 2020) -> DataFrame:
    """One row over coerced lines before any filtering: the latest invoice
    time and the number of lines dated in ``since_year`` or later."""
    return typed.agg(
        F.max("InvoiceDate").alias("max_invoice_date"),
        F.count_if(F.year("InvoiceDate") >= since_year).alias("rows_since_2020"))


# ------------------------------------------------------------- trends

def rolling_mean(daily: DataFrame, rows: int = 7, min_periods: int | None = None,
                 name: str = "7d_avg") -> DataFrame:
    """Mean revenue of each day and the ``rows - 1`` days before it, counted
    in rows (a window reaches across days without sales).  With fewer than
    ``min_periods`` rows in the window the mean is NULL (default: ``rows``)."""
    need = rows if min_periods is None else min_periods
    w = Window.orderBy("d").rowsBetween(-(rows - 1), 0)
    count = F.count("revenue").over(w)
    mean = F.sum("revenue").over(w).cast("double") / count
    return daily.select("d", "revenue",
                        F.when(count >= need, mean).alias(name))


def historical_trend(daily: DataFrame, cutoff: DateLike = "2012-01-01") -> DataFrame:
    """Days before ``cutoff`` with a full 7-row rolling mean (NULL for the
    first 6 rows).  Later days never enter a window."""
    return rolling_mean(before(daily, cutoff), 7)


def live_trend(daily: DataFrame, days: int = 14) -> DataFrame:
    """The latest ``days + 1`` calendar dates of the daily table with a
    partial-window 7-row mean (never NULL)."""
    return rolling_mean(trailing_days(daily, days), 7, min_periods=1)


def recent_view(daily: DataFrame, start: DateLike | None, end: DateLike | None,
                recent_days: int | None = 90) -> DataFrame:
    """Days in [start, end]; with ``recent_days`` only those within that many
    days of the last day in the range (91 dates for 90)."""
    days = days_in_range(daily, start, end)
    return days if recent_days is None else trailing_days(days, recent_days)


def revenue_kpis_from_lines(clean: DataFrame, start: DateLike | None = None,
                            end: DateLike | None = None, country: str | None = None,
                            recent_days: int | None = 90) -> DataFrame:
    """Dashboard headline numbers from clean lines, each with its own scope.

    ``total_revenue`` follows the date range and the country; the average
    daily revenue, peak day and day count follow the date range and the
    recent view but never the country.  A missing bound leaves the range open.

    One aggregation per day gives both the day's revenue and the selected
    country's part of it; the date range then applies to both, the recent
    view only to the days (via a window over the per-day rows, which are
    bounded by the history's length), and a final aggregation yields the row.
    """
    picked = (F.col("line_total") if country is None else
              F.when(F.col("Country") == F.lit(country), F.col("line_total")))
    days = clean.groupBy(calendar_day(F.col("InvoiceDate")).alias("d")).agg(
        F.sum("line_total").alias("revenue"), F.sum(picked).alias("picked"))
    days = days_in_range(days, start, end)
    if recent_days is None:
        recent = F.lit(True)
    else:
        recent = F.col("d") >= F.date_sub(F.max("d").over(Window.partitionBy()), recent_days)
    days = days.withColumn("_recent", recent)
    n = F.count_if("_recent")
    in_view = F.col("_recent")
    return days.agg(
        F.coalesce(F.sum("picked"), _zero()).cast(REVENUE_TYPE).alias("total_revenue"),
        F.coalesce(F.sum(F.when(in_view, F.col("revenue"))).cast("double")
                   / F.when(n > 0, n), F.lit(0.0)).alias("avg_daily_revenue"),
        F.min_by(F.when(in_view, F.col("d")),
                 F.when(in_view, F.struct(-F.col("revenue"), F.col("d")))).alias("peak_day"),
        n.alias("days"))


def revenue_kpis_from_daily(by_day_country: DataFrame, daily: DataFrame,
                            start: DateLike | None = None, end: DateLike | None = None,
                            country: str | None = None,
                            recent_days: int | None = 90) -> DataFrame:
    """:func:`revenue_kpis_from_lines` from the pre-aggregated tables only: revenue per
    (day, country) for the total, the daily table for average, peak and
    days.  Both hold one row per day (and country), so a dashboard request
    never scans the lines."""
    picked = filter_country(days_in_range(by_day_country, start, end), country)
    days = recent_view(daily, start, end, recent_days)
    total = picked.agg(F.coalesce(F.sum("revenue"), _zero()).cast(REVENUE_TYPE)).scalar()
    return day_summary(days).select(
        total.alias("total_revenue"), "avg_daily_revenue", "peak_day", "days")


def top_countries_from_daily(by_day_country: DataFrame, start: DateLike | None = None,
                             end: DateLike | None = None, k: int = 5) -> DataFrame:
    """:func:`top_countries` from revenue per (day, country)."""
    picked = days_in_range(by_day_country, start, end).where(F.col("Country").isNotNull())
    per = picked.groupBy("Country").agg(F.sum("revenue").cast(REVENUE_TYPE).alias("revenue"))
    return top_k(per, k, [F.col("revenue").desc(), F.col("Country").asc()])


def revenue_for_every_country(clean: DataFrame, start: DateLike,
                              end: DateLike) -> DataFrame:
    """Total revenue in [start, end] for every country the filter offers
    (0 for a country without sales in the range)."""
    lo, hi = ordered_range(start, end)
    inside = calendar_day(F.col("InvoiceDate")).between(F.lit(lo), F.lit(hi))
    return (clean.where(F.col("Country").isNotNull()).groupBy("Country")
            .agg(F.coalesce(F.sum(F.when(inside, F.col("line_total"))), _zero())
                 .alias("total_revenue")))


def country_revenue_in_range(clean: DataFrame, country: str, start: DateLike,
                             end: DateLike) -> DataFrame:
    """The selected country's revenue in [start, end]; no row without sales."""
    return revenue_by_country(lines_in_range(clean, start, end, country))


def add_month(clean: DataFrame) -> DataFrame:
    """Add ``month`` ('YYYY-MM' of InvoiceDate), the partition key that lets
    date-range readers skip whole months."""
    return clean.withColumn("month", invoice_month(F.col("InvoiceDate")))


def product_net_sales(typed: DataFrame) -> DataFrame:
    """Sales, returns and net revenue per product over coerced lines.

    A return is a dated line with a negative quantity and a positive price.
    """
    sign = F.signum(F.col("Quantity").cast("double"))
    kept = typed.where(F.col("InvoiceDate").isNotNull() & (F.col("UnitPrice") > 0) & (sign != 0))
    amount = F.abs(F.col("Quantity") * F.col("UnitPrice"))

    def total(value: Column, direction: int, kind: str, name: str) -> Column:
        return F.coalesce(F.sum(F.when(sign == direction, value)), F.lit(0)).cast(kind).alias(name)

    units = F.abs(F.col("Quantity"))
    sums = kept.groupBy("StockCode").agg(
        F.max("Description").alias("Description"),
        total(units, 1, "decimal(22,3)", "units_sold"), total(amount, 1, "decimal(37,7)", "revenue"),
        total(units, -1, "decimal(22,3)", "units_returned"),
        total(amount, -1, "decimal(37,7)", "returned"))
    return sums.withColumn("net_revenue", (F.col("revenue") - F.col("returned")).cast(REVENUE_TYPE))
