"""Trends, KPIs and their filter scopes (days and lines invented for the test)."""

import datetime as dt
import decimal

from tests.conftest import sheet_frame
from tillroll.operators import cleaning, revenue

D = decimal.Decimal
DAYS = [("2011-01-01", 70), ("2011-01-05", 10), ("2011-01-06", 20), ("2011-01-07", 30),
        ("2011-01-10", 40), ("2011-01-11", 50), ("2011-01-15", 60), ("2011-01-20", 70)]


def daily_frame(spark, days=DAYS):
    return spark.createDataFrame([(dt.date.fromisoformat(d), D(v)) for d, v in days],
                                 "d date, revenue decimal(37,7)")


def test_historical_trend_needs_seven_rows(spark):
    got = [(r.d.isoformat(), r["7d_avg"]) for r in
           revenue.historical_trend(daily_frame(spark)).orderBy("d").collect()]
    assert [v for _, v in got] == [None] * 6 + [40.0, 40.0]


def test_live_trend_uses_partial_windows(spark):
    got = {r.d.isoformat(): r["7d_avg"] for r in
           revenue.live_trend(daily_frame(spark), 14).collect()}
    assert got == {"2011-01-06": 20.0, "2011-01-07": 25.0, "2011-01-10": 30.0,
                   "2011-01-11": 35.0, "2011-01-15": 40.0, "2011-01-20": 45.0}


def test_peak_day_prefers_the_earliest_tie(spark):
    peak = revenue.peak_day(daily_frame(spark)).first()
    assert peak.peak_day == dt.date(2011, 1, 1)
    summary = revenue.day_summary(daily_frame(spark)).first()
    assert summary.avg_daily_revenue == 43.75 and summary.days == 8


def test_empty_inputs(spark):
    empty = daily_frame(spark, [])
    assert revenue.peak_day(empty).first() == (None, None)
    summary = revenue.day_summary(empty).first()
    assert (summary.avg_daily_revenue, summary.peak_day, summary.days) == (0.0, None, 0)


def lines(spark):
    rows = [  # invoice, stock, description, qty, time, price, customer, country
        ("1", "A", "X", "1", "2011-03-01 10:00:00", "5", "1", "UK"),
        ("2", "A", "X", "1", "2011-03-31 23:59:00", "7", "1", "UK"),   # last minute of the range
        ("3", "A", "X", "1", "2011-03-15 10:00:00", "11", "2", "France"),
        ("4", "A", "X", "1", "2011-04-01 00:00:00", "13", "2", "UK"),  # day after the range
        ("5", "A", "X", "1", "2010-12-01 00:00:00", "17", "2", "UK"),
        ("6", "A", "X", "1", "2010-11-30 00:00:00", "19", "3", None)]
    return cleaning.clean_transactions(sheet_frame(spark, rows))


def test_kpi_scopes(spark):
    clean = lines(spark)
    row = revenue.revenue_kpis_from_lines(clean, "2011-03-31", "2011-03-01", "UK", 90).first()
    assert row.total_revenue == 12           # UK only, reversed range swapped
    assert row.days == 3                     # every country counts for the days
    assert row.peak_day == dt.date(2011, 3, 15)
    assert abs(row.avg_daily_revenue - 23 / 3) < 1e-12
    none = revenue.revenue_kpis_from_lines(clean, "2005-01-01", "2005-02-01", None, 90).first()
    assert (none.total_revenue, none.avg_daily_revenue, none.peak_day, none.days) == \
        (0, 0.0, None, 0)


def test_recent_view_keeps_91_dates(spark):
    days = [(dt.date(2011, 1, 1) + dt.timedelta(days=i)).isoformat() for i in range(120)]
    daily = daily_frame(spark, [(d, 1) for d in days])
    kept = revenue.recent_view(daily, "2011-01-01", "2011-12-31", 90)
    assert kept.count() == 91
    first = kept.agg({"d": "min"}).first()[0]
    assert first == dt.date(2011, 1, 1) + dt.timedelta(days=119 - 90)


def test_country_views(spark):
    clean = lines(spark)
    assert [(r.position, r.Country) for r in revenue.country_list(clean).collect()] == \
        [(1, "France"), (2, "UK")]
    top = revenue.top_countries(clean, 5).collect()
    assert [(r.rank, r.Country) for r in top] == [(1, "UK"), (2, "France")]
    every = {r.Country: r.total_revenue for r in
             revenue.revenue_for_every_country(clean, "2011-04-01", "2011-12-31").collect()}
    assert every == {"UK": 13, "France": 0}
    one = revenue.country_revenue_in_range(clean, "France", "2011-01-01", "2011-12-31").collect()
    assert [(r.Country, r.revenue) for r in one] == [("France", 11)]
    by_day = revenue.daily_revenue_by_country(clean)
    assert by_day.count() == 5


def test_kpis_from_the_daily_pre_aggregates(spark):
    clean = lines(spark)
    by_day_country = revenue.daily_country_totals(clean)
    daily = revenue.daily_revenue(clean)
    for args in (("2011-03-31", "2011-03-01", "UK", 90), (None, None, None, 90),
                 ("2010-01-01", "2011-12-31", None, None), ("2010-11-01", "2010-12-31", "UK", 90)):
        assert revenue.revenue_kpis_from_daily(by_day_country, daily, *args).collect() == \
            revenue.revenue_kpis_from_lines(clean, *args).collect(), args
    assert revenue.top_countries_from_daily(by_day_country).collect() == \
        revenue.top_countries(clean).collect()


def test_each_bound_of_a_range_can_be_left_open(spark):
    clean = lines(spark)
    daily = revenue.daily_revenue(clean)
    by_country = revenue.daily_country_totals(clean)
    for start, end in (("2011-03-15", None), (None, "2010-12-01"), (None, None)):
        days = {r.d for r in daily.collect()}
        want = {d for d in days if (not start or str(d) >= start) and (not end or str(d) <= end)}
        assert {r.d for r in revenue.days_in_range(daily, start, end).collect()} == want
        got = revenue.lines_in_range(clean, start, end)
        assert {r.d for r in revenue.daily_revenue(got).collect()} == want
        total = revenue.total_revenue(got).first()[0]
        assert revenue.revenue_kpis_from_lines(clean, start, end).first().total_revenue == total
        assert revenue.revenue_kpis_from_daily(by_country, daily, start, end).first() \
            .total_revenue == total


def test_last_days_come_oldest_first(spark):
    daily = revenue.daily_revenue(lines(spark))
    days = [r.d for r in revenue.last_days(daily, 3).collect()]
    assert days == sorted(r.d for r in daily.collect())[-3:]


def test_product_net_sales_keep_returns_apart(spark):
    rows = [("1", "A", "MUG", "3", "2011-03-01 10:00:00", "2", "1", "UK"),
            ("C2", "A", None, "-1", "2011-03-02 10:00:00", "2", None, "UK"),
            ("3", "B", "CUP", "-5", "2011-03-02 10:00:00", "1.5", "1", "UK"),
            ("4", "B", "CUP", "-5", None, "1.5", "1", "UK"),
            ("5", "C", "JUG", "4", "2011-03-02 10:00:00", "0", "1", "UK")]
    typed = cleaning.typed_lines(sheet_frame(spark, rows))
    found = {r.StockCode: r[1:] for r in revenue.product_net_sales(typed).collect()}
    assert found == {"A": ("MUG", 3, 6, 1, 2, 4), "B": ("CUP", 0, 0, 5, 7.5, -7.5)}
