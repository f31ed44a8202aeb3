"""Cleaning rules on a hand-built table (all rows invented for the test)."""

import datetime as dt
import decimal

from tests.conftest import live_frame, sheet_frame, ts
from tillroll.operators import cleaning, revenue, rfm
from tillroll.schemas import CLEAN_COLUMNS

D = decimal.Decimal

SHEET_ROWS = [
    # invoice, stock, description, quantity, invoice_date, price, customer, country
    ("1001", "A1", "MUG", "2", "2011-01-09 18:00:00", "2.50", "1", "UK"),
    ("1001", "A1", "MUG", "2", "2011-01-09 18:00:00", "2.50", "1", "UK"),        # kept twice
    ("C1002", "A1", "MUG", "-1", "2011-01-10 08:00:00", "2.50", "1", "UK"),      # return
    ("1003", "B2", "FREE", "1", "2011-01-10 09:00:00", "0", "2", "UK"),          # zero price
    ("1004", "C3", "BOX", "1", "2011-01-12 09:00:00", "4.00", None, "France"),   # anonymous
    ("1005", "C3", "BOX", "1", "not a date", "1.00", "2", "UK"),                 # bad date
    ("1006", "C3", "BOX", "abc", "2011-01-10 10:00:00", "1.00", "2", "UK"),      # bad quantity
    ("C1007", "D4", "PEN", "1", "01/10/2011 12:00", "3.00", "2.0", "UK"),        # C ignored
    ("1008", "D4", "PEN", "1", "2011-01-10 11:00:00", "NaN", "2", "UK"),         # NaN price
]
LIVE_ROWS = [("LIVE-1", "A1", "MUG", 3.0, ts("2024-01-05 10:00:00"), 1.0, "1.0", "UK",
              ts("2024-01-05 12:00:00"))]


def frames(spark):
    return sheet_frame(spark, SHEET_ROWS), live_frame(spark, LIVE_ROWS)


def test_clean_keeps_sales_only(spark):
    sheets, live = frames(spark)
    clean = cleaning.clean_transactions(sheets, live)
    assert clean.columns == CLEAN_COLUMNS
    got = sorted((r.InvoiceNo, r.line_total) for r in clean.collect())
    assert got == [("1001", D("5.0000000")), ("1001", D("5.0000000")),
                   ("1004", D("4.0000000")), ("C1007", D("3.0000000")),
                   ("LIVE-1", D("3.0000000"))]


def test_customer_lines_skip_anonymous_and_live(spark):
    sheets, _ = frames(spark)
    got = sorted((r.InvoiceNo, r.CustomerID) for r in
                 cleaning.customer_transactions(sheets).collect())
    assert got == [("1001", "1"), ("1001", "1"), ("C1007", "2")]


def test_daily_revenue(spark):
    sheets, live = frames(spark)
    daily = revenue.daily_revenue(cleaning.clean_transactions(sheets, live))
    got = {r.d: r.revenue for r in daily.collect()}
    assert got == {dt.date(2011, 1, 9): 10, dt.date(2011, 1, 10): 3,
                   dt.date(2011, 1, 12): 4, dt.date(2024, 1, 5): 3}


def test_anchor_and_metrics(spark):
    sheets, _ = frames(spark)
    lines = cleaning.customer_transactions(sheets)
    assert rfm.analysis_date(lines).first()[0] == dt.datetime(2011, 1, 11, 12)
    got = {r.CustomerID: (r.Recency, r.Frequency, r.Monetary)
           for r in rfm.rfm_metrics(lines).collect()}
    assert got == {"1": (1, 1, 10), "2": (1, 1, 3)}


def test_reject_reasons_account_for_every_line(spark):
    sheets, live = frames(spark)
    report = {(r.source, r.reason): r.lines
              for r in cleaning.reject_report(sheets, live).collect()}
    assert report == {("sheet", "nonpositive_quantity"): 1,
                      ("sheet", "nonpositive_price"): 1, ("sheet", "bad_date"): 1,
                      ("sheet", "bad_quantity"): 1, ("sheet", "bad_price"): 1}
    bad = cleaning.quarantine(sheets, live)
    clean = cleaning.clean_transactions(sheets, live)
    assert bad.count() + clean.count() == len(SHEET_ROWS) + len(LIVE_ROWS)
    assert {r.invoice for r in bad.collect()} == {"C1002", "1003", "1005", "1006", "1008"}


def test_typed_lines_keep_every_row(spark):
    sheets, live = frames(spark)
    typed = cleaning.typed_lines(sheets, live)
    assert typed.count() == len(SHEET_ROWS) + len(LIVE_ROWS)
    audit = revenue.ingest_audit(typed).first()
    assert audit.max_invoice_date == dt.datetime(2024, 1, 5, 10)
    assert audit.rows_since_2020 == 1


def test_duplicate_columns_keep_the_first(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int").toDF("a", "b", "a")
    out = cleaning.drop_duplicate_columns(df)
    assert out.columns == ["a", "b"]
    assert out.first() == (1, 2)


def test_result_does_not_depend_on_partitioning(spark):
    sheets, live = frames(spark)
    one = revenue.daily_revenue(cleaning.clean_transactions(sheets.coalesce(1), live))
    many = revenue.daily_revenue(cleaning.clean_transactions(
        sheets.repartition(7), live.repartition(3)))
    assert sorted(one.collect()) == sorted(many.collect())
