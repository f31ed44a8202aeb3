"""Table reads and writes, and the end-to-end jobs over the smoke data set."""

import os

from pyspark.sql import functions as F

from tillroll.operators import revenue
from tillroll.plans import jobs
from tillroll.schemas import CLEAN_SCHEMA, LIVE_SCHEMA, SHEET_SCHEMA
from tillroll.sources import (RetailSource, live_as_raw, read_live, read_optional,
                              union_sheets)


def test_missing_live_table_reads_empty(spark, tmp_path):
    live = read_live(spark, str(tmp_path / "not-there"))
    assert live.count() == 0 and live.schema == LIVE_SCHEMA
    assert read_optional(spark, None, CLEAN_SCHEMA).count() == 0


def test_union_by_name_fills_missing_columns(spark, tmp_path):
    a = spark.createDataFrame([("1", "A")], "invoice string, stock_code string")
    b = spark.createDataFrame([("X", "2", "B")], "country string, invoice string, stock_code string")
    a.write.parquet(str(tmp_path / "a"))
    b.write.parquet(str(tmp_path / "b"))
    out = union_sheets(spark, [str(tmp_path / "a"), str(tmp_path / "b")]).collect()
    assert sorted((r.invoice, r.country, r.sheet) for r in out) == [("1", None, 0), ("2", "X", 1)]


def test_live_as_raw_keeps_eight_columns(spark, data_dir):
    live = read_live(spark, f"{data_dir}/sf0.001/live_lines.parquet")
    raw = live_as_raw(live)
    assert raw.columns == SHEET_SCHEMA.fieldNames()
    assert raw.count() == live.count()


def test_refresh_writes_three_tables(spark, data_dir, tmp_path):
    src = RetailSource.in_folder(f"{data_dir}/sf0.001")
    report = {r.table: r.rows for r in jobs.refresh_tables(spark, src, str(tmp_path)).collect()}
    clean = jobs.clean_lines(spark, src)
    assert report["transactions_clean"] == clean.count()
    assert report["daily_revenue"] == revenue.daily_revenue(clean).count()
    customers = jobs.customer_lines(spark, src).select("CustomerID").distinct().count()
    assert report["rfm_segments"] == customers
    assert sorted(os.listdir(tmp_path)) == ["daily_revenue", "rfm_segments",
                                            "transactions_clean"]


def test_daily_totals_add_up_to_total_revenue(spark, data_dir):
    clean = jobs.clean_lines(spark, RetailSource.in_folder(f"{data_dir}/sf0.001"))
    total = revenue.total_revenue(clean).first()[0]
    assert revenue.daily_revenue(clean).agg(F.sum("revenue")).first()[0] == total
    by_country = revenue.daily_revenue_by_country(clean).agg(F.sum("revenue")).first()[0]
    no_country = clean.where(F.col("Country").isNull()).agg(F.sum("line_total")).first()[0]
    assert by_country + (no_country or 0) == total


def test_month_partitions_round_trip(spark, data_dir, tmp_path):
    src = RetailSource.in_folder(f"{data_dir}/sf0.001")
    back = jobs.write_clean_by_month(spark, src, str(tmp_path / "by_month"))
    clean = jobs.clean_lines(spark, src)
    assert back.count() == clean.count()
    assert back.drop("month").exceptAll(clean).count() == 0
    months = {p.split("=")[1] for p in os.listdir(tmp_path / "by_month") if "=" in p}
    assert "2010-12" in months


def test_rfm_never_reads_live_rows(spark, data_dir, tmp_path):
    src = RetailSource.in_folder(f"{data_dir}/sf0.001")
    with_live = jobs.write_rfm(spark, src, str(tmp_path / "a")).collect()
    without = jobs.write_rfm(spark, src.without_live(), str(tmp_path / "b")).collect()
    assert sorted(with_live) == sorted(without)


def test_dashboard_panels(spark, data_dir, tmp_path):
    src = RetailSource.in_folder(f"{data_dir}/sf0.001")
    clean = jobs.clean_lines(spark, src)
    panels = jobs.dashboard_panels(revenue.daily_country_totals(clean), revenue.daily_revenue(clean),
                                   jobs.write_rfm(spark, src, str(tmp_path)),
                                   read_live(spark, src.live),
                                   jobs.DashboardRequest(country="Germany"))
    assert panels["kpis"].count() == 1
    assert panels["top_countries"].count() <= 1
    assert panels["latest_live_lines"].count() == 20
    assert jobs.dashboard_rows(panels).select("panel").distinct().count() == len(panels)
