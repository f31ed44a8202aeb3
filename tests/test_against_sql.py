"""Each catalog query equals its plain-SQL statement, run by DuckDB over the
same Parquet files (row order ignored)."""

import datetime as dt
import decimal
import math

import duckdb
import pytest

from tillroll.plans import catalog
from tillroll.plans import sql_equivalents as sql

PAIRS = {
    "union_sheets": sql.UNION_SHEETS_SQL, "live_as_raw": sql.LIVE_AS_RAW_SQL,
    "typed_lines": sql.TYPED_LINES_SQL, "clean_transactions": sql.CLEAN_TRANSACTIONS_SQL,
    "clean_without_live": sql.CLEAN_WITHOUT_LIVE_SQL,
    "clean_transactions_by_month": sql.CLEAN_TRANSACTIONS_BY_MONTH_SQL,
    "customer_transactions": sql.CUSTOMER_TRANSACTIONS_SQL,
    "ingest_audit": sql.INGEST_AUDIT_SQL, "reject_report": sql.REJECT_REPORT_SQL,
    "quarantine_bad_lines": sql.QUARANTINE_BAD_LINES_SQL,
    "build_daily_revenue": sql.DAILY_REVENUE_SQL,
    "live_daily_revenue": sql.LIVE_DAILY_REVENUE_SQL,
    "daily_revenue_by_source": sql.DAILY_REVENUE_BY_SOURCE_SQL,
    "refresh_tables": sql.REFRESH_TABLES_SQL, "last_days": sql.LAST_DAYS_SQL,
    "revenue_by_country": sql.REVENUE_BY_COUNTRY_SQL,
    "daily_revenue_by_country": sql.DAILY_REVENUE_BY_COUNTRY_SQL,
    "country_list": sql.COUNTRY_LIST_SQL, "date_bounds": sql.DATE_BOUNDS_SQL,
    "peak_day": sql.PEAK_DAY_SQL, "historical_trend": sql.HISTORICAL_TREND_SQL,
    "live_trend": sql.LIVE_TREND_SQL, "recent_daily_window": sql.RECENT_DAILY_WINDOW_SQL,
    "top_countries": sql.TOP_COUNTRIES_SQL,
    "top_countries_one_country": sql.TOP_COUNTRIES_ONE_COUNTRY_SQL,
    "lines_for_country_and_range": sql.LINES_FOR_COUNTRY_AND_RANGE_SQL,
    "clustered_lines_for_country_and_range": sql.LINES_FOR_COUNTRY_AND_RANGE_SQL,
    "revenue_kpis": sql.REVENUE_KPIS_SQL,
    "revenue_kpis_full_history": sql.REVENUE_KPIS_FULL_HISTORY_SQL,
    "revenue_kpis_all_countries": sql.REVENUE_KPIS_ALL_COUNTRIES_SQL,
    "analysis_date": sql.ANALYSIS_DATE_SQL, "rfm_metrics": sql.RFM_METRICS_SQL,
    "recency_scores": sql.RECENCY_SCORES_SQL, "frequency_scores": sql.FREQUENCY_SCORES_SQL,
    "monetary_scores": sql.MONETARY_SCORES_SQL, "monetary_rank": sql.MONETARY_RANK_SQL,
    "rfm_segments": sql.RFM_SEGMENTS_SQL, "segment_counts": sql.SEGMENT_COUNTS_SQL,
    "top_customers": sql.TOP_CUSTOMERS_SQL, "rfm_preview": sql.RFM_PREVIEW_SQL,
    "segment_revenue": sql.SEGMENT_REVENUE_SQL, "rfm_score_counts": sql.RFM_SCORE_COUNTS_SQL,
    "customer_first_purchase": sql.CUSTOMER_FIRST_PURCHASE_SQL,
    "cohort_retention": sql.COHORT_RETENTION_SQL, "ordered_tables": sql.ORDERED_TABLES_SQL,
    "dashboard_request": sql.DASHBOARD_REQUEST_SQL, "bought_together": sql.BOUGHT_TOGETHER_SQL,
    "repair_relanded_batches": sql.REPAIR_RELANDED_BATCHES_SQL,
    "segment_migration": sql.SEGMENT_MIGRATION_SQL, "rfm_history": sql.RFM_HISTORY_SQL,
    "returns_with_sale": sql.RETURNS_WITH_SALE_SQL,
    "workbook_without_overlap": sql.WORKBOOK_WITHOUT_OVERLAP_SQL,
    "live_count": sql.LIVE_COUNT_SQL, "latest_live_lines": sql.LATEST_LIVE_LINES_SQL,
}
ODD = ["typed_lines", "clean_transactions", "customer_transactions", "reject_report",
       "quarantine_bad_lines", "build_daily_revenue", "rfm_segments", "revenue_kpis",
       "latest_live_lines", "country_list", "ingest_audit", "dashboard_request", "bought_together",
       "repair_relanded_batches", "segment_migration", "rfm_history", "returns_with_sale",
       "workbook_without_overlap"]
TABLES = ("sheet_2009_2010", "sheet_2010_2011", "live_lines")


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v != 0 else "0"
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return str(v)
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def canon(rows):
    return sorted((tuple(norm(v) for v in r) for r in rows),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


def duck_rows(folder, statement):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(statement)
    return [d[0] for d in cur.description], cur.fetchall()


def check(spark, folder, name):
    df = getattr(catalog, name)(spark, folder)
    cols, want = duck_rows(folder, PAIRS[name])
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert canon(df.collect()) == canon(want)


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_smoke_data(spark, data_dir, name):
    check(spark, f"{data_dir}/sf0.001", name)


@pytest.mark.parametrize("name", ODD)
def test_odd_data(spark, data_dir, name):
    check(spark, f"{data_dir}/odd", name)


@pytest.mark.parametrize("name", ["rfm_segments", "clean_transactions_by_month",
                                  "historical_trend", "analysis_date"])
def test_results_ignore_the_session_time_zone(spark, data_dir, name):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        check(spark, f"{data_dir}/sf0.001", name)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
