"""The dashboard request equals the standalone queries it repeats (round
trip through the JSON rows), on the sf0.001 data set."""

import datetime as dt
import decimal
import json

from tillroll.plans import catalog


def as_json_values(df):
    out = []
    for row in df.collect():
        values = []
        for v in row:
            if isinstance(v, decimal.Decimal):
                v = float(v)
            elif isinstance(v, (dt.datetime, dt.date)):
                v = v.isoformat()
            values.append(v)
        out.append(values)
    return out


def test_panels_equal_their_queries(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = catalog.dashboard_refresh(spark, folder).collect()
    panels = {}
    for r in rows:
        panels.setdefault(r.panel, []).append(json.loads(r.row))

    def same(panel, df):
        got = sorted(json.dumps([_norm(v) for v in d.values()]) for d in panels[panel])
        want = sorted(json.dumps([_norm(v) for v in vs]) for vs in as_json_values(df))
        assert got == want, panel

    same("historical_trend", catalog.historical_trend(spark, folder))
    same("live_trend", catalog.live_trend(spark, folder))
    same("top_countries", catalog.top_countries(spark, folder))
    same("segment_counts", catalog.segment_counts(spark, folder))
    same("top_customers", catalog.top_customers(spark, folder))
    same("live_count", catalog.live_count(spark, folder))
    same("latest_live_lines", catalog.latest_live_lines(spark, folder))
    from tillroll.operators import revenue
    from tillroll.plans import jobs
    from tillroll.sources import RetailSource
    clean = jobs.clean_lines(spark, RetailSource.in_folder(folder))
    same("kpis", revenue.revenue_kpis_from_lines(clean, None, None, None, 90))
    assert panels["kpis"][0]["days"] <= 91


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, str):
        try:
            if v.replace(".", "", 1).lstrip("-").isdigit():
                return round(float(v), 6)
            text = v.replace("T", " ")
            return text[:-4] if text.endswith(".000") else text
        except ValueError:
            return v
    return v
