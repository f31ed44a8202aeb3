"""Results do not depend on how the input is partitioned or ordered."""

import pytest
from pyspark.sql import functions as F

from tillroll.operators import cleaning, revenue, rfm
from tillroll.plans import jobs
from tillroll.sources import RetailSource


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    src = RetailSource.in_folder(f"{data_dir}/sf0.001")
    return jobs.sheets_of(spark, src), jobs.live_of(spark, src)


def layouts(sheets, live):
    yield sheets, live
    yield sheets.repartition(7), live.repartition(2)
    yield sheets.orderBy(F.rand(3)).coalesce(3), live.orderBy(F.rand(4))


def test_rfm_is_layout_free(inputs):
    results = []
    for s, _live in layouts(*inputs):
        lines = cleaning.customer_transactions(s)
        results.append(sorted(rfm.rfm_segments(lines).collect()))
    assert all(r == results[0] for r in results)


def test_revenue_results_are_layout_free(inputs):
    seen = []
    for s, live in layouts(*inputs):
        clean = cleaning.clean_transactions(s, live)
        daily = revenue.daily_revenue(clean)
        seen.append((
            sorted(revenue.historical_trend(daily).collect()),
            sorted(revenue.live_trend(daily).collect()),
            revenue.revenue_kpis_from_lines(clean, "2010-06-01", "2011-09-30",
                                            "United Kingdom", 90).collect(),
            revenue.top_countries(clean).collect(),
            sorted(revenue.country_list(clean).collect())))
    assert all(x == seen[0] for x in seen)
