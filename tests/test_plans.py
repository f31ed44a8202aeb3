"""Shape of the physical plans: pruning, pushdown, no Python in the hot path,
and no single-task window over customers on the distributed path."""

import re

from tillroll.operators import cleaning, ranking, revenue, rfm
from tillroll.plans import jobs
from tillroll.sources import RetailSource


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_is_jvm_only_and_prunes_columns(spark, data_dir):
    src = RetailSource.in_folder(f"{data_dir}/sf0.001")
    text = plan(revenue.daily_revenue(jobs.clean_lines(spark, src)))
    assert "PythonUDF" not in text and "BatchEvalPython" not in text
    assert "ReadSchema: struct<quantity:string,invoice_date:string,price:string>" in \
        revenue.daily_revenue(jobs.clean_lines(spark, src))._jdf.queryExecution() \
        .simpleString()


def test_date_filter_reaches_the_scan_and_months_are_pruned(spark, data_dir, tmp_path):
    src = RetailSource.in_folder(f"{data_dir}/sf0.001")
    by_month = jobs.write_clean_by_month(spark, src, str(tmp_path / "m"))
    picked = revenue.lines_in_range(by_month, "2011-11-01", "2011-11-30", "France")
    text = picked._jdf.queryExecution().simpleString()
    assert "PartitionFilters: [isnotnull(month" in text
    assert "PushedFilters: [IsNotNull(InvoiceDate), IsNotNull(Country)" in text
    assert picked.count() == revenue.lines_in_range(
        jobs.clean_lines(spark, src), "2011-11-30", "2011-11-01", "France").count()


def test_ranking_range_partitions_the_customers(spark, monkeypatch):
    metrics = spark.range(1000).selectExpr("id AS Monetary", "STRING(id) AS CustomerID")
    cut = []
    monkeypatch.setattr(ranking, "cut_lineage", lambda df: cut.append(df) or df)
    text = plan(ranking.exact_positions(metrics, ["Monetary", "CustomerID"]))
    # the customers are dealt out by range; the only whole-table window sums
    # the row counts of the partitions
    assert "rangepartitioning(Monetary" in plan(cut[0])
    assert "row_number" not in text


def test_customer_aggregation_spreads_a_hot_customer(spark, data_dir):
    src = RetailSource.in_folder(f"{data_dir}/sf0.001")
    activity = rfm.customer_activity(cleaning.customer_transactions(jobs.sheets_of(spark, src)))
    text = plan(activity)
    # the lines are first summed up by (customer, invoice) in every scan task,
    # so a customer with many lines is no hot key of the shuffle
    assert re.search(r"HashAggregate\(keys=\[CustomerID#\d+, InvoiceNo#\d+\], functions=\[partial_", text)
