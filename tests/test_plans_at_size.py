"""Plans that keep their cost in proportion to the input."""

from pyspark.sql import functions as F

from tillroll.functions.calendar import invoice_month
from tillroll.operators.baskets import bought_together
from tillroll.operators.clustering import cluster
from tillroll.operators.customers import customer_sketches
from tillroll.operators.sampling import bootstrap_sample
from tillroll.sources import merge_sheets
from tillroll.schemas import CLEAN_SCHEMA, SHEET_SCHEMA


def plan_of(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_only_lines_of_days_in_several_sheets_are_compared(spark):
    sheet = spark.createDataFrame([("1",) * 8], SHEET_SCHEMA)
    sheets = sheet.selectExpr("*", "0 AS sheet").union(sheet.selectExpr("*", "1 AS sheet"))
    assert "LeftAnti" in plan_of(merge_sheets(sheets)) and merge_sheets(sheets).count() == 1


def test_clustering_looks_quantiles_up_without_arrays(spark):
    rows = spark.range(1000).selectExpr("id % 37 AS a", "id AS b")
    found = cluster(rows, [rows.a, rows.b])
    assert "lambda" not in plan_of(found) and sorted(found.collect()) == sorted(rows.collect())


def test_repeats_are_gone_before_customers_are_sketched(spark):
    lines = spark.createDataFrame([], CLEAN_SCHEMA)
    lines = lines.union(spark.range(9).selectExpr(*[f"CAST(NULL AS {f.dataType.simpleString()})" for f in CLEAN_SCHEMA]))
    plan = plan_of(customer_sketches(lines.fillna("1", ["CustomerID"])))
    assert "Aggregate [d" in plan and ", CustomerID" in plan.split("Aggregate [d", 2)[2].split("]")[0]


def test_products_are_paired_without_comparing_texts(spark):
    rows = [(i, p) for i in range(3) for p in "abc"]
    found = bought_together(spark.createDataFrame(rows, "InvoiceNo int, StockCode string"))
    assert "lambda" not in plan_of(found) and found.count() == 6


def test_months_of_ordinary_years_are_not_formatted(spark):
    times = ["0000-01-31", "0987-10-01", "2011-09-30 23:59:59", "9999-12-31", "+10000-02-01", "-0001-03-01", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "i int, t string").select(
        "i", F.col("t").cast("timestamp_ntz").alias("t"))
    found = rows.select("i", invoice_month(rows.t).alias("month"))
    assert "ELSE format_string" in plan_of(found)
    formatted = rows.select("i", F.format_string("%04d-%02d", F.year("t"), F.month("t")))
    assert sorted(found.collect()) == sorted(formatted.collect())
    assert [r.month for r in sorted(found.collect())][:4] == ["0000-01", "0987-10", "2011-09", "9999-12"]


def test_rows_are_not_shuffled_to_find_those_drawn(spark):
    found = bootstrap_sample(spark.range(1000), 20, 1)
    semi = [line for line in plan_of(found).splitlines() if "LeftSemi" in line]
    assert semi and all("strategy=broadcast" in line for line in semi) and found.count() == 20
