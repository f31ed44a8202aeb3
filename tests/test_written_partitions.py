"""Partitioned tables are written without sorting all rows first."""

from pyspark.sql import functions as F

from tillroll.sources import write_table


def test_rows_are_not_sorted_by_partition(spark, tmp_path):
    rows = spark.range(1000).withColumn("kind", F.col("id") % 3)
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    write_table(rows, str(tmp_path / "t"), ["kind"])
    runs = spark._jsparkSession.sharedState().statusStore().executionsList()
    plan = runs.apply(runs.size() - 1).physicalPlanDescription()
    assert "WriteFiles" in plan and "Sort" not in plan
    assert spark.read.parquet(str(tmp_path / "t")).groupBy("kind").count().orderBy("kind").collect() == [
        (0, 334), (1, 333), (2, 333)]
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before


def test_many_partitions_in_one_task_keep_all_rows(spark, tmp_path):
    rows = spark.range(0, 1000, 1, 1).withColumn("kind", F.col("id") % 50)
    write_table(rows, str(tmp_path / "t"), ["kind"])
    assert {r["count"] for r in spark.read.parquet(str(tmp_path / "t")).groupBy("kind").count().collect()} == {20}
