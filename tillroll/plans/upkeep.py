"""Jobs that bring stored tables up to date without rebuilding them.

* :func:`rebuild` and :func:`load_new_lines` keep the clean lines and the daily
  revenue current as files land in the live table.  Every run is a numbered load::

      transactions_clean/source=live/load=3/    clean lines of load 3
      daily_revenue_by_load/load=3/             revenue per day and country in them
      landed_files/load=3/                      the files that load 3 has read
      daily_revenue/                            the sum over all loads

  A load that fails is repeated under its number and replaces what it had
  written, so no line counts twice.
* :func:`repair_relanded` takes out live lines that landed more than once.
* :func:`add_months` extends the customers' monthly history by new months.
* :func:`snapshot_segments` keeps the customer segments of each refresh.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

from tillroll.operators import cleaning, customers, revenue, rfm
from tillroll.plans import jobs
from tillroll.schemas import (CLEAN_COLUMNS, DAILY_SCHEMA, LIVE_SCHEMA, REVENUE_TYPE,
                              RFM_SCHEMA)
from tillroll.sources import RetailSource, open_partitions, read_live, read_optional, read_table, write_table

LOAD_TOTALS_TABLE = "daily_revenue_by_load"
FILES_TABLE = "landed_files"
SNAPSHOTS_TABLE = "rfm_snapshots"
INVOICES_TABLE = "customer_invoices"
MONTHS_TABLE = "customer_months"

_LOAD = StructField("load", IntegerType())
LOAD_TOTALS_SCHEMA = StructType(jobs.DAILY_COUNTRY_SCHEMA.fields + [_LOAD])
FILES_SCHEMA = StructType([StructField("path", StringType()), _LOAD])
INVOICES_SCHEMA = StructType([StructField("CustomerID", StringType()), StructField("InvoiceNo", StringType()),
                              StructField("month", DateType())])
MONTHS_SCHEMA = StructType([
    StructField("CustomerID", StringType()), StructField("last_purchase", TimestampNTZType()),
    StructField("invoices", LongType()), StructField("spent", REVENUE_TYPE), StructField("month", DateType())])


# ------------------------------------------------------ incremental refresh

def _write_load(df: DataFrame, path: str, *partition_by: str) -> None:
    """Replace only the partitions that ``df`` has rows for."""
    with open_partitions(df.sparkSession):
        (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_by).parquet(path))


def rebuild(spark: SparkSession, src: RetailSource, out_dir: str) -> None:
    """Build all derived tables anew: the workbook as load 0, then everything
    in the live table as load 1.  Earlier loads are folded into these."""
    jobs.refresh_tables(spark, src.without_live(), out_dir)
    totals = revenue.daily_country_totals(jobs.read_clean(spark, out_dir))
    write_table(totals.withColumn("load", F.lit(0)), jobs.table_path(out_dir, LOAD_TOTALS_TABLE), ["load"])
    write_table(spark.createDataFrame([("", 0)], FILES_SCHEMA), jobs.table_path(out_dir, FILES_TABLE), ["load"])
    load_new_lines(spark, src, out_dir)


def load_new_lines(spark: SparkSession, src: RetailSource, out_dir: str) -> int | None:
    """Add the live files that no load has read yet to the stored clean lines and
    daily revenue; returns the load's number, or None if nothing has landed.

    Neither the workbook nor files of earlier loads are opened.  Files must
    not change once they have landed.
    """
    clean_path, totals_path, files_path, daily_path = (jobs.table_path(out_dir, t) for t in (
        jobs.CLEAN_TABLE, LOAD_TOTALS_TABLE, FILES_TABLE, jobs.DAILY_TABLE))
    read = read_table(spark, files_path, FILES_SCHEMA).collect()
    new = sorted(set(map(unquote, read_live(spark, src.live).inputFiles())) - {r.path for r in read})
    if not new:
        return None
    load = 1 + max(r.load for r in read)
    lines = cleaning.clean_typed(cleaning.typed_live_lines(spark.read.schema(LIVE_SCHEMA).parquet(*new)))
    _write_load(lines.select(*CLEAN_COLUMNS, "source", F.lit(load).alias("load")), clean_path, "source", "load")
    added = read_table(spark, clean_path, jobs.CLEAN_SOURCE_SCHEMA).where(
        (F.col("source") == "live") & (F.col("load") == load))
    _write_load(revenue.daily_country_totals(added).withColumn("load", F.lit(load)), totals_path, "load")
    totals = read_table(spark, totals_path, LOAD_TOTALS_SCHEMA)
    write_table(totals.groupBy("d").agg(F.sum("revenue").cast(REVENUE_TYPE).alias("revenue")), daily_path)
    _write_load(spark.createDataFrame([(path, load) for path in new], FILES_SCHEMA), files_path, "load")
    return load


def daily_with_added(spark: SparkSession, out_dir: str, load: int | None) -> DataFrame:
    """The stored daily revenue, and how much of it ``load`` has added."""
    totals = read_table(spark, jobs.table_path(out_dir, LOAD_TOTALS_TABLE), LOAD_TOTALS_SCHEMA)
    added = totals.where(F.col("load") == F.lit(load)).groupBy("d").agg(F.sum("revenue").alias("added"))
    daily = read_table(spark, jobs.table_path(out_dir, jobs.DAILY_TABLE), DAILY_SCHEMA)
    return daily.join(added, "d", "left").select(
        "d", "revenue", F.coalesce("added", F.lit(0)).cast(REVENUE_TYPE).alias("added"))


# ------------------------------------------------------- re-landed batches

def repair_relanded(spark: SparkSession, src: RetailSource, out_dir: str, repaired_dir: str) -> DataFrame:
    """Keep each live line once, however often its batch landed, and correct the
    daily revenue stored in ``out_dir`` by what the surplus copies had added.

    Lines are the same if all their columns are, the landing time included.  Both
    repaired tables go to ``repaired_dir``: ``live_lines`` notes in ``copies``
    how often each line was there, ``daily_revenue`` by how much each day was
    ``overstated``.  Returns the latter.
    """
    live_path, daily_path = (jobs.table_path(repaired_dir, t) for t in ("live_lines", jobs.DAILY_TABLE))
    live = read_live(spark, src.live)
    write_table(live.groupBy(*live.columns).agg(F.count(F.lit(1)).alias("copies")), live_path)
    counted = read_table(spark, live_path, StructType(LIVE_SCHEMA.fields + [StructField("copies", LongType())]))
    surplus = counted.where("copies > 1").withColumn("copy", F.explode(F.sequence(F.lit(2), "copies")))
    overstated = revenue.daily_revenue(cleaning.clean_typed(cleaning.typed_live_lines(surplus)))
    daily = read_table(spark, jobs.table_path(out_dir, jobs.DAILY_TABLE), DAILY_SCHEMA)
    over = F.coalesce("over", F.lit(0)).cast(REVENUE_TYPE)
    write_table(daily.join(overstated.withColumnRenamed("revenue", "over"), "d", "left").select(
        "d", (F.col("revenue") - over).cast(REVENUE_TYPE).alias("revenue"), over.alias("overstated")), daily_path)
    return read_table(spark, daily_path, StructType(
        DAILY_SCHEMA.fields + [StructField("overstated", REVENUE_TYPE)]))


# ---------------------------------------------------------- monthly history

def add_months(spark: SparkSession, lines: DataFrame, out_dir: str) -> None:
    """Store what one or more new months add to each customer's record.

    ``lines`` are the identified sale lines of these months.  Lines of earlier
    months aren't read again: ``customer_invoices`` tells which invoices were
    counted before, ``customer_months`` holds the sums.  Adding a month again
    replaces it; later months then have to be added again, too.
    """
    first = lines.agg(F.min(customers.month_of(F.col("InvoiceDate")))).first()[0]
    if first is None:
        return
    invoices, months = jobs.table_path(out_dir, INVOICES_TABLE), jobs.table_path(out_dir, MONTHS_TABLE)
    counted = read_optional(spark, invoices, INVOICES_SCHEMA).where(F.col("month") < F.lit(first))
    new = customers.first_invoices(lines).join(counted, ["CustomerID", "InvoiceNo"], "left_anti")
    _write_load(new.hint("rebalance", "month"), invoices, "month")
    new = read_table(spark, invoices, INVOICES_SCHEMA).where(F.col("month") >= F.lit(first))
    _write_load(customers.monthly_activity(lines, new).hint("rebalance", "month"), months, "month")


def rfm_history(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every customer's metrics at the end of each month stored by :func:`add_months`."""
    return customers.rfm_at_month_ends(read_table(spark, jobs.table_path(out_dir, MONTHS_TABLE), MONTHS_SCHEMA))


# ------------------------------------------------------- segment snapshots

def snapshot_segments(spark: SparkSession, src: RetailSource, out_dir: str, refresh: str) -> DataFrame:
    """Compute the RFM table and keep it under the name ``refresh``, next to those
    of other refreshes."""
    lines = jobs.customer_lines(spark, src)
    path = f"{jobs.table_path(out_dir, SNAPSHOTS_TABLE)}/refresh={refresh}"
    write_table(rfm.rfm_segments(lines), path)
    return read_table(spark, path, RFM_SCHEMA)


def compare_snapshots(spark: SparkSession, out_dir: str, earlier: str, later: str) -> DataFrame:
    """Customers whose segment differs between two kept refreshes."""
    path = jobs.table_path(out_dir, SNAPSHOTS_TABLE)
    old, new = (read_table(spark, f"{path}/refresh={name}", RFM_SCHEMA) for name in (earlier, later))
    return rfm.segment_changes(old, new)
