"""Streaming queries over a landing folder of live-feed Parquet files.

Results that are kept current (all but the clean lines) are versioned tables; read
them with :func:`tillroll.streaming.latest_version`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from tillroll.functions import ntz_literal
from tillroll.operators import cleaning, revenue
from tillroll.operators.live import LATEST_COLUMNS, latest_order
from tillroll.schemas import CLEAN_COLUMNS, DAILY_SCHEMA, LIVE_SCHEMA, REVENUE_TYPE
from tillroll.sources import read_optional, read_table
from tillroll.streaming.versions import first_version, latest_version, publish_version


def live_stream(spark: SparkSession, landing: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Live rows as a stream: every new Parquet file in ``landing``."""
    reader = spark.readStream.schema(LIVE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def clean_live(stream: DataFrame) -> DataFrame:
    """Clean live lines (rules of transactions_clean), row by row."""
    return cleaning.clean_typed(cleaning.typed_live_lines(stream)).select(*CLEAN_COLUMNS)


def _trigger(writer, available_now: bool, interval: str | None):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "10 seconds")


def start_clean_live(spark: SparkSession, landing: str, out: str, checkpoint: str,
                     available_now: bool = True, interval: str | None = None,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append clean live lines to the Parquet table at ``out``.

    The file sink commits each micro-batch in its own log, so after a restart
    from ``checkpoint`` every clean line is in ``out`` exactly once (rows
    repeated in the input still appear as often as they occur).  ``out``
    must be this query's own folder: readers of ``out`` see only files the
    sink committed.
    """
    rows = clean_live(live_stream(spark, landing, max_files_per_trigger))
    writer = (rows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint))
    return _trigger(writer, available_now, interval).start(out)


def each_landed_once(lines: DataFrame, known: DataFrame) -> DataFrame:
    """Live lines without repeats and without those in ``known``; lines are the same
    if all columns are, the landing time included."""
    both = lines.withColumn("_known", F.lit(False)).unionByName(known.withColumn("_known", F.lit(True)))
    return (both.groupBy(*lines.columns).agg(F.max("_known").alias("_known"))
            .where(~F.col("_known")).drop("_known"))


def landed_at_times(table: DataFrame, times: DataFrame) -> DataFrame:
    """Lines in ``table``, which keeps them in its column ``landed``, that landed at
    any of ``times`` (column ``time``).

    Landing times are compared first, so that whole lines are read only from the
    files around the times that both have.
    """
    landed_at = F.col("landed.landed_at")

    def around(moments: DataFrame) -> DataFrame:
        first, last = moments.agg(F.min("time"), F.max("time")).first()
        if first is None:
            return table.where(landed_at.isNull())
        return table.where(landed_at.isNull() | landed_at.between(ntz_literal(first), ntz_literal(last)))

    def shared(part: DataFrame) -> DataFrame:
        return part.join(times, landed_at.eqNullSafe(F.col("time")), "left_semi")

    both = shared(around(times)).select(landed_at.alias("time"))
    return shared(around(both)).select("landed.*")


def start_deduplicated_live(spark: SparkSession, landing: str, out: str, checkpoint: str,
                            available_now: bool = True, interval: str | None = None,
                            max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append clean live lines to the Parquet table at ``out``, each once: a batch
    that lands again adds nothing, however much later, also after a restart.

    ``out`` itself tells what has landed: beside the clean columns it holds each line
    as it landed (``landed``), which readers can leave out.  A micro-batch adds the lines
    that are not there yet, so a replay after a failure completes it.
    """
    def add(batch: DataFrame, _batch_id: int) -> None:
        table = read_optional(batch.sparkSession, out, StructType([StructField("landed", LIVE_SCHEMA)]))
        times = batch.select(F.col("landed_at").alias("time")).distinct().persist()
        try:
            new = each_landed_once(batch, landed_at_times(table, times)).withColumn("landed", F.struct(*batch.columns))
            clean = cleaning.clean_typed(cleaning.typed_live_lines(new, also=["landed"]))
            # version 2 moves files into the table as tasks end.  With version 1, those of a
            # write that was cut off would join the next write without being compared
            (clean.select(*CLEAN_COLUMNS, "landed").write.mode("append")
             .option("mapreduce.fileoutputcommitter.algorithm.version", "2").parquet(out))
        finally:
            times.unpersist()

    writer = (live_stream(spark, landing, max_files_per_trigger).writeStream
              .option("checkpointLocation", checkpoint).foreachBatch(add))
    return _trigger(writer, available_now, interval).start()


def _publish(stream: DataFrame, table: str, checkpoint: str, make, mode: str,
             available_now: bool, interval: str | None) -> StreamingQuery:
    """After each micro-batch publish ``make(rows, version)`` as the next version
    of ``table``; in ``complete`` mode the rows are the whole state so far.
    Readers always find a complete version."""
    first = first_version(stream.sparkSession, table, checkpoint)

    def run(batch: DataFrame, batch_id: int) -> None:
        version = first + batch_id
        publish_version(make(batch, version), table, version)

    writer = (stream.writeStream.outputMode(mode)
              .option("checkpointLocation", checkpoint).foreachBatch(run))
    return _trigger(writer, available_now, interval).start()


def start_daily_revenue(spark: SparkSession, landing: str, base_daily: str, out: str,
                        checkpoint: str, available_now: bool = True,
                        interval: str | None = None,
                        max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the daily revenue table at ``out`` current.

    ``base_daily`` is the daily table of the workbook lines alone (live rows
    must not be in it, or they would count twice).  Live totals per sale
    date are the query's state; after each micro-batch base plus live totals are
    published as a new version of ``out``.
    """
    live = clean_live(live_stream(spark, landing, max_files_per_trigger))
    state = revenue.daily_revenue(live)

    def current(batch: DataFrame, _version: int) -> DataFrame:
        base = read_table(spark, base_daily, DAILY_SCHEMA)
        return revenue.add_daily(base, batch)

    return _publish(state, out, checkpoint, current, "complete", available_now, interval)


def start_live_trend(spark: SparkSession, landing: str, base_daily: str, out: str,
                     checkpoint: str, days: int = 14, available_now: bool = True,
                     interval: str | None = None,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the last-``days`` revenue trend (7-row partial mean) at ``out``
    current, over the workbook's daily totals plus all live rows."""
    live = clean_live(live_stream(spark, landing, max_files_per_trigger))
    state = revenue.daily_revenue(live)

    def current(batch: DataFrame, _version: int) -> DataFrame:
        base = read_table(spark, base_daily, DAILY_SCHEMA)
        return revenue.live_trend(revenue.add_daily(base, batch), days)

    return _publish(state, out, checkpoint, current, "complete", available_now, interval)


def start_country_revenue(spark: SparkSession, landing: str, base_country: str,
                          out: str, checkpoint: str, available_now: bool = True,
                          interval: str | None = None,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep revenue per country at ``out`` current: workbook totals
    (``base_country``, columns Country and revenue) plus live lines."""
    live = clean_live(live_stream(spark, landing, max_files_per_trigger))
    state = revenue.revenue_by_country(live)

    def current(batch: DataFrame, _version: int) -> DataFrame:
        base = spark.read.parquet(base_country)
        return (base.unionByName(batch).groupBy("Country")
                .agg(F.sum("revenue").cast(REVENUE_TYPE).alias("revenue")))

    return _publish(state, out, checkpoint, current, "complete", available_now, interval)


def start_live_count(spark: SparkSession, landing: str, out: str, checkpoint: str,
                     available_now: bool = True, interval: str | None = None,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the number of live rows received (uncleaned) at ``out``."""
    state = (live_stream(spark, landing, max_files_per_trigger)
             .agg(F.count(F.lit(1)).alias("live_lines")))
    return _publish(state, out, checkpoint, lambda batch, _version: batch, "complete",
                    available_now, interval)


def start_latest_lines(spark: SparkSession, landing: str, table: str,
                       checkpoint: str, k: int = 20, available_now: bool = True,
                       interval: str | None = None,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the ``k`` newest live lines as versions of ``table``.

    Each micro-batch keeps the best ``k`` of (previous version ∪ new rows):
    a distributed top-k over the new rows, then at most 2k rows merged.
    """
    schema = StructType([f for f in LIVE_SCHEMA.fields if f.name in LATEST_COLUMNS])
    schema = StructType([schema[c] for c in LATEST_COLUMNS])

    def fold(batch: DataFrame, version: int) -> DataFrame:
        prev = latest_version(spark, table, schema, below=version)
        new = batch.select(*LATEST_COLUMNS).orderBy(*latest_order()).limit(k)
        return prev.unionByName(new).orderBy(*latest_order()).limit(k)

    stream = live_stream(spark, landing, max_files_per_trigger)
    return _publish(stream, table, checkpoint, fold, "append", available_now, interval)


def start_daily_upsert(spark: SparkSession, landing: str, table: str,
                       checkpoint: str, available_now: bool = True,
                       interval: str | None = None,
                       max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Merge each micro-batch of live rows into the daily table ``table``.

    ``table`` must hold a starting version 0 (for example the workbook's
    daily totals, written with :func:`tillroll.streaming.publish_version`).
    Each batch is cleaned and totalled per sale date; a date already present
    has its revenue increased and a new date is inserted.
    """
    def fold(batch: DataFrame, version: int) -> DataFrame:
        prev = latest_version(spark, table, DAILY_SCHEMA, below=version)
        return revenue.add_daily(prev, revenue.daily_revenue(clean_live(batch)))

    stream = live_stream(spark, landing, max_files_per_trigger)
    return _publish(stream, table, checkpoint, fold, "append", available_now, interval)
