"""Table reads and writes.

Every read names its schema, so a file with an extra, missing or retyped
column fails or reads NULL instead of silently changing the job; Parquet
column pruning and filter pushdown then reach the scan.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillroll.schemas import LIVE_SCHEMA, RAW_COLUMNS, SHEET_SCHEMA


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """A DataFrame with ``schema`` and no rows."""
    return spark.createDataFrame([], schema)


def read_table(spark: SparkSession, path: str, schema: StructType, **options: str) -> DataFrame:
    """Read a Parquet table with an explicit schema (and reader options)."""
    return spark.read.options(**options).schema(schema).parquet(path)


def read_optional(spark: SparkSession, path: str | None, schema: StructType,
                  **options: str) -> DataFrame:
    """Like :func:`read_table`, but a path that does not exist reads as an
    empty table instead of raising.  Any other error is raised."""
    if path is None:
        return empty_frame(spark, schema)
    try:
        return read_table(spark, path, schema, **options)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return empty_frame(spark, schema)
        raise


def read_sheet(spark: SparkSession, path: str) -> DataFrame:
    """One workbook sheet; every cell is text."""
    return read_table(spark, path, SHEET_SCHEMA)


def union_sheets(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Stack workbook sheets by column name, keeping every row.

    ``sheet`` is the sheet's position (0 for the first).  A column a sheet
    lacks reads as NULL; duplicate rows and rows present in two sheets are
    all kept, exactly as a concatenation would.
    """
    frames = [read_sheet(spark, p).select(*RAW_COLUMNS,
                                          F.lit(i).cast("int").alias("sheet"))
              for i, p in enumerate(paths)]
    if not frames:
        return empty_frame(spark, SHEET_SCHEMA).withColumn(
            "sheet", F.lit(None).cast("int"))
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def merge_sheets(sheets: DataFrame) -> DataFrame:
    """Sheets stacked by :func:`union_sheets`, but with lines that several sheets
    share counted once: a line is there as often as in the sheet that has it most.

    Lines are the same if all their cells hold the same text.  Repeats within a
    sheet are sales of their own and stay.
    """
    # equal lines have equal dates: only those whose day is in several sheets are compared.
    # Days are hashed, so that there are at most 65,536 whatever the cells hold
    dated = sheets.withColumn("_day", F.pmod(F.xxhash64(F.substring("invoice_date", 1, 10)), F.lit(1 << 16)))
    shared = F.broadcast(dated.groupBy("_day").agg(F.min("sheet").alias("first"), F.max("sheet").alias("last"))
                         .where("first < last").select("_day"))
    per_sheet = (dated.join(shared, "_day", "left_semi").groupBy(*RAW_COLUMNS, "sheet")
                 .agg(F.count(F.lit(1)).alias("n")))
    merged = (per_sheet.groupBy(*RAW_COLUMNS).agg(F.max("n").alias("n"))
              .select(*RAW_COLUMNS, F.explode(F.sequence(F.lit(1), "n")).alias("n")).drop("n"))
    return dated.join(shared, "_day", "left_anti").select(*RAW_COLUMNS).unionByName(merged)


def read_live(spark: SparkSession, path: str | None) -> DataFrame:
    """The live feed with its full schema; empty when the table is absent."""
    return read_optional(spark, path, LIVE_SCHEMA)


def live_as_raw(live: DataFrame) -> DataFrame:
    """Live rows projected to the eight raw workbook columns, types kept."""
    return live.select(*RAW_COLUMNS)


@contextmanager
def open_partitions(spark: SparkSession, files: int = 4) -> Iterator[None]:
    """Let each task keep the files of several partitions open while it writes.

    By default a task sorts all its rows by partition first, which spills large
    tables to disk.  Rows are now sorted only in tasks with more than ``files``
    partitions.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(files))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet at ``path``, replacing an earlier copy."""
    if partition_by:
        with open_partitions(df.sparkSession):
            df.write.mode(mode).partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode(mode).parquet(path)


def append_rows(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet table, creating it if needed.

    Earlier files are never rewritten and nothing is deduplicated.
    """
    df.write.mode("append").parquet(path)
