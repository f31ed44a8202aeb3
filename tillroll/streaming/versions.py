"""Tables published as numbered versions, one per streaming micro-batch.

A micro-batch that folds new rows into the previous state must not apply
them twice when it is replayed after a failure.  Each micro-batch therefore
writes a complete new version ``n`` (its batch id, counted on from the versions
that the table had when the stream first started), computed from the newest version *below* ``n``.  A replay
rewrites the same version with the same rows, and readers take the highest
version present.

Versions rotate through ``keep`` slot folders (``<table>/slot=<n mod keep>``,
each row carrying its ``version``), so storage stays bounded however long a
stream runs.  A fold never reads the slot it is about to overwrite: the
newest version below ``n`` always sits in another slot, and the target slot
is excluded by partition pruning before the overwrite removes its files.
A version is one file (these tables hold a row per day, country or rank), so it
appears whole or not at all.  A reader that runs while a slot is being rewritten
finds the previous version in the other slots.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from tillroll.sources import empty_frame, read_optional, read_table

#: Slots a versioned table rotates through (at least 2).
KEEP_VERSIONS = 4


def _slot(version: int, keep: int) -> int:
    return version % keep


def publish_version(df: DataFrame, table: str, version: int,
                    keep: int = KEEP_VERSIONS) -> None:
    """Write ``df`` as version ``version`` of ``table`` (replacing that
    version's slot)."""
    if keep < 2:
        raise ValueError("a versioned table needs at least two slots")
    (df.withColumn("version", F.lit(version).cast("long")).coalesce(1)
     .write.mode("overwrite")
     .parquet(f"{table.rstrip('/')}/slot={_slot(version, keep)}"))


def latest_version(spark: SparkSession, table: str, schema: StructType,
                   below: int | None = None, keep: int = KEEP_VERSIONS) -> DataFrame:
    """Rows of the newest version of ``table`` (the newest below ``below`` if
    given, never reading the slot ``below`` will be written to); an empty
    frame when there is none.

    Which version that is, is decided now.  Reading the result fails if its slot
    has been reused since, after ``keep - 1`` further versions.
    """
    stored = StructType(schema.fields + [StructField("version", LongType()),
                                         StructField("slot", IntegerType())])
    # a slot that is being rewritten may vanish while the versions are compared
    present = read_optional(spark, table, stored, ignoreMissingFiles="true")
    if below is not None:
        present = present.where((F.col("slot") != _slot(below, keep)) & (F.col("version") < below))
    newest = present.agg(F.max("version")).first()[0]
    if newest is None:
        return empty_frame(spark, schema)
    return read_table(spark, f"{table.rstrip('/')}/slot={_slot(newest, keep)}", StructType(
        stored.fields[:-1])).where(F.col("version") == newest).select(*schema.fieldNames())


def first_version(spark: SparkSession, table: str, checkpoint: str) -> int:
    """The version that a stream's first micro-batch publishes: one above the
    newest in ``table`` when the stream starts from a new ``checkpoint``.

    It is noted beside the checkpoint, so a restart counts on from the same
    number and a replayed micro-batch rewrites its own version.
    """
    schema = StructType([StructField("first", LongType())])
    note = f"{checkpoint.rstrip('/')}-first-version"
    known = read_optional(spark, note, schema).first()
    if known is not None:
        return known["first"]
    stored = read_optional(spark, table, StructType([StructField("version", LongType())]))
    newest = stored.agg(F.max("version")).first()[0]
    first = 1 if newest is None else newest + 1
    spark.createDataFrame([(first,)], schema).write.parquet(note)
    return first
