"""Exact-size bootstrap sampling that only depends on the rows and the seed.

``DataFrame.sample`` draws each row independently, so its size is only right
on average, and its draws depend on how the files are split.  Here every draw
is a position from 0..N-1, which is traced down to a row:

1. a hash of all columns deals the rows into :data:`FAN_OUT` buckets, whose counts
   tell in which bucket a position lies;
2. that is repeated inside the buckets with draws, until each is small;
3. the rows left are ordered by all columns, equal ones counted together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import cut_lineage

#: Parts that a bucket is dealt into, and the most rows that one task may order.
FAN_OUT, SORTED_ROWS = 1024, 100_000

#: Most draws whose buckets are sent to every task instead of shuffling the rows to them.
_BROADCAST_DRAWS = 1_000_000

#: Rows that are still together after so many splits are equal.
_MAX_SPLITS = 5


def _traced(draws: DataFrame, counts: DataFrame, within: str, order: list) -> DataFrame:
    """Draws joined to the entry of ``counts`` (with its rows ``_n``) that their
    position within the group ``within`` falls into, and the position in it."""
    placed = counts.withColumn("_end", F.sum("_n").over(
        Window.partitionBy(within).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)))
    start = F.col("_end") - F.col("_n")
    return (placed.join(draws, within).where((F.col("_at") >= start) & (F.col("_at") < F.col("_end")))
            .withColumn("_at", F.col("_at") - start).drop("_end"))


def _with_draws(rows: DataFrame, draws: DataFrame, n: int) -> DataFrame:
    """The rows of the buckets that any of the ``n`` draws lies in."""
    drawn = draws.select("_bucket").distinct()
    return rows.join(F.broadcast(drawn) if n <= _BROADCAST_DRAWS else drawn, "_bucket", "left_semi")


def bootstrap_sample(df: DataFrame, n: int = 200, seed: int = 0,
                     draw_column: str | None = None) -> DataFrame:
    """Exactly ``min(n, N)`` rows drawn uniformly with replacement.

    Each output row equals some input row; a row can be drawn several times.
    With ``draw_column`` the draw number (0-based) is kept in that column.
    """
    rows = cut_lineage(df.withColumn("_bucket", F.lit(0).cast("long")))
    total = rows.count()
    at = F.pmod(F.xxhash64(F.lit(seed), "_draw"), F.lit(max(total, 1)))
    draws = df.sparkSession.range(min(n, total)).select(
        F.col("id").alias("_draw"), F.lit(0).cast("long").alias("_bucket"), at.alias("_at"))
    largest = total
    for split in range(_MAX_SPLITS):
        if largest <= SORTED_ROWS:
            break
        part = F.col("_bucket") * FAN_OUT + F.pmod(F.xxhash64(*df.columns, F.lit(split)), F.lit(FAN_OUT))
        rows = _with_draws(rows, draws, n).withColumn("_part", part)
        counts = rows.groupBy("_bucket", "_part").agg(F.count(F.lit(1)).alias("_n"))
        draws = cut_lineage(_traced(draws, counts, "_bucket", ["_part"])
                            .select("_draw", F.col("_part").alias("_bucket"), "_at", "_n"))
        largest = draws.agg(F.max("_n")).first()[0]
        draws, rows = draws.drop("_n"), rows.drop("_bucket").withColumnRenamed("_part", "_bucket")
    kinds = (_with_draws(rows, draws, n)
             .groupBy("_bucket", *df.columns).agg(F.count(F.lit(1)).alias("_n")))
    drawn = _traced(draws, kinds, "_bucket", df.columns)
    return drawn.select(*df.columns, *([F.col("_draw").alias(draw_column)] if draw_column else []))
