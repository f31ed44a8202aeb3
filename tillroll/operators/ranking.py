"""Exact global ranks and order statistics without a single-task window.

``Window.orderBy(...)`` with no partition sends every row to one task.  Here
rows are range-partitioned on the order keys instead, sorted inside each
partition and numbered there; per-partition counts (one row per partition, a
size fixed by the partition count) give each partition its offset.  Range
boundaries are sampled, so the numbered rows are checkpointed to the shared
folder before counting: every later step sees the same partitions, also
after an executor is lost.

The order keys must be unique (add the entity id as the last key); then
equal metric values are spread over many partitions by the id and a hot
value cannot pile up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import cut_lineage

# monotonically_increasing_id() puts the partition index in the upper 31
# bits and the row's index within the partition in the lower 33 bits.
_ROW_BITS = 33
_ROW_MASK = (1 << _ROW_BITS) - 1


def _cols(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def numbered_by_range(df: DataFrame, order: Sequence[str | Column],
                      partitions: int | None = None) -> DataFrame:
    """``df`` range-partitioned and sorted on ``order``, each row tagged with
    ``_rid`` (partition index and index within the partition), checkpointed."""
    cols = _cols(order)
    ranged = (df.repartitionByRange(partitions, *cols) if partitions
              else df.repartitionByRange(*cols))
    return cut_lineage(ranged.sortWithinPartitions(*cols)
                       .withColumn("_rid", F.monotonically_increasing_id()))


def _partition_offsets(numbered: DataFrame) -> DataFrame:
    """One row per partition: ``_part`` and ``_before`` = rows in earlier
    partitions.  Its size is the partition count, so it is broadcast."""
    counts = (numbered.groupBy(F.shiftright("_rid", _ROW_BITS).alias("_part"))
              .agg(F.count(F.lit(1)).alias("_rows")))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return counts.select("_part", F.coalesce(F.sum("_rows").over(earlier),
                                             F.lit(0)).alias("_before"))


def exact_positions(df: DataFrame, order: Sequence[str | Column],
                    name: str = "position", partitions: int | None = None) -> DataFrame:
    """``df`` with ``name`` = 1-based position in ascending ``order``.

    Equals ``row_number()`` over ``Window.orderBy(*order)`` when the keys are
    unique, but the rows are numbered in as many tasks as there are range
    partitions.  ``df`` is read twice (once to sample the range bounds), so it
    should be a materialized or cheap-to-recompute table.
    """
    numbered = numbered_by_range(df, order, partitions)
    offsets = F.broadcast(_partition_offsets(numbered))
    part = F.shiftright("_rid", _ROW_BITS)
    return (numbered.join(offsets, part == offsets["_part"])
            .withColumn(name, F.col("_before") + F.col("_rid").bitwiseAND(_ROW_MASK) + 1)
            .drop("_rid", "_part", "_before"))


def rows_at_positions(df: DataFrame, order: Sequence[str | Column],
                      positions: Sequence[int], partitions: int | None = None
                      ) -> dict[int, dict]:
    """The rows at the given 1-based positions of ascending ``order``, as
    ``{position: row dict}``.  Only ``len(positions)`` rows reach the driver.
    """
    wanted = sorted(set(int(p) for p in positions))
    if not wanted:
        return {}
    ranked = exact_positions(df, order, "_pos", partitions)
    rows = ranked.where(F.col("_pos").isin(wanted)).collect()
    return {r["_pos"]: {k: v for k, v in r.asDict().items() if k != "_pos"}
            for r in rows}


def count_after(key: Sequence[Column], cuts: Sequence[Sequence[object]]) -> Column:
    """Number of cut keys that ``key`` lies strictly after, comparing
    tuples left to right (the order used by :func:`rows_at_positions`)."""
    total = F.lit(0)
    for cut in cuts:
        greater = F.lit(False)
        equal_so_far = F.lit(True)
        for c, v in zip(key, cut):
            lit = F.lit(v)
            greater = greater | (equal_so_far & (c > lit))
            equal_so_far = equal_so_far & (c == lit)
        total = total + F.when(greater, 1).otherwise(0)
    return total
