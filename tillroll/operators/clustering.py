"""Rows that are close in several columns, stored close together.

A table sorted by one column lets readers skip files and row groups only for filters
on that column.  Here the values of each column are numbered by quantile and the bits
of these numbers interleaved (a Z-order curve), so that every row group covers a
small range of each column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_order(text: Column, length: int = 6) -> Column:
    """A number that orders texts by their first ``length`` bytes; NULL comes first."""
    start = F.substring(F.hex(F.encode(text, "UTF-8")), 1, 2 * length)
    return F.coalesce(F.conv(F.rpad(start, 2 * length, "0"), 16, 10).cast("long"), F.lit(-1).cast("long"))


def _looked_up(column: Column, edges: list, values: list[int]) -> Column:
    """The value at the number of ``edges`` below ``column``, by binary search."""
    if not edges:
        return F.lit(values[0]).cast("long")
    at = len(edges) // 2
    return F.when(column > edges[at], _looked_up(column, edges[at + 1:], values[at + 1:])).otherwise(
        _looked_up(column, edges[:at], values[:at + 1]))


def cluster(df: DataFrame, columns: list[Column], bits: int = 6) -> DataFrame:
    """``df`` in ranges of the interleaved ``columns`` (numbers), each numbered by
    2 to the power of ``bits`` quantiles.

    Adaptive execution sets the number of ranges by the size of the data.
    """
    shares = [i / (1 << bits) for i in range(1, 1 << bits)]
    names = [f"_column{i}" for i in range(len(columns))]
    df = df.withColumns(dict(zip(names, columns)))
    edges = df.agg(*[F.percentile_approx(c, shares, 1000) for c in names]).first()
    key = F.lit(0).cast("long")
    for i, (name, found) in enumerate(zip(names, edges)):
        between = sorted(set(found or []))
        numbers = [passed * (1 << bits) // (len(between) + 1) for passed in range(len(between) + 1)]
        spread = [sum((n >> bit & 1) << bit * len(columns) + i for bit in range(bits)) for n in numbers]
        key = key.bitwiseOR(_looked_up(F.col(name), between, spread))
    return (df.withColumn("_key", key).drop(*names).repartitionByRange("_key")
            .sortWithinPartitions("_key").drop("_key"))
