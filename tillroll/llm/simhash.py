"""SimHash near-duplicates by meet-in-the-middle ball hashing.

Two fingerprints at most ``2 r`` bits apart have a point between them that is
at most ``r`` bits from each.  So every fingerprint emits all points within
``r`` bits, and close fingerprints meet at a common point.  All fingerprints
that meet at a point are within ``2 r`` bits of each other; linking each to the
smallest of them connects the whole group without listing its pairs.

A ball of 64-bit points is large, and most fingerprints are far from any
other.  Hence a first pass meets on halves: of at most ``2 r`` differing bits,
one 32-bit half holds at most ``r``, so balls of half that radius around the
halves find everyone who may have company.  Two that meet alone are compared
directly; only where more meet do they emit whole balls.

Defined results: texts without words have fingerprint 0 and are linked like
any others; a null ``doc_id`` never names a component unless its whole
component has none.  Only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tillroll.llm.components import connected_components
from tillroll.session import cut_lineage

_BLOCK = 1 << 16


def fingerprint(text: str | None, width: int = 4) -> int:
    """Signed 64-bit SimHash of the word shingles, repeats included.

    Only A-Z are lower-cased and only ASCII white space parts words.  A text
    of fewer than ``width`` words is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(width, len(words))
    starts, ends = starts[:len(words) - width + 1], ends[width - 1:]
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(starts), _BLOCK):
        spans = zip(starts[at:at + _BLOCK].tolist(), ends[at:at + _BLOCK].tolist())
        hashes = np.array([digest(joined[s:e], 42) for s, e in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view("<i8")[0])


def fingerprints(text: str = "text", width: int = 4) -> Column:
    """The :func:`fingerprint` of a text column."""

    @F.pandas_udf(LongType())
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, width) for t in texts], dtype="int64")

    return of(text)


def with_ball(df: DataFrame, column: str, bits: int, radius: int) -> DataFrame:
    """One row per row of ``df`` and per point at most ``radius`` bits from
    ``column``; the point takes the column's place.  Bits are flipped in
    falling order, so that no point comes twice."""
    out = df.withColumn("_top", F.lit(bits))
    for _ in range(radius):
        flip = F.col("_bit")
        out = (out.withColumn("_bit", F.explode(F.sequence(F.lit(-1), F.col("_top") - 1)))
               .withColumn(column, F.when(flip < 0, F.col(column)).otherwise(
                   F.col(column).bitwiseXOR(F.expr("shiftleft(1L, _bit)"))))
               .withColumn("_top", F.greatest(flip, F.lit(0))).drop("_bit"))
    return out.drop("_top")


def links(prints: DataFrame, max_distance: int = 4) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct values of ``fingerprint``
    at most ``max_distance`` (an even number) bits apart."""
    if max_distance % 2 or max_distance < 0:
        raise ValueError("max_distance must be even")
    radius, halves = max_distance // 2, F.explode(F.array(*[
        F.struct(F.lit(side).alias("side"), F.shiftrightunsigned("fingerprint", 32 * side)
                 .bitwiseAND(0xFFFFFFFF).alias("half")) for side in (0, 1)]))
    here = Window.partitionBy("side", "half")
    met = with_ball(prints.select("fingerprint", halves.alias("h"))
                    .select("fingerprint", "h.side", "h.half"), "half", 32, (radius + 1) // 2)
    company = cut_lineage(met.select("fingerprint", F.count(F.lit(1)).over(here).alias("n"),
                                     F.min("fingerprint").over(here).alias("low")).where("n > 1"))
    pairs = company.where(f"n = 2 AND bit_count(fingerprint ^ low) BETWEEN 1 AND {max_distance}")
    several = company.where("n > 2").select("fingerprint").distinct().repartition(
        int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions")), "fingerprint")
    balls = with_ball(several.withColumn("point", F.col("fingerprint")), "point", 64, radius)
    met_low = balls.select("fingerprint", F.min("fingerprint").over(Window.partitionBy("point")).alias("low"))
    found = met_low.union(pairs.select("fingerprint", "low")).where("fingerprint != low").distinct()
    # many fingerprints share the same few low ones: link those to each other instead
    lowest = F.min("low").over(Window.partitionBy("fingerprint"))
    return (found.withColumn("b", lowest)
            .select("b", F.explode(F.array("fingerprint", "low")).alias("a"))
            .where("a != b").select("a", "b").distinct())


def near_duplicates(docs: DataFrame, width: int = 4, max_distance: int = 4) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``row_key`` (a hash of id and text),
    ``fingerprint`` (16 hex digits) and ``component_id``, the smallest
    ``doc_id`` reachable over links of at most ``max_distance`` bits."""
    prints = cut_lineage(docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"),
                                     fingerprints("text", width).alias("fingerprint")))
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    groups = connected_components(links(first, max_distance), "a", "b")
    grouped = cut_lineage(first.join(groups.withColumnRenamed("node", "fingerprint"),
                                     "fingerprint", "left")
                          .withColumn("component", F.coalesce("component", "fingerprint")))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    return (prints.join(grouped.join(smallest, "component")
                        .select("fingerprint", "component", "component_id"), "fingerprint")
            .select("doc_id", "row_key",
                    F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    "component", "component_id"))


def deduplicate(docs: DataFrame, width: int = 4, max_distance: int = 4) -> DataFrame:
    """One row of each component, with all its columns: the one with the
    smallest ``doc_id``; between rows that share it, any one."""
    found = near_duplicates(docs, width, max_distance)
    best = cut_lineage(found.groupBy("component").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("best"))
        .select(F.col("best.row_key").alias("_row_key")))
    kept = docs.withColumn("_row_key", F.xxhash64("doc_id", "text")).join(best, "_row_key", "left_semi")
    # whole texts are only grouped if some row is there twice
    if not found.groupBy("row_key").count().where("count > 1").isEmpty():
        kept = kept.dropDuplicates(["_row_key"])
    return kept.drop("_row_key")
