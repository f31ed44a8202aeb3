"""K-d tree sharding: shards of near-equal bytes that are alike in metadata.

The table is split again and again at the weighted median of its widest
metadata dimension, until every leaf is near the target size.  Each dimension
becomes an integer key: the position of the value within the dimension's range
(a hash for text values, so equal ones lie together), then a hash of the row,
so that a value held by a third of all rows can still be cut in two.

Medians are exact searches over the bits of the keys: a pass sums the weights
of 65,536 ranges per node, and the next pass looks into the range that holds
the median.  Only these sums are shuffled, and one row per node reaches the
driver.

Defined results: null metadata is the lowest position; rows equal in all
columns stay together; an empty table has no shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillroll.session import cut_lineage

_KEY_BITS, _HASH_BITS, _STEP_BITS = 62, 31, 16


def _keys(rows: DataFrame, dimensions: Sequence[str]) -> Column:
    """An array with the integer key of each dimension."""
    numeric = [d for d in dimensions if isinstance(rows.schema[d].dataType, NumericType)]
    ends = rows.agg(F.lit(0), *[f(F.col(d).cast("double")) for d in numeric
                                for f in (F.min, F.max)]).first()
    top = (1 << _HASH_BITS) - 1
    keys = []
    for d in dimensions:
        if d in numeric:
            low, high = ends[1 + 2 * numeric.index(d)], ends[2 + 2 * numeric.index(d)]
            share = (F.col(d).cast("double") - F.lit(low)) / F.lit((high or 0) - (low or 0) or 1.0)
            place = F.coalesce((share * top).cast("long"), F.lit(0))
        else:
            place = F.when(F.col(d).isNull(), 0).otherwise(F.xxhash64(d).bitwiseAND(top))
        keys.append(F.shiftleft(place.cast("long"), _HASH_BITS)
                    + F.xxhash64(F.lit(d), *rows.columns).bitwiseAND(top))
    return F.array(*keys)


def _median_cuts(table: DataFrame, widest: dict[int, int],
                 totals: dict[int, int]) -> dict[int, int]:
    """For each node, the key at or below which about half its weight lies;
    nodes whose rows all share one key are left out."""
    state = {n: (0, 0, totals[n]) for n in widest}      # range, weight below it, weight in it
    shift = _KEY_BITS
    while shift and any(w > totals[n] / 1000 for n, (_, _, w) in state.items()):
        finer = max(0, shift - _STEP_BITS)
        nodes = table.sparkSession.createDataFrame(
            [(n, d, state[n][0], state[n][1], totals[n] / 2) for n, d in widest.items()],
            "node long, dimension int, inside long, below long, half double")
        key = F.expr("keys[dimension]")
        upto = Window.partitionBy("node").orderBy("bucket")
        crossing = (table.join(F.broadcast(nodes), "node")
                    .where(F.shiftright(key, shift) == F.col("inside"))
                    .groupBy("node", "below", "half", F.shiftright(key, finer).alias("bucket"))
                    .agg(F.sum("weight").alias("w"))
                    .withColumn("upto", F.col("below") + F.sum("w").over(upto))
                    .where("upto >= half AND upto - w < half").collect())
        state = {r.node: (r.bucket, r.upto - r.w, r.w) for r in crossing}
        shift = finer
    cuts = {}
    for n, (bucket, below, inside) in state.items():
        with_it = below + inside < totals[n] and (
            not below or below + inside - totals[n] / 2 <= totals[n] / 2 - below)
        if with_it or below:
            cuts[n] = (bucket + with_it << shift) - 1
    return cuts


def kd_partition(rows: DataFrame, dimensions: Sequence[str], weight: str,
                 target: float) -> DataFrame:
    """``rows`` with ``shard``, numbered from 0, and ``slot``, the gapless
    position within the shard.

    ``weight`` names a column of positive whole numbers.  A node is split
    while it weighs over 1.5 times ``target``, so most shards end between 0.75
    and 1.5 times the target.
    """
    table = cut_lineage(rows.select(F.struct(*rows.columns).alias("row"),
                                    F.col(weight).cast("long").alias("weight"),
                                    _keys(rows, dimensions).alias("keys"), F.lit(1).cast("long").alias("node")))
    whole: set[int] = set()
    while True:
        spans = {r.node: r for r in table.groupBy("node").agg(
            F.sum("weight").alias("weight"),
            *[f(F.col("keys")[i]).alias(f"{f.__name__}{i}") for i in range(len(dimensions))
              for f in (F.min, F.max)]).collect()}
        widest = {n: max(range(len(dimensions)), key=lambda i: r[f"max{i}"] - r[f"min{i}"])
                  for n, r in spans.items() if n not in whole and r.weight > 1.5 * target}
        if not widest:
            break
        cuts = _median_cuts(table, widest, {n: spans[n].weight for n in widest})
        whole |= widest.keys() - cuts.keys()
        if not cuts:
            break
        split = table.sparkSession.createDataFrame(
            [(n, widest[n], cut) for n, cut in cuts.items()], "node long, dimension int, cut long")
        table = cut_lineage(table.join(F.broadcast(split), "node", "left").select(
            "row", "weight", "keys", F.expr(
                "IF(cut IS NULL, node, 2 * node + INT(keys[dimension] > cut))").alias("node")))
    order = sorted(spans, key=lambda n: bin(n)[2:])
    shards = table.sparkSession.createDataFrame(list(zip(order, range(len(order)))),
                                                "node long, shard int")
    return _with_slots(table.join(F.broadcast(shards), "node").select("row.*", "shard"))


def _with_slots(rows: DataFrame) -> DataFrame:
    """Number the rows of each shard from 0: within every partition first, then
    on from the rows of the shard in earlier partitions."""
    rows = cut_lineage(rows.withColumn("_row", F.monotonically_increasing_id()))
    rows = rows.withColumn("_part", F.shiftright("_row", 33))
    earlier = Window.partitionBy("shard").orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    before = (rows.groupBy("shard", "_part").agg(F.count(F.lit(1)).alias("_n"))
              .select("shard", "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    here = F.row_number().over(Window.partitionBy("shard", "_part").orderBy("_row")) - 1
    return (rows.withColumn("slot", here).join(before, ["shard", "_part"])
            .withColumn("slot", F.col("slot") + F.col("_before"))
            .select(*[c for c in rows.columns if c not in ("_row", "_part", "shard")], "shard", "slot"))


def shard_documents(docs: DataFrame, shards: int = 8,
                    dimensions: Sequence[str] = ("size", "source", "lang")) -> DataFrame:
    """``doc_id``, ``size`` (UTF-8 bytes and 1), ``text_crc32``, ``law`` (here
    always ``bytes``: shards have near-equal sizes), ``shard``, ``slot`` and
    ``grown_shard`` (null: this law re-deals rows when shards are added).

    ``shards`` must be a power of two.
    """
    if shards & (shards - 1) or shards < 1:
        raise ValueError("shards must be a power of two")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"), "source", "lang")
    total = rows.agg(F.sum("size")).first()[0] or 0
    return kd_partition(rows, dimensions, "size", total / shards).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
        F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
