"""Token counts of the documents in flat token files.

A flat file holds token ids of a fixed width and nothing else; an
end-of-document id closes each document.  Every file is cut into blocks that
are read and searched on their own, so no task holds more than a block of it.  A prefix scan over the few figures that each block
reports then stitches the documents that cross block bounds.

Defined results: two separators in a row close an empty document; tokens after
the last separator form a last document; an empty file has none.
"""

from __future__ import annotations

from urllib.parse import unquote

import numpy as np
import pandas as pd
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

#: Blocks that one task reads.
TASK_BLOCKS = 16


def _read(path: str, offset: int, size: int) -> bytes:
    storage, name = FileSystem.from_uri(unquote(path))
    with storage.open_input_file(name) as file:
        return file.read_at(size, offset)


def count_tokens(spark: SparkSession, path: str, end_id: int, width: str = "<u2",
                 block_bytes: int = 1 << 22) -> DataFrame:
    """``file``, ``document`` (from 0 in each file), ``first_token`` and
    ``n_tokens``, without the separator, of each document in ``path``.

    ``width`` is the NumPy type of an id.  Files may have any size: tasks open
    them at the offsets of their blocks.
    """
    item = np.dtype(width).itemsize
    block_bytes -= block_bytes % item

    @F.pandas_udf(ArrayType(LongType()))
    def separators(paths: pd.Series, offsets: pd.Series) -> pd.Series:
        return pd.Series([np.flatnonzero(np.frombuffer(_read(p, at, block_bytes), width) == end_id)
                          for p, at in zip(paths, offsets)], dtype=object)

    files = spark.read.format("binaryFile").load(path).where("length > 0").select(
        F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_path").alias("path"), "length")
    size = files.agg(F.sum("length")).first()[0] or 0
    numbers = F.sequence(F.lit(0).cast("long"), F.floor((F.col("length") - 1) / block_bytes))
    blocks = (files.select("*", F.explode(numbers).alias("block"))
              .repartition(1 + size // (TASK_BLOCKS * block_bytes), "path", "block")
              .withColumn("at", F.col("block") * block_bytes)
              .select("file", (F.col("length") / item).cast("long").alias("tokens"),
                      (F.col("at") / item).cast("long").alias("offset"), separators("path", "at").alias("found"))
              .withColumn("ends", F.transform("found", lambda e: e + F.col("offset"))))
    earlier = Window.partitionBy("file").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    last = (F.col("offset") + block_bytes // item) >= F.col("tokens")
    stitched = (blocks.withColumn("before", F.coalesce(F.sum(F.size("ends")).over(earlier), F.lit(0)))
                .withColumn("opened", F.coalesce(F.max(F.array_max("ends")).over(earlier) + 1, F.lit(0)))
                .withColumn("open_end", F.coalesce(F.array_max("ends") + 1, F.col("opened")))
                .withColumn("ends", F.when(last & (F.col("open_end") < F.col("tokens")),
                                           F.array_append("ends", F.col("tokens"))).otherwise(F.col("ends"))))
    starts = F.concat(F.array("opened"), F.transform("ends", lambda e: e + 1))
    return (stitched.select("file", "before", F.posexplode(F.arrays_zip(
                F.slice(starts, 1, F.size("ends")).alias("start"), F.col("ends").alias("end"))).alias("i", "d"))
            .select("file", (F.col("before") + F.col("i")).alias("document"),
                    F.col("d.start").alias("first_token"), (F.col("d.end") - F.col("d.start")).alias("n_tokens")))
