"""How far averages can be trusted: confidence intervals by the bootstrap.

Resampling n values with replacement gives each a random number of repeats.  Here
every value draws its repeats for all replicates at once, from a hash of its key, so
one pass over the values serves every replicate and a result depends on the seed
alone.  Independent repeats add up to n on average only, so the replicates whose
total is nearest to n are used.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Replicates drawn, and those of them that are used.
DRAWN, USED = 4096, 1024

# Chance of at most 0, 1, 2, ... repeats (Poisson with mean 1).
_REPEATS = np.cumsum(np.exp(-1) / np.cumprod([1.0, *range(1, 16)]))


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Repeats of each key in every replicate, from the mixed bits of both."""
    with np.errstate(over="ignore"):
        x = keys.astype(np.uint64)[:, None] + np.arange(1, DRAWN + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        x ^= x >> np.uint64(31)
    return np.searchsorted(_REPEATS, x / 2.0**64)


def mean_intervals(values: DataFrame, groups: list[str], key: str, value: str, seed: int = 0,
                   level: float = 0.95) -> DataFrame:
    """Per group the number of values (``units``), their ``average``, and ``low``
    and ``high``, between which the share ``level`` of resampled means lies.

    ``key`` tells the values of a group apart.  Tasks send one sum per group and
    replicate, however many values they hold.
    """
    def resample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[tuple, np.ndarray] = {}
        for batch in batches:
            for group, rows in batch.groupby(groups, dropna=False):
                total = sums.setdefault(group, np.zeros((2, DRAWN)))
                for at in range(0, len(rows), 256):
                    part = rows.iloc[at:at + 256]
                    repeats = _repeats(part["_key"].to_numpy())
                    total += np.stack([repeats.sum(0), part["_value"].to_numpy() @ repeats])
        for group, (counts, totals) in sums.items():
            yield pd.DataFrame({**dict(zip(groups, group)), "replicate": np.arange(DRAWN),
                                "repeats": counts, "total": totals})

    names = ", ".join(f"{g} {values.schema[g].dataType.simpleString()}" for g in groups)
    keyed = values.select(*groups, F.xxhash64(F.lit(seed), *groups, key).alias("_key"),
                          F.col(value).cast("double").alias("_value"))
    plain = values.groupBy(*groups).agg(F.count(F.lit(1)).alias("units"),
                                        (F.sum(value).cast("double") / F.count(F.lit(1))).alias("average"))
    means = (keyed.mapInPandas(resample, f"{names}, replicate int, repeats double, total double")
             .groupBy(*groups, "replicate").agg(F.sum("repeats").alias("repeats"), F.sum("total").alias("total")))
    picked = F.slice(F.array_sort(F.collect_list(F.struct(
        F.abs(F.col("repeats") - F.col("units")), "replicate", (F.col("total") / F.col("repeats")).alias("mean")))), 1, USED)
    edges = [round(p * (USED - 1)) + 1 for p in ((1 - level) / 2, (1 + level) / 2)]
    ordered = F.array_sort(F.transform(picked, lambda r: r["mean"]))
    return (means.where("repeats > 0").join(plain, groups).groupBy(*groups, "units", "average")
            .agg(ordered.alias("means"))
            .select(*groups, "units", "average", *[F.round(F.element_at("means", e), 6).alias(name)
                                                   for name, e in zip(("low", "high"), edges)]))


def country_kpi_intervals(lines: DataFrame, seed: int = 0) -> DataFrame:
    """Average daily revenue and average invoice value per country, with 95%
    intervals (:func:`mean_intervals`)."""
    known = lines.where("Country IS NOT NULL")
    units = [known.groupBy("Country", F.lit(figure).alias("figure"), unit.cast("string").alias("unit"))
             .agg(F.sum("line_total").alias("value"))
             for figure, unit in (("daily_revenue", F.col("InvoiceDate").cast("date")),
                                  ("invoice_value", F.col("InvoiceNo")))]
    return mean_intervals(units[0].unionByName(units[1]), ["Country", "figure"], "unit", "value", seed)
