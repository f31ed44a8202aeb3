"""URL filter: rules first, then a likelihood ratio of two letter models.

Rules name hosts and path prefixes to allow or block.  The URLs that they
decide teach two variable-order Markov models, one of accepted and one of
rejected URLs; these judge the URLs that no rule fits.  A model looks at up to
:data:`ORDER` - 1 letters before each letter and mixes in shorter contexts in
proportion to how rarely it has seen the longer one.  The threshold on the
length-normalised log-likelihood difference is calibrated on all decided URLs,
each judged by models that haven't seen it (cross-validation).

Defined results: a URL without ``://`` has an empty host and path and is judged
like any other; where the rules decide URLs of one kind only, or none, the
rest is allowed.  Input columns named like a result column are replaced.
"""

from __future__ import annotations

import pickle
import string
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import lru_cache
from math import log

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

#: Letters per n-gram.
ORDER = 5

#: Weight of the shorter context, in sightings of the longer one.
_MIX = 2.0


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for ``host``, its subdomains, and paths
    that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def host_of(url: Column) -> Column:
    """What stands between ``://`` and the path, query or fragment, A-Z in
    lower case; empty without ``://``."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def path_of(url: Column) -> Column:
    """The path after the host, without query and fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _first_rule(rules: Sequence[Rule], value: str) -> Column:
    """``value`` (``name`` or ``verdict``) of the longest rule that fits."""
    host, path = F.col("host"), F.col("path")
    return F.coalesce(F.lit(None).cast("string"), *[
        F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
               F.lit(r.verdict if value == "verdict" else r.host + r.path))
        for r in sorted(rules, key=lambda r: -len(r.host + r.path))])


class MarkovPair:
    """Models of accepted and rejected URLs, from counts of n-grams of every
    length up to :data:`ORDER`: ``{gram: (accepted, rejected)}``."""

    def __init__(self, counts: dict[str, tuple[int, int]]):
        self.counts = counts
        self.contexts: defaultdict[str, list[int]] = defaultdict(lambda: [0, 0])
        for gram, seen in counts.items():
            for side in (0, 1):
                self.contexts[gram[:-1]][side] += seen[side]
        self.letters = 1 + sum(len(g) == 1 for g in counts)
        self.ratio = lru_cache(maxsize=500_000)(self._ratio)

    def likelihood(self, gram: str, side: int) -> float:
        """Of the last letter after the others."""
        p = 1 / self.letters
        for start in range(len(gram) - 1, -1, -1):
            total = self.contexts[gram[start:-1]][side] if gram[start:-1] in self.contexts else 0
            if not total:
                break
            p = (self.counts.get(gram[start:], (0, 0))[side] + _MIX * p) / (total + _MIX)
        return p

    def _ratio(self, gram: str) -> float:
        return log(self.likelihood(gram, 0) / self.likelihood(gram, 1))

    def difference(self, url: str) -> float:
        """Log-likelihood difference per letter; above 0 for accepted URLs."""
        padded = " " * (ORDER - 1) + url + " "
        return sum(self.ratio(padded[i:i + ORDER]) for i in range(len(url) + 1)) / (len(url) + 1)


@lru_cache(maxsize=2)
def _pair(packed: bytes, without: int) -> MarkovPair:
    """The models of all URLs but those of one fold (-1: of all)."""
    counts: dict[str, tuple[int, int]] = {}
    for gram, fold, accepted, rejected in zip(*pickle.loads(packed)):
        if fold != without:
            seen = counts.get(gram, (0, 0))
            counts[gram] = seen[0] + accepted, seen[1] + rejected
    return MarkovPair(counts)


def _difference(packed: bytes, without: Column) -> Column:
    @F.pandas_udf(DoubleType())
    def difference(urls: pd.Series, folds: pd.Series) -> pd.Series:
        judged = [urls[folds == fold].map(_pair(packed, fold).difference) for fold in folds.unique()]
        return pd.concat([pd.Series(dtype=float), *judged]).reindex(urls.index).astype(float)

    return difference(F.concat("host", "path"), without)


def _threshold(seen: pd.DataFrame) -> float:
    """The cut with the fewest errors, both kinds of URL weighing the same;
    midway between the values next to it."""
    seen = seen.sort_values("x")
    accepted, rejected = seen["accepted"].sum(), seen["rejected"].sum()
    if not accepted or not rejected:
        return float("-inf")
    gain = (seen["rejected"] / rejected - seen["accepted"] / accepted).cumsum().to_numpy()
    best = int(gain.argmax())
    x = seen["x"].to_numpy()
    return float((x[best] + x[min(best + 1, len(x) - 1)]) / 2)


def judge_urls(pages: DataFrame, rules: Sequence[Rule], folds: int = 2) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` (null if none fits),
    ``verdict`` and ``difference`` (null where a rule decides).

    The models learn from all URLs that a rule decides, and all of them set the
    threshold: a hash deals them into ``folds``, and each fold is judged by models
    of the others.
    """
    named = (pages.withColumn("host", host_of(F.col("url"))).withColumn("path", path_of(F.col("url")))
             .withColumn("rule", _first_rule(rules, "rule"))
             .withColumn("verdict", _first_rule(rules, "verdict")))
    decided = named.where("verdict IS NOT NULL").select(
        "host", "path", (F.col("verdict") == "allow").cast("int").alias("ok"),
        F.pmod(F.xxhash64("host", "path"), F.lit(folds)).cast("int").alias("fold"))
    padded = F.concat(F.lit(" " * (ORDER - 1)), "host", "path", F.lit(" "))
    places = F.explode(F.sequence(F.lit(ORDER), F.length(padded)))
    sizes = F.explode(F.sequence(F.lit(1), F.lit(ORDER)))
    grams = (decided.select("ok", "fold", padded.alias("url"), places.alias("end"))
             .select("ok", "fold", "url", "end", sizes.alias("size"))
             .groupBy(F.expr("substring(url, end - size + 1, size)").alias("gram"), "fold")
             .agg(F.sum("ok").alias("accepted"), F.sum(1 - F.col("ok")).alias("rejected")).toPandas())
    packed = pickle.dumps([grams[c].tolist() for c in ("gram", "fold", "accepted", "rejected")])
    # sorted by fold, a task changes its models only once per fold
    seen = (decided.sortWithinPartitions("fold")
            .select("ok", F.round(_difference(packed, F.col("fold")), 3).alias("x"))
            .groupBy("x").agg(F.sum("ok").alias("accepted"),
                              F.sum(1 - F.col("ok")).alias("rejected")).toPandas())
    threshold = _threshold(seen)
    totals = grams.groupby("gram", as_index=False)[["accepted", "rejected"]].sum()
    everything = pickle.dumps([totals["gram"].tolist(), [0] * len(totals),
                               totals["accepted"].tolist(), totals["rejected"].tolist()])
    judged = named.withColumn("difference", F.when(
        F.col("verdict").isNull(), _difference(everything, F.lit(-1))))
    return judged.withColumn("verdict", F.coalesce(
        "verdict", F.when(F.col("difference") >= threshold, "allow").otherwise("block")))
