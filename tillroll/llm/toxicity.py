"""Toxicity from two Kneser-Ney word models, one per class.

The models give the likelihood of each word in toxic and in ordinary text.  What
a class hasn't counted gets its share of the shared backoff counts: a rare word
weighs little, and a word that neither class knows weighs nothing.  The difference
of the two log-likelihoods is taken over every passage of up to :data:`PASSAGE`
words, in proportion to its length, and a text is as toxic as its worst passage.
One insult in a long text therefore counts as much as in a short one.  A rising
curve, fitted on labelled documents that the models haven't seen, turns the
difference into a probability.

Words are counted once per document, so that a document which repeats itself can't
make a word look toxic, and in a hashed table of fixed size.  The model is as large
for any amount of text.

Defined results: words are runs of letters in lower case; a text without any
has a difference of 0.  Without labelled documents of both classes every score
is 0.  Input columns named like a result column are replaced.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

#: Entries of the count table.
SLOTS = 1 << 21

#: Words of the longest passage, and how many a passage counts for beyond its own,
#: so that a single word needs more to stand out than several.
PASSAGE, SLACK = 4, 0.5

_DISCOUNT = 0.75
_WORD = re.compile(r"[^\W\d_]+")


def slots_of(words: list[str]) -> np.ndarray:
    """Place of each word in the count table."""
    return np.fromiter((crc32(w.encode("utf-8", "replace")) for w in words), np.int64, len(words)) % SLOTS


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def likelihoods(toxic: np.ndarray, ordinary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Kneser-Ney likelihood of every entry in both classes, from its counts.  What
    discounting frees is dealt by the number of classes that know an entry."""
    shared = (toxic > 0).astype(float) + (ordinary > 0)
    shared /= max(1.0, shared.sum())
    return tuple(shared if not counts.any() else
                 (np.maximum(counts - _DISCOUNT, 0) + _DISCOUNT * np.count_nonzero(counts) * shared) / counts.sum()
                 for counts in (toxic, ordinary))


@dataclass(frozen=True)
class ToxicityModel:
    """Log-likelihood difference of every entry, and points of the curve from a
    text's difference to its score."""

    weights: np.ndarray
    differences: np.ndarray | None = None
    scores: np.ndarray | None = None

    def difference(self, text: str | None) -> float:
        """The largest difference per word of any passage, and at least 0."""
        sums, worst = np.cumsum(np.concatenate([[0.0], self.weights[slots_of(words_of(text))]])), 0.0
        for length in range(1, min(PASSAGE, len(sums) - 1) + 1):
            worst = max(worst, float((sums[length:] - sums[:-length]).max()) / (length + SLACK))
        return worst

    def score(self, text: str | None) -> float:
        return float(np.interp(self.difference(text), self.differences, self.scores))


def fit_curve(x: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the rising curve that fits the share of toxic documents best
    (isotonic regression), for documents counted by ``x``."""
    if not toxic.sum() or not ordinary.sum():
        return np.zeros(1), np.zeros(1)
    groups: list[np.ndarray] = []              # documents, toxic ones, sum of x
    for at in np.argsort(x):
        n = toxic[at] + ordinary[at]
        groups.append(np.array([n, toxic[at], n * x[at]]))
        while len(groups) > 1 and groups[-2][1] * groups[-1][0] >= groups[-1][1] * groups[-2][0]:
            groups[-2:] = [groups[-2] + groups[-1]]
    n, toxic, total = np.array(groups).T
    # half a document of either kind keeps small groups from being certain
    return total / n, np.maximum.accumulate((toxic + 0.5) / (n + 1))


def count_words(texts: DataFrame) -> DataFrame:
    """``slot`` and the number of ``toxic`` and ``ordinary`` documents that hold one
    of its words, from ``text`` and ``toxic``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((2, SLOTS), np.int32)
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"]):
                counts[0 if toxic else 1, slots_of(list(set(words_of(text))))] += 1
        slot = np.flatnonzero(counts.any(axis=0))
        yield pd.DataFrame({"slot": slot, "toxic": counts[0, slot], "ordinary": counts[1, slot]})

    return (texts.select("text", "toxic").mapInPandas(count, "slot long, toxic long, ordinary long")
            .groupBy("slot").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")))


def fit(docs: DataFrame, labels: DataFrame, max_fitted: int = 50_000) -> ToxicityModel:
    """Learn from the documents that ``labels`` marks with ``toxic`` 0 or 1.

    A quarter of them, about ``max_fitted`` at most, only fits the curve; a hash
    of their ``doc_id`` chooses them.  The words of all others are counted, also
    those seen once.
    """
    marks = labels.where("toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(0.25, max_fitted / max(1, marks.count()))
    fits_curve = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000 < share
    texts = docs.select("doc_id", "text")
    counted = count_words(texts.join(marks.where(~fits_curve).hint("merge"), "doc_id")).toPandas()
    counts = np.zeros((2, SLOTS))
    counts[:, counted["slot"]] = counted[["toxic", "ordinary"]].to_numpy().T
    toxic, ordinary = likelihoods(*counts)
    known = toxic > 0
    weights = np.zeros(SLOTS, np.float32)
    weights[known] = np.log(toxic[known] / ordinary[known])
    model = ToxicityModel(weights)

    @F.pandas_udf(DoubleType())
    def difference(texts: pd.Series) -> pd.Series:
        return pd.Series([model.difference(t) for t in texts], dtype=float)

    seen = (texts.join(F.broadcast(marks.where(fits_curve)), "doc_id")
            .select("toxic", F.round(difference("text"), 2).alias("x"))
            .groupBy("x").agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n")).toPandas())
    x, marked, n = (seen[c].to_numpy(float) for c in ("x", "toxic", "n"))
    return ToxicityModel(weights, *fit_curve(x, marked, n - marked))


def score_documents(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from ``threshold``)."""

    @F.pandas_udf(DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype=float)

    return (docs.withColumn("score", score("text"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
