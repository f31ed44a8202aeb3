"""Quality rules whose cutoffs come with a proven limit on lost good text.

Fixed base rules reject very short and very repetitive texts.  On top of them,
each measured share (symbols, repeated lines, ...) gets a cutoff per stratum,
for example per language.  The cutoffs are chosen on labelled documents: an
exact binomial test must show that a cutoff rejects at most a stated share of
the good ones.  The tests of all strata and rules together are wrong with at
most the stated error probability.

A stratum uses either its most telling rule, which may then lose the whole share,
or all rules, which divide it.  The first needs about 300 good labels, the second
1,500, so that small strata get a cutoff too.

Defined results: a null text counts as a text without words and fails the base
rules; a null stratum is a stratum of its own; where too few labelled
documents exist to prove anything, the stratum has no cutoff and keeps all
that pass the base rules.  Input columns named like a result column are
replaced.  Rows are judged one by one, so repeated rows get equal verdicts.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

#: Counts taken from each text.
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "n_lines", "n_echo_words")

#: Share of each rule as (part, whole): texts at or above a cutoff are rejected.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "echoed_words": ("n_echo_words", "n_words"),
}

#: Candidate cutoffs of a rule are the multiples of 1 / STEPS in (0, 1].
STEPS = 200

_SPACES = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"


def repeated_words(ids: np.ndarray, width: int = 5) -> int:
    """Words that lie in a window of ``width`` words found twice or more.

    ``ids`` numbers the distinct words from 0.  Windows are compared exactly:
    their ids are packed into one integer, renumbered whenever it would
    overflow.
    """
    n = len(ids) - width + 1
    if n < 2:
        return 0
    base = int(ids.max()) + 1
    code, top = ids[:n], base
    for shift in range(1, width):
        if top * base >= 2**63:
            values, code = np.unique(code, return_inverse=True)
            top = len(values)
        code = code * base + ids[shift:shift + n]
        top *= base
    in_order = np.sort(code)
    twice = in_order[1:][in_order[1:] == in_order[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(code, twice))
    edges = np.zeros(len(ids) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + width, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


def measure_text(text: str | None) -> tuple[int, ...]:
    """The :data:`MEASURES` of one text."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()      # bytes split at ASCII white space only
    if not words:
        return (0,) * len(MEASURES)
    numbers: defaultdict[bytes, int] = defaultdict()
    numbers.default_factory = numbers.__len__
    ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (len(words),
            len(text) - len(raw) + len(raw.translate(None, _SPACES)),
            len(raw) - len(raw.translate(None, _SYMBOLS)),
            len(lines) - len(set(lines)),
            repeated_words(ids),
            len(lines),
            int(np.count_nonzero(ids[1:] == ids[:-1])))


@F.pandas_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def text_measures(texts: pd.Series) -> pd.DataFrame:
    """:data:`MEASURES` of each text as one struct."""
    return pd.DataFrame([measure_text(t) for t in texts], columns=list(MEASURES))


def base_failed(measures: Column) -> Column:
    """Fewer than 10 words, or over a fifth of them in repeated windows."""
    return ((measures["n_words"] < 10)
            | (100 * measures["n_repeat_words"] > 20 * measures["n_words"]))


def _share(measures: Column, rule: str) -> Column:
    part, whole = RULES[rule]
    return F.least(measures[part] / F.greatest(measures[whole], F.lit(1)), F.lit(1.0))


def binomial_tail(losses: int, trials: int, rate: float) -> float:
    """P(X <= losses) for X ~ Binomial(trials, rate), summed exactly."""
    if losses >= trials:
        return 1.0
    i = np.arange(losses)
    steps = np.log((trials - i) / (i + 1.0)) + np.log(rate) - np.log1p(-rate)
    logs = trials * np.log1p(-rate) + np.concatenate([[0.0], np.cumsum(steps)])
    return float(min(1.0, np.exp(logs).sum()))


def certified_cutoff(good: np.ndarray, bad: np.ndarray, max_loss: float,
                     error: float) -> tuple[float | None, float]:
    """The best cutoff whose loss of good documents is proven small, and its lead.

    ``good[i]`` and ``bad[i]`` count documents with a share in step ``i``.
    Cutoffs are tested from the loosest to the tightest and testing stops at
    the first that fails, so the whole sequence errs with probability
    ``error`` at most.  Among the proven cutoffs, the one with the largest
    lead of rejected bad over rejected good documents wins; the loosest on
    ties.  ``None`` and 0 if no proven cutoff has a lead.
    """
    n_good, n_bad = int(good.sum()), int(bad.sum())
    best, cutoff, lost, caught = 0.0, None, 0, 0
    for step in range(len(good) - 1, 0, -1):
        lost, caught = lost + int(good[step]), caught + int(bad[step])
        if not n_good or binomial_tail(lost, n_good, max_loss) > error:
            break
        lead = caught / max(n_bad, 1) - lost / n_good
        if lead > best:
            best, cutoff = lead, step / STEPS
    return cutoff, best


def stratum_cutoffs(counts: dict[str, np.ndarray], max_loss: float,
                    error: float) -> dict[str, float | None]:
    """A cutoff or ``None`` for each rule of one stratum; together they lose more
    than ``max_loss`` of the good documents with probability ``error`` at most.

    ``counts`` holds the good and the bad documents per step for each rule.
    Four fifths of the error go to the rules on their own, the rest to all of
    them together; the larger lead wins.
    """
    alone = {r: certified_cutoff(*c, max_loss, 0.8 * error / len(counts)) for r, c in counts.items()}
    shared = {r: certified_cutoff(*c, max_loss / len(counts), 0.2 * error / len(counts))
              for r, c in counts.items()}
    best = max(alone, key=lambda r: alone[r][1])
    if alone[best][1] >= sum(lead for _, lead in shared.values()):
        return {r: alone[r][0] if r == best else None for r in counts}
    return {r: cutoff for r, (cutoff, _) in shared.items()}


def fit_cutoffs(docs: DataFrame, labels: DataFrame, stratum: str = "lang",
                max_loss: float = 0.02, error: float = 0.05) -> DataFrame:
    """Cutoffs per stratum: ``stratum`` and one nullable column per rule.

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 bad); of repeated
    labels the lowest counts.  ``max_loss`` bounds the share of good documents
    that all rules of a stratum reject together.  Only a histogram with one
    row per stratum, rule and step reaches the driver.
    """
    spark = docs.sparkSession
    measured = (docs.select("doc_id", F.col(stratum).cast("string").alias("stratum"),
                            text_measures("text").alias("m"))
                .where(~base_failed(F.col("m"))))
    marks = (labels.where("quality IN (0, 1)").groupBy("doc_id")
             .agg(F.min("quality").alias("quality")))
    shares = F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"),
                 F.floor(_share(F.col("m"), r) * STEPS).cast("int").alias("step"))
        for r in RULES]))
    histogram = (measured.join(marks, "doc_id").select("stratum", "quality", shares.alias("s"))
                 .groupBy("stratum", "s.rule", "s.step")
                 .agg(F.sum("quality").alias("good"),
                      F.sum(1 - F.col("quality")).alias("bad")).collect())
    counts: dict = defaultdict(lambda: np.zeros((2, STEPS + 1), np.int64))
    for row in histogram:
        counts[row.stratum, row.rule][:, row.step] += (row.good, row.bad)
    strata = sorted({s for s, _ in counts}, key=lambda s: (s is not None, s))
    rows = [(s, *stratum_cutoffs({r: counts[s, r] for r in RULES}, max_loss, error / len(strata)).values())
            for s in strata]
    return spark.createDataFrame(rows, StructType(
        [StructField("stratum", StringType())]
        + [StructField(r, DoubleType()) for r in RULES]))


def judge(docs: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """``docs`` with the measures, ``base_failed``, ``kept`` and
    ``failed_rule`` (the first cutoff reached, else null).

    ``cutoffs`` comes from :func:`fit_cutoffs`: one row per stratum, small
    enough to send to every task.
    """
    small = cutoffs.select(F.struct(*cutoffs.columns).alias("_cutoffs"))
    judged = (docs.withColumn("_measures", text_measures("text"))
              .join(F.broadcast(small),
                    F.col("_cutoffs.stratum").eqNullSafe(docs[stratum].cast("string")), "left"))
    measures = F.col("_measures")
    reached = F.coalesce(*[F.when(_share(measures, r) >= F.col(f"_cutoffs.{r}"), F.lit(r))
                           for r in RULES])
    return (judged.withColumns({name: measures[name] for name in MEASURES})
            .withColumn("base_failed", base_failed(measures))
            .withColumn("failed_rule", F.when(~F.col("base_failed"), reached))
            .withColumn("kept", ~F.col("base_failed") & F.col("failed_rule").isNull())
            .drop("_measures", "_cutoffs"))
