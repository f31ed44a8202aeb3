"""Language identification with bit-sliced Bloom filters of letter trigrams.

One table of bit masks answers for all languages at once: bit ``l`` of a slot
belongs to language ``l``, and the AND of a trigram's slots is the set of
languages that contain it.  A text goes to the language that contains most of
its trigrams, after the hits expected from false positives are taken off.

A trigram belongs to a language if at least ``min_share`` of its training
documents contain it, so the filters stay small however long the training
texts are.

Defined results: a null text, or one without a letter, is :data:`UNDETERMINED`
with score 0; so is every text when no training document has a language.  If
no language contains any of a text's trigrams, the language with the most
training documents is named, with score 0.  Input columns named like a result
column are replaced; rows are judged one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

UNDETERMINED = "und"

_MIXER = np.uint64(0x9E3779B97F4A7C15)
_HASHES = 3


@lru_cache(maxsize=1)
def _is_letter() -> np.ndarray:
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def trigrams(text: str | None) -> np.ndarray:
    """Trigrams of the lower-cased text around each letter, as integers;
    everything that isn't a letter counts as a space."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), "<u4")
    padded = np.zeros(len(points) + 2, np.uint64)
    padded[1:-1] = np.where(_is_letter()[points], points, 0)
    middle = padded[1:-1]
    codes = padded[:-2] | middle << np.uint64(21) | padded[2:] << np.uint64(42)
    return codes[middle != 0]


@dataclass(frozen=True)
class LanguageFilters:
    """``masks[slot, l // 64]`` has bit ``l % 64`` for language ``l``;
    languages are ordered by falling number of training documents."""

    languages: tuple[str, ...]
    masks: np.ndarray

    @classmethod
    def build(cls, grams: dict[str, np.ndarray], languages: tuple[str, ...]) -> "LanguageFilters":
        most = max((len(g) for g in grams.values()), default=1)
        slots = 1 << max(10, int(8 * _HASHES * most - 1).bit_length())
        masks = np.zeros((slots, (len(languages) + 63) // 64), np.uint64)
        filters = cls(languages, masks)
        for i, language in enumerate(languages):
            for at in filters._slots(grams.get(language, np.zeros(0, np.uint64))):
                masks[at, i // 64] |= np.uint64(1 << i % 64)
        return filters

    def _slots(self, codes: np.ndarray) -> Iterator[np.ndarray]:
        bits = np.uint64(len(self.masks).bit_length() - 1)
        mixed = codes
        for _ in range(_HASHES):
            mixed = (mixed ^ mixed >> np.uint64(29)) * _MIXER
            yield (mixed >> (np.uint64(64) - bits)).astype(np.int64)

    def false_rates(self) -> np.ndarray:
        """Chance that a trigram foreign to a language passes its filter."""
        return np.array([np.mean(self.masks[:, i // 64] >> np.uint64(i % 64) & np.uint64(1))
                         for i in range(len(self.languages))]) ** _HASHES

    def hits(self, codes: np.ndarray) -> np.ndarray:
        """How many of the trigrams each language's filter contains."""
        found = None
        for at in self._slots(codes):
            found = self.masks[at] if found is None else found & self.masks[at]
        return np.array([np.count_nonzero(found[:, i // 64] & np.uint64(1 << i % 64))
                         for i in range(len(self.languages))])

    def predict(self, text: str | None, false_rates: np.ndarray) -> tuple[str, float]:
        codes = trigrams(text)
        if not len(codes) or not self.languages:
            return UNDETERMINED, 0.0
        share = (self.hits(codes) / len(codes) - false_rates) / (1 - false_rates)
        best = int(np.argmax(share))
        return self.languages[best], float(min(1.0, max(0.0, share[best])))


def _document_frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for language, texts in batch.groupby("lang")["text"]:
            grams = [np.unique(trigrams(t)) for t in texts]
            codes, docs = np.unique(np.concatenate(grams), return_counts=True)
            yield pd.DataFrame({"lang": language, "gram": codes.astype(np.int64), "docs": docs})


def fit(docs: DataFrame, docs_per_language: int = 50_000,
        min_share: float = 0.02) -> LanguageFilters:
    """Learn the filters from ``text`` and non-null ``lang``.

    About ``docs_per_language`` documents of each language are used, chosen by
    a hash of their text.  The driver receives one row per language, and the
    trigrams found in at least ``min_share`` of its sample.
    """
    known = docs.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageFilters.build({}, ())
    rates = F.create_map(*[F.lit(x) for k, n in sizes.items()
                           for x in (k, min(1.0, docs_per_language / n))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000
    sample = known.where(draw < rates[F.col("lang")])
    frequent = (sample.mapInPandas(_document_frequencies, "lang string, gram long, docs long")
                .groupBy("lang", "gram").agg(F.sum("docs").alias("docs")))
    needed = F.create_map(*[F.lit(x) for k, n in sizes.items()
                            for x in (k, min_share * min(n, docs_per_language))])
    rows = frequent.where(F.col("docs") >= needed[F.col("lang")]).toPandas()
    grams = {k: g.to_numpy().astype(np.uint64) for k, g in rows.groupby("lang")["gram"]}
    return LanguageFilters.build(grams, tuple(sorted(sizes, key=lambda k: (-sizes[k], k))))


def predictor(filters: LanguageFilters, text: str = "text") -> Column:
    """A struct column of ``lang_pred`` and ``score`` (0 to 1: the share of
    trigrams that the named language contains)."""
    rates = filters.false_rates()

    @F.pandas_udf(StructType([StructField("lang_pred", StringType()),
                              StructField("score", DoubleType())]))
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([filters.predict(t, rates) for t in texts],
                            columns=["lang_pred", "score"])

    return predict(text)


def identify(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``."""
    guess = F.col("_language")
    return (docs.withColumn("_language", predictor(filters))
            .withColumns({"lang_pred": guess["lang_pred"], "score": guess["score"]})
            .drop("_language"))
