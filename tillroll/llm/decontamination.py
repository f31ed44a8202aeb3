"""Find passages of benchmark items in documents, edited copies included.

A document window as long as an item is compared with it by word edits.  The
CGK random walk turns edit distance into Hamming distance: it reads a word
sequence with random pauses that depend only on the step and the word, so two
similar sequences soon read the same words at the same steps again.  Hashing a
few sampled steps of the walk then brings similar windows and items together;
walks are repeated until the target recall is reached.  Every pair found this
way is verified with the exact edit distance.

Walks start only at windows with enough words of the benchmark's vocabulary and
an unbroken run of an item's words in reach: any other window needs more edits
than allowed, so none is lost by it.

Defined results: words are runs of letters, digits and underscores, in lower
case; in scripts that write no spaces every character is a word.  Items with fewer
than ``min_words`` words are found where they stand unedited; by default single words
are not looked for, since any text may hold them (``least_words``).  Null and empty texts contain nothing.  Repeated items are
found under each of their ids.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import repeat
from math import ceil, log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, LongType, StructField,
                               StructType)

#: Thai, Lao, Burmese, Khmer, Japanese and Chinese write no spaces between words.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff"

_WORD = re.compile(rf"[{_UNSPACED}]|[^\W{_UNSPACED}]+")

#: Words read by one walk, and how likely both walks read the same word at a
#: sampled step when a fifth of the words differ.
SAMPLES, AGREEMENT = 3, 0.55

MATCH = StructType([StructField("item_id", LongType()), StructField("start_word", IntegerType()),
                    StructField("edits", IntegerType()), StructField("similarity", DoubleType())])


def words_of(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def prefix_edits(item: np.ndarray, region: np.ndarray) -> int:
    """Fewest word edits between ``item`` and any prefix of ``region``."""
    steps = np.arange(len(region) + 1)
    row = steps.copy()
    for i, word in enumerate(item, 1):
        best = np.empty_like(row)
        best[0] = i
        np.minimum(row[1:] + 1, row[:-1] + (region != word), out=best[1:])
        row = np.minimum.accumulate(best - steps) + steps
    return int(row.min())


class ItemIndex:
    """Benchmark items of one block, hashed by sampled steps of their walks."""

    def __init__(self, items: Sequence[tuple[int, str]], similarity: float = 0.8,
                 recall: float = 0.99, least_words: int = 2, min_words: int = 8, seed: int = 1):
        numbers: dict[str, int] = {}
        self.items = [(item_id, np.array([numbers.setdefault(w, len(numbers) + 1) for w in words]))
                      for item_id, words in ((i, words_of(t)) for i, t in items)
                      if len(words) >= max(1, least_words)]
        long = [words for _, words in self.items if len(words) >= min_words]
        self.vocabulary, self.similarity = numbers, similarity
        # the edits part an item into pieces, the longest of which has this many words
        self.run = min((min(3, ceil((len(w) - k) / (k + 1))) for w in long
                        for k in [self.allowed(len(w))]), default=1)
        self.runs = np.unique(np.concatenate(
            [self._run_codes(w) for w in long] or [np.zeros(0, np.int64)]))
        walks = ceil(log(1 - recall) / log(1 - AGREEMENT**SAMPLES))
        rng = np.random.default_rng(seed)
        by_size: dict[int, list[int]] = defaultdict(list)
        self.short: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        for at, (_, words) in enumerate(self.items):
            if len(words) < min_words:
                self.short[len(words)][int(self._hashes(words, len(words))[0])].append(at)
                continue
            by_size[int(2 * np.log2(len(words)))].append(at)
        self.classes = []
        for members in by_size.values():
            sizes = [len(self.items[i][1]) for i in members]
            self.classes.append((min(sizes), max(sizes), self.allowed(max(sizes)),
                                 [self._new_walk(members, min(sizes), rng) for _ in range(walks)]))

    def allowed(self, n_words: int) -> int:
        return int((1 - self.similarity) * n_words + 1e-9)

    def _run_codes(self, words: np.ndarray) -> np.ndarray:
        """Each run of ``self.run`` words as one integer."""
        n = max(0, len(words) - self.run + 1)
        code = np.zeros(n, np.int64)
        for shift in range(self.run):
            code = code * (len(self.vocabulary) + 1) + words[shift:shift + n]
        return code

    @staticmethod
    def _hashes(words: np.ndarray, length: int) -> np.ndarray:
        """A hash of each run of ``length`` words."""
        n = max(0, len(words) - length + 1)
        out = np.zeros(n, np.uint64)
        for shift in range(length):
            out = out * np.uint64(0x9E3779B97F4A7C15) + words[shift:shift + n].astype(np.uint64) + np.uint64(1)
        return out

    def _new_walk(self, members: list[int], length: int, rng: np.random.Generator) -> tuple:
        """Random pauses, sampled steps with the words that items have there,
        and the items by hash."""
        chosen = rng.choice(2 * length - 2, SAMPLES, replace=False)
        pauses = rng.integers(0, 2, (chosen.max() + 1, len(self.vocabulary) + 1), dtype=np.int8)
        seen = {int(step): np.ones(len(self.vocabulary) + 1, bool) for step in np.sort(chosen)}
        walked = {i: self._walk(self.items[i][1], np.zeros(1, np.int64), pauses, seen)[1]
                  for i in members}
        found: dict[tuple, list[int]] = defaultdict(list)
        for i, read in walked.items():
            found[tuple(read[:, 0].tolist())].append(i)
        for k, step in enumerate(seen):
            seen[step] = np.zeros(len(self.vocabulary) + 1, bool)
            seen[step][[read[k, 0] for read in walked.values()]] = True
        return pauses, seen, found

    @staticmethod
    def _walk(words: np.ndarray, starts: np.ndarray, pauses: np.ndarray,
              seen: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Walk from all ``starts`` at once.  Returns those that read a word of
        some item at every sampled step, and the words read there."""
        at, last, kept = starts, len(words) - 1, np.zeros((0, len(starts)), np.int64)
        for step, pause in enumerate(pauses):
            read = words[np.minimum(at, last)]
            if step in seen:
                some = seen[step][read]
                starts, at, read = starts[some], at[some], read[some]
                kept = np.vstack([kept[:, some], read])
            at = at + pause[read]
        return starts, kept

    def _run_starts(self, ids: np.ndarray) -> np.ndarray:
        """Where an unbroken run of an item's words starts in ``ids``."""
        if not len(self.runs):
            return self.runs
        codes = self._run_codes(ids)
        whole = np.ones(len(codes), bool)
        for shift in range(self.run):
            whole &= ids[shift:shift + len(codes)] > 0
        at = np.flatnonzero(whole)
        place = np.minimum(np.searchsorted(self.runs, codes[at]), len(self.runs) - 1)
        return at[self.runs[place] == codes[at]]

    def matches(self, texts: Sequence[str | None]) -> list[list[tuple[int, int, int, float]]]:
        """For each text the items in it, with start and edits of the best passage."""
        if not self.items or not len(texts):
            return [[] for _ in texts]
        each = []
        for text in texts:
            words = words_of(text)
            each.append(np.fromiter(map(self.vocabulary.get, words, repeat(0)), np.int64, len(words)))
        ids = np.concatenate(each)
        bounds = np.concatenate([[0], np.cumsum([len(e) for e in each])])
        runs, n = self._run_starts(ids), len(ids)
        known = np.concatenate([[0], np.cumsum(ids > 0)])
        best: dict[tuple[int, int], tuple[int, int]] = {}
        for shortest, longest, edits, walks in self.classes if len(runs) else ():
            # an item starts where enough known words follow and a run is in reach
            reach = np.cumsum(np.bincount(np.maximum(runs - longest - edits, 0), minlength=n + 1)
                              - np.bincount(runs + 1, minlength=n + 1))
            ends = np.minimum(np.arange(n) + shortest, n)
            starts = np.flatnonzero((reach[:n] > 0) & (known[ends] - known[:n] >= shortest - edits))
            pairs = set()
            for pauses, seen, found in walks:
                at, read = self._walk(ids, starts, pauses, seen)
                for start, key in zip(at.tolist(), zip(*read.tolist())):
                    pairs.update((start, i) for i in found.get(key, ()))
            for start, i in sorted(pairs):
                item, most = self.items[i][1], self.allowed(len(self.items[i][1]))
                doc = int(np.searchsorted(bounds, start, "right")) - 1
                region = ids[start:min(start + len(item) + most, bounds[doc + 1])]
                if np.array_equal(region[:len(item)], item):
                    best[doc, i] = (0, start - int(bounds[doc]))
                if best.get((doc, i), (1,))[0] == 0:
                    continue
                if len(set(item.tolist()) - set(region.tolist())) > most:
                    continue
                distance = prefix_edits(item, region)
                if distance <= most and distance < best.get((doc, i), (most + 1,))[0]:
                    best[doc, i] = (distance, start - int(bounds[doc]))
        for length, items in self.short.items():
            hashes = self._hashes(ids, length)
            for start in np.flatnonzero(np.isin(hashes, np.array(list(items), np.uint64))).tolist():
                doc = int(np.searchsorted(bounds, start, "right")) - 1
                for i in items[int(hashes[start])]:
                    if np.array_equal(ids[start:min(start + length, bounds[doc + 1])], self.items[i][1]):
                        best.setdefault((doc, i), (0, start - int(bounds[doc])))
        out: list[list[tuple[int, int, int, float]]] = [[] for _ in texts]
        for (doc, i), (distance, start) in sorted(best.items()):
            item_id, item = self.items[i]
            out[doc].append((item_id, start, distance, 1 - distance / len(item)))
        return out


def item_blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple[int, str]]]:
    """The items in blocks of about ``block_chars`` characters, read in turn."""
    block, size = [], 0
    for row in benchmark.where("text IS NOT NULL").select("item_id", "text").toLocalIterator():
        block.append((row.item_id, row.text))
        size += len(row.text)
        if size >= block_chars:
            yield block
            block, size = [], 0
    yield block


def matcher(index: ItemIndex, text: str = "text") -> Column:
    """An array of :data:`MATCH` for the items of one block."""

    @F.pandas_udf(ArrayType(MATCH))
    def find(texts: pd.Series) -> pd.Series:
        names = MATCH.names
        return pd.Series([[dict(zip(names, m)) for m in found] for found in index.matches(texts)],
                         dtype=object)

    return find(text)


def contaminated_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8,
                          recall: float = 0.99, least_words: int = 2,
                          block_chars: int = 4_000_000) -> DataFrame:
    """``doc_id``, ``item_id``, ``start_word``, ``edits`` and ``similarity`` of
    each document and benchmark item in it.

    A benchmark of any size is compared in blocks of bounded size, each in one
    pass over the documents.
    """
    found = [docs.select("doc_id", F.explode(matcher(ItemIndex(block, similarity, recall, least_words)))
                         .alias("m")).select("doc_id", "m.*")
             for block in item_blocks(benchmark, block_chars)]
    return reduce(DataFrame.unionByName, found)


def decontaminate(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8,
                  recall: float = 0.99, least_words: int = 2, block_chars: int = 4_000_000) -> DataFrame:
    """The documents, all columns kept, that contain no benchmark item."""
    for block in item_blocks(benchmark, block_chars):
        docs = docs.where(F.size(matcher(ItemIndex(block, similarity, recall, least_words))) == 0)
    return docs
