"""Ranked search of texts for the documents that share the most telling words.

First the documents are reduced to an index: their length and how often they hold
each word that is asked for.  Each task then searches its own share of it and
keeps every query's best documents; only those are merged.

Within a block of documents, each word has a posting list of documents and what
the word adds to their score, with a range-maximum sparse table on top.  The sum of
a query's maxima bounds every score in an interval of documents.  Intervals are
taken in the order of their bounds and split at the document with the largest
maximum, until no bound reaches the k-th best score.  Short intervals are scored
whole.

Defined results: null texts and texts without words are in no count and no result;
documents without an id count, but can't be found; queries without a known word
have no result; repeated query rows each have their own.  Only the named columns
are read.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import reduce
from math import floor, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import scratch_path

#: Weight of the document length in the score, in percent.
LENGTH_WEIGHT = 75

#: Postings that a task searches at a time, and those of an interval that is scored whole.
BLOCK_POSTINGS, LEAF_POSTINGS = 1 << 20, 1 << 12

#: Queries that are searched in one pass over the index.
PASS_QUERIES = 20_000

_DOC_BITS = 24

# Capitals become small, and all other ASCII characters but digits part words.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32
                    for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Runs of ASCII letters and digits and of all characters beyond ASCII."""
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


def index_documents(docs: DataFrame, words: Sequence[bytes]) -> DataFrame:
    """``doc_id``, ``length`` (all words) and the numbers of the given ``words``
    found, with their counts, for every document with a word."""
    number = {w: i for i, w in enumerate(words)}

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = words_of(text)
                counts = Counter(map(number.get, found))
                counts.pop(None, None)
                rows.append((len(found), list(counts), list(counts.values())))
            yield pd.DataFrame(rows, columns=["length", "words", "counts"]).assign(
                doc_id=batch["doc_id"].array)[["doc_id", "length", "words", "counts"]]

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        index, f"doc_id {id_type}, length long, words array<int>, counts array<int>").where("length > 0")


class PostingBlock:
    """Posting lists of a block of documents, laid end to end, with their
    range-maximum tables.  An entry holds a score and the document it is for."""

    def __init__(self, lengths, sizes, words, counts, weights, n_docs, all_words):
        m = 100 - LENGTH_WEIGHT + LENGTH_WEIGHT * lengths * n_docs // all_words
        # neighbours share their rarest word, so that few intervals hold a rare one
        doc = np.repeat(np.arange(len(sizes)), sizes)
        rarest = np.full(len(sizes), -1)
        np.maximum.at(rarest, doc, weights[words] << 32 | words)
        self.order = np.argsort(rarest, kind="stable")
        place = np.empty_like(self.order)
        place[self.order] = np.arange(len(sizes))
        score = weights[words] * (1_000_000_000 * counts // (1000 * counts + 8 * m[doc]))
        at = np.lexsort((place[doc], words))
        at = at[score[at] > 0]
        self.ends = np.searchsorted(words[at], np.arange(len(weights) + 1))
        self.keys = words[at] << _DOC_BITS | place[doc][at]
        self.tables = [score[at] << _DOC_BITS | place[doc][at]]
        longest, width = int(np.diff(self.ends).max(initial=0)), 1
        while 2 * width <= longest:
            last = self.tables[-1]
            self.tables.append(np.maximum(last[:-width], last[width:]))
            width *= 2

    def _maxima(self, starts, ends):
        """Largest entry of each range of postings, 0 if it is empty."""
        sizes, out = ends - starts, np.zeros(starts.shape, np.int64)
        level = np.frexp(np.maximum(sizes, 1))[1] - 1
        for i in np.unique(level[sizes > 0]):
            here = (level == i) & (sizes > 0)
            table = self.tables[i]
            out[here] = np.maximum(table[starts[here]], table[ends[here] - (1 << i)])
        return out

    def search(self, words, repeats, k, least=1):
        """Documents and scores that hold the ``k`` best of at least ``least``
        (ties with the last included) for a query's ``words``."""
        repeats = repeats[:, None]
        starts, ends = self.ends[words][:, None], self.ends[words + 1][:, None]
        best = np.empty((2, 0), np.int64)
        while True:
            maxima = self._maxima(starts, ends)
            bounds = (repeats * (maxima >> _DOC_BITS)).sum(0)
            open_ = bounds >= least
            starts, ends, maxima, bounds = starts[:, open_], ends[:, open_], maxima[:, open_], bounds[open_]
            if not len(bounds):
                return best
            # the most promising intervals are settled or split, the others wait
            now = np.zeros(len(bounds), bool)
            now[np.argsort(-bounds)[:16]] = True
            leaf = now & ((ends - starts).sum(0) <= LEAF_POSTINGS)
            split = now & ~leaf
            found = [best]
            if leaf.any():
                found.append(self._scores(starts[:, leaf], ends[:, leaf], repeats))
            s, e = starts[:, split], ends[:, split]
            if split.any():
                top = (repeats * (maxima[:, split] >> _DOC_BITS)).argmax(0)
                at = maxima[top, np.flatnonzero(split)] & ((1 << _DOC_BITS) - 1)
                key = words[:, None] << _DOC_BITS | at
                middle = np.searchsorted(self.keys, key)
                here = np.minimum(middle, len(self.keys) - 1)
                hit = self.keys[here] == key
                held = np.where(hit, self.tables[0][here] >> _DOC_BITS, 0)
                found.append(np.stack([at, (repeats * held).sum(0)]))
                starts = np.hstack([starts[:, ~now], s, middle + hit])
                ends = np.hstack([ends[:, ~now], middle, e])
            else:
                starts, ends = starts[:, ~now], ends[:, ~now]
            best = np.hstack(found)
            best = best[:, best[1] >= least]
            if best.shape[1] >= k:
                least = max(least, int(np.partition(best[1], -k)[-k]))
                best = best[:, best[1] >= least]

    def _scores(self, starts, ends, repeats):
        """Every document of the given intervals with its score."""
        sizes = (ends - starts).ravel()
        at = np.repeat(starts.ravel() - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        entries = self.tables[0][at]
        docs, which = np.unique(entries & ((1 << _DOC_BITS) - 1), return_inverse=True)
        times = np.repeat(np.broadcast_to(repeats, starts.shape).ravel(), sizes)
        scores = np.zeros(len(docs), np.int64)
        np.add.at(scores, which, times * (entries >> _DOC_BITS))
        return np.stack([docs, scores])


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The batches joined up to about :data:`BLOCK_POSTINGS` postings."""
    held, postings = [], 0
    for batch in batches:
        held.append(batch)
        postings += int(batch["words"].map(len).sum())
        if postings >= BLOCK_POSTINGS:
            yield pd.concat(held, ignore_index=True)
            held, postings = [], 0
    if held:
        yield pd.concat(held, ignore_index=True)


def _search_pass(index: DataFrame, weights: list[int], n_docs: int, all_words: int,
                 queries: list[Counter], k: int) -> DataFrame:
    """``query`` (its position), ``doc_id`` and ``score``: the best of each task."""
    asked = [(np.fromiter(q, np.int64, len(q)), np.fromiter(q.values(), np.int64, len(q))) for q in queries]

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = [pd.DataFrame({"doc_id": [], "score": []}, dtype="int64")] * len(asked)
        for rows in _blocks(batches):
            sizes = rows["words"].map(len).to_numpy()
            words, counts = (np.concatenate(rows[c].to_numpy()).astype(np.int64) for c in ("words", "counts"))
            block = PostingBlock(rows["length"].to_numpy(), sizes, words, counts,
                                 np.array(weights, np.int64), n_docs, all_words)
            ids = rows["doc_id"].to_numpy()[block.order]
            for i, (terms, repeats) in enumerate(asked):
                least = best[i]["score"].iloc[-1] if len(best[i]) == k else 1
                docs, scores = block.search(terms, repeats, k, least)
                if len(docs):
                    best[i] = (pd.concat([best[i], pd.DataFrame({"doc_id": ids[docs], "score": scores})])
                               .sort_values(["score", "doc_id"], ascending=[False, True])[:k])
        for i, rows in enumerate(best):
            yield rows.assign(query=i)[["query", "doc_id", "score"]]

    return index.where(F.col("doc_id").isNotNull()).mapInPandas(search, "query int, doc_id long, score long")


def rank_documents(docs: DataFrame, queries: DataFrame, id_column: str = "item_id", k: int = 10) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for every row of
    ``queries`` (``text`` and ``id_column``): ``rank`` from 1, ``doc_id`` (a whole
    number) and ``score``; equal scores by ascending ``doc_id``.

    Queries are gathered in passes of about :data:`PASS_QUERIES`.
    """
    spark = docs.sparkSession
    passes = max(1, -(-queries.count() // PASS_QUERIES))
    out = []
    for number in range(passes):
        rows = queries.select(id_column, "text").where(
            F.pmod(F.xxhash64(id_column, "text"), F.lit(passes)) == number).collect()
        texts = [Counter(words_of(row["text"])) for row in rows]
        words = sorted(set().union(*texts))
        path = scratch_path(spark, "word-index")
        index_documents(docs, words).write.parquet(path)
        index = spark.read.parquet(path)
        n_docs, all_words = index.agg(F.count(F.lit(1)), F.sum("length")).first()
        held = dict(index.select(F.explode("words").alias("word")).groupBy("word").count().collect())
        weights = [floor(1000 * log((2 * n_docs + 2) / (2 * held.get(i, 0) + 1))) for i in range(len(words))]
        number_of = {w: i for i, w in enumerate(words)}
        asked = [Counter({number_of[w]: n for w, n in t.items() if number_of[w] in held}) for t in texts]
        found = _search_pass(index, weights, n_docs, all_words or 1, asked, k)
        best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        names = spark.createDataFrame([(i, row[id_column]) for i, row in enumerate(rows)],
                                      f"query int, {id_column} {queries.schema[id_column].dataType.simpleString()}")
        out.append(found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
                   .join(F.broadcast(names), "query").select(id_column, "rank", "doc_id", "score"))
    return reduce(DataFrame.union, out)
