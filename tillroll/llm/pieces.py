"""SentencePiece encoding with seeded merge-dropout, and exact decoding.

Pieces are merged as in byte-pair encoding: the agenda offers the pair whose
union ranks highest in the vocabulary, leftmost first.  With dropout, each
candidate is skipped with the same chance, decided by a hash of the seed, the
document, the word's place in it and the step, so each repeat of a word can be
cut in another way.  The same seed, document and text always give the same ids,
on any executor.  Without dropout the result equals the SentencePiece library's.

Merges never cross from a letter to a following space, so texts are encoded
word by word.  The agendas of thousands of words advance together, one step of
each at a time, as rows of a matrix.  Equal words are merged once per group of
texts, and again only where a step is skipped.

Defined results: a null text gives null ids; an empty one gives none.
Characters outside the vocabulary, and the space symbol itself, become bytes,
so every text decodes to exactly itself.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, BooleanType, IntegerType, StringType, StructField,
                               StructType)

#: How pieces write a space.
_SPACE = "▁"

#: Symbols are piece ids, or this number plus the code point of a character without a piece.
_CHARACTER = 1 << 24

#: Rank of a pair that isn't merged.
_NEVER = np.iinfo(np.int32).max

#: Most characters of the words in one matrix; longer words have a heap each.
_WIDTHS = (8, 16, 32, 64)

#: Rows of a matrix, and characters of the texts that are encoded together.
_ROWS, _GROUP = 8192, 1 << 20


def _mixed(x: np.ndarray) -> np.ndarray:
    """SplitMix64's output function."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def keyed_hash(keys: np.ndarray, number: np.ndarray | int) -> np.ndarray:
    """A hash of 64-bit keys and a number each."""
    return _mixed(keys + np.asarray(number).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions from each start on, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


class MergeEncoder:
    """Encoder and decoder for a byte-pair SentencePiece model with byte pieces,
    given as its file's bytes."""

    def __init__(self, model: bytes, dropout: float = 0.0, seed: int = 0):
        model = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(model.get_piece_size())
        byte_ids = {int(model.id_to_piece(i)[3:-1], 16): i for i in ids if model.is_byte(i)}
        plain = [i for i in ids
                 if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.ids = {model.id_to_piece(i): i for i in plain}
        self.content = {i: model.id_to_piece(i).replace(_SPACE, " ").encode() for i in plain}
        self.content |= {i: bytes([b]) for b, i in byte_ids.items()}
        self.bytes = np.array([byte_ids[b] for b in range(256)], np.int32)
        lines = "" if any("\n" in piece for piece in self.ids) else "\n"
        # a word ends before a mark, unless some piece holds its last letter and a mark
        marks = set(string.punctuation) - {"_"}
        tied = {"_"} | {a for p in self.ids for a, b in zip(p, p[1:])
                        if b in marks and re.match(r"\w", a)}
        self.words = re.compile(rf" *\w++(?<![{''.join(sorted(tied))}])"
                                rf"(?=[{re.escape(''.join(sorted(marks)))}])"
                                rf"| *[^ {lines}]+| +|{lines or ' '}")
        self.dropout, self.seed = dropout, seed
        self._index_pairs({self.ids[p]: -model.get_score(self.ids[p]) for p in self.ids})

    def _index_pairs(self, scores: dict[int, float]) -> None:
        """Sorted codes of all pairs of symbols that make a piece, with the
        piece and its rank, and the symbol of every character."""
        self.symbols = np.arange(0x110000, dtype=np.int32) + _CHARACTER
        for piece, i in self.ids.items():
            if len(piece) == 1 and piece != _SPACE:
                self.symbols[ord(piece)] = i
        self.symbols[ord(" ")] = self.ids.get(_SPACE, _CHARACTER + ord(" "))

        def symbol(part: str) -> int | None:
            return int(self.symbols[ord(part.replace(_SPACE, " "))]) if len(part) == 1 else self.ids.get(part)

        pairs = [(a << 32 | b, i) for piece, i in self.ids.items() for cut in range(1, len(piece))
                 if (a := symbol(piece[:cut])) is not None and (b := symbol(piece[cut:])) is not None]
        codes, unions = np.array(sorted(pairs) or [(-1, 0)], np.int64).T
        ranks = np.unique([scores[i] for i in unions.tolist()], return_inverse=True)[1]
        # the last entry stands for all pairs that make no piece
        self.codes = np.append(codes, np.iinfo(np.int64).max)
        self.unions = np.append(unions, -1).astype(np.int32)
        self.ranks = np.append(ranks, _NEVER).astype(np.int32)

    def _pairs(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Union and rank of each pair of symbols."""
        codes = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.codes, codes)
        at[self.codes[at] != codes] = -1
        return self.unions[at], self.ranks[at]

    def _skipped(self, keys: np.ndarray, step: np.ndarray | int) -> np.ndarray:
        """Whether the words with these keys skip the candidate of this step."""
        return (keyed_hash(keys, step) >> np.uint64(11)) < self.dropout * 2.0**53

    def _merge_together(self, words: np.ndarray, keys: np.ndarray | None
                        ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Merge each row of symbols, which -1 precedes and follows.  Gives all
        remaining symbols, their number per row, and the steps taken."""
        count, width = words.shape
        symbols, after = words.ravel(), np.arange(1, words.size + 1)
        before = after - 2
        unions, ranks = (np.append(x, x[:1]) for x in self._pairs(symbols[:-1], symbols[1:]))
        ranks[-1] = _NEVER
        table, steps, rows, step = ranks.reshape(count, width), np.zeros(count, np.int64), np.arange(count), 0
        while True:
            left = rows * width + table[rows].argmin(axis=1)
            due = ranks[left] < _NEVER
            rows, left = rows[due], left[due]
            if not len(rows):
                break
            step += 1
            steps[rows] = step
            if keys is not None:
                skipped = self._skipped(keys[rows], step)
                ranks[left[skipped]] = _NEVER
                left = left[~skipped]
            right = after[left]
            beyond, earlier = after[right], before[left]
            symbols[left], symbols[right], ranks[right] = unions[left], -1, _NEVER
            after[left], before[beyond] = beyond, left
            unions[left], ranks[left] = self._pairs(symbols[left], symbols[beyond])
            unions[earlier], ranks[earlier] = self._pairs(symbols[earlier], symbols[left])
        rest = words >= 0
        return words[rest], rest.sum(axis=1), steps

    def _merge_alone(self, word: np.ndarray, key: np.ndarray | None) -> np.ndarray:
        """The same for one long word, with a heap, whose cost per merge hardly
        grows with the word."""
        # a candidate arises per pair at first, and two per merge
        skips = (np.zeros(1, bool) if key is None
                 else self._skipped(key, np.arange(1, 3 * len(word) + 1))).tolist()
        parts, end = word.tolist(), len(word)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        unions, ranks = self._pairs(word[:-1], word[1:])
        heap = [(ranks[i].item(), i, i + 1, parts[i], parts[i + 1], unions[i].item())
                for i in np.flatnonzero(ranks < _NEVER).tolist()]
        heap.sort()
        step = 0
        while heap:
            _, left, right, a, b, union = heappop(heap)
            if parts[left] != a or parts[right] != b or after[left] != right:
                continue       # one of the two has been merged meanwhile
            step += 1
            if key is not None and skips[step - 1]:
                continue
            parts[left], parts[right], after[left] = union, -1, after[right]
            if after[left] < end:
                before[after[left]] = left
            for i, j in ((left, after[left]), (before[left], left)):
                if i >= 0 and j < end:
                    code = parts[i] << 32 | parts[j]
                    at = int(self.codes.searchsorted(code))
                    if self.codes[at] == code:
                        heappush(heap, (self.ranks[at].item(), i, j, parts[i], parts[j], self.unions[at].item()))
        return np.array([p for p in parts if p >= 0], np.int32)

    def _merge(self, symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray,
               keys: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Merge the words at ``starts``.  Gives all remaining symbols, where
        each word's begin, their number, and the steps taken (0 for long words)."""
        found, size = [np.zeros(0, np.int32)], 0
        begins, counts, steps = (np.zeros(len(starts), np.int64) for _ in range(3))
        shorter = 0
        for width in _WIDTHS:
            fitting = np.flatnonzero((lengths > shorter) & (lengths <= width))
            shorter = width
            for i in range(0, len(fitting), _ROWS):
                rows = fitting[i:i + _ROWS]
                words = np.full((len(rows), width + 2), -1, np.int32)
                words[:, 1:-1][np.arange(width) < lengths[rows, None]] = symbols[
                    _ranges(starts[rows], lengths[rows])]
                rest, counts[rows], steps[rows] = self._merge_together(words, None if keys is None else keys[rows])
                begins[rows] = size + np.cumsum(counts[rows]) - counts[rows]
                found.append(rest)
                size += len(rest)
        for i in np.flatnonzero(lengths > shorter).tolist():
            rest = self._merge_alone(symbols[starts[i]:starts[i] + lengths[i]], None if keys is None else keys[i])
            begins[i], counts[i] = size, len(rest)
            found.append(rest)
            size += len(rest)
        return np.concatenate(found), begins, counts, steps

    def _encode_group(self, texts: Sequence[str], keys: Sequence[int]) -> list[np.ndarray]:
        numbers: defaultdict[str, int] = defaultdict()
        numbers.default_factory = numbers.__len__
        found = [np.array([*map(numbers.__getitem__, self.words.findall(" " + t))] if t else [], np.int64)
                 for t in texts]
        sizes, words = np.array([len(f) for f in found]), np.concatenate(found)
        lengths = np.fromiter(map(len, numbers), np.int64, len(numbers))
        symbols = self.symbols[np.frombuffer("".join(numbers).encode("utf-32-le"), np.uint32)]
        starts = np.cumsum(lengths) - lengths
        if self.dropout:
            lone = lengths > _WIDTHS[-1]       # not merged before their skips are known
            rest, begins, counts, steps = self._merge(symbols, starts, np.where(lone, 0, lengths), None)
            seeds = keyed_hash(np.array([k % 2**64 for k in keys], np.uint64), self.seed % 2**63)
            drawn = keyed_hash(np.repeat(seeds, sizes), _ranges(np.zeros(len(sizes), np.int64), sizes))
            dropped, places, step = lone[words], np.arange(len(words)), 0
            while len(places := places[steps[words[places]] > step]):
                step += 1
                skipped = self._skipped(drawn[places], step)
                dropped[places[skipped]] = True
                places = places[~skipped]
            anew = np.flatnonzero(dropped)
            more = self._merge(symbols, starts[words[anew]], lengths[words[anew]], drawn[anew])
            begins, counts = begins[words], counts[words]
            begins[anew], counts[anew] = more[1] + len(rest), more[2]
            rest = np.concatenate([rest, more[0]])
        else:
            rest, begins, counts, _ = self._merge(symbols, starts, lengths, None)
            begins, counts = begins[words], counts[words]
        out = rest[_ranges(begins, counts)]
        ends = np.concatenate([[0], np.cumsum(counts)])[np.cumsum(sizes)]
        out, ends = self._with_bytes(out, ends)
        return np.split(out, ends[:-1])

    def _with_bytes(self, symbols: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters without a piece by their bytes, and move the ends of the texts."""
        foreign = symbols >= _CHARACTER
        if not foreign.any():
            return symbols, ends
        points = symbols[foreign] - _CHARACTER
        sizes = np.ones(len(symbols), np.int64)
        sizes[foreign] += (points >= 0x80).astype(int) + (points >= 0x800) + (points >= 0x10000)
        out = np.repeat(symbols, sizes)
        text = points.astype("<u4").tobytes().decode("utf-32-le").encode()
        out[out >= _CHARACTER] = self.bytes[np.frombuffer(text, np.uint8)]
        return out, np.concatenate([[0], np.cumsum(sizes)])[ends]

    def encode_all(self, texts: Sequence[str], keys: Sequence[int]) -> Iterator[np.ndarray]:
        """Ids of each text, with a space put before it; ``keys`` are the
        documents' own, and other keys draw other skips."""
        first, size = 0, 0
        for i, text in enumerate(texts):
            size += len(text)
            if size >= _GROUP or i == len(texts) - 1:
                yield from self._encode_group(texts[first:i + 1], keys[first:i + 1])
                first, size = i + 1, 0

    def encode(self, text: str, key: int = 0) -> np.ndarray:
        """:meth:`encode_all` for one text."""
        return next(self.encode_all([text], [key]))

    def decode(self, ids: Sequence[int]) -> str:
        """The text that :meth:`encode` was given."""
        return b"".join(map(self.content.__getitem__, np.asarray(ids).tolist()))[1:].decode()


@lru_cache(maxsize=2)
def _encoder(model: bytes, dropout: float = 0.0, seed: int = 0) -> MergeEncoder:
    """An encoder that a worker keeps for its next tasks, since building one takes
    as long as encoding a MB of text.  Its tables have a fixed size."""
    return MergeEncoder(model, dropout, seed)


def encoded(model: bytes, text: str = "text", dropout: float = 0.1, seed: int = 0,
            document: str | None = None) -> Column:
    """A struct column: ``ids``, and ``exact``, whether they were decoded again
    to the same text (null for a null text).

    Dropout draws anew for each text and, if given, each value of the column
    ``document``.
    """

    @F.pandas_udf(StructType([StructField("ids", ArrayType(IntegerType())),
                              StructField("exact", BooleanType())]))
    def encode(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(model, dropout, seed)
        for texts, keys in batches:
            given = texts.notna()
            out = pd.DataFrame({"ids": None, "exact": None}, index=texts.index, dtype=object)
            ids = list(encoder.encode_all(texts[given].tolist(), keys[given].tolist()))
            out.loc[given, "ids"] = pd.Series(ids, texts.index[given], dtype=object)
            out.loc[given, "exact"] = [encoder.decode(i) == t for i, t in zip(ids, texts[given])]
            yield out

    return encode(text, F.xxhash64(text, *[document] * (document is not None)))


def decoded(model: bytes, ids: str = "ids") -> Column:
    """The text of a column of ids."""

    @F.pandas_udf(StringType())
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = _encoder(model)
        for rows in batches:
            yield pd.Series([None if r is None else encoder.decode(r) for r in rows], dtype=object)

    return decode(ids)


def encode_documents(docs: DataFrame, model_file: str, dropout: float = 0.1,
                     seed: int = 0) -> DataFrame:
    """``doc_id``, ``n_pieces``, ``exact`` and ``ids`` of every document.

    The model file is read once, here, and sent to the tasks.
    """
    with open(model_file, "rb") as file:
        pieces = encoded(file.read(), "text", dropout, seed, "doc_id")
    return (docs.select("doc_id", pieces.alias("p"))
            .select("doc_id", F.size("p.ids").alias("n_pieces"), "p.exact", "p.ids"))
