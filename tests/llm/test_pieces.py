"""Merge encoding against the SentencePiece library, and exact round trips."""

import os
import random

import numpy as np
import pytest
import sentencepiece

from tillroll.llm import pieces

TEXTS = ["", " ", "a", "Hello world", "  two  spaces \n\n new line\tand tab ", "▁ own ▁▁symbol▁",
         "日本語 und Ökö 🙂 \u0000 nul", "x" * 3000, "the " * 50, "ab c\r\n"]


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture(scope="module")
def model(model_file):
    with open(model_file, "rb") as file:
        return file.read()


def made_up_texts(n):
    rng = random.Random(4)
    parts = ["the", "ing", "Tion", " ", "  ", "\n", "é", "12", ".", "▁", "q", " of", "🙂", "ß"]
    return ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(n)]


def test_without_dropout_ids_equal_the_library(model):
    encoder = pieces.MergeEncoder(model)
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    for text in TEXTS + made_up_texts(500):
        if "▁" not in text:        # the library turns the text's own symbol into a space
            assert encoder.encode(text).tolist() == library.encode(text), text


def plain_dropout(encoder, model, text, key):
    """Ids by one agenda per word, searched from the start at every step."""
    library, ids = sentencepiece.SentencePieceProcessor(model_proto=model), []
    document = pieces.keyed_hash(np.array([key], np.uint64), encoder.seed)
    for place, word in enumerate(encoder.words.findall(" " + text)):
        word_key = pieces.keyed_hash(document, place)
        parts, closed, step = [{" ": "▁", "▁": "\0▁"}.get(c, c) for c in word], set(), 0
        marks = list(range(len(parts)))          # where each part begins
        while True:
            unions = [(-library.get_score(encoder.ids[a + b]), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))
                      if a + b in encoder.ids and (marks[i], a, b) not in closed]
            if not unions:
                break
            step, i = step + 1, min(unions)[1]
            if (int(pieces.keyed_hash(word_key, step)[0]) >> 11) / 2**53 < encoder.dropout:
                closed.add((marks[i], parts[i], parts[i + 1]))
                continue
            parts[i] += parts.pop(i + 1)
            del marks[i + 1]
        for part in parts:
            ids += [encoder.ids[part]] if part in encoder.ids else [
                encoder.bytes[b] for b in part.replace("\0▁", "▁").encode()]
    return ids


def test_dropout_equals_a_plain_agenda(model):
    texts = [t for t in TEXTS if t and len(t) < 1000] + made_up_texts(150) + ["abcab" * 30 + " the" * 9]
    for dropout in (0.1, 0.5):
        encoder = pieces.MergeEncoder(model, dropout, 5)
        for key, text in enumerate(texts):
            assert encoder.encode(text, key).tolist() == plain_dropout(encoder, model, text, key), text


def test_dropout_varies_by_seed_and_decodes_exactly(model):
    encoders = [pieces.MergeEncoder(model, 0.3, seed) for seed in (1, 2)]
    plain = pieces.MergeEncoder(model)
    texts = TEXTS + made_up_texts(300)
    cuts = [[e.encode(t).tolist() for t in texts] for e in encoders]
    assert cuts[0] != cuts[1] and sum(map(len, cuts[0])) > sum(len(plain.encode(t)) for t in texts)
    for encoder, ids in zip(encoders, cuts):
        assert [encoder.decode(i) for i in ids] == texts


def test_every_repeat_of_a_word_draws_its_own_cut(model):
    encoder = pieces.MergeEncoder(model, 0.1)
    ids = encoder.encode("understanding " * 4000).tolist()
    starts = [i for i, piece in enumerate(ids) if encoder.content[piece].startswith(b" ")]
    cuts = [tuple(ids[a:b]) for a, b in zip(starts, starts[1:])]
    assert len(set(cuts)) > 20
    whole = tuple(pieces.MergeEncoder(model).encode("understanding").tolist())
    steps = len(" understanding") - len(whole)
    assert cuts.count(whole) / len(cuts) > 0.9 ** steps - 0.04


@pytest.mark.parametrize("dropout", [0, 0.2])
def test_texts_encoded_together_get_the_same_ids(model, monkeypatch, dropout):
    texts, encoder = TEXTS + made_up_texts(200), pieces.MergeEncoder(model, dropout)
    alone = [encoder.encode(t, k).tolist() for k, t in enumerate(texts)]
    for group, rows in ((1 << 20, 8192), (500, 7)):
        monkeypatch.setattr(pieces, "_GROUP", group)
        monkeypatch.setattr(pieces, "_ROWS", rows)
        assert [i.tolist() for i in encoder.encode_all(texts, range(len(texts)))] == alone


def test_equal_texts_of_different_documents_are_cut_differently(spark, model_file):
    docs = spark.range(60).selectExpr("id AS doc_id", "'understanding' AS text")
    assert pieces.encode_documents(docs, model_file, 0.1).select("ids").distinct().count() > 4


def test_matrix_and_heap_merge_alike(model, monkeypatch):
    texts, encoder = made_up_texts(200), pieces.MergeEncoder(model, 0.2)
    together = [encoder.encode(t).tolist() for t in texts]
    monkeypatch.setattr(pieces, "_WIDTHS", (1,))
    assert [encoder.encode(t).tolist() for t in texts] == together


def test_full_dropout_leaves_single_characters(model):
    assert len(pieces.MergeEncoder(model, 1.0).encode("the end")) == 8


def test_documents(spark, model, model_file):
    rows = [(1, "some words", 1), (1, "some words", 1), (None, None, 2), (3, "", 3), (4, "▁\0", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    out = pieces.encode_documents(docs, model_file, 0.5)
    found = out.withColumn("text", pieces.decoded(model)).collect()
    assert [(r.doc_id, r.text) for r in found] == [r[:2] for r in rows]
    assert [r.exact for r in found] == [True, True, None, True, True]
    assert found[0].ids == found[1].ids and found[3].ids == []
    assert pieces.encode_documents(docs.limit(0), model_file).count() == 0
