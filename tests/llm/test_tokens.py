"""Encoding, the token store and packing: exact round trips against plain encoding."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from rows import TEXTS, documents
from tokenizers import Tokenizer

from roadlens.llm import encoding, packing, token_store
from roadlens.session import fresh_path

MODELS = ["byte_bpe_50k.json", "word_bpe_49k.json"]
#: Made-up fragments whose borders are where words could wrongly be cut.
PIECES = ["a", "Word", " ", "  ", "\n", ",", ".", "...", "'s", "7", "é", "é", "_", " ", "\0", "<|endoftext|>", "\x1c", "*", "漢字"]


@pytest.fixture(scope="module", params=MODELS)
def model(request, tokenizer_dir):
    return encoding.read_model(os.path.join(tokenizer_dir, request.param))


def plain_ids(model, text):
    return Tokenizer.from_str(model).encode(text or "", add_special_tokens=False).ids


def test_encoder_equals_plain_encoding(model):
    plain = Tokenizer.from_str(model)
    words = encoding.WordEncoder(model)

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.sampled_from(PIECES), max_size=12).map("".join))
    def check(text):
        assert next(words.encode(pa.array([text]))).tolist() == plain.encode(text, add_special_tokens=False).ids

    check()


def test_encoder_forgets_without_changing_ids(model, monkeypatch):
    monkeypatch.setattr(encoding, "STEP_BYTES", 10)
    texts = [text for _, text in TEXTS if text and len(text) < 1000]
    found = [ids.tolist() for ids in encoding.WordEncoder(model, 3).encode(pa.array(texts))]
    assert found == [plain_ids(model, text) for text in texts]


@settings(max_examples=100, deadline=None)
@given(st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**32 - 1)), max_size=700))
def test_blocks_round_trip(ids):
    ids = np.array(ids, "<u4")
    payload = token_store.pack_blocks(ids)
    assert token_store.unpack_blocks(payload).tolist() == ids.tolist()
    assert token_store.unpack_blocks(payload, 1, 2).tolist() == ids[128:384].tolist()


def test_small_ids_take_few_bits():
    ids = np.array([*range(1000, 1128)] * 50 + [4_000_000_000], "<u4")
    assert len(token_store.pack_blocks(ids)) < 1.1 * len(ids)


def test_store_returns_every_document_in_order(spark, tokenizer_dir, monkeypatch):
    model = encoding.read_model(os.path.join(tokenizer_dir, MODELS[0]))
    path = fresh_path(spark, "test-tokens")
    docs = documents(spark).repartition(5)
    token_store.write_tokens(docs.union(docs), path, model, end_id=2)
    rows = sorted(token_store.read_tokens(spark, path).collect(), key=lambda row: row.start)
    expected = sorted(TEXTS * 2, key=lambda row: row[0] or 0)
    assert [row.doc_id for row in rows] == [doc_id for doc_id, _ in expected]
    start = 0
    for row, (_, text) in zip(rows, expected):
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids == [*plain_ids(model, text), 2]
        assert (row.start, row.n_tokens) == (start, len(ids))
        start += len(ids)


def test_differencing_gives_near_equal_windows():
    sizes = np.random.default_rng(3).integers(1, 1000, 600)
    window_of = packing.multiway_differencing(sizes, 40)
    sums = np.bincount(window_of, sizes, 40)
    assert len(window_of) == 600 and sums.max() - sums.min() <= 5


def test_windows_are_added_when_capacity_is_exceeded():
    window_of, windows = packing._spread(np.array([60, 60, 60]), 100)
    assert windows == 3 and sorted(window_of.tolist()) == [0, 1, 2]


@pytest.mark.parametrize("rows", [TEXTS * 3, []])
def test_packed_pieces_restore_every_document(spark, tokenizer_dir, rows):
    model = encoding.read_model(os.path.join(tokenizer_dir, MODELS[1]))
    packed = packing.pack_documents(documents(spark, rows), model, end_id=2, capacity=256).collect()
    pieces, sequences = {}, {}
    for row in packed:
        assert len(row.ids) == 4 * row.length
        pieces.setdefault(row.doc_id, []).append((row.start, row.ids, row.doc_tokens))
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 256
    for doc_id, text in rows[: len(TEXTS)]:
        ids = np.array([*plain_ids(model, text), 2], "<u4").tobytes()
        copies = sorted(pieces[doc_id])
        assert len(copies) % 3 == 0 and b"".join(ids for _, ids, _ in copies[::3]) == ids
        assert all(4 * tokens == len(ids) for _, _, tokens in copies)
