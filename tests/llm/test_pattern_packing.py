"""Packing by patterns of lengths: every id lies in exactly one piece, and sequences need no padding."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from cellar.llm import pattern_packing
from cellar.llm.pattern_packing import TOKENIZER_FILE, WordIds, fit_repeats, pack_by_patterns, place, window_patterns
from cellar.session import read_table


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def test_ids_equal_the_tokenizers_library(spark, path, monkeypatch):
    monkeypatch.setattr(pattern_packing, "RUN_CHARS", 5_000)
    tokenizer = Tokenizer.from_file(path)
    texts = [r.text or "" for r in read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"), "documents").collect()]
    texts += ["", " ", "A<|endoftext|>b  <|startoftext|>", "é e ́ İ ΟΔΟΣ. \x1c \xa0 x", "it's '90s\x00", "a" + " " * 1_000_000 + "b", "\n" * 20_000, "日本語" * 5_000, "7" * 20_000]
    for text, ids in zip(texts, WordIds(path).encode(texts), strict=True):
        assert ids == np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


@pytest.mark.parametrize("high", [5, 40, 200])
def test_pieces_cover_every_item_and_fill_their_sequences(high):
    lengths = np.random.default_rng(high).integers(1, high, 3_000)
    rows = place(lengths, window=64)
    held, sequences = defaultdict(list), defaultdict(list)
    for item, start, length, sequence, offset in rows.tolist():
        held[item].append((start, length))
        sequences[sequence].append((offset, length))
    assert set(held) == set(range(len(lengths)))
    for parts, whole in [*((parts, lengths[i]) for i, parts in held.items()), *((parts, None) for parts in sequences.values())]:
        at = 0
        for start, length in sorted(parts):
            assert start == at and length > 0
            at += length
        assert at == whole or whole is None and at in (1, 2, 4, 8, 16, 32, 64)
    assert sum(sum(n for _, n in parts) < 64 for parts in sequences.values()) <= 6


def test_the_fit_reaches_a_histogram_made_of_patterns():
    counts = np.bincount(np.repeat([10, 18, 27, 32], [300, 400, 200, 500]), minlength=65)  # 1x10 + 3x18, 1x10 + 2x27, 2x32
    patterns = window_patterns(counts)
    used = np.zeros(65)
    for (other, repeats, length), times in zip(patterns, fit_repeats(counts, patterns)):
        assert times >= 0 and other + repeats * length == 64
        used[length] += repeats * times
        used[other] += times
    assert np.abs(used[1:] - counts[1:]).sum() < 0.2 * counts.sum()


def test_documents_come_back_from_their_pieces(spark, odd_docs, no_docs, path):
    tokenizer = Tokenizer.from_file(path)
    docs = odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"])
    pieces = defaultdict(list)
    for r in pack_by_patterns(docs, path, window=128).collect():
        pieces[r.doc_id].append(r)
    assert len(pieces) == docs.count()
    for r in docs.collect():
        found = sorted(pieces[r.doc_id], key=lambda piece: piece.start)
        ids = np.array([*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4")
        assert b"".join(piece.ids for piece in found) == ids.tobytes()
        assert {piece.doc_tokens for piece in found} == {len(ids)}
    assert pack_by_patterns(odd_docs, path).groupBy("doc_id").count().count() == docs.count() + 1
    assert pack_by_patterns(no_docs, path).isEmpty()
