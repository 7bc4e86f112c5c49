"""Long runs of white space, zeros and numbers, and clashing columns. All texts are made up for these tests."""

from __future__ import annotations

import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from cellar.llm import decontamination, language, near_copies, packing, personal_data, tokens

RUNS = ["a" + " " * 1_000_000 + "b", "\n" * 1_000_000, " \n" * 5_000 + "word", "x " + "\t" * 3_000 + " y"]


@pytest.fixture(scope="module")
def path():
    return tokens.tokenizer_path()


def test_long_white_space_is_counted_and_packed(spark, path):
    tokenizer = Tokenizer.from_file(path)
    expected = {i: tokenizer.encode(text, add_special_tokens=False).ids for i, text in enumerate(RUNS)}
    docs = spark.createDataFrame(list(enumerate(RUNS)), "doc_id long, text string")
    assert {r.doc_id: r.n_tokens for r in tokens.count_tokens(docs, path).collect()} == {i: len(ids) for i, ids in expected.items()}
    parts = {}
    for row in packing.pack(docs, path).collect():
        ids = np.frombuffer(row.input_ids, "<i4")
        for doc, part, start, end in zip(row.doc_ids, row.parts, row.cu_seqlens, row.cu_seqlens[1:]):
            parts[doc, part] = ids[start:end].tolist()
    for doc, ids in expected.items():
        assert sum((parts[key] for key in sorted(parts) if key[0] == doc), []) == ids


def test_addresses_may_have_thousands_of_zeros():
    assert personal_data.pattern_spans("at 1.2.3." + "0" * 5_000 + "1 now") == [(3, 1, 5_010)]
    assert personal_data.pattern_spans("1.2.3." + "9" * 5_000) == []


def best_choice(text, weights):
    """The value of the best choice of spans in each window, with all candidates at hand."""
    total = 0.0
    for start, end in personal_data._windows(text):
        cuts = personal_data._atoms(text, start, end)
        spans, rows = personal_data._candidates(text, cuts, 0, len(cuts))
        value = [0.0] * len(cuts)
        for j in range(1, len(cuts)):
            value[j] = max([value[j - 1], *(value[i] + s for (i, e), s in zip(spans, (rows @ weights).max(1)) if e == j)])
        total += value[-1]
    return total


@pytest.mark.parametrize("block", [1, 7, 2_000])
def test_the_field_makes_the_best_choice_in_any_blocks(monkeypatch, block):
    monkeypatch.setattr(personal_data, "BLOCK_ATOMS", block)
    draw = np.random.default_rng(block)
    weights = draw.normal(size=(personal_data.N_FEATURES, 4)) - np.eye(personal_data.N_FEATURES, 4) * 2
    for _ in range(15):
        text = "".join(draw.choice(list("0123456789 -.@+(a,"), 90))
        found = personal_data.field_spans(text, weights)
        assert all(a[2] <= b[0] for a, b in zip(found, found[1:]))
        scored = sum(
            float((np.array(personal_data._features(text[s:e], text[s - 1 : s], text[e : e + 1])) @ weights)[k]) for s, k, e in found
        )
        assert scored == pytest.approx(best_choice(text, weights))


def test_fractions_are_not_letters(spark):
    docs = spark.createDataFrame([(1, "½ ² ①"), (2, "12 ½ é")], "doc_id long, text string")
    found = {r.doc_id: r.lang_pred for r in language.identify(docs, {"en": b"some words"}).collect()}
    assert found == {1: "und", 2: "en"}


def test_stages_keep_columns_of_any_name(spark, odd_docs):
    names = ["bad_doc", "near_copy_doc", "Language", "language_score", "score", "lang_pred", "rejected", "kept_doc"]
    docs = odd_docs.withColumns({name: F.lit(7.0) for name in names})
    benchmark = spark.createDataFrame([("i", "spaced out text")], "item_id string, text string")
    for kept in (decontamination.drop_contaminated(docs, benchmark), near_copies.drop_near_copies(docs), corpus_pipeline.keep_known_languages(spark, docs, "")):
        assert kept.columns == docs.columns and not kept.isEmpty()
        assert kept.select(*names).distinct().collect() == [(7.0,) * len(names)]


def test_the_pipeline_changes_no_column_but_the_shard(spark, scratch):
    given = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "documents.parquet")).limit(300)
    given = given.withColumns({"score": F.lit(7.0), "lang_pred": F.lit("x"), "rejected": F.lit(True)})
    given.unionByName(given.limit(40)).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([("i", "no such passage in any of them " * 3)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    corpus = corpus_pipeline.run(spark, scratch)
    assert [c for c in corpus.columns if c != "shard"] == given.columns
    assert corpus.drop("shard").subtract(given).isEmpty()
    assert corpus.select("doc_id").distinct().count() > 100
    letters = [r.text for r in corpus.select("text").distinct().collect()]
    assert all(re.search(r"[^\W\d_]", text) for text in letters)


def test_an_empty_table_gives_an_empty_corpus(spark, scratch):
    for table, columns in (("documents", "doc_id long, text string, lang string, source string, n_chars long"), ("benchmark", "item_id string, text string")):
        spark.createDataFrame([], columns).write.parquet(f"{scratch}/{table}.parquet")
    assert corpus_pipeline.run(spark, scratch).isEmpty()
