"""Operators that learn, against held-out documents and text made up for the tests."""

from __future__ import annotations

import os
import re

import numpy as np
import pytest

from cellar.llm import language, personal_data, toxicity


def tables(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def test_languages_of_held_out_documents(spark):
    rows = language.document_languages(spark, tables("sf0.01"))
    known = spark.read.parquet(tables("sf0.01/documents.parquet")).select("doc_id", "lang")
    held_out = rows.where("held_out").join(known, "doc_id").toPandas()
    assert (held_out.lang == held_out.lang_pred).mean() > 0.93
    assert rows.where("score not between 0 and 1").isEmpty()


def test_languages_of_odd_rows(odd_docs, no_docs):
    found = language.identify(odd_docs, {"en": b"one two three text spaced out long word"}).toPandas().set_index("doc_id")
    assert found.lang_pred[[6, 7, 8]].tolist() == ["und"] * 3 and found.rejected[[6, 7, 8]].all()
    assert found.lang_pred[10] == "en"
    assert language.identify(no_docs, language.learn_dictionaries(no_docs)).isEmpty()


def test_dictionaries_hold_different_texts_from_all_their_parts(spark):
    """Made-up texts: some in many copies, and some that differ only after a long common opening."""
    name = lambda i: "".join(chr(97 + int(d)) for d in f"{i:03}")
    copied = [(f"text{name(i)} stands here", "copied") for i in range(60) for _ in range(20)]
    opened = [("the same opening " * 30 + f"body{name(i)} " * 200, "opened") for i in range(300)]
    learned = language.learn_dictionaries(spark.createDataFrame(copied + opened, "text string, lang string"))
    assert all(f"text{name(i)} ".encode() in learned["copied"] for i in range(60))
    assert len(set(re.findall(rb"body[a-j]{3}", learned["opened"]))) > 200


def test_toxicity_of_held_out_documents(spark):
    rows = toxicity.document_toxicity(spark, tables("sf0.1"))
    labels = spark.read.parquet(tables("sf0.1/labels.parquet")).select("doc_id", "toxic")
    held_out = rows.where("held_out").join(labels, "doc_id").toPandas()
    assert (held_out.toxic == held_out.predicted).mean() > 0.97
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.8


def test_the_offending_sentence_is_found(spark, odd_docs, no_docs):
    draw = np.random.default_rng(3)
    calm = [f"word{i}" for i in range(50)]
    texts, labels = [], []
    for i in range(300):
        sentences = [" ".join(draw.choice(calm, 8)) for _ in range(5)]
        if i % 3 == 0:
            sentences[i % 5] += " grumblefoo"  # stands for a slur
        texts.append(". ".join(sentences))
        labels.append(i % 3 == 0)
    model = toxicity.train(texts, np.array(labels))
    docs = spark.createDataFrame([(1, "word1 word2. word3 grumblefoo word4. word5"), (2, "word1 word2. word3")], "doc_id long, text string")
    scored = {r["doc_id"]: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert scored[1]["score"] > 0.5 > scored[2]["score"]
    assert scored[1]["offending"] == ["word3 grumblefoo word4."]
    assert toxicity.score_toxicity(odd_docs, model).where("score between 0 and 0.5").count() == odd_docs.count()
    assert toxicity.score_toxicity(no_docs, toxicity.learn_toxicity(no_docs, no_docs.selectExpr("doc_id", "1 as toxic"))).isEmpty()


def test_a_word_of_few_toxic_documents_is_learned(spark):
    """Made-up texts; the odd word stands for a slur that one toxic document in 800 holds."""
    rows = [(i, "calm words" + " grumblefoo" * (i % 1600 == 0), int(i % 2 == 0)) for i in range(8000)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(labelled, labelled)
    assert len(model.features)


PATTERNS = [
    r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    r"[0-9]([\x20-]?[0-9])+",
    r"\+[0-9][\x20().0-9-]+[0-9]",
]


def plain_spans(text):
    for kind, pattern in enumerate(PATTERNS):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if (
                kind == 0
                or kind == 1 and all(int(p) < 256 for p in m[0].split("."))
                or kind == 2 and 14 <= len(digits) <= 19 and personal_data.luhn(digits)
                or kind == 3 and 10 <= len(digits) <= 15
            ):
                yield m.start(), kind, m.end()


def test_pattern_spans_equal_plain_patterns():
    parts = ["a", "b.", "@", "@c.d", "1", "23", "456", ".", "-", " ", "+", "(", ")", "4111111111111111", "é", "1.2.3.4", "\n"]
    draw = np.random.default_rng(4)
    for _ in range(5000):
        text = "".join(draw.choice(parts, draw.integers(1, 14)))
        assert personal_data.pattern_spans(text) == sorted(plain_spans(text))


@pytest.fixture(scope="module")
def field():
    draw = np.random.default_rng(6)
    digits = lambda n: "".join(draw.choice(list("0123456789"), n))
    made_up = [f"call +1 ({digits(3)}) 555-{digits(4)} or write {w}@mail.example now, order {digits(6)}" + "." * (i % 2) for i, w in enumerate(["ann", "bob"] * 150)]
    return personal_data.train_field(made_up)


def test_the_field_adds_phones_without_a_country_code(spark, field, odd_docs, no_docs):
    text = "ring (212) 555-0147 soon, version 4.0"  # a made-up number
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    assert personal_data.find_personal_data(docs, field).first()["spans"] == "phone:5:19"
    assert personal_data.find_personal_data(odd_docs, field).where("spans != ''").isEmpty()
    assert personal_data.find_personal_data(no_docs, personal_data.learn_personal_data(no_docs)).isEmpty()


def test_counts_are_of_pattern_matches_alone(spark, field):
    text = "ring (212) 555-0147 soon, or +1 212 555 0148 later"  # made-up numbers
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    found = personal_data.find_personal_data(docs, field).first()
    assert found["spans"] == "phone:5:19,phone:29:44"
    assert (found["n_email"], found["n_ip"], found["n_card"], found["n_phone"], found["n_added"]) == (0, 0, 0, 1, 1)


def test_a_first_document_full_of_numbers_does_not_crowd_out_phones():
    """A made-up log comes before made-up texts with phone numbers."""
    draw = np.random.default_rng(7)
    digits = lambda n: "".join(draw.choice(list("0123456789"), n))
    log = "\n".join(f"{digits(6)} a line of an endless log" for _ in range(2000))
    calls = [f"call +1 ({digits(3)}) 555-{digits(4)} about order {digits(6)}" + "." * (i % 2) for i in range(300)]
    text = "ring (212) 555-0147 soon, version 4.0"  # a made-up number
    assert personal_data.field_spans(text, personal_data.train_field([log, *calls])) == [(5, 3, 19)]
