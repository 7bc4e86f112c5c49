"""Score documents for toxicity and locate the offending sentences, from document labels alone.

This is multiple-instance learning: a document is a bag of sentences, and only the bag has a label.
Each sentence gets a probability from a logistic model over its words, and the document's score is
their noisy-or, the probability that at least one sentence is toxic. The model is trained through the
noisy-or, so it learns by itself which sentences of a toxic document carry the label.

Features are hashes of whole words and of their first bytes, so inflected forms count too. Only
features that are over-represented in toxic documents enter the model; other words say nothing about
which sentence is toxic.

The model is fitted on about ``SAMPLE_DOCS`` labelled documents of each class.

Defined results: a text that is null or has no words gets the score of an empty sentence, near 0.
Documents without a label are scored but not learned from.
Repeated rows are scored as often as they occur. With no toxic or no harmless document to
learn from, every score is near 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.llm.samples import draw_rows, in_order
from cellar.llm.word_hashes import NOT_ALPHANUMERIC, hash_words
from cellar.session import read_table

SAMPLE_DOCS = 4000
BATCH_BYTES = 1_000_000
PREFIX_BYTES = 5
MIN_DOCS = 4  # a feature must occur in this many toxic sample documents
MIN_LIFT = 3.0  # and be this many times as common there as in the others
_SENTENCE_ENDS = np.isin(np.arange(256), list(b".!?\n"))


@dataclass
class Model:
    features: np.ndarray  # sorted hashes
    weights: np.ndarray
    bias: float


def _runs(texts: list[str | None]) -> Iterator[list[bytes]]:
    run: list[bytes] = []
    held = 0
    for text in texts:
        data = (text or "").encode("utf-8", "replace")
        if run and held + len(data) > BATCH_BYTES:
            yield run
            run, held = [], 0
        run.append(data)
        held += len(data)
    if run:
        yield run


def _features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(feature, sentence)`` pairs, and each sentence's text and first byte. Every text has a sentence."""
    words = hash_words(texts, NOT_ALPHANUMERIC, prefix=PREFIX_BYTES)
    lengths = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
    text_start = np.cumsum(lengths) - lengths
    after_end = np.flatnonzero(_SENTENCE_ENDS[words.data]) + 1
    starts = np.union1d(text_start, after_end[after_end < len(words.data)])
    sentence = np.searchsorted(starts, words.start, "right") - 1
    owner = np.searchsorted(text_start, starts, "right") - 1
    # The low bit tells whole words from beginnings.
    feature = np.concatenate([words.hashes | np.uint64(1), words.prefixes & ~np.uint64(1)])
    return feature, np.concatenate([sentence, sentence]), owner, starts


def train(texts: list[str | None], toxic: np.ndarray, rounds: int = 300, rate: float = 0.2) -> Model:
    """Fit sentence weights to document labels by gradient descent on the noisy-or's log-loss."""
    toxic = np.asarray(toxic, bool)
    empty = Model(np.empty(0, np.uint64), np.empty(0), -9.0)
    if toxic.all() or not toxic.any():
        return empty
    # A first pass counts in how many documents each feature occurs; a second keeps only those that are used.
    counts = pa.table({"feature": pa.array([], pa.uint64()), "toxic": pa.array([], pa.int64()), "other": pa.array([], pa.int64())})
    docs = 0
    for run in _runs(texts):
        feature, sentence, owner, _ = _features(run)
        pairs = pa.table({"feature": feature, "doc": owner[sentence]}).group_by(["feature", "doc"]).aggregate([])
        is_toxic = toxic[docs + pairs["doc"].to_numpy()].astype(np.int64)
        new = pa.table({"feature": pairs["feature"], "toxic": is_toxic, "other": 1 - is_toxic})
        counts = pa.concat_tables([counts, new]).group_by("feature").aggregate([("toxic", "sum"), ("other", "sum")])
        counts = counts.rename_columns(["feature", "toxic", "other"])
        docs += len(run)
    with_toxic, without = counts["toxic"].to_numpy(), counts["other"].to_numpy()
    lift = (with_toxic / toxic.sum()) / ((without + 1) / (~toxic).sum())
    chosen = np.sort(counts["feature"].to_numpy()[(with_toxic >= MIN_DOCS) & (lift >= MIN_LIFT)])
    del counts
    if not len(chosen):
        return empty
    pairs, owners, docs, sentences = [], [], 0, 0
    for run in _runs(texts):
        feature, sentence, owner, _ = _features(run)
        at = np.minimum(np.searchsorted(chosen, feature), len(chosen) - 1)
        used = chosen[at] == feature
        pairs.append(np.stack([at[used], sentence[used] + sentences]))
        owners.append(owner + docs)
        docs, sentences = docs + len(run), sentences + len(owner)
    column, sentence = np.unique(np.concatenate(pairs, axis=1), axis=1)
    owner = np.concatenate(owners)

    weights = np.full(len(chosen), 1.0)
    bias = -7.0
    moment = np.zeros((2, len(chosen) + 1))
    for step in range(1, rounds + 1):
        z = bias + np.bincount(sentence, weights[column], minlength=sentences)
        evidence = np.bincount(owner, np.logaddexp(0, z), minlength=docs)  # -log P(no toxic sentence)
        pull = np.where(toxic, -1 / np.maximum(np.expm1(evidence), 1e-6), 1.0)[owner] / (1 + np.exp(-z)) / docs
        slope = np.append(np.bincount(column, pull[sentence], minlength=len(chosen)) + 1e-5 * weights, pull.sum())
        moment = np.array([0.9 * moment[0] + 0.1 * slope, 0.99 * moment[1] + 0.01 * slope**2])
        move = rate * (moment[0] / (1 - 0.9**step)) / (np.sqrt(moment[1] / (1 - 0.99**step)) + 1e-8)
        weights, bias = weights - move[:-1], bias - move[-1]
    return Model(chosen, weights, float(bias))


def _scored(model: Model, texts: list[bytes], min_sentence: float) -> tuple[np.ndarray, list[list[str]]]:
    feature, sentence, owner, starts = _features(texts)
    at = np.searchsorted(model.features, feature)
    known = at < len(model.features)
    known[known] = model.features[at[known]] == feature[known]
    pair = np.unique(np.stack([at[known], sentence[known]]), axis=1)
    z = model.bias + np.bincount(pair[1], model.weights[pair[0]], minlength=len(owner))
    score = -np.expm1(-np.bincount(owner, np.logaddexp(0, z), minlength=len(texts)))
    offending: list[list[str]] = [[] for _ in texts]
    data = b" ".join(texts) + b" "
    for s in np.flatnonzero(1 / (1 + np.exp(-z)) >= min_sentence):
        end = starts[s + 1] if s + 1 < len(starts) else len(data)
        offending[owner[s]].append(data[starts[s] : end].decode("utf-8", "replace").strip())
    return score, offending


def score_toxicity(docs: DataFrame, model: Model, min_sentence: float = 0.5) -> DataFrame:
    """``doc_id, score, offending``: the noisy-or of each text and its sentences of ``min_sentence`` or more."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores: list[float] = []
            sentences: list[list[str]] = []
            for run in _runs(batch.column(1).to_pylist()):
                score, offending = _scored(model, run, min_sentence)
                scores.extend(np.clip(score, 0, 1))
                sentences.extend(offending)
            values = [pa.array(scores, pa.float64()), pa.array(sentences, pa.list_(pa.string()))]
            yield pa.record_batch([batch.column(0), *values], ["doc_id", "score", "offending"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scored, f"doc_id {id_type}, score double, offending array<string>")


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> Model:
    """A model from the texts of ``docs`` (``doc_id, text``) and their ``labels`` (``doc_id, toxic``).

    The sample is drawn from the labels, so only its texts are fetched.
    """
    labels = labels.select("doc_id", "toxic").distinct()
    classes = [draw_rows(labels.where(F.col("toxic") == label), SAMPLE_DOCS) for label in (0, 1)]
    drawn = F.broadcast(classes[0].unionByName(classes[1]))  # about twice SAMPLE_DOCS small rows
    rows = in_order(docs.select("doc_id", "text").join(drawn, "doc_id").select("toxic", "doc_id", "text"))
    return train([r["text"] for r in rows], np.array([r["toxic"] for r in rows], bool))


def _remainder(doc_id: Column) -> Column:
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")), F.lit(5))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labelled ones that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").where(_remainder(F.col("doc_id")) != 0).select("doc_id", "toxic")
    scored = score_toxicity(docs, learn_toxicity(docs, labels))
    return scored.select(
        "doc_id",
        (_remainder(F.col("doc_id")) == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "offending",
    )
