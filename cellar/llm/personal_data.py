"""Find e-mail addresses, IP addresses, card numbers and phone numbers in whole texts.

Plain patterns find the well-formed cases. A semi-Markov conditional random field adds spans that they
miss, such as phone numbers written without a country code. It scores whole candidate spans, so its
features can count digits or test a checksum, and a dynamic programme over the text around digits and
at-signs picks boundaries and types jointly. Spans are at most ``MAX_ATOMS`` atoms long; an atom is a
run of letters, a run of digits, or a single other character.

The field is trained on the pattern matches in at most ``TRAINING_WINDOWS`` stretches of text. They are
drawn by hash from about ``SAMPLE_DOCS`` documents, and no document offers more than ``DOCUMENT_WINDOWS``
unless there are too few documents to reach the number. Some texts are rewritten first, so that the field
learns shapes that the patterns do not know.

Defined results: a null text is empty; pattern matches always stay, also where two kinds overlap; added
spans never overlap another span. Counts per kind are of the pattern matches alone, so they do not depend on
what the field has learned; the spans that it adds are counted apart. Positions count characters, ends exclusive. Repeated rows are searched as
often as they occur; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import random
import re
from array import array
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.llm.samples import sample_rows
from cellar.session import read_table

KINDS = ("email", "ip", "card", "phone")
SAMPLE_DOCS = 2000
TRAINING_WINDOWS = 800
DOCUMENT_WINDOWS = 8
MAX_ATOMS = 14
BLOCK_ATOMS = 2000
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_HINT = re.compile(r"[0-9@]+")
_ATOM = re.compile(r"[0-9]+|[^\W\d_]+|.", re.DOTALL)
_NOT_DIGIT = re.compile(r"[^0-9]")

Span = tuple[int, int, int]  # start, kind as an index of KINDS, end


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Leftmost matches of each kind that do not overlap others of the kind."""
    found = []
    at, free = text.find("@"), 0
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            free = domain.end()
            found.append((start, 0, free))
        free = max(free, at + 1)
        at = text.find("@", free)
    found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p := part.lstrip("0")) < 4 and int(p or 0) < 256 for part in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(digits := _NOT_DIGIT.sub("", m[0])) <= 19 and luhn(digits):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(_NOT_DIGIT.sub("", m[0])) <= 15]
    return sorted(found)


def _windows(text: str) -> Iterator[tuple[int, int]]:
    """Stretches around digits and at-signs; everything else cannot be part of a span."""
    start = end = -1
    for m in _HINT.finditer(text):
        if m.start() - end > 12 or start < 0:
            if start >= 0:
                yield max(0, start - 24), min(len(text), end + 24)
            start = m.start()
        end = m.end()
    if start >= 0:
        yield max(0, start - 24), min(len(text), end + 24)


def _features(span: str, before: str, after: str) -> list[float]:
    digits = _NOT_DIGIT.sub("", span)
    n = len(digits)
    groups = re.findall(r"[0-9]+", span)
    letters = sum(c.isalpha() for c in span)
    return [
        1.0,
        float(span[0] == "+"),
        float(span[0] == "("),
        float("@" in span and "." in span.partition("@")[2]),
        float(len(groups) == 4 and span.count(".") == 3 and len(span) == n + 3 and all(len(g) < 4 for g in groups)),
        float(10 <= n <= 15),
        float(14 <= n <= 19),
        float(14 <= n <= 19 and luhn(digits)),
        float(n < 7),
        float(letters > 0),
        float(any(c in "()" for c in span)),
        float(len(groups) in (3, 4, 5)),
        float(len(groups[0]) == 4 if groups else 0),
        float("." in span),
        float("-" in span),
        float(before.isalnum() or before in ("+", "@", "-", ".", "(") and before != ""),
        float(after.isalnum() or after == "@"),
        float(span.count("(") != span.count(")")),
        float(any(c in "\n,;:|\"'=" for c in span)),
        len(span) / 20,
    ]


N_FEATURES = len(_features("1", "", ""))


def _atoms(text: str, start: int, end: int) -> list[int]:
    """The boundaries of the window's atoms: runs of digits or letters, and single signs."""
    return [start, *(m.end() for m in _ATOM.finditer(text, start, end))]


def _candidates(text: str, cuts: list[int], first: int, last: int) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Candidate spans that start at atoms ``first`` to ``last``, the latter excluded, as atom ranges, and their features."""
    spans, rows = [], []
    for i in range(first, min(last, len(cuts) - 1)):
        if not (text[cuts[i]].isalnum() or text[cuts[i]] in "+("):
            continue
        for j in range(i + 1, min(len(cuts), i + 1 + MAX_ATOMS)):
            span = text[cuts[i] : cuts[j]]
            if span[-1] == "\n":
                break
            if span[-1].isalnum() and ("@" in span or sum(c.isdigit() for c in span) >= 4):
                spans.append((i, j))
                rows.append(_features(span, text[cuts[i] - 1 : cuts[i]], text[cuts[j] : cuts[j] + 1]))
    return spans, np.array(rows, float).reshape(len(rows), N_FEATURES)


def _by_end(spans: list[tuple[int, int]]) -> dict[int, list[tuple[int, int]]]:
    ends: dict[int, list[tuple[int, int]]] = {}
    for k, (i, j) in enumerate(spans):
        ends.setdefault(j, []).append((i, k))
    return ends


def _expected(n: int, spans: list[tuple[int, int]], scores: np.ndarray) -> np.ndarray:
    """Probability of every (span, kind) under the field, by the forward-backward sums over segmentations."""
    weight = np.exp(scores)
    total = weight.sum(1)
    forward, backward = [1.0] + [0.0] * n, [0.0] * n + [1.0]
    ends = _by_end(spans)
    for j in range(1, n + 1):
        forward[j] = forward[j - 1] + sum(forward[i] * total[k] for i, k in ends.get(j, ()))
    starts = _by_end([(j, i) for i, j in spans])
    for i in range(n - 1, -1, -1):
        backward[i] = backward[i + 1] + sum(backward[j] * total[k] for j, k in starts.get(i, ()))
    outside = np.array([forward[i] * backward[j] for i, j in spans]) / forward[n]
    return weight * outside[:, None]


def train_field(texts: list[str], rounds: int = 60, rate: float = 0.3) -> np.ndarray:
    """Weights by feature and kind, from the pattern matches in windows drawn from all ``texts``."""
    texts = list(dict.fromkeys(texts))  # copies teach nothing new
    limit = max(DOCUMENT_WINDOWS, -(-TRAINING_WINDOWS // max(1, len(texts))))
    drawn = []
    for number, text in enumerate(texts):
        draw = random.Random(text)  # seeded with a hash of the text, so that reruns agree
        text += " 2024-01-05 12:30, 1999-12-31"  # dates are made of digits and dashes too
        spans = pattern_spans(text)
        # Every second text loses the plus and country code of its phone numbers but keeps their labels.
        for start, _, end in [s for s in reversed(spans) if s[1] == 3] if len(text) % 2 else []:
            bare = re.sub(r"^\+[0-9]{1,3}[ -]", "", text[start:end])
            if bare != text[start:end] and len(_NOT_DIGIT.sub("", bare)) >= 10:
                cut = end - start - len(bare)
                text = text[:start] + bare + text[end:]
                spans = [(s, k, e - cut) if s == start and k == 3 else (s - cut * (s > start), k, e - cut * (s > start)) for s, k, e in spans]
        windows = list(_windows(text))
        drawn += [(draw.random(), number, window, text, spans) for window in draw.sample(windows, min(limit, len(windows)))]
    examples = []
    for _, _, (start, end), text, spans in sorted(drawn):
        cuts = _atoms(text, start, end)
        candidates, rows = _candidates(text, cuts, 0, len(cuts))
        if not candidates:
            continue
        gold = np.zeros((len(candidates), len(KINDS)))
        where = {(cuts[i], cuts[j]): k for k, (i, j) in enumerate(candidates)}
        for s, kind, e in spans:
            if (s, e) in where:
                gold[where[s, e], kind] = 1
        examples.append((len(cuts) - 1, candidates, rows, gold))
        if len(examples) == TRAINING_WINDOWS:
            break
    weights = np.zeros((N_FEATURES, len(KINDS)))
    weights[0] = -3.0
    slopes = np.zeros_like(weights)
    for _ in range(rounds if examples else 0):
        slope = -0.002 * weights
        for n, spans, rows, gold in examples:
            slope += rows.T @ (gold - _expected(n, spans, rows @ weights)) / len(examples)
        slopes += slope**2
        weights += rate * slope / (np.sqrt(slopes) + 1e-9)
    return weights


def field_spans(text: str, weights: np.ndarray) -> list[Span]:
    """The best joint choice of spans and kinds in ``text``, in order.

    A stretch of numbers can be as long as the text, so candidates are built and scored block by block. What
    stays of a block is one best span for each boundary at which spans end.
    """
    found = []
    for start, end in _windows(text):
        cuts = _atoms(text, start, end)
        value = array("d", [0.0]) * len(cuts)  # of the best choice up to each boundary
        ending = array("d", [-np.inf]) * len(cuts)  # and of the best one with a span that ends there
        opened, kind_of = array("q", [-1]) * len(cuts), bytearray(len(cuts))
        done = 0
        for block in range(0, len(cuts) - 1, BLOCK_ATOMS):
            spans, rows = _candidates(text, cuts, block, block + BLOCK_ATOMS)
            scores = rows @ weights
            ranked = zip(spans, scores.argmax(1).tolist(), scores.max(1).tolist())
            for (i, j), kind, best in chain(ranked, [((min(block + BLOCK_ATOMS, len(cuts) - 1), 0), 0, -np.inf)]):
                while done < i:
                    done += 1
                    if ending[done] > value[done - 1]:
                        value[done] = ending[done]
                    else:
                        value[done], opened[done] = value[done - 1], -1
                if value[i] + best > ending[j]:
                    ending[j], opened[j], kind_of[j] = value[i] + best, i, kind
        chosen, j = [], len(cuts) - 1
        while j > 0:
            if opened[j] >= 0:
                chosen.append((cuts[opened[j]], kind_of[j], cuts[j]))
            j = opened[j] if opened[j] >= 0 else j - 1
        found += reversed(chosen)
    return found


def _apart(spans: list[Span], taken: list[Span]) -> list[Span]:
    """The ``spans`` that overlap none of ``taken``, which are in order."""
    starts = [start for start, _, _ in taken]
    furthest = list(accumulate((end for _, _, end in taken), max, initial=0))
    return [span for span in spans if furthest[bisect_left(starts, span[2])] <= span[0]]


def _written(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in sorted(spans))


def find_personal_data(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """``doc_id``, pattern matches per kind and a digest of them, all ``spans`` as text, and how many the field added."""

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in (t.as_py() or "" for t in batch.column(1)):
                base = pattern_spans(text)
                added = _apart(field_spans(text, weights), base)
                counts = [sum(kind == k for _, kind, _ in base) for k in range(len(KINDS))]
                rows.append((*counts, hashlib.sha256(_written(base).encode()).hexdigest(), _written(base + added), len(added)))
            types = [pa.int64()] * len(KINDS) + [pa.string()] * 2 + [pa.int64()]
            values = [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]
            yield pa.record_batch([batch.column(0), *values], ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans", "n_added"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    counts = ", ".join(f"n_{k} bigint" for k in KINDS)
    return docs.select("doc_id", "text").mapInArrow(searched, f"doc_id {id_type}, {counts}, base_sha256 string, spans string, n_added bigint")


def learn_personal_data(docs: DataFrame) -> np.ndarray:
    """Train the field on a sample of the documents that hold digits or at-signs."""
    likely = docs.where(F.col("text").rlike("[0-9]{3}|@"))
    return train_field([row["text"] for row in sample_rows(likely, SAMPLE_DOCS, "text")])


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    docs = read_table(spark, tables_dir, "documents")
    return find_personal_data(docs, learn_personal_data(docs))
