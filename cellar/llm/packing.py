"""Pack tokenised documents into fixed-length training rows.

Documents are encoded, and those longer than a row are split into full rows and a remainder, so no
token is lost. Segments are packed by best-fit decreasing: the longest segment first, each into the
fullest row that still has room. A segment tree over remaining capacities finds that row in
``log2(row length)`` steps.

Every task packs its own documents in pools of bounded size, so nothing is shuffled. Only a pool's
last rows can be loosely filled, so padding stays near zero.

A packed row holds
* ``input_ids``: little-endian 32-bit ids, padded with ``pad_id`` to the row length;
* ``position_ids``: little-endian 32-bit positions, restarting at 0 with every segment;
* ``cu_seqlens``: cumulative segment lengths from 0 to ``n_tokens``, as variable-length attention
  takes them;
* ``doc_ids`` and ``parts``: which document, and which part of it, each segment is.

Defined results: null and empty texts have no tokens and appear in no row; repeated rows are packed as
often as they occur; an empty table gives no rows.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.llm.tokens import WordEncoder, size_balanced, tokenizer_path, words_of
from cellar.session import read_table

ROW_TOKENS = 2048
POOL_TOKENS = 8_000_000
PAD_ID = 0


class CapacityTree:
    """Open rows by remaining capacity, with the smallest sufficient capacity found by descent."""

    def __init__(self, capacity: int) -> None:
        self._leaves = 1 << capacity.bit_length()
        self._rows: list[list[int]] = [[] for _ in range(capacity + 1)]
        self._open = [0] * (2 * self._leaves)  # number of open rows below each node

    def add(self, capacity: int, row: int) -> None:
        self._rows[capacity].append(row)
        self._count(capacity, 1)

    def take_best_fit(self, need: int) -> tuple[int, int] | None:
        """Remove and return ``(capacity, row)`` with the least capacity of at least ``need``."""
        node = need + self._leaves
        if not self._open[node]:
            # climb until a right-hand neighbour holds an open row, then descend to its leftmost leaf
            while node > 1 and (node & 1 or not self._open[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self._leaves:
                node = 2 * node if self._open[2 * node] else 2 * node + 1
        capacity = node - self._leaves
        self._count(capacity, -1)
        return capacity, self._rows[capacity].pop()

    def _count(self, capacity: int, by: int) -> None:
        node = capacity + self._leaves
        while node:
            self._open[node] += by
            node >>= 1


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Indexes of ``lengths`` by row; every row's lengths sum to at most ``capacity``."""
    rows: list[list[int]] = []
    tree = CapacityTree(capacity)
    for i in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[i])
        room, row = tree.take_best_fit(need) or (capacity, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(i)
        if room > need:
            tree.add(room - need, row)
    return rows


def _packed(segments: list[tuple[int, int, np.ndarray]], row_tokens: int, pad_id: int, id_type: pa.DataType) -> pa.RecordBatch:
    lengths = np.array([len(ids) for _, _, ids in segments])
    positions = np.arange(row_tokens, dtype="<i4")
    columns: list[list] = [[] for _ in range(6)]
    for row in best_fit_decreasing(lengths, row_tokens):
        ids = np.full(row_tokens, pad_id, "<i4")
        places = np.zeros(row_tokens, "<i4")
        ends = np.concatenate([[0], np.cumsum(lengths[row])])
        for i, start, end in zip(row, ends, ends[1:]):
            ids[start:end] = segments[i][2]
            places[start:end] = positions[: end - start]
        values = (ids.tobytes(), places.tobytes(), ends, [segments[i][0] for i in row], [segments[i][1] for i in row], int(ends[-1]))
        for column, value in zip(columns, values):
            column.append(value)
    types = [pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(id_type), pa.list_(pa.int32()), pa.int32()]
    names = ["input_ids", "position_ids", "cu_seqlens", "doc_ids", "parts", "n_tokens"]
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names)


def pack(docs: DataFrame, path: str | None = None, row_tokens: int = ROW_TOKENS, pad_id: int = PAD_ID) -> DataFrame:
    """One row per packed row of ``row_tokens`` ids; see the module's description for the columns."""
    path = tokenizer_path(path)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(path, lambda ids: array("i", ids).tobytes())
        pool: list[tuple[int, int, np.ndarray]] = []
        held = 0
        id_type = pa.int64()
        for batch in batches:
            id_type = batch.schema.field(0).type
            doc_ids = iter(batch.column(0).to_pylist())
            for run in size_balanced(batch.column(1).to_pylist()):
                cut = [words_of(text) for text in run]
                rest = encoder.rest(list(chain.from_iterable(words[1:] for words in cut)))
                at = 0
                for words in cut:
                    tokens = np.frombuffer(b"".join([encoder.first(words[0]), *rest[at : at + len(words) - 1]]), "<i4")
                    at += len(words) - 1
                    doc = next(doc_ids)
                    pool.extend((doc, k, tokens[s : s + row_tokens]) for k, s in enumerate(range(0, len(tokens), row_tokens)))
                    held += len(tokens)
                    if held >= POOL_TOKENS:
                        yield _packed(pool, row_tokens, pad_id, id_type)
                        pool, held = [], 0
        if pool:
            yield _packed(pool, row_tokens, pad_id, id_type)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = (
        f"input_ids binary, position_ids binary, cu_seqlens array<int>, doc_ids array<{id_type}>, parts array<int>, n_tokens int"
    )
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(packed, schema)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into rows of 2,048 tokens."""
    return pack(read_table(spark, tables_dir, "documents"))
