"""Hard negatives for contrastive training: rows of another label that score just below a true match.

Vectors are scaled and floored to whole numbers, so scores are exact and do not depend on the order of
additions. Each task packs its rows into tiles. A table of anchor tiles meets a table of candidate tiles,
and every pair of tiles is one Strassen multiplication on 64-bit integers. Each task keeps, per anchor,
only the first few candidates: a heap that merges with those of other tasks. A first pass finds every
anchor's positives; a second finds the best negatives in the score window that each positive sets.

Defined results: rows without an id, label or vector, or with a component that is null or not finite,
take no part. Rows that repeat an id, label and vector count once; different vectors under one id are
different rows, but count once where their scores are equal. Shorter vectors are padded with zeros. An
anchor without positives, or whose windows are empty, gives no rows. Scaled components and
scores must fit 64-bit integers; additions in between may wrap, which does not change a result. The
result carries no other column of the input.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from heapq import merge

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.operators.ordering import top_k_per_group
from cellar.session import stored

SCALE = 256
POSITIVES = 5
NEGATIVES = 5
WINDOW_PERCENT = (80, 100)
ANCHOR_TILE = 512
CANDIDATE_TILE = 4096
LEAF = 64


def strassen(a: np.ndarray, b: np.ndarray, leaf: int = LEAF) -> np.ndarray:
    """The matrix product of integer arrays by seven half-sized products, until a side is at most ``leaf``."""
    (rows, inner), columns = a.shape, b.shape[1]
    if min(rows, inner, columns) <= leaf:
        return a @ b
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    m, k, n = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:m, :k], a[:m, k:], a[m:, :k], a[m:, k:]
    b11, b12, b21, b22 = b[:k, :n], b[:k, n:], b[k:, :n], b[k:, n:]
    p1 = strassen(a11 + a22, b11 + b22, leaf)
    p2 = strassen(a21 + a22, b11, leaf)
    p3 = strassen(a11, b12 - b22, leaf)
    p4 = strassen(a22, b21 - b11, leaf)
    p5 = strassen(a11 + a12, b22, leaf)
    p6 = strassen(a21 - a11, b11 + b12, leaf)
    p7 = strassen(a12 - a22, b21 + b22, leaf)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:rows, :columns]


def _usable(vectors: DataFrame) -> DataFrame:
    """``id, label, vector`` in whole numbers, for rows that have all three."""
    x = F.col("embedding")
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & sound)
    whole = F.transform(x, lambda v: F.floor(F.lit(SCALE) * v.cast("double")))
    return usable.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), whole.alias("vector"))


def _tiles(rows: DataFrame, size: int) -> DataFrame:
    """Rows of whole numbers as matrices of at most ``size`` distinct rows, in rising order, padded with zeros."""

    def matrix(rows: pa.ChunkedArray) -> np.ndarray:
        arrays = rows.combine_chunks()
        lengths = arrays.value_lengths().to_numpy()
        padded = np.zeros((len(lengths), lengths.max()), np.int64)
        padded[np.arange(padded.shape[1]) < lengths[:, None]] = arrays.flatten().to_numpy()
        return np.unique(padded, axis=0)

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = pa.chunked_array([], pa.list_(pa.int64()))

        def tile(rows: pa.ChunkedArray) -> pa.RecordBatch:
            values = matrix(rows)
            return pa.record_batch([pa.array([values.shape[1]], pa.int32()), pa.array([values.tobytes()], pa.binary())], ["width", "tile"])

        for batch in batches:
            held = pa.chunked_array([*held.chunks, batch.column(0).cast(pa.list_(pa.int64()))])
            while len(held) >= size:
                yield tile(held[:size])
                held = held[size:]
        if len(held):
            yield tile(held)

    return rows.toDF("row").mapInArrow(packed, "width int, tile binary")


def _met(anchors: DataFrame, candidates: DataFrame) -> DataFrame:
    """Every anchor tile beside every candidate tile; anchor tiles are repeated once per shard of candidates.

    The repeated tiles are far larger than Spark estimates from their columns, so the join is told to sort both
    sides: broadcast, they would all pass through the driver.
    """
    shards = int(candidates.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")
    left = anchors.select(F.col("width").alias("anchor_width"), F.col("tile").alias("anchor_tile"), everywhere)
    return left.hint("merge").join(candidates.withColumn("shard", F.pmod(F.xxhash64("tile"), F.lit(shards)).cast("int")), "shard").drop("shard")


#: From an anchor's row and a tile's ids, labels and scores in falling order: the heaps it feeds.
Pick = Callable[[list[int], np.ndarray, np.ndarray, np.ndarray], Iterator[tuple[tuple[int, ...], np.ndarray, np.ndarray]]]


def _first_of_heaps(anchors: DataFrame, candidates: DataFrame, head: int, pick: Pick, names: list[str], keep: int) -> DataFrame:
    """``*names, id, score, rank``: the first ``keep`` candidates of every heap, over all tiles.

    An anchor's row holds ``head`` numbers before its vector. ``pick`` names each heap by a tuple that
    fits ``names`` and gives the ids and scores that one tile adds to it.
    """
    columns = [*names, "id", "score"]

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: dict[tuple, list] = {}
        current = None

        def emptied() -> Iterator[pa.RecordBatch]:
            rows = [(*heap, i, -s) for heap, found in heaps.items() for s, i in found]
            heaps.clear()
            if rows:
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows)], columns)

        for batch in batches:
            for anchor_width, anchor_tile, width, tile in zip(*(batch.column(c) for c in ("anchor_width", "anchor_tile", "width", "tile"))):
                if current is None or not current.equals(anchor_tile):
                    yield from emptied()  # only the heaps of one anchor tile are held at a time
                    current = anchor_tile
                queries, rows = (np.frombuffer(t.as_buffer(), np.int64).reshape(-1, w.as_py()) for t, w in ((anchor_tile, anchor_width), (tile, width)))
                ids, labels, vectors, query_vectors = rows[:, 0], rows[:, 1], rows[:, 2:], queries[:, head:]
                shared = min(vectors.shape[1], query_vectors.shape[1])  # what one of them lacks counts as zero
                scores = strassen(query_vectors[:, :shared], vectors[:, :shared].T)
                order = np.argsort(-scores, axis=1, kind="stable")  # a tile's ids rise, so ties keep their order
                for query, by_score, row_scores in zip(queries[:, :head].tolist(), order, scores):
                    for heap, new_ids, new_scores in pick(query, ids[by_score], labels[by_score], row_scores[by_score]):
                        new = list(dict.fromkeys(zip((-new_scores).tolist(), new_ids.tolist())))
                        heaps[heap] = list(dict.fromkeys(merge(heaps.get(heap, []), new)))[:keep]
        yield from emptied()

    found = _met(anchors, candidates).mapInArrow(scored, ", ".join(f"{c} bigint" for c in columns)).distinct()
    return top_k_per_group(found, names, [F.col("score").desc(), F.col("id")], keep)


def _positives(query: list[int], ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> Iterator:
    anchor, label = query
    fit = np.flatnonzero((labels == label) & (ids != anchor))[:POSITIVES]
    if len(fit):
        yield (anchor,), ids[fit], scores[fit]


def _negatives(query: list[int], ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> Iterator:
    anchor, label, count, *found = query
    other = labels != label
    ids, falling = ids[other], -scores[other]
    low, high = WINDOW_PERCENT
    for positive, score in zip(found[:count], found[POSITIVES : POSITIVES + count]):
        start = int(np.searchsorted(falling, -(high * score // 100)))
        end = int(np.searchsorted(falling, low * -score // 100, "right"))
        if start < end:
            end = min(end, start + NEGATIVES)
            yield (anchor, positive, score), ids[start:end], -falling[start:end]


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for every anchor.

    Both tables hold ``vec_id, embedding, label``. An anchor's positives are the ``POSITIVES`` best other
    rows of its label. For each, the ``NEGATIVES`` best rows of other labels are returned whose score lies
    within ``WINDOW_PERCENT`` of the positive's. Ties go to the smaller id.
    """
    candidates = stored(_tiles(_usable(vectors).select(F.concat(F.array("id", "label"), "vector")), CANDIDATE_TILE), "candidate-tiles")
    queries = _usable(anchors).repartition("id")
    ids = F.array("id", "label")
    positives = _first_of_heaps(
        _tiles(queries.select(F.concat(ids, "vector")), ANCHOR_TILE), candidates, 2, _positives, ["anchor"], POSITIVES
    )
    per_anchor = positives.groupBy(F.col("anchor").alias("id")).agg(
        F.array_sort(F.collect_list(F.struct("rank", F.col("id").alias("positive"), "score"))).alias("p")
    )
    full = [F.coalesce(F.get(F.col(f"p.{c}"), F.lit(n)), F.lit(0)) for c in ("positive", "score") for n in range(POSITIVES)]
    with_positives = queries.join(per_anchor, "id").select(F.concat(ids, F.array(F.size("p").cast("long"), *full), "vector"))
    negatives = _first_of_heaps(
        _tiles(with_positives, ANCHOR_TILE), candidates, 3 + 2 * POSITIVES, _negatives, ["anchor", "positive", "positive_score"], NEGATIVES
    )
    return negatives.select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
        F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"),
    )
