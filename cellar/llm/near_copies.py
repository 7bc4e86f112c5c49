"""Group documents whose sets of five-word shingles have a Jaccard similarity of 0.75 or more.

Every shingle is hashed into one block of a parity sketch, where it is combined by XOR. A shingle that
only one of two documents has can change one block at most, so the number of differing blocks never
exceeds the size of the symmetric difference. Similar documents of a size band differ in at most ``d``
shingles. With enough blocks, one of those that hold something must then be equal (pigeonhole), so
joining equal blocks finds every similar pair. A document too unlucky to fill more than ``d`` blocks
also joins on its single shingles, which keeps the search complete.

A pair that shares too few blocks to be similar is dropped; the others are verified on their full
shingle sets. Documents with equal sets form a class and are compared once.

A passage that many documents quote fills the same block in all of them. Such crowded blocks are not
expanded into pairs. A document that has more blocks to spare than crowded ones meets every similar
document in some other block, so it leaves the crowd. Those that stay are nearly always copies of each
other: they are compared with the crowd's leader, and members that are still in different groups afterwards with
each other, unless their bit sketches differ too much.

Blocks travel in packed arrays, many to a row, and are matched with numpy inside each partition. They name
their document by 32 bits; the few documents that share such a name are told apart when pairs are verified.

Defined results: a text that is null or has no words has an empty set and is linked with nothing; a text
of fewer than five words is one shingle. A document is told by its id and text together, and a null id is
a value like any other: rows that repeat both are one document, while different texts under one id are
compared and grouped each for itself. A group's component is its smallest id, or null if none of its rows
has an id.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache, reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.llm.text import unused_name
from cellar.llm.word_hashes import WHITE_SPACE, hash_words, mix_bits
from cellar.operators.components import connected_components
from cellar.session import read_table, work_path

SHINGLE_WORDS = 5
SIMILAR, OUT_OF = 3, 4  # the threshold as a fraction, so that comparisons are exact
BATCH_BYTES = 1_000_000
BAND_RATIO = 16 / 9
BLOCKS_PER_PART = 500_000
SKETCH_LONGS = 16  # 1,024 bits
SPARE = 2.0  # blocks to spare, by the square root of all blocks
MARKS = 1 << 25  # bits by which rows are told to be wanted: 4 MB, however many rows there are
CROWD = 24  # members of a block up to which all of them are compared at once
_ARROW_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH = "8m"
_NO_FLAGS = ~np.uint64(3)
_PLACES = mix_bits(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    words = hash_words(texts, WHITE_SPACE)
    counts = np.bincount(words.text, minlength=len(texts))
    ends = np.cumsum(counts)
    n = max(0, len(words.hashes) - SHINGLE_WORDS + 1)
    shingles = np.zeros(n, np.uint64)
    for place, factor in enumerate(_PLACES):
        shingles += words.hashes[place : place + n] * factor
    shingles = mix_bits(shingles)
    sets = []
    for end, count in zip(ends.tolist(), counts.tolist()):
        if count >= SHINGLE_WORDS:
            sets.append(np.unique(shingles[end - count : end - SHINGLE_WORDS + 1]))
        elif count:
            sets.append(mix_bits((words.hashes[end - count : end] * _PLACES[:count]).sum(keepdims=True) + np.uint64(count)))
        else:
            sets.append(shingles[:0])
    return sets


def _set_batches(batch: pa.RecordBatch) -> Iterator[tuple[object, np.ndarray]]:
    """``(doc, shingles)`` of a batch of ``doc, text``, a few megabytes of text at a time."""
    ids, texts = batch.column(0).to_pylist(), batch.column(1)
    start, held, run = 0, 0, []
    for text in texts:
        data = (text.as_py() or "").encode("utf-8", "replace")
        if run and held + len(data) > BATCH_BYTES:
            yield from zip(ids[start:], shingle_sets(run))
            start, held, run = start + len(run), 0, []
        run.append(data)
        held += len(data)
    yield from zip(ids[start:], shingle_sets(run))


@cache
def _band(size: int) -> tuple[int, int, int]:
    """The band that holds ``size``: its number and its smallest and largest size."""
    number, low = 0, 1
    while True:
        high = max(low, math.ceil(low * BAND_RATIO) - 1)
        if size <= high:
            return number, low, high
        number, low = number + 1, high + 1


@cache
def _layout(size: int) -> tuple[int, int]:
    """``(d, blocks)`` for pairs whose smaller set lies in the band of ``size``.

    Of a + c shingles in two sets, at most (1 - t) / (1 + t) lie outside the intersection, and the
    larger set has at most 1 / t times the shingles of the smaller.
    """
    _, low, high = _band(size)
    differ = high * (OUT_OF - SIMILAR) // SIMILAR
    blocks = differ + 1
    # More blocks until the smallest sets of the band are all but certain to fill more than `differ`.
    while blocks < 64 or blocks * (1 - math.exp(-low / blocks)) < differ + 1 + 1.5 * math.sqrt(blocks):
        blocks += max(1, blocks // 32)
        if blocks > 8 * high + 64:
            break
    return differ, blocks


@cache
def _layouts(size: int) -> dict[int, tuple[int, int, int]]:
    """``band -> (d, blocks, spare)`` for the bands of all smaller sets that a set of ``size`` can be similar to.

    ``d`` is how far a set of just this size can be from a similar one. ``spare`` is the same for a whole band.
    """
    found = {}
    for member in (-(-size * SIMILAR // OUT_OF), size):
        band, _, high = _band(member)
        largest = size * OUT_OF // SIMILAR if band == _band(size)[0] else high
        blocks = _layout(member)[1]
        found[band] = (size + largest) * (OUT_OF - SIMILAR) // (OUT_OF + SIMILAR), blocks, 1 + math.ceil(SPARE * math.sqrt(blocks))
    return found


def _filled(shingles: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Each shingle's block, and where a new block begins; sorted sets are cut into runs."""
    block = (shingles >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)
    return block, np.flatnonzero(np.diff(block, prepend=np.uint64(blocks)))


def _spare_blocks(shingles: np.ndarray) -> dict[int, int]:
    """``band parity -> sent blocks that must equal those of any similar document``."""
    layouts = _layouts(len(shingles)).items()
    return {band & 1: min(spare, len(_filled(shingles, blocks)[1]) - differ) for band, (differ, blocks, spare) in layouts}


def _signatures(shingles: np.ndarray) -> np.ndarray:
    """Hashes of a set's first ``d + spare`` filled blocks. Bit 0 is the band's parity; bit 1 marks a single shingle.

    Blocks are put in the order of their hashes. At most ``d`` of a set's blocks differ from those of a similar
    set, so the first ``spare`` blocks that both have are among the first ``d + spare`` of either.
    """
    found = []
    for band, (differ, blocks, spare) in _layouts(len(shingles)).items():
        block, first = _filled(shingles, blocks)
        parity = np.bitwise_xor.reduceat(shingles, first)
        salt, low = np.uint64(band << 40), np.uint64(band & 1)
        hashes = mix_bits(parity + mix_bits(block[first] + salt)) & _NO_FLAGS | low
        sent = differ + spare
        found.append(np.partition(hashes, sent)[:sent] if len(hashes) > sent else hashes)
        if len(first) <= differ:
            found.append(mix_bits(shingles + salt) & _NO_FLAGS | low | np.uint64(2))
    return np.concatenate(found)


def _id_table(rows: DataFrame) -> DataFrame:
    """``rows`` as written to a fresh folder; Python workers get them in small Arrow batches meanwhile."""
    spark = rows.sparkSession
    path = work_path(spark, "near-copies")
    before = spark.conf.get(_ARROW_BYTES, None)
    spark.conf.set(_ARROW_BYTES, ARROW_BATCH)
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(_ARROW_BYTES, before) if before else spark.conf.unset(_ARROW_BYTES)
    return spark.read.parquet(path)


def _document() -> Column:
    """One number for id and text: tells rows apart that share an id, or have none."""
    return F.xxhash64(F.col("doc_id").cast("bigint"), "text")


def _name(doc: str) -> Column:
    """The short name under which blocks know a document: the upper half of its number."""
    return F.shiftrightunsigned(doc, 32)


def _likely(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """``rows`` without nearly all whose ``doc`` is not in ``ids``.

    They are dropped where they are read, by a bitmap of fixed size, so that a join need not move them.
    """
    mark = F.pmod("doc", F.lit(MARKS))
    bucket, place = F.bitmap_bucket_number(mark).alias("bucket"), F.bitmap_bit_position(mark)
    marks = ids.select(bucket, place.alias("place")).groupBy("bucket").agg(F.bitmap_construct_agg("place").alias("marks"))
    byte = F.conv(F.hex(F.substring("marks", (F.shiftright(place, 3) + 1).cast("int"), 1)), 16, 10).cast("int")
    marked = rows.select("*", bucket).join(F.broadcast(marks), "bucket")
    return marked.where(F.getbit(byte, (place % 8).cast("int")) == 1).select(*rows.columns)


def _measure(docs: DataFrame) -> DataFrame:
    """``doc, doc_id, n_shingles, set_hash, spare``; ``spare`` maps a band's parity to the blocks to spare."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(len(s), int(mix_bits(s).sum() >> np.uint64(1)), [*_spare_blocks(s).items()] if len(s) else []) for _, s in _set_batches(batch)]
            types = [pa.int64(), pa.int64(), pa.map_(pa.int32(), pa.int32())]
            values = [pa.array([s[i] for s in sets], t) for i, t in enumerate(types)]
            yield pa.record_batch([batch.column(0), batch.column(2), *values], ["doc", "doc_id", "n_shingles", "set_hash", "spare"])

    schema = "doc bigint, doc_id bigint, n_shingles bigint, set_hash bigint, spare map<int, int>"
    return docs.select("doc", "text", "doc_id").mapInArrow(measured, schema)


def _blocks(docs: DataFrame, parts: int) -> DataFrame:
    """``part, blocks, docs``: packed signatures and the names of their documents, dealt by signature."""

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[tuple[int, int]] = set()  # copies within a task are sent once
        found, owners, held = [], [], 0
        for batch in batches:
            for doc, shingles in _set_batches(batch):
                key = (len(shingles), int(shingles.sum()))
                if not len(shingles) or key in seen:
                    continue
                seen.add(key)
                found.append(_signatures(shingles))
                owners.append(doc)
                held += len(found[-1])
                if held >= BLOCKS_PER_PART:
                    yield _deal(found, owners, parts)
                    found, owners, held = [], [], 0
        if found:
            yield _deal(found, owners, parts)

    return docs.select("doc", "text").mapInArrow(dealt, "part int, blocks binary, docs binary")


def _deal(found: list[np.ndarray], owners: list[int], parts: int) -> pa.RecordBatch:
    names = (np.array(owners, np.int64).view(np.uint64) >> np.uint64(32)).astype(np.uint32)
    owner = np.repeat(names, [len(f) for f in found])
    block = np.concatenate(found)
    part = (block % np.uint64(parts)).astype(np.int32)
    # Within a part, 32 bits tell blocks apart; the few that are confused only add pairs to verify.
    block = (block >> np.uint64(32) & _NO_FLAGS | block & ~_NO_FLAGS).astype(np.uint32)
    order = np.argsort(part, kind="stable")
    cuts = np.flatnonzero(np.diff(part[order], prepend=-1))
    block, owner = np.split(block[order], cuts[1:]), np.split(owner[order], cuts[1:])
    return pa.record_batch(
        [pa.array(part[order][cuts]), pa.array([b.tobytes() for b in block], pa.binary()), pa.array([o.tobytes() for o in owner], pa.binary())],
        ["part", "blocks", "docs"],
    )


def _matches(blocks: np.ndarray, docs: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows of ``_candidates`` from the blocks of one part."""
    order = np.lexsort((docs, blocks))
    blocks, docs = blocks[order], docs[order]
    members = np.diff(np.flatnonzero(np.diff(blocks, prepend=~blocks[:1])), append=len(blocks))
    crowded = np.repeat(members > CROWD, members)
    if crowded.any():
        yield _rows(blocks[crowded].view(np.int64), docs[crowded], blocks[crowded], True)
    blocks, docs = blocks[~crowded], docs[~crowded]
    same = [(i, i + step) for step in range(1, CROWD) if len(i := np.flatnonzero(blocks[:-step] == blocks[step:]))]
    if same:
        i, j = (np.concatenate(side) for side in zip(*same))
        apart = docs[i] != docs[j]
        yield _rows(docs[i][apart], docs[j][apart], blocks[i][apart], False)


def _rows(a: np.ndarray, b: np.ndarray, blocks: np.ndarray, crowded: bool) -> pa.RecordBatch:
    parity, whole = (blocks & np.uint64(1)).astype(np.int32), 1 - (blocks >> np.uint64(1) & np.uint64(1)).astype(np.int32)
    rows = pa.table([pa.array(c) for c in (a, b, parity, whole)], ["a", "b", "parity", "shared"])
    counted = rows.group_by(["a", "b", "parity"], use_threads=False).aggregate([("shared", "sum")])
    counted = counted.rename_columns(["a", "b", "parity", "shared"]).append_column("crowded", pa.array(np.full(len(counted), crowded)))
    return counted.combine_chunks().to_batches()[0] if len(counted) else pa.RecordBatch.from_pylist([], counted.schema)


def _candidates(packed: DataFrame) -> DataFrame:
    """``a, b, parity, shared, crowded``.

    Pairs of names ``a < b`` and how many uncrowded blocks they share; or, for crowded blocks, block ``a`` and
    the name ``b`` of a member. Matches on single shingles count 0.
    """

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, blocks, docs = None, [], []
        for batch in batches:
            for p, block, doc in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                if p != part and blocks:
                    yield from _matches(np.concatenate(blocks), np.concatenate(docs))
                    blocks, docs = [], []
                part = p
                blocks.append(np.frombuffer(block.as_buffer(), np.uint32) | np.uint64(p << 32))
                docs.append(np.frombuffer(doc.as_buffer(), np.uint32).astype(np.int64))
        if blocks:
            yield from _matches(np.concatenate(blocks), np.concatenate(docs))

    schema = "a bigint, b bigint, parity int, shared bigint, crowded boolean"
    return packed.repartition("part").sortWithinPartitions("part").mapInArrow(matched, schema)


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.explode(F.array("a", "b")).alias("doc"))


def _texts(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """``doc, text`` of the documents in ``ids``, each once."""
    # Spark would move a semi-join below the bitmap, and with it every text.
    return _likely(docs.select("doc", "text"), ids).join(ids.distinct(), "doc").dropDuplicates(["doc"])


def _sets(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """``doc, size, sketch, shingles`` of the documents in ``ids``.

    ``shingles`` are packed 64-bit hashes. ``sketch`` has a bit per hash value that is set when an odd
    number of shingles fall on it, so two sketches differ in no more bits than their sets do in shingles.
    """

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(s), _sketch(s), s.tobytes()) for _, s in _set_batches(batch)]
            types = [pa.int64(), pa.list_(pa.int64()), pa.binary()]
            values = [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)]
            yield pa.record_batch([batch.column(0), *values], ["doc", "size", "sketch", "shingles"])

    return _id_table(_texts(ids, docs).mapInArrow(gathered, "doc bigint, size bigint, sketch array<bigint>, shingles binary"))


def _sketch(shingles: np.ndarray) -> np.ndarray:
    counts = np.bincount((shingles % np.uint64(64 * SKETCH_LONGS)).astype(np.int64), minlength=64 * SKETCH_LONGS)
    return np.packbits(counts & 1).view(np.int64)


def _close(size_a: str, size_b: str, sketch_a: str, sketch_b: str) -> Column:
    """Whether sketches allow two sets to be similar: those differ in at most (1 - t) / (1 + t) of their summed sizes."""
    differ = reduce(add, (F.bit_count(F.get(sketch_a, F.lit(i)).bitwiseXOR(F.get(sketch_b, F.lit(i)))) for i in range(SKETCH_LONGS)))
    return (OUT_OF + SIMILAR) * differ <= (OUT_OF - SIMILAR) * (F.col(size_a) + F.col(size_b))


def _close_pairs(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The ``pairs`` whose sketches allow them to be similar, so that few whole sets are moved."""
    known = sets.select("doc", "size", "sketch")
    both = pairs.join(known.toDF("a", "sa", "xa"), "a").join(known.toDF("b", "sb", "xb"), "b")
    return _id_table(both.where(_close("sa", "sb", "xa", "xb")).select("a", "b"))


def _compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """``a, b, common, size_a, size_b`` for every pair: the sizes of both sets and of their intersection."""

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for left, right in zip(batch.column(2), batch.column(3)):
                x, y = np.frombuffer(left.as_buffer(), np.uint64), np.frombuffer(right.as_buffer(), np.uint64)
                found.append((len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y)))
            sizes = [pa.array([f[i] for f in found], pa.int64()) for i in range(3)]
            yield pa.record_batch([batch.column(0), batch.column(1), *sizes], ["a", "b", "common", "size_a", "size_b"])

    sets = _likely(sets.select("doc", "shingles"), _ends(pairs))
    both = pairs.join(sets.toDF("a", "left"), "a").join(sets.toDF("b", "right"), "b").select("a", "b", "left", "right")
    return _id_table(both.mapInArrow(compared, "a bigint, b bigint, common bigint, size_a bigint, size_b bigint"))


def _similar(compared: DataFrame) -> DataFrame:
    return compared.where(OUT_OF * F.col("common") >= SIMILAR * (F.col("size_a") + F.col("size_b") - F.col("common"))).select("a", "b")


def _untried(crowds: DataFrame, groups: DataFrame, compared: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs of one crowd that are in different groups and whose sketches allow them to be similar."""
    grouped = crowds.join(groups.withColumnRenamed("node", "chosen"), "chosen", "left")
    grouped = _id_table(grouped.select("block", "chosen", F.coalesce("component", "chosen").alias("component")))
    apart = grouped.groupBy("block").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    known = sets.select(F.col("doc").alias("chosen"), "size", "sketch")
    rest = _id_table(grouped.join(apart.select("block"), "block").join(known, "chosen").select("block", "chosen", "component", "size", "sketch"))
    x, y = rest.toDF("block", "a", "ga", "sa", "xa"), rest.toDF("block", "b", "gb", "sb", "xb")
    apart = (F.col("a") < F.col("b")) & (F.col("ga") != F.col("gb"))
    pairs = x.join(y, (x["block"] == y["block"]) & apart & _close("sa", "sb", "xa", "xb"))
    return _id_table(pairs.select("a", "b").distinct().join(compared, ["a", "b"], "left_anti"))


def _namesakes(docs: DataFrame) -> DataFrame:
    """``doc_a, doc_b``: documents that share a name, which no block tells apart."""
    named = docs.select(_name("doc").alias("name"), "doc")
    return named.toDF("name", "doc_a").join(named.toDF("name", "doc_b"), "name").where("doc_a < doc_b").select("doc_a", "doc_b")


def _grouped(docs: DataFrame) -> DataFrame:
    """``doc, doc_id, n_shingles, group`` for every row; ``group`` is one of the group's documents."""
    docs = docs.select(_document().alias("doc"), F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    measured = _id_table(_measure(docs))
    total = measured.agg(F.sum("n_shingles")).first()[0] or 0
    found = _id_table(_candidates(_blocks(docs, max(16, total // BLOCKS_PER_PART))))

    # One document stands for each class of equal sets.
    classes = measured.where("n_shingles > 0").groupBy("set_hash", "n_shingles").agg(F.min("doc").alias("chosen"))
    chosen = _id_table(measured.join(classes, ["set_hash", "n_shingles"]).select("doc", "chosen").distinct())

    # How many uncrowded blocks a document must share with any similar one, by band parity.
    crowds = found.where("crowded").select(F.col("a").alias("block"), F.col("b").alias("name"), "parity", "shared")
    in_crowds = crowds.groupBy("name", "parity").agg(F.sum("shared").alias("lost"))
    spare = measured.select(_name("doc").alias("name"), "doc", F.explode("spare").alias("parity", "spare"))
    need = F.min(F.col("spare") - F.coalesce("lost", F.lit(0))).alias("need")
    needs = _id_table(spare.join(in_crowds, ["name", "parity"], "left").groupBy("name", "parity", "doc").agg(need))
    met = found.where("not crowded").groupBy("a", "b", "parity").agg(F.sum("shared").alias("shared"))
    for side in ("a", "b"):
        met = met.join(needs.toDF(side, "parity", f"doc_{side}", "need"), [side, "parity"]).where("shared >= need").drop("need")
    met = met.select("doc_a", "doc_b").unionByName(_namesakes(chosen)).toDF("a", "b")

    # Documents that may miss a partner outside the crowded blocks are compared inside them.
    crowds = crowds.join(needs.where("need <= 0"), ["name", "parity"]).join(chosen, "doc").groupBy("block", "chosen").agg(F.min("need").alias("need"))
    crowds = _id_table(crowds)
    # The member with most blocks in crowds is closest to what the crowd has in common.
    leaders = crowds.groupBy("block").agg(F.min_by("chosen", F.struct("need", "chosen")).alias("leader"))
    crowds = _id_table(crowds.join(leaders, "block").select("block", "leader", "chosen"))
    led = crowds.select(F.col("leader").alias("a"), F.col("chosen").alias("b"))
    pairs = _id_table(_between_classes(met.unionByName(led), chosen))
    sets = _sets(_ends(pairs), docs)
    compared = _compared(_close_pairs(pairs, sets), sets)
    links = _similar(compared)
    groups = connected_components(links)
    untried = _untried(crowds, groups, compared, sets)
    if not untried.isEmpty():
        groups = connected_components(links.unionByName(_similar(_compared(untried, sets))))

    named = chosen.join(groups.withColumnRenamed("node", "chosen"), "chosen", "left").select("doc", F.coalesce("component", "chosen").alias("group"))
    return _id_table(measured.join(named, "doc", "left").select("doc", "doc_id", "n_shingles", F.coalesce("group", "doc").alias("group")))


def near_copy_groups(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row; ids must be integers."""
    grouped = _grouped(docs)
    smallest = grouped.groupBy("group").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(smallest, "group").select("doc_id", "n_shingles", "component_id")


def _between_classes(pairs: DataFrame, chosen: DataFrame) -> DataFrame:
    """Pairs of documents as pairs of the documents that stand for their classes, each once."""
    named = pairs.distinct().join(chosen.toDF("a", "x"), "a").join(chosen.toDF("b", "y"), "b").where("x != y")
    return named.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One row of each group, unchanged: the one with the smallest id. Of rows that repeat id and text, any one stays."""
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "doc")).alias("first")
    kept = _grouped(docs).groupBy("group").agg(first).select(F.col("first.doc").alias("kept_doc"))
    own = unused_name(docs, "near_copy_doc")
    once = docs.withColumn(own, _document()).dropDuplicates([own])
    return once.join(kept.toDF(f"{own}_kept"), F.col(own) == F.col(f"{own}_kept"), "left_semi").drop(own)


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_copy_groups(read_table(spark, tables_dir, "documents"))
