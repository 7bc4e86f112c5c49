"""Operators whose results can be stated exactly, against plain Python versions of them."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cellar.llm import decontamination, exact_dedup, mixing, near_copies, packing, sharding, tokens
from cellar.session import read_table

SPACES = re.compile(r"[\x20\x09-\x0D]+")
LOWER = {i: i + 32 for i in range(65, 91)}


@pytest.fixture(scope="module")
def documents(spark):
    return read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "documents").select("doc_id", "text", "source", "lang")


def texts(docs):
    return [tuple(r) for r in docs.select("doc_id", "text").collect()]


def test_exact_copies(documents, odd_docs):
    docs = documents.unionByName(odd_docs.select(F.col("doc_id") + 10_000, "text", "source", "lang").toDF(*documents.columns))
    groups = defaultdict(list)
    for i, text in texts(docs):
        groups[SPACES.sub(" ", text or "")].append(i)
    expected = []
    for text, ids in groups.items():
        keep = min((i for i in ids if i is not None), default=None)
        expected += [(i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    for often in (64, 2):  # few texts, or most repeated ones, are folded before they reach their bucket
        found = exact_dedup.look_up(docs, exact_dedup.build_index(docs, capacity=16, often=often)).collect()
        assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


def test_index_buckets_split_until_they_fit(documents):
    index = exact_dedup.build_index(documents, capacity=20)
    sizes = [r["count"] for r in index.groupBy("bucket").count().collect()]
    assert len(sizes) > 5 and max(sizes) <= 20


def test_shards_are_even_contiguous_and_gapless(documents, odd_docs):
    for docs in (documents, odd_docs):
        rows = sharding.shard_assignments(docs, shards=5).toPandas()
        assert len(rows) == docs.count()
        assert (rows.groupby("shard").slot.apply(lambda s: sorted(s) == list(range(len(s))))).all()
    rows = sharding.shard_assignments(documents, shards=5).toPandas().sort_values("doc_id")
    assert rows.shard.is_monotonic_increasing
    per_shard = rows.groupby("shard")["size"].sum()
    assert per_shard.max() - per_shard.min() <= 2 * rows["size"].max()
    text = dict(texts(documents))
    assert all(size == len(text[i].encode()) + 8 and crc == zlib.crc32(text[i].encode()) for i, size, crc in rows[["doc_id", "size", "text_crc32"]].values)
    by_row = sharding.with_shard(documents, shards=5).select("doc_id", "shard").toPandas().sort_values("doc_id")
    assert by_row.shard.tolist() == rows.shard.tolist()


def test_mix_meets_its_targets(documents, odd_docs):
    for docs in (documents, odd_docs.select("doc_id", "text", "source", "lang")):
        rows = mixing.times_taken(docs).toPandas()
        assert len(rows) == docs.count() and rows.times.between(0, 2).all()
        assert {(i, len([w for w in SPACES.split(t or "") if w])) for i, t in texts(docs)} == {(None if i != i else i, s) for i, s in zip(rows.doc_id, rows["size"])}
        again = mixing.times_taken(docs.repartition(3)).toPandas()
        assert sorted(zip(rows.doc_id.fillna(-1), rows.times)) == sorted(zip(again.doc_id.fillna(-1), again.times))
    rows = mixing.times_taken(documents).toPandas()
    taken = (rows.times * rows["size"]).groupby(rows.source_size).sum()
    target = rows.groupby("source_size").target.first()
    assert ((taken - target).abs() <= rows.groupby("source_size")["size"].max()).all()
    assert target.sum() == pytest.approx(1.5 * rows["size"].sum())
    assert mixing.mix(documents).count() == rows.times.sum()


def test_inclusion_is_in_proportion_to_length(spark):
    """400 equal sources of 40 short, 40 middling and 2 very long documents are as many draws of one sample."""
    words = F.when(F.col("n") < 40, 50).when(F.col("n") < 80, 150).otherwise(1000)
    rows = spark.range(400 * 82).select(F.col("id").alias("doc_id"), F.floor(F.col("id") / 82).cast("string").alias("source"), (F.col("id") % 82).alias("n"))
    docs = rows.select("doc_id", "source", F.repeat(F.lit("w "), words).alias("text"))
    rates = {r["size"]: r.rate for r in mixing.times_taken(docs, weights=(1,), total_share=0.5).groupBy("size").agg(F.avg("times").alias("rate")).collect()}
    # 5,000 of 10,000 words: the long ones are certain, and 3,000 remain for 40 * (50 * 50 + 150 * 150) / certain size.
    assert rates[1000] == 1
    assert rates[50] == pytest.approx(50 * 3000 / 1_000_000, abs=0.01) and rates[150] == pytest.approx(150 * 3000 / 1_000_000, abs=0.01)


def test_capped_sources_pass_their_excess_on(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 100), (None, 90)], "source string, size long")
    targets = {r["source"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    # 450 words by 5, 2, 1, 5: "a" stops at 20 and null at 180; 250 remain for "b" and "c", and "b" fits.
    assert targets == pytest.approx({"a": 20, None: 180, "b": 250 * 2 / 3, "c": 250 / 3})


def contaminated(docs, items):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for item, text in items:
        w = word.findall((text or "").translate(LOWER))
        for s in range(max(1, len(w) - 12) if w else 0):
            windows[tuple(w[s : s + 13])].add("" if item is None else str(item))
    for i, text in docs:
        w = word.findall((text or "").translate(LOWER))
        hit, found = set(), set()
        for n in {len(k) for k in windows}:
            for s in range(len(w) - n + 1):
                if tuple(w[s : s + n]) in windows:
                    hit.update(range(s, s + n))
                    found |= windows[tuple(w[s : s + n])]
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        yield i, len(w), len(hit), len(found), digest, len(hit) > 0 and 20 * len(hit) >= len(w)


def test_contamination(spark, documents, odd_docs):
    benchmark = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "benchmark").select("item_id", "text")
    odd_items = spark.createDataFrame([(900, BASE_PART), (901, "One, TWO"), (902, None), (903, "..."), (None, "spaced out")], benchmark.schema)
    items = benchmark.unionByName(odd_items)
    docs = documents.select("doc_id", "text").unionByName(odd_docs.select(F.col("doc_id") + 10_000, "text").toDF("doc_id", "text"))
    found = sorted(map(tuple, decontamination.contamination(docs, items).collect()), key=str)
    assert found == sorted(contaminated(texts(docs), texts(items.toDF("doc_id", "text"))), key=str)


def test_only_contaminated_rows_are_dropped(spark):
    """Clean documents stay when a contaminated one has the same id, or none either."""
    rows = [(None, "one two three"), (None, "clean"), (None, None), (1, "One, two, three!"), (1, "clean too"), (2, "clean")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    items = spark.createDataFrame([(1, "one two three")], "item_id long, text string")
    kept = decontamination.drop_contaminated(docs, items)
    assert sorted(texts(kept), key=str) == sorted([(None, "clean"), (None, None), (1, "clean too"), (2, "clean")], key=str)


BASE_PART = " ".join(f"Word{i}" for i in range(5, 25))


def near_groups(docs):
    sets = {}
    for i, text in docs:
        w = [x for x in SPACES.split((text or "").translate(LOWER)) if x]
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            if sets[a] and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {(i, len(sets[i]), group[i]) for i in ids}


def test_near_copies(spark, documents, odd_docs):
    odd = odd_docs.where("doc_id is not null").select(F.col("doc_id") + 10_000, "text").toDF("doc_id", "text")
    docs = documents.select("doc_id", "text").unionByName(odd)
    found = {tuple(r) for r in near_copies.near_copy_groups(docs).collect()}
    assert found == near_groups(texts(docs))
    assert near_copies.near_copy_groups(odd_docs).where("doc_id is null and component_id is null").count() == 1


def test_one_row_of_each_near_copy_group_stays(spark, odd_docs):
    """Also when the table holds every row twice, and when different texts share an id or have none."""
    base = odd_docs.where("doc_id = 1").first()["text"]
    more = [(3, "a text that no other resembles"), (None, "another text without an id"), (None, base)]
    docs = odd_docs.unionByName(spark.createDataFrame(more, "doc_id long, text string"), allowMissingColumns=True)
    kept = near_copies.drop_near_copies(docs.unionByName(docs))
    assert kept.columns == docs.columns
    blank = [(6, ""), (7, None), (8, "12 34 !!")]
    expected = [(1, base), (4, "  spaced\t out \r\n text "), *blank, (9, "one two"), (10, "long " * 30_000), (None, "no id"), *more[:2]]
    assert sorted(texts(kept), key=str) == sorted(expected, key=str)


def test_large_groups_of_near_copies_and_a_shared_passage(spark):
    """More near copies than a block compares at once, some linked only through others, and a common passage."""
    base = [f"w{i}" for i in range(80)]
    rows = []
    for i in range(60):
        changed = list(base)
        for k in range(i % 5):
            changed[(7 * i + 13 * k) % 80] = f"x{i}-{k}"
        rows.append((i, " ".join(changed)))
    rows += [(100 + i, " ".join(base[:30]) + " " + " ".join(f"y{i}-{k}" for k in range(40))) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {tuple(r) for r in near_copies.near_copy_groups(docs).collect()} == near_groups(rows)


def test_token_counts_equal_the_tokenizers_library(documents, odd_docs):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(tokens.tokenizer_path())
    for docs in (documents, odd_docs):
        expected = sorted(((i, len((t or "").encode()), len(reference.encode(t or "", add_special_tokens=False).ids)) for i, t in texts(docs)), key=str)
        found = tokens.count_tokens(docs).select("doc_id", "n_bytes", "n_tokens").collect()
        assert sorted(map(tuple, found), key=str) == expected


def test_words_encode_alone_as_in_the_text():
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(tokens.tokenizer_path())
    encoder = tokens.WordEncoder(tokens.tokenizer_path(), list)
    parts = ["a", " ", "  ", "\n", "\t", "don't", "1", "!", "é", "<|endoftext|>", "\x1c", "　"]
    draw = np.random.default_rng(5)
    for _ in range(2000):
        text = "".join(draw.choice(parts, draw.integers(0, 12)))
        first, *rest = tokens.words_of(text)
        assert sum(encoder.rest(rest), encoder.first(first)) == reference.encode(text, add_special_tokens=False).ids


def test_packed_rows_hold_every_token_once(odd_docs):
    encoder = tokens.WordEncoder(tokens.tokenizer_path(), list)
    parts = defaultdict(dict)
    rows = packing.pack(odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"]), row_tokens=256).collect()
    for row in rows:
        ids, positions, ends = np.frombuffer(row["input_ids"], "<i4"), np.frombuffer(row["position_ids"], "<i4"), row["cu_seqlens"]
        assert len(ids) == len(positions) == 256 and ends[-1] == row["n_tokens"] <= 256
        for doc, part, start, end in zip(row["doc_ids"], row["parts"], ends, ends[1:]):
            assert positions[start:end].tolist() == list(range(end - start))
            parts[doc][part] = ids[start:end].tolist()
    for i, text in texts(odd_docs.where("doc_id is not null").dropDuplicates(["doc_id"])):
        first, *rest = tokens.words_of(text or "")
        assert sum((parts[i][k] for k in sorted(parts[i])), []) == sum(encoder.rest(rest), encoder.first(first))
    assert sum(r["n_tokens"] for r in rows) / (256 * len(rows)) > 0.98


def test_best_fit_takes_the_fullest_row_with_room():
    assert packing.best_fit_decreasing(np.array([3, 7, 6, 3, 4]), 10) == [[1, 0], [2, 4], [3]]


@pytest.mark.parametrize(
    "operator",
    [
        sharding.shard_assignments,
        sharding.with_shard,
        exact_dedup.mark_exact_copies,
        mixing.times_taken,
        mixing.mix,
        near_copies.near_copy_groups,
        tokens.count_tokens,
        packing.pack,
        lambda docs: decontamination.contamination(docs, docs.select(F.col("doc_id").alias("item_id"), "text")),
    ],
)
def test_empty_tables_give_empty_results(no_docs, operator):
    assert operator(no_docs).count() == 0
