"""Identify languages by compression.

For each language, sample text becomes a raw-content dictionary for zstandard. A text is compressed
once per dictionary, and the language whose dictionary gives the fewest bytes is chosen: text in the
same language repeats more of what the dictionary holds. Long texts are compressed in chunks, each
against the fresh dictionary, so the text's own repetitions do not drown the difference; every chunk
counts.

Only letters and spaces take part, so numbers, markup and decoration do not decide. A text is rejected
when the second-best language needs hardly more bytes.

The dictionaries are fitted on at most ``DICTIONARY_DOCS`` different labelled texts per language.

Defined results: a text that is null or has no letter is ``und`` with score 0 and is rejected; ties go
to the language that sorts first; documents without a label are not learned from; repeated rows are
judged as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cellar.session import read_table

UNDETERMINED = "und"
DICTIONARY_DOCS = 300
DICTIONARY_BYTES = 60_000
CHUNK_BYTES = 8192
MIN_MARGIN = 0.005
_SPACES = b" \t\n\r\x0b\x0c"
_FOLD = bytes(32 if b in _SPACES else b + 32 if 65 <= b <= 90 else b for b in range(256))
_DROP = bytes(b for b in range(128) if b not in _SPACES and not chr(b).isalpha())


def letters(text: str) -> bytes:
    """The text's letters and spaces in UTF-8, with A-Z in lower case."""
    return text.encode("utf-8", "replace").translate(_FOLD, _DROP)


def learn_dictionaries(labelled: DataFrame) -> dict[str, bytes]:
    """``language -> dictionary`` from rows of ``text, lang``.

    Hashes of the texts fix which distinct texts are drawn and from which place in each its share is cut.
    """
    known = labelled.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("text").alias("hash"))
    draw = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    drawn = known.select("lang", "hash").distinct().withColumn("n", draw).where(F.col("n") <= DICTIONARY_DOCS)
    # An equal share of each document, so that one long text does not fill a dictionary.
    even = F.floor(F.lit(DICTIONARY_BYTES) / F.count("*").over(Window.partitionBy("lang")))
    drawn = drawn.withColumn("share", F.greatest(F.lit(200), even).cast("int"))
    places = F.greatest(F.char_length("kept") - F.col("share") + 1, F.lit(1))
    start = F.pmod(F.xxhash64("hash"), places).cast("int") + 1
    parts = (
        known.join(F.broadcast(drawn), ["lang", "hash"])
        .withColumn("kept", F.translate("text", _DROP.decode(), ""))
        .groupBy("lang", "n", "share")
        .agg(F.min(F.substring("kept", start, F.col("share"))).alias("part"))
        .orderBy("lang", "n")
        .collect()
    )
    learned: dict[str, list[bytes]] = {}
    for row in parts:
        learned.setdefault(row["lang"], []).append(letters(row["part"])[: row["share"]])
    return {lang: b" ".join(found)[:DICTIONARY_BYTES] for lang, found in learned.items()}


class _Classifier:
    def __init__(self, dictionaries: dict[str, bytes]) -> None:
        import zstandard

        # Matches of 4 bytes with a short hash-chain search tell languages apart better than the fast levels do.
        search = zstandard.ZstdCompressionParameters(
            window_log=17, chain_log=16, hash_log=16, search_log=3, min_match=4, target_length=32, strategy=zstandard.STRATEGY_GREEDY
        )
        self.languages = list(dictionaries)
        self._coders = []
        for content in dictionaries.values():
            fixed = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            fixed.precompute_compress(compression_params=search)
            self._coders.append(zstandard.ZstdCompressor(dict_data=fixed))

    def __call__(self, text: str | None) -> tuple[str, float, bool]:
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0, True
        body = letters(text)
        chunks = [body[i : i + CHUNK_BYTES] for i in range(0, len(body), CHUNK_BYTES)]
        sizes = np.array([sum(len(coder.compress(c)) for c in chunks) for coder in self._coders])
        best = int(sizes.argmin())
        # Bytes saved are evidence: one language is 2^8 times likelier for each byte that the other needs more.
        score = 1.0 / np.exp2(np.maximum(-8.0 * (sizes - sizes[best]) / len(chunks), -60.0)).sum()
        rest = np.delete(sizes, best)
        narrow = bool(len(rest)) and rest.min() - sizes[best] < max(1, MIN_MARGIN * sizes[best])
        return self.languages[best], float(score), bool(narrow)


def identify(docs: DataFrame, dictionaries: dict[str, bytes], added: tuple[str, str, str] = ("lang_pred", "score", "rejected")) -> DataFrame:
    """``docs`` plus the columns ``added``: the language, its score, and whether the text is rejected.

    Columns of those names are replaced.
    """
    kept = docs.select("*").drop(*added)

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classify = _Classifier(dictionaries)
        for batch in batches:
            found = [classify(t.as_py()) for t in batch.column("text")]
            values = [pa.array([f[i] for f in found], t) for i, t in enumerate((pa.string(), pa.float64(), pa.bool_()))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *values], [*batch.schema.names, *added])

    schema = StructType([*kept.schema, *StructType.fromDDL(", ".join(f"`{n}` {t}" for n, t in zip(added, ("string", "double", "boolean"))))])
    return kept.mapInArrow(identified, schema)


def _remainder(doc_id: Column) -> Column:
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")), F.lit(4))


def learning_rows(docs: DataFrame) -> DataFrame:
    """The documents to learn from: three quarters, chosen by id, so that the rest can test the result."""
    return docs.where(_remainder(F.col("doc_id")) != 2)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read_table(spark, tables_dir, "documents")
    found = identify(docs.select("doc_id", "text"), learn_dictionaries(learning_rows(docs)))
    return found.select("doc_id", (_remainder(F.col("doc_id")) == 2).alias("held_out"), "lang_pred", "score", "rejected")
