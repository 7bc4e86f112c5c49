"""Token counts of whole texts, encoded in Arrow batches that return lengths only.

Texts are cut at spaces that follow a character other than white space. Byte-level tokenizers split
text there in any case, so the parts encode to the same ids as the whole. Corpora repeat their words
a lot: each new one is encoded once and remembered in a bounded cache. Batches are balanced by size,
so a very long text is encoded alone and memory follows the longest text, not the number of rows.

The vocabulary is a ``tokenizers`` JSON file. It is loaded into ``tiktoken``, which gives the same ids
several times faster; files for which that is not certain are refused. Strings of special tokens
inside a text become those tokens, as is the default of ``tokenizers``.

Defined results: a null text is empty and has no tokens; repeated rows are counted as often as they occur; an
empty table gives no rows.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.session import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
BATCH_CHARS = 2_000_000
CACHED_CHARS = 16_000_000
WORD_CHARS = 16  # what a word takes beside its characters
_UNSAFE_SPACE = re.compile(r"\s ")
#: Runs that the fast encoder cannot split.
_LONG_SPACE = re.compile(r"\s{1000}")
_SAFE_CUT = re.compile(r"(?<=\S) ")
#: The split pattern that the "ByteLevel" pre-tokenizer stands for.
_BYTE_LEVEL_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the standard vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def load_encoding(path: str):
    """A ``tiktoken`` encoding with the ids of the byte-level BPE in a ``tokenizers`` JSON file."""
    import tiktoken

    with open(path, encoding="utf-8") as f:
        config = json.load(f)
    split, vocab = config["pre_tokenizer"] or {}, config["model"]["vocab"]
    merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in config["model"]["merges"]]
    merged = [vocab[a + b] for a, b in merges]
    added = config["added_tokens"]
    plain = not config["normalizer"] and split.get("type") == "ByteLevel" and not split.get("add_prefix_space")
    if not plain or merged != sorted(merged) or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
        raise ValueError(f"{path}: not a plain byte-level BPE whose merges are in id order")
    # These files write bytes that do not print as the characters from 256 on.
    prints = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    shown = {chr(b): b for b in prints} | {chr(256 + n): b for n, b in enumerate(sorted(set(range(256)) - set(prints)))}
    special = {t["content"]: t["id"] for t in added}
    ranks = {bytes(shown[c] for c in word): i for word, i in vocab.items() if word not in special}
    return tiktoken.Encoding(os.path.basename(path), pat_str=_BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens=special)


def words_of(text: str) -> list[str]:
    """``text`` cut at safe spaces; every word but the first has lost the space in front of it."""
    return _SAFE_CUT.split(text) if _UNSAFE_SPACE.search(text) or text[:1] == " " else text.split(" ")


class WordEncoder:
    """Encodes words in batches, each new one once; ``keep`` says what to remember of a word's ids."""

    def __init__(self, path: str, keep: Callable[[list[int]], object]) -> None:
        self._path = path
        self._encoding = load_encoding(path)
        self._held = 0
        self._keep = keep
        self._known: dict[str, object] = {}

    def _encode(self, word: str):
        if len(word) >= 1000 and _LONG_SPACE.search(word):
            from tokenizers import Tokenizer

            return self._keep(Tokenizer.from_file(self._path).encode(word, add_special_tokens=False).ids)
        return self._keep(self._encoding.encode(word, allowed_special="all"))

    def first(self, word: str):
        """For a word at the start of a text, which has no space in front of it."""
        return self._encode(word)

    def rest(self, words: list[str]) -> list:
        """For words that follow a space, in order."""
        if self._held > CACHED_CHARS:
            self._known, self._held = {}, 0
        found = list(map(self._known.get, words))
        new = list({word for word, ids in zip(words, found) if ids is None})
        if new:
            self._held += sum(map(len, new)) + WORD_CHARS * len(new)
            encode, keep = self._encoding.encode, self._keep
            long = [word for word in new if len(word) >= 1000]  # only these can hold a long run of white space
            self._known.update((word, self._encode(" " + word)) for word in long)
            new = [word for word in new if len(word) < 1000] if long else new
            self._known.update((word, keep(encode(" " + word, allowed_special="all"))) for word in new)
            found = list(map(self._known.__getitem__, words))
        return found


def size_balanced(texts: list[str], limit: int = BATCH_CHARS) -> Iterator[list[str]]:
    """Consecutive runs of ``texts`` of about ``limit`` characters; a longer text is a run of its own."""
    run: list[str] = []
    held = 0
    for text in texts:
        if run and held + len(text) > limit:
            yield run
            run, held = [], 0
        run.append(text)
        held += len(text)
    if run:
        yield run


def count_tokens(docs: DataFrame, path: str | None = None, limit: int = TOKEN_LIMIT) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row."""
    path = tokenizer_path(path)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(path, len)
        for batch in batches:
            counts: list[int] = []
            for run in size_balanced(batch.column(1).to_pylist()):
                cut = [words_of(text) for text in run]
                rest = np.array(encoder.rest(list(chain.from_iterable(words[1:] for words in cut))), np.int64)
                ends = np.cumsum([len(words) - 1 for words in cut])
                until = np.concatenate([[0], np.cumsum(rest)])[ends]
                counts.extend(np.diff(until, prepend=0) + [encoder.first(words[0]) for words in cut])
            yield pa.record_batch([batch.column(0), batch.column(2), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", text.alias("text"), F.octet_length(text).cast("bigint").alias("n_bytes"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    out = rows.mapInArrow(counted, f"doc_id {id_type}, n_bytes bigint, n_tokens bigint")
    return out.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document in the standard vocabulary."""
    return count_tokens(read_table(spark, tables_dir, "documents"))
