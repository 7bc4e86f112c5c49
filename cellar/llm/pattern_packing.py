"""Pack tokenised documents into fixed windows by patterns of lengths that fill a window exactly.

Documents longer than a window give whole windows and a remainder. The remainders' lengths form a
histogram. A pattern fills a window with one piece of one length and several of another; how often to
use each pattern is a non-negative least-squares fit to the histogram, rounded to whole windows. The
pieces that are left are laid end to end, longest first, and cut where a window ends, so only they are
cut. What does not fill a last window is cut into parts whose lengths are powers of two, which need no
padding either.

Every task packs its own documents in pools of bounded size, so nothing is shuffled.

Defined results: null and empty texts hold only the end token; repeated rows are packed as often as they
occur; an empty table gives no pieces. A piece's row carries no other column of its document.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellar.llm.tokens import size_balanced
from cellar.session import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
WINDOW = 2048
END_ID = 1
POOL_TOKENS = 8_000_000
SWEEPS = 40
CACHED_BYTES = 128_000_000
RUN_CHARS = 1_000_000
#: Words that lower-casing and Unicode composition treat letter by letter, without special tokens.
_PLAIN_WORD = re.compile(r"[!-;=?-~\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f]+").fullmatch


def _merge_table(config: dict) -> tuple[dict[bytes, int], np.ndarray]:
    """Merge ranks for ``tiktoken``, and the vocabulary's id for each rank.

    The vocabulary marks a word's last character with a suffix. A space stands for it here, since words
    hold none; joining it to the character before comes first of all merges.
    """
    vocab, suffix = config["model"]["vocab"], config["model"]["end_of_word_suffix"]
    merges = [pair.split(" ") if isinstance(pair, str) else pair for pair in config["model"]["merges"]]
    # These files write bytes that do not print as the characters from 256 on.
    prints = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    shown = {chr(b): b for b in prints} | {chr(256 + n): b for n, b in enumerate(sorted(set(range(256)) - set(prints)))}
    in_order = [c + suffix for c in shown] + list(shown) + [a + b for a, b in merges]
    tokens = [bytes(map(shown.get, word.removesuffix(suffix))) + b" " * word.endswith(suffix) for word in in_order]
    return {token: rank for rank, token in enumerate(tokens)}, np.array([vocab[word] for word in in_order], "<u4")


def _slices(text: str) -> Iterator[str]:
    """``text`` in parts of about ``RUN_CHARS``, cut at spaces or line feeds."""
    start = 0
    while start < len(text):
        cuts = [at for at in (text.find(space, start + RUN_CHARS) for space in " \n") if at >= 0]
        end = min(cuts, default=len(text))
        yield text[start:end]
        start = end


class WordIds:
    """Token ids of texts, as little-endian 32-bit integers, for a tokenizer that drops white space.

    Such a tokenizer encodes the words between white space one by one, so each new word is encoded once
    and remembered, up to ``CACHED_BYTES``. Words of plain Latin letters, digits and signs go through
    ``tiktoken``, which gives the same ids several times faster; the ``tokenizers`` library encodes the rest.
    """

    def __init__(self, path: str) -> None:
        import regex
        import tiktoken
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            config = json.load(f)
        self._tokenizer = Tokenizer.from_file(path)
        if len(self._tokenizer.encode("a \t\n a", add_special_tokens=False).ids) != 2 or not config["model"]["end_of_word_suffix"]:
            raise ValueError(f"{path}: not a vocabulary of words, which cannot be encoded apart")
        self._pieces = regex.compile(config["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        ranks, self._ids = _merge_table(config)
        self._encoding = tiktoken.Encoding("words", pat_str=r"[^ \n]+ |\n", mergeable_ranks=ranks, special_tokens={})
        self._line_end = ranks[b"\n"]
        self._known: dict[str, bytes] = {"": b""}
        self._held = 0

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The ids of each text; many short texts, or a slice of a long one, are encoded at a time."""
        for run in size_balanced(texts, RUN_CHARS):
            if len(run[0]) > RUN_CHARS:
                yield b"".join(ids for part in _slices(run[0]) for ids in self._encode_words([part]))
            else:
                yield from self._encode_words(run)

    def _encode_words(self, texts: list[str]) -> Iterator[bytes]:
        for space in "\t\n\x0b\f\r":
            texts = [text.replace(space, " ") for text in texts]
        split = [text.split(" ") for text in texts]
        found = [list(map(self._known.get, words)) for words in split]
        new = {word for words, ids in zip(split, found) if None in ids for word, known in zip(words, ids) if known is None}
        if new and self._held > CACHED_BYTES:
            self._known, self._held = {"": b""}, 0
        plain = [word for word in new if _PLAIN_WORD(word)]
        self._known.update(zip(plain, self._encode_plain(plain)))
        for word in new.difference(plain):
            self._known[word] = np.array(self._tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        self._held += sum(150 + 6 * len(word) for word in new)
        for words, ids in zip(split, found):
            if None in ids:
                ids = [self._known[word] if known is None else known for word, known in zip(words, ids)]
            yield b"".join(ids)

    def _encode_plain(self, words: list[str]) -> Iterator[bytes]:
        """Ids of each word; in one text, every word ends with a line feed and every piece with a space."""
        text = self._pieces.sub(r"\g<0> ", "\n".join([*words, ""]).lower())
        ranks = np.array(self._encoding.encode_ordinary(text), np.int64)
        ends = np.flatnonzero(ranks == self._line_end)
        ids = self._ids[ranks].tobytes()
        for start, end in zip([0, *(ends[:-1] + 1).tolist()], ends.tolist()):
            yield ids[4 * start : 4 * end]


def window_patterns(counts: np.ndarray) -> list[tuple[int, int, int]]:
    """``(other, repeats, length)`` for which one piece of ``other`` and ``repeats`` of ``length`` fill a window.

    ``counts[n]`` is the number of pieces of length ``n``, up to the window. ``other`` is 0 where the
    repeats alone fill it. Only patterns whose pieces exist are given.
    """
    window = len(counts) - 1
    found = []
    for length in np.flatnonzero(counts[1:window]) + 1:
        repeats = np.arange(1, min(counts[length], window // length) + 1)
        other = window - repeats * length
        used = (other == 0) | ((counts[other] > 0) & (other != length) & ((repeats > 1) | (other < length)))
        found += [(o, r, int(length)) for o, r in zip(other[used].tolist(), repeats[used].tolist())]
    return found


def fit_repeats(counts: np.ndarray, patterns: list[tuple[int, int, int]]) -> list[float]:
    """How often to use each pattern: non-negative least squares against ``counts``, by coordinate descent."""
    left = counts.astype(float).tolist()
    left[0] = 0.0
    fitted = [0.0] * len(patterns)
    for _ in range(SWEEPS):
        moved = 0.0
        for i, (other, repeats, length) in enumerate(patterns):
            if other:
                step = (left[other] + repeats * left[length]) / (1 + repeats * repeats)
            else:
                step = left[length] / repeats
            step = max(step, -fitted[i])
            if step:
                fitted[i] += step
                left[length] -= repeats * step
                if other:
                    left[other] -= step
                moved = max(moved, abs(step))
        if moved < 0.05:
            break
    return fitted


def whole_repeats(counts: np.ndarray, patterns: list[tuple[int, int, int]], fitted: list[float]) -> Iterator[tuple[int, int, int, int]]:
    """``(other, repeats, length, times)``: the fit in whole windows, never using more pieces than there are."""
    left = counts.tolist()
    for i in sorted(range(len(patterns)), key=lambda i: -fitted[i]):
        other, repeats, length = patterns[i]
        times = min(int(fitted[i] + 0.5), left[length] // repeats, left[other] if other else len(counts) * left[length])
        if times:
            left[length] -= repeats * times
            if other:
                left[other] -= times
            yield other, repeats, length, times


def place(lengths: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """Rows ``item, start, length, sequence, offset``: every item's pieces and where they lie."""
    full = lengths // window
    items = np.repeat(np.arange(len(lengths)), full)
    nth = np.arange(len(items)) - np.repeat(np.cumsum(full) - full, full)
    placed = [np.stack([items, nth * window, np.full(len(items), window), np.arange(len(items)), np.zeros(len(items), int)], 1)]
    used = len(items)

    rest = lengths % window
    by_length = np.argsort(rest, kind="stable")
    counts = np.bincount(rest, minlength=window + 1)
    ends = np.cumsum(counts)  # pieces are taken from the end of their length's run

    def take(length: int, times: int, each: int, first_offset: int) -> None:
        ends[length] -= times * each
        chosen = by_length[ends[length] : ends[length] + times * each]
        sequence = used + np.repeat(np.arange(times), each)
        offset = first_offset + length * np.tile(np.arange(each), times)
        placed.append(np.stack([chosen, full[chosen] * window, rest[chosen], sequence, offset], 1))

    patterns = window_patterns(counts)
    starts = ends - counts
    for other, repeats, length, times in whole_repeats(counts, patterns, fit_repeats(counts, patterns)):
        take(length, times, repeats, 0)
        if other:
            take(other, times, 1, repeats * length)
        used += times

    left = np.concatenate([by_length[s:e] for s, e in zip(starts[:0:-1], ends[:0:-1])])
    if len(left):
        begins = np.cumsum(rest[left]) - rest[left]
        total = int(rest[left].sum())
        tail = total % window
        sizes = [window] * (total // window) + [1 << b for b in range(window.bit_length(), -1, -1) if tail >> b & 1]
        cuts = np.cumsum([0, *sizes[:-1]])
        points = np.union1d(begins, cuts)
        source = np.searchsorted(begins, points, "right") - 1
        sequence = np.searchsorted(cuts, points, "right") - 1
        start = full[left[source]] * window + points - begins[source]
        placed.append(np.stack([left[source], start, np.diff(points, append=total), used + sequence, points - cuts[sequence]], 1))
    return np.concatenate(placed)


def pack_by_patterns(docs: DataFrame, tokenizer: str | None = None, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.

    ``ids`` are the piece's little-endian 32-bit token ids; ``end_id`` follows every document's own ids.
    ``start`` counts the document's ids before the piece, ``offset`` the sequence's. ``tokenizer`` is a
    ``tokenizers`` file that drops white space, by default the word-level one in the folder that
    TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    end = int(end_id).to_bytes(4, "little")

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(path)
        first = TaskContext.get().partitionId() << 32  # the same for every attempt of a task
        doc_ids: list = []
        encoded: list[bytes] = []
        held = 0

        def pieces() -> Iterator[pa.RecordBatch]:
            nonlocal first, held
            lengths = np.array([len(ids) // 4 for ids in encoded])
            rows = place(lengths, window)
            for some in np.array_split(rows, len(rows) // 20_000 + 1):
                item, start, length, sequence, offset = some.T
                ids = [encoded[i][4 * s : 4 * (s + n)] for i, s, n in zip(item.tolist(), start.tolist(), length.tolist())]
                columns = [pa.array([doc_ids[i] for i in item], id_type), pa.array(start), pa.array(length), pa.array(ids, pa.binary())]
                columns += [pa.array(lengths[item]), pa.array(first + sequence), pa.array(offset)]
                yield pa.record_batch(columns, ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            first += int(rows[:, 3].max()) + 1
            doc_ids.clear()
            encoded.clear()
            held = 0

        for batch in batches:
            id_type = batch.schema.field(0).type
            for doc_id, ids in zip(batch.column(0).to_pylist(), words.encode(batch.column(1).to_pylist())):
                doc_ids.append(doc_id)
                encoded.append(ids + end)
                held += len(encoded[-1]) // 4
                if held >= POOL_TOKENS:
                    yield from pieces()
        if encoded:
            yield from pieces()

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(packed, schema)


def packed_document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every part of every document lies in windows of 2,048 tokens, with a checksum of its ids."""
    pieces = pack_by_patterns(read_table(spark, tables_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
