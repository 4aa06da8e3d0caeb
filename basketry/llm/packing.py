"""Packing tokenised documents into training sequences with as little padding as possible.

Only the lengths matter for where a piece goes, and a sequence of ``size``
tokens has at most ``size`` different ones. So the packing is planned on the
histogram of lengths: patterns of two or three lengths that fill a sequence
exactly are repeated as often as a non-negative least-squares fit to the
histogram says, and best-fit decreasing packs what the rounded fit leaves over.
Every piece then looks up its place by its number among the pieces of its length.
"""

from __future__ import annotations

import base64
import json
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketry.llm import tables
from basketry.llm.words import ids_by_word

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BATCH = 2000
PARTNERS = 6


class Vocabulary:
    """A byte-level vocabulary, built once in each worker from its rank file and the tokenizer file beside it.

    The ranks encode fastest, but only the tokenizer file (``.json``) has the
    added tokens, which stand for themselves wherever a text contains them. Texts
    that do are encoded by the tokenizer.
    """

    def __init__(self, ranks_path: str):
        self.data = Path(ranks_path).read_bytes()
        self.definition = Path(ranks_path).with_suffix(".json").read_text(encoding="utf-8")
        self.added = [token["content"] for token in json.loads(self.definition)["added_tokens"]]

    def __getstate__(self) -> dict:
        return {"data": self.data, "definition": self.definition, "added": self.added}

    @cached_property
    def tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self.definition)

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        return tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=self.ranks, special_tokens={})

    @cached_property
    def ranks(self) -> dict[bytes, int]:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, self.data.splitlines())}

    @cached_property
    def spaced(self) -> np.ndarray:
        """Which ids start with a space."""
        spaced = np.zeros(max(self.ranks.values()) + 1, bool)
        spaced[[rank for token, rank in self.ranks.items() if token.startswith(b" ")]] = True
        return spaced

    def text_ids(self, text: str) -> np.ndarray:
        if any(token in text for token in self.added):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        return np.array(self.encoding.encode_ordinary(text), np.uint32)

    def word_ids(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = np.array(self.encoding.encode_ordinary("".join(f" {word}" for word in words)), np.uint32)
        return ids, np.append(np.flatnonzero(self.spaced[ids]), len(ids))

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end and where each text's begin."""
        whole = np.zeros(len(texts), bool)
        for token in self.added:
            whole |= pc.match_substring(texts, token).to_numpy(zero_copy_only=False)
        return ids_by_word(texts, self.word_ids, self.text_ids, first_apart=True, whole=whole)


def pieces(docs: DataFrame, vocabulary_path: str, size: int = 2048, end_id: int = 0, text: str = "text") -> DataFrame:
    """One row per piece of at most ``size`` tokens of each document's ids and an end id.

    Adds piece, start, length, ids_crc32 and ids, and numbers the pieces of
    equal length within each task (task, nth). A longer document is cut so that
    only its first piece is shorter. Null texts are empty: their one piece is the
    end id. Other columns pass through, except older ones of these names.
    """
    vocabulary = Vocabulary(vocabulary_path)
    docs = docs.drop("piece", "start", "length", "ids_crc32", "ids", "task", "nth")
    place = docs.columns.index(text)
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen = TaskContext.get().partitionId(), defaultdict(int)
        for whole in batches:
            for first in range(0, whole.num_rows, BATCH):
                batch = whole.slice(first, BATCH)
                source, rows = [], []
                found, bounds = vocabulary.ids(batch.column(place).fill_null(""))
                for i, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    ids = found[a:b].astype("<u4").tobytes() + end
                    total = len(ids) // 4
                    cuts = [0, *range((total - 1) % size + 1, total + 1, size)]
                    for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        part = ids[4 * a : 4 * b]
                        source.append(i)
                        rows.append((piece, a, b - a, zlib.crc32(part), part, task, seen[b - a]))
                        seen[b - a] += 1
                columns = batch.drop_columns([text]).take(pa.array(source, pa.int32())).columns
                kinds = (pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64())
                values = [pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)]
                yield pa.RecordBatch.from_arrays([*columns, *values], names=schema.names)

    schema = tables.extended(
        docs.drop(text), "piece int, start long, length long, ids_crc32 long, ids binary, task int, nth long"
    )
    return docs.mapInArrow(run, schema)


def exact_patterns(counts: np.ndarray) -> np.ndarray:
    """Patterns of two or three lengths that fill a sequence: for each longest length its commonest partners.

    Rows are lengths, 0 where a pattern has only two.
    """
    size = len(counts) - 1
    found = [(size, 0, 0)] if counts[size] else []
    for a in np.flatnonzero(counts[:size])[::-1]:
        b = np.arange((size - a + 1) // 2, min(a, size - a) + 1)
        c = size - a - b
        common = np.minimum(counts[b], np.where(c > 0, counts[c], counts[b]))
        best = np.argsort(-common, kind="stable")[:PARTNERS]
        found += [(int(a), int(b[i]), int(c[i])) for i in best if common[i]]
    return np.array(found, np.int64).reshape(-1, 3)


def fitted_repeats(patterns: np.ndarray, counts: np.ndarray, steps: int = 600) -> np.ndarray:
    """Non-negative repeats x that minimise |A x - counts|, A counting each length in each pattern.

    Accelerated projected gradient; slot 0 of a pattern counts nothing.
    """
    real = patterns > 0
    target = counts.astype(float)
    target[0] = 0

    def total(x: np.ndarray) -> np.ndarray:
        return np.bincount(patterns.ravel(), (x[:, None] * real).ravel(), len(counts))

    def pull(residual: np.ndarray) -> np.ndarray:
        return (residual[patterns] * real).sum(1)

    vector = np.ones(len(patterns))
    for _ in range(30):
        vector = pull(total(vector))
        scale = np.linalg.norm(vector)
        vector /= scale
    x = ahead = np.zeros(len(patterns))
    momentum = 1.0
    for _ in range(steps):
        new = np.maximum(0, ahead + pull(target - total(ahead)) / (1.05 * scale))
        faster = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        ahead = new + (momentum - 1) / faster * (new - x)
        x, momentum = new, faster
    return x


def best_fit(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing over a histogram: (lengths in a sequence, number of such sequences)."""
    size = len(counts) - 1
    spaces: dict[int, dict[tuple[int, ...], int]] = defaultdict(dict)

    def put(space: int, lengths: tuple[int, ...], n: int) -> None:
        spaces[space][lengths] = spaces[space].get(lengths, 0) + n

    for length in range(size, 0, -1):
        left = int(counts[length])
        space = length
        while left and space < size:
            while left and spaces[space]:
                lengths, n = spaces[space].popitem()
                used = min(n, left)
                left -= used
                if n > used:
                    put(space, lengths, n - used)
                put(space - length, (*lengths, length), used)
                # What is left of a sequence just filled may be the tightest place for the next one.
                if space - length >= length:
                    space = space - length
            space += 1
        many, few = divmod(left, size // length)
        if many:
            put(size - size // length * length, (length,) * (size // length), many)
        if few:
            put(size - few * length, (length,) * few, 1)
    return [(lengths, n) for groups in spaces.values() for lengths, n in groups.items()]


def plan(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Sequences that hold every length as often as ``counts`` says, as (lengths, repeats)."""
    left, planned = counts.copy(), []
    patterns = exact_patterns(counts)
    if len(patterns):
        repeats = fitted_repeats(patterns, counts)
        for i in np.argsort(-repeats, kind="stable"):
            lengths = tuple(int(v) for v in patterns[i] if v)
            n = min([round(repeats[i]), *(left[v] // lengths.count(v) for v in lengths)])
            if n > 0:
                planned.append((lengths, int(n)))
                for v in lengths:
                    left[v] -= n
    return planned + best_fit(left)


def pack(cut: DataFrame, size: int = 2048) -> DataFrame:
    """Add sequence_id and offset to the rows that ``pieces`` made.

    The histogram has at most ``size`` rows, so planning it on the driver costs
    the same at every input size. ``cut`` is read more than once: store it first.
    """
    per_task = cut.groupBy("length", "task").count()
    counts = np.zeros(size + 1, np.int64)
    for length, n in per_task.groupBy("length").agg(F.sum("count")).collect():
        counts[length] = n
    lengths, starts, sequences, offsets = [], [], [], []
    used, sequence = np.zeros(size + 1, np.int64), 0
    for pattern, repeats in plan(counts):
        offset = 0
        for length in pattern:
            lengths.append(length)
            starts.append(used[length])
            sequences.append(sequence)
            offsets.append(offset)
            used[length] += repeats
            offset += length
        sequence += repeats
    order = np.lexsort((starts, lengths)) if lengths else []
    lengths, starts, sequences, offsets = (np.array(v, np.int64)[order] for v in (lengths, starts, sequences, offsets))
    firsts = np.searchsorted(lengths, np.arange(size + 2))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy()
            number = batch.column("number").to_numpy()
            # Runs of one length are sorted by their first number: the last run not after ours holds us.
            low, high = firsts[length], firsts[length + 1]
            while (high - low > 1).any():
                middle = (low + high) // 2
                right = starts[middle] <= number
                low, high = np.where(right, middle, low), np.where(right, high, np.maximum(middle, low + 1))
            values = [pa.array(sequences[low] + number - starts[low]), pa.array(offsets[low])]
            kept = batch.drop_columns(["number"])
            yield pa.RecordBatch.from_arrays([*kept.columns, *values], names=[*kept.schema.names, "sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    earlier = per_task.select("length", "task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("earlier"))
    numbered = cut.join(earlier, ["length", "task"]).withColumn("number", F.col("earlier") + F.col("nth"))
    numbered = numbered.drop("task", "nth", "earlier")
    return numbered.mapInArrow(run, tables.extended(numbered.drop("number"), "sequence_id long, offset long"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    docs = tables.read(spark, folder, "documents").select("doc_id", "text")
    cut = pieces(docs, tables.tokenizer_file("byte_bpe_50k.tiktoken")).drop("ids")
    return pack(tables.stored(cut, "pieces")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )
