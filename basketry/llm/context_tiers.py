"""Packing tokenised documents into windows of several sizes, without padding.

A document is routed to the smallest window that holds it, so short texts don't
dilute long windows. Each tier is packed by its own documents; the gaps that they
leave in long windows are filled from shorter tiers, best fit first, and only
where nothing fits is a document cut. Every tier is then spread evenly over the
training steps, so that each step has about the same number of tokens.

Only lengths matter for this, and there are no more of them than the longest
window has tokens. So the plan is made on the histogram of lengths and has the
same size for any input; each document looks up its places by its number among
the documents of its length.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property, lru_cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from basketry.llm import tables
from basketry.llm.words import ranges

#: Bytes of text that are encoded at a time.
READ = 1 << 22
#: Words that a worker remembers before it starts anew.
KNOWN = 500_000


class WordVocabulary:
    """A vocabulary whose tokens never reach across white space, and the words encoded with it so far."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.forget()

    def forget(self) -> None:
        self.words, self.source = pa.array([], pa.string()), np.zeros(0, np.uint32)
        self.starts, self.sizes = np.zeros(0, np.int64), np.zeros(0, np.int64)

    @cached_property
    def last(self) -> np.ndarray:
        """Which ids end a word."""
        vocabulary = self.tokenizer.get_vocab()
        last = np.zeros(max(vocabulary.values()) + 1, bool)
        last[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        return last

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.concatenate([np.zeros(0, np.uint32), *found]), np.fromiter(map(len, found), np.int64, len(found))

    def learn(self, words: pa.Array) -> np.ndarray:
        """Each word's number among the words known, once those not met before are encoded."""
        if len(self.words) > KNOWN:
            self.forget()
        new = words.filter(pc.invert(pc.is_in(words, self.words)))
        ids, sizes = self.word_ids(new)
        self.starts = np.concatenate([self.starts, len(self.source) + np.cumsum(sizes) - sizes])
        self.sizes, self.source = np.concatenate([self.sizes, sizes]), np.concatenate([self.source, ids])
        self.words = pa.concat_arrays([self.words, new])
        return pc.index_in(words, self.words).to_numpy()

    def word_ids(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words end to end, and how many each has.

        Words of letters alone are encoded many at a time, since each ends with the
        first id that ends a word.
        """
        plain = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        letters = words.filter(pa.array(plain)).to_pylist()
        ids, _ = self.encode([" ".join(letters[i : i + 1000]) for i in range(0, len(letters), 1000)])
        ends = np.flatnonzero(self.last[ids]) + 1
        if len(ends) != len(letters):
            return self.encode(words.to_pylist())
        others, sizes = self.encode(words.filter(pa.array(~plain)).to_pylist())
        lengths = np.empty(len(words), np.int64)
        lengths[plain], lengths[~plain] = np.diff(ends, prepend=0), sizes
        starts = np.empty(len(words), np.int64)
        starts[plain], starts[~plain] = ends - lengths[plain], len(ids) + np.cumsum(sizes) - sizes
        return np.concatenate([ids, others])[ranges(starts, lengths)], lengths

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts end to end, and where each text's begin (with the end of the last).

        Distinct words are encoded once, whatever their case, apart from the signs after them.
        """
        apart = pc.replace_substring_regex(pc.replace_substring(texts, "\n", " "), r"(\p{L})([^\s\p{L}\p{N}\p{M}'|])", r"\1 \2")
        lists = pc.split_pattern(apart, " ")
        coded = pc.list_flatten(lists).dictionary_encode()
        # Added tokens stand in texts as they are written, so only other words may lose their case.
        words = pc.if_else(pc.match_substring(coded.dictionary, "<|"), coded.dictionary, pc.ascii_lower(coded.dictionary))
        words = words.dictionary_encode()
        word = self.learn(words.dictionary)[words.indices.to_numpy()][coded.indices.to_numpy()]
        sizes = self.sizes[word]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy())])
        return self.source[ranges(self.starts[word], sizes)], ends[bounds]


@lru_cache(1)
def opened(definition: str) -> WordVocabulary:
    """The vocabulary, kept from task to task in each worker."""
    return WordVocabulary(definition)


def encoded(docs: DataFrame, vocabulary_path: str, end_id: int, longest: int, text: str = "text") -> DataFrame:
    """Every document's ids with an end id, and its number in its task.

    Adds ids, doc_tokens, rest (tokens beyond whole windows of ``longest``), task,
    nth (its number among the task's documents with this rest) and window (whole
    windows of the task before it). Null texts are empty.
    """
    definition = Path(vocabulary_path).read_text(encoding="utf-8")
    place = docs.columns.index(text)
    end = np.array([end_id], "<u4").tobytes()

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            read = np.cumsum(pc.binary_length(batch.column(place)).fill_null(0).to_numpy()) // READ
            bounds = [0, *np.flatnonzero(np.diff(read)) + 1, batch.num_rows]
            yield from (batch.slice(a, b - a) for a, b in zip(bounds, bounds[1:]) if b > a)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, seen, window = TaskContext.get().partitionId(), defaultdict(int), 0
        for batch in stretches(batches):
            found, bounds = opened(definition).ids(batch.column(place).fill_null(""))
            found, rows = found.astype("<u4"), []
            for a, b in zip(bounds, bounds[1:]):
                tokens = int(b - a) + 1
                rest = tokens % longest
                rows.append((found[a:b].tobytes() + end, tokens, rest, task, seen[rest], window))
                seen[rest] += 1
                window += tokens // longest
            kinds = (pa.binary(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64())
            values = [pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)]
            yield pa.RecordBatch.from_arrays([*batch.drop_columns([text]).columns, *values], names=schema.names)

    added = "ids binary, doc_tokens long, rest int, task int, nth long, window long"
    schema = tables.extended(docs.drop(text), added)
    return docs.mapInArrow(run, schema)


class Run(NamedTuple):
    """Parts of documents of one length, those numbered from ``first``, that begin at ``start`` and have ``size`` tokens."""

    rest: int
    first: int
    start: int
    size: int


class Place(NamedTuple):
    """Where the parts of ``count`` documents lie: in windows numbered from ``sequence``, each at ``offset``."""

    run: Run
    count: int
    sequence: int
    offset: int
    context: int


class Stock:
    """Parts that have no place yet, by size."""

    def __init__(self):
        self.runs: dict[int, list[tuple[Run, int]]] = defaultdict(list)
        self.sizes: list[int] = []

    def put(self, run: Run, count: int) -> None:
        if not self.runs[run.size]:
            insort(self.sizes, run.size)
        self.runs[run.size].append((run, count))

    def take(self, size: int, most: int) -> tuple[Run, int]:
        run, count = self.runs[size].pop()
        if count > most:
            self.runs[size].append((run._replace(first=run.first + most), count - most))
        elif not self.runs[size]:
            self.sizes.remove(size)
        return run, min(count, most)

    def fitting(self, gap: int) -> int | None:
        """The largest size that fits into ``gap``, else the smallest that has to be cut for it."""
        at = bisect_right(self.sizes, gap)
        return self.sizes[at - 1] if at else self.sizes[0] if self.sizes else None


def plan(counts: np.ndarray, contexts: tuple[int, ...]) -> list[Place]:
    """Places for as many documents of each length as ``counts`` says, in windows of ``contexts``, longest first.

    All windows are full. What is left at the end, less than one window, goes
    into ever smaller ones, each half as long as one before or less.
    """
    stock, places, sequence = Stock(), [], 0
    for rest in np.flatnonzero(counts).tolist():
        stock.put(Run(rest, 0, 0, rest), int(counts[rest]))

    def close(parts: list[Run], count: int, context: int) -> None:
        nonlocal sequence
        offset = 0
        for part in parts:
            places.append(Place(part, count, sequence, offset, context))
            offset += part.size
        sequence += count

    def moved(parts: list[Run], by: int) -> list[Run]:
        return [part._replace(first=part.first + by) for part in parts]

    left: list[Run] = []
    for context, shorter in zip(contexts, (*contexts[1:], 0)):
        while stock.sizes and stock.sizes[-1] > shorter:
            run, count = stock.take(stock.sizes[-1], int(counts.sum()))
            started = [([run], count)]
            while started:
                parts, count = started.pop()
                gap = context - sum(part.size for part in parts)
                if not gap:
                    close(parts, count, context)
                    continue
                size = stock.fitting(gap)
                if size is None:
                    if count == 1 and not started:
                        left = parts
                        continue
                    # Nothing is left to fill gaps with, so some windows are taken apart to fill the others.
                    apart = min(count if started else count - 1, -(-count * gap // context))
                    for part in parts:
                        stock.put(part, apart)
                    if count > apart:
                        started.append((moved(parts, apart), count - apart))
                    continue
                part, found = stock.take(size, count)
                if size > gap:
                    stock.put(part._replace(start=part.start + gap, size=size - gap), found)
                    part = part._replace(size=gap)
                if found < count:
                    started.append((moved(parts, found), count - found))
                started.append(([*parts, part], found))
    while left:
        context = 1 << (sum(part.size for part in left).bit_length() - 1)
        parts, gap = [], context
        while gap:
            part = left.pop()
            if part.size > gap:
                left.append(part._replace(start=part.start + gap, size=part.size - gap))
                part = part._replace(size=gap)
            parts.append(part)
            gap -= part.size
        close(parts, 1, context)
    return places


class Places:
    """Looking up where the parts of a document lie, by its length and number."""

    def __init__(self, places: list[Place], longest: int, windows: int, step_tokens: int):
        by_rest = defaultdict(list)
        for place in places:
            by_rest[place.run.rest].append(place)
        keys, bounds, parts = [], [0], []
        for rest, there in sorted(by_rest.items()):
            there.sort(key=lambda p: (p.run.first, p.run.start))
            # Between two neighbouring edges all documents are cut alike.
            edges = sorted({edge for p in there for edge in (p.run.first, p.run.first + p.count)})
            cover = [[] for _ in edges]
            for p in there:
                for at in range(bisect_left(edges, p.run.first), bisect_left(edges, p.run.first + p.count)):
                    cover[at].append((p.run.start, p.run.size, p.sequence - p.run.first, p.offset, p.context))
            for edge, found in zip(edges, cover):
                keys.append((rest, edge))
                parts += sorted(found)
                bounds.append(len(parts))
        self.rests, self.edges = np.array(keys, np.int64).reshape(-1, 2).T
        self.firsts = np.searchsorted(self.rests, np.arange(longest + 1))
        self.bounds, self.parts = np.array(bounds), np.array(parts, np.int64).reshape(-1, 5)
        self.longest, self.windows = longest, windows
        self.sequences = sum(p.count for p in places if not p.offset)
        # Windows of one size have neighbouring numbers; each size is dealt evenly over the steps.
        self.tiers: dict[int, tuple[int, int]] = {}
        for p in places:
            if not p.offset:
                first, count = self.tiers.get(p.context, (p.sequence, 0))
                self.tiers[p.context] = (first, count + p.count)
        tokens = windows * longest + sum(context * count for context, (_, count) in self.tiers.items())
        self.steps = max(1, round(tokens / step_tokens))

    def of(self, tokens: int, number: int, window: int) -> Iterator[tuple[int, int, int, int, int, int]]:
        """start, length, sequence, offset, context and step of each part of a document."""
        whole = tokens // self.longest
        for i in range(whole):
            step = (window + i) * self.steps // self.windows
            yield i * self.longest, self.longest, self.sequences + window + i, 0, self.longest, step
        rest = tokens % self.longest
        if rest:
            low, high = self.firsts[rest], self.firsts[rest + 1]
            at = low + int(np.searchsorted(self.edges[low:high], number, "right")) - 1
            for start, size, shift, offset, context in self.parts[self.bounds[at] : self.bounds[at + 1]].tolist():
                first, count = self.tiers[context]
                step = (shift + number - first) * self.steps // count
                yield whole * self.longest + start, size, shift + number, offset, context, step


def pack(docs: DataFrame, contexts: tuple[int, ...] = (4096, 2048, 1024, 512), step_tokens: int = 1 << 20, with_ids: bool = True) -> DataFrame:
    """One row per part of each document that ``encoded`` made, with its place.

    Adds start, length, ids_crc32, ids (if wanted), sequence_id, offset, context
    (the window's size) and step (windows to train on together, about
    ``step_tokens`` tokens). ``contexts`` are powers of two, longest first.
    ``docs`` is read more than once: store it first.
    """
    longest = contexts[0]
    per_task = docs.groupBy("rest", "task").agg(F.count(F.lit(1)).alias("n"), F.sum(F.floor(F.col("doc_tokens") / longest)).alias("windows"))
    per_task = tables.stored(per_task, "lengths")
    counts, windows = np.zeros(longest + 1, np.int64), 0
    for rest, n, whole in per_task.groupBy("rest").agg(F.sum("n"), F.sum("windows")).collect():
        counts[rest] = n if rest else 0
        windows += whole
    places = Places(plan(counts, contexts), longest, windows, step_tokens)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source, rows = [], []
            columns = [batch.column(c) for c in ("ids", "doc_tokens", "number", "window")]
            for i, (ids, tokens, number, window) in enumerate(zip(columns[0], *(c.to_pylist() for c in columns[1:]))):
                ids = ids.as_buffer()
                for start, length, *place in places.of(tokens, number, window):
                    part = ids.slice(4 * start, 4 * length)
                    source.append(i)
                    rows.append((start, length, zlib.crc32(part), *place, *([part.to_pybytes()] if with_ids else [])))
            if rows:
                kept = batch.drop_columns(["ids", "number", "window"]).take(pa.array(source, pa.int32()))
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([*kept.columns, *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))], names=schema.names)

    # Numbers go on from task to task: among documents of a length, and among whole windows.
    before = Window.partitionBy("rest").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    earlier = per_task.groupBy("task").agg(F.sum("windows").alias("windows"))
    earlier = earlier.select("task", F.coalesce(F.sum("windows").over(tasks), F.lit(0)).alias("windows"))
    earlier = per_task.select("rest", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier")).join(earlier, "task")
    numbered = docs.join(earlier, ["rest", "task"]).withColumns(
        {"number": F.col("earlier") + F.col("nth"), "window": F.col("windows") + F.col("window")}
    )
    numbered = numbered.drop("rest", "task", "nth", "earlier", "windows")
    added = "start long, length long, ids_crc32 long, sequence_id long, offset long, context int, step long"
    schema = tables.extended(numbered.drop("ids", "number", "window"), added + (", ids binary" if with_ids else ""))
    return numbered.mapInArrow(run, schema)


def tiered_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each part of each document lies in training windows of 4096 tokens and less."""
    docs = tables.read(spark, folder, "documents").select("doc_id", "text")
    ids = encoded(docs, tables.tokenizer_file("word_bpe_49k.json"), end_id=2, longest=4096)
    return pack(tables.stored(ids, "encoded"), with_ids=False).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "context", "step"
    )
