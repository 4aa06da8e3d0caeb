"""Removal of passages that an earlier document already has, word for word.

A passage is found by its windows of a fixed number of words. Sending each window
on its own would multiply the corpus by the window's length. Instead, consecutive
windows that share a minimiser, the least hash among their short word groups,
travel together as one string to the minimiser's bucket. Equal windows have equal
minimisers, so each bucket can sort its windows and know every occurrence. Where
a common phrase would fill a bucket, its windows travel one by one instead, each to
the bucket of its own hash.

Documents are worked on in blocks. A block sends each distinct string once, with
the first and last of its documents, however many copies it holds, and gets back
where earlier documents have the same windows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import tables
from basketry.llm.words import WordText, spaced_words

WINDOW = 13
GROUP = 4
#: Text of a block, and of the documents worked on at once within it.
BLOCK_BYTES = 8 << 20
CHUNK_BYTES = 2 << 20
#: Text that a bucket may receive before its windows are dealt anew, several times what it gets on average.
BUCKET_BYTES = 64 << 20
#: Strings remembered at once while buckets are measured.
REMEMBERED = 50_000
#: A null id counts as later than every other.
LAST = 2**63 - 1


class Run(NamedTuple):
    """Consecutive windows of a document that share a minimiser."""

    row: int
    word: int
    bucket: int
    text: bytes


def least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[: len(values) - step], values[step:])
        done += step
    return values


def runs_of(texts: list[bytes], buckets: int, window: int = WINDOW, crowded: tuple[int, ...] = ()) -> Iterator[Run]:
    """The runs of windows of texts whose words have single spaces between them.

    Windows that belong to a ``crowded`` bucket go by the hash of all their words.
    """
    start = 0
    while start < len(texts):
        stop, size = start, 0
        while stop < len(texts) and (stop == start or size + len(texts[stop]) <= CHUNK_BYTES):
            size += len(texts[stop])
            stop += 1
        rows = [i for i in range(start, stop) if texts[i].count(b" ") >= window - 1]
        start = stop
        if not rows:
            continue
        words = WordText(b"\n".join(texts[i] for i in rows))
        counts = np.array([texts[i].count(b" ") + 1 for i in rows])
        firsts = np.cumsum(counts) - counts
        group = min(GROUP, window)
        n = len(words.starts)
        at = np.arange(n - group + 1)
        least = least_of(words.hashes(at, at + group - 1), window - group + 1)
        if crowded:
            moved = np.flatnonzero(np.isin(least % np.uint64(buckets), np.array(crowded, np.uint64)))
            least[moved] = words.hashes(moved, moved + window - 1)
        # Windows that reach into the next document don't count.
        document = np.repeat(np.arange(len(rows)), counts)
        real = document[: n - window + 1] == document[window - 1 :]
        begins = np.flatnonzero(real & np.concatenate([[True], (least[1:] != least[:-1]) | ~real[:-1]]))
        closes = np.flatnonzero(real & np.concatenate([(least[1:] != least[:-1]) | ~real[1:], [True]]))
        owner = document[begins]
        columns = (
            np.array(rows)[owner], begins - firsts[owner], least[begins] % np.uint64(buckets),
            words.starts[begins], words.ends[closes + window - 1],
        )
        for row, word, bucket, a, b in zip(*(c.tolist() for c in columns)):
            yield Run(row, word, bucket, words.text[a:b])


def _sorted_block(block: pa.Table) -> tuple[pa.Table, list[int], list[bytes]]:
    """A block's rows by id and text, so that each pass over it numbers its strings alike."""
    block = block.set_column(0, "id", block.column("id").fill_null(LAST))
    block = block.sort_by([("id", "ascending"), ("text", "ascending")])
    return block, block.column("id").to_pylist(), [spaced_words(t) for t in block.column("text").to_pylist()]


def _packed(values: list[int]) -> bytes:
    return np.array(values, np.int64).tobytes()


def window_groups(hashes: np.ndarray, texts: list[bytes], which: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort windows so that equal ones are neighbours: their order, and where each group starts.

    Hashes sort them; the texts decide whether neighbours are equal. In the rare
    case that different windows share a hash, their texts sort them again.
    """
    order = np.argsort(hashes, kind="stable")

    def text(i: int) -> bytes:
        return texts[which[i]][starts[i] : ends[i]]

    same = np.concatenate([[False], hashes[order][1:] == hashes[order][:-1]])
    twins = np.flatnonzero(same)
    differ = [text(a) != text(b) for a, b in zip(order[twins], order[twins - 1])]
    if any(differ):
        for value in set(hashes[order[twins[differ]]].tolist()):
            at = np.flatnonzero(hashes[order] == np.uint64(value))
            order[at] = sorted(order[at], key=text)
            same[at[1:]] = [text(a) == text(b) for a, b in zip(order[at[1:]], order[at[:-1]])]
    return order, np.flatnonzero(~same)


def crowded_buckets(docs: DataFrame, buckets: int, window: int = WINDOW) -> tuple[int, ...]:
    """The buckets that would receive more than ``BUCKET_BYTES`` of text.

    There is at most one for so much text sent, so the list stays small. Copies
    that stand close to each other count once, as they do when blocks send them.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: set[bytes] = set()
        for batch in batches:
            held: dict[int, int] = defaultdict(int)
            for run in runs_of([spaced_words(t) for t in batch.column("text").to_pylist()], buckets, window):
                if run.text not in known:
                    if len(known) == REMEMBERED:
                        known.clear()
                    known.add(run.text)
                    held[run.bucket] += len(run.text)
            yield pa.RecordBatch.from_arrays([pa.array(list(held.keys()), pa.int64()), pa.array(list(held.values()), pa.int64())], names=["bucket", "bytes"])

    sizes = docs.select("text").mapInArrow(measure, "bucket long, bytes long").groupBy("bucket").agg(F.sum("bytes").alias("bytes"))
    return tuple(sorted(row.bucket for row in sizes.filter(F.col("bytes") > BUCKET_BYTES).collect()))


def earlier_windows(docs: DataFrame, buckets: int, window: int = WINDOW, crowded: tuple[int, ...] = ()) -> DataFrame:
    """For each block, which windows of its strings an earlier document has, and which one first.

    ``docs`` has block, id and text.
    """

    def send(block: pa.Table) -> pa.Table:
        number = block.column("block")[0].as_py()
        _, ids, texts = _sorted_block(block.select(["id", "text"]))
        strings: dict[int, dict[bytes, list[int]]] = defaultdict(dict)
        for run in runs_of(texts, buckets, window, crowded):
            known = strings[run.bucket].setdefault(run.text, [ids[run.row], 0])
            known[1] = ids[run.row]
        shrink = zstandard.ZstdCompressor(level=1).compress
        rows = [
            (bucket, number, shrink(b"\n".join(found)), *(shrink(_packed(ends)) for ends in zip(*found.values())))
            for bucket, found in strings.items()
        ]
        kinds = {"bucket": pa.int64(), "block": pa.int64(), "strings": pa.binary(), "firsts": pa.binary(), "lasts": pa.binary()}
        return pa.table([pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * 5, kinds.values())], names=list(kinds))

    def compare(bucket: pa.Table) -> pa.Table:
        grow = zstandard.ZstdDecompressor().decompress
        columns: list[list[np.ndarray]] = [[] for _ in range(8)]
        texts, rows = [], list(zip(*(bucket.column(c).to_pylist() for c in ("strings", "firsts", "lasts"))))
        for i, (strings, *ends) in enumerate(rows):
            words = WordText(grow(strings))
            texts.append(words.text)
            string = np.searchsorted(np.flatnonzero(np.frombuffer(words.text, np.uint8) == 10), words.starts, "right")
            real = np.flatnonzero(string[: len(string) - window + 1] == string[window - 1 :])
            first, last = (np.frombuffer(grow(e), np.int64)[string[real]] for e in ends)
            begins = np.searchsorted(string, string[real], "left")
            values = (words.hashes(real, real + window - 1), words.starts[real], words.ends[real + window - 1], first, last, string[real], real - begins, np.full(len(real), i))
            for column, part in zip(columns, values):
                column.append(part)
        hashes, starts, ends, first, last, string, offset, which = map(np.concatenate, columns)
        order, groups = window_groups(hashes, texts, which, starts, ends)
        least = np.minimum.reduceat(first[order], groups)
        earliest = np.empty_like(first)
        earliest[order] = np.repeat(least, np.diff(np.append(groups, len(order))))
        hits = np.flatnonzero(earliest < last)
        bounds = np.searchsorted(which[hits], np.arange(len(rows) + 1))
        number, blocks = bucket.column("bucket")[0].as_py(), bucket.column("block").to_pylist()
        shrink = zstandard.ZstdCompressor(level=1).compress
        found = [
            (blocks[i], number, *(shrink(v[hits[a:b]].tobytes()) for v in (string, offset, earliest)))
            for i, (a, b) in enumerate(zip(bounds, bounds[1:]))
            if b > a
        ]
        kinds = {"block": pa.int64(), "bucket": pa.int64(), "string": pa.binary(), "offset": pa.binary(), "earliest": pa.binary()}
        return pa.table([pa.array(c, k) for c, k in zip(list(zip(*found)) or [[]] * 5, kinds.values())], names=list(kinds))

    sent = docs.groupBy("block").applyInArrow(send, "bucket long, block long, strings binary, firsts binary, lasts binary")
    return sent.groupBy("bucket").applyInArrow(compare, "block long, bucket long, string binary, offset binary, earliest binary")


def without_repeats(docs: DataFrame, id: str = "doc_id", text: str = "text", window: int = WINDOW) -> DataFrame:
    """Each document's id, number of words, number of words removed and the ``kept`` text.

    A word is removed if a window of ``window`` words over it starts in a
    document with a smaller id too; windows are judged on the texts as given.
    Rows that share an id count as one document, null ids come after all others,
    null texts have no words. ``kept`` has its words joined by single spaces.
    """
    blocks = tables.parts_for(docs, text, BLOCK_BYTES)
    buckets = 2 * blocks
    rows = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    rows = rows.select(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)).alias("block"), "id", "text")
    crowded = crowded_buckets(rows, buckets, window)
    schema = f"{id} long, n_words long, n_removed long, kept string"

    def cut(block: pa.Table, earlier: pa.Table) -> pa.Table:
        block, ids, texts = _sorted_block(block.select(["id", "text"]))
        grow = zstandard.ZstdDecompressor().decompress
        hits: dict[int, dict[int, list[tuple[int, int]]]] = {}
        for bucket, *parts in zip(*(earlier.column(c).to_pylist() for c in ("bucket", "string", "offset", "earliest"))):
            of_bucket = hits[bucket] = defaultdict(list)
            for string, offset, first in zip(*(np.frombuffer(grow(p), np.int64).tolist() for p in parts)):
                of_bucket[string].append((offset, first))
        numbers: dict[int, dict[bytes, int]] = defaultdict(dict)
        covered: dict[int, list[int]] = defaultdict(list)
        for run in runs_of(texts, buckets, window, crowded):
            known = numbers[run.bucket]
            string = known.setdefault(run.text, len(known))
            if run.bucket in hits and string in hits[run.bucket]:
                covered[run.row] += [run.word + offset for offset, first in hits[run.bucket][string] if first < ids[run.row]]
        totals, removed, kept = [], [], []
        for row, words in enumerate(texts):
            total = words.count(b" ") + 1 if words else 0
            gone = 0
            if covered.get(row):
                edges = np.zeros(total + 1, np.int64)
                np.add.at(edges, covered[row], 1)
                np.add.at(edges, np.array(covered[row]) + window, -1)
                stays = np.cumsum(edges[:-1]) == 0
                gone = total - int(stays.sum())
                words = b" ".join(compress(words.split(b" "), stays))
            totals.append(total)
            removed.append(gone)
            kept.append(words.decode())
        values = [pa.array([None if i == LAST else i for i in ids], pa.int64()), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
        return pa.table(values, names=[id, "n_words", "n_removed", "kept"])

    earlier = earlier_windows(rows, buckets, window, crowded)
    return rows.groupBy("block").cogroup(earlier.groupBy("block")).applyInArrow(cut, schema)


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of each document without the passages that earlier documents have."""
    docs = tables.read(spark, folder, "documents").select("doc_id", "text")
    return without_repeats(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256")
    )
