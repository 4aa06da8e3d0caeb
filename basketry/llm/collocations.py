"""Phrases whose words keep company: mined from stripes of what follows each word.

A stripe belongs to a first word and counts everything that follows it: nothing
(so its total), one more word, two more words and so on. Each task fills stripes
for the texts it reads, and equal stripes are merged element by element. One
structure then gives the phrases, the totals of their parts and, for each phrase,
the commonest longer one around it.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import tables
from basketry.operators.lookups import looked_up
from basketry.operators.ranking import top_per_group

#: What each byte is: 0 in a word, 1 a blank between words, 2 the end of a piece.
KINDS = bytes(2 if b in b".,;:!?\n\v\f\r" else 1 if b in b" \t" else 0 for b in range(256))
LOWER = bytes(range(256)).lower()

#: Bytes of text whose stripes a task fills at a time.
READ = 1 << 22
#: Bytes of stripes that are merged at a time, and stripes that leave a task together.
MERGED, SENT = 1 << 23, 20_000
#: A word's stripe is dealt into one slot for each time that it has this share of all words.
SHARE = 1 / 4096


def pieces_of_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The lower-cased words of all texts end to end, and the number of the piece that each is in."""
    texts = texts.cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    text = (texts.buffers()[2] or pa.py_buffer(b"")).slice(offsets[0], offsets[-1] - offsets[0]).to_pybytes()
    kind = np.frombuffer(text.translate(KINDS), np.uint8)
    edges = np.zeros(len(text) + 1, bool)
    edges[offsets - offsets[0]] = True
    inside = np.concatenate([[False], kind == 0, [False]])
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edges[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edges[1:])) + 1
    piece = np.searchsorted(np.flatnonzero((kind == 2) | edges[:-1]), starts, "right")
    # Word bytes stand end to end once all others are gone.
    kept = np.frombuffer(text.translate(LOWER), np.uint8)[inside[1:-1]]
    bounds = np.concatenate([[0], np.cumsum(ends - starts)])
    words = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(kept)])
    return words.dictionary_encode(), piece


def runs(ids: np.ndarray, piece: np.ndarray, size: int, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each length up to ``longest``: the distinct runs of that many words, as rows of word ids, and their counts."""
    number, rows = ids, np.arange(size)[:, None]
    yield rows, np.bincount(ids, minlength=size)
    for length in range(2, longest + 1):
        if len(ids) < length:
            return
        codes = number[: len(ids) - length + 1] * size + ids[length - 1 :]
        # Runs that would cross into another piece count as one that is left out.
        codes[piece[: len(codes)] != piece[length - 1 :]] = -1
        number, found = pd.factorize(codes)
        rows = np.column_stack([rows[found // size], found % size])
        whole = found >= 0
        yield rows[whole], np.bincount(number, minlength=len(found))[whole]


def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, pa.Array]]:
    """The texts of each language, whole and about ``READ`` bytes at a time, from batches of lang and text."""
    for batch in batches:
        place = np.cumsum(pc.binary_length(batch.column(1)).to_numpy()) // READ
        bounds = [0, *np.flatnonzero(np.diff(place)) + 1, batch.num_rows]
        for start, end in zip(bounds, bounds[1:]):
            part = batch.slice(start, end - start)
            langs = part.column(0).dictionary_encode()
            yield {lang: part.column(1).filter(pc.equal(langs.indices, code)) for code, lang in enumerate(langs.dictionary.to_pylist())}


def frequent_words(docs: DataFrame) -> dict[str, dict[str, int]]:
    """By language, the words that have more than ``SHARE`` of all words, and how many times that share.

    There are fewer than 1 / SHARE of them, however large the input. Each stretch
    that a task reads only names the words that have the share there, so a count
    may lack up to SHARE; it decides how stripes are dealt and no result.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in stretches(batches):
            found = {lang: pieces_of_words(of_lang)[0] for lang, of_lang in texts.items()}
            total = sum(map(len, found.values()))
            rows = [("", "", total)]
            for lang, words in found.items():
                counts = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
                common = np.flatnonzero(counts > SHARE * total)
                rows += zip([lang] * len(common), words.dictionary.take(pa.array(common)).to_pylist(), counts[common].tolist())
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["lang", "word", "n"])

    counts = docs.select("lang", "text").mapInArrow(run, "lang string, word string, n long")
    counts = tables.stored(counts.groupBy("lang", "word").agg(F.sum("n").alias("n")), "frequent-words")
    total = counts.filter("word = ''").agg(F.sum("n")).first()[0] or 0
    found: dict[str, dict[str, int]] = {}
    for lang, word, n in counts.filter(f"word != '' AND n > {SHARE * total}").collect():
        found.setdefault(lang, {})[word] = math.ceil(n / (SHARE * total))
    return found


def stripes(docs: DataFrame, longest: int) -> DataFrame:
    """Stripes of each task's texts: lang, first, slot, rest (all that follows, a line each) and n (how often).

    ``docs`` has lang and text. The stripe of the empty first word holds the number
    of all words. A frequent word's stripe is dealt into slots by what follows, so
    that no task has to merge it alone.
    """
    frequent = frequent_words(docs)

    def filled(lang: str, texts: pa.Array) -> pa.RecordBatch:
        words, piece = pieces_of_words(texts)
        ids, names = words.indices.to_numpy().astype(np.int64), words.dictionary.cast(pa.string())
        nobody = len(names)
        firsts, rests, counts = [np.array([nobody])], [pa.array([""])], [np.array([len(ids)])]
        for rows, n in runs(ids, piece, max(nobody, 1), longest):
            parts = [names.take(pa.array(column)) for column in rows.T[1:]]
            firsts.append(rows[:, 0])
            rests.append(pc.binary_join_element_wise(*parts, " ") if parts else pa.array([""] * len(rows), pa.string()))
            counts.append(n)
        first, rest, n = np.concatenate(firsts), pa.concat_arrays(rests), np.concatenate(counts)

        slots = np.ones(nobody + 1, np.int64)
        dealt = frequent.get(lang, {})
        slots[pc.index_in(pa.array(list(dealt), pa.string()), names).fill_null(nobody).to_numpy()] = list(dealt.values())
        slots[nobody] = 1
        slot = np.zeros(len(first), np.int64)
        many = np.flatnonzero(slots[first] > 1)
        follows = rest.take(pa.array(many)).to_numpy(zero_copy_only=False)
        slot[many] = hash_array(follows, categorize=False) % slots[first[many]].astype(np.uint64)

        order = np.lexsort((slot, first))
        first, slot = first[order], slot[order]
        starts = np.flatnonzero(np.concatenate([[True], (first[1:] != first[:-1]) | (slot[1:] != slot[:-1])]))
        bounds = pa.array(np.append(starts, len(first)), pa.int32())
        columns = [
            pa.array([lang] * len(starts), pa.string()),
            pa.concat_arrays([names, pa.array([""])]).take(pa.array(first[starts])),
            pa.array(slot[starts]),
            pc.binary_join(pa.ListArray.from_arrays(bounds, rest.take(pa.array(order))), "\n"),
            pa.ListArray.from_arrays(bounds, pa.array(n[order])),
        ]
        return pa.RecordBatch.from_arrays(columns, names=["lang", "first", "slot", "rest", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[pa.Array]] = defaultdict(list)
        size: dict[str, int] = defaultdict(int)
        for texts in stretches(batches):
            for lang, of_lang in texts.items():
                held[lang].append(of_lang)
                size[lang] += of_lang.nbytes
                if size[lang] >= READ:
                    yield from parts(filled(lang, pa.concat_arrays(held.pop(lang))))
                    size[lang] = 0
        for lang, of_lang in held.items():
            yield from parts(filled(lang, pa.concat_arrays(of_lang)))

    def parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        return (batch.slice(at, SENT) for at in range(0, batch.num_rows, SENT))

    return docs.select("lang", "text").mapInArrow(run, "lang string, first string, slot long, rest string, n array<long>")


def merged(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]:
    """Sorted stripes, equal ones added up: the row that each starts at; and for each entry its stripe's number, rest and count."""
    new = np.zeros(len(rows), bool)
    new[:1] = True
    for name in ("lang", "first", "slot"):
        column = rows.column(name)
        new[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy()
    lists = pc.split_pattern(rows.column("rest").combine_chunks(), "\n")
    rest = lists.flatten().dictionary_encode()
    size = max(len(rest.dictionary), 1)
    codes = (np.cumsum(new) - 1)[pc.list_parent_indices(lists).to_numpy()] * size + rest.indices.to_numpy()
    number, found = pd.factorize(codes)
    total = np.bincount(number, rows.column("n").combine_chunks().flatten().to_numpy(), len(found)).astype(np.int64)
    return np.flatnonzero(new), found // size, rest.dictionary.take(pa.array(found % size)), total


def merge_stripes(dealt: DataFrame, least: int) -> DataFrame:
    """lang, first, rest and f of what occurs ``least`` times or more, and of the stripe of the empty word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def frequent(rows: pa.Table, starts: np.ndarray, stripe: np.ndarray, rest: pa.Array, n: np.ndarray, below: int) -> pa.RecordBatch:
            heads = rows.take(pa.array(starts))
            empty = pc.equal(heads.column("first"), "").to_numpy()
            kept = np.flatnonzero(((n >= least) | empty[stripe]) & (stripe < below))
            columns = [heads.column(c).take(pa.array(stripe[kept])).combine_chunks() for c in ("lang", "first")]
            return pa.RecordBatch.from_arrays([*columns, rest.take(pa.array(kept)), pa.array(n[kept])], names=["lang", "first", "rest", "f"])

        for batch in batches:
            if not batch.num_rows:
                continue
            held.append(batch)
            size += batch.nbytes
            if size > MERGED:
                rows = pa.Table.from_batches(held)
                starts, stripe, rest, n = merged(rows)
                last = len(starts) - 1
                yield frequent(rows, starts, stripe, rest, n, last)
                # The last stripe may go on in the next batch: only its merged form is held.
                open_ = np.flatnonzero(stripe == last)
                joined = pc.binary_join(pa.ListArray.from_arrays([0, len(open_)], rest.take(pa.array(open_))), "\n")
                keys = [rows.column(c)[-1:].combine_chunks() for c in ("lang", "first", "slot")]
                held = [pa.RecordBatch.from_arrays([*keys, joined, pa.ListArray.from_arrays([0, len(open_)], n[open_])], names=rows.column_names)]
                size = 0
        if held:
            rows = pa.Table.from_batches(held)
            starts, *entries = merged(rows)
            yield frequent(rows, starts, *entries, len(starts))

    keys = ["lang", "first", "slot"]
    return dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, "lang string, first string, rest string, f long")


def phrase_counts(docs: DataFrame, longest: int, least: int) -> DataFrame:
    """lang, phrase, size (its words) and f (how often it occurs within pieces), for phrases of at least ``least``.

    The empty phrase of size 0 has the number of all words of the language.
    """
    phrase = F.when(F.col("rest") == "", F.col("first")).otherwise(F.concat_ws(" ", "first", "rest"))
    size = F.when(phrase == "", 0).otherwise(F.size(F.split(phrase, " ", -1)))
    return merge_stripes(stripes(docs, longest), least).select("lang", phrase.alias("phrase"), size.alias("size"), "f")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, covered: int = 50, top: int = 2000) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words by how much more often they occur than their parts would.

    ``docs`` has lang (null counts as ``und``) and text. A phrase counts if it
    occurs ``least`` times or more. It is cut in two where that scores lowest: its
    own frequency squared by the parts' frequencies, in millionths, rounded down.
    A phrase goes if a longer one around it has at least ``covered`` percent of its
    occurrences. Ties go to the more frequent phrase, then to the lesser text.
    Returns lang, rank, phrase, a, l, r (frequencies of phrase and parts), n (all
    words of the language) and score.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    counts = tables.stored(phrase_counts(docs, longest, least), "phrases")
    phrases = counts.filter("size > 1").select("lang", "phrase", "size", F.col("f").alias("a"), F.split("phrase", " ", -1).alias("words"))

    def part(name: str, first: Column, length: Column) -> Column:
        return F.array_join(F.slice("words", first, length), " ").alias(name)

    around = phrases.filter("size > 2").withColumn("length", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
    around = around.withColumn("at", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)))
    around = around.select("lang", part("phrase", F.col("at"), F.col("length")), "a").groupBy("lang", "phrase").agg(F.max("a").alias("longer"))
    kept = phrases.join(around, ["lang", "phrase"], "left").filter(f"longer IS NULL OR 100 * longer < {covered} * a")

    cuts = kept.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", part("left", F.lit(1), F.col("k")), part("right", F.col("k") + 1, F.col("size") - F.col("k")))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = looked_up(cuts, counts.select("lang", F.col("phrase").alias(side), F.col("f").alias(name)), ["lang", side])
    a, l, r = (F.col(c).cast("decimal(19,0)") for c in "alr")
    cuts = cuts.withColumn("below", l * r).withColumn("above", a * a * F.lit(1_000_000))
    lowest = F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    best = top_per_group(scored, ["lang"], order, top, spread_by=["phrase"], name="rank")
    total = counts.filter("size = 0").groupBy("lang").agg(F.sum("f").alias("n"))
    return best.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in each language of the documents."""
    return collocations(tables.read(spark, folder, "documents"))
