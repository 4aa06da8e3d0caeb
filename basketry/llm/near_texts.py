"""Near-duplicate texts: an exact Jaccard join on word shingles behind Bayesian pruning.

MinHash signatures propose pairs that agree on a whole band of values. A pair's
values are then compared a few at a time, and it is dropped as soon as the
agreement so far makes it all but impossible that its similarity reaches the
threshold. What survives ties texts into clusters, and within these the shingle
sets themselves decide.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import pairs, tables
from basketry.llm.words import WordText, ranges, spaced_words

SHINGLE = 5
BANDS, ROWS = 32, 4
VALUES = BANDS * ROWS
FACTORS = np.random.default_rng(2).integers(1, 2**63, VALUES).astype(np.uint64) * np.uint64(2) + np.uint64(1)
#: Numbers of values after which a pair may be dropped.
CHECKS = (16, 32, 64, 128)
CHUNK_BYTES = 2 << 20


def shingle_sets(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all texts end to end and the number of each text's.

    A text of fewer words than a shingle has its whole text as the only one; a
    text without words has none.
    """
    words = WordText(b"\n".join(t for t in texts if t))
    counts = np.array([t.count(b" ") + 1 if t else 0 for t in texts], np.int64)
    sizes = np.where(counts > 0, np.maximum(counts - SHINGLE + 1, 1), 0)
    firsts = ranges(np.cumsum(counts) - counts, sizes)
    lasts = firsts + np.repeat(np.minimum(counts, SHINGLE) - 1, sizes)
    return words.hashes(firsts, lasts), sizes


def signatures(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """16 bits of each MinHash value of each text; texts without shingles must be left out."""
    starts = np.cumsum(sizes) - sizes
    out = np.empty((len(sizes), VALUES), np.uint16)
    for i, factor in enumerate(FACTORS):
        least = np.minimum.reduceat(hashes * factor, starts)
        out[:, i] = (least * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)
    return out


def described(docs: DataFrame, with_shingles: bool) -> DataFrame:
    """For ``id`` and ``text``: id, a digest of the shingle set, its signature and, if asked for, the set itself.

    Texts without words are left out.
    """
    names = ["id", "digest", "signature"] + ["shingles"] * with_shingles

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple[int, bytes]] = []
            size = 0
            for i, (id, text) in enumerate(zip(batch.column("id").to_pylist(), batch.column("text").to_pylist())):
                words = spaced_words(text)
                if words:
                    rows.append((id, words))
                    size += len(words)
                if rows and (size > CHUNK_BYTES or i == batch.num_rows - 1):
                    hashes, sizes = shingle_sets([w for _, w in rows])
                    signature = signatures(hashes, sizes)
                    ends = np.cumsum(sizes)
                    sets = [np.unique(hashes[b - n : b]).tobytes() for b, n in zip(ends, sizes)]
                    digests = [hashlib.blake2b(s, digest_size=16).digest() for s in sets]
                    columns = [pa.array([id for id, _ in rows], pa.int64()), pa.array(digests, pa.binary()), pa.array([s.tobytes() for s in signature], pa.binary())]
                    columns += [pa.array(sets, pa.binary())] * with_shingles
                    yield pa.RecordBatch.from_arrays(columns, names=names)
                    rows, size = [], 0

    schema = "id long, digest binary, signature binary" + ", shingles binary" * with_shingles
    return docs.select("id", "text").mapInArrow(run, schema)


def least_matches(threshold: float, tolerance: float) -> dict[int, int]:
    """After n compared values, the fewest matches with which a pair stays.

    With every similarity equally likely beforehand, the chance that it reaches
    the threshold after m matches of n is that of at most m successes in n + 1
    trials at the threshold.
    """
    out = {}
    for n in CHECKS:
        chance, m = (1 - threshold) ** (n + 1), 0
        total = chance
        while total < tolerance:
            m += 1
            total += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        out[n] = m
    return out


def likely(table: pa.Table, needed: dict[int, int]) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A test that compares signatures step by step and drops pairs on the way."""
    values = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint16).reshape(-1, VALUES)

    def test(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        alive, matches, done = np.arange(len(left)), np.zeros(len(left), np.int64), 0
        for n, least in needed.items():
            matches = matches + (values[left[alive], done:n] == values[right[alive], done:n]).sum(1)
            stays = matches >= least
            alive, matches, done = alive[stays], matches[stays], n
        true = np.zeros(len(left), bool)
        true[alive] = True
        return true

    return test


def alike(table: pa.Table, needed: dict[int, int], threshold: float) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """``likely``, and then the Jaccard similarity of the shingle sets."""
    first = likely(table, needed)
    sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    known, number = np.unique(np.concatenate(sets), return_inverse=True)
    here = np.zeros(len(known), bool)

    def test(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        true = first(left, right)
        at = np.flatnonzero(true)
        at = at[np.argsort(left[at], kind="stable")]
        for group in np.split(at, np.flatnonzero(np.diff(left[at])) + 1) if len(at) else []:
            one = left[group[0]]
            mine = number[starts[one] : starts[one] + sizes[one]]
            here[mine] = True
            for some in np.array_split(group, len(group) // 200 + 1):
                others = right[some]
                shared = np.add.reduceat(here[number[ranges(starts[others], sizes[others])]], np.cumsum(sizes[others]) - sizes[others], dtype=np.int64)
                true[some] = shared * (1 + threshold) >= threshold * (sizes[one] + sizes[others]) - 1e-9
            here[mine] = False
        return true

    return test


def link(docs: DataFrame, threshold: float = 0.8, tolerance: float = 1e-9, counted: bool = True) -> DataFrame:
    """Each document's number of links, component and whether it is the component's first.

    ``docs`` has doc_id and text. Two documents are linked if the sets of their
    five-word shingles have a Jaccard similarity of at least ``threshold``. Texts
    with equal sets are compared once and counted each. A pair at the threshold
    is missed with a chance of about 5e-8 by the bands and ``tolerance`` by the
    pruning. Documents without an id or without words link with nothing.

    Counting links compares all texts of a cluster with each other. Where only the
    components matter, ``counted=False`` leaves ``n_links`` null and spares most of that.
    """
    needed = least_matches(threshold, tolerance)
    texts = docs.filter(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("id"), "text")
    each = tables.stored(described(texts, with_shingles=False), "signatures")
    classes = each.groupBy("digest").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("weight"), F.min("signature").alias("signature"))
    classes = tables.stored(classes, "shingle-classes")

    band = F.explode(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda i: F.xxhash64(i, F.substring("signature", i * 2 * ROWS + 1, F.lit(2 * ROWS)))))
    bands = classes.select("id", band.alias("group"))
    shared = bands.groupBy("group").count().filter("count > 1").select("group")
    candidates = tables.stored(bands.join(shared, "group"), "band-candidates")
    members = candidates.join(classes.select("id", "weight", "signature"), "id")
    clusters = pairs.components(pairs.connections(members, lambda table: likely(table, needed)))

    clusters = tables.stored(clusters.withColumnRenamed("component", "group"), "clusters")
    # Rows that repeat an id may have other texts: only the one that the class describes counts.
    chosen = described(texts.join(clusters.select("id"), "id"), with_shingles=True)
    sets = chosen.join(classes.select("digest", "id", "weight"), ["digest", "id"]).dropDuplicates(["digest", "id"])
    sets = sets.join(clusters, "id")
    if counted:
        found = tables.stored(pairs.links(sets, lambda table: alike(table, needed, threshold)), "text-links")
        counts = found.groupBy("id").agg(F.sum("links").alias("links"))
        classes = classes.select("digest", "id", "weight").join(counts, "id", "left")
        n_links = F.col("weight") - 1 + F.coalesce("links", F.lit(0))
    else:
        found = pairs.connections(tables.stored(sets, "cluster-texts"), lambda table: alike(table, needed, threshold))
        n_links = F.lit(None).cast("long")
    classes = classes.join(pairs.components(found), "id", "left")
    classes = classes.select("digest", F.coalesce("component", "id").alias("component"), n_links.alias("n_links"))
    joined = each.select("id", "digest").join(classes, "digest").select("id", "n_links", "component")
    rest = docs.select(F.col("doc_id").cast("long").alias("id"), F.length(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", "")).alias("size"))
    rest = rest.filter("id is null or size = 0").select("id", F.lit(0 if counted else None).cast("long").alias("n_links"), F.col("id").alias("component"))
    return joined.union(rest).select(
        F.col("id").alias("doc_id"), "n_links", F.col("component").alias("component_id"), F.col("id").eqNullSafe(F.col("component")).alias("kept")
    )


def without_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, whichever has the least hash.

    Documents are told apart by id and text, so one that shares its id with a
    near copy stays. Rows that repeat both stay or go together.
    """
    own = F.xxhash64("doc_id", "text")
    lost = link(docs.select(own.alias("doc_id"), "text"), counted=False).filter("not kept").select(F.col("doc_id").alias("_lost"))
    return docs.join(lost, own == F.col("_lost"), "left_anti")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate documents and the one that stands for each group."""
    return link(tables.read(spark, folder, "documents").select("doc_id", "text"))
