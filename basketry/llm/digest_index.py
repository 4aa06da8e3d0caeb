"""Exact deduplication against an index of the texts already held.

The index is a minimal perfect hash over the distinct SHA-256 digests of the
held texts, built shard by shard: every digest has one slot of its own and no
slot is empty. A slot keeps the full digest with the document that won it, so a
lookup is two joins on small keys and a comparison of digests, which also tells
texts that the index doesn't hold; those are grouped among themselves.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import tables

#: Digests of a shard on average: one task builds a shard in a few MB.
SHARD = 40_000
#: First-level buckets of each shard; digests of a bucket share a pilot.
BUCKETS = 16_384


def digest(text: str = "text") -> Column:
    """Lower-case hexadecimal SHA-256 of a text; null counts as empty."""
    return F.sha2(F.coalesce(F.col(text), F.lit("")).cast("binary"), 256)


def _hashed(text: str, *seeds: int) -> int:
    """What Spark's xxhash64 gives for a string and then integers, as an unsigned number."""
    value = xxhash.xxh64_intdigest(text, 42)
    for seed in seeds:
        value = xxhash.xxh64_intdigest(seed.to_bytes(4, "little"), value)
    return value


def place(digests: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Pilot and slot of each digest of a shard.

    Buckets choose their pilots in order of size: the first with which all their
    digests fall on free slots. Buckets of one digest take the slots left over
    and store them directly, as negative pilots.
    """
    size = len(digests)
    buckets = defaultdict(list)
    for i, text in enumerate(digests):
        buckets[_hashed(text) % BUCKETS].append(i)
    pilots, slots = np.zeros(size, np.int64), np.zeros(size, np.int64)
    free = np.ones(size, bool)
    singles = []
    for rows in sorted(buckets.values(), key=len, reverse=True):
        if len(rows) == 1:
            singles.append(rows[0])
            continue
        bases = [xxhash.xxh64_intdigest(digests[i], 42) for i in rows]
        pilot = 0
        while True:
            wanted = {xxhash.xxh64_intdigest(pilot.to_bytes(4, "little"), base) % size for base in bases}
            if len(wanted) == len(rows) and all(free[s] for s in wanted):
                break
            pilot += 1
        for i, base in zip(rows, bases):
            slots[i] = xxhash.xxh64_intdigest(pilot.to_bytes(4, "little"), base) % size
        free[slots[rows]] = False
        pilots[rows] = pilot
    left = np.flatnonzero(free)
    slots[singles] = left
    pilots[singles] = -1 - left
    return pilots, slots


def _unsigned_mod(value: Column, size: Column) -> Column:
    """Remainder of a 64-bit hash read as an unsigned number."""
    high, low = F.shiftrightunsigned(value, 32), value.bitwiseAND(F.lit(0xFFFFFFFF))
    return ((high % size) * (F.lit(1 << 32) % size) + low) % size


def _shard(hexadecimal: Column, shards: Column) -> Column:
    return F.conv(F.substring(hexadecimal, 1, 12), 16, 10).cast("long") % shards


def build_index(held: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per distinct text of ``held``: its slot, pilot, full digest, winner and number of copies.

    The winner is the largest id; null ids lose to every other. ``held`` may be empty.
    """
    distinct = held.groupBy(digest(text).alias("digest")).agg(F.max(id).alias("winner"), F.count(F.lit(1)).alias("copies"))
    distinct = tables.stored(distinct, "digests")
    shards = distinct.count() // SHARD + 1
    kinds = dict(distinct.dtypes)

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        texts = rows["digest"].tolist()
        pilots, slots = place(texts)
        buckets = [_hashed(text) % BUCKETS for text in texts]
        return rows.assign(shards=shards, slots=len(rows), bucket=buckets, pilot=pilots, slot=slots)

    return distinct.withColumn("shard", _shard(F.col("digest"), F.lit(shards))).groupBy("shard").applyInPandas(
        build,
        f"digest string, winner {kinds['winner']}, copies long, shard long, shards long, slots long, bucket long, pilot long, slot long",
    )


def look_up(docs: DataFrame, index: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's winner and number of copies, from the index or, for new texts, from ``docs`` itself.

    Returns the id, digest, keep_id, group_size and held (whether the index has
    the text). ``index`` is read more than once: store it first. In an index
    lookup ``group_size`` counts the held copies. Rows with a null id are kept
    out of no group.
    """
    shards = (index.agg(F.max("shards")).first()[0]) or 1
    value = F.xxhash64("digest")
    asked = docs.select(id, digest(text).alias("digest"))
    asked = asked.withColumn("shard", _shard(F.col("digest"), F.lit(shards)))
    asked = asked.withColumn("bucket", _unsigned_mod(value, F.lit(BUCKETS)))
    pilots = index.groupBy("shard", "bucket").agg(F.max("pilot").alias("pilot"), F.max("slots").alias("slots"))
    fall = _unsigned_mod(F.xxhash64("digest", F.col("pilot").cast("int")), F.col("slots"))
    slotted = asked.join(pilots, ["shard", "bucket"], "left").withColumn(
        "slot", F.when(F.col("pilot") < 0, -1 - F.col("pilot")).otherwise(fall)
    )
    slots = index.select("shard", "slot", F.col("digest").alias("held_digest"), "winner", "copies")
    found = slotted.join(slots, ["shard", "slot"], "left").withColumn(
        "held", F.coalesce(F.col("held_digest") == F.col("digest"), F.lit(False))
    )
    members = found.filter("held").select(id, "digest", F.col("winner").alias("keep_id"), F.col("copies").alias("group_size"), "held")
    new = found.filter("not held").select(id, "digest", "held")
    groups = new.groupBy("digest").agg(F.max(id).alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return members.unionByName(new.join(groups, "digest"))


def equal_texts(docs: DataFrame) -> DataFrame:
    """Which document stays of each group of equal texts, looked up in an index of all of them."""
    index = tables.stored(build_index(docs), "digest-index")
    return look_up(docs, index).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of equal texts, the one with the largest id."""
    lost = equal_texts(docs).filter("not kept").select(F.col("doc_id").alias("_lost"), F.col("text_sha256").alias("_digest"))
    marked = docs.withColumn("_own", digest())
    kept = marked.join(lost, F.col("doc_id").eqNullSafe(F.col("_lost")) & (F.col("_own") == F.col("_digest")), "left_anti")
    # Rows that repeat an id and its text are copies of each other too.
    return kept.dropDuplicates(["doc_id", "_own"]).select(*docs.columns)


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts; the one with the largest id stays."""
    return equal_texts(tables.read(spark, folder, "documents").select("doc_id", "text"))
