"""Near-duplicate embeddings found through binary codes.

Iterative quantisation learns rotations after which the signs of a vector's
coordinates are balanced and lose little of its direction. Similar vectors then
differ in few signs, so they agree on some whole stretch of them: each stretch is
a table whose buckets hold the candidates, and the vectors themselves decide.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import pairs, tables


MOST_TABLES = 1000


def learn_rotation(sample: np.ndarray, seed: int, rounds: int = 50) -> np.ndarray:
    """A projection of centred vectors to coordinates with balanced signs.

    It starts from the principal axes in a random order of rotation and in turn
    fits the signs to the rotation and the rotation to the signs.
    """
    axes = np.linalg.eigh(sample.T @ sample)[1]
    turned = sample @ axes
    rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=axes.shape))[0]
    for _ in range(rounds):
        signs = np.where(turned @ rotation >= 0, 1.0, -1.0)
        left, _, right = np.linalg.svd(turned.T @ signs)
        rotation = left @ right
    return axes @ rotation


def table_shape(vectors: int, cosine: float, spread: np.ndarray, missed: float = 0.02) -> tuple[int, int]:
    """Signs per table and number of tables.

    Buckets stay small as vectors grow in number, and the tables are as many as
    keep the share of missed pairs at exactly ``cosine`` at ``missed`` if each
    sign differs with the chance that the angle gives. Signs are taken from the
    centre, where the angle is wider than from the origin: ``spread`` has the
    squared distances of unit vectors from it. If ``MOST_TABLES`` are too few,
    tables have fewer signs, in the end none: then all vectors share a bucket.
    """
    seen = np.clip(1 - (1 - cosine) / np.maximum(spread, 1e-12), -1, 1)
    signs = min(24, max(8, math.ceil(math.log2(max(vectors, 1) / 64))))
    while signs:
        apart = 1 - (1 - np.arccos(seen) / math.pi) ** signs
        needed = 1 + bisect_left(range(1, MOST_TABLES + 1), True, key=lambda n: bool((apart**n).mean() <= missed))
        if needed <= MOST_TABLES:
            return signs, needed
        signs -= 1
    return 0, 1


class Coder:
    """Codes for vectors of one length, learned from a sample of them."""

    def __init__(self, sample: np.ndarray, vectors: int, cosine: float):
        self.width = sample.shape[1]
        sample = sample / np.linalg.norm(sample, axis=1, keepdims=True)
        centre = sample.mean(0)
        signs, needed = table_shape(vectors, cosine, ((sample - centre) ** 2).sum(1))
        self.signs = min(signs, self.width)
        if self.signs:
            each = self.width // self.signs
            learned = [learn_rotation(sample - centre, seed)[:, : each * self.signs] for seed in range(-(-needed // each))]
            self.rotations = np.concatenate(learned, 1)
            self.shift = centre @ self.rotations

    def unit(self, column: pa.Array) -> np.ndarray:
        out = column.flatten().to_numpy().reshape(-1, self.width).astype(float)
        return out / np.linalg.norm(out, axis=1, keepdims=True)

    def codes(self, column: pa.Array) -> np.ndarray:
        if not self.signs:
            return np.zeros((len(column), 1), np.int64)
        positive = self.unit(column) @ self.rotations - self.shift >= 0
        return positive.reshape(len(column), -1, self.signs) @ (1 << np.arange(self.signs))


def link(vectors: DataFrame, cosine: float = 0.93, sample_rows: int = 10_000) -> DataFrame:
    """Each vector's number of links, component and whether it is the component's first.

    ``vectors`` has vec_id, label and embedding. Only vectors of one label are
    compared. Rows with a null label or vector, a null or non-finite component or
    no length or no vec_id link with nothing, nor do vectors with different numbers of
    components. Equal vectors are compared once and counted each. Rotations are
    learned from about ``sample_rows`` vectors of each number of components, by a
    hash of the id; every vector is indexed.
    """
    numbers = F.transform("embedding", lambda v: v.cast("double"))
    finite = F.forall(numbers, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) != float("inf")))
    usable = F.col("label").isNotNull() & F.coalesce(finite & F.exists(numbers, lambda v: v != 0), F.lit(False))
    classes = vectors.filter(usable & F.col("vec_id").isNotNull()).groupBy("label", "embedding")
    classes = classes.agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("weight"))
    classes = tables.stored(classes, "vectors")
    width = F.size("embedding")
    sizes = {r.width: r["count"] for r in classes.groupBy(width.alias("width")).count().collect()}
    alone = vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    if not sizes:
        return alone
    shares = F.create_map(*[F.lit(v) for size, n in sizes.items() for v in (size, min(1.0, sample_rows / n))])
    chosen = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < shares[width] * (1 << 30)
    samples: dict[int, list] = {}
    for row in classes.filter(chosen).select("id", "embedding").orderBy("id").collect():
        samples.setdefault(len(row.embedding), []).append(row.embedding)
    coders = {size: Coder(np.array(rows, float), sizes[size], cosine) for size, rows in samples.items()}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            lengths = whole.column("embedding").value_lengths().to_numpy()
            for size in np.unique(lengths).tolist():
                batch = whole.filter(pa.array(lengths == size))
                code = coders[size].codes(batch.column("embedding"))
                starts = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * code.shape[1])
                codes = pa.ListArray.from_arrays(starts, pa.array(code.ravel().astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*batch.columns, codes], names=[*batch.schema.names, "codes"])

    coded = classes.mapInArrow(encode, tables.extended(classes, "codes array<int>"))
    members = coded.select("id", "weight", "label", "embedding", "codes", F.posexplode("codes").alias("table", "code"))
    members = members.withColumn("group", F.xxhash64("label", width, "table", "code"))

    def similar(table: pa.Table) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        column = {name: table.column(name).combine_chunks() for name in ("embedding", "codes", "table", "label")}
        own, label = column["table"].to_numpy(), column["label"].to_numpy()
        lengths, place, of_size = column["embedding"].value_lengths().to_numpy(), np.zeros(table.num_rows, np.int64), {}
        for size in np.unique(lengths).tolist():
            here = lengths == size
            place[here] = np.arange(here.sum())
            codes = column["codes"].filter(pa.array(here)).flatten().to_numpy().reshape(here.sum(), -1)
            of_size[size] = coders[size].unit(column["embedding"].filter(pa.array(here))), codes

        def test(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            true = (label[left] == label[right]) & (own[left] == own[right]) & (lengths[left] == lengths[right])
            for size, (vector, codes) in of_size.items():
                at = np.flatnonzero(true & (lengths[left] == size))
                a, b = place[left[at]], place[right[at]]
                # A pair counts in the first table that it shares.
                first = (codes[a] == codes[b]).argmax(1) == own[left[at]]
                true[at] = first
                at, a, b = at[first], a[first], b[first]
                true[at] = np.einsum("ij,ij->i", vector[a], vector[b]) >= cosine
            return true

        return test

    found = tables.stored(pairs.links(members, similar), "vector-links")
    counts = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = classes.join(counts, "id", "left").join(pairs.components(found), "id", "left")
    result = vectors.select("vec_id", "label", "embedding").join(classes, ["label", "embedding"], "left")
    component = F.coalesce("component", "id", "vec_id")
    return result.select(
        "vec_id",
        F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce(F.col("weight") - 1 + F.coalesce("links", F.lit(0)), F.lit(0))).cast("long").alias("n_links"),
        F.when(F.col("vec_id").isNotNull(), component).alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate embeddings of each label and the vector that stands for each component."""
    return link(tables.read(spark, folder, "embeddings"))
