"""Toxicity scores from gradient-boosted trees over a few dense features.

A text is described by how densely it uses words of a learned lexicon, how near
those stand to words that address someone, and how much of it is capitals,
punctuation or disguised spelling. The lexicon holds word beginnings, so it also
catches inflected and compound forms. Isotonic regression turns the trees'
output into a probability.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.llm import tables

#: Words that address someone, in English, German, French and Spanish.
ADDRESS = set("you your yours yourself u du dich dir dein deine ihr euch euer sie tu te toi ton ta tes vous votre vos tú ti tus usted ustedes vosotros".split())
#: Characters that stand in for letters.
DISGUISE = str.maketrans("013457@$!", "oieastasi")
EDGES = ".,;:!?\"'()[]{}<>|*#%&$-_/\\«»„“”¿¡…"
PREFIXES = range(4, 9)
FEATURES = ["words", "density", "hits", "kinds", "weight", "strongest", "addressed", "capitals", "punctuation", "shouting", "disguised"]
BATCH = 2000


def stems(word: str) -> list[str]:
    """A word's beginnings of 4 to 8 letters, marked as such, and the word itself."""
    return [word, *(word[:n] + "*" for n in PREFIXES if n <= len(word))]


def plain_word(word: str) -> str:
    """A word as the lexicon spells it: lower case, without edge punctuation or stand-in characters."""
    bare = word.strip(EDGES).lower()
    return bare if bare.isalpha() or not any(c.isalpha() for c in bare) else bare.translate(DISGUISE)


def learn_lexicon(labelled: DataFrame, most: int = 2000, least_documents: int = 5, least_gain: float = 25.0) -> dict[str, float]:
    """Word beginnings that separate toxic from other texts, with their log odds.

    ``labelled`` has text and label. A term needs ``least_documents`` toxic texts
    and a likelihood ratio that chance among many thousand terms doesn't reach.
    """

    def table(all_: Counter, toxic: Counter) -> pa.RecordBatch:
        terms = list(all_)
        counts = [pa.array([c[t] for t in terms], pa.int64()) for c in (all_, toxic)]
        return pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), *counts], names=["term", "n", "toxic"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, all_ = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                found = {s for w in set((text or "").split()) for s in stems(plain_word(w))}
                all_.update(found)
                if label:
                    toxic.update(found)
            if len(all_) > 500_000:
                yield table(all_, toxic)
                toxic, all_ = Counter(), Counter()
        yield table(all_, toxic)

    total, bad = labelled.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0))).first()
    if not 0 < bad < total:
        return {}
    rate = bad / total
    counts = labelled.select("text", "label").mapInArrow(count, "term string, n long, toxic long")
    counts = counts.groupBy("term").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    share = F.col("toxic") / F.col("n")

    def part(observed: Column, expected: float) -> Column:
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)

    gain = 2 * F.col("n") * (part(share, rate) + part(1 - share, 1 - rate))
    odds = F.log((F.col("toxic") + 0.5) / (F.col("n") - F.col("toxic") + 0.5)) - math.log(rate / (1 - rate))
    strong = counts.filter((F.col("toxic") >= least_documents) & (share > rate) & (gain >= least_gain))
    strong = strong.select("term", odds.alias("odds"), gain.alias("gain")).orderBy(F.desc("gain"), "term").limit(most)
    return {term: odds for term, odds, _ in strong.filter("odds > 1").collect()}


def _word_values(word: str, lexicon: dict[str, float]) -> tuple:
    plain = plain_word(word)
    weight = max((lexicon.get(s, 0.0) for s in stems(plain)), default=0.0)
    letters = sum(map(str.isalpha, word))
    signs = len(word) - letters - sum(map(str.isdigit, word))
    inner = word.strip(EDGES)
    disguised = 0 < sum(map(str.isalpha, inner)) < len(inner) and "@" not in inner[1:-1]
    return weight, weight > 0, plain in ADDRESS, sum(map(str.isupper, word)), letters, signs, word.count("!"), disguised, len(word)


def text_features(texts: pa.Array, lexicon: dict[str, float]) -> np.ndarray:
    """The features of each text, one row each; empty texts have zeros."""
    lists = pc.utf8_split_whitespace(texts)
    bounds = lists.offsets.to_numpy().astype(np.int64) - lists.offsets[0].as_py()
    coded = lists.flatten().dictionary_encode()
    word = coded.indices.to_numpy()
    known = np.array([_word_values(w, lexicon) for w in coded.dictionary.to_pylist()] or np.zeros((1, 9)), np.float32)
    each = known[word] if len(word) else np.zeros((1, 9), np.float32)
    first = np.minimum(bounds[:-1], len(each) - 1)
    sums = np.add.reduceat(each, first, axis=0)
    weight, hits, _, capitals, letters, signs, shouts, disguised, size = sums.T
    strongest = np.maximum.reduceat(each[:, 0], first)
    spoken = np.concatenate([[0], np.cumsum(each[:, 2])])
    at = np.flatnonzero(each[:, 1])
    text = np.searchsorted(bounds, at, "right") - 1
    near = spoken[np.minimum(at + 6, bounds[text + 1])] > spoken[np.maximum(at - 5, bounds[text])]
    addressed = np.bincount(text, near, len(texts))
    pairs = np.unique(np.stack([text, word[at] if len(word) else at]), axis=1)
    kinds = np.bincount(pairs[0], minlength=len(texts))
    n = np.diff(bounds)
    words, size, letters = np.maximum(n, 1), np.maximum(size, 1), np.maximum(letters, 1)
    columns = [np.log1p(n), hits / words, hits, kinds, weight / words, strongest, addressed, capitals / letters, signs / size, shouts / words, disguised / words]
    return np.where(n[:, None] > 0, np.stack(columns, 1), 0).astype(np.float64)


def features(docs: DataFrame, lexicon: dict[str, float], text: str = "text") -> DataFrame:
    """Add ``_features``, an array of doubles in the order of FEATURES."""
    place = docs.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, BATCH):
                batch = whole.slice(start, BATCH)
                found = text_features(batch.column(place).fill_null(""), lexicon)
                starts = pa.array(np.arange(len(found) + 1, dtype=np.int32) * len(FEATURES))
                rows = pa.ListArray.from_arrays(starts, pa.array(found.ravel()))
                yield pa.RecordBatch.from_arrays([*batch.columns, rows], names=[*batch.schema.names, "_features"])

    return docs.mapInArrow(run, tables.extended(docs, "_features array<double>"))


def score(docs: DataFrame, labels: DataFrame, most_labels: int = 20_000) -> DataFrame:
    """Add ``score``, the probability that a text is toxic, in place of an older column of that name.

    ``labels`` has doc_id and label (0 or 1); rows where either is null don't
    count. The classifier is fitted on at most ``most_labels`` of them, chosen by
    a hash of the id, so fitting costs the same at every size. Null texts score
    like empty ones. Without labels of both kinds every score is the share of
    toxic labels, 0 if there are none.
    """
    sample = labels.select("doc_id", F.col("label").cast("double").alias("label")).dropna()
    sample = sample.orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(most_labels)
    labelled = tables.stored(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id"), "labelled-texts")
    total, bad = labelled.agg(F.count(F.lit(1)), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if not 0 < bad < total:
        return docs.drop("score").withColumn("score", F.lit(bad / total if total else 0.0))
    lexicon = learn_lexicon(labelled)
    rows = tables.stored(features(labelled, lexicon).drop("text").repartition(4), "labelled-features")
    rows = rows.withColumn("_features", array_to_vector("_features"))
    held = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    fitted, calibration = rows.filter(~held), rows.filter(held)
    trees = GBTClassifier(
        featuresCol="_features", predictionCol="_prediction", maxIter=20, maxDepth=3, stepSize=0.2, minInstancesPerNode=5, seed=7
    )
    trees = trees.setRawPredictionCol("_margins").setProbabilityCol("_probability").fit(fitted)

    def probability(df: DataFrame) -> DataFrame:
        return trees.transform(df).withColumn("_raw", vector_to_array("_probability")[1])

    curve = None
    if calibration.agg(F.count_distinct("label")).first()[0] == 2:
        curve = IsotonicRegression(featuresCol="_raw", labelCol="label", predictionCol="score").fit(probability(calibration))
    scored = probability(features(docs.drop("score"), lexicon).withColumn("_features", array_to_vector("_features")))
    scored = curve.transform(scored) if curve else scored.withColumn("score", F.col("_raw"))
    return scored.drop("_features", "_margins", "_probability", "_prediction", "_raw")


def held_out(id: str = "doc_id") -> Column:
    """Documents whose labels no model may learn from: a fifth, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(id).cast("string").cast("binary")) % 5 == 0, F.lit(True))


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read(spark, folder, "labels").filter(~held_out()).select("doc_id", F.col("toxic").alias("label"))


def without_toxic(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """The documents whose score stays below ``least``, with all their columns."""
    own = docs.withColumnRenamed("score", "_own_score")
    kept = score(own, labels).filter(F.col("score") < least).select(*own.columns)
    return kept.withColumnRenamed("_own_score", "score") if "score" in docs.columns else kept


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of each document, learned from the labels that aren't held out."""
    docs = tables.read(spark, folder, "documents").select("doc_id", "text")
    scored = score(docs, training_labels(spark, folder))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
