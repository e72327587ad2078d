"""Tell good texts from a few trusted ones and many that nobody has judged.

The classifier never sees a bad example. With `prior`, the share of good texts among all,
the risk of taking a bad text for good is that over unjudged texts less the good ones' part
in it. That difference can't be negative; where a fit to few texts makes it so, the fit has
begun to learn them by heart, and its steps go the other way until it is zero again.

The prior is estimated first: any group of texts holds at least the good ones' part, so no
group's share of all texts over its share of good ones is less than the prior, and a group
without bad texts reaches it. A first fit of good against unjudged texts forms the groups.

A text is seen as the frequencies of pairs of neighbouring kinds of bytes (letters, digits,
blanks, single signs) and by how much its words repeat, so in any language alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panorama.llm.words import TextBlock, text_blocks, windows, word_keys

#: Most trusted texts, and most unjudged ones, that the model learns from.
TEXTS_TO_LEARN = 4000
STEPS = 600
_DECAY = 1e-4
#: Groups for the prior hold at least this share of the good texts; chance moves smaller ones too far.
_LEAST_GROUP = 0.5

_KINDS = 24


def _kinds_of_bytes() -> np.ndarray:
    """Blanks, line breaks, small and capital letters, digits, bytes beyond ASCII, and signs."""
    kinds = np.full(256, 6, np.int64)
    for nth, sign in enumerate(b".,!?;:'\"-#*$%&|<>"):
        kinds[sign] = 7 + nth
    kinds[[9, 11, 12, 32]] = 0
    kinds[[10, 13]] = 1
    kinds[97:123], kinds[65:91], kinds[48:58], kinds[128:] = 2, 3, 4, 5
    return kinds


_KIND = _kinds_of_bytes()
FEATURES = _KINDS**2 + 4


class Model(NamedTuple):
    weights: np.ndarray  #: of each feature, and last the constant
    mean: np.ndarray
    scale: np.ndarray
    prior: float


def _features(block: TextBlock) -> np.ndarray:
    """One row of features for each text."""
    n = block.count
    sizes = np.diff(block.bounds)
    kind = _KIND[block.data]
    pair = np.zeros(len(kind), np.int64)
    if len(kind):
        pair[1:] = kind[:-1] * _KINDS + kind[1:]
        pair[block.bounds[:-1][sizes > 0]] = kind[block.bounds[:-1][sizes > 0]]  # as after a blank
    text = np.repeat(np.arange(n), sizes)
    pairs = np.bincount(text * _KINDS**2 + pair, minlength=n * _KINDS**2).reshape(n, -1)
    result = np.empty((n, FEATURES), np.float32)
    result[:, :-4] = np.sqrt(pairs / np.maximum(sizes, 1)[:, None])
    keys = word_keys(block)
    words = block.per_text(block.text)
    result[:, -4] = np.log1p(words)
    result[:, -3] = _repeated(n, block.text, keys)
    at, runs = windows(block, keys, 3)
    result[:, -2] = _repeated(n, block.text[at], runs)
    result[:, -1] = np.log1p(block.per_text(block.text, block.end - block.start) / np.maximum(words, 1))
    return result


def _repeated(n: int, text: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each text, the share of keys that it has had before."""
    order = np.lexsort((keys, text))
    again = (text[order][1:] == text[order][:-1]) & (keys[order][1:] == keys[order][:-1])
    return np.bincount(text[order][1:][again], minlength=n) / np.maximum(np.bincount(text, minlength=n), 1)


def features(texts: pa.Array | list[str | None]) -> np.ndarray:
    """Features of each text; null counts as empty."""
    found = [_features(block) for block in text_blocks(texts)]
    return np.concatenate(found) if found else np.zeros((0, FEATURES), np.float32)


def _scores(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30)))


def _fitted(good: np.ndarray, unjudged: np.ndarray, prior: float | None) -> np.ndarray:
    """Weights of least risk; without a prior, those that tell good texts from unjudged ones."""
    weights = np.zeros(good.shape[1] + 1)
    mean, square = np.zeros_like(weights), np.zeros_like(weights)

    def slope(x: np.ndarray, label: int) -> np.ndarray:
        """Of the mean loss if all rows had this label."""
        missed = _scores(x, weights) - label
        return np.append(missed @ x, missed.sum()) / len(x)

    for step in range(1, STEPS + 1):
        if prior is None:
            change = slope(good, 1) + slope(unjudged, 0)
        else:
            bad = slope(unjudged, 0) - prior * slope(good, 0)
            # Mean loss if all were bad: of unjudged texts, less the good ones' part in it.
            risk = -np.log1p(-_scores(unjudged, weights)).mean() + prior * np.log1p(-_scores(good, weights)).mean()
            change = prior * slope(good, 1) + bad if risk >= 0 else -bad
        change[:-1] += _DECAY * weights[:-1]
        mean = 0.9 * mean + 0.1 * change
        square = 0.999 * square + 0.001 * change**2
        weights -= 0.02 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return weights


def estimated_prior(good: np.ndarray, unjudged: np.ndarray) -> float:
    """Share of good texts among unjudged ones, from any scores that tend to be higher for good ones.

    Chance may take the least quotient somewhat below the share, never far above it. That is the
    safer side: with too high a prior, the fit would take bad texts that are like good ones.
    """
    bars = np.quantile(good, np.linspace(0, 1 - _LEAST_GROUP, 20))
    of_good = np.array([(good >= bar).mean() for bar in bars])
    of_all = np.array([(unjudged >= bar).mean() for bar in bars])
    return float(np.clip((of_all / of_good).min(), 0.01, 0.99))


def learn(good: np.ndarray, unjudged: np.ndarray) -> Model:
    """Fit a model to the features of trusted and of unjudged texts.

    Without any of either, nothing can be told: all texts then score a half.
    """
    if not len(good) or not len(unjudged):
        return Model(np.zeros(FEATURES + 1), np.zeros(FEATURES), np.ones(FEATURES), 0.5)
    mean = unjudged.mean(axis=0)
    scale = unjudged.std(axis=0) + 0.01
    good, unjudged = (good - mean) / scale, (unjudged - mean) / scale
    halves = []
    for nth in (0, 1):  # each half is judged by a fit to the other one, which can't know it by heart
        first = _fitted(good[nth::2], unjudged[nth::2], None) if min(len(good), len(unjudged)) > 1 else np.zeros(FEATURES + 1)
        halves.append(estimated_prior(_scores(good[1 - nth :: 2], first), _scores(unjudged[1 - nth :: 2], first)))
    prior = float(np.mean(halves))
    return Model(_fitted(good, unjudged, prior), mean, scale, prior)


def _sampled_features(docs: DataFrame, ids: DataFrame, most: int) -> np.ndarray:
    """Features of at most so many texts with these ids, the same ones each time.

    They are chosen by id alone, so texts stay where they are; only features reach the driver.
    """
    chosen = ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = features(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([row.tobytes() for row in rows], pa.binary())], names=["doc_id", "row"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = (
        docs.join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "text")
        .mapInArrow(run, f"doc_id {kind}, row binary")
        .collect()
    )
    held = b"".join(bytes(row["row"]) for row in sorted(rows))
    return np.frombuffer(held, np.float32).reshape(-1, FEATURES).astype(np.float64)


def fit(docs: DataFrame, trusted: DataFrame, most: int = TEXTS_TO_LEARN) -> Model:
    """Learn from documents (doc_id, text), of which `trusted` (doc_id) names good ones.

    At most `most` texts of each kind are used. Documents without doc_id or text are left out.
    """
    docs = docs.select("doc_id", "text").dropna()
    ids = docs.select("doc_id")
    good = trusted.select("doc_id").join(ids, "doc_id", "left_semi")
    return learn(_sampled_features(docs, good, most), _sampled_features(docs, ids, most))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """The documents (text and any other columns) with `score`, 0 to 1, higher for good texts.

    Null texts score as empty ones. An own column `score` is replaced.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                _scores((_features(block) - model.mean) / model.scale, model.weights)
                for block in text_blocks(batch.column("text"))
            ]
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            columns["score"] = pa.array(np.concatenate(found) if found else np.zeros(0))
            yield pa.RecordBatch.from_pydict(columns)

    held = docs.drop("score")
    return held.mapInArrow(run, StructType([*held.schema]).add("score", "double"))


def is_held_out(doc_id: Column) -> Column:
    """One in three documents, kept from training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, by a model that has not seen the held-out ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    seen = ~is_held_out(F.col("doc_id"))
    model = fit(docs.where(seen), labels.where(seen & (F.col("quality") == 1)))
    return score(docs, model).select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
