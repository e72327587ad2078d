"""Tell the language of each word of a text, and so that of the text, also of mixed ones.

A linear-chain conditional random field labels the words. A word speaks for a language by its
byte n-grams, by its beginnings and endings (the n-grams that hold its border) and by itself
as an entry of the learned lexicon; learned transitions say how rarely writers switch.
Forward and backward sums give each word's probabilities, given all the text around it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panorama.llm.words import mixed, text_blocks, word_keys

UNKNOWN = "und"
#: Most labelled texts of each language that the model learns from.
TEXTS_PER_LANGUAGE = 120
ROUNDS = 25
#: Text that is labelled at once; its features take about a hundred times as much memory.
BLOCK_BYTES = 3 << 18
#: Words of a long text that are gone through in one piece.
PIECE_WORDS = 500
_WEIGHTS = 1 << 16
_LONGEST = 4


class Model(NamedTuple):
    languages: tuple[str, ...]
    weights: np.ndarray  #: of each feature for each language
    switches: np.ndarray  #: score of each language after each


class _Words(NamedTuple):
    """Words of some texts: features of the distinct ones, and which one stands where."""

    features: np.ndarray
    begins: np.ndarray
    which: np.ndarray
    bounds: np.ndarray  #: of the texts
    lettered: np.ndarray  #: 1 for words with a letter, next to 0 for others


def _blocks_of_words(texts: pa.Array | Sequence[str | None]) -> Iterator[tuple[int, _Words]]:
    for block in text_blocks(texts, BLOCK_BYTES):
        keys, first, which = np.unique(word_keys(block), return_index=True, return_inverse=True)
        start, end = block.start[first], block.end[first]
        size = end - start + 2  # with a border on each side
        begins = np.cumsum(size) - size
        at = np.arange(size.sum()) - np.repeat(begins - start + 1, size)
        letters = np.where(at < len(block.data), block.data[np.minimum(at, len(block.data) - 1)], 32) if len(at) else at
        letters = letters.astype(np.uint64)
        letters[begins] = letters[begins + size - 1] = 32
        small = (letters >= 65) & (letters <= 90)
        letters[small] += np.uint64(32)
        word = np.repeat(np.arange(len(keys)), size)
        parts, owners = [mixed(keys)], [np.arange(len(keys))]
        gram = letters + np.uint64(1)
        for length in range(1, _LONGEST):
            whole = word[length:] == word[:-length]
            gram = gram[:-1] * np.uint64(257) + letters[length:] + np.uint64(1)
            parts.append(mixed(gram[whole]))
            owners.append(word[:-length][whole])
        owner = np.concatenate(owners)
        order = np.argsort(owner, kind="stable")
        features = (np.concatenate(parts)[order] & np.uint64(_WEIGHTS - 1)).astype(np.int32)
        is_letter = (letters >= 97) & (letters <= 122) | (letters >= 0xC3)
        lettered = np.maximum(np.bincount(word, is_letter, len(keys)) > 0, 1e-3)
        bounds = np.concatenate([[0], np.cumsum(block.per_text(block.text))])
        yield block.first, _Words(
            features, np.searchsorted(owner[order], np.arange(len(keys))), which, bounds, lettered[which]
        )


def _scores(words: _Words, weights: np.ndarray) -> np.ndarray:
    """Score of each distinct word for each language."""
    if not len(words.begins):
        return np.zeros((0, weights.shape[1]))
    return np.add.reduceat(weights[words.features], words.begins, axis=0, dtype=np.float64)


def _from_outside(
    emitted: np.ndarray, step: np.ndarray, starts: np.ndarray, lengths: np.ndarray, inner: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """What the words before and after each piece of a long text say of its first and last word.

    Each piece's words are first multiplied to one matrix, all pieces side by side. Then only
    these matrices are chained, once in each direction. `inner` tells which pieces go on from
    the one before.
    """
    whole = emitted[starts][:, :, None] * np.eye(len(step))
    for t in range(1, lengths.max()):
        on = np.flatnonzero(lengths > t)
        now = (whole[on] @ step) * emitted[starts[on] + t][:, None, :]
        whole[on] = now / now.sum(axis=(1, 2), keepdims=True)
    before, after = np.ones((len(starts), len(step))), np.ones((len(starts), len(step)))
    for i in np.flatnonzero(inner):
        onward = before[i - 1] @ whole[i - 1] @ step
        before[i] = onward / onward.sum()
    for i in np.flatnonzero(inner)[::-1]:
        back = step @ (whole[i] @ after[i])
        after[i - 1] = back / back.sum()
    return before, after


def probabilities(
    scores: np.ndarray, bounds: np.ndarray, switches: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each word's language probabilities in its text, and the expected number of switches.

    Long texts are cut into pieces that know what the words outside them say, which gives the
    same result. All pieces advance together, word by word, the longest first; so a text of any
    length takes no more steps than a piece has words.
    """
    count, n = np.diff(bounds), scores.shape[1]
    pieces = np.maximum(-(-count // PIECE_WORDS), 1)
    text = np.repeat(np.arange(len(count)), pieces)
    skipped = (np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * PIECE_WORDS
    starts, lengths = bounds[:-1][text] + skipped, np.minimum(count[text] - skipped, PIECE_WORDS)
    emitted = np.exp(scores - scores.max(axis=1, keepdims=True, initial=-np.inf)) + 1e-12
    step = np.exp(switches - switches.max())
    entry, after = np.ones((len(text), n)), np.ones((len(text), n))
    long = np.flatnonzero(pieces[text] > 1)
    if len(long):
        entry[long], after[long] = _from_outside(emitted, step, starts[long], lengths[long], skipped[long] > 0)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths, inner = starts[order], lengths[order], skipped[order] > 0
    before, after = entry[order], after[order]
    active = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)), "left")
    forward = np.empty_like(emitted)
    for t, k in enumerate(active):
        at = starts[:k] + t
        now = (before[:k] @ step if t else before[:k]) * emitted[at]
        before = now / now.sum(axis=1, keepdims=True)
        forward[at] = before
    result, expected = np.empty_like(emitted), np.zeros((n, n))
    for t in range(len(active) - 1, -1, -1):
        k = active[t]
        at = starts[:k] + t
        both = forward[at] * after[:k]
        result[at] = both / both.sum(axis=1, keepdims=True)
        onward = after[:k] * emitted[at]
        if not t:  # only pieces inside a text have a word before their first
            at, onward = at[inner[:k]], onward[inner[:k]]
        back = onward @ step.T
        total = (forward[at - 1] * back).sum(axis=1, keepdims=True)
        expected += (forward[at - 1] / total).T @ onward * step
        if t:
            after[:k] = back / back.sum(axis=1, keepdims=True)
    return result, expected


def learn(texts: Sequence[str], labels: Sequence[str]) -> Model:
    """Fit a model to labelled texts. Neighbours are joined in pairs, so it also sees switches."""
    languages = tuple(sorted(set(labels)))
    n = len(languages)
    weights, switches = np.zeros((_WEIGHTS, n), np.float32), np.zeros((n, n))
    if not n:
        return Model(languages, weights, switches)
    label = np.searchsorted(languages, labels)
    blocks = []
    for first, words in _blocks_of_words(list(texts)):
        truth = np.repeat(label[first : first + len(words.bounds) - 1], np.diff(words.bounds))
        ends = np.append(words.bounds[:-1:2], words.bounds[-1])
        blocks.append((words._replace(bounds=ends), truth))
    total = sum(len(truth) for _, truth in blocks)
    seen, seen_switches = np.full((_WEIGHTS, n), 1e-8), np.full((n, n), 1e-8)
    for _ in range(ROUNDS):
        slope, switch_slope = np.zeros((_WEIGHTS, n)), np.zeros((n, n))
        for words, truth in blocks:
            found, expected = probabilities(_scores(words, weights)[words.which], words.bounds, switches)
            missed = -found
            missed[np.arange(len(truth)), truth] += 1
            inside = np.ones(len(truth), dtype=bool)
            inside[words.bounds[:-1][words.bounds[:-1] < len(truth)]] = False
            np.add.at(switch_slope, (truth[:-1][inside[1:]], truth[1:][inside[1:]]), 1)
            switch_slope -= expected
            each = np.diff(np.append(words.begins, len(words.features)))
            for i in range(n):
                of_word = np.bincount(words.which, missed[:, i], len(words.begins))
                slope[:, i] += np.bincount(words.features, np.repeat(of_word, each), _WEIGHTS)
        slope = slope / total - 1e-6 * weights
        switch_slope = switch_slope / total - 1e-6 * switches
        seen += slope**2
        seen_switches += switch_slope**2
        weights += (0.3 * slope / np.sqrt(seen)).astype(np.float32)
        switches += 0.5 * switch_slope / np.sqrt(seen_switches)
    return Model(languages, weights, switches)


def sample_of_labelled(docs: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> DataFrame:
    """At most so many texts of each language, the same ones each time."""
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    chosen = (
        docs.where("lang is not null and text is not null and doc_id is not null")
        .select("doc_id", "lang")
        .withColumn("_place", place)
        .where(F.col("_place") <= per_language)
        .select("doc_id")
        .distinct()
    )
    return docs.join(F.broadcast(chosen), "doc_id").where("lang is not null and text is not null").select("doc_id", "lang", "text")


def fit(docs: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> Model:
    """Learn from labelled documents (doc_id, lang, text), of which the driver gets a bounded sample."""
    rows = sample_of_labelled(docs, per_language).collect()
    rows.sort(key=lambda row: (hash_order(row["doc_id"]), row["text"]))
    return learn([row["text"] for row in rows], [row["lang"] for row in rows])


def hash_order(number: int) -> int:
    """Scatters ids, so that neighbours in training have different languages."""
    return int(number) * 0x9E3779B97F4A7C15 % (1 << 64)


def _judged(texts: pa.Array, model: Model) -> tuple[list[str], np.ndarray]:
    names, sure = [UNKNOWN] * len(texts), np.zeros(len(texts))
    if not model.languages:
        return names, sure
    for first, words in _blocks_of_words(texts):
        found, _ = probabilities(_scores(words, model.weights)[words.which], words.bounds, model.switches)
        sums = np.zeros((len(found) + 1, len(model.languages)))
        np.cumsum(found * words.lettered[:, None], axis=0, out=sums[1:])
        shares = sums[words.bounds[1:]] - sums[words.bounds[:-1]]
        shares /= np.maximum(shares.sum(axis=1, keepdims=True), 1e-12)
        best = shares.argmax(axis=1)
        for i, text in enumerate(texts[first : first + len(best)].to_pylist()):
            if text and any(map(str.isalpha, text)):  # stops at the first letter
                names[first + i] = model.languages[best[i]]
                sure[first + i] = min(1.0, shares[i, best[i]])
    return names, sure


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """The documents (text and any other columns) with lang_pred and score.

    lang_pred is the language of most words, score their share by the model. Texts that are
    null or have no letter get `und` and 0.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, sure = _judged(batch.column("text"), model)
            columns = dict(zip(batch.schema.names, batch.columns, strict=True))
            columns |= {"lang_pred": pa.array(names, pa.string()), "score": pa.array(sure)}
            yield pa.RecordBatch.from_pydict(columns)

    held = docs.drop("lang_pred", "score")
    schema = StructType([*held.schema]).add("lang_pred", "string").add("score", "double")
    return held.mapInArrow(run, schema)


def is_held_out(doc_id: Column) -> Column:
    """One in four documents, kept from training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, by a model that has not seen the held-out ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = fit(docs.where(~is_held_out(F.col("doc_id"))))
    found = identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
