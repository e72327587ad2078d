"""Document fingerprints that add up: a hash of the multiset of a text's paragraphs.

Each paragraph (a line) is hashed to a wide vector, and a text's fingerprint is the sum of
its paragraphs' vectors, lane by lane, modulo 2**16 or 2**64. So the order of paragraphs
doesn't matter, and a paragraph can be added to or taken from a stored fingerprint without
the text: `plus` and `minus`.

The 64-bit lanes tell different texts apart. The 16-bit lanes are a signed sketch of the
paragraph's runs of up to three words, so two fingerprints also tell how like two texts are.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panorama.llm.frames import key_of_row
from panorama.llm.words import TextBlock, lines, mixed, span_keys, text_blocks, word_keys

SKETCH_LANES = 256
EXACT_LANES = 4
_EXACT_BYTES = EXACT_LANES * 8
_SECOND_STEP = 0xD6E8FEB86659FD93


def _block_vectors(block: TextBlock) -> np.ndarray:
    """A row of bytes for each text: its 64-bit lanes, then its 16-bit lanes."""
    begin, end, text = lines(block)
    one = span_keys(block.data, begin, end)
    two = span_keys(block.data, begin, end, _SECOND_STEP)
    first_line = np.searchsorted(text, np.arange(block.count))
    exact = np.empty((block.count, EXACT_LANES), dtype="<u8")
    for lane in range(EXACT_LANES):
        exact[:, lane] = np.add.reduceat(mixed(one + np.uint64(lane) * two), first_line)

    keys = word_keys(block)
    line = np.searchsorted(begin, block.start, "right") - 1
    runs = keys.copy()
    for back in (1, 2):
        together = line[back:] == line[:-back]
        runs[back:] += np.where(together, mixed(keys[:-back] + np.uint64(back)), np.uint64(0))
    # Each run counts once in a paragraph, so a word said a hundred times doesn't outweigh all else.
    _, once = np.unique(mixed(runs) + line.astype(np.uint64) * mixed(runs + np.uint64(1)), return_index=True)
    runs, text = mixed(runs[once]), block.text[once]
    lane = (runs & np.uint64(SKETCH_LANES - 1)).astype(np.int64)
    sign = np.where(runs >> np.uint64(63), 1.0, -1.0)
    sums = np.bincount(text * SKETCH_LANES + lane, sign, block.count * SKETCH_LANES)
    sketch = sums.astype(np.int64).astype("<u2").reshape(block.count, SKETCH_LANES)
    return np.hstack([exact.view(np.uint8), sketch.view(np.uint8)])


def vectors(texts: pa.Array | list[str | None]) -> np.ndarray:
    """The fingerprints of texts as rows of bytes; a null text counts as an empty one."""
    width = _EXACT_BYTES + 2 * SKETCH_LANES
    return np.vstack([np.zeros((0, width), np.uint8), *map(_block_vectors, text_blocks(texts))])


def _lanes(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    exact = np.ascontiguousarray(fingerprints[:, :_EXACT_BYTES]).view("<u8")
    return exact, np.ascontiguousarray(fingerprints[:, _EXACT_BYTES:]).view("<u2")


def plus(some: np.ndarray, more: np.ndarray) -> np.ndarray:
    """Fingerprints of the paragraphs of both, row by row."""
    return np.hstack([(a + b).view(np.uint8) for a, b in zip(_lanes(some), _lanes(more), strict=True)])


def minus(some: np.ndarray, fewer: np.ndarray) -> np.ndarray:
    """Fingerprints of what is left of `some` without the paragraphs of `fewer`."""
    return np.hstack([(a - b).view(np.uint8) for a, b in zip(_lanes(some), _lanes(fewer), strict=True)])


def likeness(some: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Estimated share of common word runs, 0 to 1, row by row; 1 for equal fingerprints."""
    a, b = (_lanes(x)[1].view("<i2").astype(np.float64) for x in (some, others))
    size = np.sqrt((a * a).sum(axis=1) * (b * b).sum(axis=1))
    cosine = (a * b).sum(axis=1) / np.maximum(size, 1)
    return np.where((some == others).all(axis=1), 1.0, np.clip(cosine, 0, 1))


def _encoded(rows: np.ndarray) -> pa.Array:
    return pa.array([base64.b64encode(row).decode() for row in rows], pa.string())


def fingerprints(docs: DataFrame) -> DataFrame:
    """doc_id and fingerprint (base64) of each document; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = _encoded(vectors(batch.column("text")))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), prints], names=["doc_id", "fingerprint"]
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint string")


def _edited(text: str, following: str) -> str:
    quarter = len(text) // 4
    return text[: len(text) - quarter] + following[:quarter]


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each text with its edited one and with the next document's.

    Rows come in falling order of `_key`, so the next document is the last one with another
    key. Its first row and that of the present key are all that is carried from batch to batch.
    """
    keys, texts, prints = [], [], vectors([])
    for batch in batches:
        carried = len(texts)
        ahead = batch.column("_ahead").to_pylist()
        keys = keys + list(zip(ahead, batch.column("_key").to_pylist(), strict=True))
        texts = texts + batch.column("text").to_pylist()
        prints = np.vstack([prints, vectors(batch.column("text"))])
        first = np.array([i for i, key in enumerate(keys) if not i or key != keys[i - 1]], dtype=np.int64)
        group = np.searchsorted(first, np.arange(len(keys)), "right") - 1
        own = carried + np.flatnonzero(~np.array(ahead, dtype=bool))
        if len(own):
            following = first[group[own] - 1]
            edited = [_edited(texts[i], texts[j]) for i, j in zip(own, following, strict=True)]
            edited_prints = vectors(edited)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(own - carried)),
                    pa.array([len(texts[i]) for i in own], pa.int64()),
                    pa.array([hashlib.sha256(text.encode()).hexdigest() for text in edited], pa.string()),
                    _encoded(prints[own]), _encoded(edited_prints),
                    pa.array(likeness(prints[own], edited_prints)),
                    pa.array(likeness(prints[own], prints[following])),
                ],
                names=[
                    "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                    "near_edited", "near_next",
                ],
            )
        last = first[-2:]
        keys, texts, prints = [keys[i] for i in last], [texts[i] for i in last], prints[last]


def _range_of(key: Column, starts: Sequence[int]) -> Column:
    """Place of the last of the sorted starts that is not above the key, by halving steps."""
    steps = [1 << bit for bit in reversed(range(len(starts).bit_length()))]
    held = F.array(*[F.lit(start).cast("long") for start in starts])
    found = F.aggregate(
        F.array(*map(F.lit, steps)),
        F.lit(0),
        lambda n, step: F.when(F.get(held, n + step - 1) <= key, n + step).otherwise(n),
    )
    return found - 1


def edit_check(docs: DataFrame) -> DataFrame:
    """How fingerprints follow an edit: each text against itself with its last quarter replaced.

    The last floor(n/4) characters of a text give way to as many of the next document's
    first ones, in the order of doc_id; after the last comes the first. Null texts count as
    empty. Rows with the same doc_id all stay; as the next document they count once, with
    the least of their texts. Rows without doc_id go by a key of their text.

    Texts are shuffled once, by ranges of doc_id. A range also gets the first document of the
    range after it, so each task has the next document of all its own.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = [F.lit(i / ranges) for i in range(ranges)]
    borders = docs.select(key_of_row().alias("_key")).agg(
        F.min("_key"), F.percentile_approx("_key", F.array(*cuts), F.lit(max(10_000, 10 * ranges)))
    )
    least, others = borders.first()
    starts = sorted({least, *(others or [])} - {None}) or [0]

    key, found = F.col("_key"), F.col("_range")
    before = F.when(found == 0, F.lit(len(starts) - 1)).otherwise(found - 1)
    own = F.struct(found.alias("range"), F.lit(False).alias("ahead"))
    also = F.struct(before.alias("range"), F.lit(True).alias("ahead"))
    is_start = F.get(F.array(*[F.lit(start).cast("long") for start in starts]), found) == key
    return (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), key_of_row().alias("_key"))
        .withColumn("_range", _range_of(key, starts))
        .withColumn("_to", F.explode(F.when(is_start, F.array(own, also)).otherwise(F.array(own))))
        .select("doc_id", "text", "_key", "_to.range", F.col("_to.ahead").alias("_ahead"))
        .repartitionById(len(starts), "range")
        .sortWithinPartitions("range", F.desc("_ahead"), F.desc("_key"), "text")
        .select("doc_id", "text", "_key", "_ahead")
        .mapInArrow(
            _compared,
            f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_chars long, "
            "edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double",
        )
    )


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return edit_check(spark.read.parquet(f"{sf_dir}/documents.parquet"))
