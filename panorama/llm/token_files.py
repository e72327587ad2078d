"""Token files: ids ranked by frequency, in whole bytes, with their lengths kept apart.

An id is stored as its rank, so that frequent ids take one byte. Ranks go in groups of
four: a control byte holds their four lengths (two bits each, length less one), and the
bytes themselves, little end first, lie in a separate stream. A reader looks a control byte
up in a table for the places of its four ranks and so decodes whole arrays at once.

A token folder holds `ranks` (id by rank) and `documents` (Parquet: doc_id, part, place,
n_tokens, control, data), whose parts follow one another in ascending doc_id. The last group
of a document is filled up with rank 0.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panorama.llm.frames import key_of_row, saved
from panorama.llm.tokens import as_binary, encode, from_binary, tokenizer_file
from panorama.sources.tables import fresh_location

#: For each control byte: length of each of its four ranks, and where it begins.
_LENGTH = 1 + ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3)
_PLACE = np.cumsum(_LENGTH, axis=1) - _LENGTH


def pack_ranks(ranks: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Control bytes and data bytes of many documents' ranks, and the bounds of each document's."""
    counts = np.diff(bounds)
    groups = np.concatenate([[0], np.cumsum((counts + 3) // 4)])
    filled = np.zeros(4 * groups[-1], dtype="<u4")
    filled[np.arange(len(ranks)) + np.repeat(4 * groups[:-1] - bounds[:-1], counts)] = ranks
    more = (filled > 0xFF).astype(np.uint8) + (filled > 0xFFFF) + (filled > 0xFFFFFF)
    control = (more.reshape(-1, 4) << np.array([0, 2, 4, 6], dtype=np.uint8)).sum(axis=1, dtype=np.uint8)
    data = filled.view(np.uint8).reshape(-1, 4)[np.arange(4) <= more[:, None]]
    data_bounds = np.concatenate([[0], np.cumsum(_LENGTH.sum(axis=1)[control])])[groups]
    return control, groups, data, data_bounds


def unpack_ranks(control: np.ndarray, data: np.ndarray) -> np.ndarray:
    """All ranks of consecutive groups, four for each control byte."""
    length = _LENGTH[control]
    total = length.sum(axis=1)
    at = ((np.cumsum(total) - total)[:, None] + _PLACE[control]).ravel()
    length = length.ravel()
    ranks = data[at].astype(np.uint32)
    for byte in range(1, 4):
        longer = np.flatnonzero(length > byte)
        ranks[longer] |= data[at[longer] + byte].astype(np.uint32) << np.uint32(8 * byte)
    return ranks


def token_ids(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """doc_id, _key and ids (binary, 32-bit, little end first) of each whole text with its end id."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in encode(batch.column("text"), tokenizer_path, end_id):
                rows = batch.slice(part.first, len(part.bounds) - 1)
                ids = as_binary(part.ids.astype("<u4"), part.bounds)
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("_key"), ids], names=["doc_id", "_key", "ids"]
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (
        docs.select("doc_id", "text")
        .withColumn("_key", key_of_row())
        .mapInArrow(run, f"doc_id {kind}, _key long, ids binary")
    )


def _id_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, np.int64)
    for batch in batches:
        found = np.bincount(from_binary(batch.column("ids"), "<u4")[0], minlength=len(counts))
        found[: len(counts)] += counts
        counts = found
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["id", "n"])


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode documents (doc_id, text) and write them to a new token folder.

    Null texts count as empty and consist of the end id. Rows that repeat all stay; rows
    without doc_id are placed by a key of their text. Only the table of ranks, which is as
    long as the tokenizer's vocabulary, passes through the driver.
    """
    ids = saved(token_ids(docs, tokenizer_path, end_id), "token-ids")
    counts = ids.select("ids").mapInArrow(_id_counts, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    by_rank = np.array([row["id"] for row in counts.orderBy(F.desc("n"), "id").collect()], dtype=np.int64)
    spark = docs.sparkSession
    spark.createDataFrame(
        [(rank, int(i)) for rank, i in enumerate(by_rank)], "rank long, id long"
    ).coalesce(1).write.parquet(f"{path}/ranks")
    rank_of = np.zeros(int(by_rank.max(initial=0)) + 1, dtype=np.uint32)
    rank_of[by_rank] = np.arange(len(by_rank))
    # Borders of the parts come from the keys alone, so documents are packed and shuffled once.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = F.array(*[F.lit(i / parts) for i in range(1, parts)]) if parts > 1 else F.array(F.lit(0.5))
    borders = ids.agg(F.percentile_approx("_key", cuts, F.lit(max(10_000, 10 * parts)))).first()[0]
    borders = np.unique(np.array(borders or [], dtype=np.int64))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, bounds = from_binary(batch.column("ids"), "<u4")
            control, groups, data, data_bounds = pack_ranks(rank_of[found], bounds)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"), batch.column("_key"), pa.array(np.diff(bounds)),
                    as_binary(control, groups), as_binary(data, data_bounds),
                    pa.array(np.searchsorted(borders, batch.column("_key").to_numpy(), "right")),
                ],
                names=["doc_id", "_key", "n_tokens", "control", "data", "part"],
            )

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            counts = batch.column("n_tokens").to_numpy()
            place = before + np.cumsum(counts) - counts
            before += int(counts.sum())
            columns = {name: batch.column(name) for name in ("doc_id", "n_tokens", "control", "data")}
            columns |= {"part": pa.array(np.full(len(place), part)), "place": pa.array(place)}
            yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    stored = "n_tokens long, control binary, data binary"
    (
        ids.mapInArrow(packed, f"doc_id {kind}, _key long, {stored}, part long")
        .repartitionById(len(borders) + 1, F.col("part").cast("int"))
        .sortWithinPartitions("_key", "data")
        .mapInArrow(placed, f"doc_id {kind}, {stored}, part long, place long")
        .write.parquet(f"{path}/documents")
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids of a token folder."""
    ranked = spark.read.parquet(f"{path}/ranks").collect()
    id_of = np.zeros(len(ranked), dtype="<u4")
    for row in ranked:
        id_of[row["rank"]] = row["id"]
    stored = spark.read.parquet(f"{path}/documents")
    starts, total = [], 0
    for part, n in sorted(stored.groupBy("part").agg(F.sum("n_tokens")).collect()):
        starts.append((part, total))
        total += n
    before = spark.createDataFrame(starts, "part long, _before long")

    def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = batch.column("n_tokens").to_numpy()
            control, groups = from_binary(batch.column("control"), "u1")
            ranks = unpack_ranks(control, from_binary(batch.column("data"), "u1")[0])
            bounds = np.concatenate([[0], np.cumsum(counts)])
            ranks = ranks[np.arange(bounds[-1]) + np.repeat(4 * groups[:-1] - bounds[:-1], counts)]
            columns = {name: batch.column(name) for name in ("doc_id", "start", "n_tokens")}
            yield pa.RecordBatch.from_pydict(columns | {"ids": as_binary(id_of[ranks], bounds)})

    kind = stored.schema["doc_id"].dataType.simpleString()
    return (
        stored.join(F.broadcast(before), "part")
        .withColumn("start", F.col("_before") + F.col("place"))
        .select("doc_id", "start", "n_tokens", "control", "data")
        .mapInArrow(unpacked, f"doc_id {kind}, start long, n_tokens long, ids binary")
    )


def document_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to token files and return what they hold, by document."""
    path = fresh_location(spark, "token-files")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    write_token_files(docs, path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    held = read_token_files(spark, path)
    return held.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
