"""Pack documents into training sequences in which every stretch has the mixture's proportions.

Each source has a queue of its documents. Deficit round-robin serves the queues window by
window: in each window a queue is due its share of the window's tokens and hands out whole
documents until it has used that up. What its last document takes too much is a deficit that
the queue pays back in the next windows. So document d of a queue belongs to window
floor(windows * tokens before d / tokens of the queue), which every task can tell for itself
from running totals. Laid end to end, the windows are cut into sequences, each full but the last.

Target weights say what share of each window a source gets, for as long as its queue lasts.
Without them each source gets its own share of all tokens, so that all queues end together.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panorama.llm.frames import saved, with_running_total
from panorama.llm.tokens import as_binary, encode, from_binary, tokenizer_file

SEQUENCE_TOKENS = 2048
#: Sequences over which the sources' proportions are kept.
WINDOW_SEQUENCES = 64


def _encoded(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in encode(batch.column("text"), tokenizer_path, end_id):
                rows = batch.slice(part.first, len(part.bounds) - 1)
                columns = {name: rows.column(name) for name in ("doc_id", "source", "_row")}
                columns["n_tokens"] = pa.array(np.diff(part.bounds))
                columns["ids"] = as_binary(part.ids.astype("<u4"), part.bounds)
                yield pa.RecordBatch.from_pydict(columns)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select(
        "doc_id", F.col("source").cast("string").alias("source"), "text",
        F.monotonically_increasing_id().alias("_row"),
    ).mapInArrow(run, f"doc_id {kind}, source string, _row long, n_tokens long, ids binary")


def _with_dues(queues: DataFrame, targets: Mapping[str | None, float]) -> DataFrame:
    """Add `_due` to queues: the tokens that a source hands out while all windows go round once."""
    if any(not weight > 0 for weight in targets.values()):
        raise ValueError("target weights must be above 0")
    weight = F.lit(None).cast("double")
    for source, value in targets.items():
        weight = F.when(F.col("source").eqNullSafe(F.lit(source)), F.lit(float(value))).otherwise(weight)
    weighed = queues.withColumn("_weight", weight)
    named = weighed.where("_weight is not null").agg(F.sum("_queue"), F.sum("_weight")).first()
    if not named[0]:
        return queues.withColumn("_due", F.col("_queue"))
    due = F.col("_weight") * (named[0] / named[1])
    return weighed.withColumn("_due", F.coalesce(due, F.col("_queue"))).drop("_weight")


def served(sizes: DataFrame, window_tokens: int, targets: Mapping[str | None, float] | None = None) -> DataFrame:
    """Place documents (source, _row, n_tokens) by deficit round-robin.

    Gives _row and `_at`, the tokens of all documents placed before it.
    """
    queued = with_running_total(sizes, ["source", "_row"], "n_tokens", "_queue_at", "queues")
    queues = queued.groupBy("source").agg(
        F.min("_queue_at").alias("_first"), F.sum("n_tokens").alias("_queue")
    )
    total = queues.agg(F.sum("_queue")).first()[0] or 0
    windows = max(1, -(-total // window_tokens))
    queues = _with_dues(queues, targets or {})
    share = (F.col("_queue_at") - F.col("_first")) / F.col("_due")
    turns = (
        queued.withColumnRenamed("source", "_source")
        .join(queues, F.col("_source").eqNullSafe(F.col("source")))
        .select("_row", "n_tokens", "source", F.floor(share * windows).alias("_window"))
    )
    return with_running_total(turns, ["_window", "source", "_row"], "n_tokens", "_at", "turns").select(
        "_row", "_at"
    )


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    sequence_tokens: int = SEQUENCE_TOKENS,
    window_sequences: int = WINDOW_SEQUENCES,
    targets: Mapping[str | None, float] | None = None,
) -> DataFrame:
    """Pack documents (doc_id, source, text) into sequences; one row for each piece.

    A piece has `length` ids of a document from its id `start` on, in `ids` (binary, 32-bit,
    little end first), and lies at `offset` of sequence `sequence_id`. Each id of each
    document, with its end id, is in one piece. Null texts count as empty; documents without
    a source form a source; rows that repeat are packed as often as they occur.

    `targets` gives sources their weights in each window. Sources that it leaves out keep their
    own share of all tokens. When a queue ends, the others go on in their proportions.
    """
    stored = saved(_encoded(docs, tokenizer_path, end_id), "packed-ids")
    places = served(stored.select("source", "_row", "n_tokens"), sequence_tokens * window_sequences, targets)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, n = batch.column("_at").to_numpy(), batch.column("n_tokens").to_numpy()
            ids, bounds = from_binary(batch.column("ids"), "<u4")
            pieces = (at + n - 1) // sequence_tokens - at // sequence_tokens + 1
            row = np.repeat(np.arange(len(at)), pieces)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            sequence = at[row] // sequence_tokens + nth
            begin = np.maximum(at[row], sequence * sequence_tokens)
            length = np.minimum((at + n)[row], (sequence + 1) * sequence_tokens) - begin
            edges = np.concatenate([bounds[:-1][row] + begin - at[row], bounds[-1:]])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(pa.array(row)), pa.array(begin - at[row]),
                    pa.array(length), pa.array(n[row]), pa.array(sequence),
                    pa.array(begin - sequence * sequence_tokens), as_binary(ids, edges),
                ],
                names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return (
        stored.join(places, "_row")
        .select("doc_id", "n_tokens", "_at", "ids")
        .mapInArrow(
            cut,
            f"doc_id {kind}, start long, length long, doc_tokens long, "
            "sequence_id long, offset long, ids binary",
        )
    )


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in sequences of 2048 tokens; pieces with a checksum of their ids."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return pack(docs, tokenizer_file("byte_bpe_50k.json"), end_id=1).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset",
    )
