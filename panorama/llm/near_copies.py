"""Find all pairs of like texts by chosen paths, and the groups that they form.

Two texts are like if the sets of their five-word runs have a Jaccard similarity of 0.8 or
more. A sketch of 128 least hash values stands for each set. Each run of the join splits all
texts again and again by sketch values chosen at random for each node: a text follows every
chosen value, on average 1 / 0.8 of them, so like texts tend to stay together and others
part. Small nodes are compared in full. In a large one all texts are compared with one of them,
the pivot. Those surely like it are settled: whatever is like them is still much like the
pivot, and so linked to it as well. The others are split on, until no large node is left. They
follow only values that the pivot lacks: like texts that aren't both linked to it share enough of
those, while what a whole crowd has in common no longer keeps it together. Runs repeat until a
pair at the threshold is found with the wanted recall.

What the sketches bring together is then compared exactly, all with all within a group, which
also finds pairs that no path has. Large groups are split into blocks that are compared in
separate tasks; only the number of links of each text and a spanning forest leave a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panorama.llm.components import components
from panorama.llm.frames import key_of_row, saved
from panorama.llm.words import TextBlock, mixed, text_blocks, windows, word_keys

RUN_WORDS = 5
LIKE = 0.8
RECALL = 0.99
SKETCH = 128
#: Sketches of like texts agree in more than this share of their values, but for one in 10,000.
_SKETCH_LIKE = 0.65
#: Texts of a node that are compared instead of split again.
SMALL = 40
#: Splits that the number of runs allows for. Texts of larger crowds are split more often.
DEPTH = 5
#: Share of equal sketch values from which a text is linked to its node's pivot, and from which
#: it needs no further splits: of texts x and y that are 0.8 alike, y can be only so much less
#: like the pivot than x. After DEPTH splits every linked text is settled, else crowds of half
#: like texts would go on multiplying; pairs at that edge are left to the other runs.
_PIVOT_LINKED = 0.5
_PIVOT_SETTLED = 0.8
#: Which sketch values a text has in common with its pivot, a bit for each; at the root none.
_NONE_SHARED = bytes(SKETCH // 8)
#: Texts, and five-word runs, of a block of a group.
BLOCK_TEXTS = 1000
BLOCK_RUNS = 2_000_000
#: Most hashes of documents with like ones that are sent to all tasks, some 100 MB. Beyond it
#: more texts are shuffled than need be, and the result stays the same.
KEY_HASHES = 1 << 22

#: Text whose words are looked at together; the working arrays take about 70 times as much.
TEXT_BYTES = 1 << 20

_FACTORS = (mixed(np.arange(1, SKETCH + 1, dtype=np.uint64)) | np.uint64(1)).astype(np.uint32)
_SHIFTS = mixed(np.arange(SKETCH, dtype=np.uint64) + np.uint64(1 << 40)).astype(np.uint32)


def _runs(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Text and key of each five-word run; a shorter text with words is one run."""
    keys = word_keys(block)
    at, runs = windows(block, keys, RUN_WORDS)
    count = block.per_text(block.text)
    first = np.cumsum(count) - count
    short = np.flatnonzero((count > 0) & (count < RUN_WORDS))
    whole = np.zeros(len(short), np.uint64)
    for nth in range(RUN_WORDS - 1):
        has = count[short] > nth
        whole[has] = mixed(whole[has] + keys[first[short[has]] + nth])
    text = np.concatenate([block.text[at], short])
    order = np.argsort(text, kind="stable")
    return text[order], np.concatenate([runs, whole])[order]


def _halves(sketch: np.ndarray) -> np.ndarray:
    """The lower 16 bits of all values of a sketch, then the upper ones, so that it can be cut to the lower."""
    return np.concatenate([sketch & np.uint32(0xFFFF), sketch >> np.uint32(16)], axis=1).astype("<u2")


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column("text"), TEXT_BYTES):
            text, runs = _runs(block)
            held, begin, count = np.unique(text, return_index=True, return_counts=True)
            sketch = np.zeros((block.count, SKETCH), dtype="<u4")
            names = np.zeros(block.count, np.uint64)
            if len(held):
                names[held] = np.add.reduceat(mixed(runs), begin)
                small = (mixed(runs) >> np.uint64(32)).astype(np.uint32)
                for i in range(SKETCH):
                    sketch[held, i] = np.minimum.reduceat(small * _FACTORS[i] + _SHIFTS[i], begin)
            size = np.zeros(block.count, np.int64)
            size[held] = count
            empty = size == 0
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("_key").slice(block.first, block.count),
                    batch.column("_text").slice(block.first, block.count),
                    pa.array(names.view(np.int64), mask=empty),
                    pa.array(size),
                    pa.array([row.tobytes() for row in _halves(sketch)], pa.binary(), mask=empty),
                ],
                names=["_key", "_text", "text_key", "n_runs", "sketch"],
            )


def runs_needed(recall: float = RECALL, depth: int = DEPTH) -> int:
    """Runs that find a pair at the threshold with this chance, though it is split so often."""
    found = 1.0
    for _ in range(depth):
        found = 1 - math.exp(-found)
    return math.ceil(math.log(1 - recall) / math.log(1 - found))


def _sketches(batch: pa.RecordBatch) -> np.ndarray:
    """The sketches' values, or the lower halves of them if they are cut to those."""
    held = np.frombuffer(b"".join(batch.column("sketch").to_pylist()), dtype="<u2")
    if len(held) == len(batch) * SKETCH:
        return held.reshape(len(batch), SKETCH)
    low, high = held.reshape(len(batch), 2, SKETCH).astype(np.uint32).swapaxes(0, 1)
    return low | (high << np.uint32(16))


def _children(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Send each text from its node along the sketch values that are chosen there.

    Values shared with the pivot are not followed. If one of two like texts has a share s of them,
    the two agree in at least LIKE - s of the others, so values are chosen that much more often.
    Only pairs with a text that isn't linked to the pivot count, so s is at most _PIVOT_LINKED.
    """
    step = mixed(np.arange(SKETCH, dtype=np.uint64) + np.uint64(1 << 50))
    for batch in batches:
        node = batch.column("node").to_numpy().view(np.uint64)
        bits = np.frombuffer(b"".join(batch.column("shared").to_pylist()), np.uint8)
        shared = np.unpackbits(bits).reshape(len(batch), SKETCH).astype(bool)
        left = LIKE - np.minimum(shared.mean(axis=1), _PIVOT_LINKED)
        bar = (2.0**64 / (left * SKETCH)).astype(np.uint64)
        row, value = np.nonzero((mixed(node[:, None] + step) < bar[:, None]) & ~shared)
        chosen = _sketches(batch)[row, value].astype(np.uint64)
        child = mixed(mixed(node[row] + step[value]) + chosen)
        yield pa.RecordBatch.from_arrays(
            [pa.array(child.view(np.int64)), batch.column("text_key").take(pa.array(row))], names=["node", "text_key"]
        )


def _by_pivot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare texts with pivots: which sketch values are equal, and their share."""
    for batch in batches:
        pivots = _sketches(pa.RecordBatch.from_arrays([batch.column("pivot_sketch")], names=["sketch"]))
        equal = _sketches(batch) == pivots
        shared = pa.array([row.tobytes() for row in np.packbits(equal, axis=1)], pa.binary())
        columns = {name: batch.column(name) for name in ("text_key", "pivot")}
        yield pa.RecordBatch.from_pydict(columns | {"alike": pa.array(equal.mean(axis=1)), "shared": shared})


def _least_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of n things the least one that it is linked to, directly or over others."""
    least = np.arange(n)
    while True:
        lower = np.minimum(least[a], least[b])
        after = least.copy()
        np.minimum.at(after, a, lower)
        np.minimum.at(after, b, lower)
        after = after[after]
        if (after == least).all():
            return least
        least = after


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link texts of a node with like sketches; rows come sorted by node."""
    rest = None

    def links(batch: pa.RecordBatch) -> pa.RecordBatch:
        node, sketch = batch.column("node").to_numpy(), _sketches(batch)
        some, others = [], []
        for apart in range(1, SMALL):
            at = np.flatnonzero(node[apart:] == node[:-apart]) if apart < len(node) else []
            if not len(at):
                break
            at = at[(sketch[at] == sketch[at + apart]).mean(axis=1) >= _SKETCH_LIKE]
            some.append(at)
            others.append(at + apart)
        if not some:
            least = np.arange(len(node))
        else:
            least = _least_linked(len(node), np.concatenate(some), np.concatenate(others))
        linked = np.flatnonzero(least != np.arange(len(node)))
        keys = batch.column("text_key").to_numpy()
        return pa.RecordBatch.from_arrays(
            [pa.array(keys[linked]), pa.array(keys[least[linked]])], names=["a", "b"]
        )

    for batch in batches:
        if rest is not None:
            batch = pa.Table.from_batches([rest, batch]).combine_chunks().to_batches()[0]
        node = batch.column("node").to_numpy()
        last = int(np.flatnonzero(node == node[-1])[0]) if len(node) else 0
        if last:
            yield links(batch.slice(0, last))
        rest = batch.slice(last)
    if rest is not None and len(rest):
        yield links(rest)


def _candidate_links(texts: DataFrame) -> DataFrame:
    """Links between texts (text_key, sketch) that may be like, enough to connect all that are."""
    spark = texts.sparkSession
    roots = spark.range(1, runs_needed() + 1, numPartitions=1).select(F.xxhash64("id").alias("node")).collect()
    root = F.explode(F.array(*[F.lit(row["node"]) for row in roots])).alias("node")
    split = "node long, text_key long"
    nodes = texts.select(root, "text_key", "sketch", F.lit(_NONE_SHARED).alias("shared")).mapInArrow(_children, split)
    # Among the texts of a node half of each value tells them apart as well, and takes half the room.
    texts = texts.select("text_key", F.substring("sketch", 1, 2 * SKETCH).alias("sketch"))
    links = []
    for depth in count(1):
        # Any text of the node may be its pivot. The least one is the same in most nodes that hold a
        # group of like texts, so each text is compared with it once and not in every run. Where
        # half like texts are settled too, the exclusive or gives each node a pivot of its own.
        pivot = F.min("text_key")
        if depth >= DEPTH:
            pivot = F.min(F.col("text_key").bitwiseXOR(F.col("node"))).bitwiseXOR(F.col("node"))
        counts = nodes.groupBy("node").agg(F.count("*").alias("_n"), pivot.alias("pivot")).where("_n > 1")
        held = saved(nodes.join(counts, "node").join(texts, "text_key"), "nodes")
        links.append(
            held.where(F.col("_n") <= SMALL)
            .select("node", "text_key", "sketch")
            .repartition("node")
            .sortWithinPartitions("node", "text_key")
            .mapInArrow(_compared, "a long, b long")
        )
        large = held.where(F.col("_n") > SMALL)
        pairs = large.groupBy("text_key", "pivot").agg(F.first("sketch").alias("sketch"))
        pivots = large.where("text_key = pivot").groupBy("pivot").agg(F.first("sketch").alias("pivot_sketch"))
        judged = saved(
            pairs.join(pivots, "pivot").mapInArrow(
                _by_pivot, "text_key long, pivot long, alike double, shared binary"
            ),
            "judged",
        )
        links.append(judged.where(F.col("alike") >= _PIVOT_LINKED).select("text_key", "pivot"))
        apart = judged.where(F.col("alike") < (_PIVOT_SETTLED if depth < DEPTH else _PIVOT_LINKED))
        if apart.isEmpty():
            break
        rest = large.join(apart, ["text_key", "pivot"]).select("node", "text_key", "sketch", "shared")
        nodes = saved(rest.mapInArrow(_children, split), "children")
    return reduce(DataFrame.union, links)


def _exact_links(block: pa.Table) -> pa.Table:
    """Compare all texts of a block, or those of two blocks with each other, by their whole sets."""
    side = block.column("_side").to_numpy()
    keys = block.column("text_key").to_numpy()
    texts, runs = [], []
    for part in text_blocks(block.column("text"), TEXT_BYTES):
        text, run = _runs(part)
        texts.append(text + part.first)
        runs.append(run)
    text, run = np.concatenate(texts), np.concatenate(runs)
    order = np.lexsort((run, text))
    text, run = text[order], run[order]
    new = np.ones(len(run), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (run[1:] != run[:-1])
    text, run = text[new], run[new]
    size = np.bincount(text, minlength=len(keys))
    _, column, count = np.unique(run, return_inverse=True, return_counts=True)
    shared = count > 1
    place = (np.cumsum(shared) - 1)[column]
    text, place = text[shared[column]], place[shared[column]]
    common = np.zeros((len(keys), len(keys)), dtype=np.float32)
    order = np.argsort(place, kind="stable")
    text, place = text[order], place[order]
    width = max(256, (4 << 20) // max(len(keys), 1))
    for first in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(place, [first, first + width])
        has = np.zeros((len(keys), width), dtype=np.float32)
        has[text[a:b], place[a:b] - first] = 1
        common += has @ has.T
    like = common >= LIKE * (size[:, None] + size - common) - 1e-3
    np.fill_diagonal(like, False)
    if side.any():
        like &= side[:, None] != side
    a, b = np.nonzero(like)
    least = _least_linked(len(keys), a, b)
    return pa.table({"text_key": keys, "n_links": like.sum(axis=1), "least": keys[least]})


def near_copies(docs: DataFrame) -> DataFrame:
    """Group documents (doc_id, text) by likeness; gives one row for each row of docs.

    `class_id` is the least doc_id of all documents that like texts connect with this one, and
    `n_links` the number of different texts that this one is like. Copies of a text are one
    text. Null texts and those without words are like none, so each is its own class. Rows
    without doc_id go by a negative key of their text, which also stands in `_key`. As texts
    may share a doc_id, `_key` and the text's hash `_text` together name a document; `_first`
    tells whether it stands for its class.
    """
    keyed = docs.select(key_of_row().alias("_key"), F.xxhash64("text").alias("_text"), "text")
    sets = saved(
        keyed.mapInArrow(
            _sketched, "_key long, _text long, text_key long, n_runs long, sketch binary"
        ),
        "sketches",
    )
    texts = saved(
        sets.where("text_key is not null")
        .groupBy("text_key")
        .agg(F.min(F.struct("_key", "_text", "n_runs", "sketch")).alias("_one"))
        .select("text_key", "_one.*"),
        "texts",
    )
    groups = components(_candidate_links(texts.select("text_key", "sketch")))
    groups = groups.union(groups.select("component", "component").distinct()).toDF("text_key", "_group")
    members = saved(groups.join(texts.drop("sketch"), "text_key"), "members")
    blocks = members.groupBy("_group").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("n_runs") / BLOCK_RUNS)).alias("_blocks")
    )
    # Most texts have no like one. Those whose hash no member has are left out before the join.
    # With 16 hashes for each member few others pass, as long as each task can hold the members'.
    held = members.count()
    hashes = 16 * held + 1 if held <= KEY_HASHES else KEY_HASHES
    key_hash = F.pmod(F.xxhash64("_key"), F.lit(hashes)).alias("_hash")
    wanted = F.broadcast(members.select(key_hash).distinct())
    own = F.pmod(F.xxhash64("text_key"), F.col("_blocks"))
    low, high = F.least("_own", "_other"), F.greatest("_own", "_other")
    cells = (
        keyed.select("_key", "_text", "text", key_hash)
        .join(wanted, "_hash", "left_semi")
        .join(members.join(blocks, "_group"), ["_key", "_text"])
        .dropDuplicates(["text_key"])
        .withColumn("_own", own)
        .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)))
        .select(
            "_group", low.alias("_low"), high.alias("_high"), "text_key", "text",
            F.when(low == high, 0).when(F.col("_own") == low, 1).otherwise(2).alias("_side"),
        )
    )
    found = saved(
        cells.groupBy("_group", "_low", "_high").applyInArrow(
            _exact_links, "text_key long, n_links long, least long"
        ),
        "exact-links",
    )
    linked = components(found.select("text_key", "least")).toDF("text_key", "_class")
    counts = found.groupBy("text_key").agg(F.sum("n_links").alias("n_links"))
    named = (
        sets.select("_key", "_text", "text_key")
        .join(counts, "text_key", "left")
        .join(linked, "text_key", "left")
        .withColumn("_class", F.coalesce("_class", "text_key"))
    )
    document = F.struct("_key", "_text")
    first = named.where("text_key is not null").groupBy("_class").agg(F.min(document).alias("_least"))
    return named.join(first, "_class", "left").select(
        F.when(F.col("_key") >= 0, F.col("_key")).alias("doc_id"),
        F.coalesce("_least._key", "_key").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        "_key",
        "_text",
        F.coalesce(F.col("_least") == document, F.lit(True)).alias("_first"),
    )


def one_of_each(docs: DataFrame, classes: DataFrame) -> DataFrame:
    """The documents that stand for their classes, those with the least doc_id, once each."""
    document = ["_key", "_text"]
    kept = classes.where("_first").select(document).distinct()
    keyed = docs.withColumns({"_key": key_of_row(), "_text": F.xxhash64("text")})
    return keyed.join(kept, document).dropDuplicates(document).drop(*document)


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Class and number of like texts of every document."""
    return near_copies(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("_key", "_text", "_first")
