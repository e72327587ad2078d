"""The tree of all beginnings that conversations share, to plan what a cache can save.

A node is a sequence of first turns, and its members are the conversations that begin with
it. Turns lie side by side in columns, so one ROLLUP over them counts the members of all
prefixes together. A conversation longer than a row of columns goes on in further rows; each
row's key stands for the node where the row before it ended.

What a node needs to know of its whole subtree comes from its members alone. Each node
belongs to its smallest member, and the nodes that belong to a conversation are the last ones
of its path. So a second ROLLUP that adds up two figures of each conversation, whether it ends
in a leaf of its own and how much text it shares with smaller ones, serves every subtree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panorama.llm.frames import saved

#: Turns that lie side by side.
ROW_TURNS = 6
#: A conversation is put in order in stretches of so many turn numbers, each in a task of its own.
STRETCH = 4096
#: Ids that are joined to one piece of text before they are hashed.
IDS_JOINED = 1024

_TURNS = [f"t{i}" for i in range(1, ROW_TURNS + 1)]
_BEFORE = [f"b{i}" for i in range(1, ROW_TURNS + 1)]
_NOTHING = hashlib.sha256().hexdigest()


def _so_far(df: DataFrame, place: str, order: Sequence[str | Column], sums: Sequence[str], marks: Sequence[str] = ()) -> DataFrame:
    """Replace columns by their sum, or exclusive or, over the conversation's rows before each row.

    `place` is a number that rises with the order; it cuts long conversations into stretches.
    """
    df = df.withColumn("_stretch", F.floor(F.col(place) / STRETCH))
    total = {name: F.sum for name in sums} | {name: F.bit_xor for name in marks}
    inside = Window.partitionBy("conv_id", "_stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("conv_id").orderBy(F.col("_stretch").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    stretches = df.groupBy("conv_id", "_stretch").agg(*[of(name).alias(name) for name, of in total.items()])
    carried = stretches.select(
        F.col("conv_id").alias("_conv"), F.col("_stretch").alias("_of"),
        *[F.coalesce(of(name).over(earlier), F.lit(0)).alias(f"_{name}") for name, of in total.items()],
    )
    within = df.withColumns({name: F.coalesce(of(name).over(inside), F.lit(0)) for name, of in total.items()})
    same = (F.col("conv_id") == F.col("_conv")) & F.col("_stretch").eqNullSafe(F.col("_of"))
    both = within.join(carried, same)
    return both.withColumns(
        {name: F.col(name) + F.col(f"_{name}") for name in sums}
        | {name: F.col(name).bitwiseXOR(F.col(f"_{name}")) for name in marks}
    ).drop("_conv", "_of", "_stretch", *[f"_{name}" for name in total])


def with_places(turns: DataFrame, ties: Sequence[str] = ("role", "text")) -> DataFrame:
    """Add `place`, from 0, to the turns (conv_id, turn and any others) of each conversation.

    Turns without a number come first; those with one number go by the columns in `ties`.
    """
    order = [F.col("turn").asc_nulls_first(), *ties]
    return _so_far(turns.withColumn("place", F.lit(1).cast("long")), "turn", order, ["place"])


def _rows(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Conversations in rows of ROW_TURNS turns: ids t1.., and bytes of text before each, b1.."""
    ids = turns.select(
        "conv_id", "turn",
        F.xxhash64(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))).alias("_id"),
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("_bytes"),
    )
    # Each step reads the one before it twice, so each is stored.
    ids = saved(ids, "turn-ids")
    placed = with_places(ids, ["_id"])
    slot = F.col("place") % ROW_TURNS
    rows = (
        placed.groupBy("conv_id", F.floor(F.col("place") / ROW_TURNS).alias("row"))
        .agg(
            *[F.max(F.when(slot == i, F.col("_id"))).alias(name) for i, name in enumerate(_TURNS)],
            *[F.sum(F.when(slot < i, F.col("_bytes")).otherwise(0)).alias(name) for i, name in enumerate(_BEFORE)],
            F.sum("_bytes").alias("bytes"),
        )
        .withColumns({"node": F.xxhash64("row", *_TURNS), "own_bytes": F.col("bytes")})
    )
    rows = _so_far(saved(rows, "turns-in-rows"), "row", ["row"], ["bytes"], ["node"])
    rows = rows.withColumns({name: F.col(name) + F.col("bytes") for name in _BEFORE})
    turnless = conversations.select("conv_id").dropna().distinct().join(ids, "conv_id", "left_anti")
    empty = {name: F.lit(0).cast("long") for name in ("row", "node", "bytes", "own_bytes", *_BEFORE)}
    return rows.unionByName(turnless.withColumns(empty), allowMissingColumns=True)


def _rolled(rows: DataFrame, more: str = "") -> DataFrame:
    """All nodes with their key, depth, parent's key, bytes before their last turn and smallest member."""
    columns = ", ".join(_TURNS)
    groups = rows.sparkSession.sql(
        f"""SELECT node, row, {columns}, {ROW_TURNS} - bit_count(grouping_id()) AS kept,
                   min(conv_id) AS conv_id, {", ".join(f"max({name}) AS {name}" for name in _BEFORE)} {more}
            FROM {{rows}} GROUP BY node, row, ROLLUP ({columns})""",
        rows=rows,
    )
    last, before = F.array(*_TURNS), F.array(*_BEFORE)
    kept = F.col("kept")

    def key(turns: int) -> Column:
        return F.col("node").bitwiseXOR(F.xxhash64("row", *_TURNS[:turns])) if turns else F.col("node")

    def by_kept(of: list[Column]) -> Column:
        return F.element_at(F.array(*of), kept.cast("int") + 1)

    real = ((kept == 0) & (F.col("row") == 0)) | ((kept > 0) & F.get(last, kept.cast("int") - 1).isNotNull())
    return groups.where(real).select(
        by_kept([key(i) for i in range(ROW_TURNS + 1)]).alias("key"),
        by_kept([F.lit(None).cast("long"), *[key(i) for i in range(ROW_TURNS)]]).alias("parent"),
        (F.col("row") * ROW_TURNS + kept).alias("depth"),
        F.coalesce(F.get(before, kept.cast("int") - 1), F.lit(0)).alias("before"),
        *[name for name in groups.columns if name not in ("node", "row", "kept", *_TURNS, *_BEFORE)],
    )


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the joined pieces of each key; they come sorted, and pass by one at a time."""
    key, state = None, None
    for batch in batches:
        done = []
        for now, piece in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist(), strict=True):
            if state is not None and now == key:
                state.update(b",")
            else:
                if state is not None:
                    done.append((key, state.hexdigest()))
                key, state = now, hashlib.sha256()
            state.update(piece.encode())
        yield _hashes(done)
    if state is not None:
        yield _hashes([(key, state.hexdigest())])


def _hashes(done: list[tuple[int, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([key for key, _ in done], pa.int64()), pa.array([x for _, x in done], pa.string())],
        names=["key", "ends_sha256"],
    )


def hashes_of_ids(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids (conv_id) of each key, in ascending order with commas between them."""
    piece = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    return (
        ends.groupBy("key", F.floor(F.col("conv_id") / IDS_JOINED).alias("_piece"))
        .agg(piece.alias("ids"))
        .repartition("key")
        .sortWithinPartitions("key", "_piece")
        .select("key", "ids")
        .mapInArrow(_hashed, "key long, ends_sha256 string")
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each node of the tree of conversations (conv_id, turn, role, text).

    A node is named by its smallest member, `conv_id`, and its `depth`; its parent is the node
    of `parent_conv_id` one turn higher, null for the root. `n_convs` counts its members,
    `n_children` the nodes below it and `n_leaves` the childless ones in its subtree, itself
    included. `saved_tokens` adds up, over the subtree, the bytes of each node's last text
    for every member but one: what a cache of prefixes need not read again. `ends_sha256` is
    the hash of the ids of the conversations that end at the node, in order.

    A null role or text counts as empty; turns without conv_id are left out. Turns without a
    number come first, and turns with one number follow a hash of what they say. `conversations` (conv_id) may name further
    ones, without turns, which end at the root. Without any conversation there is no node.
    """
    if conversations is None:
        conversations = turns.select("conv_id")
    rows = saved(_rows(turns, conversations), "conversations-in-rows")
    nodes = saved(_rolled(rows), "nodes")

    # The first node that belongs to a conversation hangs on one of a smaller conversation.
    tops = nodes.groupBy("conv_id").agg(F.min(F.struct("depth", "parent", "before")).alias("top"), F.max("depth").alias("deepest"))
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv"))
    tops = saved(tops.select("conv_id", "top.*", "deepest").join(parents, "parent", "left"), "tops")
    branches = tops.where("parent is not null").groupBy(F.col("parent").alias("key")).agg(F.count("*").alias("branches"))

    length = F.size(F.array_compact(F.array(*_TURNS)))
    end = F.when(length == 0, F.col("node")).otherwise(F.col("node").bitwiseXOR(F.xxhash64("row", *_TURNS)))
    ends = rows.groupBy("conv_id").agg(
        F.max(F.struct("row", end.alias("key"), (F.col("bytes") + F.col("own_bytes")).alias("all_bytes"))).alias("end")
    )
    ends = saved(ends.select("conv_id", "end.key", "end.all_bytes"), "ends")
    figures = (
        ends.join(tops.select("conv_id", "before"), "conv_id", "left")
        .join(branches, "key", "left")
        .select(
            "conv_id",
            (F.col("before").isNotNull() & F.col("branches").isNull()).cast("long").alias("leaf"),
            F.coalesce("before", "all_bytes").alias("shared"),
        )
    )
    counted = _rolled(
        rows.join(figures, "conv_id"), ", count(*) AS n_convs, sum(leaf) AS n_leaves, sum(shared) AS shared"
    )
    own = tops.select("conv_id", F.col("depth").alias("_top"), F.col("before").alias("_shared"), "deepest", "parent_conv")
    return (
        counted.join(own, "conv_id")
        .join(branches, "key", "left")
        .join(hashes_of_ids(ends), "key", "left")
        .select(
            "conv_id",
            "depth",
            F.when(F.col("depth") == F.col("_top"), F.col("parent_conv")).otherwise(F.col("conv_id")).alias("parent_conv_id"),
            "n_convs",
            (F.coalesce("branches", F.lit(0)) + (F.col("deepest") > F.col("depth")).cast("long")).alias("n_children"),
            "n_leaves",
            (F.col("shared") - F.col("_shared") - (F.col("n_convs") - 1) * F.col("before")).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.lit(_NOTHING)).alias("ends_sha256"),
        )
    )
