"""Mix sources to target weights by repeating and leaving out whole documents.

A source whose target is p times its size should take p copies of each of its documents. The
whole part of p is taken as it is. The fraction is rounded by the pivotal method: two
documents meet, and words move at random from one to the other until one of them has a whole
copy or none; the other goes on to the next meeting. Each document's expected share stays the
same, and so do the source's words.

Meetings take place in a reduction tree: within small groups first, dealt out by a hash, then
among the groups' remaining documents, so a hot source spreads over all tasks. Documents of
like size meet. In the end each size class of a source has one open document; those are
rounded from the largest down, each passing on its error to the next smaller.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panorama.llm.frames import saved, with_running_total, word_count

#: Weights of the sources in the order of their names, over and over.
WEIGHTS = (5, 2, 1)
#: Most copies of one document, and so of a source.
MOST_COPIES = 3
#: Mean number of documents that meet in one group of the tree.
GROUP = 48
_NEAR = 1e-6


def source_targets(sizes: DataFrame, weights: Sequence[int], most: int) -> DataFrame:
    """Words that each source should take: its weight's share, at most `most` times its size.

    What a source can't take is shared out again by weight. Needs source and size; gives
    source, source_size and target.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = with_running_total(
        sources.withColumn("_last", F.col("source").isNull()).withColumn("_one", F.lit(1)),
        ["_last", "source"], "_one", "_place", "sources",
    )
    weight = F.array(*map(F.lit, weights))[(F.col("_place") % len(weights)).cast("int")]
    weighted = saved(ranked.select("source", "source_size", weight.alias("_weight")), "weights")
    level, full = 0.0, F.lit(False)
    while True:  # `level` words for each unit of weight; it only rises, as sources fill up
        free, held, total = weighted.agg(
            F.sum(F.when(full, 0).otherwise(F.col("_weight"))),
            F.sum(F.when(full, most * F.col("source_size")).otherwise(0)),
            F.sum("source_size"),
        ).first()
        higher = (total - held) / free if free else level
        if higher <= level:
            break
        level = higher
        full = most * F.col("source_size") <= level * F.col("_weight")
    target = F.least(F.lit(level) * F.col("_weight"), (most * F.col("source_size")).cast("double"))
    return weighted.select("source", "source_size", target.alias("target"))


def _with(value: Column, then: Callable[[Column], Column]) -> Column:
    """An expression that uses a value several times but states it once."""
    return F.transform(F.array(value), then)[0]


def _meet(state: Column, other: Column) -> Column:
    """Move words at random between the open document and another until one is settled."""
    mine = state["open"]
    up = F.least(mine["size"] - mine["words"], other["words"])
    down = F.least(mine["words"], other["size"] - other["words"])
    bounds = F.struct(up.alias("up"), down.alias("down"))

    def pair(moved: Column) -> Column:
        return F.struct(
            mine.withField("words", mine["words"] + moved).alias("mine"),
            other.withField("words", other["words"] - moved).alias("other"),
        )

    def parted(both: Column) -> Column:
        """The settled one goes to the others that are, the open one goes on."""
        words = both["other"]["words"]
        settled = (words < _NEAR) | (words > both["other"]["size"] - _NEAR)
        return F.struct(
            F.when(settled, both["mine"]).otherwise(both["other"]).alias("open"),
            F.concat(
                state["settled"], F.array(F.when(settled, both["other"]).otherwise(both["mine"]))
            ).alias("settled"),
        )

    moved = _with(
        bounds,
        lambda b: F.when(other["chance"] * (b["up"] + b["down"]) < b["down"], b["up"]).otherwise(-b["down"]),
    )
    return _with(_with(moved, pair), parted)


def _settle_rest(state: Column, one: Column) -> Column:
    """Round an open document, with what the larger ones left over or took too much."""
    wanted = one["words"] + state["over"]
    copies = F.greatest(-one["base"], F.least(F.round(wanted / one["size"]), F.lit(MOST_COPIES) - one["base"]))
    return F.struct(
        (wanted - copies * one["size"]).alias("over"),
        F.concat(
            state["settled"],
            F.array(F.struct(one["row"].alias("row"), (one["base"] + copies).cast("long").alias("copies"))),
        ).alias("settled"),
    )


def _rounded(open_docs: DataFrame) -> DataFrame:
    """Copies of each document (source, row, size, words, chance, base): row and copies."""
    one = F.struct("row", "size", "words", "chance", "base")
    settled = []
    while True:
        most = open_docs.groupBy("source", "class").count().agg(F.max("count")).first()[0] or 0
        groups = -(-most // GROUP)
        if most <= 1:
            break
        dealt = F.pmod(F.xxhash64("row", F.lit(most)), F.lit(groups))
        met = open_docs.groupBy("source", "class", dealt.alias("_group")).agg(
            F.sort_array(F.collect_list(one)).alias("all")
        )
        start = F.struct(
            F.col("all")[0].alias("open"), F.slice("all", 1, 0).alias("settled")
        )
        met = saved(
            met.select(
                "source", "class",
                F.aggregate(F.slice("all", 2, F.size("all")), start, _meet).alias("met"),
            ),
            "met",
        )
        settled.append(
            met.select(F.explode("met.settled").alias("one")).select(
                "one.row",
                (F.col("one.base") + F.round(F.col("one.words") / F.col("one.size"))).cast("long").alias("copies"),
            )
        )
        open_docs = met.select("source", "class", "met.open.*")
    largest_first = F.array_sort(
        F.collect_list(one),
        lambda a, b: F.when(a["size"] > b["size"], -1).when(a["size"] < b["size"], 1)
        .when(a["row"] < b["row"], -1).when(a["row"] > b["row"], 1).otherwise(0),
    )
    start = F.struct(
        F.lit(0.0).alias("over"), F.array().cast("array<struct<row:bigint,copies:bigint>>").alias("settled")
    )
    last = open_docs.groupBy("source").agg(largest_first.alias("all"))
    settled.append(
        last.select(F.explode(F.aggregate("all", start, _settle_rest)["settled"]).alias("one")).select("one.*")
    )
    return reduce(DataFrame.union, settled)


def mix(docs: DataFrame, weights: Sequence[int] = WEIGHTS, seed: int = 7) -> DataFrame:
    """How many copies of each document (doc_id, source, text) the mix takes.

    Gives doc_id, a hash of the text, size (words), source_size, target (words of its source)
    and copies. Documents without words, null texts among them, have one copy: it weighs
    nothing. A null source is a source, the last one. Rows that repeat are judged one by one.
    The same rows and seed give the same mix, in whatever order they are stored.
    """
    sizes = docs.select(
        "doc_id", F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size"),
        F.xxhash64("text").alias("text_hash"), F.lit(1).alias("_one"),
    )
    # A row goes by its place in this order, which only rows that are equal can swap.
    placed = with_running_total(sizes, ["doc_id", "text_hash", "source", "size"], "_one", "_place", "sizes")
    sizes = saved(placed.drop("_one"), "placed-sizes")
    targets = source_targets(sizes, weights, MOST_COPIES)
    known = sizes.withColumnRenamed("source", "_source").join(
        targets, F.col("_source").eqNullSafe(F.col("source"))
    )
    rate = F.col("target") / F.col("source_size")
    chance = F.pmod(F.xxhash64("doc_id", "text_hash", F.lit(seed)), F.lit(1 << 53)) / float(1 << 53)
    open_docs = known.where("size > 0").select(
        "source",
        F.floor(F.log2("size")).alias("class"),
        F.col("_place").alias("row"),
        F.col("size").cast("double").alias("size"),
        ((rate - F.floor(rate)) * F.col("size")).alias("words"),
        chance.alias("chance"),
        F.floor(rate).cast("double").alias("base"),
    )
    copies = _rounded(open_docs)
    return known.join(copies.withColumnRenamed("row", "_place"), "_place", "left").select(
        "doc_id", "text_hash", "size", "source_size", "target", F.coalesce("copies", F.lit(1)).alias("copies")
    )


def repeated(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The documents as often as mix() takes them; rows that repeat get the most of their copies."""
    copies = mixed.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.max("copies").cast("int").alias("_copies")
    )
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    return (
        docs.join(copies.where("_copies > 0"), same)
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .select(docs.columns)
    )


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mix of all documents: words that it takes of each, repeats counted."""
    mixed = mix(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return mixed.select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )
