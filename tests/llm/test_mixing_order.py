"""The mix doesn't depend on the order in which documents are stored."""

from collections import Counter

from panorama.llm import mixing


def test_any_stored_order_gives_the_same_mix(spark):
    rows = [(i, "w " * (1 + i * 7919 % 90), f"s{i % 4}") for i in range(500)]
    rows += rows[:60] + [(7, "other words", None)] * 3 + [(None, "a b c", "s1")] * 5
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixes = [Counter(map(tuple, mixing.mix(some).collect())) for some in (docs, docs.repartition(5), docs.orderBy("text"))]
    assert mixes[0] == mixes[1] == mixes[2] and sum(mixes[0].values()) == len(rows)
