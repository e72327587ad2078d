"""Spelling variants against a comparison of all pairs, on made-up words."""

import itertools

import numpy as np
from pyspark.sql import functions as F

from panorama.llm import spelling


def is_near(a, b):
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_near_words_are_those_of_all_pairs(spark):
    rng = np.random.default_rng(2)
    words = {"".join(rng.choice(list("abé"), rng.integers(5, 9))) for _ in range(400)} | {"a" * 300, "a" * 301, ""}
    pairs = spelling.near_words(spark.createDataFrame([(word,) for word in words], "word string")).collect()
    expected = {(a, b) for a, b in itertools.combinations(sorted(words), 2) if is_near(a, b)}
    assert len(pairs) == len(expected) and {tuple(row) for row in pairs} == expected


def test_forms_and_roots(spark):
    # Made-up misspellings.
    counts = {"separate": 130, "seperate": 26, "seperat": 5, "separata": 26, "tomatoes": 9, "tomatos": 4, "short": 50}
    words = [(word,) for word, n in counts.items() for _ in range(n)] + [(None,)] * 9
    found = spelling.spelling_variants(spark.createDataFrame(words, "word string"))
    assert {row["word"]: tuple(row)[1:] for row in found.collect()} == {
        "separate": (None, "separate", 130, 2, None),
        "separata": ("separate", "separate", 26, 1, 130),
        "seperate": ("separate", "separate", 26, 2, 130),
        "seperat": ("seperate", "separate", 5, 1, 26),
        "tomatoes": (None, "tomatoes", 9, 0, None),
    }
    assert spelling.spelling_variants(found.limit(0)).count() == 0


def test_of_equal_near_words_the_first_is_the_form(spark):
    words = [(word,) for word, n in {"colours": 5, "coloure": 40, "colourz": 40}.items() for _ in range(n)]
    found = spelling.spelling_variants(spark.createDataFrame(words, "word string")).where("word = 'colours'")
    assert found.first()["form"] == "coloure"


def test_words_are_runs_of_latin_letters(spark):
    docs = spark.createDataFrame([(1, "Élan, ÉCOLE x2Yz\n日本 don't"), (2, None), (3, "")], "doc_id long, text string")
    found = spelling.words_of(docs.withColumn("word", F.lit("own"))).collect()
    assert [row["word"] for row in found] == ["Élan", "École", "x", "yz", "don", "t"]
