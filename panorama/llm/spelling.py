"""Group the spelling variants of words, so that rare misspellings find their common form.

Two words are near if one inserted, deleted or replaced letter turns one into the other. Seen
as the set of its letters, each counted ("e", second "e", "s", ...), such words differ in at
most two elements. So the elements are dealt to PARTS parts: near words agree in all parts but
two, and for every choice of two parts to leave out, the rest of a word is a signature. Words
that share a signature are joined and verified. No near pair is lost.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panorama.llm.frames import saved

LEAST_LETTERS = 6
LEAST_COUNT = 5
#: A word's form is at least so many times as frequent.
FORM_TIMES = 5
#: More parts make signatures rarer and more numerous: one for each pair of parts.
PARTS = 8

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(docs: DataFrame) -> DataFrame:
    """doc_id and word for each run of Latin letters in the texts, with A to Z in lower case.

    Null texts have no words.
    """
    run = F.explode(F.split("text", "[^A-Za-zÀ-ÿ]+")).alias("word")
    plain = F.octet_length("word") == F.length("word")
    small = F.when(plain, F.lower("word")).otherwise(F.translate("word", _UPPER, _LOWER))
    return docs.select("doc_id", run).where("word != ''").select("doc_id", small.alias("word"))


def _signatures(word: Column) -> Column:
    """For each two parts, a hash of the word's letters in the other parts."""

    def numbered(letter: Column) -> Column:
        count = F.length(word) - F.length(F.replace(word, letter, F.lit("")))
        return F.transform(F.sequence(F.lit(1), count), lambda nth: F.xxhash64(letter, nth))

    letters = F.array_distinct(F.filter(F.split(word, ""), lambda letter: letter != ""))
    elements = F.flatten(F.transform(letters, numbered))

    def part(nth: int) -> Column:
        return F.aggregate(
            elements, F.lit(0).cast("long"),
            lambda total, x: F.when(F.pmod(x, F.lit(PARTS)) == nth, total.bitwiseXOR(x)).otherwise(total),
        )

    def kept(parts: Column) -> Column:
        all_but = []
        for left_out in combinations(range(PARTS), 2):
            all_but.append(F.xxhash64(F.lit(str(left_out)), *[parts[i] for i in range(PARTS) if i not in left_out]))
        return F.array(*all_but)

    return F.transform(F.array(F.array(*map(part, range(PARTS)))), kept)[0]


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of near words among distinct ones (word), each pair once, as `a` and `b`."""
    signed = saved(words.select("word", F.explode(_signatures(F.col("word"))).alias("_signature")), "signatures")
    other = signed.withColumnRenamed("word", "b")
    near = (F.col("word") < F.col("b")) & (F.levenshtein("word", "b", 1) == 1)
    same = signed["_signature"] == other["_signature"]
    return signed.join(other, same & near).select(F.col("word").alias("a"), "b").distinct()


def _with_roots(words: DataFrame) -> DataFrame:
    """Add `root`: follow `form` to the last word. Each step doubles the way that is known."""
    ways = saved(words.where("form is not null").select("word", F.col("form").alias("root")), "ways")
    while True:
        onward = ways.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        longer = saved(
            ways.join(onward, "root", "left").select(
                "word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")
            ),
            "ways",
        )
        ways = longer.drop("_moved")
        if longer.where("_moved").isEmpty():
            break
    return words.join(ways, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(
    words: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT, form_times: int = FORM_TIMES
) -> DataFrame:
    """Each word that is long and frequent enough, with its form and its root.

    `words` has one row (word) for each occurrence. The form is the most frequent near word,
    of equals the first in code-point order, if it is `form_times` as frequent; else null. The
    root is where the chain of forms ends. `n`, `form_n` count occurrences, `n_near` near words.
    Null words are left out. Without words the result is empty.
    """
    counted = saved(
        words.where(F.length("word") >= least_letters)
        .groupBy("word")
        .agg(F.count("*").alias("n"))
        .where(F.col("n") >= least_count),
        "words",
    )
    pairs = saved(near_words(counted), "near-words")
    both = pairs.union(pairs.select("b", "a")).toDF("word", "near")
    best = (
        both.join(counted.toDF("near", "near_n"), "near")
        .groupBy("word")
        .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best"))
    )
    enough = -F.col("best.n") >= form_times * F.col("n")
    formed = saved(
        counted.join(best, "word", "left").select(
            "word", "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(enough, F.col("best.near")).alias("form"),
            F.when(enough, -F.col("best.n")).alias("form_n"),
        ),
        "forms",
    )
    return _with_roots(formed).select("word", "form", "root", "n", "n_near", "form_n")
