"""Quality rules whose outcomes are stored once and judged by versioned policies.

`measure` looks at every text once and gives a ledger: the measurements and one bit for
each rule that the text fails. A `Policy` names the rules that reject a document, so a
change of policy, or the question what a rule costs, needs the ledger alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panorama.llm.words import TextBlock, lines, span_keys, text_blocks, windows, word_keys

#: Words of a repeated passage inside one text.
WINDOW = 5
_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True


class Rule(NamedTuple):
    name: str
    fails: str  #: SQL condition over the measurements


#: A rule's place is its bit; new rules go to the end, so that stored ledgers stay valid.
RULES = (
    Rule("few_words", "n_words < 10"),
    Rule("repeated_passages", "100 * n_repeat_words > 20 * n_words"),
    Rule("many_symbols", "10 * n_symbols > 3 * n_words"),
    Rule("repeated_lines", "n_lines >= 4 and 10 * n_dup_lines > 3 * n_lines"),
    Rule("word_length", "word_chars < 2 * n_words or word_chars > 15 * n_words"),
    Rule("few_letters", "2 * n_letters < word_chars"),
    Rule("capitals", "2 * n_capitals > n_ascii_letters and n_ascii_letters >= 40"),
)


class Policy(NamedTuple):
    version: str
    rejects: tuple[str, ...]

    @property
    def mask(self) -> int:
        names = [rule.name for rule in RULES]
        return sum(1 << names.index(name) for name in self.rejects)


#: Rejects too short and repetitive texts only.
BASE = Policy("base", ("few_words", "repeated_passages"))
#: Rejects whatever fails any rule.
STRICT = Policy("strict", tuple(rule.name for rule in RULES))

MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines",
    "n_repeat_words", "n_letters", "n_capitals", "n_ascii_letters",
)


def _repeated(text: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which things equal another one in their text, and which an earlier one."""
    order = np.lexsort((keys, text))
    same = (text[order][1:] == text[order][:-1]) & (keys[order][1:] == keys[order][:-1])
    any_other, earlier = np.zeros((2, len(keys)), dtype=bool)
    any_other[order[1:]] = same
    earlier[order[1:]] = same
    any_other[order[:-1]] |= same
    return any_other, earlier


def _measures(block: TextBlock) -> dict[str, np.ndarray]:
    data, inner = block.data, block.bounds

    def inside(what: np.ndarray) -> np.ndarray:
        """Number of bytes of each text that are so."""
        sums = np.zeros(len(data) + 1, dtype=np.int64)
        np.cumsum(what, out=sums[1:])
        return sums[inner[1:]] - sums[inner[:-1]]

    begins = (data & 0xC0) != 0x80  # of a character
    blank = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    capital = (data >= 0x41) & (data <= 0x5A)
    small = (data >= 0x61) & (data <= 0x7A)

    keys = word_keys(block)
    at, window = windows(block, keys, WINDOW)
    again, _ = _repeated(block.text[at], window)
    cover = np.zeros(len(keys) + 1, dtype=np.int64)
    np.add.at(cover, at[again], 1)
    np.add.at(cover, at[again] + WINDOW, -1)
    covered = np.cumsum(cover[:-1]) > 0

    begin, stop, of = lines(block)
    wordy = np.searchsorted(block.start, begin) < np.searchsorted(block.start, stop)
    begin, stop, of = begin[wordy], stop[wordy], of[wordy]
    _, earlier = _repeated(of, span_keys(data, begin, stop))
    return {
        "n_words": block.per_text(block.text),
        "word_chars": inside(begins & ~blank),
        "n_symbols": inside(_SYMBOL[data]),
        "n_lines": block.per_text(of),
        "n_dup_lines": block.per_text(of[earlier]),
        "n_repeat_words": block.per_text(block.text[covered]),
        "n_letters": inside(capital | small | (data >= 0xC3)),
        "n_capitals": inside(capital),
        "n_ascii_letters": inside(capital | small),
    }


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = [_measures(block) for block in text_blocks(batch.column("text"))]
        if parts:
            columns = [np.concatenate([part[name] for part in parts]) for name in MEASURES]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, columns)], names=["doc_id", *MEASURES]
            )


def failure_bits() -> Column:
    """One bit for each rule that the measurements fail."""
    bits = F.lit(0).cast("long")
    for place, rule in enumerate(RULES):
        bits = bits + F.when(F.expr(rule.fails), F.lit(1 << place)).otherwise(F.lit(0))
    return bits


def measure(docs: DataFrame) -> DataFrame:
    """The ledger of documents (doc_id, text): measurements and the bits of failed rules.

    A null text has no words and so fails `few_words`. Rows that repeat stay; a null
    doc_id stays null; other columns are left out.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, " + ", ".join(f"{name} long" for name in MEASURES)
    measured = docs.select("doc_id", "text").mapInArrow(_measured, schema)
    return measured.withColumn("failed_rules", failure_bits())


def judged(ledger: DataFrame, policy: Policy, into: str = "kept") -> DataFrame:
    """Whether each document of a ledger passes a policy."""
    return ledger.withColumn(into, F.col("failed_rules").bitwiseAND(F.lit(policy.mask)) == 0)


def ablations(ledger: DataFrame, policy: Policy) -> DataFrame:
    """For each rule of a policy: documents that fail it, and that only it rejects.

    Counts how often each set of bits occurs, once, and reads every rule's figures from that.
    """
    sets = ledger.groupBy(
        F.col("failed_rules").bitwiseAND(F.lit(policy.mask)).alias("bits")
    ).agg(F.count("*").alias("n"))
    rules = F.array(
        *[
            F.struct(F.lit(rule.name).alias("rule"), F.lit(1 << place).cast("long").alias("bit"))
            for place, rule in enumerate(RULES)
            if rule.name in policy.rejects
        ]
    )
    hit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (
        sets.withColumn("r", F.explode(rules))
        .groupBy(F.lit(policy.version).alias("policy"), F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(hit, F.col("n")).otherwise(0)).alias("n_failed"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_only"),
        )
    )


def document_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measurements and verdict for every document, by the strict policy."""
    ledger = measure(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    base = judged(judged(ledger, STRICT), BASE, "base_passed")
    return base.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~F.col("base_passed")).alias("base_failed"), "kept", "failed_rules",
    )
