"""From raw documents to packed training sequences, in five stages.

Each stage gets what the one before kept, and hands on documents with all their columns; the
last one gives the pieces of the packed sequences. run() writes each stage's result to the
session's shared folder, so a lost executor never costs more than the stage it worked on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panorama.llm import languages, mixing, near_copies, packing, secrets
from panorama.llm.frames import saved
from panorama.llm.tokens import tokenizer_file

#: Share of a text's words that its main language needs.
LEAST_SHARE = 0.4
#: Columns that stages work with; all others are carried along.
_USED = ("doc_id", "source", "lang", "text", "n_chars")


def _apart(docs: DataFrame) -> DataFrame:
    """Put all columns that no stage uses into one, so that their names can't clash with a stage's own."""
    used = [F.col(name) for name in docs.columns if name in _USED]
    carried = [F.col(name) for name in docs.columns if name not in _USED]
    return docs.select(*used, F.struct(F.lit(0).alias("nothing"), *carried).alias("_carried"))


def _together(held: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of docs again, in their order."""
    return held.select(*[F.col(name) if name in _USED else F.col("_carried")[name].alias(name) for name in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without a letter or a main language. Labels in `lang` teach the model.

    Without any labelled text nothing can be told, so all texts with a letter stay.
    """
    model = languages.fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = languages.identify(_apart(docs), model)
    known = (F.col("lang_pred") != languages.UNKNOWN) & (F.col("score") >= LEAST_SHARE)
    return _together(found.where(known), docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, the one with the least doc_id, of each group of like texts."""
    held = _apart(docs)
    return _together(near_copies.one_of_each(held, near_copies.near_copies(held)), docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in place of credentials; every document stays."""
    held = _apart(docs)
    clean = secrets.redacted(held, secrets.find_secrets(held))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return _together(clean, docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and leave out documents until the sources have their weights."""
    held = _apart(docs)
    return _together(mixing.repeated(held, mixing.mix(held)), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, cut to sequences that keep the mixture's proportions."""
    return packing.pack(docs, tokenizer_file("byte_bpe_50k.json"), end_id=1)


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("secrets", redact_secrets),
    ("mixture", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
