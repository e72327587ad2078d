"""Find credentials in texts, single ones and those whose parts only together give access.

Three kinds are secrets by themselves: a value assigned to a telling name, an access key id
and a long hexadecimal string. Three more are weak: a user name, a long string of mixed
characters and the address of a service could be anything. They are reported only if the
parts that complete them lie near: a user name by a secret, a mixed string by an identifier,
an address by both. Parts are joined by their place in the text, so a text may hold any number.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panorama.llm.frames import key_of_row

#: Most characters between the end of a part and the start of another that belongs to it.
SCOPE = 300


class Kind(NamedTuple):
    name: str
    pattern: str
    least: int  #: characters that group `group` of a match needs
    group: int
    part: str  #: identifier, secret or endpoint
    weak: bool = False


_NAMES = "(?:user(?:_?name)?|login|client_?id|account)"
_MIXED = "(?=[A-Za-z0-9+/]*[0-9])(?=[A-Za-z0-9+/]*[A-Z])(?=[A-Za-z0-9+/]*[a-z])[A-Za-z0-9+/]{40}"
KINDS = (
    Kind(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8, 2, "secret",
    ),
    Kind("access", r"AKIA[A-Z0-9]+", 16, 0, "identifier"),
    Kind("hex", r"[0-9a-f]{32,}", 32, 0, "secret"),
    Kind("user", rf"""\b(?i:{_NAMES})["']?\x20?[:=]\x20?["']?[A-Za-z0-9+_.@-]+""", 5, 0, "identifier", True),
    Kind("mixed", rf"(?<![A-Za-z0-9+/]){_MIXED}(?![A-Za-z0-9+/=])", 40, 0, "secret", True),
    Kind("endpoint", r"\b(?:https?|ftp|s3|jdbc:[a-z]+|[a-z]+sql)://[A-Za-z0-9._:@-]+", 8, 0, "endpoint", True),
)
#: Holds wherever a kind that isn't weak may match; a text without it has nothing to report.
_HINT = r"(?i:password|passwd|secret|token|api_?key)|AKIA[A-Z0-9]|[0-9a-f]{32}"
_HINT_WEAK = rf"{_HINT}|(?i:{_NAMES})"


def _matches(texts: DataFrame) -> DataFrame:
    """Spans of all kinds, for each kind leftmost first and without overlap, in characters.

    A text is cut at the matches; lengths of the cuts and matches before one add up to its place.
    """
    text = F.col("text")

    def found(kind: Kind) -> Column:
        cuts = F.split(text, kind.pattern, -1).alias("cut")
        matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("match")
        return F.when(text.rlike(kind.pattern), F.arrays_zip(cuts, matches))

    def counts(kind: Kind) -> Column:
        value = F.regexp_extract("_match", kind.pattern, kind.group) if kind.group else F.col("_match")
        return F.length(value) >= kind.least

    of_kinds = F.array(
        *[F.struct(F.lit(i).alias("kind"), found(kind).alias("pairs")) for i, kind in enumerate(KINDS)]
    )
    enough = F.lit(None)
    for place, kind in enumerate(KINDS):
        enough = F.when(F.col("kind") == place, counts(kind)).otherwise(enough)
    before = (
        Window.partitionBy("_key", "_hash", "kind")
        .orderBy("_nth")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        texts.select("_key", "_hash", F.explode(of_kinds).alias("_of"))
        .select("_key", "_hash", "_of.kind", F.posexplode("_of.pairs").alias("_nth", "_pair"))
        .where("_pair.match is not null")
        .select("_key", "_hash", "kind", "_nth", "_pair.cut", F.col("_pair.match").alias("_match"))
        .select(
            "_key", "_hash", "kind", "_nth",
            F.length("cut").alias("_cut"), F.length("_match").alias("_length"), enough.alias("_counts"),
        )
        .groupBy("_key", "_hash", "kind", "_nth")  # rows that repeat count once
        .agg(*[F.first(name).alias(name) for name in ("_cut", "_length", "_counts")])
        .withColumn("end", F.sum(F.col("_cut") + F.col("_length")).over(before))
        .where("_counts")
        .select("_key", "_hash", (F.col("end") - F.col("_length")).alias("start"), "end", "kind")
    )


def _linked(spans: DataFrame) -> DataFrame:
    """Leave out weak spans without their complement within SCOPE."""
    text = Window.partitionBy("_key", "_hash")
    before = text.orderBy("start").rangeBetween(Window.unboundedPreceding, 0)
    after = text.orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, 0)

    def is_one(which) -> Column:
        places = [place for place, kind in enumerate(KINDS) if which(kind)]
        return F.col("kind").isin(places)

    def has(part: str) -> Column:
        of_part = is_one(lambda kind: kind.part == part)
        last_end = F.max(F.when(of_part, F.col("end"))).over(before)
        next_start = F.min(F.when(of_part, F.col("start"))).over(after)
        return F.coalesce(last_end >= F.col("start") - SCOPE, F.lit(False)) | F.coalesce(
            next_start <= F.col("end") + SCOPE, F.lit(False)
        )

    complete = (
        F.when(is_one(lambda kind: not kind.weak), True)
        .when(is_one(lambda kind: kind.part == "identifier"), has("secret"))
        .when(is_one(lambda kind: kind.part == "secret"), has("identifier"))
        .otherwise(has("secret") & has("identifier"))
    )
    return spans.withColumn("_complete", complete).where("_complete").drop("_complete")


def find_secrets(docs: DataFrame) -> DataFrame:
    """Documents (doc_id, text) with secrets: _key, _hash and their spans, ordered by start.

    _key is key_of_row() and _hash the text's hash; together they name a document, and rows
    that repeat are one. A span has start, end (exclusive) and kind, a place in KINDS. Null
    and empty texts have no secrets.
    """
    texts = docs.where(F.col("text").rlike(_HINT_WEAK)).select(
        key_of_row().alias("_key"), F.xxhash64("text").alias("_hash"), "text"
    )
    span = F.struct("start", "kind", "end")
    return _linked(_matches(texts)).groupBy("_key", "_hash").agg(F.sort_array(F.collect_list(span)).alias("spans"))


def redacted(docs: DataFrame, found: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The documents with `mark` in place of each secret that find_secrets() gave for them."""
    text, spans = F.col("text"), F.col("_spans")
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))

    def cut(state: Column, span: Column) -> Column:
        between = F.substring(text, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        return F.when(
            span["start"] >= state["at"],
            F.struct(span["end"].alias("at"), F.concat(state["parts"], F.array(between, F.lit(mark))).alias("parts")),
        ).otherwise(state.withField("at", F.greatest(state["at"], span["end"])))

    def joined(state: Column) -> Column:
        rest = F.substring(text, (state["at"] + 1).cast("int"), F.length(text))
        return F.concat(F.array_join(state["parts"], ""), rest)

    keyed = docs.withColumns({"_key": key_of_row(), "_hash": F.xxhash64("text")})
    return (
        keyed.join(found.withColumnRenamed("spans", "_spans"), ["_key", "_hash"], "left")
        .withColumn("text", F.when(spans.isNull(), text).otherwise(F.aggregate(spans, start, cut, joined)))
        .select(docs.columns)
    )


def _as_text(spans: Column) -> Column:
    names = F.array(*[F.lit(kind.name) for kind in KINDS])
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts of the strong kinds, and all spans as kind:start:end."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    spans = F.coalesce("spans", F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>"))

    def count(kind: int) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")

    strong = F.filter(spans, lambda s: s["kind"] < 3)
    return (
        docs.select("doc_id", key_of_row().alias("_key"), F.xxhash64("text").alias("_hash"))
        .join(find_secrets(docs), ["_key", "_hash"], "left")
        .select(
            "doc_id",
            count(0).alias("n_assign"),
            count(1).alias("n_access"),
            count(2).alias("n_hex"),
            F.sha2(_as_text(strong), 256).alias("base_sha256"),
            _as_text(spans).alias("spans"),
        )
    )
