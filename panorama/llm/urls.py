"""URL rules that also hold for a page's other addresses.

The longest fitting rule decides on a page. A page without a rule follows its aliases: all
addresses that redirects and canonical links tie together, directly or over others, form a
group. If a rule allows any of them the group is allowed, else if one is blocked it is blocked.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panorama.llm.components import components

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


class UrlRule(NamedTuple):
    verdict: str  #: allow or block
    place: str  #: host and start of the path, as in example.com/en/


#: Rules of the document query.
RULES = (
    UrlRule("allow", "com/"),
    UrlRule("block", "example.com/en/"),
    UrlRule("allow", "www.example.com/en/"),
    UrlRule("block", "net/es/"),
    UrlRule("block", "net/fr/"),
)


def _rest(url: Column) -> Column:
    """What follows the first ://; empty if there is none."""
    at = F.locate("://", url)
    return F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise(F.lit(""))


def host(url: Column) -> Column:
    found = F.regexp_extract(_rest(F.coalesce(url, F.lit(""))), r"^([^/?#]*)", 1)
    return F.translate(found, _CAPITALS, _CAPITALS.lower())


def path(url: Column) -> Column:
    return F.regexp_extract(_rest(F.coalesce(url, F.lit(""))), r"^[^/?#]*([^?#]*)", 1)


def address(url: Column) -> Column:
    """A URL without scheme and fragment, its host in small letters; null if it has no host."""
    name = host(url)
    rest = F.regexp_extract(_rest(url), r"^[^/?#]*([^#]*)", 1)
    return F.when(name != "", F.concat(name, F.when(rest == "", F.lit("/")).otherwise(rest)))


def fitting_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    """The longest rule that fits, as verdict and place; null if none does.

    Rules are compared one by one with each row, so they suit lists of up to some hundred.
    """
    found = F.lit(None)
    for rule in sorted(rules, key=lambda rule: len(rule.place)):
        name, slash, start = rule.place.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        values = F.struct(F.lit(rule.verdict).alias("verdict"), F.lit(rule.place).alias("place"))
        found = F.when(fits, values).otherwise(found)
    return found


def _without_dots(path: Column) -> Column:
    """A path with its . and .. segments followed."""
    segments = F.split(F.regexp_replace(path, r"/(\.\.?)$", "/$1/"), "/")

    def step(kept: Column, segment: Column) -> Column:
        above = F.slice(kept, F.lit(1), F.greatest(F.size(kept) - 1, F.lit(1)))
        return (
            F.when(segment == ".", kept)
            .when(segment == "..", above)
            .otherwise(F.concat(kept, F.array(segment)))
        )

    followed = F.array_join(F.aggregate(segments, F.array().cast("array<string>"), step), "/")
    return F.when(F.locate("/.", path) > 0, followed).otherwise(path)


def resolved(url: Column, target: Column) -> Column:
    """The URL that `target` means on the page `url`; null if it is empty or no web address."""
    site = F.concat(F.lit("http://"), host(url))
    own = F.when(path(url) == "", F.lit("/")).otherwise(path(url))
    start = F.regexp_extract(target, r"^([^?#]*)", 1)
    rest = F.regexp_extract(target, r"^[^?#]*(.*)", 1)
    folder = F.regexp_extract(own, r"^(.*/)", 1)
    return (
        F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
        .when((target == "") | target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), F.lit(None))
        .when(target.startswith("#"), url)
        .when(target.startswith("//"), F.concat(F.lit("http:"), target))
        .when(start == "", F.concat(site, own, rest))
        .when(start.startswith("/"), F.concat(site, _without_dots(start), rest))
        .otherwise(F.concat(site, _without_dots(F.concat(folder, start)), rest))
    )


def declared_targets(pages: DataFrame) -> DataFrame:
    """Where pages (url, html) say they belong: source and target for each canonical link and redirect."""

    def value(tag: str, name: str) -> Column:
        element = F.regexp_extract("html", rf"(?i)(<{tag}\b[^>]*>)", 1)
        found = F.regexp_extract(element, rf"(?i)\b{name}\s*=\s*[\"']?([^\"'\s>]+)", 1)
        return F.regexp_replace(found, "&amp;", "&")

    def once(column: Column) -> Column:
        """The column itself, in a step that later filters don't repeat it below."""
        return F.explode(F.array(column))

    canonical = value(r"link\b[^>]*\brel\s*=\s*[\"']?canonical", "href")
    redirect = value(r"meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh", "url")
    url = F.col("url")
    found = F.struct(value("base", "href").alias("base"), F.array(canonical, redirect).alias("targets"))
    return (
        pages.select("url", once(found).alias("_found"))
        .select("url", "_found.base", F.explode("_found.targets").alias("_to"))
        .where("_to != ''")
        .select("url", "_to", once(F.coalesce(resolved(url, F.col("base")), url)).alias("_base"))
        .select(url.alias("source"), once(resolved(F.col("_base"), F.col("_to"))).alias("target"))
    )


def judge_urls(
    pages: DataFrame, rules: Sequence[UrlRule], redirects: DataFrame | None = None
) -> DataFrame:
    """Judge pages (page_id, url, html) by URL rules, their own or their aliases'.

    `redirects` may add pairs of URLs (source, target), as a crawler logs them. Gives page_id,
    host, path, rule and verdict for every row; a null URL has empty parts, no aliases and no
    rule. Pages that no rule reaches are allowed.
    """
    rule = fitting_rule(rules, F.col("host"), F.col("path"))
    judged = pages.select(
        "page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"),
        address(F.col("url")).alias("_address"),
    ).withColumn("_rule", rule)

    edges = declared_targets(pages)
    if redirects is not None:
        edges = edges.union(redirects.select("source", "target"))
    edges = edges.where("target is not null").select(
        address(F.col("source")).alias("source"), address(F.col("target")).alias("target")
    )
    grouped = components(edges)
    grouped = grouped.union(grouped.select("component", "component").distinct())
    url = F.concat(F.lit("http://"), F.col("node"))
    said = (
        grouped.select("component", host(url).alias("host"), path(url).alias("path"))
        .select("component", rule["verdict"].alias("_said"))
        .where("_said is not null")
    )
    groups = said.groupBy("component").agg(
        F.max(F.col("_said") == "allow").alias("_allowed"),
        F.max(F.col("_said") == "block").alias("_blocked"),
    )
    blocked = (
        groups.where("_blocked and not _allowed")
        .join(grouped, "component")
        .select(F.col("node").alias("_address"), F.lit("block").alias("_by_alias"))
    )
    return judged.join(blocked, "_address", "left").select(
        "page_id",
        "host",
        "path",
        F.col("_rule.place").alias("rule"),
        F.coalesce("_rule.verdict", "_by_alias", F.lit("allow")).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"), RULES)
