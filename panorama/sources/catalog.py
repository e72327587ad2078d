"""Source catalog: logical names of the raw public-data tables.

A catalog maps a category to logical table names and each name to a physical
table. A physical table is either a name resolved under a root folder
(``<root>/<table>.parquet``), an absolute path, or, when no root is given, a
table of the Spark session catalog. Reading never changes the table: every row
and column comes back as stored, so filters and column pruning that later steps
apply are pushed down into the Parquet scan by Catalyst.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

# Logical names of the nine raw sources the feature build reads, by category.
DEFAULT_CATALOG: dict[str, dict[str, str]] = {
    "beneficios_cidadao": {
        "bolsa_familia_antigo": "payments_old",
        "novo_bolsa_familia": "payments_new",
        "bpc": "payments_bpc",
    },
    "caged": {"microdados_movimentacao": "employment"},
    "pib": {"municipio": "gdp", "gini": "gini"},
    "populacao": {"municipio": "population"},
    "saeb": {"proficiencia": "proficiency", "uf_taxa_alfabetizacao": "literacy"},
}


class CatalogError(KeyError):
    """A category or logical name that the catalog does not hold."""


def catalog_from_json(text: str) -> dict[str, dict[str, str]]:
    """A catalog mapping from JSON text.

    Each entry is either a table name or an object with a ``table`` field and
    an optional ``dataset`` field, which becomes a ``dataset.table`` name in
    the session catalog. Other fields of an entry are ignored.
    """
    raw = json.loads(text)
    mapping: dict[str, dict[str, str]] = {}
    for category, names in raw.items():
        mapping[category] = {}
        for name, entry in names.items():
            if isinstance(entry, str):
                mapping[category][name] = entry
            elif isinstance(entry, dict) and "table" in entry:
                dataset = entry.get("dataset")
                table = entry["table"]
                mapping[category][name] = f"{dataset}.{table}" if dataset else table
            else:
                raise CatalogError(f"catalog entry {category}/{name} names no table")
    return mapping


@dataclass(frozen=True)
class SourceCatalog:
    """Resolves ``(category, name)`` to a table and reads it."""

    spark: SparkSession
    root: str | None = None
    mapping: Mapping[str, Mapping[str, str]] | None = None
    file_format: str = "parquet"

    def entries(self) -> Mapping[str, Mapping[str, str]]:
        return DEFAULT_CATALOG if self.mapping is None else self.mapping

    def resolve(self, category: str, name: str) -> str:
        entries = self.entries()
        if category not in entries:
            raise CatalogError(f"catalog has no category {category!r}")
        if name not in entries[category]:
            raise CatalogError(f"catalog category {category!r} has no table {name!r}")
        return entries[category][name]

    def location(self, table: str) -> str:
        if self.root is None or "/" in table:
            return table
        return f"{self.root.rstrip('/')}/{table}.{self.file_format}"

    def read_table(self, table: str) -> DataFrame:
        """A name under the root folder, a path, or (without a root) a session-catalog table."""
        if self.root is None and "/" not in table:
            return self.spark.table(table)
        return self.spark.read.format(self.file_format).load(self.location(table))

    def read(self, category: str, name: str) -> DataFrame:
        """Every row and column of the table behind ``category/name``, unchanged."""
        return self.read_table(self.resolve(category, name))


# Where each of the nine inputs comes from in the catalog, in their usual order.
FEATURE_SOURCE_NAMES: dict[str, tuple[str, str]] = {
    "payments_old": ("beneficios_cidadao", "bolsa_familia_antigo"),
    "payments_new": ("beneficios_cidadao", "novo_bolsa_familia"),
    "payments_bpc": ("beneficios_cidadao", "bpc"),
    "employment": ("caged", "microdados_movimentacao"),
    "gdp": ("pib", "municipio"),
    "population": ("populacao", "municipio"),
    "gini": ("pib", "gini"),
    "proficiency": ("saeb", "proficiencia"),
    "literacy": ("saeb", "uf_taxa_alfabetizacao"),
}


class FeatureSources:
    """The nine raw tables of the feature build, as read (untyped, uncleaned).

    Tables are given directly or read through a loader the first time they
    are used, so a job that needs three of them lists and opens only three.
    """

    def __init__(self, loader: Callable[[str], DataFrame] | None = None, **tables: DataFrame):
        unknown = set(tables) - set(FEATURE_SOURCE_NAMES)
        if unknown:
            raise TypeError(f"unknown source tables: {sorted(unknown)}")
        self._loader = loader
        self._tables = dict(tables)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in FEATURE_SOURCE_NAMES:
            raise AttributeError(name)
        if name not in self._tables:
            if self._loader is None:
                raise AttributeError(f"source table {name} was not given")
            self._tables[name] = self._loader(name)
        return self._tables[name]

    def names(self) -> list[str]:
        return list(FEATURE_SOURCE_NAMES)

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in self.names()}

    def with_tables(self, **tables: DataFrame) -> FeatureSources:
        return FeatureSources(self._loader, **{**self._tables, **tables})


def load_feature_sources(catalog: SourceCatalog) -> FeatureSources:
    """The nine sources of the feature build, read by logical name when first used."""
    return FeatureSources(lambda name: catalog.read(*FEATURE_SOURCE_NAMES[name]))


def empty_like(df: DataFrame) -> DataFrame:
    """A frame with the schema of ``df`` and no rows."""
    return df.sparkSession.createDataFrame([], df.schema)
