"""Lake and source configuration, loaded from a TOML file, the environment and the command line."""

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import SparkSession

from terrace.sources.database import Database
from terrace.sources.extracts import Extracts, Source
from terrace.sources.lake import Lake

# Each of these can also be set by a TERRACE_<NAME> environment variable or a command-line option.
TEXT_SETTINGS = {
    "lake": "root folder of the lake, as any Hadoop URI",
    "catalog_prefix": "prefix for schema names, when several lakes share a catalog",
    "extracts": "folder of Parquet extracts to use as the source instead of the database",
    "database_url": "JDBC URL of the relational database",
    "database_schema": "schema that holds the shop's tables",
}


class SettingsError(ValueError):
    """Raised when a setting is unknown or a required setting is missing."""


@dataclass(frozen=True)
class Settings:
    lake: str | None = None
    catalog_prefix: str = ""
    extracts: str | None = None
    database_url: str | None = field(default=None, repr=False)
    database_schema: str | None = None
    database_connections: int = 8
    database_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    @classmethod
    def load(cls, path: str | None = None, **overrides: str | None) -> Self:
        """Load settings. Overrides take precedence, then the environment, then the file.

        Set credentials through TERRACE_DATABASE_USER and TERRACE_DATABASE_PASSWORD.
        """
        values = {}
        if path:
            with open(path, "rb") as file:
                values = tomllib.load(file)
        if unknown_keys := values.keys() - cls.__dataclass_fields__.keys():
            raise SettingsError(f"{path} has unknown settings: {sorted(unknown_keys)}")
        for name in TEXT_SETTINGS:
            if value := overrides.get(name) or os.environ.get(
                f"TERRACE_{name.upper()}"
            ):
                values[name] = value
        for name in ("user", "password"):
            if value := os.environ.get(f"TERRACE_DATABASE_{name.upper()}"):
                values.setdefault("database_options", {})[name] = value
        return cls(**values)

    def open_lake(self, spark: SparkSession) -> Lake:
        if not self.lake:
            raise SettingsError("no lake is configured; set `lake`")
        return Lake(spark, self.lake, self.catalog_prefix)

    def open_database(self, spark: SparkSession) -> Database:
        if not self.database_url:
            raise SettingsError("no database is configured; set `database_url`")
        options = {name: str(value) for name, value in self.database_options.items()}
        return Database(
            spark,
            self.database_url,
            self.database_schema,
            options,
            self.database_connections,
        )

    def open_source(self, spark: SparkSession) -> Source:
        if self.extracts:
            return Extracts(spark, self.extracts)
        if not self.database_url:
            raise SettingsError(
                "no source is configured; set `extracts` or `database_url`"
            )
        return self.open_database(spark)
