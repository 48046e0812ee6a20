"""The settings file of one environment. ``examples/settings.toml`` shows every setting."""

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from quotemill.feed import BRANDS
from quotemill.models.catalog import Model, define_models, sql_model
from quotemill.quality.checks import declare_rules, standard_rules
from quotemill.sources.loader import RAW_TABLE


@dataclass(frozen=True)
class Settings:
    """Configuration of the warehouse location, sources, models and data quality checks."""

    warehouse: str
    raw_table: str = RAW_TABLE
    brands: Sequence[str] = BRANDS
    state_partitions: int | None = None
    sources: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    models: Sequence[Mapping] = ()
    checks: Mapping[str, Mapping[str, Sequence[str]]] | None = None

    @classmethod
    def read(cls, path: str) -> "Settings":
        """Read a TOML file. A missing or unknown setting is an error."""
        with open(path, "rb") as file:
            values = tomllib.load(file)
        try:
            return cls(**values)
        except TypeError as error:
            raise ValueError(
                f"{path} has a missing or unknown setting: {error}"
            ) from error

    def all_models(self) -> dict[str, Model]:
        """Return the six built-in models and the configured SQL models, keyed by name."""
        models = define_models(self.brands, self.raw_table)
        for model in (sql_model(**definition) for definition in self.models):
            if models.setdefault(model.name, model) is not model:
                raise ValueError(f"there are two models called {model.name}")
        return models

    def rules(self, spark: SparkSession) -> DataFrame:
        """Return the configured check rules, or the standard rules if ``checks`` is not set."""
        if self.checks is None:
            return standard_rules(spark, self.all_models())
        return declare_rules(spark, self.checks)
