"""The model catalog: each model's definition, inputs and incremental strategy."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from quotemill.feed import BRANDS
from quotemill.models import presentation, staging, structured
from quotemill.operators.incremental import (
    DEFAULT_WATERMARK,
    IncrementalSource,
    IncrementalStrategy,
)
from quotemill.sources.loader import RAW_TABLE

# Each layer is built from the one before it.
LAYERS = ("staging", "structured", "presentation")

STAGING = "staging.stg_loans"
QUOTES = "structured.fact_quote"
APPLICATIONS = "structured.dim_applications"
CUSTOMERS = "structured.dim_customer"
APPLICATION_REPORT = "presentation.application_agg"
CUSTOMER_REPORT = "presentation.customer_detail"

UNREADABLE_ROWS = "quarantine.unreadable_rows"


@dataclass(frozen=True)
class Model:
    """A table built from ``inputs``. Without an ``increment``, every run is a full refresh.

    Two hints let an incremental run skip most of the first input. ``is_row_by_row`` means each
    output row depends on a single input row, so files already processed can be skipped.
    ``narrow`` prunes the input to the rows needed to process the new ones.
    """

    table: str
    inputs: tuple[str, ...]
    build: Callable[..., DataFrame]
    key: str
    increment: IncrementalStrategy | None = None
    is_row_by_row: bool = False
    narrow: Callable[[IncrementalSource, DataFrame], DataFrame] | None = None

    @property
    def layer(self) -> str:
        return self.table.partition(".")[0]

    @property
    def name(self) -> str:
        return short_name(self.table)

    def batch(
        self, source: IncrementalSource, *other_inputs: DataFrame, mark: str | None
    ) -> DataFrame:
        """Build the incremental batch for a target table whose watermark is ``mark``."""
        is_new = self.increment.is_past(mark)
        source_df = source.rows
        if self.narrow:
            source_df = self.narrow(
                source, source.reaching(self.increment.column, mark).where(is_new)
            )
        return self.build(source_df, *other_inputs).where(is_new)


def short_name(table: str) -> str:
    """Return the table name without its layer prefix."""
    return table.rpartition(".")[2]


def define_models(
    brands: Sequence[str] = BRANDS, raw_table: str = RAW_TABLE
) -> dict[str, Model]:
    """Return the six models keyed by name, in dependency order."""

    def define_quote_model(
        table: str, source: str, build: Callable, watermark_column: str
    ) -> Model:
        strategy = IncrementalStrategy(watermark_column)
        return Model(table, (source,), build, "quote_ref", strategy, is_row_by_row=True)

    models = (
        define_quote_model(STAGING, raw_table, staging.stage, "event_timestamp"),
        define_quote_model(QUOTES, STAGING, structured.quotes, "load_timestamp"),
        define_quote_model(
            APPLICATIONS, STAGING, structured.applications, "load_timestamp"
        ),
        Model(
            CUSTOMERS,
            (STAGING,),
            structured.customers,
            "customer_ref",
            IncrementalStrategy(
                "load_timestamp", inclusive=True, floor=DEFAULT_WATERMARK
            ),
            narrow=structured.rivals_of,
        ),
        Model(
            APPLICATION_REPORT,
            (APPLICATIONS, QUOTES),
            presentation.application_report,
            "quote_ref",
        ),
        Model(
            CUSTOMER_REPORT,
            (CUSTOMERS, APPLICATIONS, QUOTES),
            partial(presentation.customer_report, brands=brands),
            "customer_ref",
        ),
    )
    return {model.name: model for model in models}


def sql_model(
    table: str,
    inputs: Sequence[str],
    sql: str,
    key: str,
    incremental_by: str | None = None,
) -> Model:
    """Define a custom Spark SQL model; placeholders like ``{fact_quote}`` refer to ``inputs``.

    With ``incremental_by``, a run upserts only rows past that timestamp column's stored maximum.
    """
    layer = table.partition(".")[0]
    if layer not in LAYERS:
        raise ValueError(f"{table} must be in one of the layers {', '.join(LAYERS)}")
    disallowed_layers = LAYERS[LAYERS.index(layer) :]
    if not inputs or any(
        name.partition(".")[0] in disallowed_layers for name in inputs
    ):
        raise ValueError(f"{table} must be built from tables of earlier layers")

    def build(*input_dfs: DataFrame) -> DataFrame:
        return input_dfs[0].sparkSession.sql(
            sql, **dict(zip(map(short_name, inputs), input_dfs))
        )

    strategy = IncrementalStrategy(incremental_by) if incremental_by else None
    return Model(table, tuple(inputs), build, key, strategy)


MODELS = define_models()


def get_layer_models(layer: str, models: Mapping[str, Model] = MODELS) -> list[Model]:
    return [model for model in models.values() if model.layer == layer]


def derive_model(
    name: str, staging_df: DataFrame, models: Mapping[str, Model] = MODELS
) -> DataFrame:
    """Compute a model's initial build from staging without persisting intermediate tables."""
    model = models[name]
    if model.table == STAGING:
        return staging_df
    return model.build(
        *(derive_model(short_name(table), staging_df, models) for table in model.inputs)
    )
