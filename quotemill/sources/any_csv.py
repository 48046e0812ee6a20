"""Load CSV files that have no predefined schema, such as a list of branches or brokers.

Each header name becomes one typed column. Three lineage columns are added: ``_file_id``,
``_line_no`` and ``_load_timestamp``. A header name that starts with an underscore is escaped with
another, so it cannot collide with a lineage column.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemill.functions.casts import (
    parse_day_first_timestamp,
    is_compatible_type,
    narrowest_common_type,
    infer_value_type,
)
from quotemill.functions.text import null_if
from quotemill.operators.reshape import (
    create_local_dataframe,
    union_all,
    with_column_computed_once,
)
from quotemill.parallel import run_in_parallel
from quotemill.sources.delivery import Delivery
from quotemill.sources.loader import Loader
from quotemill.storage.scratch import new_folder
from quotemill.storage.table import WriteStep

_LINEAGE_COLUMNS = ("file_id", "line_no", "load_timestamp")
# Maps each supported column type to its Spark storage type.
_STORAGE_TYPES = {
    "bigint": "bigint",
    "double": "double",
    "boolean": "boolean",
    "date": "date",
    "timestamp": "timestamp_ntz",
    "string": "string",
}

CELL_SCHEMA = ", ".join(
    [
        "file_id bigint, line_no bigint, column_name string, column_type string",
        *(f"{name}_value {sql_type}" for name, sql_type in _STORAGE_TYPES.items()),
        "load_timestamp timestamp_ntz",
    ]
)


def load_typed(
    loader: Loader, delivery: Delivery, step: WriteStep | None = None
) -> Delivery:
    """Append a delivery in the ``ANY_COLUMNS`` layout by column name and return it validated.

    A new column gets the narrowest type that fits all its values in the delivery, and is null in
    older rows. An existing column never changes type: a record with an incompatible value is
    quarantined, like one with the wrong field count. Empty fields are null, and surrounding spaces
    are significant only in string columns.
    """
    spark = delivery.lines.sparkSession
    stored_types = column_types(loader.raw.read()) if loader.raw.exists() else {}
    validated = _reject_type_mismatches(delivery, stored_types)
    new_types, validated = run_in_parallel(
        spark,
        [
            lambda: _infer_types(delivery, stored_types),
            lambda: validated.store(new_folder(spark, "delivery")),
        ],
    )
    typed_df = _cast_records(validated.records(), stored_types | new_types)
    writes = [
        lambda: loader.raw.append(typed_df, step),
        lambda: loader.account_for(validated, step),
    ]
    run_in_parallel(spark, writes)
    return validated


def column_types(table: DataFrame) -> dict[str, str]:
    """Return the types of a loaded table's source columns, keyed by original header name."""
    type_names = {sql_type: name for name, sql_type in _STORAGE_TYPES.items()}
    source_dtypes = table.dtypes[len(_LINEAGE_COLUMNS) :]
    return {
        name.removeprefix("_"): type_names[sql_type] for name, sql_type in source_dtypes
    }


def unpivot_cells(table: DataFrame) -> DataFrame:
    """Unpivot to one row per record and column, so tables of any schema can be compared."""
    types = column_types(table)
    aliases = {name: f"column_{index}" for index, name in enumerate(types)}
    renamed_df = table.toDF(*_LINEAGE_COLUMNS, *aliases.values())
    empty_df = create_local_dataframe(table.sparkSession, [], CELL_SCHEMA)

    def unpivot_by_type(column_type: str) -> DataFrame:
        names = [name for name in types if types[name] == column_type]
        cells = F.arrays_zip(
            F.lit(names).alias("column_name"),
            F.array(*(aliases[name] for name in names)).alias(f"{column_type}_value"),
        )
        cells_df = renamed_df.select(
            *_LINEAGE_COLUMNS, F.lit(column_type).alias("column_type"), F.inline(cells)
        )
        return empty_df.unionByName(cells_df, allowMissingColumns=True)

    return union_all([empty_df, *map(unpivot_by_type, dict.fromkeys(types.values()))])


def _infer_types(delivery: Delivery, stored_types: dict[str, str]) -> dict[str, str]:
    """Infer the types of the new columns and return them in header order."""
    # Include the header line, without values, so that a header-only file still adds its columns.
    named_cells = F.arrays_zip(
        F.coalesce("record.names", "added_names").alias("name"),
        F.coalesce("record.cells", F.array()).alias("cell"),
    )
    cells_df = delivery.lines.where(F.isnull("problem")).select(
        F.posexplode(named_cells)
    )
    inferred_df = (
        cells_df.select("pos", "col.*")
        .where(~F.col("name").isin(list(stored_types)))
        .groupBy("name")
        .agg(F.min("pos"), narrowest_common_type(_infer_cell_type(F.col("cell"))))
    )
    sorted_columns = sorted(
        (position, name, column_type)
        for name, position, column_type in inferred_df.collect()
    )
    return {name: column_type for _, name, column_type in sorted_columns}


def _reject_type_mismatches(
    delivery: Delivery, stored_types: dict[str, str]
) -> Delivery:
    """Reject records with a value that is incompatible with the stored type of its column."""
    non_string_types = {
        name: column_type
        for name, column_type in stored_types.items()
        if column_type != "string"
    }
    if not non_string_types:
        return delivery
    expected_types = F.map_from_arrays(
        F.lit(list(non_string_types)), F.lit(list(non_string_types.values()))
    )
    cell_types = F.transform("record.cells", _infer_cell_type)
    type_matches = F.zip_with(
        cell_types,
        "record.names",
        lambda cell_type, name: is_compatible_type(cell_type, expected_types[name]),
    )
    has_mismatch = F.array_contains(type_matches, False).eqNullSafe(True)
    column_updates = {
        "problem": F.when(F.col("is_misfit"), "value_of_another_type").otherwise(
            F.col("problem")
        ),
        "is_loaded": F.col("is_loaded") & ~F.col("is_misfit"),
    }
    flagged_df = with_column_computed_once(delivery.lines, "is_misfit", has_mismatch)
    return Delivery(flagged_df.withColumns(column_updates))


def _infer_cell_type(cell: Column) -> Column:
    return F.when(cell != "", infer_value_type(F.trim(cell), iso_dates=True))


def _cast_records(records_df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast cells to their column types. Values are already validated, so plain casts are safe."""

    def cast_column(name: str) -> Column:
        text = null_if(F.col("cells")[name], "")
        value = text.try_cast(_STORAGE_TYPES[types[name]])
        if types[name] == "timestamp":
            value = F.coalesce(parse_day_first_timestamp(F.trim(text)), value)
        return value.alias(f"_{name}" if name.startswith("_") else name)

    cell_map_df = records_df.withColumn("cells", F.map_from_arrays("names", "cells"))
    return cell_map_df.select(
        *(F.col(name).alias(f"_{name}") for name in _LINEAGE_COLUMNS),
        *map(cast_column, types),
    )
