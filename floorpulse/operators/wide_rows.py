"""The archive's wide format: a row key and one string column per leaf field of a schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    lit,
    map_keys,
    map_values,
    replace,
    to_json,
    transform,
    upper,
)
from pyspark.sql.types import ArrayType, MapType, StructType

from floorpulse.functions.keys import PREFIX_DIGITS, row_key
from floorpulse.functions.times import format_event_time, is_valid_event_time
from floorpulse.functions.values import ColumnOrName, or_blank
from floorpulse.operators.dedupe import latest_per_key
from floorpulse.operators.flatten import explode_batches, flatten_records
from floorpulse.operators.messages import last_cell, with_cells
from floorpulse.operators.reports import DELIVERY_ORDER
from floorpulse.sources.schemas import leaf_paths


def to_wide_column_name(name: str) -> str:
    """Convert a field name to its wide column name by removing underscores and lowercasing."""
    return name.replace("_", "").lower()


def cell_name(name: ColumnOrName) -> Column:
    """Normalize a tag or point name for matching against wide columns."""
    return upper(replace(name, lit("_")))


def wide_columns(schema: StructType) -> list[str]:
    """Return a schema's wide column names in depth-first order. An array is a single column."""
    return list(
        dict.fromkeys(to_wide_column_name(path[-1]) for path, _ in leaf_paths(schema))
    )


def to_wide_rows(
    records: DataFrame, schema: StructType, keep: list[str], digits: int = PREFIX_DIGITS
) -> DataFrame:
    """Pivot standardized records into `rowkey`, the schema's wide columns and the `keep` columns.

    A record's cells are its uuid, its formatted time, its points and its tags, in that order. Each
    column takes the value of the last cell with a matching name, or an empty string if there is none.
    """
    tag_names, tag_values = (
        coalesce(extract("tags"), array()) for extract in (map_keys, map_values)
    )
    names = concat(lit(["uuid", "timestamp"]), "names", tag_names)
    values = concat(array("uuid", format_event_time("ts_ms")), "values", tag_values)
    return with_cells(records, transform(names, cell_name), values).select(
        row_key(last_cell("DEVICECODE"), "ts_ms", digits=digits).alias("rowkey"),
        *[
            or_blank(last_cell(column.upper())).alias(column)
            for column in wide_columns(schema)
        ],
        *keep,
    )


def reports_to_wide_rows(batches: DataFrame, digits: int = PREFIX_DIGITS) -> DataFrame:
    """Convert machine reports to wide rows using their own schema, keeping the last delivered per row key."""
    exploded = explode_batches(batches.select("msg_id", "batch"))
    flattened = flatten_records(exploded, first_of_lists=False).filter(
        is_valid_event_time("timestamp")
    )
    keyed = flattened.withColumn(
        "rowkey", row_key("device_code", "timestamp", digits=digits)
    )

    string_cols = {}
    for field in flattened.drop(*DELIVERY_ORDER).schema:
        is_nested = isinstance(field.dataType, ArrayType | MapType)
        value = (
            to_json(field.name, {"ignoreNullFields": "false"})
            if is_nested
            else col(field.name)
        )
        string_cols[to_wide_column_name(field.name)] = value.cast("string")
    string_cols["timestamp"] = format_event_time("timestamp")
    return latest_per_key(keyed, ["rowkey"], DELIVERY_ORDER).select(
        "rowkey", *[or_blank(value).alias(name) for name, value in string_cols.items()]
    )
