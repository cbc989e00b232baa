"""Helpers for temporary columns that avoid name collisions with the caller's columns."""

from pyspark.sql import Column, DataFrame

from floorpulse.operators.groups import register_module_by_value

register_module_by_value(__name__)


def unused_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that is not already in `df`, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing columns of the same names."""
    temp_name = unused_column_name(df, "fields")
    df = df.withColumn(temp_name, struct)
    return df.withColumns(
        {field: df[temp_name][field] for field in df.schema[temp_name].dataType.names}
    ).drop(temp_name)
