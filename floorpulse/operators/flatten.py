"""Schema-driven flattening of nested records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, get, posexplode
from pyspark.sql.types import ArrayType, StructType

from floorpulse.sources.schemas import leaf_paths


def explode_batches(batches: DataFrame, column: str = "batch") -> DataFrame:
    """Explode an array of structs into rows with the other columns, `position` and the struct's fields.

    Positions are 1-based. Null and empty batches produce no rows.
    """
    other_columns = [name for name in batches.columns if name != column]
    exploded = batches.select(
        *other_columns, posexplode(column).alias("_index", "_element")
    )
    return exploded.select(
        *other_columns, (col("_index") + 1).alias("position"), "_element.*"
    )


def flatten_records(records: DataFrame, first_of_lists: bool = True) -> DataFrame:
    """Flatten each leaf field into a top-level column with its unqualified name and original type.

    An array of structs contributes the leaves of its first element, or stays a single column if
    `first_of_lists` is False. If leaf names collide, the last one in the schema is kept.
    """
    leaves = leaf_columns(records.schema, first_of_lists=first_of_lists)
    return records.select(*leaves.values())


def leaf_columns(
    schema: StructType, parent: Column | None = None, first_of_lists: bool = True
) -> dict[str, Column]:
    """Return the leaf columns of a table, or of the struct column `parent`, keyed by unqualified name."""
    leaves = {}
    for path, data_type in leaf_paths(schema):
        leaf = parent
        for name in path:
            leaf = col(f"`{name}`") if leaf is None else leaf[name].alias(name)
        is_struct_array = isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, StructType
        )
        if is_struct_array and first_of_lists:
            leaves.update(leaf_columns(data_type.elementType, get(leaf, 0)))
        else:
            leaves[path[-1]] = leaf
    return leaves
