"""Flatten JSON strings whose schema is not known in advance.

Spark's JSON functions need a fixed depth and lose key order and number formatting, so each
message is traversed by a small Arrow UDF. No shuffle is involved.
"""

import json
import re
from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, explode, try_validate_utf8

from floorpulse.operators.groups import register_module_by_value

register_module_by_value(__name__)

# Decode objects as tuples of key-value pairs and numbers as bytes to preserve key order and number formatting.
RAW_DECODER_OPTIONS = {
    "object_pairs_hook": tuple,
    "parse_int": str.encode,
    "parse_float": str.encode,
}

STRING_OR_BRACKET = re.compile(r'("(?:[^"\\]|\\.)*+"?|[][{}])', re.DOTALL)


def extract_json_leaves(
    column: Column | str, names: Collection[str] | None = None
) -> Column:
    """Extract JSON leaves into a map from unqualified name to string value.

    Returns null unless the input is an object or an array that starts with one. Non-empty objects
    are flattened recursively, including those encoded in a string or at the start of an array; the
    rest of such an array is ignored. Null leaves are omitted, and the last value is kept if leaf
    names collide. Numbers keep their original formatting and other arrays become compact JSON. If
    `names` is given, only those leaves are returned.
    """

    def flatten_batch(texts: pa.Array) -> pa.Array:
        decoder = json.JSONDecoder(**RAW_DECODER_OPTIONS, parse_constant=int)
        leaves = [_extract_leaves(text, decoder, names) for text in texts.to_pylist()]
        return pa.array(leaves, pa.map_(pa.string(), pa.string()))

    # Mark the UDF nondeterministic so the optimizer doesn't duplicate it in every filter on its result.
    return arrow_udf(flatten_batch, "map<string,string>").asNondeterministic()(
        try_validate_utf8(column)
    )


def flatten_json(messages: DataFrame, column: str = "body") -> DataFrame:
    """Explode each message into one row per leaf, with the other columns, `leaf_name` and `leaf_text`."""
    other_columns = [name for name in messages.columns if name != column]
    parsed = messages.withColumn(column, extract_json_leaves(column))
    return parsed.select(
        *other_columns, explode(column).alias("leaf_name", "leaf_text")
    )


def _extract_leaves(
    text: str | None, decoder: json.JSONDecoder, names: Collection[str] | None
) -> dict[bytes, bytes] | None:
    document = _parse(text or "", decoder)
    if isinstance(document, list) and document:
        document = document[0]
    if not isinstance(document, tuple):
        return None
    leaves = {}
    stack = list(reversed(document))
    while stack:
        name, value = stack.pop()
        nested = value
        if isinstance(value, str) and "{" in value:
            nested = _parse(value, decoder)
        elif isinstance(value, list) and value:
            nested = value[0]
        if isinstance(nested, tuple) and nested:
            stack.extend(reversed(nested))
        elif value is not None and (names is None or name in names):
            leaf = value if isinstance(value, str) else _to_compact_json(value)
            leaves[name.encode(errors="replace")] = leaf.encode(errors="replace")
    return leaves


def _parse(text: str, decoder: json.JSONDecoder):
    """Parse JSON, returning None if it is invalid. NaN and Infinity are rejected by `parse_constant=int`."""
    try:
        return decoder.decode(text)
    except ValueError:
        return None
    except RecursionError:
        return _parse_iteratively(text)


def _parse_iteratively(text: str):
    """Parse JSON of any depth by decoding each container separately, with NaN placeholders for nested ones."""
    placeholder_values: list = []
    decoder = json.JSONDecoder(
        **RAW_DECODER_OPTIONS, parse_constant=lambda _: placeholder_values.pop()
    )
    stack: list[tuple[list[str], list]] = [([], [])]

    def close_container():
        tokens, children = stack.pop()
        placeholder_values[:] = reversed(children)
        return decoder.decode("".join(tokens))

    try:
        for token in STRING_OR_BRACKET.split(text):
            if token in ("[", "{"):
                stack.append(([], []))
            stack[-1][0].append(token)
            if token in ("]", "}"):
                value = close_container()
                stack[-1][0].append(" NaN ")
                stack[-1][1].append(value)
        return close_container()
    except (ValueError, IndexError):
        return None


def _to_compact_json(value) -> str:
    """Serialize a value to JSON without whitespace. Bytes on the stack are already serialized tokens."""
    stack, output = [value], []
    while stack:
        value = stack.pop()
        if isinstance(value, list):
            items = [token for item in value for token in (b",", item)]
            stack += reversed([b"[", *items[1:], b"]"])
        elif isinstance(value, tuple):
            members = [
                token for name, item in value for token in (b",", name, b":", item)
            ]
            stack += reversed([b"{", *members[1:], b"}"])
        else:
            is_serialized = isinstance(value, bytes)
            output.append(
                value.decode()
                if is_serialized
                else json.dumps(value, ensure_ascii=False)
            )
    return "".join(output)
