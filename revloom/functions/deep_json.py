"""Field extraction from JSON objects that are too large or too deeply nested for Spark's built-in parser."""

import json
import re
import sys
from collections.abc import Mapping

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Matches a string literal, a bracket or brace, or a run of other characters.
_JSON_TOKEN_PATTERN = re.compile(
    r'"[^"\\]*(?:\\.[^"\\]*)*"?|[\[\]{}]|[^"\[\]{}]+', re.DOTALL
)
_ARROW_TYPES = {str: pa.string(), bool: pa.bool_()}


def extract_top_level_fields(text: Column, field_types: Mapping[str, type]) -> Column:
    """Extract the given fields into a struct, with null for any field that is missing or has the wrong type.

    The struct is null unless `text` is a single JSON object.
    """
    return_type = pa.struct(
        {name: _ARROW_TYPES[field_type] for name, field_type in field_types.items()}
    )

    def extract_fields(document: bytes | None) -> dict | None:
        if (
            parsed := _parse_top_level_object(
                (document or b"").decode(errors="replace")
            )
        ) is None:
            return None
        fields = {
            name: parsed[name]
            for name, field_type in field_types.items()
            if isinstance(parsed.get(name), field_type)
        }
        return {
            name: value.encode(errors="replace") if field_types[name] is str else value
            for name, value in fields.items()
        }

    def parse_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                extract_fields(document)
                for document in texts.cast(pa.large_binary()).to_pylist()
            ],
            return_type,
        )

    return arrow_udf(parse_batch, from_arrow_type(return_type))(text)


def _parse_top_level_object(text: str) -> dict | None:
    """Parse a JSON object, replacing nested arrays and objects with null.

    Each nesting level is validated separately, so there is no depth limit.
    """
    stack = [[]]
    try:
        for token in _JSON_TOKEN_PATTERN.findall(text):
            if token in ("[", "{"):
                stack.append([])
            stack[-1].append(token)
            if token in ("]", "}") and len(stack) > 2:
                _parse_json_tokens(stack.pop())
                stack[-1].append(" null ")
        value = _parse_json_tokens(stack[0] + stack[1]) if len(stack) == 2 else None
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _parse_json_tokens(tokens: list[str]) -> object:
    """Parse standard JSON. Numbers of any length are accepted but not converted; `int` rejects NaN and Infinity."""
    return json.loads(
        "".join(tokens), parse_int=len, parse_float=len, parse_constant=int
    )
