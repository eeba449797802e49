"""A non-recursive fallback JSON parser for the rare inputs that exceed Spark's depth or size limits.

It has no such limits of its own, and returns elements in the tagged format described in ``json_values``.
"""

import json
import re
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from keystride.session import add_library_to_worker_path

LEAVES = "array<struct<path array<int>, element string>>"

STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
NUMBER = r"(?>-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)"
_TOKEN = re.compile(rf"({STRING}|{NUMBER}|true|false|null|[\[\]{{}},:])|[^ \t\r\n]")
_SURROGATE = re.compile("[\ud800-\udfff]")
_CLOSER = {"[": "]", "{": "}"}


def array_elements(text: str) -> list[str | None] | None:
    """Return the elements of a JSON array, or None if ``text`` is not a valid JSON array."""
    if not (tokens := _tokenize_array(text)):
        return None
    elements, start, depth = [], 0, 0
    for index, token in enumerate(tokens[1:-1], 1):
        if token in _CLOSER:
            start = start if depth else index
            depth = depth + 1
        elif token in ("]", "}") and not (depth := depth - 1):
            elements.append("".join(map(_tag_token, tokens[start : index + 1])))
        elif not depth and token != ",":
            elements.append(_parse_scalar(token))
    return elements


def extract_array_leaves(text: str) -> list[tuple[list[int], str | None]] | None:
    """Flatten nested JSON arrays into (index path, element) pairs. Objects are returned as ``{}``."""
    if not (tokens := _tokenize_array(text)):
        return None
    leaves, path, object_depth = [], [], 0
    for token in tokens:
        if token == "{" and not object_depth:
            leaves.append((path.copy(), "{}"))
        if object_depth or token == "{":
            object_depth += (token == "{") - (token == "}")
        elif token == "[":
            path.append(0)
        elif token == "]":
            path.pop()
        elif token == ",":
            path[-1] += 1
        else:
            leaves.append((path.copy(), _parse_scalar(token)))
    return leaves


def make_arrow_udf(parser: Callable[[str], Any], result_type: str) -> Callable:
    """Wrap ``parser`` in an Arrow UDF that propagates nulls and short-circuits all-null batches."""
    add_library_to_worker_path(SparkSession.active())
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    @arrow_udf(result_type)
    def read_json(batch: pa.Array) -> pa.Array:
        if batch.null_count == len(batch):
            return pa.nulls(len(batch), arrow_type)
        return pa.array(
            [None if text is None else parser(text) for text in batch.to_pylist()],
            arrow_type,
        )

    return read_json


def _tokenize_array(text: str) -> list[str]:
    """Tokenize ``text``, returning an empty list unless it is a single valid JSON array."""
    tokens, bracket_stack, expected = [], [], "["
    for match in _TOKEN.finditer(text):
        token = match[1]
        after_open_bracket = bool(tokens) and tokens[-1] in _CLOSER
        if (
            bracket_stack
            and token == bracket_stack[-1]
            and (expected == "," or after_open_bracket)
        ):
            bracket_stack.pop()
            expected = "," if bracket_stack else "nothing"
        elif token in _CLOSER and expected in ("value", token):
            bracket_stack.append(_CLOSER[token])
            expected = "value" if token == "[" else "key"
        elif token == expected:
            expected = "key" if token == "," and bracket_stack[-1] == "}" else "value"
        elif token and expected == "key" and token[0] == '"':
            expected = ":"
        elif token and expected == "value" and token not in ("]", "}", ",", ":"):
            expected = ","
        else:
            return []
        tokens.append(token)
    return tokens if expected == "nothing" else []


def _is_number(token: str) -> bool:
    return token[0] in "-0123456789"


def _parse_scalar(token: str) -> str | None:
    if token[0] == '"':
        return "|" + _SURROGATE.sub("?", json.loads(token))
    if _is_number(token):
        return token + "|"
    return None if token == "null" else token


def _tag_token(token: str) -> str:
    if token[0] == '"':
        return '"|' + token[1:]
    return f'"{token}|"' if _is_number(token) else token
