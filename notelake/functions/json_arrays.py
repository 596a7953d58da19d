"""Strict parsing of JSON arrays of flat objects, where unusable elements don't affect the rest."""

import json
import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches a string, a bracket, a run of other characters, or an unterminated string to end of input.
JSON_TOKEN_PATTERN = r'"[^"\\]*(?:\\.[^"\\]*)*"|[][{}]|[^][{}"]+|".*'
MAX_INTEGER_LENGTH = len(str(-(2**63)))


def simplify_json_array(text: Column, fields: Sequence[str]) -> Column:
    """Project a JSON array's objects onto the given scalar fields; null if not a valid JSON array.

    Spark's parser rejects the whole input for one duplicate key, oversized number or deeply nested
    value. Here a duplicate key keeps its last value, and unsupported field values become null.
    """

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    def parse_json(json_text: str) -> object:
        return json.loads(
            json_text,
            parse_int=lambda digits: (
                int(digits) if len(digits) <= MAX_INTEGER_LENGTH else None
            ),
            parse_float=lambda _: None,
            parse_constant=reject_constant,
        )

    def nullify_nested_values(json_text: str) -> str:
        """Validate nested field values level by level, without recursion, and set them to null."""
        stack = [[]]
        for token in re.findall(JSON_TOKEN_PATTERN, json_text, re.DOTALL):
            if token in ("[", "{"):
                stack.append([])
            stack[-1].append(token)
            if token in ("]", "}") and len(stack) > 1:
                fragment = "".join(stack.pop())
                if len(stack) > 2:
                    parse_json(fragment)
                    fragment = " null "
                stack[-1].append(fragment)
        return "".join(map("".join, stack[:3]))

    def simplify(json_text: str) -> str | None:
        try:
            elements = parse_json(nullify_nested_values(json_text))
        except ValueError:
            return None
        if not isinstance(elements, list):
            return None
        return json.dumps(
            [isinstance(e, dict) and {f: e.get(f) for f in fields} for e in elements]
        )

    @F.arrow_udf("string")
    def simplify_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [value and simplify(value) for value in batch.to_pylist()], pa.string()
        )

    return simplify_batch(text)
