"""Fallback parser for the rare JSON that Spark rejects or parses lossily.

Handles duplicate keys, unpaired surrogates, and numbers, keys or nesting beyond Spark's parser
limits. Each value is returned as its original text plus a sanitized version that fits those limits
and produces the same validation result.
"""

import json
import re
import sys
from decimal import Decimal
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STRUCTURAL_TOKEN_PATTERN = re.compile(r'"(?:[^"\\]++|\\.)*+"?|[\[\]{},]', re.DOTALL)
_WHITESPACE = " \t\n\r"
_MAX_DEPTH = 100
_MAX_KEY_LENGTH = 10_000
_MAX_DIGITS = 38
_ELEMENTS_TYPE = pa.list_(pa.struct({"own_text": pa.string(), "stand_in": pa.string()}))


def read_pieces(payloads: pa.Array, split_lists: bool) -> pa.Array:
    """Parse payloads into elements, optionally splitting arrays; null or bad JSON yields null."""
    results = []
    for raw in payloads.cast(pa.large_binary()).to_pylist():
        try:
            results.append(
                raw
                and _parse_elements(raw.decode(errors="replace"), split_lists)
                or None
            )
        except ValueError:
            results.append(None)
    return pa.array(results, _ELEMENTS_TYPE)


def _parse_elements(text: str, split_lists: bool) -> list[tuple[str, str]]:
    stripped = text.strip(_WHITESPACE)
    should_split = split_lists and stripped.startswith("[") and stripped.endswith("]")
    values = _split_top_level_items(stripped[1:-1]) if should_split else [text]
    return [(value, _sanitize_json(value)) for value in values]


def _split_top_level_items(text: str) -> list[str]:
    items, start, depth = [], 0, 0
    for token in _STRUCTURAL_TOKEN_PATTERN.finditer(text):
        depth += (token[0] in "[{") - (token[0] in "]}")
        if token[0] == "," and not depth:
            items.append(text[start : token.start()])
            start = token.end()
    return [item.strip(_WHITESPACE) for item in (*items, text[start:])]


def _sanitize_json(text: str) -> str:
    """Rewrite JSON to fit parser limits. Containers nested too deeply are validated and emptied."""
    if text.count("[") + text.count("{") <= _MAX_DEPTH:
        return _serialize_value(_parse(text))
    stack, start = [[]], 0
    for token in _STRUCTURAL_TOKEN_PATTERN.finditer(text):
        stack[-1].append(text[start : token.start()])
        start = token.end()
        if token[0] in "[{":
            stack.append([])
        stack[-1].append(token[0])
        if token[0] in "]}" and len(stack) > 1:
            inner = "".join(stack.pop())
            stack[-1].append(
                inner
                if len(stack) < _MAX_DEPTH
                else _serialize_value(type(_parse(inner))())
            )
    return _serialize_value(
        _parse("".join(part for level in stack for part in level) + text[start:])
    )


def _parse(text: str) -> Any:
    return json.loads(
        text, parse_int=_number, parse_float=_number, parse_constant=_reject_constant
    )


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _number(numeral: str) -> Decimal:
    """Parse a number exactly if Spark can represent it, otherwise as the nearest finite double."""
    if len(numeral) <= _MAX_DIGITS and "e" not in numeral.lower():
        return Decimal(numeral)
    return Decimal(
        repr(max(-sys.float_info.max, min(float(numeral), sys.float_info.max)))
    )


def _serialize_value(value: Any) -> str:
    if isinstance(value, dict):
        members = {key[:_MAX_KEY_LENGTH]: member for key, member in value.items()}
        serialized = (
            f"{_serialize_value(key)}:{_serialize_value(member)}"
            for key, member in members.items()
        )
        return "{" + ",".join(serialized) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_serialize_value, value)) + "]"
    return str(value) if isinstance(value, Decimal) else json.dumps(value)
