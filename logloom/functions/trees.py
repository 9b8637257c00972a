"""Parse JSON into Python values for the few jobs that must traverse payloads to any depth.

Spark expressions cannot recurse, so these helpers run inside tasks. All of them are iterative.
"""

import json
import re
import sys
from collections.abc import Iterator
from decimal import Decimal

from pyspark import cloudpickle

from logloom.functions.nodes import MAX_EXPONENT

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Numbers are stored as bytes to preserve their exact source text.
JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    bytes: "number",
    bool: "boolean",
    type(None): "null",
}

_SPACE = re.compile(r"[ \t\n\r]*")


def _raise_invalid_json(text: str) -> None:
    raise ValueError(f"Not standard JSON: {text!r}")


def _tokens(decoder: json.JSONDecoder, text: str) -> Iterator[tuple[str, object]]:
    """Yield `(char, None)` for brackets, commas and colons, and `(type, value)` for scalars."""
    position = 0
    while (position := _SPACE.match(text, position).end()) < len(text):
        if text[position] in "[]{},:":
            yield text[position], None
            position += 1
        else:
            value, position = decoder.raw_decode(text, position)
            yield JSON_TYPES[type(value)], value


def _parse_iteratively(decoder: json.JSONDecoder, text: str) -> object:
    """Parse JSON that is nested too deeply for the standard decoder, using an explicit stack."""
    stack = [[]]
    expected = "value"
    key = None
    just_opened = False
    for token, value in _tokens(decoder, text):
        in_object = type(stack[-1]) is dict
        if (
            token == ("}" if in_object else "]")
            and (expected == "," or just_opened)
            and len(stack) > 1
        ):
            stack.pop()
            expected = ","
        elif expected == "value" and token not in "]},:":
            value = {"[": [], "{": {}}.get(token, value)
            stack[-1].update({key: value}) if in_object else stack[-1].append(value)
            stack += [value] if token in "[{" else []
            expected = {"[": "value", "{": "string"}.get(token, ",")
        elif token == expected and len(stack) > 1:
            key = value if expected == "string" else key
            expected = {
                "string": ":",
                ",": "string" if in_object else "value",
                ":": "value",
            }[expected]
        else:
            _raise_invalid_json(token)
        just_opened = token in "[{"
    return (
        stack[0][0]
        if len(stack) == 1 and expected == ","
        else _raise_invalid_json(text[-1:])
    )


def parse_all(texts: list[str | None]) -> Iterator[object]:
    """Parse each JSON string, yielding None for null input, invalid JSON and JSON null."""
    decoder = json.JSONDecoder(
        parse_int=str.encode, parse_float=str.encode, parse_constant=_raise_invalid_json
    )
    for text in texts:
        try:
            try:
                yield decoder.decode(text or "")
            except RecursionError:
                yield _parse_iteratively(decoder, text)
        except ValueError:
            yield None


def replace_lone_surrogates(text: str) -> str:
    """Replace each unpaired surrogate with '?', matching Spark's behavior."""
    return text if text.isascii() else text.encode(errors="replace").decode()


def to_pointer_segment(key: str) -> str:
    """Escape a key as a JSON Pointer segment."""
    return replace_lone_surrogates(key).replace("~", "~0").replace("/", "~1")


def to_cell(value: object) -> str | None:
    """Convert a scalar to text, exactly matching `nodes.cell`."""
    match value:
        case str():
            return replace_lone_surrogates(value)
        case bool():
            return str(value).lower()
        case bytes() if value.isdigit():
            return value.decode()
        case bytes():
            raw_number = value.decode()
            if abs(float(raw_number.lower().partition("e")[2] or 0)) > MAX_EXPONENT:
                return raw_number
            expanded = f"{Decimal(raw_number) or Decimal(0):f}"
            return expanded.rstrip("0").rstrip(".") if "." in expanded else expanded
    return None


def extract_strings(value: object) -> set[str]:
    """Extract the distinct string values at any depth, excluding keys."""
    strings, stack = set(), [value]
    while stack:
        match stack.pop():
            case str(text):
                strings.add(replace_lone_surrogates(text))
            case dict(members):
                stack += members.values()
            case list(elements):
                stack += elements
    return strings
