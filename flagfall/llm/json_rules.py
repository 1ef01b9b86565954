"""Strict JSON parsing, canonical JSON (RFC 8785), and JSON Schema validation."""

import json
import math
import operator
import re
from collections.abc import Iterator, Mapping
from decimal import Decimal
from urllib.parse import unquote

from flagfall.errors import InputError

_MAX_DEPTH = 100
_TYPES = {
    "null": lambda value: value is None,
    "boolean": lambda value: isinstance(value, bool),
    "number": lambda value: type(value) in (int, float),
    "integer": lambda value: type(value) is int
    or (type(value) is float and value.is_integer()),
    "string": lambda value: isinstance(value, str),
    "array": lambda value: isinstance(value, list),
    "object": lambda value: isinstance(value, dict),
}


def _has_type(value, names: str | list[str]) -> bool:
    return any(
        _TYPES[name](value) for name in ([names] if isinstance(names, str) else names)
    )


def _all_unique(values: list) -> bool:
    return len({*map(canonical, values)}) == len(values)


def _count_matching_schemas(value, schemas: list) -> int:
    return sum(not any(iter_violations(value, schema)) for schema in schemas)


# Maps each keyword to the JSON type it applies to (None for any) and a predicate that takes the
# value being validated and the keyword's value in the schema.
_KEYWORD_VALIDATORS = {
    "type": (None, _has_type),
    "enum": (None, lambda value, choices: canonical(value) in map(canonical, choices)),
    "const": (None, lambda value, expected: canonical(value) == canonical(expected)),
    "allOf": (
        None,
        lambda value, schemas: _count_matching_schemas(value, schemas) == len(schemas),
    ),
    "anyOf": (
        None,
        lambda value, schemas: _count_matching_schemas(value, schemas) >= 1,
    ),
    "oneOf": (
        None,
        lambda value, schemas: _count_matching_schemas(value, schemas) == 1,
    ),
    "minimum": ("number", operator.ge),
    "maximum": ("number", operator.le),
    "exclusiveMinimum": ("number", operator.gt),
    "exclusiveMaximum": ("number", operator.lt),
    "minLength": ("string", lambda value, min_length: len(value) >= min_length),
    "maxLength": ("string", lambda value, max_length: len(value) <= max_length),
    "pattern": ("string", lambda value, pattern: re.search(pattern, value)),
    "minItems": ("array", lambda value, min_items: len(value) >= min_items),
    "maxItems": ("array", lambda value, max_items: len(value) <= max_items),
    "uniqueItems": ("array", lambda value, enabled: not enabled or _all_unique(value)),
}
_STRUCTURAL_KEYWORDS = {
    "$ref",
    "required",
    "properties",
    "additionalProperties",
    "items",
}
_DEFINITION_KEYWORDS = {"$defs", "definitions"}
_ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}


def _build_json_object(pairs: list[tuple]) -> dict:
    # Reject duplicate keys, since parsers disagree on which value to keep.
    if len(members := dict(pairs)) < len(pairs):
        raise ValueError("an object has a name twice")
    return members


_DECODER = json.JSONDecoder(object_pairs_hook=_build_json_object)


def parse_json(text: str):
    """Parse a JSON string. Raises `ValueError` if it is invalid or has no canonical form."""
    try:
        value = _DECODER.decode(text)
    except RecursionError as error:
        raise ValueError("nested too deeply") from error
    canonical(value).encode()
    return value


def canonical(value, depth: int = 0) -> str:
    """Serialize to canonical JSON: sorted keys, no whitespace, shortest numbers, exact integers."""
    if depth > _MAX_DEPTH:
        raise ValueError("nested too deeply")
    if isinstance(value, dict):
        names = sorted(value, key=lambda name: name.encode("utf-16-be"))
        members = (
            f"{canonical(name)}:{canonical(value[name], depth + 1)}" for name in names
        )
        return "{" + ",".join(members) + "}"
    if isinstance(value, list):
        return "[" + ",".join(canonical(item, depth + 1) for item in value) + "]"
    if isinstance(value, float):
        if not math.isfinite(value):
            raise ValueError("not a finite number")
        normalized = Decimal(repr(value + 0.0)).normalize()
        return format(
            normalized, "f" if value == 0 or 1e-6 <= abs(value) < 1e21 else "e"
        )
    return json.dumps(value, ensure_ascii=False)


def compile_schema(schema: Mapping | bool) -> dict | bool:
    """Compile a schema for `iter_violations` by resolving each `$ref` to its target subschema.

    Raises `InputError` for unsupported keywords, which `iter_violations` would silently ignore,
    and for references that are circular or do not resolve within the schema.
    """

    def compile_subschema(
        subschema: Mapping | bool, ref_stack: tuple[str, ...]
    ) -> dict | bool:
        if isinstance(subschema, bool):
            return subschema
        if (
            unsupported := subschema.keys()
            - _KEYWORD_VALIDATORS.keys()
            - _STRUCTURAL_KEYWORDS
            - _DEFINITION_KEYWORDS
            - _ANNOTATION_KEYWORDS
        ):
            names = ", ".join(sorted(unsupported))
            raise InputError(f"schema keywords that are not supported: {names}")
        return {
            keyword: compile_keyword(keyword, value, ref_stack)
            for keyword, value in subschema.items()
        }

    def compile_keyword(keyword: str, value, ref_stack: tuple[str, ...]):
        match keyword:
            case "properties":
                return {
                    name: compile_subschema(child, ref_stack)
                    for name, child in value.items()
                }
            case "additionalProperties" | "items":
                return compile_subschema(value, ref_stack)
            case "allOf" | "anyOf" | "oneOf":
                return [compile_subschema(child, ref_stack) for child in value]
            case "$ref" if value in ref_stack:
                raise InputError(f"the reference {value} is circular")
            case "$ref":
                return compile_subschema(
                    _resolve_pointer(schema, value), (*ref_stack, value)
                )
        return value

    return compile_subschema(schema, ())


def _resolve_pointer(schema: Mapping, reference: str) -> Mapping | bool:
    """Return the subschema referenced by a JSON Pointer such as `#/$defs/fare`."""
    document, *tokens = unquote(reference).split("/")
    node = schema if document == "#" else None
    for token in tokens:
        if isinstance(node, list):
            node = {str(index): item for index, item in enumerate(node)}
        name = token.replace("~1", "/").replace("~0", "~")
        node = node.get(name) if isinstance(node, Mapping) else None
    if not isinstance(node, Mapping | bool):
        raise InputError(f"the reference {reference} names no part of its schema")
    return node


def iter_violations(value, schema: Mapping | bool, path: str = "$") -> Iterator[str]:
    """Yield a message for each schema violation, giving its JSON path and the failed keyword."""
    if isinstance(schema, bool):
        yield from [] if schema else [f"{path}: not allowed"]
        return
    if "$ref" in schema:
        yield from iter_violations(value, schema["$ref"], path)
    for keyword in sorted(schema.keys() & _KEYWORD_VALIDATORS.keys()):
        json_type, is_valid = _KEYWORD_VALIDATORS[keyword]
        if (json_type is None or _has_type(value, json_type)) and not is_valid(
            value, schema[keyword]
        ):
            yield f"{path}: {keyword}"
    if isinstance(value, dict):
        for name in sorted({*schema.get("required", [])} - value.keys()):
            yield f"{path}.{name}: required"
        additional_schema = schema.get("additionalProperties", True)
        for name in sorted(value):
            property_schema = schema.get("properties", {}).get(name, additional_schema)
            yield from iter_violations(value[name], property_schema, f"{path}.{name}")
    elif isinstance(value, list):
        for index, item in enumerate(value):
            yield from iter_violations(
                item, schema.get("items", True), f"{path}[{index}]"
            )
