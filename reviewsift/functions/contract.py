"""Record contracts: a JSON Schema subset compiled into Spark column rules.

A contract is a small configuration document, so it is parsed on the driver
and turned into boolean ``Column`` expressions; the lines themselves are only
ever checked inside Spark tasks.

Supported keywords: ``$schema``, ``title``, ``description``, ``type``,
``additionalProperties``, ``properties``, ``required``, ``exclusiveMinimum``,
``minimum``, ``maximum``, ``minLength`` and ``format``.  Any other keyword
makes the document unusable, so a contract can never be half-enforced.
``format`` is accepted but has no effect; ``publishedAt`` has its own
timestamp rule.  A caller may allow ``maxLength`` and ``multipleOf`` as well.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from decimal import Decimal

SUPPORTED_KEYWORDS = frozenset({
    "$schema", "title", "description", "type", "additionalProperties", "properties",
    "required", "exclusiveMinimum", "minimum", "maximum", "minLength", "format",
})
MORE_KEYWORDS = SUPPORTED_KEYWORDS | {"maxLength", "multipleOf"}

JSON_TYPES = frozenset({"integer", "number", "string", "boolean", "object", "array", "null"})


class ContractError(ValueError):
    """The contract document does not parse or uses an unsupported keyword."""


@dataclass(frozen=True)
class FieldRule:
    name: str
    types: tuple[str, ...] = ()
    exclusive_minimum: float | None = None
    minimum: float | None = None
    maximum: float | None = None
    min_length: int | None = None
    nested: "ObjectRule | None" = None
    max_length: int | None = None
    multiple_of: Decimal | None = None


@dataclass(frozen=True)
class ObjectRule:
    """Rules for an object; ``extra_values`` judges the value of every key that is not listed."""

    properties: tuple[FieldRule, ...] = ()
    required: tuple[str, ...] = ()
    additional_properties: bool = True
    extra_values: FieldRule | None = None

    def field_names(self) -> list[str]:
        return [p.name for p in self.properties]


def unsupported_keywords(schema: object, path: str = "$", supported: frozenset[str] = SUPPORTED_KEYWORDS) -> list[str]:
    """Paths of keywords outside the supported set, at any depth."""
    if not isinstance(schema, dict):
        return []
    found: list[str] = []
    for key, value in schema.items():
        if key not in supported:
            found.append(f"{path}.{key}")
            continue
        if key == "properties":
            if not isinstance(value, dict):
                found.append(f"{path}.properties")
                continue
            for name, sub in value.items():
                found.extend(unsupported_keywords(sub, f"{path}.properties.{name}", supported))
        elif key == "additionalProperties" and isinstance(value, dict):
            found.extend(unsupported_keywords(value, f"{path}.additionalProperties", supported))
    return found


def check_document(body: str | None, supported: frozenset[str] = SUPPORTED_KEYWORDS) -> tuple[bool, list[str] | None]:
    """(usable, top-level required names) for one contract document."""
    try:
        doc = json.loads(body) if body is not None else None
    except (TypeError, ValueError):
        return False, None
    if not isinstance(doc, dict) or unsupported_keywords(doc, supported=supported):
        return False, None
    required = doc.get("required", [])
    if not isinstance(required, list) or not all(isinstance(n, str) for n in required):
        return False, None
    return True, list(required)


def _number(value: object, keyword: str) -> float | None:
    if value is None:
        return None
    if isinstance(value, bool) or not isinstance(value, (int, float)):
        raise ContractError(f"{keyword} must be a number")
    return value


def _types(declared: object, name: str) -> tuple[str, ...]:
    """The JSON types a property may have; none declared means any."""
    if declared is None:
        return ()
    types = declared if isinstance(declared, list) else [declared]
    if not types or not all(isinstance(t, str) and t in JSON_TYPES for t in types):
        raise ContractError(f"property {name!r} has unsupported type {declared!r}")
    return tuple(types)


def _length(value: object, keyword: str) -> int | None:
    if value is not None and (isinstance(value, bool) or not isinstance(value, int)):
        raise ContractError(f"{keyword} must be an integer")
    return value


def _field_rule(name: str, schema: object) -> FieldRule:
    if not isinstance(schema, dict):
        raise ContractError(f"property {name!r} must be an object")
    multiple_of = _number(schema.get("multipleOf"), "multipleOf")
    if multiple_of is not None and multiple_of <= 0:
        raise ContractError("multipleOf must be above 0")
    return FieldRule(
        name=name,
        types=_types(schema.get("type"), name),
        exclusive_minimum=_number(schema.get("exclusiveMinimum"), "exclusiveMinimum"),
        minimum=_number(schema.get("minimum"), "minimum"),
        maximum=_number(schema.get("maximum"), "maximum"),
        min_length=_length(schema.get("minLength"), "minLength"),
        nested=_object_rule(schema) if schema.keys() & {"properties", "required", "additionalProperties"} else None,
        max_length=_length(schema.get("maxLength"), "maxLength"),
        multiple_of=None if multiple_of is None else Decimal(str(multiple_of)),
    )


def _object_rule(schema: dict) -> ObjectRule:
    additional = schema.get("additionalProperties", True)
    if not isinstance(additional, (bool, dict)):
        raise ContractError("additionalProperties must be true, false or a schema")
    return ObjectRule(
        properties=tuple(_field_rule(name, sub) for name, sub in schema.get("properties", {}).items()),
        required=tuple(schema.get("required", [])),
        additional_properties=additional is not False,
        extra_values=_field_rule("additionalProperties", additional) if isinstance(additional, dict) else None,
    )


def compile_contract(body: str, supported: frozenset[str] = SUPPORTED_KEYWORDS) -> ObjectRule:
    """Parse and check a contract document; raise before any line is read."""
    usable, _ = check_document(body, supported)
    if not usable:
        raise ContractError("contract document is malformed or uses unsupported keywords")
    doc = json.loads(body)
    if doc.get("type", "object") != "object":
        raise ContractError("a record contract must describe an object")
    return _object_rule(doc)
