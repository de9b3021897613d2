"""Parse and validate a JSON Schema, so that an invalid one fails before any data is read.

Schemas are interpreted as draft 2020-12, unless ``$schema`` specifies draft 6 or 7.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import Any
from urllib.parse import unquote, urldefrag, urljoin

from platesift.functions.json_values import TYPE_NAMES

Schema = dict[str, Any] | bool

# The subset of keywords needed by the standard schemas.
BASIC_KEYWORDS = frozenset(
    "$schema title description format type properties required additionalProperties"
    " minimum maximum exclusiveMinimum minLength".split()
)

# Keywords whose subschemas apply to the value itself, to its children, or only through ``$ref``.
_IN_PLACE_APPLICATORS = "allOf anyOf oneOf not if then else dependentSchemas".split()
_CHILD_APPLICATORS = (
    "properties patternProperties additionalProperties unevaluatedProperties propertyNames"
    " prefixItems items contains unevaluatedItems"
).split()
_DEFINITION_KEYWORDS = ["$defs", "definitions"]
_LIST_VALUED_KEYWORDS = "allOf anyOf oneOf prefixItems"
_MAP_VALUED_KEYWORDS = "properties patternProperties dependentSchemas $defs definitions"

# Ignoring these like unknown keywords would accept records the schema author meant to reject.
_UNSUPPORTED_KEYWORDS = (
    "$dynamicRef",
    "$recursiveRef",
    "dependencies",
    "additionalItems",
)

_LEGACY_DRAFT_PATTERN = re.compile(r"json-schema\.org/draft-0[67]/")
_POST_DRAFT_7_KEYWORDS = (
    "dependentRequired dependentSchemas maxContains minContains prefixItems unevaluatedItems"
    " unevaluatedProperties"
).split()

_ROOT_URI = "file:///schema.json"


class SchemaError(ValueError):
    """Raised when a schema is malformed JSON, is invalid, or uses an unsupported feature."""


def _is_number(value: Any) -> bool:
    return isinstance(value, (int, Decimal)) and not isinstance(value, bool)


def _is_count(value: Any) -> bool:
    return _is_number(value) and value >= 0 and value == int(value)


def _is_unique_string_list(value: Any) -> bool:
    return (
        isinstance(value, list)
        and all(isinstance(name, str) for name in value)
        and len(set(value)) == len(value)
    )


def _is_valid_type_spec(value: Any) -> bool:
    names = [value] if isinstance(value, str) else value
    return (
        _is_unique_string_list(names)
        and bool(names)
        and all(name in TYPE_NAMES for name in names)
    )


# Maps each keyword to a validator for its value.
_KEYWORD_VALIDATORS: dict[str, Callable[[Any], bool]] = {
    keyword: validator
    for keywords, validator in {
        "type": _is_valid_type_spec,
        "required": _is_unique_string_list,
        "minimum maximum exclusiveMinimum exclusiveMaximum": _is_number,
        "multipleOf": lambda value: _is_number(value) and value > 0,
        "minLength maxLength minItems maxItems minContains maxContains": _is_count,
        "minProperties maxProperties": _is_count,
        "dependentRequired": lambda value: (
            isinstance(value, dict) and all(map(_is_unique_string_list, value.values()))
        ),
        "$schema $id $ref $anchor $comment title description format pattern": lambda value: (
            isinstance(value, str)
        ),
        "uniqueItems": lambda value: isinstance(value, bool),
        "enum": lambda value: isinstance(value, list),
        _LIST_VALUED_KEYWORDS: lambda value: isinstance(value, list) and bool(value),
        _MAP_VALUED_KEYWORDS: lambda value: isinstance(value, dict),
    }.items()
    for keyword in keywords.split()
}


class SchemaDocument:
    """A validated schema with every ``$ref`` resolved. External references are never fetched."""

    def __init__(self, text: str) -> None:
        try:
            self.root: Schema = json.loads(
                text, parse_float=Decimal, parse_constant=_reject_json_constant
            )
        except (ValueError, RecursionError) as error:
            raise SchemaError(f"not JSON: {error}") from error
        self._objects: list[dict[str, Any]] = []
        self._base_of: dict[int, str] = {}
        self._named: dict[str, Schema] = {_ROOT_URI: self.root}
        self._as_written: dict[int, dict[str, Any]] = {}
        draft = self.root.get("$schema") if isinstance(self.root, dict) else None
        self._is_older = _LEGACY_DRAFT_PATTERN.search(str(draft)) is not None
        self._visit(self.root, _ROOT_URI)
        # Resolving a $ref can discover more schemas, so the list grows during iteration.
        for schema in self._objects:
            if "$ref" in schema and self._leads_back(self.target(schema)):
                raise SchemaError(
                    "a $ref leads back to itself without entering a field or an item"
                )

    @classmethod
    def of(cls, schema: Schema) -> SchemaDocument:
        return cls(json.dumps(schema))

    @property
    def patterns(self) -> list[str]:
        """All regular expressions in the document."""
        patterns = [
            schema["pattern"] for schema in self._objects if "pattern" in schema
        ]
        return patterns + [
            p for schema in self._objects for p in schema.get("patternProperties", ())
        ]

    def require_basic(self) -> None:
        """Raise :class:`SchemaError` unless the document uses only :data:`BASIC_KEYWORDS`."""
        for schema in self._objects:
            extra_keywords = sorted(
                self._as_written.get(id(schema), schema).keys() - BASIC_KEYWORDS
            )
            if extra_keywords:
                raise SchemaError(f"{extra_keywords[0]} is not a basic keyword")
            if not isinstance(schema.get("additionalProperties", True), bool):
                raise SchemaError(
                    "additionalProperties must be true or false in a basic schema"
                )

    def target(self, schema: dict[str, Any]) -> Schema:
        """Resolve ``schema['$ref']`` by JSON Pointer, ``$anchor`` or ``$id``."""
        ref_uri, fragment = urldefrag(schema["$ref"])
        base_uri = urljoin(self._base_of[id(schema)], ref_uri)
        try:
            if fragment and not fragment.startswith("/"):
                return self._named[f"{base_uri}#{fragment}"]
            node: Any = self._named[base_uri]
            for token in unquote(fragment).split("/")[1:]:
                name = token.replace("~1", "/").replace("~0", "~")
                node = self._as_written.get(id(node), node)
                node = node[int(name) if isinstance(node, list) else name]
        except (LookupError, TypeError, ValueError) as error:
            raise SchemaError(
                f"$ref {schema['$ref']} leads nowhere in this document"
            ) from error
        self._visit(node, base_uri)
        return node

    def repetition(self, start_schema: Schema) -> float:
        """Return the average number of occurrences per subschema if every ``$ref`` is inlined.

        The result is infinite for a recursive schema.
        """
        sizes: dict[int, float] = {}

        def get_inlined_size(schema: Schema) -> float:
            if isinstance(schema, bool):
                return 0
            if id(schema) not in sizes:
                sizes[id(schema)] = math.inf
                ref_targets = [self.target(schema)] if "$ref" in schema else []
                subschemas = [
                    *ref_targets,
                    *_subschemas(schema, _IN_PLACE_APPLICATORS + _CHILD_APPLICATORS),
                ]
                sizes[id(schema)] = 1.0 + sum(map(get_inlined_size, subschemas))
            return sizes[id(schema)]

        return get_inlined_size(start_schema) / max(len(sizes), 1)

    def _leads_back(self, start_schema: Schema) -> bool:
        visited: set[int] = set()
        stack = [start_schema]
        while stack:
            schema = stack.pop()
            if isinstance(schema, dict):
                ref_targets = [self.target(schema)] if "$ref" in schema else []
                subschemas = [*ref_targets, *_subschemas(schema, _IN_PLACE_APPLICATORS)]
                stack += [
                    subschema
                    for subschema in subschemas
                    if id(subschema) not in visited
                ]
                visited.update(map(id, subschemas))
        return id(start_schema) in visited

    def _visit(self, schema: Any, base_uri: str) -> None:
        if isinstance(schema, bool) or id(schema) in self._base_of:
            return
        if not isinstance(schema, dict):
            raise SchemaError(
                f"a schema must be an object or a boolean, not {schema!r}"
            )
        if self._is_older:
            self._as_written[id(schema)] = dict(schema)
            _upgrade_legacy_schema(schema)
        for keyword, value in schema.items():
            if keyword in _UNSUPPORTED_KEYWORDS:
                raise SchemaError(f"{keyword} is not supported")
            if keyword in _KEYWORD_VALIDATORS and not _KEYWORD_VALIDATORS[keyword](
                value
            ):
                raise SchemaError(f"{keyword} cannot be {value!r}")
        if "$id" in schema:
            base_uri = urldefrag(urljoin(base_uri, schema["$id"])).url
            self._named.setdefault(base_uri, schema)
        if "$anchor" in schema:
            self._named[f"{base_uri}#{schema['$anchor']}"] = schema
        self._base_of[id(schema)] = base_uri
        self._objects.append(schema)
        for subschema in _subschemas(
            schema, _IN_PLACE_APPLICATORS + _CHILD_APPLICATORS + _DEFINITION_KEYWORDS
        ):
            self._visit(subschema, base_uri)


def _upgrade_legacy_schema(schema: dict[str, Any]) -> None:
    """Convert a single draft 6 or 7 schema object to 2020-12 keywords, in place."""
    ref_siblings = schema.keys() - {"$ref", "definitions"} if "$ref" in schema else ()
    for ignored_keyword in (*ref_siblings, *_POST_DRAFT_7_KEYWORDS):
        schema.pop(ignored_keyword, None)
    additional_items = schema.pop("additionalItems", True)
    if isinstance(schema.get("items"), list):
        if schema["items"]:
            schema["prefixItems"] = schema["items"]
        schema["items"] = additional_items
    if isinstance(schema.get("dependencies"), dict):
        for name, dependency in schema.pop("dependencies").items():
            keyword = (
                "dependentRequired"
                if isinstance(dependency, list)
                else "dependentSchemas"
            )
            schema.setdefault(keyword, {})[name] = dependency


def _subschemas(schema: dict[str, Any], keywords: list[str]) -> Iterator[Any]:
    for keyword in sorted(schema.keys() & keywords):
        if keyword in _MAP_VALUED_KEYWORDS.split():
            yield from schema[keyword].values()
        elif keyword in _LIST_VALUED_KEYWORDS.split():
            yield from schema[keyword]
        else:
            yield schema[keyword]


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not a JSON value")
