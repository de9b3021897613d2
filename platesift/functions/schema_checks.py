"""Compile a JSON Schema into Spark SQL predicates over a parsed record, one per rule."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from decimal import Decimal
from itertools import count
from typing import Any, NamedTuple

from platesift.functions.json_numbers import DECIMAL_DIGITS
from platesift.functions.json_values import JsonValue
from platesift.functions.schema_document import Schema, SchemaDocument
from platesift.functions.sql_text import all_of, any_of, quote

_BOUNDS = {
    "minimum": ">=",
    "maximum": "<=",
    "exclusiveMinimum": ">",
    "exclusiveMaximum": "<",
}
_OPENING_BRACKET = r"[\[{]"
# A $ref is inlined unless its subschemas would appear more than this many times on average.
_MAX_INLINE_EXPANSION = 3


class Check(NamedTuple):
    """A validation rule: its field, schema keyword, and a SQL predicate that is true if it passes."""

    field: str
    keyword: str
    passes: str


@dataclass(frozen=True)
class _JsonLocation:
    """A JSON value and its path within the record."""

    value: JsonValue
    path: tuple[str, ...] = ()
    prepared: Mapping[str, JsonValue] = field(default_factory=dict)

    def check(self, keyword: str, predicate: str, *subpath: str) -> Check:
        return Check(".".join(self.path + subpath) or "$", keyword, predicate)

    def member(self, name: str) -> _JsonLocation:
        child = self.child(f"{self.value.members}[{quote(name)}]", name)
        return replace(child, value=self.prepared.get(name, child.value))

    def child(self, variant: str, name: str = "*") -> _JsonLocation:
        return _JsonLocation(JsonValue.of(variant), (*self.path, name))

    def has(self, name: str) -> str:
        value = self.member(name).value
        return f"{value.spark_type if name in self.prepared else value.variant} IS NOT NULL"


def build_schema_checks(
    document: SchemaDocument,
    fields_column: str,
    extracted_fields: Mapping[str, JsonValue] | None = None,
) -> list[Check]:
    """Build the schema checks for the object in a non-null ``map<string, variant>`` column.

    ``extracted_fields`` holds any of its values that have already been extracted into columns.
    """
    value = replace(
        JsonValue.of(f"to_variant_object({fields_column})"), members=fields_column
    )
    root = _JsonLocation(value, prepared=extracted_fields or {})
    return list(_InlineSchemaCompiler(document, count()).checks(document.root, root))


def to_java_pattern(pattern: str) -> str:
    """Convert a schema regex to a Unicode-aware Java regex, translating Python-specific syntax."""
    translations = {r"\Z": r"\z", "(?P<": "(?<"}
    return "(?Ud)" + re.sub(
        r"\\.|\(\?P<", lambda match: translations.get(match[0], match[0]), pattern
    )


class _InlineSchemaCompiler:
    """Compiles a schema to SQL by inlining each subschema wherever it applies."""

    def __init__(self, document: SchemaDocument, variable_ids: Iterator[int]) -> None:
        self._document = document
        self._numbers = variable_ids

    def checks(self, schema: Schema, location: _JsonLocation) -> Iterator[Check]:
        if isinstance(schema, bool):
            if not schema:
                yield location.check("false", "false")
            return
        yield from _generic_checks(schema, location)
        yield from self._of_combinations(schema, location)
        for type_name, checks in (
            ("number", _number_checks(schema, location)),
            ("string", _string_checks(schema, location)),
            ("object", self._of_named_members(schema, location)),
            ("object", self._of_all_members(schema, location)),
            ("array", self._of_items(schema, location)),
        ):
            yield from _guard_checks(location.value.has_type(type_name), checks)

    def _holds(self, schema: Schema, location: _JsonLocation) -> str:
        return all_of(check.passes for check in self.checks(schema, location))

    def _child_checks(self, schema: Schema, child: _JsonLocation) -> Iterator[Check]:
        return self.checks(schema, child)

    def _child_holds(self, schema: Schema, child: _JsonLocation) -> str:
        return all_of(check.passes for check in self._child_checks(schema, child))

    def _linked(self, target: Schema, location: _JsonLocation) -> Iterator[Check]:
        if self._document.repetition(target) > _MAX_INLINE_EXPANSION:
            compiler = _RecursiveSchemaCompiler(self._document, self._numbers)
            yield location.check("$ref", compiler.holds(target, location.value))
        else:
            yield from self.checks(target, location)

    def _variables(self, *names: str) -> list[str]:
        suffix = next(self._numbers)
        return [f"{name}{suffix}" for name in names]

    def _of_combinations(
        self, schema: dict[str, Any], location: _JsonLocation
    ) -> Iterator[Check]:
        if "$ref" in schema:
            yield from self._linked(self._document.target(schema), location)
        for condition, subschema in self._demanded(schema, location):
            yield from _guard_checks(condition, self.checks(subschema, location))
        if "anyOf" in schema:
            yield location.check(
                "anyOf",
                any_of(
                    self._holds(subschema, location) for subschema in schema["anyOf"]
                ),
            )
        if "oneOf" in schema:
            predicates = ", ".join(
                self._holds(subschema, location) for subschema in schema["oneOf"]
            )
            yield location.check(
                "oneOf", f"size(array_remove(array({predicates}), false)) = 1"
            )
        if "not" in schema:
            yield location.check("not", f"NOT {self._holds(schema['not'], location)}")

    def _demanded(
        self, schema: dict[str, Any], location: _JsonLocation
    ) -> Iterator[tuple[str, Schema]]:
        """Yield additional subschemas the value must satisfy, each with its SQL guard condition."""
        for subschema in schema.get("allOf", ()):
            yield "true", subschema
        if "if" in schema:
            condition = self._holds(schema["if"], location)
            yield condition, schema.get("then", True)
            yield f"NOT {condition}", schema.get("else", True)
        for name, subschema in schema.get("dependentSchemas", {}).items():
            yield location.has(name), subschema

    def _in_force(
        self, schema: Schema, location: _JsonLocation
    ) -> Iterator[tuple[str, dict[str, Any]]]:
        """Yield the schema and its in-place subschemas, each with its SQL guard condition."""
        if isinstance(schema, bool):
            return
        yield "true", schema
        optional = [
            *schema.get("anyOf", ()),
            *schema.get("oneOf", ()),
            schema.get("if", True),
        ]
        branches = [
            (self._holds(subschema, location), subschema) for subschema in optional
        ]
        branches += self._demanded(schema, location)
        if "$ref" in schema:
            branches.append(("true", self._document.target(schema)))
        for outer_condition, subschema in branches:
            for inner_condition, nested_schema in self._in_force(subschema, location):
                yield all_of([outer_condition, inner_condition]), nested_schema

    def _of_named_members(
        self, schema: dict[str, Any], location: _JsonLocation
    ) -> Iterator[Check]:
        for name, subschema in schema.get("properties", {}).items():
            yield from _guard_checks(
                location.has(name), self._child_checks(subschema, location.member(name))
            )
        for name in schema.get("required", ()):
            yield location.check("required", location.has(name), name)
        for trigger, names in schema.get("dependentRequired", {}).items():
            required_checks = (
                location.check("dependentRequired", location.has(name), name)
                for name in names
            )
            yield from _guard_checks(location.has(trigger), required_checks)

    def _of_all_members(
        self, schema: dict[str, Any], location: _JsonLocation
    ) -> Iterator[Check]:
        members = location.value.members
        key, member = self._variables("key", "member")

        def check_all_members(
            keyword: str, is_exempt: str, predicate: str | None = None
        ) -> Check:
            predicate = predicate or member_satisfies(schema[keyword])
            invalid_members = f"map_filter({members}, ({key}, {member}) -> NOT {any_of([is_exempt, predicate])})"
            return location.check(keyword, f"size({invalid_members}) = 0")

        def member_satisfies(subschema: Schema) -> str:
            return self._child_holds(subschema, location.child(member))

        yield from _size_checks(schema, location, "Properties", f"size({members})")
        for pattern, subschema in schema.get("patternProperties", {}).items():
            yield check_all_members(
                "patternProperties",
                f"NOT {_matches(key, pattern)}",
                member_satisfies(subschema),
            )
        if (
            schema.get("additionalProperties") is False
            and "patternProperties" not in schema
        ):
            # Avoid scanning keys in the common case: compare the map size to the declared keys present.
            presence_flags = ", ".join(
                ["false", *map(location.has, schema.get("properties", ()))]
            )
            declared_count = f"size(array_remove(array({presence_flags}), false))"
            yield location.check(
                "additionalProperties", f"size({members}) = {declared_count}"
            )
        elif schema.get("additionalProperties", True) is not True:
            yield check_all_members(
                "additionalProperties", _is_declared_property(schema, key)
            )
        if "unevaluatedProperties" in schema:
            evaluated_conditions = (
                (
                    condition
                    if "additionalProperties" in subschema
                    or (
                        "unevaluatedProperties" in subschema and subschema is not schema
                    )
                    else all_of([condition, _is_declared_property(subschema, key)])
                )
                for condition, subschema in self._in_force(schema, location)
            )
            yield check_all_members(
                "unevaluatedProperties", any_of(evaluated_conditions)
            )
        if "propertyNames" in schema:
            key_location = location.child(f"CAST({key} AS variant)")
            predicate = _InlineSchemaCompiler(self._document, self._numbers)._holds(
                schema["propertyNames"], key_location
            )
            yield check_all_members("propertyNames", "false", predicate)

    def _of_items(
        self, schema: dict[str, Any], location: _JsonLocation
    ) -> Iterator[Check]:
        items = location.value.items
        item, index = self._variables("item", "index")

        def count_matching(predicate: str) -> str:
            return f"size(filter({items}, ({item}, {index}) -> {predicate}))"

        def check_all_items(keyword: str, is_exempt: str) -> Check:
            predicate = self._child_holds(schema[keyword], location.child(item))
            return location.check(
                keyword,
                count_matching(f"NOT {any_of([is_exempt, predicate])}") + " = 0",
            )

        def is_prefix_item(subschema: dict[str, Any]) -> str:
            return f"{index} < {len(subschema.get('prefixItems', ()))}"

        def matches_contains(subschema: dict[str, Any]) -> str:
            return self._child_holds(
                subschema.get("contains", False), location.child(item)
            )

        yield from _size_checks(schema, location, "Items", f"size({items})")
        for position, subschema in enumerate(schema.get("prefixItems", ())):
            child = location.child(f"get({items}, {position})", str(position))
            checks = self._child_checks(subschema, child)
            yield from _guard_checks(f"size({items}) > {position}", checks)
        if "items" in schema:
            yield check_all_items("items", is_prefix_item(schema))
        if "contains" in schema:
            limits = {"minContains": 1, **schema}
            yield from _size_checks(
                limits, location, "Contains", count_matching(matches_contains(schema))
            )
        if schema.get("uniqueItems"):
            values = JsonValue.of(location.value.variant).items
            canonical_items = (
                f"transform({values}, {item} -> {JsonValue.of(item).canonical()})"
            )
            yield location.check(
                "uniqueItems",
                f"size(array_distinct({canonical_items})) = size({items})",
            )
        if "unevaluatedItems" in schema:
            evaluated_conditions = (
                (
                    condition
                    if "items" in subschema
                    or ("unevaluatedItems" in subschema and subschema is not schema)
                    else all_of(
                        [
                            condition,
                            any_of(
                                [is_prefix_item(subschema), matches_contains(subschema)]
                            ),
                        ]
                    )
                )
                for condition, subschema in self._in_force(schema, location)
            )
            yield check_all_items("unevaluatedItems", any_of(evaluated_conditions))


class _RecursiveSchemaCompiler(_InlineSchemaCompiler):
    """Compiles a schema that is recursive or reuses too many definitions to be inlined.

    The value is flattened into nesting levels, which are validated bottom-up. Each node gets a
    boolean result per subschema for its parent to look up, so ``members`` and ``items`` hold
    arrays of results here. ``$ref`` targets are evaluated first, once per node, and are also
    looked up. As a result, the expression grows only with the size of the schema text.
    """

    def __init__(self, document: SchemaDocument, variable_ids: Iterator[int]) -> None:
        super().__init__(document, variable_ids)
        self._judged: list[Schema] = []
        self._slots: dict[int, int] = {}
        self._targets: dict[int, str] = {}
        (self._known,) = self._variables("known")

    def holds(self, schema: Schema, value: JsonValue) -> str:
        levels, level, deeper_results, acc, element, step = self._variables(
            "levels", "level", "below", "done", "each", "step"
        )
        node = JsonValue.of(element)
        children = f"coalesce(map_values({node.members}), {node.items}, array())"
        depth_bound = (
            f"regexp_count(to_json({value.variant}), {quote(_OPENING_BRACKET)})"
        )
        next_level = f"flatten(transform({levels}[0], {element} -> {children}))"
        levels_bottom_up = (
            f"aggregate(sequence(0, {depth_bound}), array(array({value.variant})),"
            f" ({levels}, {step}) ->"
            f" if(size({levels}[0]) = 0, {levels}, concat(array({next_level}), {levels})))"
        )

        child_results = f"slice({deeper_results}, {acc}.used + 1, size({children}))"
        node_with_results = replace(
            node,
            members=f"map_from_arrays(map_keys({node.members}), {child_results})",
            items=f"if({node.items} IS NULL, NULL, {child_results})",
        )
        self._slot(schema)
        # Compiling a subschema can register others, so the list grows during iteration.
        predicates = [
            self._holds(subschema, _JsonLocation(node_with_results))
            for subschema in self._judged
        ]
        ref_branches = " ".join(
            f"WHEN {n} THEN {sql}" for n, sql in enumerate(self._targets.values(), 1)
        )
        node_results = (
            f"aggregate(sequence(0, {len(self._targets)}), CAST(array() AS array<boolean>),"
            f" ({self._known}, {step}) ->"
            f" array_append({self._known}, CASE {step} WHEN 0 THEN true {ref_branches} END),"
            f" {self._known} -> array({', '.join(predicates)}))"
        )

        empty_results = "CAST(array() AS array<array<boolean>>)"
        level_results = (
            f"aggregate({level}, named_struct('used', 0, 'verdicts', {empty_results}), ({acc}, {element}) ->"
            f" named_struct('used', {acc}.used + size({children}), 'verdicts',"
            f" concat({acc}.verdicts, array({node_results})))).verdicts"
        )
        return f"aggregate({levels_bottom_up}, {empty_results}, ({deeper_results}, {level}) -> {level_results})[0][0]"

    def _slot(self, schema: Schema) -> int:
        if id(schema) not in self._slots:
            self._slots[id(schema)] = len(self._judged)
            self._judged.append(schema)
        return self._slots[id(schema)]

    def _child_checks(self, schema: Schema, child: _JsonLocation) -> Iterator[Check]:
        yield child.check("$ref", f"{child.value.variant}[{self._slot(schema)}]")

    def _linked(self, target: Schema, location: _JsonLocation) -> Iterator[Check]:
        if id(target) not in self._targets:
            self._targets[id(target)] = self._holds(target, location)
        yield location.check(
            "$ref", f"{self._known}[{list(self._targets).index(id(target)) + 1}]"
        )


def _guard_checks(condition: str, checks: Iterable[Check]) -> Iterator[Check]:
    for check in checks:
        yield check._replace(passes=f"if({condition}, {check.passes}, true)")


def _generic_checks(schema: dict[str, Any], location: _JsonLocation) -> Iterator[Check]:
    if "type" in schema:
        type_names = (
            [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        )
        yield location.check("type", any_of(map(location.value.has_type, type_names)))
    if "enum" in schema:
        yield location.check("enum", _is_one_of(location.value, schema["enum"]))
    if "const" in schema:
        yield location.check("const", _is_one_of(location.value, [schema["const"]]))


def _number_checks(schema: dict[str, Any], location: _JsonLocation) -> Iterator[Check]:
    for keyword, operator in _BOUNDS.items():
        if keyword in schema:
            yield location.check(
                keyword, location.value.compare(operator, schema[keyword])
            )
    if "multipleOf" in schema:
        yield location.check(
            "multipleOf", location.value.is_multiple(schema["multipleOf"])
        )


def _string_checks(schema: dict[str, Any], location: _JsonLocation) -> Iterator[Check]:
    yield from _size_checks(
        schema, location, "Length", f"length({location.value.string})"
    )
    if "pattern" in schema:
        yield location.check(
            "pattern", _matches(location.value.string, schema["pattern"])
        )


def _size_checks(
    schema: dict[str, Any], location: _JsonLocation, suffix: str, size_sql: str
) -> Iterator[Check]:
    for keyword, operator in ((f"min{suffix}", ">="), (f"max{suffix}", "<=")):
        if keyword in schema:
            yield location.check(
                keyword, f"{size_sql} {operator} {min(int(schema[keyword]), 2**31)}"
            )


def _matches(text_sql: str, pattern: str) -> str:
    return f"regexp_like({text_sql}, {quote(to_java_pattern(pattern))})"


def _is_declared_property(schema: dict[str, Any], key: str) -> str:
    name_matches = (f"{key} = {quote(name)}" for name in schema.get("properties", ()))
    pattern_matches = (
        _matches(key, pattern) for pattern in schema.get("patternProperties", ())
    )
    return any_of([*name_matches, *pattern_matches])


def _is_one_of(value: JsonValue, choices: list[Any]) -> str:
    allowed = [
        JsonValue.of(f"parse_json({quote(_to_json_text(c))})").canonical()
        for c in choices
    ]
    return f"{value.canonical()} IN ({', '.join(allowed)})" if allowed else "false"


def _to_json_text(value: Any) -> str:
    """Serialise a value to JSON so that Spark parses its numbers like those in input records."""
    if isinstance(value, dict):
        return f"{{{','.join(f'{json.dumps(key)}:{_to_json_text(value[key])}' for key in value)}}}"
    if isinstance(value, list):
        return f"[{','.join(map(_to_json_text, value))}]"
    if isinstance(value, Decimal):
        return f"{value:f}" if abs(value.adjusted()) <= DECIMAL_DIGITS else str(value)
    return json.dumps(value)
