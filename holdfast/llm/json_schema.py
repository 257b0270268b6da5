"""Validate a ``variant`` against a JSON Schema with a single Spark SQL expression."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Mapping
from decimal import Decimal
from urllib.parse import unquote

from holdfast.functions.expressions import any_of, literal

Schema = Mapping[str, object]

NO_ERRORS = "CAST(array() AS array<string>)"

# Patterns that identify a value's type from the first character of its JSON text.
_TYPE_PREFIX_PATTERNS = {
    "object": "^[{]",
    "array": r"^\[",
    "string": '^"',
    "number": "^[-0-9]",
    "boolean": "^[tf]",
    "null": "^n",
}
# Maps each limit keyword to the type it applies to and a SQL template for its failure condition.
_LIMIT_CHECKS = {
    "minimum": ("number", "try_cast({value} AS double) < {limit}"),
    "maximum": ("number", "try_cast({value} AS double) > {limit}"),
    "exclusiveMinimum": ("number", "try_cast({value} AS double) <= {limit}"),
    "exclusiveMaximum": ("number", "try_cast({value} AS double) >= {limit}"),
    "minLength": ("string", "length(try_cast({value} AS string)) < {limit}"),
    "maxLength": ("string", "length(try_cast({value} AS string)) > {limit}"),
    "pattern": ("string", "try_cast({value} AS string) NOT RLIKE {limit}"),
    "minItems": ("array", "size(try_cast({value} AS array<variant>)) < {limit}"),
    "maxItems": ("array", "size(try_cast({value} AS array<variant>)) > {limit}"),
    "minProperties": (
        "object",
        "size(try_cast({value} AS map<string, variant>)) < {limit}",
    ),
    "maxProperties": (
        "object",
        "size(try_cast({value} AS map<string, variant>)) > {limit}",
    ),
}
# Maps each combinator keyword to its failure condition on the number of matching subschemas.
_COMBINATOR_CHECKS = {"anyOf": "= 0", "oneOf": "<> 1"}
_VALUE_KEYWORDS = {"type", "enum", "const", "multipleOf", "uniqueItems", "required"}
_STRUCTURAL_KEYWORDS = {
    "properties",
    "additionalProperties",
    "prefixItems",
    "items",
    "allOf",
    "not",
    "$ref",
}
_ANNOTATION_KEYWORDS = {
    *("$schema", "$comment", "$defs", "definitions", "title", "description", "default"),
    *("examples", "format", "deprecated", "readOnly", "writeOnly", "discriminator"),
}
_SUPPORTED_KEYWORDS = (
    _LIMIT_CHECKS.keys()
    | _COMBINATOR_CHECKS.keys()
    | _VALUE_KEYWORDS
    | _STRUCTURAL_KEYWORDS
    | _ANNOTATION_KEYWORDS
)


def schema_errors(value: str, schema: Schema, path: str = "$") -> str:
    """Return SQL for an array with a ``path: keyword`` entry per keyword that the value violates.

    A missing value produces no errors. An unsupported keyword raises ``ValueError`` rather than
    silently accepting every value, as does an external or recursive ``$ref``.
    """
    return _SchemaCompiler(schema).errors(value, schema, path)


class _SchemaCompiler:
    """Compiles the subschemas of a root schema to SQL, tracking visited refs to detect cycles."""

    def __init__(self, root: Schema, visited_refs: tuple[str, ...] = ()) -> None:
        self._root = root
        self._followed = visited_refs

    def errors(self, value: str, schema: Schema | bool, path: str) -> str:
        """Compile a subschema as in ``schema_errors``. True accepts any value; False, none."""
        if isinstance(schema, bool):
            schema = {} if schema else {"not": {}}
        if unsupported := schema.keys() - _SUPPORTED_KEYWORDS:
            raise ValueError(
                f"the schema of {path} uses {sorted(unsupported)}, which is not supported"
            )
        checks = [
            *_local_checks(value, schema),
            *self._choice_errors(value, schema, path),
        ]
        error_arrays = [
            f"IF({condition}, array({literal(path + error)}), {NO_ERRORS})"
            for error, condition in checks
        ]
        return f"concat({', '.join([NO_ERRORS, *error_arrays, *self._inner_errors(value, schema, path)])})"

    def _choice_errors(
        self, value: str, schema: Schema, path: str
    ) -> Iterator[tuple[str, str]]:
        def match_indicator(subschema: Schema) -> str:
            return f"int(size({self.errors(value, subschema, path)}) = 0)"

        for keyword, failure_condition in _COMBINATOR_CHECKS.items():
            if keyword not in schema:
                continue
            if not schema[keyword]:
                raise ValueError(f"the {keyword} of {path} lists no alternative")
            match_count = " + ".join(map(match_indicator, schema[keyword]))
            yield f": {keyword}", f"{value} IS NOT NULL AND {match_count} {failure_condition}"
        if "not" in schema:
            yield ": not", f"{value} IS NOT NULL AND {match_indicator(schema['not'])} = 1"

    def _inner_errors(self, value: str, schema: Schema, path: str) -> Iterator[str]:
        for name, property_schema in schema.get("properties", {}).items():
            yield self.errors(
                f"{_as_map(value)}[{literal(name)}]", property_schema, f"{path}.{name}"
            )
        if isinstance(additional_schema := schema.get("additionalProperties"), Mapping):
            additional_values = f"map_values({_additional_properties(value, schema)})"
            yield self._errors_of_each(
                additional_values, additional_schema, f"{path}.*"
            )
        prefix_items = schema.get("prefixItems", ())
        for index, item_schema in enumerate(prefix_items):
            yield self.errors(
                f"get({_as_array(value)}, {index})", item_schema, f"{path}[{index}]"
            )
        if "items" in schema:
            remaining_items = f"filter({_as_array(value)}, (element, place) -> place >= {len(prefix_items)})"
            yield self._errors_of_each(remaining_items, schema["items"], f"{path}[]")
        for subschema in schema.get("allOf", ()):
            yield self.errors(value, subschema, path)
        if "$ref" in schema:
            ref_compiler = _SchemaCompiler(
                self._root, (*self._followed, schema["$ref"])
            )
            yield ref_compiler.errors(value, self._target(schema["$ref"], path), path)

    def _errors_of_each(self, values: str, schema: Schema | bool, path: str) -> str:
        errors = (
            f"flatten(transform({values}, item -> {self.errors('item', schema, path)}))"
        )
        return f"coalesce(array_distinct({errors}), {NO_ERRORS})"

    def _target(self, reference: str, path: str) -> Schema | bool:
        """Resolve a JSON pointer (RFC 6901), such as ``#/$defs/Address``, in the root schema."""
        if reference in self._followed:
            raise ValueError(
                f"the $ref {reference} of {path} is recursive, which is not supported"
            )
        base, *segments = unquote(reference).split("/")
        target = self._root if base == "#" else None
        for segment in segments:
            name = segment.replace("~1", "/").replace("~0", "~")
            target = target.get(name) if isinstance(target, Mapping) else None
        if target is None:
            raise ValueError(
                f"the $ref {reference} of {path} names nothing in this schema"
            )
        return target


def _local_checks(value: str, schema: Schema) -> Iterator[tuple[str, str]]:
    if "type" in schema:
        types = [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        yield ": type", f"NOT {any_of(_has_type(value, name) for name in types)}"
    if "enum" in schema:
        yield ": enum", f"NOT {_matches_enum(value, schema['enum'])}"
    if "const" in schema:
        yield ": const", f"NOT {_matches_enum(value, [schema['const']])}"
    if "multipleOf" in schema:
        # Use decimals so that 0.07 is a multiple of 0.01; fall back to double on overflow.
        divisor = literal(Decimal(str(schema["multipleOf"])))
        remainder_checks = (
            f"try_cast({value} AS {sql_type}) % {divisor} <> 0"
            for sql_type in ("dec(38,18)", "double")
        )
        yield ": multipleOf", f"{_has_type(value, 'number')} AND coalesce({', '.join(remainder_checks)})"
    if schema.get("uniqueItems"):
        serialized_items = f"transform({_as_array(value)}, element -> to_json(element))"
        yield ": uniqueItems", f"size(array_distinct({serialized_items})) < size({_as_array(value)})"
    for keyword, (json_type, template) in _LIMIT_CHECKS.items():
        if keyword in schema:
            failure_condition = template.format(
                value=value, limit=literal(schema[keyword])
            )
            yield f": {keyword}", f"{_has_type(value, json_type)} AND {failure_condition}"
    for name in schema.get("required", ()):
        yield f".{name}: required", f"NOT map_contains_key({_as_map(value)}, {literal(name)})"
    if schema.get("additionalProperties") is False:
        yield ": additionalProperties", f"size({_additional_properties(value, schema)}) > 0"


def _has_type(value: str, json_type: str) -> str:
    if json_type == "integer":
        return f"({_has_type(value, 'number')} AND try_cast({value} AS double) % 1 = 0)"
    return f"to_json({value}) RLIKE {literal(_TYPE_PREFIX_PATTERNS[json_type])}"


def _matches_enum(value: str, options: Iterable[object]) -> str:
    canonical = (
        f"to_json(parse_json({literal(json.dumps(option))}))" for option in options
    )
    return any_of(f"to_json({value}) = {option}" for option in canonical)


def _as_map(value: str) -> str:
    return f"try_cast({value} AS map<string, variant>)"


def _additional_properties(value: str, schema: Schema) -> str:
    is_declared = any_of(
        f"member = {literal(name)}" for name in schema.get("properties", {})
    )
    return f"map_filter({_as_map(value)}, (member, content) -> NOT {is_declared})"


def _as_array(value: str) -> str:
    return f"try_cast({value} AS array<variant>)"
