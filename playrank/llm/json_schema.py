"""JSON Schema validation using built-in Spark functions."""

import json
import operator
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    concat,
    flatten,
    get,
    length,
    lit,
    map_contains_key,
    map_filter,
    map_values,
    regexp_extract,
    schema_of_variant,
    to_json,
    transform,
    try_parse_json,
    when,
)

from playrank.llm.corpus import let

# Maps each JSON type to its Spark variant type names.
VARIANT_TYPES = {
    "object": ["OBJECT"],
    "array": ["ARRAY"],
    "string": ["STRING"],
    "number": ["BIGINT", "DECIMAL", "DOUBLE"],
    "boolean": ["BOOLEAN"],
    "null": ["VOID"],
}
# Maps each range or length keyword to (JSON type it applies to, comparison that detects a violation).
LIMIT_KEYWORDS = {
    "minimum": ("number", operator.lt),
    "maximum": ("number", operator.gt),
    "exclusiveMinimum": ("number", operator.le),
    "exclusiveMaximum": ("number", operator.ge),
    "minLength": ("string", operator.lt),
    "maxLength": ("string", operator.gt),
    "minItems": ("array", operator.lt),
    "maxItems": ("array", operator.gt),
}
ANNOTATION_KEYWORDS = {
    "$schema",
    "title",
    "description",
    "default",
    "examples",
    "format",
}
SUPPORTED_KEYWORDS = {
    "type",
    "enum",
    "pattern",
    "items",
    "properties",
    "required",
    "additionalProperties",
    *LIMIT_KEYWORDS,
    *ANNOTATION_KEYWORDS,
}


def parse_json(text: Column) -> Column:
    """Parse ``text`` into a variant, returning null unless it is exactly one JSON value.

    Spark's parser ignores trailing text, so a sentinel is appended to detect it.
    """
    parsed = try_parse_json(concat(lit("["), text, lit(',"end"]'))).try_cast(
        "array<variant>"
    )

    def extract_single_value(values: Column) -> Column:
        return when(
            (array_size(values) == 2) & (to_json(get(values, 1)) == '"end"'),
            get(values, 0),
        )

    return let(parsed, extract_single_value)


def collect_errors(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the error names whose condition is true."""
    return array_compact(
        array(*(when(condition, name) for name, condition in conditions.items()))
    ).cast("array<string>")


def find_violations(value: Column, schema: Mapping, path: str = "$") -> Column:
    """Validate a variant against ``schema`` and return all violations as ``path: keyword``. A missing value has none.

    Raises ``ValueError`` for keywords outside ``SUPPORTED_KEYWORDS``, so that no constraint is silently skipped.
    """
    if unsupported := schema.keys() - SUPPORTED_KEYWORDS:
        raise ValueError(
            f"The schema at {path} uses keywords that are not supported: {sorted(unsupported)}"
        )
    variant_type_expr = regexp_extract(schema_of_variant(value), "^[A-Z]+", 0)
    return let(
        variant_type_expr,
        lambda variant_type: _validate_value(value, variant_type, schema, path),
    )


def _validate_value(
    value: Column, variant_type: Column, schema: Mapping, path: str
) -> Column:
    def cast_if_type(json_type: str, spark_type: str) -> Column:
        return when(
            variant_type.isin(VARIANT_TYPES[json_type]), value.try_cast(spark_type)
        )

    number = cast_if_type("number", "double")
    string = cast_if_type("string", "string")
    elements = cast_if_type("array", "array<variant>")
    members = cast_if_type("object", "map<string, variant>")
    operands = {
        "number": number,
        "string": length(string),
        "array": array_size(elements),
    }
    violations = {
        keyword: violates(operands[json_type], schema[keyword])
        for keyword, (json_type, violates) in LIMIT_KEYWORDS.items()
        if keyword in schema
    }
    if "type" in schema:
        types = [schema["type"]] if isinstance(schema["type"], str) else schema["type"]
        matches_integer = (number % 1).eqNullSafe(0) & lit("integer" in types)
        violations["type"] = ~(
            variant_type.isin(
                [
                    name
                    for json_type in types
                    if json_type != "integer"
                    for name in VARIANT_TYPES[json_type]
                ]
            )
            | matches_integer
        )
    if "enum" in schema:
        allowed = [
            to_json(F.parse_json(lit(json.dumps(enum_value))))
            for enum_value in schema["enum"]
        ]
        violations["enum"] = ~to_json(value).isin(allowed)
    if "pattern" in schema:
        violations["pattern"] = ~string.rlike(schema["pattern"])
    properties = schema.get("properties", {})
    additional_schema = schema.get("additionalProperties", True)
    additional_values = map_values(
        map_filter(members, lambda name, _: ~name.isin(list(properties)))
    )
    if additional_schema is False:
        violations["additionalProperties"] = array_size(additional_values) > 0

    error_conditions = {
        f"{path}: {keyword}": condition & variant_type.isNotNull()
        for keyword, condition in violations.items()
    }
    error_conditions |= {
        f"{path}.{name}: required": ~map_contains_key(members, name)
        for name in schema.get("required", ())
    }
    nested_errors = [
        let(
            members[name],
            lambda member: find_violations(member, subschema, f"{path}.{name}"),
        )
        for name, subschema in properties.items()
    ]
    if "items" in schema:
        nested_errors.append(_validate_elements(elements, schema["items"], f"{path}[]"))
    if isinstance(additional_schema, Mapping):
        nested_errors.append(
            _validate_elements(additional_values, additional_schema, f"{path}.*")
        )
    return flatten(
        array_compact(array(collect_errors(error_conditions), *nested_errors))
    )


def _validate_elements(values: Column, schema: Mapping, path: str) -> Column:
    return array_distinct(
        flatten(transform(values, lambda value: find_violations(value, schema, path)))
    )
