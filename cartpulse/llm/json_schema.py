"""Validate JSON values against JSON Schemas stored in a column, using only built-in functions.

The supported keywords are type, enum, required, properties, additionalProperties, items, minimum,
maximum, minLength, maxLength, minItems and maxItems, at any depth. Others are ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maps a JSON value's first character to its type; anything else is a number.
_TYPE_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}

_FIELDS_TYPE = "map<string, variant>"


def _variant_get(value: Column, path: str, target_type: str) -> Column:
    return F.try_variant_get(value, path, target_type)


def _make_node(path: Column, value: Column, schema: Column) -> Column:
    return F.struct(path.alias("path"), value.alias("value"), schema.alias("schema"))


def _node_violations(node: Column) -> Column:
    path = node["path"]
    value = node["value"]
    schema = node["schema"]
    type_map = F.create_map(
        *(F.lit(text) for pair in _TYPE_BY_FIRST_CHAR.items() for text in pair)
    )
    json_type = F.coalesce(
        F.try_element_at(type_map, F.substring(F.to_json(value), 1, 1)), F.lit("number")
    )
    number = F.when(json_type == "number", _variant_get(value, "$", "double"))
    allowed_types = F.coalesce(
        _variant_get(schema, "$.type", "array<string>"),
        F.array(_variant_get(schema, "$.type", "string")),
    )
    is_integer = (number % 1 == 0).eqNullSafe(True)
    enum_values = _variant_get(schema, "$.enum", "array<variant>")
    is_violated = {
        "unexpected": F.to_json(schema) == "false",
        "type": ~F.exists(
            allowed_types,
            lambda name: (name == json_type) | ((name == "integer") & is_integer),
        ),
        "enum": ~F.exists(
            enum_values, lambda enum_value: F.to_json(enum_value) == F.to_json(value)
        ),
    }
    for min_keyword, max_keyword, actual in (
        ("minimum", "maximum", number),
        (
            "minLength",
            "maxLength",
            F.when(json_type == "string", F.length(_variant_get(value, "$", "string"))),
        ),
        (
            "minItems",
            "maxItems",
            F.array_size(_variant_get(value, "$", "array<variant>")),
        ),
    ):
        is_violated[min_keyword] = (
            _variant_get(schema, f"$.{min_keyword}", "double") > actual
        )
        is_violated[max_keyword] = (
            _variant_get(schema, f"$.{max_keyword}", "double") < actual
        )
    violations = [
        F.when(condition, F.concat(F.lit(f"{name} "), path))
        for name, condition in is_violated.items()
    ]
    missing_fields = F.array_except(
        _variant_get(schema, "$.required", "array<string>"),
        F.map_keys(_variant_get(value, "$", _FIELDS_TYPE)),
    )
    required_violations = F.transform(
        missing_fields, lambda name: F.format_string("required %s.%s", path, name)
    )
    return F.array_compact(
        F.concat(F.array(*violations), F.coalesce(required_violations, F.array()))
    )


def _child_nodes(node: Column) -> Column:
    path = node["path"]
    value = node["value"]
    schema = node["schema"]

    def make_field_node(entry: Column) -> Column:
        declared_schema = F.try_element_at(
            _variant_get(schema, "$.properties", _FIELDS_TYPE), entry["key"]
        )
        field_schema = F.coalesce(
            declared_schema, _variant_get(schema, "$.additionalProperties", "variant")
        )
        return _make_node(
            F.concat(path, F.lit("."), entry["key"]), entry["value"], field_schema
        )

    def make_item_node(element: Column, index: Column) -> Column:
        item_schema = _variant_get(schema, "$.items", "variant")
        return _make_node(F.format_string("%s[%d]", path, index), element, item_schema)

    fields = F.transform(
        F.map_entries(_variant_get(value, "$", _FIELDS_TYPE)), make_field_node
    )
    items = F.transform(_variant_get(value, "$", "array<variant>"), make_item_node)
    return F.filter(
        F.coalesce(fields, items, F.array()), lambda child: child["schema"].isNotNull()
    )


def find_schema_violations(value: Column, schema: Column) -> Column:
    """Return all violations of `schema` in `value` (both variants), such as "minimum $.limit".

    The value is traversed breadth-first. The result is null for a null value.
    """

    def make_state(nodes: Column, violations: Column) -> Column:
        return F.struct(nodes.alias("nodes"), violations.alias("faults"))

    def validate_level(acc: Column, _: Column) -> Column:
        violations = F.flatten(F.transform(acc["nodes"], _node_violations))
        children = F.flatten(F.transform(acc["nodes"], _child_nodes))
        return make_state(children, F.concat(acc["faults"], violations))

    levels = F.sequence(F.lit(0), F.regexp_count(F.to_json(value), F.lit(r"[\[{]")))
    initial_state = make_state(
        F.array(_make_node(F.lit("$"), value, schema)), F.array().cast("array<string>")
    )
    return F.aggregate(levels, initial_state, validate_level)["faults"]
