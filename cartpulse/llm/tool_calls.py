"""Convert tool-use conversations into canonical training records using only built-in functions.

Messages, calls, results and validation problems all become entries with a position in their
conversation. Joins use only identifiers, so the text of regular messages is shuffled just once,
when records are assembled.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartpulse.functions import ColumnOrName, as_column
from cartpulse.llm.json_schema import find_schema_violations
from cartpulse.operators.joins import lookup_join

MESSAGES_SCHEMA = (
    "conv_id long, turn long, role string, text string, tool_call_id string, "
    "tool_calls array<struct<id string, name string, arguments string, depends_on array<string>>>"
)

_CALL_KEY = ["conv_id", "id"]

# Entry kinds, in the order they sort for a given call.
_MESSAGE, _CALL, _RESULT, _NOTE = range(4)


def _topological_layers(calls: Column) -> Column:
    """Return each call's 1-based topological layer in a message, or null if blocked by a cycle."""

    def assign_next_layer(layers: Column, layer: Column) -> Column:
        pending_ids = F.filter(calls["id"], lambda _, index: layers[index].isNull())

        def assign_if_ready(call: Column, assigned_layer: Column) -> Column:
            is_blocked = F.arrays_overlap(call["depends_on"], pending_ids).eqNullSafe(
                True
            )
            return F.coalesce(assigned_layer, F.when(~is_blocked, layer))

        should_continue = (layer == 1) | F.array_contains(layers, layer - 1)
        return F.when(
            should_continue, F.zip_with(calls, layers, assign_if_ready)
        ).otherwise(layers)

    initial_layers = F.transform(calls, lambda _: F.lit(None).cast("int"))
    return F.aggregate(
        F.sequence(F.lit(1), F.size(calls)), initial_layers, assign_next_layer
    )


def _explode_calls(messages: DataFrame) -> DataFrame:
    """Return one row per call with its `layer`. Calls flagged as `cyclic` sort last."""
    tool_calls = F.col("tool_calls")

    def annotate_call(call: Column, layer: Column) -> Column:
        dependencies = F.array_compact(F.coalesce(call["depends_on"], F.array()))
        return (
            call.withField("depends_on", F.sort_array(F.array_distinct(dependencies)))
            .withField("cyclic", layer.isNull())
            .withField("layer", F.coalesce(layer, F.size(tool_calls) + 1))
        )

    annotated_calls = F.array_compact(
        F.zip_with(tool_calls, _topological_layers(tool_calls), annotate_call)
    )
    return messages.select("conv_id", "turn", F.inline(annotated_calls))


def _true_condition_names(**conditions: Column) -> Column:
    return F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in conditions.items()))
    )


def _to_canonical_json(**fields: ColumnOrName) -> Column:
    return F.to_json(
        F.struct(*(as_column(fields[name]).alias(name) for name in sorted(fields)))
    )


def _build_entries(
    df: DataFrame, kind: int, json: Column, problems: Column
) -> DataFrame:
    """Build one entry per row from its `turn`, `layer` and associated call `id`."""
    prefixed_problems = F.transform(
        problems, lambda problem: F.concat_ws(": ", "id", problem)
    )
    entry = F.struct(
        "turn",
        "layer",
        "id",
        F.lit(kind).alias("kind"),
        json.alias("json"),
        prefixed_problems.alias("problems"),
    )
    return df.select("conv_id", entry.alias("entry"))


def _problem_entries(df: DataFrame, problems: Column) -> DataFrame:
    return _build_entries(
        df.filter(F.size(problems) > 0), _NOTE, F.lit(None).cast("string"), problems
    )


def _call_entries(calls: DataFrame, tools: DataFrame) -> DataFrame:
    schemas = tools.groupBy("name").agg(
        F.coalesce(F.min("parameters"), F.lit("{}")).alias("parameters")
    )
    parsed = lookup_join(calls, schemas, ["name"]).withColumns(
        {
            "value": F.try_parse_json(F.coalesce("arguments", F.lit("{}"))),
            "schema": F.try_parse_json("parameters"),
        }
    )
    problems = _true_condition_names(
        cyclic_dependency=F.col("cyclic"),
        unknown_tool=F.col("schema").isNull(),
        malformed_arguments=F.col("value").isNull(),
    )
    violations = F.coalesce(
        find_schema_violations(F.col("value"), F.col("schema")), F.array()
    )
    json = _to_canonical_json(
        role=F.lit("tool_call"),
        id="id",
        name="name",
        arguments=F.coalesce("value", F.col("arguments").cast("variant")),
        depends_on="depends_on",
    )
    return _build_entries(parsed, _CALL, json, F.concat(problems, violations))


def _result_entries(results: DataFrame, first_calls: DataFrame) -> DataFrame:
    renamed_results = results.withColumnRenamed("turn", "sent")
    joined = lookup_join(renamed_results, first_calls.hint("shuffle_hash"), _CALL_KEY)
    problems = _true_condition_names(
        orphan_result=F.col("calls").isNull(),
        result_before_call=F.col("sent") < F.col("turn"),
    )
    with_sort_keys = joined.withColumns(
        {"turn": F.coalesce("turn", "sent"), "layer": F.coalesce("layer", F.lit(0))}
    )
    json = _to_canonical_json(role=F.lit("tool"), id="id", content="text")
    return _build_entries(with_sort_keys, _RESULT, json, problems)


def _check_call_results(results: DataFrame, first_calls: DataFrame) -> DataFrame:
    result_counts = results.groupBy(*_CALL_KEY).agg(
        F.count_distinct(F.xxhash64("turn", "text")).alias("answers")
    )
    problems = _true_condition_names(
        repeated_call_id=F.col("calls") > 1,
        missing_result=F.col("answers").isNull(),
        several_results=F.col("answers") > 1,
    )
    return _problem_entries(
        lookup_join(first_calls, result_counts.hint("shuffle_hash"), _CALL_KEY),
        problems,
    )


def _check_dependencies(calls: DataFrame, first_calls: DataFrame) -> DataFrame:
    dependencies = calls.select(
        *_CALL_KEY, "turn", "layer", F.explode("depends_on").alias("need")
    )
    call_turns = first_calls.select(
        "conv_id", F.col("id").alias("need"), F.col("turn").alias("made")
    )
    problems = _true_condition_names(
        unknown_dependency=F.col("made").isNull(),
        later_dependency=F.col("made") > F.col("turn"),
    )
    return _problem_entries(
        lookup_join(dependencies, call_turns.hint("shuffle_hash"), ["conv_id", "need"]),
        problems,
    )


def _assemble_records(entries: DataFrame, turns_per_part: int) -> DataFrame:
    turn = F.col("entry.turn")
    part = F.when(F.col("conv_id").isNotNull(), F.floor(turn / turns_per_part))
    fallback_key = F.when(part.isNull(), F.xxhash64("entry"))
    grouped = entries.groupBy(
        "conv_id", part.alias("part"), fallback_key.alias("alone")
    ).agg(F.sort_array(F.collect_set("entry")).alias("entries"))
    problems = F.concat(
        _true_condition_names(unplaced=F.col("part").isNull()),
        F.flatten("entries.problems"),
    )

    def count_entries(kind: int) -> Column:
        return F.size(F.filter("entries.kind", lambda entry_kind: entry_kind == kind))

    return grouped.select(
        "conv_id",
        "part",
        count_entries(_MESSAGE).alias("n_messages"),
        count_entries(_CALL).alias("n_calls"),
        count_entries(_RESULT).alias("n_results"),
        (F.size(problems) == 0).alias("valid"),
        problems.alias("problems"),
        F.concat(F.lit("["), F.array_join("entries.json", ","), F.lit("]")).alias(
            "json"
        ),
    )


def link_tool_calls(
    messages: DataFrame, tools: DataFrame, turns_per_part: int = 256
) -> DataFrame:
    """Join tool calls to their results, validate and sort them, and serialize each chat as JSON.

    `messages` follows `MESSAGES_SCHEMA`; a row with a `tool_call_id` or the role "tool" is a
    result. `tools` holds each tool's `name` and its `parameters` as a JSON Schema. Returns one row
    per `conv_id` and `part` of `turns_per_part` turns, so a long conversation is never collected
    into one row. Each row has `n_messages`, `n_calls`, `n_results`, `problems`, `valid` (true if
    there are no problems) and `json`.

    In the JSON, each message is followed by its calls in topological order, with ties broken by id.
    Each call is followed by its result, regardless of when it arrived. Keys are sorted, and
    whitespace, null fields and trailing decimal zeros are omitted. Invalid entries are kept and
    reported in `problems`.

    Rows are deduplicated, and distinct messages in the same turn are sorted by content. A result
    joins to the first call with its id, and null ids never match. Null arguments mean no arguments,
    and a tool with null parameters accepts any arguments. Duplicate tools use the lexicographically
    smallest schema. A message with a null `conv_id` or `turn` produces separate records, with a
    null `part` and the problem "unplaced". Texts are never truncated. Empty input produces empty
    output.
    """
    df = messages.select(
        "conv_id", "turn", "role", "text", "tool_call_id", "tool_calls"
    )
    is_result = F.col("tool_call_id").isNotNull() | F.col("role").eqNullSafe("tool")
    results = df.filter(is_result).withColumnRenamed("tool_call_id", "id")
    chat_messages = df.filter(~is_result).withColumns(
        {"layer": F.lit(0), "id": F.col("tool_call_id")}
    )
    calls = _explode_calls(df)
    first_calls = calls.groupBy(*_CALL_KEY).agg(
        F.min(F.struct("turn", "layer")).alias("first"),
        F.count_distinct(F.xxhash64("turn", "name", "arguments", "depends_on")).alias(
            "calls"
        ),
    )
    first_calls = first_calls.select(*_CALL_KEY, "first.*", "calls")

    entries = [
        _build_entries(
            chat_messages,
            _MESSAGE,
            _to_canonical_json(role="role", content="text"),
            _true_condition_names(missing_role=F.col("role").isNull()),
        ),
        _call_entries(calls, tools),
        _result_entries(results, first_calls),
        _check_call_results(results, first_calls),
        _check_dependencies(calls, first_calls),
    ]
    return _assemble_records(reduce(DataFrame.union, entries), turns_per_part)
