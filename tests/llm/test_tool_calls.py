"""Tests for tool call linking and JSON Schema validation. All conversations are synthetic."""

import json
import random
import re
from graphlib import TopologicalSorter

from pyspark.sql import functions as F

from cartpulse.llm.json_schema import find_schema_violations
from cartpulse.llm.tool_calls import MESSAGES_SCHEMA, link_tool_calls
from tests.llm.support import with_conflicting_columns
from tests.support import create_df, collect_rows
from tests.test_plans import get_formatted_plan

SCHEMA = {
    "type": "object",
    "required": ["city"],
    "additionalProperties": False,
    "properties": {
        "city": {"type": "string", "minLength": 2, "maxLength": 9},
        "days": {"type": ["integer", "null"], "minimum": 1, "maximum": 7},
        "stops": {
            "type": "array",
            "maxItems": 2,
            "items": {"required": ["by"], "properties": {"by": {"enum": ["bus", 3]}}},
        },
    },
}
TOOLS = [
    ("plan", json.dumps(SCHEMA)),
    ("plan", json.dumps(SCHEMA)),
    ("any", None),
    (None, "{}"),
]


def make_tool_call(call_id, *depends_on, name="any", arguments=None):
    return {
        "id": call_id,
        "name": name,
        "arguments": arguments,
        "depends_on": depends_on or None,
    }


def make_assistant_message(conv_id, turn, *calls):
    return conv_id, turn, "assistant", None, None, list(calls)


def answers(conv_id, turn, call_id, text="ok"):
    return conv_id, turn, "tool", text, call_id, None


def run_link_tool_calls(spark, messages, tools=TOOLS, **kwargs):
    messages_df = with_conflicting_columns(
        create_df(spark, messages, MESSAGES_SCHEMA).repartition(3)
    )
    messages_df = messages_df.withColumns(
        dict.fromkeys(["id", "name", "layer", "json", "part"], F.lit("own"))
    )
    return link_tool_calls(
        messages_df, create_df(spark, tools, "name string, parameters string"), **kwargs
    )


def test_validates_values_at_every_nesting_level(spark):
    cases = {
        '{"city": "Oslo", "days": 2.0, "stops": [{"by": 3}, {"by": "bus", "x": [1]}]}': [],
        '{"city": "[1, 2, 3]", "days": null}': [],
        '{"days": 1.5}': ["required $.city", "type $.days"],
        '{"city": null, "days": "3"}': ["type $.city", "type $.days"],
        '{"city": "é", "days": 8, "a.b": 1}': [
            "maximum $.days",
            "minLength $.city",
            "unexpected $.a.b",
        ],
        '{"city": "Oslo", "stops": [{}, {"by": "3"}, {"by": null}]}': [
            "enum $.stops[1].by",
            "enum $.stops[2].by",
            "maxItems $.stops",
            "required $.stops[0].by",
        ],
        "[]": ["type $"],
    }
    violations = find_schema_violations(
        F.parse_json("value"), F.parse_json(F.lit(json.dumps(SCHEMA)))
    )
    values_df = create_df(spark, [(value,) for value in cases], "value string")
    assert dict(values_df.select("value", F.sort_array(violations)).collect()) == cases


def test_serializes_conversation_to_canonical_json_in_dependency_order(spark):
    arguments = '{ "days": 2.00,\n "city": "Z\\u00fcrich" }'
    messages = [
        (1, 0, "user", 'Plan "it"\n', None, None),
        make_assistant_message(
            1,
            1,
            make_tool_call("a", "b", "b"),
            make_tool_call("b", name="plan", arguments=arguments),
        ),
        answers(1, 2, "a", "second"),
        answers(1, 900, "b", "first"),
        (1, 4, "assistant", "x" * 2_000_000, None, []),
    ]
    [record] = run_link_tool_calls(spark, messages * 2).collect()
    assert record[:-1] == (1, 0, 3, 2, 2, True, [])
    call_defaults = {"role": "tool_call", "depends_on": []}
    expected = [
        {"role": "user", "content": 'Plan "it"\n'},
        {"role": "assistant"},
        {
            **call_defaults,
            "id": "b",
            "name": "plan",
            "arguments": {"days": 2, "city": "Zürich"},
        },
        {"role": "tool", "id": "b", "content": "first"},
        {
            **call_defaults,
            "id": "a",
            "name": "any",
            "arguments": {},
            "depends_on": ["b"],
        },
        {"role": "tool", "id": "a", "content": "second"},
        {"role": "assistant", "content": "x" * 2_000_000},
    ]
    canonical = json.dumps(
        expected, sort_keys=True, separators=(",", ":"), ensure_ascii=False
    )
    assert record.json.split("},{") == canonical.split("},{")


def test_random_dependencies_are_topologically_sorted(spark):
    rng, messages, expected = random.Random(0), [], {}
    for conv_id in range(40):
        ids = rng.sample("abcdefghij", rng.randint(1, 10))
        deps = {
            call_id: rng.sample(ids[:n], rng.randint(0, min(n, 2)))
            for n, call_id in enumerate(ids)
        }
        messages.append(
            make_assistant_message(
                conv_id,
                0,
                *(make_tool_call(call_id, *deps[call_id]) for call_id in sorted(ids)),
            )
        )
        sorter, expected[conv_id] = TopologicalSorter(deps), []
        sorter.prepare()
        while ready := sorter.get_ready():
            expected[conv_id] += sorted(ready)
            sorter.done(*ready)
    records = collect_rows(run_link_tool_calls(spark, messages), "conv_id", "json")
    assert {
        n: [entry["id"] for entry in json.loads(text)[1:]] for n, text in records
    } == expected


def test_reports_each_validation_error(spark):
    messages = [
        make_assistant_message(1, 0, make_tool_call("a")),
        answers(2, 0, "a"),
        *[
            make_assistant_message(
                3, 0, make_tool_call("a", "b"), make_tool_call("b", "a")
            ),
            answers(3, 1, "a"),
            answers(3, 2, "b"),
        ],
        *[
            make_assistant_message(
                4, 0, make_tool_call("a", name="other", arguments='{"x": ')
            ),
            answers(4, 1, "a"),
        ],
        *[
            make_assistant_message(5, 1, make_tool_call("a", name="plan")),
            answers(5, 0, "a"),
            answers(5, 2, "a"),
        ],
        *[
            make_assistant_message(6, 0, make_tool_call("a")),
            make_assistant_message(6, 2, make_tool_call("a")),
            answers(6, 1, "a"),
        ],
        *[
            make_assistant_message(7, 0, make_tool_call("a", "b", "c", None)),
            make_assistant_message(7, 2, make_tool_call("b"), None),
        ],
        *[answers(7, 1, "a"), answers(7, 3, "b", None)],
        *[
            make_assistant_message(8, 0, make_tool_call(None, name=None)),
            answers(8, 1, None),
            (8, 2, None, "", None, None),
        ],
        *[(9, None, "user", "a", None, None), (None, 0, "user", "b", None, None)],
    ]
    assert collect_rows(
        run_link_tool_calls(spark, messages).select("conv_id", F.sort_array("problems"))
    ) == [
        (None, ("unplaced",)),
        (1, ("a: missing_result",)),
        (2, ("a: orphan_result",)),
        (3, ("a: cyclic_dependency", "b: cyclic_dependency")),
        (4, ("a: malformed_arguments", "a: unknown_tool")),
        (5, ("a: required $.city", "a: result_before_call", "a: several_results")),
        (6, ("a: repeated_call_id",)),
        (7, ("a: later_dependency", "a: unknown_dependency")),
        (8, ("missing_result", "missing_role", "orphan_result", "unknown_tool")),
        (9, ("unplaced",)),
    ]


def test_splits_long_conversation_and_breaks_ties_by_content(spark):
    messages = [(1, n // 2, "user", f"{n:03}", None, None) for n in reversed(range(50))]
    records = collect_rows(
        run_link_tool_calls(spark, messages, [], turns_per_part=10), "part", "json"
    )
    parts = [
        [int(entry["content"]) for entry in json.loads(text)] for _, text in records
    ]
    assert parts == [list(range(20)), list(range(20, 40)), list(range(40, 50))]


def test_uses_hash_joins_without_python_udfs_and_handles_empty_input(spark):
    plan = get_formatted_plan(
        run_link_tool_calls(
            spark,
            [make_assistant_message(1, 0, make_tool_call("a")), answers(1, 1, "a")],
        )
    )
    assert "ShuffledHashJoin" in plan and not re.search(
        "Python|Pandas|InArrow|Cartesian", plan
    )
    assert run_link_tool_calls(spark, []).isEmpty()
