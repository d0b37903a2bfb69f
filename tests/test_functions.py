"""Edge case tests for column expressions. The malformed values are synthetic."""

import datetime
import json
import random
from decimal import Decimal

from pyspark.sql import functions as F

from cartpulse.functions import cells, json_objects, numbers, text, times
from tests.support import create_df, epoch_ms_at


def evaluate_expression(spark, expression, inputs, data_type="STRING"):
    """Evaluate an expression over column `x` and return the results in input order."""
    df = create_df(spark, enumerate(inputs), f"place INT, x {data_type}")
    return [row[1] for row in sorted(df.select("place", expression).collect())]


def assert_expression_results(spark, expression, cases):
    assert dict(zip(cases, evaluate_expression(spark, expression, cases))) == cases


def test_money_rounds_half_up_and_rejects_invalid_decimals(spark):
    valid_cases = {
        "12.5": "12.50",
        "1.005": "1.01",
        "-1.005": "-1.01",
        " +3 ": "3",
        ".5": "0.5",
        "5.": "5",
        "1e2": "100",
        "1E-2": "0.01",
        "0e99": "0",
        "1e-999999999": "0",
        "0.005": "0.01",
        "99999999999999.99": "99999999999999.99",
    }
    invalid_inputs = [
        None,
        "",
        " ",
        ".",
        "n/a",
        "12,50",
        "¥9.00",
        "１２",
        "1 2",
        "1\n",
        "\t1",
        "NaN",
        "1d",
        "1e",
        "1e14",
        "1e999999999999",
        "99999999999999.995",
    ]
    expected = {raw: Decimal(value) for raw, value in valid_cases.items()}
    assert_expression_results(
        spark, numbers.money("x"), {**expected, **dict.fromkeys(invalid_inputs)}
    )


def test_integer_rejects_non_integers_and_overflow(spark):
    valid_cases = {"7": 7, " -7 ": -7, "+007": 7, "2147483647": 2**31 - 1}
    invalid_cases = dict.fromkeys(["2147483648", "1.0", "1e1", "two", "", None])
    assert_expression_results(
        spark, numbers.integer("x"), {**valid_cases, **invalid_cases}
    )


def test_epoch_ms_accepts_only_years_1970_to_9999(spark):
    max_ms = 253_402_300_799_999
    assert_expression_results(
        spark,
        times.epoch_ms("x"),
        {"0": 0, str(max_ms): max_ms, str(max_ms + 1): None, "-1": None},
    )


def test_timestamps_and_dates_require_exact_format_and_valid_values(spark):
    invalid_inputs = [
        "2024-02-30 00:00:00",
        "2024-01-15 24:00:00",
        "2024-01-15 23:59:60",
        "2024-1-15 00:00:00",
        "2024-01-15T00:00:00",
        "2024-01-15 00:00:00\n",
        "2024-01-15 00:00:00.0",
        "2024-01-15",
        None,
    ]
    assert_expression_results(
        spark,
        times.real_time_ms("x"),
        {"2024-01-15 00:01:05": epoch_ms_at(65), **dict.fromkeys(invalid_inputs)},
    )
    dates = {
        "2024-02-29": datetime.date(2024, 2, 29),
        "1900-01-01": datetime.date(1900, 1, 1),
    }
    invalid_inputs = [
        "2023-02-29",
        "0000-01-01",
        "2024-02",
        " 2024-02-01",
        "2024-02-01 00:00:00",
    ]
    assert_expression_results(
        spark, times.real_date("x"), {**dates, **dict.fromkeys(invalid_inputs)}
    )


def test_age_uses_365_day_years_and_truncates_toward_zero(spark):
    age = times.age_on(F.lit(datetime.date(2004, 1, 15)), times.real_date("x"))
    assert_expression_results(
        spark,
        age,
        {"2024-01-09": 19, "2024-01-10": 20, "2003-06-01": 0, "2002-06-01": -1},
    )


def test_local_hours_follow_daylight_saving(spark):
    hour = times.utc_hour(times.to_local_ms(times.real_time_ms("x"), "Europe/Berlin"))
    assert_expression_results(
        spark, hour, {"2024-03-31 00:59:59": "01", "2024-03-31 01:00:00": "03"}
    )


def test_percent_rounds_half_up_and_returns_zero_for_zero_denominator(spark):
    percentage = numbers.percent(F.col("x")[0], F.col("x")[1])
    pairs = [[1, 16], [0, 0], [2, 3], [23, 80], [5, 5]]
    assert evaluate_expression(spark, percentage, pairs, "ARRAY<BIGINT>") == [
        6.3,
        0.0,
        66.7,
        28.8,
        100.0,
    ]


def test_phone_masks_count_code_points(spark):
    # Synthetic phone numbers.
    prefix_cases = {
        "13812349683": "*******9683",
        "123": "*******",
        "📞123456789": "*******789",
        None: None,
    }
    suffix_cases = {
        "13812349683": "1381*******",
        "": "*******",
        "📞123456789": "📞123*******",
        None: None,
    }
    assert_expression_results(spark, text.mask_phone_prefix("x"), prefix_cases)
    assert_expression_results(spark, text.mask_phone_suffix("x"), suffix_cases)


def test_tokenizer_splits_han_characters_and_keeps_other_words_whole(spark):
    cases = {
        "小米Play 4GB+64GB": ["小", "米", "play", "4gb", "64gb"],
        "Café ＰＲＯ🎁x": ["café", "ｐｒｏ", "x"],
        "+++": [],
    }
    assert_expression_results(spark, text.tokenize_for_search("x"), cases)


def test_cell_deduplication_keeps_last_value_and_drops_null_names(spark):
    row_images = [
        [("b", "1"), (None, "x"), ("a", "2"), ("b", None)],
        [(None, "x")],
        [],
        None,
    ]
    deduplicated = evaluate_expression(
        spark, cells.deduplicate_cells("x"), row_images, cells.CELLS_SCHEMA
    )
    assert deduplicated == [[("a", "2"), ("b", None)], [], [], []]
    assert (
        evaluate_expression(
            spark, cells.get_cell_value("x", "b"), row_images, cells.CELLS_SCHEMA
        )
        == [None] * 4
    )


def _parse_strict_json_object(body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(body, parse_constant=reject_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _generate_fuzzed_bodies():
    """Return handwritten JSON bodies plus random mutations of the well-formed ones."""
    bodies = [
        '{"a":"x","b":{"a":[1,"}"]},"c":-1.5e3}',
        ' {"b" : null, "a" : "q\\"\\u00e9"}\n',
        "{}",
        '{"a":"first","c":true,"a":"last"}',
        '{"a":"x"} y',
        '{"a":"x"}{"a":"y"}',
        '{"a":"x"}]',
        '{"a":"x"},{"a":"y"}',
        '[{"a":"x"}]',
        "{'a':'x'}",
        '{"c":NaN}',
        '{"a":"x","c":"\t"}',
        "null",
        "",
        '"text"',
        '{"a":"x"},null',
        '{"a":"x"},null]',
    ]
    rng = random.Random(1)
    for body in rng.choices(bodies[:4], k=3000):
        position = rng.randrange(len(body))
        inserted = rng.choice(["", *'{}[]",:\\ 0x\n'])
        bodies.append(body[:position] + inserted + body[position + rng.randrange(3) :])
    return list(dict.fromkeys(bodies))


def test_parsers_accept_exactly_the_strict_json_objects(spark):
    bodies = _generate_fuzzed_bodies()
    expected = {body: _parse_strict_json_object(body) is not None for body in bodies}
    assert_expression_results(
        spark, json_objects.parse_object_fields("x", ["a", "b"]).isNotNull(), expected
    )
    assert_expression_results(
        spark, json_objects.parse_object_cells("x").isNotNull(), expected
    )
    assert_expression_results(
        spark, json_objects.parse_tagged_cells("x").isNotNull(), expected
    )


def test_fields_are_parsed_as_strings_and_duplicate_keys_keep_last_value(spark):
    cases = {
        '{"a":7}': "7",
        '{"a":"m\\u005f1"}': "m_1",
        '{"a":"x","a":null}': None,
        '{"A":"x"}': None,
        '{"a":{"k":[1,true]}}': '{"k":[1,true]}',
        '{"b":{"a":"nested"}}': None,
    }
    assert_expression_results(
        spark, json_objects.parse_object_fields("x", ["a"])["a"], cases
    )


def test_type_tagging_handles_long_escaped_strings(spark):
    body = json.dumps({"trace": '"\\' * 50_000})
    json_type = json_objects.get_json_type(
        json_objects.parse_tagged_cells("x")[0]["col_value"]
    )
    assert evaluate_expression(spark, json_type, [body]) == ["string"]
