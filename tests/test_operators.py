"""Test operators against brute-force results on random rows with a hot key, ties and duplicates."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartpulse.functions.times import HOUR_MS
from cartpulse.operators import bloom, intervals, ordered
from cartpulse.operators.arrays import explode_counts
from cartpulse.operators.joins import lookup_join
from cartpulse.operators.neighbours import nearest_neighbours
from cartpulse.operators.versions import earliest, latest
from tests.support import (
    assert_rows_equal,
    create_df,
    collect_rows,
    measure_shuffle_bytes,
)

EVENT_SCHEMA = "key STRING, ts BIGINT, seq BIGINT, value INT"


def generate_random_events(seed, count=300, span=120, unit=1):
    rng = random.Random(seed)
    keys = ["hot"] * 4 + ["a", "b", "c", ""]
    return [
        (rng.choice(keys), rng.randrange(-span, span) * unit, seq, rng.randrange(5))
        for seq in range(count)
    ]


def get_final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_latest_and_earliest_preserve_whole_rows_including_nulls(spark):
    df = create_df(
        spark, [("k", 1, 1, 7), ("k", 2, 2, 8), ("k", 2, 3, None)] * 2, EVENT_SCHEMA
    )
    assert collect_rows(latest(df, ["key"], ["ts", "seq"])) == [("k", 2, 3, None)]
    assert collect_rows(earliest(df, ["key"], ["ts", "seq"])) == [("k", 1, 1, 7)]


def test_latest_and_top_k_reduce_hot_key_before_shuffle(spark):
    df = spark.range(1000, numPartitions=4).withColumn("key", F.col("id") % 2)
    for result_df in latest(df, ["key"], ["id"]), ordered.top_k(
        df, ["key"], ["id"], 10
    ):
        pre_shuffle_plan = get_final_plan(result_df).split("Exchange")[-1]
        assert "WindowGroupLimit" in pre_shuffle_plan


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_join_splits_skewed_partition_between_aggregations_on_join_key(
    spark, how
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "40")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000)
    fact_df = session.range(90_000, numPartitions=8).withColumn("key", skewed_key)
    dimension_df = fact_df.groupBy("key").agg(F.min("id").alias("least"))
    joined_df = lookup_join(fact_df, dimension_df, ["key"], how)
    aggregated_df = joined_df.groupBy("key").agg(F.max(F.struct("*")))
    assert "skew=true" in get_final_plan(aggregated_df)


def test_explode_counts_handles_arrays_of_any_length(spark):
    arrays = [
        [],
        None,
        ["b", "a", "b"],
        [str(number % 50_000) for number in range(120_000)],
    ]
    df = create_df(spark, enumerate(arrays), "id INT, words ARRAY<STRING>")
    expected = [
        (row_id, word, count, index == 0)
        for row_id, words in enumerate(arrays)
        for index, (word, count) in enumerate(sorted(Counter(words).items()))
    ]
    assert collect_rows(explode_counts(df, "words", "word")) == expected


def test_running_aggregates_carry_across_buckets_in_both_directions(spark):
    events = generate_random_events(1)
    result_df = ordered.with_scans(
        create_df(spark, events, EVENT_SCHEMA),
        ["key"],
        ["ts", "seq"],
        F.floor(F.col("ts") / 7),
        total=ordered.sum_before("value"),
        highest=ordered.max_before("seq"),
        following=ordered.min_after("ts"),
    )
    expected = []
    for event in events:
        preceding = [
            other for other in events if other[0] == event[0] and other < event
        ]
        following = [
            other for other in events if other[0] == event[0] and other > event
        ]
        total = sum(other[3] for other in preceding)
        max_seq = max((other[2] for other in preceding), default=None)
        expected.append(
            (
                *event,
                total,
                max_seq,
                min((other[1] for other in following), default=None),
            )
        )
    assert_rows_equal(collect_rows(result_df), expected)


def test_as_of_join_finds_effective_version_with_unbounded_lookback(spark):
    versions = generate_random_events(2, count=60, unit=HOUR_MS // 4)
    probes = [
        *generate_random_events(3, unit=HOUR_MS // 4),
        (None, 0, -1, 0),
        ("unknown", 0, -2, 0),
    ]
    duplicated_versions_df = create_df(spark, versions * 2, EVENT_SCHEMA)
    joined_df = ordered.as_of_join(
        create_df(spark, probes, EVENT_SCHEMA), duplicated_versions_df, "key", "ts", "v"
    )
    expected = []
    for key, ts, seq, _ in probes:
        effective_version = max(
            (v for v in versions if v[0] == key and v[1] <= ts), default=[None] * 4
        )
        expected.append((seq, effective_version[2], effective_version[3]))
    assert_rows_equal(joined_df.select("seq", "v.seq", "v.value").collect(), expected)


@pytest.mark.parametrize("k", [3, 1200])
def test_first_k_per_key_handles_small_and_large_k(spark, k):
    events = generate_random_events(4, count=3000)
    first_k_df = ordered.first_k_per_key(
        create_df(spark, events, EVENT_SCHEMA), ["key"], ["ts", "seq"], k
    )
    expected = [
        (*event, position)
        for key in {event[0] for event in events}
        for position, event in enumerate(
            sorted(e for e in events if e[0] == key)[:k], 1
        )
    ]
    assert_rows_equal(collect_rows(first_k_df), expected)


@pytest.mark.parametrize("length", [1, 12])
def test_sliding_counts_match_brute_force_window_counts(spark, length):
    events = generate_random_events(5, count=150)
    events_df = create_df(spark, events, EVENT_SCHEMA)
    covered_points = [
        (key, ts + offset, value)
        for key, ts, _, value in events
        for offset in range(length)
    ]

    def expand_runs(runs_df):
        runs = collect_rows(runs_df, "key", "run_start", "run_end", "level")
        return [
            ((key, ts), count)
            for key, start, end, count in runs
            for ts in range(start, end)
        ]

    counts_df = intervals.sliding_count(events_df, ["key"], F.col("ts"), length)
    assert_rows_equal(
        expand_runs(counts_df), Counter(point[:2] for point in covered_points).items()
    )
    distinct_counts_df = intervals.sliding_count_distinct(
        events_df, ["key"], "value", F.col("ts"), length
    )
    assert_rows_equal(
        expand_runs(distinct_counts_df),
        Counter(point[:2] for point in set(covered_points)).items(),
    )


def test_interval_coverage_matches_range_join(spark):
    spans = generate_random_events(6, count=40)
    probes = generate_random_events(7)
    intervals_df = intervals.union_intervals(
        create_df(spark, spans, EVENT_SCHEMA), ["key"], F.col("ts"), 9
    )
    flagged_df = intervals.with_covered(
        create_df(spark, probes, EVENT_SCHEMA), F.col("ts"), intervals_df, ["key"], 9
    )
    expected = [
        (*p, any(s[0] == p[0] and 0 <= p[1] - s[1] < 9 for s in spans)) for p in probes
    ]
    assert_rows_equal(collect_rows(flagged_df), expected)


def test_max_within_tolerance_returns_one_maximum_per_matched_probe(spark):
    candidates = generate_random_events(8, count=120)
    probes = generate_random_events(9)
    candidates_df = create_df(spark, candidates, EVENT_SCHEMA).withColumnRenamed(
        "seq", "offer"
    )
    matches_df = intervals.max_within_tolerance(
        create_df(spark, probes, EVENT_SCHEMA), candidates_df, "key", "ts", "offer", 6
    )
    actual = collect_rows(matches_df.groupBy("seq").agg(F.max("offer"), F.count("*")))
    matches_by_probe = {
        p[2]: [c[2] for c in candidates if c[0] == p[0] and abs(c[1] - p[1]) <= 6]
        for p in probes
    }
    assert [row[:2] for row in actual] == [
        (seq, max(matches)) for seq, matches in matches_by_probe.items() if matches
    ]
    assert max(row[2] for row in actual) == 1


def test_max_within_tolerance_scales_linearly_on_single_hot_key(spark):
    df = spark.range(100_000).selectExpr("'hot' AS key", "id AS ts", "id AS offer")
    matches_df = intervals.max_within_tolerance(
        df.drop("offer"), df, "key", "ts", "offer", 60_000
    )
    assert matches_df.filter("offer = least(ts + 60000, 99999)").count() == 100_000


def test_lookup_join_matches_equal_keys_of_different_types(spark):
    int_keys_df = spark.range(5).select(F.col("id").cast("int"))
    assert lookup_join(int_keys_df, spark.range(5), ["id"], "inner").count() == 5


def test_pair_with_next_rows_spans_chunk_boundaries(spark):
    events = sorted(generate_random_events(3))
    expected = [
        (event[2], next_event[2])
        for index, event in enumerate(events)
        for next_event in events[index + 1 : index + 4]
        if event[0] == next_event[0]
    ]
    events_df = create_df(spark, events, EVENT_SCHEMA)
    pairs_df = ordered.pair_with_next_rows(
        events_df, ["key"], ["ts", "seq"], "seq", 3, piece_rows=7
    )
    assert_rows_equal(collect_rows(pairs_df), expected)


def test_bloom_filters_have_no_false_negatives_and_few_false_positives(spark):
    values_df = spark.range(40_000).select(
        F.lit(1).alias("day"), F.col("id").cast("string").alias("v")
    )
    is_member = F.col("v").cast("int") < 20_000
    filters_df = bloom.build_bloom_filters(values_df.filter(is_member), "day", "v")
    hits_df = bloom.might_contain(values_df, filters_df, "day", "v").filter(
        "might_contain"
    )
    true_positives, false_positives = hits_df.agg(
        F.count_if(is_member), F.count_if(~is_member)
    ).first()
    assert true_positives == 20_000
    assert false_positives < 100
    missing_filter_df = bloom.might_contain(
        values_df.withColumn("day", F.lit(2)), filters_df, "day", "v"
    )
    assert missing_filter_df.filter("might_contain").isEmpty()


@pytest.mark.parametrize("size, spread", [(16, 0.5), (32, 100)])
def test_nearest_neighbours_meets_recall_threshold(spark, size, spread):
    rng = np.random.default_rng(1)
    points = np.repeat(rng.normal(size=(150, size)), 30, axis=0)
    points += spread * rng.normal(size=points.shape)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    rows = [(str(node), point) for node, point in enumerate(points.tolist())]
    vectors_df = create_df(spark, rows, "node STRING, vector ARRAY<FLOAT>")
    actual = set(collect_rows(nearest_neighbours(vectors_df, 5), "src", "dst"))
    exact_knn = np.argsort(-points @ points.T, axis=1)[:, 1:6]
    expected = {
        (str(node), str(neighbour))
        for node, neighbours in enumerate(exact_knn)
        for neighbour in neighbours
    }
    assert len(actual) == len(expected)
    assert len(actual & expected) >= 0.95 * len(expected)
    assert nearest_neighbours(vectors_df.limit(1), 5).isEmpty()


def test_nearest_neighbours_bounds_shuffle_bytes_per_vector(spark):
    points = np.random.default_rng(2).normal(size=(2100, 32))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    rows = [(str(node), point) for node, point in enumerate(points.tolist())]
    vectors_df = create_df(spark, rows, "node STRING, vector ARRAY<FLOAT>")
    assert (
        0
        < measure_shuffle_bytes(spark, lambda: nearest_neighbours(vectors_df, 5))
        < 10_000 * len(rows)
    )
