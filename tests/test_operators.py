"""Test distributed operators against brute-force reference implementations on small datasets."""

import math
import statistics
from collections import Counter
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from emberlake.functions.times import DAY, period_start
from emberlake.operators import blocks
from emberlake.operators.fitting import clipped_moments, fit_trend
from emberlake.operators.graphs import connected_components, trace_roots
from emberlake.operators.joins import lookup, lookup_chain
from emberlake.operators.layout import repartition_for_write, with_hilbert_position
from emberlake.operators.ranking import exact_quantiles, with_rank
from emberlake.operators.rolling import (
    with_latest_state,
    with_preceding_aggregates,
    with_trailing_moments,
)
from emberlake.operators.runs import collapse_runs
from emberlake.operators.sessions import aggregate_partial_sessions
from tests.brute_force import clip, group_by_key
from tests.support import (
    assert_rows,
    at,
    get_file_ranges,
    make_dataframe,
    collect_rows,
    mean_file_scan_fraction,
)

SERIES_SCHEMA = "key int, time timestamp, value double"


def generate_series(values, count=300, seed=1):
    """Return sorted, distinct ``(key, second, value)`` rows with timestamp ties. About half have key 0."""
    rng = Random(seed)
    rows = {
        (rng.choice((0, 0, 1, 2)), rng.randrange(0, 1200, 10), rng.choice(values))
        for _ in range(count)
    }
    return sorted(rows, key=lambda row: (*row[:2], row[2] is not None, row[2]))


def make_series_dataframe(spark, rows):
    return make_dataframe(
        spark, [(key, at(second), value) for key, second, value in rows], SERIES_SCHEMA
    )


@pytest.mark.parametrize(
    ("how", "expected"),
    [
        ("inner", [(1, "a"), (1, "a")]),
        ("left", [(1, "a"), (1, "a"), (2, None), (None, None)]),
        ("semi", [(1,), (1,)]),
        ("anti", [(2,), (None,)]),
    ],
)
def test_lookup_does_not_duplicate_input_rows(spark, any_size, how, expected):
    df = make_dataframe(spark, [(1,), (1,), (2,), (None,)], "key int")
    lookup_df = make_dataframe(
        spark, [(1, "a"), (3, "c"), (None, "n")], "key int, name string"
    )
    assert_rows(lookup(df, lookup_df, "key", how), expected)


def test_lookup_rejects_full_outer_join(spark):
    with pytest.raises(ValueError, match="full"):
        lookup(spark.range(1), spark.range(1), "id", "full")


def test_lookup_chain_stops_at_unmatched_join_key(spark, any_size):
    df = make_dataframe(spark, [(1,), (2,), (3,)], "a int")
    tables = {
        "a": make_dataframe(spark, [(1, 10), (2, 20)], "a int, b int"),
        "b": make_dataframe(spark, [(10, "x")], "b int, c string"),
    }
    assert_rows(lookup_chain(df, tables).select("a", "b", "c"), [(1, 10, "x")])
    left_joined_df = lookup_chain(df, tables, "left").select("a", "b", "c")
    assert_rows(left_joined_df, [(1, 10, "x"), (2, 20, None), (3, None, None)])


@pytest.mark.parametrize("instants", [200_000, 500], ids=["burst", "flood of copies"])
def test_block_size_is_bounded_for_hot_key_within_one_second(spark, instants):
    micros = F.least("id", F.lit(instants - 1))
    df = spark.range(200_000).select(
        F.lit("hot").alias("key"), F.timestamp_micros(micros).alias("time")
    )
    blocked_df = blocks.with_sortable_blocks(df, "key", "time")
    block_stats = sorted(
        collect_rows(
            blocked_df.groupBy("block").agg(F.min("time"), F.max("time"), F.count("*"))
        )
    )
    assert all(prev[2] < curr[1] for prev, curr in pairwise(block_stats))
    assert (
        sum(stats[3] for stats in block_stats) == instants
        and max(stats[3] for stats in block_stats) < 50_000
    )


@pytest.mark.parametrize(
    "micros",
    ["if(id % 20 = 0, id * 1400, 1e8 + id)", "0"],
    ids=["amid traffic", "frozen clock"],
)
def test_burst_is_split_by_row_count_not_time_range(spark, micros):
    df = spark.range(200_000).selectExpr(
        "'hot' AS key", f"timestamp_micros(bigint({micros})) AS time", "id AS value"
    )
    block_sizes_df = (
        blocks.with_sortable_blocks(df, "key", "time", then_by=["value"])
        .groupBy("block")
        .count()
    )
    assert max(size for _, size in collect_rows(block_sizes_df)) < 50_000


def test_trailing_moments_distribute_identical_timestamps_across_partitions(
    spark, small_partitions
):
    df = spark.range(100_000).selectExpr(
        "'hot' AS key", "timestamp_micros(0) AS time", "double(id) AS value"
    )
    moments_df = with_trailing_moments(df, "key", "time", "value", 60)
    partition_sizes = collect_rows(
        moments_df.groupBy(F.spark_partition_id(), "trailing_count").count()
    )
    assert all(
        trailing_count == 0 and size < 50_000
        for _, trailing_count, size in partition_sizes
    )


@pytest.mark.parametrize("block_seconds", [7, 100, DAY])
@pytest.mark.parametrize(("max_gap", "min_length"), [(None, 1), (20, 1), (None, 3)])
def test_collapse_runs_is_unaffected_by_block_size_and_duplicates(
    spark, any_slicing, block_seconds, max_gap, min_length
):
    rows = generate_series([None, 1.0, 1.0, 1.0, 1.0, 1.0, 2.0])
    runs = [[rows[0]]]
    for prev, row in pairwise(rows):
        within_max_gap = max_gap is None or row[1] - prev[1] <= max_gap
        if (row[0], row[2]) == (prev[0], prev[2]) and within_max_gap:
            runs[-1].append(row)
        else:
            runs.append([row])
    expected_runs = [
        run for run in runs if run[0][2] is not None and len(run) >= min_length
    ]

    blocked_df = blocks.with_sortable_blocks(
        make_series_dataframe(spark, rows + rows[::3]),
        "key",
        "time",
        block_seconds,
        ["value"],
    )
    options = {
        "then_by": ["value"],
        "max_gap_seconds": max_gap,
        "min_length": min_length,
    }
    actual_df = collapse_runs(blocked_df, "key", "time", "value", **options)
    assert_rows(
        actual_df,
        [
            (run[0][0], run[0][2], at(run[0][1]), at(run[-1][1]), len(run))
            for run in expected_runs
        ],
    )


@pytest.mark.parametrize("split_at_gap", [True, False])
def test_sessions_split_on_inactivity_gap(spark, split_at_gap):
    rows = generate_series([1.0, 2.0], count=150)
    session_starts = [rows[0][1]]
    for prev, row in pairwise(rows):
        gap = row[1] - prev[1]
        is_new_session = row[0] != prev[0] or gap > 30 or (split_at_gap and gap == 30)
        session_starts.append(row[1] if is_new_session else session_starts[-1])
    session_times = group_by_key(
        ((row[0], at(start), row[2]), at(row[1]))
        for row, start in zip(rows, session_starts, strict=True)
    )

    options = {
        "by": ["value"],
        "measures": [F.count("*").alias("size")],
        "split_at_gap": split_at_gap,
    }
    partial_sessions_df = aggregate_partial_sessions(
        make_series_dataframe(spark, rows), "key", "time", 30, **options
    )
    actual_df = partial_sessions_df.groupBy("key", "start_ts", "value").agg(
        F.max("end_ts"), F.sum("size")
    )
    assert_rows(
        actual_df,
        [
            (*session, max(times), len(times))
            for session, times in session_times.items()
        ],
    )


def test_trailing_moments_stay_accurate_after_outlier_leaves_window(spark, any_slicing):
    rows = [*generate_series([89.5, 90.0, 90.25, 91.0]), (0, 205, 1e12)]
    expected = []
    for key, second, value in rows:
        window_values = [
            v for k, s, v in rows if k == key and second - 60 <= s < second
        ]
        mean = statistics.fmean(window_values) if window_values else None
        stddev = statistics.stdev(window_values) if len(window_values) > 1 else None
        expected.append((key, at(second), value, len(window_values), mean, stddev))
    assert_rows(
        with_trailing_moments(
            make_series_dataframe(spark, rows + rows[::3]), "key", "time", "value", 60
        ),
        expected,
    )


def test_latest_state_respects_lookback_tolerance(spark, any_size, any_slicing):
    rows = generate_series([None, None, None, 1.0, 2.0], count=150) * 2
    expected = []
    for key, second, _ in (row for row in rows if row[2] is None):
        states = [
            (at(s), state)
            for k, s, state in rows
            if k == key and state and second - 30 <= s <= second
        ]
        state_ts, state = max(states, default=(None, None))
        expected.append((key, at(second), state, state_ts))
    assert_rows(
        with_latest_state(
            make_series_dataframe(spark, rows), ["key"], "time", "value", 30
        ),
        expected,
    )


def test_preceding_aggregates_accumulate_across_blocks(spark):
    rows = generate_series([-3.0, 1.0, 2.0, 5.0], count=60)
    expected = []
    for index, (key, second, value) in enumerate(rows):
        preceding_values = [v for k, _, v in rows[:index] if k == key]
        expected.append(
            (
                key,
                at(second),
                value,
                float(sum(preceding_values)),
                max(preceding_values, default=None),
            )
        )

    measures = {"sums": {"total": "value"}, "maxima": {"most": "value"}}
    block = period_start("time", 200)
    assert_rows(
        with_preceding_aggregates(
            make_series_dataframe(spark, rows),
            ["key"],
            ["time", "value"],
            block,
            **measures,
        ),
        expected,
    )


def test_rank_is_global_across_partitions(spark, small_partitions):
    ranked_df = with_rank(spark.range(200), [F.desc("id")], "rank")
    assert_rows(ranked_df, [(200 - value, value) for value in range(200)])


def test_quantiles_are_exact_for_skewed_and_single_row_groups(
    spark, any_size, small_partitions
):
    rng = Random(2)
    rows = (
        [(0, rng.gauss(0, 1)) for _ in range(400)]
        + [(0, 0.25)] * 300
        + [(1, 5.0), (2, -1.0), (2, 3.0)]
    )
    probabilities = {
        "least": 0.0,
        "low": 0.01,
        "median": 0.5,
        "high": 0.99,
        "most": 1.0,
    }
    expected = [
        (key, len(values), *np.quantile(values, list(probabilities.values())).tolist())
        for key, values in group_by_key(rows).items()
    ]
    assert_rows(
        exact_quantiles(
            make_dataframe(spark, rows, "key int, value double"),
            "key",
            "value",
            probabilities,
        ),
        expected,
    )


@pytest.mark.parametrize("max_passes", [2, 15])
def test_sigma_clipping_stops_at_convergence_or_max_passes(spark, max_passes):
    rng = Random(3)
    values_by_key = {
        0: [round(rng.gauss(90, 5), 1) for _ in range(300)] + [850.0, -200.0, 1e5, 1e9],
        1: [0.1] * 7,
        2: [4.0],
        3: [0.0] * 9 + [10.0],
    }
    df = make_dataframe(
        spark,
        [(key, value) for key in values_by_key for value in values_by_key[key]],
        "key int, value double",
    )
    expected = []
    for key, all_values in values_by_key.items():
        inliers, passes = clip(all_values, 3, max_passes)
        expected.append(
            (
                key,
                len(all_values),
                len(inliers),
                passes,
                statistics.fmean(inliers),
                statistics.pstdev(inliers),
            )
        )
    assert_rows(clipped_moments(df, "key", "value", 3, max_passes), expected)


def test_fit_trend_is_numerically_stable_for_large_timestamps(spark):
    seconds = np.arange(0, 3 * DAY, 1000)
    noisy_values = 90 + np.random.default_rng(4).normal(size=len(seconds))
    series = {
        0: 50 + 2.5 * seconds / DAY,
        1: np.full(len(seconds), 77.7),
        2: noisy_values,
    }
    rows = [
        (key, int(second), float(series[key][index]))
        for key in series
        for index, second in enumerate(seconds)
    ]

    days = (seconds - seconds[-1]) / DAY
    expected = [(3, 1, 0.0, None, None, None)]
    for key, values in series.items():
        slope, intercept = np.polyfit(days, values, 1)
        rmse = np.sqrt(np.mean((values - intercept - slope * days) ** 2))
        expected.append(
            (
                key,
                len(seconds),
                float(seconds[-1]),
                float(slope),
                float(intercept),
                round(float(rmse), 6),
            )
        )
    trend_df = fit_trend(
        make_series_dataframe(spark, [*rows, (3, 0, 1.0)]), "key", "time", "value"
    )
    assert_rows(trend_df.withColumn("rmse", F.round("rmse", 6)), expected)


def test_trace_roots_resolves_deep_chain_and_returns_null_for_cycles(spark):
    chain_edges = [(node, node - 1) for node in range(1, 70)]
    cyclic_edges = [(100, 101), (101, 102), (102, 100), (103, 100), (104, 104)]
    expected = [(node, parent, 0, node) for node, parent in chain_edges] + [
        (*edge, None, None) for edge in cyclic_edges
    ]
    assert_rows(
        trace_roots(
            make_dataframe(spark, chain_edges + cyclic_edges, "node int, parent int")
        ),
        expected,
    )


def test_connected_components_on_path_star_and_cycle_graphs(spark):
    path = list(pairwise(Random(5).sample(range(60), 60)))
    star = [(150, leaf) for leaf in range(100, 140)]
    cycle = [(200, 201), (201, 202), (202, 200), (201, 200), (202, 202)]
    components_df = connected_components(
        make_dataframe(
            spark, [*path, *star, *cycle, (300, 300)], "node int, neighbour int"
        )
    )
    non_root_nodes = {node for edge in path + star + cycle for node in edge} - {
        0,
        100,
        200,
    }
    assert_rows(components_df, [(node, node // 100 * 100) for node in non_root_nodes])


def test_repartition_for_write_splits_skewed_value_across_files(spark):
    df = spark.range(4000).select(F.greatest("id", F.lit(2000)).alias("value"))
    partitioned_rows = collect_rows(
        repartition_for_write(df, 8, ["value"]).select("value", F.spark_partition_id())
    )
    assert all(
        prev[1] <= curr[0] for prev, curr in pairwise(get_file_ranges(partitioned_rows))
    )
    assert (
        max(
            map(
                len,
                group_by_key(
                    (partition_id, value) for value, partition_id in partitioned_rows
                ).values(),
            )
        )
        < 1000
    )


@pytest.mark.parametrize("axes", ["xy", "xyz"])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, axes):
    cells = list(product(range(8), repeat=len(axes)))
    grid_df = make_dataframe(
        spark, cells, ", ".join(f"{axis} int" for axis in axes)
    ).withColumn("cell", F.array(*axes))
    path = sorted(
        collect_rows(
            with_hilbert_position(grid_df, list(axes), "position", 3).select(
                "position", "cell"
            )
        )
    )
    assert [position for position, _ in path] == list(range(len(cells)))
    assert all(math.dist(prev[1], curr[1]) == 1 for prev, curr in pairwise(path))


def test_clustering_enables_data_skipping_on_both_columns_with_mixed_types_and_outliers(
    spark,
):
    grid = [
        (at(2.0**step), f"name-{name:02}") for step in range(30) for name in range(30)
    ] + [(None, None)]
    clustered_df = repartition_for_write(
        make_dataframe(spark, grid, "time timestamp, name string"), 16, ["time", "name"]
    )
    partitioned_rows = collect_rows(clustered_df.select("*", F.spark_partition_id()))
    assert Counter(row[:2] for row in partitioned_rows) == Counter(grid)
    for column in (0, 1):
        assert (
            mean_file_scan_fraction(
                [(row[column], row[2]) for row in partitioned_rows if row[column]]
            )
            < 0.5
        )
