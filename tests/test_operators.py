"""Test the generic operators against brute-force results on multi-partition DataFrames."""

import math
import random
import subprocess
import sys
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from blotter.operators import proximity
from blotter.operators.cleaning import (
    cleaning_report,
    deduplicate_rows,
    drop_incomplete,
)
from blotter.operators.distribution import Distribution
from blotter.operators.joins import (
    fits_in_broadcast,
    lookup_join,
    salted_join,
    split_by_bloom_filter,
    find_duplicate_key_rows,
)
from blotter.operators.kernels import count_neighbours, merge_links
from blotter.operators.kmeans import assign_to_centres, fit_centres
from blotter.operators.numbering import add_sequential_ids
from blotter.operators.odds import LogOddsModel
from blotter.operators.profiling import profile
from blotter.operators.proximity import count_recent_neighbours
from blotter.operators.regions import label_regions
from blotter.operators.regression import LineFit, fit_shared_design
from blotter.operators.smoothing import ExponentialSmoother
from blotter.operators.timeseries import (
    build_event_spans,
    expand_to_days,
    fill_gaps,
    merge_spans,
)
from blotter.period import CALENDAR_PERIOD, Period
from tests.support import (
    NAN,
    assert_rows_equal,
    at,
    day,
    flood_fill,
    get_executed_plan,
    tuples,
)

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.mark.parametrize("partitions", [1, 13])
def test_sequential_ids_are_contiguous_for_any_partitioning(spark, partitions):
    values = random.Random(1).sample(range(-(10**15), 10**15), 3000)
    df = spark.createDataFrame([(v,) for v in [*values, None]], "v long").repartition(
        partitions
    )
    assert tuples(add_sequential_ids(df, ["v"], "id", 1000)) == list(
        enumerate([None, *sorted(values)], 1000)
    )


def test_sequential_ids_on_empty_input(spark):
    assert tuples(add_sequential_ids(spark.range(0), ["id"], "number")) == []


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one key and a few have a null key."""
    return spark.range(60_000).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 1000 > 1 THEN id % 5000 END AS key"
    )


@pytest.mark.parametrize("counted", [False, True])
def test_salted_join_matches_left_join(spark, skewed, counted):
    lookup_df = spark.range(8000).selectExpr(
        "nullif(id % 4000, 0) AS key", "id AS value"
    )
    key_counts = skewed.groupBy("key").count() if counted else None
    expected = skewed.join(lookup_df, "key", "left").select("id", "key", "value")
    assert tuples(
        salted_join(skewed, lookup_df, ["key"], ["id"], key_counts)
    ) == tuples(expected)


def test_lookup_join_spreads_hot_key_across_partitions(spark, skewed):
    joined = lookup_join(skewed, spark.range(5000).toDF("key"), ["key"], ["id"])
    partition_sizes = [
        count for _, count in joined.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 60_000 and max(partition_sizes) < 0.2 * 60_000


def test_lookup_join_broadcasts_only_when_measured_size_fits(spark, skewed, configure):
    configure("spark.blotter.maxBroadcastBytes", "10000")
    small_df, large_df = (
        spark.range(10).selectExpr("id AS key", f"repeat('x', {n})") for n in (10, 1000)
    )
    assert fits_in_broadcast(small_df.limit(0))
    assert "Broadcast" in get_executed_plan(
        lookup_join(skewed, small_df, ["key"], ["id"])
    )
    configure("spark.sql.autoBroadcastJoinThreshold", "1g")
    assert "ShuffledHashJoin" in get_executed_plan(
        lookup_join(skewed, large_df, ["key"], ["id"])
    )
    assert "SortMergeJoin" in get_executed_plan(
        lookup_join(skewed, large_df, ["key"], ["id"], table_bytes=10**12)
    )


def test_quantiles_of_groups_spanning_many_partitions(spark):
    rng = random.Random(2)
    groups = {
        "huge": [rng.gauss(0, 1) for _ in range(4001)],
        "lumpy": [5.0] * 900 + [float(rng.randrange(12)) for _ in range(600)],
        "four": [1.0, 2.0, 3.0, 10.0],
        "one": [-2.5],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = spark.createDataFrame(rows, "name string, value double")
    counts = df.groupBy("name", "value").count()
    probabilities = {f"q{i}": i / 16 for i in range(17)}
    assert_rows_equal(
        Distribution(counts, ["name"]).quantiles(probabilities),
        [
            (name, *np.quantile(v, list(probabilities.values())).tolist())
            for name, v in groups.items()
        ],
    )


def test_median_interpolates_across_partition_boundary(spark):
    counts = spark.range(8).selectExpr(
        "0 AS name", "double(id * id) AS value", "1L AS count"
    )
    assert_rows_equal(
        Distribution(counts, ["name"]).quantiles({"median": 0.5}), [(0, 12.5)]
    )


def test_profile_supports_any_flat_schema(spark):
    df = spark.createDataFrame(
        [
            (1, 1.0, "é", True, 10**15 + 1, None),
            (2, NAN, "", None, 10**15 + 3, None),
            (3, None, None, True, None, None),
        ],
        "key int, `a.b c` double, value string, count boolean, column_name long, blank double",
    )
    stats = {row.column_name: row for row in profile(df, exclude=["key"]).collect()}
    counts = {
        c: (r.non_null_values, r.distinct_values, r.row_count) for c, r in stats.items()
    }
    assert counts == {
        "a.b c": (1, 1, 3),
        "value": (2, 2, 3),
        "count": (2, 1, 3),
        "column_name": (2, 2, 3),
        "blank": (0, 0, 3),
    }
    assert [stats[name].size_mib * 2**20 for name in ("a.b c", "value", "count")] == [
        24,
        2,
        3,
    ]
    assert (stats["a.b c"].p25, stats["a.b c"].std) == (1.0, None)
    assert stats["column_name"].std == 1.41
    assert stats["count"].mean is None and stats["blank"].p50 is None


def test_profile_lists_columns_of_empty_table(spark):
    df = spark.range(0).selectExpr("id", "string(id) AS text")
    result = profile(df).select("column_name", "row_count", "pct_null", "mean")
    assert_rows_equal(result, [("id", 0, None, None), ("text", 0, None, None)])


def test_cleaning_counts_missing_values_and_duplicates_among_complete_rows(spark):
    rows = [(1, 1.0, "")] * 3 + [(1, 2.0, "x")] + [(2, NAN, None)] * 2
    df = spark.createDataFrame(rows, "key int, `a.b` double, text string")
    assert_rows_equal(cleaning_report(df), [(6, 4, 2, 2, 4)])
    assert_rows_equal(cleaning_report(df, screen_by=["key"]), [(6, 4, 2, 2, 4)])
    assert_rows_equal(cleaning_report(df, ["key"]), [(6, 4, 2, 3, 4)])
    assert_rows_equal(cleaning_report(drop_incomplete(df)), [(4, 0, 0, 2, 4)])
    assert_rows_equal(cleaning_report(df.limit(0)), [(0, 0, 0, 0, 0)])
    assert_rows_equal(
        deduplicate_rows(drop_incomplete(df), "key"),
        [(1, 1.0, "", 3), (1, 2.0, "x", 1)],
    )


def test_expand_to_days_clips_to_calendar_period(spark):
    years = spark.sql("VALUES (2004), (2012), (2025), (2026), (NULL) t(year)")
    days = expand_to_days(years, expr("make_date(year, 1, 1)"), "year", CALENDAR_PERIOD)
    assert_rows_equal(days.groupBy("year").count(), [(2012, 366), (2025, 1)])
    days = expand_to_days(
        years, expr("make_date(year, 2, 1)"), "month", CALENDAR_PERIOD
    )
    assert_rows_equal(days.groupBy("year").count(), [(2012, 29)])


def test_fills_leading_interior_and_trailing_gaps(spark):
    counts = spark.sql(
        "VALUES (1, DATE '2019-02-01', 5), (1, DATE '2019-04-01', 6) t(id, month, n)"
    )
    filled = fill_gaps(
        counts, ["id"], "month", "month", Period.parse("2019-01-20..2019-05-02")
    )
    assert tuples(filled) == [
        (1, day(f"2019-0{m}-01"), n) for m, n in enumerate([0, 5, 0, 6, 0], 1)
    ]


def test_span_gap_threshold_is_inclusive(spark):
    start = at("2019-03-08 02:30")
    gap = timedelta(hours=72)
    epsilon = timedelta(microseconds=1)
    times = [start, start, start + gap, start + 2 * gap + epsilon]
    events = spark.createDataFrame(
        [(1, time) for time in times], "id int, time timestamp_ntz"
    )
    spans = merge_spans(
        build_event_spans(events, ["id"], "time", gap, [F.count("*").alias("n")]),
        ["id"],
        gap,
    )
    assert_rows_equal(spans, [(1, start, start + gap, 3), (1, times[3], times[3], 1)])


def test_line_fit_handles_regular_and_degenerate_inputs(spark):
    points = {
        "rising": [(1.0, 2.0), (2.0, 4.0), (3.0, 7.0), (9.0, None), (None, 9.0)],
        "flat": [(float(x), 0.1) for x in range(30)],
        "upright": [(0.1, float(y)) for y in range(30)],
        "single": [(1.0, 1.0)],
    }
    rows = [
        (name, *point)
        for name, group_points in points.items()
        for point in group_points
    ]
    fit = LineFit("x", "y")
    grouped = spark.createDataFrame(rows, "name string, x double, y double").groupBy(
        "name"
    )
    assert_rows_equal(
        grouped.agg(fit.point_count, fit.slope, fit.intercept, fit.correlation**2),
        [
            ("rising", 3, 2.5, -2 / 3, 75 / 76),
            ("flat", 30, 0.0, 0.1, None),
            ("upright", 30, None, None, None),
            ("single", 1, None, None, None),
        ],
    )


@pytest.mark.parametrize("second_predictor", ["0.1D", "3 * id + 0.7D"])
def test_rank_deficient_design_yields_null_fit(spark, second_predictor):
    design = spark.range(20).selectExpr(
        "id", "double(id) AS a", f"{second_predictor} AS b"
    )
    counts = spark.range(5, 25).selectExpr("id", "'key' AS key", "id % 3 + 1 AS n")
    assert_rows_equal(
        fit_shared_design(counts, ["key"], "n", design, "id"),
        [("key", 20, 30, *[None] * 4)],
    )


def test_constant_counts_yield_fit_with_null_r_squared(spark):
    design = spark.range(20).selectExpr("id", "double(id) AS a")
    counts = spark.range(20).selectExpr("id", "'key' AS key", "4 AS n")
    assert_rows_equal(
        fit_shared_design(counts, ["key"], "n", design, "id"),
        [("key", 20, 80, None, 4.0, 0.0)],
    )


def test_kmeans_breaks_ties_by_lowest_id_and_keeps_empty_cluster_centre(spark):
    points = spark.sql("VALUES (1D, 0D, 3), (-3D, 0D, 1) t(x, y, weight)")
    centres = spark.sql("VALUES (2, 2D, 1D), (1, 0D, 1D) t(centre, x, y)")
    assert_rows_equal(fit_centres(points, centres, 1), [(1, 0.0, 0.0), (2, 2.0, 1.0)])


def test_multi_pass_assignment_considers_all_centres(spark):
    points = spark.range(40).selectExpr("id + 0.5D AS x", "0D AS y")
    centres = spark.range(40).selectExpr("id AS centre", "double(id) AS x", "0D AS y")
    expected = [(i + 0.5, 0.0, i, 0.5) for i in range(40)]
    assert_rows_equal(assign_to_centres(points, centres, 40, per_pass=15), expected)


def test_smoother_extrapolates_constant_and_linear_series():
    assert ExponentialSmoother(0.5, with_trend=False).weights(4) @ [
        7,
        7,
        7,
        7,
    ] == pytest.approx(7)
    assert ExponentialSmoother(0.5, with_trend=True).weights(4) @ [
        10,
        8,
        6,
        4,
    ] == pytest.approx(2)


def test_executor_kernels_unpickle_without_importing_package():
    script = "import pickle, sys; pickle.load(sys.stdin.buffer); assert 'blotter' not in sys.modules"
    pickled_kernels = cloudpickle.dumps([count_neighbours, merge_links])
    subprocess.run([sys.executable, "-c", script], input=pickled_kernels, check=True)


@pytest.mark.parametrize("tile_side", [3, 256])
def test_regions_are_merged_across_tiles(spark, tile_side):
    rng = random.Random(3)
    cells = {(rng.randrange(-20, 20), rng.randrange(-20, 20)) for _ in range(750)}
    cells |= {(x, 40 + abs(x % 14 - 7)) for x in range(-150, 150)} | {(400, 400)}
    grid = spark.createDataFrame(sorted(cells), "cell_x long, cell_y long")
    expected = [(*cell, *region) for cell, region in flood_fill(cells).items()]
    assert_rows_equal(
        label_regions(grid, tile_side).select(*grid.columns, "region_x", "region_y"),
        expected,
    )


@pytest.mark.parametrize(("radius", "days"), [(5.0, 7), (0.0, 1), (13.0, 3)])
@pytest.mark.parametrize("bucket_size", [30, 40_000])
def test_neighbour_counts_match_brute_force_with_spatial_skew(
    spark, radius, days, bucket_size
):
    rng = random.Random(4)
    sparse = [
        (rng.randrange(-40, 40), rng.randrange(-40, 40), rng.randrange(-9, 9))
        for _ in range(1500)
    ]
    dense = [
        (rng.randrange(80) / 4, rng.randrange(80) / 4, rng.randrange(3))
        for _ in range(1500)
    ]
    events = sparse + dense + [(3, 4, 1)] * 300 + [(0, 0, 2)] * 300
    site_counts = Counter(events)

    def count_by_brute_force(x, y, event_day):
        recent = [
            (math.hypot(x - u, y - v), n)
            for (u, v, t), n in site_counts.items()
            if 1 <= event_day - t <= days
        ]
        return sum(n for d, n in recent if d <= radius), sum(
            n for d, n in recent if d == 0
        )

    expected_counts = {site: count_by_brute_force(*site) for site in site_counts}
    rows = [
        (i, float(x), float(y), event_day) for i, (x, y, event_day) in enumerate(events)
    ]
    df = spark.createDataFrame(rows, "id long, x double, y double, day int")
    assert_rows_equal(
        count_recent_neighbours(df, "id", radius, days, bucket_size),
        [(i, *expected_counts[site]) for i, site in enumerate(events)],
    )


def test_neighbour_counts_with_zero_radius_over_large_area_and_date_range(spark):
    points = [(0.0, 0.0), (333.3, 777.7), (1000.0, 1000.0)]
    events = [
        (*point, event_day) for point in points for event_day in (0, 1, 3000, 3001)
    ]
    rows = [(i, *event) for i, event in enumerate(events)]
    df = spark.createDataFrame(rows, "id long, x double, y double, day int")
    expected = [(i, i % 2, i % 2) for i in range(len(rows))]
    assert_rows_equal(count_recent_neighbours(df, "id", 0.0, 7), expected)


def count_distance_input_rows(spark, monkeypatch, num_events: int, side: float) -> int:
    """Count the rows passed to the distance kernel for pseudo-random points in a square."""
    input_row_count = spark.sparkContext.accumulator(0)

    def count_neighbours_spy(sites, radius, days):
        input_row_count.add(len(sites))
        return count_neighbours(sites, radius, days)

    monkeypatch.setattr(proximity, "count_neighbours", count_neighbours_spy)
    coord_exprs = (
        f"{side}D * pmod(xxhash64(id, '{axis}'), 1e6) / 1e6 AS {axis}" for axis in "xy"
    )
    events = spark.range(num_events).selectExpr(
        "id", *coord_exprs, "int(id % 2) AS day"
    )
    result = count_recent_neighbours(events, "id", 10.0, 7, bucket_size=10).toPandas()
    _, x, y, event_day = events.toPandas().to_numpy().T
    in_radius = np.hypot(x[:, None] - x[::2], y[:, None] - y[::2]) <= 10
    assert (
        result.sort_values("id").near_count.tolist()
        == (in_radius.sum(axis=1) * event_day).tolist()
    )
    return input_row_count.value


def test_dense_area_uses_aggregates_and_computes_distances_only_at_boundary(
    spark, monkeypatch
):
    """With 100 sites per task, an all-pairs comparison would process each site 79 times."""
    assert count_distance_input_rows(spark, monkeypatch, 4000, side=5) == 0
    assert count_distance_input_rows(spark, monkeypatch, 4000, side=10) < 79 / 3 * 4000


def test_log_odds_model_broadcasts_each_factor_based_on_its_size(spark, configure):
    configure("spark.blotter.maxBroadcastBytes", "2000")
    df = spark.range(500).selectExpr(
        "id", "id % 3 = 0 AS hit", "id % 2 AS kind", "id % 5 AS narrow", "id AS wide"
    )
    plan = get_executed_plan(
        LogOddsModel(df, "hit", ["kind"], ["wide", "narrow"]).score(df, "id", "p")
    )
    assert (plan.count("BroadcastHashJoin"), plan.count("ShuffledHashJoin")) == (2, 1)


@pytest.mark.parametrize(("cell_evidence", "rate"), [(math.inf, 0.9), (1.0, 0.02)])
def test_cell_evidence_caps_weight_of_identical_rows(spark, cell_evidence, rate):
    df = spark.range(1000).selectExpr(
        "id < 900 AS hit", "0 AS kind", "greatest(id, 899) AS level"
    )
    model = LogOddsModel(df, "hit", ["kind"], ["level"], cell_evidence)
    assert model.groups.first().rate == pytest.approx(rate, abs=0.01)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, configure):
    configure("spark.blotter.maxBroadcastBytes", "4096")
    candidates, unmatched = map(
        tuples,
        split_by_bloom_filter(spark.range(10_000), spark.range(0, 10_000, 20), ["id"]),
    )
    assert sorted(candidates + unmatched) == [(key,) for key in range(10_000)]
    assert all(key % 20 for key, in unmatched) and len(candidates) < 1500


def test_finds_duplicate_keys_when_hot_key_is_salted(spark):
    key_expr = (
        "CASE WHEN id < 20000 THEN -1 WHEN id < 20010 THEN id div 2 ELSE id END AS key"
    )
    duplicates = find_duplicate_key_rows(
        spark.range(21_000).selectExpr("id", key_expr), ["key"], ["id"]
    )
    assert tuples(duplicates.select("id")) == [(i,) for i in range(20_010)]
