"""Validate sketches against exact results and model predictions against observed outcomes."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import date
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from ranklake.models import bands, outlook, segments
from ranklake.operators import sketches
from ranklake.queries import estimates, inputs
from tests import by_hand
from tests.support import assert_same_rows, players, collect_rows, table

MODELS = [outlook.forecast_points, outlook.predict_promotion, outlook.predict_dropout]


def about(rows):
    return pytest.approx(
        len({row["idpersona"] for row in rows} - {None}), rel=0.05, abs=2
    )


def get_month_end_standings(data_dir, month):
    rows = [
        row
        for row in table(data_dir, "raw_players")
        if row["processing_date"].startswith(month)
    ]
    return {row["idpersona"]: row for row in by_hand.standings(rows)}


def get_month_end_points(data_dir, month, low=-math.inf, high=math.inf):
    points_by_player = {
        player: row["puntos"]
        for player, row in get_month_end_standings(data_dir, month).items()
    }
    return {
        player: value
        for player, value in points_by_player.items()
        if value is not None and low <= value < high
    }


def area_under_curve(scores_and_labels):
    positive_scores = np.array([score for score, label in scores_and_labels if label])[
        :, None
    ]
    negative_scores = np.array(
        [score for score, label in scores_and_labels if not label]
    )
    return (
        (positive_scores > negative_scores) + 0.5 * (positive_scores == negative_scores)
    ).mean()


def band_cost(values):
    return len(values) * np.log1p(values).var()


def min_banding_cost(values, num_bands):
    log_values = np.log1p(sorted(values))
    min_costs = np.array([0.0] + [math.inf] * len(log_values))
    for _ in range(num_bands):
        for end in range(len(log_values), 0, -1):
            tail = log_values[:end][::-1] - log_values[end - 1]
            costs = np.cumsum(tail**2) - np.cumsum(tail) ** 2 / np.arange(1, end + 1)
            min_costs[end] = (min_costs[:end] + costs[::-1]).min()
    return min_costs[-1]


def assert_near_optimal_bands(bands_df, values):
    actual = sorted(collect_rows(bands_df))
    band_values = [
        [value for value in values if low <= value <= high]
        for _, low, high, _ in actual
    ]
    assert actual == [
        (band_id, min(band), max(band), len(band))
        for band_id, band in enumerate(band_values, start=1)
    ]
    assert len(actual) == min(4, len(set(values)))
    assert sum(map(len, band_values)) == len(values)
    assert (
        sum(map(band_cost, band_values)) <= 1.02 * min_banding_cost(values, 4) + 1e-25
    )


def test_approx_team_players_is_within_tolerance(spark, data_dir):
    rows_by_team = by_hand.group_by(
        table(data_dir, "raw_players"), lambda row: row["equipovoleyplaya"]
    )
    result = {
        team: counts
        for team, *counts in collect_rows(
            estimates.approx_team_players(spark, data_dir)
        )
    }
    assert result == {
        team: [len(rows), about(rows)] for team, rows in rows_by_team.items()
    }


def test_sketch_handles_high_cardinality_and_empty_ids(spark):
    large_df = spark.range(300_000).select(
        (col("id") % 200_000).cast("string").alias("idpersona"), lit("large")
    )
    edge_cases_df = players(
        spark, [("", None, None, "blank", None), (None, None, None, "none", None)]
    )
    df = edge_cases_df.select("idpersona", "equipovoleyplaya").union(large_df)
    counts = {
        team: estimate
        for team, _, estimate in collect_rows(sketches.estimate_players_per_team(df))
    }
    assert counts == {"blank": 1, "none": 0, "large": pytest.approx(200_000, rel=0.03)}


def test_approx_rolling_active_players_is_within_tolerance(spark, data_dir):
    rows_by_day = by_hand.group_by(
        table(data_dir, "raw_players"),
        lambda row: date.fromisoformat(row["processing_date"]),
    )
    expected = {}
    for window_end, rows in rows_by_day.items():
        window_rows = [
            row
            for day in rows_by_day
            if 0 <= (window_end - day).days < 90
            for row in rows_by_day[day]
        ]
        expected[window_end.isoformat()] = [
            len(window_rows),
            about(rows),
            about(window_rows),
        ]
    assert {
        day: counts
        for day, *counts in collect_rows(
            estimates.approx_rolling_active_players(spark, data_dir)
        )
    } == expected


def test_monthly_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    scored_rows = [
        row for row in table(data_dir, "raw_players") if row["puntos"] is not None
    ]
    rows_by_month = by_hand.group_by(
        scored_rows, lambda row: row["processing_date"][:7]
    )
    result = collect_rows(estimates.approx_points_quantiles(spark, data_dir))
    assert sorted(row[:2] for row in result) == sorted(
        product(rows_by_month, (10, 25, 50, 75, 90, 99))
    )
    for month, pct, count, estimate in result:
        values = sorted(row["puntos"] for row in rows_by_month[month])
        assert count == len(values) and estimate in values
        assert 100 * bisect_left(values, estimate) <= (pct + 0.5) * count
        assert 100 * bisect_right(values, estimate) >= (pct - 0.5) * count


def test_player_percentiles_are_within_one_percent(spark, data_dir):
    points_by_player = {
        row["idpersona"]: row["puntos"]
        for row in by_hand.standings(table(data_dir, "raw_players"))
    }
    values = sorted(value for value in points_by_player.values() if value is not None)
    result = collect_rows(estimates.approx_player_percentile(spark, data_dir))
    assert len(result) == len(values)
    for player, value, percentile in result:
        assert value == points_by_player[player]
        low = bisect_left(values, value) / len(values)
        high = bisect_right(values, value) / len(values)
        assert low - 0.01 <= percentile <= high + 0.01
    percentiles = [percentile for _, percentile in sorted({row[1:] for row in result})]
    assert percentiles == sorted(percentiles) and len(percentiles) == len(set(values))


def test_hot_keys_are_detected_and_counted(spark, data_dir):
    counts = Counter(row["partition_key"] for row in table(data_dir, "stream_records"))
    expected = [
        (key, count, counts.total())
        for key, count in counts.items()
        if count * 100 >= counts.total()
    ]
    assert_same_rows(estimates.approx_hot_partition_keys(spark, data_dir), expected)


def test_detects_hot_key_at_threshold_in_high_cardinality_column(spark):
    key = when(col("id") % 100 == 0, "hot").otherwise(col("id").cast("string"))
    df = spark.range(50_000, numPartitions=7).select(key.alias("key"))
    assert collect_rows(sketches.find_hot_keys(df, "key", 0.01)) == [
        ("hot", 500, 50_000)
    ]


def test_forecast_outperforms_naive_baseline(spark, sample_dir):
    march = get_month_end_points(sample_dir, "2025-03", low=0)
    june = get_month_end_points(sample_dir, "2025-06", low=0)
    result = collect_rows(estimates.forecast_player_points(spark, sample_dir))
    assert_same_rows([row[:2] for row in result], list(march.items()))
    baseline, forecast, actual = np.log1p(
        [(*row[1:], june[row[0]]) for row in result if row[0] in june]
    ).T
    assert ((forecast - actual) ** 2).mean() < ((baseline - actual) ** 2).mean()


def test_backtest_reports_forecast_and_baseline_error_by_tier(spark, awkward_dir):
    june = get_month_end_points(awkward_dir, "2025-06", low=0)
    forecasts = [
        row
        for row in collect_rows(estimates.forecast_player_points(spark, awkward_dir))
        if row[0] in june
    ]
    expected = []
    for tier, rows in by_hand.group_by(
        forecasts, lambda row: by_hand.tier(row[1])
    ).items():
        baseline, forecast, actual = np.log1p(
            [(*row[1:], june[row[0]]) for row in rows]
        ).T
        expected.append(
            (
                tier,
                len(rows),
                ((forecast - actual) ** 2).mean(),
                ((baseline - actual) ** 2).mean(),
            )
        )
    assert expected
    assert_same_rows(estimates.forecast_backtest(spark, awkward_dir), expected)


def test_promotion_model_meets_auc_threshold(spark, sample_dir):
    march = get_month_end_points(sample_dir, "2025-03", high=10000)
    june = get_month_end_points(sample_dir, "2025-06")
    result = collect_rows(estimates.predict_tier_promotion(spark, sample_dir))
    assert_same_rows(
        [row[:3] for row in result],
        [(*entry, by_hand.tier(entry[1])) for entry in march.items()],
    )
    june_tier_ranks = {
        player: by_hand.TIERS.index(by_hand.tier(value))
        for player, value in june.items()
    }
    scores_and_labels = [
        (probability, june_tier_ranks.get(player, 3) < by_hand.TIERS.index(tier))
        for player, _, tier, probability in result
    ]
    assert area_under_curve(scores_and_labels) >= 0.8


def test_dropout_model_meets_auc_threshold(spark, sample_dir):
    march = get_month_end_standings(sample_dir, "2025-03")
    june = get_month_end_standings(sample_dir, "2025-06")
    result = collect_rows(estimates.predict_player_dropout(spark, sample_dir))
    assert_same_rows(
        [row[:2] for row in result],
        [(player, row["processing_date"]) for player, row in march.items()],
    )
    assert (
        area_under_curve(
            [(probability, player not in june) for player, _, probability in result]
        )
        >= 0.65
    )


@pytest.mark.parametrize("model", MODELS)
def test_models_do_not_leak_future_data(spark, sample_dir, model):
    history_df = inputs.raw_players(spark, sample_dir)
    pre_cutoff_df = history_df.filter(
        col("processing_date") < "2025-04-01"
    ).repartition(3)
    assert_same_rows(
        model(history_df, "2025-03"), collect_rows(model(pre_cutoff_df, "2025-03"))
    )


@pytest.mark.parametrize("model", MODELS)
@pytest.mark.parametrize(
    "days",
    [["2025-03-03"], ["2024-12-02", "2025-03-03"]],
    ids=["no examples", "one outcome"],
)
def test_models_score_all_players_with_minimal_history(spark, model, days):
    history_df = players(
        spark, [(player, None, 50.0, None, day) for player in "ab" for day in days]
    )
    scores = [row[-1] for row in collect_rows(model(history_df, "2025-03"))]
    expected_score = (
        pytest.approx(50)
        if model is outlook.forecast_points
        else pytest.approx(0.5, abs=0.5)
    )
    assert scores == [expected_score, expected_score]


@pytest.mark.parametrize("model", MODELS)
def test_models_return_finite_scores_on_edge_cases(spark, awkward_dir, model):
    scores = [
        row[-1]
        for row in collect_rows(
            model(inputs.raw_players(spark, awkward_dir), "2025-03")
        )
    ]
    assert scores and all(0 <= score < math.inf for score in scores)


def test_teams_are_assigned_to_nearest_centroid(spark, data_dir):
    rows_by_team = by_hand.group_by(
        by_hand.standings(table(data_dir, "raw_players")),
        lambda row: row["equipovoleyplaya"],
    )
    expected = [
        (
            team,
            *(
                sum(by_hand.tier(row["puntos"]) == tier for row in rows) / len(rows)
                for tier in by_hand.TIERS
            ),
        )
        for team, rows in rows_by_team.items()
        if team
    ]
    result = collect_rows(estimates.segment_teams(spark, data_dir))
    assert_same_rows([row[:-1] for row in result], expected)

    features = np.array([row[1:-1] for row in result])
    labels = np.array([row[-1] for row in result])
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    distances = np.linalg.norm(features[:, None] - centroids, axis=2)
    assert (
        distances[np.arange(len(labels)), labels] <= distances.min(axis=1) + 0.02
    ).all()
    assert (np.diff(centroids @ np.arange(4)) > -0.01).all()


@pytest.mark.parametrize(
    "points, labels", [([5.0, 7.0], [0, 0]), ([5.0, 20000.0, 7.0], [1, 0, 1])]
)
def test_segment_count_is_capped_by_distinct_tier_distributions(spark, points, labels):
    rows = [
        (str(i), None, value, f"team {i}", "2025-01-01")
        for i, value in enumerate(points)
    ]
    assert [
        row[-1]
        for row in sorted(collect_rows(segments.segment_teams(players(spark, rows))))
    ] == labels


def test_five_distinct_tier_distributions_yield_five_segments_even_if_similar(spark):
    tier_counts = [(1, 200), (1, 201), (1, 202), (3, 0), *[(0, 1)] * 50]
    rows = [
        (f"{team}-{i}", None, 500.0 if i < silver else 5.0, str(team), "2025-01-01")
        for team, (silver, bronze) in enumerate(tier_counts)
        for i in range(silver + bronze)
    ]
    assert {
        row[-1] for row in collect_rows(segments.segment_teams(players(spark, rows)))
    } == set(range(5))


def test_learned_bands_are_near_optimal(spark, data_dir):
    points = [
        row["puntos"] for row in by_hand.standings(table(data_dir, "raw_players"))
    ]
    assert_near_optimal_bands(
        estimates.learn_tier_thresholds(spark, data_dir),
        [v for v in points if v is not None and v >= 0],
    )


@pytest.mark.parametrize(
    "values",
    [
        [],
        [3.0, 3.0],
        [0.0, -0.0, 1e-9, 8.0],
        [1e300, *(100 + random.Random(n).random() / 1000 for n in range(300))],
    ],
    ids=["none", "one value", "three values", "a tight field and an outlier"],
)
def test_fit_bands_handles_extreme_distributions(spark, values):
    rows = [
        (str(i), None, value, None, "2025-01-01")
        for i, value in enumerate([*values, -1.0, None])
    ]
    assert_near_optimal_bands(bands.fit_bands(players(spark, rows)), values)
