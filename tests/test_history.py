"""Test iterative algorithms on player histories against dense matrix implementations."""

import itertools

import numpy as np

from ranklake.operators import history, tiers
from ranklake.queries import rankings
from tests import by_hand
from tests.support import assert_same_rows, players, collect_rows, table


def build_transition_counts(transitions, states):
    counts = np.zeros((len(states), len(states)), dtype=int)
    for origin, destination in transitions:
        counts[states.index(origin), states.index(destination)] += 1
    return counts


def normalize_rows(counts, zero_row_fallback):
    totals = counts.sum(axis=1, keepdims=True)
    return np.where(totals > 0, counts / np.maximum(totals, 1), zero_row_fallback)


def test_transfer_influence_matches_dense_pagerank(spark, data_dir):
    transfers = [
        (a, b)
        for player_history in by_hand.build_player_histories(
            table(data_dir, "raw_players")
        ).values()
        for a, b in itertools.pairwise(
            row["equipovoleyplaya"] for row in player_history if row["equipovoleyplaya"]
        )
        if a != b
    ]
    teams = sorted(set(itertools.chain(*transfers)))
    counts = build_transition_counts(transfers, teams)
    scores = np.full(len(teams), 1 / len(teams))
    for _ in range(20):
        scores = 0.15 / len(teams) + 0.85 * scores @ normalize_rows(
            counts, 1 / len(teams)
        )
    expected = list(
        zip(
            teams,
            counts.sum(axis=0).tolist(),
            counts.sum(axis=1).tolist(),
            scores.tolist(),
        )
    )
    assert_same_rows(rankings.team_transfer_influence(spark, data_dir), expected)


def test_pagerank_redistributes_dangling_node_score_uniformly(spark):
    history_df = players(
        spark,
        [("1", None, 1.0, "A", "2025-01-01"), ("1", None, 1.0, "B", "2025-01-02")],
    )
    score_iter1 = 0.075 + 0.85 * 0.25
    score_iter2 = 0.075 + 0.85 * (1 - score_iter1) / 2
    assert_same_rows(
        history.compute_transfer_pagerank(history_df, iterations=2),
        [("A", 0, 1, score_iter2), ("B", 1, 0, 1 - score_iter2)],
    )
    assert (
        collect_rows(
            history.compute_transfer_pagerank(history_df.limit(1), iterations=2)
        )
        == []
    )


def test_tier_projection_matches_transition_matrix_powers(spark, data_dir):
    histories = by_hand.build_player_histories(table(data_dir, "raw_players")).values()
    tier_histories = [
        [by_hand.tier(row["puntos"]) for row in player_history]
        for player_history in histories
    ]
    transitions = [
        transition
        for tier_history in tier_histories
        for transition in itertools.pairwise(tier_history)
    ]
    transition_matrix = normalize_rows(
        build_transition_counts(transitions, by_hand.TIERS), np.eye(4)
    )
    initial_counts = np.array(
        [
            sum(tier_history[-1] == tier for tier_history in tier_histories)
            for tier in by_hand.TIERS
        ]
    )
    expected = [
        (step, tier, float(count))
        for step in range(27)
        for tier, count in zip(
            by_hand.TIERS,
            initial_counts @ np.linalg.matrix_power(transition_matrix, step),
        )
    ]
    assert_same_rows(rankings.tier_mix_projection(spark, data_dir), expected)


def test_tier_without_outgoing_transitions_retains_players(spark):
    rows = [
        ("1", None, 5.0, None, "2025-01-01"),
        ("1", None, 500.0, None, "2025-02-01"),
    ]
    rows.append(("2", None, None, None, "2025-01-01"))
    final_step_rows = collect_rows(
        tiers.project_tier_mix(players(spark, rows), steps=2).filter("step_no = 2")
    )
    assert final_step_rows == [
        (2, "Platino", 0),
        (2, "Oro", 0),
        (2, "Plata", 2),
        (2, "Bronce", 0),
    ]
