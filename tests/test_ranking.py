"""Tests for ranking and ordering operators on rows spread across multiple partitions."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import desc

from ranklake.operators.ordering import with_lag, with_exclusive_cumsum
from ranklake.operators.ranking import compute_exact_distribution, with_rank
from ranklake.sources.tables import create_small_dataframe
from tests import by_hand
from tests.support import assert_same_rows, get_executed_plan, collect_rows

pytestmark = pytest.mark.usefixtures("many_partitions")

SCHEMA = "id int, team string, score double"


@pytest.fixture(scope="module")
def rows():
    """Return skewed rows: about half belong to one team, and a third share one score."""
    rng = random.Random(3)
    scores = [
        None,
        0.0,
        -0.0,
        1e300,
        -1e300,
        *(rng.randint(-40, 40) / 4 for _ in range(60)),
    ]
    rows = []
    for row_id in range(600):
        team = rng.choice(["big", "big", "big", "", None, f"t{row_id % 20}"])
        rows.append((row_id, team, rng.choice([7.0, *rng.sample(scores, 2)])))
    return rows


@pytest.mark.parametrize("top", [None, 1, 25])
@pytest.mark.parametrize("by", [[], ["team"]])
def test_rank_is_one_plus_count_of_higher_scores(spark, rows, by, top):
    def compute_expected_rank(team, score):
        group_scores = [
            other
            for _, group, other in rows
            if other is not None and (not by or group == team)
        ]
        return 1 + sum(score is None or other > score for other in group_scores)

    expected = [(*row, compute_expected_rank(*row[1:])) for row in rows]
    ranked_df = with_rank(
        create_small_dataframe(spark, rows, SCHEMA), "score", by=by, top=top
    )
    assert_same_rows(
        ranked_df, [row for row in expected if top is None or row[-1] <= top]
    )


def test_top_n_limit_is_applied_before_shuffle(spark, rows):
    plan = get_executed_plan(
        with_rank(
            create_small_dataframe(spark, rows, SCHEMA), "score", by=["team"], top=3
        )
    )
    assert any(
        "WindowGroupLimit" in line and "Partial" in line for line in plan.splitlines()
    )


def test_lag_and_cumsum_cross_partition_boundaries(spark, rows):
    df = create_small_dataframe(spark, rows, SCHEMA)
    teams = by_hand.group_by(rows, lambda row: row[1]).values()
    assert_same_rows(
        with_lag(df, "previous", "score", order=["id"], by=["team"]),
        [
            (*row, team[i - 1][2] if i else None)
            for team in teams
            for i, row in enumerate(team)
        ],
    )
    assert_same_rows(
        with_exclusive_cumsum(df, "before", "id", order=[desc("id")], by=["team"]),
        [
            (*row, sum(later_row[0] for later_row in team[i + 1 :]))
            for team in teams
            for i, row in enumerate(team)
        ],
    )


def test_quantiles_are_exact(spark, rows):
    bounded_rows = [row for row in rows if row[2] is None or abs(row[2]) < 100]
    bounded_rows += [(600, "alone", 0.1), (601, "blank", None)]
    teams = by_hand.group_by(
        [row for row in bounded_rows if row[2] is not None], lambda row: row[1]
    )
    expected = []
    for team, team_rows in teams.items():
        scores = [row[2] for row in team_rows]
        stddev = float(np.std(scores, ddof=1)) if len(scores) > 1 else None
        expected.append(
            (team, len(scores), *np.quantile(scores, [0, 0.3, 1]).tolist(), stddev)
        )
    quantiles = {"least": 0.0, "third": 0.3, "greatest": 1.0}
    assert_same_rows(
        compute_exact_distribution(
            create_small_dataframe(spark, bounded_rows, SCHEMA),
            "score",
            quantiles,
            ["team"],
        ),
        expected,
    )


def test_rank_returns_no_rows_for_empty_input(spark):
    assert (
        collect_rows(with_rank(create_small_dataframe(spark, [], SCHEMA), "score"))
        == []
    )
