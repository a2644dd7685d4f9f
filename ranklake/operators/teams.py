"""Team aggregations. Names are matched exactly, and null and '' are distinct teams unless noted otherwise."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, try_divide, zeroifnull

from ranklake.functions.tiers import STANDARD_TIERS, Tiers
from ranklake.operators.joins import join_lookup
from ranklake.operators.ranking import compute_exact_distribution
from ranklake.operators.standings import get_current_memberships, has_team
from ranklake.schema import (
    DATE,
    PLAYER_ID,
    POINTS,
    TEAM,
    TEAM_MEAN,
    TEAM_ROW_COUNT,
    TEAM_TOTAL,
    TIER,
)

_MEAN_DECIMALS = 2


def team_total_points(points_col: str = POINTS) -> Column:
    """Return the sum of non-null points."""
    return F.sum(points_col).alias(TEAM_TOTAL)


def team_mean_points(points_col: str = POINTS) -> Column:
    """Return the mean of non-null points, rounded half away from zero to two decimals."""
    return F.round(avg(points_col), _MEAN_DECIMALS).alias(TEAM_MEAN)


def team_player_count() -> Column:
    """Return the row count, including duplicates and rows with null points."""
    return count("*").alias(TEAM_ROW_COUNT)


def aggregate_teams(
    players: DataFrame, team: str = TEAM, points_col: str = POINTS
) -> DataFrame:
    """Compute total, mean and row count per team, in batch or streaming. Repeated loads are not deduplicated."""
    return players.groupBy(team).agg(
        team_total_points(points_col), team_mean_points(points_col), team_player_count()
    )


def aggregate_daily_team_sums(players: DataFrame) -> DataFrame:
    """Compute partial aggregates per team and day, to be merged by `combine_team_sums`."""
    return players.groupBy(TEAM, col(DATE).alias("last_date")).agg(
        team_total_points(), team_player_count(), count(POINTS).alias("scored_rows")
    )


def combine_team_sums(partial_sums: DataFrame) -> DataFrame:
    """Merge partial aggregates, or earlier results of this function, into one row per team."""
    total_points = F.sum(TEAM_TOTAL)
    scored_count = F.sum("scored_rows")
    return partial_sums.groupBy(TEAM).agg(
        total_points.alias(TEAM_TOTAL),
        F.round(try_divide(total_points, scored_count), _MEAN_DECIMALS).alias(
            TEAM_MEAN
        ),
        F.sum(TEAM_ROW_COUNT).alias(TEAM_ROW_COUNT),
        F.max("last_date").alias("last_date"),
        scored_count.alias("scored_rows"),
    )


def team_standings(standings: DataFrame, *parts: str) -> DataFrame:
    """Compute player count, total and max points by team and any `parts` columns. Expects one row per player."""
    return standings.groupBy(TEAM, *parts).agg(
        count("*").alias("players"),
        F.sum(POINTS).alias("total_puntos"),
        F.max(POINTS).alias("max_puntos"),
    )


def combine_team_standings(parts: DataFrame) -> DataFrame:
    """Merge `team_standings` results for disjoint sets of players into one row per team."""
    sum_exprs = (F.sum(name).alias(name) for name in ("players", "total_puntos"))
    return parts.groupBy(TEAM).agg(*sum_exprs, F.max("max_puntos").alias("max_puntos"))


def compute_total_inflation(players: DataFrame) -> DataFrame:
    """Return each team's totals over all rows, its totals deduplicated by player, and their ratio."""
    raw_totals = players.groupBy(TEAM).agg(team_player_count(), team_total_points())
    return join_lookup(
        raw_totals, team_standings(get_current_memberships(players)), [TEAM], "left"
    ).select(
        TEAM,
        TEAM_ROW_COUNT,
        TEAM_TOTAL,
        zeroifnull("players").alias("current_players"),
        col("total_puntos").alias("current_puntos"),
        try_divide(TEAM_TOTAL, "total_puntos").alias("inflation"),
    )


def compute_team_shares(tier_rows: DataFrame, teams: DataFrame) -> DataFrame:
    """For each row of a named team, compute its share of the team total and whether it exceeds the team mean."""
    rows = tier_rows.filter(has_team()).select(PLAYER_ID, DATE, TEAM, POINTS, TIER)
    return join_lookup(
        rows, teams.filter(has_team()).select(TEAM, TEAM_TOTAL, TEAM_MEAN), [TEAM]
    ).withColumns(
        {
            "team_share": try_divide(POINTS, TEAM_TOTAL),
            "above_mean": col(POINTS) > col(TEAM_MEAN),
        }
    )


def tier_columns(tiers: Tiers = STANDARD_TIERS) -> list[str]:
    """Return the per-tier column names of `count_team_players_by_tier`, highest tier first."""
    return [label.lower() for label in tiers.labels]


def count_team_players_by_tier(
    players: DataFrame, tiers: Tiers = STANDARD_TIERS
) -> DataFrame:
    """Count each named team's current players, per tier and in total."""
    position = tiers.position(col(POINTS))
    count_exprs = [
        count_if(position == i).alias(name)
        for i, name in enumerate(tier_columns(tiers))
    ]
    return (
        get_current_memberships(players)
        .filter(has_team())
        .groupBy(TEAM)
        .agg(*count_exprs, count("*").alias("players"))
    )


def compute_points_distribution(players: DataFrame) -> DataFrame:
    """Compute the exact quartiles, min, max and standard deviation of each team's current points."""
    quantiles = {
        "min_puntos": 0.0,
        "q1_puntos": 0.25,
        "median_puntos": 0.5,
        "q3_puntos": 0.75,
        "max_puntos": 1.0,
    }
    distribution = compute_exact_distribution(
        get_current_memberships(players), POINTS, quantiles, by=[TEAM]
    )
    return distribution.withColumnsRenamed(
        {"count": "players", "stddev": "stddev_puntos"}
    )
