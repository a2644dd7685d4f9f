"""Player and team leaderboards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lag, lead, least, sequence, when

from ranklake.functions.dates import month_to_index, month_of, index_to_month
from ranklake.functions.tiers import STANDARD_TIERS, Tiers
from ranklake.operators.joins import join_lookup
from ranklake.operators.ranking import with_rank
from ranklake.operators.standings import (
    get_current_memberships,
    get_current_standings,
    get_max_row_per_player,
    has_team,
    get_month_end_records,
    player_window,
)
from ranklake.operators.team_names import resolve_names
from ranklake.operators.teams import (
    team_standings,
    tier_columns,
    count_team_players_by_tier,
)
from ranklake.operators.tiers import classify_points
from ranklake.schema import (
    DATE,
    MONTH,
    PLAYER_NAME,
    PLAYER_ID,
    POINTS,
    TEAM,
    TEAM_MEAN,
    TEAM_ROW_COUNT,
    TEAM_TOTAL,
    TIER,
)


def build_player_ranking(tiered_players: DataFrame) -> DataFrame:
    """Rank the players in the tier table by the points in their latest row."""
    standings = get_max_row_per_player(
        tiered_players, [DATE, POINTS, TEAM, PLAYER_NAME, TIER]
    )
    return with_rank(
        standings.select(PLAYER_ID, PLAYER_NAME, POINTS, TEAM, DATE, TIER), POINTS
    )


def build_team_ranking(teams: DataFrame) -> DataFrame:
    """Rank the teams in the team table by total points, excluding null or empty team names."""
    return with_rank(
        teams.filter(has_team()).select(TEAM, TEAM_TOTAL, TEAM_MEAN, TEAM_ROW_COUNT),
        TEAM_TOTAL,
    )


def build_club_ranking(players: DataFrame) -> DataFrame:
    """Rank teams by total points, using canonical team names and counting each player once."""
    members = join_lookup(
        get_current_memberships(players),
        resolve_names(players).select(TEAM, "canonical_name"),
        [TEAM],
    )
    return with_rank(
        team_standings(members.withColumn(TEAM, col("canonical_name"))), "total_puntos"
    )


def get_top_players_per_tier(
    players: DataFrame, top: int, tiers: Tiers = STANDARD_TIERS
) -> DataFrame:
    """Return the top players in each tier, with the points they need to reach the next tier."""
    standings = classify_points(get_current_standings(players), tiers).select(
        PLAYER_ID, TIER, PLAYER_NAME, POINTS
    )
    top_players = with_rank(standings, POINTS, by=[TIER], top=top)
    return top_players.withColumn(
        "points_to_next", tiers.next_bound(col(POINTS)) - col(POINTS)
    )


def get_top_players_per_team(players: DataFrame, top: int) -> DataFrame:
    """Return the top players in each named team, with their points gap to the team leader."""
    scored_players = get_current_standings(players).filter(
        has_team() & col(POINTS).isNotNull()
    )
    top_players = with_rank(
        scored_players.select(PLAYER_ID, TEAM, PLAYER_NAME, POINTS),
        POINTS,
        by=[TEAM],
        top=top,
    )
    leaders = top_players.groupBy(TEAM).agg(F.max(POINTS).alias("lead"))
    return (
        join_lookup(top_players, leaders, [TEAM])
        .withColumn("gap_to_leader", col("lead") - col(POINTS))
        .drop("lead")
    )


def build_medal_table(players: DataFrame, tiers: Tiers = STANDARD_TIERS) -> DataFrame:
    """Rank teams by current player count in the highest tier, breaking ties by each lower tier in turn."""
    return with_rank(count_team_players_by_tier(players, tiers), *tier_columns(tiers))


def compute_monthly_rank_changes(players: DataFrame) -> DataFrame:
    """Rank all players per month and add the places gained since the previous calendar month."""
    ranked = with_rank(get_month_end_records(players).drop(DATE), POINTS, by=[MONTH])
    month_index = month_to_index(col(MONTH))
    window = player_window(MONTH)
    previous_rank = when(
        lag(month_index).over(window) == month_index - 1, lag("place").over(window)
    )
    return ranked.withColumn("previous_place", previous_rank).withColumn(
        "places_gained", col("previous_place") - col("place")
    )


def build_month_end_team_standings(
    players: DataFrame, active_months: int = 3
) -> DataFrame:
    """Rank teams as of the end of each month that has data.

    Each player counts once, using their latest row, if it falls within the last `active_months` months.
    """
    month_index = month_to_index(col(MONTH))
    next_record_month = lead(month_index).over(player_window(MONTH))
    active_records = (
        get_month_end_records(players, TEAM)
        .withColumn("until", least(next_record_month, month_index + active_months) - 1)
        .filter(has_team())
        .select(TEAM, POINTS, explode(sequence(month_index, "until")).alias("month_no"))
    )
    totals = (
        active_records.groupBy("month_no", TEAM)
        .agg(count("*").alias("players"), F.sum(POINTS).alias("total_puntos"))
        .select(
            index_to_month(col("month_no")).alias(MONTH),
            TEAM,
            "players",
            "total_puntos",
        )
    )
    loaded_months = players.select(month_of(col(DATE)).alias(MONTH)).distinct()
    return with_rank(totals.join(loaded_months, MONTH), "total_puntos", by=[MONTH])
