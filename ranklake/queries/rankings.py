"""Queries for rankings, team reports and player history."""

from pyspark.sql import DataFrame, SparkSession

from ranklake.functions.tiers import Tiers
from ranklake.operators import history, leaderboards, ranking, teams, tiers
from ranklake.operators.standings import get_current_memberships
from ranklake.queries.inputs import create_lake, raw_players
from ranklake.schema import PLAYER_ID, POINTS, TEAM
from ranklake.sources.snapshots import SnapshotTable

PROPOSED_TIERS = Tiers(
    {"Diamante": 25000, "Platino": 5000, "Oro": 1500, "Plata": 50}, lowest="Bronce"
)


def final_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank players by points within their current team."""
    memberships = get_current_memberships(raw_players(spark, data_dir)).select(
        PLAYER_ID, TEAM, POINTS
    )
    return ranking.with_rank(memberships, POINTS, by=[TEAM])


def club_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank clubs by their players' current points, merging all name variants of each club."""
    return leaderboards.build_club_ranking(raw_players(spark, data_dir))


def top_players_per_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 players per tier, with the points needed to reach the next tier."""
    return leaderboards.get_top_players_per_tier(raw_players(spark, data_dir), top=100)


def top_players_per_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three current players per team.

    Ties for third place are included, and `gap_to_leader` is the gap to the team's top player.
    """
    return leaderboards.get_top_players_per_team(raw_players(spark, data_dir), top=3)


def monthly_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly player rankings with month-over-month rank changes.

    Players are ranked by their latest points in each month. Those absent the month before have no previous rank.
    """
    return leaderboards.compute_monthly_rank_changes(raw_players(spark, data_dir))


def month_end_team_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the team standings as of each month end.

    Each player ranked in that month or the previous two counts once, so later loads never change past months.
    """
    return leaderboards.build_month_end_team_standings(raw_players(spark, data_dir))


def team_tier_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each team's current players per tier and rank the teams in medal table order."""
    return leaderboards.build_medal_table(raw_players(spark, data_dir))


def team_points_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact quartiles and spread of current points per team.

    A single outlier can skew a team's mean; the quartiles better represent the other players.
    """
    return teams.compute_points_distribution(raw_players(spark, data_dir))


def team_total_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much repeated loads inflate each team's aggregates.

    The team table sums all loads. `inflation` is the ratio of that total to the total for current players only.
    """
    return teams.compute_total_inflation(raw_players(spark, data_dir))


def player_team_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each player row with its team's total and mean points."""
    players = raw_players(spark, data_dir)
    return teams.compute_team_shares(
        tiers.classify_points(players), teams.aggregate_teams(players)
    )


def classify_custom_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare tier assignments under the standard tiers and `PROPOSED_TIERS`.

    Use this to preview the effect of new thresholds before rebuilding any table.
    """
    return tiers.compare_tiers(raw_players(spark, data_dir), PROPOSED_TIERS)


def tier_month_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rows, players and points by month and tier, with subtotals.

    Player counts are distinct counts at every grouping level, so they are not additive.
    """
    return tiers.summarize_tiers_by_month(raw_players(spark, data_dir))


def tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize promotions, relegations and unchanged tiers between consecutive loads.

    `share` is the observed transition probability from a tier, which `tier_mix_projection` builds on.
    """
    return tiers.compute_tier_transitions(raw_players(spark, data_dir))


def tier_mix_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the expected player count per tier over the next 26 loads (one year)."""
    return tiers.project_tier_mix(raw_players(spark, data_dir), steps=26)


def player_history_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the SCD Type 2 history of each player's team and tier.

    A few validity intervals per player support point-in-time lookups without storing a row for every load.
    """
    table = SnapshotTable(spark, create_lake(spark).table("player_history"))
    table.publish(history.build_scd2_history(raw_players(spark, data_dir)))
    return table.read()


def team_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate player transfers and transferred points between teams."""
    return history.aggregate_team_transfers(raw_players(spark, data_dir))


def team_transfer_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how strongly each team attracts players, using PageRank on the transfer graph.

    A transfer from a team with a high score contributes more weight to the destination team.
    """
    return history.compute_transfer_pagerank(raw_players(spark, data_dir))


def player_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many new players from each monthly cohort are still ranked in later months."""
    return history.compute_cohort_retention(raw_players(spark, data_dir))
