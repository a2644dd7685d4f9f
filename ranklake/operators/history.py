"""Player history across ranking loads."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lag, lead, struct, when

from ranklake.functions.dates import month_to_index, month_of
from ranklake.functions.tiers import STANDARD_TIERS, Tiers
from ranklake.operators.graphs import page_rank
from ranklake.operators.joins import join_lookup
from ranklake.operators.standings import (
    get_daily_max_points,
    day_records,
    get_max_row_per_player,
    has_team,
    player_window,
)
from ranklake.operators.tiers import classify_points
from ranklake.schema import DATE, MONTH, PLAYER_ID, POINTS, TEAM, TIER


def build_scd2_history(players: DataFrame, tiers: Tiers = STANDARD_TIERS) -> DataFrame:
    """Build an SCD Type 2 history of each player's team and tier. `valid_to` is the next version's `valid_from`."""
    tracked_cols = struct(TEAM, TIER)
    has_changed = ~tracked_cols.eqNullSafe(lag(tracked_cols).over(player_window()))
    daily_df = (
        classify_points(day_records(players), tiers)
        .withColumn("start", when(has_changed, col(DATE)))
        .withColumn("valid_from", F.max("start").over(player_window()))
    )
    versions_df = daily_df.groupBy(PLAYER_ID, "valid_from", TEAM, TIER).agg(
        count("*").alias("day_records"), F.max(POINTS).alias("max_puntos")
    )
    valid_to = lead("valid_from").over(player_window("valid_from"))
    return versions_df.select(
        PLAYER_ID,
        "valid_from",
        valid_to.alias("valid_to"),
        TEAM,
        TIER,
        "day_records",
        "max_puntos",
    )


def detect_points_spikes(players: DataFrame, factor: float = 5) -> DataFrame:
    """Find days when a player's positive points are at least `factor` times above or below both adjacent values."""
    previous_points = col("previous_puntos")
    points = col(POINTS)
    next_points = col("next_puntos")
    daily_df = get_daily_max_points(players.filter(points > 0)).select(
        PLAYER_ID,
        DATE,
        lag(points).over(player_window()).alias("previous_puntos"),
        points,
        lead(points).over(player_window()).alias("next_puntos"),
    )
    is_spike = (points >= factor * previous_points) & (points >= factor * next_points)
    is_dip = (previous_points >= factor * points) & (next_points >= factor * points)
    return daily_df.filter(is_spike | is_dip).withColumn(
        "direction", when(is_spike, "up").otherwise("down")
    )


def detect_team_changes(players: DataFrame) -> DataFrame:
    """Return each transfer between named teams, with the date and points of the first record after the change."""
    daily_df = day_records(players).filter(has_team())
    return daily_df.select(
        PLAYER_ID,
        DATE,
        POINTS,
        lag(TEAM).over(player_window()).alias("from_team"),
        col(TEAM).alias("to_team"),
    ).filter(col("from_team") != col("to_team"))


def aggregate_team_transfers(players: DataFrame) -> DataFrame:
    """Aggregate transfer counts, distinct players and points by source and destination team."""
    return (
        detect_team_changes(players)
        .groupBy("from_team", "to_team")
        .agg(
            count("*").alias("moves"),
            count_distinct(PLAYER_ID).alias("players"),
            F.sum(POINTS).alias("moved_puntos"),
            F.max(DATE).alias("last_date"),
        )
    )


def compute_transfer_pagerank(
    players: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over the team transfer graph. Transfers from influential teams contribute more."""
    edges_df = (
        detect_team_changes(players)
        .groupBy(col("from_team").alias("source"), col("to_team").alias("target"))
        .agg(count("*").alias("weight"))
    )
    return page_rank(edges_df, iterations, damping).toDF(
        TEAM, "moves_in", "moves_out", "influence"
    )


def compute_cohort_retention(players: DataFrame) -> DataFrame:
    """Compute monthly retention for each cohort of players first seen in the same month."""
    active_df = (
        players.filter(col(PLAYER_ID).isNotNull())
        .select(PLAYER_ID, month_of(col(DATE)).alias(MONTH))
        .distinct()
    )
    cohort_age = month_to_index(col(MONTH)) - month_to_index(col("cohort_month"))
    cohort_counts_df = (
        active_df.withColumn(
            "cohort_month", F.min(MONTH).over(Window.partitionBy(PLAYER_ID))
        )
        .groupBy("cohort_month", cohort_age.alias("months_since"))
        .agg(count("*").alias("active_players"))
    )
    cohort_size = F.max("active_players").over(Window.partitionBy("cohort_month"))
    return cohort_counts_df.withColumn("cohort_players", cohort_size).withColumn(
        "retention", col("active_players") / col("cohort_players")
    )


def get_points_history(players: DataFrame, since: str | None) -> DataFrame:
    """Return each player's non-null daily points on or after `since`, plus their latest value before it."""
    recent_day = when(col(DATE) >= since, col(DATE)).alias("recent_day")
    return get_max_row_per_player(
        players.filter(col(POINTS).isNotNull()), [DATE, POINTS], per=[recent_day]
    ).drop("recent_day")


def with_previous_points(records: DataFrame, history: DataFrame) -> DataFrame:
    """Add the player's latest date and points before each record's date, and the change in points.

    `history` comes from `get_points_history`. The as-of join runs once per player and date, which
    avoids a row explosion for skewed player IDs.
    """
    previous_df = history.select(
        PLAYER_ID,
        col(DATE).alias("previous_date"),
        col(POINTS).alias("previous_puntos"),
    )
    as_of_df = (
        records.select(PLAYER_ID, DATE)
        .distinct()
        .join(previous_df, PLAYER_ID)
        .filter(col("previous_date") < col(DATE))
        .groupBy(PLAYER_ID, DATE)
        .agg(F.max(struct("previous_date", "previous_puntos")).alias("latest"))
        .select(PLAYER_ID, DATE, "latest.*")
    )
    enriched_df = join_lookup(records, as_of_df, [PLAYER_ID, DATE], "left")
    return enriched_df.withColumn("points_change", col(POINTS) - col("previous_puntos"))
