"""Deduplicate repeated ranking loads to one row per player, player-day or player-month.

Every load is a full snapshot of the ranking, so each player has many rows and rows have no unique id.
The maximum row is selected by aggregation, which reduces hot keys before the shuffle. Per-player windows
over the daily rows are then safe from skew, since their size is bounded by the number of days.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from ranklake.functions.dates import month_of
from ranklake.schema import DATE, MONTH, PLAYER_NAME, PLAYER_ID, POINTS, TEAM


def get_max_row_per_player(
    players: DataFrame, order: Sequence[str], per: Sequence[Column | str] = ()
) -> DataFrame:
    """Return each player's maximum row by the `order` columns, with nulls lowest. Rows with a null id are dropped."""
    max_rows = (
        players.filter(col(PLAYER_ID).isNotNull())
        .groupBy(PLAYER_ID, *per)
        .agg(F.max(struct(*order)).alias("_row"))
    )
    return max_rows.select("*", "_row.*").drop("_row")


def get_current_standings(players: DataFrame) -> DataFrame:
    """Return each player's latest row, breaking ties by points, team and name, all descending."""
    return get_max_row_per_player(players, [DATE, POINTS, TEAM, PLAYER_NAME]).select(
        PLAYER_ID, PLAYER_NAME, POINTS, TEAM, DATE
    )


def get_current_memberships(players: DataFrame) -> DataFrame:
    """Return the same rows as `get_current_standings` without reading the name column."""
    return get_max_row_per_player(players, [DATE, POINTS, TEAM])


def get_current_points(players: DataFrame) -> DataFrame:
    """Return the same rows as `get_current_standings` without reading the name or team columns."""
    return get_max_row_per_player(players, [DATE, POINTS])


def day_records(players: DataFrame) -> DataFrame:
    """Return the maximum points and corresponding team for each player and day with data."""
    return get_max_row_per_player(players, [POINTS, TEAM], per=[DATE])


def get_daily_max_points(players: DataFrame) -> DataFrame:
    """Return the maximum points for each player and day with data."""
    return (
        players.filter(col(PLAYER_ID).isNotNull())
        .groupBy(PLAYER_ID, DATE)
        .agg(F.max(POINTS).alias(POINTS))
    )


def get_month_end_records(players: DataFrame, *tie_breakers: str) -> DataFrame:
    """Return the date, points and `tie_breakers` columns of each player's latest row in each month with data."""
    return get_max_row_per_player(
        players, [DATE, POINTS, *tie_breakers], per=[month_of(col(DATE)).alias(MONTH)]
    )


def get_latest_records(records: DataFrame, *columns: str) -> DataFrame:
    """Return `columns` from each player's latest stream record. When streaming, this is the aggregation state."""
    return get_max_row_per_player(records, ["arrival_ts", "sequence_no", *columns])


def player_window(period: Column | str = DATE) -> WindowSpec:
    """Return a window partitioned by player and ordered by `period`."""
    return Window.partitionBy(PLAYER_ID).orderBy(period)


def has_team() -> Column:
    """Return whether the team is neither null nor empty."""
    return col(TEAM) != ""


def merge_standings(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert each player's latest record, unless it is older than the stored row.

    `outcome` holds the merge result for each row: inserted, updated or kept.
    """
    value_cols = [PLAYER_NAME, POINTS, TEAM, DATE]
    old, new = col("old"), col("new")
    joined = stored.select(PLAYER_ID, struct(*value_cols).alias("old")).join(
        get_latest_records(records, *value_cols).select(
            PLAYER_ID, struct(*value_cols).alias("new")
        ),
        PLAYER_ID,
        "full",
    )
    outcome = (
        when(old.isNull(), "inserted")
        .when(new[DATE] >= old[DATE], "updated")
        .otherwise("kept")
    )
    merged_row = when(outcome == "kept", old).otherwise(new)
    return joined.select(
        PLAYER_ID,
        *(merged_row[name].alias(name) for name in value_cols),
        outcome.alias("outcome")
    )
