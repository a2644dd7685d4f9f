"""Tier classification, and tier distributions and transitions over time."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    coalesce,
    col,
    count_distinct,
    element_at,
    grouping,
    lead,
    lit,
    posexplode,
    transform,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)
from pyspark.sql.types import NumericType

from ranklake.functions.dates import month_of
from ranklake.functions.points import finite_or_null, read_decimal
from ranklake.functions.tiers import STANDARD_TIERS, Tiers
from ranklake.operators.standings import get_daily_max_points, player_window
from ranklake.schema import DATE, MONTH, PLAYER_ID, POINTS, TIER
from ranklake.sources.tables import create_small_dataframe


def cast_points(df: DataFrame, points_col: str = POINTS) -> DataFrame:
    """Cast points to a finite double, or null. Separators are left to the transform step, so `1,250` becomes null."""
    column = col(points_col)
    if isinstance(df.select(column).schema[0].dataType, NumericType):
        return df.withColumn(points_col, finite_or_null(column.cast("double")))
    return df.withColumn(points_col, read_decimal(column.cast("string")))


def classify_points(
    df: DataFrame,
    tiers: Tiers = STANDARD_TIERS,
    points_col: str = POINTS,
    output: str = TIER,
) -> DataFrame:
    """Add a column with the tier label for each row's points."""
    return df.withColumn(output, tiers.label(col(points_col)))


def compare_tiers(
    players: DataFrame, proposed: Tiers, current: Tiers = STANDARD_TIERS
) -> DataFrame:
    """Count the rows and players that would move from each current tier to each proposed tier."""
    points = col(POINTS)
    return players.groupBy(
        current.label(points).alias(TIER), proposed.label(points).alias(f"new_{TIER}")
    ).agg(F.count("*").alias("records"), count_distinct(PLAYER_ID).alias("players"))


def summarize_tiers_by_month(
    players: DataFrame, tiers: Tiers = STANDARD_TIERS
) -> DataFrame:
    """Aggregate row counts, distinct players and points by month and tier, with subtotals labeled `ALL`."""
    # The cube expands its input fourfold, so pre-aggregate to one row per player, month and tier.
    per_player = (
        classify_points(players, tiers)
        .groupBy(month_of(col(DATE)).alias(MONTH), TIER, PLAYER_ID)
        .agg(
            F.count("*").alias("records"),
            F.sum(POINTS).alias("total"),
            F.count(POINTS).alias("scored"),
        )
    )
    # A cube over empty input has no grand total, so add a zero-count row to guarantee one.
    zero_count_row = create_small_dataframe(
        players.sparkSession, [(0,)], "records bigint"
    )
    summary = (
        per_player.unionByName(zero_count_row, allowMissingColumns=True)
        .cube(MONTH, TIER)
        .agg(
            F.sum("records").alias("records"),
            count_distinct(PLAYER_ID).alias("players"),
            F.sum("total").alias("total_puntos"),
            try_divide(F.sum("total"), F.sum("scored")).alias("mean_puntos"),
        )
        .filter((col("records") > 0) | (grouping(MONTH) + grouping(TIER) == 2))
    )
    return summary.fillna("ALL", [MONTH, TIER])


def compute_tier_transitions(
    players: DataFrame, tiers: Tiers = STANDARD_TIERS
) -> DataFrame:
    """Count tier transitions, including same-tier ones, between each player's consecutive recorded days."""
    from_col, to_col = f"from_{TIER}", f"to_{TIER}"
    counts = (
        _pair_consecutive_tiers(players, tiers)
        .filter(col("next_tier").isNotNull())
        .groupBy("tier", "next_tier")
        .agg(
            F.count("*").alias("transitions"),
            count_distinct(PLAYER_ID).alias("players"),
        )
    )
    return counts.select(
        tiers.label_at(col("tier")).alias(from_col),
        tiers.label_at(col("next_tier")).alias(to_col),
        "transitions",
        "players",
        (
            col("transitions") / F.sum("transitions").over(Window.partitionBy("tier"))
        ).alias("share"),
    )


def project_tier_mix(
    players: DataFrame, steps: int, tiers: Tiers = STANDARD_TIERS
) -> DataFrame:
    """Forecast the expected players per tier after 0 to `steps` more loads, using observed transition rates.

    The history is aggregated into a single row with the tier counts and the transition matrix, and the
    Markov chain is iterated on that row. A tier with no observed transitions is treated as an absorbing state.
    """
    positions = range(len(tiers.labels))
    tier = col("tier")
    next_tier = col("next_tier")

    def sum_counts(condition: Column) -> Column:
        return zeroifnull(F.sum(when(condition, col("count")))).cast("double")

    def estimate_transition_rate(origin: int, destination: int) -> Column:
        transition_count = sum_counts((tier == origin) & (next_tier == destination))
        origin_total = sum_counts((tier == origin) & next_tier.isNotNull())
        return coalesce(
            try_divide(transition_count, origin_total),
            lit(float(origin == destination)),
        )

    markov_chain = (
        _pair_consecutive_tiers(players, tiers)
        .groupBy(tier, next_tier)
        .count()
        .agg(
            array(
                *(sum_counts((tier == i) & next_tier.isNull()) for i in positions)
            ).alias("mix"),
            array(
                *(
                    array(*(estimate_transition_rate(i, j) for i in positions))
                    for j in positions
                )
            ).alias("inflow_rates"),
        )
    )

    def append_next_state(states: Column, _: Column) -> Column:
        def compute_inflow(rates: Column) -> Column:
            flows = zip_with(
                rates, element_at(states, -1), lambda rate, count: rate * count
            )
            return aggregate(flows, lit(0.0), lambda acc, flow: acc + flow)

        return array_append(states, transform("inflow_rates", compute_inflow))

    initial_states = array("mix").cast("array<array<double>>")
    return (
        markov_chain.select(
            posexplode(
                aggregate(
                    array_repeat(lit(0), steps), initial_states, append_next_state
                )
            ).alias("step_no", "mix")
        )
        .select("step_no", posexplode("mix").alias("tier", "expected_players"))
        .select("step_no", tiers.label_at(tier).alias(TIER), "expected_players")
    )


def _pair_consecutive_tiers(players: DataFrame, tiers: Tiers) -> DataFrame:
    """Pair each player-day's tier position with that of the player's next recorded day, or null if there is none."""
    daily_tiers = get_daily_max_points(players).select(
        PLAYER_ID, DATE, tiers.position(col(POINTS)).alias("tier")
    )
    return daily_tiers.withColumn("next_tier", lead("tier").over(player_window()))
