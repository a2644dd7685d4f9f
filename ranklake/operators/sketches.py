"""Approximate aggregates built on fixed-size, mergeable sketches, which avoid shuffling the input rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    posexplode,
    sequence,
    size,
    struct,
    when,
)

from ranklake.functions.dates import month_of
from ranklake.operators.standings import get_current_points
from ranklake.operators.teams import team_player_count
from ranklake.schema import DATE, MONTH, PLAYER_ID, POINTS, TEAM

# 2^14 HyperLogLog registers: about 8 KB and a standard error of 0.8%. Small sets are counted exactly.
_HLL_LG_CONFIG_K = 14
# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def player_sketch() -> Column:
    """Return an aggregate expression that builds a HyperLogLog sketch of the non-null player ids."""
    # The sketch ignores empty strings, so add a prefix to count an empty id like any other.
    return hll_sketch_agg(concat(lit("#"), PLAYER_ID), _HLL_LG_CONFIG_K)


def estimate_players_per_team(players: DataFrame) -> DataFrame:
    """Return each team's exact row count and approximate distinct player count."""
    estimate = hll_sketch_estimate(player_sketch())
    return players.groupBy(TEAM).agg(
        team_player_count(), estimate.alias("approx_players")
    )


def build_daily_sketches(players: DataFrame) -> DataFrame:
    """Return the row count and player sketch for each date."""
    return players.groupBy(DATE).agg(
        count("*").alias("records"), player_sketch().alias("sketch")
    )


def estimate_rolling_active_players(daily_sketches: DataFrame, days: int) -> DataFrame:
    """Count rows and estimate distinct players over the `days` days ending on each date from `build_daily_sketches`."""
    day = col(DATE).cast("date")
    contributions = daily_sketches.select(
        "records",
        "sketch",
        posexplode(sequence(day, date_add(day, days - 1))).alias("age", "period_end"),
    )
    periods = contributions.join(daily_sketches.select(DATE), col("period_end") == day)
    return periods.groupBy(DATE).agg(
        F.sum("records").alias("period_records"),
        F.max(when(col("age") == 0, hll_sketch_estimate("sketch"))).alias(
            "approx_day_players"
        ),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_period_players"),
    )


def estimate_monthly_quantiles(
    players: DataFrame, percents: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of each month's points. Each estimate is an observed value."""
    probabilities = [percent / 100 for percent in percents]
    monthly = (
        players.filter(col(POINTS).isNotNull())
        .groupBy(month_of(col(DATE)).alias(MONTH))
        .agg(
            count("*").alias("records"),
            percentile_approx(POINTS, probabilities, _QUANTILE_ACCURACY).alias(
                "values"
            ),
        )
    )
    estimates = explode(map_from_arrays(lit(list(percents)), "values")).alias(
        "pct", "approx_puntos"
    )
    return monthly.select(MONTH, "records", estimates).select(
        MONTH, "pct", "records", "approx_puntos"
    )


def estimate_player_percentiles(
    players: DataFrame, num_quantiles: int = 200
) -> DataFrame:
    """Estimate each player's percentile rank (0 to 1) to within about 1 / `num_quantiles`, without a global sort."""
    points = col(POINTS)
    scored_players = get_current_points(players).filter(points.isNotNull())
    probabilities = [(i + 0.5) / num_quantiles for i in range(num_quantiles)]
    quantiles = scored_players.select(
        percentile_approx(points, probabilities, _QUANTILE_ACCURACY)
    ).scalar()
    count_below = size(F.filter("marks", lambda quantile: quantile < points))
    return scored_players.withColumn("marks", quantiles).select(
        PLAYER_ID, POINTS, (count_below / num_quantiles).alias("approx_percentile")
    )


def find_hot_keys(df: DataFrame, key_col: str, share: float) -> DataFrame:
    """Find keys that account for at least `share` of the rows, with their counts and the total row count.

    A frequent-items pass selects at most 2 / `share` candidates. A second pass counts each candidate and
    groups all other keys together, so neither shuffle grows with key cardinality.
    """
    candidates = [
        value
        for value in df.freqItems([key_col], share / 2).first()[0]
        if value is not None
    ]
    counts = df.groupBy(
        when(col(key_col).isin(candidates), col(key_col)).alias(key_col)
    ).agg(count("*").alias("approx_records"))
    summary = counts.agg(
        collect_list(struct(key_col, "approx_records")).alias("counts"),
        F.sum("approx_records").alias("total_records"),
    )
    counts_with_total = summary.select(inline("counts"), "total_records")
    return counts_with_total.filter(
        col(key_col).isNotNull()
        & (col("approx_records") / col("total_records") >= share)
    )
