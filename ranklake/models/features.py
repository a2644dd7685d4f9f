"""Point-in-time features and outcome labels for each player at month end."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    greatest,
    lag,
    last,
    lead,
    lit,
    log,
    log1p,
    row_number,
    when,
    zeroifnull,
)

from ranklake.functions.dates import month_to_index, month_of
from ranklake.operators.standings import get_daily_max_points, player_window
from ranklake.schema import DATE, MONTH, PLAYER_ID, POINTS

# Trend window sizes, in loads per player.
_TREND_LOADS = (1, 2, 4, 8, 16)
_RECENT_LOADS = 6
# Log points rarely change by more than this per load. A larger step is treated as a data error.
_MAX_STEP = 0.5

TRENDS = [f"trend_{num_loads}" for num_loads in _TREND_LOADS]
FEATURES = ["level", "misread", "below_best", "stalled", "experience", *TRENDS]


def log_points(points: Column) -> Column:
    """Return ln(1 + points), treating null and negative points as 0."""
    return log1p(greatest(points, lit(0.0)))


def build_monthly_features(
    players: DataFrame, as_of_month: str, horizon: int
) -> DataFrame:
    """Build one row per player and month through `as_of_month`, ignoring later data.

    Each row has the month's last date and points, plus the non-null `FEATURES`:

    * `level`: log points, with outliers replaced by the previous value;
    * `misread`: reported log points minus `level`;
    * `below_best`: how far `level` is below its recent maximum;
    * `stalled`: the fraction of recent loads with no change;
    * `experience`: the log of the cumulative load count;
    * `trend_<n>`: the change in `level` over the last n loads.

    `ranked_later` and `later_puntos` are the outcomes `horizon` months ahead. `settled` indicates
    whether those outcomes are known by `as_of_month`.
    """
    window = player_window()

    def trailing_window(num_loads: int) -> WindowSpec:
        return window.rowsBetween(1 - num_loads, 0)

    reported = col("reported")
    level = col("level")
    step = col("step")
    lag_1 = lag(reported).over(window)
    lag_2 = lag(reported, 2).over(window)
    is_outlier = (F.abs(reported - lag_1) > 2 * _MAX_STEP) & (
        F.abs(reported - lag_2) > 2 * _MAX_STEP
    )
    level_change = level - lag(level).over(window)
    daily_df = (
        get_daily_max_points(players.filter(col(DATE) <= f"{as_of_month}-31"))
        .withColumn("reported", log_points(last(POINTS, ignorenulls=True).over(window)))
        .withColumn("level", when(is_outlier, lag_1).otherwise(reported))
        .withColumn("step", when(F.abs(level_change) <= _MAX_STEP, level_change))
    )
    month = month_of(col(DATE))
    month_end_df = daily_df.select(
        PLAYER_ID,
        month.alias(MONTH),
        col(DATE).alias("last_date"),
        POINTS,
        level,
        (reported - level).alias("misread"),
        (F.max(level).over(trailing_window(_RECENT_LOADS)) - level).alias("below_best"),
        zeroifnull(
            avg((step == 0).cast("int")).over(trailing_window(_RECENT_LOADS))
        ).alias("stalled"),
        log(row_number().over(window)).alias("experience"),
        *(
            zeroifnull(F.sum(step).over(trailing_window(num_loads))).alias(name)
            for num_loads, name in zip(_TREND_LOADS, TRENDS)
        ),
        lead(month).over(window).alias("next_day_month"),
    ).filter(~col(MONTH).eqNullSafe(col("next_day_month")))

    month_index = month_to_index(col(MONTH))
    horizon_window = (
        Window.partitionBy(PLAYER_ID)
        .orderBy(month_index)
        .rangeBetween(horizon, horizon)
    )
    return month_end_df.drop("next_day_month").withColumns(
        {
            "ranked_later": count("*").over(horizon_window) > 0,
            "later_puntos": F.max(POINTS).over(horizon_window),
            "settled": month_index + horizon <= month_to_index(lit(as_of_month)),
        }
    )
