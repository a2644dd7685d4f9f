"""Predict points, promotion and dropout for the players ranked in a given month.

Each model is trained on every earlier player-month whose outcome is known by `as_of_month` (`yyyy-MM`),
so no future data leaks into training. The models are linear, so training takes only a few aggregations
over the examples and the result does not depend on partitioning.
"""

import math
import sys
from collections.abc import Sequence

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    dayofmonth,
    exp,
    expm1,
    greatest,
    least,
    lit,
    log1p,
    mode,
)

from ranklake.functions.dates import month_to_index, index_to_month
from ranklake.functions.tiers import STANDARD_TIERS, Tiers
from ranklake.models.features import (
    FEATURES,
    TRENDS,
    log_points,
    build_monthly_features,
)
from ranklake.operators.standings import get_month_end_records
from ranklake.schema import DATE, MONTH, PLAYER_ID, POINTS, TIER
from ranklake.sources.scratch import checkpoint

_REGULARIZATION = 1e-3
_WEIGHT_DECIMALS = 6
_MAX_LOG = math.floor(math.log(sys.float_info.max))


def forecast_points(
    players: DataFrame, as_of_month: str, horizon: int = 3
) -> DataFrame:
    """Forecast each player's points `horizon` months ahead using ridge regression on the growth in log points."""
    features_df = checkpoint(
        build_monthly_features(players, as_of_month, horizon).filter(col(POINTS) >= 0)
    )
    level = col("level")
    # Data errors in the label are unpredictable, so clip it to limit their effect on the fit.
    growth = _clip(log_points(col("later_puntos")) - level, 1.0)
    labeled_df = features_df.filter(col("later_puntos") >= 0)
    predicted_growth = _fit_linear_predictor(
        LinearRegression(solver="normal"),
        labeled_df,
        [col(name) for name in FEATURES],
        growth,
    )
    predicted_points = expm1(
        least(greatest(level + predicted_growth, lit(0.0)), lit(_MAX_LOG))
    )
    return features_df.filter(col(MONTH) == as_of_month).select(
        PLAYER_ID, POINTS, predicted_points.alias("predicted_puntos")
    )


def backtest_forecast(
    players: DataFrame,
    as_of_month: str,
    horizon: int = 3,
    tiers: Tiers = STANDARD_TIERS,
) -> DataFrame:
    """Compare a past forecast with a no-change baseline per tier, using the mean squared error of log points."""
    target_month = index_to_month(month_to_index(lit(as_of_month)) + horizon)
    actuals_df = get_month_end_records(
        players.filter(col(DATE).startswith(target_month))
    ).filter(col(POINTS) >= 0)
    evaluation_df = forecast_points(players, as_of_month, horizon).join(
        actuals_df.select(PLAYER_ID, col(POINTS).alias("actual")), PLAYER_ID
    )

    def mean_squared_log_error(prediction_col: str) -> Column:
        return avg((log1p(prediction_col) - log1p("actual")) ** 2)

    return evaluation_df.groupBy(tiers.label(col(POINTS)).alias(TIER)).agg(
        count("*").alias("players"),
        mean_squared_log_error("predicted_puntos").alias("forecast_error"),
        mean_squared_log_error(POINTS).alias("no_change_error"),
    )


def predict_promotion(
    players: DataFrame,
    as_of_month: str,
    horizon: int = 3,
    tiers: Tiers = STANDARD_TIERS,
) -> DataFrame:
    """Predict the probability that each player below the top tier is in a higher tier in `horizon` months."""
    points = col(POINTS)
    is_eligible = points.isNotNull() & tiers.next_bound(points).isNotNull()
    features_df = checkpoint(
        build_monthly_features(players, as_of_month, horizon).filter(is_eligible)
    )
    tier_gap = log_points(tiers.next_bound(points)) - col("level")
    gap_features = [_clip(tier_gap, limit) for limit in (0.25, 0.5, 1.0)] + [
        _clip(tier_gap - col("below_best"), 0.5)
    ]
    is_promoted = (col("later_puntos") >= tiers.next_bound(points)).eqNullSafe(True)
    probability = _fit_logistic_regression(
        features_df,
        [*gap_features, *map(col, ["stalled", "experience", *TRENDS])],
        is_promoted,
    )
    return features_df.filter(col(MONTH) == as_of_month).select(
        PLAYER_ID,
        POINTS,
        tiers.label(points).alias(TIER),
        probability.alias("probability"),
    )


def predict_dropout(
    players: DataFrame, as_of_month: str, horizon: int = 3
) -> DataFrame:
    """Predict the probability that each player has no record in the month `horizon` months ahead."""
    features_df = checkpoint(build_monthly_features(players, as_of_month, horizon))
    # Infer each month's last load from the mode of players' last days. One row per month is safe to broadcast.
    last_day = dayofmonth(col("last_date").cast("date"))
    last_loads_df = features_df.groupBy(MONTH).agg(
        mode(last_day, deterministic=True).alias("last_load")
    )
    features_df = features_df.join(broadcast(checkpoint(last_loads_df)), MONTH)
    missed_last_load = (last_day < col("last_load")).cast("double")
    probability = _fit_logistic_regression(
        features_df, [missed_last_load, *map(col, FEATURES)], ~col("ranked_later")
    )
    return features_df.filter(col(MONTH) == as_of_month).select(
        PLAYER_ID, "last_date", probability.alias("probability")
    )


def _clip(value: Column, limit: float) -> Column:
    return greatest(least(value, lit(limit)), lit(-limit))


def _fit_logistic_regression(
    features_df: DataFrame, features: Sequence[Column], label: Column
) -> Column:
    estimator = LogisticRegression(family="binomial", tol=1e-4)
    return 1 / (
        1
        + exp(
            -_fit_linear_predictor(
                estimator, features_df.filter("settled"), features, label
            )
        )
    )


def _fit_linear_predictor(
    estimator: LinearRegression | LogisticRegression,
    labeled_df: DataFrame,
    features: Sequence[Column],
    label: Column,
) -> Column:
    """Fit the estimator and return its linear predictor as a column expression, or 0 if there is no training data."""
    if labeled_df.isEmpty():
        return lit(0.0)
    training_df = labeled_df.select(
        array_to_vector(array(*features)), label.cast("double")
    ).toDF("features", "label")
    model = estimator.setRegParam(_REGULARIZATION).fit(training_df)
    # Round for reproducibility: the last digits depend on task completion order.
    intercept, *weights = np.around(
        [model.intercept, *model.coefficients], _WEIGHT_DECIMALS
    ).tolist()
    return sum(
        (feature * weight for feature, weight in zip(features, weights)), lit(intercept)
    )
