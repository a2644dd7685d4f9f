"""Sketch-based estimates and model predictions."""

from pyspark.sql import DataFrame, SparkSession

from ranklake.models import bands, outlook, segments
from ranklake.operators import sketches
from ranklake.queries.inputs import create_lake, raw_players, stream_records
from ranklake.sources.snapshots import SnapshotTable

# Training cutoff: the last month of data available to the models.
AS_OF_MONTH = "2025-03"


def approx_team_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each team's all-time distinct player count.

    In contrast, `numero_jugadores` counts rows, so it counts a player once per load.
    """
    return sketches.estimate_players_per_team(raw_players(spark, data_dir))


def approx_rolling_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ranked players over a trailing 90-day window per date, using stored daily sketches."""
    sketch_table = SnapshotTable(spark, create_lake(spark).table("daily_players"))
    sketch_table.publish(sketches.build_daily_sketches(raw_players(spark, data_dir)))
    return sketches.estimate_rolling_active_players(sketch_table.read(), days=90)


def approx_points_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly percentiles of points.

    Compare them with the fixed tier thresholds to check whether those still fit the distribution.
    """
    return sketches.estimate_monthly_quantiles(
        raw_players(spark, data_dir), percents=(10, 25, 50, 75, 90, 99)
    )


def approx_player_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each player's percentile rank."""
    return sketches.estimate_player_percentiles(raw_players(spark, data_dir))


def approx_hot_partition_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find partition keys that account for at least 1% of the stream's records.

    A hot key usually indicates a placeholder id or a producer stuck in a loop.
    """
    return sketches.find_hot_keys(
        stream_records(spark, data_dir), "partition_key", share=0.01
    )


def forecast_player_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each active player's points three months after `AS_OF_MONTH`."""
    return outlook.forecast_points(raw_players(spark, data_dir), AS_OF_MONTH)


def forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the points forecast per tier against a naive no-change baseline."""
    return outlook.backtest_forecast(raw_players(spark, data_dir), AS_OF_MONTH)


def predict_tier_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each active player's probability of being in a higher tier three months after `AS_OF_MONTH`."""
    return outlook.predict_promotion(raw_players(spark, data_dir), AS_OF_MONTH)


def predict_player_dropout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each active player's probability of having dropped out three months after `AS_OF_MONTH`."""
    return outlook.predict_dropout(raw_players(spark, data_dir), AS_OF_MONTH)


def segment_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group teams into five segments, from elite to grassroots."""
    return segments.segment_teams(raw_players(spark, data_dir))


def learn_tier_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster current players' points into four bands.

    Clustering uses a log scale; the bands' lower bounds are candidate tier thresholds.
    """
    return bands.fit_bands(raw_players(spark, data_dir))
