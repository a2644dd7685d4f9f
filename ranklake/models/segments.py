"""Segment teams by the tier distribution of their players."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, col, lit

from ranklake.functions.tiers import STANDARD_TIERS, Tiers
from ranklake.operators.teams import tier_columns, count_team_players_by_tier
from ranklake.schema import TEAM
from ranklake.sources.scratch import checkpoint

_MAX_INIT_ATTEMPTS = 50


def segment_teams(
    players: DataFrame, segments: int = 5, tiers: Tiers = STANDARD_TIERS
) -> DataFrame:
    """Return each named team's share of current players per tier and its k-means `segment`.

    Segments are numbered from the strongest mean tier (0) to the weakest. All teams are weighted equally.
    """
    share_cols = {
        f"share_{name}": col(name) / col("players") for name in tier_columns(tiers)
    }
    teams_df = checkpoint(
        count_team_players_by_tier(players, tiers)
        .withColumns(share_cols)
        .select(TEAM, *share_cols)
    )
    feature_vector = array_to_vector(array(*share_cols)).alias("features")
    training_df = checkpoint(
        teams_df.groupBy(*share_cols).count().select(feature_vector, "count")
    )
    segments = min(segments, training_df.count())
    if segments < 2:
        return teams_df.withColumn("segment", lit(0))

    model = _fit_without_empty_segments(training_df, segments)
    mean_tiers = [
        sum(tier_index * share for tier_index, share in enumerate(centroid))
        for centroid in model.clusterCenters()
    ]
    cluster_order = sorted(range(segments), key=mean_tiers.__getitem__)
    segment = array_position(lit(cluster_order), col("prediction")).cast("int") - 1
    return model.transform(teams_df.select("*", feature_vector)).select(
        *teams_df.columns, segment.alias("segment")
    )


def _fit_without_empty_segments(
    training_df: DataFrame, num_segments: int
) -> KMeansModel:
    for seed in range(_MAX_INIT_ATTEMPTS):
        model = KMeans(
            k=num_segments, weightCol="count", maxIter=500, tol=1e-6, seed=seed
        ).fit(training_df)
        if all(model.summary.clusterSizes):
            return model
    raise RuntimeError(
        f"k-means left a segment empty in each of {_MAX_INIT_ATTEMPTS} starts"
    )
